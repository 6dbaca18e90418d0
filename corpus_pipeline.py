"""Build training sequences from raw documents: filter, deduplicate, redact and pack.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except
the last preserve their input columns. Each stage independently follows the :mod:`tallyroad.llm`
conventions for nulls, duplicate rows, extra columns and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyroad.llm import quality
from tallyroad.llm.exact_duplicates import DigestIndex, drop_exact_duplicates
from tallyroad.llm.near_duplicates import drop_near_duplicates
from tallyroad.llm.queries import (
    pieces_with_checksums,
    read_table,
    build_training_sequences,
)
from tallyroad.llm.secret_scans import BlobLedger, redact_secrets
from tallyroad.llm.signatures import Similarity
from tallyroad.llm.tasks import shuffles_released
from tallyroad.operators.rows import unique_column_name
from tallyroad.session import build_session
from tallyroad.sources import files
from tallyroad.sources.scratch import create_scratch_dir, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, empty and repetitive documents, and those rejected by rules learned from the ``labels`` table."""
    rules = quality.learn_rules(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return quality.drop_low_quality_documents(docs, rules)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents ignoring whitespace differences, keeping one row with the smallest id per group."""
    return drop_exact_duplicates(docs, DigestIndex.temporary(spark))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents sharing at least 80% of their 5-word shingles; keep one row per cluster (smallest id)."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, min_percent=80))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` if present. No rows are dropped."""
    ledger = BlobLedger.temporary(spark)
    if dict(docs.dtypes).get("n_chars") not in ("int", "bigint"):
        return redact_secrets(docs, ledger)
    old_length_col = unique_column_name("_before", docs)
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    redacted = redact_secrets(docs.withColumn(old_length_col, length), ledger)
    n_chars = when(length != col(old_length_col), length).otherwise(col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).drop(old_length_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its ``tokens`` and its ``offset`` in a 4,096-token sequence."""
    return pieces_with_checksums(build_training_sequences(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("secret_scans", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet for the next stage to read.

    Results are written to ``<output_dir>/<stage>``, by default under the shared scratch directory.
    Stages whose output already exists are skipped, so an interrupted run resumes where it stopped.
    """
    output_dir = output_dir or create_scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output_dir}/{name}"
        if not files.exists(spark, path):
            staging_dir = files.TemporaryDirectory(spark, output_dir, f"_{name}")
            with scratch_scope(), shuffles_released(spark):
                stage(spark, docs, sf_dir).write.parquet(f"{staging_dir.path}/rows")
            files.move(spark, f"{staging_dir.path}/rows", path)
            staging_dir.remove()
        docs = spark.read.parquet(path)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    args = parser.parse_args(argv)
    run(SparkSession.getActiveSession() or build_session(), args.data, args.output)


if __name__ == "__main__":
    main()
