"""Exact deduplication against a persistent index of digests.

The index is a Parquet table bucketed and sorted by digest. Each batch is reduced to one row per
digest, and a sort-merge anti join finds the new digests; only these are appended. The index is
read in place, and neither it nor the document text is shuffled.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
)

from tallyroad.llm import corpus
from tallyroad.operators.joins import lookup_join
from tallyroad.sources import files
from tallyroad.sources.scratch import materialize, create_scratch_dir


class DigestIndex:
    """A persistent index from the ``digest`` of every text seen so far to the retained document's id, ``keep_id``.

    The directory is self-describing, so any later application can open it. Only one writer may append at a time.
    ``buckets`` applies to a new index only, and defaults to the session's shuffle partitions.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self._spark = spark
        self._folder = folder
        metadata_path = f"{folder}/index.json"
        if not files.exists(spark, metadata_path):
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            files.publish_text(spark, metadata_path, json.dumps({"buckets": buckets}))
        self.buckets: int = json.loads(files.read_text(spark, metadata_path))["buckets"]

    @classmethod
    def temporary(cls, spark: SparkSession) -> "DigestIndex":
        """Create an empty index in the shared scratch directory."""
        return cls(spark, create_scratch_dir(spark, "digests"))

    def entries(self) -> DataFrame:
        """Return a snapshot of the index; later appends are not visible in it."""
        with self._as_table() as table:
            return self._spark.table(table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return self._by_bucket(df).join(
            self.entries().hint("merge"), "digest", "left_anti"
        )

    def look_up(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is in the index, joined with its ``keep_id``."""
        return self._by_bucket(df).join(self.entries().hint("merge"), "digest")

    def append(self, entries_df: DataFrame) -> None:
        """Append entries as one new sorted file per bucket. Their digests must not already be in the index."""
        with self._as_table() as table:
            self._by_bucket(entries_df.select("digest", "keep_id")).write.insertInto(
                table
            )

    def compacted(self, folder: str, buckets: int | None = None) -> "DigestIndex":
        """Return a copy with one file per bucket and optionally a new bucket count. Useful after many appends."""
        new_index = DigestIndex(self._spark, folder, buckets or self.buckets)
        new_index.append(new_index.unseen(self.entries()))
        return new_index

    def _by_bucket(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.buckets, "digest")

    @contextmanager
    def _as_table(self) -> Iterator[str]:
        """Temporarily register the index as an external table.

        Spark reads bucketing metadata only from its catalog. Dropping the table leaves the files in place.
        """
        table = f"digest_index_{uuid4().hex}"
        location = files.make_directory(self._spark, f"{self._folder}/entries").replace(
            "'", r"\'"
        )
        self._spark.sql(
            f"""CREATE TABLE {table} (digest BINARY, keep_id BIGINT) USING parquet
                CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"""
        )
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE {table}")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into one space. The pattern skips single spaces."""
    return regexp_replace(
        text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )


def find_exact_duplicates(docs_df: DataFrame, index: DigestIndex) -> DataFrame:
    """Add a batch to the index, and report ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Texts are compared after :func:`normalize_whitespace`; null and empty texts are equal. ``keep_id`` is
    the smallest id with that text in the first batch that contained it, and only one copy of a repeated
    row is ``kept``. ``group_size`` counts rows in this batch only. Rerunning a batch is idempotent, even
    after a partial failure: it returns the same report and adds no duplicate index entries.
    """
    return _flag_duplicates(docs_df, index)


def drop_exact_duplicates(docs_df: DataFrame, index: DigestIndex) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as ``kept``."""
    flagged_df = _flag_duplicates(docs_df, index, key=corpus.row_key())
    return corpus.select_rows_by_key(docs_df, flagged_df.where("kept").select("key"))


def _flag_duplicates(
    docs_df: DataFrame, index: DigestIndex, **extra_cols: Column
) -> DataFrame:
    digests_df = materialize(
        docs_df.select(
            corpus.doc_id(),
            corpus.digest(normalize_whitespace(corpus.sanitize_text())).alias("digest"),
            monotonically_increasing_id().alias("row"),
            *(column.alias(name) for name, column in extra_cols.items()),
        )
    )
    first_row = F.min(struct(isnull("doc_id").alias("nameless"), "doc_id", "row"))
    groups_df = materialize(
        digests_df.groupBy("digest").agg(
            first_row.alias("first"), count(lit(1)).alias("group_size")
        )
    )
    index.append(
        index.unseen(groups_df.select("digest", col("first.doc_id").alias("keep_id")))
    )

    is_kept = (col("row") == col("first.row")) & col("doc_id").eqNullSafe(
        col("keep_id")
    )
    joined_df = lookup_join(digests_df, index.look_up(groups_df), ["digest"])
    return joined_df.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest", *extra_cols
    )
