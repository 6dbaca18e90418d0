"""Queries that run each corpus operator with its production settings on a full table in a data directory.

Long outputs are replaced with digests so that two runs can be compared row by row. Where a query can be
expressed in plain SQL, the equivalent DuckDB statement follows the function.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, lower, sha2, size

from tallyroad.llm import byte_pairs, packing, quality
from tallyroad.llm.exact_duplicates import DigestIndex, find_exact_duplicates
from tallyroad.llm.main_text import extract_main_text
from tallyroad.llm.near_duplicates import find_near_duplicates
from tallyroad.llm.pseudo_likelihood import score_documents, train_masked_model
from tallyroad.llm.repeated_passages import remove_repeated_passages
from tallyroad.llm.signatures import Similarity
from tallyroad.llm.token_counts import count_tokens
from tallyroad.llm.tokenizer import Tokenizer

CONTEXT_TOKENS = 512
TRAINING_LAYOUT = packing.PackingConfig(capacity=4096, end_id=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows found in earlier documents; return word counts and a digest of the remaining text."""
    cleaned_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


PASSAGE_REMOVALS_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (SELECT *, phrase IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeats FROM windows),
covered AS (
    SELECT doc_id, place, word, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 85% over 3-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        Similarity(shingle_words=3, min_percent=85),
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER ahead, lead(word, 2) OVER ahead) AS shingle
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)),
reached AS (SELECT doc_id, doc_id AS other FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


def byte_pair_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE; return its token count and digests of the IDs and text."""
    ranks = byte_pairs.Ranks.from_file(
        tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return byte_pairs.round_trip(
        read_table(spark, data_dir, "documents"), ranks
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents with the word-level vocabulary and pack them into 4,096-token sequences."""
    return packing.pack_sequences(
        docs,
        Tokenizer.from_file(tokenizer_file("word_bpe_49k.json", tokenizer_dir)),
        TRAINING_LAYOUT,
    )


def pieces_with_checksums(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into pieces and add a CRC32 checksum of each piece's ``tokens``."""
    checksum = crc32("tokens").alias("ids_crc32")
    pieces = packing.explode_pieces(sequences)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "tokens",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pieces_with_checksums(
        build_training_sequences(
            read_table(spark, data_dir, "documents"), tokenizer_dir
        )
    ).drop("tokens")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents that exceed a 512-token context."""
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), tokenizer)
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base checks and the rules learned from the ``labels`` table."""
    docs = read_table(spark, data_dir, "documents")
    results_df = quality.evaluate_quality(
        docs, quality.learn_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results_df.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def masked_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on the full corpus and score each document with it."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, train_masked_model(docs))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after collapsing each run of whitespace to a single space."""
    groups_df = find_exact_duplicates(
        read_table(spark, data_dir, "documents"), DigestIndex.temporary(spark)
    )
    return groups_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, text_sha256
FROM digests WINDOW copies AS (PARTITION BY text_sha256)
"""
