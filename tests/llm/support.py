"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " Two  WORDS\n",
    "it's they'll  I'M 12345 x.y,z",
    "no\xa0break \u3000 wide\u2028line \x85 next \x1c file \x00 nul",
    "가람로 12 漢字 🎁👩\u200d👩\u200d👧 e\u0301 İ ΟΔΟΣ ß",
    "a<|endoftext|> b  <|endoftext|><|startoftext|>.",
    "z" * 3000,
    " " * 3000 + "x",
]

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = "key _key digest blob _blob spans _spans counts _counts kept n_tokens shard row _rank _salt a.b".split()

# Fragments that tokenize differently depending on the surrounding text.
_FRAGMENTS = [
    *"ab Z9'.,!\n\t\r\xa0\x85\u2003\u3000\u0301é漢🎁à",
    "the",
    " the",
    "'ll",
    "'s",
]
_FRAGMENTS += ["  ", "<|endoftext|>"]
edge_case_text_strategy = (
    strategies.lists(strategies.sampled_from(_FRAGMENTS), max_size=40).map("".join)
    | strategies.text()
)


def generate_edge_case_text(rng: random.Random, num_fragments: int) -> str:
    return "".join(rng.choices(_FRAGMENTS, k=num_fragments))


def make_corpus(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` pairs, with the given number of partitions."""
    ids, texts = zip(*rows) if (rows := list(rows)) else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def write_corpus(data_dir, rows) -> str:
    """Write documents and null labels to ``data_dir``, both with conflicting columns. Text may be arbitrary bytes."""
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.binary()).view(pa.string())
    nulls = pa.nulls(len(rows), pa.int32())
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, nulls)
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts, **extra_columns}),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": ids, "quality": nulls, **extra_columns}),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def words(rng: random.Random, num_words: int, vocabulary: int = 50_000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate synthetic prose with a realistic stop word ratio."""

    def generate_word() -> str:
        if rng.random() < 0.4:
            return rng.choice(["the", "of", "and", "to", "in", "is"])
        return "".join(
            rng.choices(
                ["ka", "lo", "mi", "ren", "su", "tor", "vi", "wen"], k=rng.randint(2, 4)
            )
        )

    return " ".join(generate_word() for _ in range(num_words)).capitalize() + "."
