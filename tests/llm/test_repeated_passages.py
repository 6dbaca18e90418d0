"""Tests that repeated-passage removal matches brute force regardless of partitioning."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyroad.llm import repeated_passages
from tallyroad.llm.repeated_passages import remove_repeated_passages
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, words
from tests.support import to_multiset, get_physical_plan


def brute_force_repeated_passages(rows, width):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    windows = [
        [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]
        for _, tokens in tokenized
    ]
    min_doc_ids = {}
    for (doc_id, _), doc_windows in zip(tokenized, windows):
        for window in doc_windows if doc_id is not None else ():
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    for (doc_id, tokens), doc_windows in zip(tokenized, windows):
        repeat_starts = (
            i
            for i, window in enumerate(doc_windows)
            if doc_id is not None and min_doc_ids[window] < doc_id
        )
        removed_positions = {
            start + offset for start in repeat_starts for offset in range(width)
        }
        yield doc_id, b" ".join(
            word for i, word in enumerate(tokens) if i not in removed_positions
        ).decode(), len(tokens), len(removed_positions)


def cleaned(docs, **options):
    return to_multiset(
        remove_repeated_passages(docs, **options),
        "doc_id",
        "text",
        "n_words",
        "n_removed",
    )


@pytest.mark.parametrize(
    ("width", "vocabulary", "waves"), [(1, 4000, 1), (3, 25, 3), (13, 2, 2)]
)
def test_random_repeats_and_edge_cases_match_brute_force(
    large_spark, width, vocabulary, waves
):
    rng = random.Random(width)
    ids = [*range(-20, 50), None, -(2**63), 2**63 - 1]
    texts = [
        " ".join(words(rng, rng.randrange(90), vocabulary)) for _ in range(80)
    ] + EDGE_CASE_TEXTS * 2
    rows = [(rng.choice(ids), text) for text in texts]
    rows += [*rows[:3], (None, texts[0]), (-(2**63), texts[1]), (2**63 - 1, texts[2])]
    docs = make_corpus(large_spark, rows, partitions=5)
    assert cleaned(docs, width=width, shard_bytes=1000, waves=waves) == to_multiset(
        brute_force_repeated_passages(rows, width)
    )


def test_frequent_passage_is_kept_only_in_first_document(large_spark):
    rng = random.Random(0)
    passage = words(rng, 60)
    rows = [
        (n, " ".join(words(rng, 20) + passage * (n % 3 == 1) + words(rng, 5)))
        for n in range(600)
    ]
    actual = remove_repeated_passages(
        make_corpus(large_spark, rows), shard_bytes=20_000
    ).collect()
    assert {row.doc_id: row.removed for row in actual if row.n_removed} == {
        n: [(20, 80)] for n in range(4, 600, 3)
    }


def test_removes_partial_repeats_unless_shorter_than_window(spark):
    passage = [f"p{n}" for n in range(40)]
    texts = [
        passage * 2,
        passage[:12],
        [*passage, "own", *passage[5:18]],
        ["xp0", *passage[1:13]],
    ]
    actual = remove_repeated_passages(
        make_corpus(spark, enumerate("\t\n".join(tokens) for tokens in texts))
    )
    assert to_multiset(actual, "doc_id", "n_removed") == to_multiset(
        [(0, 0), (1, 0), (2, 53), (3, 0)]
    )


def test_removes_passage_exceeding_automaton_size_limit(spark):
    text = " ".join(words(random.Random(1), 300_000))
    assert len(text) > repeated_passages._MAX_AUTOMATON_CHARS
    actual = cleaned(make_corpus(spark, [(1, text), (2, f"new {text}")]))
    assert actual == to_multiset([(1, text, 300_000, 0), (2, "new", 300_001, 300_000)])


def test_false_positive_candidate_removes_nothing():
    docs = pa.table({"doc_id": [2], "text": [b"a b c d"]})
    candidates = pa.table({"witness": [1, 1, 3], "words": [b"a b x", b"", b"b c d"]})
    assert repeated_passages._match_and_remove_passages(docs, candidates, width=3)[
        1
    ] == ("a b c d",)


def test_emits_each_hash_once_per_slice():
    docs = pa.record_batch({"doc_id": np.arange(500), "text": ["again " * 100] * 500})
    (_, windows), _ = repeated_passages._emit_window_packets(13, 4, 0, 1, [docs])
    assert [len(packet.as_py()) for packet in windows] == [
        repeated_passages._WINDOW_DTYPE.itemsize
    ]


def test_shuffles_texts_once_without_broadcast(spark, tmp_path):
    make_corpus(spark, enumerate(["a b c", "a b c d"])).write.parquet(
        str(tmp_path / "docs")
    )
    actual = remove_repeated_passages(
        spark.read.parquet(str(tmp_path / "docs")), width=3
    )
    actual.collect()
    assert "ReusedExchange" in get_physical_plan(
        actual
    ) and "Broadcast" not in get_physical_plan(actual)
