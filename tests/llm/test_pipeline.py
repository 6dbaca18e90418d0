"""End-to-end pipeline tests and per-stage edge cases. The texts and the secret are synthetic."""

import random

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_prose,
    write_corpus,
)
from tests.support import SimulatedCrash, to_multiset

SECRET = "0123456789abcdef" * 2


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a corpus with known defects and return its directory and the expected output texts by ID."""
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("planted")
    clean = {n: generate_prose(rng, 200) for n in range(60)}
    low_quality = {
        n: generate_prose(rng, 200).replace(" ", "%%% ") for n in range(100, 130)
    }
    text_with_secret = f"{generate_prose(rng, 200)} token = {SECRET}"
    special_cases = {
        200: clean[1].replace(" ", "  "),
        201: f"{clean[2]} Extra",
        202: "too short",
        203: None,
        204: text_with_secret,
    }
    rows = [
        (n, text, "en", "web", len(text or ""))
        for n, text in (clean | low_quality | special_cases).items()
    ]
    docs = spark.createDataFrame(
        rows + rows[:1],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    labels = spark.createDataFrame(
        [(n, int(n in clean)) for n in clean | low_quality if n % 5],
        "doc_id long, quality int",
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir), clean | {204: text_with_secret.replace(SECRET, "[REDACTED]")}


def test_applies_every_stage_and_resumes_after_crash(
    spark, planted, word_tokenizer, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise SimulatedCrash

    data_dir, expected = planted
    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], simulate_crash)]
    )
    with pytest.raises(SimulatedCrash):
        corpus_pipeline.main(["--data", data_dir, "--output", str(tmp_path)])
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, simulate_crash) for name, _ in stages[:2]), *stages[2:]],
    )
    pieces = corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()

    stage_outputs = [
        spark.read.parquet(str(tmp_path / name)) for name, _ in stages[:-1]
    ]
    assert all(
        docs.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        for docs in stage_outputs
    )
    expected_ids = [
        to_multiset((n,) for n in [*expected, *extra_ids])
        for extra_ids in ([0, 200, 201], [201], [], [])
    ]
    assert [to_multiset(docs, "doc_id") for docs in stage_outputs] == expected_ids
    assert to_multiset(stage_outputs[-1], "doc_id", "text", "n_chars") == to_multiset(
        (n, text, len(text)) for n, text in expected.items()
    )
    tokens_by_doc = {}
    for piece in sorted(pieces):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.tokens, "<u4")
        )
    assert tokens_by_doc == {
        n: [*word_tokenizer.library.encode(text).ids, 2] for n, text in expected.items()
    }


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_handles_edge_case_rows_and_preserves_columns(
    large_spark, planted, tmp_path, stage
):
    text_a, text_b = (generate_prose(random.Random(seed), 200) for seed in (1, 2))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, text_a),
        (50, text_b),
        (3, "one"),
    ]
    docs = large_spark.read.parquet(f"{write_corpus(tmp_path, rows)}/documents.parquet")
    actual = stage(large_spark, docs, planted[0])
    assert actual.dtypes == docs.dtypes
    nulls = [None] * len(CONFLICTING_COLUMNS)
    assert (
        to_multiset([(None, text_a, *nulls), (50, text_b, *nulls)])
        <= to_multiset(actual)
        <= to_multiset(docs)
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
