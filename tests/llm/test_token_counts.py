"""Tests that cached and chunked tokenization exactly match the tokenizers library on whole texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings, strategies

from tallyroad.llm.arrays import lengths_to_offsets
from tallyroad.llm.token_counts import count_tokens
from tallyroad.llm.tokenizer import Tokenizer
from tallyroad.llm.word_cache import WordCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_prose,
    generate_edge_case_text,
    edge_case_text_strategy,
)
from tests.support import to_multiset


def count_tokens_unchunked(tokenizer, rows):
    hf_tokenizer = tokenizers.Tokenizer.from_str(tokenizer.definition)
    texts = ((n, text or "") for n, text in rows)
    return to_multiset(
        (
            n,
            len(text.encode()),
            len(hf_tokenizer.encode(text, add_special_tokens=False)),
        )
        for n, text in texts
    )


@pytest.fixture(scope="module", params=["byte_tokenizer", "word_tokenizer"])
def tokenizer(request):
    return request.getfixturevalue(request.param)


@given(strategies.lists(edge_case_text_strategy, min_size=1, max_size=20))
@settings(database=None, deadline=None, max_examples=300)
def test_per_word_encoding_matches_whole_text_encoding(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts))
    expected = [
        tokenizer.library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_context_dependent_tokenizer_bypasses_word_cache(byte_tokenizer):
    hf_tokenizer = tokenizers.Tokenizer.from_str(byte_tokenizer.definition)
    hf_tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    text = "one, two.\nthree"
    assert (
        Tokenizer(hf_tokenizer.to_str()).encode(pa.array([text, ""]))[0].tolist()
        == hf_tokenizer.encode(text).ids
    )


def test_cache_is_bounded_and_retains_frequent_words():
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words)
        return np.array(list(map(len, words))), lengths_to_offsets([1] * len(words))

    cache = WordCache(encode_words, capacity=20)
    for number in range(200):
        assert cache.encode(pa.array([f"the {number}"]))[0].tolist() == [
            3,
            1 + len(str(number)),
        ]
    assert cache_misses.count("the") == 1 and len(cache._known) <= 20


@pytest.mark.parametrize(("chunk", "overlap"), [(64, 32), (50, 3), (301, 40)])
def test_chunked_counts_match_unchunked_counts(large_spark, tokenizer, chunk, overlap):
    rng = random.Random(chunk)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_edge_case_text(rng, rng.randrange(600)) for _ in range(60)),
            ]
        )
    )
    rows += [rows[-1], (None, rows[-1][1]), (0, rows[-2][1])]
    counts = count_tokens(make_corpus(large_spark, rows), tokenizer, chunk, overlap)
    assert to_multiset(
        counts, "doc_id", "n_bytes", "n_tokens"
    ) == count_tokens_unchunked(tokenizer, rows)


def test_widens_overlap_only_for_texts_with_chunk_boundary_mismatch(
    spark, byte_tokenizer
):
    text = generate_prose(random.Random(0), 30_000)
    rows = [(1, "short"), (2, text), (3, text[:16_000] + "z" * 900 + text[16_000:])]
    counts = count_tokens(make_corpus(spark, rows), byte_tokenizer).collect()
    assert to_multiset(row[:3] for row in counts) == count_tokens_unchunked(
        byte_tokenizer, rows
    )
    assert {row.doc_id: (row.n_chunks > 10, row.overlap_chars) for row in counts} == {
        1: (False, 0),
        2: (True, 128),
        3: (True, 1024),
    }
