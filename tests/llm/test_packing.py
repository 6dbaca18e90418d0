"""Tests that packing preserves every token with little padding and that the subset-sum solver matches brute force."""

import random
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis.strategies import dictionaries, integers

from tallyroad.llm.packing import PackingConfig, solve_subset_sum, pack_sequences
from tallyroad.llm.queries import pieces_with_checksums
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, generate_prose
from tests.support import to_multiset, get_physical_plan


def unpack_token_ids(token_bytes):
    return np.frombuffer(token_bytes, "<u4").tolist()


@given(dictionaries(integers(1, 40), integers(1, 3), max_size=5), integers(0, 90))
@settings(database=None, deadline=None, max_examples=300)
def test_subset_sum_matches_brute_force(length_counts, capacity):
    totals = (
        np.dot(counts, list(length_counts))
        for counts in product(*(range(count + 1) for count in length_counts.values()))
    )
    solution = solve_subset_sum(length_counts.items(), capacity)
    assert sum(length * count for length, count in solution.items()) == max(
        total for total in totals if total <= capacity
    )
    assert all(0 < count <= length_counts[length] for length, count in solution.items())


@pytest.mark.parametrize(
    "layout",
    [
        PackingConfig(128, 2, pad_id=7, max_slack=2, pool_size=20),
        PackingConfig(100, 2, max_slack=100),
    ],
)
def test_every_token_is_packed_exactly_once(spark, word_tokenizer, layout):
    rng = random.Random(1)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_prose(rng, rng.randint(1, 150)) for _ in range(200)),
            ]
        )
    )
    rows.append((None, "no id"))
    sequences = pack_sequences(
        make_corpus(spark, rows), word_tokenizer, layout
    ).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)

    pieces_by_doc = defaultdict(list)
    for sequence in sequences:
        ids, offset = unpack_token_ids(sequence.tokens), 0
        for piece in sequence.pieces:
            assert piece.offset == offset and piece.length > 0
            pieces_by_doc[piece.doc_id, piece.doc_tokens].append(
                (piece.start, ids[offset : (offset := offset + piece.length)])
            )
        assert offset == sequence.n_tokens <= layout.capacity
        assert ids[offset:] == [layout.pad_id] * (
            0 if offset.bit_count() == 1 else layout.capacity - offset
        )
    for doc_id, text in rows:
        expected = [*word_tokenizer.library.encode(text or "").ids, layout.end_id]
        rebuilt = []
        for start, ids in sorted(pieces_by_doc.pop((doc_id, len(expected)))):
            assert start == len(rebuilt)
            rebuilt += ids
        assert rebuilt == expected
    assert not pieces_by_doc
    assert (
        sum(
            sequence.n_tokens < layout.capacity - layout.max_slack
            for sequence in sequences
        )
        <= 1
    )


def test_uses_fewer_sequences_than_first_fit(spark, word_tokenizer):
    rows = enumerate("a " * (length - 1) for length in (5, 4, 3, 3, 3, 2))
    sequences = pack_sequences(
        make_corpus(spark, rows), word_tokenizer, PackingConfig(10, 2, max_slack=10)
    ).collect()
    assert [sorted(piece.length for piece in row.pieces) for row in sequences] == [
        [2, 3, 5],
        [3, 3, 4],
    ]


def test_splits_documents_when_no_subset_fills_a_sequence(spark, word_tokenizer):
    sequences = pack_sequences(
        make_corpus(spark, [(1, "a " * 32)] * 64),
        word_tokenizer,
        PackingConfig(64, 2, max_slack=0),
    )
    assert to_multiset(sequences, "n_tokens") == {(64,): 33}


def test_packing_is_independent_of_input_order_and_does_not_shuffle(
    spark, word_tokenizer
):
    rows = [(n % 40, generate_prose(random.Random(n), 9)) for n in range(50)]
    packed, packed_reversed = (
        pack_sequences(
            make_corpus(spark, input_rows), word_tokenizer, PackingConfig(64, 2)
        )
        for input_rows in (rows, rows[::-1])
    )
    pieces = pieces_with_checksums(packed).collect()
    assert pieces == pieces_with_checksums(packed_reversed).collect()
    assert all(
        row.ids_crc32 == zlib.crc32(row.tokens) and len(row.tokens) == 4 * row.length
        for row in pieces
    )
    assert "Exchange" not in get_physical_plan(
        pack_sequences(
            spark.sql("SELECT 1 AS doc_id, 'a' AS text"),
            word_tokenizer,
            PackingConfig(8, 2),
        )
    )
