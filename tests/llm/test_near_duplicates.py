"""Tests for signature accuracy, parity bitmap bounds, and near-duplicate groups against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tallyroad.llm import near_duplicates as grouping
from tallyroad.llm.arrays import lengths_to_offsets
from tallyroad.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tallyroad.llm.signatures import (
    Outline,
    Similarity,
    band_hashes,
    parity_bitmaps,
    super_min_hash,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, words
from tests.support import to_multiset


def brute_force_near_duplicates(rows, width, percent):
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if (
            shingles[a]
            and b not in groups[a]
            and 100 * len(shingles[a] & shingles[b])
            >= percent * len(shingles[a] | shingles[b])
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for i in rng.sample(range(len(edited)), num_edits):
        (edited[i],) = words(rng, 1)
    return edited


def make_overlapping_sets(num_pairs, shared, own):
    """Return flattened elements and offsets for set pairs with ``shared`` common and ``own`` unique elements per set."""
    elements = np.random.default_rng(0).integers(
        0, 2**64, (num_pairs, shared + 2 * own), np.uint64
    )
    set_pairs = np.concatenate([elements[:, : shared + own], elements[:, own:]], axis=1)
    return set_pairs.reshape(-1), lengths_to_offsets([shared + own] * 2 * num_pairs)


@pytest.mark.parametrize(
    ("width", "percent", "block"), [(3, 85, 256), (3, 85, 7), (5, 80, 16)]
)
def test_groups_match_brute_force_near_threshold(large_spark, width, percent, block):
    rng = random.Random(block)
    base_words = words(rng, 130)
    edit_chain = [words(rng, 200)]
    passage = words(rng, 80)
    for _ in range(30):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    texts = [
        apply_random_edits(rng, base_words, rng.randint(1, 5)) for _ in range(150)
    ] + edit_chain
    texts += [passage + words(rng, rng.randint(3, 60)) for _ in range(60)]
    texts = [
        *(" ".join(tokens) for tokens in texts),
        *[" ".join(texts[0]).upper()] * 20,
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    expected = brute_force_near_duplicates(rows, width, percent)
    assert 30 < sum(is_kept for *_, is_kept in expected) < len(rows) - 60
    assert to_multiset(
        find_near_duplicates(
            make_corpus(large_spark, rows), Similarity(width, percent), block
        )
    ) == to_multiset(expected)


def test_threshold_is_inclusive_and_only_ascii_is_lowercased(spark):
    words_a = words(random.Random(1), 102)
    words_b = words(random.Random(2), 102)
    texts = [
        " ".join(tokens) for tokens in (words_a, words_a[:87], words_b, words_b[:86])
    ] + ["É b", "é B", "é b"]
    actual = find_near_duplicates(
        make_corpus(spark, enumerate(texts)), Similarity(3, 85)
    )
    assert to_multiset(actual, "doc_id", "component_id") == to_multiset(
        enumerate([0, 0, 2, 3, 4, 5, 5])
    )


def test_finds_match_among_many_false_positive_candidates(spark):
    # All pairs but one fall just below the similarity threshold.
    shared = [f"s{n}" for n in range(440)]
    suffixes = [[f"own{doc_id}_{n}" for n in range(40)] for doc_id in range(120)]
    suffixes[77][:3] = suffixes[31][:3]
    rows = [
        (doc_id, " ".join(shared + suffix)) for doc_id, suffix in enumerate(suffixes)
    ]
    duplicates = find_near_duplicates(
        make_corpus(spark, rows), Similarity(1, 85)
    ).where("NOT kept")
    assert to_multiset(duplicates, "doc_id", "component_id") == {(77, 31): 1}


def test_large_group_needs_linear_number_of_verifications(spark, monkeypatch):
    rng = random.Random(3)
    verify = grouping._verified
    candidate_counts = []
    monkeypatch.setattr(
        grouping,
        "_verified",
        lambda *args: candidate_counts.append(args[0].count()) or verify(*args),
    )
    original = words(rng, 150)
    rows = [(n, " ".join(apply_random_edits(rng, original, 1))) for n in range(3000)]
    assert to_multiset(
        find_near_duplicates(make_corpus(spark, rows)), "component_id"
    ) == {(0,): 3000}
    assert sum(candidate_counts) < 2 * len(rows)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text, other = (" ".join(words(random.Random(seed), 100)) for seed in (1, 2))
    rows = [
        (None, text),
        (7, text),
        (7, text),
        (7, f"{text} more"),
        (None, other),
        (None, f"{other} more"),
        (7, "x"),
    ]
    assert to_multiset(drop_near_duplicates(make_corpus(spark, rows)), "doc_id") == {
        (7,): 2,
        (None,): 1,
    }


def test_signatures_are_unbiased_with_lower_variance_than_minhash():
    signatures = super_min_hash(
        *make_overlapping_sets(3000, shared=30, own=15), slots=181
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.7 * 0.25 / 181


def test_large_set_uses_only_first_rank_and_singleton_uses_all_ranks():
    hashes, _ = make_overlapping_sets(1, shared=0, own=5000)
    singleton_ranks, large_set_ranks = (
        super_min_hash(hashes, np.array([0, 1, len(hashes)]), slots=181) >> 48
    )
    assert sorted(singleton_ranks) == list(range(181)) and not large_set_ranks.any()


@pytest.mark.parametrize(("shared", "own"), [(8, 1), (80, 10), (400, 50)])
def test_pairs_at_threshold_share_an_lsh_band(shared, own):
    similarity = Similarity()
    signatures = super_min_hash(
        *make_overlapping_sets(3000, shared, own), similarity.slots
    )
    buckets = band_hashes(signatures, similarity.bands, similarity.band_rows)
    assert (buckets[::2] == buckets[1::2]).any(axis=1).all()


def test_bitmaps_of_any_width_give_tight_lower_bound_on_set_difference():
    elements, _ = make_overlapping_sets(1, shared=0, own=200)
    sizes = list(range(1, 300, 3))
    bitmaps = parity_bitmaps(
        np.concatenate([elements[:size] for size in sizes]), lengths_to_offsets(sizes)
    ).to_pylist()
    for small, large in combinations(map(Outline, sizes, bitmaps), 2):
        difference = large.size - small.size
        assert (
            difference / 2 - 2
            <= small.least_difference(large)
            == large.least_difference(small)
            <= difference
        )
