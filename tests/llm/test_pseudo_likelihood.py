"""Tests for the window network's numerical correctness and pseudo-likelihood scores on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyroad.llm import quality, window_network
from tallyroad.llm.pseudo_likelihood import (
    MaskedModel,
    score_documents,
    train_masked_model,
)
from tallyroad.llm.window_network import NetworkShape, WindowNetwork
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, words
from tests.support import get_physical_plan

TINY_SHAPE = NetworkShape(groups=3, group_size=4, reach=2, embedding=3, hidden=5)
SMALL_SHAPE = NetworkShape(groups=8, group_size=16)


@pytest.fixture
def network():
    return WindowNetwork(
        TINY_SHAPE,
        np.random.default_rng(0).normal(0, 0.7, len(TINY_SHAPE.layers().flat)),
    )


def generate_random_walk_text(rng, length):
    """Generate words by advancing one or two positions at a time through a cyclic 40-word vocabulary."""
    positions = np.cumsum([rng.randrange(40), *rng.choices([1, 2], k=length - 1)])
    return [f"w{position % 40}" for position in positions]


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(0)
    return make_corpus(
        spark, ((n, " ".join(generate_random_walk_text(rng, 100))) for n in range(400))
    )


@pytest.fixture(scope="module")
def model(training):
    return train_masked_model(training, SMALL_SHAPE)


def score_texts(spark, texts, model):
    return sorted(
        score_documents(make_corpus(spark, enumerate(texts)), model).collect()
    )


def test_masked_token_distribution_uses_bidirectional_context_within_document(network):
    def score_center(*tokens, offsets=(0, 7)):
        return network.log_probabilities(np.array(tokens), np.array(offsets))[3]

    assert sum(
        math.exp(score_center(1, 2, 3, token, 5, 6, 7))
        for token in range(TINY_SHAPE.tokens)
    ) == pytest.approx(1)
    baseline = pytest.approx(score_center(1, 2, 3, 4, 5, 6, 7))
    assert score_center(9, 2, 3, 4, 5, 6, 9) == baseline
    assert (
        score_center(1, 9, 3, 4, 5, 6, 7) != baseline
        and score_center(1, 2, 3, 4, 5, 9, 7) != baseline
    )
    boundary_score = pytest.approx(score_center(1, 2, 3, 4, 5, 6, 7, offsets=(0, 4, 7)))
    assert score_center(1, 2, 3, 4, 9, 9, 9, offsets=(0, 4, 7)) == boundary_score


def test_gradient_matches_finite_differences(network):
    padded, positions = network._padded(
        np.array([0, 1, 3, 3, 4, 9, 11]), np.array([0, 3, 7])
    )

    def forward(weights):
        return window_network._ForwardPass(
            TINY_SHAPE, TINY_SHAPE.layers(weights), padded, positions
        )

    gradient = TINY_SHAPE.layers(np.ones_like(network.weights))
    forward(network.weights).gradient(gradient)
    losses = [
        -forward(network.weights + delta).log_probabilities().sum()
        for delta in np.eye(len(network.weights)) * 1e-6
    ]
    assert gradient.flat == pytest.approx(
        (losses + forward(network.weights).log_probabilities().sum()) / 1e-6, abs=1e-4
    )


def test_large_weights_do_not_overflow(network):
    scaled_network = WindowNetwork(
        TINY_SHAPE, (network.weights * 500).astype(np.float32)
    )
    assert np.isfinite(
        scaled_network.log_probabilities(np.arange(12), np.array([0, 12]))
    ).all()


def test_held_out_text_scores_higher_than_shuffled_reversed_and_unknown_words(
    spark, training, model
):
    rng = random.Random(1)
    held_out = generate_random_walk_text(rng, 300)
    # All texts except the first are deliberately corrupted.
    texts = [
        held_out,
        rng.sample(held_out, 300),
        held_out[::-1],
        [f"{word}###" for word in held_out],
    ]
    original, shuffled, reverse, unknown = (
        row.mean_log_prob for row in score_texts(spark, map(" ".join, texts), model)
    )
    (unigram_baseline,) = score_texts(
        spark, [" ".join(held_out)], train_masked_model(training, SMALL_SHAPE, epochs=0)
    )
    assert unigram_baseline.pseudo_perplexity == pytest.approx(40, rel=0.05)
    assert math.exp(-original) < 3
    assert unknown < min(shuffled, reverse) <= max(shuffled, reverse) < original - 1


def test_score_covers_full_text_and_is_independent_of_other_rows(spark, model):
    long_text = " ".join(generate_random_walk_text(random.Random(2), 100_000))
    texts = [*EDGE_CASE_TEXTS, long_text, f"{long_text} stray"]
    batch_scores = score_texts(spark, texts, MaskedModel.from_bytes(model.to_bytes()))
    assert [row.n_tokens for row in batch_scores] == [
        len((text or "").encode().split()) for text in texts
    ]
    assert [row[2:] for row in batch_scores[:3]] == [(0, 0, None, None, None)] * 3
    assert all(-math.inf < row.log_likelihood < 0 for row in batch_scores[3:])
    assert batch_scores[-1].log_likelihood < batch_scores[-2].log_likelihood - 10
    assert score_texts(spark, [long_text], model)[0].log_likelihood == pytest.approx(
        batch_scores[-2].log_likelihood
    )


def test_scores_match_per_word_reference_formula(spark):
    rng = random.Random(3)
    texts = [words(rng, rng.randrange(80), vocabulary=900) for _ in range(60)]
    model = train_masked_model(
        make_corpus(spark, enumerate(map(" ".join, texts[:40]))), SMALL_SHAPE
    )
    # All generated words have the same word shape.
    rare_counts = Counter(
        word for text in texts[:40] for word in text if word not in model.words.frequent
    )
    char_counts = Counter("".join(f"{word} " for word in rare_counts))

    def log_prob_given_token(word):
        if word in model.words.frequent:
            return 0
        spelling_prob = math.prod(
            (char_counts[char] + 1) / (char_counts.total() + 257) for char in f"{word} "
        )
        return math.log(
            (max(rare_counts[word] - 1, 0) + (len(rare_counts) + 1) * spelling_prob)
            / (rare_counts.total() + 1)
        )

    def compute_log_likelihood(text):
        tokens = model.words.token_ids(pa.array(text, pa.string()))
        return model.network.log_probabilities(
            tokens, np.array([0, len(text)])
        ).sum() + sum(map(log_prob_given_token, text))

    actual = [
        row.log_likelihood for row in score_texts(spark, map(" ".join, texts), model)
    ]
    assert actual == pytest.approx(list(map(compute_log_likelihood, texts)), rel=1e-5)


def test_model_covers_all_recurring_words_despite_small_network_vocabulary(
    spark, tmp_path
):
    known, unknown = (
        " ".join(f"w{n}" for n in range(start, 30_000, 2)) for start in (10_000, 10_001)
    )
    docs = make_corpus(spark, enumerate([known] * 6))
    model = train_masked_model(
        docs, SMALL_SHAPE, epochs=0, lexicon_dir=str(tmp_path / "lexicon")
    )
    assert (
        spark.read.parquet(model.lexicon_dir).count() + len(model.words.frequent)
        == 10_000
    )
    seen, unseen = score_texts(
        spark, [known, unknown], MaskedModel.from_bytes(model.to_bytes())
    )
    assert (
        10_000 < seen.pseudo_perplexity < 13_000
        and unseen.pseudo_perplexity > 100 * seen.pseudo_perplexity
    )
    assert "Broadcast" not in get_physical_plan(score_documents(docs, model))


def test_model_trained_on_clean_documents_gives_low_quality_ones_higher_bits_per_byte(
    spark, data_root
):
    docs, labels = (
        spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
        for name in ("documents", "labels")
    )
    clean_docs = quality.drop_low_quality_documents(
        docs.join(labels, "doc_id", "left_anti"), quality.learn_rules(docs, labels)
    )
    model = train_masked_model(clean_docs)
    rows = score_documents(docs, model).join(labels, "doc_id").dropna().collect()
    high_quality_bpb, low_quality_bpb = (
        np.array([row.bits_per_byte for row in rows if row.quality == label])
        for label in (1, 0)
    )
    assert (high_quality_bpb[:, None] < low_quality_bpb).mean() > 0.85
