"""Tests that text metrics match brute force and that learned rules generalize to held-out rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, isnull

from tallyroad.llm import quality, queries
from tallyroad.llm.decision_lists import DecisionList, Threshold, learn_decision_list
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, generate_prose, words
from tests.support import to_multiset, get_physical_plan

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_top_word",
)


def brute_force_metrics(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    tokens = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols, n_top_word = len(re.findall("[#*$%&|<>]", text)), max(
        Counter(tokens).values(), default=0
    )
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(set(tokens)),
        n_top_word,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "c ", "é#", "<🎁> ", "\n", "\n", "\r", "\xa0"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c",
        *("".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(200)),
    ]
    report = quality.evaluate_quality(
        make_corpus(spark, enumerate(texts)), DecisionList()
    )
    assert to_multiset(report, "doc_id", *BASE_METRIC_COLUMNS) == to_multiset(
        (n, *brute_force_metrics(text or "")) for n, text in enumerate(texts)
    )


def test_base_checks_at_threshold_boundaries(spark):
    tokens = words(random.Random(0), 100)
    texts = [
        tokens[:49],
        tokens[:50],
        tokens[:25] + tokens[:75],
        tokens[:25] + tokens[:74],
    ]
    report = quality.evaluate_quality(
        make_corpus(spark, enumerate(map(" ".join, texts))), DecisionList()
    )
    expected = [(0, True, False), (1, False, True), (2, False, True), (3, True, False)]
    assert to_multiset(report, "doc_id", "base_failed", "kept") == to_multiset(expected)


def test_recovers_conjunction_and_second_rule_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = {name: rng.random(8000) for name in "xyzw"}
    true_labels = (features["x"] > 0.6) & (features["y"] <= 0.4) | (features["z"] > 0.9)
    learned = learn_decision_list(features, true_labels ^ (rng.random(8000) < 0.05))
    conditions = {
        frozenset((t.feature, t.comparison, round(t.limit, 1)) for t in rule)
        for rule in learned.rules
    }
    assert conditions == {
        frozenset({("x", ">", 0.6), ("y", "<=", 0.4)}),
        frozenset({("z", ">", 0.9)}),
    }
    assert DecisionList.from_json(learned.to_json()) == learned


@pytest.mark.parametrize("flagged_share", [0, 0.1, 1])
def test_learns_no_rules_when_labels_are_independent_of_features(flagged_share):
    rng = np.random.default_rng(1)
    features = {
        "x": rng.random(3000),
        "y": rng.random(3000),
        "constant": np.zeros(3000),
    }
    assert (
        learn_decision_list(features, rng.random(3000) < flagged_share)
        == DecisionList()
    )


def test_reports_first_matching_rule(spark):
    rules = DecisionList(
        (
            (Threshold("x", ">", 1.5), Threshold("x", "<=", 2.0)),
            (Threshold("x", ">", 0.5),),
        )
    )
    matched_rules = [
        rule
        for (rule,) in spark.range(4)
        .select(rules.first_match({"x": col("id")}))
        .collect()
    ]
    assert matched_rules == [None, "x > 0.5", "x > 1.5 and x <= 2.0", "x > 0.5"]


def test_training_ignores_invalid_labels_and_filter_computes_metrics_once(spark):
    rng = random.Random(2)
    rows = [
        (n, generate_prose(rng, 80).replace(" ", "### " if n % 4 == 0 else " "))
        for n in range(200)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(100)] * 2 + [
        (None, 0),
        (101, None),
        (102, 0),
        (102, 1),
        (999, 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    rules = quality.learn_rules(
        docs, spark.createDataFrame(labels, "doc_id bigint, quality int"), max_rows=80
    )
    filtered = quality.drop_low_quality_documents(docs, rules)
    assert get_physical_plan(filtered).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered)
    assert to_multiset(filtered) == to_multiset(row for row in rows if row[0] % 4)


def test_learned_rules_generalize_to_held_out_labels(spark, data_root):
    docs, labels = (
        queries.read_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    rules = quality.learn_rules(docs, labels.where("doc_id % 2 = 0"))
    held_out = quality.evaluate_quality(docs, rules).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = to_multiset(held_out.select(isnull("rule"), col("quality") == 1))
    assert (
        confusion_matrix[True, True] + confusion_matrix[False, False]
        > 0.95 * confusion_matrix.total()
    )
    assert confusion_matrix[False, True] < 0.01 * confusion_matrix[True, True]
    assert len(rules.rules) <= 8
