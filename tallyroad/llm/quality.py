"""Document quality filtering with two fixed base checks and a decision list learned from labelled documents.

Text statistics are counted in a single pass. Ratios, base checks and learned rules are Spark expressions
over those counts, so evaluating a corpus requires no shuffle.
"""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, xxhash64

from tallyroad.llm import corpus
from tallyroad.llm.arrays import (
    to_byte_buffer,
    lengths_to_segment_ids,
    python_values,
    concat_ranges,
    segment_sums,
)
from tallyroad.llm.decision_lists import DecisionList, learn_decision_list
from tallyroad.llm.tasks import map_column_slices
from tallyroad.llm.words import STOP_WORDS, Words
from tallyroad.operators.rows import unique_column_name

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_LABELLED_ROWS = 50_000

_ASCII_SPACE = string.whitespace.encode()
_BYTE_CLASSES = {
    # Exclude UTF-8 continuation bytes so that each code point is counted once.
    "word_chars": bytes(
        byte for byte in range(256) if byte not in _ASCII_SPACE and byte & 0xC0 != 0x80
    ),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
_WORD_COUNTS = (
    "n_words",
    "n_distinct_words",
    "n_top_word",
    "n_stop_words",
    "n_repeat_words",
)
COUNTS = (*_WORD_COUNTS, *_BYTE_CLASSES, "n_lines", "n_dup_lines")


def compute_text_counts() -> Column:
    """Return a struct of :data:`COUNTS` for the ``text`` column. All counts are zero for a text with no words.

    ``n_repeat_words`` counts words covered by trigrams that occur more than once. ``n_lines`` counts
    non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    """
    return map_column_slices(
        corpus.sanitize_text(),
        _count_batch,
        f"struct<{', '.join(f'{name}:bigint' for name in COUNTS)}>",
    )


def compute_features(counts: Column) -> dict[str, Column]:
    """Return the feature columns available to rules, keyed by name. Ratios with a zero denominator are zero."""

    def safe_ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    return {
        "n_words": counts["n_words"].cast("double"),
        "mean_word_length": safe_ratio("word_chars", "n_words"),
        "words_per_line": safe_ratio("n_words", "n_lines"),
        "symbol_share": safe_ratio("n_symbols", "word_chars"),
        "punctuation_share": safe_ratio("n_punctuation", "word_chars"),
        "capital_share": safe_ratio("n_capitals", "word_chars"),
        "digit_share": safe_ratio("n_digits", "word_chars"),
        "stop_word_share": safe_ratio("n_stop_words", "n_words"),
        "distinct_word_share": safe_ratio("n_distinct_words", "n_words"),
        "top_word_share": safe_ratio("n_top_word", "n_words"),
        "repeat_word_share": safe_ratio("n_repeat_words", "n_words"),
        "duplicate_line_share": safe_ratio("n_dup_lines", "n_lines"),
    }


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED_ROWS
) -> DecisionList:
    """Learn a decision list that rejects low-quality documents (``quality`` label 0 rather than 1).

    Trains on at most ``max_rows`` labelled documents, sampled by a hash of their IDs. Null labels, null
    IDs and IDs with conflicting labels are ignored. If there are no labels, no rules are learned.
    """
    valid_labels_df = labels.select(
        corpus.doc_id(), (col("quality").cast("int") == 0).alias("poor")
    ).dropna()
    label_bounds_df = valid_labels_df.groupBy("doc_id").agg(
        F.min("poor").alias("poor"), F.max("poor").alias("ever_poor")
    )
    sampled_labels_df = (
        label_bounds_df.where(col("poor") == col("ever_poor"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled_df = (
        corpus.texts(docs)
        .join(broadcast(sampled_labels_df), "doc_id")
        .withColumn("counts", compute_text_counts())
    )
    features = compute_features(col("counts"))
    features_df = labelled_df.select(
        "doc_id", "poor", *(column.alias(name) for name, column in features.items())
    ).distinct()
    training_table = (
        features_df.orderBy(xxhash64("doc_id"), *features).limit(max_rows).toArrow()
    )
    return learn_decision_list(
        {name: training_table[name].to_numpy() for name in features},
        training_table["poor"].to_numpy(),
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Evaluate each document against the base checks and the learned rules.

    Returns ``doc_id``, the :data:`COUNTS`, ``base_failed``, the first matching ``rule`` (or null), and ``kept``.
    A document fails the base checks if it has fewer than 50 words or more than half of them are repeated.
    """
    counts = col("counts")
    return docs.select(corpus.doc_id(), compute_text_counts().alias("counts")).select(
        "doc_id",
        "counts.*",
        _fails_base_checks(counts).alias("base_failed"),
        rules.first_match(compute_features(counts)).alias("rule"),
        _passes_quality_checks(counts, rules).alias("kept"),
    )


def drop_low_quality_documents(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`evaluate_quality` marks as ``kept``."""
    counts_col = unique_column_name("_counts", docs)
    return (
        docs.withColumn(counts_col, compute_text_counts())
        .where(_passes_quality_checks(col(counts_col), rules))
        .drop(counts_col)
    )


def _fails_base_checks(counts: Column) -> Column:
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def _passes_quality_checks(counts: Column, rules: DecisionList) -> Column:
    return (
        ~_fails_base_checks(counts)
        & rules.first_match(compute_features(counts)).isNull()
    )


def _count_batch(texts: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    histograms = np.array(
        [
            np.bincount(text_bytes, minlength=256)
            for text_bytes in np.split(data, offsets[1:-1])
        ]
    )
    byte_class_counts = [
        histograms[:, list(class_bytes)].sum(axis=1)
        for class_bytes in _BYTE_CLASSES.values()
    ]
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in python_values(texts.cast("binary"))
    ]
    line_counts = [len(lines) for lines in lines_per_text], [
        len(lines) - len(set(lines)) for lines in lines_per_text
    ]
    columns = (*_count_words(Words.of(texts)), *byte_class_counts, *line_counts)
    return pa.StructArray.from_arrays(
        [pa.array(column, pa.int64()) for column in columns], COUNTS
    )


def _count_words(words: Words) -> tuple[np.ndarray, ...]:
    """Compute word statistics for each text. N-grams are factorized rather than hashed to avoid collisions."""
    vocab_size = max(len(words.vocabulary), 1)
    num_texts = len(words.counts)
    unigram_ids, unigram_keys = pd.factorize(
        lengths_to_segment_ids(words.counts) * vocab_size + words.ids
    )
    ngram_counts = np.bincount(unigram_ids)
    top_word_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(top_word_counts, unigram_keys // vocab_size, ngram_counts)

    # An n-gram can repeat only if its prefix does, so each step prunes the candidates.
    starts = concat_ranges(words.offsets[:-1], np.maximum(words.counts - 2, 0))
    prefix_ids = unigram_ids[starts]
    for position in (1, 2):
        has_repeated_prefix = ngram_counts[prefix_ids] > 1
        starts = starts[has_repeated_prefix]
        prefix_ids = pd.factorize(
            prefix_ids[has_repeated_prefix] * vocab_size + words.ids[starts + position]
        )[0]
        ngram_counts = np.bincount(prefix_ids)
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[starts[ngram_counts[prefix_ids] > 1, None] + np.arange(3)] = True

    normalized_vocab = pc.utf8_lower(
        pc.ascii_trim(words.vocabulary, string.punctuation)
    )
    is_stop_word = pc.is_in(
        normalized_vocab, pa.array(STOP_WORDS, normalized_vocab.type)
    ).to_numpy(zero_copy_only=False)
    return (
        words.counts,
        np.bincount(unigram_keys // vocab_size, minlength=num_texts),
        top_word_counts,
        segment_sums(is_stop_word[words.ids], words.offsets),
        segment_sums(is_repeated, words.offsets),
    )
