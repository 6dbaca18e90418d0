"""Text similarity join that uses prefix filtering to avoid comparing all pairs.

Similarity is the Jaccard index of two texts' character bigrams. With bigrams sorted by ascending
frequency, two texts that meet the threshold must share two bigrams in their prefixes, so an
equi-join on those pairs has no false negatives (Wang, Li and Feng, "Can we beat the prefix
filtering?", SIGMOD 2012). Most candidate pairs are then pruned using 64-bit fingerprints, whose
Hamming distance is a lower bound on the number of differing bigrams.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from tallyroad.functions.text import bigrams
from tallyroad.operators.joins import lookup_join
from tallyroad.operators.ranking import first_per_key
from tallyroad.operators.rows import with_computed_once
from tallyroad.sources.scratch import materialize

# Appended to every bigram list so that single-bigram texts can still form a two-element signature.
_END_SENTINEL = -1
_ROUNDING_TOLERANCE = 1e-9


def find_most_similar(
    probes: DataFrame, targets: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``target`` with the highest ``similarity`` at or above the threshold for each ``probe`` text.

    Both inputs must have a single column of distinct texts. The result is exact.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = materialize(_sort_bigrams_by_frequency(probes, targets))
    target_texts = texts.where("is_target")
    (max_target_size,) = target_texts.agg(coalesce(F.max("size"), lit(0))).first()
    probe_texts = texts.where(
        ~col("is_target") & (_min_overlap("size", threshold) <= max_target_size)
    )

    probe_signatures = _generate_signatures(probe_texts, threshold).toDF(
        "first", "second", "p_rest", "p_size", "p_bits", "probe"
    )
    # Targets with the same signature and suffix overlap equally with any probe that first matches on that
    # signature, so keep the shortest, which scores highest. A long street yields a few rows, not one per address.
    target_signatures = first_per_key(
        _generate_signatures(target_texts, threshold),
        ["first", "second", "rest"],
        ["size", "text"],
    )
    target_signatures = target_signatures.toDF(
        "first", "second", "t_rest", "t_size", "t_bits", "target"
    )

    total_size = col("p_size") + col("t_size")
    hamming_distance = bit_count(col("p_bits").bitwiseXOR(col("t_bits")))
    max_overlap = least(
        (total_size - hamming_distance) / 2, size("p_rest") + 1, size("t_rest") + 1
    )
    signature_matches = lookup_join(
        probe_signatures, materialize(target_signatures), ["first", "second"]
    )
    candidates = signature_matches.where(
        max_overlap / (total_size - max_overlap) >= threshold
    )
    scored_pairs = with_computed_once(
        candidates, shared=size(array_intersect("p_rest", "t_rest")) + 1
    ).select(
        "probe",
        "target",
        (col("shared") / (total_size - col("shared"))).alias("similarity"),
    )
    return first_per_key(
        scored_pairs.where(col("similarity") >= threshold),
        ["probe"],
        [desc("similarity"), "target"],
    )


def _min_overlap(size_col: str, threshold: float) -> Column:
    return ceil(col(size_col) * threshold - _ROUNDING_TOLERANCE).cast("int")


def _sort_bigrams_by_frequency(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Sort each text's bigrams by document frequency in the targets. ``unknown`` counts those in no target."""
    texts = probes.toDF("text").withColumn("is_target", lit(False))
    texts = texts.unionByName(targets.toDF("text").withColumn("is_target", lit(True)))
    text_bigrams = materialize(
        texts.select("text", "is_target", explode(bigrams("text")).alias("gram"))
    )
    doc_frequencies = (
        text_bigrams.where("is_target")
        .groupBy("gram")
        .agg(count(lit(1)).alias("targets"))
    )
    sorted_bigrams = sort_array(collect_list(struct("targets", "gram")))["gram"]
    return (
        lookup_join(text_bigrams, materialize(doc_frequencies), ["gram"], "left")
        .groupBy("text", "is_target")
        .agg(
            array_append(sorted_bigrams, lit(_END_SENTINEL).cast("long")).alias(
                "grams"
            ),
            count(lit(1)).cast("int").alias("size"),
            count_if(col("targets").isNull()).cast("int").alias("unknown"),
        )
    )


def _generate_signatures(texts: DataFrame, threshold: float) -> DataFrame:
    """Generate each bigram pair that could be a text's first two shared bigrams, with the suffix in ``rest``."""
    prefix_length = col("size") - _min_overlap("size", threshold) + 2
    return (
        texts.where(col("unknown") + 1 < prefix_length)
        .withColumn(
            "bits",
            expr(
                "aggregate(grams, 0L, (bits, gram) -> bits ^ shiftleft(1L, hash(gram)))"
            ),
        )
        .withColumn("i", explode(sequence(col("unknown") + 1, prefix_length - 1)))
        .withColumn("j", explode(sequence(col("i") + 1, prefix_length)))
        .select(
            element_at("grams", col("i")).alias("first"),
            element_at("grams", col("j")).alias("second"),
            F.slice("grams", col("j") + 1, col("size")).alias("rest"),
            "size",
            "bits",
            "text",
        )
    )
