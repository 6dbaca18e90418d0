"""Predict the intended building for an unmatched address.

Each address yields several *match keys* (the ``clue`` column), each a combination of address parts
that tolerates one kind of error: the road and number without the province, the district and a road
within one edit, and so on. Every match key maps to one building, from either the gazetteer or the
labelled examples, along with that building's share of the key's occurrences. A logistic regression
learns a weight for each kind of key. The work per address is therefore bounded by its number of
match keys, regardless of how many buildings are on its road.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    equal_null,
    explode,
    inline,
    lit,
    pmod,
    regexp_extract,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyroad.functions import address
from tallyroad.functions.money import null_to_zero
from tallyroad.functions.text import edit_patterns, empty_to_null
from tallyroad.models.logistic import (
    WEIGHT_COLUMNS,
    fit_logistic_regression,
    probability,
)
from tallyroad.models.quality import save_model_metrics
from tallyroad.operators.address.gazetteer import (
    get_building_codes,
    find_column_conflicts,
    get_buildings_with_key,
)
from tallyroad.operators.address.typed import DELIVERY
from tallyroad.operators.joins import lookup_join
from tallyroad.operators.ranking import first_per_key
from tallyroad.sources.scratch import materialize
from tallyroad.sources.store import Store, Table

MODEL_NAME = "address_matcher"
MATCH_KEYS = Table(
    f"{MODEL_NAME}_clue",
    {"clue": "bigint", "building_code": "string", "share": "double"},
)
WEIGHTS = Table(f"{MODEL_NAME}_weight", WEIGHT_COLUMNS)

# The address parts that make up each kind of match key. "near_road" allows one edit in the road name.
_GAZETTEER_MATCH_KEYS = {
    "in_province": ("province", "road", "main_no", "sub_no"),
    "in_district": ("district", "road", "main_no", "sub_no"),
    "anywhere": ("road", "main_no", "sub_no"),
    "road_slip": ("district", "near_road", "main_no", "sub_no"),
    "other_sub": ("district", "road", "main_no"),
    "road_slip_other_sub": ("district", "near_road", "main_no"),
    "other_main": ("district", "road", "sub_no"),
}
_LEARNED_MATCH_KEYS = {
    "same_mistake": ("road", "main_no", "sub_no"),
    "same_door": ("district", "road", "unit"),
    "usual_on_road": ("road",),
}
_MATCH_KEY_KINDS = [*_GAZETTEER_MATCH_KEYS, *_LEARNED_MATCH_KEYS]
_NUM_FOLDS = 5
_UNSEEN_FOLD = -1
_ADDRESS_PATTERN = r"(?<!\S)(?:(\S+) )?(\S+[로길]) ([0-9]+)(?:-([0-9]+))?"


def build_matcher_examples(delivery: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return delivery rows whose general address fails to match but whose street address gives the ``true_code``."""
    blocked_matches = find_column_conflicts(
        delivery, gazetteer, "addr", "saved_at"
    ).where(col("kind") == "blocked_match")
    return blocked_matches.select(
        *DELIVERY.keys, "addr", "saved_at", col("street_code").alias("true_code")
    )


def fit_matcher(examples: DataFrame, gazetteer: DataFrame, store: Store) -> None:
    """Train on addresses labelled with a ``true_code``, and store the match key index and per-kind weights.

    To avoid target leakage when fitting the weights, each example uses only out-of-fold learned keys.
    """
    examples_with_fold = _with_address_parts(examples).withColumn(
        "fold", pmod(F.hash(*DELIVERY.keys), lit(_NUM_FOLDS))
    )
    other_folds = explode(
        array_remove(sequence(lit(_UNSEEN_FOLD), lit(_NUM_FOLDS - 1)), col("fold"))
    )
    learned_keys = examples_with_fold.withColumn("fold", other_folds).select(
        col("true_code").alias("building_code"),
        inline(_build_match_keys(_LEARNED_MATCH_KEYS, "fold")),
    )
    building_addresses = get_buildings_with_key(gazetteer).select(
        "lookup_key", "province", "district", "road", "main_no", "sub_no"
    )
    gazetteer_keys = (
        building_addresses.distinct()
        .join(
            get_building_codes(gazetteer, "lookup_key", "building_code"), "lookup_key"
        )
        .select("building_code", inline(_build_match_keys(_GAZETTEER_MATCH_KEYS)))
    )
    match_index = (
        gazetteer_keys.unionByName(learned_keys)
        .groupBy("clue", "building_code")
        .count()
        .groupBy("clue")
        .agg(
            F.min(struct(-col("count"), "building_code"))["building_code"].alias(
                "building_code"
            ),
            (F.max("count") / (F.sum("count") + 1)).alias("share"),
        )
    )
    with store.release() as release:
        release.replace(MATCH_KEYS, match_index)
        candidates = _generate_candidates(
            examples_with_fold, release.read(MATCH_KEYS), [*DELIVERY.keys, "true_code"]
        )
        labelled = candidates.withColumn(
            "right", col("building_code") == col("true_code")
        )
        release.replace(
            WEIGHTS, fit_logistic_regression(labelled, _MATCH_KEY_KINDS, "right")
        )


def predict_buildings(df: DataFrame, store: Store) -> DataFrame:
    """Add the stored model's ``predicted_code`` and ``confidence`` for ``addr``; null and 0 if there is no candidate."""
    snapshot = store.snapshot()
    addresses = _with_address_parts(df.select("addr").distinct()).withColumn(
        "fold", lit(_UNSEEN_FOLD)
    )
    scored = _generate_candidates(
        addresses, snapshot.read(MATCH_KEYS), ["addr"]
    ).select(
        "addr",
        col("building_code").alias("predicted_code"),
        probability(snapshot.read(WEIGHTS)).alias("confidence"),
    )
    predictions = materialize(
        first_per_key(scored, ["addr"], [desc("confidence"), "predicted_code"])
    )
    return lookup_join(df, predictions, ["addr"], "left").fillna({"confidence": 0.0})


def validate_matcher(held_out: DataFrame, store: Store) -> DataFrame:
    """Evaluate the model on held-out examples, save its accuracy metrics, and return the predictions."""
    predictions = predict_buildings(held_out, store)
    metrics = predictions.agg(
        count("true_code").alias("rows"),
        avg(equal_null("predicted_code", "true_code").cast("double")).alias("accuracy"),
        avg("confidence").alias("mean_confidence"),
    )
    save_model_metrics(store, MODEL_NAME, metrics.first().asDict())
    return predictions


def _with_address_parts(df: DataFrame) -> DataFrame:
    """Parse ``addr`` leniently: spacing is repaired, and a road name may contain any character."""

    def extract_part(group: int) -> Column:
        return empty_to_null(regexp_extract("repaired", _ADDRESS_PATTERN, group))

    return df.withColumn(
        "repaired", address.clean_hyphens(address.respace("addr"))
    ).withColumns(
        {
            "province": address.province("repaired"),
            "district": extract_part(1),
            "road": extract_part(2),
            "main_no": extract_part(3),
            "sub_no": coalesce(extract_part(4), lit("0")),
            "unit": address.unit("repaired"),
        }
    )


def _build_match_keys(
    parts_by_kind: Mapping[str, Sequence[str]], *scope_cols: str
) -> Column:
    """Build an array of ``kind`` and hashed match key (``clue``) structs, skipping kinds with a null part."""

    def build_keys_for_kind(kind: str, parts: Sequence[str]) -> Column:
        exact_parts = [name for name in parts if name != "near_road"]
        variants = edit_patterns("road") if "near_road" in parts else lit([""])
        key_hashes = transform(
            variants,
            lambda variant: xxhash64(lit(kind), variant, *exact_parts, *scope_cols),
        )
        key_structs = transform(
            key_hashes,
            lambda key_hash: struct(lit(kind).alias("kind"), key_hash.alias("clue")),
        )
        return when(concat("road", *exact_parts).isNotNull(), key_structs).otherwise(
            array()
        )

    return concat(
        *(build_keys_for_kind(kind, parts) for kind, parts in parts_by_kind.items())
    )


def _generate_candidates(
    addresses: DataFrame, match_index: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per address and candidate building, with a feature column for each kind of match key."""
    match_keys = addresses.select(
        *keys,
        inline(
            concat(
                _build_match_keys(_GAZETTEER_MATCH_KEYS),
                _build_match_keys(_LEARNED_MATCH_KEYS, "fold"),
            )
        ),
    )
    features = (
        null_to_zero(F.max(when(col("kind") == kind, col("share")))).alias(kind)
        for kind in _MATCH_KEY_KINDS
    )
    return (
        lookup_join(match_keys, match_index, ["clue"])
        .groupBy(*keys, "building_code")
        .agg(*features)
    )
