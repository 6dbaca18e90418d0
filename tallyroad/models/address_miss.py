"""Predict the probability that an entered address will fail to match, so the customer can be warned while typing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    equal_null,
    log1p,
    regexp_replace,
    substring_index,
)

from tallyroad.functions import address
from tallyroad.functions.money import null_to_zero
from tallyroad.models.risk import RiskModel
from tallyroad.operators.address.lookup import Lookup
from tallyroad.operators.address.replies import MATCHED, is_decided

ADDRESS_MISS = RiskModel(
    name="address_miss",
    keys=("source", "customer_id", "row_id"),
    label="missed",
    related_by="owner",
    traits=("whole_key", "typed_province", "typed_road", "number_shape"),
    measures=("log_number", "spaced_oddly"),
    prior_rows=0.5,
)


def add_text_features(normalized: DataFrame) -> DataFrame:
    """Add the model's categorical and numeric features to normalized addresses, using only the address text."""
    building_number = address.extract_building_number("road_part")
    respaced_road_part = address.road_part(
        address.clean_hyphens(address.respace("addr"))
    )
    return normalized.withColumns(
        {
            "whole_key": array("lookup_key"),
            "typed_province": array("province"),
            "typed_road": array(address.extract_road_name("road_part")),
            "number_shape": array(
                regexp_replace(
                    regexp_replace(building_number, "[^0-9-]", "x"), "[0-9]", "9"
                )
            ),
            "log_number": log1p(
                null_to_zero(
                    address.parse_main_number(substring_index(building_number, "-", 1))
                )
            ),
            "spaced_oddly": ~equal_null("road_part", respaced_road_part),
        }
    )


def build_miss_examples(eligible: DataFrame, lookup: Lookup) -> DataFrame:
    """Return the features and ``missed`` label for each address whose lookup has a definitive outcome."""
    examples = add_text_features(
        lookup.precomputed().resolve(eligible).where(is_decided())
    )
    return examples.select(
        *ADDRESS_MISS.keys,
        *ADDRESS_MISS.traits,
        *ADDRESS_MISS.measures,
        "saved_at",
        (col("outcome") != MATCHED).alias("missed"),
        coalesce("customer_id", col("row_id").cast("string")).alias("owner"),
    )
