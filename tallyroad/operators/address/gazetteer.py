"""Match addresses against the gazetteer of official buildings and keep it in sync with the search service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    col,
    count,
    count_distinct,
    desc,
    equal_null,
    explode,
    forall,
    lit,
    split,
    struct,
    when,
)

from tallyroad.functions.address import building_key, lookup_key
from tallyroad.functions.money import null_to_zero
from tallyroad.functions.replies import CANDIDATE_FIELDS
from tallyroad.operators.address.replies import (
    MATCH_COLUMNS,
    MATCHED,
    is_decided,
    explode_candidates,
)
from tallyroad.operators.address.typed import DELIVERY, STREET, count_addresses_per_key
from tallyroad.operators.joins import lookup_join
from tallyroad.operators.ranking import first_per_key
from tallyroad.operators.rows import with_computed_once

BUILDING_FIELDS = tuple(name for name in CANDIDATE_FIELDS if name != "building_code")


def building_sort_order() -> Column:
    """Return a sort key that orders buildings best first: by match rank (nulls last), then by code."""
    return struct(
        col("match_rank").isNull().alias("unranked"), "match_rank", "building_code"
    )


def get_buildings_with_key(gazetteer: DataFrame) -> DataFrame:
    """Drop buildings with null key fields and add ``lookup_key``."""
    return gazetteer.dropna(
        subset=["province", "road", "main_no", "sub_no"]
    ).withColumn("lookup_key", building_key())


def get_best_building_per_key(gazetteer: DataFrame) -> DataFrame:
    """Return the top-ranked building per key. Keys omit the district, so several buildings can share one."""
    return first_per_key(
        get_buildings_with_key(gazetteer), ["lookup_key"], [building_sort_order()]
    )


def match_buildings(
    addresses: DataFrame, gazetteer: DataFrame, how: str = "left"
) -> DataFrame:
    """Add official address, building code and postcode. Unmatched rows get nulls, or are dropped with ``inner``."""
    best_buildings = get_best_building_per_key(gazetteer).select(
        "lookup_key", *MATCH_COLUMNS
    )
    return lookup_join(addresses, best_buildings, ["lookup_key"], how)


def get_building_codes(gazetteer: DataFrame, key_col: str, code_col: str) -> DataFrame:
    """Return each lookup key and its top-ranked building code, using the given column names."""
    return (
        get_best_building_per_key(gazetteer)
        .select("lookup_key", "building_code")
        .toDF(key_col, code_col)
    )


def match_with_district(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Match addresses by lookup key, preferring a building whose district is a token in the address.

    The join key is the lookup key plus a token. Every address also gets an empty-string sentinel
    token, which matches no district and retrieves the key's default building in the same join.
    """
    district_tokens = F.filter(array("district"), lambda district: district != "")
    building_tokens = get_buildings_with_key(gazetteer).withColumn(
        "word", explode(array_append(district_tokens, ""))
    )
    candidate = struct(
        (col("word") == "").alias("is_default"),
        building_sort_order().alias("rank"),
        "zip_code",
    )
    candidates = first_per_key(
        building_tokens, ["lookup_key", "word"], [building_sort_order()]
    )
    address_tokens = addresses.select(
        "address_id",
        "lookup_key",
        explode(array_union(split("addr", " "), array(lit("")))).alias("word"),
    )
    matches = lookup_join(
        address_tokens,
        candidates.select("lookup_key", "word", candidate.alias("choice")),
        ["lookup_key", "word"],
    )
    return (
        matches.groupBy("address_id", "lookup_key")
        .agg(F.min("choice").alias("chosen"), F.max("choice").alias("default"))
        .select(
            "address_id",
            "lookup_key",
            col("default.rank.building_code").alias("default_code"),
            "chosen.rank.building_code",
            "chosen.zip_code",
            (~col("chosen.is_default")).alias("confirmed"),
        )
    )


def find_key_collisions(gazetteer: DataFrame, addresses: DataFrame) -> DataFrame:
    """Find keys shared by multiple buildings, with the number of addresses at risk of a wrong match."""
    collisions = (
        get_buildings_with_key(gazetteer)
        .groupBy("lookup_key")
        .agg(
            count(lit(1)).alias("buildings"),
            count_distinct("district").alias("districts"),
            count_distinct("zip_code").alias("zip_codes"),
            F.min(building_sort_order())["building_code"].alias("best_code"),
        )
        .where(col("buildings") > 1)
    )
    with_counts = collisions.join(
        count_addresses_per_key(addresses), "lookup_key", "left"
    )
    return with_counts.withColumn(
        "addresses", null_to_zero("addresses")
    ).withColumnRenamed("lookup_key", "building_key")


def find_service_mismatches(
    lookup_results: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Find keys where the search service and the gazetteer disagree, and classify each mismatch."""
    service_results = lookup_results.where(is_decided()).select(
        "lookup_key",
        (col("outcome") == MATCHED).alias("service_hit"),
        col("building_code").alias("service_code"),
        col("zip_code").alias("service_zip"),
    )
    gazetteer_results = get_best_building_per_key(gazetteer).select(
        "lookup_key",
        col("building_code").alias("gazetteer_code"),
        col("zip_code").alias("gazetteer_zip"),
    )
    service_hit = col("service_hit")
    gazetteer_hit = col("gazetteer_code").isNotNull()
    mismatch_type = (
        when(service_hit & ~gazetteer_hit, "service_only")
        .when(gazetteer_hit & ~service_hit, "gazetteer_only")
        .when(~equal_null("service_code", "gazetteer_code"), "other_building")
        .when(~equal_null("service_zip", "gazetteer_zip"), "other_zip")
    )
    return (
        service_results.join(gazetteer_results, "lookup_key", "left")
        .select(
            "lookup_key",
            mismatch_type.alias("kind"),
            "service_code",
            "service_zip",
            "gazetteer_code",
            "gazetteer_zip",
        )
        .where(col("kind").isNotNull())
    )


def get_latest_reported_buildings(responses: DataFrame) -> DataFrame:
    """Return the latest complete record for each building in the service responses. District is optional."""
    required_values = array(*(name for name in CANDIDATE_FIELDS if name != "district"))
    complete = explode_candidates(responses).where(
        forall(required_values, lambda value: value != "")
    )
    latest = first_per_key(
        complete, ["building_code"], [desc("fetched_at"), desc("response_id"), "pos"]
    )
    return latest.select("building_code", *BUILDING_FIELDS)


def find_column_conflicts(
    delivery: DataFrame, gazetteer: DataFrame, *extra_cols: str
) -> DataFrame:
    """Find delivery rows whose two address columns have different lookup keys, passing through ``extra_cols``.

    ``blocked_match`` is the most harmful conflict: the general address takes precedence and fails
    to match, although the street address would match.
    """
    keyed = with_computed_once(
        delivery.where(
            DELIVERY.is_eligible
            & STREET.is_eligible
            & (col(DELIVERY.text) != col(STREET.text))
        ),
        addr_key=lookup_key(DELIVERY.text),
        street_key=lookup_key(STREET.text),
    ).select(*DELIVERY.keys, *extra_cols, "addr_key", "street_key")
    conflicts = keyed.where(col("addr_key") != col("street_key"))
    with_addr_code = lookup_join(
        conflicts,
        get_building_codes(gazetteer, "addr_key", "addr_code"),
        ["addr_key"],
        "left",
    )
    street_codes = get_building_codes(gazetteer, "street_key", "street_code")
    with_codes = lookup_join(
        with_addr_code, street_codes, ["street_key"], "left", costly=True
    )
    addr_hit = col("addr_code").isNotNull()
    street_hit = col("street_code").isNotNull()
    conflict_type = (
        when(addr_hit & street_hit, "two_buildings")
        .when(street_hit, "blocked_match")
        .when(addr_hit, "street_misses")
        .otherwise("both_miss")
    )
    return with_codes.select(
        *DELIVERY.keys,
        "addr_key",
        "street_key",
        "addr_code",
        "street_code",
        conflict_type.alias("kind"),
        *extra_cols
    )
