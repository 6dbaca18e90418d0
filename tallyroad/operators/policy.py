"""Discount policy lookups: discount group eligibility, channel mappings and rates.

Setup rows are joined without deduplication. Duplicate channel mappings are double counted, and usage
or discounts with no matching setup row are dropped. The audit reports cover both cases.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, lit

from tallyroad.operators.joins import lookup_join
from tallyroad.sources.schemas import SETUP_COLUMNS
from tallyroad.sources.scratch import materialize

CHANNEL_TO_BRAND = "N"
BRAND_TO_CHANNEL = "R"


def get_setup_table(setup: DataFrame, kind: str) -> DataFrame:
    """Extract the table of the given ``kind`` from the unioned setup tables."""
    return setup.where(col("kind") == kind).select(*SETUP_COLUMNS[kind])


def get_channel_brand_map(setup: DataFrame, direction: str) -> DataFrame:
    """Return the channel-brand mappings for the given direction."""
    return (
        get_setup_table(setup, "channel_brand_map")
        .where(col("direction") == direction)
        .drop("direction")
    )


def get_channel_brand_groups(setup: DataFrame) -> DataFrame:
    """Return one row per join path from channel to brand to brand group."""
    channel_brands = get_channel_brand_map(setup, CHANNEL_TO_BRAND).where(
        col("channel").isNotNull()
    )
    return channel_brands.join(get_setup_table(setup, "brand_group_brand"), "brand_id")


def count_policy_paths(setup: DataFrame) -> DataFrame:
    """Count the join paths (``chains``) linking each legal entity, channel and discount group.

    The five setup tables are joined once and materialized, so fact tables join to one small table of known size.
    """
    return materialize(
        get_channel_brand_groups(setup)
        .join(get_setup_table(setup, "group_brand_group"), "brand_group_id")
        .join(get_setup_table(setup, "discount_group"), "group_id")
        .join(get_setup_table(setup, "legal_policy"), "policy_id")
        .groupBy("legal_cd", "channel", "group_id")
        .agg(count(lit(1)).alias("chains"))
    )


def employee_entitlements(employee: DataFrame, policy_paths: DataFrame) -> DataFrame:
    """Return the discount groups charged for each employee and channel, and how many times each is charged."""
    entitlements = lookup_join(
        employee.select("employee_cd", "legal_cd"), policy_paths, ["legal_cd"]
    )
    return entitlements.select("employee_cd", "channel", "group_id", "chains")


def with_channels(discounts: DataFrame, setup: DataFrame) -> DataFrame:
    """Add ``channel`` from the brand-to-channel mapping, returning one row per discount and match."""
    return lookup_join(
        discounts, get_channel_brand_map(setup, BRAND_TO_CHANNEL), ["brand_id"]
    )


def with_rates(discounts: DataFrame, setup: DataFrame) -> DataFrame:
    """Add rates, returning one row per discount and brand group that matches both its brand and discount group."""
    with_brand_groups = lookup_join(
        discounts, get_setup_table(setup, "brand_group_brand"), ["brand_id"]
    )
    eligible_discounts = lookup_join(
        with_brand_groups,
        get_setup_table(setup, "group_brand_group"),
        ["group_id", "brand_group_id"],
    )
    return lookup_join(
        eligible_discounts, get_setup_table(setup, "brand_group"), ["brand_group_id"]
    )


def get_allowed_rates(setup: DataFrame) -> DataFrame:
    """Return the distinct non-null ``rates`` per discount group and eligible brand. The array may be empty."""
    return materialize(
        get_setup_table(setup, "brand_group")
        .join(get_setup_table(setup, "group_brand_group"), "brand_group_id")
        .join(get_setup_table(setup, "brand_group_brand"), "brand_group_id")
        .groupBy("group_id", "brand_id")
        .agg(collect_set("discount_ratio").alias("rates"))
    )
