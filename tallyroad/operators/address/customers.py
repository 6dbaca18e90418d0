"""Customer analytics based on standardised delivery addresses.

Inputs come from ``select_preferred_delivery_addresses``; building-level functions expect them to be
matched first. Guest accounts and offices can cause heavy key skew, so these functions avoid
collecting all rows for one customer or building in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    equal_null,
    lit,
    struct,
    translate,
)

from tallyroad.functions.address import unit
from tallyroad.functions.money import null_to_zero
from tallyroad.operators.components import connected_components
from tallyroad.operators.joins import lookup_join
from tallyroad.operators.ordered import (
    running_max,
    running_min,
    running_sum,
    with_sliced_running_aggregates,
    assign_range_slices,
)
from tallyroad.operators.ranking import top_per_group
from tallyroad.operators.rows import with_computed_once
from tallyroad.sources.scratch import materialize


def find_duplicate_addresses(deliveries: DataFrame) -> DataFrame:
    """Find each customer's duplicate addresses, with the latest entry as ``keep_seq``."""
    return (
        deliveries.groupBy(
            "customer_id", "lookup_key", coalesce(unit("addr"), lit("")).alias("unit")
        )
        .agg(
            count(lit(1)).alias("entries"),
            count_distinct("addr").alias("spellings"),
            F.max(struct("saved_at", "seq"))["seq"].alias("keep_seq"),
        )
        .where(col("entries") > 1)
    )


def build_address_history(matched: DataFrame) -> DataFrame:
    """Collapse each customer's consecutive deliveries to a building into validity periods; the last is open-ended."""
    partition_cols = ["customer_id"]
    order_cols = ["saved_at", "seq"]
    entries = with_sliced_running_aggregates(
        assign_range_slices(
            matched.select(*partition_cols, *order_cols, "building_code"),
            partition_cols,
            order_cols,
        ),
        partition_cols,
        order_cols,
        previous=running_max(struct(*order_cols, "building_code"), own_row=False),
        remaining=running_sum(lit(1), ahead=True),
    )
    address_changes = entries.where(
        ~equal_null("building_code", "previous.building_code")
    ).drop("previous")
    periods = with_sliced_running_aggregates(
        materialize(address_changes),
        partition_cols,
        order_cols,
        period_no=running_sum(lit(1)),
        following=running_min(
            struct(*order_cols, "remaining"), ahead=True, own_row=False
        ),
    )
    return periods.select(
        *partition_cols,
        col("period_no").cast("int"),
        "building_code",
        col("saved_at").alias("valid_from"),
        col("following.saved_at").alias("valid_to"),
        (col("remaining") - null_to_zero("following.remaining")).alias("entries"),
    )


def top_buildings_by_postcode(matched: DataFrame, limit: int = 3) -> DataFrame:
    """Return each postcode's top buildings by customer count, with their share of its deliveries."""
    buildings = (
        matched.where(col("zip_code").isNotNull())
        .groupBy(translate("zip_code", "-", "").alias("zip_code"), "building_code")
        .agg(
            count_distinct("customer_id").alias("customers"),
            count(lit(1)).alias("entries"),
        )
    )
    buildings = materialize(buildings)
    totals = buildings.groupBy("zip_code").agg(F.sum("entries").alias("all_entries"))
    top_buildings = top_per_group(
        buildings, ["zip_code"], [desc("customers"), "building_code"], limit
    )
    share = (col("entries") / col("all_entries")).alias("entry_share")
    return top_buildings.join(totals, "zip_code").select(
        "zip_code", "building_code", "place", "customers", "entries", share
    )


def group_households(
    customers: DataFrame, deliveries: DataFrame, max_residents: int = 10
) -> DataFrame:
    """Group customers into households using connected components over shared unit-level addresses.

    Addresses with more than ``max_residents`` customers are treated as offices and create no edges.
    Returns one row per customer; ``household_id`` is the lowest customer ID in the household.
    """
    address_keys = ["lookup_key", "unit"]
    addresses = with_computed_once(deliveries, unit=unit("addr")).select(
        "customer_id", *address_keys
    )
    residents = materialize(addresses.dropna().distinct())
    shared_addresses = (
        residents.groupBy(*address_keys)
        .agg(F.min("customer_id").alias("a"), count(lit(1)).alias("residents"))
        .where(col("residents").between(2, max_residents))
    )
    edges = lookup_join(residents, shared_addresses, address_keys).select(
        "a", col("customer_id").alias("b")
    )
    components = connected_components(edges).toDF("customer_id", "component")
    households = components.groupBy("component").agg(
        F.min("customer_id").alias("household_id"), count(lit(1)).alias("members")
    )
    return (
        customers.select("customer_id")
        .distinct()
        .join(lookup_join(components, households, ["component"]), "customer_id", "left")
        .select(
            "customer_id",
            coalesce("household_id", "customer_id").alias("household_id"),
            coalesce("members", lit(1)).alias("members"),
        )
    )
