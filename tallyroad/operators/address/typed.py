"""Filter raw, customer-entered addresses for eligibility and derive their lookup keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tallyroad.functions import address
from tallyroad.operators.joins import filter_new_keys
from tallyroad.operators.ordered import running_sum, with_running_aggregates
from tallyroad.operators.rows import with_computed_once

PAGE_SIZE = 1000


@dataclass(frozen=True)
class AddressSource:
    """An address column in a source table, with its primary key, active flag and province aliases."""

    name: str
    keys: tuple[str, ...]
    text: str
    flag: str
    active_value: str
    aliases: Mapping[str, str] = field(
        default_factory=address.PROVINCE_ALIASES.copy, compare=False
    )

    @property
    def is_active(self) -> Column:
        """Whether the row is flagged for processing."""
        return col(self.flag) == self.active_value

    @property
    def is_eligible(self) -> Column:
        """Whether the row is active and its raw text is a road address."""
        return self.is_active & address.is_road_address(self.text)


BOOK = AddressSource("book", ("address_id",), "addr", "in_use", "Y")
DELIVERY = AddressSource(
    "delivery", ("customer_id", "seq"), "addr", "addr_kind", "0001"
)
STREET = AddressSource(
    "street", ("customer_id", "seq"), "street_addr", "addr_kind", "0001"
)


def get_eligible_addresses(df: DataFrame, source: AddressSource) -> DataFrame:
    """Return the eligible rows of one source, with the raw text in ``addr`` and its ``lookup_key``."""
    eligible = df.where(source.is_eligible).select(
        *source.keys,
        lit(source.name).alias("source"),
        col(source.text).alias("addr"),
        "saved_at",
    )
    return with_computed_once(
        eligible, lookup_key=address.lookup_key("addr", source.aliases)
    )


def select_preferred_delivery_addresses(delivery: DataFrame) -> DataFrame:
    """Select one address per delivery row: the general column if it is eligible, otherwise the street column.

    Selection happens before any lookup, so an unmatched general address does not fall back to the street column.
    """
    is_general_eligible = DELIVERY.is_eligible
    preferred = delivery.where(is_general_eligible | STREET.is_eligible).select(
        *DELIVERY.keys,
        when(is_general_eligible, DELIVERY.name).otherwise(STREET.name).alias("source"),
        when(is_general_eligible, col(DELIVERY.text))
        .otherwise(col(STREET.text))
        .alias("addr"),
        "saved_at",
    )
    return with_computed_once(preferred, lookup_key=address.lookup_key("addr"))


def union_raw_addresses(book: DataFrame, delivery: DataFrame) -> DataFrame:
    """Union the non-null addresses from all three sources, keyed by ``source``, ``customer_id`` and ``row_id``."""

    def unpivot_addresses(*sources: AddressSource) -> Column:
        structs = (
            struct(
                lit(source.name).alias("source"),
                col(source.text).alias("addr"),
                source.is_active.alias("active"),
            )
            for source in sources
        )
        return inline(array(*structs))

    null_customer_id = lit(None).cast("string").alias("customer_id")
    book_addresses = book.select(
        null_customer_id,
        col("address_id").alias("row_id"),
        "saved_at",
        unpivot_addresses(BOOK),
    )
    delivery_addresses = delivery.select(
        "customer_id",
        col("seq").alias("row_id"),
        "saved_at",
        unpivot_addresses(DELIVERY, STREET),
    )
    return book_addresses.unionByName(delivery_addresses).where(col("addr").isNotNull())


def normalize(
    raw_addresses: DataFrame, aliases: Mapping[str, str] = address.PROVINCE_ALIASES
) -> DataFrame:
    """Add ``eligible``, ``province``, ``road_part`` and ``lookup_key`` to the output of :func:`union_raw_addresses`."""
    cleaned = address.clean_hyphens("addr")
    return (
        with_computed_once(
            raw_addresses,
            province=address.province(cleaned, aliases),
            road_part=address.road_part(cleaned),
        )
        .withColumn(
            "eligible",
            coalesce(col("active") & address.is_road_address("addr"), lit(False)),
        )
        .withColumn(
            "lookup_key", address.build_lookup_key("province", "road_part", cleaned)
        )
    )


def get_all_eligible_addresses(book: DataFrame, delivery: DataFrame) -> DataFrame:
    """Return eligible, normalized addresses from all three sources. Active-flag filters are applied at the scans."""
    raw_addresses = union_raw_addresses(
        book.where(BOOK.is_active), delivery.where(DELIVERY.is_active)
    )
    return normalize(raw_addresses.where(address.is_road_address("addr")))


def count_addresses_per_key(addresses: DataFrame, *extra_keys: str) -> DataFrame:
    """Count ``addresses`` per lookup key. Joining these counts instead of the raw rows avoids skew."""
    return addresses.groupBy("lookup_key", *extra_keys).agg(
        count(lit(1)).alias("addresses")
    )


def pending(addresses: DataFrame, results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return addresses whose key has no result yet. Stored misses count as results, and edits are not detected."""
    return filter_new_keys(addresses, results, keys)


def count_backlog(backlog: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Count the ``pending`` rows and the ``pages`` to plan for (the number of full pages plus one)."""
    counts = backlog.agg(count(lit(1)).alias("pending"))
    return counts.withColumn("pages", expr(f"pending div {page_size:d} + 1"))


def get_first_page(
    backlog: DataFrame, keys: Sequence[str], page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the first page in key order, for a trial run that must stay within a quota."""
    return backlog.orderBy(*keys).limit(page_size)


def paginate(
    backlog: DataFrame, keys: Sequence[str], page_size: int = PAGE_SIZE
) -> DataFrame:
    """Add each row's ``page_no`` and position within the page (``place``), both one-based and in key order."""
    numbered = with_running_aggregates(backlog, [], keys, position=running_sum(lit(1)))
    return numbered.select(
        *backlog.columns,
        expr(f"(position - 1) div {page_size:d} + 1").alias("page_no"),
        ((col("position") - 1) % page_size + 1).cast("int").alias("place"),
    )
