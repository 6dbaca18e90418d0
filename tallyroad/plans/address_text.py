"""Queries for each step of normalizing raw addresses into lookup keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyroad.functions import address
from tallyroad.operators.address import typed
from tallyroad.sources.inputs import Inputs

_ADDRESS_KEYS = ("source", "customer_id", "row_id")


def _load_raw_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Inputs(spark, data_dir)
    return typed.union_raw_addresses(tables.address_book, tables.delivery_address)


_RAW_ADDRESSES_SQL = """
SELECT *, replace(replace(addr, ' -', '-'), '- ', '-') AS cleaned
FROM (
    SELECT 'book' AS source, NULL::VARCHAR AS customer_id, address_id AS row_id, addr, saved_at,
           in_use = 'Y' AS active
    FROM address_book
    UNION ALL SELECT 'delivery', customer_id, seq, addr, saved_at, addr_kind = '0001' FROM delivery_address
    UNION ALL SELECT 'street', customer_id, seq, street_addr, saved_at, addr_kind = '0001' FROM delivery_address)
WHERE addr IS NOT NULL
"""


def present_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null addresses from all three source columns."""
    return _load_raw_addresses(spark, data_dir).select(*_ADDRESS_KEYS, "addr")


PRESENT_ADDRESSES_SQL = (
    f"SELECT source, customer_id, row_id, addr FROM ({_RAW_ADDRESSES_SQL})"
)


def active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return address book entries that are in use and delivery addresses with an eligible `addr_kind`."""
    return (
        _load_raw_addresses(spark, data_dir)
        .where("active")
        .select(*_ADDRESS_KEYS, "addr")
    )


ACTIVE_ADDRESSES_SQL = f"{PRESENT_ADDRESSES_SQL} WHERE active"


def road_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses that match the road address pattern, whether active or not."""
    return (
        _load_raw_addresses(spark, data_dir)
        .where(address.is_road_address("addr"))
        .select(*_ADDRESS_KEYS, "addr")
    )


ROAD_ADDRESSES_SQL = (
    f"{PRESENT_ADDRESSES_SQL} WHERE regexp_matches(addr, '[길로] [0-9]')"
)


def clean_hyphens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the spaces around hyphens in each address."""
    return _load_raw_addresses(spark, data_dir).select(
        *_ADDRESS_KEYS, address.clean_hyphens("addr").alias("cleaned")
    )


CLEAN_HYPHENS_SQL = (
    f"SELECT source, customer_id, row_id, cleaned FROM ({_RAW_ADDRESSES_SQL})"
)


def normalize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's lookup key, key components and eligibility for the address jobs."""
    normalized_df = typed.normalize(_load_raw_addresses(spark, data_dir))
    return normalized_df.select(
        *_ADDRESS_KEYS, "eligible", "province", "road_part", "lookup_key"
    )


NORMALIZED_TEXTS_SQL = rf"""
SELECT *, coalesce(province || ' ' || road_part, cleaned) AS lookup_key
FROM (
    SELECT *,
           coalesce(active AND regexp_matches(addr, '[길로] [0-9]'), false) AS eligible,
           nullif(regexp_extract(cleaned, '[가-힣0-9]+[로|길] [\p{{Nd}}-]+'), '') AS road_part,
           regexp_replace(split_part(cleaned, ' ', 1), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS word,
           coalesce(MAP {address.PROVINCE_ALIASES}[word], word) AS province
    FROM ({_RAW_ADDRESSES_SQL}))
"""
ELIGIBLE_ADDRESSES_SQL = f"SELECT * FROM ({NORMALIZED_TEXTS_SQL}) WHERE eligible"

NORMALIZE_ADDRESSES_SQL = f"""
SELECT source, customer_id, row_id, eligible, province, road_part, lookup_key FROM ({NORMALIZED_TEXTS_SQL})
"""


def extract_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first road name and building number from each address, or null if there is none."""
    road_part = col("road_part")
    return typed.normalize(_load_raw_addresses(spark, data_dir)).select(
        *_ADDRESS_KEYS,
        address.extract_road_name(road_part).alias("road"),
        address.extract_building_number(road_part).alias("number"),
    )


EXTRACT_ROADS_SQL = f"""
SELECT source, customer_id, row_id, split_part(road_part, ' ', 1) AS road, split_part(road_part, ' ', 2) AS number
FROM ({NORMALIZED_TEXTS_SQL})
"""


def expand_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first token of each address, with province abbreviations expanded."""
    return typed.normalize(_load_raw_addresses(spark, data_dir)).select(
        *_ADDRESS_KEYS, "province"
    )


EXPAND_PROVINCES_SQL = (
    f"SELECT source, customer_id, row_id, province FROM ({NORMALIZED_TEXTS_SQL})"
)
