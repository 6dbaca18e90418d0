"""Customer analytics queries based on delivery addresses."""

from pyspark.sql import DataFrame, SparkSession

from tallyroad.operators.address import customers
from tallyroad.operators.address.gazetteer import match_buildings
from tallyroad.operators.address.typed import select_preferred_delivery_addresses
from tallyroad.plans.gazetteer import PREFERRED_ADDRESSES_SQL
from tallyroad.sources.inputs import Inputs

_ADDRESSES_WITH_UNIT_SQL = f"SELECT *, regexp_extract(addr, '([0-9]+동 )?[0-9]+호') AS unit FROM ({PREFERRED_ADDRESSES_SQL})"


def _load_matched_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Inputs(spark, data_dir)
    return match_buildings(
        select_preferred_delivery_addresses(tables.delivery_address),
        tables.gazetteer,
        "inner",
    )


def duplicate_customer_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the addresses that a customer saved more than once, including spelling variants."""
    return customers.find_duplicate_addresses(
        select_preferred_delivery_addresses(Inputs(spark, data_dir).delivery_address)
    )


DUPLICATE_CUSTOMER_ADDRESSES_SQL = f"""
SELECT customer_id, lookup_key, unit, count(*) AS entries, count(DISTINCT addr) AS spellings,
       last(seq ORDER BY saved_at, seq) AS keep_seq
FROM ({_ADDRESSES_WITH_UNIT_SQL})
GROUP BY ALL
HAVING count(*) > 1
"""


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's address history, starting a new validity period when the building changes."""
    return customers.build_address_history(_load_matched_deliveries(spark, data_dir))


CUSTOMER_ADDRESS_HISTORY_SQL = f"""
WITH flagged AS (
    SELECT *, building_code IS DISTINCT FROM lag(building_code) OVER (
        PARTITION BY customer_id ORDER BY saved_at, seq) AS moved
    FROM ({PREFERRED_ADDRESSES_SQL}) WHERE building_code IS NOT NULL),
numbered AS (
    SELECT *, (count_if(moved) OVER (PARTITION BY customer_id ORDER BY saved_at, seq))::INT AS period_no FROM flagged)
SELECT customer_id, period_no, building_code, min(saved_at) AS valid_from,
       lead(min(saved_at)) OVER (PARTITION BY customer_id ORDER BY period_no) AS valid_to, count(*) AS entries
FROM numbered
GROUP BY customer_id, period_no, building_code
"""


def postcode_top_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three buildings by customer count in each postcode."""
    return customers.top_buildings_by_postcode(
        _load_matched_deliveries(spark, data_dir)
    )


POSTCODE_TOP_BUILDINGS_SQL = f"""
SELECT zip_code, building_code,
       (row_number() OVER (PARTITION BY zip_code ORDER BY customers DESC, building_code))::INT AS place,
       customers, entries, entries / sum(entries) OVER (PARTITION BY zip_code) AS entry_share
FROM (
    SELECT replace(zip_code, '-', '') AS zip_code, building_code,
           count(DISTINCT customer_id) AS customers, count(*) AS entries
    FROM ({PREFERRED_ADDRESSES_SQL}) WHERE zip_code IS NOT NULL GROUP BY ALL)
QUALIFY place <= 3
"""


def customer_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to a household: a connected component of customers linked by shared address and unit."""
    delivery_df = Inputs(spark, data_dir).delivery_address
    return customers.group_households(
        delivery_df, select_preferred_delivery_addresses(delivery_df)
    )


CUSTOMER_HOUSEHOLDS_SQL = f"""
WITH RECURSIVE resident AS (
    SELECT * FROM (SELECT DISTINCT customer_id, lookup_key, unit FROM ({_ADDRESSES_WITH_UNIT_SQL}) WHERE unit <> '')
    QUALIFY count(*) OVER (PARTITION BY lookup_key, unit) <= 10),
link AS MATERIALIZED (
    SELECT a.customer_id AS reached, b.customer_id AS onward FROM resident a JOIN resident b USING (lookup_key, unit)),
reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM delivery_address
    UNION SELECT customer_id, onward FROM reach JOIN link USING (reached))
SELECT customer_id, min(reached) AS household_id, count(*) AS members FROM reach GROUP BY ALL
"""
