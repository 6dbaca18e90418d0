"""Queries that standardize addresses against the gazetteer (the building table), and validate and update it."""

from pyspark.sql import DataFrame, SparkSession

from tallyroad.functions.address import building_key
from tallyroad.jobs import addresses, lookups
from tallyroad.operators.address import gazetteer
from tallyroad.operators.address.lookup import Lookup
from tallyroad.operators.address.replies import MATCH_COLUMNS, get_lookup_outcomes
from tallyroad.operators.address.typed import (
    BOOK,
    get_all_eligible_addresses,
    get_eligible_addresses,
)
from tallyroad.plans.address_replies import (
    BUILDING_KEY_EXPR,
    LATEST_RESPONSES_SQL,
    RESPONSE_CANDIDATES_SQL,
)
from tallyroad.plans.address_text import ELIGIBLE_ADDRESSES_SQL
from tallyroad.sources.inputs import Inputs
from tallyroad.sources.store import Store


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join key for each gazetteer building, or null if the record is incomplete."""
    return Inputs(spark, data_dir).gazetteer.select(
        "building_code", building_key().alias("candidate_key")
    )


CANDIDATE_KEYS_SQL = (
    f"SELECT building_code, {BUILDING_KEY_EXPR} AS candidate_key FROM gazetteer"
)

KEYED_BUILDINGS_SQL = f"SELECT *, {BUILDING_KEY_EXPR} AS lookup_key FROM gazetteer WHERE lookup_key IS NOT NULL"
BEST_BUILDINGS_SQL = f"""
SELECT lookup_key, road_addr, building_code, zip_code FROM ({KEYED_BUILDINGS_SQL})
QUALIFY row_number() OVER (PARTITION BY lookup_key ORDER BY match_rank NULLS LAST, building_code) = 1
"""
MATCHED_ADDRESSES_SQL = f"SELECT * FROM ({ELIGIBLE_ADDRESSES_SQL}) LEFT JOIN ({BEST_BUILDINGS_SQL}) USING (lookup_key)"


def gazetteer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the address book against the gazetteer and return the stored results, including misses."""
    tables = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    addresses.standardize(
        tables.address_book, BOOK, Lookup.from_gazetteer(tables.gazetteer), store
    )
    return store.read(addresses.BOOK_RESULTS).select(
        "address_id", "addr", "lookup_key", *MATCH_COLUMNS
    )


GAZETTEER_MATCH_SQL = f"""
SELECT row_id AS address_id, addr, lookup_key, road_addr, building_code, zip_code
FROM ({MATCHED_ADDRESSES_SQL}) WHERE source = 'book'
"""


def address_precedence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each delivery row's preferred address against the gazetteer and return the stored results."""
    tables = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    addresses.standardize_preferred(
        tables.delivery_address, Lookup.from_gazetteer(tables.gazetteer), store
    )
    results_df = store.read(addresses.DELIVERY_RESULTS)
    return results_df.select(
        "customer_id", "seq", "source", "addr", "lookup_key", *MATCH_COLUMNS
    )


PREFERRED_ADDRESSES_SQL = f"""
SELECT *, row_id AS seq FROM ({MATCHED_ADDRESSES_SQL}) WHERE source <> 'book'
QUALIFY row_number() OVER (PARTITION BY customer_id, row_id ORDER BY source) = 1
"""

ADDRESS_PRECEDENCE_SQL = f"""
SELECT customer_id, seq, source, addr, lookup_key, road_addr, building_code, zip_code FROM ({PREFERRED_ADDRESSES_SQL})
"""


def district_aware_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the building for each matched address book row, using the district in the address to disambiguate."""
    tables = Inputs(spark, data_dir)
    return gazetteer.match_with_district(
        get_eligible_addresses(tables.address_book, BOOK), tables.gazetteer
    )


DISTRICT_AWARE_MATCH_SQL = f"""
SELECT address_id, m.lookup_key, m.building_code AS default_code,
       coalesce(g.building_code, m.building_code) AS building_code,
       if(g.building_code IS NULL, m.zip_code, g.zip_code) AS zip_code,
       g.building_code IS NOT NULL AS confirmed
FROM ({GAZETTEER_MATCH_SQL}) m
LEFT JOIN ({KEYED_BUILDINGS_SQL}) g
       ON g.lookup_key = m.lookup_key AND g.district <> '' AND list_contains(string_split(m.addr, ' '), g.district)
WHERE m.building_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY g.match_rank NULLS LAST, g.building_code) = 1
"""


def delivery_column_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the delivery rows whose `addr` and `street_addr` produce different lookup keys."""
    tables = Inputs(spark, data_dir)
    return gazetteer.find_column_conflicts(tables.delivery_address, tables.gazetteer)


DELIVERY_COLUMN_CONFLICTS_SQL = f"""
WITH texts AS ({MATCHED_ADDRESSES_SQL})
SELECT customer_id, row_id AS seq, a.lookup_key AS addr_key, s.lookup_key AS street_key,
       a.building_code AS addr_code, s.building_code AS street_code,
       CASE WHEN addr_code IS NULL THEN if(street_code IS NULL, 'both_miss', 'blocked_match')
            ELSE if(street_code IS NULL, 'street_misses', 'two_buildings') END AS kind
FROM texts a JOIN texts s USING (customer_id, row_id)
WHERE a.source = 'delivery' AND s.source = 'street' AND a.lookup_key <> s.lookup_key
"""


def gazetteer_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys shared by multiple buildings and count the addresses that use each."""
    tables = Inputs(spark, data_dir)
    return gazetteer.find_key_collisions(
        tables.gazetteer,
        get_all_eligible_addresses(tables.address_book, tables.delivery_address),
    )


GAZETTEER_KEY_COLLISIONS_SQL = f"""
SELECT lookup_key AS building_key, buildings, districts, zip_codes, building_code AS best_code,
       coalesce(uses, 0) AS addresses
FROM (
    SELECT lookup_key, count(*) AS buildings, count(DISTINCT district) AS districts,
           count(DISTINCT zip_code) AS zip_codes
    FROM ({KEYED_BUILDINGS_SQL}) GROUP BY ALL HAVING count(*) > 1)
JOIN ({BEST_BUILDINGS_SQL}) USING (lookup_key)
LEFT JOIN (SELECT lookup_key, count(*) AS uses FROM ({ELIGIBLE_ADDRESSES_SQL}) GROUP BY ALL) USING (lookup_key)
"""


def lookup_gazetteer_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys whose latest lookup response differs from the top-ranked gazetteer building."""
    tables = Inputs(spark, data_dir)
    return gazetteer.find_service_mismatches(
        get_lookup_outcomes(tables.lookup_response), tables.gazetteer
    )


LOOKUP_GAZETTEER_DISAGREEMENTS_SQL = f"""
SELECT lookup_key,
       CASE WHEN outcome = 'matched' AND g.building_code IS NULL THEN 'service_only'
            WHEN outcome <> 'matched' AND g.building_code IS NOT NULL THEN 'gazetteer_only'
            WHEN s.building_code IS DISTINCT FROM g.building_code THEN 'other_building'
            WHEN s.zip_code IS DISTINCT FROM g.zip_code THEN 'other_zip' END AS kind,
       s.building_code AS service_code, s.zip_code AS service_zip,
       g.building_code AS gazetteer_code, g.zip_code AS gazetteer_zip
FROM ({LATEST_RESPONSES_SQL}) s LEFT JOIN ({BEST_BUILDINGS_SQL}) g USING (lookup_key)
WHERE outcome <> 'error' AND kind IS NOT NULL
"""


def gazetteer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the buildings from all lookup responses into a stored copy of the gazetteer and return it."""
    tables = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    lookups.import_gazetteer(tables.gazetteer, store)
    lookups.update_gazetteer(tables.lookup_response, store)
    return store.read(lookups.GAZETTEER)


GAZETTEER_UPSERT_SQL = f"""
WITH reported AS (
    SELECT building_code, province, district, road, main_no, sub_no, road_addr, zip_code
    FROM ({RESPONSE_CANDIDATES_SQL}) JOIN lookup_response USING (response_id)
    WHERE '' NOT IN (building_code, province, road, main_no, sub_no, road_addr, zip_code)
    QUALIFY row_number() OVER (PARTITION BY building_code ORDER BY fetched_at DESC, response_id DESC, pos) = 1),
changed AS (SELECT * FROM reported EXCEPT SELECT * EXCLUDE (match_rank) FROM gazetteer)
SELECT c.*, g.match_rank, if(g.building_code IS NULL, 'inserted', 'updated') AS action
FROM changed c LEFT JOIN gazetteer g ON g.building_code = c.building_code
UNION ALL
SELECT *, 'kept' FROM gazetteer ANTI JOIN changed USING (building_code)
"""
