"""Queries that suggest corrections for addresses that do not match as entered."""

from pyspark.sql import DataFrame, SparkSession

from tallyroad.jobs import addresses
from tallyroad.operators.address import repair
from tallyroad.operators.address.typed import get_all_eligible_addresses
from tallyroad.plans.address_text import ELIGIBLE_ADDRESSES_SQL, NORMALIZED_TEXTS_SQL
from tallyroad.plans.gazetteer import (
    BEST_BUILDINGS_SQL,
    KEYED_BUILDINGS_SQL,
    MATCHED_ADDRESSES_SQL,
)
from tallyroad.sources.inputs import Inputs
from tallyroad.sources.store import Store

_UNMATCHED_ROADS_SQL = f"""
SELECT lookup_key, province, split_part(road_part, ' ', 1) AS road, split_part(road_part, ' ', 2) AS number,
       count(*) AS addresses
FROM ({MATCHED_ADDRESSES_SQL})
WHERE road_part IS NOT NULL AND building_code IS NULL
GROUP BY ALL
"""

# True if a.road and b.road have an edit distance of one code point; DuckDB's built-in edit distance counts bytes.
_ONE_EDIT_PREDICATE = """
a.road <> b.road AND list_bool_or([
    a.road[:i - 1] = b.road[:i - 1]
        AND (a.road[i + 1:] IN (b.road[i:], b.road[i + 1:]) OR a.road[i:] = b.road[i + 1:])
    FOR i IN range(1, length(a.road) + 2)])
"""


def respaced_road_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved addresses that match under a new key after whitespace and Unicode normalization."""
    tables = Inputs(spark, data_dir)
    return repair.match_with_normalized_spacing(tables.address_book, tables.gazetteer)


def fuzzy_road_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest buildings for unmatched keys whose road name is one edit away from a match."""
    tables = Inputs(spark, data_dir)
    return repair.suggest_single_edit_matches(
        get_all_eligible_addresses(tables.address_book, tables.delivery_address),
        tables.gazetteer,
    )


FUZZY_ROAD_MATCH_SQL = f"""
SELECT DISTINCT a.lookup_key, b.lookup_key AS suggested_key, best.building_code, addresses
FROM ({_UNMATCHED_ROADS_SQL}) a
JOIN ({KEYED_BUILDINGS_SQL}) b
  ON b.province = a.province AND b.main_no || if(b.sub_no = '0', '', '-' || b.sub_no) = a.number
JOIN ({BEST_BUILDINGS_SQL}) best ON best.lookup_key = b.lookup_key
WHERE {_ONE_EDIT_PREDICATE}
"""


def province_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest official names for user-entered provinces that are missing from the alias list.

    Districts entered in place of a province are flagged as such.
    """
    tables = Inputs(spark, data_dir)
    eligible = get_all_eligible_addresses(tables.address_book, tables.delivery_address)
    return repair.province_alias_suggestions(eligible, tables.gazetteer)


PROVINCE_ALIAS_SUGGESTIONS_SQL = f"""
WITH voters AS (
    SELECT a.lookup_key, a.province AS typed_province, addresses, min(b.province) AS official_province
    FROM ({_UNMATCHED_ROADS_SQL}) a
    JOIN ({KEYED_BUILDINGS_SQL}) b ON b.road = a.road AND b.main_no || if(b.sub_no = '0', '', '-' || b.sub_no) = a.number
    WHERE a.province <> '' AND a.province NOT IN (SELECT province FROM ({KEYED_BUILDINGS_SQL}))
    GROUP BY ALL
    HAVING count(DISTINCT b.province) = 1)
SELECT *, (sum(votes) OVER (PARTITION BY typed_province))::BIGINT AS all_votes,
       if(typed_province IN (SELECT unnest(string_split(district, ' ')) FROM gazetteer), 'district', 'province') AS kind
FROM (SELECT typed_province, official_province, sum(addresses)::BIGINT AS votes FROM voters GROUP BY ALL)
QUALIFY 2 * votes > all_votes
"""


def nearest_building_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a postcode for unmatched keys from the nearest building number on the same road."""
    tables = Inputs(spark, data_dir)
    return repair.match_nearest_building_number(
        get_all_eligible_addresses(tables.address_book, tables.delivery_address),
        tables.gazetteer,
    )


NEAREST_BUILDING_NUMBER_SQL = f"""
SELECT lookup_key, building_code, zip_code,
       abs(TRY_CAST(main_no AS BIGINT) - TRY_CAST(split_part(number, '-', 1) AS BIGINT)) AS distance
FROM ({_UNMATCHED_ROADS_SQL}) JOIN gazetteer USING (province, road)
WHERE regexp_matches(number, '^[0-9]{{1,9}}(-|$)') AND regexp_full_match(main_no, '[0-9]{{1,9}}')
  AND zip_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY lookup_key ORDER BY distance, TRY_CAST(main_no AS BIGINT), match_rank NULLS LAST, building_code) = 1
"""


def similar_address_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most similar official key for each unmatched key, requiring at least 70% bigram similarity."""
    tables = Inputs(spark, data_dir)
    return repair.find_similar_buildings(
        get_all_eligible_addresses(tables.address_book, tables.delivery_address),
        tables.gazetteer,
    )


def lot_address_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map saved lot-number addresses to the most frequent building among deliveries with both address forms."""
    tables = Inputs(spark, data_dir)
    return repair.convert_lot_addresses(
        tables.address_book, tables.delivery_address, tables.gazetteer
    )


_LOT_KEY_EXPR = (
    "regexp_extract(typed.addr, '[가-힣]+[시군구] [가-힣]+[동리] [0-9]+(-[0-9]+)?')"
)

LOT_ADDRESS_CONVERSION_SQL = f"""
WITH votes AS (
    SELECT {_LOT_KEY_EXPR} AS lot_key, building_code, count(*) AS votes
    FROM delivery_address typed JOIN ({MATCHED_ADDRESSES_SQL}) m ON m.customer_id = typed.customer_id AND m.row_id = typed.seq
    WHERE source = 'street' AND building_code IS NOT NULL
    GROUP BY ALL),
elected AS (
    SELECT *, sum(votes) OVER (PARTITION BY lot_key) AS all_votes FROM votes
    QUALIFY row_number() OVER (PARTITION BY lot_key ORDER BY votes DESC, building_code) = 1),
lots AS (
    SELECT row_id AS address_id, {_LOT_KEY_EXPR} AS lot_key
    FROM ({NORMALIZED_TEXTS_SQL}) typed WHERE source = 'book' AND active AND NOT eligible AND lot_key <> '')
SELECT address_id, lot_key, building_code, coalesce(votes, 0) AS votes, coalesce(all_votes, 0)::BIGINT AS all_votes
FROM lots LEFT JOIN elected USING (lot_key)
"""


def address_repair_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every active saved address with its matched building and match method, or marked as unresolved."""
    tables = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    addresses.repair_address_book(
        tables.address_book, tables.delivery_address, tables.gazetteer, store
    )
    unresolved = store.read(addresses.UNRESOLVED_ADDRESSES).drop("addr")
    return store.read(addresses.REPAIRED_ADDRESSES).unionByName(
        unresolved, allowMissingColumns=True
    )


def road_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a correction dictionary that maps each user-entered road name to its cluster's canonical spelling."""
    tables = Inputs(spark, data_dir)
    return repair.cluster_road_spellings(
        get_all_eligible_addresses(tables.address_book, tables.delivery_address),
        tables.gazetteer,
    )


ROAD_SPELLING_CLUSTERS_SQL = f"""
WITH RECURSIVE spelling AS (
    SELECT *, EXISTS (SELECT 1 FROM gazetteer g WHERE g.province = s.province AND g.road = s.road) AS known
    FROM (
        SELECT province, split_part(road_part, ' ', 1) AS road, count(*) AS uses
        FROM ({ELIGIBLE_ADDRESSES_SQL}) WHERE road_part IS NOT NULL GROUP BY ALL) s),
link AS MATERIALIZED (
    SELECT a.province, a.road AS reached, b.road AS onward
    FROM spelling a JOIN spelling b ON a.province = b.province
     AND regexp_replace(a.road, '[^0-9]', '', 'g') = regexp_replace(b.road, '[^0-9]', '', 'g')
    WHERE NOT (a.known AND b.known) AND {_ONE_EDIT_PREDICATE}),
reach(province, road, reached) AS (
    SELECT province, road, road FROM spelling
    UNION SELECT province, road, onward FROM reach JOIN link USING (province, reached))
SELECT s.province, s.road, s.uses, s.known,
       first(m.road ORDER BY m.known DESC, m.uses DESC, m.road) AS usual_road, count(*) AS spellings
FROM spelling s JOIN reach USING (province, road) JOIN spelling m ON m.province = s.province AND m.road = reached
GROUP BY ALL
"""
