"""Queries that parse and classify search service responses and report on address matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from tallyroad.jobs import addresses, lookups
from tallyroad.operators.address import replies, reports
from tallyroad.operators.address.typed import get_all_eligible_addresses
from tallyroad.plans.address_text import ELIGIBLE_ADDRESSES_SQL
from tallyroad.sources.inputs import Inputs
from tallyroad.sources.store import Store


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's reported total count, error code and number of listed candidates."""
    return replies.parse_responses(Inputs(spark, data_dir).lookup_response).select(
        "response_id",
        "lookup_key",
        col("total_count").try_cast("bigint").alias("total_count"),
        "error_code",
        array_size("candidates").alias("listed"),
    )


_PARSED_RESPONSES_SQL = """
SELECT *,
       nullif(regexp_extract(doc ->> '$.results.common.totalCount', '^[0-9]+$'), '') AS total_count,
       doc ->> '$.results.common.errorCode' AS error_code,
       CASE WHEN json_type(doc, '$.results.juso') = 'ARRAY' THEN json_extract(doc, '$.results.juso[*]') END AS list
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM lookup_response)
"""

PARSE_RESPONSES_SQL = f"""
SELECT response_id, lookup_key, TRY_CAST(total_count AS BIGINT) AS total_count, error_code, len(list)::INT AS listed
FROM ({_PARSED_RESPONSES_SQL})
"""


def response_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per candidate building in each response, with its position and match key."""
    return replies.explode_candidates(Inputs(spark, data_dir).lookup_response).drop(
        "fetched_at"
    )


BUILDING_KEY_EXPR = "province || ' ' || road || ' ' || main_no || CASE WHEN sub_no = '0' THEN '' ELSE '-' || sub_no END"

RESPONSE_CANDIDATES_SQL = f"""
SELECT *, {BUILDING_KEY_EXPR} AS candidate_key
FROM (
    SELECT response_id, (place - 1)::INT AS pos,
           item ->> '$.siNm' AS province, item ->> '$.sggNm' AS district, item ->> '$.rn' AS road,
           item ->> '$.buldMnnm' AS main_no, item ->> '$.buldSlno' AS sub_no,
           item ->> '$.roadAddr' AS road_addr, item ->> '$.bdMgtSn' AS building_code, item ->> '$.zipNo' AS zip_code
    FROM (SELECT response_id, unnest(list) AS item, generate_subscripts(list, 1) AS place FROM ({_PARSED_RESPONSES_SQL})))
"""


def first_exact_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's first candidate that exactly matches the lookup key, if any.

    It is ``blocked`` if an incomplete candidate comes before it, in which case the jobs do not use it.
    """
    return replies.get_first_exact_candidates(Inputs(spark, data_dir).lookup_response)


FIRST_EXACT_CANDIDATE_SQL = f"""
SELECT response_id, lookup_key, pos, road_addr, building_code, blocked
FROM (
    SELECT *, bool_or(candidate_key IS NULL) OVER (PARTITION BY response_id ORDER BY pos) AS blocked
    FROM ({RESPONSE_CANDIDATES_SQL}))
JOIN lookup_response USING (response_id)
WHERE candidate_key = lookup_key
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY pos) = 1
"""

_DECISIVE_CANDIDATES_SQL = f"""
SELECT c.*, r.lookup_key
FROM ({RESPONSE_CANDIDATES_SQL}) c JOIN lookup_response r USING (response_id)
WHERE candidate_key = lookup_key OR candidate_key IS NULL
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY pos) = 1
"""


def classify_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as ``matched``, ``no_result``, ``no_exact_match`` or ``error``."""
    classified = replies.classify(Inputs(spark, data_dir).lookup_response)
    return classified.select(
        "response_id", "lookup_key", "outcome", *replies.MATCH_COLUMNS
    )


CLASSIFIED_RESPONSES_SQL = f"""
SELECT response_id, p.lookup_key, fetched_at, body, coalesce(error_code, '0') <> '0' AS refused,
       CASE WHEN total_count IS NULL THEN 'error'
            WHEN trim(total_count, '0') = '' THEN 'no_result'
            WHEN list IS NULL THEN 'error'
            WHEN pos IS NULL THEN 'no_exact_match'
            WHEN candidate_key IS NULL THEN 'error'
            ELSE 'matched' END AS outcome,
       CASE WHEN outcome = 'matched' THEN nullif(d.road_addr, '') END AS road_addr,
       CASE WHEN outcome = 'matched' THEN nullif(d.building_code, '') END AS building_code,
       CASE WHEN outcome = 'matched' THEN nullif(d.zip_code, '') END AS zip_code
FROM ({_PARSED_RESPONSES_SQL}) p LEFT JOIN ({_DECISIVE_CANDIDATES_SQL}) d USING (response_id)
"""
QUALIFY_LATEST_RESPONSE = "QUALIFY row_number() OVER (PARTITION BY lookup_key ORDER BY fetched_at DESC, response_id DESC) = 1"
LATEST_RESPONSES_SQL = (
    f"SELECT * FROM ({CLASSIFIED_RESPONSES_SQL}) {QUALIFY_LATEST_RESPONSE}"
)

CLASSIFY_OUTCOMES_SQL = f"""
SELECT response_id, lookup_key, outcome, road_addr, building_code, zip_code FROM ({CLASSIFIED_RESPONSES_SQL})
"""


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one search request per distinct eligible lookup key, flagging keys that already have a response."""
    tables = Inputs(spark, data_dir)
    requests = replies.build_search_requests(
        get_all_eligible_addresses(tables.address_book, tables.delivery_address)
    )
    return replies.mark_answered(requests, tables.lookup_response)


LOOKUP_REQUESTS_SQL = f"""
SELECT lookup_key, count(*) AS addresses,
       'currentPage=1&countPerPage=100&resultType=json&keyword='
           || replace(url_encode(lookup_key), '%20', '+') AS request,
       lookup_key IN (SELECT lookup_key FROM lookup_response) AS answered
FROM ({ELIGIBLE_ADDRESSES_SQL})
GROUP BY lookup_key
"""


def lookup_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily errors and rejections reported as empty results, with a rolling seven-day failure rate."""
    return replies.compute_service_health(Inputs(spark, data_dir).lookup_response)


LOOKUP_SERVICE_HEALTH_SQL = f"""
SELECT *, sum(errors + false_misses) OVER seven_days / sum(responses) OVER seven_days AS week_failure_rate
FROM (
    SELECT fetched_at::DATE AS fetch_day, count(*) AS responses, count(DISTINCT lookup_key) AS lookup_keys,
           count(*) FILTER (outcome = 'error') AS errors,
           count(*) FILTER (outcome = 'no_result' AND refused) AS false_misses
    FROM ({CLASSIFIED_RESPONSES_SQL})
    GROUP BY ALL)
WINDOW seven_days AS (ORDER BY fetch_day RANGE INTERVAL 6 DAYS PRECEDING)
"""


def lookup_cache_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the response log to one response per key and return the stored cache."""
    store = Store.temporary(spark)
    lookups.compact_cache(Inputs(spark, data_dir).lookup_response, store)
    cache = store.read(lookups.REPLY_CACHE)
    return cache.select(
        "lookup_key", "response_id", "fetched_at", "body", "usable", "dropped"
    )


LOOKUP_CACHE_COMPACTION_SQL = f"""
SELECT lookup_key, response_id, fetched_at, body, outcome <> 'error' AND NOT refused AS usable,
       count(*) OVER (PARTITION BY lookup_key) - 1 AS dropped
FROM ({CLASSIFIED_RESPONSES_SQL})
QUALIFY row_number() OVER (PARTITION BY lookup_key ORDER BY usable DESC, fetched_at DESC, response_id DESC) = 1
"""


def lookup_retry_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempt count and final outcome for each saved address when errors are retried."""
    tables = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    addresses.resolve_with_retries(tables.address_book, tables.lookup_response, store)
    return store.read(addresses.RESOLVED_RETRIES).unionByName(
        store.read(addresses.UNRESOLVED_RETRIES)
    )


LOOKUP_RETRY_ROUNDS_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY lookup_key ORDER BY fetched_at, response_id) AS attempt
    FROM ({CLASSIFIED_RESPONSES_SQL})),
last_tried AS (
    SELECT * FROM numbered
    QUALIFY row_number() OVER (
        PARTITION BY lookup_key ORDER BY CASE WHEN outcome <> 'error' THEN attempt END NULLS LAST, attempt DESC) = 1)
SELECT row_id AS address_id, coalesce(attempt, 0)::INT AS attempts, coalesce(outcome, 'unasked') AS outcome,
       building_code
FROM ({ELIGIBLE_ADDRESSES_SQL}) LEFT JOIN last_tried USING (lookup_key)
WHERE source = 'book'
"""


def address_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcome counts and match rates for eligible addresses, per source and user-entered province."""
    tables = Inputs(spark, data_dir)
    eligible = get_all_eligible_addresses(tables.address_book, tables.delivery_address)
    return reports.compute_match_rates(
        eligible, replies.get_lookup_outcomes(tables.lookup_response)
    )


ADDRESS_MATCH_RATES_SQL = f"""
SELECT source, province, count(*) AS addresses,
       count(*) FILTER (outcome = 'matched') AS "matched",
       count(*) FILTER (outcome = 'no_result') AS no_result,
       count(*) FILTER (outcome = 'no_exact_match') AS no_exact_match,
       count(*) FILTER (outcome = 'error') AS errors,
       count(*) FILTER (outcome IS NULL) AS unasked,
       "matched" / addresses AS match_rate
FROM ({ELIGIBLE_ADDRESSES_SQL}) LEFT JOIN ({LATEST_RESPONSES_SQL}) USING (lookup_key)
GROUP BY source, province
"""


def top_missed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 unresolved keys by address count, for review."""
    tables = Inputs(spark, data_dir)
    eligible = get_all_eligible_addresses(tables.address_book, tables.delivery_address)
    return reports.top_missed_keys(
        eligible, replies.get_lookup_outcomes(tables.lookup_response)
    )


TOP_MISSED_KEYS_SQL = f"""
SELECT lookup_key, (row_number() OVER (ORDER BY addresses DESC, lookup_key))::INT AS place,
       coalesce(outcome, 'unasked') AS outcome, addresses, spellings
FROM (SELECT lookup_key, count(*) AS addresses, count(DISTINCT addr) AS spellings FROM ({ELIGIBLE_ADDRESSES_SQL}) GROUP BY ALL)
LEFT JOIN ({LATEST_RESPONSES_SQL}) latest USING (lookup_key)
WHERE latest.outcome IS DISTINCT FROM 'matched'
QUALIFY place <= 100
"""


def approx_hot_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hot keys that each account for at least 0.2% of the eligible addresses."""
    tables = Inputs(spark, data_dir)
    return reports.hot_keys(
        get_all_eligible_addresses(tables.address_book, tables.delivery_address)
    )


APPROX_HOT_LOOKUP_KEYS_SQL = f"""
SELECT lookup_key, count(*) AS addresses
FROM ({ELIGIBLE_ADDRESSES_SQL})
GROUP BY lookup_key
QUALIFY count(*) * 500 >= sum(count(*)) OVER ()
"""


def approx_lookup_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of search requests per source and the overlap between pairs of sources."""
    tables = Inputs(spark, data_dir)
    return reports.lookup_volume(
        get_all_eligible_addresses(tables.address_book, tables.delivery_address)
    )
