"""Queries that run the address jobs on lookup responses and inspect the backlog between runs."""

from dataclasses import astuple
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyroad.jobs import addresses
from tallyroad.jobs.addresses import BOOK_RESULTS, DELIVERY_RESULTS
from tallyroad.operators.address import typed
from tallyroad.operators.address.lookup import Lookup
from tallyroad.operators.address.replies import MATCH_COLUMNS
from tallyroad.operators.address.typed import BOOK, DELIVERY, STREET, AddressSource
from tallyroad.operators.rows import filter_before
from tallyroad.plans.address_replies import (
    CLASSIFIED_RESPONSES_SQL,
    QUALIFY_LATEST_RESPONSE,
)
from tallyroad.plans.address_text import ELIGIBLE_ADDRESSES_SQL
from tallyroad.plans.history import PREVIOUS_RUN_TIME
from tallyroad.sources.inputs import Inputs
from tallyroad.sources.schemas import create_small_dataframe
from tallyroad.sources.store import Store


def _build_response_lookup(tables: Inputs, cutoff: datetime | None = None) -> Lookup:
    return Lookup.from_replies(
        filter_before(tables.lookup_response, "fetched_at", cutoff)
    )


def _seed_store_with_previous_run(
    tables: Inputs, df: DataFrame, source: AddressSource
) -> Store:
    store = Store.temporary(df.sparkSession)
    addresses.standardize(
        filter_before(df, "saved_at", PREVIOUS_RUN_TIME),
        source,
        _build_response_lookup(tables, PREVIOUS_RUN_TIME),
        store,
    )
    return store


def _read_results(
    store: Store, source: AddressSource, *extra_columns: str
) -> DataFrame:
    return store.read(addresses.get_results_table(source)).select(
        *source.keys, "addr", *MATCH_COLUMNS, *extra_columns
    )


def _get_backlog(tables: Inputs, df: DataFrame, source: AddressSource) -> DataFrame:
    processed_df = _seed_store_with_previous_run(tables, df, source).read(
        addresses.get_results_table(source)
    )
    return typed.pending(
        typed.get_eligible_addresses(df, source), processed_df, source.keys
    ).select(*source.keys, "addr")


# Every lookup that the previous run (1) or the current run (2) would attempt against an empty store.
_ATTEMPTS_SQL = f"""
WITH judged AS ({CLASSIFIED_RESPONSES_SQL}), eligible AS ({ELIGIBLE_ADDRESSES_SQL})
SELECT *, coalesce(outcome <> 'error', false) AS decided
FROM (
    SELECT 1 AS run_no, *
    FROM eligible LEFT JOIN (SELECT * FROM judged WHERE fetched_at < '2021-05-01' {QUALIFY_LATEST_RESPONSE}) USING (lookup_key)
    WHERE saved_at < '2021-05-01'
    UNION ALL
    SELECT 2, * FROM eligible LEFT JOIN (SELECT * FROM judged {QUALIFY_LATEST_RESPONSE}) USING (lookup_key))
"""
_QUALIFY_FIRST_ATTEMPT = "QUALIFY row_number() OVER (PARTITION BY customer_id, row_id ORDER BY source, run_no) = 1"


def standardize_address_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address book results after the previous and current runs."""
    tables = Inputs(spark, data_dir)
    store = _seed_store_with_previous_run(tables, tables.address_book, BOOK)
    addresses.standardize(
        tables.address_book, BOOK, _build_response_lookup(tables), store, run_no=2
    )
    return _read_results(store, BOOK)


STANDARDIZE_ADDRESS_BOOK_SQL = f"""
SELECT row_id AS address_id, addr, road_addr, building_code, zip_code
FROM ({_ATTEMPTS_SQL}) WHERE decided AND source = 'book' {_QUALIFY_FIRST_ATTEMPT}
"""


def standardize_delivery_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results for the delivery `addr` column after the previous and current runs."""
    tables = Inputs(spark, data_dir)
    store = _seed_store_with_previous_run(tables, tables.delivery_address, DELIVERY)
    addresses.standardize(
        tables.delivery_address,
        DELIVERY,
        _build_response_lookup(tables),
        store,
        run_no=2,
    )
    return _read_results(store, DELIVERY)


STANDARDIZE_DELIVERY_ADDRESS_SQL = f"""
SELECT customer_id, row_id AS seq, addr, road_addr, building_code, zip_code
FROM ({_ATTEMPTS_SQL}) WHERE decided AND source = 'delivery' {_QUALIFY_FIRST_ATTEMPT}
"""


def standardize_delivery_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery results, falling back to `street_addr` for rows with no result from either `addr` run."""
    tables = Inputs(spark, data_dir)
    store = _seed_store_with_previous_run(tables, tables.delivery_address, DELIVERY)
    lookup = _build_response_lookup(tables)
    for source in (DELIVERY, STREET):
        addresses.standardize(tables.delivery_address, source, lookup, store, run_no=2)
    return _read_results(store, STREET)


STANDARDIZE_DELIVERY_STREET_SQL = f"""
SELECT customer_id, row_id AS seq, addr, road_addr, building_code, zip_code
FROM ({_ATTEMPTS_SQL}) WHERE decided AND (source = 'delivery' OR source = 'street' AND run_no = 2) {_QUALIFY_FIRST_ATTEMPT}
"""


def address_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics reported by each of the three jobs in the previous and current runs."""
    tables = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    reports = []
    for cutoff in (PREVIOUS_RUN_TIME, None):
        book_df = filter_before(tables.address_book, "saved_at", cutoff)
        delivery_df = filter_before(tables.delivery_address, "saved_at", cutoff)
        reports += addresses.run_address_jobs(
            book_df, delivery_df, _build_response_lookup(tables, cutoff), store
        )
    metric_types = dict.fromkeys(
        ("pending", "pages", "matched", "missed", "failed", "stored"), "bigint"
    )
    return create_small_dataframe(
        spark,
        list(map(astuple, reports)),
        {"run_no": "int", "job": "string", **metric_types},
    )


ADDRESS_BATCH_RUN_SQL = f"""
WITH taken AS (
    SELECT * FROM ({_ATTEMPTS_SQL})
    QUALIFY count(*) FILTER (decided) OVER (
        PARTITION BY customer_id, row_id ORDER BY run_no, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0),
jobs(run_no, source) AS (
    VALUES (1, 'book'), (1, 'delivery'), (1, 'street'), (2, 'book'), (2, 'delivery'), (2, 'street'))
SELECT *, (sum("matched" + missed) OVER (PARTITION BY job = 'book' ORDER BY run_no, job))::BIGINT AS "stored"
FROM (
    SELECT run_no, source AS job, count(row_id) AS pending, count(row_id) // 1000 + 1 AS pages,
           count(*) FILTER (outcome = 'matched') AS "matched",
           count(*) FILTER (decided AND outcome <> 'matched') AS missed,
           count(*) FILTER (NOT decided) AS failed
    FROM jobs LEFT JOIN taken USING (run_no, source)
    GROUP BY ALL)
"""


def backlog_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookups needed by the current run, skipping addresses with a result from the previous run."""
    tables = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    previous_inputs = (
        filter_before(df, "saved_at", PREVIOUS_RUN_TIME)
        for df in (tables.address_book, tables.delivery_address)
    )
    addresses.run_address_jobs(
        *previous_inputs, _build_response_lookup(tables, PREVIOUS_RUN_TIME), store
    )
    return addresses.backlog_requests(
        tables.address_book, tables.delivery_address, store
    ).drop("request")


BACKLOG_REQUESTS_SQL = f"""
SELECT lookup_key, count(*) AS addresses
FROM (
    SELECT * FROM ({_ATTEMPTS_SQL})
    QUALIFY run_no = 2 AND NOT bool_or(decided AND run_no = 1) OVER (PARTITION BY customer_id, row_id))
GROUP BY ALL
"""


def append_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address book result with the run that appended it and its lookup outcome."""
    tables = Inputs(spark, data_dir)
    store = _seed_store_with_previous_run(tables, tables.address_book, BOOK)
    addresses.standardize(
        tables.address_book, BOOK, _build_response_lookup(tables), store, run_no=2
    )
    return _read_results(store, BOOK, "run_no", "outcome")


APPEND_RESULTS_SQL = f"""
SELECT row_id AS address_id, addr, road_addr, building_code, zip_code, run_no, outcome
FROM ({_ATTEMPTS_SQL}) WHERE decided AND source = 'book' {_QUALIFY_FIRST_ATTEMPT}
"""


def purge_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous run's address book results after purging lookup misses."""
    tables = Inputs(spark, data_dir)
    store = _seed_store_with_previous_run(tables, tables.address_book, BOOK)
    addresses.purge_misses(store)
    return _read_results(store, BOOK)


PURGE_MISSES_SQL = f"""
SELECT row_id AS address_id, addr, road_addr, building_code, zip_code
FROM ({_ATTEMPTS_SQL}) WHERE run_no = 1 AND source = 'book' AND road_addr IS NOT NULL
"""


def purge_misses_and_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run on the earliest responses, purge misses, retry on the latest, and return the union of both result tables."""
    tables = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    earliest_lookup = Lookup.from_replies(tables.lookup_response, earliest=True)
    addresses.run_address_jobs(
        tables.address_book, tables.delivery_address, earliest_lookup, store
    )
    addresses.purge_misses(store)
    addresses.run_address_jobs(
        tables.address_book,
        tables.delivery_address,
        _build_response_lookup(tables),
        store,
    )

    value_columns = ["addr", *MATCH_COLUMNS, "run_no"]
    book_df = store.read(BOOK_RESULTS).select(
        lit("book"), lit(None).cast("string"), "address_id", *value_columns
    )
    delivery_df = store.read(DELIVERY_RESULTS).select(
        lit("delivery"), "customer_id", "seq", *value_columns
    )
    return book_df.union(delivery_df).toDF(
        "target", "customer_id", "row_id", *value_columns
    )


PURGE_MISSES_AND_RETRY_SQL = f"""
WITH judged AS ({CLASSIFIED_RESPONSES_SQL}),
chosen AS (
    SELECT 1 AS run_no, * FROM judged
    QUALIFY row_number() OVER (PARTITION BY lookup_key ORDER BY fetched_at, response_id) = 1
    UNION ALL SELECT 2, * FROM judged {QUALIFY_LATEST_RESPONSE}),
written AS (
    SELECT * FROM ({ELIGIBLE_ADDRESSES_SQL}) JOIN chosen USING (lookup_key)
    WHERE outcome <> 'error'
    QUALIFY row_number() OVER (PARTITION BY customer_id, row_id, run_no ORDER BY source) = 1)
SELECT if(source = 'book', 'book', 'delivery') AS target, customer_id, row_id,
       addr, road_addr, building_code, zip_code, run_no
FROM written
WHERE run_no = 2 OR road_addr IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id, row_id ORDER BY run_no) = 1
"""


def address_result_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous run's address book results after upserting from the latest responses."""
    tables = Inputs(spark, data_dir)
    store = _seed_store_with_previous_run(tables, tables.address_book, BOOK)
    addresses.refresh_results(
        tables.address_book, BOOK, _build_response_lookup(tables), store
    )
    return _read_results(store, BOOK, "action")


ADDRESS_RESULT_REFRESH_SQL = f"""
WITH results AS (
    SELECT *, struct_pack(road_addr, building_code, zip_code) AS found
    FROM ({_ATTEMPTS_SQL}) WHERE decided AND source = 'book'),
merged AS (
    SELECT row_id AS address_id, coalesce(was.addr, now.addr) AS addr,
           CASE WHEN was.outcome IS NULL THEN 'inserted'
                WHEN now.outcome = 'matched' AND now.found IS DISTINCT FROM was.found THEN 'updated'
                ELSE 'kept' END AS action,
           if(action = 'kept', was.found, now.found) AS best
    FROM (SELECT * FROM results WHERE run_no = 1) was
    FULL JOIN (SELECT * FROM results WHERE run_no = 2) now USING (row_id))
SELECT address_id, addr, best.road_addr, best.building_code, best.zip_code, action FROM merged
"""


def pending_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible address book rows that have no result after the previous run."""
    tables = Inputs(spark, data_dir)
    return _get_backlog(tables, tables.address_book, BOOK)


_PENDING_SQL = f"""
SELECT source, customer_id, row_id, addr FROM ({_ATTEMPTS_SQL}) GROUP BY ALL HAVING NOT bool_or(decided AND run_no = 1)
"""

PENDING_BY_KEY_SQL = (
    f"SELECT row_id AS address_id, addr FROM ({_PENDING_SQL}) WHERE source = 'book'"
)


def pending_by_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery rows that have an eligible `addr` but no result after the previous run."""
    tables = Inputs(spark, data_dir)
    return _get_backlog(tables, tables.delivery_address, DELIVERY)


PENDING_BY_COMPOSITE_KEY_SQL = f"""
SELECT customer_id, row_id AS seq, addr FROM ({_PENDING_SQL}) WHERE source = 'delivery'
"""


def backlog_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and pages in the delivery backlog."""
    return typed.count_backlog(pending_by_composite_key(spark, data_dir))


BACKLOG_COUNT_SQL = f"""
SELECT count(*) AS pending, count(*) // 1000 + 1 AS pages FROM ({PENDING_BY_COMPOSITE_KEY_SQL})
"""


def pending_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of the delivery backlog."""
    return typed.get_first_page(
        pending_by_composite_key(spark, data_dir), DELIVERY.keys
    )


PENDING_BATCH_SQL = (
    f"{PENDING_BY_COMPOSITE_KEY_SQL} ORDER BY customer_id, seq LIMIT 1000"
)


def pending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full delivery backlog in numbered pages of 1,000 rows."""
    return typed.paginate(pending_by_composite_key(spark, data_dir), DELIVERY.keys)


PENDING_PAGES_SQL = f"""
SELECT customer_id, seq, addr, ahead // 1000 + 1 AS page_no, (ahead % 1000 + 1)::INT AS place
FROM (SELECT *, row_number() OVER (ORDER BY customer_id, seq) - 1 AS ahead FROM ({PENDING_BY_COMPOSITE_KEY_SQL}))
"""
