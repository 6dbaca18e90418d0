"""Incremental address standardisation.

A key in a result table marks an address as processed, whether or not it matched. Addresses whose lookup
failed with an error get no result; they are written to a failures table and retried by the next run.
"""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallyroad.operators.address import typed
from tallyroad.operators.address.lookup import Lookup
from tallyroad.operators.address.repair import UNRESOLVED, repair_addresses
from tallyroad.operators.address.replies import (
    MATCH_COLUMNS,
    MATCHED,
    is_decided,
    retry_until_decided,
    build_search_requests,
)
from tallyroad.operators.address.typed import BOOK, DELIVERY, STREET, AddressSource
from tallyroad.operators.rows import upsert
from tallyroad.sources.schemas import select_columns
from tallyroad.sources.scratch import materialize_with_count
from tallyroad.sources.store import Store, Table, only

log = logging.getLogger(__name__)

_KEY_TYPES = {"address_id": "bigint", "customer_id": "string", "seq": "bigint"}
_ATTEMPT_COLUMNS = {
    "source": "string",
    "addr": "string",
    "lookup_key": "string",
    "outcome": "string",
    "run_no": "int",
}
_LAUNCH_COUNTER = "address_launch"
_MISS_PARTITION = "miss"


def _result_table(name: str, source: AddressSource) -> Table:
    columns = {
        **select_columns(_KEY_TYPES, source.keys),
        **_ATTEMPT_COLUMNS,
        **dict.fromkeys((*MATCH_COLUMNS, "action"), "string"),
    }
    return Table(
        name, columns, divided_by=f"IF(road_addr IS NULL, '{_MISS_PARTITION}', 'hit')"
    )


BOOK_RESULTS = _result_table("address_book_result", BOOK)
DELIVERY_RESULTS = _result_table("delivery_result", DELIVERY)
STREAMED_RESULTS = _result_table("streamed_delivery_result", DELIVERY)

_REPAIR_COLUMNS = {"address_id": "bigint", "method": "string"}
REPAIRED_ADDRESSES = Table(
    "repaired_address",
    {
        **_REPAIR_COLUMNS,
        **dict.fromkeys(("building_code", "road_addr", "zip_code"), "string"),
    },
)
UNRESOLVED_ADDRESSES = Table(
    "unresolved_address", {**_REPAIR_COLUMNS, "addr": "string"}
)

_RETRY_COLUMNS = {
    "address_id": "bigint",
    "attempts": "int",
    "outcome": "string",
    "building_code": "string",
}
RESOLVED_RETRIES = Table("retry_settled", _RETRY_COLUMNS)
UNRESOLVED_RETRIES = Table("retry_unsettled", _RETRY_COLUMNS)


def get_results_table(source: AddressSource) -> Table:
    """Return the result table for a source. Both delivery columns share one table."""
    return BOOK_RESULTS if source.keys == BOOK.keys else DELIVERY_RESULTS


def get_failures_table(source: AddressSource) -> Table:
    """Return the table of addresses whose lookup failed in the source's latest run."""
    return Table(
        f"{source.name}_failures",
        {**select_columns(_KEY_TYPES, source.keys), **_ATTEMPT_COLUMNS},
    )


@dataclass(frozen=True)
class RunReport:
    """Metrics for a single job run. ``stored`` is the row count of the result table after the run."""

    run_no: int
    job: str
    pending: int
    pages: int
    matched: int
    missed: int
    failed: int
    stored: int

    @classmethod
    def of(
        cls,
        run_no: int,
        source: AddressSource,
        counts: Mapping[str, int],
        stored_before: int,
    ) -> "RunReport":
        """Build a report from the pending ``rows`` count and the counts for :func:`report_conditions`."""
        pending = counts["rows"]
        decided = counts["decided"]
        matched = counts["matched"]
        return cls(
            run_no=run_no,
            job=source.name,
            pending=pending,
            pages=pending // typed.PAGE_SIZE + 1,
            matched=matched,
            missed=decided - matched,
            failed=pending - decided,
            stored=stored_before + decided,
        )


def report_conditions() -> dict[str, Column]:
    """Return the named conditions used to count resolved addresses for a run report."""
    return {"decided": is_decided(), "matched": col("outcome") == MATCHED}


def add_run_metadata(resolved_df: DataFrame, run_no: int | None) -> DataFrame:
    """Add the ``run_no`` and ``action`` audit columns to resolved addresses."""
    return resolved_df.withColumns(
        {"run_no": lit(run_no).cast("int"), "action": lit("inserted")}
    )


def get_pending_addresses(
    df: DataFrame, source: AddressSource, store: Store
) -> DataFrame:
    """Return the source's eligible addresses that have no stored result."""
    return typed.pending(
        typed.get_eligible_addresses(df, source),
        store.read(get_results_table(source)),
        source.keys,
    )


def standardize(
    df: DataFrame, source: AddressSource, lookup: Lookup, store: Store, run_no: int = 1
) -> RunReport:
    """Look up the source's pending addresses and store the results that have a final outcome."""
    return _process_backlog(
        *materialize_with_count(get_pending_addresses(df, source, store)),
        source,
        lookup,
        store,
        run_no,
    )


def standardize_preferred(
    delivery_df: DataFrame, lookup: Lookup, store: Store, run_no: int = 1
) -> RunReport:
    """Standardise both delivery columns in one pass, using the street text only as a fallback.

    With a gazetteer lookup, which never fails, this is equivalent to running the two delivery jobs in order.
    """
    backlog_df = typed.pending(
        typed.select_preferred_delivery_addresses(delivery_df),
        store.read(DELIVERY_RESULTS),
        DELIVERY.keys,
    )
    return _process_backlog(
        *materialize_with_count(backlog_df), DELIVERY, lookup, store, run_no
    )


def _process_backlog(
    backlog_df: DataFrame,
    pending_count: int,
    source: AddressSource,
    lookup: Lookup,
    store: Store,
    run_no: int,
) -> RunReport:
    log.info("%s job: %d addresses are pending", source.name, pending_count)
    results_table = get_results_table(source)
    failures_table = get_failures_table(source)
    with store.release() as release:
        existing_df = release.read(results_table)
        release.clear(failures_table)
        resolved_df = add_run_metadata(lookup.resolve(backlog_df), run_no)
        counts = release.split(
            resolved_df,
            is_decided(),
            results_table,
            failures_table,
            **report_conditions(),
        )
    report = RunReport.of(run_no, source, counts, existing_df.count())
    log.info("%s; the failed addresses are in %s", report, failures_table.name)
    return report


def get_job_inputs(
    book_df: DataFrame | None, delivery_df: DataFrame | None
) -> dict[AddressSource, DataFrame]:
    """Map each source to its input DataFrame in the required execution order, skipping missing inputs."""
    inputs = {BOOK: book_df, DELIVERY: delivery_df, STREET: delivery_df}
    return {source: df for source, df in inputs.items() if df is not None}


def backlog_requests(
    book_df: DataFrame | None, delivery_df: DataFrame | None, store: Store
) -> DataFrame:
    """Build the search requests the next run may need, skipping addresses that already have a result."""
    backlogs = (
        get_pending_addresses(df, source, store)
        for source, df in get_job_inputs(book_df, delivery_df).items()
    )
    return build_search_requests(_lookup_keys(backlogs))


def _lookup_keys(backlogs: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union, (backlog_df.select("lookup_key") for backlog_df in backlogs)
    )


def run_address_jobs(
    book_df: DataFrame | None,
    delivery_df: DataFrame | None,
    lookup: Lookup,
    store: Store,
) -> list[RunReport]:
    """Run the book, delivery and street jobs, committing each separately. Either input may be None.

    Order matters: the street job only processes delivery rows that still have no result.
    Lookup results are shared across jobs, so no response is parsed twice. An interrupted run
    reuses its run number when retried.
    """
    merge_streamed_results(store)
    run_no = (store.snapshot().last_applied(_LAUNCH_COUNTER) or 0) + 1
    jobs = get_job_inputs(book_df, delivery_df).items()
    backlogs = {
        source: materialize_with_count(get_pending_addresses(df, source, store))
        for source, df in jobs
    }
    lookup = lookup.precomputed(
        _lookup_keys(backlog_df for backlog_df, _ in backlogs.values())
    )
    reports = []
    for source, (backlog_df, pending_count) in backlogs.items():
        if source == STREET:
            backlog_df, pending_count = materialize_with_count(
                typed.pending(backlog_df, store.read(DELIVERY_RESULTS), source.keys)
            )
        reports.append(
            _process_backlog(backlog_df, pending_count, source, lookup, store, run_no)
        )
    with store.release() as release:
        release.mark_applied(_LAUNCH_COUNTER, run_no)
    return reports


def merge_streamed_results(store: Store) -> None:
    """Move the delivery stream's results into the delivery result table without overwriting existing rows."""
    with store.release() as release:
        if release.folders(STREAMED_RESULTS):
            new_df = typed.pending(
                release.read(STREAMED_RESULTS),
                release.read(DELIVERY_RESULTS),
                DELIVERY.keys,
            )
            release.append(DELIVERY_RESULTS, new_df)
            release.clear(STREAMED_RESULTS)


def repair_address_book(
    book_df: DataFrame, delivery_df: DataFrame, gazetteer_df: DataFrame, store: Store
) -> None:
    """Split saved addresses into matched or repaired rows and unresolved rows for review, overwriting both tables."""
    repaired_df = repair_addresses(book_df, delivery_df, gazetteer_df)
    is_resolved = col("method") != UNRESOLVED
    with store.release() as release:
        release.clear(REPAIRED_ADDRESSES)
        release.clear(UNRESOLVED_ADDRESSES)
        counts = release.split(
            repaired_df,
            is_resolved,
            REPAIRED_ADDRESSES,
            UNRESOLVED_ADDRESSES,
            resolved=is_resolved,
        )
    log.info(
        "%d of %d saved addresses have a building", counts["resolved"], counts["rows"]
    )


def purge_misses(store: Store) -> None:
    """Delete all results without an official address so that the next run retries them.

    Misses are stored in their own partition, so no matched rows are read or rewritten.
    """
    merge_streamed_results(store)
    with store.release() as release:
        for table in (BOOK_RESULTS, DELIVERY_RESULTS):
            release.clear(table, only(_MISS_PARTITION))


def refresh_results(
    df: DataFrame, source: AddressSource, lookup: Lookup, store: Store
) -> None:
    """Upsert fresh lookup results. New matches update changed rows, but a miss never overwrites a match."""
    results_table = get_results_table(source)
    decided_df = lookup.resolve(typed.get_eligible_addresses(df, source)).where(
        is_decided()
    )
    with store.release() as release:
        merged_df = upsert(
            release.read(results_table),
            decided_df,
            source.keys,
            MATCH_COLUMNS,
            col("outcome") == MATCHED,
        )
        release.replace(results_table, merged_df)


def resolve_with_retries(
    book_df: DataFrame, responses_df: DataFrame, store: Store
) -> None:
    """Store each saved address's attempt count and outcome. Addresses that kept failing go to a separate table."""
    attempts_df = retry_until_decided(
        typed.get_eligible_addresses(book_df, BOOK), responses_df
    )
    with store.release() as release:
        release.clear(RESOLVED_RETRIES)
        release.clear(UNRESOLVED_RETRIES)
        counts = release.split(
            attempts_df,
            is_decided(),
            RESOLVED_RETRIES,
            UNRESOLVED_RETRIES,
            settled=is_decided(),
        )
    unresolved_count = counts["rows"] - counts["settled"]
    log.info(
        "%d addresses settled; the other %d are in %s",
        counts["settled"],
        unresolved_count,
        UNRESOLVED_RETRIES.name,
    )
