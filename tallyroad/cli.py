"""The command line: one command per job, with all locations and connections given by the caller."""

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import cached_property
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyroad.functions.dates import month_start_datetime
from tallyroad.jobs import addresses, ledger, lookups, rollup, stock, transfer, usage
from tallyroad.operators.address.lookup import Lookup
from tallyroad.operators.address.typed import BOOK, DELIVERY
from tallyroad.operators.orders.ledger import Orders, ledger_filters
from tallyroad.operators.policy import count_policy_paths
from tallyroad.operators.usage.monthly import usage_counts
from tallyroad.plans import discover_queries
from tallyroad.session import build_session
from tallyroad.sources.inbox import read_file_stream
from tallyroad.sources.inputs import (
    Inputs,
    InputTables,
    StoredInputs,
    get_landing_table,
)
from tallyroad.sources.jdbc import Database
from tallyroad.sources.relational import DatabaseInputs, Relation
from tallyroad.sources.schemas import INPUT_COLUMNS
from tallyroad.sources.service import http_search_service
from tallyroad.sources.store import Store
from tallyroad.streaming import addresses as address_streams
from tallyroad.streaming import claims as claim_streams
from tallyroad.streaming import usage as usage_streams
from tallyroad.streaming.batches import process_available

_SHOPS = {source.name: source for source in (BOOK, DELIVERY)}


class Run:
    """The parsed arguments of one command, and the things that they name."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args

    @cached_property
    def store(self) -> Store:
        return Store(self.spark, self.args.store)

    @cached_property
    def tables(self) -> InputTables:
        return self.tables_with()

    def tables_with(
        self, usage_from: datetime | None = None, **wanted: Column
    ) -> InputTables:
        """The inputs. A database is spared the rows that the job says it would not use."""
        if self.args.data:
            return Inputs(self.spark, self.args.data, verify=True)
        if not self.args.databases:
            return StoredInputs(self.store)
        relations = {
            name: Relation(self.database(settings_file), **relation)
            for settings_file in self.args.databases
            for name, relation in json.loads(settings_file.read_text())[
                "relations"
            ].items()
        }
        return DatabaseInputs(relations, wanted, usage_from)

    @property
    def address_tables(self) -> tuple[DataFrame | None, DataFrame | None]:
        """The address book and the deliveries; the one that ``--only`` leaves out is not opened."""
        tables = self.tables_with(
            address_book=BOOK.is_active, delivery_address=DELIVERY.is_active
        )
        return (
            None if self.args.only == DELIVERY.name else tables.address_book,
            None if self.args.only == BOOK.name else tables.delivery_address,
        )

    def fetch(self, requests: DataFrame) -> None:
        service = http_search_service(self.args.endpoint)
        access_key = os.environ[self.args.access_key_variable]
        lookups.fetch_replies(
            requests, service, access_key, self.store, self.args.concurrency
        )

    @property
    def scope(self) -> rollup.Scope:
        args = self.args
        if args.from_month:
            return rollup.Scope(args.from_month, args.inclusive, args.channels)
        return rollup.Scope.as_of(args.as_of, args.inclusive, args.channels)

    @property
    def lookup(self) -> Lookup:
        if self.args.lookup == "gazetteer":
            return Lookup.from_gazetteer(self.tables.gazetteer)
        fetched = self.args.lookup == "fetched"
        return Lookup.from_replies(
            lookups.fetched_responses(self.store)
            if fetched
            else self.tables.lookup_response
        )

    def database(self, settings_file: Path) -> Database:
        settings = json.loads(settings_file.read_text())
        settings.pop("relations", None)
        return Database(self.spark, **settings)

    def arriving(self, name: str) -> DataFrame:
        return read_file_stream(self.spark, f"{self.args.inbox}/{name}", name)

    def emit(self, rows: DataFrame) -> None:
        if self.args.output:
            rows.write.parquet(self.args.output)
        else:
            rows.show(self.args.show, truncate=False)


def run_addresses(run: Run) -> None:
    """Standardise the pending saved, delivery and street addresses."""
    if run.args.purge_misses:
        addresses.purge_misses(run.store)
    addresses.run_address_jobs(*run.address_tables, run.lookup, run.store)


def run_fetch(run: Run) -> None:
    """Ask the search service about the keys of pending addresses that have no stored reply."""
    if run.args.again:
        lookups.forget_replies(run.store, misses_too=run.args.again == "misses")
    if run.args.purge_misses:
        addresses.purge_misses(run.store)
    run.fetch(addresses.backlog_requests(*run.address_tables, run.store))


def run_import_results(run: Run) -> None:
    """Take over the address results that a database already holds, so that they count as done."""
    transfer.import_address_results(
        run.database(run.args.source), run.args.table, _SHOPS[run.args.what], run.store
    )


def run_database_addresses(run: Run) -> None:
    """Search for one shop's addresses that its database has no result for, and append the results there."""
    jobs = addresses.get_job_inputs(*run.address_tables)
    target = run.database(run.args.target)
    transfer.standardize_in_database(jobs, target, run.args.table, run.fetch, run.store)


def run_rollup(run: Run) -> None:
    """Recompute monthly staff discounts from last month, or from a given month, onward."""
    tables = run.tables_with(usage_from=month_start_datetime(run.scope.cutoff))
    rollup.run_rollup(
        tables.usage_history,
        tables.employee,
        count_policy_paths(tables.discount_setup),
        run.store,
        run.scope,
    )


def run_load_usage(run: Run) -> None:
    """Store sound purchases once, quarantine all other usage rows, and summarise both."""
    run.emit(usage.load_validated(run.tables.usage_history, run.store))


def run_usage_counts(run: Run) -> None:
    """Count one employee's purchases per month and channel."""
    tables = run.tables_with(usage_history=col("employee_cd") == run.args.employee)
    run.emit(
        usage_counts(tables.usage_history, run.args.employee).orderBy(
            "use_month", "channel"
        )
    )


def run_ledger(run: Run) -> None:
    """Rebuild the staff order ledger."""
    job = ledger.merge_ledger if run.args.keep_settlements else ledger.rebuild_ledger
    tables = run.tables_with(**ledger_filters())
    job(Orders.of(tables), tables.discount_setup, tables.employee, run.store)


def run_statement(run: Run) -> None:
    """Charge the stored ledger's discounts to accounting segments, in one folder per month."""
    ledger.publish_statement(
        run.store.snapshot().require(ledger.LEDGER).read(ledger.LEDGER), run.store
    )


def run_settle(run: Run) -> None:
    """Mark the open rows of the stored ledger as settled."""
    ledger.settle_ledger(run.store, run.args.at)


def run_check_orders(run: Run) -> None:
    """Check orders, lines, discounts and claims against each other, and store the offending rows."""
    run.emit(
        ledger.check_integrity(Orders.of(run.tables), run.tables.employee, run.store)
    )


def run_import_stock(run: Run) -> None:
    """Store a copy of the stock table, to which corrections then apply."""
    stock.import_stock(run.tables.stock_lot, run.store)


def run_correct_lot(run: Run) -> None:
    """Set the lot of one article on one day in the stored stock table."""
    stock.correct_lot(run.store, run.args.sku, run.args.ymd, run.args.lot)


def run_correct_database_lot(run: Run) -> None:
    """Set the lot of one article on one day in a database's stock table."""
    args = run.args
    stock.correct_lot_in_database(
        run.database(args.target), args.table, args.sku, args.ymd, args.lot
    )


def run_extract(run: Run) -> None:
    """Land a database table in the store as one of the input tables."""
    args = run.args
    transfer.extract(
        run.database(args.source),
        args.table,
        args.slice_by,
        run.store,
        get_landing_table(args.name),
    )


def run_copy_usage(run: Run) -> None:
    """Replace recent monthly totals in one database by those of the purchases in another."""
    args = run.args
    source = run.database(args.source)
    target = run.database(args.target)
    transfer.copy_monthly_usage(
        source, args.source_table, target, args.target_table, run.scope
    )


def run_export_rollup(run: Run) -> None:
    """Send the recent months of both rollup tables to a database in one commit."""
    args = run.args
    transfer.export_rollup(
        run.store,
        args.from_month,
        run.database(args.target),
        args.stage_table,
        args.final_table,
    )


def run_export(run: Run) -> None:
    """Send the ledger, or the address results that it lacks, to a database table in one commit."""
    target = run.database(run.args.target)
    if run.args.what == "ledger":
        transfer.export_ledger(run.store, target, run.args.table)
    else:
        transfer.export_address_results(
            run.store,
            _SHOPS[run.args.what],
            target,
            run.args.table,
            run.args.purge_misses,
        )


def _ledger_claims(run: Run) -> list:
    claim_streams.initialize_line_totals(
        Orders.of(run.tables), run.tables.discount_setup, run.store
    )
    return claim_streams.apply_claims(run.arriving("claim_line"), run.store)


_STREAMS: dict[str, Callable[[Run], list]] = {
    "rollup": lambda run: usage_streams.maintain_discount_rollup(
        run.arriving("usage_history"),
        run.tables.employee,
        run.tables.discount_setup,
        run.store,
    ),
    "purchases": lambda run: usage_streams.deduplicate_purchases(
        run.arriving("usage_history"), run.store
    ),
    "alerts": lambda run: usage_streams.emit_limit_alerts(
        run.arriving("usage_history"), run.store
    ),
    "visits": lambda run: usage_streams.sessionize_usage(
        run.arriving("usage_history"), run.store
    ),
    "windows": lambda run: usage_streams.aggregate_channel_windows(
        run.arriving("usage_history"), run.store
    ),
    "deliveries": lambda run: address_streams.standardize_deliveries(
        run.arriving("delivery_address"), run.lookup, run.store
    ),
    "pairings": lambda run: address_streams.join_with_replies(
        run.arriving("address_book"), run.arriving("lookup_response"), run.store
    ),
    "claims": _ledger_claims,
}


def run_stream(run: Run) -> None:
    """Resume a streaming job on the files that have arrived under <inbox>/<table name>."""
    writers = _STREAMS[run.args.job](run)
    if run.args.every is None:
        process_available(writers)
        return
    for writer in writers:
        writer.trigger(processingTime=f"{run.args.every} seconds").start()
    run.spark.streams.awaitAnyTermination()


def run_compact(run: Run) -> None:
    """Fold what batches have appended into the tables, and print the folders that may now be removed."""
    for journal in (
        usage.USAGE_TOTALS,
        usage_streams.LIVE_DISCOUNT_USAGE,
        usage_streams.SESSIONS,
    ):
        journal.compact(run.store)
    claim_streams.compact_line_totals(run.store)
    addresses.merge_streamed_results(run.store)
    for folder in run.store.retired_folders():
        print(folder)


def run_query(run: Run) -> None:
    """Run any named query on a folder of input tables."""
    run.emit(discover_queries()[run.args.name](run.spark, run.args.data))


def _store_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--store", required=True, help="folder of the stored tables")


def _job_options(parser: argparse.ArgumentParser) -> None:
    _store_options(parser)
    inputs = parser.add_mutually_exclusive_group()
    inputs.add_argument(
        "--data",
        help="folder of the input tables; by default those that extract has landed",
    )
    inputs.add_argument(
        "--databases",
        nargs="+",
        type=Path,
        help="JSON files of the databases that hold the inputs",
    )


def _source_options(parser: argparse.ArgumentParser) -> None:
    inputs = parser.add_mutually_exclusive_group(required=True)
    inputs.add_argument("--data", help="folder of the input tables")
    inputs.add_argument(
        "--databases",
        nargs="+",
        type=Path,
        help="JSON files of the databases that hold the inputs",
    )


def _backlog_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--only",
        choices=_SHOPS,
        help="take just the address book, or just the deliveries",
    )
    parser.add_argument(
        "--purge-misses",
        action="store_true",
        help="first drop stored misses, to retry them",
    )


def _service_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--endpoint", required=True, help="address of the search service"
    )
    parser.add_argument(
        "--access-key-variable",
        required=True,
        help="environment variable that holds the key",
    )
    parser.add_argument(
        "--concurrency", type=int, default=8, help="calls that may be under way at once"
    )


def _data_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="folder of the input tables")


def _output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        help="rows to print if there is no output folder",
    )


def _scope_options(parser: argparse.ArgumentParser) -> None:
    start = parser.add_mutually_exclusive_group()
    start.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="by default today",
    )
    start.add_argument(
        "--from-month", metavar="YYYY-MM", help="a fixed cutoff, for a backfill"
    )
    parser.add_argument(
        "--inclusive",
        action="store_true",
        help="count usage at the cutoff's first midnight",
    )
    parser.add_argument(
        "--channels",
        nargs="+",
        help="read only these; the others vanish from the replaced months",
    )


def _lookup_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--lookup", choices=("log", "fetched", "gazetteer"), default="log"
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser(prog="tallyroad", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    database = {
        "type": Path,
        "required": True,
        "help": "JSON file with url, options and connections",
    }

    def command(
        action: Callable, *options: Callable, needs: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        name = action.__name__.removeprefix("run_").replace("_", "-")
        added = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        for add_options in options:
            add_options(added)
        for flag in needs:
            added.add_argument(
                flag,
                **(
                    database if flag in ("--source", "--target") else {"required": True}
                ),
            )
        return added

    command(run_addresses, _job_options, _lookup_options, _backlog_options)
    command(
        run_import_results, _store_options, needs=["--source", "--table"]
    ).add_argument("what", choices=_SHOPS)
    in_place = command(
        run_database_addresses,
        _job_options,
        _service_options,
        needs=["--target", "--table"],
    )
    in_place.add_argument("only", choices=_SHOPS)
    fetch = command(run_fetch, _job_options, _service_options, _backlog_options)
    fetch.add_argument(
        "--again",
        choices=("errors", "misses"),
        help="also repeat errors, or errors and misses",
    )
    command(run_rollup, _job_options, _scope_options)
    command(run_load_usage, _job_options, _output_options)
    command(run_usage_counts, _source_options, _output_options, needs=["--employee"])
    rebuild = command(run_ledger, _job_options)
    rebuild.add_argument(
        "--keep-settlements", action="store_true", help="leave unchanged lines settled"
    )
    command(run_statement, _store_options)
    settle = command(run_settle, _store_options)
    settle.add_argument(
        "--at",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="by default now",
    )
    command(run_check_orders, _job_options, _output_options)
    command(run_import_stock, _job_options)
    command(run_correct_lot, _store_options, needs=["--sku", "--ymd", "--lot"])
    command(
        run_correct_database_lot,
        needs=["--target", "--table", "--sku", "--ymd", "--lot"],
    )
    extract = command(run_extract, _store_options, needs=["--source", "--table"])
    extract.add_argument(
        "name", choices=INPUT_COLUMNS, help="the input table that it becomes"
    )
    extract.add_argument(
        "--slice-by",
        action="append",
        help="indexed column by which to read in parallel",
    )
    command(
        run_copy_usage,
        _scope_options,
        needs=["--source", "--source-table", "--target", "--target-table"],
    )
    command(
        run_export_rollup,
        _store_options,
        needs=["--from-month", "--target", "--stage-table", "--final-table"],
    )
    export = command(run_export, _store_options, needs=["--target", "--table"])
    export.add_argument("what", choices=("ledger", *_SHOPS))
    export.add_argument(
        "--purge-misses",
        action="store_true",
        help="replace the table's misses by what is stored",
    )
    stream = command(run_stream, _job_options, _lookup_options, needs=["--inbox"])
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running instead of stopping when drained",
    )
    command(run_compact, _store_options)
    query = command(run_query, _data_options, _output_options)
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyroad").setLevel(logging.INFO)
    args.action(Run(SparkSession.getActiveSession() or build_session(), args))
