"""Streaming jobs for saved addresses and address lookup replies."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tallyroad.functions.dates import timestamp_ntz_literal
from tallyroad.jobs.addresses import (
    STREAMED_RESULTS,
    add_run_metadata,
    get_failures_table,
)
from tallyroad.operators.address import typed
from tallyroad.operators.address.lookup import Lookup
from tallyroad.operators.address.replies import classify, is_decided
from tallyroad.operators.address.typed import BOOK, DELIVERY, STREET
from tallyroad.operators.ordered import as_of_join
from tallyroad.operators.ranking import first_per_key
from tallyroad.sources.scratch import materialize
from tallyroad.sources.store import Transaction, Store, Table, only
from tallyroad.streaming.batches import commit_each_batch

TIMED_OUT = "timed_out"
_PENDING = "open"
_REPLY_COLUMNS = {
    "response_id": "bigint",
    "outcome": "string",
    "building_code": "string",
}

DELIVERY_RETRIES = Table("delivery_retry", get_failures_table(DELIVERY).columns)
ADDRESS_REPLY_MATCHES = Table(
    "address_pairing",
    {
        "address_id": "bigint",
        "lookup_key": "string",
        **_REPLY_COLUMNS,
        "at": "timestamp_ntz",
        "state": "string",
    },
    divided_by="state",
)
BUFFERED_REPLIES = Table(
    "held_reply", {"lookup_key": "string", "at": "timestamp_ntz", **_REPLY_COLUMNS}
)
STREAM_PROGRESS = Table("pairing_progress", {"stream": "string", "at": "timestamp_ntz"})


def standardize_deliveries(
    delivery_df: DataFrame, lookup: Lookup, store: Store
) -> list[DataStreamWriter]:
    """Standardize each incoming delivery row from its general address, falling back to its street address.

    Eligible rows for which neither lookup is decided go to a retry table. Keys are deduplicated in
    Spark's state store, so a micro-batch reads no stored results; the next launch, export or
    compaction merges the streamed results with those of the batch jobs.
    """
    lookup = lookup.precomputed()
    deduplicated_df = delivery_df.where(
        DELIVERY.is_eligible | STREET.is_eligible
    ).dropDuplicates(list(DELIVERY.keys))

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        addresses_df = typed.get_eligible_addresses(batch_df, DELIVERY).unionByName(
            typed.get_eligible_addresses(batch_df, STREET)
        )
        resolved_df = lookup.resolve(addresses_df)
        best_match_df = first_per_key(
            resolved_df, DELIVERY.keys, [~is_decided(), col("source") == STREET.name]
        )
        txn.split(
            add_run_metadata(best_match_df, None),
            is_decided(),
            STREAMED_RESULTS,
            DELIVERY_RETRIES,
        )

    return [
        commit_each_batch(deduplicated_df, store, STREAMED_RESULTS.name, process_batch)
    ]


def join_with_replies(
    address_book_df: DataFrame,
    responses_df: DataFrame,
    store: Store,
    timeout: timedelta = timedelta(hours=48),
) -> list[DataStreamWriter]:
    """Join each saved address to the first decisive reply for its lookup key within ``timeout`` of the save.

    Each stream must arrive in event-time order, but either may run ahead of the other. Every address is
    written immediately with its best match so far, which may be ``timed_out``. Its ``state`` is ``open``
    until the reply watermark rules out a better match, and ``final`` from then on.

    A stream-stream join would produce every address-reply pair for a hot key, such as a busy building.
    An as-of join of the pending addresses and the buffered replies avoids this fan-out.
    """
    saves_df = typed.get_eligible_addresses(address_book_df, BOOK).select(
        lit("saves").alias("stream"),
        "lookup_key",
        col("saved_at").alias("at"),
        "address_id",
    )
    replies_df = classify(responses_df).select(
        lit("replies").alias("stream"),
        "lookup_key",
        col("fetched_at").alias("at"),
        *_REPLY_COLUMNS,
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        events_df = materialize(batch_df)
        saves_watermark, replies_watermark = _advance_watermarks(txn, events_df)
        buffered_df = first_per_key(
            txn.read(BUFFERED_REPLIES).unionByName(
                events_df.where(is_decided()).select(*BUFFERED_REPLIES.columns)
            ),
            ["lookup_key", "at"],
            ["response_id"],
        )
        address_columns = ["address_id", "lookup_key", "at"]
        stored_pending_df = txn.read(ADDRESS_REPLY_MATCHES, only(_PENDING)).select(
            *address_columns
        )
        pending_df = stored_pending_df.unionByName(
            events_df.where(col("stream") == "saves").select(*address_columns)
        )

        deadline = col("at") + lit(timeout)
        matched_reply = when(col("after.at") <= deadline, col("after"))
        joined_df = as_of_join(
            pending_df, buffered_df, ["lookup_key"], "at", "address_id", sides=["after"]
        ).select(
            *address_columns,
            *(matched_reply[name].alias(name) for name in _REPLY_COLUMNS),
            when(least("after.at", deadline) < replies_watermark, "final")
            .otherwise(_PENDING)
            .alias("state"),
        )
        txn.replace(
            ADDRESS_REPLY_MATCHES,
            joined_df.fillna({"outcome": TIMED_OUT}),
            only(_PENDING),
        )
        is_expired = (col("at") < saves_watermark) & (col("at") < replies_watermark)
        txn.replace(
            BUFFERED_REPLIES, buffered_df.where(~coalesce(is_expired, lit(False)))
        )

    return [
        commit_each_batch(
            saves_df.unionByName(replies_df, allowMissingColumns=True),
            store,
            ADDRESS_REPLY_MATCHES.name,
            process_batch,
        )
    ]


def _advance_watermarks(txn: Transaction, events_df: DataFrame) -> list[Column]:
    """Persist each stream's maximum event time and return the save and reply watermarks. Either may be null."""
    event_times_df = txn.read(STREAM_PROGRESS).unionByName(
        events_df.select(*STREAM_PROGRESS.columns)
    )
    txn.replace(
        STREAM_PROGRESS, event_times_df.groupBy("stream").agg(F.max("at").alias("at"))
    )
    watermarks = dict(txn.read(STREAM_PROGRESS).collect())
    return [
        timestamp_ntz_literal(watermarks.get(stream)) for stream in ("saves", "replies")
    ]
