"""Helpers to commit micro-batches to a store exactly once and to run streams until they are drained."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyroad.sources.inbox import TableReplay
from tallyroad.sources.scratch import scratch_scope
from tallyroad.sources.store import Transaction, Store


def commit_each_batch(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
) -> DataStreamWriter:
    """Return a writer that commits each micro-batch's changes atomically with its batch ID.

    Spark replays a batch if the query stopped before checkpointing it; the stored batch ID makes
    the replay idempotent. The checkpoint is kept under the store root, so the two stay in sync.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            applied = store.apply_once(
                name, batch_id, lambda txn: process_batch(txn, batch_df)
            )
        if not applied:
            # Evaluate the skipped batch anyway: a stateful query saves its state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    return stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{store.root}/checkpoints/{name}"
    )


def process_available(writers: Sequence[DataStreamWriter]) -> None:
    """Resume the streaming queries, process all available data, and stop."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def run_replays(writers: Sequence[DataStreamWriter], *replays: TableReplay) -> None:
    """Deliver the next batch of each replayed table and drain the streams, until all replays are exhausted."""
    while any([replay.deliver() for replay in replays]):
        process_available(writers)
