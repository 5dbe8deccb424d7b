"""An exactly-once `foreachBatch` sink that writes micro-batches to a store."""

import logging
import threading
from collections.abc import Callable
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from haulsight.session import short_lived_tables
from haulsight.sources.store import MAX_FOLDERS, Store, Transaction

log = logging.getLogger(__name__)

MAINTENANCE_INTERVAL = timedelta(minutes=5)


def start_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], None],
    every: timedelta | None = None,
    output_mode: str = "append",
    sweep: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Start a streaming query that calls `apply_batch` on each micro-batch inside a transaction.

    `every` is the trigger interval. If it is None, the query processes the available input and stops.

    Each batch's writes are committed together with its batch ID, so a batch that Spark replays after a failure is
    detected and skipped. The checkpoint is kept in the store; restart the stream with the same name to resume.

    Maintenance runs outside the batch transaction. `sweep` handles input that the stream cannot see and runs before
    the query starts. A long-running stream then sweeps and compacts the store periodically in a background thread.
    An `availableNow` stream compacts after each batch commits.
    """
    last_batch_key = f"{name}_last_batch"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = store.snapshot().properties.get(last_batch_key, -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"the checkpoint of {name} is older than the tables in {store.root}"
            )
        if batch_id == last_committed_id:
            # Evaluate the replayed batch anyway: stateful operators save their state only when it is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with short_lived_tables(), store.transaction() as txn:
            apply_batch(txn, batch_df)
            txn.properties[last_batch_key] = batch_id
        if not every:
            store.compact(MAX_FOLDERS)

    trigger = (
        {"processingTime": f"{every.total_seconds():.3f} seconds"}
        if every
        else {"availableNow": True}
    )
    sweep()
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/streams/{name}")
        .foreachBatch(write_batch)
        .trigger(**trigger)
        .start()
    )
    if every:
        interval = min(MAINTENANCE_INTERVAL, every * MAX_FOLDERS)
        threading.Thread(
            target=_run_maintenance_loop,
            args=(query, store, sweep, interval),
            daemon=True,
        ).start()
    return query


def _run_maintenance_loop(
    query: StreamingQuery, store: Store, sweep: Callable[[], None], interval: timedelta
) -> None:
    while not _await_termination(query, interval):
        try:
            sweep()
            store.compact(MAX_FOLDERS)
        except Exception:
            log.exception("the upkeep of %s failed and will be tried again", store.root)


def _await_termination(query: StreamingQuery, interval: timedelta) -> bool:
    try:
        return query.awaitTermination(interval.total_seconds())
    except StreamingQueryException:
        return True
