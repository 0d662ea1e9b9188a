"""Writes a stream to a store with exactly-once semantics for each micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kithlink.session import defaults
from kithlink.sources.store import Commit, Store
from kithlink.staging import stage, temporary

# Late rows must never be dropped, so state cannot expire. RocksDB keeps it on disk rather than on
# the heap and checkpoints incrementally. Explicit session settings override these defaults.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, Commit], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and the commit to write to.

    Without a ``trigger_interval``, the query processes all available data and stops. It checkpoints
    to the store's folder, so a restart resumes where it left off. If it stopped after a commit but
    before checkpointing it, the replayed batch is detected and not applied twice.
    """

    def commit_batch_once(batch: DataFrame, batch_id: int) -> None:
        with temporary(store.spark):
            # Materialize replayed batches too, or the state store would not advance.
            # Read back with the store's session, because the streaming session has AQE disabled.
            batch = stage(batch, reader=store.spark)
            if not store.has_batch(batch_id):
                with store.commit(batch_id) as commit:
                    process_batch(batch, commit)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(commit_batch_once)
        .outputMode(output_mode)
        .trigger(**trigger)
        .option("checkpointLocation", (store.root / "_progress").uri)
    )
    with defaults(stream_df.sparkSession, _STATE_DEFAULTS):
        return writer.start()
