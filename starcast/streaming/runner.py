"""Write a stream to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starcast.sources.scratch import scratch_scope
from starcast.sources.store import Commit, Store


def run_stream(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[Commit, DataFrame], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> None:
    """Run ``process_batch`` on each micro-batch and commit its writes atomically with the batch id.

    On restart, Spark replays the in-flight batch. If it was never committed, none of its writes are
    visible and it is reprocessed. If it was committed, the stored batch id causes it to be skipped.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.batch_id:
            # The batch must still be consumed so that upstream aggregations commit their state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(), store.commit(batch_id) as commit:
            process_batch(commit, batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_stream")
        .foreachBatch(on_batch)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if store.batch_id < 0:
        # No input files have arrived yet. Create empty tables so readers don't hit missing ones.
        with store.commit() as commit:
            process_batch(commit, store.spark.createDataFrame([], stream.schema))


def upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    store: Store,
    table_name: str,
    key_columns: Sequence[str],
    interval: str | None = None,
) -> DataFrame:
    """Upsert a streaming aggregate into a table, writing only the keys changed by each batch."""
    run_stream(
        aggregate_df,
        store,
        lambda commit, batch_df: commit.upsert(table_name, batch_df, key_columns),
        interval,
        "update",
    )
    return store.read(table_name)
