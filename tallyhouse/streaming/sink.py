"""An exactly-once ``foreachBatch`` sink that applies micro-batches to a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.compaction import compact_fragmented_tables
from tallyhouse.sources.scratch import Workspace, clearing_scratch
from tallyhouse.sources.store import Progress, Store


def start_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, Progress], None],
    *,
    stateful: bool = False,
    parameters: str = "",
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch.

    ``process_batch`` must commit the progress it receives atomically with its writes. Spark replays
    a batch if it stopped before checkpointing it, and that progress is used to detect the replay.
    The checkpoint is kept inside the store, since neither is usable without the other. Tables
    fragmented by the batches are compacted periodically.

    For a ``stateful`` stream, such as an aggregation, each batch contains the updated rows.
    ``parameters`` describes the settings that the accumulated results depend on. Resuming with
    different values would mix incompatible results in one table, so it raises ``ValueError``.
    """
    batch_key = f"{name} batch"
    parameters_key = f"{name} parameters"
    if (stored_parameters := store.progress(parameters_key, parameters)) != parameters:
        raise ValueError(
            f"{name} ran here with {stored_parameters}; {parameters} needs a new store"
        )

    @clearing_scratch()
    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if stateful:
            # State advances only if the batch is fully consumed, even on replay, so materialize it
            # once. Reading it back in the store's session also restores adaptive query execution.
            batch_df = Workspace(store.spark).keep("batch", batch_df)
        if batch_id > store.progress(batch_key, -1):
            process_batch(batch_df, {batch_key: batch_id, parameters_key: parameters})
            compact_fragmented_tables(store)

    writer = stream_df.writeStream.foreachBatch(handle_batch).outputMode(
        "update" if stateful else "append"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{store.root}/checkpoints/{name}"
    ).start()
