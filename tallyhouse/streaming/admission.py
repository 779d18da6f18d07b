"""Streaming processing of reserve and cancel requests.

State is kept in the store's ticket and counter tables rather than in per-pool streaming state. This
lets a batch split a hot pool across many tasks, lets other jobs read the tickets, and means that
they never expire. Initialize the box office tables in the store before starting a stream.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.jobs.box_office import decide_requests
from tallyhouse.operators.ordered import with_running_aggregates
from tallyhouse.operators.reservations.rules import ARRIVAL_ORDER
from tallyhouse.sources.scratch import materialize_to_parquet
from tallyhouse.sources.store import Progress, Store
from tallyhouse.streaming.sink import start_stream


def start_admission(
    store: Store, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Process a request stream in arrival order. Late requests never change earlier decisions."""

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        decide_requests(store, batch_df, ARRIVAL_ORDER, progress)

    return start_stream(store, "admission", requests, process_batch, every=every)


def start_concurrent_admission(
    store: Store, channels: Sequence[DataFrame], every: str | None = None
) -> StreamingQuery:
    """Process several independent streams, whose ``request_seq`` values need only be distinct.

    Each trigger interleaves the available requests round-robin, preserving the order within each
    channel, so no channel blocks another or gains priority from its sequence numbers. All decisions
    then form one serial order, recorded as ``attempt_id``, in which no pool is oversold and nobody
    gets two tickets to one pool.
    """
    channel_dfs = (
        df.withColumn("channel", lit(channel_id))
        for channel_id, df in enumerate(channels)
    )

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        ranked_df = with_running_aggregates(
            batch_df, ["channel"], ARRIVAL_ORDER, sums={"place": "1"}
        )
        interleaved_df = ranked_df.withColumn(
            "served", expr(f"place * {len(channels)} + channel")
        )
        decide_requests(
            store,
            materialize_to_parquet(interleaved_df.drop("place", "channel")),
            ["served"],
            progress,
        )

    union_df = reduce(DataFrame.unionByName, channel_dfs)
    return start_stream(
        store, "concurrent_admission", union_df, process_batch, every=every
    )
