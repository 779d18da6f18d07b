"""Streaming jobs that monitor request traffic.

Every request is counted exactly once, however late it arrives, so no watermark could evict
streaming state. Requests are instead deduplicated against a stored table partitioned by day, and
each batch reads only the partitions it needs. Executors hold no state between batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.reservations.traffic import (
    count_hourly_requests,
    retry_sessions,
)
from tallyhouse.sources.scratch import materialize_to_parquet
from tallyhouse.sources.store import Progress, Store, Table, Write
from tallyhouse.streaming.sink import start_stream


def _daily_partitioned_table(name: str, timestamp_col: str) -> Table:
    return Table(
        name, partition="day_no", derived_as=f"unix_date(date({timestamp_col}))"
    )


REQUEST_RATES = _daily_partitioned_table("request_rates", "hour_start")
SESSIONS = _daily_partitioned_table("retry_sessions", "last_at")

_HOURLY_KEYS = ["pool_id", "hour_start"]


def start_request_rates(
    store: Store, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``REQUEST_RATES``, rewriting only the daily partitions whose counts changed."""

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        new_requests_df, seen_write = _deduplicate_requests(
            store, REQUEST_RATES, batch_df
        )
        affected_days, rates_df = [], count_hourly_requests(new_requests_df)
        if store.has(REQUEST_RATES):
            affected_days = REQUEST_RATES.partitions_of(rates_df)
            sum_exprs = [
                F.sum(name).alias(name) for name in rates_df.drop(*_HOURLY_KEYS).columns
            ]
            rates_df = (
                rates_df.unionByName(store.read(REQUEST_RATES, affected_days))
                .groupBy(*_HOURLY_KEYS)
                .agg(*sum_exprs)
            )
        store.commit(
            [REQUEST_RATES.replace_partitions(affected_days, rates_df), seen_write],
            progress,
        )

    projected_df = requests.select(
        "request_seq", "pool_id", "pesel", "requested_at", "op"
    )
    return start_stream(
        store, "request_rates", projected_df, process_batch, every=every
    )


def start_retry_sessions(
    store: Store, requests: DataFrame, gap_seconds: int = 600, every: str | None = None
) -> StreamingQuery:
    """Maintain ``SESSIONS``. A late request can extend a stored session or merge two.

    Spark's session windows emit only after the watermark passes, and process all of a person's rows
    in one task. Instead, each batch is merged with the same people's stored sessions that lie within
    the gap of its time range, and only the daily partitions with a changed session are rewritten.
    """

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        new_requests_df, seen_write = _deduplicate_requests(store, SESSIONS, batch_df)
        store.commit(
            [_merge_sessions(store, new_requests_df, gap_seconds), seen_write], progress
        )

    projected_df = requests.select("request_seq", "pesel", "requested_at", "op")
    gap_description = f"a gap of {gap_seconds} seconds"
    return start_stream(
        store,
        "retry_sessions",
        projected_df,
        process_batch,
        parameters=gap_description,
        every=every,
    )


def _merge_sessions(
    store: Store, new_requests_df: DataFrame, gap_seconds: int
) -> Write:
    if not store.has(SESSIONS):
        return SESSIONS.replace(retry_sessions(new_requests_df, gap_seconds))
    gap_interval = f"INTERVAL {gap_seconds:d} SECONDS"
    first_day = new_requests_df.selectExpr(
        f"unix_date(date(min(requested_at) - {gap_interval}))"
    ).first()[0]
    candidate_days = [
        day
        for day in store.partitions(SESSIONS)
        if first_day is not None and int(day) >= first_day
    ]
    time_ranges_df = new_requests_df.groupBy(expr("pesel AS caller")).agg(
        expr(f"min(requested_at) - {gap_interval} AS since"),
        expr(f"max(requested_at) + {gap_interval} AS until"),
    )
    overlap_condition = expr(
        "pesel = caller AND last_at >= since AND first_at <= until"
    )
    existing_df = materialize_to_parquet(
        store.read(SESSIONS, candidate_days).join(
            time_ranges_df, overlap_condition, "left_semi"
        )
    )
    merged_df = materialize_to_parquet(
        retry_sessions(new_requests_df, gap_seconds, existing_df)
    )
    removed_df = existing_df.exceptAll(merged_df)
    added_df = merged_df.exceptAll(existing_df)
    affected_days = SESSIONS.partitions_of(removed_df.union(added_df))
    unchanged_df = store.read(SESSIONS, affected_days).join(
        removed_df, ["pesel", "first_at"], "left_anti"
    )
    return SESSIONS.replace_partitions(
        affected_days, unchanged_df.unionByName(added_df)
    )


def _deduplicate_requests(
    store: Store, target_table: Table, batch_df: DataFrame
) -> tuple[DataFrame, Write]:
    """Return the requests not yet counted in ``target_table`` and a write marking them as seen."""
    seen_table = _daily_partitioned_table(f"{target_table.name}_seen", "requested_at")
    new_requests_df = batch_df.dropDuplicates(["request_seq"])
    if store.has(seen_table):
        seen_df = store.read(seen_table, seen_table.partitions_of(batch_df))
        new_requests_df = new_requests_df.join(seen_df, "request_seq", "left_anti")
    new_requests_df = materialize_to_parquet(new_requests_df)
    return new_requests_df, seen_table.append(
        new_requests_df.select("request_seq", "requested_at")
    )
