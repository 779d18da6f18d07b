"""Request traffic metrics: hourly counts and retry sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.functions.times import hour_start, whole_seconds
from tallyhouse.operators.ordered import cumulative_window
from tallyhouse.operators.reservations.rules import (
    IS_CANCEL,
    IS_MALFORMED,
    IS_RESERVE,
    IS_WELL_FORMED,
)


def count_hourly_requests(requests: DataFrame) -> DataFrame:
    """Count ``requests`` per pool and clock hour. The input must already be deduplicated."""
    return requests.groupBy(
        "pool_id", expr(f"{hour_start('requested_at')} AS hour_start")
    ).agg(
        expr("count(*) AS requests"),
        expr(f"count_if({IS_RESERVE}) AS reserves"),
        expr(f"count_if({IS_CANCEL}) AS cancels"),
        expr(f"count_if({IS_MALFORMED}) AS malformed"),
    )


def retry_sessions(
    requests: DataFrame,
    gap_seconds: int = 600,
    existing_sessions: DataFrame | None = None,
) -> DataFrame:
    """Sessionize each person's requests into ``pesel, first_at, last_at, requests, cancels``.

    Inactivity longer than ``gap_seconds`` ends a session. ``requests`` must be deduplicated and
    may extend or merge ``existing_sessions``, which are returned along with the new sessions.

    Requests in the same ``gap_seconds``-wide time bucket always share a session, so they are
    pre-aggregated before the shuffle. Each person's window partition then has at most one row per
    bucket, even for a bot.
    """
    if gap_seconds < 1:
        raise ValueError(f"The gap must be at least one second, not {gap_seconds}")
    time_bucket = expr(
        f"floor({whole_seconds('requested_at')} / {gap_seconds:d}) AS tick"
    )
    intervals = (
        requests.filter(IS_WELL_FORMED)
        .groupBy("pesel", time_bucket)
        .agg(
            expr("min(requested_at) AS first_at"),
            expr("max(requested_at) AS last_at"),
            expr("count(*) AS requests"),
            expr(f"count_if({IS_CANCEL}) AS cancels"),
        )
        .drop("tick")
    )
    if existing_sessions is not None:
        intervals = intervals.unionByName(existing_sessions)

    prev_max_end = F.max("last_at").over(
        cumulative_window(["pesel"], ["first_at"], current=False)
    )
    within_gap = f"first_at <= reach + INTERVAL {gap_seconds:d} SECONDS"
    session_start = f"max(if({within_gap}, NULL, first_at)) OVER (PARTITION BY pesel ORDER BY first_at)"
    return (
        intervals.withColumn("reach", prev_max_end)
        .withColumn("first_at", expr(session_start))
        .groupBy("pesel", "first_at")
        .agg(
            expr("max(last_at) AS last_at"),
            expr("sum(requests) AS requests"),
            expr("sum(cancels) AS cancels"),
        )
    )
