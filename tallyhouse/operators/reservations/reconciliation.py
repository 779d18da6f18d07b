"""Consistency checks between pool counters, tickets and the audit log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tallyhouse.operators.ordered import with_running_aggregates
from tallyhouse.operators.reservations.audit import HAS_TICKET_KEY, ticket_lifetimes
from tallyhouse.operators.reservations.rules import (
    HOLDER_KEYS,
    IS_SUCCESS,
    IS_GRANT,
    TICKET_KEYS,
)
from tallyhouse.sources.scratch import checkpoint_dataframe


def find_counter_discrepancies(pools: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return pools that are overbooked, unknown, or whose counter differs from their ticket count.

    For an unknown pool, every column except ``pool_id`` and ``tickets`` is null.
    """
    ticket_counts = tickets.groupBy("pool_id").agg(expr("count(*) AS tickets"))
    joined = pools.join(ticket_counts, "pool_id", "full").fillna({"tickets": 0})
    return joined.selectExpr(
        "pool_id",
        "max_reservations",
        "current_reservations AS stored_counter",
        "tickets",
        "current_reservations - tickets AS drift",
        "tickets > max_reservations AS overbooked",
    ).filter("drift IS NULL OR drift <> 0 OR overbooked")


def repair_pool_counters(pools: DataFrame, discrepancies: DataFrame) -> DataFrame:
    """Reset pool counters to the ticket counts reported by ``find_counter_discrepancies``."""
    joined = pools.join(discrepancies.select("pool_id", "tickets"), "pool_id", "left")
    corrected_counter = coalesce("tickets", "current_reservations")
    return joined.withColumn("current_reservations", corrected_counter).drop("tickets")


def find_log_discrepancies(attempts: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return tickets whose latest successful audit log entry disagrees with the ticket table.

    ``finding`` is ``ticket_missing`` (granted but not held), ``still_held`` (released but held)
    or ``never_logged``.
    """
    latest_entries = (
        attempts.filter(f"{IS_SUCCESS} AND {HAS_TICKET_KEY}")
        .groupBy(*TICKET_KEYS)
        .agg(
            expr("max(attempt_id) AS last_attempt_id"),
            expr(f"max_by({IS_GRANT}, attempt_id) AS granted"),
        )
    )
    finding_expr = """CASE
        WHEN granted IS NULL THEN 'never_logged'
        WHEN granted AND held IS NULL THEN 'ticket_missing'
        WHEN NOT granted AND held THEN 'still_held' END"""
    joined = latest_entries.join(
        tickets.selectExpr(*TICKET_KEYS, "true AS held"), TICKET_KEYS, "full"
    )
    findings = joined.selectExpr(
        *TICKET_KEYS, f"{finding_expr} AS finding", "last_attempt_id"
    )
    return findings.filter("finding IS NOT NULL")


def double_bookings(attempts: DataFrame) -> DataFrame:
    """Return logged grants that left a person holding multiple tickets to the same pool.

    ``tickets_held`` is the count after the grant. Each row indicates a race condition between
    callers, or an earlier grant that was logged but rolled back.
    """
    lifetimes = ticket_lifetimes(attempts.filter(HAS_TICKET_KEY))
    deltas = lifetimes.selectExpr(
        *HOLDER_KEYS, "stack(2, grant_id, 1, release_id, -1) AS (attempt_id, move)"
    ).filter("attempt_id IS NOT NULL")
    running_counts = with_running_aggregates(
        checkpoint_dataframe(deltas),
        HOLDER_KEYS,
        ["attempt_id"],
        sums={"tickets_held": "move"},
    )
    return running_counts.filter("move = 1 AND tickets_held > 1").select(
        "attempt_id", *HOLDER_KEYS, "tickets_held"
    )
