"""Ticket state, pool counters and audit rows derived from request outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.operators.ordered import running_count_with_total
from tallyhouse.operators.reservations.rules import (
    CALL_ORDER,
    HOLDER_KEYS,
    IS_CANCEL,
    IS_SUCCESS,
    IS_RESERVE,
    TICKET_KEYS,
)
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import materialize_to_parquet


def active_reservations(outcomes: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return the tickets held after ``outcomes``: those issued more times than cancelled."""
    changes = outcomes.filter(IS_SUCCESS).selectExpr(
        *TICKET_KEYS,
        f"if({IS_RESERVE}, 1, -1) AS change",
        "requested_at AS created_at",
        "turn",
    )
    initial_tickets = tickets.selectExpr(
        *TICKET_KEYS, "1 AS change", "created_at", "NULL AS turn"
    )
    balances = (
        changes.union(initial_tickets)
        .groupBy(*TICKET_KEYS)
        .agg(
            expr("coalesce(max_by(created_at, turn), max(created_at)) AS created_at"),
            expr("sum(change) > 0 AS held"),
        )
    )
    return balances.filter("held").drop("held")


def get_ticket_changes(outcomes: DataFrame) -> DataFrame:
    """Return the ticket from the latest success per person and pool, with a ``released`` flag."""
    latest_change = f"max_by(struct(idr, requested_at AS created_at, {IS_CANCEL} AS released), turn) AS last"
    return (
        outcomes.filter(IS_SUCCESS)
        .groupBy(*HOLDER_KEYS)
        .agg(expr(latest_change))
        .select(*HOLDER_KEYS, "last.*")
    )


def get_counter_changes(outcomes: DataFrame) -> DataFrame:
    """Return the final state of each pool that had a successful request in a replay."""
    successes_by_pool = outcomes.filter(IS_SUCCESS).groupBy(
        "pool_id", "max_reservations"
    )
    return successes_by_pool.agg(expr("max_by(counter, turn) AS current_reservations"))


def summarize_pool_activity(
    outcomes: DataFrame, keys: Sequence[str] = ("pool_id",), turn: str = "turn"
) -> DataFrame:
    """Aggregate a replay into ``requests, admitted, cancelled, closing_counter`` by ``keys``.

    Requests to unknown pools are excluded.
    """
    return (
        outcomes.filter("counter IS NOT NULL")
        .groupBy(*keys)
        .agg(
            expr("count(*) AS requests"),
            expr(f"count_if({IS_SUCCESS} AND {IS_RESERVE}) AS admitted"),
            expr(f"count_if({IS_SUCCESS} AND {IS_CANCEL}) AS cancelled"),
            expr(f"max_by(counter, {turn}) AS closing_counter"),
        )
    )


def pool_occupancy(outcomes: DataFrame, pools: DataFrame) -> DataFrame:
    """Return every pool's state after a replay, with ``admitted`` and ``cancelled`` counts."""
    return pools.join(summarize_pool_activity(outcomes), "pool_id", "left").selectExpr(
        "pool_id",
        "max_reservations",
        "coalesce(closing_counter, current_reservations) AS current_reservations",
        "coalesce(admitted, 0) AS admitted",
        "coalesce(cancelled, 0) AS cancelled",
    )


def apply_cancels_to_pools(outcomes: DataFrame, pools: DataFrame) -> DataFrame:
    """Decrement each pool's counter by its successful cancels in a batch, clamping at 0."""
    cancel_counts = outcomes.filter(IS_SUCCESS).groupBy("pool_id").count()
    updated_counter = "if(count IS NULL, current_reservations, greatest(current_reservations - count, 0))"
    joined = pools.join(cancel_counts, "pool_id", "left")
    return joined.withColumn("current_reservations", expr(updated_counter)).drop(
        "count"
    )


def attempt_log(
    outcomes: DataFrame, last_attempt_id: int = 0, order: Sequence[str] = CALL_ORDER
) -> tuple[DataFrame, int]:
    """Return ``outcomes`` as audit rows numbered after ``last_attempt_id``, and the new last ID."""
    numbered, last_id = running_count_with_total(
        outcomes, order, "attempt_id", start=last_attempt_id
    )
    return numbered.withColumnRenamed("requested_at", "attempt_at"), last_id


def lookup_reservations(tickets: DataFrame, people: DataFrame) -> DataFrame:
    """Return ``pool_id, pesel, idr`` for every ticket whose ``pesel`` is in ``people``."""
    lookup_keys = people.select("pesel").filter("pesel <> ''").distinct()
    matched_tickets = lookup_join(
        tickets,
        materialize_to_parquet(lookup_keys),
        ["pesel"],
        spread_by="pool_id",
        how="left_semi",
    )
    return matched_tickets.select(*TICKET_KEYS)
