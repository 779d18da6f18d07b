"""Unmet demand analysis: sellouts, late requests, required capacity and waiting lists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.operators.ordered import with_running_aggregates
from tallyhouse.operators.reservations.admission import get_free_seats
from tallyhouse.operators.reservations.replay import (
    COUNTER_DELTA,
    replay_requests,
    replay_without_limits,
)
from tallyhouse.operators.reservations.rules import (
    ARRIVAL_ORDER,
    CALL_ORDER,
    HOLDER_KEYS,
    IS_SUCCESS,
    IS_RESERVE,
    IS_WELL_FORMED,
    POOL_FULL,
)
from tallyhouse.sources.scratch import checkpoint_dataframe

_IS_REJECTED_POOL_FULL = f"status = {POOL_FULL} AND {IS_WELL_FORMED}"


def pool_sellout(
    outcomes: DataFrame, pools: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Return the replayed request that first filled each pool, and the pool's rejected demand.

    ``refused_full`` counts pool-full rejections with a well-formed PESEL. ``people_left_out``
    counts the distinct people rejected, excluding those who hold a ticket after the replay.
    """
    fills_pool = f"{IS_SUCCESS} AND {IS_RESERVE} AND counter = max_reservations"
    per_person = (
        outcomes.filter(f"{IS_SUCCESS} OR {_IS_REJECTED_POOL_FULL}")
        .groupBy(*HOLDER_KEYS)
        .agg(
            expr(f"min(request_seq) FILTER (WHERE {fills_pool}) AS filled_seq"),
            expr(
                f"min_by(requested_at, request_seq) FILTER (WHERE {fills_pool}) AS filled_at"
            ),
            expr(f"count_if(status = {POOL_FULL}) AS refusals"),
            expr(
                f"max_by({IS_RESERVE}, request_seq) FILTER (WHERE {IS_SUCCESS}) AS holds_now"
            ),
        )
        .join(
            tickets.selectExpr(*HOLDER_KEYS, "true AS held_before"), HOLDER_KEYS, "left"
        )
    )
    is_left_out = "refusals > 0 AND NOT coalesce(holds_now, held_before, false)"
    per_pool = per_person.groupBy("pool_id").agg(
        expr("min(filled_seq) AS sold_out_seq"),
        expr("min_by(filled_at, filled_seq) AS sold_out_at"),
        expr("sum(refusals) AS refused_full"),
        expr(f"count_if({is_left_out}) AS people_left_out"),
    )
    all_pools = pools.select("pool_id").join(per_pool, "pool_id", "left")
    return all_pools.fillna({"refused_full": 0, "people_left_out": 0})


def late_request_impact(
    requests: DataFrame, pools: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Return the requests that succeed in either call order or arrival order, but not both."""
    request_keys = ["request_seq", "pool_id", "op", "pesel"]
    call_order_successes, arrival_order_successes = (
        replay_requests(requests, pools, tickets, order)
        .filter(IS_SUCCESS)
        .selectExpr(*request_keys, f"{order == ARRIVAL_ORDER} AS on_arrival")
        for order in (CALL_ORDER, ARRIVAL_ORDER)
    )
    successes = call_order_successes.union(arrival_order_successes).groupBy(
        *request_keys
    )
    success_counts = successes.agg(
        expr("count(*) AS wins"), expr("max(on_arrival) AS won_on_arrival")
    )
    return success_counts.filter("wins = 1").drop("wins")


def required_capacity(
    requests: DataFrame, pools: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Return each pool's ``seats_needed`` to admit everyone and ``shortfall`` against its limit.

    ``seats_needed`` is the peak counter in a replay without limits. It can be lower than the number
    of applicants because cancelled seats are reused. Without a limit, each person's requests are
    independent of everyone else's, so no step has to process a whole pool sequentially.
    """
    replayed = replay_without_limits(requests, tickets)
    calls = replayed.selectExpr("pool_id", *CALL_ORDER, f"{COUNTER_DELTA} AS move")
    deltas = checkpoint_dataframe(calls.filter("move <> 0"))
    running_sums = with_running_aggregates(
        deltas, ["pool_id"], CALL_ORDER, sums={"net": "move"}, group_facts=pools
    )
    # A counter clamped at 0 equals the unclamped running sum minus its running minimum below 0.
    unclamped = "current_reservations + net"
    minima = {"lowest": f"if(move < 0, least({unclamped}, 0), 0)"}
    counters = with_running_aggregates(
        checkpoint_dataframe(running_sums), ["pool_id"], CALL_ORDER, minima=minima
    )
    peaks = counters.groupBy("pool_id").agg(expr(f"max({unclamped} - lowest) AS peak"))
    seats_needed = "greatest(current_reservations, peak)"
    return pools.join(peaks, "pool_id", "left").selectExpr(
        "pool_id",
        "max_reservations",
        f"{seats_needed} AS seats_needed",
        f"greatest({seats_needed} - max_reservations, 0) AS shortfall",
    )


def waiting_list(
    attempts: DataFrame, pools: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Return people rejected by a full pool who still have no ticket, ranked by first rejection.

    ``offered`` flags those whose queue position is within the pool's current free seats.
    """
    rejected = (
        attempts.filter(_IS_REJECTED_POOL_FULL)
        .groupBy(*HOLDER_KEYS)
        .agg(expr("min(attempt_id) AS first_attempt_id"), expr("count(*) AS refusals"))
    )
    waiting = checkpoint_dataframe(rejected.join(tickets, HOLDER_KEYS, "left_anti"))
    queue = with_running_aggregates(
        waiting,
        ["pool_id"],
        ["first_attempt_id"],
        sums={"queue_no": "1"},
        group_facts=get_free_seats(pools),
    )
    return queue.filter("free IS NOT NULL").selectExpr(
        *rejected.columns, "queue_no", "queue_no <= free AS offered"
    )
