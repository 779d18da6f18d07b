"""Process batches that contain only reserve requests or only cancel requests.

With a single request type, each pool's counter is monotonic. The result of processing requests one
at a time can therefore be derived from counts, with no sequential step.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.operators.ordered import with_running_aggregates, with_running_count
from tallyhouse.operators.reservations.rules import (
    CALL_ORDER,
    HOLDER_KEYS,
    IS_CANCEL,
    IS_RESERVE,
    IS_WELL_FORMED,
    TICKET_KEYS,
    normalize_requests,
    with_status,
)
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import checkpoint_dataframe


def admit_reservations(
    requests: DataFrame, pools: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Return reserve outcomes: first come, first served, with one ticket per person and pool.

    Capacity is checked against the pool's counter, not against a count of its tickets.
    """
    reserve_requests = requests.filter(IS_RESERVE)
    claims = get_first_requests(reserve_requests, HOLDER_KEYS).join(
        tickets, HOLDER_KEYS, "left_anti"
    )
    return allocate_seats_in_order(reserve_requests, claims, pools)


def admit_single_pool(requests: DataFrame, limit: int) -> DataFrame:
    """Return reserve outcomes for one shared pool of ``limit`` seats, ignoring ``pool_id``."""
    reserve_requests = requests.filter(IS_RESERVE)
    claims = checkpoint_dataframe(
        get_first_requests(reserve_requests, ["pesel"]).select("request_seq")
    )
    last_seat = (
        with_running_count(claims, CALL_ORDER, "place")
        .filter(f"place = {limit:d}")
        .collect()
    )
    sold_out = (
        f"request_seq > {last_seat[0].request_seq}" if last_seat else f"{limit:d} <= 0"
    )
    return _build_outcomes(
        _flag_claims(reserve_requests, claims), pool_full=sold_out, no_pool="false"
    )


def cancel_reservations(
    requests: DataFrame, pools: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Return cancel outcomes: the first request matching a ticket's pool, person and token wins."""
    cancel_requests = requests.filter(IS_CANCEL)
    first_cancels = get_first_requests(cancel_requests.filter("idr <> ''"), TICKET_KEYS)
    flagged = _flag_claims(
        cancel_requests, first_cancels.join(tickets, TICKET_KEYS, "left_semi")
    )
    known_pools = pools.selectExpr("pool_id", "true AS known")
    joined = lookup_join(flagged, known_pools, ["pool_id"], spread_by="request_seq")
    return _build_outcomes(joined, pool_full="false", no_pool="known IS NULL").drop(
        "known"
    )


def get_first_requests(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the lowest ``request_seq`` per ``keys`` among requests with a valid person id."""
    grouped = requests.filter(IS_WELL_FORMED).groupBy(*keys)
    return grouped.agg(expr("min(request_seq) AS request_seq"))


def allocate_seats_in_order(
    reserve_requests: DataFrame, claims: DataFrame, pools: DataFrame
) -> DataFrame:
    """Return reserve outcomes, granting seats to the eligible ``claims`` until each pool is full.

    Only the claims are ranked, to find the one that takes each pool's last seat. Every request is
    then compared with that cutoff.
    """
    claims = checkpoint_dataframe(claims.select("pool_id", "request_seq"))
    free_seats = get_free_seats(pools)
    ranked = with_running_aggregates(
        claims, ["pool_id"], CALL_ORDER, sums={"place": "1"}, group_facts=free_seats
    )
    last_seats = ranked.filter("place = free").selectExpr(
        "pool_id", "request_seq AS last_seat"
    )
    cutoffs = checkpoint_dataframe(free_seats.join(last_seats, "pool_id", "left"))
    joined = lookup_join(
        _flag_claims(reserve_requests, claims),
        cutoffs,
        ["pool_id"],
        spread_by="request_seq",
    )
    sold_out = "free <= 0 OR request_seq > last_seat"
    return _build_outcomes(joined, pool_full=sold_out, no_pool="free IS NULL").drop(
        "free", "last_seat"
    )


def get_free_seats(pools: DataFrame) -> DataFrame:
    """Return ``pool_id, free``, where ``free`` is negative for an overbooked pool."""
    return pools.selectExpr(
        "pool_id", "max_reservations - current_reservations AS free"
    )


def _flag_claims(requests: DataFrame, claims: DataFrame) -> DataFrame:
    """Normalize requests and add the ``claims`` flag. The join key is unique, so it cannot skew."""
    claim_flags = claims.selectExpr("request_seq", "true AS claims")
    return normalize_requests(requests).join(claim_flags, "request_seq", "left")


def _build_outcomes(flagged: DataFrame, *, pool_full: str, no_pool: str) -> DataFrame:
    succeeded = f"claims AND ({pool_full}) IS NOT TRUE"
    outcomes = with_status(
        flagged, succeeded=succeeded, pool_full=pool_full, no_pool=no_pool
    )
    return outcomes.selectExpr("* EXCEPT (claims)", "request_seq AS turn")
