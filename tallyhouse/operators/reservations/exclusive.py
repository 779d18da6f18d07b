"""Admission with a limit of one ticket per person across all pools.

This makes pools interdependent: a request can succeed only if the same person's earlier requests
failed, which in turn depends on when other pools filled up.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.ordered import with_running_aggregates
from tallyhouse.operators.reservations.admission import (
    get_first_requests,
    get_free_seats,
    allocate_seats_in_order,
)
from tallyhouse.operators.reservations.rules import CALL_ORDER, IS_RESERVE
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import (
    Workspace,
    checkpoint_dataframe,
    materialize_to_parquet,
)

_CLAIM_KEYS = ["pool_id", "request_seq"]


def admit_one_ticket_overall(
    requests: DataFrame, pools: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Return the same outcomes as processing all reserves sequentially across pools.

    Each iteration resolves, in parallel, the claims whose outcome no longer depends on other
    claims. Removing the winners' other claims lets the next iteration resolve more. The loop
    continues while it at least halves the claims, so the iteration count is at most logarithmic.
    The remaining claims are split into groups of pools that share no claimant; groups run in
    parallel, and each one is processed sequentially.
    """
    reserves = requests.filter(IS_RESERVE)
    # If a person's first request to a pool is rejected, their later ones are rejected too.
    first_requests = checkpoint_dataframe(
        get_first_requests(reserves, ["pool_id", "pesel"])
    )
    claims = checkpoint_dataframe(
        _exclude_people(
            first_requests, materialize_to_parquet(tickets.select("pesel").distinct())
        )
    )
    seats = get_free_seats(pools)
    remaining_count = claims.count()

    workspace = Workspace(requests.sparkSession)
    winner_dfs = []
    for iteration in count():
        candidates = workspace.keep(f"alive{iteration}", _settle(claims, seats))
        winning_claims = candidates.filter("wins")
        winner_dfs.append(winning_claims.select(*_CLAIM_KEYS))
        seats = workspace.keep("seats", _get_remaining_seats(seats, winning_claims))
        claims = workspace.keep(
            "claims",
            _exclude_people(candidates.drop("wins"), winning_claims.select("pesel")),
        )
        previous_count = remaining_count
        remaining_count = claims.count()
        if not 0 < 2 * remaining_count <= previous_count:
            break

    grouped_claims = lookup_join(
        claims,
        _group_connected_pools(seats, claims),
        ["pool_id"],
        spread_by="pesel",
        how="inner",
    )
    return allocate_seats_in_order(
        reserves,
        reduce(DataFrame.union, winner_dfs, _resolve_claims_by_group(grouped_claims)),
        pools,
    )


def _exclude_people(claims: DataFrame, people: DataFrame) -> DataFrame:
    return lookup_join(
        claims, people, ["pesel"], spread_by="request_seq", how="left_anti"
    )


def _settle(claims: DataFrame, seats: DataFrame) -> DataFrame:
    """Drop claims that are guaranteed to lose, and set ``wins`` on those guaranteed to win.

    A person's earliest claim gets a seat unless the pool is full, so it wins if the pool has room
    for every claim up to and including it. Any claim loses if the preceding claims that are their
    claimants' earliest already fill the pool.
    """
    earliest_claims = claims.groupBy("pesel").agg(
        expr("min(request_seq) AS request_seq")
    )
    earliest_flags = earliest_claims.selectExpr("request_seq", "1 AS earliest")
    ranked_claims = with_running_aggregates(
        checkpoint_dataframe(
            claims.join(earliest_flags, "request_seq", "left").fillna({"earliest": 0})
        ),
        ["pool_id"],
        CALL_ORDER,
        sums={"claims_so_far": "1", "earliest_so_far": "earliest"},
        group_facts=seats,
    )
    return ranked_claims.filter("earliest_so_far - earliest < free").selectExpr(
        *claims.columns, "earliest = 1 AND claims_so_far <= free AS wins"
    )


def _get_remaining_seats(seats: DataFrame, winning_claims: DataFrame) -> DataFrame:
    joined = seats.join(winning_claims.groupBy("pool_id").count(), "pool_id", "left")
    return joined.selectExpr("pool_id", "free - coalesce(count, 0) AS free").filter(
        "free > 0"
    )


def _group_connected_pools(seats: DataFrame, claims: DataFrame) -> DataFrame:
    """Add ``group`` to ``seats``: the connected component of pools linked by shared claimants."""
    min_pool_ids = materialize_to_parquet(
        claims.groupBy("pesel").agg(expr("min(pool_id) AS a"))
    )
    edges = lookup_join(
        claims, min_pool_ids, ["pesel"], spread_by="pool_id"
    ).selectExpr("a", "pool_id AS b")
    components = connected_components(edges).selectExpr("node AS pool_id", "component")
    joined = seats.join(components, "pool_id", "left")
    return materialize_to_parquet(
        joined.selectExpr("pool_id", "free", "coalesce(component, pool_id) AS group")
    )


def _resolve_claims_by_group(claims: DataFrame) -> DataFrame:
    """Return the winning claims, processing each ``group`` sequentially in call order."""

    def select_winners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group = None
        for batch in batches:
            win_mask = []
            columns = (
                batch[name].to_pylist()
                for name in ("group", "pool_id", "pesel", "free")
            )
            for group, pool_id, pesel, free_seats in zip(*columns):
                if group != current_group:
                    current_group = group
                    remaining_seats = {}
                    admitted = set()
                win_mask.append(
                    remaining_seats.setdefault(pool_id, free_seats) > 0
                    and pesel not in admitted
                )
                if win_mask[-1]:
                    remaining_seats[pool_id] -= 1
                    admitted.add(pesel)
            yield batch.filter(pa.array(win_mask, pa.bool_())).select(_CLAIM_KEYS)

    sorted_claims = claims.repartition("group").sortWithinPartitions(
        "group", *CALL_ORDER
    )
    return sorted_claims.mapInArrow(select_winners, claims.select(*_CLAIM_KEYS).schema)
