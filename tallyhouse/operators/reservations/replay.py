"""Replay of a request log with interleaved reserves and cancels.

Whether a cancel succeeds depends on an earlier admission, and later admissions depend on that
cancel. Pools are independent, so a regular pool, whose calls are a fraction of one task's share, is
replayed in a single pass over its calls and its callers' tickets.

Callers only affect each other once seats run out, so even a hot (skewed) pool can mostly be
processed in parallel. Its calls are split into *periods* of roughly equal traffic, and then:

1. Replay each person's calls without a capacity limit. A cancel that matches no earlier ticket or
   reserve always fails.
2. Aggregate by pool and period to find the first period in which a pool may be *contested*. The
   results of step 1 are final before that period.
3. From that period on, use an upper bound on the free seats to reject reserves made to a full pool.
4. Process only the unresolved calls sequentially, per pool and once each. This produces a counter
   *snapshot* at the start of each period and at each contested success.
5. Derive every call's outcome and counter from the preceding snapshots in its period.

Steps 2 to 4 select only the columns they need.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.operators.ordered import (
    MAX_RANGE_BUCKETS,
    RANGE_BUCKET,
    with_hot_slices,
)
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
from tallyhouse.operators.reservations.sequential import (
    CANCEL,
    CONTINUE,
    HOLD,
    OPEN,
    RELEASE,
    RESERVE,
    SKIP,
    STEP_COLUMNS,
    whole_pools,
    within_limits,
    without_limits,
)
from tallyhouse.operators.skew import apply_bloom_filter
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import Workspace, materialize_to_parquet

# The change that a row from ``replay_without_limits`` makes to its pool's counter.
COUNTER_DELTA = f"int(succeeded) * CASE WHEN {IS_RESERVE} THEN 1 WHEN {IS_CANCEL} THEN -1 ELSE 0 END"

_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_FULL_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# Columns that the replay adds to each call.
_DECISION_COLUMNS = ("max_reservations", "counter", "succeeded")


def replay_requests(
    requests: DataFrame,
    pools: DataFrame,
    tickets: DataFrame,
    order: Sequence[str] = CALL_ORDER,
    already_decided: DataFrame | None = None,
) -> DataFrame:
    """Return the outcomes of processing each pool's reserves and cancels sequentially in ``order``.

    ``order`` names a unique numeric column, optionally preceded by a 32-bit batch number column.

    A cancel frees the seat and lets the person reserve again. Requests are deduplicated. Other
    operations are ignored, as is any ``request_seq`` in ``already_decided``. Each outcome also
    includes its sort key (``turn``), the pool's ``max_reservations`` and the pool's ``counter``
    after the request; the last two are null for an unknown pool.
    """
    place = order[-1]
    spark = requests.sparkSession
    workspace = Workspace(spark)
    input_builders = {
        "calls": lambda: _get_pending_calls(requests, order, already_decided),
        "held": lambda: callers_tickets(tickets, requests, requests.count()).select(
            *TICKET_KEYS
        ),
    }
    calls, held_tickets = run_concurrently(
        spark, lambda name: workspace.keep(name, input_builders[name]()), input_builders
    )
    # Safe to collect: only hot pools are split, and there are at most a thousand of them.
    hot_pools = (
        calls.filter(f"pmod(period, {MAX_RANGE_BUCKETS}) > 0")
        .select("pool_id")
        .distinct()
        .collect()
    )
    is_hot = col("pool_id").isin([pool_id for (pool_id,) in hot_pools]).eqNullSafe(True)

    decisions = _replay_regular_pools(
        calls.filter(~is_hot), pools, held_tickets.filter(~is_hot), place
    )
    if hot_pools:
        decisions = decisions.unionByName(
            _replay_hot_pools(
                calls.filter(is_hot), pools, held_tickets.filter(is_hot), place
            )
        )
    turn_expr = f"struct({', '.join(order)}) AS turn"
    outcomes = decisions.selectExpr(*requests.columns, turn_expr, *_DECISION_COLUMNS)
    return with_status(
        outcomes,
        succeeded="succeeded",
        pool_full="counter >= max_reservations",
        no_pool="counter IS NULL",
    ).drop("succeeded")


def replay_without_limits(
    requests: DataFrame,
    tickets: DataFrame,
    order: Sequence[str] = CALL_ORDER,
    already_decided: DataFrame | None = None,
) -> DataFrame:
    """Return deduplicated calls with ``succeeded`` computed as if pools had no capacity limit.

    Callers' initial tickets are included as rows with a null ``op`` and ``period``. Every row has
    a ``step``, the person's ``last_period`` and a ``newcomer`` flag, which marks the first reserve
    of a person with no initial ticket.
    """
    return _replay_by_person(
        _get_pending_calls(requests, order, already_decided), tickets, order[-1]
    )


def callers_tickets(
    tickets: DataFrame, requests: DataFrame, request_count: int
) -> DataFrame:
    """Filter ``tickets`` to those whose holder has a request for the same pool.

    Other tickets affect no outcome, so the Bloom filter's few false positives are harmless.
    """
    return apply_bloom_filter(tickets, requests.select(*HOLDER_KEYS), request_count)


def _get_pending_calls(
    requests: DataFrame, order: Sequence[str], already_decided: DataFrame | None
) -> DataFrame:
    """Return the undecided reserves and cancels, deduplicated and assigned a ``period``."""
    *batch_cols, place = order
    if len(batch_cols) > 1:
        raise ValueError(f"An order has one or two columns, not {order}")
    raw_calls = requests.filter(f"{IS_RESERVE} OR {IS_CANCEL}")
    calls = with_hot_slices(
        normalize_requests(raw_calls), ["pool_id"], place, measured_on=raw_calls
    )
    if already_decided is not None:
        calls = calls.join(already_decided, "request_seq", "left_anti")
    period_expr = " + ".join(
        [*(f"{MAX_RANGE_BUCKETS}L * {name}" for name in batch_cols), RANGE_BUCKET]
    )
    return calls.selectExpr(*requests.columns, f"{period_expr} AS period")


def _replay_regular_pools(
    calls: DataFrame, pools: DataFrame, tickets: DataFrame, place: str
) -> DataFrame:
    """Add ``_DECISION_COLUMNS`` to the calls of regular pools, using a single shuffle by pool."""
    step_expr = f"""CASE WHEN NOT {IS_WELL_FORMED} THEN {SKIP} WHEN {IS_RESERVE} THEN {RESERVE}
        WHEN idr IS NULL THEN {SKIP} ELSE {CANCEL} END AS step"""
    openings = pools.filter("pool_id IS NOT NULL").selectExpr(
        "pool_id",
        f"{OPEN} AS step",
        "max_reservations AS seats",
        "bigint(current_reservations) AS counter",
    )
    steps = (
        calls.selectExpr("*", step_expr, "false AS succeeded")
        .unionByName(
            tickets.selectExpr(*TICKET_KEYS, f"{HOLD} AS step"),
            allowMissingColumns=True,
        )
        .unionByName(openings, allowMissingColumns=True)
    )
    return (
        steps.repartition("pool_id")
        .sortWithinPartitions("pool_id", "period", place)
        .mapInArrow(whole_pools, steps.schema)
        .filter("op IS NOT NULL")
        .withColumnRenamed("seats", "max_reservations")
        .select(*calls.columns, *_DECISION_COLUMNS)
    )


def _replay_hot_pools(
    calls: DataFrame, pools: DataFrame, tickets: DataFrame, place: str
) -> DataFrame:
    """Add ``_DECISION_COLUMNS`` to the calls of hot pools (steps 1-5 in the module docstring)."""
    unlimited_replay = materialize_to_parquet(_replay_by_person(calls, tickets, place))
    contested_steps = _select_contested_steps(
        unlimited_replay, _build_period_openings(unlimited_replay, pools), place
    )
    snapshots = (
        contested_steps.repartition("pool_id")
        .sortWithinPartitions("pool_id", "period", place)
        .mapInArrow(within_limits, contested_steps.drop(*STEP_COLUMNS).schema)
    )

    # A snapshot has a null ``op``, so it sorts immediately before the call it confirms.
    running_window = (
        f"OVER (PARTITION BY pool_id, period ORDER BY {place}, op {_CUMULATIVE_FRAME})"
    )
    is_contested = f"first(contested) {running_window}"
    is_confirmed = (
        f"last(if(op IS NULL, {place}, NULL), true) {running_window} <=> {place}"
    )
    return (
        unlimited_replay.filter("op IS NOT NULL")
        .unionByName(snapshots, allowMissingColumns=True)
        .selectExpr(
            *calls.columns,
            f"first(seats) {running_window} AS max_reservations",
            f"last(counter, true) {running_window} + if({is_contested}, 0, sum({COUNTER_DELTA}) {running_window}) AS counter",
            f"if({is_contested}, {is_confirmed}, succeeded) AS succeeded",
        )
        .filter("op IS NOT NULL")
    )


def _replay_by_person(calls: DataFrame, tickets: DataFrame, place: str) -> DataFrame:
    """Compute ``replay_without_limits`` for calls that already have a ``period``."""
    events = calls.unionByName(
        tickets.select(*TICKET_KEYS), allowMissingColumns=True
    ).selectExpr(
        *calls.columns,
        # Calls without a valid PESEL are unrelated; salt them so they don't all land in one task.
        f"if({IS_WELL_FORMED}, NULL, coalesce(request_seq, 0)) AS nobody",
    )

    # Putting ``pesel`` first lets the sort resolve most comparisons from the short key prefix.
    person_partition = "PARTITION BY pesel, pool_id, nobody"
    full_window = f"OVER ({person_partition} ORDER BY period, {place} {_FULL_FRAME})"
    is_claim = f"(nobody IS NULL AND (op IS NULL OR {IS_RESERVE}))"
    has_prior_claim = f"max({is_claim}) OVER ({person_partition} ORDER BY period, {place} {_PRECEDING_FRAME})"
    events = events.repartition(*HOLDER_KEYS, "nobody").selectExpr(
        "*",
        f"CASE WHEN NOT {is_claim} THEN {SKIP} WHEN op IS NULL THEN {HOLD} ELSE {RESERVE} END AS step",
        f"{is_claim} AND {has_prior_claim} IS NOT TRUE AS succeeded",
        f"{is_claim} AND {has_prior_claim} IS NOT TRUE AND op IS NOT NULL AS newcomer",
        f"max(period) {full_window} AS last_period",
        f"max({is_claim}) {full_window} AND max({IS_CANCEL}) {full_window} AS may_cancel",
    )

    # For a person who never cancels, only the first reserve can succeed. Ticket holders with no
    # calls have a null ``may_cancel`` and are filtered out.
    follows_claim = (
        f"lag({is_claim}) OVER ({person_partition}, idr ORDER BY period, {place})"
    )
    step_expr = (
        f"if({IS_CANCEL} AND idr IS NOT NULL AND {follows_claim}, {CANCEL}, step)"
    )
    replayed = (
        events.filter("may_cancel")
        .withColumn("step", expr(step_expr))
        .sortWithinPartitions("pesel", "pool_id", "period", place)
        .mapInArrow(without_limits, events.schema)
    )
    decisions = events.filter("NOT may_cancel").union(replayed)
    return decisions.drop("nobody", "may_cancel")


def _build_period_openings(calls: DataFrame, pools: DataFrame) -> DataFrame:
    """Build an ``OPEN`` row per known pool and period, with the pool's first contested period.

    ``counter`` is exact up to and including that period. ``free`` is an upper bound: it assumes
    that every cancel that could succeed does, after the period's newcomers have taken the seats
    available to them. A counter lower than the number of tickets held may be clamped at 0, which
    also requires sequential processing.
    """
    period_totals = calls.groupBy("pool_id", "period").agg(
        expr(f"count_if(succeeded AND step = {RESERVE}) AS taken"),
        expr(f"count_if(succeeded AND step = {CANCEL}) AS returned"),
        expr(f"count_if(step = {HOLD}) AS held"),
        expr(f"count_if(step = {CANCEL}) AS cancels"),
        expr("count_if(newcomer) AS newcomers"),
    )
    preceding_window = f"OVER (PARTITION BY pool_id ORDER BY period {_PRECEDING_FRAME})"
    may_exceed_limit = "taken > 0 AND counter + taken > max_reservations"
    may_clamp = f"returned > greatest(counter, 0) AND sum(held) {preceding_window} > current_reservations"
    return (
        period_totals.join(pools, "pool_id")
        .selectExpr(
            "*",
            f"current_reservations + coalesce(sum(taken - returned) {preceding_window}, 0) AS counter",
            f"coalesce(sum(cancels - newcomers) {preceding_window}, 0) AS freed",
        )
        .selectExpr(
            "*",
            f"({may_exceed_limit}) OR ({may_clamp}) OR (returned > 0 AND counter < 0) AS is_contested",
            f"""freed + greatest(max_reservations - current_reservations, 0,
                max(newcomers - freed) {preceding_window}) AS free""",
        )
        .selectExpr(
            "pool_id",
            "period",
            f"{OPEN} AS step",
            "max_reservations AS seats",
            "counter",
            "free",
            "min(if(is_contested, period, NULL)) OVER (PARTITION BY pool_id) AS contested_from",
        )
    )


def _select_contested_steps(
    calls: DataFrame, openings: DataFrame, place: str
) -> DataFrame:
    """Select the steps that must be processed sequentially for each pool.

    These are the period openings, the contested calls that may succeed, and the earlier successes
    of people with calls in a contested period, which become ``HOLD`` and ``RELEASE`` steps.
    """
    steps = calls.filter(f"step <> {SKIP}").select(
        "pool_id",
        "period",
        place,
        *STEP_COLUMNS,
        "succeeded",
        "newcomer",
        "last_period",
    )
    period_window = f"PARTITION BY pool_id, period ORDER BY {place}, step"
    free_delta = f"int(step = {CANCEL}) - int(newcomer)"
    may_succeed = f"step = {CANCEL} OR step = {RESERVE} AND has_room"
    carries_over = "succeeded AND last_period >= contested_from"
    return (
        steps.unionByName(openings, allowMissingColumns=True)
        .selectExpr(
            "* EXCEPT (free, contested_from)",
            f"sum(coalesce(free, {free_delta})) OVER ({period_window} {_PRECEDING_FRAME}) AS free",
            f"first(contested_from) OVER ({period_window} {_CUMULATIVE_FRAME}) AS contested_from",
        )
        .selectExpr(
            "*",
            f"free > least(min(free + {free_delta}) OVER ({period_window} {_PRECEDING_FRAME}), 0) AS has_room",
            "(period >= contested_from) IS TRUE AS contested",
        )
        .filter(
            f"if(step = {OPEN}, period IS NOT NULL, if(contested, {may_succeed}, {carries_over}))"
        )
        .selectExpr(
            *TICKET_KEYS,
            "period",
            place,
            "seats",
            "counter",
            "contested",
            f"""CASE WHEN step = {OPEN} THEN if(period > contested_from, {CONTINUE}, {OPEN})
                WHEN contested THEN step WHEN step = {CANCEL} THEN {RELEASE}
                ELSE {HOLD} END AS step""",
        )
    )
