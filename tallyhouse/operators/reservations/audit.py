"""Audit log queries. Rows are ordered by ``attempt_id``, as timestamps may lag or be null."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lag, lit

from tallyhouse.functions.times import day_label, whole_seconds
from tallyhouse.operators.ordered import (
    RANGE_BUCKET,
    cumulative_window,
    with_running_aggregates,
    with_range_buckets,
)
from tallyhouse.operators.reservations.rules import (
    ALREADY_HELD,
    ERROR,
    IS_SUCCESS,
    IS_GRANT,
    IS_RELEASE,
    MALFORMED,
    NOT_FOUND,
    POOL_FULL,
    TICKET_KEYS,
)

HAS_TICKET_KEY = "(pesel IS NOT NULL AND idr IS NOT NULL)"

_OUTCOME_COUNTS = {
    "grants": IS_GRANT,
    "releases": IS_RELEASE,
    "pool_full": f"status = {POOL_FULL}",
    "malformed": f"status = {MALFORMED}",
    "already_held": f"status = {ALREADY_HELD}",
    "not_found": f"status = {NOT_FOUND}",
    "errors": f"status = {ERROR}",
}


def recent_attempts(attempts: DataFrame, count: int = 30) -> DataFrame:
    """Return the last ``count`` rows of the log, numbered oldest first in ``row_no``."""
    latest = attempts.orderBy(desc("attempt_id")).limit(count)
    oldest_first = "sort_array(collect_list(struct(attempt_id, struct(*) AS row)))"
    collected = latest.selectExpr(f"{oldest_first} AS rows")
    return collected.selectExpr("posexplode(rows)").selectExpr(
        "pos + 1 AS row_no", "col.row.*"
    )


def attempt_summary(attempts: DataFrame) -> DataFrame:
    """Count total ``attempts``, attempts by outcome and distinct ``people`` per pool and day."""
    is_known_outcome = " OR ".join(_OUTCOME_COUNTS.values())
    return attempts.groupBy(
        "pool_id", expr(f"{day_label('attempt_at')} AS attempt_day")
    ).agg(
        expr("count(*) AS attempts"),
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in _OUTCOME_COUNTS.items()
        ),
        expr(f"count_if(({is_known_outcome}) IS NOT TRUE) AS other_status"),
        expr("count(DISTINCT pesel) AS people"),
    )


def attempt_id_gaps(attempts: DataFrame) -> DataFrame:
    """Return each gap in the id sequence, with the ids and timestamps on either side of it.

    Consecutive rows are paired within range buckets of ``attempt_id``. Pairs that cross a bucket
    boundary are built from the first and last row of each bucket.
    """
    bucketed = with_range_buckets(attempts, "attempt_id").selectExpr(
        RANGE_BUCKET, "struct(attempt_id AS id, attempt_at AS time) AS high"
    )
    previous = lag("high").over(Window.partitionBy(RANGE_BUCKET).orderBy("high.id"))
    in_bucket_pairs = bucketed.select(previous.alias("low"), "high")
    bucket_bounds = bucketed.groupBy(RANGE_BUCKET).agg(
        expr("struct(min(high) AS head, max(high) AS tail) AS ends")
    )
    pair_expr = "struct(get(slices, place - 1).tail AS low, ends.head AS high)"
    cross_bucket_pairs = bucket_bounds.selectExpr(
        "sort_array(collect_list(ends)) AS slices"
    ).selectExpr(f"inline(transform(slices, (ends, place) -> {pair_expr}))")
    gaps = in_bucket_pairs.union(cross_bucket_pairs).selectExpr(
        "low.id AS after_id",
        "high.id AS before_id",
        "high.id - low.id - 1 AS missing",
        "low.time AS after_at",
        "high.time AS before_at",
    )
    return gaps.filter("missing > 0")


def ticket_lifetimes(attempts: DataFrame) -> DataFrame:
    """Pair each grant with the next release of that ticket, if any, and add ``held_seconds``."""
    with_next_release = with_running_aggregates(
        attempts.filter(f"{IS_SUCCESS} AND {HAS_TICKET_KEY}"),
        TICKET_KEYS,
        ["attempt_id"],
        minima={"release": f"if({IS_RELEASE}, struct(attempt_id, attempt_at), NULL)"},
        descending=True,
    )
    null_key_attempts = attempts.filter(f"NOT {HAS_TICKET_KEY}")
    grants = with_next_release.unionByName(
        null_key_attempts, allowMissingColumns=True
    ).filter(IS_GRANT)
    return grants.selectExpr(
        "attempt_id AS grant_id",
        *TICKET_KEYS,
        "attempt_at AS granted_at",
        "release.attempt_id AS release_id",
        "release.attempt_at AS released_at",
        f"{whole_seconds('release.attempt_at')} - {whole_seconds('attempt_at')} AS held_seconds",
    )


def occupancy_timeline(attempts: DataFrame) -> DataFrame:
    """Return each pool's occupancy and running peak after every grant and release, starting at 0.

    A counter clamped at 0 equals the plain running sum minus that sum's running minimum, if
    negative. Each range bucket computes this as if it started at 0. The per-bucket totals, minima
    and maxima then give the actual starting value and the previous peak for later buckets.
    """
    deltas = attempts.filter(IS_SUCCESS).selectExpr(
        "attempt_id", "pool_id", "attempt_at", f"if({IS_GRANT}, 1, -1) AS move"
    )
    bucket_keys = ["pool_id", RANGE_BUCKET]
    bucket_window = cumulative_window(bucket_keys, ["attempt_id"])
    local_totals = (
        with_range_buckets(deltas, "attempt_id")
        .withColumn("net", F.sum("move").over(bucket_window))
        .withColumn(
            "floored", col("net") - expr("min(least(net, 0))").over(bucket_window)
        )
        .withColumns(
            {
                f"top_{name}": F.max(name).over(bucket_window)
                for name in ("net", "floored")
            }
        )
    )

    preceding_buckets = cumulative_window(["pool_id"], [RANGE_BUCKET], current=False)

    def aggregate_preceding(agg_expr: str) -> Column:
        return coalesce(expr(agg_expr).over(preceding_buckets), lit(0))

    initial_states = (
        local_totals.groupBy(*bucket_keys)
        .agg(
            expr("sum(move) AS net"),
            expr("min(net) AS lowest"),
            expr("max(net) AS top_net"),
            expr("max(floored) AS top_floored"),
        )
        .withColumn("net_before", aggregate_preceding("sum(net)"))
        .withColumn(
            "opening",
            col("net_before")
            - aggregate_preceding("min(least(net_before + lowest, 0))"),
        )
        .withColumn(
            "peak_before",
            aggregate_preceding("max(greatest(opening + top_net, top_floored))"),
        )
        .select(*bucket_keys, "opening", "peak_before")
    )
    return local_totals.join(initial_states, bucket_keys).selectExpr(
        "attempt_id",
        "pool_id",
        "attempt_at",
        "greatest(opening + net, floored) AS occupancy",
        "greatest(peak_before, opening + top_net, top_floored) AS peak_occupancy",
    )


def failed_cancel_causes(attempts: DataFrame) -> DataFrame:
    """Classify cancels that found no ticket, using the token's last prior grant (``grant_id``)."""
    is_not_found = f"status = {NOT_FOUND}"
    token_history = with_running_aggregates(
        attempts.filter(f"idr IS NOT NULL AND ({IS_SUCCESS} OR {is_not_found})"),
        ["idr"],
        ["attempt_id"],
        maxima={
            "issued": f"if({IS_GRANT}, struct(attempt_id, pool_id, pesel), NULL)",
            "released_id": f"if({IS_RELEASE}, attempt_id, NULL)",
        },
    )
    null_token_attempts = attempts.filter("idr IS NULL")
    failures = token_history.unionByName(
        null_token_attempts, allowMissingColumns=True
    ).filter(is_not_found)
    cause_expr = """CASE
        WHEN idr IS NULL OR idr = '' THEN 'no_token'
        WHEN issued IS NULL THEN 'unknown_token'
        WHEN issued.pool_id <> pool_id THEN 'wrong_pool'
        WHEN (issued.pesel = pesel) IS NOT TRUE THEN 'wrong_person'
        WHEN released_id > issued.attempt_id THEN 'already_cancelled'
        ELSE 'unexplained' END"""
    return failures.selectExpr(
        "attempt_id",
        "pool_id",
        "issued.attempt_id AS grant_id",
        f"{cause_expr} AS cause",
    )
