"""Caller analytics: distinct counts, heavy hitters and groups that share ticket tokens."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.text import full_match
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.reservations.rules import IS_WELL_FORMED
from tallyhouse.operators.skew import lookup_join, get_shuffle_parallelism
from tallyhouse.sources.schemas import TOKEN_LENGTH
from tallyhouse.sources.scratch import checkpoint_dataframe

# 2^14 registers give a standard error of 0.8%; small pools are counted almost exactly.
_HLL_PRECISION = 14
# Tracking this many items per possible result bounds the count error to 1/8 of the threshold.
_SKETCH_ITEMS_PER_RESULT = 24

_HAS_VALID_TOKEN = full_match(
    "idr", f"(?!0{{{TOKEN_LENGTH}}})[0-9A-F]{{{TOKEN_LENGTH}}}"
)


def all_calls(attempts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``pool_id, pesel`` for every logged or pending call with a well-formed PESEL."""
    pending = (
        requests.filter(IS_WELL_FORMED)
        .select("request_seq", "pool_id", "pesel")
        .distinct()
    )
    logged = attempts.filter(IS_WELL_FORMED).select("pool_id", "pesel")
    return logged.unionByName(pending.drop("request_seq"))


def applicants_estimate(calls: DataFrame) -> DataFrame:
    """Count calls and estimate distinct callers, per pool and overall.

    ``calls`` is exact and ``people_estimate`` is a HyperLogLog estimate. The overall row has a null
    ``pool_id``.
    """
    per_pool = calls.groupBy("pool_id").agg(
        expr("count(*) AS calls"),
        expr(f"hll_sketch_agg(pesel, {_HLL_PRECISION}) AS people"),
    )
    overall = per_pool.selectExpr(
        "NULL AS pool_id",
        "coalesce(sum(calls), 0) AS calls",
        "hll_union_agg(people) AS people",
    )
    return per_pool.union(overall).selectExpr(
        "pool_id", "calls", "hll_sketch_estimate(people) AS people_estimate"
    )


def heavy_requesters(calls: DataFrame, share: float = 0.002) -> DataFrame:
    """Return ``pesel, calls_estimate, all_calls`` for callers with over ``share`` of all calls.

    A single frequent-items sketch avoids a shuffle by person. It never underestimates, so there are
    no false negatives, but callers slightly below the threshold may be included.
    """
    if not 0 < share < 1:
        raise ValueError(f"The share must lie between 0 and 1, not {share}")
    max_results = math.ceil(1 / share)
    top_k_expr = f"approx_top_k(pesel, {2 * max_results}, {_SKETCH_ITEMS_PER_RESULT * max_results})"
    sketch = calls.coalesce(get_shuffle_parallelism(calls.sparkSession)).selectExpr(
        "count(*) AS all_calls", f"{top_k_expr} AS frequent"
    )
    candidates = sketch.selectExpr(
        "inline(frequent) AS (pesel, calls_estimate)", "all_calls"
    )
    return candidates.filter(f"calls_estimate > all_calls * {share:.12f}")


def token_sharing_groups(attempts: DataFrame) -> DataFrame:
    """Return ``pesel, group_pesel, group_size`` for people connected by shared ticket tokens.

    Each group is a connected component identified by its minimum PESEL. Every user of a token is
    linked only to that token's minimum PESEL, so a token used by n people produces n - 1 edges
    rather than one per pair.
    """
    token_uses = attempts.filter(f"{IS_WELL_FORMED} AND {_HAS_VALID_TOKEN}").select(
        "idr", "pesel"
    )
    pesel_ranges = token_uses.groupBy("idr").agg(
        expr("min(pesel) AS first"), expr("max(pesel) AS last")
    )
    shared_tokens = checkpoint_dataframe(
        pesel_ranges.filter("first < last").drop("last")
    )
    edges = lookup_join(
        token_uses, shared_tokens, ["idr"], spread_by="pesel", how="inner"
    )

    components = connected_components(edges.selectExpr("first AS a", "pesel AS b"))
    return components.selectExpr(
        "node AS pesel", "component AS group_pesel", "size AS group_size"
    )
