"""Skew-resistant running aggregates and ranks.

A window function processes each group in a single task. To handle hot keys, the sort column is
split into range buckets of roughly equal size. The window runs within each group and bucket, and
the contribution of preceding buckets is joined in from a table with one row per group and bucket.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, struct, when

from tallyhouse.functions.quoting import identifier
from tallyhouse.operators.skew import (
    SALT,
    hot_key_hashes_expr,
    has_hot_key_expr,
    key_hash_expr,
    get_shuffle_parallelism,
    salt_column,
)
from tallyhouse.sources.scratch import checkpoint_dataframe

RANGE_BUCKET = "_slice"
MAX_RANGE_BUCKETS = 4_096

_BUCKETS_PER_TASK = 4


def with_range_buckets(df: DataFrame, column: str) -> DataFrame:
    """Add ``RANGE_BUCKET``, an id that increases with numeric ``column`` and splits rows evenly.

    There are a few buckets per task, and nulls go in the first. The boundaries are approximate
    quantiles, which affects only load balancing, never the results.
    """
    return _assign_buckets(df, column, _compute_bucket_stats(df, column)[0])


def with_hot_slices(
    df: DataFrame, keys: Sequence[str], column: str, measured_on: DataFrame
) -> DataFrame:
    """Like ``with_range_buckets``, but groups smaller than one bucket stay in bucket 0.

    Boundaries and group sizes come from ``measured_on``, a similar table that is cheaper to scan.
    """
    quantiles, hot_key_hashes = _compute_bucket_stats(
        measured_on, column, hot_key_hashes_expr(keys, 1 / _get_bucket_count(df))
    )
    is_hot = expr(key_hash_expr(keys)).isin(hot_key_hashes)
    return _assign_buckets(df, column, quantiles).withColumn(
        RANGE_BUCKET, when(is_hot, col(RANGE_BUCKET)).otherwise(0)
    )


def _get_bucket_count(df: DataFrame) -> int:
    return min(
        _BUCKETS_PER_TASK * get_shuffle_parallelism(df.sparkSession), MAX_RANGE_BUCKETS
    )


def _compute_bucket_stats(df: DataFrame, column: str, *extra_aggs: str) -> Row:
    """Compute the bucket boundaries for ``column`` and any ``extra_aggs`` in a single scan."""
    num_buckets = _get_bucket_count(df)
    probabilities = _double_array_literal(
        i / num_buckets for i in range(1, num_buckets)
    )
    quantiles_expr = f"percentile_approx(double({identifier(column)}), {probabilities}, {2 * num_buckets})"
    # Coalescing bounds the number of partial summaries that one task has to merge.
    return df.coalesce(num_buckets).selectExpr(quantiles_expr, *extra_aggs).first()


def _assign_buckets(
    df: DataFrame, column: str, quantiles: list[float] | None
) -> DataFrame:
    boundaries = sorted(set(quantiles or []))
    depth = max(len(boundaries).bit_length(), 1)
    boundaries += [math.inf] * (2**depth - 1 - len(boundaries))
    steps = (
        "array(" + ", ".join(str(2**level) for level in reversed(range(depth))) + ")"
    )
    above_boundary = f"element_at({_double_array_literal(boundaries)}, found + step) < double({identifier(column)})"
    binary_search = f"aggregate({steps}, 0, (found, step) -> if({above_boundary}, found + step, found))"
    # Making the bucket non-nullable stops joins from repeating the search in a null check.
    return df.withColumn(RANGE_BUCKET, expr(f"coalesce({binary_search}, 0)"))


def _double_array_literal(values: Iterable[float]) -> str:
    """Build a constant array from one literal, which plans much faster than thousands of them."""
    return f"CAST(split('{','.join(map(repr, values))}', ',') AS ARRAY<DOUBLE>)"


def cumulative_window(
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    descending: bool = False,
    current: bool = True,
) -> WindowSpec:
    """Return a window over all preceding rows in a group, plus the current row if ``current``."""
    sort_columns = [desc(name) for name in order_by] if descending else order_by
    window = Window.partitionBy(*keys).orderBy(*sort_columns)
    return window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if current else -1
    )


class _RunningAggregate(NamedTuple):
    name: str
    expression: str
    function: Callable[[Column | str], Column]
    combine: str

    @property
    def value(self) -> Column:
        return self.function(expr(self.expression))

    @property
    def carried(self) -> str:
        return f"_earlier_{self.name}"


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, str] | None = None,
    minima: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
    descending: bool = False,
    group_facts: DataFrame | None = None,
) -> DataFrame:
    """Add aggregates over each group's rows up to and including the current row.

    ``sums``, ``minima`` and ``maxima`` map new column names to SQL expressions. Keys and summed
    values must not be null. The last ``order_by`` column must be numeric; any others must be
    low-cardinality and non-null, like a batch number. ``group_facts``, with one row per group, is
    joined in as well, so the caller can avoid a skewed join on a hot key.

    ``df`` is scanned more than once, so checkpoint it if it is expensive to compute.
    """
    keys = list(keys)
    aggregates = [
        _RunningAggregate(name, expression, function, combine)
        for expressions, function, combine in (
            (sums, F.sum, "{} + coalesce({}, 0)"),
            (minima, F.min, "least({}, {})"),
            (maxima, F.max, "greatest({}, {})"),
        )
        for name, expression in (expressions or {}).items()
    ]

    def join_group_facts(left_df: DataFrame) -> DataFrame:
        return (
            left_df if group_facts is None else left_df.join(group_facts, keys, "left")
        )

    quantiles, has_hot_key = _compute_bucket_stats(
        df, order_by[-1], has_hot_key_expr(df.sparkSession, keys)
    )
    if not has_hot_key:
        group_window = cumulative_window(keys, order_by, descending=descending)
        return join_group_facts(
            df.withColumns(
                {agg.name: agg.value.over(group_window) for agg in aggregates}
            )
        )

    bucketed = _assign_buckets(df, order_by[-1], quantiles)
    bucket_order = [*order_by[:-1], RANGE_BUCKET]
    bucket_window = cumulative_window(
        keys + bucket_order, order_by[-1:], descending=descending
    )
    preceding_buckets = cumulative_window(
        keys, bucket_order, descending=descending, current=False
    )
    prefix_aggregates = (
        bucketed.groupBy(*keys, *bucket_order)
        .agg(*(agg.value.alias(agg.carried) for agg in aggregates))
        .withColumns(
            {
                agg.carried: agg.function(agg.carried).over(preceding_buckets)
                for agg in aggregates
            }
        )
    )
    return (
        bucketed.withColumns(
            {agg.name: agg.value.over(bucket_window) for agg in aggregates}
        )
        .join(join_group_facts(prefix_aggregates), keys + bucket_order)
        .withColumns(
            {
                agg.name: expr(agg.combine.format(agg.name, agg.carried))
                for agg in aggregates
            }
        )
        .drop(RANGE_BUCKET, *(agg.carried for agg in aggregates))
    )


def with_running_count(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    *,
    counted: str = "true",
    start: int = 0,
) -> DataFrame:
    """Add a table-wide running count of the rows matching ``counted``, offset by ``start``.

    With the defaults this numbers the rows from 1. See ``with_running_aggregates`` for the
    requirements on ``order_by`` and ``df``. Only one count per bucket is collected to the driver.
    """
    return running_count_with_total(
        df, order_by, output_col, counted=counted, start=start
    )[0]


def running_count_with_total(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    *,
    counted: str = "true",
    start: int = 0,
) -> tuple[DataFrame, int]:
    """Return the result of ``with_running_count`` and the final value of the count."""
    bucketed = with_range_buckets(df, order_by[-1])
    bucket_order = [*order_by[:-1], RANGE_BUCKET]
    count = expr(f"sum(int({counted}))")
    bucket_sizes = bucketed.groupBy(*bucket_order).agg(count.alias("_size")).toArrow()
    bucket_sizes = bucket_sizes.sort_by(
        [(column, "ascending") for column in bucket_order]
    )
    *offsets, total = accumulate(bucket_sizes["_size"].to_pylist(), initial=start)
    bucket_offsets = bucket_sizes.drop_columns("_size").append_column(
        "_offset", pa.array(offsets, pa.int64())
    )
    numbered = (
        bucketed.withColumn(
            output_col, count.over(cumulative_window(bucket_order, order_by[-1:]))
        )
        .join(df.sparkSession.createDataFrame(bucket_offsets), bucket_order)
        .withColumn(output_col, expr(f"{identifier(output_col)} + _offset"))
    )
    return numbered.drop(RANGE_BUCKET, "_offset"), total


def rank_descending(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    *,
    spread_by: str,
    group_facts: DataFrame | None = None,
) -> DataFrame:
    """Add each row's SQL ``RANK`` in its group by descending ``value_col``; nulls tie for last.

    Ties are counted per salt, so even a value shared by most rows does not cause skew.
    See ``with_running_aggregates`` for notes on ``df`` and ``group_facts``.
    """
    salted = df.withColumn(SALT, salt_column(df.sparkSession, spread_by))
    value_counts = checkpoint_dataframe(
        salted.groupBy(*keys, value_col, SALT).agg(expr("count(*) AS _tied"))
    )
    running_counts = with_running_aggregates(
        value_counts,
        keys,
        [value_col],
        sums={"_reached": "_tied"},
        descending=True,
        group_facts=group_facts,
    )
    num_higher = expr("min(_reached - _tied)").over(
        Window.partitionBy(*keys, value_col)
    )
    # Wrap the value in a struct to make the join null-safe.
    join_key = struct(value_col)
    ranks = running_counts.withColumns(
        {output_col: num_higher + 1, "_level": join_key}
    ).drop(value_col, "_tied", "_reached")
    ranked = salted.withColumn("_level", join_key).join(ranks, [*keys, "_level", SALT])
    return ranked.drop("_level", SALT)
