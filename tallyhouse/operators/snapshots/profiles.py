"""Compact per-pack data profiles for detecting duplicate or corrupt deliveries."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from tallyhouse.functions.quoting import identifier, string_literal
from tallyhouse.operators.snapshots.comparison import (
    IN_BOTH,
    NEW_ROW,
    OLD_ROW,
    field_value_expr,
)
from tallyhouse.operators.snapshots.packs import (
    build_pack_comparison,
    list_pack_ids,
    transitions,
)
from tallyhouse.sources.scratch import checkpoint_dataframe

# Log2 of the HLL and theta sketch sizes. Both give a standard error of about 1%.
_DISTINCT_PRECISION = 14
_OVERLAP_PRECISION = 13


def compute_fingerprints(history_df: DataFrame) -> DataFrame:
    """Return each pack's ``row_count``, ``fingerprint`` and the first pack it duplicates, if any.

    The fingerprint is an order-independent XOR of 128-bit row hashes, so it takes one scan and
    shuffles one row per task and pack.
    """
    hash_halves = [
        f"lpad(hex(bit_xor({_row_hash(history_df, seed)})), 16, '0')" for seed in (1, 2)
    ]
    fingerprints_df = history_df.groupBy("id_pack").agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"concat({', '.join(hash_halves)}) AS fingerprint"),
    )
    first_matching_pack = "min(id_pack) OVER (PARTITION BY row_count, fingerprint)"
    return fingerprints_df.withColumn(
        "first_alike", F.expr(first_matching_pack)
    ).selectExpr(
        "id_pack",
        "row_count",
        "nullif(first_alike, id_pack) AS same_as_pack",
        "fingerprint",
    )


def estimate_overlaps(history_df: DataFrame) -> DataFrame:
    """Return the row counts and estimated Jaccard similarity of every pair of packs.

    Each pack is reduced to a theta sketch in one scan; only sketches are compared, never rows.
    """
    sketch_expr = f"theta_sketch_agg({_row_hash(history_df, seed=1)}, {_OVERLAP_PRECISION}) AS sketch"
    sketches_df = checkpoint_dataframe(
        history_df.groupBy("id_pack").agg(
            F.expr("count(*) AS size"), F.expr(sketch_expr)
        )
    )
    pack_ids_expr = f"CAST(array({', '.join(map(str, list_pack_ids(sketches_df)))}) AS ARRAY<BIGINT>)"
    old_df = sketches_df.selectExpr(
        "id_pack AS old_pack",
        f"explode(filter({pack_ids_expr}, later -> later > id_pack)) AS new_pack",
        "size AS old_rows",
        "sketch AS old",
    )
    new_df = sketches_df.selectExpr(
        "id_pack AS new_pack", "size AS new_rows", "sketch AS new"
    )
    intersection_size = "theta_sketch_estimate(theta_intersection(old, new))"
    # The intersection and both differences use the same sample, so their errors largely cancel.
    symmetric_diff_size = (
        "theta_sketch_estimate(theta_difference(old, new))"
        " + theta_sketch_estimate(theta_difference(new, old))"
    )
    return old_df.join(new_df, "new_pack").selectExpr(
        "old_pack",
        "new_pack",
        "old_rows",
        "new_rows",
        f"{intersection_size} / ({intersection_size} + {symmetric_diff_size}) AS similarity",
    )


def profile_columns(history_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``row_count``, ``null_count`` and ``distinct_estimate`` per pack and column."""

    def build_agg_exprs(field: StructField) -> dict[str, str]:
        value_expr = identifier(field.name)
        hash_expr = f"if({value_expr} IS NULL, NULL, {_null_safe_hash(value_expr, field.dataType, seed=1)})"
        sketch_expr = f"hll_sketch_agg({hash_expr}, {_DISTINCT_PRECISION})"
        return {
            "row_count": "count(*)",
            "null_count": f"count(*) - count({value_expr})",
            "distinct_estimate": f"hll_sketch_estimate({sketch_expr})",
        }

    return _aggregate_by_pack_and_column(
        history_df, [history_df.schema[name] for name in columns], build_agg_exprs
    )


def column_change_profile(
    history_df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Count changed values per pack and column, among keys also present in the previous pack.

    Of the ``changed_rows``, ``filled_rows`` were null before and ``blanked_rows`` are null now.
    """
    comparison = build_pack_comparison(history_df, keys, columns)

    def build_agg_exprs(field: StructField) -> dict[str, str]:
        old_value = field_value_expr(OLD_ROW, field)
        new_value = field_value_expr(NEW_ROW, field)
        return {
            "compared_rows": "sum(int(_in_both))",
            "changed_rows": f"sum(int(_in_both AND {comparison.differs(field)}))",
            "filled_rows": f"sum(int(_in_both AND {old_value} IS NULL AND {new_value} IS NOT NULL))",
            "blanked_rows": f"sum(int(_in_both AND {old_value} IS NOT NULL AND {new_value} IS NULL))",
        }

    pairs_df = transitions(history_df, comparison).withColumn(
        "_in_both", F.expr(IN_BOTH)
    )
    return _aggregate_by_pack_and_column(pairs_df, comparison.fields, build_agg_exprs)


def _aggregate_by_pack_and_column(
    df: DataFrame,
    fields: Sequence[StructField],
    build_agg_exprs: Callable[[StructField], Mapping[str, str]],
) -> DataFrame:
    """Aggregate every column in one pass, then unpivot only the aggregated results."""
    column_structs = []
    for field in fields:
        agg_exprs = ", ".join(
            f"{expr} AS {name}" for name, expr in build_agg_exprs(field).items()
        )
        column_structs.append(
            f"struct({string_literal(field.name.upper())} AS col_name, {agg_exprs})"
        )
    totals_df = df.groupBy("id_pack").agg(
        F.expr(f"array({', '.join(column_structs)}) AS totals")
    )
    return totals_df.selectExpr("id_pack", "inline(totals)")


def _row_hash(history_df: DataFrame, seed: int) -> str:
    schema = history_df.drop("id_pack").schema
    column_hashes = (
        _null_safe_hash(identifier(field.name), field.dataType, seed)
        for field in schema
    )
    return f"xxhash64({', '.join(column_hashes)})"


def _null_safe_hash(value_expr: str, data_type: DataType, seed: int) -> str:
    """Return a non-null hash expression that is sensitive to the position of nulls.

    ``xxhash64`` skips nulls, so on its own it cannot tell ``(null, 'a')`` from ``('a', null)``.
    """
    if isinstance(data_type, StructType):
        hash_inputs = [
            _null_safe_hash(field_value_expr(value_expr, field), field.dataType, seed)
            for field in data_type
        ]
    elif isinstance(data_type, ArrayType):
        hash_inputs = [
            f"transform({value_expr}, item -> {_null_safe_hash('item', data_type.elementType, seed)})"
        ]
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        entry_hashes = f"transform(map_entries({value_expr}), entry -> {_null_safe_hash('entry', entry_type, seed)})"
        hash_inputs = [f"sort_array({entry_hashes})"]
    else:
        hash_inputs = [value_expr]
    return f"xxhash64({seed}, {value_expr} IS NULL, {', '.join(hash_inputs)})"
