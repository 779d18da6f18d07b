"""Track changes across a snapshot history by comparing each pack with the previous one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from tallyhouse.functions.quoting import identifier
from tallyhouse.functions.text import format_value
from tallyhouse.operators.snapshots.comparison import (
    DELETED,
    IN_BOTH,
    MODIFIED,
    NEW,
    NEW_ROW,
    OLD_ROW,
    SnapshotComparison,
    Placeholders,
    field_value_expr,
)
from tallyhouse.operators.snapshots.packs import (
    NEXT_ROW,
    build_pack_comparison,
    transitions,
    with_adjacent_packs,
)


def change_log(
    history_df: DataFrame,
    keys: Sequence[str],
    pack_ids: Sequence[int] | None = None,
    *,
    from_empty: bool = False,
) -> DataFrame:
    """Return ``id_pack, old_pack``, the keys and ``status, changed_columns`` for every change.

    ``changed_columns`` is in upper case, and null unless the row was modified. A row that reappears
    after being deleted is reported as new.
    """
    comparison = build_pack_comparison(history_df, keys)
    pairs_df = transitions(history_df, comparison, pack_ids, from_empty=from_empty)
    return pairs_df.selectExpr(
        "id_pack",
        "old_pack",
        *comparison.key_names,
        f"{comparison.status} AS status",
        f"if({IN_BOTH}, upper({comparison.changed_columns}), NULL) AS changed_columns",
    ).filter("status IS NOT NULL")


def build_scd2_versions(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 table: one row per key and run of consecutive packs with equal values.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null
    for the current version. Every pack can be rebuilt from the versions.
    """
    comparison = build_pack_comparison(history_df, keys)
    over_clause = (
        f"OVER (PARTITION BY {', '.join(comparison.key_names)} ORDER BY id_pack)"
    )
    pairs_df = transitions(history_df, comparison, from_empty=True)
    changes_df = pairs_df.filter(f"{comparison.status} IS NOT NULL").selectExpr(
        *comparison.key_names,
        f"int(count({NEW_ROW}) {over_clause}) AS version_no",
        "id_pack AS valid_from",
        f"lead(id_pack) {over_clause} AS valid_to",
        NEW_ROW,
    )
    return (
        changes_df.filter(f"{NEW_ROW} IS NOT NULL")
        .select("*", f"{NEW_ROW}.*")
        .drop(NEW_ROW)
    )


def snapshot_from_versions(versions_df: DataFrame, pack_id: int | None) -> DataFrame:
    """Rebuild the snapshot as of ``pack_id`` from the output of ``build_scd2_versions``."""
    is_expired = coalesce(col("valid_to") <= pack_id, lit(False))
    active_df = versions_df.filter((col("valid_from") <= pack_id) & ~is_expired)
    return active_df.drop("version_no", "valid_from", "valid_to")


def reconcile_totals(
    history_df: DataFrame, keys: Sequence[str], amount_col: str
) -> DataFrame:
    """Break down each pack's change in total ``amount_col`` by new, deleted and modified rows.

    ``old_total + added_amount - removed_amount + changed_amount = new_total`` holds at full
    decimal precision. Null amounts count as 0.
    """
    comparison = build_pack_comparison(history_df, keys)
    old_amount, new_amount = (
        f"{struct_col}.{identifier(amount_col)}" for struct_col in (OLD_ROW, NEW_ROW)
    )
    pairs_df = transitions(history_df, comparison).withColumn(
        "_status", expr(comparison.status)
    )
    agg_exprs = [
        f"count_if(_status = {NEW}) AS new_facts",
        f"count_if(_status = {DELETED}) AS deleted_facts",
        f"count_if(_status = {MODIFIED}) AS modified_facts",
        "count_if(_status IS NULL) AS unchanged_facts",
        f"coalesce(sum({old_amount}), 0) AS old_total",
        f"coalesce(sum({new_amount}) FILTER (WHERE _status = {NEW}), 0) AS added_amount",
        f"coalesce(sum({old_amount}) FILTER (WHERE _status = {DELETED}), 0) AS removed_amount",
        f"coalesce(sum({new_amount}), 0) AS new_total",
        f"coalesce(sum({old_amount}) FILTER (WHERE _status = {MODIFIED}), 0) AS modified_from",
        f"coalesce(sum({new_amount}) FILTER (WHERE _status = {MODIFIED}), 0) AS modified_to",
    ]
    totals_df = pairs_df.groupBy("id_pack", "old_pack").agg(*map(expr, agg_exprs))
    reconciled_df = _exact_difference(
        totals_df, "modified_to", "modified_from", "changed_amount"
    )
    return reconciled_df.select(*reconciled_df.drop("new_total").columns, "new_total")


def _exact_difference(
    df: DataFrame, minuend: str, subtrahend: str, output_col: str
) -> DataFrame:
    """Replace two columns with their difference. Rows must be unique on the remaining columns.

    On 38-digit decimals, Spark's subtraction drops the last decimal place and its negation keeps
    only 34 digits, whereas ``sum`` is exact. The subtrahend is therefore negated as a string and
    the two terms are summed.
    """
    string_expr = f"try_cast({subtrahend} AS STRING)"
    negated_string_expr = (
        f"if({subtrahend} < 0, substring({string_expr}, 2), concat('-', {string_expr}))"
    )
    negated_expr = f"CAST({negated_string_expr} AS {df.schema[subtrahend].dataType.simpleString()})"
    group_columns = df.drop(minuend, subtrahend).columns
    terms_df = df.selectExpr(
        *group_columns, f"explode(array({minuend}, {negated_expr})) AS term"
    )
    return terms_df.groupBy(*group_columns).agg(F.sum("term").alias(output_col))


def reverted_changes(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find cells that changed to ``odd_value`` in one pack and back to ``usual_value`` in the next."""
    comparison = build_pack_comparison(history_df, keys)
    candidates_df = with_adjacent_packs(history_df, comparison).filter(
        f"{OLD_ROW} IS NOT NULL AND {NEXT_ROW} IS NOT NULL AND {comparison.any_differs}"
    )
    return comparison.cells(
        candidates_df,
        [*comparison.key_names, "id_pack"],
        where=lambda field: (
            f"{comparison.differs(field)} AND NOT {comparison.differs(field, right=NEXT_ROW)}"
        ),
        describe=lambda field: [
            f"{format_value(field_value_expr(OLD_ROW, field), field.dataType)} AS usual_value",
            f"{format_value(field_value_expr(NEW_ROW, field), field.dataType)} AS odd_value",
        ],
    )


def find_placeholder_changes(
    history_df: DataFrame, keys: Sequence[str], placeholders: Placeholders
) -> DataFrame:
    """Find cells that switched between null and a placeholder, which a lenient comparison misses.

    ``now_null`` gives the direction. ``fact_missed`` is true if the row had no other change,
    meaning that a lenient comparison would not report it at all.
    """
    strict = build_pack_comparison(history_df, keys)
    lenient = build_pack_comparison(history_df, keys, placeholders=placeholders)
    return strict.cells(
        transitions(history_df, strict).filter(f"{IN_BOTH} AND {strict.any_differs}"),
        ["id_pack", "old_pack", *strict.key_names],
        where=lambda field: f"{strict.differs(field)} AND NOT {lenient.differs(field)}",
        describe=lambda field: [
            f"{field_value_expr(NEW_ROW, field)} IS NULL AS now_null",
            f"NOT {lenient.any_differs} AS fact_missed",
        ],
    )


def merge_into_current(
    current_df: DataFrame | None,
    snapshot_df: DataFrame,
    pack_id: int,
    keys: Sequence[str],
) -> DataFrame:
    """Upsert the snapshot of ``pack_id`` into the current-state table, soft-deleting absent keys.

    The result has a row for every key ever seen, with its latest values, ``is_deleted``,
    ``first_pack``, ``last_change_pack`` and ``change_count``. Inserts, deletes, reinserts and
    updates each count as a change. ``current_df`` is None for the initial load.
    """
    comparison = SnapshotComparison(snapshot_df.schema, snapshot_df.schema, keys)
    if current_df is None:
        return snapshot_df.selectExpr(
            *comparison.key_names,
            *(identifier(field.name) for field in comparison.fields),
            "false AS is_deleted",
            f"{pack_id}L AS first_pack",
            f"{pack_id}L AS last_change_pack",
            "1L AS change_count",
        )
    target_df = current_df.selectExpr(
        *comparison.key_names,
        f"{comparison.values} AS {OLD_ROW}",
        "is_deleted",
        "first_pack",
        "last_change_pack",
        "change_count",
    )
    source_df = snapshot_df.selectExpr(
        *comparison.key_names, f"{comparison.values} AS {NEW_ROW}"
    )
    is_changed = (
        f"if({NEW_ROW} IS NULL, NOT is_deleted,"
        f" {OLD_ROW} IS NULL OR is_deleted OR {comparison.any_differs})"
    )
    merged_df = target_df.join(source_df, comparison.keys, "full").withColumn(
        "_changed", expr(is_changed)
    )
    return merged_df.withColumn("_last", coalesce(NEW_ROW, OLD_ROW)).selectExpr(
        *comparison.key_names,
        "_last.*",
        f"{NEW_ROW} IS NULL AS is_deleted",
        f"coalesce(first_pack, {pack_id}) AS first_pack",
        f"if(_changed, {pack_id}, last_change_pack) AS last_change_pack",
        "coalesce(change_count, 0) + int(_changed) AS change_count",
    )
