"""Anomaly scoring of the latest pack's modified rows against historical changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tallyhouse.functions.quoting import string_literal
from tallyhouse.functions.times import whole_seconds
from tallyhouse.operators.ordered import rank_descending
from tallyhouse.operators.snapshots.comparison import (
    IN_BOTH,
    NEW_ROW,
    OLD_ROW,
    SnapshotComparison,
    field_value_expr,
)
from tallyhouse.operators.snapshots.packs import (
    build_pack_comparison,
    list_pack_ids,
    transitions,
)
from tallyhouse.sources.scratch import checkpoint_dataframe

_SECONDS_PER_DAY = 86_400
# Time shift buckets: each label maps to its exclusive upper bound in seconds.
_TIME_SHIFT_THRESHOLDS = {
    "minutes": 3_600,
    "days": 31 * _SECONDS_PER_DAY,
    "months": 366 * _SECONDS_PER_DAY,
    "years": 3_660 * _SECONDS_PER_DAY,
}


def change_anomalies(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest pack's modified rows with ``anomaly_score``, ``anomaly_rank``, ``reason``.

    Each change is described by categorical features such as ``COL_N1 up by 1e3``,
    ``COL_D1 blanked`` or ``3 columns changed``. A feature's surprisal is -log2 of its smoothed
    frequency among earlier modifications. The score is the sum of the surprisals, in bits, and the
    reason is the feature with the highest surprisal. Rank 1 is the most anomalous; tied scores
    share a rank. The latest pack (the highest ``id_pack``) is excluded from the baseline.
    """
    comparison = build_pack_comparison(history, keys)
    pack_ids = list_pack_ids(history)
    is_latest = col("id_pack") == max(pack_ids, default=None)
    pairs = transitions(history, comparison, pack_ids)
    modified = checkpoint_dataframe(
        pairs.filter(f"{IN_BOTH} AND {comparison.any_differs}").selectExpr(
            "id_pack",
            *comparison.key_names,
            f"upper({comparison.changed_columns}) AS changed_columns",
            f"{_change_features_expr(comparison)} AS traits",
        )
    )
    surprisal = _fit_surprisal_expr(modified.filter(~is_latest))
    with_surprisal = modified.filter(is_latest).withColumn(
        "traits",
        expr(f"transform(traits, trait -> struct({surprisal} AS bits, trait))"),
    )
    scored = with_surprisal.selectExpr(
        "* EXCEPT (traits)",
        "round(aggregate(traits, 0D, (total, each) -> total + each.bits), 6) AS anomaly_score",
        "array_max(traits).trait AS reason",
    )
    ranked = rank_descending(
        scored,
        ["id_pack"],
        "anomaly_score",
        "anomaly_rank",
        spread_by=comparison.keys[0],
    )
    return ranked.select(*scored.drop("reason").columns, "anomaly_rank", "reason")


def _fit_surprisal_expr(baseline: DataFrame) -> str:
    """Return a SQL expression for the surprisal of ``trait``, given the counts in ``baseline``.

    The counts are collected to the driver; there are only about 30 distinct features per column.
    """
    feature_counts = (
        baseline.selectExpr("explode(traits) AS trait")
        .groupBy("trait")
        .count()
        .collect()
    )
    map_entries = ", ".join(
        f"{string_literal(feature)}, {count}L" for feature, count in feature_counts
    )
    baseline_count = (
        f"try_element_at(CAST(map({map_entries}) AS MAP<STRING, BIGINT>), trait)"
    )
    return f"log2({baseline.count() + 2}D / (coalesce({baseline_count}, 0) + 1))"


def _change_features_expr(comparison: SnapshotComparison) -> str:
    column_features = [
        f"if({comparison.differs(field)},"
        f" concat({string_literal(field.name.upper())}, ' ', {_classify_change(field)}), NULL)"
        for field in comparison.fields
    ]
    changed_count = " + ".join(
        f"int({comparison.differs(field)})" for field in comparison.fields
    )
    multi_column_feature = (
        f"if({changed_count} > 1, concat({changed_count}, ' columns changed'), NULL)"
    )
    return f"array_compact(array({', '.join(column_features)}, {multi_column_feature}))"


def _classify_change(field: StructField) -> str:
    old = field_value_expr(OLD_ROW, field)
    new = field_value_expr(NEW_ROW, field)
    if isinstance(field.dataType, NumericType):
        change_type = _classify_number_change(old, new)
    elif isinstance(field.dataType, (DateType, TimestampType, TimestampNTZType)):
        change_type = _classify_time_change(old, new)
    elif isinstance(field.dataType, StringType):
        change_type = _classify_text_change(old, new)
    else:
        change_type = "'changed'"
    return f"""CASE
        WHEN {old} IS NULL THEN 'filled'
        WHEN {new} IS NULL THEN 'blanked'
        ELSE {change_type} END"""


def _classify_number_change(old: str, new: str) -> str:
    # Normalize by the smaller value, so dividing and multiplying by 1000 have the same magnitude.
    relative_change = (
        f"abs(double({new}) - double({old})) / double(least(abs({old}), abs({new})))"
    )
    magnitude = f"floor(log10(least(greatest({relative_change}, 1e-6), 1e6)))"
    return f"""CASE
        WHEN {old} = 0 THEN 'left zero'
        WHEN {new} = 0 THEN 'became zero'
        WHEN sign({old}) <> sign({new}) THEN 'changed sign'
        ELSE concat(if({new} > {old}, 'up', 'down'), ' by 1e', {magnitude}) END"""


def _classify_time_change(old: str, new: str) -> str:
    shift_seconds = f"abs({whole_seconds(new)} - {whole_seconds(old)})"
    when_clauses = " ".join(
        f"WHEN {shift_seconds} < {threshold} THEN '{label}'"
        for label, threshold in _TIME_SHIFT_THRESHOLDS.items()
    )
    return f"concat(if({new} > {old}, 'later', 'earlier'), ' by ', CASE {when_clauses} ELSE 'decades' END)"


def _classify_text_change(old: str, new: str) -> str:
    return f"""CASE
        WHEN lower(trim({old})) = lower(trim({new})) THEN 'changed in case or padding'
        WHEN startswith({old}, {new}) THEN 'cut short'
        WHEN startswith({new}, {old}) THEN 'extended'
        ELSE 'rewritten' END"""
