"""Row-level validation that splits input into rows to load and rows to quarantine."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, min_by, struct

from tallyhouse.functions.quoting import identifier, string_literal
from tallyhouse.operators.skew import lookup_join

REASON = "reason"
IS_ORPHAN = "is_orphan"
DUPLICATE_KEY = "duplicate_key"


class ValidationResult(NamedTuple):
    """Accepted and rejected rows. Each input row is in exactly one; rejects have a ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def flag_orphans(
    df: DataFrame, foreign_key: str, parent_df: DataFrame, *, spread_by: str
) -> DataFrame:
    """Add ``IS_ORPHAN``: true if ``foreign_key`` is non-null and matches no parent ``id``."""
    parent_keys = parent_df.selectExpr(
        f"id AS {identifier(foreign_key)}", "true AS _found"
    )
    is_orphan = expr(
        f"{identifier(foreign_key)} IS NOT NULL AND _found IS NULL AS {IS_ORPHAN}"
    )
    return lookup_join(df, parent_keys, [foreign_key], spread_by=spread_by).select(
        *df.columns, is_orphan
    )


def validate_rows(
    df: DataFrame, rejection_rules: Mapping[str, str]
) -> ValidationResult:
    """Split ``df`` into accepted and rejected rows.

    ``rejection_rules`` maps each reason to a SQL condition. The first matching rule sets a row's
    rejection reason.
    """
    when_clauses = [
        f"WHEN {condition} THEN {string_literal(reason)}"
        for reason, condition in rejection_rules.items()
    ]
    flagged = df.withColumn(REASON, expr(f"CASE {' '.join(when_clauses)} END"))
    return ValidationResult(
        accepted=flagged.filter(f"{REASON} IS NULL").drop(REASON),
        rejected=flagged.filter(f"{REASON} IS NOT NULL"),
    )


def validate_and_deduplicate(
    df: DataFrame,
    rejection_rules: Mapping[str, str],
    *,
    key: str,
    order_by: str = "line_no",
) -> ValidationResult:
    """Run ``validate_rows``, then accept the first valid row per ``key`` and reject duplicates.

    ``order_by`` must be a unique column. First rows are found by partial aggregation and
    duplicates by an anti join on ``order_by``, so even a key with millions of duplicates is never
    shuffled to a single task.
    """
    valid, invalid = validate_rows(df, rejection_rules)
    grouped = valid.groupBy(key)
    accepted = grouped.agg(min_by(struct("*"), order_by).alias("first")).select(
        "first.*"
    )
    duplicates = valid.join(
        grouped.agg(F.min(order_by).alias(order_by)).select(order_by),
        order_by,
        "left_anti",
    )
    return ValidationResult(
        accepted, invalid.unionByName(duplicates.withColumn(REASON, lit(DUPLICATE_KEY)))
    )


def count_rejections(results_by_table: Mapping[str, ValidationResult]) -> DataFrame:
    """Count rejected rows per table and reason, as ``table_name, reason, row_count``."""
    reason_dfs = (
        result.rejected.selectExpr(
            f"{string_literal(table_name)} AS table_name", REASON
        )
        for table_name, result in results_by_table.items()
    )
    grouped = reduce(DataFrame.union, reason_dfs).groupBy("table_name", REASON)
    return grouped.agg(expr("count(*) AS row_count"))
