"""Validation of staff exports and upserts into the employee table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tallyhouse.operators.conform import BAD_COLUMNS, conform_table
from tallyhouse.operators.screening import (
    IS_ORPHAN,
    ValidationResult,
    flag_orphans,
    validate_and_deduplicate,
)
from tallyhouse.operators.snapshots.comparison import (
    NEW_ROW,
    OLD_ROW,
    SnapshotComparison,
)
from tallyhouse.sources.schemas import NAME_LENGTH, SCHEMAS


def validate_staff(staff_export: DataFrame, regions: DataFrame) -> ValidationResult:
    """Validate and deduplicate a staff export, accepting the first valid row per employee.

    Accepted rows are conformed to the table schema; rejected rows keep their raw values.
    """
    rejection_rules = {
        "missing_id": "id IS NULL",
        "name_too_long": f"greatest(length(imie), length(nazwisko)) > {NAME_LENGTH}",
        "unknown_region": IS_ORPHAN,
    }
    flagged = flag_orphans(staff_export, "reg_id", regions, spread_by="line_no")
    accepted, rejected = validate_and_deduplicate(flagged, rejection_rules, key="id")
    employees = conform_table(accepted, SCHEMAS["pracownicy"]).drop(BAD_COLUMNS)
    return ValidationResult(employees, rejected.drop(IS_ORPHAN))


def merge_staff(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``employees``, recording each row's outcome in ``action``.

    Rows are never deleted, because sales reference employees: an employee missing from the export
    is marked ``absent`` and keeps their values. The other actions are ``inserted``, ``updated``
    and ``unchanged``.
    """
    comparison = SnapshotComparison(employees.schema, updates.schema, ["id"])
    action = f"""CASE
        WHEN {OLD_ROW} IS NULL THEN 'inserted'
        WHEN {NEW_ROW} IS NULL THEN 'absent'
        WHEN {comparison.any_differs} THEN 'updated'
        ELSE 'unchanged' END"""
    pairs = comparison.pair(employees, updates, "full")
    merged = pairs.withColumn("latest", coalesce(NEW_ROW, OLD_ROW))
    return merged.selectExpr("id", "latest.*", f"{action} AS action")
