"""Change data capture (CDC) for the sales table, and its impact on the monthly report.

A change record has ``change_seq, op`` and the full new sale row, or only its ``id`` for a delete.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.times import Period, month_start
from tallyhouse.operators.sales.monthly import YEAR_MONTH
from tallyhouse.operators.screening import (
    IS_ORPHAN,
    ValidationResult,
    flag_orphans,
    validate_rows,
)

UPSERT = "upsert"
DELETE = "delete"

SALE_COLUMNS = ["id", "dt", "prac_id", "wartosc"]
IS_UPSERT = f"op = '{UPSERT}'"


def validate_sales(sales: DataFrame, employees: DataFrame) -> ValidationResult:
    """Reject sales that reference an unknown employee. A null employee id is allowed."""
    flagged = flag_orphans(sales, "prac_id", employees, spread_by="id")
    return ValidationResult(
        *(
            df.drop(IS_ORPHAN)
            for df in validate_rows(flagged, {"unknown_employee": IS_ORPHAN})
        )
    )


def validate_changes(changes: DataFrame, employees: DataFrame) -> ValidationResult:
    """Reject changes with a missing id or unknown operation, and upserts for unknown employees."""
    rejection_rules = {
        "missing_id": "id IS NULL",
        "unknown_operation": f"(op IN ('{UPSERT}', '{DELETE}')) IS NOT TRUE",
        "unknown_employee": f"{IS_UPSERT} AND {IS_ORPHAN}",
    }
    flagged = flag_orphans(changes, "prac_id", employees, spread_by="change_seq")
    return ValidationResult(
        *(df.drop(IS_ORPHAN) for df in validate_rows(flagged, rejection_rules))
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the change with the highest ``change_seq`` for each sale."""
    latest_changes = changes.groupBy("id").agg(
        expr("max_by(struct(*), change_seq) AS latest")
    )
    return latest_changes.select("latest.*")


def apply_changes(sales: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to ``sales``.

    ``latest_changes`` must have at most one row per id and include every column of ``sales``.
    """
    unchanged = sales.join(latest_changes, "id", "left_anti")
    return unchanged.unionByName(
        latest_changes.filter(IS_UPSERT).select(*sales.columns)
    )


def get_affected_report_keys(sales: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return the distinct ``employee_id, month_start`` of changed sales, both before and after."""
    before = sales.join(latest_changes, "id", "left_semi").select("prac_id", "dt")
    after = latest_changes.filter(IS_UPSERT).select("prac_id", "dt")
    report_keys = before.union(after).selectExpr(
        "prac_id AS employee_id", f"{month_start('dt')} AS month_start"
    )
    return report_keys.distinct()


def report_restatement(
    sales: DataFrame, latest_changes: DataFrame, employees: DataFrame, period: Period
) -> DataFrame:
    """Return the old and new count, total and maximum for report rows where they differ.

    Each version of a sale is flagged as ``old``, ``new`` or both, so the two reports are computed
    with a single scan and aggregation.
    """
    in_period = period.contains("dt")
    changed_ids = latest_changes.selectExpr("id", "true AS replaced")
    existing = sales.filter(in_period).join(changed_ids, "id", "left")
    upserts = latest_changes.filter(f"{IS_UPSERT} AND {in_period}")
    versions = existing.selectExpr(
        *SALE_COLUMNS, "true AS old", "replaced IS NULL AS new"
    ).union(upserts.selectExpr(*SALE_COLUMNS, "false AS old", "true AS new"))

    metrics = {"count": "count(*)", "total": "sum(wartosc)", "max": "max(wartosc)"}
    aggregated = versions.groupBy(
        expr("prac_id AS employee_id"), expr(f"{month_start('dt')} AS month_start")
    ).agg(
        *(
            expr(f"coalesce({agg_expr} FILTER (WHERE {side}), 0) AS {side}_{name}")
            for name, agg_expr in metrics.items()
            for side in ("old", "new")
        )
    )
    restated = aggregated.filter(
        " OR ".join(f"old_{name} <> new_{name}" for name in metrics)
    )
    matched = restated.join(
        employees.selectExpr("id AS employee_id"), "employee_id", "left_semi"
    )
    return matched.selectExpr(
        "employee_id", YEAR_MONTH, "* EXCEPT (employee_id, month_start)"
    )
