"""Seller rankings within each region.

Only sales by a known employee in a known region are included. A seller whose amounts are all null
has a null total, meaning unknown rather than zero.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.times import Period
from tallyhouse.operators.ordered import rank_descending
from tallyhouse.operators.sales.model import get_employee_regions
from tallyhouse.operators.sales.monthly import YEAR_MONTH, aggregate_monthly_sales
from tallyhouse.operators.snapshots.comparison import (
    NEW_ROW,
    OLD_ROW,
    SnapshotComparison,
)
from tallyhouse.sources.scratch import checkpoint_dataframe

NullOrdering = Literal["first", "last"]

_NULL_SORT_KEYS = {"first": "total_amount IS NOT NULL", "last": "total_amount IS NULL"}


def aggregate_period_sales(sales: DataFrame, period: Period) -> DataFrame:
    """Return ``employee_id, total_amount`` for ``period`` from batch or streaming sales."""
    period_sales = sales.filter(period.contains("sold_at"))
    return period_sales.groupBy("employee_id").agg(expr("sum(amount) AS total_amount"))


def seller_period_totals(
    sales: DataFrame, employees: DataFrame, regions: DataFrame, period: Period
) -> DataFrame:
    """Return the region, employee and ``total_amount`` of each seller with sales in ``period``."""
    enriched = (
        aggregate_period_sales(sales, period)
        .join(employees, "employee_id")
        .join(regions, "region_id")
    )
    return enriched.select(*_report_columns(employees, regions))


def top_seller_per_region(
    sales: DataFrame,
    employees: DataFrame,
    regions: DataFrame,
    period: Period,
    null_ordering: NullOrdering = "first",
) -> DataFrame:
    """Return the top-ranked ``seller_period_totals`` row for each region with sales."""
    totals = aggregate_period_sales(sales, period).join(employees, "employee_id")
    top_sellers = get_top_sellers(totals, ["region_id"], null_ordering).join(
        regions, "region_id"
    )
    return top_sellers.select(*_report_columns(employees, regions))


def _report_columns(employees: DataFrame, regions: DataFrame) -> list[str]:
    return [*regions.columns, *employees.drop("region_id").columns, "total_amount"]


def get_top_sellers(
    totals: DataFrame, keys: Sequence[str], null_ordering: NullOrdering = "first"
) -> DataFrame:
    """Return the row with the highest ``total_amount`` per group; ties go to the lowest employee id.

    ``null_ordering`` sets whether null totals rank first or last. Using an aggregate instead of a
    window shuffles only one row per task and group.
    """
    sort_key = f"struct({_NULL_SORT_KEYS[null_ordering]}, -total_amount, employee_id)"
    return (
        totals.groupBy(*keys)
        .agg(expr(f"min_by(struct(*), {sort_key}) AS best"))
        .select("best.*")
    )


def diff_top_sellers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the regions whose top seller or top total differs between two rankings.

    The result has old and new values; a side is null if that ranking has no row for the region.
    """
    compare_cols = ["employee_id", "total_amount"]
    comparison = SnapshotComparison(
        before.schema, after.schema, ["region_id"], compare_cols
    )
    changed = comparison.pair(before, after, "full").filter(
        f"{comparison.status} IS NOT NULL"
    )
    sides = {"old": OLD_ROW, "new": NEW_ROW}
    return changed.selectExpr(
        "region_id",
        *(
            f"{row}.{name} AS {side}_{name}"
            for name in compare_cols
            for side, row in sides.items()
        ),
    )


def top_seller_by_month(
    sales: DataFrame, employees: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return the top seller per region and month, along with the previous calendar month's."""
    totals = (
        aggregate_monthly_sales(sales.filter("sold_at IS NOT NULL"))
        .join(get_employee_regions(employees, regions), "employee_id")
        .selectExpr("region_id", "month_start", "employee_id", "total AS total_amount")
    )
    over_clause = "OVER (PARTITION BY region_id ORDER BY month_start)"
    is_consecutive = f"lag(month_start) {over_clause} = add_months(month_start, -1)"
    return get_top_sellers(totals, ["region_id", "month_start"]).selectExpr(
        "region_id",
        YEAR_MONTH,
        "employee_id",
        "total_amount",
        f"if({is_consecutive}, lag(employee_id) {over_clause}, NULL) AS previous_employee_id",
    )


def seller_leaderboard(
    sales: DataFrame, employees: DataFrame, regions: DataFrame, period: Period
) -> DataFrame:
    """Return each seller's ``region_rank``, ``gap_to_best`` and ``region_share``.

    Tied totals share a rank, and null totals rank last.
    """
    totals = checkpoint_dataframe(
        aggregate_period_sales(sales, period).join(
            get_employee_regions(employees, regions), "employee_id"
        )
    )
    region_totals = totals.groupBy("region_id").agg(
        expr("max(total_amount) AS best"), expr("sum(total_amount) AS region_total")
    )
    ranked = rank_descending(
        totals,
        ["region_id"],
        "total_amount",
        "region_rank",
        spread_by="employee_id",
        group_facts=region_totals,
    )
    return ranked.selectExpr(
        "region_id",
        "employee_id",
        "total_amount",
        "region_rank",
        "CAST(best - total_amount AS DECIMAL(28,2)) AS gap_to_best",
        "try_divide(double(total_amount), double(region_total)) AS region_share",
    )
