"""Monthly sales metrics, zero-filled for months without sales.

Sales are always aggregated per employee and month before any dimension join, so the fact table
is scanned once, its raw rows are never shuffled, and a high-volume seller causes no skew.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from tallyhouse.functions.times import Period, month_label, month_start
from tallyhouse.operators.sales.model import get_employee_regions

REPORT_KEYS = ["employee_id", "month_start"]
YEAR_MONTH = f"{month_label('month_start')} AS year_month"
ALL_MONTHS = "ALL"

# Report metrics derived from the monthly aggregates, which are null for a month without sales.
# Such a month reports all zeros, whereas a month whose amounts are all null has a null average.
REPORT_METRICS = (
    "coalesce(sales, 0) AS sale_count",
    "coalesce(total, 0) AS total_amount",
    "if(sales > 0, try_divide(double(total), amounts), 0) AS avg_amount",
    "coalesce(largest, 0) AS max_amount",
)


def aggregate_monthly_sales(
    sales: DataFrame, period: Period | None = None
) -> DataFrame:
    """Aggregate sales per employee and month, omitting months without sales.

    The aggregates are ``sales`` (row count), ``amounts`` (non-null count), ``total`` and
    ``largest``.
    """
    if period is not None:
        sales = sales.filter(period.contains("sold_at"))
    return sales.groupBy(
        "employee_id", expr(f"{month_start('sold_at')} AS month_start")
    ).agg(
        expr("count(*) AS sales"),
        expr("count(amount) AS amounts"),
        expr("sum(amount) AS total"),
        expr("max(amount) AS largest"),
    )


def month_grid(employees: DataFrame, period: Period) -> DataFrame:
    """Return one row per employee and ``month_start`` in ``period``, without a cross join."""
    month_literals = ", ".join(f"DATE '{month}'" for month in period.months())
    return employees.drop("region_id").selectExpr(
        "*", f"explode(array({month_literals})) AS month_start"
    )


def monthly_sales_report(
    sales: DataFrame, employees: DataFrame, as_of: date | None = None, months: int = 12
) -> DataFrame:
    """Return sale count, total, average and maximum per employee and full month before ``as_of``.

    ``as_of`` defaults to today.
    """
    period = Period.months_before(as_of or date.today(), months)
    joined = month_grid(employees, period).join(
        aggregate_monthly_sales(sales, period), REPORT_KEYS, "left"
    )
    return joined.select(
        *employees.drop("region_id").columns, *map(expr, (YEAR_MONTH, *REPORT_METRICS))
    )


def region_monthly_rollup(
    sales: DataFrame, employees: DataFrame, regions: DataFrame, period: Period
) -> DataFrame:
    """Roll up the monthly report by region, with subtotals and a distinct ``sellers`` count.

    Subtotals over all regions have a null ``region_id``; those over the whole period have the
    ``year_month`` value ``ALL``.
    """
    monthly_sales = aggregate_monthly_sales(sales, period).join(
        get_employee_regions(employees, regions), "employee_id"
    )
    # Counting each seller in their first month only avoids a distinct count over the whole cube.
    is_first_month = expr(
        "month_start = min(month_start) OVER (PARTITION BY employee_id)"
    )
    cube = monthly_sales.withColumn("is_first_month", is_first_month).cube(
        "region_id", "month_start"
    )
    subtotals = cube.agg(
        expr("sum(sales) AS sales"),
        expr(
            "if(grouping(month_start) = 1, count_if(is_first_month), count(*)) AS sellers"
        ),
        expr("sum(amounts) AS amounts"),
        expr("CAST(sum(total) AS DECIMAL(28,2)) AS total"),
        expr("max(largest) AS largest"),
    )
    all_regions_row = sales.sparkSession.range(1, numPartitions=1).selectExpr(
        "NULL AS region_id"
    )
    month_literals = ", ".join(f"DATE '{month}'" for month in period.months())
    region_keys = regions.select("region_id").union(all_regions_row)
    grid = region_keys.selectExpr(
        "region_id", f"explode(array({month_literals}, NULL)) AS month_start"
    )

    # A struct key makes the join null-safe, so the nulls that mark subtotals still match.
    join_key = struct("region_id", "month_start")
    joined = grid.withColumn("line", join_key).join(
        subtotals.withColumn("line", join_key).drop(*grid.columns), "line", "left"
    )
    sale_count, *amount_metrics = REPORT_METRICS
    return joined.selectExpr(
        "region_id",
        f"if(month_start IS NULL, '{ALL_MONTHS}', {month_label('month_start')}) AS year_month",
        sale_count,
        "coalesce(sellers, 0) AS sellers",
        *amount_metrics,
    )


def report_coverage(
    sales: DataFrame, employees: DataFrame, regions: DataFrame
) -> DataFrame:
    """Aggregate all sales by month and ``coverage``: covered, or lacking date, employee or region.

    The counts and totals reconcile with the full sales table.
    """
    joined = employees.join(
        regions.selectExpr("region_id", "true AS found"), "region_id", "left"
    )
    region_flags = joined.selectExpr("employee_id", "found IS NOT NULL AS has_region")
    coverage = """CASE
        WHEN month_start IS NULL THEN 'no_date'
        WHEN has_region IS NULL THEN 'no_employee'
        WHEN NOT has_region THEN 'no_region'
        ELSE 'covered' END"""
    return (
        aggregate_monthly_sales(sales)
        .join(region_flags, "employee_id", "left")
        .groupBy(expr(YEAR_MONTH), expr(f"{coverage} AS coverage"))
        .agg(
            expr("sum(sales) AS sale_count"),
            expr("sum(sales - amounts) AS null_amounts"),
            expr("CAST(coalesce(sum(total), 0) AS DECIMAL(28,2)) AS total_amount"),
        )
    )
