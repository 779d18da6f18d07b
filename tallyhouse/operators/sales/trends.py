"""Month-to-month sales trends per employee.

Each employee's monthly aggregates, a couple of dozen at most, are collected into one array. All
metrics are computed from that array, so the zero-filled grid is never shuffled or sorted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.functions.times import Period, add_months, month_label
from tallyhouse.operators.sales.monthly import (
    YEAR_MONTH,
    month_grid,
    aggregate_monthly_sales,
)


def trailing_year_totals(
    sales: DataFrame, employees: DataFrame, period: Period
) -> DataFrame:
    """Return rolling 12-month metrics per employee, ending with each month of ``period``."""
    grid = month_grid(
        _with_monthly_history(sales, employees, period, months_back=11), period
    )
    trailing_months = (
        "filter(months, each -> each.month BETWEEN year_start AND month_start)"
    )
    with_year_start = grid.withColumn("year_start", F.add_months("month_start", -11))
    add_total = "(sum, total) -> CAST(sum + coalesce(total, 0) AS DECIMAL(28,2))"
    return with_year_start.withColumn("year", expr(trailing_months)).selectExpr(
        "employee_id",
        YEAR_MONTH,
        "aggregate(year.sales, 0L, (sum, sales) -> sum + sales) AS sale_count",
        "size(year) AS active_months",
        f"aggregate(year.total, CAST(0 AS DECIMAL(28,2)), {add_total}) AS total_amount",
        "coalesce(array_max(year.largest), 0) AS max_amount",
    )


def sales_year_over_year(
    sales: DataFrame, employees: DataFrame, period: Period
) -> DataFrame:
    """Return monthly totals with their 1-month and 12-month lags and the ``year_growth``."""
    totals = _with_monthly_history(sales, employees, period, months_back=12).selectExpr(
        "employee_id", "map_from_arrays(months.month, months.total) AS totals"
    )
    lags = {"total_amount": 0, "previous_month_total": 1, "previous_year_total": 12}
    lagged_totals = month_grid(totals, period).selectExpr(
        "employee_id",
        YEAR_MONTH,
        *(
            f"coalesce(try_element_at(totals, add_months(month_start, -{lag})), 0) AS {name}"
            for name, lag in lags.items()
        ),
    )
    delta = "double(total_amount - previous_year_total)"
    baseline = "double(abs(previous_year_total))"
    return lagged_totals.withColumn(
        "year_growth", expr(f"try_divide({delta}, {baseline})")
    )


def idle_streaks(sales: DataFrame, employees: DataFrame, period: Period) -> DataFrame:
    """Return each maximal streak of months in ``period`` in which an employee had no sales.

    Streaks are the gaps between an employee's active months. The months just before and after the
    period act as active sentinels. A streak is ``ongoing`` if it reaches the end of the period.
    """
    start_sentinel, end_sentinel = (
        f"DATE '{month}'"
        for month in (add_months(period.start, -1), add_months(period.end, 0))
    )
    last_active = f"array_prepend(months.month, {start_sentinel})"
    next_active = f"array_append(months.month, {end_sentinel})"
    gaps = _with_monthly_history(sales, employees, period, sums=()).selectExpr(
        "employee_id",
        f"inline(arrays_zip({last_active}, {next_active})) AS (last_active, next_active)",
    )
    return gaps.selectExpr(
        "employee_id",
        f"{month_label('add_months(last_active, 1)')} AS first_month",
        f"{month_label('add_months(next_active, -1)')} AS last_month",
        "int(months_between(next_active, last_active)) - 1 AS idle_months",
        f"next_active = {end_sentinel} AS ongoing",
    ).filter("idle_months > 0")


def _with_monthly_history(
    sales: DataFrame,
    employees: DataFrame,
    period: Period,
    months_back: int = 0,
    sums: tuple[str, ...] = ("sales", "total", "largest"),
) -> DataFrame:
    """Return every ``employee_id`` with a sorted ``months`` array.

    Each element is a struct of an active ``month`` and the aggregates named in ``sums``.
    """
    lookback_period = Period(add_months(period.start, -months_back), period.end)
    month_struct = f"struct({', '.join(['month_start AS month', *sums])})"
    grouped = aggregate_monthly_sales(sales, lookback_period).groupBy("employee_id")
    history = grouped.agg(expr(f"sort_array(collect_list({month_struct})) AS months"))
    all_employees = employees.join(history, "employee_id", "left")
    return all_employees.selectExpr(
        "employee_id", "coalesce(months, array()) AS months"
    )
