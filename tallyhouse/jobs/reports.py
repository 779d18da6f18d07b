"""Jobs that register the two standard reports as views, store them and refresh them.

Sales, employees and regions must use the normalized column names from ``operators.sales.model``.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from tallyhouse.functions.times import Period, month_label, month_start
from tallyhouse.operators.sales.monthly import (
    REPORT_KEYS,
    REPORT_METRICS,
    YEAR_MONTH,
    month_grid,
    monthly_sales_report,
    aggregate_monthly_sales,
)
from tallyhouse.operators.sales.ranking import top_seller_per_region
from tallyhouse.operators.skew import fits_broadcast
from tallyhouse.operators.snapshots.comparison import snapshot_status
from tallyhouse.sources.scratch import clearing_scratch, materialize_to_parquet
from tallyhouse.sources.store import Store, Table, Write

MONTHLY_REPORT = Table("monthly_report", partition="year_month")
OUTDATED_ROWS = Table("outdated_report_rows")
TOP_SELLERS = Table("top_sellers")

_REPORT_KEY = ["employee_id", "year_month"]


def create_monthly_report_view(
    sales: DataFrame,
    employees: DataFrame,
    as_of: date | None = None,
    name: str = "monthly_sales_report",
) -> DataFrame:
    """Create or replace the temp view ``name`` and return it. ``as_of`` defaults to today."""
    return _register_temp_view(monthly_sales_report(sales, employees, as_of), name)


def create_top_sellers_view(
    sales: DataFrame,
    employees: DataFrame,
    regions: DataFrame,
    period: Period,
    name: str = "top_seller_per_region",
) -> DataFrame:
    """Create or replace the temp view ``name`` and return it."""
    return _register_temp_view(
        top_seller_per_region(sales, employees, regions, period), name
    )


def _register_temp_view(report: DataFrame, name: str) -> DataFrame:
    report.createOrReplaceTempView(name)
    return report.sparkSession.table(name)


def store_monthly_report(
    store: Store, sales: DataFrame, employees: DataFrame, as_of: date | None = None
) -> None:
    """Overwrite the stored monthly report with a full rebuild."""
    report = monthly_sales_report(sales, employees, as_of)
    store.commit([MONTHLY_REPORT.replace(report), *store.emptying(OUTDATED_ROWS)])


def store_top_sellers(
    store: Store,
    sales: DataFrame,
    employees: DataFrame,
    regions: DataFrame,
    period: Period,
) -> None:
    """Overwrite the stored top sellers report."""
    store.commit(
        [TOP_SELLERS.replace(top_seller_per_region(sales, employees, regions, period))]
    )


def mark_outdated(store: Store, stale_keys: DataFrame | None = None) -> list[Write]:
    """Return the writes that mark stored report rows for recomputation on the next refresh.

    ``stale_keys`` holds the ``employee_id, month_start`` pairs whose sales changed. By default,
    every row is marked.
    """
    if not store.has(MONTHLY_REPORT):
        return []
    if stale_keys is None:
        report = store.read(MONTHLY_REPORT)
        stale_keys = report.selectExpr(
            "employee_id", "date(concat(year_month, '-01')) AS month_start"
        )
    return [OUTDATED_ROWS.append(stale_keys)]


@clearing_scratch()
def refresh_monthly_report(
    store: Store, sales: DataFrame, employees: DataFrame, as_of: date | None = None
) -> None:
    """Incrementally refresh the stored report to match a full rebuild from ``sales``.

    Months that left the reporting window are dropped. Rows are recomputed only if they are marked
    as outdated, fall in a month that entered the window, or belong to a new or changed employee.
    Sales are read only for the months of those rows, and a partition is rewritten only if at least
    one of its rows changed.
    """
    period = Period.months_before(as_of or date.today())
    window_months = {f"{month:%Y-%m}": month for month in period.months()}
    stale_keys = materialize_to_parquet(_find_stale_keys(store, employees, period))
    stale_months = MONTHLY_REPORT.partitions_of(stale_keys)

    old_rows = store.read(MONTHLY_REPORT, stale_months).join(
        stale_keys, _REPORT_KEY, "left_semi"
    )
    totals = _aggregate_monthly_sales(
        stale_keys.select(*REPORT_KEYS),
        sales,
        [window_months[month] for month in stale_months],
    )
    employee_totals = stale_keys.join(employees, "employee_id").join(
        totals, REPORT_KEYS, "left"
    )
    new_rows = materialize_to_parquet(
        employee_totals.selectExpr("*", *REPORT_METRICS).select(*old_rows.columns)
    )
    changed_months = MONTHLY_REPORT.partitions_of(
        snapshot_status(old_rows, new_rows, _REPORT_KEY)
    )
    expired_months = [
        month
        for month in store.partitions(MONTHLY_REPORT)
        if month not in window_months
    ]

    writes = store.emptying(OUTDATED_ROWS)
    if changed_months or expired_months:
        unchanged_rows = store.read(MONTHLY_REPORT, changed_months).join(
            stale_keys, _REPORT_KEY, "left_anti"
        )
        merged_rows = unchanged_rows.unionByName(
            new_rows.filter(col("year_month").isin(changed_months))
        )
        writes.append(
            MONTHLY_REPORT.replace_partitions(
                changed_months + expired_months, merged_rows
            )
        )
    store.commit(writes)


def _find_stale_keys(store: Store, employees: DataFrame, period: Period) -> DataFrame:
    """Return ``employee_id, month_start, year_month`` for the rows to recompute or delete."""
    stored_months = store.partitions(MONTHLY_REPORT)
    current_employees = employees.drop("region_id")
    # Every month contains the same employees, so reading one partition is enough.
    stored_employees = store.read(MONTHLY_REPORT, stored_months[-1:]).select(
        *current_employees.columns
    )
    changed_employees = snapshot_status(
        stored_employees, current_employees, ["employee_id"]
    ).select("employee_id")

    all_keys = month_grid(current_employees.select("employee_id"), period)
    new_month_keys = all_keys.filter(
        ~expr(month_label("month_start")).isin(stored_months)
    )
    stale_keys = new_month_keys.union(month_grid(changed_employees, period))
    if store.has(OUTDATED_ROWS):
        stale_keys = stale_keys.union(
            store.read(OUTDATED_ROWS).filter(period.contains("month_start"))
        )
    return stale_keys.distinct().selectExpr("*", YEAR_MONTH)


def _aggregate_monthly_sales(
    stale_keys: DataFrame, sales: DataFrame, months: list[date]
) -> DataFrame:
    """Aggregate monthly sales for at least ``stale_keys``, which must fall within ``months``.

    If there are too many keys to broadcast, aggregating all sales in those months is cheaper than
    shuffling them for a semi join.
    """
    month_filter = " OR ".join(
        Period.month_of(month).contains("sold_at") for month in months
    )
    sales = sales.filter(month_filter or "false")
    if fits_broadcast(stale_keys):
        sales_with_month = sales.withColumn("month_start", expr(month_start("sold_at")))
        sales = sales_with_month.join(
            broadcast(stale_keys), REPORT_KEYS, "left_semi"
        ).drop("month_start")
    return aggregate_monthly_sales(sales)
