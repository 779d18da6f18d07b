"""Sales report queries, and queries that apply pending sales and staff changes."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import add_months
from tallyhouse.jobs import reports, sales_tables
from tallyhouse.jobs.views import run_sql
from tallyhouse.operators.sales import (
    changes,
    distribution,
    forecast,
    monthly,
    ranking,
    seasons,
    trends,
)
from tallyhouse.operators.sales.model import (
    normalize_employees,
    normalize_regions,
    normalize_sales,
)
from tallyhouse.operators.sales.staff import merge_staff, validate_staff
from tallyhouse.plans.dates import (
    AS_OF,
    LAST_FULL_MONTH,
    LAST_TWO_CALENDAR_YEARS,
    ORDER_RANKING_PERIOD,
    RANKING_PERIOD,
    REPORT_YEAR,
)
from tallyhouse.sources.scratch import materialize_to_parquet
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import read_table, read_tables, stream_table
from tallyhouse.streaming import sales as streams
from tallyhouse.streaming.landing import LandingZone, split_backfill_batches

_REPORT_VIEWS_SQL = """
    SELECT 'monthly' AS view_name, employee_id, year_month, first_name, last_name,
        NULL AS region_id, NULL AS region_name, sale_count, total_amount, avg_amount, max_amount
    FROM monthly_sales_report
    UNION ALL
    SELECT 'top_seller', employee_id, '{month:%Y-%m}', first_name, last_name,
        region_id, region_name, NULL, total_amount, NULL, NULL
    FROM top_seller_per_region"""


def _read_sales_and_employees(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    sales, employees = read_tables(spark, data_dir, "sprzedaz", "pracownicy")
    return normalize_sales(sales), normalize_employees(employees)


def _read_sales_employees_regions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return *_read_sales_and_employees(spark, data_dir), normalize_regions(
        read_table(spark, data_dir, "regiony")
    )


def _load_pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, employees = read_tables(spark, data_dir, "sprzedaz_feed", "pracownicy")
    return materialize_to_parquet(
        changes.get_latest_changes(changes.validate_changes(feed, employees).accepted)
    )


def monthly_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sale count, total, average and maximum per employee and month for the last year."""
    return reports.create_monthly_report_view(
        *_read_sales_and_employees(spark, data_dir), AS_OF
    )


def month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join employees with the last twelve full months, as the base of zero-filled reports."""
    return monthly.month_grid(
        normalize_employees(read_table(spark, data_dir, "pracownicy")), REPORT_YEAR
    )


def region_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve-month report per region, with yearly and all-region subtotals."""
    return monthly.region_monthly_rollup(
        *_read_sales_employees_regions(spark, data_dir), REPORT_YEAR
    )


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and amount of sales that the reports cannot attribute, by reason."""
    return monthly.report_coverage(*_read_sales_employees_regions(spark, data_dir))


def seller_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per region and employee for February 2024."""
    return ranking.seller_period_totals(
        *_read_sales_employees_regions(spark, data_dir), RANKING_PERIOD
    )


def top_seller_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee with the highest sales total in each region for February 2024."""
    return reports.create_top_sellers_view(
        *_read_sales_employees_regions(spark, data_dir), RANKING_PERIOD
    )


def top_seller_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top seller per region and month, showing when the top seller changed."""
    return ranking.top_seller_by_month(*_read_sales_employees_regions(spark, data_dir))


def seller_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers within their region for February 2024."""
    return ranking.seller_leaderboard(
        *_read_sales_employees_regions(spark, data_dir), RANKING_PERIOD
    )


def orders_top_customer_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's top customer by running the top-seller report on the order schema."""
    orders, customers, nations, regions = read_tables(
        spark, data_dir, "orders", "customer", "nation", "region"
    )
    customers_with_region = customers.join(
        nations, customers.c_nationkey == nations.n_nationkey
    )
    top_customers = ranking.top_seller_per_region(
        normalize_sales(
            orders, seller="o_custkey", time="o_orderdate", amount="o_totalprice"
        ),
        normalize_employees(
            customers_with_region,
            key="c_custkey",
            region="n_regionkey",
            labels={"customer_name": "c_name"},
        ),
        normalize_regions(regions, key="r_regionkey", name="r_name"),
        ORDER_RANKING_PERIOD,
    )
    return top_customers.withColumnRenamed("employee_id", "customer_id")


def trailing_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling twelve-month metrics per employee at each of the last twelve month ends."""
    return trends.trailing_year_totals(
        *_read_sales_and_employees(spark, data_dir), REPORT_YEAR
    )


def sales_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employee's monthly total month over month and year over year."""
    return trends.sales_year_over_year(
        *_read_sales_and_employees(spark, data_dir), REPORT_YEAR
    )


def idle_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each employee's streaks of consecutive months without sales in the last year."""
    return trends.idle_streaks(*_read_sales_and_employees(spark, data_dir), REPORT_YEAR)


def sale_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of sale amounts per region and month."""
    return distribution.sale_amount_quantiles(
        *_read_sales_employees_regions(spark, data_dir), REPORT_YEAR
    )


def seller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group employees into four segments by sales seasonality."""
    sales, employees = _read_sales_and_employees(spark, data_dir)
    return seasons.seller_segments(
        sales, employees, LAST_TWO_CALENDAR_YEARS, segments=4
    )


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual sales per employee for the last full month."""
    return forecast.backtest_forecast(
        *_read_sales_and_employees(spark, data_dir), LAST_FULL_MONTH
    )


def sales_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three stored tables from the staff export; return an overview per employee."""
    store = Store.scratch(spark)
    inputs = read_tables(spark, data_dir, "regiony", "pracownicy_feed", "sprzedaz")
    sales_tables.load_sales_tables(store, *inputs)
    return sales_tables.build_employee_overview(store)


def staff_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staff export into stored employees; report who was added, changed or missing."""
    store = Store.scratch(spark)
    store.seed({sales_tables.EMPLOYEES: read_table(spark, data_dir, "pracownicy")})
    staff_export, regions = read_tables(spark, data_dir, "pracownicy_feed", "regiony")
    return sales_tables.upsert_staff(store, staff_export, regions)


def sales_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge inserts, updates and deletes into a stored copy of the sales table, and return it."""
    store = Store.scratch(spark)
    store.seed({sales_tables.SALES: read_table(spark, data_dir, "sprzedaz")})
    feed, employees = read_tables(spark, data_dir, "sprzedaz_feed", "pracownicy")
    sales_tables.merge_sales_changes(store, feed, employees)
    return store.read(sales_tables.SALES)


def stored_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the staff and sales changes to stored tables, then query both report views by SQL."""
    store = Store.scratch(spark)
    target_tables = sales_tables.REGIONS, sales_tables.EMPLOYEES, sales_tables.SALES
    store.seed(
        dict(
            zip(
                target_tables,
                read_tables(spark, data_dir, "regiony", "pracownicy", "sprzedaz"),
            )
        )
    )
    staff_export, feed = read_tables(
        spark, data_dir, "pracownicy_feed", "sprzedaz_feed"
    )
    sales_tables.upsert_staff(store, staff_export, store.read(sales_tables.REGIONS))
    sales_tables.merge_sales_changes(store, feed, store.read(sales_tables.EMPLOYEES))
    statement = _REPORT_VIEWS_SQL.format(month=RANKING_PERIOD.start)
    return run_sql(
        spark, statement, store_root=store.root, as_of=AS_OF, period=RANKING_PERIOD
    )


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly report metrics that the pending changes would restate."""
    sales, employees = read_tables(spark, data_dir, "sprzedaz", "pracownicy")
    pending_changes = _load_pending_changes(spark, data_dir)
    return changes.report_restatement(sales, pending_changes, employees, REPORT_YEAR)


def top_seller_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the February 2024 top sellers before and after the pending sales and staff changes."""
    sales, staff, staff_export, regions = read_tables(
        spark, data_dir, "sprzedaz", "pracownicy", "pracownicy_feed", "regiony"
    )

    def get_top_sellers(sales: DataFrame, staff: DataFrame) -> DataFrame:
        tables = (
            normalize_sales(sales),
            normalize_employees(staff, labels={}),
            normalize_regions(regions),
        )
        return ranking.top_seller_per_region(*tables, RANKING_PERIOD)

    updated_sales = changes.apply_changes(sales, _load_pending_changes(spark, data_dir))
    updated_staff = merge_staff(staff, validate_staff(staff_export, regions).accepted)
    return ranking.diff_top_sellers(
        get_top_sellers(sales, staff), get_top_sellers(updated_sales, updated_staff)
    )


def monthly_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store last month's report, then refresh it for the pending changes and the new month."""
    sales, staff = read_tables(spark, data_dir, "sprzedaz", "pracownicy")
    employees = normalize_employees(staff, labels={})
    store = Store.scratch(spark)
    reports.store_monthly_report(
        store, normalize_sales(sales), employees, add_months(AS_OF, -1)
    )

    pending_changes = _load_pending_changes(spark, data_dir)
    updated_sales = normalize_sales(changes.apply_changes(sales, pending_changes))
    store.commit(
        reports.mark_outdated(
            store, changes.get_affected_report_keys(sales, pending_changes)
        )
    )
    reports.refresh_monthly_report(store, updated_sales, employees, AS_OF)
    return store.read(reports.MONTHLY_REPORT)


def monthly_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales into a stored table of aggregates per employee and month."""
    store = Store.scratch(spark)
    sales = normalize_sales(stream_table(spark, data_dir, "sprzedaz"))
    employees = normalize_employees(read_table(spark, data_dir, "pracownicy"))
    streams.start_monthly_sales(store, sales, employees).awaitTermination()
    return store.read(streams.MONTHLY_SALES)


def top_seller_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales into a stored table of each region's top seller for February 2024."""
    store = Store.scratch(spark)
    sales = normalize_sales(stream_table(spark, data_dir, "sprzedaz"))
    _, employees, regions = _read_sales_employees_regions(spark, data_dir)
    streams.start_top_sellers(
        store, sales, employees, regions, RANKING_PERIOD
    ).awaitTermination()
    return store.read(streams.LEADERS)


def sales_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into a stored copy of the sales table, restarting halfway through."""
    sales, feed, employees = read_tables(
        spark, data_dir, "sprzedaz", "sprzedaz_feed", "pracownicy"
    )
    store = Store.scratch(spark)
    store.seed({sales_tables.SALES: sales})
    landing = LandingZone(spark, f"{store.root}/landing", "sprzedaz_feed")
    for batches in split_backfill_batches(feed, "batch_no"):
        landing.deliver(batches)
        streams.start_sales_merge(store, landing.stream(), employees).awaitTermination()
    return sales_tables.read_sales_with_last_change(store)
