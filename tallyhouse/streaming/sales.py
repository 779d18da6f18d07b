"""Streaming jobs that maintain sales metrics, top sellers and the sales table.

The metrics are streaming aggregations per employee, so their state grows with employees and months
rather than with sales, and only updated rows are joined to the dimension tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import Period
from tallyhouse.jobs.sales_tables import merge_sales_changes
from tallyhouse.operators.sales.model import get_employee_regions
from tallyhouse.operators.sales.monthly import (
    REPORT_METRICS,
    YEAR_MONTH,
    aggregate_monthly_sales,
)
from tallyhouse.operators.sales.ranking import get_top_sellers, aggregate_period_sales
from tallyhouse.sources.store import Progress, Store, Table
from tallyhouse.streaming.sink import start_stream

MONTHLY_SALES = Table("monthly_sales", partition="year_month")
SELLER_TOTALS = Table("seller_totals")
LEADERS = Table("region_leaders")


def start_monthly_sales(
    store: Store, sales: DataFrame, employees: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``MONTHLY_SALES`` for each employee and month with sales, including late data."""

    def process_batch(updates_df: DataFrame, progress: Progress) -> None:
        matched_df = updates_df.join(employees, "employee_id", "left_semi")
        metrics_df = matched_df.selectExpr("employee_id", YEAR_MONTH, *REPORT_METRICS)
        upsert = store.upsert(MONTHLY_SALES, metrics_df, ["employee_id", "year_month"])
        store.commit([upsert], progress)

    monthly_totals_df = aggregate_monthly_sales(
        sales.filter("sold_at IS NOT NULL AND employee_id IS NOT NULL")
    )
    return start_stream(
        store,
        "monthly_sales",
        monthly_totals_df,
        process_batch,
        stateful=True,
        every=every,
    )


def start_top_sellers(
    store: Store,
    sales: DataFrame,
    employees: DataFrame,
    regions: DataFrame,
    period: Period,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each region's top seller for ``period`` in ``LEADERS``.

    A refund can change the top seller, so every seller's total is stored, not just the highest.
    """

    def process_batch(updates_df: DataFrame, progress: Progress) -> None:
        totals_write = store.upsert(SELLER_TOTALS, updates_df, ["employee_id"])
        enriched_df = get_employee_regions(employees, regions).join(
            totals_write.rows, "employee_id"
        )
        top_sellers_df = get_top_sellers(enriched_df, ["region_id"]).select(
            "region_id", *updates_df.columns
        )
        store.commit([totals_write, LEADERS.replace(top_sellers_df)], progress)

    return start_stream(
        store,
        "top_sellers",
        aggregate_period_sales(sales, period),
        process_batch,
        stateful=True,
        parameters=f"the period {period.start} to {period.end}",
        every=every,
    )


def start_sales_merge(
    store: Store, change_feed: DataFrame, employees: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge a change feed into the stored sales table. Changes may arrive out of order."""

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        merge_sales_changes(store, batch_df, employees, progress)

    return start_stream(store, "sales_merge", change_feed, process_batch, every=every)
