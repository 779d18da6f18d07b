"""Run SQL queries against the current tables and the two standard report views."""

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import Period
from tallyhouse.jobs.inputs import Inputs
from tallyhouse.jobs.reports import create_monthly_report_view, create_top_sellers_view
from tallyhouse.operators.sales.model import (
    normalize_employees,
    normalize_regions,
    normalize_sales,
)
from tallyhouse.sources.store import Store


def run_sql(
    spark: SparkSession,
    statement: str,
    *,
    store_root: str | None = None,
    data_dir: str | None = None,
    as_of: date,
    period: Period,
) -> DataFrame:
    """Execute ``statement``, which may reference any stored or input table and these views:

    - ``monthly_sales_report``, for the twelve months before ``as_of``;
    - ``top_seller_per_region``, for ``period``.

    Each call reopens the store and registers temp views against its latest commit, so committed
    changes are visible immediately. Only tables whose names appear in the statement are read.
    """
    sql_tokens = set(re.findall(r"\w+", statement.lower()))
    store = Store(spark, store_root) if store_root else None
    inputs = Inputs(spark, data_dir, store)
    for name in sql_tokens & inputs.names():
        inputs.read(name).createOrReplaceTempView(name)
    for table in store.tables() if store else []:
        if table.name in sql_tokens:
            store.read(table).createOrReplaceTempView(table.name)
    if "monthly_sales_report" in sql_tokens:
        sales = normalize_sales(inputs.sales(Period.months_before(as_of)))
        create_monthly_report_view(
            sales, normalize_employees(inputs.read("pracownicy")), as_of
        )
    if "top_seller_per_region" in sql_tokens:
        dimensions = normalize_employees(inputs.read("pracownicy")), normalize_regions(
            inputs.read("regiony")
        )
        create_top_sellers_view(
            normalize_sales(inputs.sales(period)), *dimensions, period
        )
    return spark.sql(statement)
