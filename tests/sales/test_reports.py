from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.functions.times import add_months
from tallyhouse.jobs.reports import create_monthly_report_view
from tallyhouse.operators.sales.distribution import sale_amount_quantiles
from tallyhouse.operators.sales.monthly import monthly_sales_report
from tallyhouse.operators.sales.ranking import (
    seller_period_totals,
    top_seller_per_region,
)
from tallyhouse.plans.sales import queries
from tests.sales.samples import FEBRUARY, make_sales_dfs
from tests.support import assert_rows_equal, collect_rows, query_rows

MONTHLY_SALES_COLUMNS = (
    "employee_id",
    "year_month",
    "sale_count",
    "total_amount",
    "avg_amount",
    "max_amount",
)
TOP_SELLER_COLUMNS = ("region_id", "employee_id", "total_amount")


def get_months_with_sales(report):
    rows = collect_rows(report, *MONTHLY_SALES_COLUMNS)
    assert len(rows) == 60
    return [row for row in rows if row[2:] != (0, 0, 0, 0)]


@pytest.mark.parametrize(
    ("as_of", "expected"),
    [
        (
            date(2025, 11, 15),
            [
                (2, "2024-11", 1, 250, 250, 250),
                (3, "2025-01", 1, 300, 300, 300),
                (4, "2025-04", 1, 450, 450, 450),
                (5, "2025-08", 1, 800, 800, 800),
            ],
        ),
        (
            date(2024, 4, 15),
            [
                (1, "2024-02", 2, 1200, 600, 700),
                (1, "2024-03", 1, 150, 150, 150),
                (2, "2023-06", 1, 200, 200, 200),
                (2, "2024-02", 1, 300, 300, 300),
                (3, "2024-02", 2, 1300, 650, 900),
                (4, "2024-02", 1, 1000, 1000, 1000),
            ],
        ),
    ],
)
def test_monthly_report_is_zero_filled(spark, as_of, expected):
    sales, employees, _ = make_sales_dfs(spark)
    assert_rows_equal(
        get_months_with_sales(monthly_sales_report(sales, employees, as_of)), expected
    )


def test_monthly_report_handles_window_boundaries_nulls_and_refunds(spark):
    sales = [
        (1, "2024-10-31 23:59:59", 1),
        (1, "2024-11-01", None),
        (2, "2025-10-31 23:59:59", 10),
        (2, "2025-10-01", None),
        (2, "2025-11-01", 1),
        (3, "2025-05-05", -7),
        (3, None, 1),
        (None, "2025-05-05", 1),
        (99, "2025-05-05", 1),
    ]
    report = monthly_sales_report(*make_sales_dfs(spark, sales)[:2], date(2025, 11, 15))
    assert_rows_equal(
        get_months_with_sales(report),
        [
            (1, "2024-11", 1, 0, None, 0),
            (2, "2025-10", 2, 10, 10, 10),
            (3, "2025-05", 1, -7, -7, -7),
        ],
    )


def test_report_view_is_replaced_and_defaults_to_current_date(spark):
    sales, employees, _ = make_sales_dfs(spark)
    create_monthly_report_view(sales, employees, date(2020, 1, 1), name="a_report")
    create_monthly_report_view(sales, employees, name="a_report")
    last_month = f"{add_months(date.today(), -1):%Y-%m}"
    assert_rows_equal(
        spark.sql("SELECT max(year_month) FROM a_report"), [(last_month,)]
    )


def test_seller_totals_and_top_seller_per_region(spark):
    totals = seller_period_totals(*make_sales_dfs(spark), FEBRUARY)
    assert_rows_equal(
        totals.select(*TOP_SELLER_COLUMNS),
        [(1, 1, 1200), (1, 2, 300), (2, 3, 1300), (2, 4, 1000)],
    )
    assert_rows_equal(
        top_seller_per_region(*make_sales_dfs(spark), FEBRUARY),
        [
            (1, "Polska Północ", 1, "Jan", "Kowalski", 1200),
            (2, "Polska Południe", 3, "Piotr", "Wiśniewski", 1300),
        ],
    )


@pytest.mark.parametrize(
    ("null_totals", "winner"), [("first", (2, 4, None)), ("last", (2, 3, 100))]
)
def test_top_seller_tie_breaking_and_null_ordering(spark, null_totals, winner):
    day = "2024-02-01"
    sales = [
        (2, day, -5),
        (1, day, -5),
        (3, day, 100),
        (4, day, None),
        (5, "2024-03-01", 1),
    ]
    top_sellers = top_seller_per_region(
        *make_sales_dfs(spark, sales), FEBRUARY, null_totals
    )
    assert_rows_equal(top_sellers.select(*TOP_SELLER_COLUMNS), [(1, 1, -5), winner])


def assert_quantiles_within_tolerance(sorted_amounts, quantiles):
    for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
        min_rank = bisect_left(sorted_amounts, value) + 1
        max_rank = bisect_right(sorted_amounts, value)
        tolerance = 0.01 * len(sorted_amounts) + 1
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= probability * len(sorted_amounts)
            <= max_rank + tolerance
        )


@pytest.mark.parametrize("tables", ["data", "awkward_data"])
def test_quantile_query(spark, request, tables):
    data = request.getfixturevalue(tables)
    groups = query_rows(
        data,
        """SELECT r.id, strftime(dt, '%Y-%m') AS month, list(wartosc ORDER BY wartosc)
           FROM sprzedaz JOIN pracownicy e ON e.id = prac_id JOIN regiony r ON r.id = reg_id
           WHERE wartosc IS NOT NULL AND month BETWEEN '2024-11' AND '2025-10' GROUP BY ALL""",
    )
    amounts_by_group = {(region, month): amounts for region, month, amounts in groups}
    for region, month, count, *quantiles in collect_rows(
        queries.sale_amount_quantiles(spark, data)
    ):
        amounts = amounts_by_group.pop((region, month))
        assert count == len(amounts)
        assert_quantiles_within_tolerance(amounts, quantiles)
    assert not amounts_by_group


def test_quantiles_within_tolerance_when_group_exceeds_sketch_size(spark):
    _, employees, regions = make_sales_dfs(spark)
    sales = spark.range(300_000).selectExpr(
        "1L AS employee_id",
        "TIMESTAMP_NTZ '2024-02-01' AS sold_at",
        "id * 0.01 AS amount",
    )
    [(_, _, count, *quantiles)] = collect_rows(
        sale_amount_quantiles(sales, employees, regions, FEBRUARY)
    )
    assert_quantiles_within_tolerance(
        [Decimal(cents) / 100 for cents in range(count)], quantiles
    )
