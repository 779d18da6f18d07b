from datetime import date

import numpy as np
import pytest

from tallyhouse.functions.times import Period
from tallyhouse.operators.sales.forecast import tune_forecast_params, sales_forecast
from tallyhouse.operators.sales.seasons import seller_segments
from tallyhouse.plans.sales import queries
from tests.sales.samples import make_sales_dfs
from tests.support import assert_rows_equal, collect_rows, query_rows


def test_forecast_beats_naive_baselines_on_holdout_month(spark, data):
    history = query_rows(
        data,
        """SELECT
               e.id,
               coalesce(sum(wartosc) FILTER (age = 0), 0),
               coalesce(sum(wartosc) FILTER (age = 1), 0),
               coalesce(sum(wartosc) FILTER (age BETWEEN 1 AND 12), 0) / 12
           FROM pracownicy e
           LEFT JOIN (SELECT *, date_diff('month', dt, DATE '2025-10-01') AS age FROM sprzedaz)
               ON prac_id = e.id
           GROUP BY e.id ORDER BY e.id""",
    )
    result = sorted(collect_rows(queries.sales_forecast(spark, data)))
    assert [(employee_id, actual) for employee_id, _, actual in result] == [
        row[:2] for row in history
    ]

    _, actual, last_month, yearly_mean = np.array(history, dtype=float).T
    forecast = np.array([row[1] for row in result])
    forecast_mae, *baseline_maes = (
        np.abs(prediction - actual).mean()
        for prediction in (forecast, last_month, yearly_mean)
    )
    assert forecast_mae < 0.85 * min(baseline_maes)


def test_tuning_evaluates_only_validation_months(spark):
    def tune_memory(june_sale_count):
        counts = {1: 20, 2: 20, 3: 2, 4: 2, 5: 2, 6: june_sale_count}
        rows = [
            (1, f"2024-0{month}-01", 100)
            for month in counts
            for _ in range(counts[month])
        ]
        sales, employees, _ = make_sales_dfs(spark, rows)
        param_grid = {"memory": (0.99, 0.1), "flat_share": (1.0,)}
        return tune_forecast_params(
            sales, employees, [date(2024, 5, 1)], param_grid
        ).memory

    assert tune_memory(0) == tune_memory(500) == 0.1


def test_forecast_ignores_future_sales_and_outliers(spark):
    regular_sales = [
        (1, f"2024-{month:02d}-{day:02d}", 100)
        for month in range(1, 13)
        for day in range(1, 21)
    ]
    outlier_sale = (1, "2024-11-25", 10**9)
    null_amount_sale = (2, "2024-12-01", None)
    future_sale = (3, "2025-01-01", 500)
    sales, employees, _ = make_sales_dfs(
        spark, [*regular_sales, outlier_sale, null_amount_sale, future_sale]
    )
    forecasts = dict(collect_rows(sales_forecast(sales, employees, date(2025, 1, 20))))
    assert forecasts == {1: pytest.approx(2_000, rel=0.05), 2: 0, 3: 0, 4: 0, 5: 0}


def test_forecast_handles_sparse_sales_history(spark):
    sales, employees, _ = make_sales_dfs(spark)
    forecasts = dict(collect_rows(sales_forecast(sales, employees, date(2024, 3, 1))))
    assert forecasts[3] > 0 == forecasts[5]


def test_segments_explain_most_of_the_variance(spark, data):
    sellers = query_rows(
        data,
        """SELECT prac_id, list(month(dt) - 1) FROM sprzedaz
           WHERE year(dt) IN (2023, 2024) AND prac_id IN (SELECT id FROM pracownicy)
           GROUP BY prac_id HAVING count(*) >= 24 ORDER BY prac_id""",
    )
    result = sorted(collect_rows(queries.seller_segments(spark, data)))
    assert [row[:2] for row in result] == [
        (seller, len(months)) for seller, months in sellers
    ]

    def sum_of_squares(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    profiles = np.array(
        [np.bincount(months, minlength=12) / len(months) for _, months in sellers]
    )
    segments = np.array([row[2] for row in result])
    assert set(segments) == {0, 1, 2, 3}
    within_segment_ss = sum(
        sum_of_squares(profiles[segments == segment]) for segment in range(4)
    )
    assert within_segment_ss <= 0.5 * sum_of_squares(profiles)


def test_segments_with_fewer_profiles_than_clusters(spark):
    year = Period(date(2024, 1, 1), date(2025, 1, 1))
    summer_sales = [(1, "2024-07-01", 1)] * 24 + [(2, "2024-07-09", None)] * 48
    winter_sales = [(3, "2024-12-01", 1)] * 30
    below_threshold = [(4, "2024-01-01", 1)] * 23
    result = seller_segments(
        *make_sales_dfs(spark, summer_sales + winter_sales + below_threshold)[:2], year
    )
    segments = dict(collect_rows(result, "employee_id", "segment"))
    assert set(segments) == {1, 2, 3} and segments[1] == segments[2] != segments[3]
    assert_rows_equal(
        seller_segments(*make_sales_dfs(spark, below_threshold)[:2], year), []
    )
