"""Monthly sales total forecasts per employee.

Most employees make only a few sales a month, too few to separate their seasonality from noise.
The model therefore estimates seasonality from their peer group and forecasts

    expected sales = recent sales / seasonality of those months * seasonality of the target month
    total = expected sales * the employee's typical amount

It uses counts and medians because, unlike sums, they are robust to outlier amounts.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.times import Period, add_months
from tallyhouse.operators.sales.monthly import aggregate_monthly_sales
from tallyhouse.operators.sales.ranking import aggregate_period_sales
from tallyhouse.operators.sales.seasons import (
    MIN_SALES,
    fit_segments,
    build_seasonal_profiles,
)
from tallyhouse.sources.scratch import checkpoint_dataframe

_HISTORY_MONTHS = 24


class ForecastParams(NamedTuple):
    """Model hyperparameters. Defaults come from ``tune_forecast_params`` on July-September 2025."""

    peer_groups: int = 4
    memory: float = 0.7
    """Exponential decay factor: the weight of a month relative to the following month."""
    own_season_sales: int = 10_000
    """Sale count at which an employee's own seasonality and their peers' have equal weight."""
    flat_share: float = 0.1
    """Weight of the uniform smoothing term, which keeps every month's seasonal share above zero."""
    median_offset: float = 0.5
    """Offset from the mean sale count down to the median, which minimizes absolute error."""


PARAM_GRID = {
    "peer_groups": (2, 4, 8),
    "memory": (0.5, 0.7, 0.9),
    "own_season_sales": (100, 1_000, 10_000),
    "flat_share": (0.01, 0.1),
    "median_offset": (0.0, 0.5, 1.0),
}


def sales_forecast(
    sales: DataFrame,
    employees: DataFrame,
    month: date,
    params: ForecastParams = ForecastParams(),
) -> DataFrame:
    """Return ``employee_id, forecast_amount`` for ``month``, using only earlier months' sales."""
    target_month = add_months(month, 0)
    age_in_months = f"int(months_between(DATE '{target_month}', month_start))"
    features = checkpoint_dataframe(
        build_seasonal_profiles(
            aggregate_monthly_sales(
                sales, Period.months_before(target_month, _HISTORY_MONTHS)
            ),
            employees,
            f"max({age_in_months}) AS tenure",
            f"sum(sales * pow({params.memory}, {age_in_months})) AS recent_sales",
            "median(double(total) / sales) AS typical_amount",
        )
    )

    def seasonality_expr(months_ago: str) -> str:
        return f"season[pmod({target_month.month - 1} - {months_ago}, 12)]"

    # Exclude months before an employee's first sale so that they do not lower the forecast.
    weighted_seasonality = f"pow({params.memory}, age) * {seasonality_expr('age')}"
    recent_seasonality = f"aggregate(sequence(1, tenure), 0D, (sum, age) -> sum + {weighted_seasonality})"
    expected_sales = f"recent_sales / {recent_seasonality} * {seasonality_expr('0')}"
    offset = params.median_offset
    forecasts = _with_seasonality(features, params).selectExpr(
        "employee_id",
        f"greatest({expected_sales} - {offset}, 0) * typical_amount AS forecast_amount",
    )
    all_employees = employees.select("employee_id").join(
        forecasts, "employee_id", "left"
    )
    return all_employees.fillna({"forecast_amount": 0.0})


def backtest_forecast(
    sales: DataFrame,
    employees: DataFrame,
    month: date,
    params: ForecastParams = ForecastParams(),
) -> DataFrame:
    """Run ``sales_forecast`` for a past month and add the ``actual_amount``."""
    actuals = aggregate_period_sales(sales, Period.month_of(month))
    forecasts = sales_forecast(sales, employees, month, params)
    return forecasts.join(actuals, "employee_id", "left").selectExpr(
        "employee_id", "forecast_amount", "coalesce(total_amount, 0) AS actual_amount"
    )


def tune_forecast_params(
    sales: DataFrame,
    employees: DataFrame,
    months: Sequence[date],
    param_grid: Mapping[str, Sequence[float]] = PARAM_GRID,
) -> ForecastParams:
    """Tune one hyperparameter at a time by backtesting on ``months``.

    The search starts from each parameter's first value in ``param_grid``. Sales after the last
    backtest month are not used, so later months remain a valid holdout set.
    """

    @cache
    def total_absolute_error(params: ForecastParams) -> float:
        backtests = (
            backtest_forecast(sales, employees, month, params) for month in months
        )
        error_expr = "coalesce(sum(abs(forecast_amount - actual_amount)), 0)"
        return sum(backtest.selectExpr(error_expr).first()[0] for backtest in backtests)

    best_params = ForecastParams(
        **{name: values[0] for name, values in param_grid.items()}
    )
    for name, values in param_grid.items():
        best_params = min(
            (best_params._replace(**{name: value}) for value in values),
            key=total_absolute_error,
        )
    return best_params


def _with_seasonality(features: DataFrame, params: ForecastParams) -> DataFrame:
    """Add ``season``: the expected share of an employee's sales in each calendar month."""
    model = fit_segments(
        features.filter(f"sale_count >= {MIN_SALES}"), params.peer_groups
    )
    if model is None:
        peer_profile = "array_repeat(1 / 12, 12)"
    else:
        centroids = (
            ", ".join(f"{share}D" for share in centroid)
            for centroid in model.clusterCenters()
        )
        peer_profile = (
            "array("
            + ", ".join(f"array({centroid})" for centroid in centroids)
            + ")[segment]"
        )
        features = model.transform(features)
    prior_strength = params.own_season_sales
    smoothing = params.flat_share
    # An employee's own profile is biased unless it covers every calendar month equally often.
    own_weight = f"if(tenure = {_HISTORY_MONTHS}, sale_count / (sale_count + {prior_strength}), 0)"
    blended_share = f"{own_weight} * own + (1 - {own_weight}) * peers"
    smoothed_share = f"{smoothing}D / 12 + (1 - {smoothing}D) * ({blended_share})"
    seasonality = f"zip_with(profile, {peer_profile}, (own, peers) -> {smoothed_share})"
    return features.withColumn("season", expr(seasonality))
