"""K-means clustering of employees by their seasonal sales profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallyhouse.functions.times import Period
from tallyhouse.operators.sales.monthly import aggregate_monthly_sales
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import checkpoint_dataframe

# Below about two sales per calendar month, a profile is mostly noise.
MIN_SALES = 24
# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def build_seasonal_profiles(
    monthly_sales: DataFrame, employees: DataFrame, *extra_aggs: str
) -> DataFrame:
    """Compute ``sale_count``, ``profile`` and any ``extra_aggs`` for each known employee.

    ``monthly_sales`` is the output of ``aggregate_monthly_sales``. The profile is the share of the
    employee's sales in each calendar month, from January to December.
    """
    monthly_shares = ", ".join(
        f"coalesce(sum(sales) FILTER (WHERE month(month_start) = {month}) / sum(sales), 0)"
        for month in range(1, 13)
    )
    agg_exprs = [
        "sum(sales) AS sale_count",
        f"array({monthly_shares}) AS profile",
        *extra_aggs,
    ]
    profiles = monthly_sales.groupBy("employee_id").agg(*map(expr, agg_exprs))
    return profiles.join(employees, "employee_id", "left_semi")


def fit_segments(profiles: DataFrame, segments: int) -> KMeansModel | None:
    """Fit a k-means model that predicts ``segment``, or return None if ``profiles`` is empty."""
    if profiles.isEmpty():
        return None

    def fit_kmeans(seed: int) -> KMeansModel:
        # The default block solver fails when there are fewer distinct profiles than segments.
        return KMeans(
            k=segments,
            seed=seed,
            solver="row",
            featuresCol="profile",
            predictionCol="segment",
        ).fit(profiles)

    models = run_concurrently(profiles.sparkSession, fit_kmeans, _SEEDS)
    return min(models, key=lambda model: model.summary.trainingCost)


def seller_segments(
    sales: DataFrame, employees: DataFrame, period: Period, segments: int = 4
) -> DataFrame:
    """Cluster the employees with at least ``MIN_SALES`` sales in ``period``.

    Returns ``employee_id, sale_count, segment``.
    """
    profiles = build_seasonal_profiles(
        aggregate_monthly_sales(sales, period), employees
    )
    eligible_profiles = checkpoint_dataframe(
        profiles.filter(f"sale_count >= {MIN_SALES}")
    )
    model = fit_segments(eligible_profiles, segments)
    clustered = (
        model.transform(eligible_profiles)
        if model
        else eligible_profiles.withColumn("segment", lit(0))
    )
    return clustered.select("employee_id", "sale_count", "segment")
