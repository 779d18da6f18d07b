"""Sale amount quantiles, which are more robust to outliers than the average or maximum."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.times import Period, month_start
from tallyhouse.operators.sales.model import get_employee_regions
from tallyhouse.operators.sales.monthly import YEAR_MONTH
from tallyhouse.operators.skew import lookup_join

_PERCENTILES = (50, 90, 99)
# A KLL sketch of this size has a rank error of about 0.15%.
_SKETCH_SIZE = 2_000


def sale_amount_quantiles(
    sales: DataFrame, employees: DataFrame, regions: DataFrame, period: Period
) -> DataFrame:
    """Return the exact ``amount_count`` and approximate ``p50, p90, p99`` per region and month.

    The sketch stores integer cents rather than doubles, so every quantile is an observed amount.
    """
    valid_sales = sales.filter(f"amount IS NOT NULL AND {period.contains('sold_at')}")
    sales_with_region = lookup_join(
        valid_sales,
        get_employee_regions(employees, regions),
        ["employee_id"],
        spread_by="sold_at",
        how="inner",
    )
    ranks = ", ".join(f"{percentile / 100}D" for percentile in _PERCENTILES)
    sketch = f"kll_sketch_agg_bigint(bigint(amount * 100), {_SKETCH_SIZE})"
    aggregated = sales_with_region.groupBy(
        "region_id", expr(f"{month_start('sold_at')} AS month_start")
    ).agg(
        expr("count(*) AS amount_count"),
        expr(f"kll_sketch_get_quantile_bigint({sketch}, array({ranks})) AS cents"),
    )
    quantile_exprs = [
        f"CAST(cents[{index}] * 0.01 AS DECIMAL(18,2)) AS p{percentile}"
        for index, percentile in enumerate(_PERCENTILES)
    ]
    return aggregated.selectExpr(
        "region_id", YEAR_MONTH, "amount_count", *quantile_exprs
    )
