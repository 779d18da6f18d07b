"""Adapters that map source schemas to the canonical column names used by the reports.

The defaults match the standard tables. Renaming adds no cost to a Spark plan: predicate pushdown
and column pruning both work through aliases.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

_EMPLOYEE_LABELS = {"first_name": "imie", "last_name": "nazwisko"}


def normalize_sales(
    df: DataFrame, *, seller: str = "prac_id", time: str = "dt", amount: str = "wartosc"
) -> DataFrame:
    """Map source columns to ``employee_id, sold_at, amount``.

    Amounts are rounded to cents so that sums are exact. Values that are not numbers or overflow
    ``decimal(18,2)`` become null.
    """
    return df.select(
        col(seller).alias("employee_id"),
        col(time).alias("sold_at"),
        col(amount).try_cast("decimal(18,2)").alias("amount"),
    )


def normalize_employees(
    df: DataFrame,
    *,
    key: str = "id",
    region: str = "reg_id",
    labels: Mapping[str, str] = _EMPLOYEE_LABELS,
) -> DataFrame:
    """Map source columns to ``employee_id, region_id`` and the display columns in ``labels``.

    ``labels`` maps each report column name to its source column.
    """
    return df.select(
        col(key).alias("employee_id"),
        col(region).alias("region_id"),
        *(col(column).alias(label) for label, column in labels.items()),
    )


def normalize_regions(
    df: DataFrame, *, key: str = "id", name: str = "nazwa"
) -> DataFrame:
    """Map source columns to ``region_id, region_name``."""
    return df.select(col(key).alias("region_id"), col(name).alias("region_name"))


def get_employee_regions(employees: DataFrame, regions: DataFrame) -> DataFrame:
    """Return ``employee_id, region_id`` for employees whose region exists."""
    return employees.join(regions, "region_id", "left_semi").select(
        "employee_id", "region_id"
    )
