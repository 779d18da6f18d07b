"""Sample regions, employees and sales with known report results. All employees are fictional."""

from datetime import date, datetime

from tallyhouse.functions.times import Period
from tallyhouse.operators.sales.model import (
    normalize_employees,
    normalize_regions,
    normalize_sales,
)
from tests.support import make_df

FEBRUARY = Period(date(2024, 2, 1), date(2024, 3, 1))

REGIONS = [(1, "Polska Północ"), (2, "Polska Południe"), (3, "Polska Zachód")]
EMPLOYEES = [
    (1, "Jan", "Kowalski", 1),
    (2, "Anna", "Nowak", 1),
    (3, "Piotr", "Wiśniewski", 2),
    (4, "Kasia", "Zielińska", 2),
    (5, "Tomek", "Lewandowski", 3),
]
# Each row is (employee ID, sale date, amount).
SALES = [
    (1, "2023-01-15", 100),
    (2, "2023-06-10", 200),
    (1, "2024-02-05", 500),
    (1, "2024-02-10", 700),
    (2, "2024-02-12", 300),
    (3, "2024-02-20", 900),
    (3, "2024-02-25", 400),
    (4, "2024-02-28", 1000),
    (1, "2024-03-05", 150),
    (2, "2024-11-15", 250),
    (3, "2025-01-10", 300),
    (4, "2025-04-18", 450),
    (5, "2025-08-22", 800),
]


def make_sale_rows(sales, first_id=1) -> list[tuple]:
    return [
        (sale_id, sold_at and datetime.fromisoformat(sold_at), employee_id, amount)
        for sale_id, (employee_id, sold_at, amount) in enumerate(sales, first_id)
    ]


def make_sales_dfs(spark, sales=SALES, employees=EMPLOYEES):
    """Return sales, employees and regions DataFrames with normalized column names."""
    return (
        normalize_sales(make_df(spark, "sprzedaz", make_sale_rows(sales))),
        normalize_employees(make_df(spark, "pracownicy", employees)),
        normalize_regions(make_df(spark, "regiony", REGIONS)),
    )
