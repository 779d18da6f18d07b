"""Generators for a small synthetic dataset of edge cases.

Values are drawn from small domains, so ties, duplicates, nulls and hot keys are common. Only keys
are kept unique and non-null.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tallyhouse.sources.schemas import SCHEMAS
from tests.reservations.model import Scenario, person
from tests.support import make_arrow_table

TEXTS = [None, "", "#NULL#", "a", "A", "a ", "\u00e9", "e\u0301", "it's\n\U0001f600"]
NUMBERS = [
    None,
    *map(Decimal, ["0", "-0.5", "100", "0.0000000001", "-999999999999"]),
    *map(
        Decimal,
        [
            "1234567890123456789012345.0000000001",
            "1234567890123456789012345.0000000002",
        ],
    ),
]
# The last two fall in the Central European daylight saving time gap.
TIMES = [
    None,
    datetime(1900, 1, 1),
    datetime(2024, 3, 31, 2, 30),
    datetime(2025, 3, 30, 2, 0, 1),
]
NUMBER_TEXTS = [
    None,
    "",
    "100",
    "0100.000",
    "-0.5",
    " 1",
    "1,5",
    ".5",
    "1.",
    "1e3",
    "9" * 29,
    "1\n",
]
TIME_TEXTS = [
    *[None, "", "1900-01-01", "2024-03-31 02:30:00", "2024-02-29"] * 3,
    *[
        "2023-02-29",
        "2024-1-1",
        "2024-01-01 24:00:00",
        "2024-01-01T00:00:00",
        "0000-01-01",
    ],
]
AMOUNTS = [None, None, *map(Decimal, ["0", "-5", "5", "10.01", "9999999999999999.99"])]
SALE_TIMES = [
    None,
    *[
        datetime(2024, 2, 1),
        datetime(2024, 2, 29, 23, 59, 59, 999999),
        datetime(2024, 3, 1),
    ],
    *[
        datetime(2024, 10, 31, 23, 59, 59),
        datetime(2024, 11, 1),
        datetime(2025, 3, 30, 2, 30),
    ],
    *[datetime(2025, 10, 31, 23, 59, 59), datetime(2025, 11, 1), datetime(2023, 11, 5)],
    *[datetime(2023, 12, 1), datetime(2025, 1, 1), datetime(1500, 3, 1)],
]
NAMES = [None, "", "Ola", "ola ", "\U0001f600" * 50, "x" * 51]
TOKENS = [None, "", "0" * 32, "a" * 32, *(f"{number:032X}" for number in range(1, 25))]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every declared table as Parquet; any missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return (
        _generate_snapshot_tables(rng)
        | _generate_reservation_tables(rng)
        | _generate_sales_tables(rng)
        | _generate_order_tables(rng)
    )


def _generate_history(rng, pack_ids, keys, column_domains):
    rows = []
    for key in keys:
        values = [rng.choice(domain) for domain in column_domains]
        for pack_id in pack_ids:
            if rng.random() < 0.5:
                column_index = rng.randrange(len(values))
                values[column_index] = rng.choice(column_domains[column_index])
            if rng.random() < 0.75:
                rows.append((pack_id, *key, *values))
    return rows


def _generate_snapshot_tables(rng):
    choice = rng.choice
    wide_domains = [TEXTS] * 8 + [NUMBERS] * 8 + [TIMES] * 4
    wide_domains += [
        [None, float("nan"), 0.0, -0.0, 1.5],
        [None, True, False],
        [None, [], [None], ["a", "b"], ["b", "a"], ["a", None]],
        [
            None,
            {"uom": None, "qty": None},
            {"uom": "kg", "qty": None},
            {"uom": "kg", "qty": 1},
        ],
    ]
    fact_keys = [(fact_id,) for fact_id in range(150)]
    line_keys = [(fact_id, line_no) for fact_id in range(200) for line_no in (1, 2)]
    texts = [*TEXTS, "\U0001f600" * 100, "x" * 101]
    return {
        "fact_history": _generate_history(
            rng, [-3, 1, 2, 5, 6, 40], fact_keys, [TEXTS, NUMBERS, TIMES]
        ),
        "fact_wide": _generate_history(rng, [7, 9, 10], line_keys, wide_domains),
        "fact_feed": [
            (
                line_no,
                choice([None, 1, rng.randrange(170)]),
                choice(texts),
                choice(NUMBER_TEXTS),
                choice(TIME_TEXTS),
            )
            for line_no in rng.sample(range(10_000), 600)
        ],
    }


def _generate_reservation_tables(rng):
    choice = rng.choice
    scenario = Scenario.random(rng.randrange(1_000), pools=6, requests=400)
    timestamps = [
        None,
        *(
            TIMES[-1] + timedelta(seconds=offset)
            for offset in (-3_600.5, 0, 0.75, 7_200)
        ),
    ]
    attempts = []
    for attempt_id in rng.sample(range(-50, 1_100), 900):
        ticket = 1, person(1), TOKENS[-1]
        if rng.random() < 0.6:
            ticket = (
                rng.randint(1, 7),
                choice([None, "", "123", *map(person, range(9))]),
                choice(TOKENS),
            )
        pool_id, pesel, token = ticket
        status = choice([0, 0, 0, 0, 0, 1, 1, 2, 3, 4, 4, 9, 7, None])
        attempts.append(
            (
                attempt_id,
                pool_id,
                pesel,
                status,
                token,
                choice(timestamps),
                choice([None, ""]),
            )
        )
    return {
        "res_request": scenario.requests,
        "res_config": scenario.pools,
        "res_reservation": scenario.tickets,
        "res_attempt": attempts,
    }


def _generate_sales_tables(rng):
    choice = rng.choice

    def generate_employee():
        return choice(NAMES), choice(NAMES), choice([None, 1, 1, 1, 2, 3, 99])

    def generate_sale():
        return (
            choice(SALE_TIMES),
            choice([None, 1, 1, *rng.sample(range(70), 3)]),
            choice(AMOUNTS),
        )

    ops = ["upsert"] * 4 + ["delete", "delete", "UPSERT", None]
    changes = [
        (
            seq,
            choice(ops),
            choice([None, 7, 7, *rng.sample(range(800), 4)]),
            *generate_sale(),
            rng.randint(1, 4),
        )
        for seq in range(400)
    ]
    return {
        "regiony": [(1, "North"), (2, "North"), (3, None), (4, "Unstaffed")],
        "pracownicy": [
            (employee_id, *generate_employee()) for employee_id in range(1, 61)
        ],
        "pracownicy_feed": [
            (
                line_no,
                choice([None, 1, *rng.sample(range(70), 3)]),
                *generate_employee(),
            )
            for line_no in rng.sample(range(1_000), 250)
        ],
        "sprzedaz": [(sale_id, *generate_sale()) for sale_id in range(700)],
        "sprzedaz_feed": changes + changes[::9],
    }


def _generate_order_tables(rng):
    choice = rng.choice
    prices = [None, float("nan"), float("inf"), 1e16, 0.125, -0.125, 10.0, 10.0]
    order_dates = [
        None,
        datetime(2000, 2, 1),
        datetime(2000, 2, 29),
        datetime(2000, 3, 1),
    ]
    return {
        "region": [(0, "East"), (1, "West"), (2, "Nowhere")],
        "nation": [(0, 0), (1, 0), (2, 1)],
        "customer": [
            (key, choice(NAMES), choice([None, 0, 1, 2, 9])) for key in range(30)
        ],
        "orders": [
            (key, choice([None, *range(35)]), choice(prices), choice(order_dates))
            for key in range(400)
        ],
        "lineitem": [
            (choice([1, rng.randrange(450)]), choice([None, 1, 2])) for _ in range(500)
        ],
    }
