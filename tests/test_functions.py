from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DataType, DecimalType

from tallyhouse.functions import times
from tallyhouse.functions.quoting import identifier, string_literal
from tallyhouse.functions.text import parse, format_value, type_label
from tallyhouse.functions.times import Period
from tests.support import make_df, collect_rows

NUMBER = DecimalType(38, 10)
DST_GAP_TIMESTAMP = datetime(2024, 3, 31, 2, 30, 5, 999_999)


def evaluate_expressions(spark, column_type, values, *expressions):
    df = make_df(spark, f"x {column_type}", [(value,) for value in values])
    return [
        row if len(row) > 1 else row[0]
        for row in collect_rows(df.selectExpr(*expressions))
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_formats_decimals_in_shortest_plain_notation(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    expected = [
        "100",
        "0",
        ".5",
        "-.5",
        "12.34",
        ".0000000001",
        "10.01",
        "9" * 28 + "." + "9" * 10,
    ]
    values = [*map(Decimal, expected), None]
    assert evaluate_expressions(
        spark, "DECIMAL(38,10)", values, format_value("x", NUMBER)
    ) == [*expected, None]


@pytest.mark.parametrize(
    ("column_type", "value", "label", "text"),
    [
        ("TIMESTAMP_NTZ", DST_GAP_TIMESTAMP, "DATE", "2024-03-31 02:30:05"),
        (
            "TIMESTAMP",
            datetime(2024, 7, 1, 12, tzinfo=timezone.utc),
            "DATE",
            "2024-07-01 12:00:00",
        ),
        ("DATE", date(1500, 3, 1), "DATE", "1500-03-01 00:00:00"),
        ("DECIMAL(5,0)", Decimal(100), "NUMBER", "100"),
        ("DOUBLE", 12345678.9, "NUMBER", "12345678.9"),
        ("DOUBLE", 1e-30, "NUMBER", "1.0E-30"),
        ("DOUBLE", float("nan"), "NUMBER", "NaN"),
        ("STRING", " a ", "VARCHAR2", " a "),
        ("BOOLEAN", True, "BOOLEAN", "true"),
        ("STRUCT<a: INT>", {"a": None}, "STRUCT", '{"a":null}'),
    ],
)
def test_formats_and_labels_other_data_types(spark, column_type, value, label, text):
    data_type = DataType.fromDDL(column_type)
    assert type_label(data_type) == label
    assert evaluate_expressions(
        spark, column_type, [value, None], format_value("x", data_type)
    ) == [text, None]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.integers(-(10**38) + 1, 10**38 - 1), min_size=20, max_size=40))
def test_decimals_round_trip_through_parse_and_format(spark, unscaled):
    numbers = [Decimal(f"{digits}E-10") for digits in unscaled]
    texts = [f"{number:f}" for number in numbers]
    formatted = evaluate_expressions(
        spark, "STRING", texts, format_value(parse("x", NUMBER), NUMBER)
    )
    assert list(map(Decimal, formatted)) == numbers


@pytest.mark.parametrize(
    ("column_type", "damaged"),
    [
        (
            "DECIMAL(4,2)",
            [" 1", "1\n", "1,5", ".5", "1.", "+1", "1e1", "100", "1.234", "١"],
        ),
        ("INT", ["1.0", " 1", "2147483648"]),
        ("DATE", ["2024-01", "2024-01-01 00:00:00"]),
        (
            "TIMESTAMP_NTZ",
            ["2023-02-29", "2024-1-1", "2024-01-01 23:59:60", "0000-01-01", "now"],
        ),
    ],
)
def test_parse_rejects_malformed_strings_that_cast_would_coerce(
    spark, column_type, damaged
):
    parsed = evaluate_expressions(
        spark, "STRING", damaged, parse("x", DataType.fromDDL(column_type))
    )
    assert parsed == [None] * len(damaged)


def test_time_functions_ignore_session_time_zone(spark):
    helpers = (
        times.hour_start,
        times.whole_seconds,
        times.day_label,
        times.month_label,
    )
    values = [DST_GAP_TIMESTAMP, datetime(1969, 12, 31, 23, 59, 59, 500_000), None]
    assert evaluate_expressions(
        spark, "TIMESTAMP_NTZ", values, *(helper("x") for helper in helpers)
    ) == [
        (datetime(2024, 3, 31, 2), 1_711_852_205, "2024-03-31", "2024-03"),
        (datetime(1969, 12, 31, 23), -1, "1969-12-31", "1969-12"),
        (None, None, "unknown", "unknown"),
    ]


def test_report_period_is_independent_of_day_of_month():
    period = Period.months_before(date(2025, 1, 31))
    assert period == Period.months_before(date(2025, 1, 1))
    assert period == Period(date(2024, 1, 1), date(2025, 1, 1))
    assert period.months() == [date(2024, month, 1) for month in range(1, 13)]
    with pytest.raises(ValueError, match="at least one month"):
        Period.months_before(date(2025, 1, 1), months=0)


def test_identifiers_and_literals_are_escaped_or_rejected(spark):
    name = "a.`b` \\ 'c' \"d\""
    text = name + " ${e}"
    row = (
        spark.range(1)
        .selectExpr(f"{string_literal(text)} AS {identifier(name)}")
        .first()
    )
    assert row.asDict() == {name: text}
    with pytest.raises(ValueError, match="cannot quote"):
        identifier(text)
