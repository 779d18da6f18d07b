"""Tests for type casting, row validation and constraint checks. Invalid values are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from tallyhouse.operators.conform import conform_table
from tallyhouse.operators.constraints import (
    ForeignKey,
    TableConstraints,
    constraint_violations,
)
from tallyhouse.operators.screening import validate_and_deduplicate
from tests.support import assert_rows_equal, make_df


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    raw_df = make_df(
        spark,
        "id INT, name STRING, price STRING, ignored STRING",
        [(1, " a ", "007.50", "x"), (2, "", "", "x"), (300, None, "7,50", "x")],
    )
    loaded_at = datetime(2024, 3, 31, 2, 30)
    conformed_df = conform_table(
        raw_df,
        "id TINYINT, name STRING, price DECIMAL(5,2), loaded_at TIMESTAMP_NTZ, note STRING",
        defaults={"name": "unnamed", "loaded_at": loaded_at},
    )
    assert sorted(map(tuple, conformed_df.collect()), key=str) == [
        (1, " a ", Decimal("7.50"), loaded_at, None, []),
        (2, None, None, loaded_at, None, []),
        (None, None, None, loaded_at, None, ["id", "price"]),
    ]


def test_rejects_default_for_column_not_in_schema(spark):
    with pytest.raises(ValueError, match="typo"):
        conform_table(spark.range(1), "id BIGINT", defaults={"typo": 1})


def test_deduplication_keeps_first_valid_row_per_key(spark):
    raw_df = make_df(
        spark,
        "line_no INT, id INT, value INT",
        [(1, 7, -1), (3, 7, 30), (2, 7, 20), (4, None, -1), (5, 8, None)],
    )
    rejection_rules = {"missing_id": "id IS NULL", "negative": "value < 0"}
    accepted_df, rejected_df = validate_and_deduplicate(
        raw_df, rejection_rules, key="id"
    )
    assert_rows_equal(accepted_df, [(2, 7, 20), (5, 8, None)])
    assert_rows_equal(
        rejected_df.select("line_no", "reason"),
        [(1, "negative"), (3, "duplicate_key"), (4, "missing_id")],
    )


def test_null_violates_only_not_null_constraint(spark):
    child_rows = [
        (1, 1, "ab"),
        (1, 1, "abc"),
        (1, 2, "\U0001f600" * 2),
        (2, None, None),
        (2, None, None),
    ]
    tables = {
        "child": make_df(spark, "a INT, b INT, `a name` STRING", child_rows),
        "parent": make_df(spark, "x INT, y INT", [(1, 1), (1, 1), (1, None)]),
    }
    constraints = TableConstraints(
        not_null=["a", "b"],
        unique=[["a", "b"]],
        max_length={"a name": 2},
        foreign_keys=[ForeignKey(["a", "b"], "parent", ["x", "y"])],
    )
    assert_rows_equal(
        constraint_violations(tables, {"child": constraints}),
        [
            ("child", "not_null", "b", "*", 2),
            ("child", "max_length", "a name", "*", 1),
            ("child", "unique", "a,b", "1,1", 2),
            ("child", "foreign_key", "a,b", "1,2", 1),
        ],
    )
