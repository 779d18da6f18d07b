from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.operators.snapshots.comparison import (
    DELETED,
    MODIFIED,
    NEW,
    snapshot_column_diff,
    snapshot_deleted,
    snapshot_modified,
    snapshot_new,
    snapshot_status,
)
from tallyhouse.operators.snapshots.packs import get_latest_pack_ids, snapshot
from tallyhouse.sources.schemas import FACT_DDL, FACT_KEYS, FACT_PLACEHOLDERS
from tests.snapshots.samples import make_two_pack_history
from tests.support import assert_rows_equal, make_df, collect_rows


def test_status_and_column_diff_between_two_packs(spark):
    old, new = (snapshot(make_two_pack_history(spark), pack_id) for pack_id in (1, 2))
    assert_rows_equal(
        snapshot_status(old, new, FACT_KEYS),
        [(100, MODIFIED), (102, DELETED), (103, NEW)],
    )
    assert_rows_equal(
        snapshot_column_diff(old, new, FACT_KEYS),
        [
            (100, "COL_D1", "DATE", "2024-01-01 00:00:00", "2024-01-02 00:00:00"),
            (100, "COL_N1", "NUMBER", "10", "99"),
        ],
    )


@pytest.mark.parametrize(
    ("packs", "statuses"),
    [((1, 1), []), ((9, 2), [NEW] * 3), ((1, 9), [DELETED] * 3), ((None, None), [])],
)
def test_missing_pack_is_treated_as_empty(spark, packs, statuses):
    old, new = (snapshot(make_two_pack_history(spark), pack_id) for pack_id in packs)
    assert [
        row.status for row in snapshot_status(old, new, FACT_KEYS).collect()
    ] == statuses


def test_latest_pack_ids_with_two_or_fewer_packs(spark):
    history = make_two_pack_history(spark)
    latest_ids = [
        get_latest_pack_ids(history.filter(f"id_pack <= {max_pack_id}"))
        for max_pack_id in (2, 1, 0)
    ]
    assert latest_ids == [(1, 2), (None, 1), (None, None)]


def test_placeholders_equal_null_only_when_configured(spark):
    old = make_df(spark, FACT_DDL, [(1, None, None, None), (2, None, None, None)])
    new = make_df(
        spark,
        FACT_DDL,
        [(1, "#NULL#", -999999999999, datetime(1900, 1, 1)), (2, None, None, None)],
    )
    assert_rows_equal(
        snapshot_modified(old, new, FACT_KEYS), [(1, MODIFIED, "col_d1,col_n1,col_v1")]
    )
    assert_rows_equal(
        snapshot_status(old, new, FACT_KEYS, placeholders=FACT_PLACEHOLDERS), []
    )


@pytest.mark.parametrize(
    ("column_type", "equal", "different"),
    [
        ("DOUBLE", [(float("nan"), float("nan")), (0.0, -0.0)], [(None, float("nan"))]),
        (
            "STRING",
            [(None, None)],
            [("", None), ("a", "A"), ("a", "a "), ("\u00e9", "e\u0301")],
        ),
        (
            "ARRAY<INT>",
            [([1, None], [1, None])],
            [([], None), ([1, 2], [2, 1]), ([None], [])],
        ),
        ("STRUCT<a: INT>", [({"a": None}, {"a": None})], [({"a": None}, None)]),
        (
            "MAP<INT, INT>",
            [([(1, 2), (3, None)], [(3, None), (1, 2)])],
            [([], None), ([(1, 2)], [(1, 3)])],
        ),
        (
            "ARRAY<STRUCT<m: MAP<INT, INT>>>",
            [([{"m": [(1, 2), (3, 4)]}], [{"m": [(3, 4), (1, 2)]}])],
            [([{"m": None}], [None])],
        ),
    ],
)
def test_equality_semantics_by_column_type(spark, column_type, equal, different):
    old, new = (
        make_df(spark, f"id INT, value {column_type}", enumerate(values))
        for values in zip(*different, *equal)
    )
    assert_rows_equal(
        snapshot_status(old, new, ["id"]),
        [(key, MODIFIED) for key in range(len(different))],
    )


def test_column_names_with_special_characters(spark):
    old, new = (
        make_df(spark, "`the key` INT, `a.b` INT, `it's` INT", [(1, value, 0)])
        for value in (1, 2)
    )
    assert_rows_equal(
        snapshot_column_diff(old, new, ["the key"]), [(1, "A.B", "NUMBER", "1", "2")]
    )


def test_table_with_only_key_columns(spark):
    assert_rows_equal(
        snapshot_status(spark.range(2), spark.range(1, 3), ["id"]),
        [(0, DELETED), (2, NEW)],
    )


@pytest.mark.parametrize(
    ("old", "new", "message"),
    [
        ("id INT", "id INT, a INT", "old snapshot has no column a"),
        ("id INT, a INT", "id INT", "new snapshot has no column a"),
        (
            "id INT, a INT",
            "id INT, a STRING",
            "int in the old snapshot and string in the new",
        ),
    ],
)
def test_schema_mismatch_raises(spark, old, new, message):
    with pytest.raises(ValueError, match=message):
        snapshot_status(make_df(spark, old, []), make_df(spark, new, []), ["id"], ["a"])


CELL = st.sampled_from([None, 0, 1])
SNAPSHOT = st.dictionaries(st.integers(0, 30), st.tuples(CELL, CELL), min_size=10)


@settings(max_examples=3, deadline=None, database=None)
@given(before=SNAPSHOT, after=SNAPSHOT)
def test_diff_operators_match_reference_dict_diff(spark, before, after):
    old, new = (
        make_df(
            spark,
            "id INT, a INT, b INT",
            [(key, *values) for key, values in records.items()],
        )
        for records in (before, after)
    )
    expected = [
        (key, NEW if key not in before else DELETED if key not in after else MODIFIED)
        for key in before | after
        if before.get(key) != after.get(key)
    ]
    assert_rows_equal(snapshot_status(old, new, ["id"]), expected)
    diffs = (
        diff_fn(old, new, ["id"])
        for diff_fn in (snapshot_modified, snapshot_new, snapshot_deleted)
    )
    assert_rows_equal(
        [row for diff in diffs for row in collect_rows(diff, "id", "status")], expected
    )
