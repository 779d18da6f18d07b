import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations

from tallyhouse.operators.snapshots.anomalies import change_anomalies
from tallyhouse.operators.snapshots.history import (
    reconcile_totals,
    snapshot_from_versions,
    build_scd2_versions,
)
from tallyhouse.operators.snapshots.lineage import trace_key_lineage
from tallyhouse.operators.snapshots.packs import snapshot
from tallyhouse.operators.snapshots.profiles import (
    compute_fingerprints,
    estimate_overlaps,
)
from tallyhouse.plans.snapshots import queries
from tallyhouse.sources.schemas import FACT_KEYS
from tests.snapshots.samples import make_text_history, make_two_pack_history
from tests.support import assert_rows_equal, make_df, collect_rows, sql, query_rows


def test_scd2_versions_reconstruct_every_pack(spark):
    packs = {
        1: {1: "a", 2: None},
        3: {1: "a"},
        4: {1: "b", 2: None},
        8: {1: "a", 2: None},
    }
    history = make_text_history(spark, packs)
    versions = build_scd2_versions(history, FACT_KEYS)
    assert_rows_equal(
        versions.drop("col_n1", "col_d1"),
        [
            (1, 1, 1, 4, "a"),
            (1, 2, 4, 8, "b"),
            (1, 3, 8, None, "a"),
            (2, 1, 1, 3, None),
            (2, 2, 4, None, None),
        ],
    )
    for pack_id in packs:
        assert_rows_equal(
            snapshot_from_versions(versions, pack_id), snapshot(history, pack_id)
        )


def test_reconciliation_preserves_38_digit_precision(spark):
    before, after = (
        Decimal("1234567890123456789012345678.123456789" + digit) for digit in "21"
    )
    history = make_df(
        spark, "fact_history", [(1, 1, None, before, None), (2, 1, None, after, None)]
    )
    assert_rows_equal(
        reconcile_totals(history, FACT_KEYS, "col_n1"),
        [(2, 1, 0, 0, 1, 0, before, 0, 0, Decimal("-1E-10"), after)],
    )


def test_lineage_follows_long_chain_and_skips_ambiguous_matches(spark):
    packs = {
        pack_id: {100 + pack_id: "wanderer", 200 + pack_id: None}
        for pack_id in range(12)
    }
    packs[3] |= {1: "twin", 2: "twin"}
    packs[4] |= {3: "twin"}
    expected = [
        (pack_id, 100 + pack_id, 99 + pack_id, 100, pack_id) for pack_id in range(1, 12)
    ]
    assert_rows_equal(
        trace_key_lineage(make_text_history(spark, packs), "id_fact"), expected
    )


def test_lineage_handles_reused_ids(spark):
    history = make_text_history(
        spark, {pack_id: {pack_id % 2: "x"} for pack_id in range(4)}
    )
    assert_rows_equal(
        trace_key_lineage(history, "id_fact"),
        [(1, 1, 0, 0, 1), (2, 0, 1, 0, 2), (3, 1, 0, 0, 3)],
    )


def test_fingerprints_distinguish_content_and_ignore_row_order(spark):
    contents = {
        1: [(1, "x", None, None), (2, "y", None, None)],
        2: [(1, "y", None, None), (2, "x", None, None)],
        3: [(1, None, "x", None), (2, "y", None, None)],
        4: [(1, "x", None, []), (2, "y", None, None)],
        5: [(1, "x", None, [None]), (2, "y", None, None)],
        6: [(2, "y", None, None), (1, "x", None, None)],
        7: [(1, "x", None, None), (2, "y", None, None)],
    }
    rows = [
        (pack_id, *row) for pack_id, pack_rows in contents.items() for row in pack_rows
    ]
    history = make_df(
        spark, "id_pack BIGINT, id INT, a STRING, b STRING, c ARRAY<INT>", rows
    )
    result = sorted(collect_rows(compute_fingerprints(history)))
    assert [row[2] for row in result] == [None] * 5 + [1, 1]
    assert len({row[3] for row in result}) == 5


def get_pack_contents(data):
    contents = defaultdict(set)
    for pack_id, *row in query_rows(data, "FROM fact_history ORDER BY id_pack"):
        contents[pack_id].add(tuple(row))
    return contents


def test_fingerprint_query(spark, data):
    contents = get_pack_contents(data)
    expected = [
        (
            pack_id,
            len(rows),
            next(
                (
                    old_id
                    for old_id in contents
                    if old_id < pack_id and contents[old_id] == rows
                ),
                None,
            ),
        )
        for pack_id, rows in contents.items()
    ]
    assert_rows_equal(
        queries.pack_fingerprints(spark, data).drop("fingerprint"), expected
    )


def test_overlap_query_is_exact_for_small_packs(spark, data):
    expected = [
        (
            old_id,
            new_id,
            len(old_rows),
            len(new_rows),
            len(old_rows & new_rows) / len(old_rows | new_rows),
        )
        for (old_id, old_rows), (new_id, new_rows) in combinations(
            get_pack_contents(data).items(), 2
        )
    ]
    assert_rows_equal(queries.pack_overlap_estimate(spark, data), expected)


def test_overlap_within_tolerance_when_packs_exceed_sketch_size(spark):
    id_ranges = {
        1: range(0, 200_000),
        2: range(100_000, 300_000),
        3: range(290_000, 320_000),
    }
    history = spark.range(320_000).selectExpr(
        "id", "explode(array(1L, 2L, 3L)) AS id_pack"
    )
    range_filter = " OR ".join(
        f"(id_pack = {pack_id} AND id BETWEEN {ids[0]} AND {ids[-1]})"
        for pack_id, ids in id_ranges.items()
    )
    expected_jaccard = {(1, 2): 1 / 3, (1, 3): 0, (2, 3): 1 / 22}
    for old_id, new_id, _, _, similarity in collect_rows(
        estimate_overlaps(history.filter(range_filter))
    ):
        assert abs(similarity - expected_jaccard.pop((old_id, new_id))) < 0.02
    assert not expected_jaccard


def test_column_profile_query(spark, data):
    columns, rows = sql(data, "FROM fact_wide")
    profile = collect_rows(queries.pack_column_profile(spark, data))
    assert len(profile) == 20 * len({row[0] for row in rows})
    for pack_id, column, row_count, null_count, approx_distinct in profile:
        values = [
            row[columns.index(column.lower())] for row in rows if row[0] == pack_id
        ]
        exact_distinct = len(set(values) - {None})
        assert (row_count, null_count) == (len(values), values.count(None))
        assert abs(approx_distinct - exact_distinct) <= max(2, 0.05 * exact_distinct)


def test_injected_anomalies_rank_first(spark):
    rng = random.Random(0)
    base_date = datetime(2024, 1, 1)
    rows = {
        (pack_id, fact_id): [
            "name",
            1_000 + rng.choice([0, 20, 40]),
            base_date + timedelta(rng.choice([0, 0, 3])),
        ]
        for pack_id in range(1, 5)
        for fact_id in range(200)
    }
    rows[4, 7][1] *= 1_000
    rows[4, 8][1] *= -1
    rows[4, 9][0] = None
    rows[4, 10][2] = datetime(1900, 1, 1)
    history = make_df(
        spark, "fact_history", [(*key, *values) for key, values in rows.items()]
    )

    ranked = change_anomalies(history, FACT_KEYS).collect()
    assert {row.id_fact for row in ranked} == {
        fact_id for fact_id in range(200) if rows[3, fact_id] != rows[4, fact_id]
    }
    reasons = {row.id_fact: row.reason for row in ranked if row.anomaly_rank <= 4}
    assert reasons.pop(7).startswith("COL_N1 up by 1e")
    assert reasons == {
        8: "COL_N1 changed sign",
        9: "COL_V1 blanked",
        10: "COL_D1 earlier by decades",
    }


def test_anomalies_without_training_history(spark):
    assert_rows_equal(
        change_anomalies(make_two_pack_history(spark), FACT_KEYS).select(
            "id_fact", "anomaly_rank"
        ),
        [(100, 1)],
    )


def test_anomaly_query_ranks_exactly_the_facts_modified_in_latest_pack(spark, data):
    modified = query_rows(
        data,
        """WITH aged AS (SELECT *, dense_rank() OVER (ORDER BY id_pack DESC) age FROM fact_history)
           SELECT n.id_pack, id_fact FROM aged o JOIN aged n USING (id_fact)
           WHERE (o.age, n.age) = (2, 1)
           AND (o.col_v1, o.col_n1, o.col_d1) IS DISTINCT FROM (n.col_v1, n.col_n1, n.col_d1)""",
    )
    ranked = queries.change_anomalies(spark, data).collect()
    assert_rows_equal([(row.id_pack, row.id_fact) for row in ranked], modified)
    assert len({row.anomaly_score for row in ranked}) > 10
    for row in ranked:
        assert row.reason
        higher_score_count = sum(
            other.anomaly_score > row.anomaly_score for other in ranked
        )
        assert row.anomaly_rank == 1 + higher_score_count
