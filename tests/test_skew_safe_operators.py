"""Tests that skew-safe joins, running aggregates and ranking match their naive equivalents."""

import random
from collections import Counter, defaultdict
from itertools import accumulate
from unittest.mock import patch

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tallyhouse.operators import components
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.ordered import (
    rank_descending,
    with_running_aggregates,
    with_running_count,
)
from tallyhouse.operators.skew import (
    fits_broadcast,
    has_hot_key,
    lookup_join,
    apply_bloom_filter,
)
from tallyhouse.session import BROADCAST_BYTES_KEY
from tests.support import assert_rows_equal, make_df, collect_rows

EVENTS_SCHEMA = "key INT, batch INT, seq BIGINT, value INT"


def generate_skewed_events(hot_share: float, num_rows: int = 2_000) -> list[tuple]:
    rng = random.Random(0)
    # Values near 2**62 lose precision and collide when cast to double.
    seqs = [*rng.sample(range(10**6), num_rows - 50), *range(2**62, 2**62 + 50)]
    return [
        (
            0 if rng.random() < hot_share else rng.randint(1, 40),
            rng.randint(1, 3),
            seq,
            rng.randint(-9, 9),
        )
        for seq in seqs
    ]


def get_max_task_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in collect_rows(df.select(spark_partition_id(), "*"))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def plain_shuffles(configure):
    """Disable auto-broadcast and AQE partition coalescing, which mask skew on small inputs."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", 16)


def test_detects_hot_keys(spark):
    assert has_hot_key(
        make_df(spark, EVENTS_SCHEMA, generate_skewed_events(1 / 3)), ["key"]
    )
    assert not has_hot_key(
        make_df(spark, EVENTS_SCHEMA, generate_skewed_events(0)), ["key"]
    )
    assert not has_hot_key(make_df(spark, EVENTS_SCHEMA, []), ["key"])


def test_fits_broadcast_uses_measured_size_in_bytes(spark, configure):
    configure(BROADCAST_BYTES_KEY, 1_000)
    assert fits_broadcast(make_df(spark, "text STRING", [("short",), (None,)]))
    assert not fits_broadcast(make_df(spark, "text STRING", [("long" * 500,)]))
    assert not fits_broadcast(make_df(spark, "list ARRAY<INT>", [([1],)]))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("broadcast_bytes", "hot_share"), [(10**6, 0.5), (0, 0), (0, 0.5)]
)
def test_lookup_join_matches_plain_join(
    spark, configure, how, broadcast_bytes, hot_share
):
    configure(BROADCAST_BYTES_KEY, broadcast_bytes)
    events_df = make_df(
        spark, EVENTS_SCHEMA, [*generate_skewed_events(hot_share), (None, 1, -1, 0)]
    )
    lookup_df = make_df(
        spark, "key INT, label STRING", [(key, f"k{key}") for key in range(0, 60, 2)]
    )
    assert_rows_equal(
        lookup_join(events_df, lookup_df, ["key"], spread_by="seq", how=how),
        events_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("hot_share", [0, 0.5])
def test_running_aggregates_match_python_reference(spark, hot_share, descending):
    rows = generate_skewed_events(hot_share)
    values_by_key = defaultdict(list)
    expected = []
    for row in sorted(rows, key=lambda row: row[1:3], reverse=descending):
        values = values_by_key[row[0]]
        values.append(row[3])
        expected.append(
            (
                *row,
                sum(values),
                min(values),
                max(values),
                "hot" if row[0] == 0 else None,
            )
        )

    result_df = with_running_aggregates(
        make_df(spark, EVENTS_SCHEMA, rows),
        ["key"],
        ["batch", "seq"],
        sums={"total": "value"},
        minima={"low": "value"},
        maxima={"high": "value"},
        descending=descending,
        group_facts=make_df(spark, "key INT, label STRING", [(0, "hot")]),
    )
    assert_rows_equal(result_df, expected)


def test_running_count_is_global(spark):
    rows = sorted(generate_skewed_events(0), key=lambda row: row[1:3])
    expected_counts = list(accumulate((row[3] > 0 for row in rows), initial=100))[1:]
    result_df = with_running_count(
        make_df(spark, EVENTS_SCHEMA, rows),
        ["batch", "seq"],
        "n",
        counted="value > 0",
        start=100,
    )
    assert_rows_equal(
        result_df.select("seq", "n"), zip((row[2] for row in rows), expected_counts)
    )
    assert (
        with_running_count(make_df(spark, EVENTS_SCHEMA, []), ["seq"], "n").count() == 0
    )


@pytest.mark.parametrize("hot_share", [0, 0.8])
def test_rank_handles_ties_and_orders_nulls_last(spark, hot_share):
    events_df = make_df(
        spark, EVENTS_SCHEMA, generate_skewed_events(hot_share)
    ).withColumn("value", expr("nullif(value, 3)"))
    expected_df = events_df.selectExpr(
        "seq", "rank() OVER (PARTITION BY key ORDER BY value DESC NULLS LAST)"
    )
    ranked_df = rank_descending(events_df, ["key"], "value", "place", spread_by="seq")
    assert_rows_equal(ranked_df.select("seq", "place"), expected_df)


def test_hot_key_is_distributed_across_partitions(spark, plain_shuffles):
    events_df = make_df(spark, EVENTS_SCHEMA, generate_skewed_events(0.9))
    lookup_df = make_df(spark, "key INT, label STRING", [(0, "hot")])
    assert get_max_task_share(events_df.join(lookup_df, "key", "left")) > 0.85
    assert (
        get_max_task_share(lookup_join(events_df, lookup_df, ["key"], spread_by="seq"))
        < 0.25
    )
    assert (
        get_max_task_share(
            with_running_aggregates(
                events_df, ["key"], ["seq"], sums={"total": "value"}
            )
        )
        < 0.25
    )
    all_tied_df = events_df.withColumn("value", expr("value DIV 100"))
    ranked_df = rank_descending(all_tied_df, ["key"], "value", "n", spread_by="seq")
    assert get_max_task_share(ranked_df) < 0.25


@pytest.mark.parametrize(
    ("broadcast_bytes", "most_others"),
    [(0, 0), (640, 0), (6_400, 1_000), (10_000_000, 5)],
)
def test_bloom_filter_keeps_all_matches_with_few_false_positives(
    spark, configure, broadcast_bytes, most_others
):
    configure(BROADCAST_BYTES_KEY, broadcast_bytes)
    rows = [(row_id, row_id % 7 - 3, f"n{row_id % 5_000}") for row_id in range(10_000)]
    keys = [row[1:] for row in rows[::20]] * 2 + [(None, "n1"), (1, None)]
    filtered_df = apply_bloom_filter(
        make_df(spark, "id INT, key BIGINT, name STRING", rows),
        make_df(spark, "key INT, name STRING", keys),
        len(keys),
    )
    counts = Counter(collect_rows(filtered_df))
    assert all(counts.pop(row) == 1 for row in rows[::20])
    assert counts.total() <= most_others


@pytest.mark.parametrize("broadcast_bytes", [0, 1_000_000])
def test_connected_components_of_chains_stars_and_pairs(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES_KEY, broadcast_bytes)
    chain = random.Random(0).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((1_000, leaf) for leaf in range(1_001, 1_200))]
    edges += [(2_000, 2_001), (2_001, 2_000), (3_000, 3_000)]

    with patch.object(
        components, "_contracted", wraps=components._contracted
    ) as contraction_spy:
        components_df = connected_components(make_df(spark, "a INT, b INT", edges))
    expected_groups = [range(200), range(1_000, 1_200), range(2_000, 2_002)]
    assert_rows_equal(
        components_df,
        [(node, group[0], len(group)) for group in expected_groups for node in group],
    )
    assert contraction_spy.call_count <= 14
