"""Tests for the physical plan properties that determine how queries scale to large tables."""

import re

import pytest

from tallyhouse.jobs.sales_tables import EMPLOYEES, REGIONS, SALES, merge_sales_changes
from tallyhouse.jobs.snapshots import HISTORY
from tallyhouse.jobs.views import run_sql
from tallyhouse.operators.snapshots.history import build_scd2_versions
from tallyhouse.operators.snapshots.packs import snapshot
from tallyhouse.plans import get_named_queries
from tallyhouse.plans.dates import AS_OF, RANKING_PERIOD
from tallyhouse.sources.schemas import FACT_KEYS
from tallyhouse.sources.tables import read_table, read_tables

QUERIES = get_named_queries()


@pytest.fixture
def plan_of(capsys, configure):
    """Return a function that captures a DataFrame's physical plan with auto-broadcast disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1_000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "monthly_sales_report",
        "top_seller_per_region",
        "region_monthly_rollup",
        "trailing_year_totals",
        "sales_year_over_year",
        "idle_streaks",
    ],
)
def test_reports_scan_sales_once_with_date_filter_pushdown(
    spark, tiny_data, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, tiny_data))
    [scan] = [line for line in plan.splitlines() if "sprzedaz.parquet" in line]
    assert "GreaterThanOrEqual(dt" in scan and "LessThan(dt" in scan
    assert not re.search("CartesianProduct|NestedLoopJoin|SinglePartition|Python", plan)


def test_comparison_pushes_down_pack_filters_and_prunes_columns(
    spark, tiny_data, plan_of
):
    plan = plan_of(QUERIES["snapshot_modified"](spark, tiny_data))
    assert plan.count("EqualTo(id_pack") == 2
    assert "col_n8" in plan and "col_v1" not in plan


def test_stored_history_prunes_partitions_by_pack(spark, store, tiny_data, plan_of):
    store.seed({HISTORY: read_table(spark, tiny_data, "fact_history")})
    assert re.search(
        r"PartitionFilters: \[.*id_pack#\d+L = 2",
        plan_of(snapshot(store.read(HISTORY), 2)),
    )


def test_stored_sales_view_prunes_partitions_by_month(spark, store, tiny_data):
    tables = read_tables(
        spark, tiny_data, "regiony", "pracownicy", "sprzedaz", "sprzedaz_feed"
    )
    store.seed(dict(zip((REGIONS, EMPLOYEES, SALES), tables)))
    merge_sales_changes(store, tables[3], tables[1])
    view_df = run_sql(
        spark,
        "TABLE top_seller_per_region",
        store_root=store.root,
        as_of=AS_OF,
        period=RANKING_PERIOD,
    )
    assert set(re.findall("year_month=([^/]+)", " ".join(view_df.inputFiles()))) == {
        "2024-02"
    }


def test_scd2_build_uses_one_scan_and_one_shuffle(spark, tiny_data, plan_of):
    plan = plan_of(
        build_scd2_versions(read_table(spark, tiny_data, "fact_history"), FACT_KEYS)
    )
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (1, 1)


@pytest.mark.parametrize(
    "name", ["admit_reservations", "admit_single_pool", "occupancy_timeline"]
)
def test_order_dependent_queries_avoid_python_udfs_and_single_partition(
    spark, tiny_data, plan_of, name
):
    assert not re.search(
        "SinglePartition|Python|Arrow", plan_of(QUERIES[name](spark, tiny_data))
    )
