from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tallyhouse.jobs.sales_tables import SALES
from tallyhouse.sources.scratch import Workspace, checkpoint_dataframe, new_scratch_path
from tallyhouse.sources.store import Table
from tallyhouse.sources.tables import SchemaMismatchError
from tests.support import assert_rows_equal, make_df, reopen_store

LEFT, RIGHT = Table("left"), Table("right")
BY_DAY = Table("by_day", partition="day")


def test_create_append_and_overwrite_month_partition(spark, store):
    january = (1, datetime(2024, 1, 31, 23, 59, 59), 7, Decimal("9999999999999999.99"))
    undated = (2, None, None, None)
    march = (3, datetime(2024, 3, 31, 2, 30), 7, Decimal("-0.01"))
    february, corrected = (
        (4, datetime(2024, 2, 1), 7, Decimal(amount)) for amount in (1, 2)
    )

    def make_sales_df(*rows):
        return make_df(spark, "sprzedaz", rows)

    store.commit([SALES.replace(make_sales_df(march, corrected))])
    store.commit([SALES.replace(make_sales_df(january, undated, february))])
    store.commit([SALES.append(make_sales_df(march, february))])
    untouched_files = set(
        store.read(SALES, ["2024-01", "2024-03", "unknown"]).inputFiles()
    )
    store.commit([SALES.replace_partitions(["2024-02"], make_sales_df(corrected))])

    stored_df = reopen_store(store).read(SALES)
    assert stored_df.schema == make_sales_df().schema
    assert_rows_equal(stored_df, [january, undated, march, corrected])
    assert len(untouched_files) == 3 and untouched_files < set(stored_df.inputFiles())


def test_commit_is_atomic_when_a_write_fails(spark, store):
    store.commit(
        [LEFT.replace(spark.range(1)), RIGHT.replace(spark.range(2))], {"step": 1}
    )
    failing_df = spark.range(3).filter("assert_true(id < 2, 'broken row') IS NULL")
    with pytest.raises(Exception, match="broken row"):
        store.commit(
            [LEFT.replace(spark.range(5)), RIGHT.replace(failing_df)], {"step": 2}
        )

    store = reopen_store(store)
    assert (store.read(LEFT).count(), store.read(RIGHT).count()) == (1, 2)
    assert store.progress("step") == 1


def test_reads_are_isolated_from_later_commits(spark, store):
    store.commit([LEFT.replace(spark.range(2))])
    snapshot_df = store.read(LEFT)
    store.commit([LEFT.replace(snapshot_df.selectExpr("id + 10 AS id"))])
    assert_rows_equal(snapshot_df, [(0,), (1,)])
    assert_rows_equal(store.read(LEFT), [(10,), (11,)])


def test_stale_writer_fails_with_commit_conflict(spark, store):
    stale_store = reopen_store(store)
    store.commit([LEFT.append(spark.range(1))])
    with pytest.raises(FileExistsError):
        stale_store.commit([LEFT.append(spark.range(5))])
    assert reopen_store(store).read(LEFT).count() == 1


def test_upsert_rewrites_only_affected_partitions(spark, store):
    def make_daily_df(*rows):
        return make_df(spark, "day STRING, key INT, value INT", rows)

    store.commit(
        [
            store.upsert(
                BY_DAY,
                make_daily_df(("a/1", 1, 1), ("b:2", 1, 1), ("b:2", 2, 1)),
                ["day", "key"],
            )
        ]
    )
    untouched_files = store.read(BY_DAY, ["a/1"]).inputFiles()
    store.commit(
        [
            store.upsert(
                BY_DAY, make_daily_df(("b:2", 2, 9), ("007", 1, 9)), ["day", "key"]
            )
        ]
    )

    assert_rows_equal(
        store.read(BY_DAY), [("a/1", 1, 1), ("b:2", 1, 1), ("b:2", 2, 9), ("007", 1, 9)]
    )
    assert store.read(BY_DAY, ["a/1"]).inputFiles() == untouched_files


def test_upsert_handles_null_partition_values(spark, store):
    for value in (1, 2):
        updates_df = make_df(
            spark, "day STRING, key INT, value INT", [(None, 1, value)]
        )
        store.commit([store.upsert(BY_DAY, updates_df, ["key"])])
    assert_rows_equal(store.read(BY_DAY), [(None, 1, 2)])


def test_empty_table_preserves_schema(spark, store):
    empty_df = make_df(spark, "value INT, day BIGINT", [])
    store.commit([BY_DAY.replace(empty_df)])
    assert (store.read(BY_DAY).schema, store.read(BY_DAY).count()) == (
        empty_df.schema,
        0,
    )


def test_append_rejects_schema_mismatch(spark, store):
    store.seed({LEFT: spark.range(1)})
    with pytest.raises(SchemaMismatchError):
        store.commit([LEFT.append(spark.range(1).selectExpr("string(id) AS id"))])


def test_seed_does_not_overwrite_existing_tables(spark, store):
    store.seed({LEFT: spark.range(1)})
    store.seed({LEFT: spark.range(5), RIGHT: spark.range(2)})
    assert (store.read(LEFT).count(), store.read(RIGHT).count()) == (1, 2)


def test_checkpoint_dataframe_uses_reliable_checkpointing(spark):
    lineage = (
        checkpoint_dataframe(spark.range(3).distinct()).rdd.toDebugString().decode()
    )
    assert "ReliableCheckpointRDD" in lineage


def test_workspace_removes_only_its_own_superseded_tables(spark):
    def get_data_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    workspace = Workspace(spark)
    other_workspace_dir = get_data_dir(Workspace(spark).keep("numbers", spark.range(3)))
    first_df = workspace.keep("numbers", spark.range(3))
    first_dir = get_data_dir(first_df)
    second_dir = get_data_dir(workspace.keep("numbers", first_df))
    assert second_dir.exists() and not first_dir.exists()
    workspace.clear()
    assert other_workspace_dir.exists() and not second_dir.exists()


def test_scratch_paths_use_configured_checkpoint_dir(spark, configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure("spark.checkpoint.dir", tmp_path)
    first, second = (
        Path(urlparse(new_scratch_path(spark, "rows")).path) for _ in range(2)
    )
    assert (
        first != second
        and first.parent == second.parent
        and first.is_relative_to(tmp_path)
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = Mock(conf={})
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "anything")

    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    new_scratch_path(cluster_session, "anything")
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )
