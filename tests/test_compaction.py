"""Tests for row-level updates and deletes, compaction, and the folders it leaves unreferenced."""

from pathlib import Path

import duckdb

from tallyhouse.sources import compaction
from tallyhouse.sources.compaction import (
    compact,
    compact_fragmented_tables,
    list_unreferenced_folders,
)
from tallyhouse.sources.store import Table
from tests.support import assert_rows_equal, failing_commit, make_df, reopen_store

SCHEMA = "id INT, shelf INT, label STRING"
STOCK = Table("stock", partition="side", derived_as="shelf % 2", keys=("id",))
LOG = Table("log")


def rows(store, *records):
    return make_df(store.spark, SCHEMA, records)


def get_active_files(store, table) -> set[str]:
    return {path.removeprefix("file://") for path in store.read(table).inputFiles()}


def test_changes_are_merged_on_read_without_rewriting_base_files(store):
    store.seed({STOCK: rows(store, (1, 1, "a"), (2, 2, "b"), (3, 3, "c"))})
    base_files = get_active_files(store, STOCK)
    store.commit(
        [
            store.amend(
                STOCK, rows(store, (1, 2, "moved"), (2, 2, None)), "label IS NULL"
            )
        ]
    )
    store.commit([store.amend(STOCK, rows(store, (2, 1, "back"), (4, None, "new")))])

    expected = [(1, 2, "moved"), (2, 1, "back"), (3, 3, "c"), (4, None, "new")]
    assert_rows_equal(reopen_store(store).read(Table("stock")), expected)
    assert_rows_equal(store.read(STOCK, ["1"]), expected[1:3])
    assert base_files < get_active_files(store, STOCK)

    store.commit([STOCK.replace(rows(store, (9, 9, "only")))])
    assert_rows_equal(store.read(STOCK), [(9, 9, "only")])


def test_compaction_leaves_deleted_rows_only_in_unreferenced_folders(store):
    store.seed({STOCK: rows(store, (1, 1, "kept"), (2, 1, "secret"), (3, 2, "kept"))})
    store.commit([store.amend(STOCK, rows(store, (2, 1, "secret")), deleted="true")])
    with failing_commit():
        compact(store, Table("stock"))
    assert list_unreferenced_folders(reopen_store(store)) == []

    compact(store, Table("stock"))
    active_files = get_active_files(store, STOCK)
    labels_on_disk = duckdb.sql(
        f"SELECT label FROM read_parquet({list(active_files)})"
    ).fetchall()
    assert labels_on_disk == [("kept",)] * 2
    assert store.partitions(STOCK) == ["0", "1"]
    folders = map(Path, list_unreferenced_folders(store))
    unreferenced_files = {
        str(file) for folder in folders for file in folder.rglob("part-*")
    }
    assert (
        unreferenced_files
        == set(map(str, Path(store.root).rglob("part-*"))) - active_files
    )


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(store):
    records = [(0, 2, "alone"), *((row_id, 1, "many") for row_id in range(1, 4))]
    for record in records:
        store.commit(
            [table.append(rows(store, record)) for table in (STOCK, LOG)],
            {"at": record},
        )
    original_files = get_active_files(store, STOCK)
    for table in (STOCK, LOG):
        compact(store, table)
        assert_rows_equal(reopen_store(store).read(table), records)
    compacted_files = get_active_files(store, STOCK)
    assert (
        len(compacted_files),
        len(compacted_files & original_files),
        len(get_active_files(store, LOG)),
    ) == (2, 1, 1)

    compact(store, STOCK)
    assert get_active_files(store, STOCK) == compacted_files
    assert reopen_store(store).progress("at") == list(records[-1])


def test_compaction_merges_small_files_from_single_write(spark, store):
    store.seed(
        {LOG: spark.range(0, 500_000, 1, 3).selectExpr("md5(string(id)) AS label")}
    )
    compact(store, LOG)
    assert (len(get_active_files(store, LOG)), store.read(LOG).count()) == (1, 500_000)


def test_auto_compaction_rewrites_base_only_for_relatively_large_changes(
    spark, store, monkeypatch
):
    monkeypatch.setattr(compaction, "MANY_FOLDERS", 2)
    large_df = spark.range(20_000).selectExpr(
        "int(id) id", "1 shelf", "md5(string(id)) label"
    )
    small_table = Table("small", keys=("id",))
    store.seed({STOCK: large_df, small_table: rows(store, (1, 1, "old"))})
    base_files = get_active_files(store, STOCK)
    for label in ("first", "second"):
        store.commit(
            [
                store.amend(table, rows(store, (1, 1, label)))
                for table in (STOCK, small_table)
            ]
        )
        compact_fragmented_tables(store)

    assert (
        base_files < get_active_files(store, STOCK)
        and len(store.folders(STOCK.changes)) == 1
    )
    assert not store.has(small_table.changes)
    for table in (STOCK, small_table):
        assert_rows_equal(store.read(table).filter("id = 1"), [(1, 1, "second")])
