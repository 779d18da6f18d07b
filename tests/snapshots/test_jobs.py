from datetime import datetime

import pytest

from tallyhouse.jobs import snapshots as jobs
from tallyhouse.operators.snapshots.history import change_log
from tallyhouse.sources.schemas import FACT_KEYS
from tallyhouse.streaming.landing import LandingZone
from tallyhouse.streaming.snapshots import LATE_ROWS, PACK_CHANGES, start_snapshot_diff
from tests.snapshots.samples import make_text_history, make_two_pack_history
from tests.support import (
    assert_rows_equal,
    failing_commit,
    drop_last_checkpoint_commit,
    make_df,
    reopen_store,
    collect_rows,
)

PACKS_WITH_INSERTS_AND_DELETES = {
    1: {1: "a", 2: "a"},
    2: {1: "b"},
    4: {1: "b", 3: None},
    7: {1: "b", 2: "a"},
}


def test_load_pack_is_idempotent_and_quarantines_invalid_rows(spark, store):
    # Synthetic invalid rows, keyed by the expected rejection reason.
    invalid_rows = {
        "invalid_number": (1, 7, "a", "1,5", None),
        "duplicate_key": (3, 7, "c", "3", None),
        "missing_id": (4, None, "d", "4", None),
        "text_too_long": (5, 8, "x" * 101, "5", None),
        "invalid_time": (6, 9, "f", "6", "2023-02-29"),
    }
    feed_df = make_df(
        spark, "fact_feed", [(2, 7, "", "02.0", "2024-02-29"), *invalid_rows.values()]
    )
    store.seed({jobs.HISTORY: make_two_pack_history(spark)})
    with failing_commit():
        jobs.load_pack(store, feed_df, "monday")
    assert [
        jobs.load_pack(reopen_store(store), feed_df, "monday") for _ in range(2)
    ] == [3, 3]

    store = reopen_store(store)
    loaded_row = (3, 7, None, 2, datetime(2024, 2, 29))
    assert_rows_equal(
        store.read(jobs.HISTORY),
        [*collect_rows(make_two_pack_history(spark)), loaded_row],
    )
    assert_rows_equal(
        store.read(jobs.QUARANTINE),
        [(3, *row, reason) for reason, row in invalid_rows.items()],
    )
    assert jobs.load_pack(store, feed_df, "tuesday") == 4


def test_pack_ids_start_at_one_in_new_store(spark, store):
    feed_df = make_df(spark, "fact_feed", [(1, 1, None, None, None)])
    assert jobs.load_pack(store, feed_df, "first") == 1


def test_publish_comparison_overwrites_only_requested_tables(spark, store):
    history_df = make_two_pack_history(spark)
    jobs.publish_comparison(store, history_df, 1, 2)
    assert not store.has(jobs.DIFF)

    jobs.publish_comparison(store, history_df, 1, 2, build_diff=True)
    diff_rows = collect_rows(store.read(jobs.DIFF))
    with failing_commit():
        jobs.publish_comparison(store, history_df, 1, 1, build_diff=True)
    assert_rows_equal(
        reopen_store(store).read(jobs.STATUS), [(100, 1), (102, 3), (103, 2)]
    )

    jobs.publish_comparison(store, history_df, 2, 1)
    store = reopen_store(store)
    assert_rows_equal(store.read(jobs.STATUS), [(100, 1), (102, 2), (103, 3)])
    assert_rows_equal(store.read(jobs.DIFF), diff_rows)
    assert (store.progress("compare_status"), store.progress("compare_diff")) == (
        [2, 1],
        [1, 2],
    )


def test_merge_resumes_after_last_merged_pack(spark, store):
    history_df = make_text_history(spark, PACKS_WITH_INSERTS_AND_DELETES)
    with failing_commit(after=2):
        jobs.merge_packs(store, history_df)
    assert reopen_store(store).progress("fact_current") == 2
    for _ in range(2):
        jobs.merge_packs(reopen_store(store), history_df)
    assert_rows_equal(
        reopen_store(store).read(jobs.CURRENT).drop("col_n1", "col_d1"),
        [(1, "b", False, 1, 2, 2), (2, "a", False, 1, 7, 3), (3, None, True, 4, 7, 2)],
    )


def test_incremental_change_log_matches_backfill(spark, store):
    history_df = make_text_history(spark, PACKS_WITH_INSERTS_AND_DELETES)
    for last_pack in (0, 1, 2, 7, 7):
        jobs.extend_change_log(store, history_df.filter(f"id_pack <= {last_pack}"))
    assert_rows_equal(store.read(jobs.CHANGE_LOG), change_log(history_df, FACT_KEYS))
    with pytest.raises(ValueError, match="ends at pack 7"):
        jobs.extend_change_log(
            store, make_text_history(spark, {8: {1: "a"}, 9: {1: "b"}})
        )


def test_snapshot_diff_stream_emits_each_change_exactly_once(spark, store, tmp_path):
    history_df = make_text_history(spark, PACKS_WITH_INSERTS_AND_DELETES)
    landing = LandingZone(spark, str(tmp_path / "landing"), "fact_history")
    for pack_ids in ("1, 2", "4", "2, 7"):
        landing.deliver(history_df.filter(f"id_pack IN ({pack_ids})"))
        start_snapshot_diff(reopen_store(store), landing.stream()).awaitTermination()
        drop_last_checkpoint_commit(store, "pack_watch")

    store = reopen_store(store)
    assert_rows_equal(
        store.read(PACK_CHANGES).select("id_pack", "id_fact", "status"),
        [(1, 1, 2), (1, 2, 2), (2, 1, 1), (2, 2, 3), (4, 3, 2), (7, 2, 2), (7, 3, 3)],
    )
    assert_rows_equal(store.read(LATE_ROWS), history_df.filter("id_pack = 2"))
