"""Queries that compare, load and profile packs (snapshots) of ``fact_history`` and ``fact_wide``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import snapshots as jobs
from tallyhouse.operators.snapshots import (
    anomalies,
    comparison,
    history,
    lineage,
    profiles,
)
from tallyhouse.operators.snapshots.delivery import preview_delivery
from tallyhouse.operators.snapshots.packs import (
    get_latest_pack_ids,
    get_latest_snapshots,
)
from tallyhouse.sources.schemas import (
    FACT_KEYS,
    FACT_PLACEHOLDERS,
    WIDE_KEYS,
    WIDE_NUMBER_COLUMNS,
    WIDE_TEXT_COLUMNS,
    WIDE_TIME_COLUMNS,
)
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.streaming.landing import LandingZone, split_backfill_batches
from tallyhouse.streaming.snapshots import PACK_CHANGES, start_snapshot_diff

_BUSINESS_COLUMNS = (*WIDE_TEXT_COLUMNS, *WIDE_NUMBER_COLUMNS, *WIDE_TIME_COLUMNS)


def snapshot_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modified, new and deleted rows between the wide table's latest two packs."""
    old, new = get_latest_snapshots(read_table(spark, data_dir, "fact_wide"))
    return comparison.snapshot_status(old, new, WIDE_KEYS)


def snapshot_modified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wide-table rows modified in the latest pack, comparing only the numeric columns."""
    old, new = get_latest_snapshots(read_table(spark, data_dir, "fact_wide"))
    return comparison.snapshot_modified(old, new, WIDE_KEYS, WIDE_NUMBER_COLUMNS)


def snapshot_column_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each string, numeric and timestamp value changed in the wide table's latest pack."""
    old, new = get_latest_snapshots(read_table(spark, data_dir, "fact_wide"))
    return comparison.snapshot_column_diff(old, new, WIDE_KEYS, _BUSINESS_COLUMNS)


def snapshot_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts added in the latest pack, with their values, for downstream insertion."""
    old, new = get_latest_snapshots(read_table(spark, data_dir, "fact_history"))
    return comparison.snapshot_new(old, new, FACT_KEYS)


def snapshot_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts deleted in the latest pack, with their last values, for downstream archiving."""
    old, new = get_latest_snapshots(read_table(spark, data_dir, "fact_history"))
    return comparison.snapshot_deleted(old, new, FACT_KEYS)


def snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the comparison of the latest two packs and return the stored statuses."""
    store = Store.scratch(spark)
    facts = read_table(spark, data_dir, "fact_history")
    jobs.publish_comparison(store, facts, *get_latest_pack_ids(facts))
    return store.read(jobs.STATUS)


def snapshot_publish_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish statuses and a column-level diff for the latest two packs; return the stored diff."""
    store = Store.scratch(spark)
    facts = read_table(spark, data_dir, "fact_history")
    jobs.publish_comparison(store, facts, *get_latest_pack_ids(facts), build_diff=True)
    return store.read(jobs.DIFF)


def fact_pack_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw feed into a copy of the history table and return the new pack as stored."""
    facts, feed = read_tables(spark, data_dir, "fact_history", "fact_feed")
    store = Store.scratch(spark)
    store.seed({jobs.HISTORY: facts})
    pack_id = jobs.load_pack(store, feed, delivery="fact_feed")
    return store.read(jobs.HISTORY, [str(pack_id)])


def feed_compare_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the raw feed with the latest pack to preview its changes before loading."""
    facts, feed = read_tables(spark, data_dir, "fact_history", "fact_feed")
    _, latest_snapshot = get_latest_snapshots(facts)
    return preview_delivery(latest_snapshot, feed)


def snapshot_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the stored log of changes between consecutive packs."""
    store = Store.scratch(spark)
    jobs.extend_change_log(store, read_table(spark, data_dir, "fact_history"))
    return store.read(jobs.CHANGE_LOG)


def fact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the packs into a stored table with one row per fact version."""
    store = Store.scratch(spark)
    jobs.rebuild_versions(store, read_table(spark, data_dir, "fact_history"))
    return store.read(jobs.VERSIONS)


def fact_current_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the packs sequentially into a stored current-state table with soft deletes."""
    store = Store.scratch(spark)
    jobs.merge_packs(store, read_table(spark, data_dir, "fact_history"))
    return store.read(jobs.CURRENT)


def snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the packs, restarting halfway through, and return the changes published for each."""
    store = Store.scratch(spark)
    landing = LandingZone(spark, f"{store.root}/landing", "fact_history")
    for packs in split_backfill_batches(
        read_table(spark, data_dir, "fact_history"), "id_pack"
    ):
        landing.deliver(packs)
        start_snapshot_diff(store, landing.stream()).awaitTermination()
    return store.read(PACK_CHANGES).select("id_pack", *FACT_KEYS, "status")


def snapshot_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the change in each pack's total with its new, deleted and modified facts."""
    return history.reconcile_totals(
        read_table(spark, data_dir, "fact_history"), FACT_KEYS, "col_n1"
    )


def reverted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that changed in one pack and were reverted in the next."""
    return history.reverted_changes(
        read_table(spark, data_dir, "fact_history"), FACT_KEYS
    )


def sentinel_hidden_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes between null and a sentinel value, which the published comparison omits."""
    facts = read_table(spark, data_dir, "fact_history")
    return history.find_placeholder_changes(facts, FACT_KEYS, FACT_PLACEHOLDERS)


def fact_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts where only the ID changed, and trace each to its original ID."""
    return lineage.trace_key_lineage(
        read_table(spark, data_dir, "fact_history"), "id_fact"
    )


def change_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest pack's modified facts by how much they deviate from earlier changes."""
    return anomalies.change_anomalies(
        read_table(spark, data_dir, "fact_history"), FACT_KEYS
    )


def pack_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a content fingerprint per pack to detect duplicate snapshot loads."""
    return profiles.compute_fingerprints(read_table(spark, data_dir, "fact_history"))


def pack_overlap_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise pack similarity to decide which full comparisons are worth running."""
    return profiles.estimate_overlaps(read_table(spark, data_dir, "fact_history"))


def pack_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and distinct values per pack and wide-table column to detect bad deliveries."""
    return profiles.profile_columns(
        read_table(spark, data_dir, "fact_wide"), _BUSINESS_COLUMNS
    )


def column_change_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each wide-table column is updated, populated or nulled between packs."""
    return profiles.column_change_profile(
        read_table(spark, data_dir, "fact_wide"), WIDE_KEYS
    )
