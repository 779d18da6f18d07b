"""Jobs that load snapshot packs into the fact history and publish the changes between them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.snapshots.comparison import Placeholders
from tallyhouse.operators.snapshots.delivery import validate_delivery
from tallyhouse.operators.snapshots.history import (
    change_log,
    merge_into_current,
    build_scd2_versions,
)
from tallyhouse.operators.snapshots.packs import (
    build_pack_comparison,
    list_pack_ids,
    snapshot,
)
from tallyhouse.sources.schemas import FACT_KEYS, FACT_PLACEHOLDERS
from tallyhouse.sources.scratch import checkpoint_dataframe
from tallyhouse.sources.store import Store, Table

HISTORY = Table("fact_history", partition="id_pack")
QUARANTINE = Table("fact_quarantine")
STATUS = Table("compare_status")
DIFF = Table("compare_diff")
CHANGE_LOG = Table("change_log")
VERSIONS = Table("fact_versions")
CURRENT = Table("fact_current")


def load_pack(store: Store, feed: DataFrame, delivery: str) -> int:
    """Append a raw delivery to the history table as the next pack, and return its pack ID.

    Rejected rows are quarantined with a reason. ``delivery`` is the delivery's name and serves as
    an idempotency key: loading the same name again is a no-op.
    """
    progress_key = f"delivery {delivery}"
    if store.progress(progress_key) is None:
        existing_partitions = store.partitions(HISTORY) if store.has(HISTORY) else []
        pack_id = max(map(int, existing_partitions), default=0) + 1
        accepted, rejected = (
            df.selectExpr(f"{pack_id}L AS id_pack", "*")
            for df in validate_delivery(feed)
        )
        store.commit(
            [HISTORY.append(accepted), QUARANTINE.append(rejected)],
            {progress_key: pack_id},
        )
    return store.progress(progress_key)


def publish_comparison(
    store: Store,
    history: DataFrame,
    old_pack: int | None,
    new_pack: int | None,
    build_diff: bool = False,
    *,
    keys: Sequence[str] = FACT_KEYS,
    placeholders: Placeholders | None = FACT_PLACEHOLDERS,
) -> None:
    """Overwrite the status table and, if ``build_diff`` is set, the cell-level diff table.

    Both are derived from a single join and committed atomically. Without ``build_diff``, any
    existing diff is left unchanged. The store's progress records which packs each table describes,
    keyed by table name.
    """
    comparison = build_pack_comparison(history, keys, placeholders=placeholders)
    pairs = comparison.pair(
        snapshot(history, old_pack), snapshot(history, new_pack), "full"
    )
    writes = []
    if build_diff:
        pairs = checkpoint_dataframe(pairs.filter(f"{comparison.status} IS NOT NULL"))
        writes.append(DIFF.replace(comparison.changed_cells(pairs)))
    writes.append(STATUS.replace(comparison.statuses(pairs)))
    store.commit(writes, {write.table.name: [old_pack, new_pack] for write in writes})


def extend_change_log(
    store: Store, history: DataFrame, keys: Sequence[str] = FACT_KEYS
) -> None:
    """Append changes from new packs to the change log. The first run backfills all packs."""
    last_logged_pack = store.progress(CHANGE_LOG.name)
    recent_history = (
        history
        if last_logged_pack is None
        else history.filter(f"id_pack >= {last_logged_pack}")
    )
    pack_ids = list_pack_ids(recent_history)
    if last_logged_pack is not None and last_logged_pack not in pack_ids:
        raise ValueError(
            f"The log ends at pack {last_logged_pack}, which the history no longer has"
        )
    if len(pack_ids) > 1 or not store.has(CHANGE_LOG):
        changes = change_log(recent_history, keys, pack_ids)
        store.commit(
            [CHANGE_LOG.append(changes)], {CHANGE_LOG.name: max(pack_ids, default=None)}
        )


def rebuild_versions(
    store: Store, history: DataFrame, keys: Sequence[str] = FACT_KEYS
) -> None:
    """Rebuild the SCD Type 2 version table, a compact equivalent of the history."""
    store.commit([VERSIONS.replace(build_scd2_versions(history, keys))])


def merge_packs(
    store: Store, history: DataFrame, keys: Sequence[str] = FACT_KEYS
) -> None:
    """Incrementally merge new packs into the current-state table, with one commit per pack."""
    last_merged_pack = store.progress(CURRENT.name)
    for pack_id in list_pack_ids(
        history
        if last_merged_pack is None
        else history.filter(f"id_pack > {last_merged_pack}")
    ):
        current = store.read(CURRENT) if store.has(CURRENT) else None
        updated = merge_into_current(current, snapshot(history, pack_id), pack_id, keys)
        store.commit([CURRENT.replace(updated)], {CURRENT.name: pack_id})
    store.seed({CURRENT: merge_into_current(None, snapshot(history, None), 0, keys)})
