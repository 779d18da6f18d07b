"""Streaming change data capture from full snapshots (packs)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.snapshots.history import change_log
from tallyhouse.operators.snapshots.packs import list_pack_ids
from tallyhouse.sources.schemas import FACT_KEYS
from tallyhouse.sources.store import Progress, Store, Table
from tallyhouse.streaming.sink import start_stream

PACK_CHANGES = Table("pack_changes")
LAST_PACK = Table("last_pack")
LATE_ROWS = Table("late_pack_rows")


def start_snapshot_diff(
    store: Store,
    packs: DataFrame,
    keys: Sequence[str] = FACT_KEYS,
    every: str | None = None,
) -> StreamingQuery:
    """Diff each incoming pack against the previous one and append the changes to ``PACK_CHANGES``.

    Packs must arrive complete and in order; the first is compared with an empty pack. A deletion
    appears only as a missing key, which would never trigger a per-key state update, so the last pack
    is stored as a table instead. Late rows for an already processed pack go to ``LATE_ROWS``.
    """

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        last_processed_id = store.progress(LAST_PACK.name)
        pack_ids, history_df, writes = list_pack_ids(batch_df), batch_df, []
        if last_processed_id is not None:
            if pack_ids and pack_ids[0] <= last_processed_id:
                writes.append(
                    LATE_ROWS.append(batch_df.filter(f"id_pack <= {last_processed_id}"))
                )
            pack_ids = [
                last_processed_id,
                *(pack_id for pack_id in pack_ids if pack_id > last_processed_id),
            ]
            history_df = batch_df.filter(f"id_pack > {last_processed_id}").unionByName(
                store.read(LAST_PACK)
            )

        changes_df = change_log(
            history_df, keys, pack_ids, from_empty=last_processed_id is None
        )
        writes.append(PACK_CHANGES.append(changes_df))
        if (latest_id := max(pack_ids, default=None)) != last_processed_id:
            writes.append(LAST_PACK.replace(batch_df.filter(f"id_pack = {latest_id}")))
        store.commit(writes, {**progress, LAST_PACK.name: latest_id})

    return start_stream(store, "pack_watch", packs, process_batch, every=every)
