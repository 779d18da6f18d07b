"""Helpers for a history table, which holds many snapshots (packs) identified by ``id_pack``.

Pack IDs increase over time and may have gaps.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tallyhouse.operators.snapshots.comparison import (
    NEW_ROW,
    OLD_ROW,
    SnapshotComparison,
    Placeholders,
)
from tallyhouse.sources.tables import get_load_ids

NEXT_ROW = "_next"


def list_pack_ids(history_df: DataFrame) -> list[int]:
    """Return all pack IDs in ``history_df`` in ascending order."""
    return get_load_ids(history_df, "id_pack")


def get_latest_pack_ids(history_df: DataFrame) -> tuple[int | None, int | None]:
    """Return the previous and the latest pack ID, with None for a pack that does not exist."""
    old_pack_id, new_pack_id = [
        None,
        None,
        *get_load_ids(history_df, "id_pack", latest=2),
    ][-2:]
    return old_pack_id, new_pack_id


def snapshot(history_df: DataFrame, pack_id: int | None) -> DataFrame:
    """Return the rows of one pack without ``id_pack``. The result is empty for a missing pack."""
    return history_df.filter(col("id_pack") == pack_id).drop("id_pack")


def get_latest_snapshots(history_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the two latest snapshots, older first."""
    old_pack_id, new_pack_id = get_latest_pack_ids(history_df)
    return snapshot(history_df, old_pack_id), snapshot(history_df, new_pack_id)


def build_pack_comparison(
    history_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    placeholders: Placeholders | None = None,
) -> SnapshotComparison:
    """Build a ``SnapshotComparison`` for any two packs of ``history_df``."""
    schema = history_df.drop("id_pack").schema
    return SnapshotComparison(schema, schema, keys, columns, placeholders)


def with_adjacent_packs(
    history_df: DataFrame,
    comparison: SnapshotComparison,
    pack_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return each row's keys and values along with its values in the previous and next packs.

    ``OLD_ROW``, ``NEW_ROW`` and ``NEXT_ROW`` come from ``old_pack``, ``id_pack`` and ``next_pack``.
    The whole history takes one shuffle, and each key's window has at most one row per pack.
    """
    pack_ids = list_pack_ids(history_df) if pack_ids is None else list(pack_ids)
    padded_ids = pa.array([None, *pack_ids, None], pa.int64())
    pack_lookup_df = history_df.sparkSession.createDataFrame(
        pa.table(
            {
                "old_pack": padded_ids[:-2],
                "id_pack": padded_ids[1:-1],
                "next_pack": padded_ids[2:],
            }
        )
    )
    over_clause = (
        f"OVER (PARTITION BY {', '.join(comparison.key_names)} ORDER BY id_pack)"
    )
    values_df = history_df.selectExpr(
        "id_pack", *comparison.key_names, f"{comparison.values} AS {NEW_ROW}"
    )
    # Safe to broadcast: one narrow row per pack, and ``list_pack_ids`` bounds the pack count.
    return values_df.join(broadcast(pack_lookup_df), "id_pack").selectExpr(
        "*",
        f"if(lag(id_pack) {over_clause} = old_pack, lag({NEW_ROW}) {over_clause}, NULL) AS {OLD_ROW}",
        f"if(lead(id_pack) {over_clause} = next_pack, lead({NEW_ROW}) {over_clause}, NULL) AS {NEXT_ROW}",
    )


def transitions(
    history_df: DataFrame,
    comparison: SnapshotComparison,
    pack_ids: Sequence[int] | None = None,
    *,
    from_empty: bool = False,
) -> DataFrame:
    """Return the row pairs between each pack (``id_pack``) and the previous one (``old_pack``).

    With ``from_empty``, the first pack is also included and compared with an empty snapshot.
    """
    current_pair = f"struct(id_pack, old_pack, {OLD_ROW}, {NEW_ROW})"
    deletion_pair = (
        f"struct(next_pack AS id_pack, id_pack AS old_pack,"
        f" {NEW_ROW} AS {OLD_ROW}, {NEXT_ROW} AS {NEW_ROW})"
    )
    is_deleted_in_next = f"next_pack IS NOT NULL AND {NEXT_ROW} IS NULL"
    pairs_df = with_adjacent_packs(history_df, comparison, pack_ids).selectExpr(
        *comparison.key_names,
        f"inline(if({is_deleted_in_next}, array({current_pair}, {deletion_pair}), array({current_pair})))",
    )
    return pairs_df if from_empty else pairs_df.filter("old_pack IS NOT NULL")
