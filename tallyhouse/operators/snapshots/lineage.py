"""Track rows where only the key changed, which a snapshot comparison reports as deleted and new."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.quoting import identifier
from tallyhouse.operators.snapshots.comparison import (
    IN_BOTH,
    NEW_ROW,
    OLD_ROW,
    field_value_expr,
)
from tallyhouse.operators.snapshots.packs import build_pack_comparison, transitions
from tallyhouse.sources.scratch import checkpoint_dataframe


def find_key_changes(history_df: DataFrame, key: str) -> DataFrame:
    """Return ``id_pack, new_id, previous_id`` where a deleted row and a new row have equal values.

    A match must be one-to-one: no other deleted or new row in that pack may have the same values.
    Rows whose values are all null are ignored.
    """
    comparison = build_pack_comparison(history_df, [key])
    has_value = " OR ".join(
        f"{field_value_expr('content', field)} IS NOT NULL"
        for field in comparison.fields
    )
    unmatched_df = transitions(history_df, comparison).filter(f"NOT {IN_BOTH}")
    candidates_df = unmatched_df.selectExpr(
        "id_pack",
        f"coalesce({OLD_ROW}, {NEW_ROW}) AS content",
        f"if({OLD_ROW} IS NULL, {identifier(key)}, NULL) AS arrived",
        f"if({NEW_ROW} IS NULL, {identifier(key)}, NULL) AS departed",
    ).filter(has_value)
    matches_df = candidates_df.groupBy("id_pack", "content").agg(
        expr("count(arrived) = 1 AND count(departed) = 1 AS one_to_one"),
        expr("min(arrived) AS new_id"),
        expr("min(departed) AS previous_id"),
    )
    return matches_df.filter("one_to_one").select("id_pack", "new_id", "previous_id")


def trace_key_lineage(history_df: DataFrame, key: str) -> DataFrame:
    """Return each key change with the row's original key, ``origin_id``, and the ``hops`` from it.

    Chains are resolved by pointer doubling, so n hops take log2(n) joins.
    """
    chains_df = checkpoint_dataframe(
        _init_lineage_chains(find_key_changes(history_df, key))
    )
    while not chains_df.filter("link_pack IS NOT NULL").isEmpty():
        predecessors_df = chains_df.selectExpr(
            "id_pack AS link_pack",
            "new_id AS origin_id",
            "struct(origin_id, hops, link_pack) AS earlier",
        )
        extended_df = chains_df.join(
            predecessors_df, ["link_pack", "origin_id"], "left"
        ).selectExpr(
            "id_pack",
            "new_id",
            "previous_id",
            "coalesce(earlier.origin_id, origin_id) AS origin_id",
            "hops + coalesce(earlier.hops, 0) AS hops",
            "earlier.link_pack",
        )
        chains_df = checkpoint_dataframe(extended_df)
    return chains_df.drop("link_pack").withColumnRenamed("new_id", key)


def _init_lineage_chains(key_changes_df: DataFrame) -> DataFrame:
    """Build a one-hop chain for each key change.

    ``link_pack`` is the latest earlier pack in which a key change assigned ``origin_id``, or null.
    """
    endpoints_df = key_changes_df.selectExpr(
        "*", "explode(array(new_id, previous_id)) AS id"
    )
    last_assigned_pack = (
        "max(if(id = new_id, id_pack, NULL)) OVER (PARTITION BY id ORDER BY id_pack)"
    )
    linked_df = endpoints_df.withColumn("link_pack", expr(last_assigned_pack)).filter(
        "id = previous_id"
    )
    return linked_df.selectExpr(
        *key_changes_df.columns, "previous_id AS origin_id", "1 AS hops", "link_pack"
    )
