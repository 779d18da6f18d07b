"""Exact Jaccard similarity self-join on word shingles, computed as a blocked sparse matrix product.

Given the document-by-shingle incidence matrix A, ``A @ A.T`` contains all pairwise intersection
sizes. Rows of A are grouped into bounded-size blocks that co-locate near-duplicates, and the product
is computed one tile (pair of blocks) at a time. Bounds derived from set sizes prune at three levels:

- a row, if it shares too few shingles with the rest of the corpus (see ``incidence``);
- a tile, if its blocks' set sizes differ too much or no probe of one block occurs in the other;
- a pair, if its overlap is below t / (1 + t) times the sum of its set sizes, for threshold t.

Each tile emits a link count and a leader (the lowest connected id) per row instead of individual
pairs. A large cluster of near-duplicates is therefore distributed across many tiles, and documents
with identical shingle sets are processed as a single row.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.llm.batches import offsets_to_row_indices
from tallyhouse.llm.corpus import materialize_large_table
from tallyhouse.llm.incidence import build_reduced_rows
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import materialize_to_parquet

_BLOCK_ENTRIES = 500_000
# Columns shared by two blocks are multiplied as dense panels of this width.
_PANEL_COLUMNS = 4_096


def jaccard_join(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.75,
    block_rows: int = 512,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links, kept`` for each document in ``doc_id, text``.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set contains its
    distinct sequences of ``shingle_size`` consecutive words, or a single shingle if the text is
    shorter. Two documents are linked if the Jaccard similarity of their sets is greater than or
    equal to ``threshold``. Each connected component is identified by its lowest id, and only that
    document is marked ``kept``.

    A text with no words has no links. Rows with the same id are merged into one document with the
    union of their sets, and rows with a null id are dropped. ``block_rows`` does not affect results.
    """
    if shingle_size < 1 or not 0 < threshold <= 1:
        raise ValueError("words must be positive, and threshold above 0 and at most 1")
    threshold_fraction = Fraction(threshold).limit_denominator(10_000)
    matrix_df = materialize_large_table(
        build_reduced_rows(docs, shingle_size, threshold_fraction)
    )
    distinct_sets_df = materialize_to_parquet(_deduplicate_shingle_sets(matrix_df))
    blocks_df = materialize_large_table(
        _blocks(matrix_df, distinct_sets_df, block_rows)
    )
    links_df = materialize_large_table(
        _build_candidate_tiles(blocks_df, threshold_fraction).mapInArrow(
            partial(_multiply_tiles, threshold_fraction),
            "doc_id BIGINT, leader BIGINT, links BIGINT",
        )
    )

    components_df = connected_components(
        links_df.selectExpr("leader AS a", "doc_id AS b")
    )
    set_results_df = (
        distinct_sets_df.join(
            links_df.groupBy("doc_id").agg(expr("sum(links) AS links")),
            "doc_id",
            "left",
        )
        .join(components_df.selectExpr("node AS doc_id", "component"), "doc_id", "left")
        .selectExpr(
            "fingerprint",
            "coalesce(component, doc_id) AS component",
            "coalesce(links, 0) + copies - 1 AS links",
        )
    )
    fingerprints_df = matrix_df.selectExpr(
        "doc_id", "size", "coalesce(fingerprint, string(doc_id)) AS fingerprint"
    )
    return lookup_join(
        fingerprints_df,
        materialize_to_parquet(set_results_df),
        ["fingerprint"],
        spread_by="doc_id",
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(component = doc_id, true) AS kept",
    )


def _deduplicate_shingle_sets(matrix_df: DataFrame) -> DataFrame:
    """Return one row per distinct candidate set, with its lowest id and number of ``copies``."""
    grouped = matrix_df.filter("fingerprint IS NOT NULL").groupBy("fingerprint", "size")
    return grouped.agg(
        expr("min(doc_id) AS doc_id"),
        expr("min(anchor) AS anchor"),
        expr("count(*) AS copies"),
    )


def _blocks(
    matrix_df: DataFrame, distinct_sets_df: DataFrame, block_rows: int
) -> DataFrame:
    """Group sets into blocks by anchor, salting anchors that exceed the row or entry limit."""
    num_parts_expr = f"ceil(greatest(count(*) / {block_rows:d}, sum(size) / {_BLOCK_ENTRIES})) AS parts"
    skewed_anchors_df = materialize_to_parquet(
        distinct_sets_df.groupBy("anchor").agg(expr(num_parts_expr)).filter("parts > 1")
    )
    assignments_df = lookup_join(
        distinct_sets_df, skewed_anchors_df, ["anchor"], spread_by="doc_id"
    ).selectExpr(
        "doc_id", "copies", "xxhash64(anchor, pmod(xxhash64(doc_id), parts)) AS block"
    )
    return (
        matrix_df.filter("fingerprint IS NOT NULL")
        .join(assignments_df, "doc_id")
        .repartition("block")
        .groupBy("block")
        .agg(
            expr("min(size) AS smallest"),
            expr("max(size) AS largest"),
            expr("array_distinct(flatten(collect_list(probes))) AS probes"),
            expr("collect_list(struct(doc_id, size, copies, columns)) AS members"),
        )
    )


def _build_candidate_tiles(blocks_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the members of candidate block pairs as ``first, second`` (null on the diagonal)."""
    probes_df = blocks_df.selectExpr(
        "block AS prober",
        "smallest AS low",
        "largest AS high",
        "explode(probes) AS column",
    )
    columns_expr = "explode(array_distinct(flatten(members.columns))) AS column"
    inverted_index_df = blocks_df.selectExpr(
        "block", "smallest", "largest", columns_expr
    )
    size_filter = f"{threshold.numerator} * smallest <= {threshold.denominator} * high"
    block_pairs_df = materialize_large_table(
        probes_df.join(inverted_index_df, "column")
        .filter(f"prober <> block AND low <= largest AND {size_filter}")
        .selectExpr("least(prober, block) AS a", "greatest(prober, block) AS b")
        .distinct()
    )
    off_diagonal_df = (
        block_pairs_df.join(blocks_df.selectExpr("block AS a", "members AS first"), "a")
        .join(blocks_df.selectExpr("block AS b", "members AS second"), "b")
        .select("first", "second")
    )
    diagonal_df = blocks_df.filter("size(members) > 1").selectExpr(
        "members AS first", "NULL AS second"
    )
    return off_diagonal_df.union(diagonal_df)


class _Block(NamedTuple):
    """A block of matrix rows, with per-row metadata and entries in coordinate (COO) format."""

    doc_id: np.ndarray
    size: np.ndarray
    copies: np.ndarray
    row: np.ndarray
    column: np.ndarray

    @classmethod
    def of(cls, members: pa.StructArray) -> "_Block":
        *row_fields, columns = members.flatten()
        entries = (
            offsets_to_row_indices(columns.offsets.to_numpy()),
            columns.flatten().to_numpy(),
        )
        return cls(*(field.to_numpy() for field in row_fields), *entries)

    def panels(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the block, restricted to the sorted ``columns``, as consecutive dense panels."""
        col_indices = np.searchsorted(columns, self.column)
        matched = np.flatnonzero(col_indices < len(columns))
        matched = matched[columns[col_indices[matched]] == self.column[matched]]
        row_indices = self.row[matched]
        col_indices = col_indices[matched]
        for start in range(0, len(columns), _PANEL_COLUMNS):
            width = min(_PANEL_COLUMNS, len(columns) - start)
            in_panel = (col_indices >= start) & (col_indices < start + width)
            panel = np.zeros((len(self.doc_id), width), np.float32)
            panel[row_indices[in_panel], col_indices[in_panel] - start] = 1
            yield panel


def _multiply_tiles(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [np.empty((3, 0), np.int64)]
        for left_members, right_members in zip(batch["first"], batch["second"]):
            left = _Block.of(left_members.values)
            right = _Block.of(right_members.values) if right_members.is_valid else left
            results += _summarise_tile_links(
                left, right, _linked(left, right, threshold)
            )
        summaries = np.hstack(results)
        yield pa.record_batch(
            [*summaries[:, summaries[2] > 0]], names=["doc_id", "leader", "links"]
        )


def _linked(left: _Block, right: _Block, threshold: Fraction) -> np.ndarray:
    """Return the boolean adjacency matrix of links between rows of ``left`` and ``right``."""
    columns, counts = np.unique(left.column, return_counts=True)
    shared_columns = (
        columns[counts > 1]
        if left is right
        else columns[np.isin(columns, right.column)]
    )
    overlap = np.zeros((len(left.doc_id), len(right.doc_id)), np.int64)
    for left_panel, right_panel in zip(
        left.panels(shared_columns), right.panels(shared_columns)
    ):
        overlap += (left_panel @ right_panel.T).astype(np.int64)
    union = left.size[:, None] + right.size - overlap
    is_similar = overlap * threshold.denominator >= union * threshold.numerator
    return is_similar & (left.doc_id[:, None] != right.doc_id)


def _summarise_tile_links(
    left: _Block, right: _Block, adjacency: np.ndarray
) -> list[np.ndarray]:
    """Return, per block, each row's id, lowest connected id within the tile, and link count."""
    sentinel = np.iinfo(np.int64).max
    left_labels = left.doc_id
    right_labels = right.doc_id
    while True:
        right_labels = np.minimum(
            right_labels,
            np.where(adjacency, left_labels[:, None], sentinel).min(axis=0),
        )
        min_neighbour_labels = np.where(adjacency, right_labels, sentinel).min(axis=1)
        updated_labels = np.minimum(
            right_labels if left is right else left_labels, min_neighbour_labels
        )
        if np.array_equal(updated_labels, left_labels):
            break
        left_labels = updated_labels
    summaries = [np.array([left.doc_id, left_labels, adjacency @ right.copies])]
    if left is not right:
        summaries.append(
            np.array([right.doc_id, right_labels, left.copies @ adjacency])
        )
    return summaries
