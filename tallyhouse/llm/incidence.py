"""Build the document-by-shingle incidence matrix, pruned to entries that can produce a match.

Each column is a shingle, identified by its 64-bit hash. Most shingles occur in only one document
and contribute to no overlap. The matrix is therefore partitioned into column blocks to drop these
singleton columns, then repartitioned into row blocks to clear rows with too few columns left.

Entries are shuffled in packed cells, one per document stripe and block, rather than as individual
Spark rows. Each entry has a ``column``, a ``doc_id`` and a ``level`` (the column's frequency on a
log scale). Levels are only a heuristic for selecting probes and anchors and do not affect results.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm import batches as arrays
from tallyhouse.llm.corpus import texts

_STRIPE_BYTES = 4 * arrays.MEBIBYTE
# Input text per block, which yields about a million entries. Smaller blocks would leave the
# shuffled cells nearly empty.
_BLOCK_BYTES = 6 * arrays.MEBIBYTE
# Maximum entries of one column that a stripe sends to that column's block. This limits skew.
_MAX_COMMON_COLUMN_ENTRIES = 4
_LEVELS_PER_DOUBLING = 4
# Sentinel levels for an entry whose column is not yet counted, and for one that stores a row size.
_UNCOUNTED, _ROW_SIZE = 0, 255
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_CELL_SCHEMA = "block BIGINT, column BINARY, doc_id BINARY, level BINARY"
_ROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "fingerprint": pa.string(),
        "anchor": pa.int64(),
        "columns": pa.list_(pa.int64()),
        "probes": pa.list_(pa.int64()),
    }
)


class _Entries(NamedTuple):
    column: np.ndarray
    doc_id: np.ndarray
    level: np.ndarray

    @classmethod
    def unpack(cls, cells: pa.Table) -> "_Entries":
        fields = (
            arrays.to_ragged_bytes(cells[name].combine_chunks())[0]
            for name in cls._fields
        )
        dtypes = (np.uint64, np.int64, np.uint8)
        return cls(*(data.view(dtype) for data, dtype in zip(fields, dtypes)))

    def take(self, selection: np.ndarray) -> "_Entries":
        return _Entries(*(field[selection] for field in self))

    def pack(self, partition_keys: np.ndarray, blocks: int) -> pa.RecordBatch:
        """Hash-partition the entries by ``partition_keys`` into one cell per non-empty block."""
        block_ids = (_mix_hashes(partition_keys) % np.uint64(blocks)).astype(
            np.min_scalar_type(blocks)
        )
        order = np.argsort(block_ids, kind="stable")
        offsets = arrays.find_run_offsets(block_ids[order])
        fields = [arrays.to_binary_array(field, offsets) for field in self.take(order)]
        cell_block_ids = block_ids[order[offsets[:-1]]].astype(np.int64)
        return pa.record_batch(
            [cell_block_ids, *fields], names=["block", *self._fields]
        )


def build_reduced_rows(
    docs: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return each document's ``doc_id`` and set ``size``. Match candidates also have:

    - ``columns``: the shingles that also occur in other documents;
    - ``probes``: rare shingles, at least one of which is in every similar set of equal or larger size;
    - ``anchor``: a shingle of typical frequency, which most of its near-duplicates also select;
    - ``fingerprint``: a key shared by documents with identical shingle sets.
    """
    texts_df = texts(docs).where("doc_id IS NOT NULL")
    total_bytes = docs.selectExpr(
        "coalesce(sum(octet_length(text)), 0) + 8 * count(*)"
    ).first()[0]
    blocks = total_bytes // _BLOCK_BYTES + 1

    def filter_shared_entries(cells: pa.Table) -> pa.Table:
        arrays.release_freed_memory()
        entries = _drop_singleton_columns(_Entries.unpack(cells))
        return pa.table(entries.pack(entries.doc_id.view(np.uint64), blocks))

    def assemble_rows(cells: pa.Table) -> pa.Table:
        entries = _Entries.unpack(cells)
        entries = entries.take(np.argsort(entries.doc_id))
        spans = pairwise(arrays.find_run_offsets(entries.doc_id))
        doc_rows = [
            _build_document_row(entries.take(slice(*span)), threshold) for span in spans
        ]
        return pa.Table.from_pylist(doc_rows, _ROW_SCHEMA)

    return (
        texts_df.mapInArrow(
            partial(_iter_stripe_cells, shingle_size, blocks, total_bytes), _CELL_SCHEMA
        )
        .groupBy("block")
        .applyInArrow(filter_shared_entries, _CELL_SCHEMA)
        .groupBy("block")
        .applyInArrow(assemble_rows, from_arrow_schema(_ROW_SCHEMA))
    )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    product = hashes * _HASH_MULTIPLIER
    return product ^ (product >> np.uint64(32))


def _level(frequency: np.ndarray) -> np.ndarray:
    return (_LEVELS_PER_DOUBLING * np.log2(frequency)).astype(np.uint8)


def _build_shingle_sets(text: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, concatenated, and the count per text."""
    words = arrays.split_words(pc.ascii_lower(text))
    counts = np.diff(words.bounds)
    # Zero-pad each text so that one with fewer than ``width`` words still produces a shingle.
    starts = words.bounds[:-1] + width * np.arange(len(text))
    padded = np.zeros(words.bounds[-1] + width * len(text), np.uint64)
    padded[arrays.concat_ranges(starts, counts)] = words.hashes()
    rolling_hashes = padded
    for shift in range(1, width):
        rolling_hashes = _mix_hashes(rolling_hashes[:-1]) + padded[shift:]

    counts = np.maximum(counts - width + 1, np.minimum(counts, 1))
    shingles = rolling_hashes[arrays.concat_ranges(starts, counts)]
    offsets = arrays.sizes_to_offsets(counts)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first = np.zeros(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], np.diff(arrays.sizes_to_offsets(is_first)[offsets])


def _iter_stripe_cells(
    width: int, blocks: int, total_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the cells of each stripe, freeing its intermediate arrays before the next stripe."""
    for stripe in arrays.split_batches(batches, _STRIPE_BYTES):
        yield _partition_stripe(stripe, width, blocks, total_bytes)


def _partition_stripe(
    stripe: pa.RecordBatch, width: int, blocks: int, total_bytes: int
) -> pa.RecordBatch:
    """Partition shingle entries by column, and row-size entries by document.

    A column that is common within the stripe is already known to be shared. A few of its entries go
    to the column's block so that entries from other stripes are also recognised as shared. The rest
    do not need to be co-located and are partitioned by document instead.
    """
    doc_ids = stripe["doc_id"].to_numpy()
    # Tokenising and hashing use many times the text's size in memory, so process it in chunks.
    text_chunks = (
        chunk["text"] for chunk in arrays.split_batches([stripe], arrays.MEBIBYTE)
    )
    columns, sizes = map(
        np.concatenate, zip(*(_build_shingle_sets(text, width) for text in text_chunks))
    )
    entries = _Entries(
        np.append(columns, sizes.astype(np.uint64)),
        np.append(np.repeat(doc_ids, sizes), doc_ids),
        np.repeat(
            np.array([_UNCOUNTED, _ROW_SIZE], np.uint8), [len(columns), len(doc_ids)]
        ),
    )

    order = np.argsort(columns)
    offsets = arrays.find_run_offsets(columns[order])
    common_runs = np.flatnonzero(np.diff(offsets) > _MAX_COMMON_COLUMN_ENTRIES)
    starts = offsets[common_runs]
    counts = offsets[common_runs + 1] - offsets[common_runs]
    estimated_counts = counts * max(total_bytes / stripe["text"].nbytes, 1)
    entries.level[order[arrays.concat_ranges(starts, counts)]] = np.repeat(
        _level(estimated_counts), counts
    )

    partition_by_doc = entries.level == _ROW_SIZE
    partition_by_doc[
        order[
            arrays.concat_ranges(
                starts + _MAX_COMMON_COLUMN_ENTRIES, counts - _MAX_COMMON_COLUMN_ENTRIES
            )
        ]
    ] = True
    partition_keys = np.where(
        partition_by_doc, entries.doc_id.view(np.uint64), entries.column
    )
    return entries.pack(partition_keys, blocks)


def _drop_singleton_columns(entries: _Entries) -> _Entries:
    order = np.flatnonzero(entries.level != _ROW_SIZE)
    order = order[np.argsort(entries.column[order])]
    counts = np.diff(arrays.find_run_offsets(entries.column[order]))
    levels = entries.level.copy()
    levels[order] = np.maximum(levels[order], np.repeat(_level(counts), counts))
    return entries._replace(level=levels).take(levels != _UNCOUNTED)


def _build_document_row(entries: _Entries, threshold: Fraction) -> dict:
    """Build one document's output row from its size and shared shingle entries."""
    is_size_entry = entries.level == _ROW_SIZE
    shared_entries = entries.take(~is_size_entry)
    num_singletons = int(entries.column[is_size_entry].sum()) - len(
        shared_entries.column
    )
    columns, first_indices = np.unique(
        shared_entries.column.view(np.int64), return_index=True
    )
    doc_id = int(entries.doc_id[0])
    size = num_singletons + len(columns)
    if size == 0 or len(columns) < threshold * size:
        return {"doc_id": doc_id, "size": size}

    levels = shared_entries.level[first_indices].astype(int)
    frequency_order = np.argsort(levels, kind="stable")
    min_overlap = math.ceil(2 * threshold / (1 + threshold) * size)
    median_level = levels[frequency_order[len(columns) // 2]]
    return {
        "doc_id": doc_id,
        "size": size,
        "fingerprint": (
            str(doc_id) if num_singletons else xxhash.xxh3_128_hexdigest(columns)
        ),
        "anchor": columns[np.abs(levels - median_level) <= 2 * _LEVELS_PER_DOUBLING][0],
        "columns": columns,
        "probes": columns[frequency_order[: max(len(columns) - min_overlap + 1, 0)]],
    }
