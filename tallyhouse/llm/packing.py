"""Pack documents into training sequences using shortest-pack-first histogram packing.

The packing plan (Krell et al., 2021) is built only from the histogram of chunk lengths, so its size
depends on the sequence length rather than the corpus size. It consists of *patterns*: the chunk
lengths that share a sequence, and the number of sequences packed that way. Chunks are then ranked
within each length, and a chunk's rank determines its sequence and offset.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, row_number, xxhash64

from tallyhouse.llm.batches import (
    MEBIBYTE,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    split_batches,
    to_binary_array,
)
from tallyhouse.llm.corpus import materialize_large_table, texts
from tallyhouse.llm.tokens import Encoder, broadcast_tokenizer
from tallyhouse.operators.ordered import cumulative_window
from tallyhouse.operators.skew import get_shuffle_parallelism
from tallyhouse.sources.scratch import materialize_to_parquet

SEQUENCE_LENGTH = 1_024

_CHUNK_COLUMNS = ("doc_id", "start", "length", "doc_tokens")
_SLOT_COLUMNS = ("length", "first_rank", "sequences", "first_sequence", "offset")


class PackingPattern(NamedTuple):
    """The ordered chunk ``lengths`` in a sequence, and the number of ``sequences`` that use them."""

    lengths: tuple[int, ...]
    sequences: int


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize ``doc_id, text`` rows into chunks of ``doc_id, start, length, doc_tokens, ids``.

    ``end_id`` is appended to every document, so an empty document has one token. Documents are
    split only at multiples of ``sequence_length``. ``ids`` holds little-endian unsigned integers of
    ``id_bytes`` bytes each. Every row counts as a document, including duplicates and null ids.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    chunk_batches = partial(
        _tokenize_and_chunk_batches,
        tokenizer,
        sequence_length,
        end_id,
        np.dtype(f"<u{id_bytes}"),
    )
    schema = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
    return texts(docs).mapInArrow(chunk_batches, schema)


def plan_packing_patterns(
    histogram: Mapping[int, int], sequence_length: int
) -> list[PackingPattern]:
    """Build packing patterns by assigning chunks, longest first, to the least-filled sequences."""
    if not all(0 < length <= sequence_length for length in histogram):
        raise ValueError(f"Pieces must have between 1 and {sequence_length} tokens")
    heap: list[tuple[int, PackingPattern]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if heap and heap[0][0] + length <= sequence_length:
                used_tokens, (lengths, n_sequences) = heapq.heappop(heap)
                if n_sequences > remaining:
                    heapq.heappush(
                        heap,
                        (used_tokens, PackingPattern(lengths, n_sequences - remaining)),
                    )
                chunks_per_sequence = 1
                n_sequences = min(n_sequences, remaining)
            else:
                # Fill new sequences with as many chunks as fit; otherwise a corpus of short,
                # equal-length chunks would not be packed.
                chunks_per_sequence = min(sequence_length // length, remaining)
                used_tokens = 0
                lengths = ()
                n_sequences = remaining // chunks_per_sequence
            extended_pattern = PackingPattern(
                lengths + chunks_per_sequence * (length,), n_sequences
            )
            heapq.heappush(
                heap, (used_tokens + chunks_per_sequence * length, extended_pattern)
            )
            remaining -= chunks_per_sequence * n_sequences
    return sorted((pattern for _, pattern in heap), reverse=True)


def assign_chunks_to_sequences(
    chunks: DataFrame, sequence_length: int = SEQUENCE_LENGTH, payload: str = "ids"
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each chunk from ``tokenize_into_chunks``.

    Both start at 0 and leave no gaps. ``payload`` names the column passed through with each chunk:
    its token ids, or a substitute for them. Chunks of the same length are ranked within hash
    buckets, so the most common length does not become a hot key.
    """
    spark = chunks.sparkSession
    columns = [*_CHUNK_COLUMNS, payload]
    bucket = pmod(xxhash64(*columns), lit(get_shuffle_parallelism(spark)))
    chunks = materialize_large_table(chunks.select(*columns, bucket.alias("bucket")))

    bucket_offset = F.sum("count").over(
        cumulative_window(["length"], ["bucket"])
    ) - col("count")
    buckets = materialize_to_parquet(
        chunks.groupBy("length", "bucket").count().withColumn("earlier", bucket_offset)
    )
    histogram = dict(buckets.groupBy("length").sum("count").collect())
    slots = spark.createDataFrame(
        _slots(plan_packing_patterns(histogram, sequence_length))
    )

    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "bucket").orderBy(*columns)) - 1
    )
    ranked = chunks.withColumn("place", rank_in_bucket).join(
        buckets, ["length", "bucket"]
    )
    # Safe to broadcast: each length adds at most three patterns, so the sequence length bounds the
    # number of slots.
    return (
        ranked.join(broadcast(slots), "length")
        .withColumn("nth", expr("earlier + place - first_rank"))
        .filter("nth >= 0 AND nth < sequences")
        .select(*columns, expr("first_sequence + nth AS sequence_id"), "offset")
    )


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per training sequence.

    The columns are ``sequence_id, n_tokens, doc_ids, starts, lengths, input_ids``. The three arrays
    describe the sequence's chunks in order, as needed for attention masks. ``input_ids`` is
    zero-padded to ``sequence_length``. See ``tokenize_into_chunks`` for document handling and the
    token id encoding.
    """
    chunks = tokenize_into_chunks(
        docs,
        tokenizer_path,
        sequence_length=sequence_length,
        end_id=end_id,
        id_bytes=id_bytes,
    )
    sorted_chunks_sql = (
        "sort_array(collect_list(struct(offset, doc_id, start, length, ids))) AS pieces"
    )
    concat_ids_sql = "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    return (
        assign_chunks_to_sequences(chunks, sequence_length)
        .repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(expr("sum(length) AS n_tokens"), expr(sorted_chunks_sql))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.start AS starts",
            "pieces.length AS lengths",
            f"rpad({concat_ids_sql}, {sequence_length * id_bytes:d}, X'00') AS input_ids",
        )
    )


def _tokenize_and_chunk_batches(
    tokenizer: Broadcast,
    sequence_length: int,
    end_id: int,
    id_dtype: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(*tokenizer.value)
    if max(encoder.vocabulary_size - 1, end_id) > np.iinfo(id_dtype).max:
        raise ValueError(f"The ids do not fit {id_dtype.itemsize} bytes")
    for batch in split_batches(batches, 2 * MEBIBYTE):
        ids, offsets = encoder.ids(batch["text"])
        ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        chunk_counts = -(-token_counts // sequence_length)
        row_indices = offsets_to_row_indices(sizes_to_offsets(chunk_counts))
        starts = sequence_length * concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        lengths = np.minimum(token_counts[row_indices] - starts, sequence_length)
        columns = [
            batch["doc_id"].take(row_indices),
            starts,
            lengths,
            token_counts[row_indices],
        ]
        yield pa.record_batch(
            [*columns, to_binary_array(ids, sizes_to_offsets(lengths))],
            [*_CHUNK_COLUMNS, "ids"],
        )


def _slots(patterns: list[PackingPattern]) -> pa.Table:
    """Return one row per slot in each pattern, with the range of chunk ranks assigned to it."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for lengths, n_sequences in patterns:
        offset = 0
        for length in lengths:
            slots.append(
                (length, next_rank[length], n_sequences, first_sequence, offset)
            )
            next_rank[length] += n_sequences
            offset += length
        first_sequence += n_sequences
    return pa.table(
        [*np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T],
        names=_SLOT_COLUMNS,
    )
