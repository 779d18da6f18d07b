"""Feature extraction for the two document views used by the quality classifiers.

The *content* view covers character-class frequencies, word frequencies and word repetition. The
*metadata* view covers what a crawler records about a page without parsing it: source, language,
length, line count and compressed size.

Repetition grows with text length. Repetition and compression are therefore measured over fixed-size
windows, so that a model trained on web pages does not misclassify a book as spam.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.llm.batches import (
    MEBIBYTE,
    offsets_to_row_indices,
    split_batches,
    split_words,
    to_binary_array,
    to_ragged_bytes,
)
from tallyhouse.llm.corpus import text_of

# Unlisted bytes (control codes and bytes of non-ASCII characters) fall into class 0.
_BYTE_CLASSES = ("", string.ascii_lowercase, string.ascii_uppercase, string.digits)
_BYTE_CLASSES += (string.whitespace, *string.punctuation)
_WORD_BUCKETS = 64
_SOURCE_BUCKETS = 32
_LANGUAGE_BUCKETS = 8
_LENGTH_BUCKETS = 16
_WINDOW_WORDS = 32
_WINDOW_BYTES = 512
_INPUT_COLUMNS = ["text", "source", "lang", "length"]

# The number of features in each view.
VIEW_DIMENSIONS = {
    "content": len(_BYTE_CLASSES) + _WORD_BUCKETS + 3,
    "metadata": _SOURCE_BUCKETS + _LANGUAGE_BUCKETS + _LENGTH_BUCKETS + 4,
}


def build_feature_views(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, is_blank, content, metadata``, with each view packed as a float16 vector."""
    schema = "doc_id BIGINT, is_blank BOOLEAN, content BINARY, metadata BINARY"
    return docs.select(col("doc_id").cast("long"), *view_input_columns()).mapInArrow(
        describe, schema
    )


def view_input_columns() -> list[Column]:
    """Return the input columns that ``describe`` needs to compute the feature views."""
    return [
        text_of("text"),
        expr(f"pmod(xxhash64(source), {_SOURCE_BUCKETS}) AS source"),
        expr(f"pmod(xxhash64(lang), {_LANGUAGE_BUCKETS}) AS lang"),
        expr(
            f"least(int(log2(greatest(n_chars, 1))), {_LENGTH_BUCKETS - 1}) AS length"
        ),
    ]


def unpack(rows: pa.RecordBatch | pa.Table, view: str) -> np.ndarray:
    """Decode the packed ``view`` column of ``rows`` into a feature matrix."""
    values = np.frombuffer(b"".join(rows[view].to_pylist()), np.float16)
    return values.reshape(-1, VIEW_DIMENSIONS[view]).astype(float)


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the ``view_input_columns`` with ``is_blank`` and the views, preserving row order."""
    for batch in split_batches(batches, MEBIBYTE):
        yield (
            batch.drop_columns(_INPUT_COLUMNS)
            .append_column(
                "is_blank", pc.equal(pc.utf8_ltrim_whitespace(batch["text"]), "")
            )
            .append_column(
                "content", _pack_float16(_extract_content_features(batch["text"]))
            )
            .append_column("metadata", _pack_float16(_metadata(batch)))
        )


def _pack_float16(matrix: np.ndarray) -> pa.Array:
    num_rows, num_columns = matrix.shape
    return to_binary_array(
        matrix.astype(np.float16).ravel(), num_columns * np.arange(num_rows + 1)
    )


def _extract_content_features(text: pa.Array) -> np.ndarray:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASSES):
        byte_to_class[list(chars.encode())] = class_id
    data, offsets = to_ragged_bytes(text)
    byte_class_freqs = _relative_frequencies(
        byte_to_class[data], offsets, len(_BYTE_CLASSES)
    )

    words = split_words(pc.ascii_lower(text))
    buckets = (words.hashes() % np.uint64(_WORD_BUCKETS)).astype(np.int64)
    word_freqs = _relative_frequencies(buckets, words.bounds, _WORD_BUCKETS)

    row_indices = offsets_to_row_indices(words.bounds)
    word_counts = np.maximum(np.diff(words.bounds), 1)

    def compute_repeat_rate(keys: np.ndarray) -> np.ndarray:
        return (
            np.bincount(row_indices[1:][keys[1:] == keys[:-1]], minlength=len(text))
            / word_counts
        )

    positions = np.arange(len(row_indices))
    window_starts = positions - (positions - words.bounds[row_indices]) % _WINDOW_WORDS
    keys = window_starts * len(words.distinct) + words.codes
    adjacent_repeat_rate = compute_repeat_rate(keys)
    window_repeat_rate = compute_repeat_rate(np.sort(keys))
    return np.column_stack(
        [
            np.sqrt(byte_class_freqs),
            word_freqs,
            adjacent_repeat_rate,
            np.sqrt(adjacent_repeat_rate),
            window_repeat_rate,
        ]
    )


def _relative_frequencies(
    categories: np.ndarray, offsets: np.ndarray, num_categories: int
) -> np.ndarray:
    counts = np.bincount(
        offsets_to_row_indices(offsets) * num_categories + categories,
        minlength=(len(offsets) - 1) * num_categories,
    )
    return counts.reshape(-1, num_categories) / np.maximum(np.diff(offsets), 1)[:, None]


def _metadata(batch: pa.RecordBatch) -> np.ndarray:
    codec = pa.Codec("lz4_raw")

    def compressed_size(text: pa.StringScalar) -> int:
        data = memoryview(text.as_buffer())
        windows = (
            data[start : start + _WINDOW_BYTES]
            for start in range(0, len(data), _WINDOW_BYTES)
        )
        return sum(len(codec.compress(window)) for window in windows)

    byte_counts = pc.binary_length(batch["text"]).to_numpy() + 1
    line_counts = pc.count_substring(batch["text"], "\n").to_numpy() + 1
    compression_ratio = (
        np.fromiter(map(compressed_size, batch["text"]), float) / byte_counts
    )
    return np.column_stack(
        [
            np.eye(_SOURCE_BUCKETS)[batch["source"].to_numpy()],
            np.eye(_LANGUAGE_BUCKETS)[batch["lang"].to_numpy()],
            np.eye(_LENGTH_BUCKETS)[batch["length"].to_numpy()],
            np.minimum(np.log10(line_counts), 2),
            np.minimum(np.log10(byte_counts / line_counts), 3),
            compression_ratio,
            compression_ratio**2,
        ]
    )
