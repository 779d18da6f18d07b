"""Text encoding with a pretrained tokenizer loaded from a Hugging Face ``tokenizers`` file."""

import json
import os
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    to_binary_array,
    to_ragged_bytes,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pre-tokenization regex that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to their own code point in a byte-level vocabulary. The rest map to U+0100 onwards.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Bytes that can start a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
# Merging by rank takes quadratic time, so longer words fall back to the original tokenizer.
_MAX_FAST_PATH_WORD_LENGTH = 1_000


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the ``Encoder`` constructor arguments, whose size scales with the vocabulary.

    ``path`` is a local file on the driver. It defaults to ``DEFAULT_TOKENIZER`` in the directory
    set by the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer = Tokenizer.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_json = tokenizer.to_str()
    return spark.sparkContext.broadcast(
        (tokenizer_json, _extract_merge_ranks(json.loads(tokenizer_json)))
    )


def _extract_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with merges in id order; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    is_plain_bpe = (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and (pre_tokenizer["use_regex"], pre_tokenizer["add_prefix_space"])
        == (True, False)
        and not (config["normalizer"] or config["post_processor"])
        and not any(model[option] for option in unsupported_options)
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and not any(" " in token["content"] for token in added_tokens)
    )
    if not is_plain_bpe:
        return None
    merged_ids = [model["vocab"][left + right] for left, right in model["merges"]]
    if merged_ids != list(range(256, 256 + len(merged_ids))):
        return None
    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    code_point_to_byte = dict(enumerate(remapped_bytes, start=0x100))
    return {
        token.translate(code_point_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if rank < 256 + len(merged_ids)
    }


class TokenSpans(NamedTuple):
    """Token start and end offsets, in code points of the concatenated texts."""

    start: np.ndarray
    end: np.ndarray


class Encoder:
    """Encodes whole texts to token ids without adding special tokens.

    Byte-level BPE never merges across the space before a word. For such tokenizers, a fast path
    encodes each distinct word in a batch once using merge ranks, which gives the same ids several
    times faster. Any other tokenizer is called directly on the full texts.
    """

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int] | None):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._by_rank = None
        if ranks is None:
            return
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        special_tokens = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        self._by_rank = tiktoken.Encoding(
            "ranks",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        bytes_to_id = ranks | {
            token.encode(): token_id for token, token_id in special_tokens.items()
        }
        self._token_bytes = np.zeros(self.vocabulary_size, np.int32)
        self._token_bytes[list(bytes_to_id.values())] = list(map(len, bytes_to_id))
        self._begins_word = np.ones(256, bool)
        self._begins_word[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in special_tokens)]
        ] = False

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of ``texts`` as a ragged array of ``(values, offsets)``."""
        if self._by_rank is None:
            return self._encode_directly(texts)
        data, text_offsets = to_ragged_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & self._begins_word[data[1:]]
        is_boundary[text_offsets[text_offsets > 0] - 1] = False
        is_leading_space = is_boundary.copy()
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = to_binary_array(data, word_offsets).dictionary_encode()
        distinct_words = words.dictionary
        codes = words.indices.to_numpy()
        use_fast_path = np.zeros(len(distinct_words), bool)
        use_fast_path[codes] = is_leading_space[word_offsets[:-1]] & (
            np.diff(word_offsets) <= _MAX_FAST_PATH_WORD_LENGTH
        )
        fast_ids, fast_offsets = self._encode_by_rank(
            distinct_words.filter(use_fast_path)
        )
        fallback_ids, fallback_offsets = self._encode_directly(
            distinct_words.filter(~use_fast_path)
        )

        starts, sizes = np.empty((2, len(distinct_words)), np.int64)
        starts[use_fast_path], sizes[use_fast_path] = fast_offsets[:-1], np.diff(
            fast_offsets
        )
        starts[~use_fast_path], sizes[~use_fast_path] = len(
            fast_ids
        ) + fallback_offsets[:-1], np.diff(fallback_offsets)
        ids = np.append(fast_ids, fallback_ids)[
            concat_ranges(starts[codes], sizes[codes])
        ]
        return (
            ids,
            sizes_to_offsets(sizes[codes])[np.searchsorted(word_offsets, text_offsets)],
        )

    def spans(self, texts: pa.Array) -> TokenSpans:
        """Return each token's character span. Tokens that split a character each span all of it."""
        if self._by_rank is None:
            encodings = self._tokenizer.encode_batch(
                texts.to_pylist(), add_special_tokens=False
            )
            text_offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
            shifted_spans = (
                np.array(encoding.offsets, np.int64).reshape(-1, 2) + text_offset
                for encoding, text_offset in zip(encodings, text_offsets)
            )
            return TokenSpans(*np.vstack(list(shifted_spans)).T)
        byte_offsets = sizes_to_offsets(self._token_bytes[self.ids(texts)[0]])
        cumulative_chars = np.cumsum(to_ragged_bytes(texts)[0] & 0xC0 != 0x80)
        return TokenSpans(
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
        )

    def _encode_by_rank(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``words`` in one call. Each has a leading space, so concatenating them is safe."""
        data, offsets = to_ragged_bytes(words)
        ids = self._by_rank.encode_to_numpy(
            data.tobytes().decode(), allowed_special="all"
        )
        return ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_directly(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.cast(pa.string()).to_pylist()
        ]
        return np.fromiter(
            chain.from_iterable(ids_per_text), np.uint32
        ), sizes_to_offsets(list(map(len, ids_per_text)))
