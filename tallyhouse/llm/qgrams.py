"""Approximate search for short passages: a q-gram filter, then banded alignment.

By the q-gram lemma (Jokinen and Ukkonen, 1991), text within k edits of a passage of m characters
shares at least m + 1 - q(k + 1) of its q-grams. Those lie on at most k + 1 neighbouring diagonals
(text position minus passage position), so they are counted in overlapping bands of diagonals
(Rasmussen, Stoye and Myers, 2006). Only a band that reaches this threshold can contain a match.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.batches import sizes_to_offsets, concat_ranges

# Sentinel for separating texts; it is not a valid code point.
GAP = np.uint32(0xFFFFFFFF)

_MAX_GRAM_LENGTH = 8
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# These limits bound a search's memory usage, however long or repetitive the text is.
_SCAN_CHARACTERS = 2**17
_MAX_HITS_PER_SCAN = 2**21
_ALIGNMENT_BATCH_SIZE = 2_048


class Matches(NamedTuple):
    """Matches in a text, as parallel arrays of passage index, ``[start, end)`` and edit distance."""

    passage: np.ndarray
    start: np.ndarray
    end: np.ndarray
    edits: np.ndarray


def choose_qgram_length(length: int, max_edits: int) -> int:
    """Return the largest q whose q-gram lemma threshold exceeds a tenth of the passage length."""
    return max(min((length - length // 10) // (max_edits + 1), _MAX_GRAM_LENGTH), 1)


class QGramIndex:
    """Inverted index of hashed passage q-grams. Collisions only add hits, so no match is missed."""

    def __init__(self, passages: Sequence[np.ndarray], budgets: Sequence[int], q: int):
        self._q = q
        self._budgets = np.array(budgets)
        self._lengths = np.array([len(passage) for passage in passages])
        self._needed = self._lengths + 1 - q * (self._budgets + 1)
        self._characters = np.concatenate(passages)
        self._origins = sizes_to_offsets(self._lengths)[:-1]
        # Bands overlap: each spans two adjacent strips of diagonals, so each strip is in two bands.
        self._strip = max(int(self._budgets.max()), 1)
        self._reach = int(self._lengths.max()) + self._strip

        qgram_counts = self._lengths - q + 1
        self._bits = min(int(qgram_counts.sum()).bit_length() + 5, 24)
        positions = concat_ranges(self._origins, qgram_counts)
        slots = self._slots(self._characters)[positions]
        order = np.argsort(slots)
        self._passage = np.repeat(np.arange(len(passages)), qgram_counts)[order]
        self._offset = positions[order] - self._origins[self._passage]
        used_slots, counts = np.unique(slots, return_counts=True)
        self._postings = sizes_to_offsets(counts)
        self._is_used = np.zeros(2**self._bits, bool)
        self._is_used[used_slots] = True
        self._list_of = np.zeros(2**self._bits, np.int32)
        self._list_of[used_slots] = np.arange(len(used_slots))

    def search(self, text: np.ndarray) -> Iterator[Matches]:
        """Yield the best match, if any, in each band. Overlapping bands may yield duplicates."""
        bands = np.hstack(
            [np.empty((2, 0), np.int64), *self._filter(text, 0, len(text))]
        )
        for batch_start in range(0, bands.shape[1], _ALIGNMENT_BATCH_SIZE):
            yield self._align(
                text, *bands[:, batch_start : batch_start + _ALIGNMENT_BATCH_SIZE]
            )

    def _slots(self, text: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(text) - self._q + 1, 0), np.uint32)
        for shift in range(self._q):
            hashes += text[shift : shift + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return hashes >> np.uint32(32 - self._bits)

    def _filter(self, text: np.ndarray, start: int, end: int) -> Iterator[np.ndarray]:
        """Yield the passage and first diagonal of each candidate band in ``text[start:end]``."""
        can_split = end - start > 4 * self._reach
        if end - start <= _SCAN_CHARACTERS or not can_split:
            slots = self._slots(text[start:end])
            positions = np.flatnonzero(self._is_used.take(slots))
            posting_list_ids = self._list_of.take(slots[positions])
            posting_starts = self._postings.take(posting_list_ids)
            hit_counts = self._postings.take(posting_list_ids + 1) - posting_starts
            if hit_counts.sum() <= _MAX_HITS_PER_SCAN or not can_split:
                yield self._full_bands(
                    np.repeat(start + positions, hit_counts),
                    concat_ranges(posting_starts, hit_counts),
                )
                return
        middle = (start + end) // 2
        yield from self._filter(text, start, middle + self._reach)
        yield from self._filter(text, middle, end)

    def _full_bands(self, positions: np.ndarray, hits: np.ndarray) -> np.ndarray:
        strips = (positions - self._offset[hits] + self._reach) // self._strip
        keys = np.sort(self._passage[hits] << 32 | strips)
        # Hits are sorted, so n consecutive hits share a band if the last is at most one strip past the first.
        min_lookahead = self._needed.min() - 1
        first_hits = np.flatnonzero(
            keys[min_lookahead:] - keys[: max(len(keys) - min_lookahead, 0)] <= 1
        )
        last_hits = first_hits + self._needed[keys[first_hits] >> 32] - 1
        meets_threshold = (last_hits < len(keys)) & (
            keys.take(last_hits, mode="clip") - keys[first_hits] <= 1
        )
        passage_ids, strips = np.divmod(
            np.unique(keys[first_hits[meets_threshold]]), 2**32
        )
        return np.array([passage_ids, strips * self._strip - self._reach])

    def _align(
        self, text: np.ndarray, passage_ids: np.ndarray, diagonals: np.ndarray
    ) -> Matches:
        """Run semi-global alignment (free start and end in the text), vectorised across bands.

        Each band is widened by the edit budget on both sides. A DP cell packs the edit distance and
        the band offset at which its path started as ``edits * width + start_offset``.
        """
        width = 4 * self._strip
        band_offsets = np.arange(width)
        base_positions = (diagonals - self._strip)[:, None] + band_offsets
        lengths = self._lengths[passage_ids]
        costs = np.tile(band_offsets, (len(passage_ids), 1))
        for row in range(lengths.max()):
            passage_chars = self._characters.take(
                self._origins[passage_ids] + row, mode="clip"
            )
            positions = base_positions + row
            is_mismatch = text.take(positions, mode="clip") != passage_chars[:, None]
            next_costs = costs + width * (
                is_mismatch | (positions < 0) | (positions >= len(text))
            )
            next_costs[:, :-1] = np.minimum(next_costs[:, :-1], costs[:, 1:] + width)
            next_costs = (
                np.minimum.accumulate(next_costs - width * band_offsets, axis=1)
                + width * band_offsets
            )
            costs = np.where((row < lengths)[:, None], next_costs, costs)
        edits, start_offsets = np.divmod(costs.min(axis=1), width)
        starts = base_positions[:, 0] + start_offsets
        ends = base_positions[:, 0] + costs.argmin(axis=1) + lengths
        is_match = edits <= self._budgets[passage_ids]
        return Matches(
            passage_ids[is_match], starts[is_match], ends[is_match], edits[is_match]
        )
