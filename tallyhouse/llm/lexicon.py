"""Fuzzy-match words against a lexicon using a Levenshtein automaton intersected with a trie.

Each state is the set of trie nodes reachable from the input so far, each with its minimum edit
distance (Schulz and Mihov, 2002). DFA states are built lazily, when a word first needs them, and
all words in a batch advance through the transition table in vectorized steps.
"""

from collections.abc import Sequence

import numpy as np

from tallyhouse.llm.batches import sizes_to_offsets, to_code_points

NO_TERM = -1

# (trie node, edit distance so far, letter required to complete a pending transposition)
_Position = tuple[int, int, int]

_DEAD, _START = 0, 1
_UNKNOWN = -1
_NO_LETTER = 0
# Reset the transition table once it exceeds this many cells, to bound memory usage.
_MAX_CELLS = 2**24


class FuzzyLexicon:
    """Finds the closest term to a word, subject to each term's maximum edit distance.

    An edit is an insertion, deletion, substitution or transposition of adjacent letters. Ties go to
    the term listed first.
    """

    def __init__(self, terms: Sequence[str], budgets: Sequence[int]):
        alphabet = sorted(set("".join(terms)))
        self._letters = np.full(0x110000, _NO_LETTER, np.int32)
        self._letters[[ord(letter) for letter in alphabet]] = np.arange(
            1, len(alphabet) + 1
        )
        self._width = len(alphabet) + 1
        self._budgets = budgets
        self._children: list[dict[int, int]] = [{}]
        self._allowance = [max(budgets, default=0)]
        self._term_at: dict[int, int] = {}
        for term_id, (term, max_edits) in enumerate(zip(terms, budgets)):
            self._term_at.setdefault(self._insert(term, max_edits), term_id)
        self._reset()

    def match(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the matched term index (or ``NO_TERM``) and the edit distance for each word."""
        if self._table.size > _MAX_CELLS:
            self._reset()
        letters = self._letters[to_code_points("".join(words))]
        offsets = sizes_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        states = np.full(len(words), _START)
        active = np.flatnonzero(np.diff(offsets))
        cursors = offsets[active]
        while len(active):
            states[active] = next_states = self._advance(
                states[active], letters[cursors]
            )
            still_active = (next_states != _DEAD) & (cursors + 1 < offsets[active + 1])
            active = active[still_active]
            cursors = cursors[still_active] + 1
        edits, term_ids = np.array(self._verdicts)[states].T
        return term_ids, edits

    def _insert(self, term: str, max_edits: int) -> int:
        node = 0
        for letter in self._letters[to_code_points(term)].tolist():
            node = self._children[node].setdefault(letter, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._allowance.append(0)
            self._allowance[node] = max(self._allowance[node], max_edits)
        return node

    def _reset(self) -> None:
        self._numbers: dict[frozenset[_Position], int] = {}
        self._states: list[frozenset[_Position]] = []
        self._verdicts: list[tuple[int, int]] = []
        self._table = np.full((64, self._width), _UNKNOWN, np.int32)
        self._number(frozenset())
        self._number(self._closed([(0, 0, _NO_LETTER)]))

    def _advance(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        cells = states * self._width + letters
        for cell in np.unique(cells[self._table.take(cells) == _UNKNOWN]).tolist():
            state, letter = divmod(cell, self._width)
            next_state = self._number(self._step(self._states[state], letter))
            self._table[state, letter] = next_state
        return self._table.take(cells)

    def _number(self, state: frozenset[_Position]) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            candidates = (
                (edits, self._term_at[node])
                for node, edits, pending_letter in state
                if node in self._term_at and pending_letter == _NO_LETTER
            )
            matches = (
                (edits, term_id)
                for edits, term_id in candidates
                if edits <= self._budgets[term_id]
            )
            self._verdicts.append(min(matches, default=(0, NO_TERM)))
            if len(self._states) > len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _UNKNOWN)]
                )
        return self._numbers[state]

    def _step(self, state: frozenset[_Position], letter: int) -> frozenset[_Position]:
        positions = []
        for node, edits, pending_letter in state:
            if pending_letter != _NO_LETTER:
                if letter == pending_letter:
                    positions.append((node, edits, _NO_LETTER))
                continue
            children = self._children[node]
            if letter in children:
                positions.append((children[letter], edits, _NO_LETTER))
            if edits < self._allowance[node]:
                positions.append((node, edits + 1, _NO_LETTER))
                for expected, child in children.items():
                    positions.append((child, edits + 1, _NO_LETTER))
                    if letter in self._children[child]:
                        positions.append(
                            (self._children[child][letter], edits + 1, expected)
                        )
        return self._closed(positions)

    def _closed(self, positions: list[_Position]) -> frozenset[_Position]:
        """Return the epsilon closure over deletions, keeping the minimum edits per position."""
        min_edits: dict[tuple[int, int], int] = {}
        while positions:
            node, edits, pending_letter = positions.pop()
            if edits < min_edits.get((node, pending_letter), self._allowance[node] + 1):
                min_edits[node, pending_letter] = edits
                if pending_letter == _NO_LETTER and edits < self._allowance[node]:
                    children = self._children[node].values()
                    positions += [
                        (child, edits + 1, pending_letter) for child in children
                    ]
        return frozenset(
            (node, edits, pending_letter)
            for (node, pending_letter), edits in min_edits.items()
        )
