"""Text processing for toxicity scoring: tokenization, leetspeak decoding and context scoring."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import (
    EncodedWords,
    split_words,
    to_binary_array,
    to_ragged_bytes,
)
from tallyhouse.llm.logistic import sigmoid

# Digits and symbols commonly substituted for letters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
_IN_WORD_SYMBOLS = "@$*"
_PUNCTUATION_TO_SPACE = bytes(
    (
        ord(" ")
        if chr(byte) in string.punctuation and chr(byte) not in _IN_WORD_SYMBOLS
        else byte
    )
    for byte in range(256)
)

# A stem is a prefix of a longer word, followed by this marker.
STEM_MARKER = "-"
_STEM_LENGTHS = (4, 5, 6, 7)

_WINDOW_BYTES = 120
_WINDOW_WORDS = 6

# Reported-speech, second-person and negation cues in English, German, French and Spanish.
_REPORTING_WORDS = frozenset(
    """said says saying called calls calling wrote shouted yelled quoted quote reported
    word words term terms insult insults slur slurs
    sagte nannte schrieb wort beleidigung
    disait traité écrit mot insulte
    dijo llamó escribió palabra insulto""".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself u dich dein bist tu toi vous tú eres usted".split()
)
_NEGATION_WORDS = frozenset("not never nobody kein niemals jamais nunca".split())
_OPENING_QUOTE = re.compile(
    r"""(?:(?<!\S)["'“‘](?=\S|$)|[„«])(?:[^"'“”’»]|(?<=\w)['’](?=\w))*$"""
)
_CLOSING_QUOTE = re.compile(r"""(?<!\s)["'”“’](?!\w)|»""")

# Log-odds that a term is used abusively: the baseline, then the adjustment for each context cue.
_BARE = 3.0
_QUOTED = -3.5
_REPORTED = -3.5
_NEGATED = -3.5
_ADDRESSED = 1.0


class Wording(NamedTuple):
    """Lowercased, leetspeak-decoded tokens for a batch of texts, with their byte offsets."""

    words: EncodedWords
    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    widths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Wording":
        """Tokenize ``texts`` on whitespace and punctuation."""
        data, bounds = to_ragged_bytes(texts)
        cleaned = np.frombuffer(
            bytearray(data).translate(_PUNCTUATION_TO_SPACE), np.uint8
        )
        # In UTF-8, Latin-1 symbols start with byte C2 and general punctuation with E2 80.
        latin1 = np.flatnonzero(data == 0xC2)
        punct = np.flatnonzero(data == 0xE2)
        punct = punct[data[punct + 1] == 0x80]
        cleaned[np.concatenate([latin1, latin1 + 1, punct, punct + 1, punct + 2])] = (
            ord(" ")
        )
        np.maximum(cleaned, ord(" "), out=cleaned)

        after_separator = np.append(True, cleaned == ord(" "))
        after_separator[bounds] = True
        starts = np.flatnonzero(after_separator[:-1] & (cleaned != ord(" ")))
        raw_words = split_words(to_binary_array(cleaned, bounds).cast(pa.string()))
        normalized = _decode_leetspeak(raw_words.distinct).dictionary_encode()
        words = EncodedWords(
            normalized.dictionary,
            normalized.indices.to_numpy()[raw_words.codes],
            raw_words.bounds,
        )
        widths = pc.binary_length(raw_words.distinct).to_numpy()[raw_words.codes]
        return cls(words, data, bounds, starts, widths)

    def abusiveness(self, row: int, word_index: int) -> float:
        """Return the ``context_score`` of the word at batch-wide ``word_index`` in text ``row``."""
        start = self.starts[word_index]
        end = start + self.widths[word_index]
        before = self.data[max(start - _WINDOW_BYTES, self.byte_bounds[row]) : start]
        after = self.data[end : min(end + _WINDOW_BYTES, self.byte_bounds[row + 1])]
        return context_score(
            *(side.tobytes().decode(errors="ignore") for side in (before, after))
        )


def iter_word_variants(words: pa.Array) -> Iterator[pa.DictionaryArray]:
    """Yield the distinct ``words``, then their stems at each length (empty if too short)."""
    yield pa.DictionaryArray.from_arrays(np.arange(len(words), dtype=np.int32), words)
    lengths = pc.utf8_length(words)
    for length in _STEM_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(words, 0, length)
        stems = pc.binary_join_element_wise(prefixes, STEM_MARKER, "")
        yield pc.if_else(pc.greater(lengths, length), stems, "").dictionary_encode()


def context_score(before: str, after: str) -> float:
    """Estimate from its context the probability that a term is abusive, not quoted or mentioned."""
    left = before.rpartition("\n")[2]
    right = after.partition("\n")[0]
    preceding_words = re.findall(r"\w+", left.lower())[-_WINDOW_WORDS:]
    window = preceding_words + re.findall(r"\w+", right.lower())[:_WINDOW_WORDS]
    opening_quote = _OPENING_QUOTE.search(left)
    is_quoted = left.startswith(">") or bool(
        opening_quote and _CLOSING_QUOTE.search(right)
    )
    if is_quoted and opening_quote:
        window += re.findall(r"\w+", left[: opening_quote.start()].lower())[
            -_WINDOW_WORDS:
        ]
    is_negated = not _NEGATION_WORDS.isdisjoint(preceding_words[-2:])
    return sigmoid(
        _BARE
        + _QUOTED * is_quoted
        + _REPORTED * (not _REPORTING_WORDS.isdisjoint(window))
        + _NEGATED * is_negated
        + _ADDRESSED
        * (not (is_quoted or is_negated or _SECOND_PERSON_WORDS.isdisjoint(window)))
    )


def _decode_leetspeak(words: pa.Array) -> pa.Array:
    words = pc.ascii_ltrim(pc.ascii_rtrim(pc.utf8_lower(words), _IN_WORD_SYMBOLS), "@*")
    needs_decoding = pc.invert(
        pc.or_(pc.utf8_is_alpha(words), pc.ascii_is_decimal(words))
    )
    decoded = words.filter(needs_decoding)
    for symbol, letter in _LEETSPEAK_MAP.items():
        decoded = pc.replace_substring(decoded, symbol, letter)
    return pc.replace_with_mask(words, needs_decoding, decoded)
