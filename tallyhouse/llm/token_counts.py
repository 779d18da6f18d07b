"""Token counts per section or field, computed by tokenizing each whole document once.

Tokenizing sections separately miscounts, because a token may cross a section boundary. Instead, token
character spans are joined to section spans, and an attribution rule assigns each token to exactly one
section, so a document's counts add up to what a model would see. The join runs inside the task
that tokenized the document, so tokens are never shuffled.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, lit, struct

from tallyhouse.llm.batches import (
    MEBIBYTE,
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
    split_batches,
)
from tallyhouse.llm.corpus import text_of, texts
from tallyhouse.llm.tokens import Encoder, TokenSpans, broadcast_tokenizer

ATTRIBUTION_RULES = ("majority", "first", "last")

Section = tuple[str | None, int, int]

_SECTIONS_TYPE = "ARRAY<STRUCT<name: STRING, start: BIGINT, end: BIGINT>>"
_FIRST_SENTENCE = re.compile(r".*?(?:[.!?] +|\n+|\Z)")
_LINE = re.compile(r"[^\n]*\n+|[^\n]+")


def attribute_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    sections: str | None = None,
    rule: str = "majority",
) -> DataFrame:
    """Return ``doc_id, section_no, section, start, end, tokens, crossing_tokens, doc_tokens`` per section.

    ``sections`` names an array column of ``(name, start, end)`` structs, in code points with an
    exclusive end. If omitted, ``text`` is split into a ``lead`` (first sentence) and one
    ``paragraph`` per remaining line. Text not covered by any section forms unnamed sections.

    A token that crosses a boundary is assigned to a named section if it overlaps one. Among those,
    ``rule`` picks the ``first``, the ``last`` or the one with the ``majority`` of its characters,
    with ties going to the earlier one. ``crossing_tokens`` counts the tokens assigned this way.

    Spans are clipped to the text, overlaps go to the section that starts first, and sections that
    end up empty or have a null bound are dropped. An empty text yields one unnamed section with zero
    tokens. Duplicate rows and rows with a null id are counted normally.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    extra_columns = (
        [col(sections).cast(_SECTIONS_TYPE).alias("sections")] if sections else []
    )
    return texts(docs, *extra_columns).mapInArrow(
        partial(
            _count_section_tokens,
            broadcast_tokenizer(docs.sparkSession, tokenizer_path),
            rule,
        ),
        """doc_id BIGINT, section_no BIGINT, section STRING, start BIGINT, end BIGINT,
        tokens BIGINT, crossing_tokens BIGINT, doc_tokens BIGINT""",
    )


def join_fields(
    records: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate ``fields`` with ``separator`` and return ``doc_id, text, sections``."""
    start, sections = lit(0), []
    for field in fields:
        end = start + F.length(text_of(field))
        sections.append(struct(lit(field), start, end))
        start = end + len(separator)
    return records.select(
        "doc_id",
        concat_ws(separator, *map(text_of, fields)).alias("text"),
        array(*sections).cast(_SECTIONS_TYPE).alias("sections"),
    )


def _split_lead_and_paragraphs(text: str) -> Iterator[Section]:
    lead = _FIRST_SENTENCE.match(text)
    yield "lead", *lead.span()
    for line in _LINE.finditer(text, lead.end()):
        yield "paragraph", *line.span()


def _parse_sections(sections: list[dict | None] | None) -> list[Section]:
    spans = (tuple(section.values()) for section in sections or [] if section)
    return sorted(
        (span for span in spans if None not in span[1:]), key=lambda span: span[1]
    )


def _make_sections_contiguous(
    sections: Iterable[Section], length: int
) -> list[Section]:
    """Clip overlaps and fill gaps so that the sections cover ``[0, length)`` exactly."""
    contiguous, prev_end = [], 0
    for name, start, end in sections:
        start = max(start, prev_end)
        end = min(end, length)
        if start < end:
            if prev_end < start:
                contiguous.append((None, prev_end, start))
            contiguous.append((name, start, end))
            prev_end = end
    return (
        contiguous
        if contiguous and prev_end == length
        else [*contiguous, (None, prev_end, length)]
    )


def _assign_tokens_to_sections(
    tokens: TokenSpans, offsets: np.ndarray, is_named: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section index and the indices of the tokens that cross a boundary."""
    section_indices = np.searchsorted(offsets[1:-1], tokens.start, side="right")
    crossing_tokens = np.flatnonzero(tokens.end > offsets[section_indices + 1])
    candidate_counts = (
        np.searchsorted(offsets, tokens.end[crossing_tokens])
        - section_indices[crossing_tokens]
    )

    token_indices = np.repeat(crossing_tokens, candidate_counts)
    candidates = concat_ranges(section_indices[crossing_tokens], candidate_counts)
    overlap = np.minimum(tokens.end[token_indices], offsets[candidates + 1])
    overlap -= np.maximum(tokens.start[token_indices], offsets[candidates])
    sort_key = {"majority": -overlap, "first": candidates, "last": -candidates}[rule]
    order = np.lexsort((sort_key, ~is_named[candidates], token_indices))
    section_indices[crossing_tokens] = candidates[
        order[find_run_offsets(token_indices)[:-1]]
    ]
    return section_indices, crossing_tokens


def _count_section_tokens(
    tokenizer: Broadcast, rule: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(*tokenizer.value)
    for batch in split_batches(batches, 2 * MEBIBYTE):
        doc_texts = batch["text"].to_pylist()
        if "sections" in batch.schema.names:
            raw_sections = map(_parse_sections, batch["sections"].to_pylist())
        else:
            raw_sections = map(_split_lead_and_paragraphs, doc_texts)
        sections_by_doc = [
            _make_sections_contiguous(sections, len(text))
            for sections, text in zip(raw_sections, doc_texts)
        ]
        names, starts, ends = zip(
            *(section for doc_sections in sections_by_doc for section in doc_sections)
        )
        is_named = np.array([name is not None for name in names])

        offsets = sizes_to_offsets(np.subtract(ends, starts))
        section_indices, crossing_tokens = _assign_tokens_to_sections(
            encoder.spans(batch["text"]), offsets, is_named, rule
        )
        token_counts = np.bincount(section_indices, minlength=len(names))
        section_counts = np.array(list(map(len, sections_by_doc)))
        row_indices = np.repeat(np.arange(len(batch)), section_counts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "section_no": concat_ranges(
                    np.zeros_like(section_counts), section_counts
                ),
                "section": pa.array(names, pa.string()),
                "start": pa.array(starts, pa.int64()),
                "end": pa.array(ends, pa.int64()),
                "tokens": token_counts,
                "crossing_tokens": np.bincount(
                    section_indices[crossing_tokens], minlength=len(names)
                ),
                "doc_tokens": np.add.reduceat(
                    token_counts, sizes_to_offsets(section_counts)[:-1]
                )[row_indices],
            }
        )
