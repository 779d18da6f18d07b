"""Finding benchmark items in documents, verbatim or slightly changed, whole or in part."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from tallyhouse.llm.batches import (
    MEBIBYTE,
    sizes_to_offsets,
    to_code_points,
    split_batches,
)
from tallyhouse.llm.corpus import text_of, texts
from tallyhouse.llm.qgrams import GAP, QGramIndex, choose_qgram_length

Item = tuple[int | None, str]

_MATCH_COLUMNS = (
    "doc_id",
    "item_id",
    "item_start",
    "item_end",
    "edits",
    "start",
    "end",
)
_NORMALISATION_TABLE_SIZE = 0x10000
_SPACE = ord(" ")


@dataclass(frozen=True)
class ContaminationConfig:
    """What counts as a leak, in characters after folding case and runs of white space."""

    error_percent: int = 10
    """The edits allowed per hundred characters of a passage, rounded down."""
    passage_chars: int = 100
    """A longer item is sought as half-overlapping passages of about this length."""
    min_item_chars: int = 20
    """A shorter item, such as "Yes", occurs by chance and is not sought."""
    block_chars: int = 2_000_000
    """The benchmark is broadcast in blocks of this size, each costing one scan of the corpus."""

    def __post_init__(self):
        if (
            not 0 <= self.error_percent < 50
            or min(self.passage_chars, self.min_item_chars) < 2
        ):
            raise ValueError(
                "error_percent must be from 0 to 49, and lengths at least 2"
            )

    def passages(self, length: int) -> list[tuple[int, int]]:
        """The spans sought for an item of ``length``.

        Every second one tiles the item, so if the whole is within its budget, some passage is too.
        """
        if length < self.min_item_chars:
            return []
        halves = 2 * max(round(length / self.passage_chars), 1)
        cuts = [length * number // halves for number in range(halves + 1)]
        return list(zip(cuts, cuts[2:]))

    def budget(self, length: int) -> int:
        """The edits allowed in a passage of ``length``."""
        return length * self.error_percent // 100


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """``doc_id, item_id, item_start, item_end, edits, start, end`` of every leaked passage.

    Reads ``doc_id, text`` and the benchmark's ``item_id, text``. Spans are code points of the
    original texts, with the end excluded. A passage that a document holds several times is reported
    where it has the fewest edits, the first place on a tie. Repeated rows count once, and a null id
    is reported as null. The corpus is only scanned, never shuffled.
    """
    rows = texts(docs)
    context = docs.sparkSession.sparkContext
    schema = ", ".join(f"{name} BIGINT" for name in _MATCH_COLUMNS)
    scans = [
        rows.mapInArrow(
            partial(_find_benchmark_matches, context.broadcast(block), search), schema
        )
        for block in _blocks(benchmark, search.block_chars)
    ]
    grouped = reduce(DataFrame.union, scans).groupBy(*_MATCH_COLUMNS[:4])
    return grouped.agg(F.min(struct(*_MATCH_COLUMNS[4:])).alias("best")).select(
        *_MATCH_COLUMNS[:4], "best.*"
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """``doc_id, contaminated, n_items, n_passages, fewest_edits`` for every row that has an id."""
    leaks = benchmark_matches(docs, benchmark, search).groupBy("doc_id")
    leaks = leaks.agg(
        expr("count(DISTINCT struct(item_id)) AS items"),
        expr("count(*) AS passages"),
        expr("min(edits) AS fewest_edits"),
    )
    ids = texts(docs).select("doc_id").filter("doc_id IS NOT NULL")
    return ids.join(leaks, "doc_id", "left").selectExpr(
        "doc_id",
        "items IS NOT NULL AS contaminated",
        "coalesce(items, 0) AS n_items",
        "coalesce(passages, 0) AS n_passages",
        "fewest_edits",
    )


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[Item]]:
    """The items in at least one block; only a single oversized item can exceed the limit."""
    block, size = [], 0
    items = benchmark.select(col("item_id").cast("long"), text_of("text"))
    for item_id, text in items.toLocalIterator():
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text) + 1
    yield block


class _TextNormaliser:
    """Lower case, with one space for every run of white space."""

    def __init__(self):
        characters = map(chr, range(_NORMALISATION_TABLE_SIZE))
        folded = (" " if each.isspace() else each.lower()[0] for each in characters)
        self._table = np.fromiter(map(ord, folded), np.uint32)

    def __call__(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The folded text, and where each of its characters stood in the original."""
        folded = np.where(
            text < _NORMALISATION_TABLE_SIZE, self._table.take(text, mode="clip"), text
        )
        stays = folded != _SPACE
        stays[1:] = stays[1:] | stays[:-1]
        stays[:1] = True
        return folded[stays], np.flatnonzero(stays)


def _build_qgram_indexes(
    items: list[Item], search: ContaminationConfig, fold: _TextNormaliser
) -> Iterator[tuple[QGramIndex, list[pa.Array]]]:
    """An index for each gram length in use, with the item and span of each of its passages."""
    by_gram_length = defaultdict(list)
    for item_id, text in items:
        folded, places = fold(to_code_points(text.strip()))
        places += len(text) - len(text.lstrip())
        for start, end in search.passages(len(folded)):
            budget = search.budget(end - start)
            origin = (item_id, places[start], places[end - 1] + 1)
            q = choose_qgram_length(end - start, budget)
            by_gram_length[q].append((folded[start:end], budget, *origin))
    for q, entries in by_gram_length.items():
        passages, budgets, *origins = zip(*entries)
        yield QGramIndex(passages, budgets, q), [
            pa.array(each, pa.int64()) for each in origins
        ]


def _find_benchmark_matches(
    items: Broadcast, search: ContaminationConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fold = _TextNormaliser()
    indexes = list(_build_qgram_indexes(items.value, search, fold))
    # Texts are searched together, with gaps between them that no match can afford to cross.
    gap = np.full(search.budget(2 * search.passage_chars) + 1, GAP)

    def matches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """A function of its own, so that a slice's arrays are freed before the next is folded."""
        strings = batch["text"].to_pylist()
        lengths = np.array(list(map(len, strings)))
        firsts = sizes_to_offsets(lengths + len(gap))
        joined = np.concatenate(
            [part for text in strings for part in (to_code_points(text), gap)]
        )
        folded, places = fold(joined)
        for index, origins in indexes:
            for found in index.search(folded):
                start = places.take(found.start, mode="clip")
                end = places.take(found.end - 1, mode="clip") + 1
                row = np.searchsorted(firsts, (start + end) // 2, side="right") - 1
                span = [
                    np.clip(each - firsts[row], 0, lengths[row])
                    for each in (start, end)
                ]
                item = [origin.take(found.passage) for origin in origins]
                columns = [batch["doc_id"].take(row), *item, found.edits, *span]
                yield pa.record_batch(columns, names=_MATCH_COLUMNS)

    for batch in split_batches(batches, 2 * MEBIBYTE):
        yield from matches(batch)
