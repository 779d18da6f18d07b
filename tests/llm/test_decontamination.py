"""Tests for benchmark decontamination, using synthetic items and corrupted copies of them."""

from random import Random

import numpy as np
import pytest

from tallyhouse.llm import qgrams, queries
from tallyhouse.llm.batches import to_code_points
from tallyhouse.llm.decontamination import (
    ContaminationConfig,
    benchmark_matches,
    flag_contamination,
)
from tallyhouse.llm.qgrams import QGramIndex, choose_qgram_length
from tests.llm.samples import query_corpus, documents, generate_text
from tests.support import assert_rows_equal, make_df, collect_rows

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
QUESTION = "Which river flows through the old town of Kalomi, and into which sea?"


def fewest_edits(passage: str, text: str) -> int:
    """Return the minimum edit distance to any substring of ``text``, using the full DP table."""
    code_points = to_code_points(text)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for passage_char in to_code_points(passage):
        row = np.append(
            row[0] + 1,
            np.minimum(row[1:] + 1, row[:-1] + (code_points != passage_char)),
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def corrupt_text(text: str, num_edits: int, rng: Random) -> str:
    for _ in range(num_edits):
        pos, (num_deleted, inserted) = rng.randrange(len(text)), rng.choice(
            [(1, "#"), (1, ""), (0, "#")]
        )
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


@pytest.mark.parametrize("percent", [0, 10, 25])
def test_qgram_search_has_no_false_negatives_and_aligns_exactly(monkeypatch, percent):
    monkeypatch.setattr(qgrams, "_SCAN_CHARACTERS", 1)
    rng, outcomes = Random(percent), set()
    for trial in range(400):
        passage = generate_text(trial, 40)[: rng.randint(20, 140)]
        max_edits = len(passage) * percent // 100
        context = (
            generate_text(1_000 * n + trial, rng.choice([0, 150])) for n in (1, 2)
        )
        text = corrupt_text(passage, max(max_edits + rng.randint(-2, 3), 0), rng).join(
            context
        )
        index = QGramIndex(
            [to_code_points(passage)],
            [max_edits],
            choose_qgram_length(len(passage), max_edits),
        )
        matches = [
            match
            for batch in index.search(to_code_points(text))
            for match in zip(*batch)
        ]

        min_edits = fewest_edits(passage, text)
        expected = min_edits if min_edits <= max_edits else None
        assert min((edits for *_, edits in matches), default=None) == expected
        assert all(
            fewest_edits(passage, text[max(start, 0) : end]) <= edits
            for _, start, end, edits in matches
        )
        outcomes.add(bool(matches))
    assert outcomes == {True, False}


def test_query_flags_documents_containing_benchmark_items(spark, data):
    expected = query_corpus(
        data,
        """SELECT doc_id, EXISTS (FROM benchmark b WHERE contains(lower(d.text), lower(b.text)))
           FROM documents d""",
    )
    flagged_df = queries.benchmark_contamination(spark, data)
    assert_rows_equal(flagged_df.select("doc_id", "contaminated"), expected)


def test_match_offsets_refer_to_unnormalized_text(spark):
    variant = QUESTION.upper().replace(" ", " \n ").replace("OLD", "ODD")
    docs_df = documents(
        spark, [(0, generate_text(0)), (1, f"🙂   İ {variant} and so on")]
    )
    matches_df = benchmark_matches(
        docs_df, make_df(spark, BENCHMARK_SCHEMA, [(7, f"  {QUESTION} ")])
    )
    assert_rows_equal(
        matches_df, [(1, 7, 2, 2 + len(QUESTION), 1, 6, 6 + len(variant))]
    )


@pytest.mark.parametrize("block_chars", [1, 1_000_000])
def test_handles_edge_case_rows(spark, block_chars):
    long_item = generate_text(1, 300)
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, long_item),
        (3, None),
        (4, "Yes"),
        (5, "ab" * 30),
    ]
    expected = {
        (1, None): 0,
        (2, "Yes"): 0,
        (3, generate_text(3) + QUESTION[:35]): 0,
        (4, QUESTION[35:] + generate_text(4)): 0,
        (5, f"{generate_text(5, 200_000)} {QUESTION}"): 1,
        (6, f"{generate_text(6)} {long_item[500:700]} {generate_text(7)}"): 1,
        (
            7,
            f"{corrupt_text(long_item, len(long_item) // 10, Random(0))} {QUESTION} {QUESTION}",
        ): 2,
        (8, "ab" * 20_000): 1,
    }
    docs_df = documents(spark, [*expected, (None, QUESTION), (2, "Yes")])
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, items)
    flagged_df = flag_contamination(
        docs_df, benchmark_df, ContaminationConfig(block_chars=block_chars)
    )
    assert_rows_equal(
        collect_rows(flagged_df, "doc_id", "n_items"),
        [(2, 0), *((doc_id, count) for (doc_id, _), count in expected.items())],
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, QUESTION)]), ([(1, QUESTION)], [])]
)
def test_returns_no_matches_when_either_table_is_empty(spark, rows, items):
    assert benchmark_matches(
        documents(spark, rows), make_df(spark, BENCHMARK_SCHEMA, items)
    ).isEmpty()
