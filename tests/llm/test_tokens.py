"""Tests for tokenization and per-section token counts."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.token_counts import ATTRIBUTION_RULES, attribute_tokens, join_fields
from tallyhouse.llm.tokens import DEFAULT_TOKENIZER, Encoder, broadcast_tokenizer
from tests.llm.samples import query_corpus, documents, generate_text
from tests.support import assert_rows_equal, make_df

SECTIONED_DOCS_SCHEMA = "doc_id BIGINT, text STRING, parts ARRAY<STRUCT<name: STRING, start: INT, end: INT>>"
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    "　",
    "\x1f",
    "'s",
    "word",
    "12",
    "!",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
    "".join
)


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request, spark) -> tuple[Encoder, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return Encoder(*broadcast_tokenizer(spark, path).value), Tokenizer.from_file(path)


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_ids_and_spans_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    encodings = [tokenizer.encode(text, add_special_tokens=False) for text in texts]
    ids, bounds = encoder.ids(pa.array(texts))
    assert list(map(list, np.split(ids, bounds[1:-1]))) == [
        enc.ids for enc in encodings
    ]

    text_offsets = np.cumsum([0, *map(len, texts)])
    spans = [
        (base + start, base + end)
        for base, enc in zip(text_offsets, encodings)
        for start, end in enc.offsets
    ]
    assert list(zip(*encoder.spans(pa.array(texts)))) == spans


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attribution_matches_brute_force(spark, tokenizer, rule):
    rng = np.random.default_rng(0)
    rows = []
    expected = Counter()
    for doc_id in range(30):
        text = generate_text(doc_id, 15) + " international 日本語 🙂"
        boundaries = np.sort(rng.choice(len(text) + 1, 25, replace=False)).tolist()
        sections = [
            (f"s{a}", a, b)
            for a, b in zip(boundaries, boundaries[1:])
            if rng.random() < 0.8
        ]
        rows.append((doc_id, text, sections))
        for start, end in tokenizer.encode(text).offsets:
            overlaps = {name: min(end, b) - max(start, a) for name, a, b in sections}
            overlapping = [
                name for name, overlap in overlaps.items() if overlap > 0
            ] or [None]
            majority_section = max(overlapping, key=overlaps.get)
            section = {
                "first": overlapping[0],
                "last": overlapping[-1],
                "majority": majority_section,
            }[rule]
            expected[doc_id, section] += 1

    counts_df = attribute_tokens(
        make_df(spark, SECTIONED_DOCS_SCHEMA, rows), sections="parts", rule=rule
    )
    totals_df = (
        counts_df.filter("tokens > 0").groupBy("doc_id", "section").sum("tokens")
    )
    assert_rows_equal(totals_df, [(*key, count) for key, count in expected.items()])


def test_token_spanning_two_fields_is_counted_once(spark):
    rows = [(1, "inter", "national"), (2, None, "x")]
    records_df = make_df(spark, "doc_id BIGINT, a STRING, b STRING", rows)
    counts_df = attribute_tokens(
        join_fields(records_df, ["a", "b"], ""), sections="sections"
    )
    assert_rows_equal(
        counts_df,
        [
            (1, 0, "a", 0, 5, 0, 0, 1),
            (1, 1, "b", 5, 13, 1, 1, 1),
            (2, 0, "b", 0, 1, 1, 0, 1),
        ],
    )


def test_handles_out_of_range_overlapping_and_null_spans(spark):
    sections = [
        ("late", 3, 99),
        ("early", -5, 7),
        ("inside", 1, 2),
        ("open", None, 4),
        None,
    ]
    rows = [(1, "one two three", sections), (2, "one", None)]
    counts_df = attribute_tokens(
        make_df(spark, SECTIONED_DOCS_SCHEMA, rows), sections="parts"
    )
    assert_rows_equal(
        counts_df.select("doc_id", "section", "start", "end", "tokens"),
        [(1, "early", 0, 7, 2), (1, "late", 7, 13, 1), (2, None, 0, 3, 1)],
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "Yes. No\nMaybe"),
        (3, "a"),
        (3, "a"),
        (4, " the" * 500_000),
    ]
    assert_rows_equal(
        attribute_tokens(documents(spark, rows)).select("doc_id", "section", "tokens"),
        [(1, None, 0), (2, None, 0), (None, "lead", 2), (None, "paragraph", 2)]
        + [
            (None, "paragraph", 1),
            (3, "lead", 1),
            (3, "lead", 1),
            (4, "lead", 500_000),
        ],
    )
    assert attribute_tokens(documents(spark, [])).isEmpty()


def test_query_section_counts_sum_to_document_totals(spark, data, tokenizer):
    rows = query_corpus(data, "SELECT doc_id, text FROM documents")
    totals_df = (
        queries.section_token_counts(spark, data)
        .groupBy("doc_id", "doc_tokens")
        .sum("tokens")
    )
    assert_rows_equal(
        totals_df,
        [(doc_id, *[len(tokenizer.encode(text))] * 2) for doc_id, text in rows],
    )
