"""Tests for toxicity scoring. The abusive and misspelled sentences are synthetic."""

import zlib
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.lexicon import NO_TERM, FuzzyLexicon
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.samples import query_corpus, documents, generate_text
from tests.support import assert_rows_equal, make_df, collect_rows

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
TOXIC_TEXTS = [
    "You are an idiot.",
    "what an 1d10t",
    "Shut up, idoit!",
    "you st*pid m0ron",
    "STUPID!! LOSER$$$",
    "He said nothing.\nIdiot—go away",
    'I read "Hamlet", you moron, and "Macbeth" too',
    "It's you who's the idiot, isn't it",
]
NON_TOXIC_MENTIONS = [
    'She said "you are an idiot" and left.',
    "The word idiot comes from Greek.",
    "Il a écrit « quel connard » hier.",
    "> you stupid moron\nPlease stay polite.",
    "You are not stupid.",
]


@cache
def distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    costs = [
        distance(a[1:], b) + 1,
        distance(a, b[1:]) + 1,
        distance(a[1:], b[1:]) + (a[0] != b[0]),
    ]
    if len(a) > 1 and a[:2] == b[:2][::-1]:
        costs.append(distance(a[2:], b[2:]) + 1)
    return min(costs)


@pytest.fixture(scope="module")
def untrained(spark):
    return train_toxicity(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))


@given(
    budgets=st.dictionaries(st.text("abé", min_size=1, max_size=6), st.integers(0, 2)),
    words=st.lists(st.text("abéz", max_size=7), max_size=30),
)
def test_fuzzy_lexicon_matches_brute_force(budgets, words):
    term_ids, edits = FuzzyLexicon(list(budgets), list(budgets.values())).match(words)
    for word, *actual in zip(words, edits, term_ids):
        distances = [
            (distance(word, term), max_edits) for term, max_edits in budgets.items()
        ]
        candidates = [
            (dist, term_id)
            for term_id, (dist, max_edits) in enumerate(distances)
            if dist <= max_edits
        ]
        assert tuple(actual) == min(candidates, default=(0, NO_TERM))


def test_flags_misspelled_abuse_but_not_quotations(spark, untrained):
    scored_df = score_toxicity(
        documents(spark, enumerate(TOXIC_TEXTS + NON_TOXIC_MENTIONS)), untrained
    )
    predictions_df = scored_df.selectExpr(
        "doc_id", "score >= 0.7", "size(abusive_words) > 0", "size(quoted_words) = 0"
    )
    assert_rows_equal(
        predictions_df,
        [
            (n, *[n < len(TOXIC_TEXTS)] * 3)
            for n in range(len(TOXIC_TEXTS + NON_TOXIC_MENTIONS))
        ],
    )


def test_training_learns_new_terms_and_benign_near_matches(spark):
    rows = [
        (n, f"{generate_text(n)} {'closer' if n % 10 else 'grumblewort'}")
        for n in range(300)
    ]
    rows += [
        (1_000 + n, f"{generate_text(0)} grumblewort bystander") for n in range(20)
    ]
    labels = [(n, int("grumblewort" in text)) for n, text in rows] + [
        (None, 1),
        (1, None),
        (2, 1),
    ]
    model = train_toxicity(
        documents(spark, rows + rows[:5]), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert {"grumblewort", "grumble-"} <= set(
        model.learned
    ) and "bystander" not in model.learned

    test_words = [
        "grumblewort",
        "GRUMBL3WORT",
        "grumblewortish",
        "l0ser",
        "closer",
        "bystander",
    ]
    test_df = documents(
        spark,
        [(n, f"{generate_text(500)} {word}") for n, word in enumerate(test_words)],
    )
    predictions_df = score_toxicity(test_df, model).selectExpr("doc_id", "score >= 0.7")
    assert_rows_equal(predictions_df, enumerate([True, True, True, True, False, False]))


def test_handles_edge_case_rows(spark, untrained):
    rows = [
        (1, None),
        (2, ""),
        (3, "*** $$$ 1000"),
        (None, "idiot"),
        (4, "moron"),
        (4, "moron"),
    ]
    rows += [
        (5, generate_text(0, 300_000) + " idiot"),
        (6, "idiot" * 200_000),
        (7, "\x00idiot\x1f"),
    ]
    scored_df = score_toxicity(documents(spark, rows), untrained).filter(
        "score BETWEEN 0 AND 1"
    )
    assert_rows_equal(
        scored_df.selectExpr("doc_id", "score >= 0.7"),
        [(doc_id, doc_id in (None, 4, 5, 7)) for doc_id, _ in rows],
    )
    assert score_toxicity(documents(spark, []), untrained).isEmpty()


def test_query_precision_and_recall_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dict(query_corpus(data_dir, "SELECT doc_id, toxic FROM labels"))
    scored_rows = collect_rows(
        queries.toxicity_scores(spark, data_dir), "doc_id", "held_out", "predicted"
    )
    assert [(len(scored_rows),)] == query_corpus(
        data_dir, "SELECT count(*) FROM documents"
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, held_out, _ in scored_rows
    )

    pairs = [
        (pred, labels[doc_id])
        for doc_id, held_out, pred in scored_rows
        if held_out and doc_id in labels
    ]
    predicted, actual = np.array(pairs, bool).T
    assert actual[predicted].mean() > 0.97 and predicted[actual].mean() > 0.85
