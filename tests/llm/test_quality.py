import numpy as np

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import (
    extract_binary_labels,
    bounded_sample,
    read_corpus_table,
)
from tallyhouse.llm.logistic import LogisticModel, fit_logistic, sigmoid
from tallyhouse.llm.quality import CoTrainingConfig, co_train, score_quality
from tallyhouse.llm.quality_features import build_feature_views, unpack
from tests.llm.samples import DOCUMENTS_SCHEMA, query_corpus, documents, generate_text
from tests.support import assert_rows_equal, make_df, collect_rows

LABELS_SCHEMA = "doc_id BIGINT, quality INT"
FAST_CO_TRAINING = CoTrainingConfig(exchanges=1)


def test_held_out_predictions_are_accurate_and_calibrated(spark, data):
    docs_df, labels_df = (
        read_corpus_table(spark, data, name) for name in ("documents", "labels")
    )
    scored_df = score_quality(docs_df, labels_df.filter("doc_id % 3 > 0"))
    held_out_df = scored_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
    scores, predicted, actual = np.array(
        collect_rows(held_out_df, "score", "kept", "quality"), float
    ).T
    assert (predicted == actual).mean() > 0.97
    assert ((scores - actual) ** 2).mean() < 0.02


def test_query_scores_every_document(spark, tiny_data):
    scored_df = queries.quality_scores(spark, tiny_data).filter("score BETWEEN 0 AND 1")
    assert_rows_equal(
        scored_df.select("doc_id"),
        query_corpus(tiny_data, "SELECT doc_id FROM documents"),
    )


def test_content_view_pseudo_labels_unlabelled_source_for_metadata_view(spark):
    def make_row(doc_id):
        is_low_quality = doc_id >= 200 or doc_id % 2
        text = (
            generate_text(doc_id).upper() if is_low_quality else generate_text(doc_id)
        )
        return doc_id, text, "en", "farm" if doc_id >= 200 else "mixed", len(text)

    views_df = build_feature_views(
        make_df(spark, DOCUMENTS_SCHEMA, [make_row(doc_id) for doc_id in range(400)])
    )
    labels_df = make_df(
        spark, "doc_id BIGINT, label INT", [(n, 1 - n % 2) for n in range(200)]
    )
    unlabelled_features = unpack(views_df.filter("doc_id >= 200").toArrow(), "metadata")
    baseline, co_trained = (
        co_train(views_df, labels_df, CoTrainingConfig(exchanges=n)) for n in (0, 2)
    )

    assert (
        baseline.pseudo_labels["metadata"],
        co_trained.pseudo_labels["metadata"],
    ) == (0, 200)
    assert co_trained.views["metadata"].logits(unlabelled_features).mean() < -1
    assert baseline.views["metadata"].logits(unlabelled_features).mean() > -0.5


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (doc_id, generate_text(doc_id) if doc_id % 2 else "BUY!! NOW!! " * 40)
        for doc_id in range(40)
    ]
    edge_cases = [
        (50, None),
        (51, ""),
        (52, " \n"),
        (53, generate_text(53, 300_000)),
        (None, generate_text(54)),
        rows[1],
    ]
    labels = [(n, n % 2) for n in range(40)] + [
        (1, 1),
        (3, 0),
        (50, 1),
        (53, None),
        (None, 0),
    ]
    scored_df = score_quality(
        documents(spark, rows + edge_cases),
        make_df(spark, LABELS_SCHEMA, labels),
        FAST_CO_TRAINING,
    )
    expected_edge_cases = [
        (50, False),
        (51, False),
        (52, False),
        (53, True),
        (None, True),
        (1, True),
    ]
    assert_rows_equal(
        scored_df.select("doc_id", "kept"),
        [(n, n % 2 == 1) for n in range(40)] + expected_edge_cases,
    )


def test_handles_empty_labels_and_documents(spark):
    empty_labels_df = make_df(spark, LABELS_SCHEMA, [])
    scored_df = score_quality(
        documents(spark, [(1, "Text.")]), empty_labels_df, FAST_CO_TRAINING
    )
    assert_rows_equal(scored_df, [(1, 0.5, 0.5, 0.5, True)])
    assert score_quality(
        documents(spark, []), empty_labels_df, FAST_CO_TRAINING
    ).isEmpty()


def test_conflicting_labels_are_ignored(spark):
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (4, 0)],
    )
    assert_rows_equal(extract_binary_labels(labels_df, "quality"), [(1, 1), (4, 0)])


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first_df, second_df = (
        bounded_sample(spark.range(0, 5_000, 1, n), "id", 100) for n in (1, 7)
    )
    assert first_df.count() == 100
    assert_rows_equal(first_df, second_df)


def test_logistic_regression_recovers_weights_and_keeps_prior_for_unused_features():
    rng = np.random.default_rng(0)
    features = np.column_stack([rng.normal(size=(20_000, 2)), np.zeros(20_000)])
    labels = rng.random(20_000) < sigmoid(
        LogisticModel([2, -1, 0], 0.5).logits(features)
    )
    model = fit_logistic(features, labels, LogisticModel([0, 0, 7]), strength=0.1)
    assert np.allclose([*model.weights, model.bias], [2, -1, 7, 0.5], atol=0.1)
