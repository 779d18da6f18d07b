"""Document quality scoring with co-training (Blum and Mitchell, 1998).

One classifier uses content features and the other metadata features. In each round, both score all
unlabelled documents, and each one's high-confidence predictions become pseudo-labels for the other.
The two are calibrated on held-out labelled documents and then combined.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.types import StructType

from tallyhouse.llm.corpus import (
    extract_binary_labels,
    bounded_sample,
    materialize_large_table,
)
from tallyhouse.llm.logistic import LogisticModel, fit_logistic, sigmoid
from tallyhouse.llm.quality_features import (
    VIEW_DIMENSIONS,
    describe,
    build_feature_views,
    unpack,
    view_input_columns,
)
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import clearing_scratch, materialize_to_parquet

_VIEW_PRIOR_STRENGTH = 0.01
_CALIBRATION_PRIOR_STRENGTH = 1.0

Classifiers = dict[str, LogisticModel]


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters, including the size limits of the training samples."""

    max_labelled: int = 20_000
    """Maximum number of labelled documents to use; a quarter are held out for calibration."""
    exchanges: int = 3
    labels_per_exchange: int = 3_000
    """Maximum number of documents pseudo-labelled per co-training round."""
    confidence: float = 0.98
    """Minimum calibrated probability for a view's prediction to be a pseudo-label for the other."""
    pseudo_label_weight: float = 0.25


@dataclass(frozen=True)
class QualityModel:
    """The two calibrated view classifiers and the model that combines their logits."""

    views: Classifiers
    combination: LogisticModel
    pseudo_labels: dict[str, int]
    """Number of pseudo-labels each view received from the other."""


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id, content_score, metadata_score, score, kept`` for every row of ``docs``.

    Reads ``doc_id, text, lang, source, n_chars`` and the labels' ``doc_id, quality`` (1 is good).
    Scores are probabilities of good quality, and ``kept`` is true when ``score >= threshold``.

    Blank texts score 0. A null source or language is treated as its own category, and a null length
    as 0. Duplicate rows and rows with a null id are scored normally. Null and conflicting labels
    are ignored; if there are no labels, every non-blank text scores 0.5.
    """
    views = materialize_large_table(build_feature_views(docs))
    model = co_train(views, extract_binary_labels(labels, "quality"), config)
    return _score_views(views, model).withColumn("kept", col("score") >= threshold)


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows of ``docs`` that ``score_quality`` marks as kept, with all their columns.

    Rows are scored as they are read, which avoids shuffling the text to join it with its score.
    """
    with clearing_scratch():
        model = co_train(
            materialize_large_table(build_feature_views(docs)),
            extract_binary_labels(labels, "quality"),
            config,
        )
    return docs.filter(_build_score_column(model) >= threshold)


def co_train(
    views: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> QualityModel:
    """Train on ``build_feature_views`` output, given ``doc_id, label`` for a subset of its rows."""
    documents = views.filter("NOT is_blank").drop("is_blank")
    matched_labels = materialize_to_parquet(
        labels.join(documents, "doc_id", "left_semi")
    )
    sampled_labels = materialize_to_parquet(
        bounded_sample(matched_labels, "doc_id", config.max_labelled)
    )
    documents = lookup_join(documents, sampled_labels, ["doc_id"], spread_by="content")
    labelled = (
        documents.filter("label IS NOT NULL")
        .groupBy("doc_id", "label")
        .agg(F.min(struct(*VIEW_DIMENSIONS)).alias("views"))
        .selectExpr(
            "doc_id", "label", "views.*", "pmod(hash(doc_id), 4) = 0 AS calibrates"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    calibration_set = labelled.filter(pc.field("calibrates"))
    train_set = labelled.filter(~pc.field("calibrates"))
    unlabelled = documents.filter("label IS NULL").drop("label")

    pseudo_labelled: dict[str, dict[int, tuple[np.ndarray, int]]] = {
        view: {} for view in VIEW_DIMENSIONS
    }

    def fit_classifiers() -> Classifiers:
        weight = config.pseudo_label_weight
        fitted = {
            view: _fit_view_classifier(
                view, train_set, [*pseudo_labelled[view].values()], weight
            )
            for view in VIEW_DIMENSIONS
        }
        return {
            view: _calibrate_classifier(view, fitted[view], calibration_set)
            for view in VIEW_DIMENSIONS
        }

    classifiers = fit_classifiers()
    for round_index in range(config.exchanges):
        candidates = unlabelled.mapInArrow(
            partial(_pseudo_label, classifiers, config.confidence),
            "doc_id BIGINT, content BINARY, metadata BINARY, for_content INT, for_metadata INT",
        )
        sampled_candidates = bounded_sample(
            candidates, "doc_id", config.labels_per_exchange, round_index
        ).toArrow()
        for view in VIEW_DIMENSIONS:
            view_rows = sampled_candidates.filter(pc.field(f"for_{view}").is_valid())
            examples = zip(
                unpack(view_rows, view), view_rows[f"for_{view}"].to_pylist()
            )
            pseudo_labelled[view].update(zip(view_rows["doc_id"].to_pylist(), examples))
        classifiers = fit_classifiers()

    combination = fit_logistic(
        _compute_view_logits(classifiers, calibration_set),
        calibration_set["label"].to_numpy(),
        LogisticModel([0.5, 0.5]),
        _CALIBRATION_PRIOR_STRENGTH,
    )
    return QualityModel(
        classifiers,
        combination,
        {view: len(pseudo_labelled[view]) for view in VIEW_DIMENSIONS},
    )


def _fit_view_classifier(
    view: str,
    train_set: pa.Table,
    pseudo_labelled: list[tuple[np.ndarray, int]],
    pseudo_label_weight: float,
) -> LogisticModel:
    features = np.vstack(
        [unpack(train_set, view), *(features for features, _ in pseudo_labelled)]
    )
    labels = np.append(
        train_set["label"].to_numpy(), [label for _, label in pseudo_labelled]
    )
    sample_weights = np.repeat(
        [1.0, pseudo_label_weight], [len(train_set), len(pseudo_labelled)]
    )
    prior = LogisticModel(np.zeros(VIEW_DIMENSIONS[view]))
    return fit_logistic(features, labels, prior, _VIEW_PRIOR_STRENGTH, sample_weights)


def _calibrate_classifier(
    view: str, classifier: LogisticModel, calibration_set: pa.Table
) -> LogisticModel:
    """Apply Platt scaling and fold it into the classifier's weights and bias."""
    logits = classifier.logits(unpack(calibration_set, view))[:, None]
    labels = calibration_set["label"].to_numpy()
    (slope,), intercept = fit_logistic(
        logits, labels, LogisticModel([1.0]), _CALIBRATION_PRIOR_STRENGTH
    )
    return LogisticModel(
        slope * classifier.weights, slope * classifier.bias + intercept
    )


def _compute_view_logits(
    classifiers: Classifiers, rows: pa.RecordBatch | pa.Table
) -> np.ndarray:
    return np.column_stack(
        [classifiers[view].logits(unpack(rows, view)) for view in VIEW_DIMENSIONS]
    )


def _pseudo_label(
    classifiers: Classifiers, min_confidence: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Label rows for each view with the other's confident predictions, unless both confidently disagree."""
    for batch in batches:
        probabilities = sigmoid(_compute_view_logits(classifiers, batch))
        predictions = (probabilities >= 0.5).astype(np.int32)
        is_confident = np.maximum(probabilities, 1 - probabilities) >= min_confidence
        is_confident[
            is_confident.all(axis=1) & (predictions[:, 0] != predictions[:, 1])
        ] = False
        for target_view, source_index in zip(VIEW_DIMENSIONS, (1, 0)):
            labels = pa.array(
                predictions[:, source_index], mask=~is_confident[:, source_index]
            )
            batch = batch.append_column(f"for_{target_view}", labels)
        yield batch.filter(is_confident.any(axis=1))


def _predict_probabilities(model: QualityModel, views: pa.RecordBatch) -> np.ndarray:
    """Return the content, metadata and combined scores of ``views`` as a ``(3, n)`` array."""
    logits = _compute_view_logits(model.views, views)
    probabilities = sigmoid(np.vstack([logits.T, model.combination.logits(logits)]))
    probabilities[:, views["is_blank"].to_numpy(zero_copy_only=False)] = 0
    return probabilities


def _build_score_column(model: QualityModel) -> Column:
    """Build a column that computes the combined score directly from the document columns.

    Feature extraction and scoring share one UDF because each Python operator in a task gets its own
    worker process, which stays alive on the executor and grows in memory as later jobs reuse it.
    """

    @arrow_udf("DOUBLE")
    def score(inputs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for views in describe(map(pa.RecordBatch.from_struct_array, inputs)):
            yield pa.array(_predict_probabilities(model, views)[-1])

    return score(struct(*view_input_columns()))


def _score_views(views: DataFrame, model: QualityModel) -> DataFrame:
    """Replace the feature columns of ``views`` with the three score columns."""
    feature_columns = ["is_blank", *VIEW_DIMENSIONS]
    score_schema = StructType.fromDDL(
        "content_score DOUBLE, metadata_score DOUBLE, score DOUBLE"
    )
    schema = StructType([*views.drop(*feature_columns).schema, *score_schema])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probabilities = _predict_probabilities(model, batch)
            yield pa.record_batch(
                [*batch.drop_columns(feature_columns).columns, *probabilities],
                schema.names,
            )

    return views.mapInArrow(score, schema)
