"""Toxicity scoring with fuzzy lexicon matching and context weighting.

The lexicon combines a list of known insults with toxic words and stems learned from labelled
documents. Every word accepted by the Levenshtein automaton is a match. Its weight is the
probability that the spelling is abusive, multiplied by a context score that discounts quotations.
A logistic regression model turns a document's match weights into its score.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tallyhouse.llm.batches import MEBIBYTE, offsets_to_row_indices, split_batches
from tallyhouse.llm.corpus import (
    extract_binary_labels,
    bounded_sample,
    materialize_large_table,
    texts,
)
from tallyhouse.llm.lexicon import NO_TERM, FuzzyLexicon
from tallyhouse.llm.logistic import LogisticModel, fit_logistic, sigmoid
from tallyhouse.llm.toxic_wording import STEM_MARKER, Wording, iter_word_variants
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import materialize_to_parquet

# Common insults in English, German, French and Spanish.
INSULTS = tuple(
    """asshole bastard bitch cretin dumbass idiot imbecile loser moron scumbag stupid
    arschloch dummkopf vollidiot
    abruti connard salaud
    estúpido gilipollas idiota""".split()
)

# Match kinds: exact and fuzzy matches of listed or learned terms, and words with a toxic stem.
_LISTED, _LEARNED, _NEAR_LISTED, _NEAR_LEARNED, _STEM = _KINDS = range(5)

# Priors: the expected number of abusive words, the fraction of documents containing one that are
# toxic, and the log-odds that a listed term or a fuzzy match is abusive.
_EXPECTED_TERMS = 100
_TERM_TOXICITY_RATE = 0.9
_LISTED_ODDS = 6.0
_NEAR_LISTED_ODDS = 2.0
_NEAR_LEARNED_ODDS = -3.5

# Prior feature weights: the top two matches, the total for each match kind, and the text length.
_PRIOR = LogisticModel([4.0, 3.0, 3.0, 2.0, 3.0, 1.0, 0.0, 0.0], bias=-4.0)
_L2_PENALTY = 0.5
_MIN_TERM_LOG_ODDS = -1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, per-spelling evidence from labelled documents, and a document classifier."""

    listed: Sequence[str]
    learned: Sequence[str]
    max_edits: int
    word_odds: float
    """Prior log-odds that a random word is abusive."""
    per_toxic: float
    per_clean: float
    """Log-odds that one toxic or one clean document, respectively, adds to each of its words."""
    evidence: dict[str, float]
    """Sum of those log-odds updates for each spelling accepted by the automaton."""
    classifier: LogisticModel = _PRIOR

    def automaton(self) -> FuzzyLexicon:
        """Build the matcher, allowing one edit per five letters as short words confuse easily."""
        terms = [*self.listed, *self.learned]
        edit_limits = [0 if STEM_MARKER in term else len(term) // 5 for term in terms]
        return FuzzyLexicon(
            terms, [min(limit, self.max_edits) for limit in edit_limits]
        )

    def recognise(
        self, automaton: FuzzyLexicon, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the match kind and log-odds of each word's most toxic variant (-inf if none)."""
        base_odds = self.word_odds
        priors = (
            _LISTED_ODDS,
            base_odds,
            _NEAR_LISTED_ODDS,
            _NEAR_LEARNED_ODDS,
            base_odds,
        )
        best_kinds = np.zeros(len(words), int)
        max_odds = np.full(len(words), -np.inf)
        for is_stem, variant in enumerate(iter_word_variants(words)):
            spellings = variant.dictionary.to_numpy(zero_copy_only=False)
            terms, edits = automaton.match(spellings)
            kinds = _LEARNED * (terms >= len(self.listed)) + _NEAR_LISTED * (edits > 0)
            if is_stem:
                kinds[:], terms[edits > 0] = _STEM, NO_TERM
            odds = np.full(len(spellings), -np.inf)
            for i in np.flatnonzero(terms != NO_TERM).tolist():
                odds[i] = priors[kinds[i]] + self.evidence.get(spellings[i], 0)
            codes = variant.indices.to_numpy()
            best_kinds = np.where(odds[codes] > max_odds, kinds[codes], best_kinds)
            max_odds = np.maximum(odds[codes], max_odds)
        return best_kinds, max_odds


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    listed: Sequence[str] = INSULTS,
    max_edits: int = 1,
    max_labelled: int = 30_000,
    max_terms: int = 5_000,
    max_spellings: int = 200_000,
) -> ToxicityModel:
    """Train on up to ``max_labelled`` docs (``doc_id, text``) with labels (``doc_id, toxic``).

    ``max_terms`` and ``max_spellings`` cap the model size, keeping the entries with the strongest
    evidence. Null and conflicting labels are ignored. With no labels, only ``listed`` is used.
    """
    sampled_labels = materialize_to_parquet(
        bounded_sample(extract_binary_labels(labels, "toxic"), "doc_id", max_labelled)
    )
    labelled = lookup_join(
        texts(docs), sampled_labels, ["doc_id"], spread_by="text", how="inner"
    )
    examples = materialize_large_table(
        labelled.groupBy("doc_id", "label").agg(expr("min(text) AS text"))
    )
    vocabulary = materialize_large_table(_build_vocabulary(examples))

    total_exprs = ("count(*)", "coalesce(sum(toxic), 0)", "coalesce(sum(clean), 0)")
    vocab_size, toxic_count, clean_count = vocabulary.selectExpr(*total_exprs).first()
    base_rate = min((toxic_count + 1) / (toxic_count + clean_count + 2), 0.5)
    per_toxic = math.log(_TERM_TOXICITY_RATE / base_rate)
    per_clean = math.log((1 - _TERM_TOXICITY_RATE) / (1 - base_rate))
    word_odds = math.log(min(_EXPECTED_TERMS / max(vocab_size, 1), 0.01))
    evidence = col("settings") * per_toxic + col("clean") * per_clean
    words = vocabulary.select("word", evidence.alias("evidence"))

    terms = words.filter(col("evidence") + word_odds > _MIN_TERM_LOG_ODDS)
    learned = [
        row.word for row in terms.orderBy(desc("evidence"), "word").take(max_terms)
    ]
    model = ToxicityModel(
        listed, learned, max_edits, word_odds, per_toxic, per_clean, {}
    )
    matched_words = words.mapInArrow(
        partial(_filter_lexicon_matches, model), words.schema
    )
    top_evidence = matched_words.orderBy(F.abs("evidence").desc(), "word").take(
        max_spellings
    )
    model = replace(model, evidence=dict(top_evidence))

    schema = "doc_id BIGINT, label INT, features ARRAY<DOUBLE>"
    training_data = (
        examples.mapInArrow(partial(_extract_training_features, model), schema)
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.array(training_data["features"].to_pylist()).reshape(
        -1, len(_PRIOR.weights)
    )
    classifier = fit_logistic(
        features, training_data["label"].to_numpy(), _PRIOR, _L2_PENALTY
    )
    return replace(model, classifier=classifier)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score, abusive_words, quoted_words`` for each ``doc_id, text`` row.

    The score is the probability that the document is toxic and depends only on its text. Empty
    text is scored as having no matches. Duplicate rows and rows with a null id are scored as usual.
    """
    schema = "doc_id BIGINT, score DOUBLE, abusive_words ARRAY<STRING>, quoted_words ARRAY<STRING>"
    return texts(docs).mapInArrow(partial(_score_batches, model), schema)


def _build_vocabulary(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` documents and the distinct toxic contexts per ``word``.

    A context is the preceding word, and their count is stored in ``settings``. Counting distinct
    contexts prevents duplicates of one toxic document from making all of its words look toxic.
    """
    schema = "word STRING, setting INT, toxic BIGINT, clean BIGINT"
    return (
        examples.mapInArrow(_count_words, schema)
        .groupBy("word")
        .agg(
            expr("sum(toxic) AS toxic"),
            expr("sum(clean) AS clean"),
            expr("count(DISTINCT setting) AS settings"),
        )
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 4 * MEBIBYTE):
        words = Wording.of(batch["text"]).words
        rows = offsets_to_row_indices(words.bounds)
        first_indices = np.sort(
            np.unique(rows << 32 | words.codes, return_index=True)[1]
        )
        rows = rows[first_indices]
        codes = words.codes[first_indices]
        toxic = batch["label"].to_numpy()[rows].astype(np.int64)
        context_hashes = (
            words.hashes()[first_indices - 1] * (first_indices > words.bounds[rows])
        ).astype(np.int32)
        columns = {
            "setting": pa.array(context_hashes, mask=toxic == 0),
            "toxic": toxic,
            "clean": 1 - toxic,
        }
        for variant in iter_word_variants(words.distinct):
            variant_codes = variant.indices.to_numpy()[codes]
            _, unique_indices = np.unique(rows << 32 | variant_codes, return_index=True)
            table = pa.table(columns | {"code": variant_codes}).take(unique_indices)
            grouped = table.group_by(["code", "setting"], use_threads=False)
            group_codes, *counts = grouped.aggregate(
                [("toxic", "sum"), ("clean", "sum")]
            ).columns
            word_counts = pa.table(
                [variant.dictionary.take(group_codes), *counts],
                names=["word", *columns],
            )
            yield from word_counts.filter(pc.field("word") != "").to_batches()


def _filter_lexicon_matches(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    automaton = model.automaton()
    for batch in batches:
        yield batch.filter(automaton.match(batch["word"].to_pylist())[0] != NO_TERM)


class _LexiconMatches:
    """The lexicon matches in a batch, deduplicated by text and word."""

    def __init__(self, model: ToxicityModel, automaton: FuzzyLexicon, text: pa.Array):
        tokenized = Wording.of(text)
        distinct_words, codes, self._bounds = tokenized.words
        kinds, odds = model.recognise(automaton, distinct_words)

        positions = np.flatnonzero(np.isfinite(odds)[codes])
        rows = np.searchsorted(self._bounds, positions, side="right") - 1
        pairs, pair_indices = np.unique(
            rows << 32 | codes[positions], return_inverse=True
        )
        self.row, match_codes = np.divmod(pairs, 2**32)
        self.spelling = distinct_words.take(match_codes).to_numpy(zero_copy_only=False)
        self.kind = kinds[match_codes]
        self.odds = odds[match_codes]

        # Common words are often one edit away from a term. Skip context scoring for matches at or
        # below the prior, since their weight is negligible in any context.
        self.context = np.where(self.odds > model.word_odds, 0.0, 1.0)
        for i in np.flatnonzero(self.context[pair_indices] == 0).tolist():
            score = tokenized.abusiveness(rows[i], positions[i])
            self.context[pair_indices[i]] = max(self.context[pair_indices[i]], score)

    def features(self) -> np.ndarray:
        """Return the feature matrix: one row per text, columns in classifier weight order."""
        weights = sigmoid(self.odds) * self.context
        totals = np.zeros((len(self._bounds) - 1, len(_KINDS)))
        np.add.at(totals, (self.row, self.kind), weights)
        order = np.lexsort((-weights, self.row))
        rank = np.arange(len(order)) - np.searchsorted(self.row, self.row)
        top_weights = np.zeros((len(totals), 2))
        top_weights[self.row[rank < 2], rank[rank < 2]] = weights[order][rank < 2]
        return np.column_stack(
            [top_weights, np.log1p(totals), np.log1p(np.diff(self._bounds) / 100)]
        )

    def words(self, mask: np.ndarray) -> pa.Array:
        """Return, per text, the words in ``mask`` that have positive log-odds of being abusive."""
        indices = np.flatnonzero(mask & (self.odds > 0))
        indices = indices[np.lexsort((self.spelling[indices], self.row[indices]))]
        offsets = np.searchsorted(
            self.row[indices], np.arange(len(self._bounds))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.array(self.spelling[indices], pa.string())
        )


def _extract_training_features(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield leave-one-out features, removing each document's own evidence to avoid leakage."""
    automaton = model.automaton()
    for batch in split_batches(batches, 4 * MEBIBYTE):
        matches = _LexiconMatches(model, automaton, batch["text"])
        matches.odds -= np.where(
            batch["label"].to_numpy()[matches.row], model.per_toxic, model.per_clean
        )
        features = pa.array(matches.features().tolist())
        yield batch.select(["doc_id", "label"]).append_column("features", features)


def _score_batches(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    automaton = model.automaton()
    for batch in split_batches(batches, 4 * MEBIBYTE):
        matches = _LexiconMatches(model, automaton, batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": sigmoid(model.classifier.logits(matches.features())),
                "abusive_words": matches.words(matches.context >= 0.5),
                "quoted_words": matches.words(matches.context < 0.5),
            }
        )
