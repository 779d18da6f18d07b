"""Pseudonymize text by replacing PII with realistic surrogates that keep it readable.

Surrogates are generated from a secret key and preserve the kind, format and script of the original.
Names and national ID numbers also preserve gender. Across the whole corpus, all mentions of an
entity get the same surrogate, and different entities get different ones.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, size
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.corpus import materialize_large_table, texts
from tallyhouse.llm.pii_detection import (
    IDENTIFIER_PREFILTER_PATTERN,
    PERSON_PREFILTER_PATTERN,
    find_mentions,
)
from tallyhouse.llm.pii_surrogates import generate_surrogate, format_like_mention
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import materialize_to_parquet

_ENTITY_KEY = ["kind", "entity"]
_SPAN_FIELDS = {"start": pa.int64(), "end": pa.int64(), "kind": pa.string()}
_DOCUMENT_FIELDS = {"doc_id": pa.int64(), "text": pa.string()}
_MENTION_FIELDS = _SPAN_FIELDS | {"entity": pa.string()}
_DETECTED_SCHEMA = pa.schema(
    _DOCUMENT_FIELDS | {"mentions": pa.list_(pa.struct(_MENTION_FIELDS))}
)
_REWRITTEN_SCHEMA = pa.schema(
    _DOCUMENT_FIELDS | {"replaced": pa.list_(pa.struct(_SPAN_FIELDS))}
)


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in each ``doc_id, text`` row, returning ``doc_id, text, replaced, n_replaced``.

    ``replaced`` lists the ``start, end, kind`` of each surrogate in the new text. Text without PII
    is returned unchanged, and null text becomes an empty string. Duplicate rows and rows with a
    null id are processed like any other.

    The corpus is scanned twice so that only documents containing PII are materialized or shuffled.
    Their original text is written to the scratch directory, which therefore needs the same
    protection as the input.
    """
    if not key:
        raise ValueError("Surrogates need a secret key")
    detected = texts(docs).mapInArrow(
        _detect_mentions, from_arrow_schema(_DETECTED_SCHEMA)
    )
    docs_with_pii = detected.where("size(mentions) > 0")
    docs_with_pii = materialize_large_table(
        docs_with_pii.withColumn("row", monotonically_increasing_id())
    )

    mentions = docs_with_pii.selectExpr("row", "inline(mentions)")
    surrogates = assign_surrogates(mentions.select(*_ENTITY_KEY), key)
    edits = (
        lookup_join(mentions, surrogates, _ENTITY_KEY, spread_by="row")
        .groupBy("row")
        .agg(
            expr(
                "sort_array(collect_list(struct(start, end, kind, surrogate))) AS edits"
            )
        )
    )
    rewritten = docs_with_pii.drop("mentions").join(edits, "row")
    rewritten = rewritten.mapInArrow(
        _rewrite_documents, from_arrow_schema(_REWRITTEN_SCHEMA)
    )
    docs_without_pii = detected.where("size(mentions) = 0").selectExpr(
        "doc_id", "text", "array()"
    )
    return rewritten.union(docs_without_pii).withColumn("n_replaced", size("replaced"))


def derive_corpus_key(docs: DataFrame) -> bytes:
    """Derive a key from the corpus that can only be recomputed with all the original texts.

    This makes a run reproducible without a stored secret, but the key changes whenever any document
    does. Supply your own key if surrogates must be consistent across corpora.
    """
    digests = texts(docs).selectExpr("doc_id", "sha2(text, 256) AS digest")
    hash_exprs = (f"bit_xor(xxhash64({seed}, doc_id, digest))" for seed in range(4))
    return repr(tuple(digests.selectExpr(*hash_exprs).first())).encode()


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Return a ``kind, entity, surrogate`` mapping that is one-to-one within each kind.

    A candidate collides if it equals a real entity in the corpus or another entity's surrogate.
    When entities share a candidate, the one that sorts first keeps it and the others retry. Given
    names are permuted among themselves instead, since a large corpus contains all of them.
    """
    pending = materialize_to_parquet(entities.distinct())
    reserved = pending.where("kind <> 'given_name'").selectExpr(
        "kind", "entity AS surrogate"
    )
    assignments = []
    for attempt in count():
        candidates = pending.mapInArrow(
            partial(_generate_surrogate_batches, key, attempt),
            "kind STRING, entity STRING, surrogate STRING",
        )
        available = candidates.join(reserved, ["kind", "surrogate"], "left_anti")
        accepted = materialize_to_parquet(
            available.groupBy("kind", "surrogate").agg(expr("min(entity) AS entity"))
        )
        assignments.append(accepted.select(*_ENTITY_KEY, "surrogate"))
        reserved = reserved.union(accepted.select("kind", "surrogate"))
        pending = materialize_to_parquet(
            pending.join(accepted, _ENTITY_KEY, "left_anti")
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, assignments)


def _detect_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        identifier_mask = pc.match_substring_regex(
            batch["text"], IDENTIFIER_PREFILTER_PATTERN
        ).to_pylist()
        person_mask = pc.match_substring_regex(
            batch["text"], PERSON_PREFILTER_PATTERN
        ).to_pylist()
        mentions = [
            (
                find_mentions(text.as_py(), may_have_person)
                if may_have_identifier or may_have_person
                else []
            )
            for text, may_have_identifier, may_have_person in zip(
                batch["text"], identifier_mask, person_mask
            )
        ]
        yield pa.record_batch([*batch.columns, mentions], _DETECTED_SCHEMA)


def _generate_surrogate_batches(
    key: bytes, attempt: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entities = zip(batch["kind"].to_pylist(), batch["entity"].to_pylist())
        surrogates = [
            generate_surrogate(key, kind, entity, attempt) for kind, entity in entities
        ]
        yield batch.append_column("surrogate", pa.array(surrogates, pa.string()))


def _rewrite_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            row | _apply_edits(row["text"], row["edits"]) for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, _REWRITTEN_SCHEMA)


def _apply_edits(text: str, edits: list[dict]) -> dict:
    parts = []
    replaced_spans = []
    cursor = 0
    shift = 0
    for start, end, kind, surrogate in (edit.values() for edit in edits):
        replacement = format_like_mention(text[start:end], kind, surrogate)
        parts += [text[cursor:start], replacement]
        replaced_spans.append((start + shift, start + shift + len(replacement), kind))
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return {"text": "".join(parts) + text[cursor:], "replaced": replaced_spans}
