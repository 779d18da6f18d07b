"""Named queries that run each operator with production settings on a data directory's tables."""

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tallyhouse.llm.chat import format_conversations
from tallyhouse.llm.corpus import read_corpus_table, table_path
from tallyhouse.llm.decontamination import flag_contamination
from tallyhouse.llm.exact_dedup import deduplicate_files
from tallyhouse.llm.extraction import extract_main_text
from tallyhouse.llm.jaccard import jaccard_join
from tallyhouse.llm.packing import assign_chunks_to_sequences, tokenize_into_chunks
from tallyhouse.llm.pii import derive_corpus_key, replace_personal_data
from tallyhouse.llm.quality import score_quality
from tallyhouse.llm.token_counts import attribute_tokens
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity
from tallyhouse.sources.store import Store

SURROGATE_KEY_VARIABLE = "TALLYHOUSE_SURROGATE_KEY"

# DuckDB SQL equivalent of ``exact_duplicates``.
EXACT_DUPLICATES_SQL = (
    resources.files(__package__).joinpath("exact_duplicates.sql").read_text()
)

_IS_HELD_OUT = "crc32(string(doc_id)) % 3 = 1"
_TOXICITY_THRESHOLD = 0.7


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's content, metadata and combined quality scores and its ``kept`` flag."""
    return score_quality(
        _read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the documents and map each to the canonical document among its exact duplicates."""
    return deduplicate_files(Store.scratch(spark), table_path(data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing boilerplate such as menus, ads and comments."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    chunks = tokenize_into_chunks(_read_documents(spark, data_dir)).withColumn(
        "ids_crc32", crc32("ids")
    )
    return assign_chunks_to_sequences(chunks, payload="ids_crc32").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document, flagged if it contains a benchmark passage."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contamination(_read_documents(spark, data_dir), benchmark)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the chat template to each conversation and return it with its loss mask spans."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogate values.

    The key is read from the environment, falling back to one derived from the documents.
    """
    documents = _read_documents(spark, data_dir)
    key = os.environ.get(SURROGATE_KEY_VARIABLE, "").encode() or derive_corpus_key(
        documents
    )
    return replace_personal_data(documents, key)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its degree in the similarity graph."""
    return jaccard_join(_read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A third of the labels are held out for evaluation."""
    documents = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT ({_IS_HELD_OUT})"
    )
    return score_toxicity(documents, train_toxicity(documents, labels)).selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {_TOXICITY_THRESHOLD}) AS predicted",
        "abusive_words",
        "quoted_words",
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's lead sentence and in each of its paragraphs."""
    return attribute_tokens(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
