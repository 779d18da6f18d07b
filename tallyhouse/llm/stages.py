"""Pipeline stages. Each takes a Spark session, the previous stage's output and the data directory.

A filtering stage returns the rows that pass, with the ``documents`` columns unchanged; any other
columns are dropped. Rows with a null ``doc_id`` cannot be matched to a filter result and are dropped.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tallyhouse.llm.corpus import (
    DOCUMENT_COLUMNS,
    SMALL_ARROW_BATCH_CONF,
    read_corpus_table,
)
from tallyhouse.llm.decontamination import benchmark_matches
from tallyhouse.llm.exact_dedup import deduplicate
from tallyhouse.llm.jaccard import jaccard_join
from tallyhouse.llm.packing import pack_sequences
from tallyhouse.llm.quality import filter_by_quality
from tallyhouse.operators.skew import lookup_join
from tallyhouse.session import configured
from tallyhouse.sources.scratch import (
    Workspace,
    clearing_scratch,
    materialize_to_parquet,
)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects, including blank ones."""
    return filter_by_quality(
        _drop_null_ids(docs), read_corpus_table(spark, data_dir, "labels")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by id, keeping the row that sorts first, then by text, keeping the lowest id."""
    docs = _deduplicate_by_id(_drop_null_ids(docs))
    return _drop_rejected(docs, lambda: deduplicate(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, based on shingle Jaccard similarity."""
    return _drop_rejected(docs, lambda: jaccard_join(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark passage."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return _drop_rejected(docs, lambda: benchmark_matches(docs, benchmark))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into padded training sequences of 16-bit token ids."""
    return pack_sequences(docs, id_bytes=2)


def run_stages(
    spark: SparkSession, data_dir: str, stages: Iterable[Stage]
) -> DataFrame:
    """Apply ``stages`` to the documents in ``data_dir``, materializing each result to Parquet."""
    docs = read_corpus_table(spark, data_dir, "documents")
    workspace = Workspace(spark)
    for stage in stages:
        with clearing_scratch():
            docs = workspace.keep("stage", stage(spark, docs, data_dir))
    return docs


def _drop_null_ids(docs: DataFrame) -> DataFrame:
    return docs.select(*DOCUMENT_COLUMNS).filter("doc_id IS NOT NULL")


def _drop_rejected(
    docs: DataFrame, find_rejected: Callable[[], DataFrame]
) -> DataFrame:
    """Anti-join against the rejected ids. Only the ids are persisted; scratch tables are cleared."""
    workspace = Workspace(docs.sparkSession)
    with clearing_scratch(), configured(docs.sparkSession, SMALL_ARROW_BATCH_CONF):
        rejected_ids = workspace.keep(
            "rejected", find_rejected().select("doc_id").distinct()
        )
    return lookup_join(
        _drop_null_ids(docs),
        rejected_ids,
        ["doc_id"],
        spread_by="text",
        how="left_anti",
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per id. Ids are counted first so that only duplicates' texts are shuffled."""
    duplicate_ids = materialize_to_parquet(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_rows = lookup_join(
        docs, duplicate_ids, ["doc_id"], spread_by="text", how="left_semi"
    )
    canonical_rows = duplicate_rows.groupBy("doc_id").agg(
        F.min(struct(*DOCUMENT_COLUMNS)).alias("least")
    )
    return _drop_rejected(docs, lambda: duplicate_ids).union(
        canonical_rows.select("least.*")
    )
