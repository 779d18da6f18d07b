"""Exact deduplication of a stream of documents.

For each digest, the streaming state stores the id and locator (file and row) of the first document
seen, but not its text. The state is stored in RocksDB and never expires. When a document matches a
known digest, both texts are fetched by their locators and compared in full, so a hash collision
cannot merge different documents. Each result is appended to a ledger table.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    lit,
    regexp_replace,
    sha2,
    struct,
    substring,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.llm.corpus import materialize_large_table, text_of, texts
from tallyhouse.operators.skew import lookup_join, shuffle_lookup_join
from tallyhouse.session import ROCKSDB_STATE_STORE_CONF, configured
from tallyhouse.sources.scratch import Workspace, materialize_to_parquet
from tallyhouse.sources.store import Progress, Store, Table
from tallyhouse.sources.tables import read_parquet_stream
from tallyhouse.streaming.sink import start_stream

# One row per ingested document: doc_id, digest, first_id and variant. The variant is empty if the
# text equals that of the digest's first document. On a hash collision it is "=" plus the full text.
LEDGER = Table("dedup_ledger")

_SCHEMA = "doc_id BIGINT, text STRING"
_LOCATOR_COLUMNS = ["file", "row"]
_LEDGER_COLUMNS = ["doc_id", "digest", "first_id"]
_SHA256_DIGITS = 64
_UNLIMITED_BATCH_BYTES = 2**62
_BITMAP_ROWS = 32_768

# Matches runs of whitespace, except single spaces, where the replacement would be a no-op.
_WHITESPACE_PATTERN = r"[ \t-\r](?:[ \t-\r]+|(?<! ))"


def start_dedup_stream(
    store: Store,
    source: str,
    *,
    every: str | None = None,
    bytes_per_batch: int = _UNLIMITED_BATCH_BYTES,
    digest_digits: int = _SHA256_DIGITS,
) -> StreamingQuery:
    """Start a stream that ingests existing and new Parquet files in ``source`` into the ledger.

    The files must contain ``doc_id, text`` and must not be moved or deleted, because the state
    references them. Each micro-batch rereads the files referenced by its digest matches, so a
    backlog is best processed as a single batch. Lowering ``digest_digits`` shrinks the state and
    makes collisions more likely, but does not change which documents count as duplicates.
    """
    digest = substring(sha2("text", 256), 1, digest_digits).alias("digest")
    source_df = _normalise_whitespace(
        _add_row_locators(
            read_parquet_stream(store.spark, source, _SCHEMA, bytes_per_batch)
        )
    )
    # Both branches reuse this shuffle of small rows, so each text is read and hashed only once.
    incoming_df = source_df.select(digest, "doc_id", *_LOCATOR_COLUMNS).repartition(
        *_LOCATOR_COLUMNS
    )
    # Order by batch timestamp first, so later batches never replace a digest's first document.
    first_seen_df = (
        incoming_df.withColumn("seen_at", current_timestamp())
        .groupBy("digest")
        .agg(F.min(struct("seen_at", "doc_id", *_LOCATOR_COLUMNS)).alias("first"))
        .selectExpr(
            "digest", "first.doc_id", "first.file", "first.row", "true AS from_state"
        )
    )
    with configured(store.spark, ROCKSDB_STATE_STORE_CONF):
        return start_stream(
            store,
            "exact_dedup",
            first_seen_df.union(incoming_df.withColumn("from_state", lit(False))),
            partial(_append_to_ledger, store, source, digest),
            stateful=True,
            parameters=f"digests of {digest_digits} digits",
            every=every,
        )


def read_duplicate_groups(store: Store) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each document in the ledger.

    The lowest id in each duplicate group is kept, regardless of arrival order.
    """
    if not store.has(LEDGER):
        return store.spark.createDataFrame(
            [],
            "doc_id BIGINT, keep_id BIGINT, group_size BIGINT, kept BOOLEAN, text_sha256 STRING",
        )
    docs_df = store.read(LEDGER).select("doc_id", "digest", "variant").distinct()
    groups_df = docs_df.groupBy("digest", "variant").agg(
        expr("min(doc_id) AS lowest"), expr("count(*) AS size")
    )
    duplicate_groups_df = materialize_to_parquet(groups_df.filter("size > 1"))
    return lookup_join(
        docs_df, duplicate_groups_df, ["digest", "variant"], spread_by="doc_id"
    ).selectExpr(
        "doc_id",
        "coalesce(lowest, doc_id) AS keep_id",
        "coalesce(size, 1) AS group_size",
        "coalesce(lowest = doc_id, true) AS kept",
        "digest AS text_sha256",
    )


def deduplicate_files(store: Store, source: str) -> DataFrame:
    """Process all pending files in ``source`` and return the result of ``read_duplicate_groups``."""
    start_dedup_stream(store, source).awaitTermination()
    return read_duplicate_groups(store)


def deduplicate(docs: DataFrame) -> DataFrame:
    """Stage ``doc_id, text`` as Parquet, stream it, and return its duplicate groups.

    Texts are compared after collapsing each run of ASCII whitespace to one space. They are not
    trimmed, and null is treated as empty. Duplicate rows count once, an id with several texts gets
    one row per text, and rows with a null id are dropped.
    """
    staging_dir = Workspace(docs.sparkSession).folder("dedup")
    texts(docs).write.parquet(f"{staging_dir}/arrivals")
    return deduplicate_files(
        Store(docs.sparkSession, f"{staging_dir}/store"), f"{staging_dir}/arrivals"
    )


def _add_row_locators(df: DataFrame) -> DataFrame:
    with_locators_df = df.selectExpr(
        "*", "_metadata.file_path AS file", "_metadata.row_index AS row"
    )
    return with_locators_df.filter("doc_id IS NOT NULL")


def _normalise_whitespace(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "text", regexp_replace(text_of("text"), _WHITESPACE_PATTERN, " ")
    )


def _append_to_ledger(
    store: Store, source: str, digest: Column, batch: DataFrame, progress: Progress
) -> None:
    """Append the ledger rows for a micro-batch of incoming documents and their digests' state rows."""
    first_seen_df = batch.filter("from_state").selectExpr(
        "digest", "doc_id AS first_id", "file AS first_file", "row AS first_row"
    )
    incoming_df = batch.filter("NOT from_state").drop("from_state")
    incoming_df = materialize_to_parquet(
        shuffle_lookup_join(incoming_df, first_seen_df, ["digest"], spread_by="row")
    )
    is_digest_match = "file <> first_file OR row <> first_row"
    new_df = incoming_df.filter(f"NOT ({is_digest_match})").selectExpr(
        *_LEDGER_COLUMNS, "'' AS variant"
    )
    fetched_df = _fetch_candidate_texts(source, incoming_df.filter(is_digest_match))
    candidates_df = materialize_large_table(
        fetched_df.select("doc_id", "row", "is_first", "text", digest)
    )
    store.commit(
        [LEDGER.append(new_df.union(_verify_digest_matches(candidates_df)))], progress
    )


def _fetch_candidate_texts(source: str, matches_df: DataFrame) -> DataFrame:
    """Read the normalised rows for ``matches_df`` and their first documents, flagged ``is_first``.

    Locators are encoded as bitmaps using two bits per source row, which stay small enough to
    broadcast at a much larger scale than a list would. Files with no requested rows are skipped.
    """
    locators_df = matches_df.selectExpr(
        "stack(2, file, row, false, first_file, first_row, true)"
    )
    bit_position = f"row % {_BITMAP_ROWS}"
    bucket = expr(f"row DIV {_BITMAP_ROWS} AS bucket")
    bitmaps_df = materialize_to_parquet(
        locators_df.toDF(*_LOCATOR_COLUMNS, "is_first")
        .groupBy("file", bucket)
        .agg(
            expr(f"bitmap_construct_agg({bit_position}) AS wanted"),
            expr(
                f"bitmap_construct_agg({bit_position}) FILTER (WHERE is_first) AS firsts"
            ),
        )
    )
    files = [file for (file,) in bitmaps_df.select("file").distinct().collect()]
    source_df = _add_row_locators(
        matches_df.sparkSession.read.schema(_SCHEMA).parquet(source)
    )
    source_df = source_df.filter(col("file").isin(files)).select("*", bucket)

    def is_bit_set(bitmap_col: str) -> Column:
        byte_expr = f"int(conv(hex(substring({bitmap_col}, int({bit_position} DIV 8) + 1, 1)), 16, 10))"
        return expr(f"getbit({byte_expr}, int(row % 8)) = 1")

    joined_df = lookup_join(
        source_df, bitmaps_df, ["file", "bucket"], spread_by="row", how="inner"
    )
    return _normalise_whitespace(
        joined_df.filter(is_bit_set("wanted")).withColumn(
            "is_first", is_bit_set("firsts")
        )
    )


def _verify_digest_matches(candidates_df: DataFrame) -> DataFrame:
    """Compare each match byte for byte with its digest's first text and return the ledger rows."""
    first_seen_df = candidates_df.filter("is_first").selectExpr(
        "digest", "doc_id first_id", "text first_text"
    )
    # Adaptive query execution handles skewed digests here. Salting would shuffle each first text twice.
    joined_df = candidates_df.filter("NOT is_first").join(
        first_seen_df, "digest", "left"
    )
    missing_file_error = "raise_error('The file with the first copy of document ' || doc_id || ' is missing')"
    variant_expr = f"if(text = coalesce(first_text, {missing_file_error}), '', '=' || text) AS variant"
    return joined_df.selectExpr(*_LEDGER_COLUMNS, variant_expr)
