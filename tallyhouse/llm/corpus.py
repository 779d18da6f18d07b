"""Corpus table readers and transformations shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from tallyhouse.session import configured
from tallyhouse.sources.scratch import materialize_to_parquet

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# By default Spark sends Python batches of up to 64 MB, and a task holds several off-heap copies even
# though it only processes a few megabytes at a time. A row above the limit is still sent whole.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_SAMPLE_HASH_BUCKETS = 2**40


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def text_of(column: str) -> Column:
    """Return ``column`` as valid UTF-8 text, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id, text`` normalized to the schema tasks expect, plus any ``extra_columns``."""
    return docs.select(col("doc_id").cast("long"), text_of("text"), *extra_columns)


def extract_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return ``doc_id, label`` for documents labelled 0 or 1 in ``column``, dropping conflicts."""
    typed_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", f"int({column}) AS label"
    )
    return (
        typed_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("min(label) AS label"), expr("max(label) AS highest"))
        .filter("label = highest")
        .drop("highest")
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int = 0) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows by hashing ``key``.

    The rows are counted first so that the pre-filter keeps only slightly more than are needed.
    """
    hash_bucket = pmod(xxhash64(lit(seed), key), lit(_SAMPLE_HASH_BUCKETS))
    fraction = (1.1 * max_rows + 50) / max(df.count(), 1)
    return (
        df.filter(hash_bucket < fraction * _SAMPLE_HASH_BUCKETS)
        .orderBy(hash_bucket, key)
        .limit(max_rows)
    )


def materialize_large_table(df: DataFrame) -> DataFrame:
    """Like ``materialize_to_parquet``, but with zstd compression and eager shuffle file cleanup.

    Python stages receive small Arrow batches, as set by ``SMALL_ARROW_BATCH_CONF``.
    """
    with configured(df.sparkSession, _LOW_DISK_USAGE_CONF | SMALL_ARROW_BATCH_CONF):
        return materialize_to_parquet(df)
