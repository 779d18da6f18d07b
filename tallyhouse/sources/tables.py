"""Readers for a data directory, where table ``t`` is the file or directory ``t.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, desc, expr, lit, raise_error, when
from pyspark.sql.types import StructType

from tallyhouse.functions.quoting import typed_literal
from tallyhouse.sources import files
from tallyhouse.sources.schemas import SCHEMAS

BYTES_PER_BATCH = 256 * 1024**3

# Spark infers int for small numbers in partition directory names.
_COMPATIBLE_TYPES = {"bigint": "int"}

# Sentinel values that a stream reads for a column missing from a file; never found in real data.
_NULL_SENTINELS = {
    "integer": -2_147_483_629,
    "long": -9_223_372_036_854_775_783,
    "decimal": -9_999_999_999_999_937,
    "string": "\uffffabsent\uffff",
    "timestamp_ntz": "1600-02-29 01:02:03.040506",
}


class SchemaMismatchError(ValueError):
    """Raised when a table's expected columns are missing or have the wrong types."""


def list_available_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the names of the declared tables that exist in ``data_dir``."""
    file_names = files.list_names(spark, data_dir)
    return [name for name in SCHEMAS if f"{name}.parquet" in file_names]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the declared schema, e.g. for tickets before sales open."""
    return spark.range(0).select().to(StructType.fromDDL(SCHEMAS[name]))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a table's existing and new files, for jobs that do not depend on ordering."""
    return read_parquet_stream(
        spark, f"{data_dir}/{name}.parquet", SCHEMAS[name], bytes_per_batch
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream a single Parquet file, or the existing and new files in a directory."""
    if files.is_file(spark, path):
        # The file stream source accepts a single file only as a glob pattern.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return read_validated_stream(
        spark, path, schema, maxBytesPerTrigger=bytes_per_batch
    )


def read_validated_stream(
    spark: SparkSession, path: str, schema: str, **options: object
) -> DataFrame:
    """Read a Parquet stream, failing the batch before any commit if a file lacks a declared column.

    Spark would read a missing column as nulls. A sentinel default detects it instead, which
    validates every file without extra listing or footer reads. Once the file is fixed or removed,
    the query can be restarted. Type mismatches fail in Spark's own reader.
    """
    declared_schema = StructType.fromDDL(schema)
    error_expr = lit(None)
    for field in declared_schema:
        if field.dataType.typeName() in _NULL_SENTINELS:
            sentinel = typed_literal(
                _NULL_SENTINELS[field.dataType.typeName()], field.dataType
            )
            field.metadata = {"EXISTS_DEFAULT": sentinel}
            message = concat(
                lit(f"{field.name} is missing from "), "_metadata.file_path"
            )
            is_missing = col(field.name) == expr(sentinel)
            error_expr = when(is_missing, raise_error(message)).otherwise(error_expr)
    df = (
        spark.readStream.schema(declared_schema)
        .options(**options)
        .parquet(path)
        .filter(error_expr.isNull())
    )
    # Overwrite the column metadata so the sentinel defaults do not leak into a stored schema.
    output_columns = (
        col(name).alias(name, metadata={"checked": True}) for name in df.columns
    )
    return df.select(*output_columns)


def hash_file_listing(spark: SparkSession, data_dir: str, name: str) -> int | None:
    """Hash the paths, sizes and modification times of a table's files without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    listing_df = reader.load(f"{data_dir}/{name}.parquet")
    return listing_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def get_load_ids(df: DataFrame, column: str, latest: int | None = None) -> list[int]:
    """Return the distinct load IDs in ``column``, ascending, optionally only the ``latest`` N.

    Only one value per load is collected to the driver, regardless of load size.
    """
    load_ids_df = df.select(column).distinct()
    rows = (
        load_ids_df.orderBy(desc(column)).take(latest)
        if latest
        else load_ids_df.collect()
    )
    return sorted(load_id for (load_id,) in rows)


def get_column_types(schema: StructType) -> dict[str, str]:
    """Map each column name to its type string, ignoring nullability."""
    return {field.name: field.dataType.simpleString() for field in schema}


def validate_table_schemas(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> None:
    """Raise ``SchemaMismatchError`` listing all missing tables and missing or mistyped columns.

    Spark reads a declared column that is missing from the files as nulls, so without this check a
    renamed column would silently corrupt the results.
    """
    errors = []
    available_tables = list_available_tables(spark, data_dir)
    for name in names:
        if name not in available_tables:
            errors.append(f"{name} is missing")
            continue
        actual_types = get_column_types(
            spark.read.parquet(f"{data_dir}/{name}.parquet").schema
        )
        errors += [
            f"{name}.{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
            for column, expected_type in get_column_types(
                StructType.fromDDL(SCHEMAS[name])
            ).items()
            if actual_types.get(column)
            not in (expected_type, _COMPATIBLE_TYPES.get(expected_type, expected_type))
        ]
    if errors:
        raise SchemaMismatchError("; ".join(errors))
