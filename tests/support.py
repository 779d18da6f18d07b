"""Helpers for building test tables, comparing results and injecting job failures."""

import math
from collections import Counter
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources import files
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.store import Store


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples; ``schema`` is a key of ``SCHEMAS`` or a DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, schema: str, rows) -> DataFrame:
    """Build a DataFrame from tuples; see ``make_arrow_table`` for the ``schema`` argument."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.collect()]


def assert_rows_equal(actual, expected) -> None:
    """Assert that both inputs have the same rows, ignoring order and float rounding errors."""
    actual, expected = (
        (
            collect_rows(rows)
            if isinstance(rows, DataFrame)
            else [tuple(row) for row in rows]
        )
        for rows in (actual, expected)
    )
    extra, missing = (
        sorted((Counter(left) - Counter(right)).elements(), key=_non_float_sort_key)
        for left, right in ((actual, expected), (expected, actual))
    )
    rows_match = len(extra) == len(missing) and all(map(_close, extra, missing))
    assert (
        rows_match
    ), f"{len(extra)} unexpected: {extra[:5]}\n{len(missing)} missing: {missing[:5]}"


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _close(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )


def sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if name in statement:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
                )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def query_rows(data_dir: str, statement: str) -> list[tuple]:
    return sql(data_dir, statement)[1]


def reopen_store(store: Store) -> Store:
    """Open a new ``Store`` on the same root, as a restarted job would."""
    return Store(store.spark, store.root)


@contextmanager
def failing_commit(after: int = 0):
    """Inject a commit failure after ``after`` successful commits and expect the job to raise.

    The data files of the failing commit have already been written at that point.
    """
    create_text = files.create_text
    commit_counter = count()

    def create_or_fail(*args):
        if next(commit_counter) >= after:
            raise OSError("simulated stop")
        create_text(*args)

    expect_failure = pytest.raises(
        (OSError, StreamingQueryException), match="simulated stop"
    )
    with patch.object(files, "create_text", create_or_fail), expect_failure:
        yield


def drop_last_checkpoint_commit(store: Store, stream_name: str) -> None:
    """Simulate a crash after the last micro-batch was stored but before its checkpoint commit."""
    commits_dir = Path(store.root, "checkpoints", stream_name, "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
