"""A Parquet table store with atomic multi-table commits.

Overwriting a Parquet directory deletes the old rows before the new ones exist. Jobs therefore
write to new directories and then publish one small commit file, which lists the current
directories of every table and each job's progress::

    <root>/<table>/write=<id>/[<partition>=<value>/]part-*.parquet
    <root>/commits/<number>.json

Tables with keys also support row-level changes. These are appended to a change table,
``<table>_changes``, and merged on read until compaction applies them to the base table.

A job that stops before committing has no visible effect, and files are never deleted.
"""

import json
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tallyhouse.session import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import SchemaMismatchError, get_column_types

Progress = Mapping[str, Any]

# The directory name Spark uses for null or empty partition values.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A stored table's name, partitioning and keys.

    ``partition`` names a table column or, if ``derived_as`` is set, a hidden column computed from
    that SQL expression. ``keys`` is the primary key, used for row-level changes.
    """

    name: str
    partition: str | None = None
    derived_as: str | None = None
    keys: tuple[str, ...] = ()

    @property
    def changes(self) -> "Table":
        """The change table that holds pending row-level changes."""
        return Table(f"{self.name}_changes")

    @property
    def partition_value(self) -> Column:
        """A column expression for each row's partition value."""
        value_sql = f"nullif(string({self.derived_as or self.partition}), '')"
        return expr(f"coalesce({value_sql}, '{_NULL_PARTITION_VALUE}')")

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df``, collecting one row per partition."""
        return [
            value for (value,) in df.select(self.partition_value).distinct().collect()
        ]

    def replace(self, df: DataFrame) -> "Write":
        """Return a write that overwrites the whole table with ``df``."""
        return Write(self, df, replaces=None)

    def append(self, df: DataFrame) -> "Write":
        """Return a write that appends ``df``, creating the table if needed."""
        return Write(self, df, replaces=frozenset())

    def replace_partitions(self, partitions: Iterable[str], df: DataFrame) -> "Write":
        """Return a write that clears ``partitions`` and appends ``df``, keeping all other files."""
        return Write(self, df, replaces=frozenset(partitions))


@dataclass(frozen=True)
class Write:
    """A pending write: new rows and the partitions or directories they replace (None for all)."""

    table: Table
    rows: DataFrame
    replaces: frozenset[str] | None


class Store:
    """The tables under one root directory, as of the latest commit when the store was opened.

    A store supports one writer at a time. If another writer commits first, the commit fails
    with ``FileExistsError`` and the job can be retried.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits = f"{self.root}/commits"
        self._state = {"number": 0, "tables": {}, "progress": {}}
        if commit_files := files.list_names(spark, self._commits):
            self._state = json.loads(
                files.read_text(spark, f"{self._commits}/{commit_files[-1]}")
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "store"))

    def has(self, table: Table) -> bool:
        """Return whether ``table`` exists in the store."""
        return table.name in self._state["tables"]

    def progress(self, key: str, default: Any = None) -> Any:
        """Return the last committed progress value for ``key``."""
        return self._state["progress"].get(key, default)

    def table(self, name: str) -> Table:
        """Return the table ``name`` with its stored partitioning and keys."""
        partition, derived_as, keys = self._entry(Table(name))["layout"]
        return Table(name, partition, derived_as, tuple(keys))

    def tables(self) -> list[Table]:
        """Return all stored tables."""
        return [self.table(name) for name in self._state["tables"]]

    def version(self, table: Table) -> int:
        """Return the number of the last commit that wrote to ``table`` or its change table."""
        return max(
            self._entry(t)["commit"] for t in (table, table.changes) if self.has(t)
        )

    def has_passed(self, folder: str) -> bool:
        """Return whether ``folder`` was written for a commit number that is already taken."""
        commit_match = re.match(r"write=c(\d+)-", folder)
        return bool(commit_match) and int(commit_match[1]) <= self._state["number"]

    def folders(self, table: Table) -> dict[str, str | None]:
        """Return the current directories of ``table``, mapped to their partition values."""
        return self._entry(table)["folders"]

    def partitions(self, table: Table) -> list[str]:
        """Return the non-empty partitions of ``table``, ignoring pending changes."""
        return sorted(set(self.folders(table).values()) - {None})

    def read(
        self,
        table: Table,
        partitions: Iterable[str] | None = None,
        keys: DataFrame | Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read a snapshot of ``table``, optionally filtered by ``partitions`` and ``keys``.

        ``keys`` is a DataFrame of keys, or a function that filters on the key columns only.
        Later commits do not affect the result.
        """

        def filter_by_keys(df: DataFrame) -> DataFrame:
            if keys is None:
                return df
            if callable(keys):
                return keys(df)
            return df.join(keys, list(table.keys), "left_semi").select(*df.columns)

        table, folders = self.table(table.name), self.folders(table)
        partition_set = None if partitions is None else set(partitions)
        selected_folders = [
            folder
            for folder in folders
            if partition_set is None or folders[folder] in partition_set
        ]
        base_df = filter_by_keys(self.read_folders(table, selected_folders))
        if not self.has(table.changes):
            return base_df
        changes_df = filter_by_keys(self.read(table.changes))
        latest_df = changes_df.groupBy(*table.keys).agg(
            expr("max_by(struct(*), _commit) AS latest")
        )
        upserts_df = latest_df.select("latest.*").filter("NOT _deleted")
        if partition_set is not None:
            upserts_df = upserts_df.filter(table.partition_value.isin(partition_set))
        unchanged_df = base_df.join(changes_df, list(table.keys), "left_anti")
        return unchanged_df.select(*base_df.columns).union(
            upserts_df.select(*base_df.columns)
        )

    def read_folders(self, table: Table, folders: Iterable[str]) -> DataFrame:
        """Read the given directories of ``table`` without applying pending changes."""
        base_path = f"{self.root}/{table.name}"
        schema = StructType.fromJson(self._entry(table)["schema"])
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).to(
            schema
        )

    def amend(self, table: Table, df: DataFrame, deleted: str = "false") -> Write:
        """Return a write that upserts the rows of ``df``, or deletes those matching ``deleted``.

        ``df`` must have one row per key. The cost depends only on the size of ``df``, because the
        base table's files are not rewritten.
        """
        columns = StructType.fromJson(self._entry(table)["schema"]).names
        metadata_exprs = (
            f"{deleted} AS _deleted",
            f"{self._state['number'] + 1}L AS _commit",
        )
        return table.changes.append(df.selectExpr(*columns, *metadata_exprs))

    def upsert(self, table: Table, df: DataFrame, keys: Sequence[str]) -> Write:
        """Return a write that upserts ``df`` on ``keys``.

        The keys must determine the partition; only partitions that receive rows are rewritten.
        """
        if not self.has(table):
            return table.replace(df)
        affected_partitions = table.partitions_of(df) if table.partition else None
        merged_df = df.unionByName(
            self.read(table, affected_partitions).join(df, list(keys), "left_anti")
        )
        if affected_partitions is None:
            return table.replace(merged_df)
        return table.replace_partitions(affected_partitions, merged_df)

    def emptying(self, table: Table) -> list[Write]:
        """Return the writes that truncate ``table``, or an empty list if it does not exist."""
        return [table.replace(self.read(table).limit(0))] if self.has(table) else []

    def seed(self, tables: Mapping[Table, DataFrame]) -> None:
        """Create and populate any of ``tables`` that do not exist yet."""
        writes = [
            table.replace(df) for table, df in tables.items() if not self.has(table)
        ]
        if writes:
            self.commit(writes)

    def commit(self, writes: Sequence[Write], progress: Progress | None = None) -> None:
        """Run ``writes`` concurrently, then commit them atomically with ``progress``."""
        for write in writes:
            self._check_columns(write)
        commit_number = self._state["number"] + 1
        tables = dict(self._state["tables"])
        for write, folders in zip(
            writes, run_concurrently(self.spark, self._write_files, writes)
        ):
            entry = _apply_write_to_entry(tables.get(write.table.name), write, folders)
            tables[write.table.name] = entry | {"commit": commit_number}
            if write.replaces is None:
                tables.pop(write.table.changes.name, None)
        state = {
            "number": commit_number,
            "tables": tables,
            "progress": {**self._state["progress"], **(progress or {})},
        }
        file_name = f"{state['number']:012d}.json"
        files.create_text(self.spark, self._commits, file_name, json.dumps(state))
        self._state = state

    def _entry(self, table: Table) -> dict[str, Any]:
        if not self.has(table):
            raise LookupError(f"{self.root} has no table {table.name}")
        return self._state["tables"][table.name]

    def _check_columns(self, write: Write) -> None:
        if write.replaces is None or not self.has(write.table):
            return
        expected_types = get_column_types(
            StructType.fromJson(self._entry(write.table)["schema"])
        )
        actual_types = get_column_types(write.rows.schema)
        if actual_types != expected_types:
            raise SchemaMismatchError(
                f"{write.table.name} has the columns {expected_types}, not {actual_types}"
            )

    def _write_files(self, write: Write) -> dict[str, str | None]:
        """Write to a new directory and return its data directories, mapped to partition values."""
        table, df = write.table, write.rows
        folder = f"write=c{self._state['number'] + 1}-{uuid4().hex[:12]}"
        path = f"{self.root}/{table.name}/{folder}"
        if table.partition is None:
            df.write.parquet(path)
            return {folder: None}
        if table.derived_as:
            df = df.withColumn(table.partition, expr(table.derived_as))
        # Rebalance so small partitions coalesce into one file and large ones split across tasks.
        df.hint("rebalance", table.partition).write.partitionBy(
            table.partition
        ).parquet(path)
        return {
            f"{folder}/{name}": unquote(name.partition("=")[2])
            for name in files.list_names(self.spark, path)
        }


def _apply_write_to_entry(
    entry: dict[str, Any] | None, write: Write, new_folders: dict[str, str | None]
) -> dict[str, Any]:
    if entry is None or write.replaces is None:
        return {
            "schema": write.rows.schema.toNullable().jsonValue(),
            "layout": [write.table.partition, write.table.derived_as, write.table.keys],
            "folders": new_folders,
        }
    retained_folders = {
        folder: partition
        for folder, partition in entry["folders"].items()
        if write.replaces.isdisjoint((folder, partition))
    }
    return entry | {"folders": retained_folders | new_folders}
