"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_workspaces_to_clear: ContextVar[list["Workspace"]] = ContextVar("workspaces_to_clear")


def _get_scratch_root(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, defaulting to a temp one in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir and files.is_subpath(spark, current_dir, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``. Use for results with few columns that several later steps read."""
    _get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space as Parquet and read it back.

    The write costs more than ``checkpoint_dataframe``, but later steps benefit from column pruning,
    and the planner has accurate size statistics when it chooses a join strategy.
    """
    return Workspace(df.sparkSession).keep("rows", df)


class Workspace:
    """Named intermediate tables for an iterative algorithm, replaced on each iteration.

    Unlike ``checkpoint()``, a Parquet table gives the planner its actual size rather than an
    estimate that compounds with every iteration. Only the latest version of each table is retained.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._written: dict[str, str] = {}
        _workspaces_to_clear.get([]).append(self)

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back, invalidating the previous table of that name."""
        path = new_scratch_path(self._spark, name)
        df.write.parquet(path)
        self._discard(name)
        self._written[name] = path
        return self._spark.read.schema(df.schema).parquet(path)

    def folder(self, name: str) -> str:
        """Return a new path for the caller to write to, which is deleted along with the tables."""
        self._discard(name)
        return self._written.setdefault(name, new_scratch_path(self._spark, name))

    def clear(self) -> None:
        """Delete all tables written by this workspace."""
        for name in list(self._written):
            self._discard(name)

    def _discard(self, name: str) -> None:
        if name in self._written:
            fs, hadoop_path = files.get_fs_and_path(
                self._spark, self._written.pop(name)
            )
            fs.delete(hadoop_path, True)


@contextmanager
def clearing_scratch() -> Iterator[None]:
    """On exit, clear workspaces created in this context so repeated jobs do not accumulate them."""
    token = _workspaces_to_clear.set(workspaces := [])
    try:
        yield
    finally:
        _workspaces_to_clear.reset(token)
        for workspace in workspaces:
            workspace.clear()
