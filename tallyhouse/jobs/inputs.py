"""Resolve job input tables, preferring the store and falling back to the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import Period
from tallyhouse.jobs import sales_tables, snapshots
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import (
    list_available_tables,
    validate_table_schemas,
    hash_file_listing,
    read_table,
)

_STORED_TABLES_BY_INPUT = {
    "fact_history": snapshots.HISTORY,
    "sprzedaz": sales_tables.SALES,
    "pracownicy": sales_tables.EMPLOYEES,
    "regiony": sales_tables.REGIONS,
}


class Inputs:
    """Reads the current input tables from a data directory and a store, both optional."""

    def __init__(self, spark: SparkSession, data_dir: str | None, store: Store | None):
        self.spark = spark
        self.data_dir = data_dir
        self.store = store

    def names(self) -> set[str]:
        """Return the names of the available standard tables."""
        source_tables = (
            list_available_tables(self.spark, self.data_dir) if self.data_dir else []
        )
        return {*source_tables, *filter(self._is_stored, _STORED_TABLES_BY_INPUT)}

    def check(self, *names: str) -> None:
        """Raise ``SchemaMismatchError`` unless each table is stored or matches its declared schema."""
        if source_tables := [name for name in names if not self._is_stored(name)]:
            if self.data_dir is None:
                raise SchemaMismatch(
                    f"{', '.join(source_tables)} must be stored, or a data folder given"
                )
            validate_table_schemas(self.spark, self.data_dir, source_tables)

    def read(self, name: str) -> DataFrame:
        """Read the current version of a standard table."""
        if self._is_stored(name):
            return self.store.read(_STORED_TABLES_BY_INPUT[name])
        self.check(name)
        return read_table(self.spark, self.data_dir, name)

    def sales(self, period: Period) -> DataFrame:
        """Read sales covering at least ``period``, pruning other months if the table is stored."""
        if self._is_stored("sprzedaz"):
            return sales_tables.read_sales_for_period(self.store, period)
        return self.read("sprzedaz")

    def version(self, name: str) -> str:
        """Return a version string that changes whenever the table does."""
        if self._is_stored(name):
            return f"commit {self.store.version(_STORED_TABLES_BY_INPUT[name])}"
        return f"files {hash_file_listing(self.spark, self.data_dir, name)}"

    def _is_stored(self, name: str) -> bool:
        return bool(
            self.store
            and name in _STORED_TABLES_BY_INPUT
            and self.store.has(_STORED_TABLES_BY_INPUT[name])
        )
