"""Compare two snapshots of any table whose keys are unique and not null.

Comparisons use typed values, never their string representations. Null equals only null, strings
must match exactly, NaN equals NaN, array order matters and map entry order does not.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from tallyhouse.functions.quoting import identifier, string_literal, typed_literal
from tallyhouse.functions.text import format_value, type_label

MODIFIED = 1
NEW = 2
DELETED = 3

OLD_ROW = "_old"
NEW_ROW = "_new"
IN_BOTH = f"({OLD_ROW} IS NOT NULL AND {NEW_ROW} IS NOT NULL)"

Placeholders = Mapping[str, object]


def field_value_expr(struct_col: str, field: StructField) -> str:
    """Return the SQL expression that reads ``field`` from the struct column ``struct_col``."""
    return f"{struct_col}.{identifier(field.name)}"


class SnapshotComparison:
    """Build SQL expressions over *row pairs* from a set of key columns and compared columns.

    A row pair has the key columns and two structs of compared values, ``OLD_ROW`` and ``NEW_ROW``.
    A struct is null when the key is absent, so an all-null row still counts as present.

    ``columns`` defaults to all non-key columns. ``placeholders`` maps a column to a sentinel value
    that is treated as null, so switching between the two does not count as a change.
    """

    def __init__(
        self,
        old: StructType,
        new: StructType,
        keys: Sequence[str],
        columns: Sequence[str] | None = None,
        placeholders: Placeholders | None = None,
    ):
        if not keys:
            raise ValueError("A comparison needs at least one key column")
        if columns is None:
            columns = [
                name
                for name in dict.fromkeys(old.names + new.names)
                if name not in keys
            ]
        for name in (*keys, *columns):
            _validate_column_in_both(name, old, new)
        self.keys = list(keys)
        self.fields = [new[name] for name in columns]
        self._placeholders = placeholders or {}

    @property
    def key_names(self) -> list[str]:
        """The key column names, quoted for use in SQL expressions."""
        return [identifier(key) for key in self.keys]

    @property
    def values(self) -> str:
        """SQL expression that combines a row's compared columns into one struct."""
        return f"struct({', '.join(identifier(field.name) for field in self.fields)})"

    def pair(self, old: DataFrame, new: DataFrame, how: str) -> DataFrame:
        """Join two snapshots on the key columns to produce row pairs."""
        return old.selectExpr(*self.key_names, f"{self.values} AS {OLD_ROW}").join(
            new.selectExpr(*self.key_names, f"{self.values} AS {NEW_ROW}"),
            self.keys,
            how,
        )

    def differs(
        self, field: StructField, left: str = OLD_ROW, right: str = NEW_ROW
    ) -> str:
        """Return a null-safe SQL predicate for whether ``field`` differs between two structs."""
        return f"NOT ({self._comparable(left, field)} <=> {self._comparable(right, field)})"

    @property
    def any_differs(self) -> str:
        """SQL predicate for whether any compared column differs, for keys in both snapshots."""
        return (
            f"({' OR '.join(self.differs(field) for field in self.fields) or 'false'})"
        )

    @property
    def status(self) -> str:
        """SQL expression yielding ``MODIFIED``, ``NEW``, ``DELETED``, or null if unchanged."""
        return (
            f"CASE WHEN {OLD_ROW} IS NULL THEN {NEW} WHEN {NEW_ROW} IS NULL THEN {DELETED}"
            f" WHEN {self.any_differs} THEN {MODIFIED} END"
        )

    @property
    def changed_columns(self) -> str:
        """SQL expression listing the changed column names, sorted and comma-separated."""
        name_exprs = [
            f"if({self.differs(field)}, {string_literal(field.name)}, NULL)"
            for field in sorted(self.fields, key=lambda field: field.name)
        ]
        return f"concat_ws(',', {', '.join(name_exprs) or 'NULL'})"

    def cells(
        self,
        pairs_df: DataFrame,
        id_columns: Sequence[str],
        where: Callable[[StructField], str],
        describe: Callable[[StructField], Sequence[str]],
    ) -> DataFrame:
        """Unpivot the compared columns into one row per cell that matches ``where``.

        Each row has ``id_columns``, ``col_name`` and the expressions returned by ``describe``.
        """
        if not self.fields:
            raise ValueError("There is no compared column")
        cell_structs = ", ".join(
            f"if({where(field)}, struct({string_literal(field.name.upper())} AS col_name,"
            f" {', '.join(describe(field))}), NULL)"
            for field in self.fields
        )
        unpivoted_df = pairs_df.selectExpr(
            *id_columns, f"inline(array({cell_structs}))"
        )
        return unpivoted_df.filter("col_name IS NOT NULL")

    def statuses(self, pairs_df: DataFrame) -> DataFrame:
        """Return the keys and ``status`` of the row pairs that changed."""
        status_df = pairs_df.selectExpr(*self.key_names, f"{self.status} AS status")
        return status_df.filter("status IS NOT NULL")

    def changed_cells(self, pairs_df: DataFrame) -> DataFrame:
        """Return one row per changed cell of the modified rows, with both values as strings."""
        return self.cells(
            pairs_df.filter(f"{IN_BOTH} AND {self.any_differs}"),
            self.key_names,
            where=self.differs,
            describe=lambda field: [
                f"'{type_label(field.dataType)}' AS col_type",
                f"{format_value(field_value_expr(OLD_ROW, field), field.dataType)} AS col_old_value",
                f"{format_value(field_value_expr(NEW_ROW, field), field.dataType)} AS col_new_value",
            ],
        )

    def _comparable(self, struct_col: str, field: StructField) -> str:
        value_expr = field_value_expr(struct_col, field)
        if field.name in self._placeholders:
            placeholder = typed_literal(self._placeholders[field.name], field.dataType)
            value_expr = f"coalesce({value_expr}, {placeholder})"
        return maps_to_sorted_entries(value_expr, field.dataType)


def _validate_column_in_both(name: str, old: StructType, new: StructType) -> None:
    for side, schema in (("old", old), ("new", new)):
        if name not in schema.names:
            raise ValueError(f"The {side} snapshot has no column {name}")
    old_type, new_type = (schema[name].dataType.simpleString() for schema in (old, new))
    if old_type != new_type:
        raise ValueError(
            f"{name} is {old_type} in the old snapshot and {new_type} in the new"
        )


def maps_to_sorted_entries(value_expr: str, data_type: DataType) -> str:
    """Convert every map in ``value_expr`` to a sorted array of entries, which Spark can compare."""
    if "map<" not in data_type.simpleString():
        return value_expr
    if isinstance(data_type, MapType):
        entry_expr = f"struct(entry.key, {maps_to_sorted_entries('entry.value', data_type.valueType)})"
        return (
            f"sort_array(transform(map_entries({value_expr}), entry -> {entry_expr}))"
        )
    if isinstance(data_type, ArrayType):
        return f"transform({value_expr}, item -> {maps_to_sorted_entries('item', data_type.elementType)})"
    field_exprs = ", ".join(
        maps_to_sorted_entries(field_value_expr(value_expr, field), field.dataType)
        for field in data_type
    )
    return f"if({value_expr} IS NULL, NULL, struct({field_exprs}))"


def snapshot_status(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    placeholders: Placeholders | None = None,
) -> DataFrame:
    """Return the keys and ``status`` of every changed row, using a single full outer join."""
    comparison = SnapshotComparison(old.schema, new.schema, keys, columns, placeholders)
    return comparison.statuses(comparison.pair(old, new, "full"))


def snapshot_modified(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    placeholders: Placeholders | None = None,
) -> DataFrame:
    """Return the keys, ``status`` and ``changed_columns`` of rows modified between snapshots."""
    comparison = SnapshotComparison(old.schema, new.schema, keys, columns, placeholders)
    modified_df = comparison.pair(old, new, "inner").filter(comparison.any_differs)
    return modified_df.selectExpr(
        *comparison.key_names,
        f"{MODIFIED} AS status",
        f"{comparison.changed_columns} AS changed_columns",
    )


def snapshot_new(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys, ``status`` and values of rows that exist only in ``new``."""
    return _select_unmatched_rows(new, old, keys, NEW)


def snapshot_deleted(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys, ``status`` and last known values of rows that exist only in ``old``."""
    return _select_unmatched_rows(old, new, keys, DELETED)


def _select_unmatched_rows(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], status: int
) -> DataFrame:
    value_columns = [identifier(name) for name in df.columns if name not in keys]
    unmatched_df = df.join(other_df, list(keys), "left_anti")
    return unmatched_df.selectExpr(
        *map(identifier, keys), f"{status} AS status", *value_columns
    )


def snapshot_column_diff(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    placeholders: Placeholders | None = None,
) -> DataFrame:
    """Return the keys and ``col_name, col_type, col_old_value, col_new_value`` per changed cell.

    New and deleted rows are excluded.
    """
    comparison = SnapshotComparison(old.schema, new.schema, keys, columns, placeholders)
    return comparison.changed_cells(comparison.pair(old, new, "inner"))
