"""Validate tables against the integrity constraints that a database would enforce on write."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame

from tallyhouse.functions.quoting import identifier, string_literal


@dataclass(frozen=True)
class ForeignKey:
    """Values of ``columns`` must exist in ``parent_columns`` of the table named ``parent``."""

    columns: Sequence[str]
    parent: str
    parent_columns: Sequence[str]


@dataclass(frozen=True)
class TableConstraints:
    """Constraints for one table. Declare a primary key as both ``unique`` and ``not_null``."""

    not_null: Sequence[str] = ()
    unique: Sequence[Sequence[str]] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: Sequence[ForeignKey] = ()


def constraint_violations(
    tables: Mapping[str, DataFrame], constraints: Mapping[str, TableConstraints]
) -> DataFrame:
    """Return one row per violation: ``table_name, rule, column_name, key_value, row_count``.

    Unique and foreign key checks produce a row per violating value, with composite keys joined by
    commas; they skip rows with a null in the key. Not-null and length checks produce a row per
    column, with ``*`` as the value. Lengths are measured in code points.
    """
    violation_dfs = [
        violation_df.selectExpr(f"{string_literal(name)} AS table_name", "*")
        for name, table_constraints in constraints.items()
        for violation_df in _check_table_constraints(
            tables[name], table_constraints, tables
        )
    ]
    if not violation_dfs:
        raise ValueError("There is no rule to check")
    return reduce(DataFrame.unionByName, violation_dfs)


def _check_table_constraints(
    df: DataFrame, constraints: TableConstraints, tables: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    if constraints.not_null or constraints.max_length:
        yield _count_column_violations(df, constraints)
    for columns in constraints.unique:
        yield _format_key_violations(
            "unique", columns, _count_by_key(df, columns).filter("count > 1")
        )
    for foreign_key in constraints.foreign_keys:
        # Aggregate to one row per key before joining, so a hot parent key cannot skew the join.
        parent_keys = _select_non_null_keys(
            tables[foreign_key.parent], foreign_key.parent_columns
        )
        orphans = _count_by_key(df, foreign_key.columns).join(
            parent_keys, parent_keys.columns, "left_anti"
        )
        yield _format_key_violations("foreign_key", foreign_key.columns, orphans)


def _count_column_violations(df: DataFrame, constraints: TableConstraints) -> DataFrame:
    """Count all not-null and max-length violations in a single scan."""
    checks = [
        ("not_null", name, f"{identifier(name)} IS NULL")
        for name in constraints.not_null
    ]
    checks += [
        ("max_length", name, f"length({identifier(name)}) > {limit}")
        for name, limit in constraints.max_length.items()
    ]
    count_exprs = ", ".join(
        f"struct('{rule}' AS rule, {string_literal(name)} AS column_name,"
        f" '*' AS key_value, count_if({is_violation}) AS row_count)"
        for rule, name, is_violation in checks
    )
    violation_counts = df.selectExpr(f"array({count_exprs}) AS counts").selectExpr(
        "inline(counts)"
    )
    return violation_counts.filter("row_count > 0")


def _select_non_null_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    key_exprs = [f"{identifier(name)} AS part_{i}" for i, name in enumerate(columns)]
    all_not_null = " AND ".join(f"{identifier(name)} IS NOT NULL" for name in columns)
    return df.filter(all_not_null).selectExpr(*key_exprs)


def _count_by_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    keys_df = _select_non_null_keys(df, columns)
    return keys_df.groupBy(*keys_df.columns).count()


def _format_key_violations(
    rule: str, columns: Sequence[str], key_counts: DataFrame
) -> DataFrame:
    key_exprs = ", ".join(f"string({name})" for name in key_counts.columns[:-1])
    return key_counts.selectExpr(
        f"'{rule}' AS rule",
        f"{string_literal(','.join(columns))} AS column_name",
        f"concat_ws(',', {key_exprs}) AS key_value",
        "count AS row_count",
    )
