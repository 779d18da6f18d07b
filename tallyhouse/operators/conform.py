"""Conform input DataFrames to a declared schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tallyhouse.functions.quoting import identifier, string_literal, typed_literal
from tallyhouse.functions.text import empty_as_null, parse

BAD_COLUMNS = "bad_columns"


def conform_table(
    df: DataFrame,
    schema: StructType | str,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Return ``df`` with exactly the columns of ``schema``, followed by ``bad_columns``.

    Empty strings become null and whitespace is not trimmed. Values that cannot be cast to their
    declared type also become null, and their columns are listed in ``bad_columns``. No rows are
    dropped. ``defaults`` fill columns that are missing from ``df``; they never replace nulls.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    defaults = defaults or {}
    if unknown_columns := sorted(set(defaults) - set(target_schema.names)):
        raise ValueError(
            f"Defaults are given for undeclared columns: {unknown_columns}"
        )

    select_exprs, failure_exprs = [], []
    for field in target_schema:
        quoted_name = identifier(field.name)
        if field.name in df.columns:
            raw_expr, cast_expr = _build_raw_and_cast_exprs(
                df.schema[field.name], field.dataType
            )
            cast_failed = f"{raw_expr} IS NOT NULL AND {cast_expr} IS NULL"
            failure_exprs.append(
                f"if({cast_failed}, {string_literal(field.name)}, NULL)"
            )
        else:
            cast_expr = typed_literal(defaults.get(field.name), field.dataType)
        select_exprs.append(f"{cast_expr} AS {quoted_name}")
    bad_columns = (
        f"array_compact(CAST(array({', '.join(failure_exprs)}) AS ARRAY<STRING>))"
    )
    return df.selectExpr(*select_exprs, f"{bad_columns} AS {BAD_COLUMNS}")


def _build_raw_and_cast_exprs(
    source_field: StructField, target_type: DataType
) -> tuple[str, str]:
    quoted_name = identifier(source_field.name)
    if isinstance(source_field.dataType, StringType):
        return empty_as_null(quoted_name), parse(quoted_name, target_type)
    return quoted_name, f"try_cast({quoted_name} AS {target_type.simpleString()})"
