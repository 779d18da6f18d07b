"""Quoting and escaping of identifiers and literals in Spark SQL expressions."""

import re

from pyspark.sql.types import DataType


def identifier(name: str) -> str:
    """Quote ``name`` as a column identifier, rejecting names that trigger variable substitution."""
    if "${" in name:
        raise ValueError(f"Spark SQL cannot quote the column name {name}")
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Quote ``text`` as a string literal, also escaping it against variable substitution."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"


def typed_literal(value: object, data_type: DataType) -> str:
    """Return a SQL literal of ``data_type`` for a scalar value.

    The value is cast from a string, which avoids time zone conversion of naive datetimes.
    """
    literal = "NULL" if value is None else string_literal(str(value))
    return f"CAST({literal} AS {data_type.simpleString()})"
