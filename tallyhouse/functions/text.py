"""Strict parsing and canonical string formatting of typed values."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallyhouse.functions.quoting import string_literal

# Accepted formats for input strings. Year 0000 is invalid.
_INTEGER_PATTERN = "-?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + "( [0-9]{2}:[0-9]{2}:[0-9]{2})?"

_DATETIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def full_match(value: str, pattern: str) -> str:
    """Test whether all of ``value`` matches. Unlike ``$``, this rejects a trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({value} RLIKE {string_literal(anchored)})"


def empty_as_null(value: str) -> str:
    """Convert an empty string to null, without trimming whitespace."""
    return f"nullif({value}, '')"


def parse(value: str, target_type: DataType) -> str:
    """Parse the string ``value`` as ``target_type``, returning null if its format is invalid.

    A plain cast would trim whitespace, round extra decimal places and complete partial dates,
    silently accepting malformed values.
    """
    if isinstance(target_type, StringType):
        return empty_as_null(value)
    cast_expr = f"try_cast({value} AS {target_type.simpleString()})"
    pattern = _pattern_for_type(target_type)
    return (
        f"CASE WHEN {full_match(value, pattern)} THEN {cast_expr} END"
        if pattern
        else cast_expr
    )


def is_unparseable(value: str, target_type: DataType) -> str:
    """Test whether ``value`` is a non-empty string that ``parse`` rejects."""
    return (
        f"({empty_as_null(value)} IS NOT NULL AND {parse(value, target_type)} IS NULL)"
    )


def _pattern_for_type(target_type: DataType) -> str | None:
    if isinstance(target_type, DecimalType):
        integer_part = (
            f"-?[0-9]{{1,{max(target_type.precision - target_type.scale, 1)}}}"
        )
        return integer_part + (
            f"([.][0-9]{{1,{target_type.scale}}})?" if target_type.scale else ""
        )
    if isinstance(target_type, IntegralType):
        return _INTEGER_PATTERN
    if isinstance(target_type, DateType):
        return _DATE_PATTERN
    return _TIMESTAMP_PATTERN if isinstance(target_type, _DATETIME_TYPES) else None


def type_label(data_type: DataType) -> str:
    """Return the type name reported in a cell-level diff."""
    if isinstance(data_type, StringType):
        return "VARCHAR2"
    if isinstance(data_type, NumericType):
        return "NUMBER"
    if isinstance(data_type, _DATETIME_TYPES):
        return "DATE"
    return data_type.typeName().upper()


def format_value(value: str, data_type: DataType) -> str:
    """Format ``value`` as a report string, independent of the session time zone and ANSI mode.

    Numbers have no exponent, no trailing fractional zeros and no leading zero before the decimal
    point (``10``, ``0``, ``-.5``). Dates and timestamps use ``yyyy-MM-dd HH:mm:ss``. Nested values
    are serialized as JSON.
    """
    if isinstance(data_type, DecimalType):
        return _strip_redundant_zeros(value)
    if isinstance(data_type, (FloatType, DoubleType)):
        # NaN, infinities and values that do not round-trip through a decimal keep Spark's notation.
        decimal_expr = f"try_cast(string({value}) AS DECIMAL(38, 18))"
        is_lossless = f"CAST({decimal_expr} AS {data_type.simpleString()}) = {value}"
        return f"if({is_lossless}, {_strip_redundant_zeros(decimal_expr)}, string({value}))"
    if isinstance(data_type, TimestampType):
        value = f"timestampadd(MICROSECOND, unix_micros({value}), TIMESTAMP_NTZ '1970-01-01')"
    if isinstance(data_type, _DATETIME_TYPES):
        return f"substring_index(string(CAST({value} AS TIMESTAMP_NTZ)), '.', 1)"
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return f"to_json({value}, map('ignoreNullFields', 'false', 'timeZone', 'UTC'))"
    return f"string({value})"


def _strip_redundant_zeros(decimal_expr: str) -> str:
    # try_cast never uses scientific notation, whereas cast does outside ANSI mode.
    string_expr = f"try_cast({decimal_expr} AS STRING)"
    trimmed_expr = f"regexp_replace({string_expr}, '[.]0*$|([.][0-9]*[1-9])0+$', '$1')"
    return f"regexp_replace({trimmed_expr}, '^(-?)0[.]', '$1.')"
