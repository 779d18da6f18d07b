"""Hot key detection and skew-resistant many-to-one joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tallyhouse.functions.quoting import identifier
from tallyhouse.session import broadcast_bytes

SALT = "_salt"

_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType)
_BYTES_PER_FIELD = 24

# A frequent-items sketch of this size estimates any key's count to within 0.05% of the row count.
_MAX_TRACKED_KEYS = 4_096
_MIN_HOT_KEY_SHARE = 0.001

# Broadcast size of one 64-bit Bloom filter word, and the maximum number of keys per word.
# At that load, the false positive rate is about 50%.
_BLOOM_BYTES_PER_WORD = 64
_BLOOM_KEYS_PER_WORD = 40


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salt_column(spark: SparkSession, spread_by: str) -> Column:
    """Return a salt that spreads a group across all shuffle partitions.

    The salt is a hash of ``spread_by``, so it is deterministic across task retries.
    """
    return expr(
        f"pmod(xxhash64({identifier(spread_by)}), {4 * get_shuffle_parallelism(spark)})"
    )


def key_hash_expr(keys: Sequence[str]) -> str:
    """Return a SQL expression for the 64-bit hash of the key columns."""
    return f"xxhash64({', '.join(map(identifier, keys))})"


def hot_key_hashes_expr(keys: Sequence[str], min_share: float) -> str:
    """Return a SQL aggregate of up to 1,000 key hashes, each with over ``min_share`` of rows."""
    min_share = max(min_share, _MIN_HOT_KEY_SHARE)
    top_keys = f"approx_top_k({key_hash_expr(keys)}, {round(1 / min_share)}, {_MAX_TRACKED_KEYS})"
    return f"filter({top_keys}, entry -> entry.count > count(*) * {min_share!r}D).item"


def has_hot_key_expr(spark: SparkSession, keys: Sequence[str]) -> str:
    """Return a SQL aggregate that is true if any key exceeds one partition's share of the rows."""
    max_key_count = f"coalesce(get(approx_top_k({key_hash_expr(keys)}, 1, {_MAX_TRACKED_KEYS}), 0).count, 0)"
    return f"{max_key_count} > count(*) * {max(1 / get_shuffle_parallelism(spark), _MIN_HOT_KEY_SHARE)!r}D"


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Evaluate ``has_hot_key_expr`` on ``df``. Triggers one scan."""
    spark = df.sparkSession
    return (
        df.coalesce(get_shuffle_parallelism(spark))
        .selectExpr(has_hot_key_expr(spark, keys))
        .first()[0]
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within the broadcast limit, in one scan."""
    max_bytes = broadcast_bytes(df.sparkSession)
    variable_fields = [
        field
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    if max_bytes == 0 or not all(
        isinstance(field.dataType, _VARIABLE_WIDTH_TYPES) for field in variable_fields
    ):
        return False
    size_exprs = [f"{_BYTES_PER_FIELD * len(df.columns)}L"]
    size_exprs += [
        f"coalesce(octet_length({identifier(field.name)}), 0)"
        for field in variable_fields
    ]
    return (
        df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
        <= max_bytes
    )


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key_count: int) -> DataFrame:
    """Filter ``df`` to the rows that match ``keys_df``, allowing false positives.

    Rows with the same key are either all kept or all dropped. ``keys_df``, which has ``key_count``
    rows, is built into a Bloom filter that fits the session's broadcast limit, so ``df`` is
    filtered during its scan. With too many keys, this falls back to an exact shuffle semi join.
    """
    num_words = broadcast_bytes(df.sparkSession) // _BLOOM_BYTES_PER_WORD
    if key_count >= num_words * _BLOOM_KEYS_PER_WORD:
        return df.join(keys_df.distinct(), keys_df.columns, "left_semi").select(
            *df.columns
        )
    key_hash = key_hash_expr(keys_df.columns)
    word_index = f"pmod(shiftright({key_hash}, 12), {num_words})"
    bitmask = f"(shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(shiftright({key_hash}, 6) & 63)))"
    # Cast the keys to the types in df, because a hash depends on the type as well as the value.
    typed_keys = keys_df.withColumns(
        {name: col(name).try_cast(df.schema[name].dataType) for name in keys_df.columns}
    )
    bloom_filter = typed_keys.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bitmask}) AS _marks")
    )
    might_contain = expr(f"{word_index} = _word AND ({bitmask} & ~_marks) = 0")
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` using the cheapest skew-safe strategy.

    ``lookup_df`` must have at most one row per key. It is broadcast if small enough; otherwise
    the join falls back to ``shuffle_lookup_join``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The size and skew checks scan
    both sides, so checkpoint any input that is expensive to compute.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return shuffle_lookup_join(df, lookup_df, keys, spread_by=spread_by, how=how)


def shuffle_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join like ``lookup_join``, skipping the size check for a lookup that grows with ``df``.

    This is a plain shuffle join unless there is a hot key. In that case ``df`` is salted by
    ``spread_by``, a column that varies within a key, and each lookup row is replicated only to the
    salt values that occur for its key.
    """
    keys = list(keys)
    if not has_hot_key(df, keys):
        return df.join(lookup_df, keys, how)
    salted = df.withColumn(SALT, salt_column(df.sparkSession, spread_by))
    replicated_lookup = salted.select(*keys, SALT).distinct().join(lookup_df, keys)
    return salted.join(replicated_lookup, [*keys, SALT], how).drop(SALT)
