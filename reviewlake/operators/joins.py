"""Join and union helpers, with key salting to handle data skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from reviewlake.operators.sizing import fits_broadcast

SALT_BUCKET = "_slice"
ROWS_PER_SALT_BUCKET = 20_000
MAX_SALT_BUCKETS = 16_384
# Any key outside the top 1,000 holds less than 0.1% of the rows; adaptive query execution
# handles the remaining skew.
MAX_HOT_KEYS = 1_000
# Bloom filter size in 64-bit words. This caps the broadcast hash table at about 50 MB.
BLOOM_FILTER_WORDS = 1_000_000

_PLAIN_TYPES = (NumericType, StringType)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: Literal["left", "inner"] = "left",
    *,
    hot_keys: DataFrame | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``lookup`` to ``rows`` on ``key``, broadcasting or salting to avoid skew.

    A lookup within the broadcast threshold is broadcast. Otherwise hot keys, including null, are
    salted, and only their lookup rows are replicated across salt buckets.

    Finding hot keys requires a pass over ``rows``. If that is expensive, pass ``hot_keys`` from
    ``find_hot_keys`` on a cheaper table with similar keys; they only affect partition balance.
    """
    join_fn = null_safe_join if null_safe else _join_preserving_column_order
    if fits_broadcast(lookup):
        return join_fn(rows, F.broadcast(lookup), [key], how)
    if fits_broadcast(rows):
        return join_fn(rows, lookup, [key], how)

    keys_to_salt = find_hot_keys(rows, key) if hot_keys is None else hot_keys
    salted = assign_salt_buckets(rows, key, keys_to_salt, _salt(rows, key))
    return join_fn(
        salted,
        replicate_to_salt_buckets(lookup, key, keys_to_salt),
        [key, SALT_BUCKET],
        how,
    ).drop(SALT_BUCKET)


def assign_salt_buckets(
    rows: DataFrame, key: str, hot_keys: DataFrame, salt: Column
) -> DataFrame:
    """Assign each row a ``SALT_BUCKET`` based on ``salt``. Only hot keys have multiple buckets."""
    return _with_salt_bucket(rows, key, hot_keys, lambda n: F.pmod(salt, n))


def replicate_to_salt_buckets(
    lookup: DataFrame, key: str, hot_keys: DataFrame
) -> DataFrame:
    """Replicate each lookup row to every ``SALT_BUCKET`` of its key."""
    return _with_salt_bucket(
        lookup, key, hot_keys, lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    )


def find_hot_keys(
    rows: DataFrame, key: str, rows_per_slice: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` keys too large for one task, with their salt bucket counts."""
    return find_hot_keys_from_counts(rows.groupBy(key).count(), key, rows_per_slice)


def find_hot_keys_from_counts(
    counts: DataFrame, key: str, rows_per_slice: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Find hot keys like ``find_hot_keys``, using a precomputed ``count`` per key."""
    num_buckets = F.least(
        F.ceil(F.col("count") / rows_per_slice), F.lit(MAX_SALT_BUCKETS)
    ).cast("int")
    return (
        counts.select(key, num_buckets.alias("_slices"))
        .where(F.col("_slices") > 1)
        .orderBy(F.desc("_slices"), key)
        .limit(MAX_HOT_KEYS)
    )


def apply_bloom_filter(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` may occur in ``keys``, reducing the data a later join shuffles.

    The broadcast Bloom filter has a bounded size; more keys only raise the false positive rate.
    """
    hash_sql = f"xxhash64(`{key}`)"
    word_index = F.expr(f"pmod({hash_sql}, {BLOOM_FILTER_WORDS})")
    bitmask = F.expr(
        f"(1L << int({hash_sql} >>> 58)) | (1L << int(({hash_sql} >>> 52) & 63))"
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def _with_salt_bucket(
    rows: DataFrame,
    key: str,
    hot_keys: DataFrame,
    bucket_fn: Callable[[Column], Column],
) -> DataFrame:
    joined = null_safe_join(rows, F.broadcast(hot_keys), [key], "left")
    num_buckets = F.coalesce("_slices", F.lit(1)).cast("bigint")
    return joined.withColumn(SALT_BUCKET, bucket_fn(num_buckets)).drop("_slices")


def _salt(rows: DataFrame, key: str) -> Column:
    """Build a salt that varies within a key but, unlike a random one, is stable on task retries.

    Column values distinguish rows within a partition, and the partition ID spreads duplicate rows.
    """
    scalar_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, _PLAIN_TYPES)
    ]
    salt_columns = [f"`{name}`" for name in scalar_columns if name != key]
    return F.xxhash64(F.spark_partition_id(), *salt_columns[:2])


def _join_preserving_column_order(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Perform an equi-join without moving the join keys to the front of the schema."""
    right_columns = [name for name in right.columns if name not in keys]
    return left.join(right, keys, how).select(
        *(f"`{name}`" for name in left.columns + right_columns)
    )
