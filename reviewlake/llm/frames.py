"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reviewlake.sources.catalog import quoted

# A hash table of one million numeric keys takes roughly 50 MB.
MAX_BROADCAST_KEYS = 1_000_000

_STASH_PREFIX = "stowed_"


def stash_columns(docs: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Prefix all existing columns to avoid name collisions, then append ``working_cols``."""
    stashed_cols = (
        F.col(quoted(name)).alias(_STASH_PREFIX + name) for name in docs.columns
    )
    return docs.select(*stashed_cols, *working_cols)


def restore_columns(df: DataFrame, *added_cols: str) -> DataFrame:
    """Undo ``stash_columns`` and append ``added_cols``, replacing columns of the same name."""
    names = [
        name.removeprefix(_STASH_PREFIX)
        for name in df.columns
        if name.startswith(_STASH_PREFIX)
    ]
    restored_cols = (
        F.col(quoted(_STASH_PREFIX + name)).alias(name)
        for name in names
        if name.lower() not in added_cols
    )
    return df.select(*restored_cols, *added_cols)


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Count a DataFrame of numeric keys and add a broadcast hint if it is small enough.

    Broadcasting avoids shuffling the texts joined to it. Larger tables fall back to a shuffle join.
    """
    return F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def group_by_dense_id(df: DataFrame, id_col: str) -> GroupedData:
    """Group by a dense ID, partitioning the groups round-robin for less skew than hashing."""
    return df.repartitionById(get_shuffle_partitions(df), id_col).groupBy(id_col)


def uniform_hash(*cols: Column | str) -> Column:
    """Hash the columns to a pseudorandom value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)
