"""Deduplication and ranking that avoid shuffling a large group into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.operators.joins import (
    find_hot_keys,
    find_hot_keys_from_counts,
    lookup_join,
)
from reviewlake.schemas import ARRIVAL_FIELDS
from reviewlake.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# Up to this limit, the per-partition top-N results are merged in a single task.
SMALL_TOP_N_LIMIT = 10_000


def get_arrival_columns(df: DataFrame) -> list[str]:
    """Return the ``ARRIVAL_FIELDS`` present in ``df``. Together they uniquely identify a row."""
    arrival_cols = [name for name in ARRIVAL_FIELDS if name in df.columns]
    if not arrival_cols:
        raise ValueError(
            f"Rows need one of {', '.join(ARRIVAL_FIELDS)} to tell which came last"
        )
    return arrival_cols


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, **totals: Column
) -> DataFrame:
    """Keep the row with the highest ``order`` value for each key; nulls sort lowest.

    ``totals`` are per-key aggregates that add to or replace the columns of the retained row.
    Partial aggregation means each task shuffles only one row per key.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in totals
    ]
    top_row = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_best")
    grouped_df = df.groupBy(*keys).agg(
        top_row, *(total.alias(name) for name, total in totals.items())
    )
    output_cols = df.columns + [name for name in totals if name not in df.columns]
    return grouped_df.select(
        *(f"_best.{name}" if name in value_cols else name for name in output_cols)
    )


def deduplicate_skewed_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    group_hash: Column,
    also: Column | None = None,
) -> DataFrame:
    """Apply ``deduplicate_by_key`` to skewed groups only; other rows pass through unchanged.

    ``group_hash`` is a numeric expression that must be equal for all rows of a key. A group is
    skewed if it would fill a task on its own. ``also`` selects additional rows to deduplicate.
    """
    keyed_df = df.withColumn("_group", group_hash)
    flagged_df = keyed_df.join(
        F.broadcast(find_hot_keys(keyed_df, "_group")), "_group", "left"
    )
    skip_dedup = (
        F.col("_slices").isNull() if also is None else F.col("_slices").isNull() & ~also
    )
    deduped_df = deduplicate_by_key(
        flagged_df.where(~skip_dedup).select(df.columns), keys, order
    )
    return flagged_df.where(skip_dedup).select(df.columns).unionByName(deduped_df)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    limit: int,
    rank: str = "rk",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1.

    Spark applies the limit within each partition before the shuffle, for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank, row_number).where(F.col(rank) <= limit)


def top_n_small(
    df: DataFrame, order: SortOrder, limit: int, rank: str = "rk"
) -> DataFrame:
    """Return the top ``limit`` rows, numbered from 1. Use ``top_n`` for large limits."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).withColumn(rank, row_number)


def top_n(df: DataFrame, order: SortOrder, limit: int, rank: str) -> DataFrame:
    """Return the top ``limit`` rows, numbered from 1. Scales to any limit."""
    if limit <= SMALL_TOP_N_LIMIT:
        return top_n_small(df, order, limit, rank).withColumn(
            rank, F.col(rank).cast("bigint")
        )
    return with_global_row_number(df, order, rank).where(F.col(rank) <= limit)


def with_global_row_number(df: DataFrame, order: SortOrder, rank: str) -> DataFrame:
    """Add a 1-based global row number by numbering each range partition and adding its offset."""
    partitioned_df = df.repartitionByRange(*order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")
    row_counts = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    offset = F.get(F.lit(list(offsets)).cast("array<bigint>"), "_range")
    row_number = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return partitioned_df.withColumn(rank, offset + row_number).drop("_range")


def with_count_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    count_col: str,
    rank: str,
    total: str | None = None,
) -> DataFrame:
    """Rank the rows of each group by ``count_col`` descending; ties share a rank.

    Ranks are computed from a histogram of the counts. Counts that sum to n have fewer than
    sqrt(2n) distinct values, so the window stays small regardless of group size.
    ``total``, if given, names an additional column holding the sum of the group's counts.
    """
    keyed_df = df.withColumn("_tie", F.struct(*group_cols, count_col))
    histogram_df = keyed_df.groupBy("_tie").count()
    value = F.col(f"_tie.{count_col}")
    frequency = F.col("count")
    group_window = Window.partitionBy(*(f"_tie.{name}" for name in group_cols))
    preceding_window = group_window.orderBy(value.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    new_cols = {rank: F.zeroifnull(F.sum(frequency).over(preceding_window)) + 1}
    if total:
        new_cols[total] = F.sum(value * frequency).over(group_window)
    # Most rows share the few lowest counts, so those values are hot keys in the join.
    ranks_df = histogram_df.withColumns(new_cols).drop("count")
    hot_keys = find_hot_keys_from_counts(histogram_df, "_tie")
    return lookup_join(keyed_df, ranks_df, "_tie", hot_keys=hot_keys).drop("_tie")
