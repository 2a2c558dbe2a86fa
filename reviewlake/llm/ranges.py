"""Running totals over a global sort order, without shuffling the table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.literals import typed_literal
from reviewlake.llm.frames import get_shuffle_partitions, uniform_hash

_SAMPLES_PER_RANGE = 20


@dataclass(frozen=True)
class RangePartitioning:
    """A sort order split into ``count`` contiguous ranges; ``number`` is a row's range index."""

    count: int
    number: Column


def compute_range_partitions(
    df: DataFrame, order_by: Sequence[str], weight: Column
) -> RangePartitioning:
    """Split an ascending sort order into non-empty ranges, about one per shuffle partition.

    Unlike ``repartitionByRange``, the boundaries are the same in every job that uses them, and
    they balance total ``weight`` as well as row count.
    """
    sort_key = F.struct(*order_by)
    sample_size = _SAMPLES_PER_RANGE * get_shuffle_partitions(df)
    row_count, total_weight = df.agg(F.count("*"), F.sum(weight)).first()
    sample_prob = (
        (weight / (total_weight or 1) + 1 / (row_count or 1)) * sample_size / 2
    )
    sampled_keys = df.where(uniform_hash(*order_by) < sample_prob).agg(
        F.sort_array(F.collect_set(sort_key))
    )
    lower_bounds = [
        bound.asDict() for bound in sampled_keys.first()[0][::_SAMPLES_PER_RANGE]
    ]
    bounds_array = typed_literal(
        lower_bounds, sampled_keys.schema[0].dataType.simpleString()
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step) <= sort_key, index + step
        ).otherwise(index)

    step_sizes = [1 << bit for bit in range(len(lower_bounds).bit_length(), -1, -1)]
    return RangePartitioning(
        max(len(lower_bounds), 1),
        F.aggregate(F.lit(step_sizes), F.lit(0), binary_search_step),
    )


def with_running_total(
    df: DataFrame,
    order_by: Sequence[str],
    amount: Column,
    output_col: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Range-sort the rows and add the sum of the integer ``amount`` over all preceding rows.

    The rows are shuffled once. Computing the ranges and their totals takes three passes over
    ``order_by`` and ``amount``. Pass ``like`` to run those on a cheaper DataFrame, which must have
    exactly the same values in these columns.
    """
    stats_source = df if like is None else like
    ranges = compute_range_partitions(stats_source, order_by, amount)
    totals = dict(
        stats_source.groupBy(ranges.number.alias("range")).agg(F.sum(amount)).collect()
    )
    offsets = list(
        accumulate((totals.get(index, 0) for index in range(ranges.count)), initial=0)
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.get(typed_literal(offsets, "array<bigint>"), "_range")
    return (
        df.withColumn("_range", ranges.number)
        .repartitionById(ranges.count, "_range")
        .withColumn(output_col, offset + F.sum(amount).over(running_window) - amount)
        .drop("_range")
    )
