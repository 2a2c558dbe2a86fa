"""Data mixing with per-source target weights that change over the course of training.

A source's schedule lists its weight at evenly spaced times from the start of training to the end,
with linear interpolation between them. The mean weight sets how much of the source is sampled.
The integral of the schedule is the source's cumulative demand, and each document is scheduled at
the time that demand reaches the document's midpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.literals import typed_literal
from reviewlake.functions.reuse import let
from reviewlake.llm.batches import with_text_columns
from reviewlake.llm.frames import restore_columns, stash_columns
from reviewlake.llm.ranges import with_running_total
from reviewlake.llm.words import Words
from reviewlake.operators.joins import find_hot_keys, lookup_join, null_safe_join
from reviewlake.sources.scratch import materialize


def with_word_count(docs: DataFrame) -> DataFrame:
    """Add ``size``, the number of words delimited by ASCII whitespace, or 0 for a null text."""
    return with_text_columns(docs, "size bigint", lambda texts: [Words(texts).counts])


def assign_schedules(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules to sources round-robin, in code point order with nulls last."""
    sources = docs.select(
        F.col("source").isNull().alias("unnamed"), "source"
    ).distinct()
    ranked = with_running_total(
        materialize(sources, "sources"), sources.columns, F.lit(1), "rank"
    )
    lookup = typed_literal(
        [list(schedule) for schedule in schedules], "array<array<double>>"
    )
    return ranked.select(
        "source", lookup[F.col("rank") % len(schedules)].alias("schedule")
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    volume: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target``, ``taken`` and ``positions`` to documents with a ``size``.

    A budget of ``volume`` times the corpus size is split across sources by the mean weight of their
    ``schedule``. Each ``target`` is capped at ``max_epochs`` times the source size, and the excess
    is redistributed. Each source is cycled in a fixed shuffled order, stopping at the document
    boundary nearest its target. ``positions`` are the training times, from 0 to 1, at which a
    document is sampled, and ``taken`` is its size times the number of positions.

    Null is treated as a regular source. Sources without a schedule and documents of null or zero
    size are never sampled. If a source has several schedules, the greatest is used. Null or negative
    weights count as 0. Duplicate rows are separate documents. The result is deterministic.
    """
    size = F.col("size")
    stashed = stash_columns(
        docs,
        "source",
        F.xxhash64("doc_id", F.lit(seed)).alias("luck"),
        "doc_id",
        F.greatest(size, F.lit(0)).cast("bigint").alias("size"),
    )
    doc_sizes = materialize(stashed.select("source", "luck", "doc_id", "size"), "sizes")
    sources = _compute_source_targets(doc_sizes, schedules, volume, max_epochs)
    with_offsets = with_running_total(
        stashed, doc_sizes.columns, size, "before", like=doc_sizes
    )
    with_offsets = lookup_join(
        with_offsets,
        sources,
        "source",
        null_safe=True,
        hot_keys=find_hot_keys(doc_sizes, "source"),
    )

    midpoint = F.col("before") - F.col("source_start") + size / 2
    midpoints = F.array(
        *(midpoint + epoch * F.col("source_size") for epoch in range(max_epochs))
    )
    sampled = F.filter(
        midpoints, lambda offset: (size > 0) & (offset < F.col("target"))
    )
    positions = F.transform(
        sampled, lambda offset: _invert_schedule(offset / F.col("target"))
    )
    planned = with_offsets.withColumns(
        {"taken": size * F.size(sampled), "positions": positions}
    )
    return restore_columns(planned, "source_size", "target", "taken", "positions")


def training_order(plan: DataFrame) -> DataFrame:
    """Explode the plan into one row per document and ``epoch``, ordered by ``position``."""
    occurrences = F.posexplode("positions").alias("epoch", "position")
    return (
        plan.drop("epoch", "position")
        .select("*", occurrences)
        .drop("positions")
        .orderBy("position", "source", "doc_id")
    )


def _compute_source_targets(
    docs: DataFrame, schedules: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Return each source's size, cumulative start offset, target and schedule."""
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = null_safe_join(sizes, _integrate_schedules(schedules), ["source"], "left")
    sources = materialize(sources, "source-sizes")
    weight = F.zeroifnull(F.try_element_at("areas", F.lit(-1)) / (F.size("areas") - 1))
    cap = max_epochs * F.col("source_size")
    budget = volume * (sources.agg(F.sum("source_size")).first()[0] or 0)

    # Water-filling: split the remaining budget among uncapped sources until no more reach the cap.
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        capped_total, uncapped_weight = sources.agg(
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or (budget - capped_total) / uncapped_weight <= scale:
            break
        scale = (budget - capped_total) / uncapped_weight

    with_offsets = with_running_total(
        sources, ["source"], F.col("source_size"), "source_start"
    )
    return materialize(
        with_offsets.withColumn("target", F.least(weight * scale, cap)), "targets"
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each source's ``weights`` (at least two) and cumulative trapezoidal ``areas``."""
    clamped = F.transform(
        F.max("schedule"), lambda weight: F.greatest(weight, F.lit(0.0))
    )
    weights = F.when(F.size(clamped) == 1, F.concat(clamped, clamped)).otherwise(
        clamped
    )

    def cumulative_area(weight: Column, index: Column) -> Column:
        prefix_sum = F.aggregate(
            F.slice("weights", 1, index), F.lit(0.0), lambda acc, x: acc + x
        )
        return prefix_sum + (weight - F.col("weights")[0]) / 2

    return (
        schedules.where(F.size("schedule") > 0)
        .groupBy("source")
        .agg(weights.alias("weights"))
        .withColumn("areas", F.transform("weights", cumulative_area))
    )


def _invert_schedule(fraction: Column) -> Column:
    """Return the time at which a source's schedule reaches ``fraction`` (> 0) of its target."""
    weights, areas = F.col("weights"), F.col("areas")
    target_area = fraction * F.element_at(areas, -1)

    def invert_segment(segment: Column) -> Column:
        # Solve intercept * t + slope * t * t / 2 = remaining, in a form that also handles slope 0.
        intercept = weights[segment]
        remaining = target_area - areas[segment]
        slope = weights[segment + 1] - intercept
        root = F.sqrt(
            F.greatest(intercept * intercept + 2 * slope * remaining, F.lit(0.0))
        )
        t = F.least(F.try_divide(2 * remaining, intercept + root), F.lit(1.0))
        return (segment + t) / (F.size(areas) - 1)

    return let(
        F.size(F.filter(areas, lambda area: area < target_area)) - 1, invert_segment
    )
