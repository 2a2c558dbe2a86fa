"""Reproducible random sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.cleaning import fingerprint
from reviewlake.functions.reuse import evaluate_once
from reviewlake.operators.joins import lookup_join, null_safe_join
from reviewlake.operators.ranking import top_n_per_group
from reviewlake.sources.scratch import materialize


def stratified_sample(
    df: DataFrame, strata_cols: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum without replacement, or all rows if it has fewer.

    Adds ``draw_no``, ``stratum_rows`` (the stratum's row count) and ``sample_weight`` (the number
    of rows each sampled row represents).

    Each row gets a random exponential sort key, and the rows with the smallest keys are selected.
    Keys derive from a hash of the seed and the row's content, so the sample is independent of
    partitioning. Only hashes are shuffled; the full sampled rows are fetched in a second pass.
    """
    hashed_df = df.withColumn("_content", evaluate_once(fingerprint(*df.columns)))
    hash_counts_df = hashed_df.groupBy(*strata_cols, "_content").agg(
        F.count("*").alias("copies")
    )
    # At most `sample_size` duplicates of a row can appear in a stratum's sample.
    candidates_df = hash_counts_df.withColumn(
        "copy_no",
        F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(sample_size)))),
    ).withColumn("wait", _exponential_order_statistic(seed))
    sampled_df = top_n_per_group(
        candidates_df, strata_cols, ["wait", "_content"], sample_size, rank="draw_no"
    )

    stratum_sizes_df = df.groupBy(*strata_cols).agg(F.count("*").alias("stratum_rows"))
    draws = null_safe_join(sampled_df, stratum_sizes_df, strata_cols).groupBy(
        "_content", "stratum_rows"
    )
    draws = materialize(draws.agg(F.collect_list("draw_no").alias("draws")), "draws")
    value_cols = [name for name in df.columns if name not in strata_cols]
    return (
        lookup_join(hashed_df, draws, "_content", "inner")
        .distinct()
        .select(
            *strata_cols,
            F.explode("draws").alias("draw_no"),
            "stratum_rows",
            (F.col("stratum_rows") / F.least("stratum_rows", F.lit(sample_size))).alias(
                "sample_weight"
            ),
            *value_cols,
        )
    )


def _exponential_order_statistic(seed: int) -> Column:
    """Return the ``copy_no``-th smallest of ``copies`` independent exponential variates.

    Duplicate rows are indistinguishable, but each must be sampled independently. The spacing after
    the j-th smallest of n such variates is itself exponential with rate n - j (Renyi 1953), so the
    smallest few can be generated without enumerating all n duplicates.
    """

    def add_spacing(acc: Column, j: Column) -> Column:
        random_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_content", j), 11)
        return acc - F.log((random_bits + 1) / float(2**53)) / (F.col("copies") - j)

    return F.aggregate(
        F.sequence(F.lit(0), F.col("copy_no") - 1), F.lit(0.0), add_spacing
    )
