"""Normalization of names that differ only in case or in leading and trailing spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.joins import lookup_join


def normalize_spellings(df: DataFrame, *columns: str) -> DataFrame:
    """Replace values in ``columns`` with their most frequent spelling, breaking ties by code point.

    Marts and dashboards compare strings exactly. Normalizing their input makes them group like a
    case-insensitive database, but with deterministic labels across runs.
    """
    normalized_df = df
    for column in columns:
        join_key = F.lower(F.trim(column))
        spelling_counts_df = df.groupBy(column).agg(F.count("*").alias("_uses"))
        canonical_df = spelling_counts_df.groupBy(join_key.alias("_folded")).agg(
            F.min_by(column, F.struct(-F.col("_uses"), column)).alias("_usual")
        )
        normalized_df = (
            lookup_join(
                normalized_df.withColumn("_folded", join_key), canonical_df, "_folded"
            )
            .withColumn(column, F.col("_usual"))
            .drop("_folded", "_usual")
        )
    return normalized_df
