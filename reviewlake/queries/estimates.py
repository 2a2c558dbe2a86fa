"""Sketch-based approximate aggregations and sampling queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import sketches
from reviewlake.operators.sampling import stratified_sample
from reviewlake.queries.tables import read_scored_reviews, read_table
from reviewlake.sources.parquet import write_table
from reviewlake.sources.scratch import new_scratch_path


def approx_unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewers and products by month, year and overall from monthly sketches."""
    summaries_df = sketches.monthly_summaries(
        read_table(spark, data_dir, "raw_reviews")
    )
    stored_df = write_table(summaries_df, new_scratch_path(spark, "monthly-summaries"))
    return sketches.estimate_distinct_counts(stored_df)


def approx_review_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of review length, helpful votes and price per category."""
    return sketches.estimate_review_quantiles(
        read_table(spark, data_dir, "raw_reviews"),
        read_table(spark, data_dir, "raw_products"),
    )


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter products (at least 1% of a year's reviews) with estimated counts."""
    return sketches.find_heavy_hitter_products(
        read_table(spark, data_dir, "raw_reviews")
    )


def sentiment_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 1
) -> DataFrame:
    """Sample scored reviews for manual audit, stratified by category and sentiment label."""
    strata = ["main_category", "final_sentiment"]
    reviews_df = read_scored_reviews(spark, data_dir).select(
        *strata, "review_id", "review_year", "rating", "ensemble_score", "review_text"
    )
    return stratified_sample(reviews_df, strata, size, seed)
