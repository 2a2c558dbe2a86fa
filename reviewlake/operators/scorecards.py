"""Product-level metrics aggregated over all reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import cleaning, labels
from reviewlake.functions.measures import get_measure_columns, percentage
from reviewlake.operators.dashboards import HAS_PRODUCT
from reviewlake.operators.ranking import (
    get_arrival_columns,
    deduplicate_by_key,
    top_n_per_group,
    with_count_rank,
)


def lifetime_scorecard(gold_df: DataFrame) -> DataFrame:
    """Return one row per product with its lifetime metrics and rank by review count."""
    reviews_df = gold_df.where(HAS_PRODUCT)
    # Pre-aggregate by rating so the exact median can be computed from a few rows per product.
    per_rating_df = reviews_df.groupBy("asin_unified", "rating").agg(
        *get_measure_columns("net_promoters", reviews="total_reviews"),
        F.count("rating").alias("rated"),
        F.sum("ensemble_score").alias("score_sum"),
        F.count("ensemble_score").alias("scored"),
        F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"),
    )
    per_product_df = per_rating_df.groupBy("asin_unified").agg(
        F.sum("reviews").alias("total_reviews"),
        F.min("first_review").alias("first_review"),
        F.max("last_review").alias("last_review"),
        F.try_divide(F.sum(F.col("rating") * F.col("rated")), F.sum("rated")).alias(
            "avg_rating"
        ),
        F.percentile("rating", 0.5, F.col("rated")).alias("median_rating"),
        F.try_divide(F.sum("score_sum"), F.sum("scored")).alias("avg_sentiment"),
        F.expr(percentage("sum(net_promoters)", "sum(reviews)")).alias("nps_score"),
    )
    reviewer_counts_df = reviews_df.groupBy("asin_unified").agg(
        *get_measure_columns("unique_reviewers")
    )
    ranked_df = with_count_rank(per_product_df, [], "total_reviews", rank="volume_rank")
    return ranked_df.join(reviewer_counts_df, "asin_unified").select(
        *(
            "asin_unified",
            "total_reviews",
            "unique_reviewers",
            "first_review",
            "last_review",
        ),
        *("avg_rating", "median_rating", "avg_sentiment", "nps_score"),
        labels.performance_category("avg_rating").alias("performance_category"),
        "volume_rank",
    )


def top_reviews_per_product(reviews_df: DataFrame, limit: int = 3) -> DataFrame:
    """Return each product's most helpful positive and negative reviews, after deduplication."""
    arrival_cols = get_arrival_columns(reviews_df)
    order_cols = ["helpful_vote", *arrival_cols]
    output_cols = [*arrival_cols, "helpful_vote", "rating", "title"]
    keyed_df = reviews_df.where(cleaning.is_not_blank("parent_asin")).select(
        cleaning.review_id().alias("review_id"), "parent_asin", *output_cols
    )
    non_neutral_df = (
        deduplicate_by_key(keyed_df, ["review_id"], order_cols)
        .withColumn("side", labels.star_class("rating"))
        .where(F.col("side") != "neutral")
    )
    top_df = top_n_per_group(
        non_neutral_df, ["parent_asin", "side"], [*map(F.desc, order_cols)], limit
    )
    return top_df.select("parent_asin", "side", "rk", *output_cols)


def verified_rating_gap(silver_df: DataFrame) -> DataFrame:
    """Compute each product's mean verified minus mean unverified rating, with Welch's t-statistic.

    Expects the output of ``normalize_silver``. Products missing either group are excluded.
    """
    ratings_by_status = {
        "verified": F.when(F.col("verified_flag") == 1, F.col("rating")),
        "unverified": F.when(F.col("verified_flag") == 0, F.col("rating")),
    }
    verified, unverified = ratings_by_status.values()
    mean_diff = F.avg(verified) - F.avg(unverified)
    standard_error = F.sqrt(_variance_of_mean(verified) + _variance_of_mean(unverified))
    return (
        silver_df.where(
            F.col("rating").between(1, 5) & cleaning.is_not_blank("parent_asin")
        )
        .groupBy("parent_asin")
        .agg(
            *(
                F.count(rating).alias(f"{status}_reviews")
                for status, rating in ratings_by_status.items()
            ),
            *(
                F.avg(rating).alias(f"{status}_rating")
                for status, rating in ratings_by_status.items()
            ),
            mean_diff.alias("rating_gap"),
            F.try_divide(mean_diff, standard_error).alias("t_statistic"),
        )
        .where(F.col("rating_gap").isNotNull())
    )


def _variance_of_mean(values: Column) -> Column:
    """Return the variance of the sample mean, or null for fewer than two values.

    Constant values yield exactly 0, regardless of floating-point error.
    """
    has_variance = (F.min(values) < F.max(values)).cast("int")
    return F.try_divide(F.var_samp(values) * has_variance, F.count(values))
