"""Single-pass approximate aggregations over reviews that shuffle only bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.cleaning import (
    event_date,
    is_not_blank,
    non_blank,
    parse_price,
)
from reviewlake.operators.joins import lookup_join
from reviewlake.operators.products import get_latest_products

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
HLL_BITS = 14

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def monthly_summaries(reviews_df: DataFrame) -> DataFrame:
    """Return monthly review counts and mergeable HLL sketches of reviewers and products."""
    return (
        _with_valid_date(reviews_df)
        .groupBy(F.year("day").alias("year"), F.month("day").alias("month"))
        .agg(
            F.count("*").alias("total_reviews"),
            F.hll_sketch_agg(non_blank("user_id"), HLL_BITS).alias("reviewers"),
            F.hll_sketch_agg(non_blank("parent_asin"), HLL_BITS).alias("products"),
        )
    )


def estimate_distinct_counts(summaries_df: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and overall distinct reviewers and products from the summaries."""
    agg_exprs = [
        F.zeroifnull(F.sum("total_reviews")).alias("total_reviews"),
        F.zeroifnull(F.hll_sketch_estimate(F.hll_union_agg("reviewers"))).alias(
            "approx_reviewers"
        ),
        F.zeroifnull(F.hll_sketch_estimate(F.hll_union_agg("products"))).alias(
            "approx_products"
        ),
    ]
    per_period_df = summaries_df.groupingSets(
        [["year", "month"], ["year"]], "year", "month"
    ).agg(*agg_exprs)
    counts_df = per_period_df.unionByName(
        summaries_df.agg(*agg_exprs), allowMissingColumns=True
    )
    grain_expr = "CASE WHEN year IS NULL THEN 'all' WHEN month IS NULL THEN 'year' ELSE 'month' END"
    return counts_df.selectExpr(f"{grain_expr} AS grain", "*")


def estimate_review_quantiles(
    reviews_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Estimate the ``QUANTILES`` of review length, helpful votes and product price per category."""
    prices_df = get_latest_products(products_df, "main_category", "price").select(
        "parent_asin", "main_category", parse_price().alias("product_price")
    )
    measures_df = reviews_df.select(
        "parent_asin",
        F.length("text").cast("double").alias("review_length"),
        F.col("helpful_vote").cast("double"),
    )
    measure_cols = ["review_length", "helpful_vote", "product_price"]
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        lookup_join(measures_df, prices_df, "parent_asin")
        .unpivot("main_category", measure_cols, "measure", "value")
        .where(F.col("value").isNotNull())
        .groupBy("main_category", "measure")
        .agg(F.count("*").alias("value_count"), quantiles.alias("quantiles"))
        .withColumns({name: F.col("quantiles")[i] for i, name in enumerate(QUANTILES)})
        .drop("quantiles")
    )


def find_heavy_hitter_products(
    reviews_df: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find all products with at least ``min_share`` of a year's reviews, and none below half that.

    A frequent-items sketch tracking k items has a count error below 3.5 / k of all rows. The
    sketch is sized to keep the error under a tenth of ``min_share``, and the reporting threshold
    is ``0.75 * min_share``, which leaves a margin for that error on both sides.
    """
    max_items_tracked = math.ceil(35 / min_share)
    top_k = math.ceil(2 / min_share)
    per_year_df = (
        _with_valid_date(reviews_df)
        .where(is_not_blank("parent_asin"))
        .groupBy(F.year("day").alias("year"))
        .agg(
            F.count("*").alias("year_reviews"),
            F.expr(f"approx_top_k(parent_asin, {top_k}, {max_items_tracked})").alias(
                "top"
            ),
        )
    )
    candidates_df = per_year_df.select(
        "year", F.inline("top").alias("parent_asin", "approx_reviews"), "year_reviews"
    )
    return candidates_df.where(
        F.col("approx_reviews") >= 0.75 * min_share * F.col("year_reviews")
    )


def _with_valid_date(reviews_df: DataFrame) -> DataFrame:
    return reviews_df.withColumn("day", event_date()).where(F.col("day").isNotNull())
