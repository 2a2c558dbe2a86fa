"""Compare groups of Gold reviews, using review-level counts and equal weight per review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions import labels
from reviewlake.functions.measures import get_measure_columns, percentage
from reviewlake.operators.dashboards import BRAND_MONTH, HAS_YEAR
from reviewlake.operators.joins import union_all
from reviewlake.operators.ranking import with_count_rank

DRILL_PATH = ("review_year", "main_category", "brand")
SEASONAL_FACTORS = ("season", "is_holiday_season", "is_weekend")

_FIRST_OCCURRENCE_COLUMNS = [
    f"first_at_{depth}" for depth in range(len(DRILL_PATH) + 1)
]


def period_comparison(gold: DataFrame) -> DataFrame:
    """Aggregate by category, brand and period, for both the 2020 cutoff and the COVID periods."""
    schemes = {
        "time_period": labels.time_period("review_year"),
        "covid_period": labels.covid_period("review_year"),
    }
    return (
        gold.where(HAS_YEAR)
        .withColumns(schemes)
        .groupingSets(
            [[scheme, "main_category", "brand"] for scheme in schemes],
            *schemes,
            "main_category",
            "brand",
        )
        .agg(
            *get_measure_columns(
                "total_reviews", "avg_rating", "avg_sentiment", "avg_quality"
            ),
            *get_measure_columns(
                "positive_percentage", "negative_percentage", "nps_score"
            ),
        )
        .select(
            F.nvl2("time_period", F.lit("time_period"), F.lit("covid_period")).alias(
                "scheme"
            ),
            F.coalesce(*schemes).alias("period"),
            "*",
        )
        .drop(*schemes)
    )


def review_intensity(gold: DataFrame) -> DataFrame:
    """Compute the intensity dashboard's measures, classifying each review by its own score."""
    intensity = labels.intensity_category("abs(ensemble_score)").alias(
        "intensity_category"
    )
    return (
        gold.where(HAS_YEAR)
        .groupBy(*BRAND_MONTH, intensity)
        .agg(
            *get_measure_columns("total_reviews", avg_ensemble_score="avg_sentiment"),
            *get_measure_columns(
                "avg_confidence", "avg_volatility", "avg_emotionality"
            ),
            *get_measure_columns(
                **{f"total_{name}": f"{name}_reviews" for name in labels.SENTIMENTS}
            ),
            *get_measure_columns(
                **{
                    f"overall_{name}_percentage": f"{name}_percentage"
                    for name in labels.SENTIMENTS
                }
            ),
        )
    )


def drill_down(gold: DataFrame) -> DataFrame:
    """Compute summary measures and exact distinct counts at each depth of ``DRILL_PATH``.

    Distinct counts are not additive, and a plain rollup with three of them would expand each review
    into 16 rows. Instead, each product and reviewer is counted in the first leaf where it occurs,
    per depth. This makes all measures additive, so only the leaf aggregates are rolled up.
    """
    dated_reviews = gold.where(HAS_YEAR)
    leaf_totals = dated_reviews.groupBy(*DRILL_PATH).agg(
        *get_measure_columns("total_reviews", "positive_reviews", "net_promoters"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rated"),
        F.sum("ensemble_score").alias("score_sum"),
        F.count("ensemble_score").alias("scored"),
    )
    distinct_cols = {
        "unique_products": "asin_unified",
        "unique_reviewers": "reviewer_id",
    }
    # A zero-count row with a null year ensures a grand total is returned even for empty input.
    placeholder = gold.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("total_reviews")
    )
    leaves = union_all(
        [
            leaf_totals,
            _count_first_occurrences(dated_reviews, *distinct_cols.values()),
            placeholder,
        ]
    )
    depth = len(DRILL_PATH) - F.bit_count(F.grouping_id())

    def distinct_count(column: str) -> Column:
        counts = [
            F.when(F.col("kind") == column, F.col(name)).otherwise(0)
            for name in _FIRST_OCCURRENCE_COLUMNS
        ]
        return F.array(*map(F.sum, counts))[depth]

    def percentage_of_reviews(count_col: str) -> Column:
        return F.expr(percentage(f"sum({count_col})", "sum(total_reviews)"))

    totals = (
        leaves.rollup(*DRILL_PATH)
        .agg(
            depth.alias("depth"),
            F.sum("total_reviews").alias("total_reviews"),
            *(
                distinct_count(column).alias(name)
                for name, column in distinct_cols.items()
            ),
            F.count_distinct("brand").alias("unique_brands"),
            F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("avg_rating"),
            F.try_divide(F.sum("score_sum"), F.sum("scored")).alias("avg_sentiment"),
            percentage_of_reviews("positive_reviews").alias("positive_percentage"),
            percentage_of_reviews("net_promoters").alias("nps_score"),
        )
        .where(f"depth = 0 OR {HAS_YEAR}")
    )
    return totals.select("depth", *totals.drop("depth").columns)


def _count_first_occurrences(reviews: DataFrame, *columns: str) -> DataFrame:
    """Count, per leaf and column, the first occurrences of values within each depth's group."""
    occurrences = (
        reviews.unpivot(list(DRILL_PATH), list(columns), "kind", "value")
        .where(F.col("value").isNotNull())
        .distinct()
    )
    # Each window partition has at most one row per leaf, regardless of the value's review count.
    previous_leaf = F.lag(F.struct(*DRILL_PATH)).over(
        Window.partitionBy("value", "kind").orderBy(*DRILL_PATH)
    )
    is_first = [F.col("previous").isNull()]
    for level in DRILL_PATH:
        is_first.append(
            is_first[-1] | ~F.col(f"previous.{level}").eqNullSafe(F.col(level))
        )
    return (
        occurrences.withColumn("previous", previous_leaf)
        .groupBy(*DRILL_PATH, "kind")
        .agg(
            *(
                F.count_if(flag).alias(name)
                for flag, name in zip(is_first, _FIRST_OCCURRENCE_COLUMNS)
            )
        )
    )


def brand_share_growth(gold: DataFrame) -> DataFrame:
    """Compute each brand's review share, rank and year-over-year growth by category and year."""
    counts = (
        gold.where(HAS_YEAR)
        .where(F.col("brand").isNotNull())
        .groupBy("main_category", "review_year", "brand")
        .agg(*get_measure_columns("total_reviews"))
    )
    previous_year_window = (
        Window.partitionBy("main_category", "brand")
        .orderBy(F.col("review_year").cast("bigint"))
        .rangeBetween(-1, -1)
    )
    previous_reviews = F.coalesce(
        F.sum("total_reviews").over(previous_year_window), F.lit(0)
    )
    ranked = with_count_rank(
        counts.withColumn("previous_reviews", previous_reviews),
        ["main_category", "review_year"],
        "total_reviews",
        rank="brand_rank",
        total="category_reviews",
    )
    return ranked.select(
        *counts.columns,
        (F.col("total_reviews") / F.col("category_reviews")).alias("review_share"),
        F.col("brand_rank").cast("int"),
        "previous_reviews",
        F.try_divide("total_reviews", "previous_reviews").alias("growth_factor"),
    )


def seasonal_effects(gold: DataFrame) -> DataFrame:
    """Aggregate volume, rating and sentiment by category and each value of ``SEASONAL_FACTORS``."""
    passthrough_cols = ["main_category", "rating", "ensemble_score"]
    effects = (
        gold.where(HAS_YEAR)
        .select(
            *passthrough_cols,
            *(F.col(factor).cast("string") for factor in SEASONAL_FACTORS),
        )
        .unpivot(passthrough_cols, list(SEASONAL_FACTORS), "factor", "factor_value")
        .groupBy("main_category", "factor", "factor_value")
        .agg(
            *get_measure_columns(
                "total_reviews", "avg_rating", "avg_sentiment", "nps_score"
            )
        )
    )
    category_reviews = F.sum("total_reviews").over(
        Window.partitionBy("main_category", "factor")
    )
    return effects.select(
        *("main_category", "factor", "factor_value", "total_reviews"),
        (F.col("total_reviews") / category_reviews).alias("review_share"),
        *("avg_rating", "avg_sentiment", "nps_score"),
    )
