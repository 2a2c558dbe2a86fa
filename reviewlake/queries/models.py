"""Model training, scoring and forecast queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.cleaning import event_date
from reviewlake.functions.labels import star_class
from reviewlake.models import (
    ensemble_weights,
    helpfulness,
    rating_bias,
    segments,
    star_classifier,
)
from reviewlake.operators.trends import forecast_review_volume
from reviewlake.queries import sql_rules as sql
from reviewlake.queries.tables import read_for_parsing, read_scored_reviews, read_table
from reviewlake.sources.scratch import new_scratch_path

# Models are trained on labelled reviews from before this year and score all other reviews.
HOLDOUT_YEAR = 2022


def _split_by_time(reviews: DataFrame, label: Column) -> tuple[DataFrame, DataFrame]:
    """Split reviews into training (labelled, before ``HOLDOUT_YEAR``) and holdout (all others)."""
    is_training = label.isNotNull() & (F.year(event_date()) < HOLDOUT_YEAR).eqNullSafe(
        True
    )
    return reviews.where(is_training), reviews.where(~is_training)


def learned_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier on older reviews' star ratings, then classify the holdout set."""
    reviews = read_for_parsing(spark, data_dir, "raw_reviews")
    train_df, holdout_df = _split_by_time(reviews, star_class("rating"))
    model = star_classifier.train_classifier(
        train_df, new_scratch_path(spark, "star-classifier")
    )
    holdout_df = holdout_df.withColumn("star_class", star_class("rating"))
    return star_classifier.classify(holdout_df, model, "row_id", "star_class")


def learned_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a helpful-vote classifier, then score the holdout set."""
    was_helpful = helpfulness.was_helpful()
    train_df, holdout_df = _split_by_time(
        read_table(spark, data_dir, "raw_reviews"), was_helpful
    )
    model = helpfulness.train_helpfulness(
        train_df, new_scratch_path(spark, "helpfulness-model")
    )
    return helpfulness.with_helpful_probability(holdout_df, model).select(
        "row_id", was_helpful.alias("was_helpful"), "helpful_probability"
    )


def learned_ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-category weights for the three sentiment scorers to best predict star ratings."""
    return ensemble_weights.learn_ensemble_weights(read_scored_reviews(spark, data_dir))


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's rating adjusted for reviewer bias."""
    return rating_bias.bias_adjusted_ratings(read_table(spark, data_dir, "raw_reviews"))


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into five segments by review volume, rating, sentiment and verified share."""
    return segments.product_segments(read_scored_reviews(spark, data_dir))


def review_volume_forecast(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Forecast monthly review volume per category from trend and seasonality, alongside actuals."""
    reviews = read_table(spark, data_dir, "raw_reviews")
    return forecast_review_volume(
        reviews, read_table(spark, data_dir, "raw_products"), year
    )


REVIEW_VOLUME_FORECAST_SQL = f"""
WITH reviews AS (
        SELECT main_category, step: date_diff('month', DATE '2018-01-01', {sql.EVENT_TS})
        FROM {sql.REVIEWS_WITH_CATEGORY}),
    series AS (
        SELECT main_category, t, n: count(*) FILTER (step = t) FROM reviews, range(72) steps(t)
        GROUP BY ALL HAVING bool_or(step BETWEEN 0 AND 59)),
    centred AS (
        SELECT *, level: avg(n) FILTER (t < 60) OVER same_month,
            dt: t - avg(t) FILTER (t < 60) OVER same_month
        FROM series WINDOW same_month AS (PARTITION BY main_category, t % 12))
SELECT main_category, (t - 59)::INT AS month,
    forecast_reviews: round(greatest(0, level + dt * regr_slope(n - level, dt) FILTER (t < 60)
        OVER (PARTITION BY main_category)), 3),
    actual_reviews: n
FROM centred QUALIFY t >= 60"""
