"""Queries that compare periods, brands, seasons and scorers over ``scored_reviews``."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import comparisons, scorer_checks, trends
from reviewlake.queries import sql_rules as sql
from reviewlake.queries.sql_rules import labelled, percent
from reviewlake.queries.tables import read_scored_reviews

_POSITIVE, _NEGATIVE, _NEUTRAL = map(labelled, ["positive", "negative", "neutral"])
_DATED_REVIEWS = "scored_reviews WHERE review_year IS NOT NULL"


def period_comparison_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both period dashboards with review-level counts and averages."""
    return comparisons.period_comparison(read_scored_reviews(spark, data_dir))


PERIOD_COMPARISON_WEIGHTED_SQL = " UNION ALL ".join(
    f"""SELECT scheme: '{scheme}', period: {period}, main_category, brand, total_reviews: count(*),
        avg_rating: avg(rating), avg_sentiment: avg(ensemble_score),
        avg_quality: avg(review_quality_score), positive_percentage: {percent(_POSITIVE)},
        negative_percentage: {percent(_NEGATIVE)}, nps_score: {sql.NPS}
    FROM {_DATED_REVIEWS} GROUP BY ALL"""
    for scheme, period in {
        "time_period": sql.TIME_PERIOD,
        "covid_period": sql.COVID_PERIOD,
    }.items()
)


def sentiment_intensity_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intensity dashboard, classifying each review by its own score."""
    return comparisons.review_intensity(read_scored_reviews(spark, data_dir))


SENTIMENT_INTENSITY_WEIGHTED_SQL = f"""
SELECT review_year, review_month, main_category, brand,
    intensity_category: {sql.intensity("ensemble_score")}, total_reviews: count(*),
    avg_ensemble_score: avg(ensemble_score), avg_confidence: avg(sentiment_confidence),
    avg_volatility: avg(sentiment_volatility), avg_emotionality: avg(text_emotionality),
    total_positive: {_POSITIVE}, total_negative: {_NEGATIVE}, total_neutral: {_NEUTRAL},
    overall_positive_percentage: {percent(_POSITIVE)},
    overall_negative_percentage: {percent(_NEGATIVE)},
    overall_neutral_percentage: {percent(_NEUTRAL)}
FROM {_DATED_REVIEWS} GROUP BY ALL"""


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up key metrics and exact distinct counts overall and by year, category and brand."""
    return comparisons.drill_down(read_scored_reviews(spark, data_dir))


DASHBOARD_ROLLUP_SQL = f"""
SELECT depth: (3 - bit_count(grouping(review_year, main_category, brand)))::INT,
    review_year, main_category, brand, total_reviews: count(*),
    unique_products: count(DISTINCT asin_unified), unique_reviewers: count(DISTINCT reviewer_id),
    unique_brands: count(DISTINCT brand), avg_rating: avg(rating),
    avg_sentiment: avg(ensemble_score), positive_percentage: {percent(_POSITIVE)},
    nps_score: {sql.NPS}
FROM {_DATED_REVIEWS} GROUP BY ROLLUP (review_year, main_category, brand)"""


def brand_share_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's review share, rank and year-over-year growth per category and year."""
    return comparisons.brand_share_growth(read_scored_reviews(spark, data_dir))


BRAND_SHARE_GROWTH_SQL = f"""
WITH counts AS (SELECT main_category, review_year, brand, total_reviews: count(*)
                FROM {_DATED_REVIEWS} AND brand IS NOT NULL GROUP BY ALL)
SELECT now.*, review_share: now.total_reviews / sum(now.total_reviews) OVER market,
    brand_rank: rank() OVER (market ORDER BY now.total_reviews DESC)::INT,
    previous_reviews: ifnull(earlier.total_reviews, 0),
    growth_factor: now.total_reviews / earlier.total_reviews
FROM counts now LEFT JOIN counts earlier
    ON earlier.main_category IS NOT DISTINCT FROM now.main_category
    AND earlier.brand = now.brand AND earlier.review_year = now.review_year - 1
WINDOW market AS (PARTITION BY now.main_category, now.review_year)"""


def seasonal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review metrics by season, holiday season and weekend within each category."""
    return comparisons.seasonal_effects(read_scored_reviews(spark, data_dir))


SEASONAL_EFFECTS_SQL = " UNION ALL ".join(
    f"""SELECT main_category, factor: '{factor}', factor_value: {factor}::VARCHAR,
        total_reviews: count(*),
        review_share: count(*) / sum(count(*)) OVER (PARTITION BY main_category),
        avg_rating: avg(rating), avg_sentiment: avg(ensemble_score), nps_score: {sql.NPS}
    FROM {_DATED_REVIEWS} GROUP BY main_category, {factor}"""
    for factor in ("season", "is_holiday_season", "is_weekend")
)


def rolling_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly series per category with trailing 12-month metrics."""
    return trends.rolling_category_trend(read_scored_reviews(spark, data_dir))


_TRAILING_NPS = """(count(*) FILTER (written > shown - 12 AND rating >= 4)
    - count(*) FILTER (written > shown - 12 AND rating <= 2))"""
ROLLING_CATEGORY_TREND_SQL = f"""
WITH reviews AS (
        SELECT main_category, reviewer_id, rating, written: review_year * 12 + review_month - 1
        FROM scored_reviews
        WHERE review_year BETWEEN 1996 AND 2099 AND review_month BETWEEN 1 AND 12),
    months AS (
        SELECT main_category, shown: unnest(generate_series(min(written), max(written)))
        FROM reviews GROUP BY main_category)
SELECT months.main_category, review_year: (shown // 12)::INT, review_month: (shown % 12 + 1)::INT,
    total_reviews: count(*) FILTER (written = shown),
    reviews_year_before: count(*) FILTER (written = shown - 12),
    reviews_12m: count(*) FILTER (written > shown - 12),
    reviewers_12m: count(DISTINCT reviewer_id) FILTER (written > shown - 12),
    avg_rating_12m: avg(rating) FILTER (written > shown - 12),
    nps_12m: {percent(_TRAILING_NPS, "reviews_12m")}
FROM months LEFT JOIN reviews ON reviews.main_category IS NOT DISTINCT FROM months.main_category
    AND written BETWEEN shown - 12 AND shown
GROUP BY months.main_category, shown"""


def rating_sentiment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a rating-vs-sentiment confusion matrix per model version, with precision and recall."""
    return scorer_checks.build_confusion_matrix(read_scored_reviews(spark, data_dir))


RATING_SENTIMENT_MATRIX_SQL = f"""
WITH classes AS (SELECT name: unnest(['positive', 'negative', 'neutral'])),
    counted AS (
        SELECT sentiment_model_version, sentiment_confidence, stars: {sql.STAR_CLASS},
            label: final_sentiment
        FROM scored_reviews WHERE stars IS NOT NULL AND final_sentiment IN (FROM classes))
SELECT sentiment_model_version, star_class: s.name, final_sentiment: l.name,
    reviews: count(*) FILTER (stars = s.name AND label = l.name),
    share_of_star_class: avg((label = l.name)::INT) FILTER (stars = s.name),
    share_of_sentiment: avg((stars = s.name)::INT) FILTER (label = l.name),
    avg_confidence: avg(sentiment_confidence) FILTER (stars = s.name AND label = l.name),
    low_confidence: count(*) FILTER (
        stars = s.name AND label = l.name AND sentiment_confidence < 0.5)
FROM counted, classes s, classes l GROUP BY ALL"""


def score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of scores, rating, price and review length per category."""
    return scorer_checks.compute_correlations(read_scored_reviews(spark, data_dir))


SCORE_CORRELATIONS_SQL = " UNION ALL ".join(
    f"""SELECT main_category, measure_a: '{a}', measure_b: '{b}', pair_count: count({a} + {b}),
        correlation: CASE WHEN count(DISTINCT {a}) FILTER ({b} IS NOT NULL) > 1
            AND count(DISTINCT {b}) FILTER ({a} IS NOT NULL) > 1 THEN corr({a}, {b}) END
    FROM scored_reviews GROUP BY ALL"""
    for a, b in combinations(scorer_checks.CORRELATED_MEASURES, 2)
)
