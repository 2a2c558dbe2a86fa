"""Dashboard and top-N queries over ``scored_reviews``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import dashboards
from reviewlake.plans import dashboards as publishing
from reviewlake.queries import sql_rules as sql
from reviewlake.queries.sql_rules import labelled, percent, count_if
from reviewlake.queries.tables import read_scored_reviews, table_path
from reviewlake.sources.scratch import new_scratch_path

_POSITIVE, _NEGATIVE, _NEUTRAL = map(labelled, ["positive", "negative", "neutral"])
_HIGH = count_if("rating >= 4")
_VERIFIED = count_if("is_verified")
_DATED_REVIEWS = "scored_reviews WHERE review_year IS NOT NULL"
_MONTHLY_GROUP_KEYS = "review_year, review_month, main_category, brand"


def executive_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, satisfaction, sentiment and NPS by month, category, brand and day type."""
    return dashboards.executive_dashboard(read_scored_reviews(spark, data_dir))


EXECUTIVE_DASHBOARD_SQL = f"""
SELECT {_MONTHLY_GROUP_KEYS}, total_reviews: count(*),
    unique_products: count(DISTINCT asin_unified), unique_brands: count(DISTINCT brand),
    overall_customer_satisfaction: avg(rating), overall_sentiment_score: avg(ensemble_score),
    avg_confidence: avg(sentiment_confidence),
    positive_reviews: {_POSITIVE}, negative_reviews: {_NEGATIVE}, neutral_reviews: {_NEUTRAL},
    positive_percentage: {percent(_POSITIVE)}, negative_percentage: {percent(_NEGATIVE)},
    avg_review_quality: avg(review_quality_score), avg_helpfulness: avg(helpfulness_ratio),
    verified_reviews: {_VERIFIED}, verified_purchase_rate: {percent(_VERIFIED)},
    avg_product_price: avg(product_price),
    high_rated_reviews: {_HIGH}, high_rating_percentage: {percent(_HIGH)}, nps_score: {sql.NPS},
    time_period: {sql.TIME_PERIOD}, covid_period: {sql.COVID_PERIOD},
    season, is_holiday_season, is_weekend
FROM {_DATED_REVIEWS} GROUP BY ALL"""


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review metrics by product and month, with price, performance and volume tiers."""
    return dashboards.product_performance(read_scored_reviews(spark, data_dir))


PERFORMANCE_CLASS_SQL = """
    ['Poor (<3.0)', 'Average (3.0-3.9)', 'Good (4.0-4.4)', 'Excellent (≥4.5)'][1 + ifnull(
        (avg(rating) >= 3)::INT + (avg(rating) >= 4)::INT + (avg(rating) >= 4.5)::INT, 0)]"""

PRODUCT_PERFORMANCE_SQL = f"""
SELECT asin_unified, product_title_short: product_title[:200], brand, main_category, product_price,
    review_year, review_month,
    price_category:
        ['Budget (≤$50)', 'Mid-Range ($51-$200)', 'Premium ($201-$500)', 'Luxury (>$500)']
        [ifnull(1 + (product_price > 50)::INT + (product_price > 200)::INT
                  + (product_price > 500)::INT, 4)],
    total_reviews: count(*), avg_rating: avg(rating), avg_sentiment_score: avg(ensemble_score),
    avg_confidence: avg(sentiment_confidence),
    positive_reviews: {_POSITIVE}, negative_reviews: {_NEGATIVE}, neutral_reviews: {_NEUTRAL},
    positive_percentage: {percent(_POSITIVE)}, negative_percentage: {percent(_NEGATIVE)},
    avg_quality_score: avg(review_quality_score), avg_helpfulness: avg(helpfulness_ratio),
    verified_reviews: {_VERIFIED}, verified_purchase_rate: {percent(_VERIFIED)},
    avg_volatility: avg(sentiment_volatility), avg_emotionality: avg(text_emotionality),
    avg_word_count: trunc(avg(word_count))::INT, avg_readability: avg(reading_ease),
    performance_category: {PERFORMANCE_CLASS_SQL},
    volume_category: ['Very Low Volume (<10)', 'Low Volume (10-99)', 'Medium Volume (100-999)',
        'High Volume (≥1000)'][least(length(count(*)::VARCHAR), 4)],
    high_rating_percentage: {percent(_HIGH)},
    price_performance_ratio: avg(rating) / min(product_price) FILTER (product_price > 0)
FROM {_DATED_REVIEWS} AND {sql.is_non_blank("asin_unified")} GROUP BY ALL"""


def sentiment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate score means, spread and rating alignment by month, category, brand and label."""
    return dashboards.sentiment_analysis(read_scored_reviews(spark, data_dir))


_ALIGNED_COUNT = count_if("rating_sentiment_alignment = 'aligned'")
_LOW_CONFIDENCE_COUNT = count_if("sentiment_confidence < 0.5")
SENTIMENT_ANALYSIS_SQL = f"""
SELECT {_MONTHLY_GROUP_KEYS}, final_sentiment, sentiment_intensity,
    avg_vader_score: avg(vader_compound), avg_textblob_score: avg(textblob_polarity),
    avg_rule_based_score: avg(rule_based_score), avg_ensemble_score: avg(ensemble_score),
    avg_confidence: avg(sentiment_confidence), total_reviews: count(*),
    positive_count: {_POSITIVE}, negative_count: {_NEGATIVE}, neutral_count: {_NEUTRAL},
    positive_percentage: {percent(_POSITIVE)}, negative_percentage: {percent(_NEGATIVE)},
    neutral_percentage: {percent(_NEUTRAL)},
    avg_volatility: avg(sentiment_volatility), avg_emotionality: avg(text_emotionality),
    avg_readability: avg(reading_ease), avg_complexity: avg(complexity_score),
    avg_word_length: avg(avg_word_length), sentiment_std_dev: stddev_samp(ensemble_score),
    aligned_reviews: {_ALIGNED_COUNT},
    misaligned_reviews: {count_if("rating_sentiment_alignment = 'misaligned'")},
    alignment_percentage: {percent(_ALIGNED_COUNT)},
    low_confidence_predictions: {_LOW_CONFIDENCE_COUNT}, low_confidence_rate: {percent(_LOW_CONFIDENCE_COUNT)}
FROM {_DATED_REVIEWS} GROUP BY ALL"""


def sentiment_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-aggregate the sentiment dashboard rows by intensity: strong, moderate or mild."""
    return dashboards.sentiment_intensity(read_scored_reviews(spark, data_dir))


def _pooled_percent_sql(count_column: str) -> str:
    return percent(f"sum({count_column})", "sum(cells.total_reviews)")


SENTIMENT_INTENSITY_SQL = f"""
SELECT {_MONTHLY_GROUP_KEYS}, intensity_category: {sql.intensity("cells.avg_ensemble_score")},
    total_reviews: count(*), avg_ensemble_score: avg(avg_ensemble_score),
    avg_confidence: avg(avg_confidence), avg_volatility: avg(avg_volatility),
    avg_emotionality: avg(avg_emotionality), total_positive: sum(positive_count)::BIGINT,
    total_negative: sum(negative_count)::BIGINT, total_neutral: sum(neutral_count)::BIGINT,
    overall_positive_percentage: {_pooled_percent_sql("positive_count")},
    overall_negative_percentage: {_pooled_percent_sql("negative_count")},
    overall_neutral_percentage: {_pooled_percent_sql("neutral_count")}
FROM ({SENTIMENT_ANALYSIS_SQL}) cells GROUP BY ALL"""


def time_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, rating, sentiment, quality and NPS by month, category and brand."""
    return dashboards.time_trends(read_scored_reviews(spark, data_dir))


TIME_TRENDS_SQL = f"""
SELECT {_MONTHLY_GROUP_KEYS}, season, total_reviews: count(*), unique_products: count(DISTINCT asin_unified),
    avg_rating: avg(rating), avg_sentiment: avg(ensemble_score),
    positive_reviews: {_POSITIVE}, negative_reviews: {_NEGATIVE},
    positive_percentage: {percent(_POSITIVE)}, negative_percentage: {percent(_NEGATIVE)},
    avg_quality: avg(review_quality_score), avg_helpfulness: avg(helpfulness_ratio),
    avg_volatility: avg(sentiment_volatility), avg_emotionality: avg(text_emotionality),
    avg_product_price: avg(product_price),
    high_rated_reviews: {_HIGH}, high_rating_percentage: {percent(_HIGH)}, nps_score: {sql.NPS}
FROM {_DATED_REVIEWS} GROUP BY ALL"""


def _trends_by_period_sql(period_expr: str) -> str:
    return f"""
    SELECT main_category, brand, {period_expr}, total_reviews: count(*), avg_rating: avg(avg_rating),
        avg_sentiment: avg(avg_sentiment), avg_quality: avg(avg_quality),
        total_positive: sum(positive_reviews)::BIGINT,
        total_negative: sum(negative_reviews)::BIGINT,
        positive_percentage: {_pooled_percent_sql("positive_reviews")},
        negative_percentage: {_pooled_percent_sql("negative_reviews")}, avg_nps_score: avg(nps_score)
    FROM ({TIME_TRENDS_SQL}) cells GROUP BY ALL"""


def historical_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly trend rows by category and brand, before and since 2020."""
    return dashboards.historical_recent(read_scored_reviews(spark, data_dir))


HISTORICAL_RECENT_SQL = _trends_by_period_sql(f"time_period: {sql.TIME_PERIOD}")


def covid_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly trend rows by category and brand, before, during and after COVID-19."""
    return dashboards.covid_impact(read_scored_reviews(spark, data_dir))


COVID_IMPACT_SQL = _trends_by_period_sql(f"covid_period: {sql.COVID_PERIOD}")


def publish_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the Gold view and the dashboard views for this session, and report their sizes."""
    publishing.publish_dashboards(spark, table_path(data_dir, "scored_reviews"))
    return publishing.dashboards_report(spark)


PUBLISH_DASHBOARDS_SQL = " UNION ALL ".join(
    f"""SELECT view_name: '{view}', row_count: count(*), column_count: {column_count},
        reviews_total: ifnull(sum(total_reviews), 0)::BIGINT FROM ({query})"""
    for view, query, column_count in [
        ("v_gold_reviews_complete", "SELECT total_reviews: 1 FROM scored_reviews", 72),
        ("v_executive_dashboard", EXECUTIVE_DASHBOARD_SQL, 28),
        ("v_product_performance_dashboard", PRODUCT_PERFORMANCE_SQL, 29),
        ("v_sentiment_analysis_dashboard", SENTIMENT_ANALYSIS_SQL, 29),
        ("v_sentiment_intensity_dashboard", SENTIMENT_INTENSITY_SQL, 16),
        ("v_time_trends_dashboard", TIME_TRENDS_SQL, 21),
        ("v_historical_recent_dashboard", HISTORICAL_RECENT_SQL, 12),
        ("v_covid_impact_dashboard", COVID_IMPACT_SQL, 12),
    ]
)


def dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all seven dashboards as extract tables for reporting tools, and report their sizes."""
    root = new_scratch_path(spark, "lake")
    return publishing.reconcile_views(
        publishing.write_extracts(read_scored_reviews(spark, data_dir), root)
    )


DASHBOARD_EXTRACTS_SQL = (
    f"FROM ({PUBLISH_DASHBOARDS_SQL}) WHERE view_name LIKE '%dashboard'"
)


def _top_n_sql(
    query: str,
    sort_column: str,
    tie_breakers: str,
    columns: Sequence[str],
    limit: int = 10,
) -> str:
    tie_break_order = ", ".join(
        f"{name} NULLS FIRST" for name in tie_breakers.split(", ")
    )
    return f"""
    SELECT rk: row_number() OVER (ORDER BY {sort_column} DESC, {tie_break_order})::INT, {", ".join(columns)}
    FROM ({query}) QUALIFY rk <= {limit}"""


def latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five reviews, latest year first, as a sanity check of the Gold view."""
    return dashboards.latest_reviews(read_scored_reviews(spark, data_dir))


LATEST_REVIEWS_SQL = _top_n_sql(
    f"SELECT *, product_title_short: product_title[:100] FROM {_DATED_REVIEWS}",
    "review_year",
    "review_id, asin_unified, rating, final_sentiment, product_title_short",
    "review_id asin_unified rating review_year final_sentiment product_title_short".split(),
    limit=5,
)

TOP_EXECUTIVE_COLUMNS = (
    "review_year",
    "main_category",
    "total_reviews",
    "overall_customer_satisfaction",
    "positive_percentage",
    "nps_score",
    "avg_review_quality",
)


def top_executive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 executive dashboard rows by review count."""
    gold = read_scored_reviews(spark, data_dir)
    return dashboards.executive_dashboard.busiest(gold, TOP_EXECUTIVE_COLUMNS)


TOP_EXECUTIVE_SQL = _top_n_sql(
    EXECUTIVE_DASHBOARD_SQL,
    "total_reviews",
    f"{_MONTHLY_GROUP_KEYS}, season, is_holiday_season, is_weekend",
    TOP_EXECUTIVE_COLUMNS,
)

TOP_PRODUCTS_COLUMNS = (
    "product_title_short",
    "brand",
    "price_category",
    "total_reviews",
    "avg_rating",
    "positive_percentage",
    "performance_category",
    "volume_category",
)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 product-months by review count."""
    gold = read_scored_reviews(spark, data_dir)
    return dashboards.product_performance.busiest(gold, TOP_PRODUCTS_COLUMNS)


TOP_PRODUCTS_SQL = _top_n_sql(
    PRODUCT_PERFORMANCE_SQL,
    "total_reviews",
    "asin_unified, product_title_short, brand, main_category, product_price, review_year, "
    "review_month",
    TOP_PRODUCTS_COLUMNS,
)

TOP_SENTIMENT_COLUMNS = (
    "review_year",
    "main_category",
    "final_sentiment",
    "total_reviews",
    "avg_ensemble_score",
    "positive_percentage",
    "alignment_percentage",
)


def top_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sentiment dashboard rows by review count."""
    gold = read_scored_reviews(spark, data_dir)
    return dashboards.sentiment_analysis.busiest(gold, TOP_SENTIMENT_COLUMNS)


TOP_SENTIMENT_SQL = _top_n_sql(
    SENTIMENT_ANALYSIS_SQL,
    "total_reviews",
    f"{_MONTHLY_GROUP_KEYS}, final_sentiment, sentiment_intensity",
    TOP_SENTIMENT_COLUMNS,
)

TOP_INTENSITY_COLUMNS = (
    "review_year",
    "main_category",
    "intensity_category",
    "total_reviews",
    "avg_ensemble_score",
    "overall_positive_percentage",
)


def top_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 intensity dashboard rows by underlying sentiment dashboard row count."""
    gold = read_scored_reviews(spark, data_dir)
    return dashboards.sentiment_intensity.busiest(gold, TOP_INTENSITY_COLUMNS)


TOP_INTENSITY_SQL = _top_n_sql(
    SENTIMENT_INTENSITY_SQL,
    "total_reviews",
    f"{_MONTHLY_GROUP_KEYS}, intensity_category",
    TOP_INTENSITY_COLUMNS,
)

TOP_TIME_TRENDS_COLUMNS = (
    "review_year",
    "main_category",
    "total_reviews",
    "avg_rating",
    "positive_percentage",
    "nps_score",
)


def top_time_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 trend dashboard rows by review count."""
    return dashboards.time_trends.busiest(
        read_scored_reviews(spark, data_dir), TOP_TIME_TRENDS_COLUMNS
    )


TOP_TIME_TRENDS_SQL = _top_n_sql(
    TIME_TRENDS_SQL,
    "total_reviews",
    f"{_MONTHLY_GROUP_KEYS}, season",
    TOP_TIME_TRENDS_COLUMNS,
)
