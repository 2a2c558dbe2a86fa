"""Queries that clean, enrich and score ``raw_reviews`` using ``raw_products`` and ``lexicon``."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reviewlake import schemas
from reviewlake.functions.cleaning import event_time
from reviewlake.operators import features, gold, products, sentiment
from reviewlake.operators.dashboards import time_trends
from reviewlake.plans.lake import LakePaths
from reviewlake.plans.layers import build_gold, build_silver
from reviewlake.plans.tracks import DashboardTrack, run_dashboard_track
from reviewlake.plans.upserts import gold_table, refresh_gold
from reviewlake.queries import sql_rules as sql
from reviewlake.queries.dashboards import TIME_TRENDS_SQL
from reviewlake.queries.ingestion import PARSE_PRODUCT_LINES_SQL, PARSE_REVIEW_LINES_SQL
from reviewlake.queries.sql_rules import is_non_blank, null_if_blank
from reviewlake.queries.tables import read_for_parsing, read_table, table_path
from reviewlake.sources.scratch import new_scratch_path

# Fixed lineage metadata, so that ad hoc runs over the same tables produce identical Gold rows.
AD_HOC_LINEAGE = gold.Lineage(batch_id="adhoc", processed_at=datetime(2024, 1, 1))


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per product, with a numeric price and a brand."""
    return products.build_product_dimension(read_table(spark, data_dir, "raw_products"))


PRODUCT_DIMENSION_SQL = f"""
SELECT parent_asin, row_id, product_title: title, main_category,
    product_price: {sql.price_value("price")},
    brand: coalesce({null_if_blank(sql.json_field("doc", "brand"))},
                    {null_if_blank(sql.json_field("doc", "Brand"))}, {null_if_blank("store")}),
    store, rating_number, product_details: details
FROM (SELECT *, doc: {sql.json_object("details")} FROM {sql.LATEST_PRODUCTS})
WHERE {is_non_blank("parent_asin")}"""


def product_attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the attributes in the product details JSON by category."""
    return products.profile_attributes(read_table(spark, data_dir, "raw_products"))


PRODUCT_ATTRIBUTE_PROFILE_SQL = f"""
SELECT main_category, attribute: field.key, products: count(*),
    product_share: count(*) / min(category_size),
    string_values: count(*) FILTER (field.type = 'VARCHAR'),
    distinct_strings: count(DISTINCT field.value ->> '$') FILTER (field.type = 'VARCHAR')
FROM (SELECT main_category, doc: {sql.json_object("product_details")},
          category_size: count(*) OVER (PARTITION BY main_category)
      FROM ({PRODUCT_DIMENSION_SQL})), json_each(doc) field
WHERE field.type <> 'NULL' GROUP BY ALL"""


def match_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product join key, matched product record and match type for each review."""
    products_df = read_table(spark, data_dir, "raw_products")
    dim_df = products.get_latest_products(
        products_df, "row_id", "title", "main_category", "store"
    )
    dim_df = dim_df.withColumnsRenamed(
        {"row_id": "product_row_id", "title": "product_title"}
    )
    reviews_df = read_table(spark, data_dir, "raw_reviews").select(
        "row_id", "asin", "parent_asin"
    )
    return products.match_products(reviews_df, dim_df).select(
        "row_id", "asin_unified", "match_type", *dim_df.drop("parent_asin").columns
    )


_MATCH_TYPE = f"""CASE WHEN p.row_id IS NULL THEN 'unmatched'
    WHEN {is_non_blank("r.parent_asin")} THEN 'parent_asin' ELSE 'asin' END"""
MATCH_PRODUCTS_SQL = f"""
SELECT r.row_id, asin_unified, match_type: {_MATCH_TYPE}, product_row_id: p.row_id,
    product_title: p.title, main_category, store
FROM (SELECT *, asin_unified: {sql.PRODUCT_KEY} FROM raw_reviews) r
LEFT JOIN {sql.LATEST_PRODUCTS} p ON p.parent_asin = asin_unified"""


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write Silver: one typed row per review, enriched with product attributes."""
    return _build_silver(spark, data_dir, LakePaths(new_scratch_path(spark, "lake")))


def _build_silver(spark: SparkSession, data_dir: str, lake: LakePaths) -> DataFrame:
    bronze_paths = [
        table_path(data_dir, name) for name in ("raw_reviews", "raw_products")
    ]
    return build_silver(spark, *bronze_paths, lake.silver)


BRONZE_TO_SILVER_SQL = f"""
SELECT r.row_id,
    review_id: sha256(array_to_string(list_transform(
        [timestamp::VARCHAR, user_id, r.parent_asin, text],
        lambda part: ifnull(strlen(part) || ':' || part, '-1')), ':')),
    user_id, asin, r.parent_asin, asin_unified, match_type: {_MATCH_TYPE},
    event_ts: {sql.EVENT_TS}, review_year: year(event_ts)::INT, rating: {sql.VALID_RATING},
    helpful_vote, total_votes, verified_purchase, verified_flag: {sql.IS_VERIFIED}::INT,
    title, text, product_title, main_category, product_price, brand, store, rating_number,
    product_details
FROM (SELECT *, asin_unified: {sql.PRODUCT_KEY} FROM {sql.DEDUPLICATED_REVIEWS}) r
LEFT JOIN ({PRODUCT_DIMENSION_SQL}) p ON p.parent_asin = asin_unified"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the calendar, season and period columns for each review."""
    reviews_df = read_table(spark, data_dir, "raw_reviews")
    calendar_df = features.with_calendar(
        reviews_df.withColumn("event_ts", event_time())
    )
    return calendar_df.select("row_id", *features.CALENDAR_COLUMNS)


CALENDAR_FEATURES_SQL = f"""
SELECT row_id, unix_ts: epoch_ms(t) // 1000,
    review_time: regexp_replace(strftime(t, '%Y-%m-%dT%H:%M:%S.%g'), '[.]?0{{0,3}}$', ''),
    review_date: t::DATE, review_year: year(t)::INT, review_month: month(t)::INT,
    review_quarter: quarter(t)::INT, day_of_month: day(t)::INT, day_of_week: dayofweek(t)::INT + 1,
    week_of_year: week(t)::INT, is_weekend: isodow(t) > 5, is_month_start: day(t) = 1,
    is_month_end: day(t + INTERVAL 1 DAY) = 1,
    season: ['Winter', 'Spring', 'Summer', 'Fall'][month(t) % 12 // 3 + 1],
    is_holiday_season: month(t) > 10, period: {sql.TIME_PERIOD}
FROM (SELECT row_id, t: {sql.EVENT_TS} FROM raw_reviews)"""


def _read_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "raw_reviews")


def text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length, word, punctuation and all-caps features for each review."""
    features_df = features.with_text_features(_read_review_texts(spark, data_dir))
    return features_df.select("row_id", *features.TEXT_COLUMNS)


TEXT_FEATURES_SQL = f"""
SELECT row_id, review_length: length(text)::INT, summary_length: length(title)::INT,
    word_count: len(words)::INT,
    avg_word_length: list_avg(list_transform(words, lambda w: length(w))),
    question_count: len(regexp_extract_all(text, '[?]'))::INT,
    exclamation_count: len(regexp_extract_all(text, '!'))::INT,
    has_exclamation: exclamation_count > 0,
    has_caps: len(list_filter(words, lambda w: regexp_full_match(w, '[A-Z][A-Z][A-Z]+'))) > 0
FROM (SELECT *, words: {sql.words("text")} FROM raw_reviews)"""


def readability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Flesch reading ease and complexity scores for each review."""
    scored_df = features.with_readability(_read_review_texts(spark, data_dir))
    return scored_df.select("row_id", *features.READABILITY_COLUMNS)


READABILITY_SQL = f"""
SELECT * EXCLUDE (long_words),
    reading_ease: 206.835 - 1.015 * (word_count / nullif(sentence_count, 0))
        - 84.6 * (syllable_count / nullif(word_count, 0)),
    complexity_score: long_words / nullif(word_count, 0)
FROM (
    SELECT row_id, word_count: len(words)::INT,
        sentence_count: len(list_filter(regexp_split_to_array(text, '[.!?]'),
            lambda piece: len({sql.words("piece")}) > 0))::INT,
        syllable_count: (len(words) + ifnull(list_sum(list_transform(words,
            lambda w: greatest(len(regexp_extract_all(w, '[aeiouyAEIOUY]+')) - 1, 0))), 0))::INT,
        long_words: len(list_filter(words, lambda w: length(w) >= 7))
    FROM (SELECT *, words: {sql.words("text")} FROM raw_reviews))"""


def _score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    lexicon_df = read_table(spark, data_dir, "lexicon")
    return sentiment.with_scores(
        _read_review_texts(spark, data_dir), lexicon_df, "row_id"
    )


def _per_text_sql(measures: str) -> str:
    return f"""
    SELECT row_id, scores.* EXCLUDE (row_id) FROM raw_reviews LEFT JOIN (
        SELECT row_id, {measures} FROM raw_reviews
        LEFT JOIN ({sql.scored_tokens("raw_reviews", "row_id", "text")}) USING (row_id)
        WHERE text IS NOT NULL GROUP BY row_id) scores USING (row_id)"""


def valence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's negation-aware valence score and token shares by sentiment class."""
    return _score_reviews(spark, data_dir).select(
        "row_id", "vader_compound", "vader_positive", "vader_neutral", "vader_negative"
    )


VALENCE_SCORES_SQL = _per_text_sql(
    """vader_compound: ifnull(sum(signed) / sqrt(sum(signed) ** 2 + 15), 0),
    vader_positive: ifnull(avg((signed > 0)::INT), 0),
    vader_neutral: ifnull(avg((signed = 0)::INT), 1),
    vader_negative: ifnull(avg((signed < 0)::INT), 0)"""
)


def polarity_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's mean polarity and subjectivity, lexicon hits and rule-based score."""
    return _score_reviews(spark, data_dir).select(
        "row_id",
        "textblob_polarity",
        "textblob_subjectivity",
        "positive_hits",
        "negative_hits",
        "rule_based_score",
    )


POLARITY_RULE_SCORES_SQL = _per_text_sql("""textblob_polarity: ifnull(avg(polarity), 0),
    textblob_subjectivity: ifnull(avg(subjectivity), 0),
    positive_hits: (count(*) FILTER (valence > 0))::INT,
    negative_hits: (count(*) FILTER (valence < 0))::INT,
    rule_based_score: ifnull(avg(sign(valence)) FILTER (valence <> 0), 0)""")


def ensemble_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's ensemble sentiment, intensity, confidence and rating alignment."""
    return sentiment.with_ensemble(_score_reviews(spark, data_dir)).select(
        "row_id",
        "ensemble_score",
        "sentiment_volatility",
        "final_sentiment",
        "sentiment_intensity",
        "text_emotionality",
        "sentiment_confidence",
        "rating_category",
        "rating_sentiment_alignment",
    )


ENSEMBLE_SENTIMENT_SQL = f"""
SELECT row_id, ensemble_score: list_avg(scores), sentiment_volatility: list_stddev_pop(scores),
    final_sentiment: ['negative', 'neutral', 'positive'][
        1 + (round(ensemble_score, 9) > -0.05)::INT + (round(ensemble_score, 9) >= 0.05)::INT],
    sentiment_intensity: if(text IS NULL, NULL, {sql.intensity("round(ensemble_score, 9)")}),
    text_emotionality: vader_positive + vader_negative,
    sentiment_confidence: 1 - sentiment_volatility, rating_category: {sql.STAR_CLASS},
    rating_sentiment_alignment:
        ['misaligned', 'aligned'][1 + (rating_category = final_sentiment)::INT]
FROM (SELECT *, scores: [vader_compound, textblob_polarity, rule_based_score] FROM raw_reviews
      JOIN ({VALENCE_SCORES_SQL}) USING (row_id)
      JOIN ({POLARITY_RULE_SCORES_SQL}) USING (row_id))"""


def review_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute field presence flags and helpfulness, completeness and quality scores per review."""
    scored_df = features.with_quality(_read_review_texts(spark, data_dir))
    return scored_df.select("row_id", *features.QUALITY_COLUMNS)


REVIEW_QUALITY_SQL = f"""
SELECT row_id,
    helpfulness_ratio: CASE WHEN total_votes > 0 AND helpful_vote BETWEEN 0 AND total_votes
        THEN helpful_vote / total_votes END,
    has_text: {is_non_blank("text")}, has_review_text: has_text,
    has_rating: {sql.VALID_RATING} IS NOT NULL, is_complete: has_text AND has_rating,
    has_sentiment: text IS NOT NULL, is_complete_record: is_complete AND has_key,
    review_completeness:
        (has_text::INT + has_rating::INT + {is_non_blank("title")}::INT + has_key::INT) / 4,
    review_quality_score: (least(ifnull(len({sql.words("text")}), 0) / 100, 1)
        + ifnull(helpfulness_ratio, 0) + {sql.IS_VERIFIED}::INT + review_completeness) / 4
FROM (SELECT *, has_key: {sql.PRODUCT_KEY} IS NOT NULL FROM raw_reviews)"""


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver, enrich it into the 72-column Gold table, and return the stored Gold rows."""
    lake = LakePaths(new_scratch_path(spark, "lake"))
    _build_silver(spark, data_dir, lake)
    lexicon_path = table_path(data_dir, "lexicon")
    return build_gold(
        spark, lake.silver, lake.gold("reviews"), AD_HOC_LINEAGE, lexicon_path
    )


SILVER_TO_GOLD_SQL = f"""
SELECT {", ".join(schemas.GOLD)}
FROM (SELECT * EXCLUDE (review_year), reviewer_id: user_id, review_text: text, summary: title,
          helpful_votes: helpful_vote, is_verified: verified_flag = 1,
          processed_timestamp: TIMESTAMP '{AD_HOC_LINEAGE.processed_at}',
          analysis_date: processed_timestamp::DATE, processing_batch_id: '{AD_HOC_LINEAGE.batch_id}',
          sentiment_model_version: '{gold.MODEL_VERSION}',
          sentiment_analysis_method: '{gold.SCORING_METHOD}', data_source: NULL::VARCHAR,
          processing_environment: NULL::VARCHAR, processing_cluster: NULL::VARCHAR
      FROM ({BRONZE_TO_SILVER_SQL}))
JOIN ({CALENDAR_FEATURES_SQL}) USING (row_id)
JOIN ({TEXT_FEATURES_SQL}) USING (row_id)
JOIN (SELECT * EXCLUDE (word_count) FROM ({READABILITY_SQL})) USING (row_id)
JOIN ({VALENCE_SCORES_SQL}) USING (row_id)
JOIN ({POLARITY_RULE_SCORES_SQL}) USING (row_id)
JOIN ({ENSEMBLE_SENTIMENT_SQL}) USING (row_id)
JOIN ({REVIEW_QUALITY_SQL}) USING (row_id)"""


def _dashboard_track_settings(
    spark: SparkSession, data_dir: str, **settings
) -> DashboardTrack:
    return DashboardTrack(
        root=new_scratch_path(spark, "lake"),
        review_lines=table_path(data_dir, "review_lines"),
        product_lines=table_path(data_dir, "product_lines"),
        review_history=table_path(data_dir, "raw_reviews"),
        product_history=table_path(data_dir, "raw_products"),
        lexicon=table_path(data_dir, "lexicon"),
        **settings,
    )


def landing_to_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, Silver and Gold on top of the historical data; return the published trends."""
    settings = _dashboard_track_settings(spark, data_dir, database="adhoc_dashboards")
    run_dashboard_track(spark, settings, AD_HOC_LINEAGE)
    return spark.table(f"{settings.database}.{time_trends.view}")


def _union_landed_lines_sql(
    history_table: str, parse_sql: str, landing_table: str
) -> str:
    return f"""
    FROM {history_table} UNION ALL BY NAME
    SELECT row_id: (SELECT ifnull(max(row_id), 0) FROM {history_table})
        + row_number() OVER (ORDER BY landed_at, line_id), parsed.* EXCLUDE (line_id)
    FROM ({parse_sql}) parsed JOIN {landing_table} USING (line_id)"""


def _after_landing_sql(query: str) -> str:
    """Wrap ``query`` to run against Gold built from the union of historical and landed records."""
    return f"""
    WITH all_reviews AS MATERIALIZED (
            {_union_landed_lines_sql("raw_reviews", PARSE_REVIEW_LINES_SQL, "review_lines")}),
        all_products AS MATERIALIZED (
            {_union_landed_lines_sql("raw_products", PARSE_PRODUCT_LINES_SQL, "product_lines")})
    FROM (WITH raw_reviews AS (FROM all_reviews), raw_products AS (FROM all_products),
              scored_reviews AS ({SILVER_TO_GOLD_SQL})
          {query})"""


LANDING_TO_DASHBOARDS_SQL = _after_landing_sql(TIME_TRENDS_SQL)

_SCORING_INPUTS = (
    "summary",
    "rating",
    "helpful_votes",
    "total_votes",
    "is_verified",
    "asin_unified",
)
_REFRESH_REPORT_COLUMNS = (
    *("review_id", *_SCORING_INPUTS, "match_type", *products.GOLD_ATTRIBUTES),
    *(
        "review_year",
        "ensemble_score",
        "rating_sentiment_alignment",
        "review_quality_score",
    ),
)


def incremental_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the historical reviews, then incrementally score only new or changed reviews.

    ``rescored`` is true for reviews scored in the second run, false if the scores were reused.
    """
    settings = _dashboard_track_settings(
        spark, data_dir, database="adhoc_incremental", incremental=True
    )
    lake = LakePaths(settings.root)
    lexicon_df = read_table(spark, data_dir, "lexicon")
    table = gold_table(spark, lake.current_gold)
    refresh_gold(
        table, _build_silver(spark, data_dir, lake), lexicon_df, AD_HOC_LINEAGE
    )
    run_dashboard_track(spark, settings, replace(AD_HOC_LINEAGE, batch_id="refresh"))
    table.refresh()
    return table.read().selectExpr(
        *_REFRESH_REPORT_COLUMNS, "processing_batch_id = 'refresh' AS rescored"
    )


_INPUTS_DIFFER = " OR ".join(
    f"late.{name} IS DISTINCT FROM early.{name}" for name in _SCORING_INPUTS
)
INCREMENTAL_GOLD_SQL = f"""
SELECT {", ".join(f"late.{name}" for name in _REFRESH_REPORT_COLUMNS)},
    rescored: early.review_id IS NULL OR {_INPUTS_DIFFER}
FROM ({_after_landing_sql("FROM scored_reviews")}) late
LEFT JOIN ({SILVER_TO_GOLD_SQL}) early ON early.review_id = late.review_id"""
