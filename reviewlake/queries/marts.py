"""Silver inspection and data mart queries over ``beauty_reviews`` or the landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators.joins import null_safe_join
from reviewlake.operators.spelling import normalize_spellings
from reviewlake.plans import marts
from reviewlake.plans.tracks import run_landed_mart_track
from reviewlake.queries import sql_rules as sql
from reviewlake.queries.ingestion import LATEST_PRODUCT_LINES, PARSE_REVIEW_LINES_SQL
from reviewlake.queries.tables import table_path
from reviewlake.sources.scratch import new_scratch_path


def silver_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver rows per year, as a sanity check before building downstream tables."""
    _, yearly_counts_df = marts.inspect_silver(
        spark, table_path(data_dir, "beauty_reviews")
    )
    return yearly_counts_df


SILVER_INSPECTION_SQL = """
SELECT review_year, count(*) AS rows_per_year
FROM beauty_reviews GROUP BY ALL ORDER BY 1 NULLS FIRST"""


def silver_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver with normalized column names and a verified flag (the ``vw_silver`` view)."""
    return marts.read_silver(spark, table_path(data_dir, "beauty_reviews"))


SILVER_NORMALIZED_SQL = f"""
SELECT review_year, event_ts, ifnull(rating, overall) AS rating, product_price,
    ifnull(helpful_vote, helpful_votes) AS helpful_vote,
    ifnull(rating_number, rating_count) AS rating_number,
    verified_purchase, {sql.IS_VERIFIED}::INT AS verified_flag,
    parent_asin, product_title, main_category, product_details, title, text
FROM beauty_reviews"""


def _materialize_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return marts.store_mart(
        silver_normalized(spark, data_dir), new_scratch_path(spark, "lake"), name
    )


def _summary_sql(dimensions: str = "", extra_measures: str = "") -> str:
    return f"""
    SELECT review_year AS year, {dimensions} count(*) AS reviews_cnt, avg(rating) AS avg_rating,
        {extra_measures} avg(verified_flag) AS pct_verified
    FROM ({SILVER_NORMALIZED_SQL}) GROUP BY ALL"""


def year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count, mean rating, and positive, negative and verified shares per year."""
    return _materialize_mart(spark, data_dir, "year_summary")


YEAR_SUMMARY_SQL = _summary_sql(
    extra_measures=f"""{sql.count_if("rating >= 4")} / count(*) AS positive_pct,
        {sql.count_if("rating <= 2")} / count(*) AS negative_pct,"""
)


def brand_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count, mean rating and verified share per year and brand.

    The brand is extracted from the product details JSON.
    """
    return _materialize_mart(spark, data_dir, "brand_year")


_SCALAR_BRAND = sql.json_field(
    sql.json_object("product_details"),
    "brand",
    "VARCHAR",
    "BOOLEAN",
    "BIGINT",
    "UBIGINT",
    "DOUBLE",
)
BRAND_YEAR_SQL = _summary_sql(f"ifnull({_SCALAR_BRAND}, 'Unknown') AS brand,")


def category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count, mean rating and verified share per year and category."""
    return _materialize_mart(spark, data_dir, "category_year")


CATEGORY_YEAR_SQL = _summary_sql("main_category AS category,")


def category_year_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category mart, merging names that differ only in case or surrounding spaces."""
    silver_df = normalize_spellings(silver_normalized(spark, data_dir), "main_category")
    return marts.store_mart(silver_df, new_scratch_path(spark, "lake"), "category_year")


CATEGORY_YEAR_UNIFIED_SQL = f"""
WITH usual AS (
        SELECT folded: lower(trim(main_category, ' ')), spelling: main_category
        FROM beauty_reviews GROUP BY main_category
        QUALIFY row_number() OVER (PARTITION BY folded ORDER BY count(*) DESC, main_category) = 1),
    unified AS (
        SELECT * REPLACE (spelling AS main_category)
        FROM beauty_reviews LEFT JOIN usual ON folded = lower(trim(main_category, ' ')))
FROM (WITH beauty_reviews AS (FROM unified) {CATEGORY_YEAR_SQL})"""


def month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count, mean rating and verified share per month."""
    return _materialize_mart(spark, data_dir, "month_trend")


MONTH_TREND_SQL = _summary_sql("month(event_ts)::INT AS month,")


def price_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count, mean rating and verified share per year and price band."""
    return _materialize_mart(spark, data_dir, "price_rating")


PRICE_RATING_SQL = _summary_sql(
    """ifnull(['<$10', '$10–24.99', '$25–49.99', '$50–99.99', '>= $100'][
        1 + (product_price >= 10)::INT + (product_price >= 25)::INT
          + (product_price >= 50)::INT + (product_price >= 100)::INT], 'Unknown') AS price_band,"""
)


def product_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count, mean rating, mean price and verified share per year and product."""
    return _materialize_mart(spark, data_dir, "product_year")


PRODUCT_YEAR_SQL = _summary_sql(
    "parent_asin, product_title,", "avg(product_price) AS avg_price,"
)


def top_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 reviews per year by helpful votes."""
    return _materialize_mart(spark, data_dir, "top_reviews")


TOP_REVIEWS_SQL = f"""
SELECT review_year AS year, parent_asin, product_title, rating, helpful_vote, title,
    text AS review_text, verified_purchase, event_ts,
    row_number() OVER (PARTITION BY review_year ORDER BY
        helpful_vote DESC NULLS LAST, rating DESC NULLS LAST, parent_asin NULLS FIRST,
        product_title NULLS FIRST, title NULLS FIRST, text NULLS FIRST,
        verified_purchase NULLS FIRST, event_ts NULLS FIRST)::INT AS rk
FROM ({SILVER_NORMALIZED_SQL}) QUALIFY rk <= 100"""


def silver_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and publish all seven marts, and report the size of each published view."""
    database = "adhoc_marts"
    silver_path = table_path(data_dir, "beauty_reviews")
    marts.build_marts(
        spark, new_scratch_path(spark, "lake"), database, silver_path=silver_path
    )
    return marts.marts_report(spark, database)


SILVER_TO_MARTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS mart, 'gold_{name}' AS view_name, count(*) AS row_count,
        {column_count} AS column_count, ifnull(sum({review_count_expr}), 0)::BIGINT AS reviews_total,
        count(DISTINCT [year]) AS years FROM ({query})"""
    for name, query, column_count, review_count_expr in [
        ("year_summary", YEAR_SUMMARY_SQL, 6, "reviews_cnt"),
        ("brand_year", BRAND_YEAR_SQL, 5, "reviews_cnt"),
        ("category_year", CATEGORY_YEAR_SQL, 5, "reviews_cnt"),
        ("month_trend", MONTH_TREND_SQL, 5, "reviews_cnt"),
        ("price_rating", PRICE_RATING_SQL, 5, "reviews_cnt"),
        ("product_year", PRODUCT_YEAR_SQL, 7, "reviews_cnt"),
        ("top_reviews", TOP_REVIEWS_SQL, 10, "1"),
    ]
)


def landing_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mart pipeline on landed records; return top reviews joined to the yearly summary."""
    database = "adhoc_landed_marts"
    feed_paths = [
        table_path(data_dir, name) for name in ("review_lines", "product_lines")
    ]
    run_landed_mart_track(spark, *feed_paths, new_scratch_path(spark, "lake"), database)
    summary_df = marts.read_mart(spark, database, "year_summary").drop(
        "positive_pct", "negative_pct"
    )
    return null_safe_join(
        marts.read_mart(spark, database, "top_reviews"), summary_df, ["year"]
    )


LANDING_TO_MARTS_SQL = f"""
WITH merged AS (
        SELECT landed_at, r.line_id, timestamp, rating, helpful_vote, price,
            user_id: nullif(user_id, ''), parent_asin: nullif(r.parent_asin, ''),
            title: nullif(r.title, ''), text: nullif(text, ''), product_title: nullif(p.title, ''),
            verified_purchase: nullif(verified_purchase, '')
        FROM ({PARSE_REVIEW_LINES_SQL}) r JOIN review_lines l ON l.line_id = r.line_id
        LEFT JOIN {LATEST_PRODUCT_LINES} p ON p.parent_asin = r.parent_asin),
    beauty_reviews AS MATERIALIZED (
        SELECT * REPLACE ({sql.VALID_RATING} AS rating), event_ts: {sql.EVENT_TS},
            review_year: year(event_ts)::INT, product_price: {sql.price_value("price")},
            overall: NULL, helpful_votes: NULL, rating_number: NULL, rating_count: NULL,
            main_category: NULL, product_details: NULL
        FROM merged QUALIFY row_number() OVER (PARTITION BY {sql.REVIEW_DEDUP_KEY}
            ORDER BY helpful_vote DESC NULLS LAST, landed_at DESC, line_id DESC) = 1)
SELECT top.*, reviews_cnt, avg_rating, pct_verified
FROM ({TOP_REVIEWS_SQL}) top
JOIN ({YEAR_SUMMARY_SQL}) years ON years.year IS NOT DISTINCT FROM top.year"""
