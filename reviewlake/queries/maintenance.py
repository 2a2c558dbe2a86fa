"""Queries that apply landed records to stored tables: upserts, backfills and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.cleaning import event_date, parse_price
from reviewlake.operators.dashboards import executive_dashboard
from reviewlake.operators.joins import null_safe_join, union_all
from reviewlake.operators.parsing import parse_product_lines
from reviewlake.operators.products import GOLD_ATTRIBUTES
from reviewlake.plans import upkeep, upserts
from reviewlake.plans.dashboards import publish_dashboards
from reviewlake.plans.lake import LakePaths
from reviewlake.plans.layers import build_product_history
from reviewlake.queries import sql_rules as sql
from reviewlake.queries.dashboards import EXECUTIVE_DASHBOARD_SQL
from reviewlake.queries.enrichment import PRODUCT_DIMENSION_SQL
from reviewlake.queries.ingestion import (
    LATEST_PRODUCT_LINES,
    PARSE_PRODUCT_LINES_SQL,
    PARSE_REVIEW_LINES_SQL,
)
from reviewlake.queries.tables import read_for_parsing, read_scored_reviews, read_table
from reviewlake.sources.scratch import new_scratch_path
from reviewlake.sources.snapshots import SnapshotTable

_ATTRIBUTES = ", ".join(GOLD_ATTRIBUTES)
_BATCH_DAY_RANGES = ((1, 10), (11, 20), (21, 31))


def review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the historical reviews, upsert the landed reviews, and return the merged table."""
    table = upserts.review_table(spark, new_scratch_path(spark, "reviews"))
    upserts.initialize_reviews(table, read_table(spark, data_dir, "raw_reviews"))
    upserts.upsert_review_lines(
        table, read_for_parsing(spark, data_dir, "review_lines")
    )
    return table.read().select(
        *("row_id", "line_id", upserts.outcome().alias("outcome")),
        *("user_id", "asin", "parent_asin", "timestamp", "rating", "title", "text"),
        *("helpful_vote", "total_votes", "verified_purchase"),
    )


REVIEW_UPSERT_SQL = f"""
SELECT row_id: loaded_row, line_id,
    outcome: if(loaded_row IS NULL, 'inserted', if(line_id IS NULL, 'kept', 'updated')),
    user_id, asin, parent_asin, timestamp, rating, title, text, helpful_vote, total_votes,
    verified_purchase
FROM (SELECT *, loaded_row: max(row_id) OVER (PARTITION BY {sql.REVIEW_DEDUP_KEY})
      FROM (FROM {sql.DEDUPLICATED_REVIEWS} UNION ALL BY NAME
            FROM ({PARSE_REVIEW_LINES_SQL}) JOIN review_lines USING (line_id))
      QUALIFY row_number() OVER (PARTITION BY {sql.REVIEW_DEDUP_KEY}
          ORDER BY helpful_vote DESC NULLS LAST, landed_at DESC NULLS LAST, line_id DESC) = 1)"""


def review_table_compaction(
    spark: SparkSession, data_dir: str, retained_versions: int = 0
) -> DataFrame:
    """Upsert landed reviews in three batches, compact, expire snapshots and return yearly stats."""
    table = upserts.review_table(spark, new_scratch_path(spark, "reviews"))
    upserts.initialize_reviews(table, read_table(spark, data_dir, "raw_reviews"))
    lines_df = read_for_parsing(spark, data_dir, "review_lines")
    for days in _BATCH_DAY_RANGES:
        upserts.upsert_review_lines(
            table, lines_df.where(F.dayofmonth("landed_at").between(*days))
        )
    upkeep.compact_table(spark, table.path)
    table.refresh()
    table.expire(retained_versions)

    year_col = F.year(event_date()).alias("review_year")
    yearly_stats_df = (
        table.read()
        .groupBy(year_col)
        .agg(
            F.count("*").alias("reviews_cnt"),
            F.count("line_id").alias("from_lines"),
            F.zeroifnull(F.sum("helpful_vote")).alias("helpful_votes"),
        )
    )
    return null_safe_join(
        yearly_stats_df, upkeep.get_file_stats(table, year_col), ["review_year"]
    )


# Matches the review_table_compaction output, excluding the file count.
REVIEWS_PER_YEAR_SQL = f"""
SELECT review_year: year({sql.EVENT_TS})::INT, reviews_cnt: count(*), from_lines: count(line_id),
    helpful_votes: ifnull(sum(helpful_vote), 0)::BIGINT, stored_rows: count(*)
FROM ({REVIEW_UPSERT_SQL}) GROUP BY ALL"""


def product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the historical products, upsert the landed records, and return old and new prices."""
    table = SnapshotTable(spark, new_scratch_path(spark, "products"))
    upserts.initialize_products(table, read_table(spark, data_dir, "raw_products"))
    upserts.upsert_product_lines(
        table, read_for_parsing(spark, data_dir, "product_lines")
    )
    return table.read().select(
        *("parent_asin", upserts.outcome().alias("outcome"), "line_id"),
        *("title", "main_category", "store", "rating_number"),
        parse_price().alias("product_price"),
        F.col("loaded_price").alias("previous_price"),
    )


PRODUCT_UPSERT_SQL = f"""
SELECT parent_asin,
    outcome: if(line_id IS NULL, 'kept', if(loaded.row_id IS NULL, 'inserted', 'updated')),
    line_id, winner.title, winner.main_category, winner.store, winner.rating_number,
    product_price: {sql.price_value("winner.price")},
    previous_price: {sql.price_value("loaded.price")}
FROM (FROM {LATEST_PRODUCT_LINES} UNION ALL BY NAME
      FROM {sql.LATEST_PRODUCTS} ANTI JOIN {LATEST_PRODUCT_LINES} USING (parent_asin)) winner
LEFT JOIN {sql.LATEST_PRODUCTS} loaded USING (parent_asin)
WHERE {sql.is_non_blank("parent_asin")}"""


def gold_product_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill unmatched reviews in a stored copy of Gold with late-arriving product metadata."""
    table = upserts.gold_table(spark, new_scratch_path(spark, "gold"))
    upserts.initialize_gold(table, read_scored_reviews(spark, data_dir))
    upserts.backfill_products(table, read_for_parsing(spark, data_dir, "product_lines"))
    return table.read().select(
        "review_id", "asin_unified", "match_type", *GOLD_ATTRIBUTES, "repaired"
    )


_BACKFILL_EXPRESSIONS = ", ".join(
    f"if(p.row_id IS NULL, g.{a}, p.{a}) AS {a}" for a in GOLD_ATTRIBUTES
)
_BACKFILLED_GOLD = f"""(
    SELECT g.* REPLACE (if(p.row_id IS NULL, match_type, 'parent_asin') AS match_type, {_BACKFILL_EXPRESSIONS}),
        repaired: p.row_id IS NOT NULL
    FROM scored_reviews g
    LEFT JOIN (WITH raw_products AS (SELECT *, row_id: line_id FROM {LATEST_PRODUCT_LINES})
               {PRODUCT_DIMENSION_SQL}) p
        ON p.parent_asin = if(match_type = 'unmatched', asin_unified, NULL))"""

GOLD_PRODUCT_BACKFILL_SQL = f"""
SELECT review_id, asin_unified, match_type, {_ATTRIBUTES}, repaired FROM {_BACKFILLED_GOLD}"""


def serve_updated_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish dashboards on an updatable Gold table, backfill it, and return the executive view."""
    database = "adhoc_served_gold"
    table = upserts.gold_table(spark, new_scratch_path(spark, "gold"))
    upserts.initialize_gold(table, read_scored_reviews(spark, data_dir))
    publish_dashboards(spark, table.path, database=database)
    upserts.backfill_products(table, read_for_parsing(spark, data_dir, "product_lines"))
    return spark.table(f"{database}.{executive_dashboard.view}")


SERVE_UPDATED_GOLD_SQL = f"""
WITH updated AS MATERIALIZED {_BACKFILLED_GOLD}
FROM (WITH scored_reviews AS (FROM updated) {EXECUTIVE_DASHBOARD_SQL})"""


def month_trend_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly mart, then incrementally refresh the years affected by landed reviews."""
    lake = LakePaths(new_scratch_path(spark, "lake"))
    mart = upserts.MonthTrendMart(
        spark, lake.gold("month_trend"), lake.progress("month_trend")
    )
    mart.build(read_table(spark, data_dir, "raw_reviews"))
    mart.refresh(read_for_parsing(spark, data_dir, "review_lines"))
    return mart.table.read()


MONTH_TREND_REFRESH_SQL = f"""
SELECT *, refreshed: ifnull(year, 0) IN (
    SELECT ifnull(year({sql.EVENT_TS}), 0) FROM ({PARSE_REVIEW_LINES_SQL}))
FROM (SELECT year({sql.EVENT_TS})::INT AS year, month({sql.EVENT_TS})::INT AS month,
          reviews_cnt: count(*), added_reviews: count(*) FILTER (outcome = 'inserted'),
          avg_rating: avg({sql.VALID_RATING}), pct_verified: avg({sql.IS_VERIFIED}::INT)
      FROM ({REVIEW_UPSERT_SQL}) GROUP BY ALL)"""


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 product history, with the review count and mean rating per version."""
    lake = LakePaths(new_scratch_path(spark, "lake"))
    reviews_table = upserts.review_table(spark, lake.progress("product_history"))
    fields = ("parent_asin", "timestamp", "rating", "helpful_vote")
    upserts.initialize_reviews(
        reviews_table, read_table(spark, data_dir, "raw_reviews"), fields
    )
    upserts.upsert_review_lines(
        reviews_table, read_for_parsing(spark, data_dir, "review_lines")
    )
    landed_df = parse_product_lines(read_for_parsing(spark, data_dir, "product_lines"))
    products_df = union_all([read_table(spark, data_dir, "raw_products"), landed_df])
    return build_product_history(
        products_df, reviews_table.read(), lake.gold("product_history")
    )


# Treat each (landed_at, parent_asin) pair as a separate product key, so that the product
# dimension query derives the attributes of every update.
PRODUCT_HISTORY_SQL = f"""
WITH records AS MATERIALIZED (
        FROM (FROM raw_products UNION ALL BY NAME
              SELECT parsed.*, row_id: line_id, landed_at
              FROM ({PARSE_PRODUCT_LINES_SQL}) parsed JOIN product_lines USING (line_id))
        SELECT *, arrival: concat(landed_at, '/', parent_asin) WHERE {sql.is_non_blank("parent_asin")}),
    states AS (
        SELECT arrivals.parent_asin, valid_from: landed_at, {_ATTRIBUTES}
        FROM (WITH raw_products AS (SELECT * REPLACE (arrival AS parent_asin) FROM records)
              {PRODUCT_DIMENSION_SQL}) derived
        JOIN (SELECT DISTINCT arrival, parent_asin, landed_at FROM records) arrivals
            ON arrival = derived.parent_asin),
    versions AS (
        SELECT parent_asin, version_no: (row_number() OVER in_time)::INT, valid_from,
            valid_to: lead(valid_from) OVER in_time, {_ATTRIBUTES}
        FROM (FROM states QUALIFY ({_ATTRIBUTES}) IS DISTINCT FROM lag(({_ATTRIBUTES})) OVER (
                  PARTITION BY parent_asin ORDER BY valid_from NULLS FIRST))
        WINDOW in_time AS (PARTITION BY parent_asin ORDER BY valid_from NULLS FIRST))
SELECT versions.*, reviews_cnt: count(ts), avg_rating: avg({sql.VALID_RATING})
FROM versions LEFT JOIN (SELECT *, ts: {sql.EVENT_TS} FROM ({REVIEW_UPSERT_SQL})) r
    ON r.parent_asin = versions.parent_asin
    AND ts >= ifnull(valid_from, '-infinity') AND ts < ifnull(valid_to, 'infinity')
GROUP BY ALL"""
