"""Queries that ingest ``review_lines`` and ``product_lines`` and validate the loaded data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.operators import merge, parsing, validation
from reviewlake.operators.joins import union_all
from reviewlake.plans import ingest
from reviewlake.plans.lake import register_tables
from reviewlake.plans.layers import check_bronze
from reviewlake.queries import sql_rules as sql
from reviewlake.queries.sql_rules import is_non_blank, json_field, count_if
from reviewlake.queries.tables import read_for_parsing, read_table, table_path
from reviewlake.sources.scratch import new_scratch_path

_JSON_NUMERIC_TYPES = ("BIGINT", "UBIGINT", "DOUBLE")
_ALL_LINES = f"""(SELECT *, doc: {sql.json_object("line")} FROM (
    SELECT source: 'reviews', * FROM review_lines
    UNION ALL SELECT 'products', * FROM product_lines))"""


def _integer_sql(field_name: str, sql_type: str = "INT") -> str:
    return (
        f"try_cast({json_field('doc', field_name, 'BIGINT', 'UBIGINT')} AS {sql_type})"
    )


def _array_sql(field_name: str, element_schema: str = '"VARCHAR"') -> str:
    return f"from_json({json_field('doc', field_name, 'ARRAY')}, '[{element_schema}]')"


_IMAGES = _array_sql("images", '{"url": "VARCHAR", "kind": "VARCHAR"}')


def parse_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse review lines of any schema version into typed Bronze rows, dropping malformed lines."""
    parsed_df = parsing.parse_review_lines(
        read_for_parsing(spark, data_dir, "review_lines")
    )
    return parsed_df.select("line_id", *schemas.REVIEW_FIELDS)


PARSE_REVIEW_LINES_SQL = f"""
SELECT line_id, user_id: {json_field("doc", "user_id")}, asin: {json_field("doc", "asin")},
    parent_asin: {json_field("doc", "parent_asin")},
    rating: ifnull({json_field("doc", "rating", *_JSON_NUMERIC_TYPES)},
                   {json_field("doc", "overall", *_JSON_NUMERIC_TYPES)})::DOUBLE,
    title: {json_field("doc", "title")}, text: {json_field("doc", "text")}, images: {_IMAGES},
    {_integer_sql("timestamp", "BIGINT")} AS timestamp,
    helpful_vote: ifnull({_integer_sql("helpful_vote")}, {_integer_sql("helpful_votes")}),
    total_votes: {_integer_sql("total_votes")},
    verified_purchase: {json_field("doc", "verified_purchase", "VARCHAR", "BOOLEAN")}
FROM {_ALL_LINES} WHERE source = 'reviews' AND doc IS NOT NULL"""


def parse_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse nested product metadata lines into typed Bronze rows, dropping malformed lines."""
    parsed_df = parsing.parse_product_lines(
        read_for_parsing(spark, data_dir, "product_lines")
    )
    return parsed_df.select("line_id", *schemas.PRODUCT_FIELDS)


PARSE_PRODUCT_LINES_SQL = f"""
SELECT line_id, parent_asin: {json_field("doc", "parent_asin")},
    main_category: {json_field("doc", "main_category")}, title: {json_field("doc", "title")},
    rating_number: ifnull({_integer_sql("rating_number")}, {_integer_sql("rating_count")}),
    features: {_array_sql("features")}, description: {_array_sql("description")},
    price: ifnull({json_field("doc", "price")},
                  regexp_replace({json_field("doc", "price", *_JSON_NUMERIC_TYPES)}, '[.]0$', '')),
    images: {_IMAGES}, videos: {_array_sql("videos", '{"url": "VARCHAR", "title": "VARCHAR"}')},
    store: {json_field("doc", "store")}, categories: {_array_sql("categories")},
    details: json_normalize({json_field("doc", "details", "OBJECT")})::VARCHAR
FROM {_ALL_LINES} WHERE source = 'products' AND doc IS NOT NULL"""

LATEST_PRODUCT_LINES = f"""(
    SELECT parsed.* FROM ({PARSE_PRODUCT_LINES_SQL}) parsed JOIN product_lines USING (line_id)
    QUALIFY row_number() OVER (
        PARTITION BY parent_asin ORDER BY landed_at DESC, line_id DESC) = 1)"""


def feed_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and JSON types in both feeds to detect schema drift."""
    feeds = {"reviews": "review_lines", "products": "product_lines"}
    return parsing.profile_schemas(
        {
            source: read_for_parsing(spark, data_dir, name)
            for source, name in feeds.items()
        }
    )


FEED_SCHEMA_PROFILE_SQL = f"""
SELECT source, field_name: field.key,
    json_type: CASE WHEN field.type IN {_JSON_NUMERIC_TYPES} THEN 'number'
        WHEN field.type = 'VARCHAR' THEN 'string' ELSE lower(field.type) END,
    line_count: count(*), line_share: count(*) / min(source_lines),
    first_seen: min(landed_at), last_seen: max(landed_at)
FROM (SELECT *, source_lines: count(*) OVER (PARTITION BY source)
      FROM {_ALL_LINES} WHERE doc IS NOT NULL), json_each(doc) field
GROUP BY ALL"""


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both feeds and return per-file counts after a retry, which must be idempotent."""
    root = new_scratch_path(spark, "lake")
    feed_paths = [
        table_path(data_dir, name) for name in ("review_lines", "product_lines")
    ]
    ingest.ingest(spark, *feed_paths, root)
    ingest.ingest(spark, *feed_paths, root)
    return ingest.ingestion_report(spark, root)


INGEST_BRONZE_SQL = f"""
SELECT source, file_name, line_count: count(*), accepted: count(doc),
    rejected: count(*) - count(doc),
    missing_key: count(doc) FILTER (NOT {is_non_blank(json_field("doc", "parent_asin"))})
FROM {_ALL_LINES} GROUP BY ALL"""


def ingest_bronze_capped(
    spark: SparkSession, data_dir: str, max_reviews: int = 500, max_products: int = 100
) -> DataFrame:
    """Run a trial ingestion limited to the first N records of each feed."""
    tables = ingest.ingest_capped(
        spark,
        table_path(data_dir, "review_lines"),
        table_path(data_dir, "product_lines"),
        new_scratch_path(spark, "lake"),
        max_reviews=max_reviews,
        max_products=max_products,
    )
    output_columns = ("record_no", "line_id", "file_name", "parent_asin")
    dfs = [
        df.select(F.lit(name).alias("source"), *output_columns)
        for name, df in tables.items()
    ]
    return union_all(dfs)


INGEST_BRONZE_CAPPED_SQL = f"""
SELECT source, record_no: row_number() OVER (PARTITION BY source ORDER BY landed_at, line_id),
    line_id, file_name, parent_asin: {json_field("doc", "parent_asin")}
FROM {_ALL_LINES} WHERE doc IS NOT NULL QUALIFY record_no <= if(source = 'reviews', 500, 100)"""


def merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the join of reviews to product metadata: row counts, unmatched keys and fan-out."""
    return merge.merge_audit(
        read_table(spark, data_dir, "raw_reviews"),
        read_table(spark, data_dir, "raw_products"),
    )


MERGE_AUDIT_SQL = f"""
SELECT review_rows: count(*), product_rows: (SELECT count(*) FROM raw_products),
    null_key_reviews: {count_if("code IS NULL")},
    unmatched_reviews: {count_if("code IS NOT NULL AND matches = 0")},
    single_match_reviews: {count_if("matches = 1")},
    multi_match_reviews: {count_if("matches > 1")},
    merged_rows: (SELECT count(*) FROM raw_reviews LEFT JOIN raw_products USING (parent_asin)),
    repeated_product_keys: (SELECT count(parent_asin) FROM (
        SELECT parent_asin FROM raw_products GROUP BY ALL HAVING count(*) > 1)),
    unreviewed_products: (SELECT count(DISTINCT parent_asin)
        FROM raw_products ANTI JOIN raw_reviews USING (parent_asin))
FROM (SELECT r.row_id, code: r.parent_asin, matches: count(p.row_id)
      FROM raw_reviews r LEFT JOIN raw_products p USING (parent_asin) GROUP BY ALL)"""


def bronze_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Bronze reviews that fail each data quality rule and write out the failing rows."""
    return check_bronze(
        spark,
        table_path(data_dir, "raw_reviews"),
        table_path(data_dir, "raw_products"),
        new_scratch_path(spark, "violations"),
    )


BRONZE_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT rule_name: '{rule}', checked_rows: count(*), failed_rows: {count_if("broken")},
        first_row_id: min(row_id) FILTER (broken)
    FROM (SELECT row_id, broken: {condition} FROM raw_reviews)"""
    for rule, condition in {
        "no_product_key": f"{sql.PRODUCT_KEY} IS NULL",
        "unknown_product": f"""{sql.PRODUCT_KEY} IS NOT NULL
            AND {sql.PRODUCT_KEY} NOT IN (SELECT parent_asin FROM {sql.LATEST_PRODUCTS})""",
        "no_reviewer": f"NOT {is_non_blank('user_id')}",
        "no_text": f"NOT {is_non_blank('text')}",
        "bad_rating": f"{sql.VALID_RATING} IS NULL",
        "bad_time": f"{sql.EVENT_TS} IS NULL",
        "bad_votes": "helpful_vote < 0 OR helpful_vote > total_votes",
        "repeated": f"row_id > min(row_id) OVER (PARTITION BY {sql.REVIEW_DEDUP_KEY})",
    }.items()
)


def gold_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each Gold batch that violate constraints the dashboards rely on."""
    return validation.count_gold_violations(
        read_table(spark, data_dir, "scored_reviews")
    )


GOLD_VALIDATION_SQL = f"""
SELECT processing_batch_id, row_count: count(*), missing_id: {count_if("review_id IS NULL")},
    shared_id: {count_if("holders > 1")}, no_year: {count_if("review_year IS NULL")},
    no_product: {count_if("NOT " + is_non_blank("asin_unified"))},
    date_mismatch: count(*) FILTER (
        year(review_date) <> review_year OR month(review_date) <> review_month),
    bad_rating: {count_if("rating < 1 OR rating > 5")},
    bad_score: count(*) FILTER (ensemble_score < -1 OR ensemble_score > 1
        OR sentiment_confidence < 0 OR sentiment_confidence > 1),
    bad_label: {count_if("final_sentiment NOT IN ('positive', 'negative', 'neutral')")},
    too_wide: count(*) FILTER (greatest(length(review_id), length(reviewer_id)) > 100
        OR length(asin_unified) > 50 OR greatest(length(main_category), length(store)) > 200)
FROM (SELECT *, holders: count(review_id) OVER (PARTITION BY review_id) FROM scored_reviews)
GROUP BY ALL"""

LAKE_TABLES = {
    "bronze_reviews": "raw_reviews",
    "bronze_products": "raw_products",
    "silver_reviews": "beauty_reviews",
    "gold_reviews": "scored_reviews",
}


def register_lake_tables(
    spark: SparkSession, data_dir: str, database: str = "adhoc_lake"
) -> DataFrame:
    """Register the lake tables in the catalog and list them after an idempotent second run."""
    locations = {
        table: table_path(data_dir, name) for table, name in LAKE_TABLES.items()
    }
    register_tables(
        spark, database, locations, warehouse=new_scratch_path(spark, "warehouse")
    )
    return register_tables(spark, database, locations)


REGISTER_LAKE_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT table_name: '{table}', layer: split_part('{table}', '_', 1),
        row_count: (SELECT count(*) FROM {name}), column_count: count(*)::INT,
        column_names: list(column_name) FROM (DESCRIBE {name})"""
    for table, name in LAKE_TABLES.items()
)
