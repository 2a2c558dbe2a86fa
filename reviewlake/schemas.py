"""Schemas of the lake's tables, as ordered mappings of column name to SQL type."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

IMAGES = "array<struct<url:string,kind:string>>"
VIDEOS = "array<struct<url:string,title:string>>"

LANDED_LINES: Schema = {
    "line_id": "bigint",
    "file_name": "string",
    "landed_at": "timestamp_ntz",
    "line": "string",
}

REVIEW_FIELDS: Schema = {
    "user_id": "string",
    "asin": "string",
    "parent_asin": "string",
    "rating": "double",
    "title": "string",
    "text": "string",
    "images": IMAGES,
    "timestamp": "bigint",
    "helpful_vote": "int",
    "total_votes": "int",
    "verified_purchase": "string",
}

PRODUCT_FIELDS: Schema = {
    "parent_asin": "string",
    "main_category": "string",
    "title": "string",
    "rating_number": "int",
    "features": "array<string>",
    "description": "array<string>",
    "price": "string",
    "images": IMAGES,
    "videos": VIDEOS,
    "store": "string",
    "categories": "array<string>",
    "details": "string",
}

# Maps current column names to the legacy names used by older feeds and Silver batches.
COLUMN_ALIASES = {
    "rating": "overall",
    "helpful_vote": "helpful_votes",
    "rating_number": "rating_count",
}
LEGACY_REVIEW_FIELDS: Schema = {"overall": "double", "helpful_votes": "int"}
LEGACY_PRODUCT_FIELDS: Schema = {"rating_count": "int"}

# Bulk-loaded Bronze rows are numbered in load order.
BRONZE_REVIEWS: Schema = {"row_id": "bigint", **REVIEW_FIELDS}
BRONZE_PRODUCTS: Schema = {"row_id": "bigint", **PRODUCT_FIELDS}

# Columns that define Bronze arrival order. Ingested rows populate the first three and bulk-loaded
# rows the last. Nulls sort first, so bulk-loaded rows precede all ingested rows.
ARRIVAL_FIELDS: Schema = {
    "landed_at": "timestamp_ntz",
    "line_id": "bigint",
    "file_name": "string",
    "row_id": "bigint",
}

# Covers both ingested and bulk-loaded Bronze reviews.
INGESTED_REVIEWS: Schema = {**ARRIVAL_FIELDS, **REVIEW_FIELDS}

LEXICON: Schema = {
    "word": "string",
    "valence": "double",
    "polarity": "double",
    "subjectivity": "double",
}

# The Silver columns that the marts read, including three legacy aliases used by older batches.
SILVER: Schema = {
    "review_year": "int",
    "event_ts": "timestamp_ntz",
    "rating": "double",
    "overall": "double",
    "product_price": "double",
    "helpful_vote": "int",
    "helpful_votes": "int",
    "rating_number": "int",
    "rating_count": "int",
    "verified_purchase": "string",
    "parent_asin": "string",
    "product_title": "string",
    "main_category": "string",
    "product_details": "string",
    "title": "string",
    "text": "string",
}

# The 72 columns of the Gold review table that backs the dashboards.
GOLD: Schema = {
    "review_id": "string",
    "reviewer_id": "string",
    "review_text": "string",
    "summary": "string",
    "helpful_votes": "int",
    "total_votes": "int",
    "is_verified": "boolean",
    "unix_ts": "bigint",
    "review_time": "string",
    "review_year": "int",
    "review_month": "int",
    "review_quarter": "int",
    "review_length": "int",
    "summary_length": "int",
    "word_count": "int",
    "helpfulness_ratio": "double",
    "rating_category": "string",
    "period": "string",
    "has_text": "boolean",
    "has_rating": "boolean",
    "is_complete": "boolean",
    "rating": "double",
    "asin_unified": "string",
    "product_title": "string",
    "main_category": "string",
    "product_price": "double",
    "brand": "string",
    "store": "string",
    "match_type": "string",
    "vader_compound": "double",
    "vader_positive": "double",
    "vader_neutral": "double",
    "vader_negative": "double",
    "textblob_polarity": "double",
    "textblob_subjectivity": "double",
    "rule_based_score": "double",
    "ensemble_score": "double",
    "final_sentiment": "string",
    "sentiment_confidence": "double",
    "has_exclamation": "boolean",
    "has_caps": "boolean",
    "question_count": "int",
    "exclamation_count": "int",
    "avg_word_length": "double",
    "reading_ease": "double",
    "complexity_score": "double",
    "sentiment_intensity": "string",
    "rating_sentiment_alignment": "string",
    "review_quality_score": "double",
    "sentiment_volatility": "double",
    "text_emotionality": "double",
    "review_completeness": "double",
    "processed_timestamp": "timestamp_ntz",
    "processing_batch_id": "string",
    "sentiment_model_version": "string",
    "analysis_date": "date",
    "review_date": "date",
    "data_source": "string",
    "sentiment_analysis_method": "string",
    "processing_environment": "string",
    "processing_cluster": "string",
    "is_weekend": "boolean",
    "season": "string",
    "is_holiday_season": "boolean",
    "day_of_week": "int",
    "day_of_month": "int",
    "week_of_year": "int",
    "is_month_start": "boolean",
    "is_month_end": "boolean",
    "has_review_text": "boolean",
    "has_sentiment": "boolean",
    "is_complete_record": "boolean",
}

# Maximum character lengths of the Gold key and dimension columns in serving databases.
GOLD_MAX_LENGTHS = {
    "review_id": 100,
    "reviewer_id": 100,
    "asin_unified": 50,
    "main_category": 200,
    "store": 200,
}


class SchemaMismatchError(ValueError):
    """Raised when a stored table does not match its declared schema."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
