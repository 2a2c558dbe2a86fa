"""Streaming jobs that maintain the Bronze, Silver and top reviews tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.functions import cleaning
from reviewlake.operators.joins import lookup_join
from reviewlake.operators.products import get_latest_products
from reviewlake.operators.ranking import (
    get_arrival_columns,
    deduplicate_by_key,
    top_n_per_group,
)
from reviewlake.plans import ingest
from reviewlake.plans.lake import LakePaths
from reviewlake.sources import landing
from reviewlake.sources.scratch import materialize
from reviewlake.sources.snapshots import MergeRule, SnapshotTable
from reviewlake.streaming.runner import (
    get_checkpoint_path,
    process_available_batches,
    read_file_stream,
)


def ingest_stream(
    spark: SparkSession,
    landing_path: str,
    root: str,
    feed: ingest.Feed = ingest.REVIEWS,
    *,
    landing_format: str = "parquet",
    files_per_batch: int | None = None,
) -> None:
    """Append each line from new files to Bronze or the quarantine table exactly once.

    Use either this stream or batch ingestion for a given landing area, not both.
    """
    lake = LakePaths(root)
    is_text = landing_format == landing.JSONL
    if is_text:
        raw_df = read_file_stream(
            spark, landing_path, {"value": "string"}, files_per_batch, "text"
        )
        lines_df = landing.with_source_metadata(raw_df)
    else:
        schema = schemas.LANDED_LINES
        lines_df = read_file_stream(
            spark, landing_path, schema, files_per_batch, landing_format
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        numbered_df = landing.add_line_ids(batch_df) if is_text else batch_df
        ingest.ingest_batch(numbered_df, feed, lake, f"stream-{batch_id:06d}")

    process_available_batches(
        lines_df, lake.progress(f"stream_{feed.name}"), process_batch
    )


def maintain_silver(
    reviews_df: DataFrame, products_df: DataFrame, path: str
) -> SnapshotTable:
    """Upsert a review stream into Silver, with one row per review enriched with product details.

    The version with the most helpful votes is kept. ``deliveries`` counts all versions received.
    """
    table = SnapshotTable(reviews_df.sparkSession, path, year=F.year("event_ts"))
    titles_df = get_latest_products(products_df, "title", "main_category")
    titles_df = materialize(
        titles_df.withColumnRenamed("title", "product_title"), "product-titles"
    )
    arrival_cols = get_arrival_columns(reviews_df)
    versions_df = reviews_df.select(
        cleaning.review_id().alias("review_id"),
        *arrival_cols,
        "user_id",
        "parent_asin",
        cleaning.event_time().alias("event_ts"),
        cleaning.valid_rating().alias("rating"),
        "text",
        "helpful_vote",
        F.lit(1).cast("bigint").alias("deliveries"),
    )
    rule = MergeRule(
        ["review_id"], ["helpful_vote", *arrival_cols], {"deliveries": "sum"}
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(lookup_join(batch_df, titles_df, "parent_asin"), rule, batch_id)

    process_available_batches(versions_df, get_checkpoint_path(table), process_batch)
    return table


def maintain_top_reviews(
    reviews_df: DataFrame, path: str, limit: int = 100
) -> SnapshotTable:
    """Maintain the most helpful reviews per year as new reviews and updated vote counts arrive.

    A review is ranked by its best version, so its sort key never decreases. An evicted review can
    re-enter the top N only through a new version, so the current top N is the only state needed.
    """
    table = SnapshotTable(reviews_df.sparkSession, path)
    order_cols = ["helpful_vote", "rating", *get_arrival_columns(reviews_df)]
    versions_df = reviews_df.select(
        F.year(cleaning.event_date()).alias("year"),
        cleaning.review_id().alias("review_id"),
        *("parent_asin", "title", *order_cols),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.exists:
            batch_df = batch_df.unionByName(table.read().drop("rk"))
        deduped_df = deduplicate_by_key(batch_df, ["review_id"], order_cols)
        table.commit(
            top_n_per_group(deduped_df, ["year"], [*map(F.desc, order_cols)], limit),
            batch_id,
        )

    process_available_batches(versions_df, get_checkpoint_path(table), process_batch)
    return table
