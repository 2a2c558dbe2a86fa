"""Streaming jobs that maintain small trend tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.cleaning import event_date
from reviewlake.operators.marts import month_trend
from reviewlake.operators.products import product_categories, aggregate_by_category
from reviewlake.operators.ranking import get_arrival_columns
from reviewlake.operators.sentiment import with_scores
from reviewlake.operators.silver import normalize_silver
from reviewlake.operators.sizing import repartition_small_input
from reviewlake.sources.scratch import materialize
from reviewlake.sources.snapshots import SnapshotTable
from reviewlake.streaming.runner import get_checkpoint_path, process_available_batches


def maintain_month_trend(silver: DataFrame, path: str) -> SnapshotTable:
    """Maintain the monthly trend mart from a stream, including each month's ``latest_event``.

    The state store holds one row of running totals per month, so a few state partitions suffice.
    """
    table = SnapshotTable(silver.sparkSession, path)
    trend_df = month_trend(
        normalize_silver(silver), latest_event=F.max("event_ts")
    ).select(
        "year", "month", "reviews_cnt", "avg_rating", "pct_verified", "latest_event"
    )
    process_available_batches(
        trend_df,
        get_checkpoint_path(table),
        table.commit,
        output_mode="complete",
        state_partitions=4,
    )
    return table


def maintain_weekly_sentiment(
    reviews_df: DataFrame, products_df: DataFrame, lexicon_df: DataFrame, path: str
) -> SnapshotTable:
    """Score a review stream with a sentiment lexicon and aggregate by week and category."""
    table = SnapshotTable(reviews_df.sparkSession, path)
    categories_df = materialize(product_categories(products_df), "product-categories")
    group_cols = ["week_start", "main_category"]
    score = F.col("rule_based_score")
    aggs = {
        "total_reviews": F.count("*"),
        "positive_reviews": F.count_if(score > 0),
        "negative_reviews": F.count_if(score < 0),
        "score_sum": F.sum(score),
    }
    arrival_cols = get_arrival_columns(reviews_df)
    texts_df = reviews_df.select(
        *arrival_cols,
        "parent_asin",
        "text",
        F.trunc(event_date(), "week").alias("week_start"),
    ).dropna(subset=["text", "week_start"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.finish_if_committed(batch_id):
            return
        per_product_df = (
            with_scores(repartition_small_input(batch_df), lexicon_df, *arrival_cols)
            .groupBy("parent_asin", "week_start")
            .agg(*(agg.alias(name) for name, agg in aggs.items()))
        )
        weekly_df = aggregate_by_category(per_product_df, categories_df, "week_start")
        if table.exists:
            weekly_df = weekly_df.unionByName(table.read().drop("avg_score"))
        weekly_df = weekly_df.groupBy(*group_cols).agg(
            *(F.sum(name).alias(name) for name in aggs)
        )
        table.commit(
            weekly_df.withColumn("avg_score", F.expr("score_sum / total_reviews")),
            batch_id,
        )

    process_available_batches(texts_df, get_checkpoint_path(table), process_batch)
    return table
