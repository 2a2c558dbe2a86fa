"""Alerts for products that receive low ratings from several reviewers in a short window."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.cleaning import event_time, is_not_blank
from reviewlake.operators.joins import lookup_join
from reviewlake.sources.parquet import write_table
from reviewlake.sources.snapshots import MergeRule, SnapshotTable
from reviewlake.sources.storage import join_path
from reviewlake.streaming.runner import get_checkpoint_path, process_available_batches

ALERT_KEY = ("parent_asin", "window_start")

# Alerts grow monotonically, so the latest state has the highest count and the widest time range.
_ALERT_MERGE_RULE = MergeRule(
    ALERT_KEY, ["reviewers"], {"first_ts": "min", "last_ts": "max"}
)


def maintain_burst_alerts(
    reviews: DataFrame, path: str, min_reviewers: int = 3, window_days: int = 2
) -> SnapshotTable:
    """Upsert an alert per product and window where at least ``min_reviewers`` gave 1 or 2 stars.

    Windows slide by one UTC day. Exact distinct counts with late data require the full history, so
    each batch appends its low ratings to a log next to the alerts and recomputes the affected
    windows from that log. Duplicate log entries do not affect the counts.
    """
    spark = reviews.sparkSession
    table = SnapshotTable(spark, path, year=F.year("window_start"))
    log_path = join_path(path, "low_ratings")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        reviewers_df = batch_df.groupBy("month", *ALERT_KEY, "user_id").agg(
            *_time_range_aggs("ts", "ts")
        )
        # Sort by month so the scan below can skip months that this batch does not affect.
        attempt_path = join_path(log_path, f"attempt={batch_id}-{uuid.uuid4().hex}")
        appended_df = write_table(
            reviewers_df.sortWithinPartitions("month"), attempt_path
        )
        months = [row.month for row in appended_df.select("month").distinct().collect()]
        log_df = (
            spark.read.schema(appended_df.schema)
            .parquet(log_path)
            .where(F.col("month").isin(months))
        )

        window_key = F.struct(*ALERT_KEY).alias("window")
        keyed_log_df = log_df.select(
            window_key, "user_id", *ALERT_KEY, "first_ts", "last_ts"
        )
        alerts_df = (
            lookup_join(
                keyed_log_df,
                appended_df.select(window_key).distinct(),
                "window",
                "inner",
            )
            .groupBy(*ALERT_KEY)
            .agg(
                F.count_distinct("user_id").alias("reviewers"),
                *_time_range_aggs("first_ts", "last_ts"),
            )
            .where(F.col("reviewers") >= min_reviewers)
        )
        table.upsert(alerts_df, _ALERT_MERGE_RULE, batch_id)

    process_available_batches(
        _window_low_ratings(reviews, window_days),
        get_checkpoint_path(table),
        process_batch,
    )
    return table


def _window_low_ratings(reviews: DataFrame, window_days: int) -> DataFrame:
    """Explode low ratings with a timestamp, product and user into one row per sliding window."""
    review_date = F.col("ts").cast("date")
    window_starts = F.array(
        *(F.date_sub(review_date, days_ago) for days_ago in range(window_days))
    )
    return (
        reviews.withColumn("ts", event_time())
        .where(F.col("ts").isNotNull() & F.col("rating").between(1, 2))
        .where(is_not_blank("parent_asin") & is_not_blank("user_id"))
        .select(
            "parent_asin",
            "user_id",
            "ts",
            F.explode(window_starts).alias("window_start"),
        )
        .withColumn("month", F.year("window_start") * 100 + F.month("window_start"))
    )


def _time_range_aggs(start_col: str, end_col: str) -> list[Column]:
    return [F.min(start_col).alias("first_ts"), F.max(end_col).alias("last_ts")]
