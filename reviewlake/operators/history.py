"""Product version history (SCD Type 2) and review metrics for each version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.cleaning import event_time, valid_rating
from reviewlake.functions.text import count_where
from reviewlake.operators.joins import lookup_join
from reviewlake.operators.products import GOLD_ATTRIBUTES, get_latest_attributes


def product_versions(products: DataFrame) -> DataFrame:
    """Build SCD Type 2 history that tracks product title, category, price, brand and store.

    ``products`` holds Bronze records with a ``landed_at``, which is null for bulk loads. Only the
    latest record per product and ``landed_at`` is kept, so the window has one row per arrival.
    ``valid_from`` is inclusive and ``valid_to`` is exclusive; null means unbounded.
    """
    product_window = Window.partitionBy("parent_asin").orderBy("landed_at")
    attributes = F.struct(*GOLD_ATTRIBUTES)
    return (
        get_latest_attributes(products, "parent_asin", "landed_at")
        .withColumn(
            "is_new", ~attributes.eqNullSafe(F.lag(attributes).over(product_window))
        )
        .where("is_new")
        .select(
            "parent_asin",
            F.row_number().over(product_window).alias("version_no"),
            F.col("landed_at").alias("valid_from"),
            F.lead("landed_at").over(product_window).alias("valid_to"),
            *GOLD_ATTRIBUTES,
        )
    )


def with_review_totals(versions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the count and average rating of reviews dated within each version's validity interval.

    Each review joins to a single row of its product's version start times to avoid join fan-out.
    """
    version_starts = versions.groupBy("parent_asin").agg(
        F.count_if(F.col("valid_from").isNull()).alias("unlimited"),
        F.collect_list("valid_from").alias("starts"),
    )
    dated_reviews = reviews.select(
        "parent_asin", event_time().alias("ts"), "rating"
    ).dropna(subset="ts")
    version_no = F.col("unlimited") + count_where(
        "starts", lambda start: start <= F.col("ts")
    )
    totals = (
        lookup_join(dated_reviews, version_starts, "parent_asin", "inner")
        .groupBy("parent_asin", version_no.cast("int").alias("version_no"))
        .agg(
            F.count("*").alias("reviews_cnt"), F.avg(valid_rating()).alias("avg_rating")
        )
    )
    return versions.join(totals, ["parent_asin", "version_no"], "left").fillna(
        {"reviews_cnt": 0}
    )
