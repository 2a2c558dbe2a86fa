"""The seven Gold marts, each built from the unfiltered output of ``normalize_silver``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import json_values as json
from reviewlake.functions.labels import price_band
from reviewlake.functions.measures import share
from reviewlake.operators.ranking import top_n_per_group

UNKNOWN_BRAND = "Unknown"

# Marts grouped by year and one low-cardinality dimension, mapped to that dimension.
_BREAKDOWN_DIMENSIONS = {
    "category_year": "category",
    "month_trend": "month",
    "price_rating": "price_band",
}
SMALL_MARTS = ("year_summary", *_BREAKDOWN_DIMENSIONS)


def year_summary(silver: DataFrame) -> DataFrame:
    """Aggregate reviews by year, including the shares rated at least four and at most two stars."""
    return summarize_reviews(silver, **_rating_shares())


def brand_year(silver: DataFrame, brand_field: str = "brand") -> DataFrame:
    """Aggregate reviews by year and the brand in the product's JSON details.

    Reviews are pre-aggregated by details, so each distinct JSON value is parsed once per year.
    """
    json.allow_duplicate_keys(silver.sparkSession)
    brand = json.extract_scalar_text(F.col("product_details"), brand_field)
    totals = silver.groupBy(F.col("review_year").alias("year"), "product_details").agg(
        F.count("*").alias("reviews"),
        F.count("rating").alias("rated"),
        F.sum("rating").alias("stars"),
        F.sum("verified_flag").alias("verified"),
    )
    return totals.groupBy(
        "year", F.coalesce(brand, F.lit(UNKNOWN_BRAND)).alias("brand")
    ).agg(
        F.sum("reviews").alias("reviews_cnt"),
        F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rating"),
        (F.sum("verified") / F.sum("reviews")).alias("pct_verified"),
    )


def category_year(silver: DataFrame) -> DataFrame:
    """Aggregate reviews by year and category."""
    return summarize_reviews(silver, _dimension_column("category"))


def month_trend(silver: DataFrame, **extra_measures: Column) -> DataFrame:
    """Aggregate reviews by the stored ``review_year`` and the month of ``event_ts``."""
    return summarize_reviews(silver, _dimension_column("month"), **extra_measures)


def price_rating(silver: DataFrame) -> DataFrame:
    """Aggregate reviews by year and price band."""
    return summarize_reviews(silver, _dimension_column("price_band"))


def product_year(silver: DataFrame) -> DataFrame:
    """Aggregate reviews and average price by year and product, with one row per product title."""
    return summarize_reviews(
        silver, "parent_asin", "product_title", avg_price=F.avg("product_price")
    )


def top_reviews(silver: DataFrame, limit: int = 100) -> DataFrame:
    """Return each year's most helpful reviews. Rating then content break ties deterministically."""
    reviews = silver.select(
        F.col("review_year").alias("year"),
        "parent_asin",
        "product_title",
        "rating",
        "helpful_vote",
        "title",
        F.col("text").alias("review_text"),
        "verified_purchase",
        "event_ts",
    )
    tiebreakers = [
        name
        for name in reviews.columns
        if name not in ("year", "helpful_vote", "rating")
    ]
    order_by = [F.desc("helpful_vote"), F.desc("rating"), *tiebreakers]
    return top_n_per_group(reviews, ["year"], order_by, limit)


def summarize_reviews(
    silver: DataFrame, *dimensions: Column | str, **extra_measures: Column
) -> DataFrame:
    """Compute review count, average rating and verified share (0 to 1) by year and dimensions."""
    grouped = silver.groupBy(F.col("review_year").alias("year"), *dimensions)
    return grouped.agg(*_measures(**extra_measures))


def small_marts(
    silver: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    """Build ``SMALL_MARTS`` in one Silver scan. ``materialize_fn`` must store the small result."""
    dimensions = list(_BREAKDOWN_DIMENSIONS.values())
    shares = _rating_shares()
    keyed = silver.select(
        "*", F.col("review_year").alias("year"), *map(_dimension_column, dimensions)
    )
    mart_names = (
        F.when(F.grouping(dimension) == 0, name)
        for name, dimension in _BREAKDOWN_DIMENSIONS.items()
    )
    grouped = keyed.groupingSets(
        [["year"], *(["year", c] for c in dimensions)], "year", *dimensions
    )
    aggregated = materialize_fn(
        grouped.agg(F.coalesce(*mart_names).alias("mart"), *_measures(**shares))
    )

    marts = {"year_summary": aggregated.where("mart IS NULL").drop("mart", *dimensions)}
    for name, dimension in _BREAKDOWN_DIMENSIONS.items():
        other_dimensions = (other for other in dimensions if other != dimension)
        marts[name] = aggregated.where(F.col("mart") == name).drop(
            "mart", *other_dimensions, *shares
        )
    return marts


def _dimension_column(name: str) -> Column:
    expressions = {
        "category": F.col("main_category"),
        "month": F.month("event_ts"),
        "price_band": price_band("product_price"),
    }
    return expressions[name].alias(name)


def _rating_shares() -> dict[str, Column]:
    rating = F.col("rating")
    return {"positive_pct": share(rating >= 4), "negative_pct": share(rating <= 2)}


def _measures(**extra_measures: Column) -> list[Column]:
    return [
        F.count("*").alias("reviews_cnt"),
        F.avg("rating").alias("avg_rating"),
        *(measure.alias(name) for name, measure in extra_measures.items()),
        F.avg("verified_flag").alias("pct_verified"),
    ]


MARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "year_summary": year_summary,
    "brand_year": brand_year,
    "category_year": category_year,
    "month_trend": month_trend,
    "price_rating": price_rating,
    "product_year": product_year,
    "top_reviews": top_reviews,
}
