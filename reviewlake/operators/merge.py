"""Join raw reviews to product metadata and audit the join."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.joins import (
    ROWS_PER_SALT_BUCKET,
    find_hot_keys_from_counts,
    lookup_join,
    union_all,
)

MERGE_KEY = "parent_asin"

# Product metadata columns that could be confused with review columns.
PREFIXED_COLUMNS = (
    "title",
    "images",
    "description",
    "features",
    "price",
    "store",
    "details",
    "categories",
    "videos",
)


class MissingJoinKeyError(KeyError):
    """Raised when either side of the join is missing the join key column."""


def prefix_product_columns(products: DataFrame) -> DataFrame:
    """Add a ``product_`` prefix to any ``PREFIXED_COLUMNS`` that are present."""
    return products.withColumnsRenamed(
        {name: f"product_{name}" for name in PREFIXED_COLUMNS}
    )


def merge_reviews_metadata(
    reviews: DataFrame,
    products: DataFrame,
    key: str = MERGE_KEY,
    *,
    null_safe: bool = False,
    review_counts: DataFrame | None = None,
) -> DataFrame:
    """Left join reviews to product metadata on ``key``.

    Inputs are not cleaned, so duplicate metadata produces duplicate reviews. Column names that
    still collide after prefixing get the suffix ``_x`` (review) or ``_y`` (product). Null keys
    match only if ``null_safe`` is set. Pass ``review_counts`` (``count`` per key) to save a scan.
    """
    for side, df in {"reviews": reviews, "products": products}.items():
        if key not in df.columns:
            raise MissingJoinKeyError(f"The {side} have no column {key!r} to merge on")
    if review_counts is None:
        review_counts = reviews.groupBy(key).count()
    products = prefix_product_columns(products)
    overlapping_columns = (set(reviews.columns) & set(products.columns)) - {key}
    return lookup_join(
        reviews.withColumnsRenamed({name: f"{name}_x" for name in overlapping_columns}),
        products.withColumnsRenamed(
            {name: f"{name}_y" for name in overlapping_columns}
        ),
        key,
        hot_keys=find_merge_hot_keys(review_counts, products, key),
        null_safe=null_safe,
    )


def find_merge_hot_keys(
    review_counts: DataFrame, products: DataFrame, key: str
) -> DataFrame:
    """Find keys that skew the join output, whether from many reviews or duplicate metadata.

    A key's salt bucket count is capped at its review count, since extra buckets would be empty.
    """
    product_counts = (
        products.dropna(subset=key).groupBy(key).agg(F.count("*").alias("records"))
    )
    weight = F.least(F.coalesce("records", F.lit(1)), F.lit(ROWS_PER_SALT_BUCKET))
    weighted_counts = review_counts.join(product_counts, key, "left").withColumn(
        "count", F.col("count") * weight
    )
    return find_hot_keys_from_counts(weighted_counts, key)


def merge_audit(
    reviews: DataFrame, products: DataFrame, key: str = MERGE_KEY
) -> DataFrame:
    """Return one row of join statistics, computed from key counts without running the join."""
    keys = reviews.select(
        F.col(key).alias("code"), F.lit(True).alias("is_review")
    ).union(products.select(key, F.lit(False)))
    key_counts = keys.groupBy("code").agg(
        F.count_if("is_review").alias("reviews"),
        F.count_if(~F.col("is_review")).alias("products"),
    )
    key_counts = key_counts.withColumn(
        "matches", F.expr("if(code IS NULL, 0, products)")
    )
    metrics = {
        "review_rows": "reviews",
        "product_rows": "products",
        "null_key_reviews": "if(code IS NULL, reviews, 0)",
        "unmatched_reviews": "if(code IS NOT NULL AND matches = 0, reviews, 0)",
        "single_match_reviews": "if(matches = 1, reviews, 0)",
        "multi_match_reviews": "if(matches > 1, reviews, 0)",
        "merged_rows": "reviews * greatest(matches, 1)",
        "repeated_product_keys": "int(matches > 1)",
        "unreviewed_products": "int(matches > 0 AND reviews = 0)",
    }
    sum_exprs = [f"coalesce(sum({sql}), 0) AS {name}" for name, sql in metrics.items()]
    return key_counts.selectExpr(*sum_exprs)


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its name, row count, column count and column names."""
    shapes = [
        df.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).alias("column_count"),
            F.lit(df.columns).alias("column_names"),
        )
        for name, df in tables.items()
    ]
    return union_all(shapes)
