"""Build the product dimension and join it to reviews."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import json_values as json
from reviewlake.functions.cleaning import (
    is_not_blank,
    non_blank,
    parse_price,
    product_key,
)
from reviewlake.operators.joins import lookup_join, null_safe_join
from reviewlake.operators.ranking import get_arrival_columns, deduplicate_by_key

PRODUCT_ATTRIBUTES = (
    "product_title",
    "main_category",
    "product_price",
    "brand",
    "store",
    "rating_number",
    "product_details",
)
GOLD_ATTRIBUTES = PRODUCT_ATTRIBUTES[:5]


def get_latest_products(products: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from each product's latest record, including any null values."""
    arrival_columns = get_arrival_columns(products)
    selected_columns = dict.fromkeys(["parent_asin", *arrival_columns, *columns])
    records = products.where(F.col("parent_asin").isNotNull()).select(*selected_columns)
    return deduplicate_by_key(records, ["parent_asin"], arrival_columns).select(
        "parent_asin", *columns
    )


def build_product_dimension(products: DataFrame) -> DataFrame:
    """Return one row per non-blank ``parent_asin`` with its latest ``PRODUCT_ATTRIBUTES``."""
    return get_latest_attributes(products, "parent_asin")


def get_latest_attributes(products: DataFrame, *keys: str) -> DataFrame:
    """Return the latest ``PRODUCT_ATTRIBUTES`` per ``keys``, skipping blank ``parent_asin`` values.

    The brand comes from ``brand`` or ``Brand`` in the details, as sellers use both, else the store.
    """
    json.allow_duplicate_keys(products.sparkSession)
    arrival_columns = get_arrival_columns(products)
    records = products.where(is_not_blank("parent_asin")).select(
        *("parent_asin", *arrival_columns),
        *("title", "main_category", "price", "store", "rating_number", "details"),
    )
    latest = deduplicate_by_key(records, keys, arrival_columns)
    brand_candidates = [
        json.as_string(F.col("attributes")[name]) for name in ("brand", "Brand")
    ]
    derived_columns = {
        "product_title": F.col("title"),
        "product_price": parse_price(),
        "brand": F.coalesce(*map(non_blank, brand_candidates), non_blank("store")),
        "product_details": F.col("details"),
    }
    return (
        latest.withColumn("attributes", json.parse_json_object(F.col("details")))
        .withColumns(derived_columns)
        .select("parent_asin", *arrival_columns, *PRODUCT_ATTRIBUTES)
    )


def match_products(
    reviews: DataFrame,
    dimension: DataFrame,
    join_fn: Callable[[DataFrame, DataFrame, str], DataFrame] = lookup_join,
) -> DataFrame:
    """Add ``asin_unified``, the matching product's dimension columns and ``match_type``.

    The dimension is unique on ``parent_asin``, so a left join neither duplicates nor drops reviews.
    """
    products = dimension.withColumnRenamed("parent_asin", "asin_unified")
    joined = join_fn(
        reviews.withColumn("asin_unified", product_key()),
        products.withColumn("_found", F.lit(True)),
        "asin_unified",
    )
    match_type = (
        F.when(F.col("_found").isNull(), "unmatched")
        .when(is_not_blank("parent_asin"), "parent_asin")
        .otherwise("asin")
    )
    return joined.withColumn("match_type", match_type).drop("_found")


def product_categories(products: DataFrame) -> DataFrame:
    """Return the latest ``main_category`` for each ``parent_asin``."""
    return get_latest_products(products, "main_category")


def aggregate_by_category(
    product_metrics: DataFrame, categories: DataFrame, *keys: str
) -> DataFrame:
    """Roll up metrics per ``parent_asin`` and ``keys`` into sums per category and ``keys``.

    ``categories`` comes from ``product_categories``; unknown products get a null category.
    The input is pre-aggregated to a few rows per product, so this join has no hot keys.
    """
    metric_columns = [
        name for name in product_metrics.columns if name not in ("parent_asin", *keys)
    ]
    return (
        product_metrics.join(categories, "parent_asin", "left")
        .groupBy("main_category", *keys)
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
    )


def profile_attributes(products: DataFrame) -> DataFrame:
    """Profile the coverage and cardinality of each attribute in the JSON details, by category."""
    json.allow_duplicate_keys(products.sparkSession)
    valid_products = products.where(is_not_blank("parent_asin"))
    attribute_stats = (
        get_latest_products(valid_products, "main_category", "details")
        .select(
            "main_category",
            F.explode(json.parse_json_object(F.col("details"))).alias(
                "attribute", "value"
            ),
        )
        .where(~F.is_variant_null("value"))
        .withColumn("value", json.as_string(F.col("value")))
        .groupBy("main_category", "attribute")
        .agg(
            F.count("*").alias("products"),
            F.count("value").alias("string_values"),
            F.count_distinct("value").alias("distinct_strings"),
        )
    )
    category_counts = (
        get_latest_products(valid_products, "main_category")
        .groupBy("main_category")
        .count()
    )
    return null_safe_join(attribute_stats, category_counts, ["main_category"]).select(
        "main_category",
        "attribute",
        "products",
        (F.col("products") / F.col("count")).alias("product_share"),
        "string_values",
        "distinct_strings",
    )


def is_missing_product_metadata() -> Column:
    """Return whether a Gold review has a product key but no matching metadata. Never null."""
    return F.col("match_type").eqNullSafe("unmatched") & is_not_blank("asin_unified")


def backfill_unmatched(gold: DataFrame, dimension: DataFrame) -> DataFrame:
    """Backfill unmatched Gold reviews with the attributes of late-arriving products.

    ``repaired`` flags rows backfilled in this or an earlier run. All other rows are unchanged.
    """
    if "repaired" not in gold.columns:
        gold = gold.withColumn("repaired", F.lit(False))
    product_lookup = dimension.select(
        F.col("parent_asin").alias("asin_unified"),
        F.struct(*GOLD_ATTRIBUTES).alias("_product"),
    )
    can_backfill = is_missing_product_metadata() & F.col("_product").isNotNull()
    updates = {name: F.col(f"_product.{name}") for name in GOLD_ATTRIBUTES}
    updates |= {"match_type": F.lit("parent_asin"), "repaired": F.lit(True)}
    backfilled = lookup_join(gold, product_lookup, "asin_unified").withColumns(
        {
            name: F.when(can_backfill, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )
    return backfilled.drop("_product")
