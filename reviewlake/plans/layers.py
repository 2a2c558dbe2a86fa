"""Build the Silver and Gold review tables and run data quality checks on Bronze."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import validation
from reviewlake.operators.gold import Lineage, silver_to_gold
from reviewlake.operators.history import product_versions, with_review_totals
from reviewlake.operators.joins import union_all
from reviewlake.operators.lexicon import starter_lexicon
from reviewlake.operators.silver import bronze_to_silver
from reviewlake.operators.sizing import repartition_small_input
from reviewlake.session import (
    WIDE_ROW_CODEGEN_SETTINGS,
    CONCURRENT_WRITER_SETTINGS,
    with_settings,
)
from reviewlake.sources.parquet import write_table
from reviewlake.sources.scratch import workspace
from reviewlake.sources.storage import require_paths

# A Bronze table may span multiple paths, such as a historical backfill and the daily ingestion.
Locations = str | Sequence[str]


def build_silver(
    spark: SparkSession,
    bronze_reviews: Locations,
    bronze_products: Locations,
    silver_path: str,
) -> DataFrame:
    """Rebuild Silver from all of Bronze, partitioned by year, and return the written table."""
    silver = bronze_to_silver(
        _read_parquet_paths(spark, bronze_reviews),
        _read_parquet_paths(spark, bronze_products),
    )
    return write_table(silver, silver_path, replace=True, partition_by=["review_year"])


def build_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    lineage: Lineage,
    lexicon_path: str | None = None,
) -> DataFrame:
    """Rebuild Gold from Silver, partitioned by year, and return the written table."""
    require_paths(spark, silver=silver_path)
    lexicon = read_lexicon(spark, lexicon_path)
    # Silver is already partitioned by year, so Gold inherits that layout without a rebalance.
    silver = repartition_small_input(
        spark.read.parquet(silver_path), "review_year", "review_id"
    )
    gold = silver_to_gold(silver, lexicon, lineage)
    configured_gold = with_settings(
        gold, WIDE_ROW_CODEGEN_SETTINGS | CONCURRENT_WRITER_SETTINGS
    )
    write_table(configured_gold, gold_path, replace=True, partition_by=["review_year"])
    return spark.read.schema(gold.schema).parquet(gold_path).select(*gold.columns)


def read_lexicon(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the lexicon at ``path``, or return the small starter lexicon if no path is given."""
    return spark.read.parquet(path) if path else starter_lexicon(spark)


def build_product_history(
    products: DataFrame, reviews: DataFrame, path: str
) -> DataFrame:
    """Rebuild the product version history from Bronze products and deduplicated reviews."""
    with workspace(products.sparkSession, "product-versions") as store:
        history = with_review_totals(store(product_versions(products)), reviews)
        return write_table(history, path, replace=True)


def check_bronze(
    spark: SparkSession,
    bronze_reviews: Locations,
    bronze_products: Locations,
    violations_path: str,
) -> DataFrame:
    """Write reviews that fail data quality rules to a new directory and return counts per rule."""
    reviews = _read_parquet_paths(spark, bronze_reviews)
    violations = validation.find_bronze_violations(
        repartition_small_input(reviews), _read_parquet_paths(spark, bronze_products)
    )
    return validation.violation_report(
        write_table(violations, violations_path), reviews.count()
    )


def _read_parquet_paths(spark: SparkSession, locations: Locations) -> DataFrame:
    paths = [locations] if isinstance(locations, str) else locations
    for path in paths:
        require_paths(spark, bronze=path)
    return union_all(map(spark.read.parquet, paths))
