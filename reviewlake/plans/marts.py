"""Build data marts from Silver and publish them to the catalog."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.concurrency import run_concurrently
from reviewlake.operators.joins import union_all
from reviewlake.operators.marts import MARTS, SMALL_MARTS, small_marts
from reviewlake.operators.silver import (
    normalize_silver,
    normalized_query,
    rows_per_year,
)
from reviewlake.plans.lake import LakePaths
from reviewlake.sources import catalog
from reviewlake.sources.batches import Batch, find_batches
from reviewlake.sources.parquet import (
    build_union_sql,
    union_batches,
    read_with_merged_schema,
    write_table,
)
from reviewlake.sources.scratch import workspace
from reviewlake.sources.storage import validate_output_path, require_paths

SILVER_VIEW = "vw_silver"


def inspect_silver(
    spark: SparkSession, silver_path: str, preview_rows: int = 100
) -> tuple[DataFrame, DataFrame]:
    """Return a preview of Silver before normalization, and its row count per year."""
    raw_silver = read_with_merged_schema(spark, silver_path, schemas.SILVER)
    return raw_silver.limit(preview_rows), rows_per_year(raw_silver)


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Read and normalize Silver, also registering it as the temporary view ``vw_silver``."""
    return _read_silver_batches(spark, silver_path)[0]


def store_mart(
    silver: DataFrame, root: str, name: str, *, replace: bool = False
) -> DataFrame:
    """Write one of the ``MARTS`` to ``gold/<name>/`` and return the written table.

    Fails if the output directory is not empty, unless ``replace`` is set.
    """
    return write_table(MARTS[name](silver), LakePaths(root).gold(name), replace=replace)


def build_marts(
    spark: SparkSession,
    root: str,
    database: str,
    *,
    silver_path: str | None = None,
    replace: bool = False,
) -> None:
    """Write each mart as the external table ``ext_gold_<name>`` behind the view ``gold_<name>``.

    Reports query the views, whose names stay the same if the tables move. Silver is read from
    ``silver_path`` (default: the lake's Silver path) and published in the database as the view
    ``vw_silver``. If any mart's output path fails validation, no marts are written.
    """
    lake = LakePaths(root)
    silver, batches = _read_silver_batches(spark, silver_path or lake.silver)
    for name in MARTS:
        validate_output_path(spark, lake.gold(name), replace)
    catalog.create_database(spark, database, lake.warehouse)

    def publish_mart(name: str) -> None:
        table = f"ext_gold_{name}"
        catalog.register_table(spark, database, table, lake.gold(name))
        query = f"SELECT * FROM {catalog.quoted(database, table)}"
        catalog.create_view(spark, database, f"gold_{name}", query)

    def build_mart(name: str) -> None:
        store_mart(silver, root, name, replace=replace)
        publish_mart(name)

    def build_small_marts() -> None:
        def write_mart(name: str, df: DataFrame) -> None:
            write_table(df, lake.gold(name), replace=replace)
            publish_mart(name)

        with workspace(spark, "small-marts") as store:
            run_concurrently(
                spark,
                [partial(write_mart, *m) for m in small_marts(silver, store).items()],
            )

    silver_sql = normalized_query(build_union_sql(batches, schemas.SILVER))
    publish_silver = partial(
        catalog.create_view, spark, database, SILVER_VIEW, silver_sql
    )
    large_mart_jobs = [
        partial(build_mart, name) for name in MARTS if name not in SMALL_MARTS
    ]
    run_concurrently(spark, [build_small_marts, *large_mart_jobs, publish_silver])


def read_mart(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read a published mart through its view."""
    return spark.table(catalog.quoted(database, f"gold_{name}"))


def marts_report(spark: SparkSession, database: str) -> DataFrame:
    """Return row, column, review and distinct year counts for each published mart."""

    def summarize_mart(name: str) -> DataFrame:
        mart = read_mart(spark, database, name)
        review_count = (
            F.sum("reviews_cnt") if "reviews_cnt" in mart.columns else F.count("*")
        )
        return mart.agg(
            F.lit(name).alias("mart"),
            F.lit(f"gold_{name}").alias("view_name"),
            F.count("*").alias("row_count"),
            F.lit(len(mart.columns)).alias("column_count"),
            F.zeroifnull(review_count).alias("reviews_total"),
            F.count_distinct(F.struct("year")).alias("years"),
        )

    return union_all(map(summarize_mart, MARTS))


def _read_silver_batches(
    spark: SparkSession, silver_path: str
) -> tuple[DataFrame, list[Batch]]:
    require_paths(spark, silver=silver_path)
    batches = find_batches(spark, silver_path)
    silver = normalize_silver(union_batches(batches, schemas.SILVER))
    silver.createOrReplaceTempView(SILVER_VIEW)
    return silver, batches
