"""End-to-end pipelines. Each stage starts only after the previous one succeeds.

All stages are idempotent, so a run that fails at any point can be recovered by rerunning it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from reviewlake import schemas
from reviewlake.operators.gold import Lineage
from reviewlake.operators.ranking import get_arrival_columns
from reviewlake.operators.silver import merged_to_silver
from reviewlake.plans.dashboards import publish_dashboards
from reviewlake.plans.ingest import PRODUCTS, REVIEWS, ingest
from reviewlake.plans.lake import LakePaths
from reviewlake.plans.layers import build_gold, build_silver, read_lexicon
from reviewlake.plans.marts import build_marts
from reviewlake.plans.merge_export import merge_landed_feeds, merge_to_csv
from reviewlake.plans.upserts import gold_table, refresh_gold
from reviewlake.sources.catalog import create_database
from reviewlake.sources.parquet import write_by_year
from reviewlake.sources.storage import require_paths


def run_mart_track(
    spark: SparkSession, reviews_path: str, products_path: str, root: str, database: str
) -> None:
    """Merge JSON Lines into a Bronze CSV, build Silver from it, and publish the marts.

    Intended for bulk files. Legacy field names are supported, but a malformed line fails the run.
    """
    lake = LakePaths(root)
    export = merge_to_csv(
        spark,
        reviews_path,
        products_path,
        lake.merged_csv,
        review_layout={**schemas.BRONZE_REVIEWS, **schemas.LEGACY_REVIEW_FIELDS},
        product_layout={**schemas.BRONZE_PRODUCTS, **schemas.LEGACY_PRODUCT_FIELDS},
        compress=True,
    )
    write_by_year(merged_to_silver(export.rows), lake.silver)
    build_marts(spark, root, database, replace=True)


def run_landed_mart_track(
    spark: SparkSession,
    review_lines_path: str,
    product_lines_path: str,
    root: str,
    database: str,
    landing_format: str = "parquet",
) -> None:
    """Run the mart pipeline on landed feeds, tolerating schema drift and malformed lines."""
    merged = merge_landed_feeds(
        spark, review_lines_path, product_lines_path, root, landing_format
    )
    write_by_year(
        merged_to_silver(merged, get_arrival_columns(merged)), LakePaths(root).silver
    )
    build_marts(spark, root, database, replace=True)


@dataclass(frozen=True)
class DashboardTrack:
    """Configuration for ``run_dashboard_track``.

    ``review_history`` and ``product_history`` point to backfilled Bronze tables that predate the
    daily ingestion. They are read in place, and every ingested row is treated as newer.

    If ``incremental`` is set, Gold is a snapshot table and only new or changed reviews are scored.
    """

    root: str
    review_lines: str
    product_lines: str
    landing_format: str = "parquet"
    review_history: str | None = None
    product_history: str | None = None
    lexicon: str | None = None
    database: str | None = None
    incremental: bool = False

    def inputs(self) -> dict[str, str]:
        """Return the paths that must exist: the landing zones and any configured optional inputs."""
        optional_paths = {
            "review_history": self.review_history,
            "product_history": self.product_history,
            "lexicon": self.lexicon,
        }
        configured = {
            name: path for name, path in optional_paths.items() if path is not None
        }
        return {
            "review_lines": self.review_lines,
            "product_lines": self.product_lines,
        } | configured


def run_dashboard_track(
    spark: SparkSession, settings: DashboardTrack, lineage: Lineage
) -> None:
    """Ingest the new files, rebuild Silver, rebuild or refresh Gold, and publish the dashboards."""
    lake = LakePaths(settings.root)
    require_paths(spark, **settings.inputs())

    ingest(
        spark,
        settings.review_lines,
        settings.product_lines,
        lake.root,
        settings.landing_format,
    )
    review_paths = [
        path for path in (settings.review_history, lake.bronze(REVIEWS.name)) if path
    ]
    product_paths = [
        path for path in (settings.product_history, lake.bronze(PRODUCTS.name)) if path
    ]
    silver = build_silver(spark, review_paths, product_paths, lake.silver)
    if settings.incremental:
        gold_path = lake.current_gold
        lexicon = read_lexicon(spark, settings.lexicon)
        refresh_gold(gold_table(spark, gold_path), silver, lexicon, lineage)
    else:
        gold_path = lake.gold("reviews")
        build_gold(spark, lake.silver, gold_path, lineage, settings.lexicon)
    if settings.database:
        create_database(spark, settings.database, lake.warehouse)
    publish_dashboards(spark, gold_path, database=settings.database)
