"""Publish the Gold reviews and their dashboards as SQL views or materialized extracts."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Mapping
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.concurrency import run_concurrently
from reviewlake.operators.dashboards import DASHBOARDS, Dashboard
from reviewlake.operators.joins import union_all
from reviewlake.plans.lake import LakePaths
from reviewlake.sources import catalog
from reviewlake.sources.batches import find_batches
from reviewlake.sources.parquet import (
    build_select_exprs,
    build_union_sql,
    validate_gold_columns,
    write_table,
)
from reviewlake.sources.snapshots import SnapshotTable
from reviewlake.sources.storage import validate_output_path, require_paths

Made = TypeVar("Made")

GOLD_TABLE = "gold_reviews"
GOLD_VIEW = "v_gold_reviews_complete"
VIEWS = (GOLD_VIEW, *(dashboard.view for dashboard in DASHBOARDS))


def publish_dashboards(
    spark: SparkSession,
    gold_path: str,
    file_format: str = "parquet",
    database: str | None = None,
) -> None:
    """Create or replace the typed Gold view and the seven dashboard views on top of it.

    The views are not materialized, so they always reflect the current Gold table. If ``database``
    is set they are persisted in the catalog for all clients; otherwise they are temporary views. A
    Gold snapshot table is first registered alongside them as ``gold_reviews``.
    """
    require_paths(spark, gold=gold_path)
    if database:
        catalog.create_database(spark, database)
    gold_sql = _gold_query(spark, gold_path, file_format, database)
    catalog.create_view(spark, database, GOLD_VIEW, gold_sql)

    def publish_view(dashboard: Dashboard, source_view: str) -> str:
        query = dashboard.sql(catalog.quoted(database, source_view))
        catalog.create_view(spark, database, dashboard.view, query)
        return dashboard.view

    _build_dashboards(spark, GOLD_VIEW, publish_view)


def write_extracts(
    gold: DataFrame, root: str, *, replace: bool = False
) -> dict[str, DataFrame]:
    """Write each dashboard to ``gold/<view>/`` and return the written tables keyed by view name.

    A view scans Gold on every query, so reports on a large lake should read these extracts instead.
    Rollup dashboards are built from their parent's extract to avoid another scan.
    """
    lake = LakePaths(root)
    for dashboard in DASHBOARDS:
        validate_output_path(gold.sparkSession, lake.gold(dashboard.view), replace)

    def write_extract(dashboard: Dashboard, source: DataFrame) -> DataFrame:
        return write_table(
            dashboard.aggregate(source), lake.gold(dashboard.view), replace=replace
        )

    return _build_dashboards(gold.sparkSession, gold, write_extract)


def dashboards_report(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Run ``reconcile_views`` on the published views."""
    lookups = [partial(spark.table, catalog.quoted(database, name)) for name in VIEWS]
    return reconcile_views(dict(zip(VIEWS, run_concurrently(spark, lookups))))


def reconcile_views(views: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, column and review counts per view or extract, for reconciliation with Gold."""

    def summarize_view(name: str, df: DataFrame) -> DataFrame:
        review_count = (
            F.count("*") if name == GOLD_VIEW else F.zeroifnull(F.sum("total_reviews"))
        )
        return df.agg(
            F.lit(name).alias("view_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            review_count.alias("reviews_total"),
        )

    return union_all(summarize_view(name, df) for name, df in views.items())


def _gold_query(
    spark: SparkSession, path: str, file_format: str, database: str | None
) -> str:
    table = SnapshotTable(spark, path)
    if not table.exists:
        batches = find_batches(spark, path, file_format)
        validate_gold_columns(path, [batch.rows.schema for batch in batches])
        return build_union_sql(batches, schemas.GOLD)
    validate_gold_columns(path, [table.schema])
    table.serve(database, GOLD_TABLE)
    columns = ", ".join(build_select_exprs(table.schema, schemas.GOLD))
    return f"SELECT {columns} FROM {catalog.quoted(database, GOLD_TABLE)}"


def _build_dashboards(
    spark: SparkSession, gold: Made, build_fn: Callable[[Dashboard, Made], Made]
) -> dict[str, Made]:
    """Build the dashboards concurrently, each from ``gold`` or from the parent it rolls up."""

    def build_with_rollups(dashboard: Dashboard, source: Made) -> dict[str, Made]:
        results = {dashboard.view: build_fn(dashboard, source)}
        for rollup in DASHBOARDS:
            if rollup.over is dashboard:
                results |= build_with_rollups(rollup, results[dashboard.view])
        return results

    jobs = [
        partial(build_with_rollups, dashboard, gold)
        for dashboard in DASHBOARDS
        if not dashboard.over
    ]
    return dict(ChainMap(*run_concurrently(spark, jobs)))
