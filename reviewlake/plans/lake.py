"""Data lake directory layout and catalog registration for its tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators.merge import table_shapes
from reviewlake.sources import catalog
from reviewlake.sources.snapshots import SnapshotTable
from reviewlake.sources.storage import join_path, require_paths


@dataclass(frozen=True)
class LakePaths:
    """Table paths under ``root``, which may be any path or URI that Spark can write to."""

    root: str

    def __post_init__(self) -> None:
        if not self.root:
            raise ValueError("The lake root is not set")

    def bronze(self, table: str) -> str:
        """Return the path of a Bronze table (raw, typed rows)."""
        return join_path(self.root, "bronze", table)

    @property
    def merged_csv(self) -> str:
        """Path of the CSV export of reviews joined with product metadata."""
        return self.bronze("merged_csv")

    def quarantine(self, source: str) -> str:
        """Return the quarantine path for a source's malformed lines."""
        return join_path(self.root, "quarantine", source)

    def progress(self, job: str) -> str:
        """Return the path of the checkpoint that tracks a job's processed input."""
        return join_path(self.root, "progress", job)

    @property
    def silver(self) -> str:
        """Path of the Silver table of cleaned reviews."""
        return join_path(self.root, "silver")

    def gold(self, table: str) -> str:
        """Return the path of a Gold table, such as a mart or the enriched ``reviews``."""
        return join_path(self.root, "gold", table)

    @property
    def current_gold(self) -> str:
        """Path of the updatable snapshot table of enriched reviews."""
        return self.gold("current_reviews")

    @property
    def warehouse(self) -> str:
        """Warehouse directory of the lake's database, for user-created tables."""
        return join_path(self.root, "warehouse")


def register_tables(
    spark: SparkSession,
    database: str,
    locations: Mapping[str, str],
    *,
    formats: Mapping[str, str] | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Register existing data in the catalog without copying it, and return a table inventory.

    Tables default to Parquet unless overridden in ``formats``. A snapshot table is registered as a
    view that tracks its latest version. Table names are prefixed with their layer, as in
    ``bronze_reviews``. This operation is idempotent.
    """
    require_paths(spark, **locations)
    catalog.create_database(spark, database, warehouse)
    for name, path in locations.items():
        snapshot_table = SnapshotTable(spark, path)
        if snapshot_table.exists:
            snapshot_table.serve(database, name)
        else:
            file_format = (formats or {}).get(name, "parquet")
            catalog.register_table(spark, database, name, path, file_format)
    shapes = table_shapes(
        {name: spark.table(catalog.quoted(database, name)) for name in locations}
    )
    layer = F.substring_index("table_name", "_", 1).alias("layer")
    return shapes.select(
        "table_name", layer, "row_count", "column_count", "column_names"
    )
