"""Register databases, external tables and views so the lake can be queried by name from SQL."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession

from reviewlake.sources.storage import qualify_path


def quoted(*parts: str | None) -> str:
    """Build a backtick-quoted multipart SQL identifier, skipping parts that are None."""
    return ".".join(
        "`" + part.replace("`", "``") + "`" for part in parts if part is not None
    )


def format_options(options: Mapping[str, str]) -> str:
    """Format reader options as a SQL options list: ``('key' = 'value', ...)``."""
    return f"({', '.join(f'{_sql_string_literal(name)} = {_sql_string_literal(value)}' for name, value in options.items())})"


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database if it does not exist, by default in the session's warehouse directory."""
    statement = f"CREATE DATABASE IF NOT EXISTS {quoted(database)}"
    if location:
        statement += f" LOCATION {_sql_string_literal(qualify_path(spark, location))}"
    spark.sql(statement)


def register_table(
    spark: SparkSession,
    database: str,
    name: str,
    path: str,
    file_format: str = "parquet",
) -> None:
    """Register an external table over ``path``. Dropping the table leaves the files in place.

    An existing external table is refreshed if its location and format match, otherwise recreated.
    """
    table = quoted(database, name)
    location = qualify_path(spark, path)
    metadata = _describe(spark, table) if spark.catalog.tableExists(table) else None
    if metadata and metadata["type"] != "EXTERNAL":
        raise ValueError(
            f"{table} exists and is not an external table; it is left as it is"
        )
    if metadata and (metadata["location"], metadata["provider"]) == (
        location,
        file_format,
    ):
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=location, source=file_format)
        metadata = _describe(spark, table)
    if metadata.get("partition_columns"):
        spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")


def create_view(
    spark: SparkSession, database: str | None, name: str, query: str
) -> None:
    """Create or replace a view in the database, or a temporary view if no database is given."""
    view_type = "VIEW" if database else "TEMPORARY VIEW"
    spark.sql(f"CREATE OR REPLACE {view_type} {quoted(database, name)} AS {query}")


def get_view_query(spark: SparkSession, database: str | None, name: str) -> str:
    """Return a view's SQL definition, or an empty string if the view does not exist."""
    view = quoted(database, name)
    return (
        _describe(spark, view).get("view_text", "")
        if spark.catalog.tableExists(view)
        else ""
    )


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _describe(spark: SparkSession, table: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0])
