"""Write Parquet tables and read stored layers conformed to their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewlake import schemas
from reviewlake.functions.cleaning import EPOCH_SQL
from reviewlake.operators.dashboards import GOLD_COLUMNS_USED
from reviewlake.operators.joins import union_all
from reviewlake.session import PARQUET_CODEC
from reviewlake.sources.batches import Batch, find_batches
from reviewlake.sources.snapshots import SnapshotTable
from reviewlake.sources.storage import list_names, writing_to


def write_table(
    rows: DataFrame,
    path: str,
    *,
    replace: bool = False,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``rows`` as Parquet and return a DataFrame over the written files.

    Fails if the target directory is not empty, unless ``replace`` is set.
    """
    spark = rows.sparkSession
    with writing_to(path, rows, replace) as output_dir:
        writer = rows.write.mode("append").partitionBy(*partition_by)
        writer.parquet(output_dir, compression=PARQUET_CODEC)
        if partition_by and not any(
            "=" in name for name in list_names(spark, output_dir)
        ):
            # An empty partitioned write produces no files, so write one to preserve the schema.
            rows.limit(0).write.mode("append").parquet(output_dir)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def write_by_year(reviews: DataFrame, path: str) -> DataFrame:
    """Overwrite a table partitioned by ``review_year`` and return the written table.

    Without rebalancing, every task would write a small file for every year. Rebalancing produces
    evenly sized files and splits skewed years across as many tasks as needed.
    """
    rebalanced_df = reviews.hint("rebalance", "review_year")
    return write_table(rebalanced_df, path, replace=True, partition_by=["review_year"])


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read a Silver directory, conforming every batch to the 16-column Silver schema."""
    return union_batches(find_batches(spark, path), schemas.SILVER)


def read_gold(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a snapshot table or any Spark-readable format with the 72-column Gold schema."""
    snapshot_table = SnapshotTable(spark, path)
    if snapshot_table.exists:
        validate_gold_columns(path, [snapshot_table.schema])
        return conform_to_schema(snapshot_table.read(), schemas.GOLD)
    batches = find_batches(spark, path, file_format)
    validate_gold_columns(path, [batch.rows.schema for batch in batches])
    return union_batches(batches, schemas.GOLD)


def validate_gold_columns(path: str, source_schemas: Sequence[StructType]) -> None:
    """Raise ``SchemaMismatchError`` if a column the dashboards need is missing from all schemas."""
    available_columns = {
        name for schema in source_schemas for name in column_types(schema)
    }
    if missing := [name for name in GOLD_COLUMNS_USED if name not in available_columns]:
        raise schemas.SchemaMismatchError(
            f"{path} is not a Gold table; it lacks {', '.join(missing)}"
        )


def read_with_merged_schema(
    spark: SparkSession, path: str, declared_schema: schemas.Schema
) -> DataFrame:
    """Read all batches with a merged schema. Type conflicts use the declared type, else string."""
    batches = find_batches(spark, path)
    merged_schema: dict[str, str] = {}
    for batch in batches:
        for name, sql_type in column_types(batch.rows.schema).items():
            if merged_schema.setdefault(name, sql_type) != sql_type:
                merged_schema[name] = declared_schema.get(name, "string")
    return (
        batches[0].rows if len(batches) == 1 else union_batches(batches, merged_schema)
    )


def union_batches(batches: Sequence[Batch], target_schema: schemas.Schema) -> DataFrame:
    """Union the batches, scanning each with its stored schema and casting to the target schema."""
    return union_all(conform_to_schema(batch.rows, target_schema) for batch in batches)


def build_union_sql(batches: Sequence[Batch], target_schema: schemas.Schema) -> str:
    """Build the SQL equivalent of ``union_batches`` for use in a view definition."""
    return " UNION ALL ".join(
        f"SELECT {', '.join(build_select_exprs(batch.rows.schema, target_schema))} FROM {batch.relation}"
        for batch in batches
    )


def conform_to_schema(rows: DataFrame, target_schema: schemas.Schema) -> DataFrame:
    """Cast columns to the target schema by name, add missing ones as null and drop extras."""
    return rows.selectExpr(*build_select_exprs(rows.schema, target_schema))


def build_select_exprs(
    source_schema: StructType, target_schema: schemas.Schema
) -> list[str]:
    """Build the SQL select expressions that conform ``source_schema`` to ``target_schema``."""
    source_types = column_types(source_schema)

    def build_column_expr(name: str, sql_type: str) -> str:
        if name not in source_types:
            return f"CAST(NULL AS {sql_type})"
        if source_types[name] == sql_type:
            return f"`{name}`"
        if (source_types[name], sql_type) == ("timestamp", "timestamp_ntz"):
            # A plain cast would use the session time zone instead of UTC.
            return f"timestampadd(MICROSECOND, unix_micros(`{name}`), {EPOCH_SQL})"
        return f"CAST(`{name}` AS {sql_type})"

    return [
        f"{build_column_expr(name, sql_type)} AS `{name}`"
        for name, sql_type in target_schema.items()
    ]


def column_types(schema: StructType) -> dict[str, str]:
    """Map column names to SQL types, lowercasing names because Spark is case-insensitive."""
    return {field.name.lower(): field.dataType.simpleString() for field in schema}
