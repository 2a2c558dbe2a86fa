"""Ingest landed JSON lines into typed Bronze tables and quarantine malformed lines."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.concurrency import run_concurrently
from reviewlake.functions.cleaning import is_not_blank
from reviewlake.operators import parsing
from reviewlake.operators.joins import lookup_join, union_all
from reviewlake.operators.ranking import top_n
from reviewlake.operators.sizing import repartition_small_input
from reviewlake.plans.lake import LakePaths
from reviewlake.sources.landing import list_landed_files, read_landed_lines
from reviewlake.sources.parquet import write_table
from reviewlake.sources.scratch import Materializer, workspace
from reviewlake.sources.snapshots import SnapshotTable
from reviewlake.sources.storage import join_path, require_paths


@dataclass(frozen=True)
class Feed:
    """A JSON Lines source: its table name, schema and field parsers."""

    name: str
    fields: schemas.Schema
    readers: parsing.FieldParsers


REVIEWS = Feed("reviews", schemas.REVIEW_FIELDS, parsing.REVIEW_PARSERS)
PRODUCTS = Feed("products", schemas.PRODUCT_FIELDS, parsing.PRODUCT_PARSERS)


def ingest(
    spark: SparkSession,
    review_lines_path: str,
    product_lines_path: str,
    root: str,
    landing_format: str = "parquet",
) -> None:
    """Incrementally load new files from both landing zones into Bronze.

    The checkpoint of processed files is committed last. Until then, a retry reuses the batch number
    and overwrites the failed attempt's output, so no rows are lost or duplicated.
    """
    lake = LakePaths(root)
    require_paths(
        spark, review_lines=review_lines_path, product_lines=product_lines_path
    )
    ingest_feed = partial(_ingest_new_files, spark, lake, landing_format)
    jobs = [
        partial(ingest_feed, REVIEWS, review_lines_path),
        partial(ingest_feed, PRODUCTS, product_lines_path),
    ]
    run_concurrently(spark, jobs)


def ingest_capped(
    spark: SparkSession,
    review_lines_path: str,
    product_lines_path: str,
    root: str,
    *,
    max_reviews: int,
    max_products: int,
    landing_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Ingest the first N records of each feed, numbered by ``record_no``, and return the tables.

    Intended for trial loads. Overwrites the dedicated ``reviews_capped`` and ``products_capped``
    tables without affecting the daily ingestion tables.
    """
    lake = LakePaths(root)
    require_paths(
        spark, review_lines=review_lines_path, product_lines=product_lines_path
    )
    if min(max_reviews, max_products) < 0:
        raise ValueError("A record cap cannot be negative")

    def ingest_feed(feed: Feed, path: str, cap: int) -> tuple[str, DataFrame]:
        with workspace(spark, "first-records") as store:
            capped_lines = _read_capped_records(spark, path, landing_format, cap, store)
            records = parsing.parse_with_rejects(capped_lines, feed.readers).drop(
                "line"
            )
            return feed.name, write_table(
                records, lake.bronze(f"{feed.name}_capped"), replace=True
            )

    jobs = [
        partial(ingest_feed, REVIEWS, review_lines_path, max_reviews),
        partial(ingest_feed, PRODUCTS, product_lines_path, max_products),
    ]
    return dict(run_concurrently(spark, jobs))


def ingest_batch(
    lines: DataFrame, feed: Feed, lake: LakePaths, batch_id: str
) -> DataFrame:
    """Idempotently write one batch to its own Bronze and quarantine partitions.

    Each line is parsed once. Returns ``line_count`` per file, computed from the written output.
    """
    spark = lines.sparkSession
    partition = f"ingest_batch={batch_id}"
    with workspace(spark, "parsed-lines") as store:
        parsed = store(
            parsing.parse_with_rejects(repartition_small_input(lines), feed.readers)
        )
        outputs = {
            lake.bronze(feed.name): parsed.where("line IS NULL").drop("line"),
            lake.quarantine(feed.name): parsed.where("line IS NOT NULL").select(
                *lines.columns
            ),
        }
        write_jobs = [
            partial(write_table, df, join_path(table_path, partition), replace=True)
            for table_path, df in outputs.items()
        ]
        written = union_all(
            df.select("file_name") for df in run_concurrently(spark, write_jobs)
        )
    return written.groupBy("file_name").agg(F.count("*").alias("line_count"))


def read_bronze(spark: SparkSession, lake: LakePaths, feed: Feed) -> DataFrame:
    """Read a feed's Bronze rows, including the metadata columns that identify each source line."""
    metadata_fields = {
        name: dtype for name, dtype in schemas.LANDED_LINES.items() if name != "line"
    }
    schema = metadata_fields | dict(feed.fields)
    return (
        spark.read.schema(schemas.to_ddl(schema))
        .parquet(lake.bronze(feed.name))
        .select(*schema)
    )


def read_quarantine(spark: SparkSession, lake: LakePaths, feed: Feed) -> DataFrame:
    """Read a feed's rejected lines, including the source file and raw text."""
    return read_landed_lines(spark, lake.quarantine(feed.name)).select(
        *schemas.LANDED_LINES
    )


def ingestion_report(spark: SparkSession, root: str) -> DataFrame:
    """Return total, accepted, rejected and missing-key line counts per source and file."""
    lake = LakePaths(root)
    count_cols = ("line_count", "accepted", "rejected", "missing_key")
    dfs = []
    for feed in (REVIEWS, PRODUCTS):
        missing_key = (~is_not_blank("parent_asin")).cast("int").alias("missing_key")
        tables = [
            _checkpoint_table(spark, lake, feed).read(),
            read_bronze(spark, lake, feed).select(
                "file_name", F.lit(1).alias("accepted"), missing_key
            ),
            read_quarantine(spark, lake, feed).select(
                "file_name", F.lit(1).alias("rejected")
            ),
        ]
        dfs += [table.withColumn("source", F.lit(feed.name)) for table in tables]
    return (
        union_all(dfs)
        .groupBy("source", "file_name")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols))
    )


def _read_capped_records(
    spark: SparkSession, path: str, file_format: str, cap: int, store: Materializer
) -> DataFrame:
    """Read the first ``cap`` valid lines, widening the scan from the earliest files as needed.

    Only the sort keys are ranked, to avoid collecting the raw text in a single task.
    """
    sort_key = F.struct("landed_at", "line_id", "file_name").alias("order")
    arrival_times = store(
        list_landed_files(spark, path, file_format).select("landed_at").distinct()
    )
    arrival_limit = 2
    while True:
        earliest_arrivals = arrival_times.orderBy("landed_at").limit(arrival_limit)
        until, arrival_count = earliest_arrivals.agg(
            F.max("landed_at"), F.count("*")
        ).first()
        lines = read_landed_lines(spark, path, file_format, until=until).select(
            "*", sort_key
        )
        valid_keys = store(parsing.filter_valid_lines(lines).select("order"))
        if arrival_count < arrival_limit or valid_keys.count() >= cap:
            capped_keys = store(top_n(valid_keys, ["order"], cap, "record_no"))
            return lines.join(capped_keys, "order").drop("order")
        arrival_limit *= 4


def _checkpoint_table(
    spark: SparkSession, lake: LakePaths, feed: Feed
) -> SnapshotTable:
    return SnapshotTable(spark, lake.progress(f"ingest_{feed.name}"))


def _ingest_new_files(
    spark: SparkSession, lake: LakePaths, file_format: str, feed: Feed, path: str
) -> None:
    checkpoint = _checkpoint_table(spark, lake, feed)
    if checkpoint.exists:
        lines = _read_unprocessed_lines(
            spark, path, file_format, finished=checkpoint.read()
        )
    else:
        lines = read_landed_lines(spark, path, file_format)
    if lines is None:
        return

    batch_no = checkpoint.last_batch + 1
    files = ingest_batch(lines, feed, lake, f"run-{batch_no:06d}")
    checkpoint.commit(
        files.unionByName(checkpoint.read()) if checkpoint.exists else files, batch_no
    )


def _read_unprocessed_lines(
    spark: SparkSession, path: str, file_format: str, finished: DataFrame
) -> DataFrame | None:
    """Read lines from files not listed in ``finished``, or return None if no files are pending."""
    pending = list_landed_files(spark, path, file_format).join(
        finished, "file_name", "left_anti"
    )
    since = pending.agg(F.min("landed_at")).first()[0]
    if since is None:
        return None
    recent = lookup_join(
        read_landed_lines(spark, path, file_format, since), finished, "file_name"
    )
    return recent.where(F.col("line_count").isNull()).drop("line_count")
