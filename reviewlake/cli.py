"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from reviewlake import schemas
from reviewlake.operators.gold import Lineage
from reviewlake.operators.merge import MissingJoinKeyError
from reviewlake.operators.validation import count_gold_violations
from reviewlake.plans import dashboards, ingest, layers, marts, tracks, upkeep, upserts
from reviewlake.plans.lake import register_tables
from reviewlake.plans.merge_export import merge_to_csv
from reviewlake.queries import discover_queries
from reviewlake.session import build_session
from reviewlake.sources.landing import read_landed_lines
from reviewlake.sources.parquet import read_gold, write_table
from reviewlake.sources.snapshots import SnapshotTable
from reviewlake.streaming import alerts, reviews, trends
from reviewlake.streaming.runner import read_file_stream

Options = argparse.Namespace
Job = Callable[[SparkSession, Options], DataFrame | None]

# Errors caused by invalid input or arguments, reported without a traceback.
HANDLED_ERRORS = (
    FileNotFoundError,
    FileExistsError,
    schemas.SchemaMismatchError,
    MissingJoinKeyError,
    AnalysisException,
    SparkRuntimeException,
)

MAX_DISPLAY_ROWS = 50
FEEDS = {feed.name: feed for feed in (ingest.REVIEWS, ingest.PRODUCTS)}
STREAMS = ("silver", "top-reviews", "month-trend", "weekly-sentiment", "burst-alerts")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected job and print its report, if any."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reviewlake").setLevel(logging.INFO)
    try:
        report_df = options.job(spark or build_session(), options)
    except HANDLED_ERRORS as error:
        raise SystemExit(f"reviewlake: {error}") from error
    if report_df is not None:
        report_df.show(MAX_DISPLAY_ROWS, truncate=120)


def _merge_csv(spark: SparkSession, options: Options) -> None:
    """Merge reviews and product metadata from JSON Lines into one CSV dataset."""
    schema_overrides = (
        {"review_layout": None, "product_layout": None} if options.infer_schema else {}
    )
    merge_to_csv(
        spark, options.reviews, options.products, options.output, **schema_overrides
    )


def _ingest(spark: SparkSession, options: Options) -> DataFrame:
    """Ingest newly landed files into Bronze and report line counts, including rejects."""
    ingest.ingest(
        spark, options.reviews, options.products, options.root, options.landing_format
    )
    return ingest.ingestion_report(spark, options.root).orderBy(
        "rejected", ascending=False
    )


def _ingest_capped(spark: SparkSession, options: Options) -> None:
    """Ingest only the first N records of each source, for a trial run."""
    ingest.ingest_capped(
        spark,
        options.reviews,
        options.products,
        options.root,
        max_reviews=options.max_reviews,
        max_products=options.max_products,
        landing_format=options.landing_format,
    )


def _ingest_stream(spark: SparkSession, options: Options) -> None:
    """Stream one feed's newly landed files into Bronze in micro-batches of configurable size."""
    reviews.ingest_stream(
        spark,
        options.input,
        options.root,
        FEEDS[options.feed],
        landing_format=options.landing_format,
        files_per_batch=options.files_per_batch,
    )


def _check_bronze(spark: SparkSession, options: Options) -> DataFrame:
    """Count the Bronze reviews that violate each data quality rule, and write their ids."""
    return layers.check_bronze(spark, options.reviews, options.products, options.output)


def _build_silver(spark: SparkSession, options: Options) -> None:
    """Rebuild Silver from Bronze."""
    layers.build_silver(spark, options.reviews, options.products, options.output)


def _build_gold(spark: SparkSession, options: Options) -> None:
    """Rebuild the Gold review table from Silver."""
    layers.build_gold(
        spark, options.silver, options.output, _build_lineage(options), options.lexicon
    )


def _check_gold(spark: SparkSession, options: Options) -> DataFrame:
    """Count data quality violations in each batch of a Gold table."""
    return count_gold_violations(spark.read.load(options.gold, options.format))


def _publish_marts(spark: SparkSession, options: Options) -> DataFrame:
    """Write and publish the seven marts."""
    marts.build_marts(
        spark,
        options.root,
        options.database,
        silver_path=options.silver,
        replace=options.replace,
    )
    return marts.marts_report(spark, options.database)


def _publish_dashboards(spark: SparkSession, options: Options) -> DataFrame:
    """Publish the Gold view and the seven dashboard views."""
    dashboards.publish_dashboards(spark, options.gold, options.format, options.database)
    return dashboards.dashboards_report(spark, options.database)


def _materialize_dashboards(spark: SparkSession, options: Options) -> DataFrame:
    """Materialize the seven dashboards as tables, so that opening a report does not scan Gold."""
    gold_df = read_gold(spark, options.gold, options.format)
    extracts = dashboards.write_extracts(gold_df, options.root, replace=options.replace)
    return dashboards.reconcile_views(extracts)


def _register(spark: SparkSession, options: Options) -> DataFrame:
    """Register existing datasets in the catalog so they can be queried by name."""
    locations = dict(table_spec.partition("=")[::2] for table_spec in options.tables)
    formats = dict.fromkeys(locations, options.format)
    return register_tables(spark, options.database, locations, formats=formats)


def _run_mart_pipeline(spark: SparkSession, options: Options) -> DataFrame:
    """Run the full pipeline from JSON Lines to the published marts."""
    tracks.run_mart_track(
        spark, options.reviews, options.products, options.root, options.database
    )
    return marts.marts_report(spark, options.database)


def _run_landed_mart_pipeline(spark: SparkSession, options: Options) -> DataFrame:
    """Run the full pipeline from landed feeds with mixed schema versions to the published marts."""
    feed_paths = options.reviews, options.products
    tracks.run_landed_mart_track(
        spark, *feed_paths, options.root, options.database, options.landing_format
    )
    return marts.marts_report(spark, options.database)


def _update(spark: SparkSession, options: Options) -> None:
    """Upsert landed lines into a review or product table, or backfill product data in Gold."""
    lines_df = read_landed_lines(spark, options.input, options.landing_format)
    match options.kind:
        case "reviews":
            upserts.upsert_review_lines(
                upserts.review_table(spark, options.table), lines_df
            )
        case "products":
            upserts.upsert_product_lines(SnapshotTable(spark, options.table), lines_df)
        case "gold":
            upserts.backfill_products(
                upserts.gold_table(spark, options.table), lines_df
            )


def _compact(spark: SparkSession, options: Options) -> None:
    """Compact an updatable table and list its obsolete directories."""
    for obsolete_dir in upkeep.compact_table(
        spark, options.table, options.retained_versions
    ):
        print(obsolete_dir)


def _run_dashboard_pipeline(spark: SparkSession, options: Options) -> DataFrame:
    """Run the full pipeline from newly landed files to the published dashboards."""
    config = tracks.DashboardTrack(
        root=options.root,
        review_lines=options.reviews,
        product_lines=options.products,
        landing_format=options.landing_format,
        review_history=options.review_history,
        product_history=options.product_history,
        lexicon=options.lexicon,
        database=options.database,
        incremental=options.incremental,
    )
    tracks.run_dashboard_track(spark, config, _build_lineage(options))
    return dashboards.dashboards_report(spark, options.database)


def _run_stream(spark: SparkSession, options: Options) -> None:
    """Process the Parquet files that have arrived since the stream's last run."""

    def read_input_stream(
        schema: schemas.Schema = schemas.INGESTED_REVIEWS,
    ) -> DataFrame:
        return read_file_stream(spark, options.input, schema, options.files_per_batch)

    def read_lookup(option_name: str) -> DataFrame:
        if not getattr(options, option_name):
            raise SystemExit(
                f"reviewlake: the {options.table} stream needs --{option_name}"
            )
        return spark.read.parquet(getattr(options, option_name))

    match options.table:
        case "silver":
            reviews.maintain_silver(
                read_input_stream(), read_lookup("products"), options.output
            )
        case "top-reviews":
            reviews.maintain_top_reviews(read_input_stream(), options.output)
        case "month-trend":
            trends.maintain_month_trend(
                read_input_stream(schemas.SILVER), options.output
            )
        case "weekly-sentiment":
            lookups = read_lookup("products"), read_lookup("lexicon")
            trends.maintain_weekly_sentiment(
                read_input_stream(), *lookups, options.output
            )
        case "burst-alerts":
            alerts.maintain_burst_alerts(read_input_stream(), options.output)


def _run_query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a predefined query on a directory of tables."""
    result_df = discover_queries()[options.name](spark, options.data)
    return write_table(result_df, options.output) if options.output else result_df


def _build_lineage(options: Options) -> Lineage:
    now = datetime.now(UTC)
    return Lineage(
        batch_id=options.batch_id or f"{now:%Y%m%dT%H%M%S}", processed_at=now
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="reviewlake", description="Product review analytics."
    )
    subparsers = parser.add_subparsers(title="jobs", required=True, metavar="JOB")
    shared_options = {
        "--landing-format": {
            "default": "jsonl",
            "help": "jsonl for delivered files (default), or the format of a table of lines",
        },
        "--format": {"default": "parquet", "help": "storage format (default: parquet)"},
        "--lexicon": {
            "help": "sentiment lexicon table (default: a small built-in one)"
        },
        "--batch-id": {"help": "stamped on the Gold rows (default: the current time)"},
        "--replace": {
            "action": "store_true",
            "help": "replace the tables stored earlier",
        },
        "--files-per-batch": {"type": int, "help": "default: all waiting files"},
    }

    def add_command(name: str, job: Job, *flags: str) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for flag in flags:
            command.add_argument(flag, **shared_options.get(flag, {"required": True}))
        return command

    source_flags = ("--reviews", "--products")

    command = add_command("merge-csv", _merge_csv, *source_flags, "--output")
    command.add_argument(
        "--infer-schema", action="store_true", help="keep every field found"
    )

    add_command("ingest", _ingest, *source_flags, "--root", "--landing-format")
    command = add_command(
        "ingest-capped", _ingest_capped, *source_flags, "--root", "--landing-format"
    )
    command.add_argument("--max-reviews", type=int, required=True)
    command.add_argument("--max-products", type=int, required=True)
    stream_flags = ("--input", "--root", "--landing-format", "--files-per-batch")
    add_command("ingest-stream", _ingest_stream, *stream_flags).add_argument(
        "feed", choices=FEEDS
    )

    add_command("check-bronze", _check_bronze, *source_flags, "--output")
    add_command("silver", _build_silver, *source_flags, "--output")
    add_command("gold", _build_gold, "--silver", "--output", "--lexicon", "--batch-id")
    add_command("check-gold", _check_gold, "--gold", "--format")

    command = add_command("marts", _publish_marts, "--root", "--database", "--replace")
    command.add_argument("--silver", help="Silver folder (default: ROOT/silver)")

    add_command("dashboards", _publish_dashboards, "--gold", "--database", "--format")
    add_command(
        "extracts", _materialize_dashboards, "--gold", "--root", "--format", "--replace"
    )
    command = add_command("register", _register, "--database", "--format")
    command.add_argument("tables", nargs="+", metavar="NAME=PATH")

    add_command("mart-track", _run_mart_pipeline, *source_flags, "--root", "--database")
    landing_flags = (*source_flags, "--root", "--database", "--landing-format")
    add_command("landed-mart-track", _run_landed_mart_pipeline, *landing_flags)
    command = add_command(
        "dashboard-track",
        _run_dashboard_pipeline,
        *landing_flags,
        "--lexicon",
        "--batch-id",
    )
    command.add_argument(
        "--incremental", action="store_true", help="score only what has changed"
    )
    command.add_argument(
        "--review-history", help="Bronze reviews loaded before ingestion began"
    )
    command.add_argument(
        "--product-history", help="Bronze products loaded before ingestion began"
    )

    command = add_command("update", _update, "--input", "--table", "--landing-format")
    command.add_argument("kind", choices=("reviews", "products", "gold"))
    command = add_command("compact", _compact, "--table")
    command.add_argument(
        "--retained-versions", type=int, default=0, help="earlier ones to keep"
    )

    command = add_command(
        "stream", _run_stream, "--input", "--output", "--files-per-batch"
    )
    command.add_argument("table", choices=STREAMS)
    command.add_argument(
        "--products", help="Bronze products, for silver and weekly-sentiment"
    )
    command.add_argument(
        "--lexicon", help="sentiment lexicon table, for weekly-sentiment"
    )

    command = add_command("query", _run_query, "--data")
    command.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    command.add_argument(
        "--output", help="also store the result in this new Parquet folder"
    )
    return parser
