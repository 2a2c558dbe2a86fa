"""Join JSON Lines reviews with product metadata and export the result as one CSV dataset."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.operators import parsing
from reviewlake.operators.joins import lookup_join
from reviewlake.operators.merge import (
    MERGE_KEY,
    PREFIXED_COLUMNS,
    MissingJoinKeyError,
    merge_reviews_metadata,
    prefix_product_columns,
)
from reviewlake.operators.products import get_latest_products
from reviewlake.operators.ranking import get_arrival_columns
from reviewlake.operators.sizing import repartition_small_input
from reviewlake.plans.lake import LakePaths
from reviewlake.sources.csv_files import read_csv, write_csv
from reviewlake.sources.jsonl import is_field_missing, read_jsonl
from reviewlake.sources.landing import read_landed_lines
from reviewlake.sources.parquet import write_table
from reviewlake.sources.scratch import cached, workspace
from reviewlake.sources.storage import require_paths

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergedExport:
    """The exported ``rows`` as read back, and (rows, columns) of both inputs and the result."""

    rows: DataFrame
    shapes: dict[str, tuple[int, int]]


def merge_to_csv(
    spark: SparkSession,
    reviews_path: str,
    products_path: str,
    output_path: str,
    *,
    review_layout: schemas.Schema | None = schemas.BRONZE_REVIEWS,
    product_layout: schemas.Schema | None = schemas.BRONZE_PRODUCTS,
    compress: bool = False,
) -> MergedExport:
    """Join reviews with product metadata and write them as CSV, overwriting any previous export.

    If a layout is None, the schema is inferred from the files. Both sources are fully validated
    first, so a malformed line or a missing join key leaves the previous export intact. Product
    metadata is repeated on every review row; set ``compress`` to gzip the output files.
    """
    require_paths(spark, reviews=reviews_path, products=products_path)
    reviews = _read_source(spark, "reviews", reviews_path, review_layout)
    products = _read_source(spark, "products", products_path, product_layout)

    # A single scan of each source validates it, counts its rows and provides join statistics.
    with cached(products), cached(reviews.groupBy(MERGE_KEY).count()) as key_counts:
        review_count = key_counts.agg(F.zeroifnull(F.sum("count"))).first()[0]
        product_count = products.count()
        merged = merge_reviews_metadata(reviews, products, review_counts=key_counts)
        write_metrics = Observation()
        observed = merged.observe(write_metrics, F.count("*").alias("rows"))
        write_csv(observed, output_path, replace=True, compress=compress)

    shapes = {
        "reviews": (review_count, len(reviews.columns)),
        "products": (product_count, len(products.columns)),
        "merged": (write_metrics.get["rows"], len(merged.columns)),
    }
    for name, shape in shapes.items():
        log.info("%s: %d rows, %d columns", name, *shape)
    return MergedExport(read_csv(spark, output_path, merged.schema), shapes)


def merge_landed_feeds(
    spark: SparkSession,
    review_lines_path: str,
    product_lines_path: str,
    root: str,
    landing_format: str = "parquet",
) -> DataFrame:
    """Export each review joined with its latest product record, and return the CSV as read back.

    The export in ``bronze/merged_csv`` preserves every top-level field of both feeds as received.
    Malformed lines are quarantined in ``merged_reviews`` and ``merged_products``. All three outputs
    are overwritten on each run.
    """
    lake = LakePaths(root)
    require_paths(
        spark, review_lines=review_lines_path, product_lines=product_lines_path
    )
    reserved_cols = [
        *schemas.SILVER,
        *schemas.ARRIVAL_FIELDS,
        *schemas.REVIEW_FIELDS,
        *schemas.PRODUCT_FIELDS,
    ]
    reserved_cols += [f"product_{name}" for name in PREFIXED_COLUMNS]

    with workspace(spark, "feeds") as store:

        def load_feed(
            name: str, path: str, parsers: parsing.FieldParsers, suffix: str
        ) -> DataFrame:
            lines = repartition_small_input(
                read_landed_lines(spark, path, landing_format)
            )
            parsed = store(
                parsing.parse_all_fields(lines, parsers, reserved_cols, suffix)
            )
            malformed = parsed.where("line IS NOT NULL").select(*schemas.LANDED_LINES)
            write_table(malformed, lake.quarantine(f"merged_{name}"), replace=True)
            reserved_cols.extend(parsed.columns)
            return parsed.where("line IS NULL").drop("line")

        reviews = load_feed("reviews", review_lines_path, parsing.REVIEW_PARSERS, "_x")
        products = load_feed(
            "products", product_lines_path, parsing.PRODUCT_PARSERS, "_y"
        )
        arrival_cols = get_arrival_columns(products)
        latest = get_latest_products(products, *arrival_cols)
        products = store(
            products.join(latest, latest.columns, "left_semi").drop(*arrival_cols)
        )
        merged = lookup_join(reviews, prefix_product_columns(products), MERGE_KEY)
        write_csv(merged, lake.merged_csv, replace=True, compress=True)
    return read_csv(spark, lake.merged_csv, merged.schema)


def _read_source(
    spark: SparkSession, name: str, path: str, schema: schemas.Schema | None
) -> DataFrame:
    df = read_jsonl(spark, path, schema)
    if MERGE_KEY not in df.columns or is_field_missing(spark, path, MERGE_KEY):
        raise MissingJoinKeyError(f"The {name} have no field {MERGE_KEY!r} to merge on")
    return df
