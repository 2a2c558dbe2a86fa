"""Incremental updates for stored tables.

Every table is a ``SnapshotTable``: an update writes only the changed rows and commits atomically,
so an interrupted update leaves the table unchanged and can be retried.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.functions import cleaning
from reviewlake.operators import marts, products
from reviewlake.operators.gold import GOLD_COLUMN_RENAMES, Lineage, silver_to_gold
from reviewlake.operators.joins import apply_bloom_filter, union_all
from reviewlake.operators.layout import FILE_ID, YearFilePartitioner
from reviewlake.operators.parsing import parse_product_lines, parse_review_lines
from reviewlake.operators.ranking import deduplicate_by_key, deduplicate_skewed_groups
from reviewlake.operators.sizing import repartition_small_input
from reviewlake.sources.parquet import conform_to_schema
from reviewlake.sources.scratch import cached, workspace
from reviewlake.sources.snapshots import MergeRule, SnapshotTable

_ARRIVAL_ORDER = tuple(schemas.ARRIVAL_FIELDS)
_REVIEW_DEDUP_ORDER = ("helpful_vote", *_ARRIVAL_ORDER)

# Silver columns that can change for a given review id: scoring inputs and product attributes.
_SCORING_INPUTS = (
    "title",
    "rating",
    "helpful_vote",
    "total_votes",
    "is_verified",
    "asin_unified",
)
_PRODUCT_INPUTS = ("match_type", *products.GOLD_ATTRIBUTES)
# Gold rows have no natural key, so the updatable table adds a surrogate key. A version with a null
# review id never replaces the existing row; it only updates the product attributes.
_GOLD_MERGE_RULE = MergeRule(["row_key"], ["review_id"], newest=_PRODUCT_INPUTS)


def outcome() -> Column:
    """Label a review or product row as kept, inserted or updated since the initial load."""
    return (
        F.when(F.col("line_id").isNull(), "kept")
        .when(F.col("row_id").isNull(), "inserted")
        .otherwise("updated")
    )


def review_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the raw review table: one row per review, partitioned by ``timestamp`` year."""
    return SnapshotTable(spark, path, year=F.year(cleaning.event_date()))


def initialize_reviews(
    table: SnapshotTable,
    raw_reviews: DataFrame,
    fields: Iterable[str] = schemas.REVIEW_FIELDS,
) -> None:
    """Create the table from the ``fields`` of the deduplicated reviews, if it does not exist."""
    if not table.exists:
        versions = _review_versions(raw_reviews, fields)
        partitioner = YearFilePartitioner(versions, F.year(cleaning.event_date()))
        salt = F.hash("review_id")
        assigned = partitioner.assign(
            deduplicate_skewed_groups(
                versions, ["review_id"], _REVIEW_DEDUP_ORDER, salt
            ),
            salt,
        )
        deduplicated = deduplicate_by_key(
            partitioner.gather(assigned), [FILE_ID, "review_id"], _REVIEW_DEDUP_ORDER
        )
        table.commit(deduplicated.drop(FILE_ID), arranged=True)


def upsert_review_lines(table: SnapshotTable, lines: DataFrame) -> list[int]:
    """Insert new reviews, update resent ones and return the affected partitions.

    Keeps the version with the most helpful votes, breaking ties by latest arrival, so the upsert is
    idempotent and independent of file merge order. ``row_id`` is preserved from the initial load.
    """
    columns = table.schema.names if table.exists else schemas.REVIEW_FIELDS
    fields = [name for name in columns if name in schemas.REVIEW_FIELDS]
    rule = MergeRule(["review_id"], _REVIEW_DEDUP_ORDER, {"row_id": "max"})
    return table.upsert(_review_versions(parse_review_lines(lines), fields), rule)


def initialize_products(table: SnapshotTable, records: DataFrame) -> None:
    """Create the table from the latest record for each product, if it does not exist."""
    if not table.exists:
        with_price = records.withColumn("loaded_price", cleaning.parse_price())
        table.commit(
            deduplicate_by_key(
                _product_versions(with_price), ["parent_asin"], _ARRIVAL_ORDER
            )
        )


def upsert_product_lines(table: SnapshotTable, lines: DataFrame) -> None:
    """Upsert the latest line for each product, replacing any existing row in full.

    ``row_id`` and ``loaded_price`` are preserved from the initial load.
    """
    rule = MergeRule(
        ["parent_asin"], _ARRIVAL_ORDER, {"row_id": "max", "loaded_price": "max"}
    )
    table.upsert(_product_versions(parse_product_lines(lines)), rule)


def gold_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the updatable copy of the Gold reviews, partitioned by year."""
    return SnapshotTable(spark, path, year=F.col("review_year"))


def initialize_gold(table: SnapshotTable, gold: DataFrame) -> None:
    """Create the table from Gold, adding ``repaired`` and ``row_key``, if it does not exist."""
    if not table.exists:
        row_key = F.monotonically_increasing_id().cast("string")
        table.commit(gold.withColumns({"repaired": F.lit(False), "row_key": row_key}))


def backfill_products(table: SnapshotTable, product_lines: DataFrame) -> list[int]:
    """Backfill missing product metadata from the lines and return the affected partitions."""
    dimension = products.build_product_dimension(parse_product_lines(product_lines))
    with cached(
        dimension.select("parent_asin", *products.GOLD_ATTRIBUTES)
    ) as product_lookup:
        backfilled = products.backfill_unmatched(
            table.read().where(products.is_missing_product_metadata()), product_lookup
        )
        return table.upsert(
            backfilled.where(~products.is_missing_product_metadata()), _GOLD_MERGE_RULE
        )


def refresh_gold(
    table: SnapshotTable, silver: DataFrame, lexicon: DataFrame, lineage: Lineage
) -> list[int]:
    """Incrementally refresh Gold from Silver and return the affected partitions.

    Change detection excludes the review text. Only new and changed reviews are scored and tagged
    with lineage; if only the product changed, just its attributes are written. The initial load
    follows Silver's file layout, which should be partitioned by year. A lexicon change requires a
    full rebuild of Gold instead.
    """

    def score_reviews(reviews: DataFrame) -> DataFrame:
        with_repaired_flag = reviews.withColumn("repaired", F.lit(False))
        return silver_to_gold(
            with_repaired_flag, lexicon, lineage, carried=["repaired", "row_key"]
        )

    if not table.exists:
        reviews = repartition_small_input(silver, "review_year", "review_id")
        table.commit(
            score_reviews(reviews.withColumn("row_key", F.col("review_id"))),
            arranged=True,
        )
        return sorted(table.folders)

    partitioner = YearFilePartitioner(silver, F.col("review_year"))
    source, target = (
        partitioner.assign(df, F.hash("review_id")).withColumn(
            "_id", _hash_columns("review_id")
        )
        for df in (silver, table.read())
    )

    def fetch_source_rows(keys: DataFrame) -> DataFrame:
        return (
            partitioner.gather(apply_bloom_filter(source, keys, "_id"))
            .join(partitioner.gather(keys).hint("merge"), [FILE_ID, "_id"])
            .withColumn("row_key", F.coalesce("row_key", "review_id"))
            .dropDuplicates([FILE_ID, "row_key"])
        )

    with workspace(table.spark, "gold-changes") as materialize:
        changes = materialize(_detect_gold_changes(source, target, partitioner))
        rescored = score_reviews(fetch_source_rows(changes.where("rescore")))
        product_updates = fetch_source_rows(changes.where("NOT rescore"))
        attributes = product_updates.select("row_key", "review_year", *_PRODUCT_INPUTS)
        return table.upsert(
            union_all([rescored, attributes]), _GOLD_MERGE_RULE, arranged=True
        )


class MonthTrendMart:
    """A monthly mart that recomputes only the years affected by new, late or resent reviews.

    Maintains a narrow table of all reviews, without their text, to deduplicate resent reviews.
    """

    FIELDS = ("timestamp", "rating", "helpful_vote", "verified_purchase")

    def __init__(self, spark: SparkSession, mart_path: str, reviews_path: str):
        self.table = SnapshotTable(spark, mart_path, year=F.col("year"))
        self._reviews = review_table(spark, reviews_path)

    def build(self, raw_reviews: DataFrame) -> None:
        """Build the mart from the reviews received so far, if it does not exist."""
        initialize_reviews(self._reviews, raw_reviews, self.FIELDS)
        if not self.table.exists:
            self.table.commit(self._count(self._reviews.read(), refreshed=False))

    def refresh(self, lines: DataFrame) -> None:
        """Upsert newly landed lines and recompute the affected years. This is idempotent."""
        affected_years = upsert_review_lines(self._reviews, lines)
        self.table.commit(
            self._count(self._reviews.read(affected_years), refreshed=True)
        )

    @staticmethod
    def _count(reviews: DataFrame, refreshed: bool) -> DataFrame:
        cleaned = reviews.withColumns(
            {
                "event_ts": cleaning.event_time(),
                "review_year": F.year(cleaning.event_date()),
                "rating": cleaning.valid_rating(),
                "verified_flag": cleaning.verified_flag(),
            }
        )
        trend = marts.month_trend(
            cleaned, added_reviews=F.count_if(outcome() == "inserted")
        )
        return trend.select(
            *(
                "year",
                "month",
                "reviews_cnt",
                "added_reviews",
                "avg_rating",
                "pct_verified",
            ),
            F.lit(refreshed).alias("refreshed"),
        )


def _detect_gold_changes(
    silver: DataFrame, gold: DataFrame, partitioner: YearFilePartitioner
) -> DataFrame:
    """Return the keys of reviews whose Gold row is missing or stale, with a ``rescore`` flag.

    ``row_key`` is null unless the Gold row's key differs from its review id.
    """

    def hash_inputs(df: DataFrame, prefix: str, *extra_columns: Column) -> DataFrame:
        review_hash = _hash_columns(*_SCORING_INPUTS)
        product_hash = _hash_columns(*_PRODUCT_INPUTS)
        hashes = review_hash.alias(f"{prefix}review"), product_hash.alias(
            f"{prefix}product"
        )
        return partitioner.gather(df.select(FILE_ID, "_id", *extra_columns, *hashes))

    silver_hashes = hash_inputs(
        silver.withColumn("is_verified", F.col("verified_flag") == 1), ""
    )
    renamed = gold.withColumnsRenamed(
        {new: old for old, new in GOLD_COLUMN_RENAMES.items()}
    )
    gold_hashes = hash_inputs(
        renamed, "old_", F.nullif("row_key", "review_id").alias("row_key")
    )
    return (
        silver_hashes.join(gold_hashes.hint("merge"), [FILE_ID, "_id"], "left")
        .withColumn("rescore", F.expr("NOT review <=> old_review"))
        .where("rescore OR NOT product <=> old_product")
        .select(FILE_ID, "_id", "row_key", "rescore")
    )


def _hash_columns(*columns: str) -> Column:
    """Return a 128-bit hash of the column values for equality comparisons."""
    return F.unhex(F.substring(cleaning.fingerprint(*columns), 1, 32))


def _review_versions(raw_reviews: DataFrame, fields: Iterable[str]) -> DataFrame:
    field_types = {name: schemas.REVIEW_FIELDS[name] for name in fields}
    schema = {"review_id": "string", **schemas.ARRIVAL_FIELDS, **field_types}
    return conform_to_schema(
        raw_reviews.withColumn("review_id", cleaning.review_id()), schema
    )


def _product_versions(records: DataFrame) -> DataFrame:
    schema = {
        **schemas.ARRIVAL_FIELDS,
        **schemas.PRODUCT_FIELDS,
        "loaded_price": "double",
    }
    return conform_to_schema(
        records.where(cleaning.is_not_blank("parent_asin")), schema
    )
