"""Bronze-to-Silver review transformations and the normalized Silver view that the marts read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import cleaning
from reviewlake.functions.cleaning import REVIEW_KEY_COLUMNS
from reviewlake.operators.joins import SALT_BUCKET, assign_salt_buckets, find_hot_keys
from reviewlake.operators.layout import FILE_ID, YearFilePartitioner
from reviewlake.operators.products import (
    PRODUCT_ATTRIBUTES,
    match_products,
    build_product_dimension,
)
from reviewlake.operators.ranking import (
    get_arrival_columns,
    deduplicate_by_key,
    deduplicate_skewed_groups,
)
from reviewlake.operators.sizing import fits_broadcast
from reviewlake.schemas import COLUMN_ALIASES

NORMALIZED_COLUMNS = (
    "review_year",
    "event_ts",
    "rating",
    "product_price",
    "helpful_vote",
    "rating_number",
    "verified_purchase",
    "verified_flag",
    "parent_asin",
    "product_title",
    "main_category",
    "product_details",
    "title",
    "text",
)

REVIEW_COLUMNS = (
    "review_id",
    "user_id",
    "asin",
    "parent_asin",
    "asin_unified",
    "match_type",
    "event_ts",
    "review_year",
    "rating",
    "helpful_vote",
    "total_votes",
    "verified_purchase",
    "verified_flag",
    "title",
    "text",
)


def bronze_to_silver(reviews_df: DataFrame, products: DataFrame) -> DataFrame:
    """Return one typed row per review, with a stable ID and the latest product attributes.

    Deduplication keeps the record with the most helpful votes, breaking ties by latest arrival.
    Votes only increase, so they identify the latest version even if it arrives out of order.
    Invalid timestamps and ratings are set to null; no review is dropped. Each output partition
    corresponds to one file of one year.
    """
    matched_df = match_products(
        reviews_df.drop("images"),
        build_product_dimension(products).select("parent_asin", *PRODUCT_ATTRIBUTES),
        _deduplicate_and_join,
    )
    cleaned_df = _with_valid_time_and_rating(
        matched_df.withColumn("review_id", cleaning.review_id())
    )
    flagged_df = cleaned_df.withColumn("verified_flag", cleaning.verified_flag())
    return flagged_df.select(
        *get_arrival_columns(reviews_df), *REVIEW_COLUMNS, *PRODUCT_ATTRIBUTES
    )


def merged_to_silver(
    merged_df: DataFrame, arrival_cols: Sequence[str] = ("row_id_x", "row_id_y")
) -> DataFrame:
    """Build Silver from the raw merged data, where duplicate reviews and metadata fan out rows.

    Aliased columns are coalesced. Deduplication keeps the record with the most helpful votes for
    each review, breaking ties by latest arrival according to ``arrival_cols``.
    """
    derived_cols = ("review_year", "event_ts", "verified_flag")
    source_cols = [name for name in NORMALIZED_COLUMNS if name not in derived_cols]
    order_cols = ["helpful_vote", *arrival_cols]
    reviews_df = _coalesce_aliases(merged_df).select(
        *dict.fromkeys([*REVIEW_KEY_COLUMNS, *order_cols, *source_cols])
    )
    # Sources may not provide row IDs, so a content hash breaks ties to keep reruns deterministic.
    deduped_df = deduplicate_by_key(
        reviews_df, REVIEW_KEY_COLUMNS, [*order_cols, F.xxhash64(*source_cols)]
    )
    return (
        _with_valid_time_and_rating(deduped_df)
        .withColumn("product_price", cleaning.parse_price("product_price"))
        .select("review_year", "event_ts", *source_cols)
    )


def normalize_silver(silver_df: DataFrame) -> DataFrame:
    """Coalesce each ``COLUMN_ALIASES`` pair and add ``verified_flag``. No rows are dropped."""
    flagged_df = _coalesce_aliases(silver_df).withColumn(
        "verified_flag", cleaning.verified_flag()
    )
    return flagged_df.select(*NORMALIZED_COLUMNS)


def normalized_query(silver_query: str) -> str:
    """Return the SQL equivalent of ``normalize_silver``, for use in a persistent view.

    ``silver_query`` must return rows with the Silver schema.
    """
    derived_exprs = {
        name: f"coalesce({name}, {alias})" for name, alias in COLUMN_ALIASES.items()
    }
    derived_exprs["verified_flag"] = (
        f"if(verified_purchase RLIKE r'{cleaning.VERIFIED_PATTERN}', 1, 0)"
    )
    select_list = ", ".join(
        f"{derived_exprs.get(name, name)} AS {name}" for name in NORMALIZED_COLUMNS
    )
    return f"SELECT {select_list} FROM ({silver_query})"


def rows_per_year(silver_df: DataFrame) -> DataFrame:
    """Count rows per stored ``review_year``, in ascending order with nulls first."""
    per_year_df = silver_df.groupBy("review_year").agg(
        F.count("*").alias("rows_per_year")
    )
    return per_year_df.orderBy("review_year")


def _coalesce_aliases(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.coalesce(name, alias)
            for name, alias in COLUMN_ALIASES.items()
            if alias in df.columns
        }
    )


def _deduplicate_and_join(
    deliveries: DataFrame, products: DataFrame, key: str
) -> DataFrame:
    """Deduplicate reviews and join them to products with a single shuffle of the review text.

    Duplicates of a review share the same year, product and salt bucket, so they are co-located in
    one output file's partition, and each product is replicated to the partitions that need it.
    Two cases are deduplicated up front: rows without a ``parent_asin``, whose variants may differ,
    and skewed (user, product, timestamp) groups that would fill a task on their own.
    """
    order_cols = ["helpful_vote", *get_arrival_columns(deliveries)]
    partitioner = YearFilePartitioner(deliveries, F.year(cleaning.event_date()))
    hot_keys = find_hot_keys(deliveries, key)

    def assign_file_ids(df: DataFrame) -> DataFrame:
        salted_df = assign_salt_buckets(
            df, key, hot_keys, F.xxhash64(*REVIEW_KEY_COLUMNS)
        )
        return partitioner.assign(salted_df, F.hash(key) + F.col(SALT_BUCKET)).drop(
            SALT_BUCKET
        )

    group_hash = F.hash("timestamp", "user_id", "parent_asin")
    is_missing_parent = ~cleaning.is_not_blank("parent_asin")
    pre_deduped_df = deduplicate_skewed_groups(
        deliveries, REVIEW_KEY_COLUMNS, order_cols, group_hash, also=is_missing_parent
    )
    deduped_df = deduplicate_by_key(
        partitioner.gather(assign_file_ids(pre_deduped_df)),
        [FILE_ID, key, *REVIEW_KEY_COLUMNS],
        order_cols,
    )
    if fits_broadcast(products):
        return deduped_df.join(F.broadcast(products), key, "left").drop(FILE_ID)
    file_products_df = (
        assign_file_ids(deliveries).select(FILE_ID, key).distinct().join(products, key)
    )
    return deduped_df.join(
        partitioner.gather(file_products_df).hint("merge"), [FILE_ID, key], "left"
    ).drop(FILE_ID)


def _with_valid_time_and_rating(reviews_df: DataFrame) -> DataFrame:
    return reviews_df.withColumns(
        {"event_ts": cleaning.event_time(), "rating": cleaning.valid_rating()}
    ).withColumn("review_year", F.year("event_ts"))
