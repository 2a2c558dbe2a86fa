"""Test that joins and rankings stay correct while spreading hot keys across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.operators import ranking
from reviewlake.operators.joins import find_hot_keys, lookup_join
from reviewlake.operators.merge import merge_reviews_metadata
from reviewlake.operators.silver import bronze_to_silver
from reviewlake.operators.sizing import repartition_small_input
from reviewlake.sources.parquet import conform_to_schema
from tests.support import (
    collect_column,
    get_physical_plan,
    products,
    settings,
    collect_sorted_tuples,
    without_broadcast,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 'hot' and a third are null."""
    key_expr = (
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id) END AS key"
    )
    return spark.range(0, 6000, numPartitions=40).selectExpr("id", key_expr)


@pytest.fixture
def lookup(spark):
    rows = [
        ("hot", "first"),
        ("hot", "second"),
        ("2", "cold"),
        (None, "keyless"),
        ("x", "unused"),
    ]
    return spark.createDataFrame(rows, "key string, value string")


@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_unsalted_join(spark, skewed, lookup, null_safe):
    join_condition = (
        skewed.key.eqNullSafe(lookup.key) if null_safe else skewed.key == lookup.key
    )
    expected = skewed.join(lookup, join_condition, "left").select(
        "id", skewed.key, "value"
    )

    with without_broadcast(spark):
        hot_keys = find_hot_keys(skewed, "key", rows_per_slice=100)
        joined = lookup_join(
            skewed, lookup, "key", hot_keys=hot_keys, null_safe=null_safe
        )
        assert collect_sorted_tuples(joined) == collect_sorted_tuples(expected)


@pytest.mark.parametrize("shape", ["distinct rows", "equal rows", "one partition"])
def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, lookup, shape):
    variants = {"equal rows": skewed.drop("id"), "one partition": skewed.coalesce(1)}
    skewed = variants.get(shape, skewed)
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with without_broadcast(spark), settings(spark, shuffle_conf):
        hot_keys = find_hot_keys(skewed, "key", rows_per_slice=50)
        joined = lookup_join(
            skewed, lookup.where("value != 'second'"), "key", hot_keys=hot_keys
        )
        partition_sizes = collect_column(
            joined.groupBy(F.spark_partition_id()).count(), "count"
        )

    assert sum(partition_sizes) == 6000
    assert max(partition_sizes) < 600


def test_merge_is_salted_when_duplicate_metadata_causes_fan_out(spark):
    reviews = spark.range(500).selectExpr(
        "id AS row_id", "string(id div 1000) AS parent_asin"
    )
    products = spark.range(1000).selectExpr(
        "id AS row_id", "string(id div 1000) AS parent_asin"
    )

    with without_broadcast(spark), settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        merged = merge_reviews_metadata(reviews, products)
        partition_sizes = collect_column(
            merged.groupBy(F.spark_partition_id()).count(), "count"
        )

    assert sum(partition_sizes) == 500 * 1000
    assert max(partition_sizes) < sum(partition_sizes) / 2


def get_shuffle_row_counts(plan, column):
    """Return the row count of each exchange in an executed plan that shuffles the given column."""
    children = plan.children()
    child_counts = [
        n
        for i in range(children.size())
        for n in get_shuffle_row_counts(children.apply(i), column)
    ]
    if plan.nodeName() == "Exchange" and f'"{column}"' in plan.schema().json():
        return [plan.metrics().apply("shuffleRecordsWritten").value(), *child_counts]
    return child_counts


def test_silver_shuffles_text_once_and_deduplicates_hot_review_before_shuffle(spark):
    bronze_df = spark.range(0, 90_000, numPartitions=6).selectExpr(
        "id AS row_id",
        "int(id) AS helpful_vote",
        "if(id % 3 = 0, 0, id) AS timestamp",
        "if(id % 3 = 2, string(id), 'hot') AS parent_asin",
        "string(if(id % 3 = 0, 0, id)) AS text",
    )
    with without_broadcast(spark), settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        products_df = products(spark, {"parent_asin": "hot"})
        silver_df = bronze_to_silver(
            conform_to_schema(bronze_df, schemas.BRONZE_REVIEWS), products_df
        )
        projected = silver_df.select(
            F.spark_partition_id().alias("task"), "text", "row_id"
        )
        result = projected.toArrow()

    assert len(result) == 60_001 and 89_997 in result["row_id"].to_pylist()
    assert sorted(
        get_shuffle_row_counts(projected._jdf.queryExecution().executedPlan(), "text")
    ) == [6, 60_001]
    assert max(result["task"].value_counts().field("counts").to_pylist()) < 30_000


def test_lookup_is_broadcast_only_when_known_to_be_small(spark):
    def get_join_plan(num_lookup_rows):
        lookup_df = spark.range(num_lookup_rows).withColumn("value", F.lit(1))
        return get_physical_plan(lookup_join(spark.range(10**9), lookup_df, "id"))

    assert "SortMergeJoin" not in get_join_plan(1000)
    assert "SortMergeJoin" in get_join_plan(10**8)


def test_deduplicate_by_key_uses_partial_aggregation(skewed):
    deduplicated = ranking.deduplicate_by_key(
        skewed, ["key"], ["id"], copies=F.count("*")
    )

    assert collect_sorted_tuples(deduplicated.where("copies > 1")) == [
        (5997, "hot", 2000),
        (5998, None, 2000),
    ]
    assert "partial_max_by" in get_physical_plan(deduplicated)


def test_top_n_per_group_applies_limit_before_shuffle(skewed):
    top_df = ranking.top_n_per_group(skewed, ["key"], [F.desc("id")], 2)

    assert collect_sorted_tuples(top_df.where("key = 'hot'"), "rk", "id") == [
        (1, 5997),
        (2, 5994),
    ]
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


@pytest.mark.parametrize("limit", [0, 7, ranking.SMALL_TOP_N_LIMIT + 1, 10**12])
def test_top_n_handles_any_limit(spark, limit):
    total = ranking.SMALL_TOP_N_LIMIT * 2
    top_df = ranking.top_n(
        spark.range(total).repartition(5), [F.desc("id")], limit, "n"
    )

    assert collect_sorted_tuples(top_df, "n", "id") == [
        (n, total - n) for n in range(1, min(limit, total) + 1)
    ]


def test_global_row_number_avoids_single_partition(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = ranking.with_global_row_number(
            spark.range(500).repartition(3), ["id"], "n"
        )

        assert collect_sorted_tuples(numbered) == [(n, n + 1) for n in range(500)]
        assert "SinglePartition" not in get_physical_plan(numbered)


def test_count_rank_matches_window_rank(spark):
    counts = spark.range(300).selectExpr(
        "id", "nullif(id % 3, 0) AS shelf", "1 + id % 7 AS n"
    )
    window = Window.partitionBy("shelf")
    expected = counts.withColumns(
        {
            "rank": F.rank().over(window.orderBy(F.desc("n"))),
            "total": F.sum("n").over(window),
        }
    )
    ranked = ranking.with_count_rank(counts, ["shelf"], "n", "rank", "total")

    assert collect_sorted_tuples(ranked) == collect_sorted_tuples(expected)


def test_only_small_input_is_repartitioned_to_use_all_cores(spark):
    assert "Exchange" in get_physical_plan(
        repartition_small_input(spark.range(10**6, numPartitions=1))
    )
    assert "Exchange" not in get_physical_plan(
        repartition_small_input(spark.range(5 * 10**6))
    )
    assert "Exchange" not in get_physical_plan(
        repartition_small_input(spark.range(10**12, numPartitions=1))
    )
