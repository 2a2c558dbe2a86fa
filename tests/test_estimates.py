"""Tests for sketch accuracy against exact counts and for unbiased sampling."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from reviewlake.operators import sketches
from reviewlake.operators.sampling import stratified_sample
from reviewlake.queries import estimates
from reviewlake.queries.tables import read_scored_reviews
from tests.support import (
    collect_column,
    products,
    records,
    reviews,
    collect_sorted_tuples,
    without_broadcast,
)


@pytest.fixture(scope="module")
def many_reviews(spark):
    """Return reviews exceeding every sketch's capacity, with hot, blank and null keys and invalid timestamps."""
    return spark.range(0, 120_000, numPartitions=6).selectExpr(
        "if(id % 97 = 0, 0, 1575158400000 + pmod(hash(id, 1), 90) * 86400000L) AS timestamp",
        "CASE id % 50 WHEN 0 THEN ' ' WHEN 1 THEN NULL ELSE string(id % 70001) END AS user_id",
        """CASE WHEN id % 1000 < 330 THEN 'hot' WHEN id % 1000 < 341 THEN 'just heavy'
            WHEN id % 1000 < 345 THEN 'just light' WHEN id % 1000 < 360 THEN ''
            ELSE string(id) END AS parent_asin""",
        "if(id % 7 = 0, NULL, repeat('é', pmod(hash(id, 2), 300))) AS text",
        "int(pmod(hash(id, 3), 100000)) - 5 AS helpful_vote",
    )


@pytest.fixture(scope="module")
def dated(many_reviews):
    return [
        {**row, "time": datetime.fromtimestamp(row["timestamp"] / 1000, UTC)}
        for row in records(many_reviews.drop("text"))
        if row["timestamp"]
    ]


def test_distinct_count_estimates_are_within_five_percent(many_reviews, dated):
    rows_by_period = defaultdict(list)
    for row in dated:
        year, month = row["time"].year, row["time"].month
        for period in [
            ("month", year, month),
            ("year", year, None),
            ("all", None, None),
        ]:
            rows_by_period[period].append(row)

    estimated_counts = collect_sorted_tuples(
        sketches.estimate_distinct_counts(sketches.monthly_summaries(many_reviews))
    )

    assert {row[:3] for row in estimated_counts} == set(rows_by_period)
    for *period, total, approx_reviewers, approx_products in estimated_counts:
        rows = rows_by_period[tuple(period)]
        assert total == len(rows)
        assert approx_reviewers == approx(
            len({row["user_id"] for row in rows} - {" ", None}), rel=0.05
        )
        assert approx_products == approx(
            len({row["parent_asin"] for row in rows} - {""}), rel=0.05
        )


def test_month_with_only_blank_ids_has_zero_distinct_counts(spark):
    blank_ids_df = reviews(spark, {"timestamp": 1_600_000_000_000, "user_id": "  "})
    counts_df = sketches.estimate_distinct_counts(
        sketches.monthly_summaries(blank_ids_df)
    )

    assert (
        collect_sorted_tuples(
            counts_df, "total_reviews", "approx_reviewers", "approx_products"
        )
        == [(1, 0, 0)] * 3
    )


def test_finds_heavy_hitters_and_excludes_infrequent_products(many_reviews, dated):
    exact_counts = Counter(
        (row["time"].year, row["parent_asin"]) for row in dated if row["parent_asin"]
    )
    yearly_totals = Counter(row["time"].year for row in dated if row["parent_asin"])

    heavy_hitters = collect_sorted_tuples(
        sketches.find_heavy_hitter_products(many_reviews)
    )

    heavy_hitter_keys = {row[:2] for row in heavy_hitters}
    assert heavy_hitter_keys >= {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * yearly_totals[key[0]]
    }
    assert {parent_asin for _, parent_asin in heavy_hitter_keys} == {
        "hot",
        "just heavy",
    }
    for year, parent_asin, estimate, year_reviews in heavy_hitters:
        assert year_reviews == yearly_totals[year]
        assert estimate == approx(
            exact_counts[year, parent_asin], abs=0.001 * year_reviews
        )


def test_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, many_reviews
):
    products_df = products(
        spark, {"parent_asin": "hot", "main_category": "Audio", "price": " 5 "}
    )
    observed = defaultdict(list)
    for row in records(many_reviews):
        category = "Audio" if row["parent_asin"] == "hot" else None
        observed[category, "helpful_vote"].append(row["helpful_vote"])
        if row["text"] is not None:
            observed[category, "review_length"].append(len(row["text"]))
        if category:
            observed[category, "product_price"].append(5)

    estimated_quantiles = records(
        sketches.estimate_review_quantiles(many_reviews, products_df)
    )

    assert len(estimated_quantiles) == len(observed)
    for row in estimated_quantiles:
        values = np.array(observed[row["main_category"], row["measure"]])
        assert row["value_count"] == len(values)
        for name, fraction in sketches.QUANTILES.items():
            assert row[name] in values
            assert np.mean(values < row[name]) <= fraction + 0.005
            assert np.mean(values <= row[name]) >= fraction - 0.005


def test_audit_sample_draws_source_rows_from_every_stratum(spark, odd_dir):
    strata_columns = ["main_category", "final_sentiment"]
    columns = [
        *strata_columns,
        "review_id",
        "review_year",
        "rating",
        "ensemble_score",
        "review_text",
    ]
    population = Counter(
        collect_sorted_tuples(read_scored_reviews(spark, odd_dir), *columns)
    )
    stratum_sizes = Counter(row[:2] for row in population.elements())

    with without_broadcast(spark):
        sample = records(estimates.sentiment_audit_sample(spark, odd_dir))

    assert Counter(tuple(row[name] for name in columns) for row in sample) <= population
    assert Counter(tuple(row.values())[:4] for row in sample) == Counter(
        (*stratum, n, size)
        for stratum, size in stratum_sizes.items()
        for n in range(1, min(size, 20) + 1)
    )
    assert sum(row["sample_weight"] for row in sample) == approx(population.total())


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(500).selectExpr("id % 2 AS stratum", "id % 300 AS value")

    def collect_sample(source_df, seed):
        return collect_sorted_tuples(stratified_sample(source_df, ["stratum"], 5, seed))

    assert collect_sample(df, 1) == collect_sample(
        df.orderBy(F.desc("value")).repartition(7), 1
    )
    assert collect_sample(df, 1) != collect_sample(df, 2)


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    num_strata = 2000
    num_duplicates = 10
    num_unique = 20
    sample_size = 3
    df = spark.range(num_strata * (num_duplicates + num_unique)).selectExpr(
        f"id % {num_strata} AS stratum",
        f"greatest(id div {num_strata} - {num_duplicates - 1}, 0) AS value",
    )

    sample_df = stratified_sample(df, ["stratum"], sample_size, seed=1)

    duplicate_counts = collect_column(
        sample_df.groupBy("stratum").agg(F.expr("count_if(value = 0) AS n")), "n"
    )
    # Expect the mean and variance of the hypergeometric distribution.
    assert np.mean(duplicate_counts) == approx(1, abs=0.06)
    assert np.var(duplicate_counts) == approx(2 / 3 * 27 / 29, abs=0.06)
