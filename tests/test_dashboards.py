"""Tests for the dashboards and their views, using a table small enough to verify by hand."""

from __future__ import annotations

import pytest
from pytest import approx

from reviewlake import schemas
from reviewlake.operators import comparisons, dashboards
from reviewlake.plans.dashboards import GOLD_VIEW, dashboards_report, publish_dashboards
from reviewlake.sources.parquet import read_gold, write_by_year
from tests.support import (
    assert_same_records,
    make_df,
    get_physical_plan,
    records,
    collect_sorted_tuples,
)

COLUMNS = (
    "review_year",
    "review_month",
    "asin_unified",
    "rating",
    "ensemble_score",
    "final_sentiment",
    "product_price",
)
REVIEWS = [
    (2019, 12, "A", 5.0, 0.8, "positive", 50.0),
    (2019, 12, "A", 4.0, 0.6, "positive", 50.0),
    (2019, 12, "B", None, 0.0, "neutral", None),
    (2019, 6, "B", 1.0, -0.7, "negative", None),
    (2020, 3, "A", 2.0, -0.3, "negative", 50.0),
    (2022, 7, "", 3.0, None, None, 500.01),
    (None, None, "A", 5.0, 0.9, "positive", 50.0),
]


@pytest.fixture
def gold(spark):
    return make_df(
        spark, schemas.GOLD, [dict(zip(COLUMNS, review)) for review in REVIEWS]
    )


def test_product_performance_assigns_nulls_to_last_category(gold):
    result_df = dashboards.product_performance(gold)
    columns = (
        "asin_unified",
        "performance_category",
        "price_category",
        "price_performance_ratio",
    )

    assert result_df.count() == 4
    assert collect_sorted_tuples(result_df.where("review_month = 12"), *columns) == [
        ("A", "Excellent (≥4.5)", "Budget (≤$50)", 0.09),
        ("B", "Poor (<3.0)", "Luxury (>$500)", None),
    ]


def test_sentiment_std_dev_requires_two_scores(gold):
    std_devs = collect_sorted_tuples(
        dashboards.sentiment_analysis(gold), "total_reviews", "sentiment_std_dev"
    )

    assert std_devs == [(1, None)] * 4 + [(2, approx(0.141421, abs=1e-6))]


def test_intensity_counts_dashboard_rows_unless_weighted(gold):
    strong_filter = "review_month = 12 AND intensity_category = 'Strong'"
    columns = ("total_reviews", "total_positive", "overall_positive_percentage")

    assert collect_sorted_tuples(
        dashboards.sentiment_intensity(gold).where(strong_filter), *columns
    ) == [(1, 2, 100.0)]
    assert collect_sorted_tuples(
        comparisons.review_intensity(gold).where(strong_filter), *columns
    ) == [(2, 2, 100.0)]


def test_denominators_include_unrated_reviews(gold):
    december_df = dashboards.time_trends(gold).where("review_month = 12")
    columns = (
        "total_reviews",
        "unique_products",
        "avg_rating",
        "positive_percentage",
        "nps_score",
    )

    assert collect_sorted_tuples(december_df, *columns) == [(3, 2, 4.5, 66.67, 66.67)]


def test_period_dashboards_use_mean_of_means_unless_weighted(gold):
    columns = ("total_reviews", "avg_rating", "positive_percentage")
    historical_df = dashboards.historical_recent(gold).where(
        "time_period LIKE 'Historical%'"
    )
    pre_covid_df = dashboards.covid_impact(gold).where("covid_period = 'Pre-COVID'")
    weighted_df = comparisons.period_comparison(gold).where("period = 'Pre-COVID'")

    assert collect_sorted_tuples(historical_df, *columns, "avg_nps_score") == [
        (2, 2.75, 50.0, approx(-16.665))
    ]
    assert collect_sorted_tuples(pre_covid_df, *columns) == [(2, 2.75, 50.0)]
    assert collect_sorted_tuples(weighted_df, *columns, "nps_score") == [
        (4, approx(10 / 3), 50.0, 25.0)
    ]


def test_executive_dashboard_avoids_expand_and_prunes_review_text(
    spark, gold, tmp_path
):
    gold.write.parquet(str(tmp_path / "gold"))
    plan = get_physical_plan(
        dashboards.executive_dashboard(read_gold(spark, str(tmp_path / "gold")))
    )

    assert "Expand" not in plan
    assert "review_text" not in plan
    assert "PushedFilters: [IsNotNull(review_year)]" in plan


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_published_views_match_dashboards_in_new_session(
    spark, gold, tmp_path, file_format
):
    gold.write.save(str(tmp_path / "gold"), file_format)
    for _ in range(2):
        publish_dashboards(spark, str(tmp_path / "gold"), file_format, "serving")

    client_session = spark.newSession()
    assert dict(client_session.table(f"serving.{GOLD_VIEW}").dtypes) == schemas.GOLD
    for dashboard in dashboards.DASHBOARDS:
        view_df = client_session.table(f"serving.{dashboard.view}")
        assert_same_records(records(view_df), records(dashboard(gold)))


def test_views_reflect_rebuilt_gold_table_without_republishing(spark, gold, tmp_path):
    write_by_year(gold, str(tmp_path))
    publish_dashboards(spark, str(tmp_path))
    write_by_year(gold.where("review_year = 2020"), str(tmp_path))

    assert set(
        collect_sorted_tuples(dashboards_report(spark), "row_count", "reviews_total")
    ) == {(1, 1)}
