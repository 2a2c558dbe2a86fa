"""Test the built-in queries on small inputs against hand-calculated results."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pytest import approx

from reviewlake.queries import discover_queries
from tests.odd_tables import write_tables
from tests.support import millis, collect_sorted_tuples


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: discover_queries()[name](
        spark, write_tables(tmp_path, tables)
    )


def rows(columns, *values, **defaults):
    """Build row dicts from space-separated ``columns`` and value tuples, plus shared ``defaults``."""
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in values]


def test_dashboard_rollup(run):
    scored_rows = rows(
        "review_year brand asin_unified reviewer_id rating final_sentiment",
        (2020, "X", "a", "u", 5.0, "positive"),
        (2020, None, "a", "v", 1.0, None),
        (2021, "X", "", "u", 4.5, "negative"),
        (None, "Y", "b", "w", 1.0, "positive"),
    )

    assert collect_sorted_tuples(
        run("dashboard_rollup", scored_reviews=scored_rows).where("depth != 2")
    ) == [
        (0, None, None, None, 3, 2, 2, 1, 3.5, None, 33.33, 33.33),
        (1, 2020, None, None, 2, 1, 2, 1, 3.0, None, 50.0, 0.0),
        (1, 2021, None, None, 1, 1, 1, 1, 4.5, None, 0.0, 100.0),
        (3, 2020, None, None, 1, 1, 1, 0, 1.0, None, 0.0, -100.0),
        (3, 2020, None, "X", 1, 1, 1, 1, 5.0, None, 100.0, 100.0),
        (3, 2021, None, "X", 1, 1, 1, 1, 4.5, None, 0.0, 100.0),
    ]


def test_rolling_category_trend(run):
    scored_rows = rows(
        "review_year review_month reviewer_id rating",
        (2020, 1, "u", 5.0),
        (2020, 12, "u", 1.0),
        (2021, 1, "v", 2.0),
        (2021, 13, "w", 2.0),
    )

    assert collect_sorted_tuples(
        run("rolling_category_trend", scored_reviews=scored_rows)
    ) == [
        (None, 2020, 1, 1, 0, 1, 1, 5.0, 100.0),
        *((None, 2020, month, 0, 0, 1, 1, 5.0, 100.0) for month in range(2, 12)),
        (None, 2020, 12, 1, 0, 2, 1, 3.0, 0.0),
        (None, 2021, 1, 1, 1, 2, 2, 1.5, -100.0),
    ]


def test_brand_share_growth(run):
    year_brand_pairs = [
        (2018, "Y"),
        (2019, "X"),
        *[(2020, "X"), (2020, "Y")] * 2,
        (2020, "Z"),
        (2020, None),
    ]

    assert collect_sorted_tuples(
        run(
            "brand_share_growth",
            scored_reviews=rows("review_year brand", *year_brand_pairs),
        )
    ) == [
        (None, 2018, "Y", 1, 1.0, 1, 0, None),
        (None, 2019, "X", 1, 1.0, 1, 0, None),
        (None, 2020, "X", 2, 0.4, 1, 1, 2.0),
        (None, 2020, "Y", 2, 0.4, 1, 0, None),
        (None, 2020, "Z", 1, 0.2, 3, 0, None),
    ]


def test_seasonal_effects(run):
    scored_rows = rows(
        "review_year season is_weekend rating ensemble_score",
        *[(2020, "Fall", True, 5.0, 0.5)] * 3,
        (2020, "Fall", False, 1.0, None),
        (None, "Winter", False, 1.0, 0.0),
    )

    assert collect_sorted_tuples(
        run("seasonal_effects", scored_reviews=scored_rows)
    ) == [
        (None, "is_holiday_season", None, 4, 1.0, 4.0, 0.5, 50.0),
        (None, "is_weekend", "false", 1, 0.25, 1.0, None, -100.0),
        (None, "is_weekend", "true", 3, 0.75, 5.0, 0.5, 100.0),
        (None, "season", "Fall", 4, 1.0, 4.0, 0.5, 50.0),
    ]


def test_rating_sentiment_matrix(run):
    scored_rows = rows(
        "rating final_sentiment sentiment_confidence",
        (5.0, "positive", 0.5),
        (4.0, "positive", 0.25),
        (4.0, "negative", None),
        (2.5, "positive", 1.0),
        (10.0, "positive", 1.0),
        (1.0, "error", 1.0),
    )

    assert [
        row[1:]
        for row in collect_sorted_tuples(
            run("rating_sentiment_matrix", scored_reviews=scored_rows)
        )
    ] == [
        ("negative", "negative", 0, None, 0.0, None, 0),
        ("negative", "neutral", 0, None, None, None, 0),
        ("negative", "positive", 0, None, 0.0, None, 0),
        ("neutral", "negative", 0, 0.0, 0.0, None, 0),
        ("neutral", "neutral", 0, 0.0, None, None, 0),
        ("neutral", "positive", 1, 1.0, 1 / 3, 1.0, 0),
        ("positive", "negative", 1, 1 / 3, 1.0, None, 0),
        ("positive", "neutral", 0, 0.0, None, None, 0),
        ("positive", "positive", 2, 2 / 3, 2 / 3, 0.375, 1),
    ]


def test_score_correlations(run):
    scored_rows = rows(
        "rating word_count product_price",
        (1.0, 10, 8.0),
        (2.0, 30, 6.0),
        (3.0, 20, None),
        vader_compound=0.1,
    )
    result_df = run("score_correlations", scored_reviews=scored_rows)

    assert result_df.count() == 21
    assert collect_sorted_tuples(
        result_df.where("pair_count > 0").drop("main_category")
    ) == [
        ("product_price", "rating", 2, approx(-1)),
        ("product_price", "vader_compound", 2, None),
        ("product_price", "word_count", 2, approx(-1)),
        ("rating", "vader_compound", 3, None),
        ("rating", "word_count", 3, approx(0.5)),
        ("vader_compound", "word_count", 3, None),
    ]


def test_product_lifetime_scorecard(run):
    first_date = date(2019, 1, 2)
    last_date = date(2021, 3, 4)
    scored_rows = rows(
        "asin_unified reviewer_id review_date rating",
        *[
            ("A", "u", last_date, 5.0),
            ("B", None, None, None),
            (" ", "u", last_date, 5.0),
        ]
        * 2,
        *[
            ("A", "v", first_date, 4.0),
            ("A", None, None, 2.0),
            ("C", "u", first_date, 3.0),
        ],
        *[("B", None, None, None)] * 2,
    )

    assert collect_sorted_tuples(
        run("product_lifetime_scorecard", scored_reviews=scored_rows)
    ) == [
        ("A", 4, 2, first_date, last_date, 4.0, 4.5, None, 50.0, "Good (4.0-4.4)", 1),
        ("B", 4, 0, None, None, None, None, None, 0.0, "Poor (<3.0)", 1),
        (
            "C",
            1,
            1,
            first_date,
            first_date,
            3.0,
            3.0,
            None,
            0.0,
            "Average (3.0-3.9)",
            3,
        ),
    ]


def test_verified_rating_gap(run):
    silver_rows = rows(
        "parent_asin verified_purchase rating overall",
        *[("A", " YES ", 5.0, 1.0), ("A", "2", None, 3.0), ("A", None, 1.0, None)],
        *[("A", "0", 2.0, None), ("A", "y", 0.0, 5.0), ("B", "y", 2.0, None)],
        *[("B", "1.0", 3.0, None), ("C", "y", 5.0, None)],
    )

    assert collect_sorted_tuples(
        run("verified_rating_gap", beauty_reviews=silver_rows)
    ) == [
        ("A", 2, 2, 4.0, 1.5, 2.5, approx(2.5 / math.sqrt(2 / 2 + 0.5 / 2))),
        ("B", 1, 1, 2.0, 3.0, -1.0, None),
    ]


def test_product_rating_drops(run):
    ratings_by_date = {
        "2019-01-01": [5.0] * 4,
        "2019-06-30": [3.0] * 6,
        "2020-01-01": [2.0, 3, 3, 3, 3],
    }
    ratings_by_date["2020-04-01"] = [1.0, 1, 1, 1, 0]
    timestamped_ratings = [
        (millis(day), rating)
        for day, ratings in ratings_by_date.items()
        for rating in ratings
    ]
    raw_rows = rows("timestamp rating", *timestamped_ratings, parent_asin="A")

    assert collect_sorted_tuples(run("product_rating_drops", raw_reviews=raw_rows)) == [
        ("A", 2020, 1, 5, 2.8, 10, 3.8)
    ]


def test_top_reviews_per_product(run):
    raw_rows = rows(
        "text helpful_vote rating",
        *[
            ("a", 2, 5.0),
            ("b", 2, 4.0),
            ("c", None, 5.0),
            ("d", -1, 5.0),
            ("e", 9, 3.0),
        ],
        *[("f", 8, 1.0), ("f", 7, 5.0)],
        parent_asin="A",
    )

    assert collect_sorted_tuples(
        run("top_reviews_per_product", raw_reviews=raw_rows), "side", "rk", "row_id"
    ) == [
        ("negative", 1, 6),
        ("positive", 1, 2),
        ("positive", 2, 1),
        ("positive", 3, 4),
    ]


def test_complaint_phrases(run):
    raw_rows = rows(
        "rating text",
        *[(1.0, "It BROKE. It broke fast")] * 3,
        *[(2.0, "fell apart")] * 2,
        *[(3.0, "fell apart"), (5.0, "it broke records")],
    )

    assert collect_sorted_tuples(run("complaint_phrases", raw_reviews=raw_rows)) == [
        (None, 1, "broke fast", 3, 0, 3.0),
        (None, 2, "broke it", 3, 0, 3.0),
        (None, 3, "it broke", 3, 1, 1.5),
    ]


def test_learned_lexicon(run):
    rated_texts = [
        *[(5.0, "Good good box")] * 9,
        (1.0, "not good"),
        (2.0, "box"),
        (3.0, "box"),
    ]
    tables = {
        "raw_reviews": rows("rating text", *rated_texts, (1.0, None), (4.0, "good")),
        "lexicon": rows("word valence", ("good", 2.0)),
    }

    assert collect_sorted_tuples(run("learned_lexicon", **tables)) == [
        ("box", 9, 1, approx(math.log((10 / 12) / (2 / 4))), None, False),
        ("good", 10, 1, approx(math.log((11 / 12) / (2 / 4))), 2.0, True),
    ]


def test_review_volume_forecast(run):
    # Monthly volume grows by one review year over year, with a seasonal increase of two in December.
    months = [(year, month) for year in range(2018, 2023) for month in range(1, 13)]
    review_dates = [
        f"{y}-{m:02d}-15" for y, m in months for _ in range(y - 2018 + 2 * (m == 12))
    ]
    raw_rows = [
        {"timestamp": millis(day)}
        for day in [*review_dates, "2017-12-31", "2023-02-01"]
    ]

    assert collect_sorted_tuples(
        run("review_volume_forecast", raw_reviews=raw_rows)
    ) == [
        (None, month, 7.0 if month == 12 else 5.0, int(month == 2))
        for month in range(1, 13)
    ]


def test_merge_audit(run):
    tables = {
        "raw_reviews": [
            {"parent_asin": asin} for asin in (None, "a", "A", "A", "", "B")
        ],
        "raw_products": [{"parent_asin": asin} for asin in (None, None, "", *"AAABC")],
    }

    assert collect_sorted_tuples(run("merge_audit", **tables)) == [
        (6, 8, 1, 1, 2, 2, 10, 1, 1)
    ]


def test_product_attribute_profile(run):
    # The single-quoted details value is intentionally malformed JSON.
    raw_rows = rows(
        "parent_asin details",
        ("A", '{"gone": 1}'),
        ("A", '{"brand": "é", "Brand": 3, "size": null}'),
        ("B", '{"brand": "\\u00e9"}'),
        ("C", "{'brand': 'x'}"),
        ("D", None),
        (" ", '{"brand": "y"}'),
    )

    assert collect_sorted_tuples(
        run("product_attribute_profile", raw_products=raw_rows)
    ) == [
        (None, "Brand", 1, 0.25, 0, 0),
        (None, "brand", 2, 0.5, 2, 1),
    ]


def test_category_year_unified(run):
    silver_rows = rows(
        "review_year main_category rating",
        *[
            (2020, "Hair", 5.0),
            (2021, "Hair", 4.0),
            (2020, " HAIR", 2.0),
            (2022, "hair ", 1.0),
        ],
        (2020, None, 3.0),
    )

    assert collect_sorted_tuples(
        run("category_year_unified", beauty_reviews=silver_rows).drop("pct_verified")
    ) == [
        (2020, None, 1, 3.0),
        (2020, "Hair", 2, 3.5),
        (2021, "Hair", 1, 4.0),
        (2022, "Hair", 1, 1.0),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "top_executive",
        "top_products",
        "top_sentiment",
        "top_intensity",
        "top_time_trends",
    ],
)
def test_top_n_queries_sort_by_volume_then_keys_with_nulls_first(run, name):
    labels = [*"jihgfedcbaB", None, "z", "z"]
    scored_rows = [
        {
            "review_year": 2020,
            "asin_unified": "A",
            "main_category": label,
            "brand": label,
        }
        for label in labels
    ]
    if name == "top_intensity":
        scored_rows[-1]["final_sentiment"] = "neutral"
    label_column = "brand" if name == "top_products" else "main_category"

    expected = list(enumerate(["z", None, *"Babcdefg"], start=1))
    assert (
        collect_sorted_tuples(run(name, scored_reviews=scored_rows), "rk", label_column)
        == expected
    )


def test_latest_reviews_sort_by_year_then_remaining_columns(run):
    sorted_rows = [
        (2021, None, 5.0),
        (2021, "a", None),
        (2021, "a", 1.0),
        (2021, "b", 1.0),
    ]
    sorted_rows += [(2020, "A", 1.0), (2020, "a", 1.0), (None, "0", 1.0)]
    columns = "review_year review_id rating"
    result_df = run("latest_reviews", scored_reviews=rows(columns, *sorted_rows[::-1]))

    assert [
        row[1:] for row in collect_sorted_tuples(result_df, "rk", *columns.split())
    ] == sorted_rows[:5]
