"""Boundary-value tests for cleaning rules, labels and measures."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from reviewlake.functions import cleaning, labels, text
from reviewlake.functions import json_values as json
from reviewlake.functions.measures import percentage
from tests.support import collect_column, millis, reviews


def evaluate(spark, expression, values, sql_type="string") -> dict:
    """Evaluate the expression on column ``x`` and map each input value to its result."""
    df = spark.createDataFrame([(value,) for value in values], f"x {sql_type}")
    return dict(zip(values, collect_column(df.select(expression.alias("y")), "y")))


def test_verified_flag(spark):
    expected = dict.fromkeys(
        ["True", " YES ", "t", "y", "1", "2", "-1", "+007", "9" * 40], 1
    )
    expected |= dict.fromkeys(
        ["false", "0", "-00", "1.0", "no", "\ttrue", "y\n", "٣", "", None], 0
    )

    assert evaluate(spark, cleaning.verified_flag("x"), expected) == expected


def test_parse_price(spark):
    expected = {"19.99": 19.99, " 5 ": 5.0, "0.00": 0.0, "007": 7.0}
    expected |= dict.fromkeys(
        ["$5", "-1.00", "1,299", "NaN", "1e3", "5.", ".5", "5\n", "", None]
    )

    assert evaluate(spark, cleaning.parse_price("x"), expected) == expected


def test_is_not_blank_trims_only_spaces(spark):
    expected = {
        None: False,
        "": False,
        "   ": False,
        "\t": True,
        "\xa0": True,
        " a ": True,
    }

    assert evaluate(spark, cleaning.is_not_blank("x"), expected) == expected


def test_event_time_is_utc_and_within_valid_year_range(spark):
    valid = ["1996-01-01", "2020-03-08 02:30:00.001", "2099-12-31 23:59:59.999"]
    invalid = [
        millis("1996-01-01") - 1,
        millis("2100-01-01"),
        0,
        2**63 - 1,
        -(2**63),
        None,
    ]
    expected_times = {
        millis(t): datetime.fromisoformat(t) for t in valid
    } | dict.fromkeys(invalid)
    expected_dates = {
        millis(t): date.fromisoformat(t[:10]) for t in valid
    } | dict.fromkeys(invalid)

    assert (
        evaluate(spark, cleaning.event_time("x"), expected_times, "bigint")
        == expected_times
    )
    assert (
        evaluate(spark, cleaning.event_date("x"), expected_dates, "bigint")
        == expected_dates
    )


def test_nan_is_not_a_valid_rating(spark):
    ratings = evaluate(
        spark, cleaning.valid_rating("x"), [float("nan"), 0.99, 1.0, 5.0], "double"
    )

    assert list(ratings.values()) == [None, None, 1.0, 5.0]


def test_review_id_avoids_concatenation_collisions(spark):
    distinct_reviews = [
        {"user_id": "ab", "parent_asin": "c"},
        {"user_id": "a", "parent_asin": "bc"},
        {"user_id": "a:1:b"},
        {"user_id": "a", "parent_asin": "b"},
        {"user_id": "a", "text": "b"},
        {"user_id": ""},
        {"user_id": "-1"},
        {},
    ]
    duplicate_review = {**distinct_reviews[0], "helpful_vote": 9, "title": "Edited"}
    ids = collect_column(
        reviews(spark, *distinct_reviews, duplicate_review).select(
            cleaning.review_id().alias("id")
        ),
        "id",
    )

    assert len(set(ids)) == len(distinct_reviews)
    assert ids[0] == ids[-1]


@pytest.mark.parametrize(
    ("scale", "expected"),
    [
        (
            labels.price_band,
            {
                None: "Unknown",
                9.99: "<$10",
                10.0: "$10–24.99",
                25.0: "$25–49.99",
                50.0: "$50–99.99",
                100.0: ">= $100",
            },
        ),
        (
            labels.price_category,
            {
                50.0: "Budget (≤$50)",
                50.01: "Mid-Range ($51-$200)",
                200.0: "Mid-Range ($51-$200)",
                500.0: "Premium ($201-$500)",
                500.01: "Luxury (>$500)",
                None: "Luxury (>$500)",
            },
        ),
        (
            labels.performance_category,
            {
                4.5: "Excellent (≥4.5)",
                4.49: "Good (4.0-4.4)",
                4.0: "Good (4.0-4.4)",
                3.0: "Average (3.0-3.9)",
                2.99: "Poor (<3.0)",
                None: "Poor (<3.0)",
            },
        ),
        (
            labels.volume_category,
            {
                9.0: "Very Low Volume (<10)",
                10.0: "Low Volume (10-99)",
                99.0: "Low Volume (10-99)",
                100.0: "Medium Volume (100-999)",
                999.0: "Medium Volume (100-999)",
                1000.0: "High Volume (≥1000)",
            },
        ),
        (
            labels.intensity_category,
            {
                0.6: "Strong",
                0.59: "Moderate",
                0.3: "Moderate",
                0.29: "Mild",
                None: "Mild",
            },
        ),
        (
            labels.sentiment_label,
            {
                0.05: "positive",
                0.049: "neutral",
                -0.049: "neutral",
                -0.05: "negative",
                None: None,
            },
        ),
        (
            labels.star_class,
            {
                0.5: None,
                2.0: "negative",
                2.5: "neutral",
                4.0: "positive",
                5.5: None,
                None: None,
            },
        ),
        (
            labels.time_period,
            {
                2019.0: "Historical (1996-2019)",
                2024.0: "Recent (2020-2023)",
                None: None,
            },
        ),
        (
            labels.covid_period,
            {
                2019.0: "Pre-COVID",
                2020.0: "During-COVID",
                2021.0: "During-COVID",
                2022.0: "Post-COVID",
            },
        ),
        (
            labels.season,
            {
                12.0: "Winter",
                2.0: "Winter",
                3.0: "Spring",
                8.0: "Summer",
                9.0: "Fall",
                None: None,
            },
        ),
    ],
)
def test_labels(spark, scale, expected):
    assert evaluate(spark, scale("x"), expected, "double") == expected


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        (201, 20_000, 1.01),
        (-1, 32, -3.13),
        (2, 3, 66.67),
        (-1, 10**12, 0.0),
        (0, 0, None),
    ],
)
def test_percentage_rounds_half_away_from_zero(spark, part, whole, expected):
    result = spark.sql(f"SELECT {percentage(f'{part}L', f'{whole}L')}").first()[0]

    assert repr(result) == repr(expected)


def test_text_is_tokenized_before_lowercasing(spark):
    expected = {
        "DON'T buy2get ÉTÉ": ["don't", "buy", "get", "été"],
        "isn’t": ["isn", "t"],
        "İYİ": ["İYİ".lower()],
        "42!": [],
        None: None,
    }

    assert evaluate(spark, text.tokens("x"), expected) == expected


def test_build_bigrams(spark):
    expected = {"a. B, c": ["a b", "b c"], "a": [], "": [], None: None}

    assert evaluate(spark, text.build_bigrams(text.tokens("x")), expected) == expected


def test_extract_scalar_text_preserves_original_formatting(spark):
    json.allow_duplicate_keys(spark)
    # The malformed JSON documents are synthetic test data.
    expected = {
        '{"brand": "Caf\\u00e9"}': "Café",
        '{"brand": ""}': "",
        '{"brand": "{}"}': "{}",
        '{"brand": 1.50}': "1.50",
        '{"x": {"brand": 1}, "brand" : -2E3}': "-2E3",
        '{"brand": false}': "false",
        '{"a": 1, "a": 2, "brand": "B"}': "B",
        **dict.fromkeys(
            ['{"Brand": "A"}', '{"brand": null}', '{"brand": {}}', '{"brand": []}']
        ),
        **dict.fromkeys(
            ['{"brand": 01}', '{"brand": "A"', "{'brand': 'A'}", "junk", "", None]
        ),
    }

    assert (
        evaluate(spark, json.extract_scalar_text(F.col("x"), "brand"), expected)
        == expected
    )
