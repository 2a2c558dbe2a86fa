"""Check each stream against a plain Python result after restarts over shuffled batches."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from reviewlake import schemas
from reviewlake.plans import ingest
from reviewlake.plans.lake import LakePaths
from reviewlake.sources import storage
from reviewlake.streaming import alerts, reviews, trends
from reviewlake.streaming.runner import read_file_stream
from tests import odd_tables
from tests.support import (
    make_arrow_table,
    assert_same_records,
    collect_column,
    make_df,
    lines,
    millis,
    products,
    records,
    stopping_at,
    collect_sorted_tuples,
)

TIMESTAMPS = [
    "2019-12-30 23:00",
    "2019-12-31 10:00",
    "2020-01-01",
    "2020-01-02 05:00",
    "2021-07-04",
]
DATETIME_BY_MILLIS = {millis(ts): datetime.fromisoformat(ts) for ts in TIMESTAMPS}
SENTIMENT_BY_TEXT = {"good great": 1.0, "bad, BAD, good": -1 / 3, "plain": 0.0}
CATEGORY_BY_ASIN = {"A": "Audio", "B": "Bath"}


def generate_deliveries() -> list[dict]:
    rng = random.Random(3)
    return [
        {
            "row_id": row_id,
            "user_id": rng.choice(["u1", "u2", "u3", "u4", " ", None]),
            "parent_asin": rng.choice(["A", "A", "B", None]),
            "timestamp": rng.choice([*DATETIME_BY_MILLIS, 0]),
            "text": rng.choice([*SENTIMENT_BY_TEXT, None]),
            "rating": rng.choice([1.0, 2.0, 5.0, 0.0, None]),
            "helpful_vote": rng.choice([0, 1, 2, 9, None]),
        }
        for row_id in rng.sample(range(1000), 240)
    ]


DELIVERIES = generate_deliveries()


@pytest.fixture(
    params=[False, True], ids=["stop before a commit", "stop after a commit"]
)
def play(request, spark, tmp_path):
    """Run a job over four input files: interrupt it, resume it, then rerun with no new data."""

    def run_with_restarts(job, rows=DELIVERIES, schema=schemas.BRONZE_REVIEWS):
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()

        def land_and_run(*parts):
            for part in parts:
                pq.write_table(
                    make_arrow_table(schema, rows[part::4]),
                    landing_dir / f"{part}.parquet",
                )
            return job(
                read_file_stream(spark, str(landing_dir), schema, 1),
                str(tmp_path / "table"),
            )

        with stopping_at(storage, "publish_file", call=2, afterwards=request.param):
            land_and_run(0, 1, 2)
        land_and_run(3)
        return land_and_run().read()

    return run_with_restarts


@pytest.fixture
def catalogue(spark):
    product_rows = [
        {"parent_asin": asin, "main_category": category}
        for asin, category in CATEGORY_BY_ASIN.items()
    ]
    return products(
        spark, {"parent_asin": "A", "main_category": "Outdated"}, *product_rows, {}
    )


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def group_by_review(rows):
    key_columns = ("user_id", "parent_asin", "timestamp", "text")
    return group_rows(
        rows, lambda row: tuple(row[name] for name in key_columns)
    ).values()


def make_sort_key(*columns):
    return lambda row: [(row[name] is not None, row[name]) for name in columns]


def test_silver_stream(play, catalogue):
    result_df = play(
        lambda stream, path: reviews.maintain_silver(stream, catalogue, path)
    )

    expected = []
    for versions in group_by_review(DELIVERIES):
        best = max(versions, key=make_sort_key("helpful_vote", "row_id"))
        event_ts = DATETIME_BY_MILLIS.get(best["timestamp"])
        category = CATEGORY_BY_ASIN.get(best["parent_asin"])
        expected.append(
            (best["row_id"], len(versions), event_ts, best["rating"] or None, category)
        )
    columns = ("row_id", "deliveries", "event_ts", "rating", "main_category")
    assert collect_sorted_tuples(result_df, *columns) == sorted(expected)


def test_top_reviews_stream(play):
    result_df = play(
        lambda stream, path: reviews.maintain_top_reviews(stream, path, limit=5)
    )

    sort_key = make_sort_key("helpful_vote", "rating", "row_id")
    deduplicated = [
        max(versions, key=sort_key) for versions in group_by_review(DELIVERIES)
    ]
    rows_by_year = group_rows(
        deduplicated,
        lambda row: (
            DATETIME_BY_MILLIS[row["timestamp"]].year if row["timestamp"] else None
        ),
    )
    assert set(collect_sorted_tuples(result_df, "year", "rk", "row_id")) == {
        (year, rank, row["row_id"])
        for year, rows in rows_by_year.items()
        for rank, row in enumerate(
            sorted(rows, key=sort_key, reverse=True)[:5], start=1
        )
    }


def test_month_trend_stream(play):
    silver_rows = [
        {
            "review_year": row["helpful_vote"],
            "event_ts": DATETIME_BY_MILLIS.get(row["timestamp"]),
        }
        | {
            "overall": row["row_id"] / 200,
            "verified_purchase": "y" if row["text"] else None,
        }
        for row in DELIVERIES
    ]
    result_df = play(trends.maintain_month_trend, silver_rows, schemas.SILVER)

    rows_by_month = group_rows(
        silver_rows, lambda r: (r["review_year"], r["event_ts"] and r["event_ts"].month)
    )
    expected = [
        {
            "year": year,
            "month": month,
            "reviews_cnt": len(rows),
            "avg_rating": fmean(row["overall"] for row in rows),
            "pct_verified": fmean(row["verified_purchase"] == "y" for row in rows),
            "latest_event": month and max(row["event_ts"] for row in rows),
        }
        for (year, month), rows in rows_by_month.items()
    ]
    assert_same_records(records(result_df), expected)


def test_weekly_sentiment_stream(spark, play, catalogue):
    lookups = catalogue, make_df(spark, schemas.LEXICON, odd_tables.LEXICON)
    result_df = play(
        lambda stream, path: trends.maintain_weekly_sentiment(stream, *lookups, path)
    )

    weekly_scores = defaultdict(list)
    for row in DELIVERIES:
        if row["timestamp"] and row["text"]:
            day = DATETIME_BY_MILLIS[row["timestamp"]].date()
            week_start = day - timedelta(day.weekday())
            weekly_scores[week_start, CATEGORY_BY_ASIN.get(row["parent_asin"])].append(
                SENTIMENT_BY_TEXT[row["text"]]
            )
    expected = [
        {
            "week_start": week_start,
            "main_category": category,
            "total_reviews": len(scores),
            "positive_reviews": sum(score > 0 for score in scores),
            "negative_reviews": sum(score < 0 for score in scores),
            "avg_score": fmean(scores),
        }
        for (week_start, category), scores in weekly_scores.items()
    ]
    assert_same_records(records(result_df.drop("score_sum")), expected)


def test_burst_alert_stream(play):
    result_df = play(alerts.maintain_burst_alerts)

    events_by_window = defaultdict(list)
    for row in DELIVERIES:
        user, event_ts = (row["user_id"] or "").strip(), DATETIME_BY_MILLIS.get(
            row["timestamp"]
        )
        if user and event_ts and row["parent_asin"] and row["rating"] in (1, 2):
            for days_ago in (0, 1):
                events_by_window[
                    row["parent_asin"], event_ts.date() - timedelta(days_ago)
                ].append((event_ts, user))
    expected = [
        (*window, user_count, min(events)[0], max(events)[0])
        for window, events in events_by_window.items()
        if (user_count := len({user for _, user in events})) >= 3
    ]
    assert 0 < len(expected) < len(events_by_window)
    assert collect_sorted_tuples(result_df) == sorted(expected)


def test_ingest_stream_processes_each_line_exactly_once(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    lake = LakePaths(str(tmp_path / "lake"))

    def land_and_ingest(*days):
        for day in days:
            # The malformed JSON line is synthetic test data.
            lines_df = lines(spark, '{"rating": 5}', '{"rating": 5}', '{"cut', day=day)
            lines_df.coalesce(1).write.mode("append").parquet(landing_dir)
        reviews.ingest_stream(spark, landing_dir, lake.root, files_per_batch=1)

    with stopping_at(ingest, "write_table", call=4):
        land_and_ingest(3, 1)
    land_and_ingest(2)
    land_and_ingest()

    accepted_ids = collect_column(
        ingest.read_bronze(spark, lake, ingest.REVIEWS), "line_id"
    )
    quarantined_ids = collect_column(
        ingest.read_quarantine(spark, lake, ingest.REVIEWS), "line_id"
    )
    assert sorted(accepted_ids) == [1000, 1001, 2000, 2001, 3000, 3001]
    assert sorted(quarantined_ids) == [1002, 2002, 3002]


def test_ingest_stream_reads_files_with_old_modification_times(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    lake = LakePaths(str(tmp_path / "lake"))
    landing_dir.mkdir()
    for year in (2023, 2001):
        file_path = landing_dir / f"{year}.jsonl"
        file_path.write_text(f'{{"title": "{year} a"}}\n{{"title": "{year} b"}}\n')
        os.utime(file_path, (0, millis(f"{year}-06-01") / 1000))
        reviews.ingest_stream(
            spark, str(landing_dir), lake.root, landing_format="jsonl"
        )

    bronze_df = ingest.read_bronze(spark, lake, ingest.REVIEWS)
    assert collect_sorted_tuples(bronze_df, "landed_at", "line_id", "title") == [
        (datetime(year, 6, 1), line_id, f"{year} {letter}")
        for year in (2001, 2023)
        for line_id, letter in [(1, "a"), (2, "b")]
    ]
