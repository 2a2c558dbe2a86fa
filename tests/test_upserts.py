"""Test table upserts for order independence, idempotency and recovery from interruptions."""

from __future__ import annotations

import json
import random
from base64 import b64encode

import pytest
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.operators.gold import Lineage, silver_to_gold
from reviewlake.operators.lexicon import starter_lexicon
from reviewlake.operators.silver import bronze_to_silver
from reviewlake.plans import layers, upkeep, upserts
from reviewlake.plans.dashboards import publish_dashboards
from reviewlake.plans.lake import register_tables
from reviewlake.queries import maintenance
from reviewlake.sources import storage
from reviewlake.sources.scratch import materialize
from reviewlake.sources.snapshots import MergeRule, SnapshotTable
from tests.support import (
    assert_matches_sql,
    make_df,
    lines,
    millis,
    get_physical_plan,
    products,
    reviews,
    settings,
    get_shuffle_write_bytes,
    stopping_at,
    collect_sorted_tuples,
    without_broadcast,
)

OLD_REVIEW = {
    "user_id": "u1",
    "text": "old",
    "timestamp": millis("2015-03-01"),
    "rating": 2.0,
}
RESENT_REVIEW = {
    "user_id": "u2",
    "text": "resent",
    "timestamp": millis("2020-03-01"),
    "rating": 3.0,
}
NEW = {"user_id": "u3", "text": "new", "timestamp": millis("2023-12-01"), "rating": 5.0}


def make_landed_lines(spark, day, *records):
    return lines(spark, *map(json.dumps, records), day=day)


@pytest.mark.parametrize("days", [(1, 2), (2, 1, 2, 1)])
def test_review_upsert_is_order_independent_and_idempotent(spark, tmp_path, days):
    records_by_day = {
        1: [
            {**RESENT_REVIEW, "helpful_vote": 5},
            {**OLD_REVIEW, "helpful_vote": 0},
            {**NEW, "helpful_vote": 2},
        ],
        2: [{**RESENT_REVIEW, "helpful_vote": 5}, NEW],
    }
    initial_rows = [
        {**OLD_REVIEW, "helpful_vote": 1},
        {**RESENT_REVIEW, "helpful_vote": 5},
        RESENT_REVIEW,
    ]
    table = upserts.review_table(spark, str(tmp_path))
    upserts.initialize_reviews(table, reviews(spark, *initial_rows))
    for day in days:
        upserts.upsert_review_lines(
            table, make_landed_lines(spark, day, *records_by_day[day])
        )

    merged_df = table.read().withColumn("outcome", upserts.outcome())
    assert collect_sorted_tuples(merged_df, "text", "outcome", "row_id", "line_id") == [
        ("new", "inserted", None, 1002),
        ("old", "kept", 1, None),
        ("resent", "updated", 2, 2000),
    ]


def test_interrupted_upsert_preserves_data_and_can_be_retried(spark, tmp_path):
    def open_table():
        return upserts.review_table(spark, str(tmp_path))

    upserts.initialize_reviews(open_table(), reviews(spark, OLD_REVIEW, RESENT_REVIEW))
    with stopping_at(storage, "publish_file"):
        upserts.upsert_review_lines(
            open_table(), make_landed_lines(spark, 1, RESENT_REVIEW, NEW)
        )
    assert collect_sorted_tuples(open_table().read(), "text", "line_id") == [
        ("old", None),
        ("resent", None),
    ]

    assert upserts.upsert_review_lines(
        open_table(), make_landed_lines(spark, 1, RESENT_REVIEW, NEW)
    ) == [2020, 2023]
    assert open_table().read().count() == 3


@pytest.mark.parametrize(
    "broadcast_limit", ["-1", "2000"], ids=["many changes", "few changes"]
)
def test_upsert_results_match_with_and_without_broadcast(
    spark, tmp_path, broadcast_limit
):
    table = SnapshotTable(spark, str(tmp_path))
    table.commit(spark.range(5000).selectExpr("nullif(id, 0) AS key", "1L AS n"))
    changes_df = spark.createDataFrame(
        [(None, 1), (7, 1), (7, 1), (-1, 9)], "key bigint, n bigint"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        for _ in range(2):
            table.upsert(
                changes_df, MergeRule(["key"], totals={"n": "sum"}), batch_id=0
            )

        assert table.read().count() == 5001
        assert collect_sorted_tuples(table.read().where("n > 1")) == [
            (None, 2),
            (-1, 9),
            (7, 3),
        ]


def count_stored_rows(table):
    return upkeep.get_file_stats(table).first().stored_rows


def test_upsert_across_all_partitions_writes_only_changes_until_compaction(
    spark, tmp_path
):
    years = range(2000, 2024)
    initial_rows = [
        {"text": str(n), "timestamp": millis(f"{y}-06-01")}
        for y in years
        for n in range(40)
    ]
    changes_df = make_landed_lines(
        spark, 1, *({**review, "helpful_vote": 3} for review in initial_rows[::40])
    )
    table = upserts.review_table(spark, str(tmp_path))
    upserts.initialize_reviews(table, reviews(spark, *initial_rows))

    assert upserts.upsert_review_lines(table, changes_df) == list(years)
    assert count_stored_rows(table) == len(initial_rows) + len(years)
    merged_rows = collect_sorted_tuples(table.read())
    assert table.read().where("helpful_vote = 3 AND row_id % 40 = 1").count() == len(
        years
    )

    with stopping_at(storage, "publish_file"):
        table.compact()
    assert collect_sorted_tuples(SnapshotTable(spark, table.path).read()) == merged_rows
    assert len(upkeep.compact_table(spark, table.path)) == 3 * len(years)

    table.expire(retained_versions=1)
    assert collect_sorted_tuples(table.read()) == merged_rows
    table.refresh()
    table.expire()
    assert count_stored_rows(table) == len(initial_rows)
    upserts.upsert_review_lines(table, changes_df)
    assert collect_sorted_tuples(table.read()) == merged_rows


def test_expire_preserves_files_written_by_another_run(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).commit(spark.range(100))
    table = SnapshotTable(spark, str(tmp_path))
    for row_count in (10, 1):
        table.commit(spark.range(row_count))
    table.expire()

    assert (count_stored_rows(table), len(table.superseded())) == (101, 1)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_compaction_deduplicates_reviews_and_limits_file_count(request, spark, folder):
    folder = request.getfixturevalue(folder)
    report_df = maintenance.review_table_compaction(spark, folder)

    assert_matches_sql(
        report_df.drop("data_files"), maintenance.REVIEWS_PER_YEAR_SQL, folder
    )
    assert report_df.agg(F.max("data_files")).first()[0] <= 2


@pytest.mark.parametrize("days", [(1, 2), (2, 1, 2)])
def test_latest_product_record_replaces_entire_row(spark, tmp_path, days):
    records_by_day = {
        1: [{"parent_asin": "A", "title": "Early", "price": 2}, {"parent_asin": " "}],
        2: [{"parent_asin": "A", "price": 3}, {"parent_asin": "C", "title": "New"}],
    }
    table = SnapshotTable(spark, str(tmp_path))
    initial_rows = [
        {"parent_asin": asin, "title": "Old", "price": "1"} for asin in "AB"
    ]
    upserts.initialize_products(
        table, products(spark, {"parent_asin": "A", "price": "9"}, *initial_rows)
    )
    for day in days:
        upserts.upsert_product_lines(
            table, make_landed_lines(spark, day, *records_by_day[day])
        )

    assert collect_sorted_tuples(
        table.read(), "parent_asin", "title", "price", "loaded_price"
    ) == [
        ("A", None, "3", 1.0),
        ("B", "Old", "1", 1.0),
        ("C", "New", None, None),
    ]


def test_backfill_updates_only_unmatched_rows_and_is_idempotent(spark, tmp_path):
    unmatched_row = {
        "review_year": 2020,
        "asin_unified": "A",
        "match_type": "unmatched",
        "summary": "s",
    }
    matched_row = {**unmatched_row, "match_type": "asin", "brand": "Kept"}
    unknown_product_row = {**unmatched_row, "review_year": 2019, "asin_unified": "B"}
    product_lines_df = make_landed_lines(
        spark, 1, {"parent_asin": "A", "details": {"Brand": "Found"}}
    )
    table = upserts.gold_table(spark, str(tmp_path))
    upserts.initialize_gold(
        table,
        make_df(
            spark,
            schemas.GOLD,
            [unmatched_row, unmatched_row, matched_row, unknown_product_row],
        ),
    )

    with stopping_at(storage, "publish_file"):
        upserts.backfill_products(table, product_lines_df)
    assert upserts.backfill_products(table, product_lines_df) == [2020]
    assert upserts.backfill_products(table, product_lines_df) == []

    added_columns = [("repaired", "boolean"), ("row_key", "string")]
    assert table.read().dtypes == [*schemas.GOLD.items(), *added_columns]
    assert collect_sorted_tuples(
        table.read(), "match_type", "brand", "summary", "repaired"
    ) == [
        ("asin", "Kept", "s", False),
        ("parent_asin", "Found", "s", True),
        ("parent_asin", "Found", "s", True),
        ("unmatched", None, "s", False),
    ]


def test_published_views_expose_committed_backfill_to_other_sessions(spark, tmp_path):
    unmatched_row = {
        "review_year": 2020,
        "asin_unified": "A",
        "match_type": "unmatched",
    }
    product_lines_df = make_landed_lines(
        spark, 1, {"parent_asin": "A", "store": "Found"}
    )
    table = upserts.gold_table(spark, str(tmp_path / "gold 100%"))
    upserts.initialize_gold(
        table,
        make_df(
            spark, schemas.GOLD, [unmatched_row, unmatched_row, {"review_year": 2019}]
        ),
    )
    publish_dashboards(spark, table.path, database="served")
    register_tables(
        spark, "served", {"gold_copy": table.path, "gold_moved": table.path}
    )
    other_table = SnapshotTable(spark, str(tmp_path / "other"))
    other_table.commit(spark.range(1))
    other_table.serve("served", "gold_moved")
    table.serve(None, "gold_here")
    other_session = spark.newSession()

    def collect_dashboard_rows():
        return collect_sorted_tuples(
            other_session.table("served.v_executive_dashboard"),
            "brand",
            "total_reviews",
        )

    with stopping_at(storage, "publish_file"):
        upserts.backfill_products(table, product_lines_df)
    assert collect_dashboard_rows() == [(None, 1), (None, 2)]

    with stopping_at(storage, "publish_file", afterwards=True):
        upserts.backfill_products(table, product_lines_df)
    upserts.backfill_products(upserts.gold_table(spark, table.path), product_lines_df)
    assert collect_dashboard_rows() == [(None, 1), ("Found", 2)]
    assert other_session.table("served.gold_copy").where("repaired").count() == 2
    assert spark.table("gold_here").where("repaired").count() == 2
    assert other_session.table("served.gold_moved").columns == ["id"]


def test_gold_refresh_scores_only_changed_reviews_and_matches_full_rebuild(
    spark, tmp_path
):
    lexicon = starter_lexicon(spark)
    table = upserts.gold_table(spark, str(tmp_path))
    product_a_review = {**OLD_REVIEW, "text": "great buy", "parent_asin": "A"}

    def refresh(batch_id, review_rows, store):
        products_df = products(spark, {"parent_asin": "A", "store": store})
        silver_df = materialize(
            bronze_to_silver(reviews(spark, *review_rows), products_df), "silver"
        )
        return silver_df, upserts.refresh_gold(
            table, silver_df, lexicon, Lineage(batch_id)
        )

    refresh("first", [OLD_REVIEW, product_a_review, RESENT_REVIEW], "Old")
    silver_df, _ = refresh(
        "second",
        [
            OLD_REVIEW,
            product_a_review,
            RESENT_REVIEW,
            {**RESENT_REVIEW, "rating": 1.0},
            NEW,
        ],
        "New",
    )

    assert collect_sorted_tuples(
        table.read(), "review_text", "brand", "processing_batch_id"
    ) == [
        ("great buy", "New", "first"),
        ("new", None, "second"),
        ("old", None, "first"),
        ("resent", None, "second"),
    ]
    assert count_stored_rows(table) == 3 + 3
    lineage_columns = ("processing_batch_id", "processed_timestamp", "analysis_date")
    data_columns = [name for name in schemas.GOLD if name not in lineage_columns]
    rebuilt_df = silver_to_gold(silver_df, lexicon, Lineage("whole"))
    assert collect_sorted_tuples(table.read(), *data_columns) == collect_sorted_tuples(
        rebuilt_df, *data_columns
    )
    assert upserts.refresh_gold(table, silver_df, lexicon, Lineage("third")) == []


def test_mart_refresh_rewrites_only_affected_partitions_and_recovers_from_interruption(
    spark, tmp_path
):
    def open_mart():
        return upserts.MonthTrendMart(
            spark, str(tmp_path / "mart"), str(tmp_path / "reviews")
        )

    open_mart().build(reviews(spark, OLD_REVIEW, RESENT_REVIEW))
    unaffected_partition = open_mart().table.folders[2015]
    changes_df = make_landed_lines(
        spark, 1, {**RESENT_REVIEW, "rating": 4}, NEW, {"text": "undated"}
    )
    with stopping_at(storage, "publish_file", call=2):
        open_mart().refresh(changes_df)
    for _ in range(2):
        open_mart().refresh(changes_df)

    assert open_mart().table.folders[2015] == unaffected_partition
    assert collect_sorted_tuples(open_mart().table.read()) == [
        (None, None, 1, 1, None, 0.0, True),
        (2015, 3, 1, 0, 2.0, 0.0, False),
        (2020, 3, 1, 0, 4.0, 0.0, True),
        (2023, 12, 1, 1, 5.0, 0.0, True),
    ]


@pytest.fixture
def served_table(spark, tmp_path):
    """Return a single-row table exposed through the ``served_values`` SQL view."""
    table = SnapshotTable(spark, str(tmp_path / "values"))
    table.commit(spark.sql("SELECT 1 AS key, 'old' AS value"))
    table.serve(None, "served_values")
    return table


def test_replayed_batch_refreshes_stale_view_after_interruption(spark, served_table):
    upsert_args = spark.sql("SELECT 1 AS key, 'new' AS value"), MergeRule(["key"])
    with stopping_at(SnapshotTable, "_update_views"):
        served_table.upsert(*upsert_args, batch_id=0)
    SnapshotTable(spark, served_table.path).upsert(*upsert_args, batch_id=0)

    assert collect_sorted_tuples(spark.table("served_values")) == [(1, "new")]


def test_retried_compaction_points_views_at_current_files(spark, served_table):
    served_table.upsert(
        spark.sql("SELECT 1 AS key, 'new' AS value"), MergeRule(["key"])
    )
    with stopping_at(SnapshotTable, "_update_views"):
        upkeep.compact_table(spark, served_table.path)
    upkeep.compact_table(spark, served_table.path)
    served_table.refresh()
    served_table.expire()

    assert collect_sorted_tuples(spark.table("served_values")) == [(1, "new")]


@pytest.fixture
def bulky():
    """Return product A reviews and their total text bytes. Text is random to resist compression."""
    rng = random.Random(1)
    texts = [b64encode(rng.randbytes(3000)).decode() for _ in range(50)]
    return [{**OLD_REVIEW, "parent_asin": "A", "text": text} for text in texts], sum(
        map(len, texts)
    )


def test_text_is_shuffled_once_for_silver_and_not_for_product_updates(
    spark, tmp_path, bulky
):
    initial_rows, text_bytes = bulky
    table = upserts.gold_table(spark, str(tmp_path / "gold"))
    bronze_path = str(tmp_path / "bronze")
    reviews(spark, *initial_rows).write.parquet(bronze_path)

    for batch_id, store in [("first", "Old"), ("second", None)]:
        products_path = str(tmp_path / batch_id)
        products(spark, {"parent_asin": "A", "store": store}).write.parquet(
            products_path
        )
        bytes_before = get_shuffle_write_bytes(spark)
        with without_broadcast(spark):
            silver_df = layers.build_silver(
                spark, bronze_path, products_path, str(tmp_path / "silver")
            )
            upserts.refresh_gold(
                table, silver_df, starter_lexicon(spark), Lineage(batch_id)
            )
        assert get_shuffle_write_bytes(spark) - bytes_before < 1.5 * text_bytes

    current_rows = collect_sorted_tuples(
        table.read(), "review_text", "store", "processing_batch_id"
    )
    assert current_rows == sorted(
        (review["text"], None, "first") for review in initial_rows
    )
    file_stats_df = upkeep.get_file_stats(
        table, F.col("review_text").isNotNull().alias("has_text")
    )
    assert collect_sorted_tuples(file_stats_df, "has_text", "stored_rows") == [
        (False, 50),
        (True, 50),
    ]


def test_merge_on_read_without_broadcast_shuffles_once_and_preserves_unchanged_rows(
    spark, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path))
    table.commit(spark.sql("FROM VALUES (1, 1L), (1, 2L), (2, 3L) AS t(key, n)"))
    table.upsert(
        spark.sql("SELECT 2 AS key, 4L AS n"), MergeRule(["key"], totals={"n": "sum"})
    )

    with without_broadcast(spark):
        assert collect_sorted_tuples(table.read()) == [(1, 1), (1, 2), (2, 7)]
        assert get_physical_plan(table.read()).count("Exchange") == 1


def test_initial_load_and_compaction_each_shuffle_text_once(spark, tmp_path, bulky):
    initial_rows, text_bytes = bulky
    table = upserts.review_table(spark, str(tmp_path))
    with without_broadcast(spark):
        bytes_before = get_shuffle_write_bytes(spark)
        upserts.initialize_reviews(table, reviews(spark, *initial_rows))
        assert get_shuffle_write_bytes(spark) - bytes_before < 1.5 * text_bytes

        upserts.upsert_review_lines(
            table, make_landed_lines(spark, 1, {**initial_rows[0], "helpful_vote": 1})
        )
        merged_rows, bytes_before = collect_sorted_tuples(
            table.read()
        ), get_shuffle_write_bytes(spark)
        assert table.compact() == [2015]
        assert get_shuffle_write_bytes(spark) - bytes_before < 1.5 * text_bytes

    assert collect_sorted_tuples(table.read()) == merged_rows
