"""Tests for batch job input validation and recovery after an interrupted run.

All feed lines, including the malformed ones, are synthetic test data.
"""

from __future__ import annotations

import json
import os
from datetime import datetime
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from reviewlake import schemas
from reviewlake.operators.gold import Lineage
from reviewlake.operators.marts import MARTS, small_marts
from reviewlake.plans import dashboards, ingest, layers, marts, tracks
from reviewlake.plans.lake import LakePaths
from reviewlake.plans.merge_export import merge_to_csv
from reviewlake.sources.parquet import read_gold
from reviewlake.sources.snapshots import SnapshotTable
from tests.support import (
    make_arrow_table,
    assert_same_records,
    collect_column,
    make_df,
    lines,
    millis,
    get_physical_plan,
    products,
    records,
    reviews,
    stopping_at,
    collect_sorted_tuples,
)

REVIEW = {
    "user_id": "u1",
    "parent_asin": "A",
    "rating": 5,
    "text": "great",
    "timestamp": millis("2021-05-01"),
    "helpful_vote": 0,
}
PRODUCT = {"parent_asin": "A", "main_category": "Audio", "details": {"brand": "Acme"}}


def write_landing_file(directory, filename, *records) -> str:
    """Write records to a JSON Lines file and return its directory. Strings are written verbatim."""
    directory.mkdir(exist_ok=True)
    json_lines = [
        record if isinstance(record, str) else json.dumps(record) for record in records
    ]
    (directory / filename).write_text("".join(f"{line}\n" for line in json_lines))
    return str(directory)


@pytest.fixture
def feeds(tmp_path):
    return write_landing_file(
        tmp_path / "r", "1.jsonl", REVIEW, REVIEW
    ), write_landing_file(tmp_path / "p", "1.jsonl", PRODUCT)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "lake")


def test_export_reports_shapes_and_overwrites_previous_output(spark, feeds, root):
    merge_to_csv(spark, *feeds, root)
    export = merge_to_csv(spark, *feeds, root)

    assert export.shapes == {"reviews": (2, 12), "products": (1, 13), "merged": (2, 24)}
    details = collect_column(export.rows, "product_details")
    assert list(map(json.loads, details)) == [{"brand": "Acme"}] * 2


def test_export_without_schemas_preserves_undeclared_fields(
    spark, tmp_path, feeds, root
):
    write_landing_file(
        tmp_path / "p",
        "2.jsonl",
        {"parent_asin": "B", "details": {"Brand": "X"}, "weight": 2},
    )
    export = merge_to_csv(spark, *feeds, root, review_layout=None, product_layout=None)

    assert (
        collect_sorted_tuples(export.rows, "main_category", "weight")
        == [("Audio", None)] * 2
    )


def test_bronze_csv_stores_repeated_product_metadata_compactly(spark, tmp_path, root):
    description = " ".join(map(str, range(1000)))
    reviews_dir = write_landing_file(
        tmp_path / "r", "1.jsonl", *({**REVIEW, "text": str(n)} for n in range(200))
    )
    products_dir = write_landing_file(
        tmp_path / "p", "1.jsonl", {**PRODUCT, "description": [description]}
    )
    tracks.run_mart_track(spark, reviews_dir, products_dir, root, "packed")

    total_bytes = sum(
        file.stat().st_size for file in os.scandir(LakePaths(root).merged_csv)
    )
    assert total_bytes < 200 * len(description) / 4
    mart_df = marts.read_mart(spark, "packed", "category_year")
    assert collect_sorted_tuples(mart_df, "category", "reviews_cnt") == [("Audio", 200)]


def test_invalid_sources_leave_previous_export_intact(spark, tmp_path, feeds, root):
    previous_export = merge_to_csv(spark, *feeds, root)
    missing_key_dir = write_landing_file(tmp_path / "keyless", "1.jsonl", {"asin": "A"})
    malformed_dir = write_landing_file(
        tmp_path / "malformed", "1.jsonl", REVIEW, '{"parent_asin": "cut'
    )

    with pytest.raises(KeyError, match="reviews"):
        merge_to_csv(spark, missing_key_dir, feeds[1], root)
    with pytest.raises(KeyError, match="products"):
        merge_to_csv(spark, feeds[0], missing_key_dir, root)
    with pytest.raises(Exception, match="(?i)malformed"):
        merge_to_csv(spark, malformed_dir, feeds[1], root)
    assert previous_export.rows.count() == 2


def test_ingestion_validates_both_sources_before_writing(spark, tmp_path, feeds, root):
    with pytest.raises(FileNotFoundError, match="product_lines"):
        ingest.ingest(spark, feeds[0], str(tmp_path / "absent"), root, "jsonl")
    assert not (tmp_path / "lake").exists()


@pytest.mark.parametrize("step", [(ingest, "write_table"), (SnapshotTable, "commit")])
def test_retried_ingestion_loads_each_line_exactly_once(
    spark, tmp_path, feeds, root, step
):
    ingest.ingest(spark, *feeds, root, "jsonl")
    write_landing_file(
        tmp_path / "r", "2.jsonl", REVIEW, "<html>", {"parent_asin": " "}
    )
    with stopping_at(*step):
        ingest.ingest(spark, *feeds, root, "jsonl")
    write_landing_file(tmp_path / "r", "3.jsonl", "")
    for _ in range(2):
        ingest.ingest(spark, *feeds, root, "jsonl")

    report_df = ingest.ingestion_report(spark, root)
    assert [row[2:] for row in collect_sorted_tuples(report_df)] == [
        (1, 1, 0, 0),
        (2, 2, 0, 0),
        (3, 2, 1, 1),
        (1, 0, 1, 0),
    ]
    quarantine_df = ingest.read_quarantine(spark, LakePaths(root), ingest.REVIEWS)
    assert sorted(collect_column(quarantine_df, "line")) == ["", "<html>"]


def test_late_arriving_file_is_ingested(spark, tmp_path, root):
    landing_dir = str(tmp_path / "lines")
    for day in (2, 3, 1):
        lines(spark, "{}", day=day).write.mode("append").parquet(landing_dir)
        ingest.ingest(spark, landing_dir, landing_dir, root)

    bronze_df = ingest.read_bronze(spark, LakePaths(root), ingest.REVIEWS)
    assert sorted(collect_column(bronze_df, "line_id")) == [1000, 2000, 3000]


def test_smaller_cap_ingests_first_records_and_overwrites_previous_load(
    spark, tmp_path, feeds, root
):
    source_dir = write_landing_file(
        tmp_path / "trial", "1.jsonl", "broken", *({"asin": asin} for asin in "abc")
    )

    def ingest_and_collect(max_reviews):
        limits = {"max_reviews": max_reviews, "max_products": 0}
        tables = ingest.ingest_capped(
            spark, source_dir, feeds[1], root, landing_format="jsonl", **limits
        )
        assert tables["products"].isEmpty()
        return collect_sorted_tuples(tables["reviews"], "record_no", "asin")

    assert ingest_and_collect(10**6) == [(1, "a"), (2, "b"), (3, "c")]
    assert ingest_and_collect(2) == [(1, "a"), (2, "b")]


def test_ingestion_parses_each_line_once_without_shuffle(spark, feeds, root):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        ingest.ingest(spark, *feeds, root, "jsonl")

    source_plans = [
        plan for plan in plans if "FileScan text" in plan or "parseJson" in plan
    ]
    assert len(source_plans) == len(feeds) < len(plans)
    for plan in source_plans:
        assert plan.count("parseJson") == 1
        assert "Exchange" not in plan.partition("BroadcastExchange")[0]


def test_capped_ingestion_reads_only_required_files(spark, tmp_path, root):
    for day in range(1, 13):
        source_dir = write_landing_file(
            tmp_path / "daily", f"{day}.jsonl", "broken", {"asin": str(day)}
        )
        os.utime(f"{source_dir}/{day}.jsonl", (0, millis(f"2023-12-{day:02d}") / 1000))
    # The newest file is not valid gzip despite its extension, so reading it would fail the job.
    (tmp_path / "daily" / "13.jsonl.gz").write_text("not compressed")
    limits = {"max_reviews": 3, "max_products": 1}
    tables = ingest.ingest_capped(
        spark, source_dir, source_dir, root, landing_format="jsonl", **limits
    )

    assert collect_sorted_tuples(tables["reviews"], "record_no", "asin") == [
        (1, "1"),
        (2, "2"),
        (3, "3"),
    ]


@pytest.mark.parametrize("with_history", [False, True])
def test_quality_check_counts_ingested_rows(spark, tmp_path, feeds, root, with_history):
    invalid_review = {**REVIEW, "parent_asin": "B", "helpful_vote": -1, "rating": 0}
    write_landing_file(tmp_path / "r", "2.jsonl", invalid_review, {})
    ingest.ingest(spark, *feeds, root, "jsonl")
    lake = LakePaths(root)
    history_paths = [str(tmp_path / "history")] * with_history
    for path in history_paths:
        reviews(spark, {**REVIEW, "text": "fine"}, invalid_review).write.parquet(path)
    bronze_paths = [lake.bronze("reviews"), *history_paths], lake.bronze("products")
    report_df = layers.check_bronze(spark, *bronze_paths, str(tmp_path / "violations"))

    extra_failures, first_row_id = (1, 2) if with_history else (0, None)
    assert set(collect_column(report_df, "checked_rows")) == {4 + 2 * extra_failures}
    assert collect_sorted_tuples(
        report_df, "rule_name", "failed_rows", "first_row_id"
    ) == [
        ("bad_rating", 2 + extra_failures, first_row_id),
        ("bad_time", 1, None),
        ("bad_votes", 1 + extra_failures, first_row_id),
        ("no_product_key", 1, None),
        ("no_reviewer", 1, None),
        ("no_text", 1, None),
        ("repeated", 1 + extra_failures, None),
        ("unknown_product", 1 + extra_failures, first_row_id),
    ]


def test_quality_check_writes_rule_violations_per_row(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("reviews", "products", "violations")]
    invalid_review = {**REVIEW, "parent_asin": "B", "helpful_vote": 3, "total_votes": 2}
    reviews(spark, REVIEW, REVIEW, invalid_review).write.parquet(paths[0])
    products(spark, {"parent_asin": "A"}).write.parquet(paths[1])

    assert layers.check_bronze(spark, *paths).count() == 8
    assert collect_sorted_tuples(spark.read.parquet(paths[2])) == [
        (2, ["repeated"]),
        (3, ["unknown_product", "bad_votes"]),
    ]


def test_inspect_silver_previews_at_most_100_rows(spark, tmp_path):
    silver_df = spark.range(150).selectExpr(
        "id AS extra", "int(nullif(id % 3, 1)) AS review_year"
    )
    silver_df.write.parquet(str(tmp_path / "silver"))
    preview_df, yearly_counts_df = marts.inspect_silver(spark, str(tmp_path / "silver"))

    assert (preview_df.count(), preview_df.columns) == (100, ["extra", "review_year"])
    assert collect_column(yearly_counts_df, "review_year") == [None, 0, 2]


def test_mixed_schema_batches_are_readable_via_inspection_and_persistent_view(
    spark, tmp_path, root
):
    batches = {
        "a": {
            "review_year": pa.array([2019], pa.int32()),
            "overall": [1.0],
            "note": [7],
        },
        "b": {"review_year": [2020], "verified_purchase": [True], "note": ["x"]},
        "c": {"review_year": [2020], "verified_purchase": [False], "note": ["y"]},
    }
    for name, columns in batches.items():
        (tmp_path / "lake" / "silver" / name).mkdir(parents=True)
        pq.write_table(
            pa.table(columns), f"{LakePaths(root).silver}/{name}/rows.parquet"
        )
    preview_df, yearly_counts_df = marts.inspect_silver(spark, LakePaths(root).silver)
    marts.build_marts(spark, root, "lasting")

    assert sorted(collect_column(preview_df, "note")) == ["7", "x", "y"]
    assert collect_sorted_tuples(yearly_counts_df) == [(2019, 1), (2020, 2)]
    persistent_view_df = spark.newSession().table("lasting.vw_silver")
    temp_view_df = spark.table("vw_silver")
    assert (persistent_view_df.dtypes, collect_sorted_tuples(persistent_view_df)) == (
        temp_view_df.dtypes,
        collect_sorted_tuples(temp_view_df),
    )
    assert collect_sorted_tuples(persistent_view_df, "rating", "verified_flag") == [
        (None, 0),
        (None, 1),
        (1.0, 0),
    ]


def test_gold_schema_merge_preserves_column_missing_from_older_files(spark, tmp_path):
    gold_table = make_arrow_table(
        schemas.GOLD, [{"review_year": 2020, "brand": "Acme"}]
    )
    for name, table in {
        "a": gold_table.drop("brand"),
        "b": gold_table,
        "c": gold_table.drop("brand"),
    }.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    dashboards.publish_dashboards(spark, str(tmp_path), database="grown")

    for gold_df in (
        read_gold(spark, str(tmp_path)),
        spark.table("grown.v_gold_reviews_complete"),
    ):
        assert collect_sorted_tuples(gold_df, "brand") == [(None,), (None,), ("Acme",)]


@pytest.mark.parametrize("use", [read_gold, dashboards.publish_dashboards])
def test_table_without_gold_schema_is_rejected(spark, tmp_path, use):
    pq.write_table(
        make_arrow_table(schemas.LEXICON, [{"word": "good"}]),
        tmp_path / "words.parquet",
    )

    with pytest.raises(schemas.SchemaMismatchError, match="lacks .*review_year"):
        use(spark, str(tmp_path))


def test_shared_pass_marts_match_individually_built_marts(spark, odd_dir):
    silver_df = marts.read_silver(spark, f"{odd_dir}/beauty_reviews.parquet")

    for name, mart_df in small_marts(silver_df, lambda df: df).items():
        assert mart_df.dtypes == MARTS[name](silver_df).dtypes
        assert_same_records(records(mart_df), records(MARTS[name](silver_df)))


def test_no_mart_is_written_if_any_output_directory_exists(spark, tmp_path, root):
    make_df(spark, schemas.SILVER, [{"review_year": 2020}, {}]).write.parquet(
        LakePaths(root).silver
    )
    spark.range(1).write.parquet(LakePaths(root).gold("top_reviews"))

    with pytest.raises(FileExistsError):
        marts.build_marts(spark, root, "taken")
    assert [directory.name for directory in (tmp_path / "lake" / "gold").iterdir()] == [
        "top_reviews"
    ]

    marts.build_marts(spark, root, "taken", replace=True)
    report_df = marts.marts_report(spark, "taken")
    assert collect_sorted_tuples(report_df, "mart", "reviews_total", "years") == [
        (m, 2, 2) for m in sorted(MARTS)
    ]
    assert spark.table(marts.SILVER_VIEW).count() == 2


@pytest.mark.parametrize("step", [(tracks, "write_by_year"), (marts, "store_mart")])
def test_mart_track_recovers_after_interruption(spark, feeds, root, step):
    with stopping_at(*step):
        tracks.run_mart_track(spark, *feeds, root, "mart_track")
    tracks.run_mart_track(spark, *feeds, root, "mart_track")

    assert collect_sorted_tuples(
        marts.read_mart(spark, "mart_track", "brand_year")
    ) == [(2021, "Acme", 1, 5.0, 0)]
    assert set(
        collect_column(marts.marts_report(spark, "mart_track"), "reviews_total")
    ) == {1}


def test_all_tracks_support_legacy_field_names(spark, tmp_path):
    legacy_review = {**REVIEW, "user_id": "u2", "rating": None, "helpful_vote": None}
    sources = (
        write_landing_file(
            tmp_path / "r",
            "1.jsonl",
            REVIEW,
            {**legacy_review, "overall": 1, "helpful_votes": 9},
        ),
        write_landing_file(tmp_path / "p", "1.jsonl", {**PRODUCT, "rating_count": 7}),
    )
    tracks.run_mart_track(spark, *sources, str(tmp_path / "bulk"), "bulk")
    tracks.run_landed_mart_track(
        spark, *sources, str(tmp_path / "landed"), "landed", "jsonl"
    )
    settings = tracks.DashboardTrack(
        str(tmp_path / "daily"), *sources, "jsonl", database="daily"
    )
    tracks.run_dashboard_track(spark, settings, Lineage("first"))

    assert collect_column(
        spark.table("daily.v_time_trends_dashboard"), "avg_rating"
    ) == [3.0]
    for database in ("bulk", "landed"):
        assert collect_column(
            marts.read_mart(spark, database, "year_summary"), "avg_rating"
        ) == [3.0]
        top_reviews_df = marts.read_mart(spark, database, "top_reviews")
        assert collect_sorted_tuples(top_reviews_df, "rk", "helpful_vote") == [
            (1, 9),
            (2, 0),
        ]
        assert collect_column(
            spark.table(f"{database}.vw_silver"), "rating_number"
        ) == [7, 7]


def test_landed_mart_track_preserves_all_fields_and_recovers_after_interruption(
    spark, tmp_path, root
):
    undeclared_fields = {
        "Title": "T",
        "a.b": {"c": [1]},
        "main_category": 5,
        "line": None,
        "note": "mine",
    }
    sources = (
        write_landing_file(
            tmp_path / "r", "1.jsonl", {**REVIEW, **undeclared_fields}, '{"cut'
        ),
        write_landing_file(
            tmp_path / "p",
            "1.jsonl",
            {"parent_asin": "A"},
            {**PRODUCT, "note": "theirs"},
        ),
    )
    with stopping_at(marts, "store_mart"):
        tracks.run_landed_mart_track(spark, *sources, root, "mixed", "jsonl")
    tracks.run_landed_mart_track(spark, *sources, root, "mixed", "jsonl")

    exported_row = (
        spark.read.csv(LakePaths(root).merged_csv, header=True, escape='"')
        .first()
        .asDict()
    )
    expected_fields = {
        "Title_x": "T",
        "a.b": '{"c":[1]}',
        "main_category_x": "5",
        "line_x": None,
    }
    assert (
        exported_row.items()
        >= (
            expected_fields | {"note": "mine", "note_y": "theirs", "overall": None}
        ).items()
    )
    assert collect_column(
        spark.read.parquet(LakePaths(root).quarantine("merged_reviews")), "line"
    ) == ['{"cut']
    assert collect_sorted_tuples(marts.read_mart(spark, "mixed", "category_year")) == [
        (2021, "Audio", 1, 5.0, 0)
    ]


def test_product_history_has_one_version_per_change(spark, tmp_path):
    days = {day: datetime(2023, 12, day) for day in (1, 2, 3)}
    title_updates = [(None, "Old"), (1, "Passing"), (1, "Old"), (2, None), (3, "Old")]
    product_records = [
        {"parent_asin": "A", "landed_at": days.get(day), "title": title}
        for day, title in title_updates
    ]
    product_records += [
        {"parent_asin": parent_asin, "landed_at": days[2]} for parent_asin in ("B", " ")
    ]
    ratings_by_time = {
        "2001-01-01": 2.0,
        "2023-12-01 23:59": 9.0,
        "2023-12-02": 5.0,
        "1970-01-01": 1.0,
    }
    review_records = [
        {"parent_asin": parent_asin, "timestamp": millis(time), "rating": rating}
        for parent_asin in "AB"
        for time, rating in ratings_by_time.items()
    ]
    bronze_df = make_df(
        spark, {**schemas.ARRIVAL_FIELDS, **schemas.PRODUCT_FIELDS}, product_records
    )
    history_df = layers.build_product_history(
        bronze_df, reviews(spark, *review_records), str(tmp_path)
    )

    assert collect_sorted_tuples(
        history_df.drop("main_category", "product_price", "brand", "store")
    ) == [
        ("A", 1, None, days[2], "Old", 2, 2.0),
        ("A", 2, days[2], days[3], None, 1, 5.0),
        ("A", 3, days[3], None, "Old", 0, None),
        ("B", 1, days[2], None, None, 1, 5.0),
    ]


@pytest.mark.parametrize("stage", ["build_silver", "build_gold", "publish_dashboards"])
def test_dashboard_track_recovers_after_interruption(
    spark, tmp_path, feeds, root, stage
):
    settings = tracks.DashboardTrack(
        root, *feeds, landing_format="jsonl", database=f"at_{stage}"
    )
    with stopping_at(tracks, stage):
        tracks.run_dashboard_track(spark, settings, Lineage("first"))
    assert not spark.catalog.tableExists(f"at_{stage}.v_time_trends_dashboard")

    write_landing_file(
        tmp_path / "r",
        "2.jsonl",
        {**REVIEW, "helpful_vote": 4},
        {**REVIEW, "user_id": "u2"},
    )
    write_landing_file(tmp_path / "p", "2.jsonl", {**PRODUCT, "main_category": "Video"})
    tracks.run_dashboard_track(spark, settings, Lineage("second"))

    trends_df = spark.table(f"at_{stage}.v_time_trends_dashboard")
    assert collect_sorted_tuples(
        trends_df, "main_category", "total_reviews", "positive_reviews"
    ) == [("Video", 2, 2)]


def test_dashboard_track_validates_all_settings_before_writing(
    spark, tmp_path, feeds, root
):
    settings = tracks.DashboardTrack(
        root, feeds[0], "", lexicon=str(tmp_path / "absent")
    )

    with pytest.raises(FileNotFoundError, match="product_lines .not set., lexicon"):
        tracks.run_dashboard_track(spark, settings, Lineage("first"))
    assert not (tmp_path / "lake").exists()
