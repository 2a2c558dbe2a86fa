"""Test file I/O, medallion layer storage, snapshot tables and the catalog."""

from __future__ import annotations

import gzip
import random
from datetime import UTC, datetime
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.session import with_settings
from reviewlake.sources import catalog, parquet, storage
from reviewlake.sources.csv_files import read_csv, write_csv
from reviewlake.sources.jsonl import read_jsonl, write_jsonl
from reviewlake.sources.landing import read_landed_lines
from reviewlake.sources.scratch import materialize, new_scratch_path, workspace
from reviewlake.sources.snapshots import UNKNOWN_YEAR, SnapshotTable
from tests.support import (
    collect_column,
    make_df,
    get_physical_plan,
    records,
    reviews,
    settings,
    collect_sorted_tuples,
)


def make_edge_case_reviews(spark):
    """Build synthetic reviews from tokens that are prone to escaping and encoding errors."""
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        '\\"',
        "\n",
        "\r",
        "\r\n",
        "\t",
        " ",
        "#",
        "'",
        "\0",
        "\ufeff",
    ]
    tokens += ["a", "é", "👍🏽", "null", "\\N", "\u2028"]
    rng = random.Random(5)
    texts = tokens + [
        "".join(rng.choices(tokens, k=rng.randint(2, 6))) for _ in range(3000)
    ]
    images = [None, [], [None], [{"url": "", "kind": None}]]
    rows = [
        {
            "user_id": text,
            "text": rng.choice(texts),
            "verified_purchase": rng.choice([text, None]),
            "rating": rng.choice([None, 0.1 + 0.2, 1e-300]),
            "images": rng.choice([*images, [{"url": text, "kind": "x"}]]),
        }
        for text in texts
    ]
    return reviews(spark, *rows, {"text": "long " * 50_000}, {})


def test_csv_round_trip_preserves_values(spark, tmp_path):
    df = make_edge_case_reviews(spark)
    write_csv(df, str(tmp_path))

    assert records(
        read_csv(spark, str(tmp_path), df.schema).orderBy("row_id")
    ) == records(df)


def test_csv_reads_empty_string_as_null(spark, tmp_path):
    df = reviews(spark, {"title": "", "text": " "})
    write_csv(df, str(tmp_path))

    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path), df.schema), "title", "text"
    ) == [(None, " ")]


def test_jsonl_round_trip_preserves_values(spark, tmp_path):
    df = make_edge_case_reviews(spark)
    write_jsonl(df, str(tmp_path / "out"))
    reloaded = read_jsonl(spark, str(tmp_path / "out"), schemas.BRONZE_REVIEWS)

    assert records(reloaded.orderBy("row_id")) == records(df)


# The malformed lines are synthetic.
@pytest.mark.parametrize(
    "line", ['{"a": 1', "", "null", "[{}]", "{}{}", "{}}", "{'a': 1}", '{"a": "one"}']
)
def test_jsonl_fails_on_malformed_line_even_when_only_counting(spark, tmp_path, line):
    (tmp_path / "in.jsonl").write_text(f'{{"a": 1}}\n{line}\n{{"a": 3}}\n')

    with pytest.raises(Exception, match="Malformed line in .*in.jsonl"):
        read_jsonl(spark, str(tmp_path), {"a": "int"}).count()


def test_jsonl_infers_schema_from_union_of_keys(spark, tmp_path):
    (tmp_path / "in.jsonl").write_text('{"a": 1}\n{"b c": {"d": "x"}}\n')

    assert records(read_jsonl(spark, str(tmp_path))) == [
        {"a": 1, "b c": None},
        {"a": None, "b c": {"d": "x"}},
    ]


def test_landed_lines_are_numbered_in_file_order_across_splits(spark, tmp_path):
    texts = [f"line {n}" if n % 50 < 10 else "" for n in range(300)]
    (tmp_path / "a.jsonl").write_text("\n".join(texts) + "\n")
    (tmp_path / "b.jsonl.gz").write_bytes(gzip.compress(b"first\nsecond\n"))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16"}):
        lines_df = read_landed_lines(spark, str(tmp_path), "jsonl")
        plan_above_broadcast = get_physical_plan(lines_df).partition(
            "BroadcastExchange"
        )[0]
        rows = records(lines_df)
    assert (
        "FileScan text" in plan_above_broadcast
        and "Exchange" not in plan_above_broadcast
    )

    rows.sort(key=lambda row: (row["file_name"], row["line_id"]))
    assert [row["line"] for row in rows] == [*texts, "first", "second"]
    assert len({(row["file_name"], row["line_id"]) for row in rows}) == len(rows)


def test_write_table_accepts_empty_directory_and_rejects_non_empty(spark, tmp_path):
    assert parquet.write_table(spark.range(2), str(tmp_path)).count() == 2
    with pytest.raises(FileExistsError):
        parquet.write_table(spark.range(3), str(tmp_path))


def test_replace_backs_up_table_and_leaves_it_intact_on_failure(spark, tmp_path):
    path = str(tmp_path / "table")
    parquet.write_table(spark.range(2), path)
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('stopped')) AS id"
    )

    with pytest.raises(Exception, match="stopped"):
        parquet.write_table(failing_df, path, replace=True)
    assert spark.read.parquet(path).count() == 2

    assert parquet.write_table(spark.range(3), path, replace=True).count() == 3
    [backup_path] = (tmp_path / "_replaced").iterdir()
    assert spark.read.parquet(str(backup_path)).count() == 2


def test_table_written_by_another_tool_can_be_replaced(spark, tmp_path):
    (tmp_path / "mart").mkdir()
    pq.write_table(pa.table({"old": [1]}), tmp_path / "mart" / "export.parquet")

    assert (
        parquet.write_table(
            spark.range(3), str(tmp_path / "mart"), replace=True
        ).count()
        == 3
    )


def test_job_cannot_overwrite_its_own_input(spark, tmp_path):
    path = str(tmp_path / "bronze 100%")
    input_df = parquet.write_table(spark.range(2), path)

    with pytest.raises(FileExistsError, match="input"):
        parquet.write_table(input_df.distinct(), path, replace=True)
    assert input_df.count() == 2


def test_replace_does_not_delete_non_table_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")

    with pytest.raises(FileExistsError, match="notes.txt"):
        parquet.write_table(spark.range(1), str(tmp_path), replace=True)
    assert (tmp_path / "notes.txt").exists()


def test_read_silver_conforms_mixed_file_schemas_to_declared_schema(spark, tmp_path):
    folder = tmp_path / "silver 100%"
    folder.mkdir()
    utc_timestamps = pa.array(
        [datetime(2020, 3, 8, 2, 30, tzinfo=UTC)], pa.timestamp("us", "UTC")
    )
    first_data = {
        "title": ["a"],
        "helpful_vote": [7],
        "verified_purchase": [True],
        "event_ts": utc_timestamps,
    }
    second_data = {
        "extra": [1],
        "verified_purchase": ["yes"],
        "Overall": [4],
        "title": ["b"],
    }
    pq.write_table(pa.table(first_data), folder / "first.parquet")
    pq.write_table(pa.table(second_data), folder / "second [copy].parquet")
    partitioned_df = make_df(
        spark, schemas.SILVER, [{"title": "c", "review_year": 2019}, {"title": "d"}]
    )
    partitioned_df.write.partitionBy("review_year").parquet(str(folder / "third"))

    silver_df = parquet.read_silver(spark, str(folder))

    assert dict(silver_df.dtypes) == schemas.SILVER
    columns = (
        "title",
        "review_year",
        "helpful_vote",
        "overall",
        "verified_purchase",
        "event_ts",
    )
    assert collect_sorted_tuples(silver_df, *columns) == [
        ("a", None, 7, None, "true", datetime(2020, 3, 8, 2, 30)),
        ("b", None, None, 4.0, "yes", None),
        ("c", 2019, None, None, None, None),
        ("d", None, None, None, None, None),
    ]


def test_read_silver_job_count_is_independent_of_file_count(spark, tmp_path):
    def count_read_jobs(num_files):
        for i in range(num_files):
            column = "rating" if i else "overall"
            pq.write_table(pa.table({column: [1.0]}), tmp_path / f"export-{i}.parquet")
        spark.sparkContext.setJobGroup(f"open-{num_files}", "")
        silver_df = parquet.read_silver(spark, str(tmp_path))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert silver_df.agg(F.count("overall"), F.count("rating")).first() == (
            1,
            num_files - 1,
        )
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"open-{num_files}")
        )

    assert count_read_jobs(2) == count_read_jobs(60)


def test_read_silver_reads_only_files_matching_glob(spark, tmp_path):
    for name in ("2020-a,b", "2020-c", "2021"):
        pq.write_table(pa.table({"title": [name]}), tmp_path / f"{name}.parquet")
    silver_df = parquet.read_silver(spark, str(tmp_path / "2020*"))

    assert collect_sorted_tuples(silver_df, "title") == [("2020-a,b",), ("2020-c",)]


def test_year_filter_on_silver_prunes_partitions(spark, tmp_path):
    df = make_df(spark, schemas.SILVER, [{"review_year": 2019}, {"review_year": 2020}])
    parquet.write_by_year(df, str(tmp_path))
    filtered = (
        parquet.read_silver(spark, str(tmp_path))
        .where("review_year = 2020")
        .select("rating")
    )

    assert filtered.count() == 1
    assert "PartitionFilters: [isnotnull(review_year" in get_physical_plan(filtered)
    assert "ReadSchema: struct<rating:double>" in get_physical_plan(filtered)


@pytest.mark.parametrize("rows", [[], [{"rating": 5.0}]], ids=["no rows", "no years"])
def test_year_partitioned_table_without_years_is_readable(spark, tmp_path, rows):
    parquet.write_by_year(make_df(spark, schemas.GOLD, rows), str(tmp_path))

    assert collect_column(parquet.read_gold(spark, str(tmp_path)), "review_year") == [
        None
    ] * len(rows)
    assert collect_column(parquet.read_silver(spark, str(tmp_path)), "review_year") == [
        None
    ] * len(rows)


def test_commit_overwrites_only_affected_year_partitions(spark, tmp_path):
    def commit(*rows):
        table = SnapshotTable(spark, str(tmp_path), year=F.col("year"))
        table.commit(spark.createDataFrame(rows, "year int, value string"))
        return table

    before = commit((2019, "a"), (2020, "b"), (None, "c"), (1066, "d"))
    after = commit((2020, "new"))

    assert collect_sorted_tuples(after.read()) == [
        (None, "c"),
        (1066, "d"),
        (2019, "a"),
        (2020, "new"),
    ]
    assert collect_sorted_tuples(after.read([UNKNOWN_YEAR, 2050])) == [
        (None, "c"),
        (1066, "d"),
    ]
    assert after.folders[2019] == before.folders[2019]
    assert collect_sorted_tuples(before.read([2020])) == [(2020, "b")]


def test_failed_commit_leaves_table_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.commit(spark.range(2), batch_id=0)
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('stopped')) AS id"
    )

    with pytest.raises(Exception, match="stopped"):
        table.commit(failing_df, batch_id=1)

    reopened = SnapshotTable(spark, str(tmp_path))
    assert (reopened.last_batch, collect_sorted_tuples(reopened.read())) == (
        0,
        [(0,), (1,)],
    )


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    writer = SnapshotTable(spark, str(tmp_path))
    stale_writer = SnapshotTable(spark, str(tmp_path))
    writer.commit(spark.range(1))

    with pytest.raises(FileExistsError):
        stale_writer.commit(spark.range(5))
    assert SnapshotTable(spark, str(tmp_path)).read().count() == 1


def test_external_table_refreshes_on_register_and_keeps_files_on_drop(spark, tmp_path):
    def write_and_register(folder, *years):
        df = make_df(spark, schemas.SILVER, [{"review_year": year} for year in years])
        parquet.write_by_year(df, str(tmp_path / folder))
        catalog.register_table(spark, "follows", "silver", str(tmp_path / folder))
        return sorted(collect_column(spark.table("follows.silver"), "review_year"))

    catalog.create_database(spark, "follows", str(tmp_path / "it's a warehouse"))

    assert write_and_register("old", 2018, 2019) == [2018, 2019]
    assert write_and_register("old", 2019, 2020) == [2019, 2020]
    assert write_and_register("new place", 2021) == [2021]
    spark.sql("DROP TABLE follows.silver")
    assert spark.read.parquet(str(tmp_path / "old")).count() == 2
    assert spark.read.parquet(str(tmp_path / "new place")).count() == 1


def test_register_table_rejects_existing_managed_table(spark, tmp_path):
    catalog.create_database(spark, "managed")
    spark.range(3).write.saveAsTable("managed.reviews")

    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_table(spark, "managed", "reviews", str(tmp_path))
    assert spark.table("managed.reviews").count() == 3


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()

    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_workspace_cleans_up_only_its_own_tables(spark):
    unrelated_df = materialize(spark.range(3), "test")
    with workspace(spark, "test") as materialize_temp:
        file = materialize_temp(spark.range(3)).inputFiles()[0]
        assert storage.exists(spark, file)

    assert not storage.exists(spark, file)
    assert unrelated_df.count() == 3


def test_per_job_settings_do_not_leak_into_shared_session(spark):
    conf_key = "spark.sql.shuffle.partitions"
    isolated_df = with_settings(spark.range(9).repartition("id"), {conf_key: "3"})

    assert (isolated_df.sparkSession.conf.get(conf_key), spark.conf.get(conf_key)) == (
        "3",
        "8",
    )
    assert ", 3), REPARTITION_BY_COL" in get_physical_plan(isolated_df)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "test")
