"""Test that each CLI subcommand dispatches to its job with the correct arguments."""

from __future__ import annotations

import shlex

import pytest

from reviewlake import cli
from reviewlake.queries.tables import read_table, table_path
from reviewlake.sources.jsonl import write_jsonl
from reviewlake.sources.snapshots import SnapshotTable
from tests.support import SCHEMAS, get_data_dir

RAW_ARGS = "--reviews {raw_reviews} --products {raw_products}"
JSONL_ARGS = "--reviews {out}/raw_reviews --products {out}/raw_products"
LANDED_LINES_ARGS = (
    "--reviews {review_lines} --products {product_lines} --landing-format parquet"
)


@pytest.fixture
def tables():
    return get_data_dir("sf0.001")


@pytest.fixture
def run(spark, tables, tmp_path):
    paths = {name: table_path(tables, name) for name in SCHEMAS}

    def run_command(command):
        cli.main(
            [arg.format(out=tmp_path, **paths) for arg in shlex.split(command)], spark
        )

    return run_command


@pytest.mark.parametrize(
    ("command", "written"),
    [
        (f"merge-csv {JSONL_ARGS} --output {{out}}/csv --infer-schema", "csv/_SUCCESS"),
        (f"ingest {JSONL_ARGS} --root {{out}}", "bronze/reviews"),
        (
            f"ingest-capped {LANDED_LINES_ARGS} --root {{out}} --max-reviews 5 --max-products 1",
            "bronze",
        ),
        (
            "ingest-stream products --input {out}/raw_products --root {out}",
            "bronze/products",
        ),
        (f"check-bronze {RAW_ARGS} --output {{out}}/violations", "violations/_SUCCESS"),
        (
            "marts --root {out} --database cli --silver {beauty_reviews}",
            "gold/top_reviews",
        ),
        (
            "extracts --gold {scored_reviews} --root {out}",
            "gold/v_covid_impact_dashboard",
        ),
        (f"mart-track {JSONL_ARGS} --root {{out}} --database cli", "gold/brand_year"),
        (
            f"dashboard-track {LANDED_LINES_ARGS} --root {{out}} --database cli",
            "gold/reviews",
        ),
        (
            f"dashboard-track {LANDED_LINES_ARGS} --root {{out}} --database cli --incremental",
            "gold/current_reviews",
        ),
        (
            f"landed-mart-track {LANDED_LINES_ARGS} --root {{out}} --database cli",
            "quarantine/merged_reviews",
        ),
    ],
)
def test_jobs_write_expected_output(spark, run, tables, tmp_path, command, written):
    for name in ("raw_reviews", "raw_products"):
        write_jsonl(read_table(spark, tables, name), str(tmp_path / name))
    run(command)

    assert (tmp_path / written).exists()


def test_stages_can_run_individually(spark, run, capsys):
    run(f"silver {RAW_ARGS} --output {{out}}/silver")
    run(
        "gold --silver {out}/silver --output {out}/gold --lexicon {lexicon} --batch-id night-1"
    )
    run("check-gold --gold {out}/gold")
    assert "night-1" in capsys.readouterr().out

    run("dashboards --gold {out}/gold --database staged")
    run("register --database staged silver_reviews={out}/silver")
    published_df = spark.table("staged.v_gold_reviews_complete")
    assert published_df.count() == spark.table("staged.silver_reviews").count() > 0


def test_ingested_bronze_can_be_validated_and_streamed(spark, run, tmp_path, capsys):
    run(f"ingest {LANDED_LINES_ARGS} --root {{out}}")
    bronze_args = "--reviews {out}/bronze/reviews --products {out}/bronze/products"
    run(f"check-bronze {bronze_args} --output {{out}}/violations")
    run("stream top-reviews --input {out}/bronze/reviews --output {out}/top")

    assert "unknown_product" in capsys.readouterr().out
    top_reviews_df = SnapshotTable(spark, str(tmp_path / "top")).read()
    assert top_reviews_df.count() == top_reviews_df.dropna(subset="line_id").count() > 0


@pytest.mark.parametrize("kind", ["review", "product"])
def test_update_and_compact_table(run, tmp_path, capsys, kind):
    for _ in range(2):
        run(
            f"update {kind}s --input {{{kind}_lines}} --table {{out}}/t --landing-format parquet"
        )
    run("compact --table {out}/t")

    output_lines = capsys.readouterr().out.splitlines()
    assert len(output_lines) == 2 / 3 * len(list(tmp_path.glob("t/data/*/*=*"))) > 0


@pytest.mark.parametrize("table", cli.STREAMS)
def test_streams_write_parquet_output(spark, run, tables, tmp_path, table):
    source = "beauty_reviews" if table == "month-trend" else "raw_reviews"
    read_table(spark, tables, source).write.parquet(str(tmp_path / "in"))
    lookup_args = "--products {raw_products} --lexicon {lexicon}"
    run(f"stream {table} --input {{out}}/in --output {{out}}/kept {lookup_args}")

    assert list((tmp_path / "kept").rglob("*.parquet"))


def test_query_prints_and_writes_results(run, tables, tmp_path, capsys):
    run(f"query top_executive --data {tables} --output {{out}}/top")

    assert "nps_score" in capsys.readouterr().out
    assert (tmp_path / "top" / "_SUCCESS").exists()


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("dashboards --gold {out}/absent --database nowhere", "Missing input: gold"),
        ("query time_trends --data {out}/absent", "Path does not exist"),
        (
            "merge-csv --reviews {out}/cut --products {out}/cut --output {out}/csv",
            "Malformed line",
        ),
    ],
)
def test_invalid_input_is_reported_without_traceback(run, tmp_path, command, message):
    # Synthetic input with a deliberately truncated JSON line.
    (tmp_path / "cut").write_text('{"parent_asin": "A"}\n{"parent_asin": \n')

    with pytest.raises(SystemExit, match=message):
        run(command)
