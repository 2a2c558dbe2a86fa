"""Shared test helpers for building small input tables and comparing results."""

from __future__ import annotations

import itertools
import math
import os
import threading
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from reviewlake import schemas
from reviewlake.session import build_session

SCHEMAS = {
    "raw_reviews": schemas.BRONZE_REVIEWS,
    "raw_products": schemas.BRONZE_PRODUCTS,
    "review_lines": schemas.LANDED_LINES,
    "product_lines": schemas.LANDED_LINES,
    "beauty_reviews": schemas.SILVER,
    "scored_reviews": schemas.GOLD,
    "lexicon": schemas.LEXICON,
}


def create_local_session(tmp_dir: Path) -> SparkSession:
    """Create a local session in a time zone far from UTC, as results must not depend on the zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_data_dir(scale_factor: str) -> str:
    """Return the directory of the shared test tables for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def without_broadcast(spark: SparkSession):
    """Temporarily disable automatic broadcast joins to simulate large tables."""
    return settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


@contextmanager
def stopping_at(
    owner, name: str, call: int = 1, afterwards: bool = False
) -> Iterator[None]:
    """Inject a failure before or after a function's nth call and expect the enclosed job to fail."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="stopped by"
    ):
        yield


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering some map outputs, once per completed shuffle.

    Downstream stages then read some blocks from the first attempt and some from recomputed tasks.
    """
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    shuffle_statuses = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        tracker.shuffleStatuses()
    )

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def drop_map_outputs(skip_ids: set[int]) -> int:
        dropped_count = 0
        while not stop_event.wait(0.002):
            for shuffle_id in get_shuffle_ids() - skip_ids:
                status = shuffle_statuses.get(shuffle_id)
                if status is not None and status.findMissingPartitions().isEmpty():
                    skip_ids.add(shuffle_id)
                    for map_index, map_status in list(enumerate(status.mapStatuses()))[
                        ::2
                    ]:
                        if map_status is not None:
                            status.removeMapOutput(map_index, map_status.location())
                            dropped_count += 1
        return dropped_count

    stop_event = threading.Event()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs, get_shuffle_ids())
        try:
            yield
        finally:
            stop_event.set()
    assert future.result() > 0


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the application so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def make_arrow_table(schema: schemas.Schema, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table. Omitted columns are null; ``row_id`` and ``line_id`` count from 1."""
    numbered_rows = [
        {"row_id": n, "line_id": n, **row} for n, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(
        numbered_rows, to_arrow_schema(StructType.fromDDL(schemas.to_ddl(schema)))
    )


def make_df(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with the same column defaults as ``make_arrow_table``."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schemas.to_ddl(schema))
    )


def reviews(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build a bronze reviews DataFrame."""
    return make_df(spark, schemas.BRONZE_REVIEWS, rows)


def products(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build a bronze products DataFrame."""
    return make_df(spark, schemas.BRONZE_PRODUCTS, rows)


def lines(spark: SparkSession, *texts: str, day: int = 1) -> DataFrame:
    """Build a DataFrame of raw lines from one file landed on the given day of December 2023."""
    file_metadata = {
        "file_name": f"day-{day}.jsonl",
        "landed_at": datetime(2023, 12, day, 6),
    }
    rows = [
        {**file_metadata, "line_id": day * 1000 + n, "line": text}
        for n, text in enumerate(texts)
    ]
    return make_df(spark, schemas.LANDED_LINES, rows)


def millis(iso_time: str) -> int:
    """Convert an ISO timestamp in UTC to epoch milliseconds."""
    return round(
        datetime.fromisoformat(iso_time).replace(tzinfo=UTC).timestamp() * 1000
    )


def records(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries, preserving row order."""
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_column(df: DataFrame, name: str) -> list:
    """Collect one column's values, preserving row order."""
    return [row[name] for row in records(df.select(name))]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_records(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""

    def sort_key(row: dict):
        exact_values = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        return exact_values, [
            round(value, 6) for value in row.values() if isinstance(value, float)
        ]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        for name, value in expected_row.items():
            if isinstance(value, float) and actual_row[name] is not None:
                matches = math.isclose(
                    actual_row[name], value, rel_tol=1e-9, abs_tol=1e-9
                )
            else:
                matches = actual_row[name] == value
            assert (
                matches
            ), f"{name}: {actual_row[name]!r} is not {value!r} in {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns, types and rows of ``df`` match DuckDB's result for ``sql``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    assert_same_records(records(df), expected.to_pylist())
