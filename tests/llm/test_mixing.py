"""Tests for source mixing: targets against hand-computed values, positions against schedule integrals."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from reviewlake.llm import mixing
from tests.llm import corpus
from tests.support import (
    collect_column,
    make_df,
    records,
    collect_sorted_tuples,
    without_broadcast,
)

SIZED_DOCS_SCHEMA = {
    "doc_id": "bigint",
    "source": "string",
    "size": "int",
    "before": "int",
    "target": "int",
}
SCHEDULES = {
    "fading": [8.0, 2.0],
    "pausing": [3.0, 0.0, None, 3.0],
    None: [2.0],
    "absent": [9.0],
    "unweighted": [],
}


def make_sized_rows():
    """Build rows that repeat sizes 1 to 19 and an extra 10 for each source, plus edge cases."""
    repeats = {"fading": 5, "pausing": 20, None: 20, "unweighted": 2, "unlisted": 3}
    source_size_pairs = [
        (source, size)
        for source, n in repeats.items()
        for size in [*range(1, 20), 10] * n
    ]
    rows = [
        {"doc_id": n, "source": source, "size": size}
        for n, (source, size) in enumerate(source_size_pairs)
    ]
    rows[0]["doc_id"], rows[19]["doc_id"] = None, rows[9]["doc_id"]
    return [
        *rows,
        {"doc_id": -1, "source": "fading"},
        {"doc_id": -2, "size": 0, "before": 7},
    ]


def build_curriculum_plan(spark, rows, **settings):
    schema = {"source": "string", "schedule": "array<double>"}
    schedules = make_df(
        spark, schema, [dict(zip(schema, entry)) for entry in SCHEDULES.items()]
    )
    return mixing.plan_curriculum(
        make_df(spark, SIZED_DOCS_SCHEMA, rows), schedules, **settings
    )


@pytest.fixture(scope="module")
def planned(spark):
    result = build_curriculum_plan(spark, make_sized_rows()).cache()
    yield result
    result.unpersist()


def test_redistributes_excess_volume_from_capped_sources(planned):
    # Splitting 15,000 in a 5:1:2 ratio exceeds the first source's cap, and then the third's.
    assert collect_sorted_tuples(
        planned.groupBy("source", "source_size", "target").sum("taken")
    ) == [
        (None, 4000, 8000.0, 8000),
        ("fading", 1000, 2000.0, 2000),
        ("pausing", 4000, 5000.0, pytest.approx(5000, abs=19 / 2)),
        ("unlisted", 600, 0.0, 0),
        ("unweighted", 400, 0.0, 0),
    ]
    assert planned.where(
        "taken > 2 * size OR taken != size * size(positions)"
    ).isEmpty()
    assert collect_sorted_tuples(
        planned.where("doc_id < 0"), "before", "positions"
    ) == [(None, []), (7, [])]


def test_document_positions_match_cumulative_source_demand(planned):
    ordered_rows = records(mixing.training_order(planned))
    positions = [row["position"] for row in ordered_rows]
    assert positions == sorted(positions)

    consumed_by_source = defaultdict(int)
    for row in ordered_rows:
        weights = [weight or 0 for weight in SCHEDULES[row["source"]]]

        def integrate_schedule(end, weights=weights):
            times = np.linspace(0, end, 3001)
            return np.trapezoid(
                np.interp(times, np.linspace(0, 1, len(weights)), weights), times
            )

        demand = (
            row["target"] * integrate_schedule(row["position"]) / integrate_schedule(1)
        )
        assert demand == pytest.approx(
            consumed_by_source[row["source"]] + row["size"] / 2, abs=0.01
        )
        assert row["epoch"] == consumed_by_source[row["source"]] // row["source_size"]
        consumed_by_source[row["source"]] += row["size"]


def test_plan_does_not_depend_on_row_order_or_broadcasts(spark, planned):
    rows = make_sized_rows()
    random.Random(1).shuffle(rows)
    with without_broadcast(spark):
        assert collect_sorted_tuples(
            build_curriculum_plan(spark, rows)
        ) == collect_sorted_tuples(planned)


def test_excess_volume_repeats_every_document_for_max_epochs(spark):
    rows = [{"doc_id": 1, "source": "fading", "size": 4}, {"doc_id": 2, "size": 5}]

    assert sorted(
        collect_column(
            build_curriculum_plan(spark, rows, volume=9, max_epochs=3), "taken"
        )
    ) == [12, 15]


def test_assigns_schedules_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "a", "a10", "a2", "é", "￮", "👍", None]
    rows = [
        {"source": source, "text": text}
        for source in sources
        for text in ("a\tb c", None)
    ]
    docs = corpus.documents(spark, rows, "size", "rank")

    schedule_by_source = dict(
        collect_sorted_tuples(mixing.assign_schedules(docs, [[5.0], [2.0], [1.0, 1.0]]))
    )
    assert [schedule_by_source[source][0] for source in sources] == [5, 2, 1] * 3
    assert (
        sorted(collect_column(mixing.with_word_count(docs), "size"))
        == [0] * 9 + [2] * 9
    )
