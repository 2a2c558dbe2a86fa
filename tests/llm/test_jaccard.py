"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from reviewlake.llm import batches, jaccard
from reviewlake.llm.count_tree import CountTree
from reviewlake.llm.jaccard import JaccardJoin
from reviewlake.sources.scratch import workspace
from tests.llm import corpus
from tests.support import collect_sorted_tuples, without_broadcast

# Small enough to split the clusters below across many pages, forcing cross-page comparisons.
TINY_PAGES = {"groups": 8, "page_sets": 2, "page_shingles": 300}


def shingles(text, size=5):
    words = corpus.words(corpus.lower(text))
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    return frozenset(tuple(words[i : i + size]) for i in starts)


def meets_jaccard_threshold(left, right, threshold):
    overlap = len(left & right)
    return overlap and Fraction(overlap, len(left) + len(right) - overlap) >= Fraction(
        str(threshold)
    )


def components(rows, threshold=0.75, shingle_size=5):
    shingle_sets = [shingles(row["text"], shingle_size) for row in rows]
    clusters = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if clusters[i] is not clusters[j] and meets_jaccard_threshold(
            shingle_sets[i], shingle_sets[j], threshold
        ):
            clusters[i] |= clusters[j]
            for member in clusters[j]:
                clusters[member] = clusters[i]
    return [
        (
            row["doc_id"],
            len(shingle_set),
            min({rows[i]["doc_id"] for i in cluster} - {None}, default=None),
        )
        for row, shingle_set, cluster in zip(rows, shingle_sets, clusters)
    ]


@pytest.fixture(scope="module")
def rows():
    """Build near-duplicate star and chain clusters, truncated copies and texts with boilerplate."""
    rng = random.Random(1)
    texts = list(corpus.EDGE_CASE_TEXTS)
    for length in (12, 40, 90):
        original = corpus.generate_text(rng, length)
        texts += [
            corpus.mutate_text(rng, original, rng.randrange(4)) for _ in range(40)
        ]
        texts += [
            " ".join(original.split()[:-n_dropped]).upper()
            for n_dropped in range(1, length // 2, 3)
        ]
    for _ in range(30):
        texts.append(corpus.mutate_text(rng, texts[-1], 1))
    boilerplate = corpus.generate_text(rng, 60)
    texts += [
        f"{boilerplate} {corpus.generate_text(rng, suffix_length)}"
        for suffix_length in range(4, 30)
    ]
    rng.shuffle(texts)
    boundary_texts = [
        "a b c d e f g",
        "a b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
    ]
    return corpus.with_duplicate_and_null_ids(
        corpus.make_document_rows([*texts, *boundary_texts])
    )


def test_components_match_brute_force(spark, rows):
    actual_df = JaccardJoin().components(
        corpus.documents(spark, rows, "node", "size", "component_id")
    )

    assert collect_sorted_tuples(actual_df) == corpus.sort_rows(components(rows))


def test_components_do_not_depend_on_buckets_pages_or_broadcasts(
    spark, rows, monkeypatch
):
    bucket_count_spy = mock.Mock(wraps=batches.bucket_count)
    monkeypatch.setattr(batches, "bucket_count", bucket_count_spy)
    monkeypatch.setattr(batches, "BUCKET_BYTES", 20_000)
    with without_broadcast(spark):
        actual_df = JaccardJoin(0.85, 3, **TINY_PAGES).components(
            corpus.documents(spark, rows)
        )

    assert bucket_count_spy(*bucket_count_spy.call_args.args) > 50
    assert collect_sorted_tuples(actual_df) == corpus.sort_rows(
        components(rows, 0.85, 3)
    )


def test_finds_all_links_between_distinct_sets_across_pages(spark, rows):
    rows = rows[:-3]
    first_id_by_set = {shingles(row["text"]): row["doc_id"] for row in reversed(rows)}
    expected = [
        (
            *sorted([first_id_by_set[left], first_id_by_set[right]]),
            len(left & right) / len(left | right),
        )
        for left, right in combinations(first_id_by_set, 2)
        if meets_jaccard_threshold(left, right, 0.75)
    ]

    links = JaccardJoin(**TINY_PAGES).links(corpus.documents(spark, rows))
    assert len(expected) > 300
    assert collect_sorted_tuples(links) == sorted(expected)


def test_link_counts_and_representatives_match_brute_force(spark, rows):
    shingle_sets = [shingles(row["text"]) for row in rows]
    expected = []
    for row, left in zip(rows, shingle_sets):
        duplicate_ids = {
            other["doc_id"]
            for other, right in zip(rows, shingle_sets)
            if left and right == left
        }
        link_count = sum(
            bool(meets_jaccard_threshold(left, right, 0.75)) for right in shingle_sets
        ) - bool(left)
        expected.append(
            (
                row["doc_id"],
                min(duplicate_ids - {None}, default=row["doc_id"]),
                link_count,
            )
        )

    actual_df = JaccardJoin().link_counts(
        corpus.documents(spark, rows, "count", "n_links")
    )
    assert collect_sorted_tuples(actual_df) == corpus.sort_rows(expected)


def test_counted_components_match_brute_force(spark, rows):
    shingle_sets = [shingles(row["text"]) for row in rows]
    link_counts = [
        sum(bool(meets_jaccard_threshold(left, right, 0.75)) for right in shingle_sets)
        - bool(left)
        for left in shingle_sets
    ]

    actual_df = JaccardJoin().counted_components(
        corpus.documents(spark, rows, "n_links")
    )
    assert collect_sorted_tuples(actual_df) == corpus.sort_rows(
        (*row, n) for row, n in zip(components(rows), link_counts)
    )


def test_counts_links_across_pages_without_materializing_all_edges(
    spark, rows, monkeypatch
):
    original = corpus.generate_text(random.Random(4), 100)
    near_duplicates = corpus.make_document_rows(
        [f"{original} ending{n}" for n in range(300)]
    )
    rows = [
        *rows,
        *({**row, "doc_id": row["doc_id"] + 10_000} for row in near_duplicates),
    ]
    shingle_sets = [shingles(row["text"]) for row in rows]
    link_counts = [
        sum(bool(meets_jaccard_threshold(left, right, 0.75)) for right in shingle_sets)
        - bool(left)
        for left in shingle_sets
    ]
    components_spy = mock.Mock(wraps=jaccard.connected_components)
    edge_counts = []
    components_spy.side_effect = (
        lambda edges: edge_counts.append(edges.count()) or mock.DEFAULT
    )
    monkeypatch.setattr(jaccard, "connected_components", components_spy)

    actual_df = JaccardJoin(page_sets=16).counted_components(
        corpus.documents(spark, rows)
    )
    assert collect_sorted_tuples(actual_df) == corpus.sort_rows(
        (*row, n) for row, n in zip(components(rows), link_counts)
    )
    assert edge_counts[0] < 2 * len(rows)


def test_deduplicate_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = corpus.generate_text(random.Random(2), 50)
    input_rows = [
        (None, text),
        (7, f"{text} a"),
        (3, text),
        (3, text),
        (3, "other"),
        (4, ""),
        (5, ""),
    ]
    docs = corpus.documents(
        spark, [dict(zip(corpus.SCHEMA, row)) for row in input_rows], "node"
    )
    deduplicated_df = JaccardJoin().deduplicate(docs)

    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text", "node") == sorted(
        (*row, "node") for row in input_rows[3:]
    )


def test_search_is_linear_in_near_duplicates_and_ignores_boilerplate(spark):
    rng = random.Random(3)
    original = corpus.generate_text(rng, 120)
    boilerplate = corpus.generate_text(rng, 60)
    near_duplicates = [
        original,
        *(corpus.mutate_text(rng, original, 2) for _ in range(1500)),
    ]
    boilerplate_texts = [
        f"{boilerplate} {corpus.generate_text(rng, 40)}" for _ in range(3000)
    ]
    docs = corpus.documents(
        spark, corpus.make_document_rows(near_duplicates + boilerplate_texts)
    )
    join = JaccardJoin()

    with workspace(spark, "test") as store:
        _, shingle_sets = join._describe(docs, store)
        assert join._search(
            docs, shingle_sets, store, every_link=False
        ).count() < 2 * len(near_duplicates)


@pytest.mark.parametrize("count", [1, 16, 17, 700])
def test_count_tree_search_matches_brute_force(count):
    points = np.random.default_rng(count).integers(0, 9, (count, 6)) + 1
    tree = CountTree(points)

    for point in points[:40]:
        bounds = np.minimum(points, point).sum(axis=1)
        expected = np.flatnonzero(
            4 * bounds >= 3 * (points.sum(axis=1) + point.sum() - bounds)
        )
        assert (
            sorted(tree.search(point, point.sum(), Fraction(3, 4))) == expected.tolist()
        )
