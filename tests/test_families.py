"""Tests for product families against a pure-Python connected components implementation."""

from __future__ import annotations

import random
from itertools import pairwise

from reviewlake.operators.families import product_families
from tests.support import reviews, collect_sorted_tuples


def reference_product_families(edges) -> list[tuple]:
    asin_sets = [{asin for asin in edge if asin and asin.strip()} for edge in edges]
    families: list[set] = []
    for asins in filter(None, asin_sets):
        overlapping = [family for family in families if family & asins]
        families = [family for family in families if not family & asins] + [
            asins.union(*overlapping)
        ]
    return sorted(
        (asin, min(family), len(family), review_count)
        for family in families
        for review_count in [sum(bool(asins & family) for asins in asin_sets)]
        for asin in family
    )


def test_matches_reference_for_chains_stars_cycles_and_isolated_nodes(spark):
    rng = random.Random(2)
    edges = [
        *pairwise(f"chain{n:04d}" for n in range(600)),
        *(("shared variant", f"parent{n}") for n in range(100)),
        *((f"variant{n}", "big parent") for n in range(100)),
        *((f"r{rng.randrange(300)}", f"r{rng.randrange(300)}") for _ in range(200)),
        *[("x", "y"), ("y", "x"), ("x", "y"), ("same", "same"), ("𝒜", "ｚ")],
        *[("lone", None), (" ", "other"), ("", None)],
    ]
    reviews_df = reviews(
        spark,
        *({"asin": asin, "parent_asin": parent_asin} for asin, parent_asin in edges),
    )

    assert collect_sorted_tuples(
        product_families(reviews_df)
    ) == reference_product_families(edges)
