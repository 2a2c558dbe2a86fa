"""Product families: variants and relisted parents whose codes are linked by reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.cleaning import non_blank
from reviewlake.operators.joins import lookup_join
from reviewlake.sources.scratch import materialize, workspace


def product_families(reviews: DataFrame) -> DataFrame:
    """Return one row per product code with its family's smallest code, size and review count."""
    pairs = reviews.groupBy(
        F.coalesce(non_blank("asin"), non_blank("parent_asin")).alias("a"),
        F.coalesce(non_blank("parent_asin"), non_blank("asin")).alias("b"),
    ).count()
    pairs = materialize(pairs.where(F.col("a").isNotNull()), "code-pairs")

    reviews_per_code = pairs.groupBy(F.col("b").alias("node")).agg(
        F.sum("count").alias("reviews")
    )
    codes = connected_components(pairs.select("a", "b")).join(
        reviews_per_code, "node", "left"
    )
    codes = materialize(codes, "codes")
    families = codes.groupBy("component").agg(
        F.min("node").alias("family_code"),
        F.count("*").alias("family_size"),
        F.sum("reviews").alias("family_reviews"),
    )
    return lookup_join(codes, families, "component").select(
        F.col("node").alias("code"), "family_code", "family_size", "family_reviews"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component`` representative.

    Contracts the graph until no edges remain (Bögeholz, Brand and Todor 2020). Each iteration merges
    nodes into random neighbours, shrinking each component by a constant factor, so even a long
    chain takes O(log n) iterations. The first iteration instead merges ``a`` into ``b``, which
    collapses all variants of a parent at once.
    """
    parents = edges.selectExpr("stack(2, a, nullif(b, a), b, NULL) AS (node, parent)")
    node_mapping = parents.groupBy("node").agg(
        F.coalesce(F.min("parent"), "node").alias("component")
    )
    with workspace(edges.sparkSession, "contraction") as store:
        mappings = []
        while True:
            mappings.append(store(node_mapping))
            edges = store(_contract_edges(edges, mappings[-1]))
            if edges.isEmpty():
                break
            node_mapping = _random_neighbours(edges, seed=len(mappings))

        # Compose the mappings in reverse so each join is only as large as that iteration's graph.
        components = mappings.pop()
        for mapping in reversed(mappings):
            components = _remap_nodes(mapping, "component", components)
            if mapping is not mappings[0]:
                components = store(components)
        return materialize(components, "components")


def _random_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, choice)")
    sort_key = F.struct(F.xxhash64(F.lit(seed), "choice"), "choice")
    return candidates.groupBy("node").agg(
        F.min_by("choice", sort_key).alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped = _remap_nodes(_remap_nodes(edges, "a", mapping), "b", mapping).where(
        F.col("a") != F.col("b")
    )
    return remapped.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its mapped component, leaving unmapped nodes as is."""
    targets = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_target")
    )
    joined = lookup_join(df, targets, column)
    return joined.withColumn(column, F.coalesce("_target", column)).drop("_target")
