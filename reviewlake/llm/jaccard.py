"""Exact Jaccard similarity join on word shingle sets, using R-trees over their count vectors.

Identical sets are deduplicated before the join and identified by the ``node`` of their first row.
Nodes are grouped into neighbourhoods (see ``shingles``), and large neighbourhoods are partitioned
into pages by set size. Each page's tree generates candidate pairs, which are verified against the
shingles in the same task. The pages' bounding boxes form the top level of the index; a join against
them finds the sets that must also probe other pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm import shingles
from reviewlake.llm.batches import with_text_columns
from reviewlake.llm.count_tree import CountTree, meets_jaccard_threshold
from reviewlake.llm.frames import (
    broadcast_if_small,
    restore_columns,
    stash_columns,
    uniform_hash,
)
from reviewlake.llm.lists import RaggedArray
from reviewlake.operators.families import connected_components
from reviewlake.operators.joins import lookup_join
from reviewlake.sources.scratch import Materializer, materialize, workspace

# More pages would mostly add cross-page probes, so this target is only exceeded to limit memory use.
_WANTED_PAGES = 32
_PAGE = ("hub", "page")
_SET = ("node", "max_overlap", "anchor", "counts", "shingles")
# Extra per-set columns needed when counting links.
_TALLY = ("copies", "hubs", "root")


@dataclass(frozen=True)
class JaccardJoin:
    """Link texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split into words on ASCII whitespace, with A to Z lower-cased. A text with fewer than
    ``shingle_words`` words forms a single shingle; a text with no words is never linked.

    The other settings do not affect results. ``groups`` is the length of the count vectors. A page
    holds about ``page_sets`` sets (more in a large neighbourhood), but never much more than
    ``page_shingles`` shingles.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    groups: int = 64
    page_sets: int = 64
    page_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

        ``component_id`` is the smallest id in the row's connected component, and is null only if
        all of its ids are null. Rows sharing an id are treated separately. Other columns are ignored.
        """
        representatives = self._leaders(docs)
        return representatives.selectExpr(
            "doc_id", "size AS n_shingles", "leader.doc_id AS component_id"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row per component, the one with the smallest id, plus all rows with no words."""
        duplicates = (
            self._leaders(docs)
            .where(F.col("size") > 0)
            .groupBy("node", (F.col("node") == F.col("leader.node")).alias("leads"))
            .count()
            .where(~F.col("leads") | (F.col("count") > 1))
        )
        duplicates = materialize(duplicates, "duplicates")
        rows = stash_columns(docs, _node_id())
        deduplicated = rows.join(
            broadcast_if_small(duplicates.select("node")), "node", "left_anti"
        )
        repeated_nodes = duplicates.where("leads").select("node")
        if not repeated_nodes.isEmpty():
            copies = rows.join(broadcast_if_small(repeated_nodes), "node", "left_semi")
            deduplicated = deduplicated.unionByName(copies.dropDuplicates(["node"]))
        return restore_columns(deduplicated)

    def links(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_a``, ``doc_b`` and ``jaccard`` for every linked pair of distinct sets.

        Each set is identified by its smallest id. The number of links is quadratic in the size of a
        near-duplicate cluster; ``components`` avoids enumerating them.
        """
        with workspace(docs.sparkSession, "jaccard") as store:
            _, sets = self._describe(docs, store)
            pairs = self._pairs(docs, sets, store)
            for side in "ab":
                ids = sets.selectExpr(f"node AS {side}", f"first.doc_id AS id_{side}")
                pairs = lookup_join(store(pairs), ids, side)
            sorted_ids = F.array_sort(F.array("id_a", "id_b"))
            result = pairs.select(
                sorted_ids[0].alias("doc_a"), sorted_ids[1].alias("doc_b"), "jaccard"
            )
            return materialize(result, "links")

    def link_counts(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``representative`` (the set's id in ``links``) and ``n_links`` per row.

        ``n_links`` is the number of other rows linked to the row. Rows with identical sets are
        counted without being expanded into pairs. A row with no words has no links and is its own
        representative.
        """
        with workspace(docs.sparkSession, "jaccard") as store:
            rows, sets = self._describe(docs, store)
            totals = _count_links_per_set(sets, self._tallies(docs, sets, store))
            result = lookup_join(rows, store(totals), "set_id").select(
                "doc_id",
                F.coalesce("first.doc_id", "doc_id").alias("representative"),
                F.zeroifnull("n_links").alias("n_links"),
            )
            return materialize(result, "link-counts")

    def counted_components(self, docs: DataFrame) -> DataFrame:
        """Return ``components`` plus ``n_links`` from ``link_counts``, using a single search."""
        with workspace(docs.sparkSession, "jaccard") as store:
            rows, sets = self._describe(docs, store)
            partial_counts = self._tallies(docs, sets, store)
            edges = store(
                partial_counts.selectExpr("node AS a", "root AS b")
                .where("a != b")
                .distinct()
            )
            totals = _count_links_per_set(sets, partial_counts)
            per_set = store(
                _find_set_representatives(sets, edges, store).join(totals, "set_id")
            )
            result = lookup_join(rows, per_set, "set_id").select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.coalesce("leader", _id_sort_key())["doc_id"].alias("component_id"),
                F.zeroifnull("n_links").alias("n_links"),
            )
            return materialize(result, "near-duplicates")

    @property
    def _threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _leaders(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``node``, ``size`` and component representative."""
        with workspace(docs.sparkSession, "jaccard") as store:
            rows, sets = self._describe(docs, store)
            matches = self._search(docs, sets, store, every_link=False)
            edges = matches.selectExpr("node AS a", "anchor AS b").where("a != b")
            result = lookup_join(
                rows, _find_set_representatives(sets, edges, store), "set_id"
            ).select(
                "doc_id",
                "node",
                "size",
                F.coalesce("leader", _id_sort_key()).alias("leader"),
            )
            return materialize(result, "near-duplicates")

    def _pairs(
        self, docs: DataFrame, sets: DataFrame, store: Materializer
    ) -> DataFrame:
        """Return the distinct links as nodes ``a`` and ``b`` with their ``jaccard`` similarity."""
        return (
            self._search(docs, sets, store, every_link=True)
            .select("node", F.inline("links"))
            .selectExpr(
                "least(node, other) AS a", "greatest(node, other) AS b", "jaccard"
            )
            .distinct()
        )

    def _tallies(
        self, docs: DataFrame, sets: DataFrame, store: Materializer
    ) -> DataFrame:
        """Return the linked row count (``near``) and component label (``root``) per node and page."""
        return self._search(docs, sets, store, every_link=True, tally=True)

    def _describe(
        self, docs: DataFrame, store: Materializer
    ) -> tuple[DataFrame, DataFrame]:
        """Return each row with its set id and size, and each non-empty set with its first row."""

        def compute_ids_and_sizes(texts: pa.Array) -> tuple:
            sets = shingles.shingle_sets(texts, self.shingle_words)
            return shingles.set_ids(sets), sets.sizes

        texts = docs.select("doc_id", _node_id(), "text")
        rows = store(
            with_text_columns(
                texts, "set_id bigint, size bigint", compute_ids_and_sizes
            ).drop("text")
        )
        non_empty = rows.where("size > 0")
        sets = non_empty.groupBy("set_id", "size").agg(
            F.min(_id_sort_key()).alias("first"), F.count("*").alias("copies")
        )
        return rows, store(sets.withColumn("node", F.col("first.node")))

    def _search(
        self,
        docs: DataFrame,
        sets: DataFrame,
        store: Materializer,
        every_link: bool,
        tally: bool = False,
    ) -> DataFrame:
        """Return each node's matches, with one row for every page it was compared in.

        With ``every_link``, all matches are listed in ``links``. Otherwise each node gets an
        ``anchor``, a node it is transitively linked to. Sets anchored to the hub in their own page
        need not be compared with each other, so a large near-duplicate cluster costs about one
        verification per set. With ``tally``, each task counts links instead of listing them.
        """
        total_shingles = sets.agg(F.sum("size")).first()[0] or 0
        shared = shingles.find_shared_shingles(docs, self.shingle_words, total_shingles)
        prefixes = store(shingles.select_prefix_tokens(shared, sets, self._threshold))
        assignments = store(
            self._paginate(
                store(shingles.build_neighbourhoods(prefixes, self._threshold))
            )
        )

        hubs = assignments.select(
            *_PAGE, "is_split", F.col("hub").alias("node")
        ).distinct()
        nodes = assignments.select(F.explode(F.array("node", "hub")).alias("node"))
        assignments = assignments.unionByName(hubs, allowMissingColumns=True)
        carried = (*_SET, *_TALLY) if tally else _SET
        members = (
            (_prepare_members_for_counting(assignments, sets) if tally else assignments)
            .join(self._vectors(docs, nodes), "node")
            .withColumn("anchor", F.col("node"))
            .selectExpr(
                *_PAGE, "is_split", *carried, "true AS probes", "true AS indexed"
            )
        )
        search_pages = (
            self._tally_within
            if tally
            else partial(self._join_within, every_link=every_link)
        )
        same_page = store(search_pages(members, _PAGE))
        matches = same_page.select(
            "node", *(("root", "near") if tally else ("anchor", "links"))
        )
        split_members = same_page.where("is_split AND node != hub")
        if split_members.where("anchor != hub").isEmpty():
            return matches
        cross_page = search_pages(
            self._visits(split_members, carried, store), (*_PAGE, "party")
        )
        return matches.unionByName(store(cross_page.select(*matches.columns)))

    def _paginate(self, neighbours: DataFrame) -> DataFrame:
        """Partition each neighbourhood into pages ordered by set size, using a size histogram."""
        keyed = neighbours.withColumn("class", F.struct("hub", "size"))
        hub_window = Window.partitionBy("class.hub")
        capacity = F.greatest(
            F.lit(self.page_sets), F.sum("count").over(hub_window) / _WANTED_PAGES
        )
        page_fraction = F.greatest(
            1 / capacity, F.col("class.size") / self.page_shingles
        )
        span = F.col("span")
        histogram = (
            keyed.groupBy("class")
            .count()
            .select("class", (F.col("count") * page_fraction).alias("span"))
            .withColumn(
                "start", F.sum(span).over(hub_window.orderBy("class.size")) - span
            )
            .withColumn("is_split", F.sum(span).over(hub_window) >= 1)
        )
        page = F.floor(F.col("start") + span * uniform_hash("node")).alias("page")
        return lookup_join(keyed, histogram, "class").select(
            "hub", page, "is_split", "node", "max_overlap"
        )

    def _vectors(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return the count vector and shingles for each of the given nodes."""

        def vectorize(texts: pa.Array) -> tuple:
            sets = shingles.shingle_sets(texts, self.shingle_words)
            bins = sets.owners * self.groups + (sets.values % self.groups).astype(
                np.int64
            )
            counts = np.bincount(bins, minlength=len(sets) * self.groups).astype(
                np.int32
            )
            vectors = pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * self.groups, counts
            )
            return vectors, sets.to_binary()

        node_texts = docs.select(_node_id(), "text").join(
            broadcast_if_small(nodes), "node", "left_semi"
        )
        vectorized = with_text_columns(
            node_texts, "counts array<int>, shingles binary", vectorize
        )
        return vectorized.drop("text").dropDuplicates(["node"])

    def _visits(
        self, members: DataFrame, carried: tuple, store: Materializer
    ) -> DataFrame:
        """Replicate each set not anchored to its hub to other pages whose bounding boxes may match.

        These probes are grouped into batches of about one page, and each batch gets its own copy of
        the target page, so that no task holds more than three pages of data.
        """
        is_unanchored = F.col("anchor") != F.col("hub")
        boxes = members.groupBy("hub", F.col("page").alias("host")).agg(
            F.array(
                *(F.max(F.col("counts")[group]) for group in range(self.groups))
            ).alias("top"),
            F.min(_sum_counts(F.col("counts"))).alias("smallest"),
            F.avg(is_unanchored.cast("double")).alias("strays"),
        )
        # Accumulate each page's fraction of unanchored sets, starting a new batch per full page.
        running_total = F.sum("strays").over(Window.partitionBy("hub").orderBy("host"))
        boxes = store(boxes.withColumn("party", F.ceil(running_total)))
        batches = boxes.select("hub", F.col("host").alias("page"), "party")
        unanchored = (
            members.where(is_unanchored)
            .select(*carried, *_PAGE)
            .join(batches, list(_PAGE))
        )

        minima = F.zip_with(
            "counts", "top", lambda count, max_count: F.least(count, max_count)
        )
        overlap_bound = F.least(_sum_counts(minima), "max_overlap")
        probes = store(
            lookup_join(
                unanchored,
                boxes.select("hub", "host", "top", "smallest"),
                "hub",
                "inner",
            )
            .where(F.col("host") != F.col("page"))
            .where(
                meets_jaccard_threshold(
                    self._threshold,
                    overlap_bound,
                    _sum_counts(F.col("counts")),
                    F.col("smallest"),
                )
            )
            .select("hub", F.col("host").alias("page"), "party", *carried)
        )
        indexed = members.join(probes.select(*_PAGE, "party").distinct(), list(_PAGE))
        return probes.selectExpr("*", "true AS probes", "false AS indexed").unionByName(
            indexed.selectExpr(*probes.columns, "false AS probes", "true AS indexed")
        )

    def _join_within(
        self, members: DataFrame, keys: tuple, every_link: bool
    ) -> DataFrame:
        schema = f"{members.schema.toDDL()}, links array<struct<other: bigint, jaccard: double>>"
        threshold = self._threshold
        return members.groupBy(*keys).applyInArrow(
            lambda page: _join_page(page, threshold, every_link), schema
        )

    def _tally_within(self, members: DataFrame, keys: tuple) -> DataFrame:
        threshold = self._threshold
        return members.groupBy(*keys).applyInArrow(
            lambda page: _count_page_links(page, threshold),
            f"{members.schema.toDDL()}, near bigint",
        )


def _prepare_members_for_counting(assignments: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the set's ``copies`` count, ``hubs`` and initial ``root`` (itself) to each page assignment.

    Two sets may share several hubs, but their link is counted only at the smallest one. To ensure
    they are compared there, each set uses its loosest overlap bound in every page. Hubs are unbounded.
    """
    is_hub = F.bool_or(F.col("node") == F.col("hub"))
    per_node = assignments.groupBy("node").agg(
        F.collect_set("hub").alias("hubs"),
        F.when(~is_hub, F.max("max_overlap")).alias("max_overlap"),
    )
    enriched = per_node.join(sets.selectExpr("node", "copies", "node AS root"), "node")
    return assignments.drop("max_overlap").join(enriched, "node")


def _find_set_representatives(
    sets: DataFrame, edges: DataFrame, store: Materializer
) -> DataFrame:
    """Map each ``set_id`` to its ``leader``, the first row of its connected component."""
    linked = store(sets.join(connected_components(edges), "node"))
    representatives = linked.groupBy("component").agg(F.min("first").alias("leader"))
    per_set = lookup_join(linked, representatives, "component").select(
        "set_id", "leader"
    )
    return sets.join(per_set, "set_id", "left").select(
        "set_id", F.coalesce("leader", "first").alias("leader")
    )


def _count_links_per_set(sets: DataFrame, partial_counts: DataFrame) -> DataFrame:
    """Return each ``set_id`` with its ``first`` row and its per-row link count, ``n_links``."""
    totals = partial_counts.groupBy("node").agg(F.sum("near").alias("near"))
    n_links = F.col("copies") - 1 + F.zeroifnull("near")
    return sets.join(totals, "node", "left").select(
        "set_id", "first", n_links.alias("n_links")
    )


def _find_candidates(
    page: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe in a page with its candidate matches from the tree of indexed sets."""
    points = page["counts"].combine_chunks().flatten().to_numpy().reshape(len(page), -1)
    sizes = points.sum(axis=1)
    max_overlaps = page["max_overlap"].to_pylist()
    indexed = np.flatnonzero(page["indexed"].to_numpy())
    tree = CountTree(points[indexed])
    for probe in np.flatnonzero(page["probes"].to_numpy()):
        yield probe, indexed[
            tree.search(points[probe], max_overlaps[probe] or sizes[probe], threshold)
        ]


def _union_groups(labels: np.ndarray, members: np.ndarray, hub: int) -> None:
    """Merge the members' groups in place under one label, using the hub if it is one of theirs."""
    group_labels = np.unique(labels[members])
    if len(group_labels) > 1:
        labels[np.isin(labels, group_labels)] = (
            hub if hub in group_labels else group_labels[0]
        )


def _count_page_links(page: pa.Table, threshold: Fraction) -> pa.Table:
    """Verify a page's candidate pairs, recording only linked row counts and component labels."""
    hub = page["hub"][0].as_py()
    copies = page["copies"].to_numpy()
    roots = page["root"].to_numpy().copy()
    link_counts = np.zeros(len(page), np.int64)
    shingle_sets = RaggedArray.from_binary(page["shingles"], np.uint64)
    sets = _PageSets(shingle_sets)
    sizes = shingle_sets.sizes
    hub_lists = page["hubs"].combine_chunks().cast(pa.list_(pa.int64()))
    hubs = RaggedArray.of_sizes(
        hub_lists.flatten().to_numpy(), hub_lists.value_lengths().to_numpy()
    )
    lower_hubs = hubs.where(hubs.values < hub)
    lower_hub_sets = _PageSets(lower_hubs)

    for probe, candidates in _find_candidates(page, threshold):
        candidates = candidates[candidates != probe]
        if lower_hubs.sizes[probe]:
            candidates = candidates[lower_hub_sets.overlaps(probe, candidates) == 0]
        if len(candidates):
            overlaps = sets.overlaps(probe, candidates)
            linked = candidates[
                meets_jaccard_threshold(
                    threshold, overlaps, sizes[probe], sizes[candidates]
                )
            ]
            link_counts[probe] = copies[linked].sum()
            _union_groups(roots, np.append(linked, probe), hub)

    page = page.set_column(page.column_names.index("root"), "root", pa.array(roots))
    page = page.set_column(page.column_names.index("hubs"), "hubs", hub_lists)
    return page.append_column("near", pa.array(link_counts))


def _join_page(page: pa.Table, threshold: Fraction, every_link: bool) -> pa.Table:
    """Find candidates for each probe in the page's tree and verify them against the shingles."""
    hub = page["hub"][0].as_py()
    nodes = page["node"].to_numpy()
    anchors = page["anchor"].to_numpy().copy()
    shingle_sets = RaggedArray.from_binary(page["shingles"], np.uint64)
    sets = _PageSets(shingle_sets)
    sizes = shingle_sets.sizes

    links: list[list] = [[] for _ in nodes]
    for probe, pending in _find_candidates(page, threshold):
        # Verify a few of the likeliest candidates first, since one link can make the rest redundant.
        batch_size = 1
        while len(pending := pending[anchors[pending] != anchors[probe]]):
            batch_size *= 8
            candidates = pending[:batch_size]
            pending = pending[batch_size:]
            overlaps = sets.overlaps(probe, candidates)
            is_linked = meets_jaccard_threshold(
                threshold, overlaps, sizes[probe], sizes[candidates]
            )
            if every_link:
                similarities = overlaps / (sizes[probe] + sizes[candidates] - overlaps)
                links[probe] += zip(
                    nodes[candidates[is_linked]], similarities[is_linked]
                )
            elif is_linked.any():
                _union_groups(anchors, np.append(candidates[is_linked], probe), hub)

    link_type = pa.list_(pa.struct({"other": pa.int64(), "jaccard": pa.float64()}))
    page = page.set_column(
        page.column_names.index("anchor"), "anchor", pa.array(anchors)
    )
    return page.append_column("links", pa.array(links, link_type))


class _PageSets:
    """A page's sets with dictionary-encoded shingles, so that membership is an array lookup."""

    def __init__(self, sets: RaggedArray):
        codes, uniques = pd.factorize(sets.values)
        self._sets = sets.holding(codes)
        self._held = np.zeros(len(uniques), bool)

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of the probe set with each candidate set."""
        candidate_sets = self._sets.take(candidates)
        self._held[self._sets[probe]] = True
        intersection_sizes = candidate_sets.holding(
            self._held[candidate_sets.values]
        ).sums(np.int64)
        self._held[self._sets[probe]] = False
        return intersection_sizes


def _node_id() -> Column:
    return F.xxhash64("doc_id", "text").alias("node")


def _id_sort_key() -> Column:
    """Return a sort key that orders rows by id, nulls last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "node")


def _sum_counts(counts: Column) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("bigint"), lambda total, count: total + count
    )
