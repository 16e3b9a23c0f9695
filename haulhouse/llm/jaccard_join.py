"""Exact similarity self-join of shingle sets, using the Jaccard distance as a metric.

Pivots partition a region into Voronoi cells. By the triangle inequality, a document can match one
in another cell only if its distance to that cell's pivot exceeds the distance to its own by at most
twice the join radius, so only those documents are replicated. Each cell becomes a new region and is
joined recursively (Jacox and Samet, 2008): across Spark tasks until it fits in one, then locally.

Unrelated documents are at distance 1 from every pivot, so pivots cannot separate them. The initial
regions therefore come from `neighbourhoods`, a blocking step with no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
)

from haulhouse.llm.support import arrays, corpus
from haulhouse.llm.support.corpus import Columns, map_groups, select_columns
from haulhouse.llm.support.shingles import Similarity, neighbourhoods
from haulhouse.llm.support.texts import Texts
from haulhouse.operators.components import find_component_roots

PARTITION_BYTES = 4 << 20
NUM_PIVOTS = 8

_ROW_BYTES = 256
_ROUNDING_TOLERANCE = 1e-9
# Split a region only if its cells total at most this fraction of its candidate pairs.
_SPLIT_THRESHOLD = 0.75
_MEMBER_COLUMNS = ["region", "doc_id", "clan", "centrality", "text", "size"]
_EDGE_SCHEMA = "doc_id long, other_id long"


def find_duplicate_roots(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    region_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Map each non-root `doc_id` to `component_id`, the minimum id in its connected component.

    Pairs already known to be connected are skipped, so large duplicate clusters take linear time.
    """
    join = _MetricJoin(similarity, region_bytes, every_pair=False)
    roots = corpus.compute_and_materialize(
        documents.sparkSession, lambda: find_component_roots(join.links(documents))
    )
    return roots.toDF("doc_id", "component_id")


def with_similarity_components(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    region_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the minimum id in each row's connected component.

    Existing columns with these names are overwritten. Null or blank texts never match. Rows with
    the same id share a component. Rows with a null id never match and get a null `component_id`.
    """
    count_shingles = corpus.make_text_udf(
        lambda text: {"n_shingles": np.diff(similarity.shingles(Texts.of(text))[1])},
        "n_shingles long",
    )
    with_counts = corpus.with_struct_fields(
        documents.drop("component_id"), count_shingles("text")
    )
    joined = with_counts.join(
        find_duplicate_roots(documents, similarity, region_bytes), "doc_id", "left"
    )
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def find_similar_pairs(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    region_bytes: int = PARTITION_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts and a document-to-representative mapping.

    Each distinct text is represented by its minimum id. The first DataFrame has one row per pair of
    similar representatives, with `doc_id` > `other_id`. The second maps each `doc_id` to its
    `representative`. Rows with a null id or text are excluded from both.
    """
    texts = (
        corpus.select_text_with_id(documents)
        .dropna()
        .withColumn("digest", sha2("text", 256))
    )
    representatives = texts.groupBy("digest").agg(
        F.min("doc_id").alias("representative")
    )
    with_representative = texts.join(
        corpus.materialize_and_free_shuffle(representatives), "digest"
    )
    join = _MetricJoin(similarity, region_bytes, every_pair=True)

    def find_edges() -> DataFrame:
        deduplicated = with_representative.filter("doc_id = representative").select(
            "doc_id", "text"
        )
        return join.links(corpus.materialize_and_free_shuffle(deduplicated)).distinct()

    membership = with_representative.select("doc_id", "representative").distinct()
    return (
        corpus.compute_and_materialize(documents.sparkSession, find_edges),
        membership,
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components at 0.85 Jaccard similarity of 4-word shingles."""
    components = with_similarity_components(
        corpus.read_documents(spark, data_dir), Similarity(4, 0.85)
    )
    return components.select("doc_id", "n_shingles", "component_id")


class _ShingleSpace:
    """The shingle sets of one region, dictionary-encoded as integers starting at 0."""

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray, similarity: Similarity):
        vocabulary, self._shingles = np.unique(shingles, return_inverse=True)
        self._marks = np.zeros(len(vocabulary), bool)
        self._sizes = sizes
        self._bounds = arrays.sizes_to_bounds(sizes)
        self._ratio = similarity.ratio
        self._radius = 1 - similarity.threshold

    def compare(
        self, pivots: np.ndarray, members: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pivot-to-member Jaccard distances and a mask of pairs that meet the threshold."""
        sizes = self._sizes[members]
        shingles = self._shingles[arrays.concat_ranges(self._bounds[members], sizes)]
        starts = arrays.sizes_to_bounds(sizes)[:-1]
        intersection = np.empty((len(pivots), len(members)), np.int64)
        for row, pivot in enumerate(pivots):
            pivot_shingles = self._shingles[
                self._bounds[pivot] : self._bounds[pivot + 1]
            ]
            self._marks[pivot_shingles] = True
            intersection[row] = np.add.reduceat(
                self._marks[shingles], starts, dtype=np.int32
            )
            self._marks[pivot_shingles] = False
        union = self._sizes[pivots, None] + sizes - intersection
        return (
            1 - intersection / union,
            intersection * self._ratio.denominator >= union * self._ratio.numerator,
        )

    def cells(self, distances: np.ndarray) -> np.ndarray:
        """Return a mask of each cell's members, including boundary replicas from earlier cells."""
        pivots = np.arange(len(distances))[:, None]
        nearest_pivots = len(distances) - 1 - distances[::-1].argmin(axis=0)
        in_window = (
            distances - distances.min(axis=0) <= 2 * self._radius + _ROUNDING_TOLERANCE
        )
        return in_window & (pivots >= nearest_pivots)


@dataclass(frozen=True)
class _MetricJoin:
    """Finds all similar pairs if `every_pair` is set, or just enough to connect each component.

    The `clan` column is a cluster label: the id of a document that the member is known to be
    connected to, initially its own id.
    """

    similarity: Similarity
    region_bytes: int
    every_pair: bool

    def links(self, documents: DataFrame) -> DataFrame:
        """Return similarity edges with `doc_id` > `other_id`, possibly with duplicates."""
        non_blank = corpus.select_keyed_text(documents).filter(col("text").rlike(r"\S"))
        # Use a sort-merge join: memberships grow with the corpus, however well their files compress.
        assigned = (
            neighbourhoods(documents, self.similarity)
            .hint("merge")
            .join(non_blank, "doc_id")
        )
        size = octet_length("text").cast("long") + _ROW_BYTES
        members = assigned.withColumns({"clan": col("doc_id"), "size": size}).select(
            _MEMBER_COLUMNS
        )
        leaf_regions, edges = [], []
        for depth in count():
            members = corpus.materialize_and_free_shuffle(members)
            oversized = self._too_large(members)
            if oversized.isEmpty():
                leaf_regions.append(members)
                break
            leaf_regions.append(members.join(oversized, "region", "anti"))
            compared = corpus.materialize_and_free_shuffle(
                self._measure(members.join(oversized, "region"), depth)
            )
            edges.append(compared.select("doc_id", explode("linked").alias("other_id")))
            splittable = self._worth_splitting(compared)
            leaf_regions.append(
                self._tiles(compared.join(splittable, "region", "anti"))
            )
            cells = compared.join(splittable, "region").withColumn(
                "cell", explode("cells")
            )
            members = cells.withColumn("region", xxhash64("region", "cell")).select(
                _MEMBER_COLUMNS
            )

        regions = reduce(DataFrame.unionByName, leaf_regions)
        n_buckets = (
            1 + 4 * (regions.agg(F.sum("size")).first()[0] or 0) // self.region_bytes
        )
        bucketed = regions.withColumn("load", pmod(xxhash64("region"), n_buckets))
        edges.append(
            map_groups(bucketed.groupBy("load"), self._join_regions, _EDGE_SCHEMA)
        )
        endpoints = ("doc_id", "other_id")
        all_edges = reduce(DataFrame.unionByName, edges).filter("doc_id != other_id")
        return all_edges.select(
            greatest(*endpoints).alias("doc_id"), least(*endpoints).alias("other_id")
        )

    def _too_large(self, members: DataFrame) -> DataFrame:
        """Return regions over `region_bytes` with more than two members, and their `total` size."""
        totals = members.groupBy("region").agg(
            F.sum("size").alias("total"), F.count("*").alias("members")
        )
        is_oversized = (col("total") > self.region_bytes) & (col("members") > 2)
        return corpus.materialize_and_free_shuffle(
            totals.filter(is_oversized).select("region", "total")
        )

    def _blocks(self, size: Column, share: float = 1.0) -> Column:
        return ceil(size / (share * self.region_bytes))

    def _measure(self, members: DataFrame, depth: int) -> DataFrame:
        """Compare each slice of an oversized region to its pivots, adding `cells` and `linked`."""
        row_hash = xxhash64("doc_id", "text", lit(depth))
        sliced = members.distinct().withColumn(
            "slice", pmod(row_hash, self._blocks(col("total")))
        )

        def select_pivots(score: Column, *group_keys: Column) -> DataFrame:
            top_member = max_by(struct(*_MEMBER_COLUMNS), score).alias("pivot")
            return (
                members.groupBy("region", *group_keys).agg(top_member).select("pivot.*")
            )

        # Random pivots cover a sparse region, while a central pivot matches most of a dense one.
        pivots = select_pivots(row_hash, pmod(row_hash, NUM_PIVOTS - 1)).union(
            select_pivots(struct("centrality", row_hash))
        )
        pivots = sliced.select("region", "slice").distinct().join(pivots, "region")
        rows = pivots.withColumn("is_pivot", lit(True)).unionByName(
            sliced.drop("total").withColumn("is_pivot", lit(False))
        )
        schema = (
            "region long, doc_id long, clan long, centrality long, text string, size long, "
            "cells array<long>, linked array<long>"
        )
        return map_groups(rows.groupBy("region", "slice"), self._measure_slice, schema)

    def _measure_slice(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        batch = batch.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        is_pivot = np.asarray(batch["is_pivot"])
        doc_ids = batch["doc_id"].to_numpy()
        pivots = np.flatnonzero(is_pivot)
        members = np.flatnonzero(~is_pivot)
        shingles, bounds = self.similarity.shingles(Texts.of(batch["text"]))
        space = _ShingleSpace(shingles, np.diff(bounds), self.similarity)
        distances, is_match = space.compare(pivots, members)

        cluster_ids = batch["clan"].to_numpy().copy()
        if not self.every_pair:
            # Each pivot is also a member of some slice, which emits the pivot-to-pivot edges.
            pivot_cluster_ids = doc_ids[pivots]
            for match_mask in space.compare(pivots, pivots)[1]:
                _merge_clusters(pivot_cluster_ids, match_mask)
            has_match = is_match.any(axis=0)
            cluster_ids[members[has_match]] = pivot_cluster_ids[
                is_match.argmax(axis=0)[has_match]
            ]

        def to_list_array(mask: np.ndarray, values: np.ndarray) -> pa.Array:
            bounds = arrays.sizes_to_bounds(mask.sum(axis=0))
            return pa.ListArray.from_arrays(bounds, values[np.nonzero(mask.T)[1]])

        yield select_columns(batch, _MEMBER_COLUMNS, members) | {
            "clan": cluster_ids[members],
            "cells": to_list_array(space.cells(distances), np.arange(len(pivots))),
            "linked": to_list_array(is_match, doc_ids[pivots]),
        }

    def _worth_splitting(self, compared: DataFrame) -> DataFrame:
        """Return the regions where splitting into cells substantially reduces candidate pairs."""
        assignments = compared.select(
            "region", posexplode("cells").alias("nth", "cell")
        )
        cell_counts = assignments.groupBy("region", "cell").agg(
            F.count("*").alias("members"), count_if(col("nth") == 0).alias("own")
        )
        should_split = F.sum(F.pow("members", 2)) <= _SPLIT_THRESHOLD * F.pow(
            F.sum("own"), 2
        )
        regions = cell_counts.groupBy("region").agg(should_split.alias("saves"))
        return corpus.materialize_and_free_shuffle(
            regions.filter("saves").select("region")
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Split regions too dense for pivots into blocks and create one region per block pair.

        The largest cluster gets dedicated blocks, which need not be compared with each other. In a
        region of duplicates and near-duplicates, that cluster contains almost every member.
        """
        clusters = members.groupBy("region", "clan").agg(
            F.sum("size").alias("size"), F.count("*").alias("members")
        )
        largest = F.max(struct("size", "clan", "members"))
        remaining = {name: F.sum(name) - largest[name] for name in ("size", "members")}
        layouts = clusters.groupBy("region").agg(
            largest["clan"].alias("core"),
            least(self._blocks(remaining["size"], 0.5), remaining["members"]).alias(
                "outer"
            ),
            least(self._blocks(largest["size"], 0.5), largest["members"]).alias(
                "inner"
            ),
        )
        row_hash = xxhash64("doc_id", "text")
        n_outer = col("outer")
        n_inner = col("inner")
        in_largest = col("clan") == col("core")
        block = when(in_largest, n_outer + pmod(row_hash, n_inner)).otherwise(
            pmod(row_hash, n_outer)
        )
        partner_blocks = sequence(
            lit(0), when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
        )
        with_layout = members.join(
            corpus.materialize_and_free_shuffle(layouts.filter(n_outer > 0)), "region"
        )
        paired = with_layout.withColumn("block", block).withColumn(
            "partner", explode(partner_blocks)
        )
        tile_id = xxhash64(
            "region", least("block", "partner"), greatest("block", "partner")
        )
        return paired.withColumn("region", tile_id).select(_MEMBER_COLUMNS)

    def _join_regions(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        batch = batch.sort_by([("region", "ascending"), ("doc_id", "ascending")])
        shingles, bounds = self.similarity.shingles(Texts.of(batch["text"]))
        doc_ids = batch["doc_id"].to_numpy()
        cluster_ids = batch["clan"].to_numpy().copy()
        starts, counts = arrays.find_runs(arrays.changes(batch["region"].to_numpy()))
        for start, end in zip(starts[counts > 1], (starts + counts)[counts > 1]):
            sizes = np.diff(bounds[start : end + 1])
            space = _ShingleSpace(
                shingles[bounds[start] : bounds[end]], sizes, self.similarity
            )
            for pivot, neighbours in _find_pivot_edges(space, cluster_ids[start:end]):
                if self.every_pair:
                    pivot_id = doc_ids[start + pivot]
                    neighbour_ids = doc_ids[start + neighbours]
                    yield {
                        "doc_id": np.full_like(neighbour_ids, pivot_id),
                        "other_id": neighbour_ids,
                    }
                else:
                    _merge_clusters(cluster_ids[start:end], neighbours)
        yield {"doc_id": doc_ids, "other_id": cluster_ids}


def _find_pivot_edges(
    space: _ShingleSpace, cluster_ids: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Self-join one region recursively, yielding each pivot and its matches, including itself.

    The caller may merge `cluster_ids` in place as edges are yielded. Pivots are chosen from outside
    the largest cluster, and recursion stops when a region contains a single cluster.
    """
    pending = [np.argsort(arrays.mix64(np.arange(len(cluster_ids))))]
    while pending:
        members = pending.pop()
        labels, sizes = np.unique(cluster_ids[members], return_counts=True)
        if len(labels) < 2:
            continue
        pivot_indices = np.flatnonzero(cluster_ids[members] != labels[sizes.argmax()])[
            :NUM_PIVOTS
        ]
        distances, is_match = space.compare(members[pivot_indices], members)
        for pivot, match_mask in zip(members[pivot_indices], is_match):
            if match_mask.sum() > 1:
                yield pivot, members[match_mask]
        remaining = np.delete(members, pivot_indices)
        if len(remaining) > 1:
            cells = space.cells(np.delete(distances, pivot_indices, axis=1))
            should_split = (
                np.square(cells.sum(axis=1)).sum()
                <= _SPLIT_THRESHOLD * len(remaining) ** 2
            )
            pending += (
                [remaining[cell] for cell in cells] if should_split else [remaining]
            )


def _merge_clusters(cluster_ids: np.ndarray, members: np.ndarray) -> None:
    """Merge the clusters containing `members` in place, keeping the minimum cluster id."""
    labels = cluster_ids[members]
    cluster_ids[np.isin(cluster_ids, labels)] = labels.min()
