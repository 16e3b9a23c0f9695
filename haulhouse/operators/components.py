"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and the
algorithm never increases the edge count or collects a node's neighbours in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, greatest, least

from haulhouse.operators.joins import join_on, join_summary
from haulhouse.storage.scratch import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the minimum node of its component.

    Root nodes have no row of their own in the result.
    """
    oriented_edges = materialize(_orient_edges(edges))
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
    return oriented_edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger `node` to the smaller `root`; drop duplicates and self-loops."""
    endpoints = edges.columns
    oriented = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    return oriented.filter("node != root").distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node of its neighbourhood."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    # One root may have most of the edges, so use a join that broadcasts or splits skewed partitions.
    joined = join_summary(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    joined = join_on(edges, _find_min_neighbours(edges), ["node"])
    return _orient_edges(joined.select(explode(array("node", "root")), "lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (member, roots, is_root)"
    )
    role_counts = roles.groupBy("member").agg(
        (F.sum("roots") + F.max("is_root")).alias("roles")
    )
    return role_counts.filter("roles > 1").isEmpty()
