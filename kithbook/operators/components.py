"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration merges every node into its lowest-hash neighbour. This shrinks the graph by a constant
factor on average, so even a long chain needs only O(log n) iterations on ever smaller graphs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithbook.operators.joins import lookup
from kithbook.operators.skew import salted_key
from kithbook.sources.workspace import ScratchSpace


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to its component's representative ``label``.

    The label is one of the component's nodes. The result is backed by tables in ``scratch``.
    """
    edges = scratch.materialize(edges)
    levels = []
    while not levels or not edges.isEmpty():
        levels.append(
            scratch.materialize(_label_by_min_neighbour(edges, seed=len(levels)))
        )
        edges = scratch.materialize(_contract_edges(edges, levels[-1]))
    labels = levels.pop()
    for level in reversed(levels):
        join_key = salted_key(level, "label", spread_by="node")
        joined = lookup(
            level, labels.toDF("label", "final"), join_key, "left", splittable=True
        )
        labels = joined.select("node", F.coalesce("final", "label").alias("label"))
    return labels


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node among itself and its neighbours.

    The first iteration compares raw IDs, since callers usually link a group to its lowest ID.
    """

    def priority(node_col: str) -> Column:
        return F.xxhash64(node_col, F.lit(seed)) if seed else F.col(node_col)

    min_endpoint = F.when(priority("a") < priority("b"), F.col("a")).otherwise(
        F.col("b")
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("label")
        )
        .groupBy("node")
        .agg(F.min_by("label", priority("label")).alias("label"))
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels, then drop self-loops and deduplicate."""
    key_a = salted_key(edges, "a", spread_by="b")
    key_b = salted_key(edges, "b", spread_by="a")
    with_a_labels = lookup(edges, labels.toDF("a", "x"), key_a, splittable=True)
    return (
        lookup(with_a_labels, labels.toDF("b", "y"), key_b, splittable=True)
        .filter(F.col("x") != F.col("y"))
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .distinct()
    )
