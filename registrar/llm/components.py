"""Connected components of a graph that may be larger than any machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: (node, component), from edges (a, b).

    In each round every node joins its smallest neighbour, if that is smaller,
    and the edges are drawn anew between what has joined, until none is left.
    Nodes should be hashes: in random order even long chains shrink by a
    constant factor each round.  The component is one of its nodes.
    """
    left = materialize(edges.select("a", "b").where("a != b").distinct())
    found = None
    while not left.isEmpty():
        joins = left.union(left.select("b", "a")).groupBy("a").agg(F.least("a", F.min("b")).alias("joins"))
        if found is None:
            found = joins.toDF("node", "component")
        else:
            found = found.join(joins.toDF("component", "joins"), "component", "left").select(
                "node", F.coalesce("joins", "component").alias("component"))
        left = materialize(
            left.join(joins.toDF("a", "joins_a"), "a").join(joins.toDF("b", "joins_b"), "b")
            .select(F.least("joins_a", "joins_b").alias("a"), F.greatest("joins_a", "joins_b").alias("b"))
            .where("a != b").distinct())
    return left.toDF("node", "component") if found is None else materialize(found)
