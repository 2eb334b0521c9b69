"""Connected components of a large graph by joins and minima, with no step that holds the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.storage import saved


def _hang(edges: DataFrame, nearest: DataFrame, keep) -> DataFrame:
    """Re-hang the neighbours of each node on the smallest node it knows."""
    return (edges.join(nearest, "a").where(keep).select(F.col("b").alias("a"), F.col("low").alias("b"))
            .where("a <> b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; the component is its smallest node.

    Alternates large-star and small-star steps: each hangs nodes on smaller ones until every
    component is a star around its smallest node, in about log(n) rounds.  A node with very many
    neighbours costs one partial minimum per task and a join that adaptive execution can split.
    Self-loops give a component of one node; an empty table gives none; NULL ends are ignored.
    """
    edges = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    nodes = saved(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "nodes")
    current = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "edges")
    mark = None
    while True:
        row = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if tuple(row) == mark or not row[0]:
            break
        mark = tuple(row)
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = _hang(both, low, F.col("b") > F.col("a")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = _hang(large, low, F.lit(True)).unionByName(low.select("a", F.col("low").alias("b")))
        current = saved(small.distinct(), "edges")
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(stars, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
