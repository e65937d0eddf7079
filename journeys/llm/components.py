"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeys.llm.common import checkpointed, join_frequent_apart


def _large_star(edges: DataFrame, size: int) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node around it."""
    around = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = around.groupBy("node").agg(F.min("other").alias("least"), F.count("*").alias("n"))
    least = least.select("node", F.least("node", "least").alias("least"), "n")
    moved = join_frequent_apart(around.where("other > node"), least, "node", 2 * size)
    return moved.select(F.col("other").alias("high"), F.col("least").alias("low"))


def _small_star(edges: DataFrame, size: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"), F.count("*").alias("n"))
    moved = join_frequent_apart(edges, least, "high", size).where("low > least").select("low", "least")
    return moved.union(least.select("high", "least")).toDF("high", "low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links``, whose two columns are node ids; the root is the smallest node reachable.

    Alternates two steps that each keep the components (Kiveris et al., 2014)
    until every node points straight at its root, which takes a number of
    rounds logarithmic in the size of a component. Each round is checkpointed.
    The links of a node with very many are not gathered in one task.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = checkpointed(edges.distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state or not now[0]:
            break
        state = now
        edges = checkpointed(_small_star(_large_star(edges, now[0]), now[0]))
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return edges.toDF("node", "root").union(roots)
