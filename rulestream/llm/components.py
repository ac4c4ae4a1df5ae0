"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulestream.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """Label each node of ``links(a, b)`` with the smallest node it is connected to.

    Alternates two rewrites until nothing changes: every node points its larger
    neighbours at its smallest neighbour, then every node and its smaller
    neighbours at the smallest of them. The links shrink to one star for each
    component in a number of steps that grows with the logarithm of the graph.
    Links with a null end and links of a node with itself are ignored. Returns
    ``(node, component)`` for the nodes that have a link.
    """
    a, b = F.col("a"), F.col("b")
    state = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    state, before = written(state, "components"), None
    while (now := _digest(state)) != before:
        before = now
        both = state.union(state.select(b.alias("a"), a.alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        up = both.join(lowest, "a").where(b > a).select(b.alias("a"), F.col("low").alias("b"))
        lowest = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(lowest, "a").where(b != F.col("low")).select(b.alias("a"), F.col("low").alias("b"))
        state = written(down.union(lowest.select("a", F.col("low").alias("b"))).distinct(), "components")
    roots = state.select(b.alias("node"), b.alias("component")).distinct()
    return state.select(a.alias("node"), b.alias("component")).union(roots)


def _digest(state: DataFrame) -> tuple:
    return tuple(state.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
