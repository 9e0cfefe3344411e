"""Connected components of a graph of links (distributed union-find)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoverlake.llm.storage import saved


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that ``links`` connects with another.

    ``links`` holds pairs of numeric node ids in columns ``a`` and ``b``; the
    component is the smallest id reachable. Pairs with a null side are ignored
    and repeated or self links do no harm; an empty table gives an empty result.

    Each round hangs every node's larger neighbours below the smallest node it
    knows, then each node below its smallest parent, until all trees are stars.
    Minima are aggregated before they are shuffled, so a node with very many
    links puts no load on one task. Every round's links are checkpointed.
    """
    low, high = F.least(a, b), F.greatest(a, b)
    edges = saved(links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
                  .select(high.alias("u"), low.alias("v")).where("u > v").distinct())
    own = edges.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    while True:
        # large star: larger neighbours (and the node) hang below the smallest of the neighbourhood
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.where("m < u").select("u", F.col("m").alias("v"))).distinct())
        # small star: a node's smaller neighbours hang below the smallest of them
        parent = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(parent, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(parent.select("u", F.col("m").alias("v"))).distinct())
        edges = saved(small)
        # stars only: nobody has two parents and no parent has a parent
        state = edges.agg(F.count("*").alias("n"), F.count_distinct("u").alias("children")).first()
        if state["n"] == state["children"] and edges.join(
                edges.select(F.col("v").alias("parent")).distinct(), F.col("u") == F.col("parent"), "left_semi").isEmpty():
            break
    return own.join(edges, own["node"] == edges["u"], "left").select(
        "node", F.coalesce("v", "node").alias("component"))
