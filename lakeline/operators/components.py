"""Connected components by alternating star contractions.

Edges are kept as (node, smaller neighbour).  A round links each node's larger neighbours to its
smallest neighbour, then does the same for its smaller ones, until every node points straight at
the smallest id of its group.  A chain of n nodes takes about log n rounds.

A node or token with very many edges is no bottleneck: its minimum is combined before the shuffle,
and the join that hands the minimum back is a plain shuffle join, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.config import work_root


def component_labels(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node of ``edges`` (columns ``a, b``; either order, repeats allowed).

    ``component`` is the smallest id of the node's group.  Edges that hold a null or join a node to
    itself are ignored, and nodes without another edge are left out.  Each round is checkpointed.
    """
    work_root(edges.sparkSession)
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).checkpoint()
    while True:
        # Stars are complete when every node has one smaller neighbour, which has none itself.
        ends = (links.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), "v"))))
                .groupBy("u").agg(F.min("v").alias("least"), F.max("v").alias("most")))
        if ends.where("least < most").isEmpty():
            return ends.select(F.col("u").alias("node"), F.col("least").alias("component"))
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        large = links.join(least.withColumnRenamed("u", "v"), "v", "left").select("u", F.coalesce("m", "v").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        # Of a node's links, the one to its smallest neighbour stays and the others join that neighbour to the rest.
        links = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v")).checkpoint()


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Group nodes that share a token (an e-mail, a phone number ...), directly or through a chain.

    ``nodes`` has one column ``node`` (every node, linked or not); ``links`` has ``node, token``.
    Returns ``node, component``; nodes without links are their own component.  Each token links its
    nodes to its smallest one, so a token shared by many nodes costs one edge per node.
    """
    links = links.select("node", "token").where("token IS NOT NULL")
    hubs = links.groupBy("token").agg(F.min("node").alias("a"))
    labels = component_labels(links.join(hubs, "token").select("a", F.col("node").alias("b")))
    return (nodes.select("node").distinct()
            .join(labels, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
