"""Iterative graph jobs over domain-sharing edges, as DataFrame loops.

Each round is a join and an aggregation; the state is checkpointed into the
shared checkpoint folder every round, which cuts the lineage (plans stay small)
and lets a lost executor's work be re-read rather than recomputed from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from crawlscope.session import shared_dir


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component, size)``: component = smallest node of the connected component.

    Links are rewired until each component is a star around its smallest node. A round first
    ties a node's larger neighbours to its smallest one, then its smaller neighbours; this
    shortens paths by a factor, so that the rounds grow with the logarithm of the longest path."""
    links = _cut(edges.select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("near"))
                 .where(F.col(src).isNotNull() & F.col(dst).isNotNull()).distinct())
    loops = links.where("node = near").select("node")
    links = links.where("node > near")
    while True:
        both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        tied = (both.where("near > node").join(least, "node")
                .select(F.col("near").alias("node"), F.least("node", "least").alias("near")).distinct())
        least = tied.groupBy("node").agg(F.min("near").alias("least"))
        new = _cut(tied.join(least, "node").select(F.when(F.col("near") == F.col("least"), F.col("node"))
                                                   .otherwise(F.col("near")).alias("node"), F.col("least").alias("near"))
                   .distinct())
        stable = new.count() == links.count() and new.join(links, ["node", "near"], "left_anti").isEmpty()
        links = new
        if stable:
            break
    roots = links.select("near").unionByName(loops.select(F.col("node").alias("near"))).distinct()
    labels = (links.unionByName(roots.select(F.col("near").alias("node"), "near")
                                .join(links.select("node"), "node", "left_anti"))
              .select("node", F.col("near").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "label")
            .select("node", F.col("label").alias("component"), "size"))


def hops_from_start(edges: DataFrame, start: DataFrame, group: str = "publisher") -> DataFrame:
    """Breadth-first distances within each ``group``: ``(group, node, hops)`` with 0 for
    start nodes; unreachable nodes are absent. ``edges`` has (group, src, dst) in both
    directions; ``start`` has (group, node). There are as many rounds as the longest distance."""
    edges = _cut(edges.select(group, "src", "dst").distinct())
    visited = _cut(start.select(group, "node").distinct().withColumn("hops", F.lit(0)))
    frontier, hops = visited, 0
    while not frontier.isEmpty():
        hops += 1
        frontier = _cut(frontier.select(group, F.col("node").alias("src"))
                        .join(edges, [group, "src"])
                        .select(group, F.col("dst").alias("node")).distinct()
                        .join(visited, [group, "node"], "left_anti")
                        .withColumn("hops", F.lit(hops)))
        visited = visited.unionByName(frontier)
    return visited
