"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import Scratch


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Component of every linked node: (node, component), the component named by its smallest node.

    Alternates two steps until nothing changes. First each node ties its larger neighbours to the
    smallest node it sees; then each node ties its smaller neighbours and itself to that node. Both
    are a minimum per node and a join back, so a node with any number of links is never gathered
    into one task, and the number of rounds grows with the logarithm of the longest chain. Links to
    null or to the node itself are ignored; nodes without links are not in the result.
    """
    scratch = Scratch("components")
    edges = scratch.keep(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))
                         .where(f"`{a}` is not null and `{b}` is not null and node != near").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("near").alias("component")).unionByName(
                edges.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct())
        both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.min("near").alias("low")).select("node", F.least("node", "low").alias("low"))
        tied = both.join(least, "node").where("near > node").select(F.col("near").alias("node"), F.col("low").alias("near"))
        tied = tied.distinct()
        least = tied.groupBy("node").agg(F.min("near").alias("low"))
        tied = (tied.join(least, "node").where("near != low").select(F.col("near").alias("node"), F.col("low").alias("near"))
                .unionByName(least.select("node", F.col("low").alias("near"))).distinct())
        after = scratch.keep(tied)
        scratch.drop(edges)
        edges, before = after, state
