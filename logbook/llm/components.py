"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbook.llm.shared import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has whole numbers ``a`` and ``b`` without nulls; direction, repeats and links of a node
    to itself don't matter.  Columns: node, component.  Nodes without a link to another are left out.

    Alternates two steps until nothing changes: every node links its larger neighbours, then its
    smaller ones, to the smallest neighbour.  The number of links never grows, a node with very many
    neighbours is halved by partial aggregation and split joins, and each round is written, so a lost
    executor costs one round at most.  The number of rounds grows with the logarithm of the nodes.
    """
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        pairs = larger.join(least, "a")
        smaller = pairs.select("b", "m").union(pairs.select("a", "m")).toDF("a", "b").where("a != b").distinct()
        edges = saved(smaller, "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.toDF("node", "component")
        state = now
