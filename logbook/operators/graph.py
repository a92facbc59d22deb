"""Route-network analytics: hops from the hub, connected groups and PageRank of airports.

The network is built from flights by aggregation, so its size is bounded by
the number of distinct airport pairs, not by the number of flights.  The
algorithms iterate Spark joins over it; every iteration's result is
checkpointed to the shared checkpoint folder, which cuts the lineage and lets
a lost executor cost one iteration at most.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAMPING = 0.85


def route_weights(legs: DataFrame) -> DataFrame:
    """Directed routes with their flight counts: ``src, dst, w``."""
    return legs.groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst")).agg(F.count(F.lit(1)).alias("w"))


def busiest_origin(edges: DataFrame) -> DataFrame:
    """The origin code with the most flights, ties by smallest code (one row: ``iata``), from counted routes."""
    per_origin = edges.groupBy(F.col("src").alias("iata")).agg(F.sum("w").alias("n"))
    return per_origin.orderBy(F.desc("n"), F.asc("iata")).limit(1).select("iata")


def hops_from(edges: DataFrame, source: DataFrame) -> DataFrame:
    """Fewest directed edges from ``source`` (one row, ``iata``) to every reachable code.

    Breadth-first: each round joins the newest frontier with the edges and
    keeps codes not reached before.  Columns: iata, hops.
    """
    links = edges.select("src", "dst").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    reached = source.select("iata", F.lit(0).alias("hops")).checkpoint()
    frontier = reached.select("iata")
    depth = 0
    while True:
        depth += 1
        step = frontier.join(links, frontier["iata"] == links["src"]).select(F.col("dst").alias("iata")).distinct()
        new = step.join(reached, "iata", "left_anti").checkpoint()
        if new.isEmpty():
            break
        reached = reached.unionByName(new.select("iata", F.lit(depth).alias("hops"))).checkpoint()
        frontier = new
    links.unpersist()
    return reached.select("iata", F.col("hops").cast("int").alias("hops"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected groups of codes, links taken in both directions.

    Every code starts labelled with itself; each round a code takes the
    smallest label among itself and its neighbours, until no label changes.
    ``component`` is the smallest code of the group in binary order.
    Columns: iata, component, component_size.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = both.filter(F.col("src") != F.col("dst")).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    labels = both.select(F.col("src").alias("iata")).distinct().withColumn("component", F.col("iata")).checkpoint()
    while True:
        offered = links.join(labels, links["src"] == labels["iata"]).groupBy(F.col("dst").alias("iata")).agg(
            F.min("component").alias("offer")
        )
        updated = labels.join(offered, "iata", "left").select(
            "iata", F.least(F.col("component"), F.coalesce(F.col("offer"), F.col("component"))).alias("component")
        ).checkpoint()
        changed = updated.join(labels.withColumnRenamed("component", "old"), "iata").filter(
            F.col("component") != F.col("old")
        )
        labels = updated
        if changed.isEmpty():
            break
    links.unpersist()
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("iata", "component", "component_size")


def pagerank(
    edges: DataFrame, damping: float = DAMPING, tol: float = 1e-11, max_iter: int = 1000, rounds_per_checkpoint: int = 10
) -> DataFrame:
    """Weighted PageRank of the codes of ``edges`` (``src, dst, w``), self-loops excluded.

    r(v) = (1-d)/N + d * (sum over o->v of r(o) * w(o,v) / W(o) + D/N), where
    W(o) is o's outgoing weight and D the rank held by codes without outgoing
    edges; ranks sum to 1.  Since every non-dangling code passes on all of its
    rank, D = 1 - (total inflow), so a round is r(v) = (1 - d * total
    inflow)/N + d * inflow(v): it reads the previous ranks once, and
    ``rounds_per_checkpoint`` rounds are planned lazily between checkpoints.
    Iteration stops when the summed absolute change across a checkpoint
    interval falls below ``tol``; ranks that still change after ``max_iter`` rounds raise.  The total inflow is a sum over one row per
    code, so its single-partition window is bounded by the number of airports.
    Columns: iata, rank.
    """
    links = edges.filter(F.col("src") != F.col("dst"))
    out = links.groupBy("src").agg(F.sum("w").alias("out_w"))
    share = links.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint()
    nodes = (
        links.select(F.col("src").alias("iata")).unionByName(links.select(F.col("dst").alias("iata"))).distinct().checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("iata", F.lit(0.0).alias("rank"))
    no_inflow = nodes.select("iata", F.lit(0.0).alias("inflow"))
    ranks = nodes.select("iata", F.lit(1.0 / n).alias("rank")).checkpoint()
    previous = ranks
    for i in range(1, max_iter + 1):
        passed = share.join(ranks.withColumnRenamed("iata", "src"), "src").select(
            F.col("dst").alias("iata"), (F.col("rank") * F.col("p")).alias("inflow")
        )
        inflow = no_inflow.unionByName(passed).groupBy("iata").agg(F.sum("inflow").alias("inflow"))
        total = F.sum("inflow").over(Window.partitionBy())
        ranks = inflow.select(
            "iata", ((F.lit(1.0) - F.lit(damping) * total) / F.lit(n) + F.lit(damping) * F.col("inflow")).alias("rank")
        )
        if i % rounds_per_checkpoint and i != max_iter:
            continue
        ranks = ranks.checkpoint()
        change = ranks.join(previous.withColumnRenamed("rank", "old"), "iata").select(
            F.sum(F.abs(F.col("rank") - F.col("old")))
        ).first()[0]
        previous = ranks
        if change < tol:
            return ranks.select("iata", "rank")
    raise RuntimeError(f"ranks still changed by {change} after {max_iter} rounds")
