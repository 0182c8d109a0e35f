"""PageRank of grid cells in the trip-flow graph.

Nodes are ~1 km cells at either end of a change trip; an edge u -> v weighs
the number of trips from u to v (self-loops included).  Ranks are found by
power iteration on DataFrames: each step joins the rank vector to the
normalised edge list and sums contributions per destination; the rank mass
of cells without out-edges is spread evenly.  The rank vector is
checkpointed to the shared checkpoint folder every step, so lineage stays
short and a lost executor only repeats one step.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import grid_cell
from ..session import checkpoint_root

NODE = ["cell_lat", "cell_lon"]


def flow_edges(trips: DataFrame) -> DataFrame:
    """Weighted cell-to-cell edges of trips with coordinates at both ends."""
    t = trips.filter(F.col("from_lat").isNotNull() & F.col("from_lon").isNotNull()
                     & F.col("to_lat").isNotNull() & F.col("to_lon").isNotNull())
    return (t.groupBy(grid_cell("from_lat").alias("src_lat"), grid_cell("from_lon").alias("src_lon"),
                      grid_cell("to_lat").alias("dst_lat"), grid_cell("to_lon").alias("dst_lon"))
            .agg(F.count(F.lit(1)).cast("double").alias("w")))


def pagerank(edges: DataFrame, damping: float = 0.85, rel_tol: float = 1e-6) -> DataFrame:
    """Ranks (summing to 1) of the nodes of a weighted edge list.

    Iterates until the L1 change bounds every node's remaining relative error
    by ``rel_tol`` (the error after a step is at most ``change * d / (1 - d)``
    in L1, and no rank is below ``(1 - d) / N``).  A step shrinks the change at
    least by ``d``, which bounds the number of steps; if rounding keeps the
    ranks from settling within it, ``ArithmeticError`` is raised.  The edges and
    each rank vector are computed once and checkpointed to the shared folder.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    edges = edges.checkpoint()
    nodes = (edges.select(F.col("src_lat").alias("cell_lat"), F.col("src_lon").alias("cell_lon"))
             .unionByName(edges.select(F.col("dst_lat").alias("cell_lat"), F.col("dst_lon").alias("cell_lon")))
             .distinct())
    out_w = edges.groupBy("src_lat", "src_lon").agg(F.sum("w").alias("out_w"))
    links = (edges.join(out_w, on=["src_lat", "src_lon"])
             .select("src_lat", "src_lon", "dst_lat", "dst_lon", (F.col("w") / F.col("out_w")).alias("p"))
             .checkpoint())
    has_out = out_w.select(F.col("src_lat").alias("cell_lat"), F.col("src_lon").alias("cell_lon"),
                           F.lit(True).alias("has_out"))
    nodes = nodes.join(has_out, on=NODE, how="left").select(
        *NODE, F.coalesce("has_out", F.lit(False)).alias("has_out")).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(*NODE, F.lit(None).cast("double").alias("pagerank")).limit(0)
    tol = rel_tol * (1 - damping) / n * (1 - damping) / damping
    rank = nodes.select(*NODE, "has_out", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling = rank.agg(F.sum(F.when(~F.col("has_out"), F.col("rank")))).first()[0] or 0.0
    steps = math.ceil(math.log(tol / 2) / math.log(damping)) + 1
    for _ in range(steps):
        contrib = (links.join(rank.select(F.col("cell_lat").alias("src_lat"),
                                          F.col("cell_lon").alias("src_lon"), "rank"),
                              on=["src_lat", "src_lon"])
                   .groupBy(F.col("dst_lat").alias("cell_lat"), F.col("dst_lon").alias("cell_lon"))
                   .agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (rank.select(*NODE, "has_out", F.col("rank").alias("old"))
               .join(contrib, on=NODE, how="left")
               .select(*NODE, "has_out", "old",
                       (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank")))
        new = new.checkpoint()
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("change"),
                        F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling")).first()
        rank = new.drop("old")
        dangling = stats.dangling or 0.0
        if stats.change < tol:
            return rank.select(*NODE, F.col("rank").alias("pagerank"))
    raise ArithmeticError(f"ranks of {n} cells still change by {stats.change} after {steps} steps")


def cell_flow_rank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of cells over origin-destination trip counts."""
    return pagerank(flow_edges(trips), damping=damping)


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected edges (a, b): rows (node, component).

    A component is named by its smallest node.  Every step hangs each node's
    larger neighbours on its smallest neighbour, then its smaller ones, until
    only stars are left.  The number of steps grows with the logarithm of the
    longest chain, and each is checkpointed to the shared folder.
    """
    checkpoint_root(edges.sparkSession)
    stars = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hub = both.groupBy("a").agg(F.min("b").alias("hub"))
        up = both.filter("b > a").join(hub, on="a").select(F.col("b").alias("a"), F.least("a", "hub").alias("b")).distinct()
        hub = up.groupBy("a").agg(F.min("b").alias("hub"))
        down = up.join(hub, on="a").filter("b <> hub").select(F.col("b").alias("a"), F.col("hub").alias("b"))
        stars = hub.select("a", F.col("hub").alias("b")).unionByName(down).distinct().checkpoint()
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    hubs = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(hubs)
