"""Graph jobs that walk or peel a graph round by round, each round stored before the next.

* ``hop_distances`` searches breadth first.  In an undirected graph the neighbours of
  one level lie in that level or in the two next to it, so a round looks at the last two
  levels and never at everything visited.
* ``truss_numbers`` starts from the triangles of each edge and lowers an edge's number to
  what its triangles can bear, until nothing changes (Sariyuce et al., VLDB 2018).  All edges move
  at once, so dense graphs need tens of rounds where peeling one edge level after another needs
  one or more for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomkit.operators.graph import simple_edges, symmetrize, triangles
from loomkit.session import stored, work_dir


def hop_distances(parsed: DataFrame, start: str) -> DataFrame:
    """(vertex, hops): links on a shortest path from ``start``; null for vertices it does not reach.

    ``parsed`` has one edge (x, y) per row.  Vertices seen only in self-loops are listed too.
    """
    spark = parsed.sparkSession
    vertices = parsed.select(F.explode(F.array("x", "y")).alias("vertex")).distinct()
    links = stored(symmetrize(simple_edges(parsed), "u", "v"), "links")
    root = work_dir(spark, "hops")
    level, before, hops = vertices.where(F.col("vertex") == start), None, 0
    while True:
        path = f"{root}/hops={hops}"
        level.write.parquet(path)
        now = spark.read.schema("vertex string").parquet(path)
        if not now.limit(1).count():
            break
        reached = links.join(now.select(F.col("vertex").alias("src")), "src", "left_semi").select(F.col("dst").alias("vertex"))
        seen = now if before is None else now.unionByName(before)
        level, before, hops = reached.distinct().join(seen, "vertex", "left_anti"), now, hops + 1
    found = spark.read.schema("vertex string, hops int").parquet(root)
    return vertices.join(found, "vertex", "left").select("vertex", "hops")


def truss_numbers(simple: DataFrame) -> DataFrame:
    """(u, v, truss): the largest k for which the edge lies in the k-truss of the graph.

    ``simple`` has each edge once with u < v.  In a k-truss, every edge is in k - 2 or more
    triangles of its own edges.
    """
    edges = stored(simple.select(F.monotonically_increasing_id().alias("edge"), "u", "v"), "edges")
    corners = triangles(edges.select("u", "v"))
    for name, a, b in (("e0", "a", "b"), ("e1", "a", "c"), ("e2", "b", "c")):
        corners = corners.join(edges.select(F.col("u").alias(a), F.col("v").alias(b), F.col("edge").alias(name)), [a, b])
    corners = stored(corners.select("e0", "e1", "e2"), "triangles")
    sides = ("e0", "e1", "e2")
    level = stored(corners.select(F.explode(F.array(*sides)).alias("edge")).groupBy("edge").agg(
        F.count("*").alias("bears")), "support")
    total = level.agg(F.sum("bears")).first()[0]
    while total:
        held = corners
        for side in sides:
            held = held.join(level.select(F.col("edge").alias(side), F.col("bears").alias(f"_{side}")), side)
        offers = held.select(F.inline(F.array(*(
            F.struct(F.col(side).alias("edge"), F.least(*(f"_{s}" for s in sides if s != side)).alias("offer")) for side in sides))))
        # The largest h such that h triangles offer h or more: equal offers are counted before they are ranked.
        counts = offers.groupBy("edge", "offer").agg(F.count("*").alias("n"))
        down = Window.partitionBy("edge").orderBy(F.desc("offer")).rowsBetween(Window.unboundedPreceding, 0)
        borne = counts.select("edge", F.least("offer", F.sum("n").over(down)).alias("_h"))
        level = stored(borne.groupBy("edge").agg(F.max("_h").alias("bears")), "support")
        before, total = total, level.agg(F.sum("bears")).first()[0]
        if total == before:
            break
    return edges.join(level, "edge", "left").select(
        "u", "v", (F.coalesce("bears", F.lit(0)) + 2).cast("int").alias("truss"))
