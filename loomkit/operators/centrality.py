"""Weight of the nodes of a directed graph by the weight of those that link to them (PageRank)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from loomkit.session import stored


def link_ranks(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """(node, n_in, n_out, score) of every node of the distinct links (src, dst); scores add up to 1.

    Nodes without links of their own pass their score to all nodes alike.  That only scales all
    scores, so rounds leave it out and the end result is divided by its sum.  A round sends on what the
    round before added, until no score grows by more than ``tolerance`` of itself; additions shrink by
    ``damping`` a round, so a score misses about ``damping / (1 - damping)`` times that at most.
    """
    links = stored(links, "links")
    ends = links.select(F.inline(F.array(
        F.struct(F.col("src").alias("node"), F.lit(0).alias("into"), F.lit(1).alias("out")),
        F.struct(F.col("dst").alias("node"), F.lit(1).alias("into"), F.lit(0).alias("out")))))
    nodes = stored(ends.groupBy("node").agg(F.sum("into").alias("n_in"), F.sum("out").alias("n_out")), "nodes")
    shares = stored(links.join(nodes.withColumnRenamed("node", "src"), "src").select(
        "src", "dst", (F.lit(damping) / F.col("n_out")).alias("share")), "shares")
    scores, growth = nodes.select("node", F.lit(1.0).alias("score"), F.lit(1.0).alias("added")), 1.0
    while growth > tolerance:
        sent = shares.join(scores.where("added > 0").select(F.col("node").alias("src"), "added"), "src").select(
            F.col("dst").alias("node"), (F.col("added") * F.col("share")).alias("added"))
        grown = scores.select("node", "score", F.lit(0.0).alias("added")).unionByName(
            sent.select("node", F.col("added").alias("score"), "added")).groupBy("node").agg(
            F.sum("score").alias("score"), F.sum("added").alias("added"))
        seen = Observation()
        scores = stored(grown.observe(seen, F.max(F.col("added") / F.col("score")).alias("growth")), "scores")
        growth = seen.get["growth"] or 0.0
    total = scores.agg(F.sum("score")).first()[0] or 1.0
    return nodes.join(scores, "node").select("node", "n_in", "n_out", (F.col("score") / total).alias("score"))
