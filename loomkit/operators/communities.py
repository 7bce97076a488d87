"""Groups within a graph: vertices with similar neighbourhoods, and densely linked communities.

* ``similar_vertices`` is a set-similarity join with prefix filtering (Chaudhuri et al., ICDE 2006):
  neighbours are taken from the rarest on, and two vertices can be similar only if they share
  one of their first few.  Hubs come last in that order, so they rarely bring vertices together.
* ``communities`` moves vertices to the neighbouring community that raises modularity most, then
  merges each community to one vertex and starts again (Blondel et al., 2008).  Vertices move at
  once, half of them a round, so that neighbours do not just swap places.  There are many rounds,
  so their joins are merge joins: no table of vertices is collected on the driver to be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.operators.graph import connected_components, degrees, pairs_within_groups, simple_edges, symmetrize
from loomkit.operators.ranking import with_position
from loomkit.session import stored


def similar_vertices(simple: DataFrame, least_common: int = 3, one_in: int = 3) -> DataFrame:
    """(u, v, n_common, n_either, similarity) of all pairs u < v that share much of their neighbourhood.

    They share ``least_common`` neighbours or more, and at least one in ``one_in`` of all vertices next to either.
    """
    deg = stored(degrees(simple), "degrees")
    links = stored(symmetrize(simple, "u", "v", "x", "near"), "links")
    sized = links.join(deg.select(F.col("vertex").alias("x"), F.col("degree").alias("size")), "x").where(
        F.col("size") >= least_common).join(deg.select(F.col("vertex").alias("near"), "degree"), "near")
    placed = with_position(sized, [F.col("x").asc(), F.col("degree").asc(), F.col("near").asc()])
    first = stored(placed.groupBy("x").agg(F.min("pos").alias("first")), "first")
    needed = F.greatest(F.lit(least_common), F.ceil(F.col("size") / one_in))
    rest = F.col("size") - (F.col("pos") - F.col("first"))
    rare = placed.join(first, "x").withColumn("rest", rest).where(F.col("rest") >= needed)
    # From the first common neighbour on, both must have enough neighbours left to be similar.
    most = F.least("_a.rest", "_b.rest")
    enough = (most >= least_common) & (most * (one_in + 1) >= F.col("_a.size") + F.col("_b.size"))
    met = pairs_within_groups(stored(rare.select("near", F.struct("x", "size", "rest").alias("item")), "rare"), "near", "item",
                              ("near", "a", "b"), sample=enough).select(
        F.struct("a.x", "a.size").alias("a"), F.struct("b.x", "b.size").alias("b")).distinct()
    a_first = F.col("a.size") <= F.col("b.size")
    tried = stored(met.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("few"),
                              F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("many")), "tried")
    shared = (tried.withColumn("x", F.col("few.x")).join(links, "x").drop("x").withColumn("x", F.col("many.x"))
              .join(links, ["x", "near"], "left_semi").groupBy("few", "many").agg(F.count("*").alias("n_common")))
    either = (F.col("few.size") + F.col("many.size") - F.col("n_common")).alias("n_either")
    return shared.select(F.least("few.x", "many.x").alias("u"), F.greatest("few.x", "many.x").alias("v"), "n_common", either).where(
        (F.col("n_common") >= least_common) & (F.col("n_common") * one_in >= F.col("n_either"))).withColumn(
        "similarity", F.col("n_common") / F.col("n_either"))


def _settled(links: DataFrame, total: float, least_rise: float) -> tuple[DataFrame, float]:
    """(node, home) once moving single nodes hardly raises modularity, and by how much they raised it."""
    strength = links.groupBy(F.col("a").alias("node")).agg(F.sum("w").alias("k"))
    state = stored(strength.select("node", "k", F.col("node").alias("home")), "homes")
    start = best = None
    calm, turn, movers = 0, 0, 2
    while calm < 2:
        weight = stored(state.groupBy(F.col("home").alias("to")).agg(F.sum("k").alias("weight")), "weights")
        ties = links.where("a != b").join(state.select(F.col("node").alias("b"), F.col("home").alias("to")).hint("merge"), "b").select(
            F.col("a").alias("node"), "to", "w")
        ties = ties.unionByName(state.select("node", F.col("home").alias("to"), F.lit(0).alias("w")))
        stays = F.col("to") == F.col("home")
        offers = stored(ties.groupBy("node", "to").agg(F.sum("w").alias("w")).join(
            state.hint("merge"), "node").join(weight.hint("merge"), "to"), "offers")
        now = offers.where(stays).agg(F.sum(F.col("w") / total - F.col("k") * F.col("weight") / total ** 2)).first()[0] or 0.0
        start = now if start is None else start
        rise = now - best if best is not None else least_rise
        if rise < 0:  # too many moved at once: go back and let fewer move
            offers, movers, calm = best_offers, movers * 2, calm + 1
        else:
            calm = calm + 1 if rise < least_rise else 0
            best, best_state, best_offers = now, state, offers
        gain = F.col("w") - F.col("k") * (F.col("weight") - F.when(stays, F.col("k")).otherwise(0)) / total
        chosen = offers.groupBy("node").agg(F.max_by("to", F.struct(gain, stays, "to")).alias("to"),
                                            F.first("k").alias("k"), F.first("home").alias("home"))
        moves = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(movers)) == 0
        state = stored(chosen.select("node", "k", F.when(moves, F.col("to")).otherwise(F.col("home")).alias("home")), "homes")
        turn += 1
    return best_state.select("node", "home"), best - start


def communities(parsed: DataFrame, least_rise: float = 0.005) -> DataFrame:
    """(vertex, community): the division found, each community named by its least vertex.

    ``parsed`` has one edge (x, y) per row.  Modularity never falls from one kept round to the next; a level
    ends when it rises by less than ``least_rise`` twice running.  Members are always
    connected within their community, and a vertex without edges is one of its own.
    """
    vertices = parsed.select(F.explode(F.array("x", "y")).alias("vertex")).distinct()
    edges = stored(simple_edges(parsed), "edges")
    links = stored(symmetrize(edges, "u", "v", "a", "b").withColumn("w", F.lit(1).cast("long")), "links")
    total = float(links.count())
    member = stored(vertices.withColumn("node", F.col("vertex")), "members")
    rise = least_rise if total else 0.0
    while rise >= least_rise:
        home, rise = _settled(links, total, least_rise)
        member = stored(member.join(home.hint("merge"), "node", "left").select("vertex", F.coalesce("home", "node").alias("node")), "members")
        links = stored(links.join(home.toDF("a", "ha").hint("merge"), "a").join(home.toDF("b", "hb").hint("merge"), "b").groupBy(
            F.col("ha").alias("a"), F.col("hb").alias("b")).agg(F.sum("w").alias("w")), "links")
    inside = edges.join(member.toDF("u", "cu").hint("merge"), "u").join(member.toDF("v", "cv").hint("merge"), "v").where("cu = cv").select(
        F.col("u").alias("x"), F.col("v").alias("y"))
    found = connected_components(stored(inside.unionByName(vertices.select(F.col("vertex").alias("x"), F.col("vertex").alias("y"))), "inside"))
    return found.withColumnRenamed("component", "community")
