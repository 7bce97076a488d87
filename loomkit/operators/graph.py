"""Graph operators over undirected edge lists held as DataFrames.

Vertex ids are strings compared byte-exact.  The simple graph drops direction,
repeats and self-loops and keeps each edge once as (u, v) with u < v.

Skew is the main hazard: hub vertices touch a large share of all edges and
the number of neighbour pairs grows with the square of the degree.

* Per-vertex aggregates are stored before they are joined back to the edges.
  Adaptive execution can then split a hub's edges over several tasks, which it
  does not do while the aggregate is part of the same plan.
* ``pairs_within_groups`` builds all pairs of a group with a block self-join:
  items of a large group are hashed into chunks, and each pair of chunks is
  its own join key, so one hub is spread over many tasks instead of one.
* ``wedges`` pairs pages of sorted neighbours instead.  Its rows are a result to
  be stored, and in the order of the pages they take far less space.
* ``triangles`` orients every edge from the endpoint of lower (degree, id) to
  the higher one.  Each triangle is then found exactly once, at its lowest
  vertex, and no vertex has more than sqrt(2m) out-neighbours (Suri and
  Vassilvitskii, WWW 2011), so the wedges to check are O(m^1.5) in total.
* ``connected_components`` alternates the large-star and small-star rounds
  (Kiveris et al., SoCC 2014), which need O(log^2 n) rounds rather than one
  per unit of diameter.  Every round is cut from its lineage with a reliable
  checkpoint, and its joins never collect vertices on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.operators.ranking import with_position
from loomkit.session import materialize

NON_WHITESPACE_RUN = "[^ \\t\\n\\r\\x0B\\f]+"
#: Neighbours that follow each other in the rows of a wedge list before the next ``a``.
RUN = 256
#: Wedges built by one task, on average.
TASK_WEDGES = 1 << 24


# ----------------------------------------------------------------- parsing

def _edge_parts(line: str) -> Column:
    return F.regexp_extract_all(F.col(line), F.lit(NON_WHITESPACE_RUN), 0)


def _parsed_flag(parts: Column) -> Column:
    return (F.size(parts) >= 2) & ~parts.getItem(0).startswith("#")


def parse_edge_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """(x, y): the first two white-space separated runs of every usable line.

    Lines with fewer than two runs, or whose first run starts with ``#``, are
    skipped; later runs are ignored.
    """
    staged = lines.select(_edge_parts(line).alias("_p"))
    return staged.where(_parsed_flag(F.col("_p"))).select(
        F.col("_p").getItem(0).alias("x"), F.col("_p").getItem(1).alias("y"))


def edge_line_report(lines: DataFrame, line: str = "line") -> dict:
    """Counts of all, skipped and self-loop lines, in one pass."""
    parts = _edge_parts(line)
    ok = _parsed_flag(parts)
    row = lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~ok, 1)).alias("skipped"),
        F.count(F.when(ok & (parts.getItem(0) == parts.getItem(1)), 1)).alias("self_loops"),
    ).first()
    return row.asDict()


def undirected_pairs(parsed: DataFrame) -> DataFrame:
    """(u, v, n_lines): distinct unordered pairs of different vertices with their line counts."""
    loops_dropped = parsed.where(F.col("x") != F.col("y"))
    return loops_dropped.groupBy(F.least("x", "y").alias("u"), F.greatest("x", "y").alias("v")).agg(
        F.count(F.lit(1)).alias("n_lines"))


def simple_edges(parsed: DataFrame) -> DataFrame:
    """(u, v) with u < v: the simple undirected graph."""
    loops_dropped = parsed.where(F.col("x") != F.col("y"))
    return loops_dropped.select(F.least("x", "y").alias("u"), F.greatest("x", "y").alias("v")).distinct()


def symmetrize(edges: DataFrame, a: str = "x", b: str = "y", src: str = "src",
               dst: str = "dst") -> DataFrame:
    """Every edge in both directions, repeats and self-loops kept."""
    return edges.select(F.inline(F.array(
        F.struct(F.col(a).alias(src), F.col(b).alias(dst)),
        F.struct(F.col(b).alias(src), F.col(a).alias(dst)))))


def neighbour_pages(parsed: DataFrame, size: int = 100) -> DataFrame:
    """(vertex, page, neighbours, n): every vertex's sorted neighbours, repeats kept, ``size`` to a page.

    Pages come from global positions, so a hub's neighbours are sorted and
    collected by many tasks and never meet in one row.
    """
    placed = with_position(symmetrize(parsed), [F.col("src").asc(), F.col("dst").asc()])
    first = materialize(placed.groupBy("src").agg(F.min("pos").alias("_first")))
    page = F.floor((F.col("pos") - F.col("_first")) / F.lit(size)) + 1
    return placed.join(first, "src").groupBy(F.col("src").alias("vertex"), page.alias("page")).agg(
        F.array_sort(F.collect_list("dst")).alias("neighbours"), F.count(F.lit(1)).cast("int").alias("n"))


def degrees(simple: DataFrame) -> DataFrame:
    """(vertex, degree) for every vertex with at least one neighbour."""
    ends = simple.select(F.explode(F.array("u", "v")).alias("vertex"))
    return ends.groupBy("vertex").agg(F.count(F.lit(1)).alias("degree"))


def all_vertex_degrees(parsed: DataFrame) -> DataFrame:
    """(vertex, degree) for every vertex of any parsed line; self-loop-only vertices get 0."""
    vertices = parsed.select(F.explode(F.array("x", "y")).alias("vertex")).distinct()
    deg = degrees(simple_edges(parsed))
    return vertices.join(deg, "vertex", "left").select(
        "vertex", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"))


# ----------------------------------------------------------- pair building

def pairs_within_groups(df: DataFrame, group: str, item: str, out: tuple[str, str, str],
                        chunk: int = 4096, sample: Column | None = None) -> DataFrame:
    """All unordered pairs of distinct items within each group, as (group, a, b) with a < b.

    Items must be distinct within a group.  A group of size d is cut into
    s = ceil(d / chunk) hash chunks; chunk pair (i, j), i <= j, is one join key,
    so a group's d(d-1)/2 pairs are spread over s(s+1)/2 join keys while each
    item is copied s + 1 times in all (left and right side together).
    ``sample`` is an optional filter on the pair columns
    ``_g``, ``_a``, ``_b`` applied as pairs are produced.
    """
    g_out, a_out, b_out = out
    sizes = materialize(df.groupBy(group).agg(F.count(F.lit(1)).alias("_d")))
    staged = df.select(F.col(group).alias("_g"), F.col(item).alias("_i")).join(
        sizes.withColumnRenamed(group, "_g"), "_g")
    s = F.ceil(F.col("_d") / F.lit(chunk)).cast("int")
    chunked = staged.select("_g", "_i", s.alias("_s"),
                            F.pmod(F.xxhash64("_i"), s).cast("int").alias("_c"))
    left = chunked.select("_g", F.col("_i").alias("_x"), F.col("_c").alias("_c1"),
                          F.explode(F.sequence(F.col("_c"), F.col("_s") - 1)).alias("_c2"))
    right = chunked.select("_g", F.col("_i").alias("_y"), F.col("_c").alias("_c2"),
                           F.explode(F.sequence(F.lit(0), F.col("_c"))).alias("_c1"))
    joined = left.join(right, ["_g", "_c1", "_c2"])
    # Cross-chunk pairs meet once, in block (min chunk, max chunk); same-chunk pairs need x < y.
    keep = (F.col("_c1") < F.col("_c2")) | (F.col("_x") < F.col("_y"))
    pairs = joined.where(keep).select(
        "_g", F.least("_x", "_y").alias("_a"), F.greatest("_x", "_y").alias("_b"))
    if sample is not None:
        pairs = pairs.where(sample)
    return pairs.select(F.col("_g").alias(g_out), F.col("_a").alias(a_out), F.col("_b").alias(b_out))


def wedges(simple: DataFrame, chunk: int = 4096) -> DataFrame:
    """(center, a, b): every pair a < b of distinct neighbours of every vertex.

    Sorted neighbours are cut into pages of ``chunk``, and each two pages of a
    vertex are paired on their own, so a hub is spread over many tasks.  The
    number of rows grows with the square of the degrees, so their order counts:
    for one ``a`` after another the same short run of ``b`` follows, which
    columnar files store in a small part of the space of unordered rows.
    """
    deg = degrees(simple)
    n_rows = deg.agg(wedge_count(deg)).first()[0] or 0
    # A fixed number: adaptive execution would merge these small inputs of a large output into few tasks.
    tasks = max(int(simple.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_rows // TASK_WEDGES)
    pages = materialize(neighbour_pages(simple.select(F.col("u").alias("x"), F.col("v").alias("y")), chunk))
    last = materialize(pages.groupBy("vertex").agg(F.max("page").alias("_last")))
    key = ["vertex", "_i", "_j"]
    left = pages.join(last, "vertex").select(
        "vertex", F.col("page").alias("_i"), F.explode(F.sequence("page", "_last")).alias("_j"),
        F.col("neighbours").alias("_as"))
    right = pages.select("vertex", F.explode(F.sequence(F.lit(1).cast("bigint"), "page")).alias("_i"),
                         F.col("page").alias("_j"), F.col("neighbours").alias("_bs"))
    both = left.repartition(tasks, *key).join(right.repartition(tasks, *key).hint("merge"), key)
    runs = F.transform(F.sequence(F.lit(1), F.size("_bs"), F.lit(RUN)), lambda at: F.slice("_bs", at, RUN))
    return (both.select(F.col("vertex").alias("center"), "_as", F.explode(runs).alias("_run"))
            .select("center", F.explode("_as").alias("a"), "_run")
            .select("center", "a", F.explode("_run").alias("b")).where(F.col("a") < F.col("b")))


def oriented_edges(simple: DataFrame) -> DataFrame:
    """(lo, hi): each edge directed from the endpoint of smaller (degree, id) to the larger."""
    deg = materialize(degrees(simple))
    du = deg.select(F.col("vertex").alias("u"), F.col("degree").alias("du"))
    dv = deg.select(F.col("vertex").alias("v"), F.col("degree").alias("dv"))
    both = simple.join(du, "u").join(dv, "v")
    u_first = (F.col("du") < F.col("dv")) | ((F.col("du") == F.col("dv")) & (F.col("u") < F.col("v")))
    return both.select(F.when(u_first, F.col("u")).otherwise(F.col("v")).alias("lo"),
                       F.when(u_first, F.col("v")).otherwise(F.col("u")).alias("hi"))


def oriented_wedges(simple: DataFrame, chunk: int = 4096, sample: Column | None = None,
                    oriented: DataFrame | None = None) -> DataFrame:
    """(lo, a, b): pairs of out-neighbours of each vertex in the degree orientation."""
    edges = oriented if oriented is not None else materialize(oriented_edges(simple))
    return pairs_within_groups(edges, "lo", "hi", ("lo", "a", "b"), chunk=chunk, sample=sample)


def close(wedge_df: DataFrame, simple: DataFrame) -> DataFrame:
    """Wedges (…, a, b) whose ends a < b are adjacent: a left-semi join on the edge set."""
    return wedge_df.join(simple.select(F.col("u").alias("a"), F.col("v").alias("b")),
                         ["a", "b"], "left_semi")


def triangles(simple: DataFrame, chunk: int = 4096) -> DataFrame:
    """(a, b, c) with a < b < c: each triangle of the simple graph once."""
    closed = close(oriented_wedges(simple, chunk), simple)
    ids = F.array_sort(F.array("lo", "a", "b"))
    return closed.select(ids.getItem(0).alias("a"), ids.getItem(1).alias("b"), ids.getItem(2).alias("c"))


def corners(tri: DataFrame) -> DataFrame:
    """(center, a, b): each triangle once per corner, the other two ids in order."""
    return tri.select(F.inline(F.array(
        F.struct(F.col("a").alias("center"), F.col("b").alias("a"), F.col("c").alias("b")),
        F.struct(F.col("b").alias("center"), F.col("a").alias("a"), F.col("c").alias("b")),
        F.struct(F.col("c").alias("center"), F.col("a").alias("a"), F.col("b").alias("b")))))


def triangles_per_vertex(tri: DataFrame) -> DataFrame:
    """(vertex, triangles): how many triangles contain each vertex."""
    ends = tri.select(F.explode(F.array("a", "b", "c")).alias("vertex"))
    return ends.groupBy("vertex").agg(F.count(F.lit(1)).alias("triangles"))


def wedge_count(deg: DataFrame) -> Column:
    """Aggregate: the number of wedges, d(d-1)/2 summed over vertex degrees d."""
    return F.sum(F.expr("degree * (degree - 1) div 2")).cast("bigint")


# ---------------------------------------------------------- components

def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest id among u and its neighbours."""
    both = symmetrize(edges, "u", "v", "u", "v")
    m = materialize(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")))
    linked = both.join(m.hint("merge"), "u").where(F.col("v") > F.col("u"))
    return linked.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = materialize(down.groupBy("u").agg(F.min("v").alias("m")))
    linked = down.join(m.hint("merge"), "u")
    moved = linked.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    return moved.unionByName(own).distinct()


def connected_components(parsed: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(vertex, component): the smallest id reachable from each vertex of any parsed line."""
    vertices = parsed.select(F.explode(F.array("x", "y")).alias("vertex")).distinct()
    edges = materialize(simple_edges(parsed))
    for _ in range(max_rounds):
        nxt = materialize(_small_star(_large_star(edges)))
        # Both edge sets are distinct: a size change means a change, and the (shuffling)
        # anti-join runs only when the sizes agree.
        same = (nxt.count() == edges.count()
                and nxt.join(edges.hint("merge"), ["u", "v"], "left_anti").limit(1).count() == 0)
        edges = nxt
        if same:
            break
    else:
        raise RuntimeError("connected components did not converge")
    star = edges.groupBy("u").agg(F.min("v").alias("root"))
    return vertices.join(star.withColumnRenamed("u", "vertex").hint("merge"), "vertex", "left").select(
        "vertex", F.coalesce("root", "vertex").alias("component"))
