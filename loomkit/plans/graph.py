"""Graph jobs over the ``edge_lines`` table: triangles, wedges, degrees, clustering, components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators import graph as G
from loomkit.operators import communities, traversal
from loomkit.session import materialize
from loomkit.sources.sinks import write_lines
from loomkit.sources.tables import read_table

EDGES = "edge_lines"


def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.parse_edge_lines(read_table(spark, base_dir, EDGES).select("line"))


def _simple(spark: SparkSession, base_dir: str) -> DataFrame:
    """The simple graph, written once: every later branch reads this copy, not the raw lines."""
    return materialize(G.simple_edges(_parsed(spark, base_dir)))


def triangle_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each triangle of the simple graph once, ids in byte order."""
    return G.triangles(_simple(spark, base_dir))


def triangle_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number of triangles (0 when there are none)."""
    return triangle_list(spark, base_dir).agg(F.count(F.lit(1)).alias("n_triangles"))


def write_triangle_count(result: DataFrame, path: str) -> None:
    """The count as a one-line text output."""
    write_lines(result.coalesce(1), path, F.col("n_triangles").cast("string"))


def clean_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct unordered edges of different vertices with their line counts."""
    return G.undirected_pairs(_parsed(spark, base_dir))


def run_clean_edges(spark: SparkSession, base_dir: str, out_path: str) -> dict:
    """Write the distinct edges to ``out_path`` and report skipped and self-loop lines."""
    lines = read_table(spark, base_dir, EDGES).select("line")
    G.undirected_pairs(G.parse_edge_lines(lines)).write.mode("errorifexists").parquet(out_path)
    return G.edge_line_report(lines)


def symmetrized_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every parsed edge in both directions, repeats and self-loops kept."""
    return G.symmetrize(_parsed(spark, base_dir))


def adjacency_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted neighbour list per vertex, repeats kept.

    The list is the result, so a vertex's neighbours end up in one row; the
    partial ``collect_list`` still builds it from per-task pieces.
    """
    sym = G.symmetrize(_parsed(spark, base_dir))
    return sym.groupBy(F.col("src").alias("vertex")).agg(
        F.array_sort(F.collect_list("dst")).alias("neighbours"), F.count(F.lit(1)).alias("n"))


def adjacency_lists_paged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted neighbour lists in pages of 100, for graphs whose hubs do not fit one row."""
    return G.neighbour_pages(_parsed(spark, base_dir))


def vertex_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct neighbours of every vertex of any parsed line (0 for self-loop-only vertices)."""
    return G.all_vertex_degrees(_parsed(spark, base_dir))


def degree_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of vertices of each degree in the simple graph (self-loop-only vertices have 0)."""
    deg = G.all_vertex_degrees(_parsed(spark, base_dir))
    return deg.groupBy("degree").agg(F.count(F.lit(1)).alias("n_vertices"))


def wedge_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of distinct neighbours of every vertex."""
    return G.wedges(_simple(spark, base_dir))


def closed_wedges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wedges whose ends are adjacent: each triangle once per corner."""
    return G.corners(G.triangles(_simple(spark, base_dir)))


def local_clustering(spark: SparkSession, base_dir: str) -> DataFrame:
    """Degree, triangles and local clustering coefficient of every vertex with a neighbour."""
    simple = _simple(spark, base_dir)
    deg = G.degrees(simple)
    tri = G.triangles_per_vertex(G.triangles(simple))
    d = F.col("degree")
    joined = deg.join(tri, "vertex", "left").select(
        "vertex", d.cast("bigint").alias("degree"),
        F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"))
    coeff = F.when(d >= 2, 2 * F.col("triangles") / (d * (d - 1)))
    return joined.withColumn("coefficient", coeff.cast("double"))


def global_clustering(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triangles, wedges and transitivity (3 triangles / wedges) of the graph."""
    simple = _simple(spark, base_dir)
    wedges_at = F.expr("degree * (degree - 1) div 2")
    parts = (G.triangles(simple).select(F.lit(1).alias("t"), F.lit(0).alias("w"))
             .unionByName(G.degrees(simple).select(F.lit(0).alias("t"), wedges_at.alias("w"))))
    agg = parts.agg(F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("n_triangles"),
                    F.coalesce(F.sum("w"), F.lit(0)).cast("bigint").alias("n_wedges"))
    ratio = F.when(F.col("n_wedges") > 0, 3 * F.col("n_triangles") / F.col("n_wedges"))
    return agg.withColumn("transitivity", ratio.cast("double"))


def approx_triangle_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of triangles as a double, for callers that accept an estimate.

    Edges run from lower to higher degree, so few wedges are checked and the full
    count costs no more than a sample that meets a 10% error.
    """
    found = G.triangles(_simple(spark, base_dir))
    return found.agg(F.count(F.lit(1)).cast("double").alias("est_triangles"))


def connected_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vertex labelled with the smallest id of its connected component."""
    return G.connected_components(_parsed(spark, base_dir))


def component_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertices per connected component, labelled by the component's smallest id."""
    comps = G.connected_components(_parsed(spark, base_dir))
    return comps.groupBy("component").agg(F.count(F.lit(1)).alias("n_vertices"))


def truss_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly triangles hold each edge: the largest k whose k-truss contains it."""
    return traversal.truss_numbers(_simple(spark, base_dir))


def hop_distances(spark: SparkSession, base_dir: str, start: str = "0") -> DataFrame:
    """Links from a start vertex to every vertex of the ``link_lines`` network, null where unreachable."""
    lines = read_table(spark, base_dir, "link_lines").select("line")
    return traversal.hop_distances(G.parse_edge_lines(lines), start)


def graph_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Communities that are dense inside and sparsely linked to each other, named by their smallest id."""
    return communities.communities(_parsed(spark, base_dir))


def similar_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of vertices with at least three common neighbours and a third of all their neighbours in common."""
    return communities.similar_vertices(_simple(spark, base_dir))


# ------------------------------------------------- expected results as DuckDB SQL

_PARSED_SQL = """
SELECT p[1] AS x, p[2] AS y
FROM (SELECT regexp_extract_all(line, '[^ \\t\\n\\r\\x0B\\f]+') AS p FROM edge_lines)
WHERE len(p) >= 2 AND NOT starts_with(p[1], '#')
"""

_SIMPLE_SQL = f"""
SELECT DISTINCT least(x, y) AS u, greatest(x, y) AS v FROM ({_PARSED_SQL}) WHERE x <> y
"""

TRIANGLE_LIST_SQL = f"""
WITH e AS ({_SIMPLE_SQL})
SELECT e1.u AS a, e1.v AS b, e2.v AS c
FROM e e1 JOIN e e2 ON e1.v = e2.u JOIN e e3 ON e3.u = e1.u AND e3.v = e2.v
"""

TRIANGLE_COUNT_SQL = f"SELECT count(*)::BIGINT AS n_triangles FROM ({TRIANGLE_LIST_SQL})"

CLEAN_EDGES_SQL = f"""
SELECT least(x, y) AS u, greatest(x, y) AS v, count(*)::BIGINT AS n_lines
FROM ({_PARSED_SQL}) WHERE x <> y GROUP BY 1, 2
"""

SYMMETRIZED_EDGES_SQL = f"""
SELECT x AS src, y AS dst FROM ({_PARSED_SQL}) UNION ALL SELECT y AS src, x AS dst FROM ({_PARSED_SQL})
"""

ADJACENCY_LISTS_SQL = f"""
SELECT src AS vertex, list_sort(list(dst)) AS neighbours, count(*)::BIGINT AS n
FROM ({SYMMETRIZED_EDGES_SQL}) GROUP BY src
"""

ADJACENCY_LISTS_PAGED_SQL = f"""
SELECT src AS vertex, page, list(dst ORDER BY dst) AS neighbours, count(*)::INTEGER AS n
FROM (SELECT src, dst, ((row_number() OVER (PARTITION BY src ORDER BY dst) - 1) // 100 + 1)::BIGINT AS page
      FROM ({SYMMETRIZED_EDGES_SQL})) GROUP BY src, page
"""

_DEGREES_SQL = f"""
SELECT vertex, count(*)::BIGINT AS degree FROM (
  SELECT u AS vertex FROM ({_SIMPLE_SQL}) UNION ALL SELECT v FROM ({_SIMPLE_SQL})) GROUP BY vertex
"""

VERTEX_DEGREES_SQL = f"""
WITH vx AS (SELECT x AS vertex FROM ({_PARSED_SQL}) UNION SELECT y FROM ({_PARSED_SQL}))
SELECT vx.vertex, coalesce(d.degree, 0)::BIGINT AS degree FROM vx LEFT JOIN ({_DEGREES_SQL}) d USING (vertex)
"""

WEDGE_LIST_SQL = f"""
WITH s AS (SELECT u AS c, v AS n FROM ({_SIMPLE_SQL}) UNION ALL SELECT v, u FROM ({_SIMPLE_SQL}))
SELECT s1.c AS center, s1.n AS a, s2.n AS b FROM s s1 JOIN s s2 ON s1.c = s2.c AND s1.n < s2.n
"""

CLOSED_WEDGES_SQL = f"""
WITH t AS ({TRIANGLE_LIST_SQL})
SELECT a AS center, b AS a, c AS b FROM t UNION ALL SELECT b, a, c FROM t UNION ALL SELECT c, a, b FROM t
"""

LOCAL_CLUSTERING_SQL = f"""
WITH t AS ({TRIANGLE_LIST_SQL}),
tv AS (SELECT vertex, count(*) AS triangles FROM (
         SELECT a AS vertex FROM t UNION ALL SELECT b FROM t UNION ALL SELECT c FROM t) GROUP BY vertex)
SELECT d.vertex, d.degree, coalesce(tv.triangles, 0)::BIGINT AS triangles,
       CASE WHEN d.degree >= 2 THEN 2.0 * coalesce(tv.triangles, 0) / (d.degree * (d.degree - 1)) END::DOUBLE
         AS coefficient
FROM ({_DEGREES_SQL}) d LEFT JOIN tv USING (vertex)
"""

GLOBAL_CLUSTERING_SQL = f"""
WITH n AS (SELECT count(*)::BIGINT AS n_triangles FROM ({TRIANGLE_LIST_SQL})),
w AS (SELECT coalesce(sum(degree * (degree - 1) // 2), 0)::BIGINT AS n_wedges FROM ({_DEGREES_SQL}))
SELECT n_triangles, n_wedges,
       CASE WHEN n_wedges > 0 THEN 3.0 * n_triangles / n_wedges END::DOUBLE AS transitivity
FROM n, w
"""

# Min-label propagation: each round, vertices whose label improved pass it to their neighbours.
CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (SELECT x AS a, y AS b FROM ({_PARSED_SQL}) UNION SELECT y, x FROM ({_PARSED_SQL})),
labels(vertex, comp) USING KEY (vertex) AS (
  SELECT a, a FROM e GROUP BY a
  UNION
  (SELECT e.b AS vertex, min(w.comp) AS comp
   FROM labels w JOIN e ON e.a = w.vertex JOIN recurring.labels cur ON cur.vertex = e.b
   GROUP BY e.b HAVING min(w.comp) < any_value(cur.comp)))
SELECT vertex, comp AS component FROM labels
"""

SIMILAR_VERTICES_SQL = f"""
WITH s AS (SELECT u AS x, v AS w FROM ({_SIMPLE_SQL}) UNION ALL SELECT v, u FROM ({_SIMPLE_SQL})),
d AS (SELECT x, count(*) AS n FROM s GROUP BY x),
c AS (SELECT a.x AS u, b.x AS v, count(*) AS n_common FROM s a JOIN s b ON a.w = b.w AND a.x < b.x GROUP BY ALL),
e AS (SELECT u, v, n_common, (du.n + dv.n - n_common)::BIGINT AS n_either
      FROM c JOIN d du ON du.x = u JOIN d dv ON dv.x = v)
SELECT *, n_common / n_either AS similarity FROM e WHERE n_common >= 3 AND 3 * n_common >= n_either
"""

DEGREE_DISTRIBUTION_SQL = f"""
SELECT degree, count(*)::BIGINT AS n_vertices FROM ({VERTEX_DEGREES_SQL}) GROUP BY degree
"""

COMPONENT_SIZES_SQL = f"""
SELECT component, count(*)::BIGINT AS n_vertices FROM ({CONNECTED_COMPONENTS_SQL}) GROUP BY component
"""
