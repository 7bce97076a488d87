"""Graph jobs against brute force on random and hand-made edge lists."""

from __future__ import annotations

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from loomkit.operators import graph as G
from loomkit.plans import graph as P

SCHEMA = "line string"


def _brute_triangles(pairs):
    adj: dict[str, set[str]] = {}
    for x, y in pairs:
        if x != y:
            adj.setdefault(x, set()).add(y)
            adj.setdefault(y, set()).add(x)
    out = set()
    for a, b, c in itertools.combinations(sorted(adj), 3):
        if b in adj[a] and c in adj[a] and c in adj[b]:
            out.add((a, b, c))
    return out


def _brute_components(pairs):
    parent = {}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for x, y in pairs:
        parent.setdefault(x, x)
        parent.setdefault(y, y)
        rx, ry = find(x), find(y)
        if rx != ry:
            parent[max(rx, ry)] = min(rx, ry)
    return {v: find(v) for v in parent}


def _random_lines(seed: int, n_vertices: int, n_edges: int):
    rng = random.Random(seed)
    pairs = [(str(rng.randrange(n_vertices)), str(rng.randrange(n_vertices))) for _ in range(n_edges)]
    lines = [f"{x}{rng.choice([' ', '\t', '  '])}{y}" for x, y in pairs]
    lines += ["# comment 1 2", "", "7", "  3 4 extra"]  # odd lines: comment, blank, one field, indented
    pairs.append(("3", "4"))
    return lines, pairs


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_triangles_and_components_match_brute_force(spark, tables, seed):
    lines, pairs = _random_lines(seed, 40, 160)
    base = tables(edge_lines=([(s,) for s in lines], SCHEMA))
    got = {tuple(r) for r in P.triangle_list(spark, base).collect()}
    assert got == _brute_triangles(pairs)
    assert P.triangle_count(spark, base).first().n_triangles == len(got)
    comps = {r.vertex: r.component for r in P.connected_components(spark, base).collect()}
    assert comps == _brute_components(pairs)


def test_many_components(spark, tables):
    # Paths of different lengths and isolated self-loops.
    lines = [f"p{i} p{i + 1}" for i in range(30)] + ["q9 q1", "q1 q5", "z z", "y x"]
    base = tables(edge_lines=([(s,) for s in lines], SCHEMA))
    comps = {r.vertex: r.component for r in P.connected_components(spark, base).collect()}
    assert comps["p30"] == "p0" and comps["q9"] == "q1" and comps["z"] == "z" and comps["y"] == "x"
    assert len(set(comps.values())) == 4


def test_salted_pairs_equal_plain_pairs(spark, tables):
    lines, _ = _random_lines(5, 30, 200)
    simple = G.simple_edges(G.parse_edge_lines(spark.createDataFrame([(s,) for s in lines], SCHEMA)))
    plain = {tuple(r) for r in G.wedges(simple, chunk=10_000).collect()}
    salted = {tuple(r) for r in G.wedges(simple, chunk=3).collect()}
    assert plain == salted
    assert {tuple(r) for r in G.triangles(simple, chunk=2).collect()} == \
        {tuple(r) for r in G.triangles(simple).collect()}


@pytest.mark.parametrize("lines,expected", [
    (["9 10", "10 0", "0 9"], [("0", "10", "9")]),
    (["1 1", "1 2"], []),
    (["1 2", "2 3"], []),
    (["a b", "b a", "a c", "c b", "a b"], [("a", "b", "c")]),
    (["01 1", "1 2", "2 01"], [("01", "1", "2")]),
])
def test_triangle_cases(spark, tables, lines, expected):
    base = tables(edge_lines=([(s,) for s in lines], SCHEMA))
    assert sorted(tuple(r) for r in P.triangle_list(spark, base).collect()) == expected
    assert P.triangle_count(spark, base).first().n_triangles == len(expected)


def test_complete_graph_with_repeats_and_reversals(spark, tmp_path):
    ids = ["1", "2", "3", "4"]
    lines = [f"{a} {b}" for a, b in itertools.combinations(ids, 2)]
    noisy = lines + [f"{b}\t{a}" for a, b in itertools.combinations(ids, 2)] + ["2 2", lines[0]]
    for i, variant in enumerate((lines, noisy)):
        path = str(tmp_path / f"k4-{i}")
        spark.createDataFrame([(s,) for s in variant], SCHEMA).write.parquet(f"{path}/edge_lines.parquet")
        assert P.triangle_count(spark, path).first().n_triangles == 4


def test_noise_does_not_change_triangle_count(spark, tmp_path):
    lines, _ = _random_lines(9, 25, 120)
    rng = random.Random(0)
    noisy = lines + [" ".join(reversed(s.split())) for s in lines if len(s.split()) == 2] + ["5 5", "6 6"]
    rng.shuffle(noisy)
    counts = []
    for i, variant in enumerate((lines, noisy)):
        path = str(tmp_path / f"v{i}")
        spark.createDataFrame([(s,) for s in variant], SCHEMA).write.parquet(f"{path}/edge_lines.parquet")
        counts.append(P.triangle_count(spark, path).first().n_triangles)
    assert counts[0] == counts[1]


def test_structure_views(spark, tables):
    base = tables(edge_lines=([(s,) for s in ["a b", "b a", "c c", "a c", "# x y", "d"]], SCHEMA))
    sym = sorted(tuple(r) for r in P.symmetrized_edges(spark, base).collect())
    assert sym == sorted([("a", "b"), ("b", "a"), ("b", "a"), ("a", "b"), ("c", "c"), ("c", "c"),
                          ("a", "c"), ("c", "a")])
    adj = {r.vertex: (r.neighbours, r.n) for r in P.adjacency_lists(spark, base).collect()}
    assert adj == {"a": (["b", "b", "c"], 3), "b": (["a", "a"], 2), "c": (["a", "c", "c"], 3)}
    deg = {r.vertex: r.degree for r in P.vertex_degrees(spark, base).collect()}
    assert deg == {"a": 2, "b": 1, "c": 1}
    clean = sorted(tuple(r) for r in P.clean_edges(spark, base).collect())
    assert clean == [("a", "b", 2), ("a", "c", 1)]
    report = G.edge_line_report(spark.read.parquet(f"{base}/edge_lines.parquet"))
    assert report == {"lines": 6, "skipped": 2, "self_loops": 1}


def test_run_clean_edges_writes_and_reports(spark, tables, tmp_path):
    base = tables(edge_lines=([(s,) for s in ["a b", "b a", "c c", "#"]], SCHEMA))
    out = str(tmp_path / "clean")
    assert P.run_clean_edges(spark, base, out) == {"lines": 4, "skipped": 1, "self_loops": 1}
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [("a", "b", 2)]


def test_clustering_and_wedge_laws(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    n_tri = P.triangle_count(spark, base).first().n_triangles
    assert P.closed_wedges(spark, base).count() == 3 * n_tri
    g = P.global_clustering(spark, base).first()
    assert g.n_triangles == n_tri and g.n_wedges == P.wedge_list(spark, base).count()
    local = P.local_clustering(spark, base)
    assert local.agg(F.sum("triangles")).first()[0] == 3 * n_tri


def test_stored_wedges_of_a_hub_take_little_space(spark, tables, tmp_path):
    leaves = random.Random(7).sample(range(10_000, 99_999), 1500)
    base = tables(edge_lines=([(f"1 {leaf}",) for leaf in leaves], SCHEMA))
    path = str(tmp_path / "wedges")
    P.wedge_list(spark, base).write.parquet(path)
    found = spark.read.parquet(path)
    n_wedges = 1500 * 1499 // 2
    assert found.where("center = '1' and a < b").distinct().count() == found.count() == n_wedges
    assert sum(f.stat().st_size for f in (tmp_path / "wedges").glob("*.parquet")) < n_wedges / 2


def test_approx_triangles_within_ten_percent(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    exact = P.triangle_count(spark, base).first().n_triangles
    assert P.approx_triangle_count(spark, base).first().est_triangles == pytest.approx(exact, rel=0.1)


def test_no_wedge_gives_exact_zero(spark, tables):
    base = tables(edge_lines=([("1 2",), ("3 4",)], SCHEMA))
    assert P.approx_triangle_count(spark, base).first().est_triangles == 0.0


def test_sparse_random_graph_components(spark, tables):
    lines, pairs = _random_lines(31, 200, 120)
    base = tables(edge_lines=([(s,) for s in lines], SCHEMA))
    comps = {r.vertex: r.component for r in P.connected_components(spark, base).collect()}
    expected = _brute_components(pairs)
    assert comps == expected and len(set(expected.values())) > 20
    sizes = {r.component: r.n_vertices for r in P.component_sizes(spark, base).collect()}
    assert sum(sizes.values()) == len(expected)


def test_wedges_of_a_large_degree_are_exact(spark):
    degree = spark.createDataFrame([("hub", 200_000_003)], "vertex string, degree long")
    assert degree.agg(G.wedge_count(degree)).first()[0] == 200_000_003 * 200_000_002 // 2
