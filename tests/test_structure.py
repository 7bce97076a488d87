"""Recurring phrases, host ranks, communities and points in reach against plain versions."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter, defaultdict

import pytest

from loomkit.functions.text import alnum_words
from loomkit.operators.centrality import link_ranks
from loomkit.operators.communities import communities, similar_vertices
from loomkit.operators.geo import totals_in_reach
from loomkit.operators.graph import parse_edge_lines
from loomkit.operators.phrases import recurring_phrases
from loomkit.plans import graph, packets, text


def plain_phrases(lines, least):
    """Recurring phrases by counting every sequence; it stops at the length where none recurs."""
    kept, level, k = {}, None, 1
    while level is None or level:
        counts = Counter(tuple(line[i:i + k]) for line in lines for i in range(len(line) - k + 1))
        longer = {p: n for p, n in counts.items() if n >= least}
        for p, n in longer.items():
            for part in (p[1:], p[:-1]):
                if kept.get(part) == n:
                    del kept[part]
        kept |= longer
        level, k = longer, k + 1
    return {(" ".join(p), len(p), n) for p, n in kept.items() if len(p) > 1}


def plain_ranks(links, rounds=400):
    nodes = {n for link in links for n in link}
    out = Counter(s for s, _ in links)
    score = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(rounds):
        idle = sum(score[n] for n in nodes if not out[n])
        new = dict.fromkeys(nodes, (0.15 + 0.85 * idle) / len(nodes))
        for s, d in links:
            new[d] += 0.85 * score[s] / out[s]
        score = new
    return score


def modularity(edges, group):
    inside, degree = 0, Counter()
    for u, v in edges:
        inside += group[u] == group[v]
        degree[group[u]] += 1
        degree[group[v]] += 1
    return inside / len(edges) - sum((d / (2 * len(edges))) ** 2 for d in degree.values())


def plain_louvain(edges, seed=1):
    """Modularity after moving single vertices, then whole groups, one after another until none gains."""
    weight, home = defaultdict(Counter), {}
    for u, v in edges:
        weight[u][v] += 1
        weight[v][u] += 1
    total, member = 2 * len(edges), {n: n for n in weight}
    while True:
        home = {n: n for n in weight}
        size = {n: sum(weight[n].values()) for n in weight}
        load, moved = Counter(size), True
        order = sorted(weight)
        random.Random(seed).shuffle(order)
        while moved:
            moved = False
            for n in order:
                load[home[n]] -= size[n]
                ties = Counter({home[n]: 0})
                for other, w in weight[n].items():
                    if other != n:
                        ties[home[other]] += w
                gain = {c: w - size[n] * load[c] / total for c, w in ties.items()}
                best = max(gain, key=gain.get)
                if gain[best] > gain[home[n]] + 1e-9:
                    home[n], moved = best, True
                load[home[n]] += size[n]
        member = {v: home[n] for v, n in member.items()}
        if len(set(home.values())) == len(weight):
            return modularity(edges, member)
        merged = defaultdict(Counter)
        for n, ties in weight.items():
            for other, w in ties.items():
                merged[home[n]][home[other]] += w
        weight = merged


def connected(edges, group):
    near = defaultdict(set)
    for u, v in edges:
        if group[u] == group[v]:
            near[u].add(v)
            near[v].add(u)
    reached, todo = set(group.values()), list(set(group.values()))
    while todo:
        for other in near[todo.pop()] - reached:
            reached.add(other)
            todo.append(other)
    return reached == set(group)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_phrases_match_plain_counts(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    lines = [r[0] for r in spark.read.parquet(f"{base}/text_lines.parquet").select(alnum_words("line")).collect()]
    found = text.frequent_phrases(spark, base).collect()
    assert {tuple(r) for r in found} == plain_phrases(lines, 5) and len(found) == len({r.phrase for r in found})


def test_phrases_repeat_overlap_and_grow(spark):
    rng = random.Random(3)
    lines = [["a"] * 9, ["a"], [], None, "to be or not to be that is the question".split(), *[list("notice")] * 3]
    lines += [[rng.choice("xyz") for _ in range(12)] for _ in range(30)]
    df = spark.createDataFrame([(line,) for line in lines], "words array<string>")
    assert {tuple(r) for r in recurring_phrases(df, 3).collect()} == plain_phrases([line or [] for line in lines], 3)
    assert recurring_phrases(df.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_host_ranks_match_many_plain_rounds(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    rows = packets._tcp(spark, base).distinct().collect()
    links = {(r.src_host, r.dst_host) for r in rows if None not in tuple(r) and r.src_host != r.dst_host}
    expected, found = plain_ranks(links), packets.host_ranks(spark, base).collect()
    assert {r.host: (r.n_in, r.n_out) for r in found} == {
        h: (sum(d == h for _, d in links), sum(s == h for s, _ in links)) for h in expected}
    assert all(abs(r.score / expected[r.host] - 1) < 1e-3 for r in found)


def test_ranks_of_cycles_and_dead_ends(spark):
    links = [("a", "b"), ("b", "a"), ("c", "a"), ("c", "d"), ("e", "d"), *[(f"n{i}", "d") for i in range(50)]]
    found = {r.node: r.score for r in link_ranks(spark.createDataFrame(links, "src string, dst string")).collect()}
    expected = plain_ranks(links)
    assert found.keys() == expected.keys() and all(abs(found[n] / expected[n] - 1) < 1e-3 for n in found)
    assert link_ranks(spark.createDataFrame([], "src string, dst string")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_communities_are_connected_and_near_the_best(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    parsed = parse_edge_lines(spark.read.parquet(f"{base}/edge_lines.parquet").select("line")).collect()
    edges = sorted({tuple(sorted(p)) for p in parsed if p.x != p.y})
    group = {r.vertex: r.community for r in graph.graph_communities(spark, base).collect()}
    assert group.keys() == {v for p in parsed for v in p} and connected(edges, group)
    assert all(group[c] == c <= v for v, c in group.items())
    assert modularity(edges, group) >= 0.95 * max(plain_louvain(edges, seed) for seed in range(3))


def test_planted_communities_are_found(spark):
    cliques = [[f"{c}{i}" for i in range(8)] for c in "pqrs"]
    edges = [pair for c in cliques for pair in itertools.combinations(c, 2)] + [("p0", "q0"), ("q1", "r1"), ("r2", "s2"), ("alone", "alone")]
    found = communities(spark.createDataFrame(edges, "x string, y string")).collect()
    assert {r.vertex: r.community for r in found} == {v: c[0] for c in [*cliques, ["alone"]] for v in c}
    assert communities(spark.createDataFrame([], "x string, y string")).count() == 0


def test_communities_collect_no_vertices_on_the_driver(spark):
    edges = [(f"{c}{i}", f"{c}{j}") for c in "pq" for i in range(6) for j in range(i)] + [("p0", "q0")]
    found = communities(spark.createDataFrame(edges, "x string, y string"))
    assert found.count() == 12
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_similar_vertices_around_a_hub(spark):
    edges = [("hub", f"v{i:03d}") for i in range(300)] + [(a, v) for a in ("a1", "a2", "a3") for v in ("v007", "v008")]
    edges = [tuple(sorted(e)) for e in edges]
    found = similar_vertices(spark.createDataFrame(edges, "u string, v string")).collect()
    assert [tuple(r) for r in found] == [("v007", "v008", 4, 4, 1.0)]


def test_reach_at_the_pole_and_the_date_line(spark):
    rows = [("pole", 90.0, 0.0, 1.0), ("near pole", 89.5, 170.0, 2.0), ("other side", 89.7, -10.0, None), ("east", 0.0, 179.9, 4.0),
            ("west", 0.0, -179.9, 8.0), ("west", 0.0, -179.9, 8.0), ("far", 0.0, 178.0, None), ("nowhere", 91.0, 0.0, 1.0), ("null", None, 0.0, 1.0)]
    found = totals_in_reach(spark.createDataFrame(rows, "name string, lat double, lon double, pop double"), "lat", "lon", "pop", 100)
    assert sorted((r.name, r.n_near, r.near) for r in found.select("name", "n_near", "near").collect()) == sorted([
        ("pole", 3, 3.0), ("near pole", 3, 3.0), ("other side", 3, 3.0), ("east", 3, 20.0), ("west", 3, 20.0), ("west", 3, 20.0), ("far", 1, None)])
