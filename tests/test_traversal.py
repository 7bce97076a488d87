"""Breadth-first distances and truss numbers against plain searches."""

from __future__ import annotations

import itertools
import os
import random
from collections import deque

import pytest

from loomkit.operators import traversal
from loomkit.operators.graph import parse_edge_lines
from loomkit.plans import graph


def plain_hops(edges, start):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    hops, queue = {start: 0} if start in near else {}, deque([start] if start in near else [])
    while queue:
        a = queue.popleft()
        for b in near[a] - hops.keys():
            hops[b] = hops[a] + 1
            queue.append(b)
    return {v: hops.get(v) for v in near}


def plain_truss(edges):
    left = {(min(e), max(e)) for e in edges if e[0] != e[1]}
    truss, k = {}, 2
    while left:
        near = {}
        for a, b in left:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
        weak = {(a, b) for a, b in left if len(near[a] & near[b]) < k - 1}
        truss.update(dict.fromkeys(weak, k))
        left -= weak
        k += not weak
    return truss


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hops_match_a_plain_search(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    lines = spark.read.parquet(f"{base}/link_lines.parquet").select("line")
    edges = [tuple(r) for r in parse_edge_lines(lines).collect()]
    found = graph.hop_distances(spark, base).collect()
    assert {r.vertex: r.hops for r in found} == plain_hops(edges, "0") and len(found) == len({r.vertex for r in found})


def test_long_path_and_missing_start(spark):
    edges = [(f"v{i}", f"v{i + 1}") for i in range(23)] + [("v0", "v5"), ("loop", "loop"), ("x", "y")]
    parsed = spark.createDataFrame(edges, "x string, y string")
    for start in ("v0", "nowhere"):
        assert {tuple(r) for r in traversal.hop_distances(parsed, start).collect()} == set(plain_hops(edges, start).items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_truss_matches_plain_peeling(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    lines = spark.read.parquet(f"{base}/edge_lines.parquet").select("line")
    edges = [tuple(r) for r in parse_edge_lines(lines).collect()]
    assert {(r.u, r.v): r.truss for r in graph.truss_numbers(spark, base).collect()} == plain_truss(edges)


def test_truss_of_groups_and_a_hub(spark):
    group = [tuple(sorted(p)) for p in itertools.combinations("abcdef", 2)]
    rng = random.Random(2)
    hub = [("0", f"h{i:03d}") for i in range(400)] + [tuple(sorted(rng.sample([f"h{i:03d}" for i in range(400)], 2))) for _ in range(300)]
    edges = sorted({*group, ("f", "g"), ("g", "h"), *hub})
    found = {(r.u, r.v): r.truss for r in traversal.truss_numbers(spark.createDataFrame(edges, "u string, v string")).collect()}
    assert all(found[e] == 6 for e in group) and found["f", "g"] == 2
    assert found == plain_truss(edges)
    assert traversal.truss_numbers(spark.createDataFrame([], "u string, v string")).count() == 0
