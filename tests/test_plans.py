"""Physical plan checks: no Python by row, no Cartesian products, pushed filters, pruned scans."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from loomkit.plans import firewall, graph, packets, repos, text
from test_oracles import CASES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "MapInArrow")
# Spark has no function that folds bytes, so checksums are worked out in Arrow batches.
ARROW_NODES = ("ArrowEvalPython", "MapInArrow", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
BATCH = [(fn, sql) for fn, sql in CASES if not fn.__module__.endswith("streaming.jobs")]


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("fn", [fn for fn, _ in BATCH], ids=[fn.__name__ for fn, _ in BATCH])
def test_no_python_and_no_all_pairs(spark, base, fn):
    text_plan = plan(fn(spark, base))
    allowed = ARROW_NODES if fn.__module__.endswith("plans.checksums") else ()
    assert not any(node in text_plan for node in PYTHON_NODES if node not in allowed)
    assert not any(node in text_plan for node in PAIR_NODES)


@pytest.mark.parametrize("fn", [text.top_bigrams, packets.top_tcp_fanout])
def test_top_k_without_full_sort(spark, base, fn):
    assert "TakeOrderedAndProject" in plan(fn(spark, base))


def test_filters_reach_the_scan(spark, base):
    log_plan = plan(firewall.firewall_log(spark, base))
    assert "PushedFilters: [IsNotNull(action), EqualTo(action,Blocked)" in log_plan
    assert "EqualTo(protocol,tcp)" in plan(packets.tcp_fanout(spark, base))


def test_scans_read_only_needed_columns(spark, base):
    assert "ReadSchema: struct<line:string>" in plan(text.bigram_counts_guarded(spark, base))
    assert "ReadSchema: struct<src:string,dst:string,protocol:string>" in plan(packets.tcp_fanout(spark, base))


def test_per_group_limit_before_shuffle(spark, base):
    assert "WindowGroupLimit" in plan(repos.top_repos_per_language(spark, base))
    assert "WindowGroupLimit" in plan(text.top_words_per_file(spark, base))


def test_triangles_join_on_keys(spark, base):
    tri_plan = plan(graph.triangle_list(spark, base))
    assert "LeftSemi" in tri_plan
    assert "SortMergeJoin" in tri_plan or "BroadcastHashJoin" in tri_plan

