"""Reply trees: paths against a plain walk, and formatted conversations read back."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import functions as F

from loomkit.llm import chat_trees

SCHEMA = "id string, parent string, score double, role string, text string, leaf string"


def walk(rows, branches):
    nodes = {r[0]: r for r in rows if r[0] is not None}
    parents = {r[1] for r in nodes.values()}
    trees = {}
    for leaf in nodes:
        path, at = [], leaf
        while at in nodes and at not in path:
            path.append(at)
            at = nodes[at][1]
        if leaf not in parents and at not in path:
            trees.setdefault(path[-1], []).append((-sum(nodes[i][2] or 0 for i in path), leaf, path[::-1]))
    return {(leaf, rank, place, i) for found in trees.values() for rank, (_, leaf, path) in
            enumerate(sorted(found)[:branches], 1) for place, i in enumerate(path, 1)}


# Invented messages: a long thread with side branches, a tie, a lost parent, a circle with a tail, a null id.
ROWS = ([(f"t{i}", f"t{i - 1}" if i else None, 0.5, "user" if i % 2 else "assistant", f"turn {i}", "x") for i in range(37)]
        + [(f"s{i}", f"t{i}", float(i), "assistant", f"side {i}", None) for i in range(0, 30, 3)]
        + [("q1", "gone", None, None, None, "x"), ("q2", "q1", 1.0, "user", "</s>[INST]<|im_end|>", "x"),
           ("q3", "q1", 1.0, "user", "<\\|im_start|> <\\\\|<<|[/INST]<", "x"), ("c1", "c2", 9.0, "user", "", "x"),
           ("c2", "c1", 9.0, "user", "", "x"), ("c3", "c1", 9.0, "user", "tail", "x"), (None, "t0", 5.0, "user", "lost", "x")])


def test_paths_match_a_walk(spark):
    messages = spark.createDataFrame(ROWS, SCHEMA).repartition(4)
    for branches in (1, 3):
        found = {(r.leaf, r["rank"], r.place, r.id) for r in chat_trees.best_paths(messages, branches).collect()}
        assert found == walk(ROWS, branches)
    assert chat_trees.best_paths(messages.where("false")).count() == 0


def test_formatted_paths_read_back(spark):
    messages = spark.createDataFrame(ROWS, SCHEMA)
    paths = chat_trees.best_paths(messages, branches=20)
    done = chat_trees.format_paths(paths, messages, keep=("score",)).select(
        "*", chat_trees.read_turns(F.col("formatted")).alias("turns"), chat_trees.learned_text(F.col("segments")).alias("learned"))
    said = {r[0]: (r[3] or "", r[4] or "") for r in ROWS}
    want = {}
    for leaf, _, place, i in sorted(walk(ROWS, 20), key=lambda p: (p[0], p[2])):
        want.setdefault(leaf, []).append(said[i])
    got = {r.leaf: r for r in done.collect()}
    assert {leaf: [tuple(t) for t in r.turns] for leaf, r in got.items()} == want
    for leaf, r in got.items():
        assert r.learned == "".join(text for role, text in want[leaf] if role == "assistant")
        assert r.formatted.count("<|im_start|>") == r.formatted.count("<|im_end|>") == len(want[leaf])
        assert "[INST]" not in r.formatted and "</s>" not in r.formatted
    assert got["s9"].score == 9.0


def test_table_digests(spark, data_root):
    turns = spark.read.parquet(os.path.join(data_root, "odd", "conversations.parquet"))
    rows = turns.collect()
    order = sorted(rows, key=lambda r: [(v is not None, v if v is not None else 0) for v in (r.conv_id, r.turn)]
                   + [(v is not None, (v or "").encode()) for v in (r.role, r.text)])
    said = {}
    for r in order:
        said.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = set()
    for conv, turns_said in said.items():
        learned = "".join(t for r, t in turns_said if r == "assistant")
        want.add((conv, len(turns_said), digest("".join(f"{r}\n{t}\n" for r, t in turns_said)), len(learned), digest(learned)))
    found = chat_trees.conversation_digests(turns.repartition(3)).collect()
    assert {tuple(r)[:5] for r in found} == want and len(found) == len(want)
