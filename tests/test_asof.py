"""As-of joins against a plain search, and fan-out sketches against exact counts."""

from __future__ import annotations

import os
import random

import pytest

from loomkit.operators.asof import latest_before
from loomkit.plans import packets


@pytest.mark.parametrize("slot_chars", [0, 5, 20])
def test_latest_event_before_each_row(spark, slot_chars):
    rng = random.Random(slot_chars)
    time = lambda: rng.choice([None, "", "10", f"{rng.randrange(10, 13)}:{rng.randrange(0, 60, 20):02d}:{rng.randrange(4)}0"])
    # Made-up rows: one busy key, ties, nulls in keys and times, repeated rows.
    rows = [(rng.choice(["a", "a", "a", "b", "c", None]), time(), i % 50) for i in range(400)]
    events = [(rng.choice(["a", "a", "b", "d", None]), time(), f"e{rng.randrange(9)}") for _ in range(60)]
    want = []
    for key, t, n in rows:
        before = [(s, -int(v[1:])) for k, s, v in events if None not in (k, s, key, t) and k == key and s < t]
        if before:
            want.append((key, t, n, max(before)[0], f"e{-max(before)[1]}"))
    found = latest_before(spark.createDataFrame(rows, "key string, time string, n int"),
                          spark.createDataFrame(events, "key string, time string, value string"), ["key"], "time", "value", slot_chars)
    assert sorted(map(tuple, found.collect())) == sorted(want)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_sketches_are_within_five_percent(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    trace = spark.read.parquet(f"{base}/packet_trace.parquet").where("protocol = 'tcp'").select("time", "src", "dst").collect()
    seen, host = {}, lambda a: a.rpartition(".")[0] if a and "." in a else None
    for r in trace:
        if r.time and len(r.time) == 15 and r.time[:2] < "24":
            seen.setdefault((host(r.src), int(r.time[:2])), set()).add(host(r.dst))
    found = packets.fanout_sketches(spark, base).collect()
    assert {(r.src_host, r.hour) for r in found} == seen.keys() and len(found) == len(seen)
    for r in found:
        six = set().union(*(seen.get((r.src_host, h), set()) for h in range(r.hour - 5, r.hour + 1)))
        for estimate, exact in ((r.est_n_dst, len(seen[r.src_host, r.hour] - {None})), (r.est_n_dst_6h, len(six - {None}))):
            assert abs(estimate - exact) <= 0.05 * exact
