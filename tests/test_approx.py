"""Bounds of the approximate queries against exact counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loomkit.functions import text as T
from loomkit.plans import packets as PK
from loomkit.plans import text as P


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_words_within_five_percent(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    exact = P.word_frequencies(spark, base).count()
    est = P.approx_distinct_words(spark, base).first().est_distinct
    assert abs(est - exact) <= 0.05 * exact


def test_heavy_hitter_bounds(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    exact = {r.word: r.n for r in P.word_frequencies(spark, base).collect()}
    total = sum(exact.values())
    got = {r.word: r.est_count for r in P.approx_top_words(spark, base).collect()}
    assert all(w in got for w, c in exact.items() if c >= 0.002 * total)
    assert all(exact[w] >= 0.001 * total for w in got)
    assert all(abs(got[w] - exact[w]) <= 0.0005 * total for w in got)


def test_fanout_estimates_per_row(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    exact = {r.src_host: r.n_dst for r in PK.tcp_fanout(spark, base).collect()}
    approx = {r.src_host: r.est_n_dst for r in PK.approx_tcp_fanout(spark, base).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())
    big = {r.src_host: r.est_n_dst for r in PK.approx_tcp_fanout(spark, base, method="hll").collect()}
    assert all(abs(big[k] - v) <= 0.05 * v for k, v in exact.items() if v >= 1000)


def test_token_count_matches_explode(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "odd", "text_lines.parquet"))
    total = lines.agg(F.sum(F.size(T.word_tokens("line")))).first()[0]
    assert total == lines.select(F.explode(T.word_tokens("line"))).count()
