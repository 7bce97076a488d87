"""Written outputs of the jobs: one-line counts, clean/quarantine splits, restarted rankings."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from loomkit.plans import census as CE
from loomkit.plans import graph as GR
from loomkit.plans import records as RC
from loomkit.plans import repos as RE
from loomkit.plans import text as TX
from loomkit.streaming import jobs as J
from loomkit.streaming.io import stream_files
from oracle import read_parts


def test_triangle_count_one_line(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    out = str(tmp_path / "count")
    GR.write_triangle_count(GR.triangle_count(spark, base), out)
    assert read_parts(out) == [str(GR.triangle_count(spark, base).first().n_triangles)]


def test_record_split(spark, data_root, tmp_path):
    lines = spark.read.parquet(os.path.join(data_root, "odd", "sort_records.parquet"))
    valid, bad = str(tmp_path / "valid"), str(tmp_path / "bad")
    RC.split_records(lines, valid, bad)
    assert spark.read.parquet(valid).count() + spark.read.parquet(bad).count() == lines.count()
    assert spark.read.parquet(bad).count() == RC.record_validation(spark, os.path.join(data_root, "odd")).count()


def test_tract_split(spark, data_root, tmp_path):
    tracts = spark.read.parquet(os.path.join(data_root, "odd", "census_tracts.parquet"))
    clean, bad = str(tmp_path / "clean"), str(tmp_path / "bad")
    CE.split_tracts(tracts, clean, bad)
    assert spark.read.parquet(clean).count() + spark.read.parquet(bad).count() == tracts.distinct().count()
    assert spark.read.parquet(bad).where(F.col("aland").isNotNull() & F.col("pop10").isNotNull()).count() == 0


def test_repo_split(spark, data_root, tmp_path):
    lines = spark.read.parquet(os.path.join(data_root, "odd", "repo_lines.parquet"))
    good, bad = str(tmp_path / "good"), str(tmp_path / "bad")
    RE.split_repo_lines(lines, good, bad)
    assert spark.read.parquet(good).columns == ["name", "language", "stars"]
    assert spark.read.parquet(good).where(F.col("stars").isNull()).count() == 0
    assert spark.read.parquet(good).count() + spark.read.parquet(bad).count() == lines.count()


def test_top_words_stream_restart(spark, data_root, tmp_path):
    corpus = spark.read.parquet(os.path.join(data_root, "odd", "text_lines.parquet"))
    source = tmp_path / "source"
    first = corpus.where(F.col("line_id") % 2 == 0)
    staged_first = tmp_path / "first"
    first.coalesce(1).write.parquet(str(staged_first))
    os.makedirs(source)
    for name in os.listdir(staged_first):
        if name.endswith(".parquet"):
            os.link(staged_first / name, source / f"a-{name}")
    work = str(tmp_path / "work")

    def run():
        stream = stream_files(spark, str(source), corpus.schema, glob="*.parquet")
        counts = J.running_counts(J.word_tokens_stream(stream), ["word"])
        return J.run_top_k(counts, "word", 11, work, None)

    run_dir = tmp_path / "stage"
    corpus.where(F.col("line_id") % 2 == 1).coalesce(1).write.parquet(str(run_dir))
    table = run()
    for name in os.listdir(run_dir):
        if name.endswith(".parquet"):
            os.link(run_dir / name, source / f"b-{name}")
    table = run()
    got = [(r.word, r.n) for r in table.read_last_batch(spark).orderBy(F.col("n").desc(), "word").collect()]
    batch = TX.word_frequencies(spark, os.path.join(data_root, "odd")).orderBy(F.col("n").desc(), "word").limit(11)
    assert got == [(r.word, r.n) for r in batch.collect()]
