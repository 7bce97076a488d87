"""Streaming jobs equal their batch twins for any split of the input and after restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loomkit.functions.text import word_tokens
from loomkit.plans import firewall as FW
from loomkit.plans import packets as PK
from loomkit.plans import text as P
from loomkit.streaming import jobs as J
from loomkit.streaming.daily import BoundedDailyCounts
from loomkit.streaming.io import LatestValues, run_available, stream_files


def _split(df, folder: str, parts: int, order: str) -> list[str]:
    """Write ``df`` as ``parts`` files in ``order``; returns the file folders in order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    out = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"chunk-{i:03d}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _stage(spark, files: list[str], into: str) -> None:
    """Make the given chunk files visible to a stream source folder (one file per chunk)."""
    os.makedirs(into, exist_ok=True)
    for chunk in files:
        for name in sorted(os.listdir(chunk)):
            if name.endswith(".parquet"):
                os.link(os.path.join(chunk, name), os.path.join(into, f"{os.path.basename(chunk)}.parquet"))


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "odd", "text_lines.parquet"))


@pytest.mark.parametrize("parts", [1, 4])
def test_word_counts_survive_restart(spark, corpus, tmp_path, data_root, parts):
    chunks = _split(corpus, str(tmp_path / "chunks"), max(parts, 2), "line_id")
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    half = len(chunks) // 2
    _stage(spark, chunks[:half], source)
    def stream():
        return stream_files(spark, source, corpus.schema, max_files_per_trigger=1)
    J.run_word_counts(stream(), work)
    _stage(spark, chunks[half:], source)
    table = J.run_word_counts(stream(), work)
    J.run_word_counts(stream(), work)  # nothing new: a third start changes nothing
    got = {r.word: r.n for r in table.read(spark).collect()}
    expected = {r.word: r.n for r in P.word_frequencies(spark, os.path.join(data_root, "odd")).collect()}
    assert got == expected
    assert table.log(spark).select("batch_id").distinct().count() == len(chunks)


def test_bigram_and_daily_counts_equal_batch(spark, corpus, tmp_path, data_root):
    chunks = _split(corpus, str(tmp_path / "chunks"), 3, "line_id")
    source = str(tmp_path / "source")
    _stage(spark, chunks, source)
    def stream():
        return stream_files(spark, source, corpus.schema, max_files_per_trigger=1)
    bigrams = J.run_bigram_counts(stream(), str(tmp_path / "bigrams"))
    expected = {r.bigram: r.n for r in P.bigram_counts_adjacent(spark, os.path.join(data_root, "odd")).collect()}
    assert {r.bigram: r.n for r in bigrams.read(spark).collect()} == expected
    daily = J.run_daily_word_counts(stream(), str(tmp_path / "daily")).read(spark)
    batch = corpus.select(J.utc_day("arrived_at").alias("day"),
                          F.explode(word_tokens("line")).alias("word")).groupBy("day", "word").count()
    assert daily.exceptAll(batch.withColumnRenamed("count", "n")).count() == 0
    assert daily.agg(F.sum("n")).first()[0] == batch.agg(F.sum("count")).first()[0]


def test_replayed_batch_is_not_counted_twice(spark, tmp_path):
    table = LatestValues(str(tmp_path / "t"), ["k"], ["n"])
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    table.write_batch(first, 0)
    table.write_batch(spark.createDataFrame([("a", 3)], "k string, n long"), 1)
    table.write_batch(spark.createDataFrame([("a", 3)], "k string, n long"), 1)
    assert dict(tuple(r) for r in table.read(spark).collect()) == {"a": 3, "b": 2}
    assert table.log(spark).count() == 3


def test_line_ingest_exactly_once(spark, corpus, tmp_path):
    chunks = _split(corpus, str(tmp_path / "chunks"), 3, "line_id")
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    _stage(spark, chunks[:1], source)
    def stream():
        return stream_files(spark, source, corpus.schema)
    J.run_line_ingest(stream(), work)
    _stage(spark, chunks[1:], source)
    out = J.run_line_ingest(stream(), work)
    ingested = spark.read.parquet(out)
    assert ingested.count() == corpus.count()
    assert ingested.exceptAll(corpus).count() == 0 and corpus.exceptAll(ingested).count() == 0


def test_firewall_streams_equal_batch(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    trace = spark.read.parquet(os.path.join(base, "conn_trace.parquet"))
    verdicts = spark.read.parquet(os.path.join(base, "fw_verdicts.parquet"))
    ordered = trace.withColumn("_r", F.monotonically_increasing_id())
    chunks = _split(ordered, str(tmp_path / "chunks"), 3, "_r")
    source = str(tmp_path / "source")
    _stage(spark, chunks[:2], source)
    schema = ordered.schema
    def stream():
        return stream_files(spark, source, schema, max_files_per_trigger=1).drop("_r")
    J.run_firewall_log(stream(), verdicts, str(tmp_path / "log"))
    J.run_blocked_sources(stream(), verdicts, str(tmp_path / "src"))
    _stage(spark, chunks[2:], source)
    log = spark.read.parquet(J.run_firewall_log(stream(), verdicts, str(tmp_path / "log")))
    batch = FW.firewall_log(spark, base)
    assert log.count() == batch.count() and log.exceptAll(batch).count() == 0
    sources = J.run_blocked_sources(stream(), verdicts, str(tmp_path / "src")).read(spark)
    expected = {r.src_ip: r.n for r in FW.count_by_source(batch).collect()}
    assert {r.src_ip: r.n for r in sources.collect()} == expected


def test_tcp_fanout_stream_ignores_repeats(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    packets = spark.read.parquet(os.path.join(base, "packet_trace.parquet"))
    doubled = packets.unionByName(packets.limit(500))
    chunks = _split(doubled.withColumn("_r", F.monotonically_increasing_id()), str(tmp_path / "chunks"), 2, "_r")
    source = str(tmp_path / "source")
    _stage(spark, chunks, source)
    schema = spark.read.parquet(chunks[0]).schema
    table = J.run_tcp_fanout(stream_files(spark, source, schema, max_files_per_trigger=1).drop("_r"),
                             str(tmp_path / "fan"))
    expected = {r.src_host: r.n_dst for r in PK.tcp_fanout(spark, base).collect()}
    assert {r.src_host: r.n for r in table.read(spark).collect()} == expected


def test_top_k_streams_rank_final_state(spark, data_root):
    base = os.path.join(data_root, "odd")
    words = [tuple(r) for r in J.stream_top_words(spark, base).orderBy("rank").collect()]
    batch = P.word_frequencies(spark, base).orderBy(F.col("n").desc(), "word").limit(11).collect()
    assert words == [(i + 1, r.word, r.n) for i, r in enumerate(batch)]
    updates = J.stream_word_updates(spark, base)
    assert updates.columns == ["batch_id", "word", "n"]
    latest = {r.word: r.n for r in updates.groupBy("word").agg(F.max_by("n", "batch_id").alias("n")).collect()}
    assert latest == {r.word: r.n for r in P.word_frequencies(spark, base).collect()}


def test_few_keys_give_fewer_rows(spark, tables):
    rows = [(1, "f", 1, "a b a", None), (2, "g", 1, "a c", None)]
    base = tables(text_lines=(rows, "line_id long, file_name string, line_no int, line string, arrived_at timestamp"))
    assert [tuple(r) for r in J.stream_top_words(spark, base).orderBy("rank").collect()] == \
        [(1, "a", 3), (2, "b", 1), (3, "c", 1)]


def test_update_log_never_decreases(spark, corpus, tmp_path):
    chunks = _split(corpus, str(tmp_path / "chunks"), 4, "line_id")
    source = str(tmp_path / "source")
    _stage(spark, chunks, source)
    table = J.run_word_counts(stream_files(spark, source, corpus.schema, max_files_per_trigger=1),
                              str(tmp_path / "w"))
    log = table.log(spark)
    w = Window.partitionBy("word").orderBy("batch_id")
    drops = log.withColumn("prev", F.lag("n").over(w)).where(F.col("n") < F.col("prev"))
    assert log.select("batch_id").distinct().count() == 4 and drops.count() == 0


def test_compacted_table_reads_the_same(spark, corpus, tmp_path, data_root):
    chunks = _split(corpus, str(tmp_path / "chunks"), 5, "line_id")
    source = str(tmp_path / "source")
    _stage(spark, chunks, source)
    counts = J.running_counts(J.word_tokens_stream(
        stream_files(spark, source, corpus.schema, max_files_per_trigger=1)), ["word"])
    table = LatestValues(str(tmp_path / "t"), ["word"], ["n"], compact_every=2)
    run_available(counts.writeStream.outputMode("update").foreachBatch(table.write_batch),
                  str(tmp_path / "ck"), None, spark)
    assert table._snapshot(spark) == 4
    expected = {r.word: r.n for r in P.word_frequencies(spark, os.path.join(data_root, "odd")).collect()}
    assert {r.word: r.n for r in table.read(spark).collect()} == expected


def test_daily_counts_with_lateness_bound(spark, corpus, tmp_path):
    chunks = _split(corpus, str(tmp_path / "chunks"), 3, "line_id")
    source = str(tmp_path / "source")
    _stage(spark, chunks, source)
    stream = stream_files(spark, source, corpus.schema, max_files_per_trigger=1)
    bounded = J.run_daily_word_counts(stream, str(tmp_path / "daily"), max_lateness="3 days").read(spark)
    batch = corpus.select(J.utc_day("arrived_at").alias("day"),
                          F.explode(word_tokens("line")).alias("word")).groupBy("day", "word").count()
    assert bounded.exceptAll(batch.withColumnRenamed("count", "n")).count() == 0
    assert bounded.count() == batch.count()


def test_two_files_in_turn(spark, tmp_path):
    schema = "line_id long, file_name string, line_no int, line string, arrived_at timestamp"
    source, work = tmp_path / "source", str(tmp_path / "work")
    first = tmp_path / "first"
    spark.createDataFrame([(1, "f1", 1, "a b a", None)], schema).coalesce(1).write.parquet(str(first))
    second = tmp_path / "second"
    spark.createDataFrame([(2, "f2", 1, "a c", None)], schema).coalesce(1).write.parquet(str(second))
    _stage(spark, [str(first)], str(source))
    table = J.run_word_counts(stream_files(spark, str(source), spark.read.parquet(str(first)).schema), work)
    assert dict(tuple(r) for r in table.read(spark).collect()) == {"a": 2, "b": 1}
    _stage(spark, [str(second)], str(source))
    table = J.run_word_counts(stream_files(spark, str(source), spark.read.parquet(str(first)).schema), work)
    assert dict(tuple(r) for r in table.read(spark).collect()) == {"a": 3, "b": 1, "c": 1}


@pytest.mark.parametrize("parts", [2, 7])
def test_bounded_daily_counts_keep_late_rows(spark, corpus, tmp_path, data_root, parts):
    chunks = _split(corpus, str(tmp_path / "chunks"), parts, "line_id")
    source, work = str(tmp_path / "source"), str(tmp_path / "work")

    def stream():
        return stream_files(spark, source, corpus.schema, max_files_per_trigger=1)

    _stage(spark, chunks[:parts // 2], source)
    J.run_bounded_daily_counts(stream(), work)
    _stage(spark, chunks[parts // 2:], source)
    table = J.run_bounded_daily_counts(stream(), work)
    lines = corpus.select(J.utc_day("arrived_at").alias("day"), F.explode(word_tokens("line")).alias("word"))
    expected = {(r.day, r.word): r["count"] for r in lines.groupBy("day", "word").count().collect()}
    assert {(r.day, r.word): r.n for r in table.read(spark).collect()} == expected


def test_closed_days_leave_the_state_and_replays_change_nothing(spark, tmp_path):
    table = BoundedDailyCounts(str(tmp_path / "table"))

    def batch(*rows):  # invented arrivals: (time, word)
        made = spark.createDataFrame(list(rows), "at string, word string").select(
            F.to_timestamp(F.concat("at", F.lit("+00:00"))).alias("arrived_at"), "word")
        return made.select(J.utc_day("arrived_at").alias("day"), "arrived_at", "word")

    batches = [batch(("2026-03-01 10:00:00", "a"), ("2026-03-01 23:00:00", "b")),
               batch(("2026-03-03 23:59:59", "a")), batch(("2026-03-04 00:00:00", None)),
               batch(("2026-03-01 01:00:00", "a"), ("2026-03-01 02:00:00", "c"))]
    open_days = []
    for i, rows in enumerate(batches):
        table.apply(rows, i)
        table.apply(rows, i)  # a replay after a crash
        open_days.append({r.day.day for r in table.state(spark, i).collect()})
    assert open_days == [{1}, {1, 3}, {3}, {3}]
    assert {(r.day.day, r.word): r.n for r in table.read(spark).collect()} == {(1, "a"): 2, (1, "b"): 1, (1, "c"): 1, (3, "a"): 1}
