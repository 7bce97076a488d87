"""Streaming versions of the counting, ranking and firewall jobs.

Every job runs until the data available now is processed (``availableNow``),
keeps its progress and state in a checkpoint and writes through a sink that is
safe under replay, so a stop and restart from the same checkpoint neither
loses nor double-counts a row.  Queries of the form ``name(spark, base_dir)``
use a fresh folder under the session's checkpoint root and return the final
table as a batch DataFrame; the ``run_*`` functions take explicit folders and a
stream, for restarts and tests.

State (one row per distinct key) never expires where running totals require it; the
session builder selects the RocksDB state store so that it can outgrow memory.
Daily counts also come with state for recent days only (``run_bounded_daily_counts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions import text as T
from loomkit.operators.merge import MergedCounts
from loomkit.operators.ranking import top_k
from loomkit.plans.firewall import blocked_log
from loomkit.plans.packets import tcp_hosts
from loomkit.session import work_dir
from loomkit.sources.tables import read_table
from loomkit.streaming.daily import BoundedDailyCounts
from loomkit.streaming.io import LatestValues, run_available, stream_table

LINES = "text_lines"


# ------------------------------------------------------------ transforms

def word_tokens_stream(lines: DataFrame) -> DataFrame:
    """One row per lower-cased word token of each line."""
    return lines.select(F.explode(T.word_tokens("line")).alias("word"))


def running_counts(items: DataFrame, keys: list[str]) -> DataFrame:
    """Occurrences per key; on a stream, a running count in the state store."""
    return items.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def utc_day(ts: str) -> F.Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


# ------------------------------------------------------------ runners

COMPACT_EVERY = 100  # batches between snapshots of a latest-value table


def run_latest_counts(counts: DataFrame, keys: list[str], work: str, name: str | None,
                      compact_every: int | None = COMPACT_EVERY) -> LatestValues:
    """Run an update-mode aggregation and upsert its changed rows into a latest-value table."""
    table = LatestValues(f"{work}/table", keys, ["n"], counts.select(*keys, "n").schema,
                         compact_every=compact_every)
    writer = counts.writeStream.outputMode("update").foreachBatch(table.write_batch)
    run_available(writer, f"{work}/checkpoint", name, counts.sparkSession)
    return table


def run_top_k(counts: DataFrame, key: str, k: int, work: str, name: str | None) -> LatestValues:
    """Complete-mode ranking: each micro-batch rewrites the k best rows of the full state.

    Every micro-batch scans the whole state, so this suits small key sets or
    few batches; the ranking queries below instead keep an update-mode
    latest-count table and rank it once.
    """
    best = counts.orderBy(F.col("n").desc(), F.col(key).asc()).limit(k)
    table = LatestValues(f"{work}/table", [key], ["n"], best.select(key, "n").schema)
    writer = best.writeStream.outputMode("complete").foreachBatch(table.write_batch)
    run_available(writer, f"{work}/checkpoint", name, counts.sparkSession)
    return table


def run_word_counts(lines: DataFrame, work: str) -> LatestValues:
    """Run the running word count and return its latest-count table."""
    return run_latest_counts(running_counts(word_tokens_stream(lines), ["word"]), ["word"], work, None)


def run_bigram_counts(lines: DataFrame, work: str) -> LatestValues:
    """Run the running adjacent-bigram count and return its latest-count table."""
    bigrams = T.explode_adjacent_bigrams(lines)
    return run_latest_counts(running_counts(bigrams, ["bigram"]), ["bigram"], work, None)


def run_daily_word_counts(lines: DataFrame, work: str, max_lateness: str | None = None) -> LatestValues:
    """Word counts per UTC arrival day.

    Without ``max_lateness`` nothing is ever dropped as late and per-day state
    is kept.  With it (for example ``"3 days"``) a watermark on ``arrived_at``
    lets Spark drop state of days that can no longer change.
    """
    src = lines.withWatermark("arrived_at", max_lateness) if max_lateness else lines
    tokens = src.select(F.window("arrived_at", "1 day").alias("w"),
                        F.explode(T.word_tokens("line")).alias("word"))
    per_day = tokens.groupBy("w", "word").agg(F.count(F.lit(1)).alias("n")).select(
        utc_day("w.start").alias("day"), "word", "n")
    return run_latest_counts(per_day, ["day", "word"], work, None)


def run_bounded_daily_counts(lines: DataFrame, work: str) -> BoundedDailyCounts:
    """Word counts per UTC arrival day whose running state covers recent days only; late rows still count."""
    table = BoundedDailyCounts(f"{work}/table")

    def apply(batch: DataFrame, batch_id: int) -> None:
        tokens = batch.select(utc_day("arrived_at").alias("day"), "arrived_at", F.explode_outer(T.word_tokens("line")).alias("word"))
        table.apply(tokens, batch_id)

    run_available(lines.select("arrived_at", "line").writeStream.foreachBatch(apply), f"{work}/checkpoint")
    return table


def run_line_ingest(lines: DataFrame, work: str) -> str:
    """Append every line to a Parquet table exactly once; returns the table folder."""
    out = f"{work}/lines"
    cols = ["line_id", "file_name", "line_no", "line", "arrived_at"]
    writer = lines.select(*cols).writeStream.format("parquet").option("path", out).outputMode("append")
    run_available(writer, f"{work}/checkpoint")
    return out


def run_firewall_log(trace: DataFrame, verdicts: DataFrame, work: str) -> str:
    """Blocked-connection log from a trace stream joined to the fixed verdict table."""
    out = f"{work}/log"
    log = blocked_log(trace, verdicts)
    writer = log.writeStream.format("parquet").option("path", out).outputMode("append")
    run_available(writer, f"{work}/checkpoint")
    return out


def run_blocked_sources(trace: DataFrame, verdicts: DataFrame, work: str) -> LatestValues:
    """Run the running blocked-per-source count and return its latest-count table."""
    counts = running_counts(blocked_log(trace, verdicts), ["src_ip"])
    return run_latest_counts(counts, ["src_ip"], work, None)


def run_tcp_fanout(packets: DataFrame, work: str) -> LatestValues:
    """Distinct TCP destinations per source: streaming de-duplication, then a count."""
    pairs = tcp_hosts(packets).dropDuplicates(["src_host", "dst_host"])
    counts = pairs.groupBy("src_host").agg(F.count("dst_host").alias("n"))
    return run_latest_counts(counts, ["src_host"], work, None)


# ------------------------------------------------------------ queries

def stream_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final running word counts of the corpus stream."""
    table = run_word_counts(stream_table(spark, base_dir, LINES), work_dir(spark, "stream_word_counts"))
    return table.read(spark)


def stream_bigram_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final running adjacent-bigram counts of the corpus stream."""
    table = run_bigram_counts(stream_table(spark, base_dir, LINES), work_dir(spark, "stream_bigram_counts"))
    return table.read(spark)


def _top(table: LatestValues, spark: SparkSession, key: str, k: int) -> DataFrame:
    return top_k(table.read(spark), k, [F.col("n").desc(), F.col(key).asc()]).select(
        "rank", key, "n")


def stream_top_words(spark: SparkSession, base_dir: str, k: int = 11) -> DataFrame:
    """Running word counts kept by the stream; the k largest final counts, ties by word."""
    table = run_word_counts(stream_table(spark, base_dir, LINES), work_dir(spark, "stream_top_words"))
    return _top(table, spark, "word", k)


def stream_top_bigrams(spark: SparkSession, base_dir: str, k: int = 11) -> DataFrame:
    """Running adjacent-bigram counts kept by the stream; the k largest final counts."""
    table = run_bigram_counts(stream_table(spark, base_dir, LINES), work_dir(spark, "stream_top_bigrams"))
    return _top(table, spark, "bigram", k)


def stream_daily_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final word counts per UTC arrival day; nothing is dropped as late."""
    table = run_daily_word_counts(stream_table(spark, base_dir, LINES),
                                  work_dir(spark, "stream_daily_word_counts"))
    return table.read(spark)


def stream_daily_word_counts_bounded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final word counts per UTC arrival day, with running state for the latest days only."""
    table = run_bounded_daily_counts(stream_table(spark, base_dir, LINES),
                                     work_dir(spark, "stream_daily_word_counts_bounded"))
    return table.read(spark)


def stream_line_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines table the ingest stream wrote, each row once."""
    out = run_line_ingest(stream_table(spark, base_dir, LINES), work_dir(spark, "stream_line_ingest"))
    return spark.read.parquet(out)


def stream_word_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log of running word counts emitted after each micro-batch: (batch_id, word, n)."""
    table = run_word_counts(stream_table(spark, base_dir, LINES),
                            work_dir(spark, "stream_word_updates"))
    return table.log(spark).select("batch_id", "word", "n")


def stream_firewall_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The blocked log the trace stream wrote, equal to the batch log."""
    verdicts = read_table(spark, base_dir, "fw_verdicts")
    out = run_firewall_log(stream_table(spark, base_dir, "conn_trace"), verdicts,
                           work_dir(spark, "stream_firewall_log"))
    return spark.read.parquet(out)


def stream_blocked_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final running blocked count per source host."""
    verdicts = read_table(spark, base_dir, "fw_verdicts")
    table = run_blocked_sources(stream_table(spark, base_dir, "conn_trace"), verdicts,
                                work_dir(spark, "stream_blocked_sources"))
    return table.read(spark).select("src_ip", "n")


def stream_tcp_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final distinct TCP destination count per source host."""
    packets = stream_table(spark, base_dir, "packet_trace")
    table = run_tcp_fanout(packets, work_dir(spark, "stream_tcp_fanout"))
    return table.read(spark).select("src_host", F.col("n").alias("n_dst"))


# ------------------------------------------------------ incremental batch merge

FIRST_LOAD_END = "2026-11-05T00:00:00Z"


def incremental_word_count_merge(spark: SparkSession, base_dir: str, table_path: str | None = None,
                                 first_load_end: str = FIRST_LOAD_END) -> DataFrame:
    """Word counts kept current by merging the second arrival load into the first load's table."""
    lines = read_table(spark, base_dir, LINES).select("line", "arrived_at")
    table = MergedCounts(spark, table_path or work_dir(spark, "word_counts"), ["word"])
    cut = F.col("arrived_at") <= F.to_timestamp(F.lit(first_load_end))
    loads = [("arrived-to-cutoff", lines.where(cut)), ("arrived-after-cutoff", lines.where(~cut))]
    for load_id, part in loads + loads[-1:]:  # the repeated load is skipped
        table.merge(load_id, running_counts(word_tokens_stream(part), ["word"]))
    return table.read().select("word", "n")


# ------------------------------------------------- expected results as DuckDB SQL

STREAM_TOP_WORDS_SQL = """
SELECT row_number() OVER (ORDER BY n DESC, word)::INTEGER AS rank, word, n FROM (
  SELECT word, count(*)::BIGINT AS n
  FROM (SELECT unnest(regexp_extract_all(lower(line), '[a-z0-9_]+')) AS word FROM text_lines)
  GROUP BY word) ORDER BY n DESC, word LIMIT 11
"""

STREAM_TOP_BIGRAMS_SQL = """
WITH m AS (SELECT regexp_extract_all(lower(line), '[a-z0-9]+') AS w FROM text_lines),
c AS (SELECT w[i] || ' ' || w[i + 1] AS bigram, count(*)::BIGINT AS n
      FROM m, LATERAL (SELECT unnest(generate_series(1, len(w) - 1)) AS i) GROUP BY 1)
SELECT row_number() OVER (ORDER BY n DESC, bigram)::INTEGER AS rank, bigram, n FROM c
ORDER BY n DESC, bigram LIMIT 11
"""

STREAM_DAILY_WORD_COUNTS_SQL = """
SELECT day, word, count(*)::BIGINT AS n FROM (
  SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS day,
         unnest(regexp_extract_all(lower(line), '[a-z0-9_]+')) AS word FROM text_lines)
GROUP BY ALL
"""

STREAM_LINE_INGEST_SQL = "SELECT line_id, file_name, line_no, line, arrived_at FROM text_lines"

STREAM_BLOCKED_SOURCES_SQL = """
SELECT src_ip, count(*)::BIGINT AS n FROM (
  SELECT CASE WHEN t.protocol IN ('tcp', 'UDP,') THEN
           (CASE WHEN contains(s.nc, '.') THEN regexp_replace(s.nc, '\\.[^.]*$', '') END) ELSE s.nc END AS src_ip
  FROM conn_trace t JOIN fw_verdicts v ON t.conn_id = v.conn_id,
       LATERAL (SELECT CASE WHEN ends_with(t.src, ':') THEN t.src[:-2] ELSE t.src END AS nc) s
  WHERE v.action = 'Blocked') GROUP BY src_ip
"""

STREAM_TCP_FANOUT_SQL = """
SELECT src_host, count(DISTINCT dst_host)::BIGINT AS n_dst FROM (
  SELECT CASE WHEN contains(src, '.') THEN regexp_replace(src, '\\.[^.]*$', '') END AS src_host,
         CASE WHEN contains(dst, '.') THEN regexp_replace(dst, '\\.[^.]*$', '') END AS dst_host
  FROM packet_trace WHERE protocol = 'tcp') GROUP BY src_host
"""
