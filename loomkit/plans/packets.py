"""Packet-trace jobs: fan-out, fan-in, host pairs, protocol mix and per-minute traffic.

Hosts come from addresses by cutting the port after the last dot.  Distinct
counts are exact two-level aggregates (distinct pairs, then counts): the first
shuffle is keyed on the (source, destination) pair, so the hot source host is
spread over many tasks; the second only moves one row per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.functions.hosts import last_dot, no_colon, protocol_host
from loomkit.operators.asof import latest_before
from loomkit.operators.centrality import link_ranks
from loomkit.operators.ranking import top_k
from loomkit.plans.firewall import FIREWALL_LOG_SQL, TIME_PATTERN, _sql_protocol_host, blocked_log
from loomkit.session import stored
from loomkit.sources.sinks import delimited_line, write_lines
from loomkit.sources.tables import read_table

PACKETS = "packet_trace"
TIME_OF_DAY = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{6}\z"


def tcp_hosts(packets: DataFrame) -> DataFrame:
    """(src_host, dst_host) of every packet whose protocol is exactly ``tcp``."""
    tcp = packets.where(F.col("protocol") == F.lit("tcp"))
    return tcp.select(last_dot("src").alias("src_host"), last_dot("dst").alias("dst_host"))


def _tcp(spark: SparkSession, base_dir: str) -> DataFrame:
    return tcp_hosts(read_table(spark, base_dir, PACKETS))


def fanout(hosts: DataFrame) -> DataFrame:
    """(src_host, n_dst, n_packets): distinct non-null destinations and packets per source."""
    return hosts.groupBy("src_host").agg(
        F.count_distinct("dst_host").alias("n_dst"), F.count(F.lit(1)).alias("n_packets"))


def tcp_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct TCP destination hosts and TCP packets of every source host."""
    return fanout(_tcp(spark, base_dir))


def top_tcp_fanout(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k source hosts with the most distinct TCP destinations, ties by host (null last)."""
    per_src = fanout(_tcp(spark, base_dir)).select("src_host", "n_dst")
    return top_k(per_src, k, [F.col("n_dst").desc(), F.col("src_host").asc_nulls_last()])


def write_top_tcp_fanout(result: DataFrame, path: str) -> None:
    """Tab-separated ``src_host TAB n_dst`` lines in rank order."""
    write_lines(result, path, delimited_line(["src_host", "n_dst"], "\t"), order=["rank"])


def approx_tcp_fanout(spark: SparkSession, base_dir: str, method: str = "hash",
                      rsd: float = 0.01) -> DataFrame:
    """Estimated distinct TCP destinations per source.

    ``hash`` (default) counts distinct 64-bit hashes of the destination host:
    pairs shuffle as fixed-width longs instead of strings, and the estimate is
    off only when two hosts of one source collide (probability about
    n^2 / 2^65), so every row stays within 5%.  ``hll`` uses HyperLogLog++
    (relative standard error ``rsd``) with no pair shuffle at all; it suits
    sources with thousands of destinations, but a register collision among a
    dozen destinations already costs more than 5%, so it is not the default.
    """
    hosts = _tcp(spark, base_dir)
    if method == "hll":
        est = F.approx_count_distinct("dst_host", rsd)
    elif method == "hash":
        est = F.count_distinct(F.when(F.col("dst_host").isNotNull(), F.xxhash64("dst_host")))
    else:
        raise ValueError(f"method must be 'hash' or 'hll', not {method!r}")
    return hosts.groupBy("src_host").agg(est.cast("double").alias("est_n_dst"))


def host_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight of every host in the TCP traffic: contact from much contacted hosts counts for more."""
    links = _tcp(spark, base_dir).where("src_host != dst_host").distinct().toDF("src", "dst")
    return link_ranks(links).withColumnRenamed("node", "host")


def destination_fanin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct TCP source hosts and TCP packets of every destination host."""
    hosts = _tcp(spark, base_dir).where(F.col("dst_host").isNotNull())
    return hosts.groupBy("dst_host").agg(
        F.count_distinct("src_host").alias("n_src"), F.count(F.lit(1)).alias("n_packets"))


def host_pair_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """TCP packets per (source host, destination host) pair."""
    return _tcp(spark, base_dir).groupBy("src_host", "dst_host").agg(
        F.count(F.lit(1)).alias("n_packets"))


def destination_ports(spark: SparkSession, base_dir: str) -> DataFrame:
    """TCP packets and distinct source hosts per destination port (after the last dot of dst)."""
    tcp = read_table(spark, base_dir, PACKETS).where(F.col("protocol") == F.lit("tcp"))
    port = F.when(F.col("dst").contains("."),
                  F.regexp_extract(no_colon("dst"), r"\.([^.]*)\z", 1))
    hosts = tcp.select(port.alias("port"), last_dot("src").alias("src_host"))
    return hosts.groupBy("port").agg(F.count(F.lit(1)).alias("n_packets"),
                                     F.count_distinct("src_host").alias("n_src_hosts"))


def protocol_mix_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packets per (protocol-mode source host, protocol) over all protocols."""
    packets = read_table(spark, base_dir, PACKETS)
    return packets.groupBy(protocol_host("src", "protocol").alias("src_host"), "protocol").agg(
        F.count(F.lit(1)).alias("n_packets"))


def traffic_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packets and summed data per (minute, protocol)."""
    packets = read_table(spark, base_dir, PACKETS)
    return packets.groupBy(F.substring("time", 1, 5).alias("minute"), "protocol").agg(
        F.count(F.lit(1)).alias("n_packets"), F.sum("data").cast("bigint").alias("data_sum"))


def packet_reason():
    """First failing check of a parsed packet line, null for a well-formed row."""
    time_ok = F.coalesce(F.col("time").rlike(TIME_PATTERN), F.lit(False))
    return (F.when(~time_ok, "bad_time")
            .when(F.col("dst").isNull() | F.col("protocol").isNull(), "truncated")
            .when(~F.coalesce(F.col("src").contains("."), F.lit(False)), "bad_src")
            .when(~F.col("dst").endswith(":"), "bad_dst"))


def packet_trace_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed packet rows with the first failing reason."""
    packets = read_table(spark, base_dir, PACKETS)
    checked = packets.select("time", "src", "dst", "protocol", packet_reason().alias("reason"))
    return checked.where(F.col("reason").isNotNull())


def split_packets(packets: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Clean rows (all columns) and quarantined rows (with reason) to two tables."""
    staged = packets.withColumn("_reason", packet_reason())
    staged.where(F.col("_reason").isNull()).drop("_reason").write.mode("errorifexists").parquet(clean_path)
    (staged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
     .write.mode("errorifexists").parquet(quarantine_path))


def tcp_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """TCP packets of each host pair in sessions that end after more than 300 seconds of silence.

    Packets of one 300-second slot always share a session, so they are summed
    before the shuffle and a pair has at most 288 rows to put in order.
    """
    valid = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{6}\z"
    packets = read_table(spark, base_dir, "packet_trace").where((F.col("protocol") == "tcp") & F.col("time").rlike(valid))
    size = F.when(F.col("type").rlike(r"^[0-9]+\z"), F.col("type").try_cast("bigint"))
    slot = F.floor(_micros("time") / F.lit(SILENCE))
    slots = packets.groupBy(last_dot("src").alias("src_host"), last_dot("dst").alias("dst_host"), slot.alias("slot")).agg(
        F.min("time").alias("started"), F.max("time").alias("ended"), F.count(F.lit(1)).alias("n_packets"),
        F.coalesce(F.sum(size), F.lit(0)).alias("n_bytes"))
    order = Window.partitionBy("src_host", "dst_host").orderBy("slot")
    silence = _micros("started") - F.lag(_micros("ended")).over(order)
    marked = slots.withColumn("new", F.when(silence <= SILENCE, 0).otherwise(1))
    numbered = marked.withColumn("session", F.sum("new").over(order))
    return numbered.groupBy("src_host", "dst_host", "session").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("n_packets").alias("n_packets"),
        F.sum("n_bytes").alias("n_bytes")).drop("session")


SILENCE = 300_000_000  # microseconds


def _micros(time: str) -> Column:
    """Microseconds since midnight of ``HH:MM:SS.ffffff``."""
    part = lambda start, n: F.substring(time, start, n).cast("long")
    return ((part(1, 2) * 60 + part(4, 2)) * 60 + part(7, 2)) * 1_000_000 + part(10, 6)


def packets_after_block(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packets that passed between two hosts after the firewall had blocked the pair, with the latest block."""
    blocks = blocked_log(read_table(spark, base_dir, "conn_trace"), read_table(spark, base_dir, "fw_verdicts"))
    packets = read_table(spark, base_dir, PACKETS).select(
        "time", protocol_host("src", "protocol").alias("src_ip"), protocol_host("dst", "protocol").alias("dst_ip"), "protocol")
    found = latest_before(packets, blocks, ["src_ip", "dst_ip"], "time", "conn_id")
    return found.select("time", "src_ip", "dst_ip", "protocol", F.col("event_time").alias("blocked_at"), "conn_id")


def hourly_fanout_sketches(packets: DataFrame, size: int = 14) -> DataFrame:
    """(src_host, hour, sketch): a HyperLogLog sketch of each source's TCP destinations per hour.

    A sketch keeps at most 2**size registers, however many destinations it covers; with
    14 its error stays below 1% in two cases of three.
    """
    timed = packets.where(F.col("time").rlike(TIME_OF_DAY)).withColumn("hour", F.substring("time", 1, 2).cast("int"))
    hosts = timed.where(F.col("protocol") == "tcp").select(last_dot("src").alias("src_host"), "hour", last_dot("dst").alias("dst_host"))
    return hosts.groupBy("src_host", "hour").agg(F.hll_sketch_agg("dst_host", size).alias("sketch"))


def fanout_of_hours(sketches: DataFrame, hours: int) -> DataFrame:
    """(src_host, hour, n): estimated destinations over each hour with packets and the ``hours`` - 1 before it."""
    reach = F.explode(F.sequence(F.col("hour"), F.least(F.col("hour") + hours - 1, F.lit(23)))).alias("hour")
    spread = sketches.select("src_host", F.col("hour").alias("_own"), reach, "sketch").withColumn("_own", F.col("_own") == F.col("hour"))
    merged = spread.groupBy("src_host", "hour").agg(F.hll_union_agg("sketch").alias("sketch"), F.max("_own").alias("_own"))
    return merged.where("_own").select("src_host", "hour", F.hll_sketch_estimate("sketch").cast("double").alias("n"))


def fanout_sketches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated TCP destinations of every source per hour and per six hours, from stored sketches alone."""
    sketches = stored(hourly_fanout_sketches(read_table(spark, base_dir, PACKETS)), "fanout-sketches")
    one = fanout_of_hours(sketches, 1).withColumnRenamed("n", "est_n_dst")
    six = fanout_of_hours(sketches, 6).select(F.col("src_host").alias("_host"), F.col("hour").alias("_hour"), F.col("n").alias("est_n_dst_6h"))
    return one.join(six, F.col("src_host").eqNullSafe(F.col("_host")) & (F.col("hour") == F.col("_hour"))).select(
        "src_host", "hour", "est_n_dst", "est_n_dst_6h")


# ------------------------------------------------- expected results as DuckDB SQL

_TCP_HOSTS_SQL = """
SELECT CASE WHEN contains(src, '.') THEN regexp_replace(src, '\\.[^.]*$', '') END AS src_host,
       CASE WHEN contains(dst, '.') THEN regexp_replace(dst, '\\.[^.]*$', '') END AS dst_host
FROM packet_trace WHERE protocol = 'tcp'
"""

TCP_FANOUT_SQL = f"""
SELECT src_host, count(DISTINCT dst_host)::BIGINT AS n_dst, count(*)::BIGINT AS n_packets
FROM ({_TCP_HOSTS_SQL}) GROUP BY src_host
"""

TOP_TCP_FANOUT_SQL = f"""
SELECT row_number() OVER (ORDER BY n_dst DESC, src_host ASC NULLS LAST)::INTEGER AS rank, src_host, n_dst
FROM ({TCP_FANOUT_SQL}) ORDER BY n_dst DESC, src_host ASC NULLS LAST LIMIT 10
"""

DESTINATION_FANIN_SQL = f"""
SELECT dst_host, count(DISTINCT src_host)::BIGINT AS n_src, count(*)::BIGINT AS n_packets
FROM ({_TCP_HOSTS_SQL}) WHERE dst_host IS NOT NULL GROUP BY dst_host
"""

HOST_PAIR_TRAFFIC_SQL = f"""
SELECT src_host, dst_host, count(*)::BIGINT AS n_packets FROM ({_TCP_HOSTS_SQL}) GROUP BY ALL
"""

DESTINATION_PORTS_SQL = """
WITH t AS (
  SELECT CASE WHEN contains(dst, '.') THEN
           regexp_extract(CASE WHEN ends_with(dst, ':') THEN dst[:-2] ELSE dst END, '\\.([^.]*)$', 1) END AS port,
         CASE WHEN contains(src, '.') THEN regexp_replace(src, '\\.[^.]*$', '') END AS src_host
  FROM packet_trace WHERE protocol = 'tcp')
SELECT port, count(*)::BIGINT AS n_packets, count(DISTINCT src_host)::BIGINT AS n_src_hosts FROM t GROUP BY port
"""

PROTOCOL_MIX_BY_SOURCE_SQL = """
WITH s AS (SELECT CASE WHEN ends_with(src, ':') THEN src[:-2] ELSE src END AS nc, protocol FROM packet_trace)
SELECT CASE WHEN protocol IN ('tcp', 'UDP,')
            THEN (CASE WHEN contains(nc, '.') THEN regexp_replace(nc, '\\.[^.]*$', '') END)
            ELSE nc END AS src_host,
       protocol, count(*)::BIGINT AS n_packets
FROM s GROUP BY ALL
"""

TRAFFIC_PER_MINUTE_SQL = """
SELECT substr(time, 1, 5) AS minute, protocol, count(*)::BIGINT AS n_packets, sum(data)::BIGINT AS data_sum
FROM packet_trace GROUP BY ALL
"""

PACKET_TRACE_VALIDATE_SQL = """
SELECT * FROM (
  SELECT time, src, dst, protocol,
    CASE WHEN time IS NULL OR NOT regexp_full_match(time, '[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{6}') THEN 'bad_time'
         WHEN dst IS NULL OR protocol IS NULL THEN 'truncated'
         WHEN src IS NULL OR NOT contains(src, '.') THEN 'bad_src'
         WHEN NOT ends_with(dst, ':') THEN 'bad_dst' END AS reason
  FROM packet_trace) WHERE reason IS NOT NULL
"""

TCP_SESSIONS_SQL = """
WITH p AS (
  SELECT CASE WHEN contains(src, '.') THEN regexp_replace(src, '\\.[^.]*$', '') END AS src_host,
         CASE WHEN contains(dst, '.') THEN regexp_replace(dst, '\\.[^.]*$', '') END AS dst_host,
         time, epoch_us(time::TIME) AS us, CASE WHEN regexp_full_match(type, '[0-9]+') THEN type::BIGINT END AS size
  FROM packet_trace WHERE protocol = 'tcp'
    AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\\.[0-9]{6}')),
g AS (SELECT *, us - lag(us) OVER (PARTITION BY src_host, dst_host ORDER BY us) AS gap FROM p),
s AS (SELECT *, count(*) FILTER (WHERE gap > 300000000) OVER (PARTITION BY src_host, dst_host ORDER BY us) AS i FROM g)
SELECT src_host, dst_host, min(time) AS started, max(time) AS ended, count(*)::BIGINT AS n_packets,
       coalesce(sum(size), 0)::BIGINT AS n_bytes
FROM s GROUP BY src_host, dst_host, i
"""

PACKETS_AFTER_BLOCK_SQL = f"""
WITH p AS (SELECT time, protocol, {_sql_protocol_host('src')} AS src_ip, {_sql_protocol_host('dst')} AS dst_ip FROM packet_trace),
b AS (SELECT time AS blocked_at, src_ip, dst_ip, min(conn_id) AS conn_id FROM ({FIREWALL_LOG_SQL}) GROUP BY ALL)
SELECT p.time, p.src_ip, p.dst_ip, p.protocol, b.blocked_at, b.conn_id
FROM p ASOF JOIN b ON p.src_ip = b.src_ip AND p.dst_ip = b.dst_ip AND p.time > b.blocked_at
"""
