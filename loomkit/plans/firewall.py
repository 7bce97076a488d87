"""Firewall log jobs: the connection trace joined with firewall verdicts.

The join is an equi-join on the connection id string (nulls never match and
repeated rows multiply).  The ``Blocked`` filter is on the verdict side, so it
reaches the Parquet scan before the join; Catalyst chooses broadcast or
sort-merge from the sizes, and AQE re-plans and splits skewed partitions at run
time.  Per-source counts use partial aggregation, so the hot source host is
collapsed inside every map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions.hosts import last_dot, no_colon, numeric_host, protocol_host
from loomkit.operators.merge import MergedCounts
from loomkit.operators.ranking import rank_all
from loomkit.session import materialize, work_dir
from loomkit.sources.sinks import delimited_line, write_lines
from loomkit.sources.tables import read_table

TRACE = "conn_trace"
VERDICTS = "fw_verdicts"
BLOCKED = "Blocked"


def _host(mode: str, addr: str):
    if mode == "protocol":
        return protocol_host(addr, "protocol")
    if mode == "numeric":
        return numeric_host(addr)
    raise ValueError(f"unknown host mode {mode!r}")


def blocked_log(trace: DataFrame, verdicts: DataFrame, host_mode: str = "protocol") -> DataFrame:
    """(time, conn_id, src_ip, dst_ip, action) for every trace/verdict pair that is Blocked."""
    blocked = verdicts.where(F.col("action") == F.lit(BLOCKED)).select("conn_id", "action")
    pairs = trace.select("time", "conn_id", "src", "dst", "protocol").join(blocked, "conn_id")
    return pairs.select("time", "conn_id", _host(host_mode, "src").alias("src_ip"),
                        _host(host_mode, "dst").alias("dst_ip"), "action")


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, TRACE), read_table(spark, base_dir, VERDICTS)


def count_by_source(log: DataFrame) -> DataFrame:
    """(src_ip, n): log rows per source host; a null host is one group."""
    return log.groupBy("src_ip").agg(F.count(F.lit(1)).alias("n"))


def _ranked_sources(counts: DataFrame) -> DataFrame:
    order = [F.col("n").desc(), F.col("src_ip").asc_nulls_last()]
    return rank_all(counts, order).select("rank", "n", "src_ip")


# ------------------------------------------------------------------- queries

def firewall_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The blocked-connection log with protocol-mode (port-free) hosts."""
    return blocked_log(*_inputs(spark, base_dir), host_mode="protocol")


def write_firewall_log(log: DataFrame, path: str) -> None:
    """Tab-separated lines; fails if ``path`` exists."""
    write_lines(log, path, delimited_line(log.columns, "\t"))


def blocked_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocked connections per source host, ranked by count then host, without a limit."""
    return _ranked_sources(count_by_source(firewall_log(spark, base_dir)))


def write_blocked_sources(ranked: DataFrame, path: str) -> None:
    """Tab-separated ``n TAB src_ip`` lines in rank order."""
    write_lines(ranked, path, delimited_line(["n", "src_ip"], "\t"), order=["rank"])


def blocked_destinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocked connections per destination host (protocol mode), most blocked first."""
    log = firewall_log(spark, base_dir)
    counts = log.groupBy("dst_ip").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("dst_ip").asc_nulls_last()]
    return rank_all(counts, order).select("rank", "n", "dst_ip")


def blocked_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocked connections per hour of capture (the first two characters of time)."""
    log = firewall_log(spark, base_dir)
    return log.groupBy(F.substring("time", 1, 2).alias("hour")).agg(F.count(F.lit(1)).alias("n"))


def firewall_log_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric-mode log ordered by the 64-bit value of the connection id.

    The numeric id is computed once as a column before the sort: a computed
    sort key would be re-evaluated on every comparison.  Only ids that look
    like integers are cast, so malformed ids cost no failed conversion.
    """
    log = blocked_log(*_inputs(spark, base_dir), host_mode="numeric")
    cid = F.col("conn_id")
    staged = log.withColumn("_id", F.when(cid.rlike(INTEGER_LIKE), cid.try_cast("bigint")))
    order = [F.col("_id").asc_nulls_last(),
             *[F.col(c).asc_nulls_last() for c in ("time", "src_ip", "dst_ip", "conn_id")]]
    return rank_all(staged, order, rank_col="pos").drop("_id")


# Strings a 64-bit cast can accept: optional blanks and sign around decimal digits.
INTEGER_LIKE = r"^\s*[+-]?[0-9]+\s*\z"


def write_firewall_log_sorted(log: DataFrame, path: str) -> None:
    """Space-separated ``time id src dst Blocked`` lines in position order."""
    write_lines(log, path, delimited_line(["time", "conn_id", "src_ip", "dst_ip", "action"], " "),
                order=["pos"])


def blocked_sources_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocked connections per numeric-mode source host, ranked by count then host."""
    log = blocked_log(*_inputs(spark, base_dir), host_mode="numeric")
    return _ranked_sources(count_by_source(log))


def write_blocked_sources_numeric(ranked: DataFrame, path: str) -> None:
    """``(n,src_ip)`` lines in rank order."""
    write_lines(ranked, path, F.format_string("(%d,%s)", "n", F.coalesce("src_ip", F.lit("null"))),
                order=["rank"])


def verdict_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids present in both inputs, in one only, and trace rows without an id.

    One union of both id columns and one grouping: per id, which sides hold it;
    the null group of the trace counts its rows (collapsed map-side first).
    """
    trace, verdicts = _inputs(spark, base_dir)
    cid = F.col("conn_id")
    tagged = (trace.select("conn_id", F.lit(1).alias("a"), F.lit(0).alias("b"),
                           F.when(cid.isNull(), 1).otherwise(0).alias("z"))
              .unionByName(verdicts.where(cid.isNotNull()).select(
                  "conn_id", F.lit(0).alias("a"), F.lit(1).alias("b"), F.lit(0).alias("z"))))
    per_id = tagged.groupBy("conn_id").agg(
        F.max("a").alias("a"), F.max("b").alias("b"), F.sum("z").alias("z"))
    category = (F.when(cid.isNull(), "null_conn_id")
                .when((F.col("a") == 1) & (F.col("b") == 1), "both")
                .when(F.col("a") == 1, "trace_only").otherwise("verdict_only"))
    weight = F.when(cid.isNull(), F.col("z")).otherwise(F.lit(1))
    per_category = per_id.groupBy(category.alias("category")).agg(F.sum(weight).alias("n"))
    names = spark.createDataFrame([(c,) for c in COVERAGE_CATEGORIES], "category string")
    return names.join(F.broadcast(per_category), "category", "left").select(
        "category", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


# The four coverage categories, always reported (n = 0 when empty).
COVERAGE_CATEGORIES = ("both", "trace_only", "verdict_only", "null_conn_id")


def allowed_after_block(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host pairs with allowed connections after their first blocked one, to find rules that leak."""
    trace, verdicts = _inputs(spark, base_dir)
    judged = verdicts.where(F.col("action").isin(BLOCKED, "Allowed")).select("conn_id", "action")
    hosts = trace.select("conn_id", "time", protocol_host("src", "protocol").alias("src_ip"),
                         protocol_host("dst", "protocol").alias("dst_ip"))
    per_time = materialize(hosts.where("src_ip is not null and dst_ip is not null").join(judged, "conn_id")
                           .groupBy("src_ip", "dst_ip", "action", "time").agg(F.count(F.lit(1)).alias("n")))
    first = materialize(per_time.where(F.col("action") == BLOCKED).groupBy("src_ip", "dst_ip").agg(
        F.min("time").alias("first_blocked")))
    later = per_time.where(F.col("action") == "Allowed").join(first, ["src_ip", "dst_ip"]).where(
        F.col("time") > F.col("first_blocked"))
    return later.groupBy("src_ip", "dst_ip", "first_blocked").agg(
        F.min("time").alias("first_allowed"), F.sum("n").alias("n_allowed"))


def conflicting_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connections with two or more distinct actions, their sorted actions and verdict rows."""
    verdicts = read_table(spark, base_dir, VERDICTS)
    per_id = verdicts.groupBy("conn_id").agg(
        F.array_sort(F.collect_set("action")).alias("actions"),
        F.count(F.lit(1)).alias("n_rows"))
    return per_id.where(F.size("actions") >= 2)


def block_rate_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judged and blocked pairs per source host and the blocked share."""
    trace, verdicts = _inputs(spark, base_dir)
    pairs = trace.select("conn_id", "src", "protocol").join(verdicts.select("conn_id", "action"), "conn_id")
    per_src = pairs.groupBy(protocol_host("src", "protocol").alias("src_ip")).agg(
        F.count(F.lit(1)).alias("n_judged"),
        F.count(F.when(F.col("action") == F.lit(BLOCKED), 1)).alias("n_blocked"))
    return per_src.withColumn("blocked_share", F.col("n_blocked") / F.col("n_judged"))


def host_normalization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct (address, protocol) with its value under every cleaning rule."""
    trace = read_table(spark, base_dir, TRACE)
    addrs = trace.select(F.inline(F.array(
        F.struct(F.col("src").alias("address"), F.col("protocol").alias("protocol")),
        F.struct(F.col("dst").alias("address"), F.col("protocol").alias("protocol")))))
    pairs = addrs.where(F.col("address").isNotNull()).distinct()
    return pairs.select(
        "address", "protocol",
        no_colon("address").alias("no_colon"),
        last_dot("address").alias("last_dot"),
        protocol_host("address", "protocol").alias("protocol_host"),
        numeric_host("address").alias("numeric_host"))


TIME_PATTERN = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}\z"


def _matches(col: str, pattern: str):
    return F.coalesce(F.col(col).rlike(pattern), F.lit(False))


def trace_reason():
    """First failing check of a trace row, null when the row is usable."""
    cid = F.col("conn_id")
    bad_id = ~_matches("conn_id", r"^[0-9]{1,19}\z") | cid.startswith("0")
    return (F.when(cid.isNull(), "null_id")
            .when(bad_id, "bad_id")
            .when(F.col("dst").isNull() | F.col("protocol").isNull(), "truncated")
            .when(~_matches("time", TIME_PATTERN), "bad_time"))


def conn_trace_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trace rows that cannot be used, with the first failing reason."""
    trace = read_table(spark, base_dir, TRACE)
    checked = trace.select("time", "conn_id", "src", "dst", "protocol", trace_reason().alias("reason"))
    return checked.where(F.col("reason").isNotNull())


def split_trace(trace: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write usable rows to ``clean_path`` and the rest, with their reason, to ``quarantine_path``."""
    staged = trace.withColumn("_reason", trace_reason())
    staged.where(F.col("_reason").isNull()).drop("_reason").write.mode("errorifexists").parquet(clean_path)
    (staged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
     .write.mode("errorifexists").parquet(quarantine_path))


def blocked_sources_merge(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Blocked-per-source counts kept by merging two trace segments (split at noon)."""
    trace, verdicts = _inputs(spark, base_dir)
    table = MergedCounts(spark, table_path or work_dir(spark, "blocked_sources"), ["src_ip"])
    morning = F.col("time").isNull() | (F.col("time") < F.lit("12:00:00"))
    loads = [("trace-am", trace.where(morning)), ("trace-pm", trace.where(~morning))]
    for load_id, segment in loads + loads[-1:]:  # the repeated load is skipped
        table.merge(load_id, count_by_source(blocked_log(segment, verdicts)))
    return table.read().select("src_ip", "n")


# ------------------------------------------------- expected results as DuckDB SQL

def _sql_protocol_host(addr: str) -> str:
    nc = f"(CASE WHEN ends_with({addr}, ':') THEN {addr}[:-2] ELSE {addr} END)"
    return (f"(CASE WHEN protocol IN ('tcp', 'UDP,') THEN "
            f"(CASE WHEN contains({nc}, '.') THEN regexp_replace({nc}, '\\.[^.]*$', '') END) "
            f"ELSE {nc} END)")


def _sql_numeric_host(addr: str) -> str:
    return f"regexp_replace(replace({addr}, ':', ''), '\\.[0-9]+$', '')"


FIREWALL_LOG_SQL = f"""
SELECT t.time, t.conn_id, {_sql_protocol_host('t.src')} AS src_ip,
       {_sql_protocol_host('t.dst')} AS dst_ip, v.action
FROM conn_trace t JOIN fw_verdicts v ON t.conn_id = v.conn_id
WHERE v.action = 'Blocked'
"""

ALLOWED_AFTER_BLOCK_SQL = f"""
WITH p AS (SELECT t.time, v.action, {_sql_protocol_host('t.src')} AS src_ip, {_sql_protocol_host('t.dst')} AS dst_ip
           FROM conn_trace t JOIN fw_verdicts v ON t.conn_id = v.conn_id),
b AS (SELECT src_ip, dst_ip, min(time) AS first_blocked FROM p WHERE action = 'Blocked' GROUP BY ALL)
SELECT src_ip, dst_ip, first_blocked, min(time) AS first_allowed, count(*)::BIGINT AS n_allowed
FROM p JOIN b USING (src_ip, dst_ip) WHERE action = 'Allowed' AND time > first_blocked GROUP BY ALL
"""

BLOCKED_SOURCES_SQL = f"""
WITH c AS (SELECT src_ip, count(*)::BIGINT AS n FROM ({FIREWALL_LOG_SQL}) GROUP BY src_ip)
SELECT row_number() OVER (ORDER BY n DESC, src_ip ASC NULLS LAST)::BIGINT AS rank, n, src_ip FROM c
"""

BLOCKED_DESTINATIONS_SQL = f"""
WITH c AS (SELECT dst_ip, count(*)::BIGINT AS n FROM ({FIREWALL_LOG_SQL}) GROUP BY dst_ip)
SELECT row_number() OVER (ORDER BY n DESC, dst_ip ASC NULLS LAST)::BIGINT AS rank, n, dst_ip FROM c
"""

BLOCKED_PER_HOUR_SQL = f"""
SELECT substr(time, 1, 2) AS hour, count(*)::BIGINT AS n FROM ({FIREWALL_LOG_SQL}) GROUP BY 1
"""

_NUMERIC_LOG_SQL = f"""
SELECT t.time, t.conn_id, {_sql_numeric_host('t.src')} AS src_ip,
       {_sql_numeric_host('t.dst')} AS dst_ip, v.action
FROM conn_trace t JOIN fw_verdicts v ON t.conn_id = v.conn_id
WHERE v.action = 'Blocked'
"""

FIREWALL_LOG_SORTED_SQL = f"""
SELECT row_number() OVER (ORDER BY TRY_CAST(conn_id AS BIGINT) ASC NULLS LAST, time ASC NULLS LAST,
         src_ip ASC NULLS LAST, dst_ip ASC NULLS LAST, conn_id ASC NULLS LAST)::BIGINT AS pos,
       time, conn_id, src_ip, dst_ip, action
FROM ({_NUMERIC_LOG_SQL})
"""

BLOCKED_SOURCES_NUMERIC_SQL = f"""
WITH c AS (SELECT src_ip, count(*)::BIGINT AS n FROM ({_NUMERIC_LOG_SQL}) GROUP BY src_ip)
SELECT row_number() OVER (ORDER BY n DESC, src_ip ASC NULLS LAST)::BIGINT AS rank, n, src_ip FROM c
"""

VERDICT_COVERAGE_SQL = """
WITH a AS (SELECT DISTINCT conn_id FROM conn_trace WHERE conn_id IS NOT NULL),
b AS (SELECT DISTINCT conn_id FROM fw_verdicts WHERE conn_id IS NOT NULL)
SELECT 'both' AS category, (SELECT count(*) FROM a JOIN b USING (conn_id))::BIGINT AS n
UNION ALL SELECT 'trace_only', (SELECT count(*) FROM a ANTI JOIN b USING (conn_id))::BIGINT
UNION ALL SELECT 'verdict_only', (SELECT count(*) FROM b ANTI JOIN a USING (conn_id))::BIGINT
UNION ALL SELECT 'null_conn_id', (SELECT count(*) FROM conn_trace WHERE conn_id IS NULL)::BIGINT
"""

CONFLICTING_VERDICTS_SQL = """
SELECT conn_id, list_sort(list_distinct(list(action))) AS actions, count(*)::BIGINT AS n_rows
FROM fw_verdicts GROUP BY conn_id HAVING count(DISTINCT action) >= 2
"""

BLOCK_RATE_BY_SOURCE_SQL = f"""
SELECT {_sql_protocol_host('t.src')} AS src_ip, count(*)::BIGINT AS n_judged,
       count(*) FILTER (WHERE v.action = 'Blocked')::BIGINT AS n_blocked,
       (count(*) FILTER (WHERE v.action = 'Blocked'))::DOUBLE / count(*) AS blocked_share
FROM conn_trace t JOIN fw_verdicts v ON t.conn_id = v.conn_id
GROUP BY 1
"""

HOST_NORMALIZATION_SQL = f"""
WITH a AS (
  SELECT DISTINCT address, protocol FROM (
    SELECT src AS address, protocol FROM conn_trace
    UNION ALL SELECT dst AS address, protocol FROM conn_trace) WHERE address IS NOT NULL)
SELECT address, protocol,
       CASE WHEN ends_with(address, ':') THEN address[:-2] ELSE address END AS no_colon,
       CASE WHEN contains(address, '.') THEN regexp_replace(address, '\\.[^.]*$', '') END AS last_dot,
       {_sql_protocol_host('address')} AS protocol_host,
       {_sql_numeric_host('address')} AS numeric_host
FROM a
"""

CONN_TRACE_VALIDATE_SQL = """
SELECT * FROM (
  SELECT time, conn_id, src, dst, protocol,
    CASE WHEN conn_id IS NULL THEN 'null_id'
         WHEN NOT regexp_full_match(conn_id, '[0-9]{1,19}') OR starts_with(conn_id, '0') THEN 'bad_id'
         WHEN dst IS NULL OR protocol IS NULL THEN 'truncated'
         WHEN time IS NULL OR NOT regexp_full_match(time, '[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{6}') THEN 'bad_time'
    END AS reason
  FROM conn_trace) WHERE reason IS NOT NULL
"""

BLOCKED_SOURCES_MERGE_SQL = f"""
SELECT src_ip, count(*)::BIGINT AS n FROM ({FIREWALL_LOG_SQL}) GROUP BY src_ip
"""
