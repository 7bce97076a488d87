"""Host cleaning, firewall and packet-trace jobs on made-up trace rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loomkit.functions import hosts as H
from loomkit.operators.merge import MergedCounts
from loomkit.plans import firewall as FW
from loomkit.plans import packets as PK
from oracle import read_parts

TRACE = "time string, conn_id string, src string, symbol string, dst string, protocol string, detail string"
VERDICTS = "conn_id string, action string"
PACKETS = ("time string, ip string, src string, symbol string, dst string, protocol string, "
           "type string, data int")


@pytest.mark.parametrize("addr,protocol,last_dot,protocol_host,numeric_host", [
    ("10.0.0.1.80", "tcp", "10.0.0.1", "10.0.0.1", "10.0.0.1"),
    ("10.0.0.2.443:", "UDP,", "10.0.0.2", "10.0.0.2", "10.0.0.2"),
    ("10.0.0.3:", "ICMP", "10.0.0", "10.0.0.3", "10.0.0"),
    ("host.http", "tcp", "host", "host", "host.http"),
    ("nodot", "tcp", None, None, "nodot"),
    ("fe80::1.546", "UDP,", "fe80::1", "fe80::1", "fe801"),
    ("10.0.0.4.80:", None, "10.0.0.4", "10.0.0.4.80", "10.0.0.4"),
])
def test_host_modes(spark, addr, protocol, last_dot, protocol_host, numeric_host):
    df = spark.createDataFrame([(addr, protocol)], "a string, p string")
    row = df.select(H.last_dot(H.no_colon("a")).alias("l"), H.protocol_host("a", "p").alias("ph"),
                    H.numeric_host("a").alias("nh")).first()
    assert (row.l, row.ph, row.nh) == (last_dot, protocol_host, numeric_host)


def _fw(tables, trace, verdicts):
    return tables(conn_trace=(trace, TRACE), fw_verdicts=(verdicts, VERDICTS))


def _t(time, cid, src, dst, protocol="tcp"):
    return (time, cid, src, ">", dst, protocol, "0")


TRACE_ROWS = [
    _t("10:00:00.000001", "7", "10.0.0.1.5000", "10.0.0.9.80:"),
    _t("10:00:00.000002", "10", "10.0.0.1.5353", "10.0.0.9.53:", "UDP,"),
    _t("10:00:00.000003", "9", "10.0.0.3", "10.0.0.9:", "ICMP"),
    _t("13:00:00.000004", "007", "10.0.0.5.1", "10.0.0.9.1:"),
    _t("14:00:00.000005", None, "10.0.0.6.1", "10.0.0.9.1:"),
]
VERDICT_ROWS = [("7", "Blocked"), ("7", "Blocked"), ("10", "Blocked"), ("9", "Blocked"), ("007", "blocked"),
                ("8", "Allowed"), (None, "Blocked"), ("10", "Allowed")]


def test_join_multiplies_and_ids_are_strings(spark, tables):
    base = _fw(tables, TRACE_ROWS, VERDICT_ROWS)
    log = sorted(tuple(r) for r in FW.firewall_log(spark, base).collect())
    assert log == sorted([
        ("10:00:00.000001", "7", "10.0.0.1", "10.0.0.9", "Blocked"),
        ("10:00:00.000001", "7", "10.0.0.1", "10.0.0.9", "Blocked"),
        ("10:00:00.000002", "10", "10.0.0.1", "10.0.0.9", "Blocked"),
        ("10:00:00.000003", "9", "10.0.0.3", "10.0.0.9", "Blocked")])
    ranked = [tuple(r) for r in FW.blocked_sources(spark, base).orderBy("rank").collect()]
    assert ranked == [(1, 3, "10.0.0.1"), (2, 1, "10.0.0.3")]
    numeric = [tuple(r) for r in FW.blocked_sources_numeric(spark, base).orderBy("rank").collect()]
    assert numeric == [(1, 3, "10.0.0.1"), (2, 1, "10.0.0")]


def test_sorted_log_uses_integer_order(spark, tables, tmp_path):
    base = _fw(tables, TRACE_ROWS, VERDICT_ROWS)
    rows = FW.firewall_log_sorted(spark, base).orderBy("pos").collect()
    assert [r.conn_id for r in rows] == ["7", "7", "9", "10"]
    out = str(tmp_path / "sorted")
    FW.write_firewall_log_sorted(FW.firewall_log_sorted(spark, base), out)
    assert read_parts(out)[2] == "10:00:00.000003 9 10.0.0 10.0.0 Blocked"


def test_writers_refuse_existing_folders(spark, tables, tmp_path):
    base = _fw(tables, TRACE_ROWS, VERDICT_ROWS)
    out = str(tmp_path / "log")
    FW.write_firewall_log(FW.firewall_log(spark, base), out)
    assert "10:00:00.000003\t9\t10.0.0.3\t10.0.0.9\tBlocked" in read_parts(out)
    with pytest.raises(Exception):
        FW.write_firewall_log(FW.firewall_log(spark, base), out)
    FW.write_blocked_sources(FW.blocked_sources(spark, base), str(tmp_path / "bs"))
    assert read_parts(str(tmp_path / "bs")) == ["3\t10.0.0.1", "1\t10.0.0.3"]
    FW.write_blocked_sources_numeric(FW.blocked_sources_numeric(spark, base), str(tmp_path / "bn"))
    assert read_parts(str(tmp_path / "bn")) == ["(3,10.0.0.1)", "(1,10.0.0)"]


def test_coverage_conflicts_and_rates(spark, tables):
    base = _fw(tables, TRACE_ROWS, VERDICT_ROWS)
    cov = dict((r.category, r.n) for r in FW.verdict_coverage(spark, base).collect())
    assert cov == {"both": 4, "trace_only": 0, "verdict_only": 1, "null_conn_id": 1}
    conflicts = {r.conn_id: (r.actions, r.n_rows) for r in FW.conflicting_verdicts(spark, base).collect()}
    assert conflicts == {"10": (["Allowed", "Blocked"], 2)}
    rates = {r.src_ip: (r.n_judged, r.n_blocked) for r in FW.block_rate_by_source(spark, base).collect()}
    assert rates == {"10.0.0.1": (4, 3), "10.0.0.3": (1, 1), "10.0.0.5": (1, 0)}


def test_validation_reasons(spark, tables, tmp_path):
    rows = [_t("10:00:00.000001", "7", "a.1", "b.2:"), _t("10:00:00.000001", None, "a.1", "b.2:"),
            _t("10:00:00.000001", "07", "a.1", "b.2:"), _t("10:00:00.000001", "12345678901234567890", "a", "b"),
            ("10:00:00.000001", "8", "a.1", ">", None, None, None), _t("1:00:00.000001", "9", "a.1", "b.2:")]
    base = _fw(tables, rows, [])
    got = [r.reason for r in FW.conn_trace_validate(spark, base).collect()]
    assert sorted(got) == ["bad_id", "bad_id", "bad_time", "null_id", "truncated"]
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    FW.split_trace(spark.read.parquet(f"{base}/conn_trace.parquet"), clean, quarantine)
    assert spark.read.parquet(clean).count() == 1 and spark.read.parquet(quarantine).count() == 5


def test_merge_skips_repeated_loads(spark, tmp_path):
    table = MergedCounts(spark, str(tmp_path / "counts"), ["k"])
    first = spark.createDataFrame([("a", 2), (None, 1)], "k string, n long")
    second = spark.createDataFrame([("a", 1), ("b", 5), (None, 1)], "k string, n long")
    assert table.merge("one", first) and table.merge("two", second)
    assert not table.merge("two", second)
    assert dict(tuple(r) for r in table.read().collect()) == {"a": 3, "b": 5, None: 2}


def test_blocked_sources_merge_equals_whole_trace(spark, tables):
    base = _fw(tables, TRACE_ROWS, VERDICT_ROWS + [("007", "Blocked")])
    merged = dict(tuple(r) for r in FW.blocked_sources_merge(spark, base).collect())
    whole = {r.src_ip: r.n for r in FW.blocked_sources(spark, base).collect()}
    assert merged == whole and merged["10.0.0.5"] == 1


def _p(src, dst, protocol="tcp", data=None, time="10:00:00.000001"):
    return (time, "IP", src, ">", dst, protocol, "x", data)


def test_fanout_views(spark, tables, tmp_path):
    rows = [_p("1.1.1.1.5", "2.2.2.2.80:"), _p("1.1.1.1.6", "2.2.2.2.81:"), _p("1.1.1.1.5", "3.3.3.3.80:"),
            _p("1.1.1.1.5", "3.3.3.3.80:"), _p("nodot", "2.2.2.2.80:"), _p("4.4.4.4.1", "nodot"),
            _p("5.5.5.5.1", "2.2.2.2.80:", "TCP"), _p("5.5.5.5.1", "2.2.2.2.80:", "UDP,", 40)]
    base = tables(packet_trace=(rows, PACKETS))
    fan = {r.src_host: (r.n_dst, r.n_packets) for r in PK.tcp_fanout(spark, base).collect()}
    assert fan == {"1.1.1.1": (2, 4), None: (1, 1), "4.4.4.4": (0, 1)}
    top = [tuple(r) for r in PK.top_tcp_fanout(spark, base).collect()]
    assert top == [(1, "1.1.1.1", 2), (2, None, 1), (3, "4.4.4.4", 0)]
    fanin = {r.dst_host: (r.n_src, r.n_packets) for r in PK.destination_fanin(spark, base).collect()}
    assert fanin == {"2.2.2.2": (1, 3), "3.3.3.3": (1, 2)}
    PK.write_top_tcp_fanout(PK.top_tcp_fanout(spark, base), str(tmp_path / "top"))
    assert read_parts(str(tmp_path / "top")) == ["1.1.1.1\t2", "\t1", "4.4.4.4\t0"]


def test_packet_validation_partitions_input(spark, data_root, tmp_path):
    packets = spark.read.parquet(os.path.join(data_root, "odd", "packet_trace.parquet"))
    clean, quarantine = str(tmp_path / "c"), str(tmp_path / "q")
    PK.split_packets(packets, clean, quarantine)
    assert spark.read.parquet(clean).count() + spark.read.parquet(quarantine).count() == packets.count()
    assert spark.read.parquet(quarantine).where(F.col("reason").isNull()).count() == 0




def test_coverage_agrees_with_distinct_ids(spark, data_root):
    base = os.path.join(data_root, "odd")
    cov = {r.category: r.n for r in FW.verdict_coverage(spark, base).collect()}
    trace = spark.read.parquet(os.path.join(base, "conn_trace.parquet"))
    verdicts = spark.read.parquet(os.path.join(base, "fw_verdicts.parquet"))
    a = trace.where(F.col("conn_id").isNotNull()).select("conn_id").distinct().count()
    b = verdicts.where(F.col("conn_id").isNotNull()).select("conn_id").distinct().count()
    assert cov["both"] + cov["trace_only"] == a and cov["both"] + cov["verdict_only"] == b
    assert cov["null_conn_id"] == trace.where(F.col("conn_id").isNull()).count()


def test_host_rules_are_consistent(spark, data_root):
    hosts = FW.host_normalization(spark, os.path.join(data_root, "odd"))
    port = F.col("protocol").isin("tcp", "UDP,")
    assert hosts.where(~port | F.col("protocol").isNull()).where(
        F.col("protocol_host") != F.col("no_colon")).count() == 0
    assert hosts.where(port & ~F.col("protocol_host").eqNullSafe(
        F.when(F.col("no_colon").contains("."), F.regexp_replace("no_colon", r"\.[^.]*$", "")))).count() == 0
    assert hosts.where(F.col("numeric_host").contains(":")).count() == 0


def test_merge_redoes_an_uncommitted_version(spark, tmp_path):
    table = MergedCounts(spark, str(tmp_path / "counts"), ["k"])
    assert table.merge("one", spark.createDataFrame([("a", 1)], "k string, n long"))
    # A crashed attempt left version 2 on disk without committing its load.
    spark.createDataFrame([("zzz", 99)], "k string, n long").write.parquet(table._version_path(2))
    assert table.read().count() == 1
    assert table.merge("two", spark.createDataFrame([("a", 2), ("b", 1)], "k string, n long"))
    assert dict(tuple(r) for r in table.read().collect()) == {"a": 3, "b": 1}
