"""Readers and writers: round trips through fresh folders (contents made up for the tests)."""

from __future__ import annotations

import os

import pytest

from loomkit.operators.aggregate import group_argmax
from loomkit.sources import blobs as B
from loomkit.sources import text as S
from loomkit.sources.sinks import write_delimited, write_lines
from oracle import read_parts


def _write(path, text: str) -> str:
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return str(path)


def test_lines_and_key_values(spark, tmp_path):
    path = _write(tmp_path / "kv.txt", "k1\tv1\tmore\n\nnokey\n")
    assert [r.line for r in S.read_lines(spark, path).collect()] == ["k1\tv1\tmore", "", "nokey"]
    assert [tuple(r) for r in S.read_key_value(spark, path).collect()] == [
        ("k1", "v1\tmore"), ("", ""), ("nokey", "")]


def test_delimited_round_trip_and_bad_rows(spark, tmp_path):
    rows = [("a", 1, "x;y"), ("b", None, "tab-free"), ("c", 3, "")]
    df = spark.createDataFrame(rows, "k string, n int, v string")
    out = str(tmp_path / "out")
    write_delimited(df, out, order=["k"])
    assert read_parts(out) == ["a\t1\tx;y", "b\t\ttab-free", "c\t3\t"]
    back = S.read_delimited(spark, out, "k string, n int, v string")
    assert sorted(tuple(r) for r in back.collect()) == [("a", 1, "x;y"), ("b", None, "tab-free"), ("c", 3, None)]
    messy = _write(tmp_path / "messy.txt", "h1 h2 h3\nx 7\ny notanint z extra\n\nz 9 w\n")
    parsed = S.read_delimited(spark, messy, "a string, b int, c string", sep=" ", header=True)
    assert [tuple(r) for r in parsed.collect()] == [("x", 7, None), ("y", None, "z"), ("z", 9, "w")]
    with pytest.raises(Exception):
        S.read_delimited(spark, messy, "a string, b int, c string", sep=" ", strict=True).collect()


def test_edge_list_reader(spark, tmp_path):
    path = _write(tmp_path / "edges.txt", "1 2\n# c\n\t3\t4 x\n5\n\n")
    assert [tuple(r) for r in S.read_edge_list(spark, path).collect()] == [("1", "2"), ("3", "4")]


def test_files_and_ranges(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "a.bin").write_bytes(bytes([1, 2, 255, 7]))
    (folder / "b.bin").write_bytes(b"")
    blobs = B.read_files(spark, str(folder))
    assert blobs.columns == ["path", "content", "modified_at"]
    paths = [r.path for r in blobs.collect()]
    assert [os.path.basename(p) for p in paths] == ["a.bin"]  # the empty file is not listed
    manifest = spark.createDataFrame([(paths[0], 1, 2), (paths[0], 4, 2)], "path string, offset long, length long")
    got = {r.offset: bytes(r.bytes) for r in B.read_byte_ranges(manifest, blobs).collect()}
    assert got == {1: bytes([2, 255]), 4: b""}


def test_lines_of_documents(spark):
    docs = spark.createDataFrame([(1, "a b\nc\n")], "doc_id int, text string")
    assert [tuple(r) for r in S.lines_of_documents(docs, keep=("doc_id",)).collect()] == [
        (1, "a b"), (1, "c"), (1, "")]


def test_write_lines_partitioned(spark, tmp_path):
    df = spark.createDataFrame([(1, "x", 0), (2, "y", 1), (3, "z", 0)], "i int, s string, p int")
    out = str(tmp_path / "parts")
    from pyspark.sql import functions as F
    write_lines(df, out, F.concat_ws(":", "s", "i"), order=["i"], partition_by="p")
    assert read_parts(os.path.join(out, "p=0")) == ["x:1", "z:3"]


def test_group_argmax(spark):
    df = spark.createDataFrame([("Go", "b", 5), ("Go", "a", 5), ("Ada", "z", 0), ("Py", "p", None),
                                ("Go", "c", None), ("Min", "m", -9223372036854775808)],
                               "lang string, name string, stars long")
    got = {r.lang: (r.n, r.name, r.stars) for r in group_argmax(df, ["lang"], "name", "stars").collect()}
    assert got == {"Go": (3, "a", 5), "Ada": (1, "z", 0), "Py": (1, None, None),
                   "Min": (1, "m", -9223372036854775808)}


def test_cluster_config_sizes_partitions():
    from loomkit.session import cluster_config
    conf = cluster_config(100 * 10**12)
    assert int(conf["spark.sql.shuffle.partitions"]) == -(-100 * 10**12 // (256 << 20))
    assert cluster_config(10)["spark.sql.shuffle.partitions"] == "200"


def test_command_line_writes_a_result(spark, data_root, tmp_path):
    from loomkit.__main__ import main
    out = str(tmp_path / "top")
    main(["plans.text:top_bigrams", os.path.join(data_root, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).columns == ["rank", "bigram", "n"]
    assert spark.read.parquet(out).count() == 10



def test_spread_only_single_split_inputs(spark, tmp_path):
    from loomkit.sources.tables import spread
    one = str(tmp_path / "one")
    spark.range(100).coalesce(1).write.parquet(one)
    narrow = spark.read.parquet(one)
    assert narrow.rdd.getNumPartitions() == 1
    assert spread(narrow, 4).rdd.getNumPartitions() == 4
    assert sorted(r.id for r in spread(narrow, 4).collect()) == list(range(100))
    wide = spark.range(100).repartition(6)
    assert spread(wide, 4) is wide
