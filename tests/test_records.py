"""Record parsing, validation, buckets and the total-order sorts (made-up records)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from loomkit.operators import sorting
from loomkit.plans import records as P
from oracle import read_parts

K15 = "ABCDEFGHIJKLMNO"
V40 = "a" * 40


def _base(tables, lines):
    return tables(sort_records=([(s,) for s in lines], "line string"))


def test_buckets_and_gap(spark, tables):
    keys = ["0" + K15[1:], "A" + K15[1:], "D" + K15[1:], "H" + K15[1:], "J" + K15[1:], "a" + K15[1:],
            "I" + K15[1:], "D " + K15[2:], "D\x01" + K15[2:]]
    base = _base(tables, [f"{k}\t{V40}" for k in keys])
    got = {r.key: r.bucket for r in P.sort_records(spark, base).collect()}
    assert [got[k] for k in keys] == [0, 1, 4, 8, 9, 9, 9, 4, 3]


def test_length_rule_and_separator(spark, tables):
    lines = [f"{K15[:14]}\t{V40}", f"{K15}\t{V40[:39]}", f"{K15[:14]}\t{V40[:39]}",
             f"{K15}\tab;x\tc", "", "nokey"]
    base = _base(tables, lines)
    kept = {(r.key, r.value) for r in P.sort_records(spark, base).collect()}
    assert kept == {(K15[:14], V40), (K15, V40[:39]), (K15, "ab;x\tc")}
    bad = [tuple(r) for r in P.record_validation(spark, base).orderBy("key").collect()]
    assert bad == [("", "", 0, 0), (K15[:14], V40[:39], 14, 39), ("nokey", "", 5, 0)]
    strict = sorting.valid_records(spark.read.parquet(f"{base}/sort_records.parquet"), require="all")
    assert strict.count() == 0
    kv = [tuple(r) for r in P.key_value_records(spark, base).collect()]
    assert ("", "") in kv and (K15, "ab;x\tc") in kv


def test_total_order_laws(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    rows = P.sort_records(spark, base).orderBy("pos").collect()
    valid = sorting.valid_records(spark.read.parquet(f"{base}/sort_records.parquet")).count()
    assert [r.pos for r in rows] == list(range(1, valid + 1))
    keys = [(r.key.encode(), r.value.encode()) for r in rows]
    assert keys == sorted(keys)
    assert all(a.bucket <= b.bucket for a, b in zip(rows, rows[1:]))


def test_sampled_ranges(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    rows = P.sort_records_sampled(spark, base).orderBy("pos").collect()
    assert all(a.range_id <= b.range_id for a, b in zip(rows, rows[1:]))
    by_key: dict[str, set[int]] = {}
    for r in rows:
        by_key.setdefault(r.key, set()).add(r.range_id)
    assert all(len(v) == 1 for v in by_key.values())
    assert {r.range_id for r in rows} <= set(range(10))
    out = str(tmp_path / "ranges")
    P.run_sort_records_sampled(spark, base, out)
    folders = sorted(n for n in os.listdir(out) if n.startswith("bucket="))
    assert folders == [f"bucket={i}" for i in range(10)]
    lines = [s for n in folders for s in read_parts(os.path.join(out, n))]
    assert len(lines) == len(rows)
    pairs = [tuple(s.encode().split(b"\t", 1)) for s in lines]
    assert pairs == sorted(pairs)


def test_sampled_ranges_of_few_or_equal_keys(spark, tables, tmp_path):
    hot, rare = f"H{K15[1:]}", f"A{K15[1:]}"
    base = _base(tables, [f"{hot}\t{V40}"] * 50 + [f"{rare}\t{V40}"])
    rows = P.sort_records_sampled(spark, base).orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, 52)) and rows[0].key == rare
    assert len({r.range_id for r in rows if r.key == hot}) == 1
    nothing = spark.createDataFrame([], "key string, value string, seq long")
    assert sorting.sampled_total_order(nothing, "seq").count() == 0


def test_bucket_outputs(spark, tables, tmp_path):
    lines = [f"{c}{K15[1:]}\tv{i};{c}" for i, c in enumerate("PDAIBC0Ja")] + [f"A{K15[1:]}\tx\ty"]
    base = _base(tables, lines)
    out = str(tmp_path / "buckets")
    sorting.write_bucket_outputs(P.sort_records(spark, base), out)
    assert sum(name.startswith("bucket=") for name in os.listdir(out)) == 10
    for name in sorted(os.listdir(out)):
        if not name.startswith("bucket="):
            continue
        bucket = int(name.split("=")[1])
        written = read_parts(os.path.join(out, name))
        keys = [s.split("\t", 1)[0] for s in written]
        assert keys == sorted(keys)
        expected = {r.key for r in P.sort_records(spark, base).where(F.col("bucket") == bucket).collect()}
        assert set(keys) == expected
    all_lines = [s for n in sorted(os.listdir(out)) if n.startswith("bucket=")
                 for s in read_parts(os.path.join(out, n))]
    assert f"A{K15[1:]}\tx\ty" in all_lines and f"P{K15[1:]}\tv0;P" in all_lines


def test_bucket_counts_include_empty(spark, tables):
    base = _base(tables, [f"B{K15[1:]}\t{V40}", f"B{K15[1:]}\t{V40}", f"~{K15[1:]}\t{V40}"])
    got = {r.bucket: r.n for r in P.record_bucket_counts(spark, base).collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0, 8: 0, 9: 1}


def test_repeated_record_spreads_over_partitions(spark, tables):
    hot = f"H{K15[1:]}\t{V40}"
    lines = [hot] * 400 + [f"{c}{K15[1:]}\t{V40}" for c in "ABCDEFGHIJKLMNOP"]
    base = _base(tables, lines)
    valid = sorting.with_scan_position(sorting.valid_records(spark.read.parquet(f"{base}/sort_records.parquet")))
    ranged = valid.repartitionByRange(8, "key", "value", "_seq")
    per_part = ranged.where(F.col("key") == f"H{K15[1:]}").groupBy(F.spark_partition_id()).count().collect()
    assert len(per_part) > 1
    rows = P.sort_records(spark, base).orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, 417))
    assert sum(1 for r in rows if r.key == f"H{K15[1:]}") == 401


def test_sort_jobs_write_every_valid_record(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    expected = sorted((r.key, r.value) for r in P.sort_records(spark, base).collect())
    out = str(tmp_path / "buckets")
    P.run_sort_records(spark, base, out)
    folders = sorted((int(n.split("=")[1]), n) for n in os.listdir(out) if n.startswith("bucket="))
    written = [s for _, n in folders for s in read_parts(os.path.join(out, n))]
    assert sorted(tuple(s.split("\t", 1)) for s in written) == expected
    pairs = [tuple(x.encode() for x in s.split("\t", 1)) for s in written]
    assert pairs == sorted(pairs)
    sampled = str(tmp_path / "ranges")
    P.run_sort_records_sampled(spark, base, sampled)
    ranges = [s for i in range(10) for s in read_parts(os.path.join(sampled, f"bucket={i}"))]
    assert [tuple(s.split("\t", 1)) for s in ranges] == expected


def test_sort_matches_brute_force_on_random_records(spark, tables):
    import random
    rng = random.Random(21)
    keys = "ABCDEFGHIJKLMNOPQZ0a~ "
    vals = "abcxyz019;\t"

    def line():
        k = "".join(rng.choice(keys) for _ in range(rng.choice([14, 15, 15, 16])))
        if rng.random() < 0.1:
            return k
        return k + "\t" + "".join(rng.choice(vals) for _ in range(rng.choice([39, 40, 40, 41])))

    lines = [line() for _ in range(300)]
    lines += lines[:20]  # repeated lines
    base = _base(tables, lines)
    bounds = ["A", "B", "C", "D ", "E", "F", "G", "H", "I"]
    expected = []
    for s in lines:
        key, _, value = s.partition("\t")
        if len(key) == 15 or len(value) == 40:
            expected.append((sum(b.encode() < key.encode() for b in bounds), key, value))
    expected.sort(key=lambda r: (r[1].encode(), r[2].encode()))
    got = [(r.bucket, r.key, r.value) for r in P.sort_records(spark, base).orderBy("pos").collect()]
    assert got == expected
