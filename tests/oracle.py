"""Comparison of a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "text_lines", "packet_trace", "conn_trace", "fw_verdicts", "census_tracts",
    "sort_records", "repo_lines", "edge_lines", "file_blobs", "byte_ranges",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_equal(spark_rows, duck_rows) -> tuple[bool, str]:
    left = Counter(tuple(_norm(x) for x in r) for r in spark_rows)
    right = Counter(tuple(_norm(x) for x in r) for r in duck_rows)
    if left == right:
        return True, ""
    only_l = list((left - right).items())[:5]
    only_r = list((right - left).items())[:5]
    return False, f"spark-only {only_l} duck-only {only_r} sizes {sum(left.values())}/{sum(right.values())}"


def compare(df, sql: str, base_dir: str) -> tuple[bool, str]:
    spark_rows = [tuple(r) for r in df.collect()]
    cur = duck(base_dir).execute(sql)
    names = [d[0] for d in cur.description]
    duck_rows = cur.fetchall()
    if names != df.columns:
        return False, f"columns {df.columns} vs {names}"
    return rows_equal(spark_rows, duck_rows)


def read_parts(folder: str) -> list[str]:
    """Lines of the part files of a written folder, files taken in name order."""
    out: list[str] = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8", newline="\n") as fh:
                out.extend(fh.read().split("\n")[:-1])
    return out
