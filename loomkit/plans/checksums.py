"""Checksum jobs over stored files (``file_blobs``) and requested ranges (``byte_ranges``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomkit.operators import checksum as C
from loomkit.sources.tables import read_table


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "byte_ranges"), read_table(spark, base_dir, "file_blobs")


def file_checksums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Covered byte count and signed XOR checksum of each distinct requested range."""
    return C.range_checksums(*_inputs(spark, base_dir))


def xor_byte_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed XOR of each non-overlapping byte pair of every valid, non-empty range."""
    return C.range_pairs(*_inputs(spark, base_dir))


def byte_range_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The covered bytes of each distinct requested range (empty or null when none or invalid)."""
    return C.range_bytes(*_inputs(spark, base_dir))


def whole_file_checksums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and signed XOR checksum of every stored file."""
    return C.file_checksums(read_table(spark, base_dir, "file_blobs"))


# ------------------------------------------------- expected results as DuckDB SQL

_RANGES_SQL = """
SELECT r.path, r.offset, r.length, hex(b.content) AS h,
       CASE WHEN b.path IS NOT NULL AND r.offset >= 0 AND r.length >= 0
            THEN greatest(0, least(r.length, octet_length(b.content) - r.offset)) END AS n
FROM (SELECT DISTINCT path, "offset", length FROM byte_ranges) r LEFT JOIN file_blobs b USING (path)
"""

# One row per covered byte: i is its 1-based place in the range, u its unsigned value.
_BYTES_SQL = f"""
SELECT path, "offset", length, i,
       ('0x' || substr(h, (2 * ("offset" + i) - 1)::BIGINT, 2))::INTEGER AS u
FROM ({_RANGES_SQL}), LATERAL (SELECT unnest(generate_series(1, n)) AS i)
WHERE n > 0
"""

FILE_CHECKSUMS_SQL = f"""
WITH r AS ({_RANGES_SQL}),
x AS (SELECT path, "offset", length, bit_xor(u) AS u FROM ({_BYTES_SQL}) GROUP BY ALL)
SELECT r.path, r."offset", r.length, r.n::BIGINT AS n_bytes,
       CASE WHEN r.n IS NOT NULL THEN
         (CASE WHEN coalesce(x.u, 0) > 127 THEN coalesce(x.u, 0) - 256 ELSE coalesce(x.u, 0) END) END::INTEGER
         AS checksum
FROM r LEFT JOIN x USING (path, "offset", length)
"""

XOR_BYTE_PAIRS_SQL = f"""
WITH b AS ({_BYTES_SQL}),
p AS (SELECT path, "offset", length, (i - 1) // 2 AS pair_index, bit_xor(u) AS u FROM b GROUP BY ALL)
SELECT path, "offset", length, pair_index::BIGINT AS pair_index,
       (CASE WHEN u > 127 THEN u - 256 ELSE u END)::INTEGER AS xor
FROM p
"""

WHOLE_FILE_CHECKSUMS_SQL = """
WITH f AS (SELECT path, hex(content) AS h, octet_length(content) AS size FROM file_blobs),
x AS (SELECT path, bit_xor(('0x' || substr(h, (2 * i - 1)::BIGINT, 2))::INTEGER) AS u
      FROM f, LATERAL (SELECT unnest(generate_series(1, size)) AS i) GROUP BY path)
SELECT f.path, f.size::BIGINT AS size,
       (CASE WHEN coalesce(x.u, 0) > 127 THEN coalesce(x.u, 0) - 256 ELSE coalesce(x.u, 0) END)::INTEGER
         AS checksum
FROM f LEFT JOIN x USING (path)
"""

BYTE_RANGE_EXTRACT_SQL = f"""
SELECT path, "offset", length,
       CASE WHEN n IS NULL THEN NULL WHEN n = 0 THEN ''::BLOB
            ELSE unhex(substr(h, (2 * "offset" + 1)::BIGINT, (2 * n)::BIGINT)) END AS bytes
FROM ({_RANGES_SQL})
"""
