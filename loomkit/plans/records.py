"""Key/value record jobs: parsing, validation, bucket counts and the total-order sorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions.records import SORT_BOUNDS, record_valid
from loomkit.operators import sorting
from loomkit.session import work_dir
from loomkit.sources.tables import read_table

RECORDS = "sort_records"


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, RECORDS).select("line")


def key_value_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of the sort input as (key, value), nothing trimmed."""
    return sorting.key_value_records(_lines(spark, base_dir))


def record_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose key and value lengths are both wrong, with the lengths."""
    records = sorting.key_value_records(_lines(spark, base_dir))
    bad = records.where(~record_valid())
    return bad.select("key", "value", F.length("key").alias("key_length"),
                      F.length("value").alias("value_length"))


def split_records(lines: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Valid records to ``valid_path``; records with both lengths wrong to ``quarantine_path``."""
    records = sorting.key_value_records(lines).withColumn("_ok", record_valid())
    records.where("_ok").drop("_ok").write.mode("errorifexists").parquet(valid_path)
    records.where(~F.col("_ok")).drop("_ok").write.mode("errorifexists").parquet(quarantine_path)


def record_bucket_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid records in each of the ten fixed key ranges, empty ranges included."""
    valid = sorting.bucketed(sorting.valid_records(_lines(spark, base_dir)))
    counts = valid.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    buckets = spark.range(len(SORT_BOUNDS) + 1).select(F.col("id").cast("int").alias("bucket"))
    return buckets.join(F.broadcast(counts), "bucket", "left").select(
        "bucket", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def sort_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid records in total order; repeated records are split across partitions by scan position."""
    valid = sorting.with_scan_position(sorting.valid_records(_lines(spark, base_dir)))
    return sorting.total_order(valid, tiebreak="_seq")


def run_sort_records(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """The validated sort as a job: ten bucket folders of ordered ``key TAB value`` lines."""
    valid = sorting.with_scan_position(sorting.valid_records(_lines(spark, base_dir)))
    sorting.write_bucket_outputs(valid, out_path, tiebreak="_seq")


def run_sort_records_sampled(spark: SparkSession, base_dir: str, out_path: str, n: int = 10) -> None:
    """The sort into data-chosen ranges as a job: n folders of ordered ``key TAB value`` lines."""
    sorting.write_range_outputs(sort_records_sampled(spark, base_dir, n), out_path, n)


def sort_records_skewed(spark: SparkSession, base_dir: str, out_path: str | None = None, n: int = 10) -> DataFrame:
    """Valid records in total order over ``n`` outputs of equal size, even if one record fills several of them.

    The outputs (``bucket=i`` folders of ``key TAB value`` lines) go to
    ``out_path``, or to a fresh folder under the checkpoint root.
    """
    lines = read_table(spark, base_dir, "skewed_records").select("line")
    placed = sorting.balanced_order(sorting.with_scan_position(sorting.valid_records(lines)), "_seq", n)
    sorting.write_range_outputs(placed, out_path or work_dir(spark, "sorted"), n)
    return placed


def sort_records_sampled(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Valid records in total order with the data-chosen range holding each."""
    valid = sorting.with_scan_position(sorting.valid_records(_lines(spark, base_dir)))
    return sorting.sampled_total_order(valid, "_seq", n)


# ------------------------------------------------- expected results as DuckDB SQL

_KV_SQL = """
SELECT CASE WHEN contains(line, chr(9)) THEN split_part(line, chr(9), 1) ELSE line END AS key,
       CASE WHEN contains(line, chr(9)) THEN line[strpos(line, chr(9)) + 1:] ELSE '' END AS value
FROM sort_records
"""

KEY_VALUE_RECORDS_SQL = _KV_SQL

RECORD_VALIDATION_SQL = f"""
SELECT key, value, length(key)::INTEGER AS key_length, length(value)::INTEGER AS value_length
FROM ({_KV_SQL}) WHERE length(key) <> 15 AND length(value) <> 40
"""

_BUCKETED_SQL = f"""
SELECT ((key > 'A')::INT + (key > 'B')::INT + (key > 'C')::INT + (key > 'D ')::INT + (key > 'E')::INT
        + (key > 'F')::INT + (key > 'G')::INT + (key > 'H')::INT + (key > 'I')::INT) AS bucket, key, value
FROM ({_KV_SQL}) WHERE length(key) = 15 OR length(value) = 40
"""

RECORD_BUCKET_COUNTS_SQL = f"""
SELECT b.bucket::INTEGER AS bucket, count(v.key)::BIGINT AS n
FROM (SELECT range AS bucket FROM range(10)) b LEFT JOIN ({_BUCKETED_SQL}) v ON v.bucket = b.bucket GROUP BY b.bucket
"""

SORT_RECORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY key, value)::BIGINT AS pos, bucket::INTEGER AS bucket, key, value
FROM ({_BUCKETED_SQL})
"""
