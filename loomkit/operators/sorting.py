"""Validated total-order sort of key/value records.

Two ways to cut the key space:

* fixed bounds – each record carries its bucket (number of bounds below its
  key); every key above the last bound falls in the last bucket, so no record
  is lost;
* data-chosen – the keys at evenly spaced positions of the sorted records are
  the bounds; records with equal keys share a range.

Either way the rows are range-shuffled once and sorted inside each partition,
so part files concatenated in name order are globally sorted.  The whole input
is never funnelled through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.functions.records import SORT_BOUNDS, key_value, range_bucket, record_valid
from loomkit.operators.ranking import with_position
from loomkit.sources.fs import list_dirs


def key_value_records(lines: DataFrame, line: str = "line") -> DataFrame:
    """(key, value) per line, split at the first tab."""
    key, value = key_value(line)
    return lines.select(key.alias("key"), value.alias("value"))


def valid_records(lines: DataFrame, require: str = "any") -> DataFrame:
    """Records with the right key length or value length (``require='all'``: both)."""
    return key_value_records(lines).where(record_valid(require=require))


def bucketed(records: DataFrame, bounds=SORT_BOUNDS) -> DataFrame:
    """(bucket, key, value): each record with its fixed key-range bucket."""
    return records.select(range_bucket("key", bounds).alias("bucket"), "key", "value")


def with_scan_position(records: DataFrame, name: str = "_seq") -> DataFrame:
    """Add a unique id taken where the rows are read.

    Evaluated right after the file scan, the id depends only on the file split
    and the row's place in it, so a retried task reproduces it.  As the last
    sort key it lets copies of one record fall into different range partitions
    instead of one task receiving them all.
    """
    return records.withColumn(name, F.monotonically_increasing_id())


def total_order(records: DataFrame, bounds=SORT_BOUNDS, tiebreak: str | None = None) -> DataFrame:
    """(pos, bucket, key, value) in key, value byte order.

    ``tiebreak`` names a unique column (see ``with_scan_position``) used as the
    last sort key, so that a record repeated many times is spread over
    several range partitions; equal records may swap positions anyway.
    """
    order = [F.col("key").asc(), F.col("value").asc()]
    if tiebreak:
        order.append(F.col(tiebreak).asc())
    staged = records.select(range_bucket("key", bounds).alias("bucket"), "key", "value",
                            *([tiebreak] if tiebreak else []))
    return with_position(staged, order).select("pos", "bucket", "key", "value")


def balanced_order(records: DataFrame, tiebreak: str, n: int = 10) -> DataFrame:
    """(pos, range_id, key, value): total order cut into ``n`` ranges of equal size, equal records included."""
    placed = with_position(records.select("key", "value", tiebreak),
                           [F.col("key").asc(), F.col("value").asc(), F.col(tiebreak).asc()])
    total = max(1, placed.count())
    range_id = F.floor((F.col("pos") - 1) * n / F.lit(total)).cast("int")
    return placed.select("pos", range_id.alias("range_id"), "key", "value")


def sampled_total_order(records: DataFrame, tiebreak: str, n: int = 10) -> DataFrame:
    """(pos, range_id, key, value) over at most n key ranges of about equal size.

    The sort uses as many tasks as any other; the keys found at the n - 1 inner
    cut positions then become the bounds, so equal keys share a range.
    """
    placed = with_position(records.select("key", "value", tiebreak),
                           [F.col("key").asc(), F.col("value").asc(), F.col(tiebreak).asc()])
    total = placed.count()
    cuts = placed.where(F.col("pos").isin([total * i // n for i in range(1, n)])).select("key")
    bounds = [row.key for row in cuts.collect()]
    range_id = range_bucket("key", bounds) if bounds else F.lit(0)
    return placed.select("pos", range_id.alias("range_id"), "key", "value")


def write_bucket_outputs(records: DataFrame, path: str, bounds=SORT_BOUNDS,
                         tiebreak: str | None = None) -> None:
    """One output folder per bucket (``bucket=i``) of tab-separated ``key TAB value`` lines.

    ``records`` are valid (key, value) rows, with or without their bucket.  One
    range shuffle on (key, value[, tiebreak]) and a sort inside each partition
    produce the folders: part files inside a folder are in key order, and
    folder i holds bucket i.  Values are written as they are, ``;`` and tabs
    included.  A bucket without records gets an empty output.
    """
    extra = [tiebreak] if tiebreak else []
    staged = records if "bucket" in records.columns else records.select(
        range_bucket("key", bounds).alias("bucket"), "key", "value", *extra)
    order = [F.col("key").asc(), F.col("value").asc(), *[F.col(c).asc() for c in extra]]
    ranged = staged.repartitionByRange(*order).sortWithinPartitions("bucket", *order)
    (ranged.select(F.concat_ws("\t", "key", "value").alias("value"), "bucket")
     .write.mode("errorifexists").partitionBy("bucket").text(path))
    nothing = records.sparkSession.createDataFrame([], "value string").coalesce(1)
    written = set(list_dirs(records.sparkSession, path))
    for bucket in range(len(bounds) + 1):
        if f"bucket={bucket}" not in written:
            nothing.write.text(f"{path}/bucket={bucket}")


def write_range_outputs(placed: DataFrame, path: str, n: int = 10) -> None:
    """One folder (``bucket=i``) of ordered part files for each of n ranges of (pos, range_id, key, value)."""
    write_bucket_outputs(placed.select(F.col("range_id").alias("bucket"), "key", "value", "pos"), path,
                         range(n - 1), tiebreak="pos")
