"""Ordering, top-k and global positions.

``top_k`` is planned by Catalyst as ``TakeOrderedAndProject``: every task keeps
its own k best rows and only k rows per task reach the final merge, so it never
sorts the whole input.

``with_position`` numbers the rows of a total order without an unpartitioned
window over the data.  The data is range-partitioned and sorted, materialised
with a reliable checkpoint (so the partition boundaries cannot change between
the two passes), then each row's position is its partition's offset plus its
index inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomkit.session import checkpoint_root


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank",
          rank_type: str = "int") -> DataFrame:
    """The k first rows of ``order`` with a 1-based rank column in front."""
    best = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast(rank_type).alias(rank_col)
    return best.select(rank, *df.columns)


def with_position(df: DataFrame, order: Sequence[Column], pos_col: str = "pos",
                  partitions: int | None = None, range_by: Sequence[Column] | None = None,
                  partition_col: str | None = None) -> DataFrame:
    """Every row of ``df`` with its 1-based position in ``order`` (a bigint).

    ``range_by`` (default: ``order``) are the range-partitioning columns; rows
    equal on them share a partition.  ``partition_col`` names an extra output
    column holding the range partition index, which never decreases along the
    order.

    The offsets table has one row per partition (its size bound), is computed
    from per-partition counts by a running sum and is broadcast to the sorted
    rows, so the sorted data is never moved again.
    """
    checkpoint_root(df.sparkSession)
    by = list(range_by or order)
    ordered = (df.repartitionByRange(partitions, *by) if partitions
               else df.repartitionByRange(*by))
    frozen = ordered.sortWithinPartitions(*order).checkpoint(eager=True)
    pid = F.spark_partition_id().alias("_pid")
    tagged = frozen.select(pid, F.monotonically_increasing_id().alias("_mid"), *df.columns)
    counts = frozen.groupBy(pid).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    joined = tagged.join(F.broadcast(offsets), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    extra = [F.col("_pid").alias(partition_col)] if partition_col else []
    return joined.select((F.col("_off") + local + 1).cast("long").alias(pos_col), *extra, *df.columns)


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """All rows ranked by ``order``; the rank column comes first."""
    return with_position(df, order, pos_col=rank_col)
