"""Text sinks: formatted lines and delimited records.

Both write with ``mode("errorifexists")``: an existing output folder is never
overwritten.  Rows are written in the order of ``order`` when given: the frame
is range-partitioned and sorted on it, so part files concatenated in name order
are globally ordered without funnelling the data through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ordered(df: DataFrame, order: Sequence[str | Column] | None) -> DataFrame:
    if not order:
        return df
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return df.repartitionByRange(*cols).sortWithinPartitions(*cols)


def write_lines(df: DataFrame, path: str, line: Column,
                order: Sequence[str | Column] | None = None,
                partition_by: str | None = None) -> None:
    """One text line per row, formatted by the ``line`` expression."""
    staged = _ordered(df, order)
    cols = [line.alias("value")] + ([F.col(partition_by)] if partition_by else [])
    writer = staged.select(*cols).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)


def delimited_line(cols: Sequence[str | Column], sep: str = "\t") -> Column:
    """Fields joined by ``sep``; a null field prints as an empty field."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
             for c in cols]
    return F.concat_ws(sep, *parts)


def write_delimited(df: DataFrame, path: str, cols: Sequence[str] | None = None,
                    sep: str = "\t", order: Sequence[str | Column] | None = None) -> None:
    """Delimited text without quoting; values are written exactly as they are."""
    write_lines(df, path, delimited_line(cols or df.columns, sep), order=order)

