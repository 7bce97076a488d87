"""Readers for raw text inputs: lines, delimited records, key/value lines and edge lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """One row ``line`` per line of the given files or folders (line breaks removed)."""
    return spark.read.text(list(paths)).withColumnRenamed("value", "line")


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = "\t",
                   header: bool = False, quote: str | None = None, strict: bool = False) -> DataFrame:
    """Typed scan of delimited text with a declared schema (never inferred).

    By default there is no quoting and no header, as in plain tab-, space- or
    comma-separated logs.  Short rows are padded with nulls, extra fields are
    ignored, fields that do not cast become null and blank lines are skipped;
    ``strict=True`` fails on the first malformed row instead.  Empty fields read
    as null.
    """
    return (spark.read.schema(schema)
            .option("sep", sep)
            .option("header", str(header).lower())
            .option("quote", quote if quote is not None else "")
            .option("mode", "FAILFAST" if strict else "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def read_key_value(spark: SparkSession, *paths: str) -> DataFrame:
    """(key, value) per line: split at the first tab, value '' when there is none."""
    from loomkit.operators.sorting import key_value_records
    return key_value_records(read_lines(spark, *paths))


def read_edge_list(spark: SparkSession, *paths: str) -> DataFrame:
    """(x, y) per usable line of a white-space separated edge list (see ``parse_edge_lines``)."""
    from loomkit.operators.graph import parse_edge_lines
    return parse_edge_lines(read_lines(spark, *paths))


def lines_of_documents(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per line of a text column (split at line feeds), for corpora stored as documents."""
    return docs.select(*keep, F.explode(F.split(F.col(text), "\n", -1)).alias("line"))
