"""Stored files as (path, content, modified_at) rows, and byte ranges read out of them."""

from __future__ import annotations

from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Files under ``path`` as blobs, in the layout of a ``file_blobs`` table.

    Each file becomes one row, so a single file must stay below 2 GiB; larger ones are read
    by position (``read_at``, ``operators.checksum.named_range_checksums``).  Spark's
    file scan skips zero-length files, so empty files do not appear; a range
    naming one then reads as a range of a missing file.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content", F.col("modificationTime").alias("modified_at"))


def read_byte_ranges(manifest: DataFrame, blobs: DataFrame) -> DataFrame:
    """(path, offset, length, bytes) for each distinct requested range of the blobs."""
    from loomkit.operators.checksum import range_bytes
    return range_bytes(manifest, blobs)


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI; ``file:/x`` counts as a local path."""
    return fs.FileSystem.from_uri("/" + path[5:].lstrip("/") if path.startswith("file:") else path)


def file_size(path: str) -> int | None:
    """Bytes of a file, null when there is none."""
    system, name = _opened(path)
    info = system.get_file_info(name)
    return info.size if info.type == fs.FileType.File else None


def read_at(path: str, offset: int, length: int, step: int = 4 << 20) -> Iterator[bytes]:
    """``length`` bytes of a file from ``offset`` on, in parts of ``step``; stops at the file's end.

    Works on every file system that Arrow opens: local and shared folders, HDFS, object stores.
    """
    system, name = _opened(path)
    with system.open_input_file(name) as file:
        file.seek(offset)
        while length > 0 and (part := file.read(min(step, length))):
            yield part
            length -= len(part)
