"""Byte ranges of stored files and their XOR checksums.

Files come as rows with their content, or by name.  Content rows are joined to the
requested ranges by path: Spark broadcasts the ranges when their size allows it, and content is
then read where it lies.  Named files may be of any size: only the requested bytes are
read, by tasks that seek to them.  Either way a range is cut into pieces, numpy folds each piece of an
Arrow batch, and ``bit_xor`` joins the pieces.  XOR is associative, so cutting never changes
the value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.sources.blobs import file_size, read_at

PIECE = 1 << 20  # bytes per piece row; even, so byte pairs never straddle two pieces
CHUNK = 64 << 20  # bytes of a named file that one task reads at a time
RANGE_KEYS = ["path", "offset", "length"]


def signed_byte(u: Column) -> Column:
    """Signed value (-128..127) of an unsigned byte value (0..255)."""
    return F.when(u > 127, u - 256).otherwise(u).cast("int")


def _xor(data: np.ndarray) -> int:
    """XOR of all bytes, as 0..255; eight at a time."""
    whole = len(data) // 8 * 8
    lanes = np.bitwise_xor.reduce(data[:whole].view(np.uint64)).tobytes()
    return int(np.bitwise_xor.reduce(np.frombuffer(lanes, np.uint8)) ^ np.bitwise_xor.reduce(data[whole:]))


def _bytes_of(column: pa.Array) -> Iterator[np.ndarray | None]:
    for value in column:
        buffer = value.as_buffer()
        yield None if buffer is None else np.frombuffer(buffer, np.uint8)


def _xor_each(column: pa.Array) -> pa.Array:
    return pa.array([None if data is None else _xor(data) for data in _bytes_of(column)], pa.int32())


_xor_each.__annotations__ = {"column": pa.Array, "return": pa.Array}


def _counted_sequence(n: Column) -> Column:
    """[0, 1, ..., n-1], empty for n <= 0."""
    return F.when(n > 0, F.sequence(F.lit(0), (n - 1).cast("int"))).otherwise(
        F.array().cast("array<int>"))


def pieces(df: DataFrame, keys: list[str], start: Column, n: Column, outer: bool = False) -> DataFrame:
    """(keys..., piece_index, piece) covering ``n`` bytes of ``content`` from 0-based ``start``.

    With ``outer`` a row whose range covers nothing is kept once with a null piece.
    """
    explode = F.explode_outer if outer else F.explode
    staged = df.select(*keys, "content", start.cast("long").alias("_start"), n.cast("long").alias("_n"))
    count = F.ceil(F.col("_n") / F.lit(PIECE))
    exploded = staged.select(*keys, "content", "_start", "_n",
                             explode(_counted_sequence(count)).alias("piece_index"))
    begin = F.col("_start") + F.col("piece_index").cast("long") * PIECE
    size = F.least(F.lit(PIECE).cast("long"), F.col("_n") - F.col("piece_index").cast("long") * PIECE)
    piece = F.when(F.col("piece_index").isNotNull(),
                   F.substring("content", (begin + 1).cast("int"), size.cast("int")))
    return exploded.select(*keys, "piece_index", piece.alias("piece"))


def xor_of_pieces(piece_df: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., checksum) as a signed byte; null for keys whose pieces are all null."""
    folded = piece_df.select(*keys, F.arrow_udf(_xor_each, "int")("piece").alias("_x"))
    return folded.groupBy(*keys).agg(F.bit_xor("_x").alias("_x")).select(*keys, signed_byte(F.col("_x")).alias("checksum"))


def pair_xors(piece_df: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., pair_index, xor): signed XOR of each non-overlapping byte pair; a last odd byte stands alone."""
    first_pair = PIECE // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data in enumerate(_bytes_of(batch["piece"])):
                if data is None:
                    continue
                pairs = np.append(data, np.zeros(len(data) % 2, np.uint8)).reshape(-1, 2)
                index = np.arange(len(pairs)) + batch["piece_index"][row].as_py() * first_pair
                same = pa.array(np.full(len(pairs), row))
                yield pa.RecordBatch.from_arrays(
                    [*(batch[k].take(same) for k in keys), pa.array(index),
                     pa.array((pairs[:, 0] ^ pairs[:, 1]).view(np.int8).astype(np.int32))],
                    names=[*keys, "pair_index", "xor"])

    schema = piece_df.select(*keys).schema.add("pair_index", "long").add("xor", "integer")
    return piece_df.select(*keys, "piece_index", "piece").mapInArrow(run, schema)


def resolve_ranges(ranges: DataFrame, blobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct ranges into those naming a stored file (with content) and the rest.

    Returns ``(matched, unmatched)``: matched rows carry ``content``, ``valid``
    and ``n_bytes`` (covered bytes, null when invalid); unmatched rows are
    ranges whose path no blob has.
    """
    distinct = ranges.select(*RANGE_KEYS).distinct()
    matched = blobs.select("path", "content").join(distinct, "path")
    valid = (F.col("offset") >= 0) & (F.col("length") >= 0)
    covered = F.greatest(F.lit(0).cast("long"),
                         F.least(F.col("length"), F.length("content").cast("long") - F.col("offset")))
    matched = matched.select(*RANGE_KEYS, "content", valid.alias("valid"),
                             F.when(valid, covered).alias("n_bytes"))
    unmatched = distinct.join(blobs.select("path"), "path", "left_anti")
    return matched, unmatched


def range_checksums(ranges: DataFrame, blobs: DataFrame) -> DataFrame:
    """(path, offset, length, n_bytes, checksum) for every distinct range, one pass over content."""
    matched, unmatched = resolve_ranges(ranges, blobs)
    keys = [*RANGE_KEYS, "n_bytes"]
    xors = xor_of_pieces(pieces(matched, keys, F.col("offset"), F.col("n_bytes"), outer=True), keys)
    known = xors.select(*keys, F.when(F.col("n_bytes").isNotNull(),
                                      F.coalesce("checksum", F.lit(0))).alias("checksum"))
    missing = unmatched.select(*RANGE_KEYS, F.lit(None).cast("long").alias("n_bytes"),
                               F.lit(None).cast("int").alias("checksum"))
    return known.unionByName(missing)


def range_pairs(ranges: DataFrame, blobs: DataFrame) -> DataFrame:
    """(path, offset, length, pair_index, xor) for every valid, non-empty range."""
    matched, _ = resolve_ranges(ranges, blobs)
    good = matched.where(F.col("valid") & (F.col("n_bytes") > 0))
    return pair_xors(pieces(good, RANGE_KEYS, F.col("offset"), F.col("n_bytes")), RANGE_KEYS)


def range_bytes(ranges: DataFrame, blobs: DataFrame) -> DataFrame:
    """(path, offset, length, bytes): covered bytes, empty when none, null when invalid."""
    matched, unmatched = resolve_ranges(ranges, blobs)
    empty = F.unhex(F.lit(""))
    covered = F.when(F.col("n_bytes") > 0,
                     F.substring("content", (F.col("offset") + 1).cast("int"), F.col("n_bytes").cast("int")))
    data = F.when(F.col("valid"), F.coalesce(covered, empty))
    known = matched.select(*RANGE_KEYS, data.alias("bytes"))
    return known.unionByName(unmatched.select(*RANGE_KEYS, F.lit(None).cast("binary").alias("bytes")))


def file_checksums(blobs: DataFrame) -> DataFrame:
    """(path, size, checksum) of every stored file, one pass over content."""
    sized = blobs.select("path", "content", F.length("content").cast("long").alias("size"))
    keys = ["path", "size"]
    xors = xor_of_pieces(pieces(sized, keys, F.lit(0), F.col("size"), outer=True), keys)
    return xors.select("path", "size", F.coalesce("checksum", F.lit(0)).alias("checksum"))


# ------------------------------------------------------- files read by position

def _sizes(paths: pa.Array) -> pa.Array:
    return pa.array([None if p is None else file_size(p) for p in paths.to_pylist()], pa.int64())


def _xor_at(paths: pa.Array, starts: pa.Array, sizes: pa.Array) -> pa.Array:
    found = []
    for path, start, size in zip(paths.to_pylist(), starts.to_pylist(), sizes.to_pylist(), strict=True):
        value = 0
        for part in read_at(path, start, size) if size else ():
            value ^= _xor(np.frombuffer(part, np.uint8))
        found.append(value)
    return pa.array(found, pa.int32())


_sizes.__annotations__ = {"paths": pa.Array, "return": pa.Array}
_xor_at.__annotations__ = {"paths": pa.Array, "starts": pa.Array, "sizes": pa.Array, "return": pa.Array}


def named_range_checksums(ranges: DataFrame) -> DataFrame:
    """(path, offset, length, n_bytes, checksum) for every distinct range of files of any size.

    ``path`` names a file that every executor can open.  Tasks seek to the requested bytes and
    read no others; a long range is shared out between tasks.  Both results are null for a missing
    file and for a negative or null offset or length; a range that covers nothing has 0 and 0.
    """
    distinct = ranges.select(*RANGE_KEYS).distinct()
    size = F.arrow_udf(_sizes, "long")("path").alias("_size")
    sized = distinct.join(distinct.select("path").distinct().select("path", size), "path", "left")
    covered = F.greatest(F.lit(0).cast("long"), F.least("length", F.col("_size") - F.col("offset")))
    valid = F.col("_size").isNotNull() & (F.col("offset") >= 0) & (F.col("length") >= 0)
    known = sized.select(*RANGE_KEYS, F.when(valid, covered).alias("n_bytes"))
    last = F.greatest(F.lit(0).cast("long"), F.ceil(F.col("n_bytes") / F.lit(CHUNK)) - 1)
    chunks = known.where("n_bytes is not null").select(
        *RANGE_KEYS, "n_bytes", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("_chunk"))
    begin = F.col("_chunk") * CHUNK
    dealt = chunks.repartition(*RANGE_KEYS, "_chunk").select(
        *RANGE_KEYS, "n_bytes", F.arrow_udf(_xor_at, "int")(
            F.col("path"), F.col("offset") + begin,
            F.least(F.lit(CHUNK).cast("long"), F.col("n_bytes") - begin)).alias("_x"))
    folded = dealt.groupBy(*RANGE_KEYS, "n_bytes").agg(F.bit_xor("_x").alias("_x"))
    unknown = known.where("n_bytes is null").withColumn("checksum", F.lit(None).cast("int"))
    return folded.select(*RANGE_KEYS, "n_bytes", signed_byte(F.col("_x")).alias("checksum")).unionByName(unknown)
