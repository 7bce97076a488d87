"""Hard negatives: vectors of another label that lie almost as near to an anchor as its positives.

Every vector is stored with the mean and the deviation of its segments.  In one
segment, the inner product of two vectors differs from the product of their
means by no more than the product of their deviations.  Sums of these bounds, over
few long segments first and over more, shorter ones next, rule out most vectors;
only the rest are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomkit.session import stored

SCALE = 256
#: Segments of a vector on each level; its length is padded to a multiple of the last.
LEVELS = (4, 16)
#: Components are stored as integers below this, so that scores of 8,192 dimensions fit 63 bits.
LIMIT = 1 << 25
#: Vectors, and anchors, that one task compares with each other at a time.
BLOCK = 8192


def _matrix(column: pa.Array | pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _segments(column: pa.Array) -> pa.StructArray:
    """Mean and deviation (root of the summed squares around it) of each segment, level by level."""
    if not len(column):
        return pa.array([], pa.struct([("means", pa.list_(pa.float64())), ("spreads", pa.list_(pa.float64()))]))
    values = _matrix(column)
    means, spreads = [], []
    for n in LEVELS:
        part = values.reshape(len(values), n, -1)
        mean = part.mean(axis=2)
        # Scaled so that the sum of products of means is that of the inner products.
        means.append(mean * np.sqrt(part.shape[2]))
        spreads.append(np.sqrt(((part - mean[:, :, None]) ** 2).sum(axis=2)))
    lists = [pa.FixedSizeListArray.from_arrays(np.concatenate(x, axis=1).ravel(), sum(LEVELS)).cast(pa.list_(pa.float64()))
             for x in (means, spreads)]
    return pa.StructArray.from_arrays(lists, names=["means", "spreads"])


def build_index(vectors: DataFrame, vec_id: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """(id, label, vector, segments, block): every usable vector in integers, with its segment summaries.

    Rows take no part when the id, label, vector or any component is null, or when a
    component is not finite or beyond 131,072.  Shorter vectors end in zeros.  Of rows
    that repeat an id, the one with the smallest label and vector stays.
    """
    x = F.transform(vector, lambda v: F.floor(v.cast("double") * SCALE))
    good = F.forall(vector, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < LIMIT // SCALE))
    rows = vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & good).select(
        F.col(vec_id).alias("id"), F.struct(F.col(label).alias("label"), x.alias("vector")).alias("_row"))
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("_row.vector")).alias("width")).first()
    width = -(-max(size["width"] or 0, 1) // LEVELS[-1]) * LEVELS[-1]
    single = rows.groupBy("id").agg(F.min("_row").alias("_row")).select("id", "_row.*")
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width - F.size("vector")))
    block = F.pmod(F.xxhash64("id"), F.lit(size["n"] // BLOCK + 1))

    def summarise(column: pa.Array) -> pa.Array:
        return _segments(column)

    summarise.__annotations__ = {"column": pa.Array, "return": pa.Array}
    summary = F.arrow_udf(summarise, "means array<double>, spreads array<double>")
    indexed = single.withColumn("vector", padded).withColumn("segments", summary("vector"))
    return stored(indexed.withColumn("block", block), "segment-index")


def _possible(lower: np.ndarray, upper: np.ndarray, low: int, high: int, k: int) -> np.ndarray:
    """Which scores between ``lower`` and ``upper`` can be among the k highest within [low, high]."""
    certain = lower[(lower >= low) & (upper <= high)]
    least = max(low, np.partition(certain, -k)[-k]) if len(certain) >= k else low
    return (upper >= least) & (lower <= high)


def _search(k: int, same: bool):
    """The k best vectors of a block in each score window of each anchor."""

    def run(block: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if len(block) and len(anchors):
            ids, labels, vectors = block["id"].to_numpy(), block["label"].to_numpy(), _matrix(block["vector"], np.int64)
            means, spreads = (_matrix(pa.chunked_array([c.field(f) for c in block["segments"].chunks]))
                              for f in ("means", "spreads"))
            norms = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
            edges = np.cumsum([0, *LEVELS])
            for anchor in anchors.to_pylist():
                vector = np.array(anchor["vector"])
                mean, spread = np.array(anchor["segments"]["means"]), np.array(anchor["segments"]["spreads"])
                windows = [(w, w["low"], w["high"]) for w in anchor["windows"]]
                left = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"]) if same
                                      else labels != anchor["label"])
                slack = 1e-9 * (1 + norms * np.linalg.norm(vector.astype(np.float64)))  # above the rounding of the sums
                for a, b in zip(edges, edges[1:]):
                    middle, reach = means[left, a:b] @ mean[a:b], spreads[left, a:b] @ spread[a:b] + slack[left]
                    left = left[np.logical_or.reduce([_possible(middle - reach, middle + reach, low, high, k)
                                                      for _, low, high in windows])]
                scores = vectors[left] @ vector
                for window, low, high in windows:
                    inside = np.flatnonzero((scores >= low) & (scores <= high))
                    best = inside[np.lexsort((ids[left[inside]], -scores[inside]))[:k]]
                    found += [(anchor["id"], window["of"], int(ids[left[i]]), int(scores[i])) for i in best]
        columns = zip(*found, strict=True) if found else ([], [], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor", "of", "id", "score"])

    return run


def _best(index: DataFrame, anchors: DataFrame, k: int, same: bool) -> DataFrame:
    """(anchor, of, id, score, rank): the k best vectors for each window of each anchor.

    Anchors are dealt into blocks like the vectors, and every block of one side meets every
    block of the other in a task of its own, so memory is bounded on both sides.
    """
    blocks = index.agg(F.max("block")).first()[0] or 0
    sets = anchors.count() // BLOCK
    left = index.withColumn("set", F.explode(F.sequence(F.lit(0), F.lit(sets))))
    right = anchors.drop("block").withColumn("set", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(sets + 1)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks).cast("long"))))
    right = right.select(*(F.col(c).alias(c) for c in right.columns))  # own columns, not those of the index
    found = left.groupBy("block", "set").cogroup(right.groupBy("block", "set")).applyInArrow(
        _search(k, same), "anchor long, of long, id long, score long")
    order = Window.partitionBy("anchor", "of").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100,
         vec_id: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """Hard negatives for each of the ``positives`` nearest vectors of an anchor's own label.

    ``anchors`` selects the rows to search for.  A score is the inner product of the
    vectors in 256ths, rounded down.  A negative has another label and ``least`` to ``most`` percent of
    the positive's score; the ``negatives`` highest are returned, ties by smaller id.  Returns
    (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).
    """
    chosen = vectors.where(anchors).select(F.col(vec_id).alias("id")).distinct()
    index = build_index(vectors, vec_id, label, vector)
    asked = index.join(chosen, "id", "left_semi")
    anywhere = F.struct(F.lit(-(1 << 62)).alias("low"), F.lit(1 << 62).alias("high"), F.lit(0).cast("long").alias("of"))
    near = stored(_best(index, asked.withColumn("windows", F.array(anywhere)), positives, True), "positives")
    window = F.expr(f"""struct(
        cast(ceil(cast(score as decimal(20, 0)) * {least:d} / 100) as bigint) as low,
        cast(floor(cast(score as decimal(20, 0)) * {most:d} / 100) as bigint) as high, id as of)""")
    windows = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(window).alias("windows"))
    far = _best(index, asked.join(windows, "id"), negatives, False)
    scores = near.select("anchor", F.col("id").alias("of"), F.col("score").alias("positive_score"))
    return far.join(scores, ["anchor", "of"]).select(
        F.col("anchor").alias("anchor_id"), F.col("of").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
