"""Documents that are nearly equal: Jaccard join on word shingles through a MinHash LSH forest.

Every text gets a MinHash signature per tree; texts that share a prefix of a
tree's signature meet in its trie.  Prefixes are as long as the target recall
allows, so unrelated texts rarely meet.  Texts that meet, directly or through
others, form a block in which all pairs are verified exactly.  Large blocks are
cut into parts whose pairs are verified by separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm import arrays
from loomkit.operators.graph import connected_components
from loomkit.session import work_dir
from loomkit.sources.tables import read_table

TREES, LONGEST_PREFIX = 32, 12
PART_WORDS, PART_TEXTS = 200_000, 1000
_SEEDS = arrays.mix(np.arange(1, 2 * TREES * LONGEST_PREFIX + 1, dtype=np.uint64)).astype(np.uint32)


def prefix_length(similarity: float, recall: float) -> int:
    """Shortens the prefix until two texts of this similarity meet in a tree with probability ``recall``."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - similarity ** length) ** TREES < recall:
        length -= 1
    return length


def shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 44-bit hashes of each text's ``size``-word runs in order, and where each text begins.

    Case of A-Z is ignored.  A shorter text is one shingle; one without words has none.
    """
    text = arrays.texts(column)
    text = text._replace(data=arrays.lower_ascii(text.data))
    words = arrays.find_words(text)
    hashes = arrays.RangeHash(text.data)(words.starts, words.ends)
    n = np.diff(words.first)
    doc = np.repeat(np.arange(len(n)), n)
    found = []
    for k in range(1, size + 1):
        runs = arrays.window_hashes(hashes, k)
        at = words.first[:-1][n == k] if k < size else np.flatnonzero(doc[:len(runs)] == doc[size - 1:])
        found.append(doc[at].astype(np.uint64) << np.uint64(44) | runs[at] >> np.uint64(20))
    packed = np.unique(np.concatenate(found))
    limits = np.searchsorted(packed, np.arange(len(n) + 1, dtype=np.uint64) << np.uint64(44))
    return packed & np.uint64((1 << 44) - 1), limits


def signatures(values: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """texts x trees: a hash of the first ``length`` MinHash values of each tree."""
    small = (values >> np.uint64(12)).astype(np.uint32)
    out = np.zeros((len(first) - 1, TREES), np.uint64)
    for tree in range(TREES):
        for k in range(length):
            shift, factor = _SEEDS[2 * (tree * LONGEST_PREFIX + k):][:2]
            least = np.minimum.reduceat((small ^ shift) * (factor | np.uint32(1)), first[:-1])
            out[:, tree] = arrays.mix(out[:, tree] * np.uint64(31) + least + np.uint64(tree + 1))
    return out


def _verify(keys: np.ndarray, side: np.ndarray, copies: np.ndarray, sets: list[np.ndarray],
            similarity: float, across: bool) -> tuple[np.ndarray, np.ndarray]:
    """Linked documents of each text within one pair of parts, and the least key it is connected to.

    ``across`` tells that the parts differ: only links between them count, none if one is empty.
    """
    n = len(keys)
    size = np.array([len(s) for s in sets], np.float64)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), size.astype(np.int64))
    place = np.where(count > 1, np.cumsum(count > 1) - 1, -1)[column]
    row, place = row[place >= 0], place[place >= 0]
    by = np.argsort(place, kind="stable")
    row, place = row[by], place[by]
    shared = np.zeros((n, n))
    width = max(1, (1 << 22) // n)
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, width):
        a, b = np.searchsorted(place, [start, start + width])
        block = np.zeros((n, width), np.float32)
        block[row[a:b], place[a:b] - start] = 1
        shared += block @ block.T
    linked = shared >= similarity * (size[:, None] + size[None, :] - shared) - 1e-9
    np.fill_diagonal(linked, False)
    if across:
        linked &= side[:, None] != side[None, :]
    label = keys
    while True:
        least = np.minimum(label, np.where(linked, label[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (least == label).all():
            return linked @ copies, label
        label = least


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                    similarity: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """One row per row of ``docs``: its class of near copies and how many links it has.

    Two documents are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``similarity``; a class is everything
    reached over links.  Returns ``id``, ``text_key`` (a hash of the text),
    ``class_id`` (the least id of the class), ``n_links`` (other documents
    linked to this one, copies included) and ``first`` (true for one
    (id, text) of each class).  Texts without words are linked to nothing, and a
    null id counts as the least.
    """
    spark = docs.sparkSession
    id_type = docs.schema[doc_id].dataType.simpleString()
    length = prefix_length(similarity, recall)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in arrays.slices(batch["text"]):
                values, first = shingles(batch["text"].slice(a, b - a), words)
                size = np.diff(first)
                some = size > 0
                trees = np.zeros((b - a, TREES), np.int64)
                if some.any():
                    trees[some] = signatures(values, np.append(first[:-1][some], len(values)), length).view(np.int64)
                limits = np.concatenate([[0], np.cumsum(some * TREES)])
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(a, b - a), batch["text_key"].slice(a, b - a), pa.array(size),
                     pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(trees[some].ravel()))],
                    names=["id", "text_key", "size", "trees"])

    schema = f"id {id_type}, text_key long, size long, trees array<long>"
    keyed = docs.select(docs[doc_id].alias("id"), F.xxhash64(docs[text]).alias("text_key"), docs[text].alias("text"))
    rows = _kept(keyed.select("id", "text_key", "text").mapInArrow(sketch, schema), "rows")
    texts = _kept(rows.where("size > 0").groupBy("text_key").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"),
        F.first("trees").alias("trees")), "texts")

    # Texts of equal prefix are linked to the least of them; blocks are what hangs together.
    leaves = texts.select("text_key", F.explode("trees").alias("prefix"))
    shared = _kept(leaves.groupBy("prefix").agg(F.min("text_key").alias("least"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1").drop("n"), "prefixes")
    met = leaves.join(shared, "prefix").where("text_key != least").select(
        F.col("text_key").alias("x"), F.col("least").alias("y")).distinct()
    block = connected_components(_kept(met, "met")).withColumnRenamed("vertex", "text_key")
    members = _kept(texts.drop("trees").join(block, "text_key"), "members")
    parts = members.groupBy("component").agg(F.greatest(
        F.ceil(F.sum("size") / PART_WORDS), F.ceil(F.count(F.lit(1)) / PART_TEXTS)).cast("int").alias("parts"))
    wanted = members.join(_kept(parts, "parts"), "component").select(
        "text_key", "id", "copies", "component", "parts", F.pmod(F.hash("text_key"), "parts").alias("part"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in arrays.slices(batch["text"]):
                values, first = shingles(batch["text"].slice(a, b - a), words)
                sets = [values[i:j].tobytes() for i, j in zip(first[:-1], first[1:], strict=True)]
                own = [batch[name].slice(a, b - a) for name in batch.schema.names if name != "text"]
                yield pa.RecordBatch.from_arrays([*own, pa.array(sets, pa.binary())], names=[*kept, "shingles"])

    kept = ["text_key", "copies", "component", "parts", "part"]
    same = (keyed.text_key == wanted.text_key) & keyed.id.eqNullSafe(wanted.id)
    sets = keyed.join(wanted, same).select(*(wanted[c] for c in kept), keyed.text).mapInArrow(
        cut, "text_key long, copies long, component long, parts int, part int, shingles binary")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    pairs = sets.withColumn("other", other).select(
        "component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        "part", "text_key", "copies", "shingles")

    def verify(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        keys, at = np.unique(table["text_key"].to_numpy(), return_index=True)  # a repeated row counts once
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        side = table["part"].to_numpy()[at] == high
        found = [np.frombuffer(table["shingles"][int(i)].as_buffer(), np.uint64) for i in at]
        links, label = _verify(keys, side, table["copies"].to_numpy()[at], found, similarity, low < high)
        return pa.table({"text_key": keys, "links": links, "label": label})

    links = _kept(pairs.groupBy("component", "low", "high").applyInArrow(
        verify, "text_key long, links long, label long"), "links")
    groups = connected_components(links.select(F.col("text_key").alias("x"), F.col("label").alias("y")))
    near = (links.groupBy("text_key").agg(F.sum("links").alias("links"))
            .join(groups.withColumnRenamed("vertex", "text_key"), "text_key"))
    classed = _kept(texts.select("text_key", "id", "copies").join(near, "text_key", "left").select(
        "text_key", F.struct("id", "text_key").alias("least"), F.coalesce("component", "text_key").alias("label"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "classed")
    least = _kept(classed.groupBy("label").agg(F.min("least").alias("least")), "classes")
    final = _kept(classed.drop("least").join(least, "label").drop("label"), "final")
    return rows.select("id", "text_key", "size").join(final, "text_key", "left").select(
        "id", "text_key", F.when(F.col("size") > 0, F.col("least.id")).otherwise(F.col("id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("size") > 0, F.struct("id", "text_key").eqNullSafe(F.col("least"))).otherwise(True)
        .alias("first"))


def _kept(df: DataFrame, name: str) -> DataFrame:
    """Writes an intermediate table to the shared folder and reads it back."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-copy class and number of links of every document."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "class_id", "n_links")
