"""Removal of long passages that stand anywhere else in the corpus, byte by byte.

Texts are cut at content-defined anchors: in every window of the wanted length
the anchor is the place with the least hash, so equal windows have equal anchors
at equal places.  Neighbouring windows at much the same distance from their anchor
form a block, known by the bytes that all of them hold.  A block whose bytes occur
once has no repeated windows; one that always has the same surroundings has only
repeated windows.  For all others, each shard of texts builds a suffix array, finds
repeats within the shard from it, and sends one digest per distinct window, in order,
to be merged with the lists of the other shards by binary search.

Passages that texts share are counted in words as well, since one of 50 words is
often shorter than what is removed.

The shards are stored in buckets, so the texts themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm import arrays
from loomkit.session import work_dir
from loomkit.sources.tables import read_table

ANCHOR_BYTES = 8
BLOCKS = 6
BUCKET_VALUES = 1_000_000
#: Windows whose anchors are sought at once: the arrays then fit the processor's cache.
PIECE_WINDOWS = 1 << 15
PLACE = np.uint64((1 << 40) - 1)
SHARD_BYTES = 2 << 20


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values, by doubling."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(first window, place of the anchor) of each run of windows that share their anchor."""
    firsts, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    windows = len(data) - length + 1
    for at in range(0, windows, PIECE_WINDOWS):
        part = data[at:min(at + PIECE_WINDOWS, windows) + length - 1]
        strings = np.ndarray(len(part) - ANCHOR_BYTES + 1, np.uint64, part, strides=(1,))
        # The place is in the low bits, so of equal strings the first is the anchor.
        ranked = strings * arrays.ODD
        ranked &= ~PLACE
        ranked |= np.arange(at, at + len(ranked), dtype=np.uint64)
        least = _least(ranked, length - ANCHOR_BYTES + 1)
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        firsts.append(first + at)
        places.append((least[first] & PLACE).astype(np.int64))
    first, place = np.concatenate(firsts), np.concatenate(places)
    new = np.append(True, place[1:] != place[:-1])[:len(place)]
    return first[new], place[new]


def _spread(first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """All numbers of the ranges [first, stop), range by range."""
    size = stop - first
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


class Blocks:
    """All windows of a shard in blocks of neighbours [first, stop) that lie alike around their anchor.

    Every window of a block holds the block's core.  Equal windows are in blocks with equal cores.
    """

    def __init__(self, text: arrays.Texts, length: int):
        self.ranges = arrays.RangeHash(text.data)
        long = np.diff(text.offsets) >= length
        begin, end = text.offsets[:-1][long], text.offsets[1:][long] - length + 1
        run, anchor = _anchors(text.data, length)
        # Runs end where the windows of a text do.
        first = np.union1d(run, begin)
        stop = np.append(first[1:], len(text.data))[:len(first)]
        owner = np.searchsorted(begin, first, "right") - 1
        inside = owner >= 0
        inside[inside] = first[inside] < end[owner[inside]]
        first, stop = first[inside], np.minimum(stop[inside], end[owner[inside]])
        anchor = anchor[np.searchsorted(run, first, "right") - 1]
        # Within a run, a block ends where the distance to the anchor passes a multiple of ``step``.
        step = max(1, length // BLOCKS)
        far, near = (anchor - first) // step, (anchor - stop + 1) // step
        of = np.repeat(np.arange(len(first)), far - near + 1)
        core = anchor[of] - _spread(near, far + 1) * step
        self.first, self.stop = np.maximum(first[of], core - step + 1), np.minimum(stop[of], core + 1)
        self.values, self.which = np.unique(self.ranges(core, core - step + 1 + length), return_inverse=True)
        self.again = np.bincount(self.which, minlength=len(self.values)) > 1
        self.context = self._contexts(self.ranges(self.first, self.stop - 1 + length) | np.uint64(1))

    def _contexts(self, around: np.ndarray) -> np.ndarray:
        """Hash of all bytes of the blocks with each core, 0 if they vary."""
        if not len(around):
            return around
        by = np.argsort(self.which, kind="stable")
        at = np.searchsorted(self.which[by], np.arange(len(self.values)))
        low, high = np.minimum.reduceat(around[by], at), np.maximum.reduceat(around[by], at)
        return np.where(low == high, low, np.uint64(0))

    def windows(self, states: np.ndarray) -> np.ndarray:
        """Starts of the windows whose blocks don't settle whether they are repeated."""
        chosen = states[self.which] == VARIES
        return _spread(self.first[chosen], self.stop[chosen])


def repeated_in(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Groups the windows at ``starts``: (one start of each distinct window, group of each start)."""
    strings = np.ndarray(len(data), ">u8", np.append(data, np.zeros(7, np.uint8)), strides=(1,)).astype(np.uint64)
    order, levels = arrays.suffix_order(strings, length, span=8)
    wanted = np.zeros(len(data), bool)
    wanted[starts] = True
    order = order[wanted[order]]
    # Two windows are equal if their first and their last bytes are, as many as the longest rank within a window covers.
    level = min(len(levels), (length // 8).bit_length()) - 1
    rank, rest = levels[level], length - (8 << level)
    new = np.append(True, (rank[order[1:]] != rank[order[:-1]]) | (rank[order[1:] + rest] != rank[order[:-1] + rest]))
    group = np.empty(len(data), np.int64)
    group[order] = np.cumsum(new) - 1
    return order[new], group[starts]


class Passages:
    """All runs of ``size`` words of a shard: which texts of the shard share them, and where they start."""

    def __init__(self, text: arrays.Texts, size: int):
        self.size, self.words = size, arrays.find_words(text)
        hashes = arrays.RangeHash(text.data)(self.words.starts, self.words.ends)
        owner = np.repeat(np.arange(len(text.offsets) - 1), np.diff(self.words.first))
        # A run ends in the text that it starts in.
        self.first = np.flatnonzero(owner[:max(0, len(owner) - size + 1)] == owner[size - 1:])
        digests = arrays.window_hashes(hashes, size)[self.first]
        self.values, example, self.which = np.unique(digests, return_index=True, return_inverse=True)
        owner = owner[self.first]
        elsewhere = owner != owner[example][self.which]
        self.shared = np.bincount(self.which[elsewhere], minlength=len(self.values)) > 0

    def count(self, states: np.ndarray) -> np.ndarray:
        """Words of each text inside runs that are marked as shared."""
        first = self.first[states[self.which] == ALWAYS]
        inside = arrays.cover(first, first + self.size, len(self.words.starts))
        return arrays.per_document(inside, self.words.first)


# ------------------------------------------------------------ merged lists

ONCE, ALWAYS, VARIES = 0, 1, 2
LISTS = "shard string, bucket long, values binary, context binary, again binary"


def _rows(shard: str, values: np.ndarray, context: np.ndarray, again: np.ndarray, buckets: int) -> pa.RecordBatch:
    """A shard's distinct sorted values, cut into ranges for the merge; ``context`` may be left out."""
    limits = np.searchsorted(values >> np.uint64(32), (np.arange(buckets + 1) << 32) // buckets)
    used = np.flatnonzero(np.diff(limits))
    cut = lambda x: pa.array([x[limits[i]:limits[i + 1]].tobytes() for i in used], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([shard] * len(used), pa.string()), pa.array(used), cut(values),
                                       cut(context), cut(again)],
                                      names=["shard", "bucket", "values", "context", "again"])


def _merge(table: pa.Table) -> pa.Table:
    """Marks every value of each shard's sorted list by how it occurs in all lists together."""
    read = lambda name, kind: [np.frombuffer(v.as_buffer(), kind) for v in table[name]]
    lists = read("values", np.uint64)
    everything, contexts = np.concatenate(lists), np.concatenate(read("context", np.uint64))
    if not len(contexts):
        contexts = np.ones(len(everything), np.uint8)
    by = np.argsort(everything, kind="stable")
    in_order = everything[by]
    at = np.flatnonzero(np.append(True, in_order[1:] != in_order[:-1]))
    low, high = np.minimum.reduceat(contexts[by], at), np.maximum.reduceat(contexts[by], at)
    times = np.diff(np.append(at, len(by)))
    many = np.logical_or.reduceat(np.concatenate(read("again", bool))[by], at) | (times > 1)
    state = np.where((low == high) & (low > 0), np.where(many, ALWAYS, ONCE), VARIES).astype(np.uint8)
    marks = np.empty(len(by), np.uint8)
    marks[by] = np.repeat(state, times)
    marks = [part.tobytes() for part in np.split(marks, np.cumsum([len(values) for values in lists[:-1]], dtype=np.int64))]
    return pa.table({"shard": table["shard"], "bucket": table["bucket"], "marks": pa.array(marks, pa.binary())})


def _marks(lists: DataFrame, name: str) -> DataFrame:
    """(owner, name): the marks of each shard's whole list, in its order."""
    merged = lists.groupBy("bucket").applyInArrow(_merge, "shard string, bucket long, marks binary")
    ranges = F.array_sort(F.collect_list(F.struct("bucket", "marks")))
    return _stored(merged.groupBy(F.col("shard").alias("owner")).agg(ranges["marks"].alias(name)), name)


# ------------------------------------------------------------------- removal

def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 400,
                   words: int = 50) -> DataFrame:
    """Every row of ``docs`` without the bytes of ``length``-byte strings that start anywhere else.

    Returns ``id``, ``kept`` (the remaining UTF-8 bytes), ``n_bytes``,
    ``starts`` and ``ends`` of the removed runs, and ``n_shared``: how many words
    of the text lie in passages of ``words`` words or more that another text holds
    too, removed or not.  Matches never cross texts and are judged on the input,
    so of two copies both lose the passage.  Null counts as empty; shorter texts
    stay whole.
    """
    spark = docs.sparkSession
    id_type = docs.schema[doc_id].dataType.simpleString()

    # 1. Texts in shards, and how the blocks of each shard occur in all of them.
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, shard = TaskContext.get().partitionId(), 0
        for batch in batches:
            for a, b in arrays.slices(batch["text"], SHARD_BYTES):
                whole = lambda column: pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), column.slice(a, b - a))
                yield pa.RecordBatch.from_arrays([pa.array([f"{task}-{shard}"]), whole(batch["id"]), whole(batch["text"])],
                                                 names=["shard", "ids", "texts"])
                shard += 1

    schema = f"shard string, ids array<{id_type}>, texts array<string>"
    chosen = docs.select(docs[doc_id].alias("id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    path = work_dir(spark, "shards")
    table = "shards_" + path.rsplit("-", 1)[1]
    places = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    (chosen.mapInArrow(pack, schema).write.option("path", path).bucketBy(places, "shard").saveAsTable(table))
    shards = spark.table(table)
    total = shards.select(F.sum(F.aggregate("texts", F.lit(0).cast("long"), lambda n, t: n + F.octet_length(t)))).first()[0]
    buckets = max(places, (total or 0) // 16 // BUCKET_VALUES)

    def list_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, part, *_ in _unpacked(batches):
            found = Blocks(part, length)
            yield _rows(shard, found.values, found.context, found.again, buckets)

    blocks = _marks(shards.drop("ids").mapInArrow(list_blocks, LISTS), "blocks")
    marked = shards.join(blocks.hint("shuffle_hash"), F.col("shard") == F.col("owner"), "left").drop("owner")

    # 2. Where surroundings vary, the distinct windows of each shard are merged.
    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, part, states, *_ in _unpacked(batches):
            found = Blocks(part, length) if (states == VARIES).any() else None
            if found:
                starts = found.windows(states)
                stretch = arrays.cover(starts, starts + length, len(part.data))
                one, group = repeated_in(part.data[stretch], (np.cumsum(stretch) - 1)[starts], length)
                one = np.flatnonzero(stretch)[one]
                digests, many = found.ranges(one, one + length), np.bincount(group, minlength=len(one)) > 1
                by = np.argsort(digests)
                yield _rows(shard, digests[by], np.zeros(0, np.uint64), many[by], buckets)

    windows = _marks(marked.drop("ids").mapInArrow(list_windows, LISTS), "windows")
    marked = marked.join(windows.hint("shuffle_hash"), F.col("shard") == F.col("owner"), "left").drop("owner")

    # 3. Passages that several texts share, by their words.
    def list_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, part, *_ in _unpacked(batches):
            found = Passages(part, words)
            yield _rows(shard, found.values, np.zeros(0, np.uint64), found.shared, buckets)

    passages = _marks(shards.drop("ids").mapInArrow(list_passages, LISTS), "passages")
    marked = marked.join(passages.hint("shuffle_hash"), F.col("shard") == F.col("owner"), "left").drop("owner")

    # 4. Bytes of repeated windows go.
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (_, part, states, repeated, shared) in enumerate(_unpacked([batch])):
                gone = np.zeros(len(part.data), bool)
                if states.any():
                    found = Blocks(part, length)
                    always = states[found.which] == ALWAYS
                    starts = found.windows(states)
                    _, which = np.unique(found.ranges(starts, starts + length), return_inverse=True)
                    starts = starts[repeated[which] == ALWAYS]
                    gone = arrays.cover(np.append(found.first[always], starts),
                                        np.append(found.stop[always] - 1, starts) + length, len(part.data))
                runs = arrays.find_words(part._replace(data=gone.astype(np.uint8)), np.arange(256) == 1)
                base = np.repeat(part.offsets[:-1], np.diff(runs.first))
                kept = [part.data[a:b][~gone[a:b]].tobytes() for a, b in zip(part.offsets[:-1], part.offsets[1:], strict=True)]
                limits = pa.array(runs.first, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["ids"].slice(k, 1).flatten(), pa.array(kept, pa.binary()), pa.array(np.diff(part.offsets)),
                     pa.ListArray.from_arrays(limits, pa.array(runs.starts - base)),
                     pa.ListArray.from_arrays(limits, pa.array(runs.ends - base)),
                     pa.array(Passages(part, words).count(shared))],
                    names=["id", "kept", "n_bytes", "starts", "ends", "n_shared"])

    return marked.mapInArrow(remove, f"id {id_type}, kept binary, n_bytes long, starts array<long>, ends array<long>, "
                                     "n_shared long")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, arrays.Texts, *tuple[np.ndarray, ...]]]:
    """Each shard with its texts and its marks for blocks, windows and passages, as far as there are any."""
    for batch in batches:
        for k in range(batch.num_rows):
            marks = [np.frombuffer(b"".join((batch[n][k].as_py() if n in batch.schema.names else None) or []), np.uint8)
                     for n in ("blocks", "windows", "passages")]
            yield batch["shard"][k].as_py(), arrays.texts(batch["texts"].slice(k, 1).flatten()), *marks


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_remainders(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once passages of 400 repeated bytes are gone, and its words in shared passages."""
    found = remove_repeats(read_table(spark, base_dir, "documents"))
    removed = F.col("n_bytes") - F.length("kept")
    return found.select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
                        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                        F.col("n_shared").alias("n_shared_words"))
