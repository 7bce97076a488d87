"""Benchmark decontamination with a positional inverted index of the corpus.

The index is split by document: each segment holds the postings (term, position)
of a few megabytes of whole documents.  A phrase is searched in a segment by
taking the positions of its rarest term there, shifting them by the term's
place in the phrase and intersecting them with the next rarest term, and so on.
Segments are independent, so a search moves no postings between tasks.  A large table of
phrases is cut up by Spark too: a phrase goes only to the segments that hold
the term of it that fewest segments hold.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomkit.llm import arrays
from loomkit.session import stored, work_dir
from loomkit.sources.tables import read_table

#: Digits, lower-case letters and everything outside ASCII, after lower-casing A-Z.
TERM = arrays.byte_table(bytes([*range(48, 58), *range(97, 123), *range(128, 256)]))
#: Text in one segment of the index; smaller ones would list common terms more often.
SEGMENT_BYTES = 1 << 20


class Phrases(NamedTuple):
    """Search phrases of one segment."""

    item: np.ndarray    # index into ``items`` of each phrase
    terms: np.ndarray   # phrases x words, term hashes
    length: np.ndarray  # words in each phrase
    items: list[str]


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Term hashes of all texts in order, and where each text's terms begin."""
    hashes, first = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for a, b in arrays.slices(column):
        text = arrays.texts(column.slice(a, b - a))
        text = text._replace(data=arrays.lower_ascii(text.data))
        words = arrays.find_words(text, TERM)
        hashes.append(arrays.RangeHash(text.data)(words.starts, words.ends))
        first.append(words.first[1:] + first[-1][-1])
    return np.concatenate(hashes), np.concatenate(first)


# -------------------------------------------------------------------- index

def build_index(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Writes the positional index of ``docs`` to ``path`` and returns it.

    It is stored in buckets of segments, so phrases are joined to it without moving it.

    One row per segment: its number, the document ids and hashes of their texts, where each
    document's positions begin, the distinct terms in order, where each term's postings begin, and
    the postings themselves.  Null texts have no terms but keep their place.
    """
    id_type = docs.schema[doc_id].dataType
    schema = T.StructType([T.StructField("segment", T.LongType()),
                           T.StructField("ids", T.ArrayType(id_type)), T.StructField("keys", T.ArrayType(T.LongType())),
                           *(T.StructField(n, T.BinaryType()) for n in ("first", "terms", "lists", "postings"))])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a, b in arrays.slices(batch["text"], SEGMENT_BYTES):
                hashes, first = _terms(batch["text"].slice(a, b - a))
                postings = np.argsort(hashes, kind="stable").astype(np.int32)
                terms, lists = np.unique(hashes[postings], return_index=True)
                found = [first.astype(np.int32), terms, lists.astype(np.int32), postings]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([segment]), *(pa.array([batch[name].slice(a, b - a).to_pylist()], pa.list_(batch[name].type))
                       for name in ("id", "text_key")),
                     *(pa.array([x.tobytes()], pa.binary()) for x in found)], names=schema.names)
                segment += 1

    chosen = docs.select(docs[doc_id].alias("id"), F.xxhash64(docs[text]).alias("text_key"), docs[text].alias("text"))
    spark = docs.sparkSession
    places = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    table = f"positions_{uuid.uuid4().hex}"
    chosen.mapInArrow(segments, schema).write.option("path", path).bucketBy(places, "segment").saveAsTable(table)
    index = spark.table(table)
    spark.sql(f"drop table {table}")  # the catalog's entry alone: the files at ``path`` stay
    return index


# ------------------------------------------------------------------- search

def _phrases(items: list[tuple[str, np.ndarray]], words: int) -> Phrases:
    item, terms, length = [np.zeros(0, np.int64)], [np.zeros((0, words), np.uint64)], [np.zeros(0, np.int64)]
    for k, (_, hashes) in enumerate(items):
        if len(hashes):
            n = min(len(hashes), words)
            runs = np.lib.stride_tricks.sliding_window_view(hashes, n)
            terms.append(np.pad(runs, ((0, 0), (0, words - n))))
            item.append(np.full(len(runs), k))
            length.append(np.full(len(runs), n))
    return Phrases(np.concatenate(item), np.concatenate(terms), np.concatenate(length), [i for i, _ in items])


def item_phrases(items: DataFrame, words: int, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """(phrase, item, terms): every run of ``words`` words of each item; an item with fewer words is one phrase."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in arrays.slices(batch["text"]):
                hashes, first = _terms(batch["text"].slice(a, b - a))
                found = _phrases([(k, hashes[first[k - a]:first[k - a + 1]]) for k in range(a, b)], words)
                row, place = np.nonzero(np.arange(words)[None, :] < found.length[:, None])
                limits = np.concatenate([[0], np.cumsum(found.length)])
                terms = pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(found.terms[row, place].view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch["item"].take(pa.array(found.item + a)), terms], names=["item", "terms"])

    chosen = items.select(items[item_id].cast("string").alias("item"), items[text].alias("text"))
    made = chosen.mapInArrow(cut, "item string, terms array<long>")
    return made.select(F.monotonically_increasing_id().alias("phrase"), "item", "terms")


def _candidates(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """(segment, phrases): for each segment, the phrases whose rarest term it holds."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment, terms in zip(batch["segment"].to_pylist(), batch["terms"], strict=True):
                terms = np.frombuffer(terms.as_buffer() or b"", np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(terms), segment)), pa.array(terms)], names=["segment", "term"])

    each = phrases.select("phrase", F.explode("terms").alias("term"))
    held = index.select("segment", "terms").mapInArrow(unpack, "segment long, term long")
    held = stored(held.join(each.select("term").distinct(), "term", "left_semi"), "held-terms")
    spread = held.groupBy("term").agg(F.count("*").alias("n"))
    rarest = each.join(spread, "term", "left").groupBy("phrase").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term")).alias("_r")).where("_r.n > 0")
    near = rarest.select("phrase", F.col("_r.term").alias("term")).join(held, "term").join(phrases, "phrase")
    return stored(near.groupBy("segment").agg(F.collect_list(F.struct("item", "terms")).alias("phrases")), "candidates")


def _received(value: pa.ListScalar, words: int) -> Phrases:
    """The phrases that reached a segment."""
    rows = value.values
    if rows is None or not len(rows):
        return _phrases([], words)
    items, item = np.unique(rows.field("item").fill_null("").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
    lists = rows.field("terms")
    length = np.diff(lists.offsets.to_numpy())
    terms = np.zeros((len(rows), words), np.uint64)
    terms[np.arange(words)[None, :] < length[:, None]] = lists.flatten().to_numpy().view(np.uint64)
    return Phrases(item, terms, length, items.tolist())


class Segment:
    """One index row, ready for searches."""

    def __init__(self, row: dict):
        read = lambda name, kind: np.frombuffer(row[name].as_buffer() or b"", kind)
        self.first, self.terms = read("first", np.int32), read("terms", np.uint64)
        self.postings = read("postings", np.int32)
        self.lists = np.append(read("lists", np.int32), len(self.postings)).astype(np.int64)
        # (term, position) pairs in order, so that one binary search tests any number of them
        self.pairs = np.repeat(np.arange(len(self.terms)) << 32, np.diff(self.lists)) | self.postings

    def find(self, phrases: Phrases, slop: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(phrase, document, position of the first word) of every occurrence within one document.

        With ``slop``, each word may stand up to that many places from where the
        exact phrase has it, so the position may lie before the document's first word.
        """
        none = np.zeros(0, np.int64)
        if not len(self.postings) or not len(phrases.terms):
            return none, none, none
        at = np.minimum(np.searchsorted(self.terms, phrases.terms), len(self.terms) - 1)
        used = np.arange(phrases.terms.shape[1])[None, :] < phrases.length[:, None]
        count = np.where(self.terms[at] == phrases.terms, self.lists[at + 1] - self.lists[at], 0)
        live = np.flatnonzero(((count > 0) | ~used).all(axis=1))
        rarest_first = np.argsort(np.where(used, count, 1 << 40)[live], axis=1, kind="stable")
        place = rarest_first[:, 0]
        n = count[live, place]
        phrase = np.repeat(live, n)
        row = np.repeat(np.arange(len(live)), n)
        begin = self.lists[at[live, place]]
        index = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(begin, n)
        start = self.postings[index].astype(np.int64)
        doc = self.document(start)
        start -= place[row]
        if slop:
            shifts = np.arange(-slop, slop + 1)
            start = (start[:, None] + shifts).ravel()
            phrase, row, doc = (np.repeat(x, len(shifts)) for x in (phrase, row, doc))
        for k in range(1, phrases.terms.shape[1]):
            place = rarest_first[row, k]
            needed = k < phrases.length[phrase]
            want = at[phrase, place] << 32
            low = want | np.maximum(start + place - slop, self.first[doc])
            high = want | np.minimum(start + place + slop, self.first[doc + 1] - 1)
            hit = self.pairs[np.minimum(np.searchsorted(self.pairs, low), len(self.pairs) - 1)]
            keep = ~needed | ((low <= hit) & (hit <= high))
            phrase, row, doc, start = phrase[keep], row[keep], doc[keep], start[keep]
        if slop:
            phrase, doc, start = np.unique(np.stack([phrase, doc, start]), axis=1)
        return phrase, doc, start

    def document(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, position, "right") - 1


def search(index: DataFrame, phrases: dict[str, str], slop: int = 0) -> DataFrame:
    """(id, item, position) of every occurrence of the ``phrases`` (text by item) in the indexed documents.

    Positions count words from 0.  Each word may stand up to ``slop`` places from
    where the phrase has it, so a position may be up to ``slop`` before the
    document.  Phrases without words are nowhere.
    """
    terms = [(item, _terms(pa.array([text], pa.string()))[0]) for item, text in phrases.items()]
    wanted = _phrases(terms, max([1, *(len(hashes) for _, hashes in terms)]))
    schema = T.StructType([T.StructField("id", index.schema["ids"].dataType.elementType),
                           T.StructField("item", T.StringType()), T.StructField("position", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                segment = Segment({name: batch[name][k] for name in batch.schema.names})
                phrase, doc, start = segment.find(wanted, slop)
                items = pa.array([wanted.items[i] for i in wanted.item[phrase]], pa.string())
                yield pa.RecordBatch.from_arrays([batch["ids"].slice(k, 1).flatten().take(pa.array(doc)), items,
                                                  pa.array(start - segment.first[doc])], names=schema.names)

    return index.mapInArrow(run, schema)


def contamination(index: DataFrame, items: DataFrame, words: int = 13, item_id: str = "item_id",
                  text: str = "text", percent: int = 5) -> DataFrame:
    """Per indexed document, how much of it stands in any ``words``-word phrase of ``items``.

    Returns ``id``, ``text_key`` (a hash of the text), ``n_words``, ``n_hit`` (words inside an occurrence),
    ``items`` (ids found, sorted as strings) and ``contaminated`` (at least
    ``percent`` of the words are hit).  Documents without words and an empty
    table of items give zeros.  Repeated item ids count once; items without an id take no part.
    """
    named = items.where(items[item_id].isNotNull())
    phrases = stored(item_phrases(named, words, item_id, text), "phrases")
    searched = index.join(_candidates(index, phrases).hint("shuffle_hash"), "segment", "left")
    id_type = index.schema["ids"].dataType.elementType
    schema = T.StructType([T.StructField("id", id_type), T.StructField("text_key", T.LongType()), T.StructField("n_words", T.LongType()),
                           T.StructField("n_hit", T.LongType()), T.StructField("items", T.ArrayType(T.StringType()))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                segment = Segment({name: batch[name][k] for name in batch.schema.names})
                n, size = len(segment.first) - 1, len(segment.postings)
                found = [set() for _ in range(n)]
                wanted = _received(batch["phrases"][k], words)
                phrase, doc, start = segment.find(wanted)
                hit = arrays.cover(start, start + wanted.length[phrase], size)
                pairs = np.unique(doc << 32 | wanted.item[phrase])
                for doc, item in zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist(), strict=True):
                    found[doc].add(wanted.items[item])
                first = segment.first.astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["ids"].slice(k, 1).flatten(), batch["keys"].slice(k, 1).flatten(), pa.array(np.diff(first)),
                     pa.array(arrays.per_document(hit, first)),
                     pa.array([sorted(x) for x in found], pa.list_(pa.string()))], names=schema.names)

    found = searched.mapInArrow(search, schema)
    return found.withColumn("contaminated",
                            (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * percent))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document checked against all 13-word phrases of the benchmark."""
    index = build_index(read_table(spark, base_dir, "documents"), work_dir(spark, "positions"))
    found = contamination(index, read_table(spark, base_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        digest.alias("items_sha256"), "contaminated")

