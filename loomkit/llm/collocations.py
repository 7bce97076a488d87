"""Collocations: phrases whose words stand together more often than their parts alone.

Texts are gathered into shards of one language each.  Prefix sums of a polynomial
hash give every run of 1 to 4 words a fingerprint.  A shuffle adds up fingerprints
over all shards, each with the shard it occurs in, and points the frequent ones
back to their shards; only there are phrases read from the text, and the final
counts are by text.  So two phrases with one fingerprint are told apart, and rare
phrases, the bulk of any corpus, never become strings.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.llm import arrays
from loomkit.session import stored
from loomkit.sources.tables import read_table

LONGEST = 4
SHARD_BYTES = 1 << 20
#: Bytes of text whose fingerprints are added up by one task.
BUCKET_BYTES = 8 << 20
WORD = arrays.byte_table(b" \n", inverse=True)
#: Lower case; a line break for what ends a piece; a space for a tab.
CLEAN = arrays.lower_ascii(np.arange(256, dtype=np.uint8))
CLEAN[np.frombuffer(b".,;:!?\x0A\x0B\x0C\x0D", np.uint8)] = 10
CLEAN[9] = 32


def _clean(text: bytes) -> bytes:
    """``text`` in lower case with one piece per line and single spaces between words."""
    data = CLEAN[np.frombuffer(text, np.uint8)]
    space = data == 32
    space[1:] &= space[:-1]
    space[:1] = False
    return data[~space].tobytes()


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(shard, lang, text, n_words): texts of one language joined, cut between pieces."""
    waiting, sizes = defaultdict(list), defaultdict(int)
    first, made = TaskContext.get().partitionId() << 32, 0

    def flush(lang: str) -> Iterator[pa.RecordBatch]:
        nonlocal made
        data = _clean(b"\n".join(waiting.pop(lang)))
        sizes.pop(lang)
        start = 0
        while start < len(data):
            end = data.find(b"\n", start + SHARD_BYTES)
            part = data[start:end if end >= 0 else len(data)]
            words = arrays.find_words(arrays.Texts(np.frombuffer(part, np.uint8), np.array([0, len(part)])), WORD)
            yield pa.RecordBatch.from_pylist([{"shard": first + made, "lang": lang, "text": part,
                                               "n_words": len(words.starts)}])
            start += len(part) + 1
            made += 1

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            data = text.as_buffer()
            waiting[lang].append(data.to_pybytes() if data else b"")
            sizes[lang] += len(waiting[lang][-1])
            if sizes[lang] >= SHARD_BYTES:
                yield from flush(lang)
    for lang in sorted(waiting):
        yield from flush(lang)


def _runs(text: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(length, fingerprints, starts, ends) of all runs of 1 to 4 words within a piece."""
    data = np.frombuffer(text, np.uint8)
    words = arrays.find_words(arrays.Texts(data, np.array([0, len(data)])), WORD)
    if not len(words.starts):
        return
    symbols = arrays.RangeHash(data)(words.starts, words.ends)
    piece = np.cumsum(data == 10)[words.starts]
    for size in range(1, LONGEST + 1):
        last = np.arange(size - 1, len(symbols))
        inside = piece[last] == piece[last - size + 1]
        last = last[inside]
        prints = arrays.window_hashes(symbols, size)[inside]
        yield size, prints + np.uint64(size), words.starts[last - size + 1], words.ends[last]


def _codes(prints: np.ndarray, n_buckets: int) -> np.ndarray:
    """The bucket of each fingerprint, and 32 more bits of it below.

    The number of buckets grows with the corpus, so that few phrases of a bucket
    share their 32 bits at any size.
    """
    bucket = (prints >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    return bucket << np.uint64(32) | prints & np.uint64(0xFFFFFFFF)


def _fingerprints(n_buckets: int):
    """One row per shard and bucket: its distinct fingerprints with their counts, packed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, lang, text in zip(*(batch[c].to_pylist() for c in ("shard", "lang", "text")), strict=True):
                found = [prints for _, prints, _, _ in _runs(text)]
                if not found:
                    continue
                codes, counts = np.unique(_codes(np.concatenate(found), n_buckets), return_counts=True)
                bucket = codes >> np.uint64(32)
                edges = np.append(np.flatnonzero(np.diff(bucket, prepend=~bucket[:1])), len(codes))
                prints, counts = codes.astype(np.uint32), counts.astype(np.uint32)
                yield pa.RecordBatch.from_pylist([
                    {"shard": shard, "lang": lang, "bucket": int(bucket[a]), "prints": prints[a:b].tobytes(),
                     "counts": counts[a:b].tobytes()} for a, b in zip(edges, edges[1:])])

    return run


def _frequent(least: int):
    """Keeps the fingerprints that reach ``least`` occurrences over all shards of a bucket."""

    def run(table: pa.Table) -> pa.Table:
        shards, packed = table["shard"].to_pylist(), table["prints"].to_pylist()
        prints = np.frombuffer(b"".join(packed), np.uint32)
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint32)
        order = np.argsort(prints, kind="stable")
        first = np.flatnonzero(np.diff(prints[order], prepend=~prints[order[:1]]))
        totals = np.add.reduceat(counts[order].astype(np.int64), first)
        keep = np.zeros(len(prints), bool)
        keep[order] = np.repeat(totals >= least, np.diff(np.append(first, len(prints))))
        edges = np.cumsum([0] + [len(p) // 4 for p in packed])
        kept = [prints[a:b][keep[a:b]].tobytes() for a, b in zip(edges, edges[1:])]
        rows = [(s, k) for s, k in zip(shards, kept, strict=True) if k]
        return pa.table({"shard": pa.array([s for s, _ in rows], pa.int64()),
                         "bucket": pa.array([table["bucket"][0].as_py()] * len(rows), pa.int64()),
                         "prints": pa.array([k for _, k in rows], pa.binary())})

    return run


def _phrases(n_buckets: int):
    """Phrases of one shard that have a frequent fingerprint, counted by their text."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [pa.table({"lang": pa.array([], pa.string()), "phrase": pa.array([], pa.string()),
                         "words": pa.array([], pa.int32()), "n": pa.array([], pa.int64())})]
        wanted = np.sort(np.concatenate([np.zeros(0, np.uint64)] + [
            np.frombuffer(r["prints"], np.uint32) | np.uint64(r["bucket"] << 32) for r in right.to_pylist()]))
        for lang, text in zip(left["lang"].to_pylist(), left["text"].to_pylist(), strict=True):
            for size, prints, starts, ends in _runs(text) if len(wanted) else ():
                codes = _codes(prints, n_buckets)
                hit = wanted[np.minimum(np.searchsorted(wanted, codes), len(wanted) - 1)] == codes
                # Phrases overlap in the text, so their bytes are copied out one after the other.
                starts, lengths = starts[hit], (ends - starts)[hit]
                offsets = np.concatenate([[0], np.cumsum(lengths)])
                places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
                strings = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)),
                                                           pa.py_buffer(np.frombuffer(text, np.uint8)[places]))
                tally = strings.value_counts()
                n = len(tally)
                out.append(pa.table({"lang": pa.array([lang] * n, pa.string()),
                                     "phrase": tally.field("values").cast(pa.string()),
                                     "words": pa.array(np.full(n, size, np.int32)), "n": tally.field("counts")}))
        return pa.concat_tables(out)

    return run


def frequent_phrases(docs: DataFrame, least: int = 30, text: str = "text",
                     lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to 4 words with ``least`` or more occurrences, and all words counted, per language.

    Returns (lang, phrase, words, n) and (lang, n_words).  Null texts have no
    words; a null language is ``und``.  Other columns are ignored.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    shards = stored(rows.where("text is not null").mapInArrow(
        _shards, "shard long, lang string, text binary, n_words long"), "phrase-shards")
    size = shards.agg(F.sum(F.length("text"))).first()[0] or 0
    n_buckets = size // BUCKET_BYTES + 1
    partial = shards.mapInArrow(_fingerprints(n_buckets), "shard long, lang string, bucket long, prints binary, counts binary")
    wanted = partial.groupBy("lang", "bucket").applyInArrow(_frequent(least), "shard long, bucket long, prints binary")
    counted = shards.groupBy("shard").cogroup(wanted.groupBy("shard")).applyInArrow(
        _phrases(n_buckets), "lang string, phrase string, words int, n long")
    found = counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return stored(found, "phrases"), shards.groupBy("lang").agg(F.sum("n_words").alias("n_words"))


def _part(words: Column, start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, top: int = 2000, least: int = 30, part_of: int = 80, text: str = "text",
                 lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each language that hold together best.

    A phrase with a occurrences is cut after every word into parts with l and r
    occurrences; its score is the lowest floor(2000000 a / (l + r)).  It is left
    out when a longer phrase that contains it has ``part_of`` percent or more of its
    occurrences.  Ties go to more occurrences, then to the smaller phrase in byte order.
    Returns (lang, rank, phrase, a, l, r, n, score), n being all words of the language.
    """
    phrases, totals = frequent_phrases(docs, least, text, lang)
    longer = phrases.where("words >= 2").select("lang", "phrase", "words", F.col("n").alias("a"),
                                                F.split("phrase", " ").alias("_w"))
    words, size = F.col("_w"), F.col("words")
    cuts = longer.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"), "_w", "words")
    cuts = cuts.select("lang", "phrase", "a", "k", _part(words, 1, F.col("k")).alias("_left"),
                       _part(words, F.col("k") + 1, size - F.col("k")).alias("_right"))
    left = phrases.select("lang", F.col("phrase").alias("_left"), F.col("n").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("_right"), F.col("n").alias("r"))
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.join(left, ["lang", "_left"]).join(right, ["lang", "_right"]).withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("_m"))

    inner = longer.where("words > 2").select("lang", F.col("a").alias("_n"), "words", "_w", F.explode(
        F.sequence(F.lit(2), size - 1)).alias("_size"))
    inner = inner.select("lang", "_n", "_w", "_size", F.explode(F.sequence(F.lit(1), size - F.col("_size") + 1)).alias("_at"))
    inner = inner.groupBy("lang", _part(words, F.col("_at"), F.col("_size")).alias("phrase")).agg(F.max("_n").alias("_n"))
    alone = weakest.join(inner, ["lang", "phrase"], "left").where(F.expr(
        f"_n is null or cast(_n as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {part_of:d}"))

    best = alone.select("lang", "phrase", "a", "_m.l", "_m.r", "_m.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("n_words").alias("n"), "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language of the corpus."""
    return collocations(read_table(spark, base_dir, "documents"))
