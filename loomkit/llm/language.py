"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams in order.  A text is
given the language whose profile is nearest to the text's own list, by the
out-of-place distance: how far each n-gram sits from its rank in the profile.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.llm import arrays
from loomkit.sources.tables import read_table

UNDETERMINED = "und"
#: A to Z in either case and every byte of a character outside ASCII.
LETTERS = arrays.byte_table(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
LONGEST = 3


class Profiles(NamedTuple):
    grams: np.ndarray   # n-gram codes of all profiles, sorted
    langs: list[str]
    ranks: np.ndarray   # langs x grams; the profile size where a profile lacks the n-gram
    size: int


def _grams(text: arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
    """(document, code) of every n-gram of 1 to 3 bytes within the padded words."""
    data = np.where(LETTERS[text.data], text.data, 0).astype(np.int32)
    doc = np.repeat(np.arange(len(text.offsets) - 1, dtype=np.int32), np.diff(text.offsets))
    docs, codes = [doc[data > 0]], [data[data > 0]]
    for n in range(2, LONGEST + 1):
        code = np.zeros(max(0, len(data) - n + 1), np.int32)
        letters = np.zeros(len(code), np.int8)
        for k in range(n):
            part = data[k:k + len(code)]
            code = code << 8 | part
            letters += part > 0
        whole = (letters >= n - 1) & (doc[n - 1:] == doc[:len(code)])
        docs.append(doc[:len(code)][whole])
        codes.append(code[whole] | n << 24)
    return np.concatenate(docs), np.concatenate(codes)


def _count_grams(batches):
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        names, lang = langs.dictionary.to_pylist(), np.asarray(langs.indices)
        for a, b in arrays.slices(batch["text"]):
            doc, code = _grams(arrays.texts(batch["text"].slice(a, b - a)))
            keys, counts = np.unique(lang[a:b].astype(np.int64)[doc] << 32 | code, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()).take(pa.array(keys >> 32)), pa.array(keys & 0xFFFFFFFF),
                 pa.array(counts)], names=["lang", "gram", "n"])


def train_profiles(labelled: DataFrame, size: int = 300, max_docs: int = 5000) -> Profiles:
    """Profiles from (text, lang) rows, at most about ``max_docs`` of each language.

    The bound keeps training cheap at any corpus size: a language with more rows
    is thinned by a hash of the text, so the same rows are used on every run.
    Rows without text or language are ignored.
    """
    rows = labelled.select(F.lower("text").alias("text"), "lang").where("text is not null and lang is not null")
    sizes = dict(labelled.where("text is not null and lang is not null").groupBy("lang").count().collect())
    if not sizes:
        return Profiles(np.zeros(0, np.int64), [], np.zeros((0, 0), np.int64), size)
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, max_docs / n)))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    counted = rows.where(draw < share[F.col("lang")]).mapInArrow(_count_grams, "lang string, gram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).collect())
    langs, grams = sorted({r.lang for r in top}), np.unique([r.gram for r in top]).astype(np.int32)
    ranks = np.full((len(langs), len(grams)), size, np.int64)
    for r in top:
        ranks[langs.index(r.lang), np.searchsorted(grams, r.gram)] = r["rank"] - 1
    return Profiles(grams, langs, ranks, size)


def _nearest(column: pa.Array, profiles: Profiles) -> pa.StructArray:
    n, width, size = len(column), len(profiles.grams), profiles.size
    doc, code = _grams(arrays.texts(column))
    if width:
        at = np.minimum(np.searchsorted(profiles.grams, code), width - 1)
        known = profiles.grams[at] == code
        counts = np.bincount(doc[known].astype(np.int64) * width + at[known], minlength=n * width).reshape(n, width)
        order = np.argsort(-counts, axis=1, kind="stable")
        ranks = np.empty_like(order)
        np.put_along_axis(ranks, order, np.arange(width)[None, :], axis=1)
        used = (counts > 0) & (ranks < size)
        total = np.maximum(used.sum(axis=1), 1) * size
        near = np.stack([1 - (np.minimum(np.abs(ranks - own), size) * used).sum(axis=1) / total
                         for own in profiles.ranks])
        best = near.argmax(axis=0)
        found = used.any(axis=1)
        lettered = column.is_valid().to_pylist()
        langs = [profiles.langs[i] if ok else UNDETERMINED for i, ok in zip(best, lettered, strict=True)]
        score = np.where(found, near.max(axis=0), 0.0)
    else:
        langs, score = [UNDETERMINED] * n, np.zeros(n)
    return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(score)], names=["lang_pred", "score"])


def identify(docs: DataFrame, profiles: Profiles, text: str = "text", name: str = "language") -> DataFrame:
    """``docs`` with a struct ``name`` of ``lang_pred`` and ``score`` (nearness to its profile, 0 to 1).

    Null texts and texts without letters are ``und`` with score 0.  Only n-grams
    in some profile are ranked: any other is equally far from every language, and a text with
    no others gets the first language with score 0.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(profiles)
    lowered = F.when(docs[text].rlike(r"\p{L}"), F.lower(docs[text]))
    found = arrays.text_column(lambda column: _nearest(column, shipped.value),
                               "lang_pred string, score double", lowered)
    return docs.withColumn(name, found)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for the documents of one fold, by checksum of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from the four folds that are not held out."""
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", "text", "lang", held_out(F.col("doc_id"), 5, 0).alias("held_out"))
    profiles = train_profiles(docs.where(~F.col("held_out")))
    return identify(docs, profiles).select("doc_id", "held_out", "language.*")
