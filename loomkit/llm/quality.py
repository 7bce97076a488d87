"""Quality rules on repetition: short, repetitive and boilerplate-ridden texts go."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm import arrays
from loomkit.sources.tables import read_table

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_covered_words long, longest_repeat long")
SYMBOLS = b"#*$%&|<>"


def _repeats(words: arrays.Words, hashes: np.ndarray, doc: np.ndarray,
             min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Per document: words inside repeats of ``min_words`` or more, and the longest repeat.

    The suffix array runs over words that are told apart by document, so every
    common prefix of two neighbours is a repeat within one document.
    """
    n = len(hashes)
    symbols = arrays.mix(hashes ^ arrays.mix(doc.astype(np.uint64)))
    lengths = np.diff(words.first)
    order, levels = arrays.suffix_order(symbols, int(lengths.max(initial=1)))
    shared = arrays.common_prefixes(levels, order[:-1], order[1:]) if n > 1 else np.zeros(0, np.int64)
    repeat = np.zeros(n, np.int64)
    repeat[order] = np.maximum(np.append(shared, 0), np.insert(shared, 0, 0))[:n]
    at = np.flatnonzero(repeat >= min_words)
    covered = arrays.cover(at, at + repeat[at], n)
    longest = np.zeros(len(lengths), np.int64)
    np.maximum.at(longest, doc[at], repeat[at])
    return arrays.per_document(covered, words.first), longest


def _measure(column: pa.Array, min_words: int) -> pa.StructArray:
    text = arrays.texts(column)
    words = arrays.find_words(text)
    n_words = np.diff(words.first)
    doc = np.repeat(np.arange(len(column)), n_words)
    ranges = arrays.RangeHash(text.data)
    hashes = ranges(words.starts, words.ends)
    characters = (text.data & 0xC0) != 0x80
    word_chars = arrays.per_document(characters & arrays.WORD[text.data], text.offsets)
    symbols = arrays.per_document(arrays.byte_table(SYMBOLS)[text.data], text.offsets)

    lines = arrays.find_words(text, arrays.byte_table(b"\n", inverse=True))
    with_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_doc = np.repeat(np.arange(len(column)), np.diff(lines.first))[with_word]
    keys = ranges(lines.starts, lines.ends)[with_word] ^ arrays.mix(line_doc.astype(np.uint64))
    _, firsts = np.unique(keys, return_index=True)
    dup_lines = (np.bincount(line_doc, minlength=len(column))
                 - np.bincount(line_doc[firsts], minlength=len(column)))

    triples = arrays.window_hashes(hashes, 3)
    inside = np.flatnonzero(doc[2:] == doc[:-2]) if len(doc) > 2 else np.zeros(0, np.int64)
    keys = triples[inside] ^ arrays.mix(doc[inside].astype(np.uint64))
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    again = inside[counts[which] > 1]
    repeat_words = arrays.per_document(arrays.cover(again, again + 3, len(hashes)), words.first)

    covered, longest = _repeats(words, hashes, doc, min_words)
    found = [n_words, word_chars, symbols, dup_lines, repeat_words, covered, longest]
    return pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in found],
                                      names=[x.split()[0] for x in SCHEMA.split(", ")])


def repetition(text: Column, min_words: int = 10) -> Column:
    """Struct of counts that describe how repetitive a text is.

    Words are runs without white space; a null text has none.  ``n_repeat_words``
    counts words in three-word windows that occur twice or more.
    ``n_covered_words`` counts words inside any maximal repeat of at least
    ``min_words`` words and ``longest_repeat`` is the longest one, both from the
    longest-common-prefix values of a suffix array over the text's words.
    """
    return arrays.text_column(lambda column: _measure(column, min_words), SCHEMA, text)


def repetition_quality(docs: DataFrame, text: str = "text", name: str = "quality", min_words: int = 10,
                       max_covered: float = 0.3, max_repeat: int = 200) -> DataFrame:
    """``docs`` with a struct ``name``: the counts of ``repetition`` and the verdicts.

    ``base_failed``: fewer than 50 words, or over half of them in repeated
    three-word windows.  ``kept``: not ``base_failed``, at most ``max_covered``
    of the words inside long repeats, and none longer than ``max_repeat`` words.
    Empty and null texts fail; repeated rows get equal results.
    """
    measured = docs.withColumn(name, repetition(docs[text], min_words))
    q = F.col(name)
    failed = (q.n_words < 50) | (100 * q.n_repeat_words > 50 * q.n_words)
    kept = ~failed & (q.n_covered_words <= max_covered * q.n_words) & (q.longest_repeat <= max_repeat)
    return measured.withColumn(name, q.withField("base_failed", failed).withField("kept", kept))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repetition counts and keep-or-drop verdict of every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return repetition_quality(docs).select("doc_id", "quality.*")
