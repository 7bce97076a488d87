"""Texts as byte arrays: the vectorised helpers that the text operators share.

A slice of a text column becomes one ``uint8`` array plus document offsets, so
words, hashes and windows of thousands of documents are found by a few numpy
calls.  Slices are bounded in bytes, whatever the number of rows in an Arrow
batch; only a single document longer than the bound makes a larger slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The arrays made from a slice take up to about 100 times its bytes, and a Python worker keeps much of that for good.
SLICE_BYTES = 1 << 18

#: Bytes that separate words: space and the control characters 9 to 13.
SPACES = bytes([0x20, *range(0x09, 0x0E)])


class Texts(NamedTuple):
    data: np.ndarray     # uint8, all documents one after the other
    offsets: np.ndarray  # int64, len(documents) + 1


class Words(NamedTuple):
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray    # one past its last byte
    first: np.ndarray   # index of each document's first word, len(documents) + 1


def slices(array: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(start, stop) row ranges of a text array with at most ``limit`` bytes each."""
    ends = texts(array).offsets[1:]
    start = 0
    while start < len(array):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, "right")))
        yield start, stop
        start = stop


def texts(array: pa.Array) -> Texts:
    """The bytes of a text array; null counts as empty."""
    array = (array.fill_null("") if array.null_count else array).cast(pa.large_string())
    if not len(array):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[array.offset:array.offset + len(array) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(whole[offsets[0]:offsets[-1]], offsets - offsets[0])


def byte_table(members: bytes, inverse: bool = False) -> np.ndarray:
    """A 256-entry table that is true for ``members`` (or for all others)."""
    table = np.full(256, inverse)
    table[np.frombuffer(members, np.uint8)] = not inverse
    return table


WORD = byte_table(SPACES, inverse=True)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """``data`` with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def find_words(text: Texts, table: np.ndarray = WORD) -> Words:
    """Maximal runs of bytes for which ``table`` holds; runs end where their document ends."""
    inside = table[text.data]
    n = len(inside)
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = text.offsets[(text.offsets > 0) & (text.offsets < n)]
    starts[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    starts = np.flatnonzero(starts)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, text.offsets))


# ------------------------------------------------------------------- hashes

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    return _powers(base & _MASK, 1 << max(n, 1).bit_length())[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


ODD = np.uint64(_BASE)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class RangeHash:
    """64-bit hashes of any byte ranges of an array, each in constant time."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers(_BASE, n), out=self.sums[1:])
        self.inverse = powers(pow(_BASE, -1, 1 << 64), n + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def every(self, size: int) -> np.ndarray:
        """Hashes of the ``size`` bytes from each place on."""
        n = max(0, len(self.sums) - size)
        return mix((self.sums[size:] - self.sums[:n]) * self.inverse[:n])


def window_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive 64-bit symbols (in order)."""
    n = len(symbols) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + symbols[k:k + n]
    return mix(total)


def per_document(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive indexes of ``first``."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[first[1:]] - sums[first[:-1]]


def cover(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of n positions lie in any of the ranges [start, end)."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


# --------------------------------------------------------- suffix refinement

def suffix_order(symbols: np.ndarray, longest: int, span: int = 1) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array by prefix doubling that sorts again only groups not yet settled.

    As in Larsson and Sadakane's refinement, a suffix keeps its rank once no
    other shares it.  Returns the order and, for k = 0, 1, ..., the ranks by the
    first span * 2**k symbols (equal ranks: equal prefixes), with -1 for the empty
    suffix.  Doubling stops when span * 2**k >= ``longest`` or all suffixes differ.
    With a ``span`` above 1, each given symbol stands for the ``span`` symbols from its place on.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank = np.full(n + 1, -1, np.int64)
    in_order = symbols[order]
    new = np.ones(n, bool)
    new[1:] = in_order[1:] != in_order[:-1]
    places = np.arange(n)
    rank[order] = np.maximum.accumulate(np.where(new, places, 0))
    levels, length = [rank.copy()], span
    last = np.append(new[1:], True)[:n]
    open_ = places[~(new & last)]
    while length < longest and len(open_):
        suffix = order[open_]
        major, minor = rank[suffix], rank[np.minimum(suffix + length, n)]
        by = np.argsort(major * (n + 1) + minor + 1)
        suffix, major, minor = suffix[by], major[by], minor[by]
        order[open_] = suffix
        new = np.ones(len(by), bool)
        new[1:] = (major[1:] != major[:-1]) | (minor[1:] != minor[:-1])
        rank[suffix] = np.maximum.accumulate(np.where(new, open_, 0))
        levels.append(rank.copy())
        length *= 2
        open_ = open_[~(new & np.append(new[1:], True))]
    return order, levels


def common_prefixes(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Symbols that the different suffixes at ``a`` and ``b`` share, below 2**len(levels)."""
    shared = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        shared += (levels[k][a + shared] == levels[k][b + shared]).astype(np.int64) << k
    return shared


# ------------------------------------------------------------------- columns

def text_column(function: Callable[[pa.Array], pa.StructArray], schema: str, text: Column,
                limit: int = SLICE_BYTES) -> Column:
    """``function`` applied to slices of ``text`` of at most ``limit`` bytes, as a struct column of ``schema``."""

    def run(column: pa.Array) -> pa.Array:
        parts = [function(column.slice(a, b - a)) for a, b in slices(column, limit)]
        return pa.concat_arrays(parts or [function(column)])

    run.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, schema)(text)
