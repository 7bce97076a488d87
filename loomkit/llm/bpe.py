"""Byte-level BPE: whole texts to token ids with offsets, and back to the exact bytes.

The vocabulary is a ranks file (one base64 token and its rank per line).  The
``tokenizers`` library merges bytes that are written as printable characters;
each distinct piece of text is encoded once per task and then looked up.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from loomkit.llm import arrays
from loomkit.sources.tables import read_table

#: Contractions, letters, digits, other signs (each with a leading space), white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Most distinct pieces of a large corpus are rare, so a larger cache takes memory and saves little time.
CACHED_PIECES = 40_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder for one ranks file."""

    def __init__(self, ranks: dict[bytes, int]):
        letters = byte_characters()
        spelled = {token: "".join(letters[b] for b in token) for token in ranks}
        merges = [(spelled[token[:i]], spelled[token[i:]]) for token in sorted(ranks, key=ranks.get)
                  for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        self.model = Tokenizer(models.BPE(vocab={spelled[t]: r for t, r in ranks.items()}, merges=merges,
                                          ignore_merges=True))
        self.model.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(SPLIT)
        self.pieces: dict[str, bytes] = {}

    @cached_property
    def names(self) -> dict[int, str]:
        """Each rank in decimal digits."""
        return {rank: str(rank) for rank in self.tokens}

    @classmethod
    def load(cls, lines: bytes) -> ByteBpe:
        pairs = (line.split() for line in lines.splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the whole text, each match of the split pattern on its own."""
        known, found = self.pieces, self.split.findall(text)
        new = [p for p in set(found) if p not in known]
        if new:
            if len(known) + len(new) > CACHED_PIECES:
                known.clear()
                new = list(set(found))
            coded = self.model.encode_batch_fast(new, add_special_tokens=False)
            known.update(zip(new, (array("i", e.ids).tobytes() for e in coded), strict=True))
        return np.frombuffer(b"".join(map(known.__getitem__, found)), np.int32)

    def byte_ends(self, ids: np.ndarray) -> np.ndarray:
        """Byte offset at which each token ends."""
        return np.cumsum([len(self.tokens[i]) for i in ids.tolist()], dtype=np.int64)

    def character_spans(self, text: str, ids: np.ndarray) -> np.ndarray:
        """(start, end) in characters for each token; tokens that split a character share it."""
        data = np.frombuffer(text.encode(), np.uint8)
        begun = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        ends = self.byte_ends(ids)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[:len(ends)]
        return np.stack([begun[np.minimum(starts + 1, len(data))] - 1, begun[ends]], axis=1)

    def decode(self, ids: list[int]) -> bytes:
        """The exact bytes; characters split over tokens are whole again."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _codec(name: str) -> ByteBpe:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    with open(SparkFiles.get(name), "rb") as file:
        return ByteBpe.load(file.read())


def _ship(spark: SparkSession, folder: str | None) -> str:
    """Sends the ranks file to every executor; returns its name there."""
    spark.sparkContext.addFile(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return RANKS_FILE


def encode(spark: SparkSession, text: Column, folder: str | None = None, spans: bool = False,
           verify: bool = False) -> Column:
    """Struct of ``ids`` (and, if asked for, character ``starts`` and ``ends``); null text: none.

    With ``verify`` the ids are decoded again at once, and the job fails if a text does not come back.
    """
    name = _ship(spark, folder)

    def run(column: pa.Array) -> pa.StructArray:
        codec = _codec(name)
        rows = column.fill_null("").to_pylist()
        ids = [codec.encode(x) for x in rows]
        if verify and any(codec.decode(i.tolist()) != x.encode() for x, i in zip(rows, ids, strict=True)):
            raise ValueError("token ids do not give the text back")
        limits = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
        fields = {"ids": pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(
            np.concatenate([np.zeros(0, np.int32), *ids])))}
        if spans:
            where = [codec.character_spans(x, i) if len(i) else np.zeros((0, 2), np.int64)
                     for x, i in zip(rows, ids, strict=True)]
            fields |= {n: pa.array([w[:, k] for w in where], pa.list_(pa.int64()))
                       for k, n in enumerate(("starts", "ends"))}
        return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))

    schema = "ids array<int>" + ", starts array<long>, ends array<long>" * spans
    return arrays.text_column(run, schema, text)


def decode(spark: SparkSession, ids: Column, folder: str | None = None) -> Column:
    """The bytes behind an array of token ids; null ids: none."""
    name = _ship(spark, folder)

    def run(column: pa.Array) -> pa.Array:
        codec = _codec(name)
        flat, limits = column.values.to_numpy(zero_copy_only=False), column.offsets.to_pylist()
        return pa.array((codec.decode(flat[a:b].tolist()) for a, b in pairwise(limits)), pa.binary())

    run.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "binary")(ids)


def _digests(codec: ByteBpe, text: str) -> tuple[int, str, str]:
    ids = codec.encode(text).tolist()
    listed = ",".join(map(codec.names.__getitem__, ids)).encode()
    return len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()


def round_trip(spark: SparkSession, docs: DataFrame, text: str = "text", name: str = "bpe",
               folder: str | None = None) -> DataFrame:
    """``docs`` with a struct ``name``: token count and digests of the ids and of the decoded bytes.

    Null and empty texts have no tokens.  Equal texts get equal results.
    """
    file = _ship(spark, folder)

    def run(column: pa.Array) -> pa.StructArray:
        codec = _codec(file)
        rows = [_digests(codec, x or "") for x in column.to_pylist()]
        kinds = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
        return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], kind)
                                           for k, kind in enumerate(kinds.values())], names=list(kinds))

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.withColumn(name, arrays.text_column(run, schema, docs[text]))


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of ids and bytes."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return round_trip(spark, docs).select("doc_id", "bpe.*")
