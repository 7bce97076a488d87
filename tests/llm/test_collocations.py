"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from loomkit.llm import arrays, collocations

SCHEMA = "text string, lang string, phrase string"


def expected(rows, top, least, part_of=80):
    """(lang, rank, phrase, a, l, r, n, score) by counting all phrases of 1 to 4 words."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                counts[lang or "und"].update(zip(*[words[i:] for i in range(n)]))
    out = []
    for lang, count in counts.items():
        total = sum(n for phrase, n in count.items() if len(phrase) == 1)
        candidates = {p: n for p, n in count.items() if len(p) > 1 and n >= least}
        covered = {p[i:j] for p, n in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * n >= part_of * count[p[i:j]]}
        scored = []
        for p, a in candidates.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return out


def test_matches_plain_counts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")).repartition(5)
    rows = [(r.text, r.lang) for r in docs.select("text", "lang").collect()]
    found = collocations.collocations(docs, top=200, least=10).collect()
    assert len(found) > 200
    assert sorted(map(tuple, found)) == sorted(expected(rows, 200, 10))


def test_small_cases(spark):
    # Invented rows: nulls, an empty text, overlaps, ties, punctuation and tabs between words.
    rows = [("New York,new\tYork! new york", "en", "x"), ("a a a a a", None, None), (None, "en", "y"), ("", "en", "z"),
            ("b c d. b c d\nb c", "und", "x"), ("é ü é ü", "de", "x"), (" , ", "fr", "x"), ("one. two", "it", "x")] * 2
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = collocations.collocations(docs, top=50, least=2).collect()
    assert sorted(map(tuple, found)) == sorted(expected([r[:2] for r in rows], 50, 2))
    assert collocations.collocations(docs.where("false")).count() == 0


def test_shards_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_BYTES", 4)
    monkeypatch.setattr(collocations.TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda self: 3})())
    batch = pa.RecordBatch.from_pylist([{"lang": "en", "text": "one two three\nfour\nfive"}, {"lang": "en", "text": "six"}])
    made = [r for b in collocations._shards([batch]) for r in b.to_pylist()]
    assert [r["text"] for r in made] == [b"one two three", b"four", b"five", b"six"]
    assert [r["n_words"] for r in made] == [3, 1, 1, 1] and len({r["shard"] for r in made}) == 4


def test_phrases_with_one_fingerprint_are_told_apart(monkeypatch):
    real = arrays.window_hashes
    monkeypatch.setattr(arrays, "window_hashes", lambda s, n: real(s, n) % np.uint64(2))
    shard = pa.table({"lang": ["en"], "text": [b"a b a b\nc d"]})
    every = pa.table({"bucket": [0], "prints": [np.arange(8, dtype=np.uint32).tobytes()]})
    found = {(r["phrase"], r["n"]) for r in collocations._phrases(1)(shard, every).to_pylist()}
    assert {("a b", 2), ("b a", 1), ("c d", 1), ("a", 2), ("a b a b", 1)} <= found
