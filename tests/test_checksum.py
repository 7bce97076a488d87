"""Checksums, pair XORs and byte ranges over made-up blobs."""

from __future__ import annotations

import random

import pytest

from loomkit.operators import checksum as C
from loomkit.plans import checksums as P

BLOB_SCHEMA = "path string, content binary, modified_at timestamp"
RANGE_SCHEMA = "path string, offset long, length long"


def _xor(data: bytes) -> int:
    x = 0
    for b in data:
        x ^= b
    return x - 256 if x > 127 else x


@pytest.fixture()
def blobs():
    rng = random.Random(3)
    return {"a": bytes([1, 2, 0xFF]), "b": bytes(rng.randrange(256) for _ in range(5001)), "e": b""}


def _base(tables, blobs, ranges):
    return tables(file_blobs=([(p, bytearray(c), None) for p, c in blobs.items()], BLOB_SCHEMA),
                  byte_ranges=(ranges, RANGE_SCHEMA))


def test_signed_checksum_example(spark, tables, blobs):
    base = _base(tables, blobs, [("a", 0, 3)])
    assert [tuple(r) for r in P.file_checksums(spark, base).collect()] == [("a", 0, 3, 3, -4)]
    assert sorted(tuple(r)[3:] for r in P.xor_byte_pairs(spark, base).collect()) == [(0, 3), (1, -1)]


def test_range_edge_cases(spark, tables, blobs):
    ranges = [("b", 10, 100), ("b", 4990, 100), ("b", 5001, 5), ("b", 7000, 1), ("b", 3, 0),
              ("b", -1, 4), ("b", 2, -3), ("nofile", 0, 4), ("e", 0, 10), ("b", 0, 10**12), ("b", 10, 100)]
    base = _base(tables, blobs, ranges)
    got = {(r.path, r.offset, r.length): (r.n_bytes, r.checksum) for r in P.file_checksums(spark, base).collect()}
    assert len(got) == len(set(ranges))
    data = blobs["b"]
    assert got[("b", 10, 100)] == (100, _xor(data[10:110]))
    assert got[("b", 4990, 100)] == (11, _xor(data[4990:]))
    assert got[("b", 5001, 5)] == (0, 0) and got[("b", 7000, 1)] == (0, 0) and got[("b", 3, 0)] == (0, 0)
    assert got[("b", -1, 4)] == (None, None) and got[("b", 2, -3)] == (None, None)
    assert got[("nofile", 0, 4)] == (None, None) and got[("e", 0, 10)] == (0, 0)
    assert got[("b", 0, 10**12)] == (5001, _xor(data))
    extracted = {(r.path, r.offset, r.length): r.bytes for r in P.byte_range_extract(spark, base).collect()}
    assert bytes(extracted[("b", 4990, 100)]) == data[4990:]
    assert bytes(extracted[("b", 5001, 5)]) == b"" and extracted[("nofile", 0, 4)] is None
    assert extracted[("b", -1, 4)] is None


def test_chunking_never_changes_results(spark, tables, blobs, monkeypatch):
    base = _base(tables, blobs, [("b", 7, 4000), ("a", 0, 3), ("b", 0, 5001)])
    before = sorted(tuple(r) for r in P.file_checksums(spark, base).collect())
    pairs_before = sorted(tuple(r) for r in P.xor_byte_pairs(spark, base).collect())
    whole_before = sorted(tuple(r) for r in P.whole_file_checksums(spark, base).collect())
    monkeypatch.setattr(C, "PIECE", 6)
    assert sorted(tuple(r) for r in P.file_checksums(spark, base).collect()) == before
    assert sorted(tuple(r) for r in P.xor_byte_pairs(spark, base).collect()) == pairs_before
    assert sorted(tuple(r) for r in P.whole_file_checksums(spark, base).collect()) == whole_before


def test_pairs_fold_to_checksum_and_pieces_compose(spark, tables, blobs):
    base = _base(tables, blobs, [("b", 1, 999), ("b", 1, 500), ("b", 501, 499)])
    sums = {(r.offset, r.length): r.checksum for r in P.file_checksums(spark, base).collect()}
    assert _xor(bytes(((sums[(1, 500)] & 255), (sums[(501, 499)] & 255)))) == sums[(1, 999)]
    folded: dict[tuple, int] = {}
    for r in P.xor_byte_pairs(spark, base).collect():
        folded[(r.offset, r.length)] = folded.get((r.offset, r.length), 0) ^ (r.xor & 255)
    assert all(_xor(bytes([v])) == sums[k] for k, v in folded.items())


def test_whole_files(spark, tables, blobs):
    blobs = dict(blobs, c=blobs["b"])
    base = _base(tables, blobs, [("a", 0, 1)])
    got = {r.path: (r.size, r.checksum) for r in P.whole_file_checksums(spark, base).collect()}
    assert got == {p: (len(c), _xor(c)) for p, c in blobs.items()}


def test_ranges_deep_inside_a_large_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(C, "CHUNK", 1 << 30)
    path, far = str(tmp_path / "large.bin"), 3_000_000_000
    tail = bytes(random.Random(5).randrange(256) for _ in range(1003))
    with open(path, "wb") as file:  # a made-up file: a hole of zeros, then random bytes
        file.seek(far)
        file.write(tail)
    wanted = {(0, far + 1003): (far + 1003, _xor(tail)), (far, 10): (10, _xor(tail[:10])), (far + 1000, 99): (3, _xor(tail[1000:])),
              (far - 5, 9): (9, _xor(tail[:4])), (far + 1003, 5): (0, 0), (10**15, 5): (0, 0), (7, 0): (0, 0), (far, 10**18): (1003, _xor(tail)),
              (-1, 4): (None, None), (1, -4): (None, None), (None, 4): (None, None)}
    rows = [(path, o, n) for o, n in wanted] * 2 + [(str(tmp_path / "none"), 0, 4), (None, 0, 4)]
    found = C.named_range_checksums(spark.createDataFrame(rows, RANGE_SCHEMA)).collect()
    assert {(r.offset, r.length): (r.n_bytes, r.checksum) for r in found if r.path == path} == wanted
    assert [(r.n_bytes, r.checksum) for r in found if r.path != path] == [(None, None)] * 2 and len(found) == len(wanted) + 2
    one = spark.createDataFrame([("file:" + path, far, 3)], RANGE_SCHEMA)
    assert C.named_range_checksums(one).first().checksum == _xor(tail[:3])
