"""Hard negatives against scoring every pair."""

from __future__ import annotations

import math
import os

import numpy as np

from pyspark.sql import functions as F

from loomkit.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def expected(rows, every):
    seen = {}
    for i, label, vector, *_ in rows:
        if i is not None and label is not None and vector is not None and all(
                x is not None and math.isfinite(x) for x in vector):
            seen[i] = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
    out = []
    for a, (label, vector) in seen.items():
        if a % every:
            continue
        score = {i: sum(x * y for x, y in zip(vector, v, strict=False)) for i, (_, v) in seen.items()}
        order = sorted((i for i in seen if i != a), key=lambda i: (-score[i], i))
        for p in [i for i in order if seen[i][0] == label][:5]:
            hard = [i for i in order if seen[i][0] != label and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(hard[:5], 1)]
    return sorted(out)


def test_matches_scoring_every_pair(spark, data_root, monkeypatch):
    vectors = spark.read.parquet(os.path.join(data_root, "odd", "embeddings.parquet"))
    vectors = vectors.withColumn("label", (F.col("vec_id") / 7).cast("int") % 4)
    rows = [(r.vec_id, r.label, r.embedding) for r in vectors.collect()]
    want = expected(rows, 10)
    assert len(want) > 100
    for block in (8192, 90):
        monkeypatch.setattr(hard_negatives, "BLOCK", block)
        found = hard_negatives.mine(vectors.withColumn("extra", F.lit(1)), F.col("vec_id") % 10 == 0)
        assert sorted(map(tuple, found.collect())) == want


def test_odd_rows(spark):
    # Invented rows: ties, nulls, values that are not finite, vectors of different lengths, a repeated row.
    rows = [(0, 1, [1.0, 0.5], "x"), (1, 1, [1.0], "x"), (2, 1, [1.0], None), (3, 2, [1.0, -0.2], "x"), (4, 2, [1.0, -0.2], "x"),
            (5, None, [1.0], "x"), (6, 2, None, "x"), (7, 2, [1.0, None], "x"), (8, 2, [float("nan")], "x"),
            (9, 2, [float("-inf"), 1.0], "x"), (10, 3, [-1.0], "x"), (11, 3, [-0.9], "x"), (12, 2, [-0.95], "x"),
            (None, 2, [1.0], "x"), (3, 2, [1.0, -0.2], "x"), (14, 3, [], "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    want = expected(rows, 1)
    assert sorted(map(tuple, hard_negatives.mine(docs, F.lit(True)).collect())) == want
    assert hard_negatives.mine(docs.where("false"), F.lit(True)).count() == 0
