"""What text operators hold in a Python worker stays small, whatever the size of the corpus."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pyarrow as pa

from loomkit.llm import arrays, bpe, language


def test_an_encoder_forgets_rare_pieces():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE), "rb") as file:
        codec = bpe.ByteBpe.load(file.read())
    tracemalloc.start()
    for start in range(0, 200_000, 1000):  # made-up numbers, each seen once
        text = " ".join(map(str, range(start, start + 1000)))
        assert codec.decode(codec.encode(text).tolist()) == text.encode()
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 12 << 20


def test_slices_of_text_need_little_memory():
    column = pa.array(["made-up words of a plain text " * 60] * 1200)
    profiles = language.Profiles(np.arange(97, 123, dtype=np.int32), ["en"], np.arange(26)[None, :], 300)
    tracemalloc.start()
    for start, stop in arrays.slices(column):
        language._nearest(column.slice(start, stop - start), profiles)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 24 << 20
