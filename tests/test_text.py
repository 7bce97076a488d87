"""Tokenizer modes and text jobs on hand-made lines (made up for the tests)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import read_parts

from loomkit.functions import text as T
from loomkit.plans import text as P

# line, whitespace tokens (empty token kept), word tokens, adjacent bigrams, guarded bigrams
CASES = [
    ("The cat, the DOG.", ["The", "cat,", "the", "DOG."], ["the", "cat", "the", "dog"],
     ["the cat", "cat the", "the dog"], ["the cat", "cat the", "the dog"]),
    ("a (b c", ["a", "(b", "c"], ["a", "b", "c"], ["a b", "b c"], ["b c"]),
    ('say "hi" now', ["say", '"hi"', "now"], ["say", "hi", "now"], ["say hi", "hi now"], ["hi now"]),
    ("a -- b", ["a", "--", "b"], ["a", "b"], ["a b"], ["a b"]),
    ("don't stop", ["don't", "stop"], ["don", "t", "stop"], ["don t", "t stop"], ["don t", "t stop"]),
    ("end. Start", ["end.", "Start"], ["end", "start"], ["end start"], ["end start"]),
    ("snake_case x", ["snake_case", "x"], ["snake_case", "x"], ["snake case", "case x"],
     ["snake case", "case x"]),
    ("café au lait", ["café", "au", "lait"], ["caf", "au", "lait"], ["caf au", "au lait"],
     ["caf au", "au lait"]),
    ("  a b ", ["", "a", "b"], ["a", "b"], ["a b"], ["a b"]),
    ("", [""], [], [], []),
    ("   ", [], [], [], []),
    ("\tx\x0by", ["", "x", "y"], ["x", "y"], ["x y"], ["x y"]),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "id int, line string")


def test_token_arrays(lines):
    got = {r.id: (r.t1, r.t2) for r in lines.select(
        "id", T.whitespace_tokens("line").alias("t1"), T.word_tokens("line").alias("t2")).collect()}
    for i, case in enumerate(CASES):
        assert got[i] == (case[1], case[2]), case[0]


@pytest.mark.parametrize("mode,index", [("adjacent", 3), ("guarded", 4)])
def test_bigram_modes(lines, mode, index):
    fn = T.explode_adjacent_bigrams if mode == "adjacent" else T.explode_guarded_bigrams
    rows = fn(lines, keep=("id",)).collect()
    got: dict[int, list[str]] = {}
    for r in rows:
        got.setdefault(r.id, []).append(r.bigram)
    for i, case in enumerate(CASES):
        assert sorted(got.get(i, [])) == sorted(case[index]), case[0]


def _corpus(tables, lines):
    rows = [(i, "f1" if i % 2 else "f2", i + 1, s, None) for i, s in enumerate(lines)]
    schema = "line_id long, file_name string, line_no int, line string, arrived_at timestamp"
    return tables(text_lines=(rows, schema))


def test_word_count_ties_and_empty_token(spark, tables):
    base = _corpus(tables, ["b a", "a b c", "", "  x"])
    got = [tuple(r) for r in P.word_count(spark, base).orderBy("rank").collect()]
    assert got == [(1, "", 2), (2, "a", 2), (3, "b", 2), (4, "c", 1), (5, "x", 1)]


def test_top_bigrams_cut_breaks_ties_by_bigram(spark, tables):
    base = _corpus(tables, ["b c b c", "a z a z", "q r"])
    got = [tuple(r) for r in P.top_bigrams(spark, base, k=3).collect()]
    assert got == [(1, "a z", 2), (2, "b c", 2), (3, "c b", 1)]


def test_next_word_prefers_smallest_on_tie(spark, tables):
    base = _corpus(tables, ["a c", "a b", "b x b y"])
    got = {r.word: (r.next_word, r.n, r.total) for r in P.next_word_table(spark, base).collect()}
    assert got == {"a": ("b", 1, 2), "b": ("x", 1, 2), "x": ("b", 1, 1)}


def test_report_formats(spark, tables, tmp_path):
    base = _corpus(tables, ["x y x", "y x"])
    P.write_word_count_report(P.word_count(spark, base), str(tmp_path / "wc"))
    assert read_parts(str(tmp_path / "wc")) == ["(3,x)", "(2,y)"]
    P.write_top_bigrams(P.top_bigrams(spark, base), str(tmp_path / "bg"))
    assert read_parts(str(tmp_path / "bg")) == ["y x\t2", "x y\t1"]
    with pytest.raises(Exception):
        P.write_top_bigrams(P.top_bigrams(spark, base), str(tmp_path / "bg"))


def test_whitespace_token_law(spark, data_root):
    base = os.path.join(data_root, "odd")
    toks = P.whitespace_tokens(spark, base).where(F.col("token") != "")
    joined = toks.groupBy("line_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "token"))), lambda s: s["token"]),
                     " ").alias("j"))
    lines = spark.read.parquet(os.path.join(base, "text_lines.parquet")).select(
        "line_id", F.trim(F.regexp_replace("line", T.WHITESPACE + "+", " "), F.lit(" ")).alias("c"))
    bad = lines.join(joined, "line_id", "left").where(F.coalesce("j", F.lit("")) != F.col("c"))
    assert bad.count() == 0


def test_normalized_lines_laws(spark, data_root):
    base = os.path.join(data_root, "odd")
    norm = P.normalized_lines(spark, base)
    assert norm.where(~F.col("text").rlike("^[a-z0-9 ]*$") | F.col("text").contains("  ")).count() == 0
    assert norm.where(T.normalize_text("text") != F.col("text")).count() == 0


def test_rank_is_a_permutation(spark, data_root):
    ranked = P.word_count(spark, os.path.join(data_root, "odd"))
    n, lo, hi, distinct = ranked.agg(F.count("*"), F.min("rank"), F.max("rank"),
                                     F.count_distinct("rank")).first()
    assert (lo, hi, distinct) == (1, n, n)
