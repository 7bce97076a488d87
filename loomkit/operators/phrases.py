"""Phrases that recur: word sequences of any length, grown one word at a time.

A phrase recurs only if both phrases one word shorter do.  So each level looks only at places
where two recurring phrases overlap, and a phrase is the pair of their numbers: rows stay small
however long phrases get.  Lines that hold the same words are kept once with their count, so
repeated boilerplate costs no more than a single copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.session import stored


def _numbered(places: DataFrame, least: int) -> DataFrame:
    """(head, tail, phrase, n, at): every pair found ``least`` times or more, with a number and one place of it."""
    counts = places.groupBy("head", "tail").agg(F.sum("copies").alias("n"), F.min(F.struct("line", "pos")).alias("at"))
    return stored(counts.where(F.col("n") >= least).withColumn("phrase", F.monotonically_increasing_id()), "phrases")


def recurring_phrases(words: DataFrame, least: int = 5) -> DataFrame:
    """(phrase, n_words, n): sequences of two or more words that occur ``least`` times or more.

    ``words`` has one array column ``words`` with the words of a line; phrases lie within one
    line and their occurrences may overlap.  A phrase is left out when one that is a word longer and
    contains it occurs just as often.  Null and empty lines hold no phrase.
    """
    lines = stored(words.where(F.size("words") > 1).groupBy("words").agg(F.count("*").alias("copies"))
                   .withColumn("line", F.monotonically_increasing_id()), "lines")
    places = stored(lines.select("line", "copies", F.posexplode("words").alias("pos", "head")).withColumn("tail", F.lit("")), "places")
    known, length, levels = _numbered(places, least), 1, []
    while known.limit(1).count():
        held = places.join(known.select("head", "tail", "phrase"), ["head", "tail"])
        after = held.select("line", (F.col("pos") - 1).alias("pos"), F.col("phrase").alias("tail"))
        places = stored(held.select("line", "pos", "copies", F.col("phrase").alias("head")).join(after, ["line", "pos"]), "places")
        longer = _numbered(places, least)
        if length > 1:
            within = longer.select(F.explode(F.array("head", "tail")).alias("phrase"), "n")
            levels.append(known.join(within, ["phrase", "n"], "left_anti").select("at", F.lit(length).alias("n_words"), "n"))
        known, length = longer, length + 1
    found = lines.sparkSession.createDataFrame([], "at struct<line: long, pos: int>, n_words int, n long")
    for level in levels:
        found = found.unionByName(level)
    return found.join(lines, found["at.line"] == lines["line"]).select(
        F.array_join(F.slice("words", F.col("at.pos") + 1, F.col("n_words")), " ").alias("phrase"), "n_words", "n")
