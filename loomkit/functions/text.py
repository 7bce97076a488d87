"""Tokenizers and line normalizers as built-in column expressions.

Each tokenizer is a distinct mode because they give different answers on the
same line; none of them lets a token or bigram cross a line boundary.

* whitespace tokens – runs of non-whitespace, case and punctuation kept, plus
  one empty token for an empty line or a line indented before its first token.
* word tokens       – runs of ``[a-z0-9_]`` after lower-casing.
* alnum words       – runs of ``[a-z0-9]`` after lower-casing (normalized text).
* guarded bigrams   – alnum words, but a word glued to leading punctuation does
  not pair with the word before it.

Everything stays in the JVM: regular expressions, slices and ``arrays_zip``;
no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, carriage return, vertical tab, form feed.
WHITESPACE = "[ \\t\\n\\r\\x0B\\f]"
NON_WHITESPACE_RUN = "[^ \\t\\n\\r\\x0B\\f]+"
LEADING_EMPTY_TOKEN = "^[ \\t\\n\\r\\x0B\\f]+[^ \\t\\n\\r\\x0B\\f]"
WORD_RUN = "[a-z0-9_]+"
ALNUM_RUN = "[a-z0-9]+"
NON_ALNUM_RUN = "[^a-z0-9]+"
# A guarded match: optional (blank, punctuation) prefix, then an alnum run.
GUARDED_MATCH = "(?:[ \\t\\f][^a-z0-9 \\t\\f]+)?[a-z0-9]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(line: str | Column, keep_empty: bool = True) -> Column:
    """Array of whitespace-delimited tokens of a line.

    With ``keep_empty`` an empty string is prepended when the line is empty or
    starts with white space followed by a token (the behaviour of splitting on
    ``\\s+`` without dropping the leading empty piece).
    """
    line = _col(line)
    tokens = F.regexp_extract_all(line, F.lit(NON_WHITESPACE_RUN), 0)
    if not keep_empty:
        return tokens
    leading = (line == F.lit("")) | line.rlike(LEADING_EMPTY_TOKEN)
    return F.when(leading, F.concat(F.array(F.lit("")), tokens)).otherwise(tokens)


def word_tokens(line: str | Column) -> Column:
    """Array of ``[a-z0-9_]`` runs of the lower-cased line."""
    return F.regexp_extract_all(F.lower(_col(line)), F.lit(WORD_RUN), 0)


def alnum_words(line: str | Column) -> Column:
    """Array of ``[a-z0-9]`` runs of the lower-cased line."""
    return F.regexp_extract_all(F.lower(_col(line)), F.lit(ALNUM_RUN), 0)


def normalize_text(line: str | Column) -> Column:
    """Lower-case, and replace every run outside ``[a-z0-9]`` by one space (no trim)."""
    return F.regexp_replace(F.lower(_col(line)), NON_ALNUM_RUN, " ")


def _safe_len(arr: Column) -> Column:
    return F.greatest(F.size(arr) - 1, F.lit(0))


def _pairs(left: Column, right: Column) -> Column:
    """Array of structs (a, b) of consecutive elements; empty below two elements."""
    n = _safe_len(left)
    return F.arrays_zip(F.slice(left, 1, n).alias("a"), F.slice(right, 2, n).alias("b"))


def explode_adjacent_bigrams(df: DataFrame, line: str = "line", out: str = "bigram",
                             keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per pair of consecutive alnum words of a line, joined by a space."""
    words = df.select(*keep, alnum_words(line).alias("_w"))
    pairs = words.select(*keep, F.explode(_pairs(F.col("_w"), F.col("_w"))).alias("_p"))
    return pairs.select(*keep, F.concat(F.col("_p.a"), F.lit(" "), F.col("_p.b")).alias(out))


def _starts_alnum(c: Column) -> Column:
    first = F.substring(c, 1, 1)
    return first.between("a", "z") | first.between("0", "9")


def explode_guarded_bigrams(df: DataFrame, line: str = "line", out: str = "bigram",
                            keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per guarded bigram of a line.

    The lower-cased line is scanned once for
    ``(?:[ \\t\\f][^a-z0-9 \\t\\f]+)?[a-z0-9]+``; consecutive matches pair
    unless the second one carries the punctuation prefix (does not start with
    ``[a-z0-9]``).  The bigram is the alnum run ending the first match, a
    space, and the second match.  Only first matches that carry a prefix need
    a second, short regular expression.
    """
    found = F.regexp_extract_all(F.lower(F.col(line)), F.lit(GUARDED_MATCH), 0)
    matches = df.select(*keep, found.alias("_m"))
    pairs = matches.select(*keep, F.explode(_pairs(F.col("_m"), F.col("_m"))).alias("_p"))
    a, b = F.col("_p.a"), F.col("_p.b")
    tail = F.when(_starts_alnum(a), a).otherwise(F.regexp_extract(a, "[a-z0-9]+$", 0))
    return pairs.where(_starts_alnum(b)).select(*keep, F.concat(tail, F.lit(" "), b).alias(out))
