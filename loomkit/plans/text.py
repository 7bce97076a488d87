"""Word and bigram frequency jobs over the ``text_lines`` corpus.

All counts are ``groupBy().count()`` after an ``explode`` of an array built
from built-in expressions, so the plan is scan -> generate -> partial count ->
one exchange -> final count.  Frequent words never concentrate in one task:
the partial aggregate collapses them inside every map task first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.functions import text as T
from loomkit.operators.phrases import recurring_phrases
from loomkit.operators.ranking import rank_all, top_k
from loomkit.session import materialize
from loomkit.sources.sinks import write_lines
from loomkit.sources.tables import read_table, spread

LINES = "text_lines"


def _lines(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return spread(read_table(spark, base_dir, LINES).select(*(cols or ("line",))))


# ---------------------------------------------------------------- transforms

def count_whitespace_tokens(lines: DataFrame, line: str = "line") -> DataFrame:
    """(word, n) over whitespace tokens, the empty token included."""
    tokens = lines.select(F.explode(T.whitespace_tokens(line)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def count_word_tokens(lines: DataFrame, line: str = "line", by: tuple[str, ...] = ()) -> DataFrame:
    """(by..., word, n) over lower-cased ``[a-z0-9_]`` tokens."""
    tokens = lines.select(*by, F.explode(T.word_tokens(line)).alias("word"))
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def count_guarded_bigrams(lines: DataFrame, line: str = "line") -> DataFrame:
    """(bigram, n) over guarded bigrams."""
    bigrams = T.explode_guarded_bigrams(lines, line)
    return bigrams.groupBy("bigram").agg(F.count(F.lit(1)).alias("n"))


def count_adjacent_bigrams(lines: DataFrame, line: str = "line") -> DataFrame:
    """(bigram, n) over adjacent alnum-word bigrams."""
    bigrams = T.explode_adjacent_bigrams(lines, line)
    return bigrams.groupBy("bigram").agg(F.count(F.lit(1)).alias("n"))


def _desc_then(measure: str, key: str) -> list[Column]:
    return [F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last()]


# ------------------------------------------------------------------- queries

def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every whitespace token, case and punctuation kept, ranked by frequency."""
    counts = count_whitespace_tokens(_lines(spark, base_dir))
    return rank_all(counts, _desc_then("n", "word")).select(
        F.col("rank").cast("bigint"), "word", "n")


def write_word_count_report(ranked: DataFrame, path: str) -> None:
    """Text report, one ``(n,word)`` line per word in rank order."""
    write_lines(ranked, path, F.format_string("(%d,%s)", "n", "word"), order=["rank"])


def top_bigrams(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent guarded bigrams, ties by bigram."""
    counts = count_guarded_bigrams(_lines(spark, base_dir))
    return top_k(counts, k, _desc_then("n", "bigram"))


def write_top_bigrams(result: DataFrame, path: str) -> None:
    """Tab-separated ``bigram TAB n`` lines in rank order."""
    write_lines(result, path, F.concat_ws("\t", "bigram", F.col("n").cast("string")),
                order=["rank"])


def bigram_counts_guarded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full count of guarded bigrams over the corpus."""
    return count_guarded_bigrams(_lines(spark, base_dir))


def bigram_counts_adjacent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full count of adjacent bigrams over the corpus."""
    return count_adjacent_bigrams(_lines(spark, base_dir))


def word_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count of every lower-cased word token over the corpus."""
    return count_word_tokens(_lines(spark, base_dir))


def word_count_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count of every lower-cased word token per source file."""
    return count_word_tokens(_lines(spark, base_dir, "file_name", "line"), by=("file_name",))


def top_words_per_file(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent word tokens of each file, ties by word.

    ``row_number() <= k`` is planned with a per-partition group limit before
    the shuffle, so a very large file sends only k rows per task.
    """
    counts = count_word_tokens(_lines(spark, base_dir, "file_name", "line"), by=("file_name",))
    w = Window.partitionBy("file_name").orderBy(F.col("n").desc(), F.col("word").asc())
    ranked = counts.select("file_name", F.row_number().over(w).cast("int").alias("rank"), "word", "n")
    return ranked.where(F.col("rank") <= k)


def normalized_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line lower-cased with every run outside [a-z0-9] turned into one space."""
    lines = _lines(spark, base_dir, "line_id", "line")
    return lines.select("line_id", T.normalize_text("line").alias("text"))


def whitespace_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every whitespace token of every line with its position in the line."""
    lines = _lines(spark, base_dir, "line_id", "line")
    return lines.select("line_id", F.posexplode(T.whitespace_tokens("line")).alias("pos", "token"))


def non_empty_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of length above zero, nothing trimmed."""
    lines = _lines(spark, base_dir, "line_id", "file_name", "line_no", "line")
    return lines.where(F.length("line") > 0)


def next_word_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each word, its most frequent follower (smallest on a tie) and totals."""
    pairs = count_adjacent_bigrams(_lines(spark, base_dir))
    split = pairs.select(F.substring_index("bigram", " ", 1).alias("word"),
                         F.substring_index("bigram", " ", -1).alias("next_word"), "n")
    best = F.min_by(F.struct("next_word", "n"), F.struct(-F.col("n"), F.col("next_word")))
    agg = split.groupBy("word").agg(best.alias("_b"), F.sum("n").alias("total"))
    return agg.select("word", F.col("_b.next_word").alias("next_word"),
                      F.col("_b.n").alias("n"), F.col("total").cast("bigint"))


def approx_distinct_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct word tokens (2**16 registers, about 0.4% standard error)."""
    tokens = _lines(spark, base_dir).select(F.explode(T.word_tokens("line")).alias("w"))
    return tokens.agg(F.hll_sketch_estimate(F.hll_sketch_agg("w", 16)).cast("double").alias("est_distinct")).na.fill(0.0)


def approx_top_words(spark: SparkSession, base_dir: str, report: float = 0.0015) -> DataFrame:
    """Heavy hitters: words that make up at least ``report`` of all tokens.

    Words are counted per task before the shuffle, so counting every token costs
    no more than a sample would, and the counts carry no error.
    """
    tokens = _lines(spark, base_dir).select(F.explode(T.word_tokens("line")).alias("word"))
    counts = materialize(tokens.groupBy("word").agg(F.count(F.lit(1)).cast("double").alias("est_count")))
    total = counts.agg(F.sum("est_count")).first()[0] or 0.0
    return counts.where(F.col("est_count") >= F.lit(report * total))


def file_keywords(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k words that set each source file apart: frequent in it and found in few other files."""
    lines = _lines(spark, base_dir, "file_name", "line")
    n_all = lines.select("file_name").distinct().count()
    counts = materialize(count_word_tokens(lines, by=("file_name",)))
    spread_of = materialize(counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files")))
    score = F.round(F.col("n") * F.log(F.lit(float(n_all)) / F.col("n_files")), 6)
    scored = counts.join(spread_of, "word").withColumn("score", score)
    best = Window.partitionBy("file_name").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "file_name", "rank", "word", "n", "n_files", "score")


def frequent_phrases(spark: SparkSession, base_dir: str, least: int = 5) -> DataFrame:
    """Word sequences of any length that recur within the corpus lines: set phrases and boilerplate."""
    return recurring_phrases(_lines(spark, base_dir).select(T.alnum_words("line").alias("words")), least)


# ------------------------------------------------- expected results as DuckDB SQL

_WS = "[ \\t\\n\\r\\x0B\\f]"
_NWS = "[^ \\t\\n\\r\\x0B\\f]"

WORD_COUNT_SQL = f"""
WITH toks AS (
  SELECT unnest(regexp_extract_all(line, '{_NWS}+')) AS word FROM text_lines
  UNION ALL
  SELECT '' FROM text_lines WHERE line = '' OR regexp_matches(line, '^{_WS}+{_NWS}')
), c AS (SELECT word, count(*)::BIGINT AS n FROM toks GROUP BY word)
SELECT row_number() OVER (ORDER BY n DESC, word ASC)::BIGINT AS rank, word, n FROM c
"""

_GUARDED = "([ \\t\\f][^a-z0-9 \\t\\f]+)?([a-z0-9]+)"
GUARDED_BIGRAM_COUNTS_SQL = f"""
WITH m AS (
  SELECT regexp_extract_all(lower(line), '{_GUARDED}', 1) AS pre,
         regexp_extract_all(lower(line), '{_GUARDED}', 2) AS run
  FROM text_lines
), p AS (
  SELECT run[i] || ' ' || run[i + 1] AS bigram
  FROM m, LATERAL (SELECT unnest(generate_series(1, len(run) - 1)) AS i)
  WHERE coalesce(pre[i + 1], '') = ''
)
SELECT bigram, count(*)::BIGINT AS n FROM p GROUP BY bigram
"""

TOP_BIGRAMS_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, bigram)::INTEGER AS rank, bigram, n
FROM ({GUARDED_BIGRAM_COUNTS_SQL}) ORDER BY n DESC, bigram LIMIT 10
"""

ADJACENT_BIGRAM_COUNTS_SQL = """
WITH m AS (SELECT regexp_extract_all(lower(line), '[a-z0-9]+') AS w FROM text_lines),
p AS (SELECT w[i] || ' ' || w[i + 1] AS bigram
      FROM m, LATERAL (SELECT unnest(generate_series(1, len(w) - 1)) AS i))
SELECT bigram, count(*)::BIGINT AS n FROM p GROUP BY bigram
"""

WORD_FREQUENCIES_SQL = """
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(lower(line), '[a-z0-9_]+')) AS word FROM text_lines)
GROUP BY word
"""

WORD_COUNT_BY_FILE_SQL = """
SELECT file_name, word, count(*)::BIGINT AS n
FROM (SELECT file_name, unnest(regexp_extract_all(lower(line), '[a-z0-9_]+')) AS word
      FROM text_lines)
GROUP BY file_name, word
"""

TOP_WORDS_PER_FILE_SQL = f"""
SELECT file_name, rank::INTEGER AS rank, word, n FROM (
  SELECT file_name, word, n, row_number() OVER (PARTITION BY file_name ORDER BY n DESC, word) AS rank
  FROM ({WORD_COUNT_BY_FILE_SQL})) WHERE rank <= 5
"""

NORMALIZED_LINES_SQL = """
SELECT line_id, regexp_replace(lower(line), '[^a-z0-9]+', ' ', 'g') AS text FROM text_lines
"""

WHITESPACE_TOKENS_SQL = f"""
WITH t AS (
  SELECT line_id,
         CASE WHEN line = '' OR regexp_matches(line, '^{_WS}+{_NWS}')
              THEN list_concat([''], regexp_extract_all(line, '{_NWS}+'))
              ELSE regexp_extract_all(line, '{_NWS}+') END AS toks
  FROM text_lines
)
SELECT line_id, (i - 1)::INTEGER AS pos, toks[i] AS token
FROM t, LATERAL (SELECT unnest(generate_series(1, len(toks))) AS i)
"""

NON_EMPTY_LINES_SQL = """
SELECT line_id, file_name, line_no, line FROM text_lines WHERE length(line) > 0
"""

NEXT_WORD_TABLE_SQL = f"""
WITH b AS ({ADJACENT_BIGRAM_COUNTS_SQL}),
s AS (SELECT split_part(bigram, ' ', 1) AS word, split_part(bigram, ' ', 2) AS next_word, n FROM b),
r AS (SELECT word, next_word, n,
             sum(n) OVER (PARTITION BY word) AS total,
             row_number() OVER (PARTITION BY word ORDER BY n DESC, next_word) AS rk
      FROM s)
SELECT word, next_word, n, total::BIGINT AS total FROM r WHERE rk = 1
"""

FILE_KEYWORDS_SQL = """
WITH c AS (SELECT file_name, word, count(*)::BIGINT AS n FROM (
             SELECT file_name, unnest(regexp_extract_all(lower(line), '[a-z0-9_]+')) AS word FROM text_lines) GROUP BY ALL),
f AS (SELECT word, count(*)::BIGINT AS n_files FROM c GROUP BY word),
s AS (SELECT *, round(n * ln((SELECT count(DISTINCT file_name) FROM text_lines) / n_files), 6) AS score
      FROM c JOIN f USING (word))
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word))::INTEGER AS rank, word, n,
       n_files, score FROM s QUALIFY rank <= 10
"""
