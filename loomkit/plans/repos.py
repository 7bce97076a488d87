"""Repository listing jobs: per-language counts, most starred repositories and star totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.functions.records import (
    REPO_FIELDS, REPO_LANGUAGE, REPO_NAME, REPO_STARS, is_repo_header, parse_int64, repo_fields,
)
from loomkit.operators.aggregate import group_argmax
from loomkit.operators.ranking import rank_all
from loomkit.sources.sinks import delimited_line, write_lines
from loomkit.sources.tables import read_table

REPOS = "repo_lines"


def parse_repos(lines: DataFrame) -> DataFrame:
    """(name, language, stars) of every line with two or more fields that is not a header."""
    staged = lines.select(repo_fields("line").alias("_f"))
    kept = staged.where((F.size("_f") >= 2) & ~is_repo_header(F.col("_f")))
    return kept.select(
        F.col("_f").getItem(REPO_NAME).alias("name"),
        F.col("_f").getItem(REPO_LANGUAGE).alias("language"),
        parse_int64(F.get(F.col("_f"), REPO_STARS)).alias("stars"))


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, REPOS).select("line")


def repo_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed (name, language, stars) of every listing line that is not a header or too short."""
    return parse_repos(_lines(spark, base_dir))


def language_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repositories per language with the most starred one (smallest name on a tie)."""
    repos = parse_repos(_lines(spark, base_dir))
    agg = group_argmax(repos, ["language"], "name", "stars", count_as="n_repos",
                       label_as="top_repo", score_as="max_stars")
    order = [F.col("n_repos").desc(), F.col("language").asc_nulls_last()]
    return rank_all(agg, order).select("rank", "language", "n_repos", "top_repo", "max_stars")


def write_language_summary(ranked: DataFrame, path: str) -> None:
    """Space-separated ``language n_repos top_repo max_stars`` lines in rank order."""
    write_lines(ranked, path, delimited_line(["language", "n_repos", "top_repo", "max_stars"], " "),
                order=["rank"])


def repo_line_reason():
    """First reason a listing line is unusable (header, short, bad_stars), null if usable."""
    fields = repo_fields("line")
    return (F.when(is_repo_header(fields), "header")
            .when(F.size(fields) < REPO_FIELDS, "short")
            .when(parse_int64(F.get(fields, REPO_STARS)).isNull(), "bad_stars"))


def repo_lines_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable listing lines with their reason."""
    checked = _lines(spark, base_dir).select("line", repo_line_reason().alias("reason"))
    return checked.where(F.col("reason").isNotNull())


def split_repo_lines(lines: DataFrame, good_path: str, quarantine_path: str) -> None:
    """Typed good records to ``good_path``; bad lines with their reason to ``quarantine_path``."""
    staged = lines.select("line", repo_line_reason().alias("reason"))
    parse_repos(staged.where(F.col("reason").isNull())).write.mode("errorifexists").parquet(good_path)
    staged.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine_path)


def top_repos_per_language(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The k most starred distinct repositories of each language.

    ``row_number() <= k`` is planned with a per-partition group limit before the
    shuffle, so a very popular language sends only k rows per task.
    """
    repos = parse_repos(_lines(spark, base_dir).distinct()).where(F.col("stars").isNotNull())
    w = Window.partitionBy("language").orderBy(F.col("stars").desc(), F.col("name").asc())
    ranked = repos.select("language", F.row_number().over(w).alias("rank"), "name", "stars")
    return ranked.where(F.col("rank") <= k).select(
        "language", F.col("rank").cast("int"), "name", "stars")


def language_star_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repositories, starred repositories, total and mean stars per language over distinct lines."""
    repos = parse_repos(_lines(spark, base_dir).distinct())
    agg = repos.groupBy("language").agg(
        F.count(F.lit(1)).alias("n_repos"),
        F.count("stars").alias("n_starred"),
        F.sum("stars").alias("total_stars"))
    return agg.withColumn("mean_stars", F.col("total_stars") / F.col("n_starred"))


# ------------------------------------------------- expected results as DuckDB SQL

_PARSED_SQL = """
SELECT f[1] AS name, f[2] AS language,
       CASE WHEN regexp_full_match(f[13], '-?[0-9]+') THEN TRY_CAST(f[13] AS BIGINT) END AS stars
FROM (SELECT string_split(line, ',') AS f FROM {src})
WHERE len(f) >= 2 AND NOT (f[1] = 'name' AND f[2] = 'language')
"""

REPO_RECORDS_SQL = _PARSED_SQL.format(src="repo_lines")

LANGUAGE_SUMMARY_SQL = f"""
WITH p AS ({REPO_RECORDS_SQL}),
a AS (SELECT language, count(*)::BIGINT AS n_repos, max(stars) AS max_stars FROM p GROUP BY language),
t AS (SELECT p.language, min(p.name) AS top_repo FROM p JOIN a ON p.language = a.language
      AND p.stars = a.max_stars GROUP BY p.language)
SELECT row_number() OVER (ORDER BY n_repos DESC, a.language)::BIGINT AS rank, a.language, n_repos,
       top_repo, max_stars
FROM a LEFT JOIN t ON a.language = t.language
"""

REPO_LINES_VALIDATE_SQL = """
SELECT line, reason FROM (
  SELECT line, CASE WHEN f[1] = 'name' AND f[2] = 'language' THEN 'header'
                    WHEN len(f) < 13 THEN 'short'
                    WHEN NOT regexp_full_match(f[13], '-?[0-9]+') OR TRY_CAST(f[13] AS BIGINT) IS NULL
                      THEN 'bad_stars' END AS reason
  FROM (SELECT line, string_split(line, ',') AS f FROM repo_lines)) WHERE reason IS NOT NULL
"""

_DISTINCT_PARSED_SQL = _PARSED_SQL.format(src="(SELECT DISTINCT line FROM repo_lines)")

TOP_REPOS_PER_LANGUAGE_SQL = f"""
SELECT language, rank::INTEGER AS rank, name, stars FROM (
  SELECT language, name, stars,
         row_number() OVER (PARTITION BY language ORDER BY stars DESC, name) AS rank
  FROM ({_DISTINCT_PARSED_SQL}) WHERE stars IS NOT NULL) WHERE rank <= 3
"""

LANGUAGE_STAR_TOTALS_SQL = f"""
SELECT language, count(*)::BIGINT AS n_repos, count(stars)::BIGINT AS n_starred,
       sum(stars)::BIGINT AS total_stars, sum(stars) / count(stars) AS mean_stars
FROM ({_DISTINCT_PARSED_SQL}) GROUP BY language
"""
