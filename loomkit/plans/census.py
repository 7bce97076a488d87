"""Census tract rankings and profiles (land area, population, housing, water)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators.geo import totals_in_reach
from loomkit.operators.ranking import top_k
from loomkit.sources.sinks import delimited_line, write_lines
from loomkit.sources.tables import read_table

TRACTS = "census_tracts"


def _tracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TRACTS)


def land_totals(tracts: DataFrame) -> DataFrame:
    """(usps, total_aland, n_rows): 64-bit land sum and row count per state, repeats included."""
    return tracts.groupBy("usps").agg(F.sum("aland").cast("bigint").alias("total_aland"),
                                      F.count(F.lit(1)).alias("n_rows"))


def top_states_by_land(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k states with the largest summed land area, null totals last, ties by state."""
    totals = land_totals(_tracts(spark, base_dir)).select("usps", "total_aland")
    return top_k(totals, k, [F.col("total_aland").desc_nulls_last(), F.col("usps").asc_nulls_last()])


def write_top_states(result: DataFrame, path: str) -> None:
    """Tab-separated ``usps TAB total_aland`` lines in rank order."""
    write_lines(result, path, delimited_line(["usps", "total_aland"], "\t"), order=["rank"])


def state_land_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land total and row count of every state."""
    return land_totals(_tracts(spark, base_dir))


def state_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-state profile of the distinct tracts: tracts, population, housing, land, water, land share."""
    tracts = _tracts(spark, base_dir).distinct()
    agg = tracts.groupBy("usps").agg(
        F.count_distinct("geoid").alias("n_tracts"),
        F.sum("pop10").alias("pop"),
        F.sum("hu10").cast("bigint").alias("housing"),
        F.sum("aland").cast("bigint").alias("land"),
        F.sum("awater").alias("water"))
    denom = F.col("land") + F.col("water")
    share = F.when(denom != 0, F.col("land") / denom)
    return agg.withColumn("land_share", share)


def usable_tract():
    """True when a tract has both its land area and its population."""
    return F.col("aland").isNotNull() & F.col("pop10").isNotNull()


def tracts_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tracts with usable land and population, one per geoid."""
    return _tracts(spark, base_dir).distinct().where(usable_tract())


def population_in_reach(spark: SparkSession, base_dir: str, km: float = 100.0) -> DataFrame:
    """Tracts and people within ``km`` of every tract, itself included; copies of a tract count once."""
    tracts = _tracts(spark, base_dir).select("geoid", "intptlat", "intptlong", "pop10").dropDuplicates(["geoid"])
    found = totals_in_reach(tracts, "intptlat", "intptlong", "pop10", km)
    return found.select("geoid", F.col("n_near").alias("n_tracts"), F.col("near").alias("pop"))


def split_tracts(tracts: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Deduplicated tracts: usable rows to ``clean_path``, the rest to ``quarantine_path``."""
    unique = tracts.distinct().withColumn("_ok", usable_tract())
    unique.where("_ok").drop("_ok").write.mode("errorifexists").parquet(clean_path)
    unique.where(~F.col("_ok")).drop("_ok").write.mode("errorifexists").parquet(quarantine_path)


# ------------------------------------------------- expected results as DuckDB SQL

STATE_LAND_TOTALS_SQL = """
SELECT usps, sum(aland)::BIGINT AS total_aland, count(*)::BIGINT AS n_rows FROM census_tracts GROUP BY usps
"""

TOP_STATES_BY_LAND_SQL = """
WITH t AS (SELECT usps, sum(aland)::BIGINT AS total_aland FROM census_tracts GROUP BY usps)
SELECT row_number() OVER (ORDER BY total_aland DESC NULLS LAST, usps ASC NULLS LAST)::INTEGER AS rank,
       usps, total_aland
FROM t ORDER BY total_aland DESC NULLS LAST, usps ASC NULLS LAST LIMIT 10
"""

STATE_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM census_tracts),
a AS (SELECT usps, count(DISTINCT geoid)::BIGINT AS n_tracts, sum(pop10)::DOUBLE AS pop,
             sum(hu10)::BIGINT AS housing, sum(aland)::BIGINT AS land, sum(awater)::DOUBLE AS water
      FROM d GROUP BY usps)
SELECT *, CASE WHEN land + water <> 0 THEN land / (land + water) END AS land_share FROM a
"""

TRACTS_CLEAN_SQL = """
SELECT DISTINCT * FROM census_tracts WHERE aland IS NOT NULL AND pop10 IS NOT NULL
"""

POPULATION_IN_REACH_SQL = """
WITH t AS (SELECT geoid, any_value(radians(intptlat::DOUBLE)) AS lat, any_value(radians(intptlong::DOUBLE)) AS lon,
                  any_value(pop10) AS pop FROM census_tracts
           WHERE intptlat BETWEEN -90 AND 90 AND intptlong BETWEEN -180 AND 180 GROUP BY geoid)
SELECT a.geoid, count(*)::BIGINT AS n_tracts, sum(b.pop) AS pop
FROM t a JOIN t b ON 2 * 6371 * asin(least(1, sqrt(
  sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 100
GROUP BY a.geoid
"""
