"""A training corpus from raw documents: known languages, no near copies, no benchmark text, no personal data.

Each stage is a function of (spark, docs, base_dir) on rows with the columns of the
``documents`` table.  ``run`` stores what a stage returns and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm import bpe, contamination, language, personal_data, similarity
from loomkit.session import work_dir
from loomkit.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents whose language cannot be told: no text, no letters, or letters of no known language."""
    found = language.identify(docs, language.train_profiles(docs), name="_language")
    return found.where((F.col("_language.lang_pred") != language.UNDETERMINED) & (F.col("_language.score") > 0)).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of every class of exact and near copies."""
    first = similarity.near_duplicates(docs).where("first").select(
        F.col("id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    kept = keyed.join(first, keyed["doc_id"].eqNullSafe(first["_id"]) & (keyed["_text"] == first["_key"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "_text"]).select(*docs.columns)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more stands in the benchmark."""
    index = contamination.build_index(docs, work_dir(spark, "positions"))
    found = contamination.contamination(index, read_table(spark, base_dir, "benchmark"))
    dirty = found.where("contaminated").select(F.col("id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    same = docs["doc_id"].eqNullSafe(dirty["_id"]) & (F.xxhash64(docs["text"]) == dirty["_key"])
    return docs.join(dirty, same, "left_anti")


def no_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replaces personal data by its kind; ``n_chars`` follows the new text."""
    found = personal_data.find_personal_data(docs).where(F.size("spans") > 0).select(
        F.col("id").alias("_id"), F.col("text_key").alias("_key"), F.col("spans").alias("_spans"))
    found = found.dropDuplicates(["_id", "_key"])
    same = docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_key"])
    joined = docs.join(found, same, "left")
    clean = F.when(F.col("_spans").isNotNull(), personal_data.redact(F.col("text"), F.col("_spans"))).otherwise(F.col("text"))
    return joined.withColumn("text", clean).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document; decoding them must give the text back, or the job fails."""
    return docs.select("doc_id", "lang", "source", bpe.encode(spark, F.col("text"), verify=True)["ids"].alias("tokens"))


STAGES = [("language", known_language), ("near copies", one_of_each), ("benchmark", no_benchmark_text),
          ("personal data", no_personal_data), ("tokens", tokens)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
