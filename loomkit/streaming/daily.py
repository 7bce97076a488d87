"""Counts per day whose running state is dropped with age, while late rows still count.

Spark's own watermark bounds the state of an aggregation but throws late rows
away.  Here each micro-batch is added to the counts of the open days, which
the batch before has left.  A day is closed once a row arrived ``bound`` days or more
after its end: its counts move from the running state to the written counts, and
whatever comes later for it is written as an addition.

Layout: ``<path>/batch=<n>/open=true`` is the running state after batch n,
``open=false`` what batch n added to the written counts, and
``<path>/newest/batch=<n>`` the latest arrival so far.  A replayed batch starts from the state
before it and overwrites its own folders, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.sources.fs import exists, list_dirs

_SCHEMA = "day date, word string, n long, open boolean"


class BoundedDailyCounts:
    def __init__(self, path: str, bound: int = 2):
        self.path = path.rstrip("/")
        self.bound = bound

    def _batches(self, spark: SparkSession) -> list[int]:
        names = [name.removeprefix("batch=") for name in list_dirs(spark, self.path)]
        return sorted(int(n) for n in names if n.isdigit() and exists(spark, f"{self.path}/batch={n}/_SUCCESS"))

    def _counts(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.schema(_SCHEMA).parquet(f"{self.path}/batch={batch_id}")

    def apply(self, tokens: DataFrame, batch_id: int) -> None:
        """Adds one micro-batch of (day, arrived_at, word); a null word only moves time on."""
        spark = tokens.sparkSession
        before = max((n for n in self._batches(spark) if n < batch_id), default=None)
        newest = tokens.agg(F.max("arrived_at").alias("newest"))
        counts = tokens.where("word is not null").groupBy("day", "word").agg(F.count("*").alias("n"))
        if before is not None:
            newest = newest.unionByName(spark.read.parquet(f"{self.path}/newest/batch={before}")).agg(F.max("newest").alias("newest"))
            counts = counts.unionByName(self.state(spark, before)).groupBy("day", "word").agg(F.sum("n").alias("n"))
        newest.write.mode("overwrite").parquet(f"{self.path}/newest/batch={batch_id}")
        latest = spark.read.parquet(f"{self.path}/newest/batch={batch_id}").agg(F.unix_seconds(F.max("newest"))).first()[0]
        # A day ends 86,400 seconds after it began; rows without a day have nothing to wait for.
        closes = (F.unix_date("day").cast("long") + 1 + self.bound) * 86400
        still_open = F.coalesce(closes > F.lit(latest), F.lit(False))
        counts.withColumn("open", still_open).write.mode("overwrite").partitionBy("open").parquet(f"{self.path}/batch={batch_id}")

    def state(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """(day, word, n): the running state that a batch has left."""
        return self._counts(spark, batch_id).where("open").drop("open")

    def read(self, spark: SparkSession) -> DataFrame:
        """(day, word, n): the written counts and the latest running state together."""
        batches = self._batches(spark)
        if not batches:
            return spark.createDataFrame([], _SCHEMA).drop("open")
        written = spark.read.schema(f"{_SCHEMA}, batch long").option("basePath", self.path).parquet(
            *(f"{self.path}/batch={n}" for n in batches)).where("not open")
        both = written.select("day", "word", "n").unionByName(self.state(spark, batches[-1]))
        return both.groupBy("day", "word").agg(F.sum("n").alias("n"))
