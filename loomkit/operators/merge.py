"""A count table kept current by merging the counts of successive loads.

Layout under ``path``::

    versions/<n>/   full table after the n-th applied load (Parquet)
    loads/          one row per applied load: (load_id, version)

A load is applied by writing the next version (old counts unioned with the new
ones and re-summed: one shuffle, null keys form their own group) and then
appending its commit row.  The commit row is written last, so a crash leaves an
unreferenced version that the next attempt overwrites; a load whose id is
already committed is skipped, which makes re-delivery harmless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomkit.sources.fs import exists

_LOADS_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType(), False),
    T.StructField("version", T.LongType(), False),
])


class MergedCounts:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], measure: str = "n"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.measure = measure

    def _version_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}"

    def applied(self) -> dict[str, int]:
        """Committed loads and the version each produced (a handful of rows)."""
        loads = f"{self.path}/loads"
        if not exists(self.spark, loads):
            return {}
        rows = self.spark.read.schema(_LOADS_SCHEMA).parquet(loads).collect()
        return {r.load_id: r.version for r in rows}

    def read(self) -> DataFrame | None:
        loads = self.applied()
        if not loads:
            return None
        return self.spark.read.parquet(self._version_path(max(loads.values())))

    def merge(self, load_id: str, counts: DataFrame) -> bool:
        """Merge one load's counts; returns False when the load was already applied."""
        loads = self.applied()
        if load_id in loads:
            return False
        version = max(loads.values(), default=0) + 1
        current = self.read()
        cols = [*self.keys, self.measure]
        merged = counts.select(*cols)
        if current is not None:
            merged = (current.select(*cols).unionByName(merged)
                      .groupBy(*self.keys).agg(F.sum(self.measure).cast("bigint").alias(self.measure)))
        merged.write.mode("overwrite").parquet(self._version_path(version))
        commit = self.spark.createDataFrame([(load_id, version)], _LOADS_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(f"{self.path}/loads")
        return True
