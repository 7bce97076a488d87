"""Stream sources, the run-to-end helper and replay-safe upsert sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loomkit.sources.fs import exists, is_dir, list_dirs
from loomkit.sources.tables import table_path


def stream_files(spark: SparkSession, source_dir: str, schema, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of a folder as a stream, oldest first; ``glob`` filters file names."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


# Files per micro-batch: a large backlog is worked through in bounded batches.
MAX_FILES_PER_TRIGGER = 1000


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """The ``<name>.parquet`` table of a data folder read as a stream.

    A table stored as one file is picked out of the folder by name; a table
    stored as a folder of part files is streamed from that folder.
    """
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    if is_dir(spark, path):
        return stream_files(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    return stream_files(spark, base_dir, schema, glob=f"{name}.parquet",
                        max_files_per_trigger=max_files_per_trigger)


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb(spark: SparkSession) -> None:
    """Keep new streaming state in RocksDB (on disk) unless a store was chosen explicitly.

    Running counts hold one row per distinct key and never expire, so state must
    be able to outgrow executor memory.  A restarted query keeps the store its
    checkpoint was created with.
    """
    if spark.conf.get(STATE_STORE_KEY, DEFAULT_STATE_STORE) == DEFAULT_STATE_STORE:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None,
                  spark: SparkSession | None = None) -> None:
    """Process everything available now, then stop; progress lives in ``checkpoint``."""
    if spark is not None:
        prefer_rocksdb(spark)
    if name:
        writer = writer.queryName(name)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


class LatestValues:
    """A table of the latest value per key, fed by streaming micro-batches.

    Every micro-batch is written to its own ``batch_id=<n>`` partition with
    dynamic partition overwrite, so a replayed batch replaces its earlier copy
    instead of adding to it.  Reading keeps, per key, the row of the highest
    batch id.

    With ``compact_every`` a snapshot of the latest values is written every that
    many batches under ``_snapshots/<batch id>`` (a folder partition discovery
    ignores); reads then combine the newest complete snapshot with the later
    batch partitions only, instead of the whole update log.
    """

    def __init__(self, path: str, keys: Sequence[str], values: Sequence[str], schema=None,
                 compact_every: int | None = None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.values = list(values)
        self.schema = schema  # of keys and values, for reads before any batch was written
        self.compact_every = compact_every

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        (batch.select(*self.keys, *self.values, F.lit(batch_id).cast("long").alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.path))
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch.sparkSession, batch_id)

    def log(self, spark: SparkSession) -> DataFrame:
        """Every update written so far, with its batch id."""
        if exists(spark, self.path) or self.schema is None:
            return spark.read.parquet(self.path)
        empty = spark.createDataFrame([], self.schema)
        return empty.select(*self.keys, *self.values, F.lit(None).cast("long").alias("batch_id"))

    def _snapshot(self, spark: SparkSession) -> int | None:
        done = [int(name) for name in list_dirs(spark, f"{self.path}/_snapshots")
                if name.isdigit() and exists(spark, f"{self.path}/_snapshots/{name}/_SUCCESS")]
        return max(done, default=None)

    def _latest(self, updates: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*self.values), "batch_id").alias("_v")
        return updates.groupBy(*self.keys).agg(latest).select(
            *self.keys, *[F.col(f"_v.{v}").alias(v) for v in self.values])

    def _updates(self, spark: SparkSession) -> DataFrame:
        """The newest complete snapshot (as one batch) plus the batches after it."""
        updates = self.log(spark)
        upto = self._snapshot(spark)
        if upto is None:
            return updates
        snap = spark.read.parquet(f"{self.path}/_snapshots/{upto:d}").withColumn(
            "batch_id", F.lit(upto).cast("long"))
        return snap.unionByName(updates.where(F.col("batch_id") > F.lit(upto)))

    def read(self, spark: SparkSession) -> DataFrame:
        return self._latest(self._updates(spark))

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Write the latest values of batches up to ``upto`` as a snapshot."""
        state = self._latest(self._updates(spark).where(F.col("batch_id") <= F.lit(upto)))
        state.write.mode("overwrite").parquet(f"{self.path}/_snapshots/{upto:d}")

    def read_last_batch(self, spark: SparkSession) -> DataFrame:
        """Rows of the most recent batch only (for sinks that rewrite a whole result)."""
        updates = self.log(spark)
        last = updates.agg(F.max("batch_id")).first()[0]
        return updates.where(F.col("batch_id") == F.lit(last)).drop("batch_id")
