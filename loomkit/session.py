"""Session helpers: building a local session and locating shared work folders.

Jobs that need durable intermediate storage (reliable checkpoints, streaming
checkpoints, incrementally merged tables) put it under the folder the cluster
names in ``spark.checkpoint.dir``.  Only when that setting is missing and the
session runs in local mode do we create a private folder and set it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[8]", app: str = "loomkit",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with AQE on, UTC time and the UI off (for scripts and tests)."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def cluster_config(input_bytes: int, partition_bytes: int = 256 << 20,
                   max_split_bytes: int = 512 << 20) -> dict[str, str]:
    """Settings that keep shuffle partitions near ``partition_bytes`` for an input size.

    The initial shuffle partition count is sized for the whole input (each
    partition then fits an executor core's memory and spills little); AQE
    coalesces it down where a stage moves less data, and splits skewed join
    partitions.  Streaming queries fix their state partition count from the
    value in force when their checkpoint is created.
    """
    partitions = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(max_split_bytes),
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable job state, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        _ensure_context_checkpoint(spark, root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder (HDFS, S3, ...) "
            "that every executor can reach")
    root = tempfile.mkdtemp(prefix="loomkit-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    _ensure_context_checkpoint(spark, root)
    return root


def _ensure_context_checkpoint(spark: SparkSession, root: str) -> None:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/loomkit/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from that copy.

    Used where one intermediate feeds several branches of a plan (it is then
    computed once) and to cut long lineages; unlike a cache it survives the
    loss of executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """Write ``df`` once as Parquet under the checkpoint root and continue from that table.

    Like ``materialize``, but compressed, with columns that can be pruned: for
    large intermediates that several later steps read in part.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
