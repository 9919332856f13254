"""Session helpers shared by every job."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the settings that results depend on: event dates are UTC dates, and of a JSON member named twice the last counts."""
    for name, value in (("spark.sql.session.timeZone", "UTC"), ("spark.sql.variant.allowDuplicateKeys", "true")):
        if spark.conf.get(name, None) != value:
            spark.conf.set(name, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for streaming checkpoints and intermediate tables.

    It is the one named by ``spark.checkpoint.dir``, or else a folder in the warehouse directory:
    both are storage that every node reaches, so their files survive the loss of any executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and return a DataFrame reading it back.

    Used where one intermediate result feeds several branches of a plan, and before overwriting
    files a plan reads. The rows are cached while the checkpoint is written, so they are computed
    once; the returned DataFrame has no lineage to its inputs and survives executor loss.
    """
    checkpoint_root(df.sparkSession)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/snapline/{name}/{uuid.uuid4().hex}"


def builder(app_name: str = "snapline", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings the jobs are tuned for."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.session.timeZone", "UTC")
        # Adaptive execution measures shuffle outputs at run time: it merges small partitions,
        # splits skewed join partitions and turns a join into a broadcast only when the measured
        # side is below the threshold.
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.autoBroadcastJoinThreshold", "64m")
        .config("spark.sql.files.maxPartitionBytes", "128m")
        # Streaming state (per-url de-duplication) grows with the data: keep it in RocksDB.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        # Checkpointed intermediates are removed once nothing refers to them any more.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
    )
