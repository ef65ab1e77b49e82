"""SparkSession construction and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "turnout",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution on and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as parquet under the shared checkpoint folder and read it back.

    Cuts the lineage as a checkpoint does, but the stored copy keeps
    parquet's column pruning and filter pushdown, so each later branch reads
    only the columns and row groups it needs.  Without a checkpoint folder
    the table is persisted instead.
    """
    root = checkpoint_dir(df.sparkSession)
    if not root:
        return materialize(df)
    path = f"{root.rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder below the shared checkpoint folder."""
    root = checkpoint_dir(spark)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Return the configured checkpoint folder, setting ``fallback`` only when none is set."""
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small intermediate table once and cut its lineage.

    With a checkpoint folder configured the table is checkpointed there, so a
    lost executor does not force the upstream stages to rerun; without one it
    is persisted, which Spark recomputes from lineage after a loss.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    persisted = df.persist(StorageLevel.MEMORY_AND_DISK)
    persisted.count()
    return persisted


def spread_groups(df: DataFrame, *cols: str) -> DataFrame:
    """Hash rows on ``cols`` into the configured number of shuffle partitions.

    For a CPU-heavy grouped pandas step whose input is small in bytes:
    adaptive execution would otherwise merge the small shuffle partitions
    into one task and fit every group in series.  An explicit partition
    count is kept as it is, and grouping on the same columns reuses this
    partitioning without another shuffle.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *cols)
