"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every quiver job benefits from.  AQE re-plans joins and coalesces
# shuffle partitions at run time; its skew-join split is a second line of
# defence behind the explicit hot-key handling in the operators.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(app_name: str = "quiver", cores: int | str = "*",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session with quiver's recommended settings."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_dir_of(spark):
        set_checkpoint_dir(spark, checkpoint_dir)
    return spark


def checkpoint_dir_of(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def set_checkpoint_dir(spark: SparkSession, path: str) -> None:
    """Point both the SQL setting and the context at ``path``.  A session
    launched with the setting keeps it."""
    if spark.conf.get("spark.checkpoint.dir", None) is None:
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job's output.

    Jobs that must write (exports, merges, stream checkpoints) put their files
    here, so on a cluster they land on shared storage, never on a machine-local
    temporary disk.  Raises if the session names no checkpoint folder.
    """
    root = checkpoint_dir_of(spark)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running "
                           "jobs that write output")
    return f"{root.rstrip('/')}/quiver-{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, eager: bool = True):
    """Checkpoint ``df`` to the shared checkpoint folder (reliable, survives
    executor loss), cutting its lineage for iterative jobs."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        root = checkpoint_dir_of(spark)
        if not root:
            raise RuntimeError("set spark.checkpoint.dir before iterative jobs")
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=eager)


def spread(df):
    """Round-robin ``df`` over the cluster's cores when it arrives in fewer
    partitions (one small file, one row group), so expensive per-row work
    is not left to a single task.  Larger inputs pass through untouched."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
