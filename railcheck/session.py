"""Session helpers: a tuned local session and the shared working folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "railcheck",
                  shuffle_partitions: int = 8, driver_memory: str = "8g",
                  **extra_conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution is on so that skewed join keys (a hot grid cell, a
    large group of copies) are split at run time, and small shuffle outputs
    are coalesced.  The web UI is off.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        # Remove checkpoint files of iterative jobs once nothing references them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in extra_conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs use it to cut lineage (``DataFrame.checkpoint``) and, when no output
    folder is given, to hold their written tables.  It must be a shared file
    system on a cluster; the jobs never fall back to a machine-local folder.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
            directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs")
    return directory


def output_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Default output folder for a job, below the shared folder.

    With ``source`` (the input folder), the folder name carries a short
    digest of it, so stateful outputs (stream checkpoints, merged stores) of
    different inputs never mix.  ``railcheck.output.dir`` overrides the base.
    """
    # The configured folder, not the context's own checkpoint subfolder (which
    # carries a per-application id), so a restarted job finds its saved progress.
    configured = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    base = spark.conf.get("railcheck.output.dir", None) or os.path.join(configured, "railcheck-output")
    if source is not None:
        name = f"{name}-{hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]}"
    return os.path.join(base, name)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used between the rounds of iterative jobs so that a lost executor only
    recomputes the last round and the plan does not grow with every round.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
