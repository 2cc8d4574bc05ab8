"""Spark session settings and shared-storage helpers.

Every job in the library is a lazy DataFrame plan; these helpers only decide how a
session is configured and where jobs that must persist something write it.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every session gets: adaptive execution re-plans joins and partition counts
# from measured shuffle sizes, splits skewed join partitions, and turns a sort-merge
# join into a broadcast join only when the measured side is under the threshold.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Dimension tables whose row count is bounded by the airport itself (terminals,
# lounges, airlines) are broadcast after a cheap bounded count proves the bound.
BROADCAST_ROW_LIMIT = 200_000


def build_session(app_name: str = "concourse", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's settings.

    On a cluster leave ``master`` unset so the launcher decides; size
    ``shuffle_partitions`` so one shuffle partition is 128-256 MB of the largest
    shuffled table (AQE coalesces small ones).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session that has
    none gets a fresh temporary folder of its own; a cluster without the setting is
    an error, because a machine-local folder would not survive a lost executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    local = tempfile.mkdtemp(prefix="concourse-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_id() -> str:
    """A unique, time-ordered id for one run of a job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def job_root(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """The folder that holds all runs of ``job``: ``<out_dir or shared>/<job>``."""
    base = (out_dir or os.path.join(shared_dir(spark), "concourse")).rstrip("/")
    return f"{base}/{job}"


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A new folder for one run of ``job``: ``<out_dir or shared>/<job>/<run id>``."""
    return f"{job_root(spark, job, out_dir)}/{new_run_id()}"


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Past the bound the frame is
    returned unchanged and the planner falls back to a shuffled join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def checkpointed(df: DataFrame, eager: bool = True) -> DataFrame:
    """Cut the lineage of a plan that is reused many times, in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=eager)
