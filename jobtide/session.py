"""Spark session settings and shared storage locations.

All time handling in the library assumes the session time zone is UTC: the
boards publish naive UTC times and every day or week bucket is a UTC bucket.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import Observation, SparkSession

# Settings every job relies on. Adaptive execution coalesces small shuffles
# and splits skewed partitions at run time, so shuffle partition counts are
# not hard-coded per job. Python tasks get their rows in batches of limited
# size, as a fixed number of listing pages or documents may be of any size.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def get_session(app_name: str = "jobtide", master: str | None = None,
                extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change on a live session
            pass
    return spark


def limit_split_size(spark: SparkSession, most: str = "32m") -> None:
    """Let a task read at most this much of a file; a lower limit of the session stays.

    Sightings repeat so much that they take some twenty times their stored size in memory,
    and finding the latest of each posting sorts all that a task has read.
    """
    in_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if in_bytes(spark.conf.get("spark.sql.files.maxPartitionBytes")) > in_bytes(most):
        spark.conf.set("spark.sql.files.maxPartitionBytes", most)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Where neither is set, a session on one machine gets a fresh local folder;
    on a cluster that is an error, as executors could not share such a folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="jobtide-ckpt-")
    sc.setCheckpointDir(configured)
    # Spark appends a unique sub-folder; use the folder it reports.
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def metrics(observation: Observation) -> dict:
    """The metrics of a finished write; a write whose plan was empty has none."""
    try:
        return observation.get
    except Py4JJavaError as error:  # Spark finds no row of metrics to convert
        if "java.lang.AssertionError" in str(error):
            return {}
        raise
