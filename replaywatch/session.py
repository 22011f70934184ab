"""Spark session settings and the shared folder for lineage cuts and stream state."""

from __future__ import annotations

import functools
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (dates and hours are UTC),
# adaptive execution for partition coalescing and skewed joins, and no web UI.
# The coalescing floor is lowered so that small shuffles feeding CPU-heavy
# window stages keep several tasks; with large partitions it has no effect.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "replaywatch", conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the settings replaywatch expects.

    The number of shuffle partitions stays as the cluster sets it unless given.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@functools.cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="replaywatch-")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, sinks and written intermediate tables go below it, so
    that they survive the loss of any executor. Where the setting is absent, a
    session on a local master gets a fresh local folder, one per process; on any
    other master the setting is required, because executors and the driver share
    no local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return _local_root()


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
