"""Spark session helpers and the locations jobs write to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.riskframe.outputDir"


def build_session(master: str | None = None, app_name: str = "riskframe",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured for these jobs: AQE on, UTC, Arrow on, no web UI.

    On a cluster, leave ``master`` unset and let ``spark-submit`` decide.
    ``shuffle_partitions`` should be sized so that one shuffle partition holds
    roughly 128-256 MB; AQE coalesces small ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their stored tables.

    ``spark.riskframe.outputDir`` when set, otherwise the session's warehouse
    folder, which on a cluster is shared storage.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session has none, one is set below the output folder so that
    ``DataFrame.checkpoint`` and streaming checkpoints land on shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = configured or f"{output_root(spark)}/_checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    """Location of a stored table written by these jobs."""
    return f"{output_root(spark)}/{name}"


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job (models, search results, scratch).

    Each call gets a new unique suffix, so reruns never collide.
    """
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return it with its lineage cut.

    The rows are cached while the checkpoint is written, so the plan runs
    once rather than once for the count and once for the write; the cache is
    released as soon as the checkpoint exists.
    """
    from pyspark import StorageLevel
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
