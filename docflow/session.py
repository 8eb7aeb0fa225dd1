"""Spark session helpers and the shared work folder.

Jobs that write files (exports, ledgers, Bronze/Silver/Gold tables, stream
checkpoints) put them under the folder the cluster names in ``spark.checkpoint.dir``.
Each run takes a fresh sub-folder, so two runs never share files.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_RUN_ROOT = "docflow-runs"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "docflow") -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: ``spark.checkpoint.dir``.

    When the setting is missing and Spark runs in local mode (tests, a laptop), a
    fresh temporary folder is created and registered as the checkpoint folder. On a
    cluster a missing setting is an error, because a machine-local folder is not
    visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for docflow jobs")
    root = tempfile.mkdtemp(prefix="docflow-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def _local_path(uri: str) -> str:
    return uri[len("file:"):] if uri.startswith("file:") else uri


def new_run_dir(spark: SparkSession, name: str) -> str:
    """Create and return a fresh folder for one run of job ``name``."""
    root = work_root(spark).rstrip("/")
    path = f"{root}/{_RUN_ROOT}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(_local_path(path), exist_ok=True)
    return path
