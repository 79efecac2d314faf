"""Session helpers: a local session for development and the shared work folder.

Jobs that write (text outputs, cell tables, checkpoints) put their files under
the folder named by ``spark.checkpoint.dir``. On a cluster that setting must
name shared storage that every executor can reach; the library never invents
a machine-local folder there. Only a local-mode session without the setting
gets a fresh temporary folder, which is what tests do.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small inputs, with AQE and the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("cellwright")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a temporary one only in local mode."""
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_KEY, None) or spark.conf.get(CHECKPOINT_KEY, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; on a cluster it must name shared storage"
        )
    folder = tempfile.mkdtemp(prefix="cellwright-ckpt-")
    spark.conf.set(CHECKPOINT_KEY, folder)
    sc.setCheckpointDir(folder)
    return folder


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared work folder, for one job's output."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/cellwright/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path for ``path`` when it is a local URI, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
