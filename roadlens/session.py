"""Spark session settings and shared working folders.

Every job in this package is a lazy DataFrame plan; the only session-level
state it relies on is the checkpoint folder, used to cut long lineages and to
hold intermediate tables and streaming progress.  On a cluster that folder must
be a shared filesystem named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "roadlens",
    driver_memory: str = "8g",
) -> SparkSession:
    """Session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces small shuffle partitions at run time and
    splits skewed join partitions (one busy camera can hold a large share of
    all rows).  The web UI stays off.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` (or a folder already set on the context).
    When neither is set and Spark runs in local mode, a folder is created on
    the local disk, which is the only disk there is; on a cluster the setting
    is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="roadlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh path under the checkpoint root for one job's tables.

    Spark's writers create it, so it may lie on any filesystem Spark reaches.
    """
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/roadlens-work/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` to a fresh table under the checkpoint root and read it back.

    Cuts lineage like ``checkpoint()`` but starts the next step from a plain
    file scan, so facts the optimizer inferred about earlier steps do not
    pile up across many rounds of an iterative job.
    """
    path = work_dir(df.sparkSession, name)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
