"""Session settings the jobs rely on, and where shared state lives.

Everything that must outlive one job (detail tables, marts, logs,
checkpoints) goes under a warehouse root on shared storage. The root is
read from the session: ``spark.ledgerline.warehouse`` if set, else a
``ledgerline`` folder under ``spark.sql.warehouse.dir``. Checkpoints use
``spark.checkpoint.dir`` when the cluster names one.
"""

from __future__ import annotations

import os
from typing import Optional

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.ledgerline.warehouse"
CHECKPOINT_CONF = "spark.checkpoint.dir"
CONFIGURED = "spark.ledgerline.configured"

# Settings every job expects; they are plain Spark SQL settings.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split the tasks of busy accounts also where the next step reuses the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.ansi.enabled": "true",
    # Tasks of a fixed size: more rows give more tasks, not larger ones. Ledger rows compress to some
    # 20 bytes in a shuffle and take over 30 times that in an aggregation, so 8 MB are enough for a task.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.files.maxPartitionBytes": "16m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to a session, once: what the user sets afterwards stays."""
    if spark.conf.get(CONFIGURED, None) is None:
        for key, value in JOB_CONF.items():
            spark.conf.set(key, value)
        spark.conf.set(CONFIGURED, "true")
    return spark


def local_session(app: str = "ledgerline", cores: int = 8, shuffle_partitions: int = 8,
                  extra: Optional[dict] = None) -> SparkSession:
    """A local session for development and tests, without the web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def warehouse_root(spark: SparkSession) -> str:
    """Shared root folder of all tables this library writes."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base.rstrip("/"), "ledgerline")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the warehouse only if none is named."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get(CHECKPOINT_CONF, None)
    target = named or os.path.join(warehouse_root(spark), "_checkpoints")
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target
