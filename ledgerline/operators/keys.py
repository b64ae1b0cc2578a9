"""Gap-free surrogate keys in a global order, without a single-partition window."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def assign_keys(df: DataFrame, order_by: Sequence[Column], name: str = "id",
                start: int = 1, step: int = 1) -> DataFrame:
    """Number rows ``start, start+step, ...`` in ``order_by`` order (which should be unique).

    The rows are range-partitioned and sorted by a distributed sort, then
    checkpointed so that every later read sees the same partitions. The
    row count of each partition (one number per partition) gives that
    partition's offset; each row adds its position within the partition.
    """
    checkpoint_dir(df.sparkSession)
    ordered = (df.orderBy(*order_by)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint())
    counts = sorted((r["_pid"], r["n"]) for r in ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = {}, 0
    for pid, n in counts:
        offsets[pid] = running
        running += n
    spark = df.sparkSession
    offs = spark.createDataFrame([(p, o) for p, o in offsets.items()] or [(0, 0)], "_pid int, _off long")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    numbered = ordered.join(F.broadcast(offs), "_pid").withColumn(
        name, (F.lit(start) + (F.col("_off") + local) * F.lit(step)).cast("long"))
    return numbered.select(name, *df.columns)
