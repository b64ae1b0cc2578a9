"""Intermediate tables in the folder that all machines share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import checkpoint_dir


#: Rows that Spark hands to Python at a time; texts are long, and each worker holds a few batches.
BATCH_ROWS = 1000


def prepare(spark: SparkSession) -> None:
    """Session settings that the corpus jobs need: a checkpoint folder and small Arrow batches."""
    checkpoint_dir(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path under the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows as Parquet to a new shared path and read them back: lineage ends there."""
    path = shared_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
