"""Reading the load log: audit trails and per-table failure summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.order import ordered
from ..sources.tables import read_source


def audit_trail(logs: DataFrame, level: str = "INFO") -> DataFrame:
    """Events whose log_type equals ``level`` exactly, by time, source and action (NULLs last)."""
    return ordered(logs.where(F.col("log_type") == F.lit(level)), ["action_datetime", "source", "action"])


def failure_summary(logs: DataFrame) -> DataFrame:
    """Per table: FINISH rows, ERROR rows and the time of the latest ERROR."""
    is_error = F.col("action") == F.lit("ERROR")
    return (logs.where(F.col("source").isNotNull() & (F.col("source") != F.lit("all")))
            .groupBy("source")
            .agg(F.count_if(F.col("action") == F.lit("FINISH")).alias("finished"),
                 F.count_if(is_error).alias("errors"),
                 F.max(F.when(is_error, F.col("action_datetime"))).alias("last_error")))


def run_audit_trail(spark: SparkSession, source_dir: str, level: str = "INFO") -> DataFrame:
    return audit_trail(read_source(spark, source_dir, "load_logs"), level)


def run_load_failure_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return failure_summary(read_source(spark, source_dir, "load_logs"))
