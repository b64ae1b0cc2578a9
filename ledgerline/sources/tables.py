"""Reading delivered tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import configure


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a source folder (``<source_dir>/<name>.parquet``).

    Every job starts here, so this also applies the session settings that jobs depend on, the first time.
    """
    configure(spark)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
