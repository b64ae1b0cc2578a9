"""Delivered text files: raw lines with their numbers, and strict or inferred reads of delimited files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the files in a folder: ``file_name``, ``line_no`` (from 1) and ``line``.

    Lines end at a line feed only, so a carriage return stays part of its line. Large
    files are read in blocks by several tasks; a line's number is its place in
    its block plus the lines of the blocks before.
    """
    place = F.monotonically_increasing_id()
    read = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        place.alias("place"), F.col("value").alias("line"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (read.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
              .select("file_name", "block", (F.coalesce(F.sum("lines").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift")))
    return read.join(blocks, ["file_name", "block"]).select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def read_strict(spark: SparkSession, path: str, schema, sep: str = ";") -> DataFrame:
    """Quoted delimited text with a header and a fixed schema; any malformed row fails the read."""
    return (spark.read.schema(schema).option("header", True).option("sep", sep)
            .option("quote", '"').option("escape", '"').option("mode", "FAILFAST").csv(path))
