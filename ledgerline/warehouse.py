"""The warehouse: Parquet tables in three layers on shared storage.

``ds`` holds detail tables, ``dm`` the marts and summaries, ``logs`` the
append-only audit tables, ``quarantine`` the rejected input rows.

Every write of a table makes a new version, in a folder of its own. A small
numbered file names the folders that hold the table now, so a table changes
all at once, when that file appears: a write that stops halfway changes
nothing, and a result that was read before stays readable. Replacing slices
(sets of partition values) writes only these and keeps the folders of the others.

A table has one writer at a time and any number of readers. Folders that no
longer belong to a table are listed by ``replaced_folders``.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import os
import re
import uuid
from typing import Iterable, Optional, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .session import warehouse_root

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("action_datetime", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("log_type", T.StringType()),
])

IO_LOG_SCHEMA = T.StructType([
    T.StructField("action_datetime", T.TimestampNTZType()),
    T.StructField("process", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("log_type", T.StringType()),
    T.StructField("message", T.StringType()),
])


class Warehouse:
    """Tables of one warehouse root, with slice-level replace and audit logs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def default(cls, spark: SparkSession) -> "Warehouse":
        return cls(spark, warehouse_root(spark))

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str, job: str = "") -> "Warehouse":
        """A warehouse of its own for the data set in ``source_dir``, or for one job on it.

        Jobs that keep tables of the same name can then run side by side.
        """
        path = source_dir.rstrip("/")
        base = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(path) or "data")
        digest = hashlib.sha1(path.encode()).hexdigest()[:8]
        return cls(spark, os.path.join(warehouse_root(spark), f"{base}-{digest}", job))

    # ------------------------------------------------------------------ paths
    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _fs(self, path: str):
        jpath = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark._jsc.hadoopConfiguration()), jpath

    def exists(self, layer: str, name: str) -> bool:
        fs, jpath = self._fs(self.path(layer, name))
        return fs.exists(jpath)

    # --------------------------------------------------------------- versions
    def _current_file(self, layer: str, name: str) -> Optional[str]:
        """The newest of the numbered files that say what the table holds."""
        fs, jpath = self._fs(f"{self.path(layer, name)}/_current")
        if not fs.exists(jpath):
            return None
        return max((f.getPath().toString() for f in fs.listStatus(jpath) if f.getPath().getName().endswith(".json")),
                   default=None)

    def _current(self, layer: str, name: str) -> Optional[dict]:
        """The table's schema and folders, or None if it has only ever been appended to."""
        newest = self._current_file(layer, name)
        if newest is None:
            return None
        fs, jpath = self._fs(newest)
        stream = fs.open(jpath)
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _publish(self, layer: str, name: str, schema: T.StructType, partition_by: Sequence[str], folders: list) -> None:
        """Make the folders the table's contents, in one step."""
        newest = self._current_file(layer, name)
        number = int(os.path.basename(newest).split(".")[0]) + 1 if newest else 1
        target = f"{self.path(layer, name)}/_current/{number:010d}.json"
        fs, written = self._fs(f"{target}.{uuid.uuid4().hex}")
        stream = fs.create(written, False)
        stream.write(json.dumps(
            {"schema": schema.jsonValue(), "partition_by": list(partition_by), "folders": folders}).encode())
        stream.close()
        goal = self._fs(target)[1]
        if fs.exists(goal) or not fs.rename(written, goal):
            raise OSError(f"another writer has changed {layer}/{name}")

    def _write_version(self, layer: str, name: str, df: DataFrame, partition_by: Sequence[str],
                       cluster_by: Sequence[str]) -> tuple:
        """Write the rows to a new folder; returns its name and the schema as stored, slice columns last."""
        ordered = df.select(*[c for c in df.columns if c not in partition_by], *partition_by)
        folder = f"version=v{uuid.uuid4().hex}"
        writer = (self._clustered(ordered, partition_by, cluster_by) if partition_by else ordered).write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path(layer, name)}/{folder}")
        return folder, ordered.schema

    def _read_folders(self, layer: str, name: str, schema: T.StructType, folders: list) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        base = self.path(layer, name)
        return (self.spark.read.schema(schema).option("basePath", base)
                .parquet(*[f"{base}/{f}" for f in folders]).select(*schema.names))

    def _slices(self, layer: str, name: str, folder: str, depth: int) -> list:
        """The slice folders of a version, as paths under the table."""
        base = f"{self.path(layer, name)}/{folder}"
        fs, pattern = self._fs(base + "/*=*" * depth)
        tails = [f.getPath().toString().split(f"/{folder}/")[-1] for f in fs.globStatus(pattern)]
        return [f"{folder}/{tail}" for tail in tails]

    def replaced_folders(self, layer: str, name: str, before: _dt.datetime) -> list:
        """Version folders that are no part of the table any more and were written before ``before`` (UTC).

        Once no job that started back then still runs, they can be deleted.
        """
        current = self._current(layer, name)
        if current is None:
            return []
        used = {f.split("/")[0] for f in current["folders"]}
        fs, jpath = self._fs(self.path(layer, name))
        limit = before.replace(tzinfo=_dt.timezone.utc).timestamp() * 1000
        return sorted(f.getPath().toString() for f in fs.listStatus(jpath)
                      if f.getPath().getName().startswith("version=") and f.getPath().getName() not in used
                      and f.getModificationTime() < limit)

    # ------------------------------------------------------------------ tables
    def read(self, layer: str, name: str) -> DataFrame:
        """The table as it is now; later writes don't change what this DataFrame returns."""
        current = self._current(layer, name)
        if current is None:
            return self.spark.read.parquet(self.path(layer, name))
        return self._read_folders(layer, name, T.StructType.fromJson(current["schema"]), current["folders"])

    @staticmethod
    def _clustered(df: DataFrame, partition_by: Sequence[str], cluster_by: Sequence[str]) -> DataFrame:
        """Range-partition by (slice columns, cluster columns) and sort within tasks.

        A large slice spreads over several tasks and small slices share one,
        so write tasks stay even; files come out sorted, which keeps Parquet
        row-group statistics selective.
        """
        cols = [*partition_by, *[c for c in cluster_by if c not in partition_by]]
        return df.repartitionByRange(*cols).sortWithinPartitions(*cols)

    def overwrite(self, layer: str, name: str, df: DataFrame,
                  partition_by: Sequence[str] = (), cluster_by: Sequence[str] = ()) -> DataFrame:
        """Replace the whole table with ``df``, which may read the table, and return what was stored."""
        folder, schema = self._write_version(layer, name, df, partition_by, cluster_by)
        self._publish(layer, name, schema, partition_by, [folder])
        return self._read_folders(layer, name, schema, [folder])

    def reset(self, layer: str, name: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> None:
        """Create the table empty with ``schema``, or empty it (before a full reload)."""
        ordered = [f for f in schema if f.name not in partition_by] + [schema[c] for c in partition_by]
        self._publish(layer, name, T.StructType(ordered), partition_by, [])

    def append(self, layer: str, name: str, df: DataFrame) -> None:
        """Add rows. A table that is only ever appended to, such as a log, may have several writers."""
        current = self._current(layer, name)
        if current is None:
            df.write.mode("append").parquet(self.path(layer, name))
            return
        schema = T.StructType.fromJson(current["schema"])
        folder, _ = self._write_version(layer, name, df.select(*schema.names), current["partition_by"], ())
        self._publish(layer, name, schema, current["partition_by"], [*current["folders"], folder])

    def replace_slices(self, layer: str, name: str, df: DataFrame, partition_by: Sequence[str],
                       slices: Iterable[tuple], cluster_by: Sequence[str] = ()) -> DataFrame:
        """Replace the given slices (tuples of partition values) with the rows of ``df``.

        ``df`` holds only rows of these slices and may read the table. A slice
        without rows is emptied; other slices stay as they are. Returns the
        stored rows of the slices.
        """
        gone = {tuple(str(v) for v in values) for values in slices}
        folder, schema = self._write_version(layer, name, df, partition_by, cluster_by)
        kept = []
        for old in (self._current(layer, name) or {"folders": []})["folders"]:
            parts = self._slices(layer, name, old, len(partition_by)) if "/" not in old else [old]
            left = [p for p in parts
                    if tuple(unquote(x.split("=", 1)[1]) for x in p.split("/")[1:]) not in gone]
            kept += [old] if len(left) == len(parts) else left
        self._publish(layer, name, schema, partition_by, [*kept, folder])
        return self._read_folders(layer, name, schema, [folder])

    # ------------------------------------------------------------------- logs
    def log_load(self, source: Optional[str], action: str, log_type: str = "INFO",
                 at: Optional[_dt.datetime] = None) -> DataFrame:
        """Append one load-log event; returns it as a one-row DataFrame."""
        at = at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        row = self.spark.createDataFrame([(at, source, action, log_type)], LOAD_LOG_SCHEMA)
        self.append("logs", "load_logs", row)
        return row

    def log_io(self, process: str, source: Optional[str], action: str,
               log_type: str = "INFO", message: Optional[str] = None) -> None:
        at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        row = self.spark.createDataFrame([(at, process, source, action, log_type, message)], IO_LOG_SCHEMA)
        self.append("logs", "io_logs", row)

    def log_io_errors(self, process: str, sources: DataFrame, message: str) -> None:
        """Append an ERROR row for each row of ``sources`` (its first column), all in one write."""
        at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
        self.append("logs", "io_logs", sources.select(
            F.lit(at).cast("timestamp_ntz").alias("action_datetime"), F.lit(process).alias("process"),
            F.col(sources.columns[0]).alias("source"), F.lit("ERROR").alias("action"),
            F.lit("ERROR").alias("log_type"), F.lit(message).alias("message")))

    def quarantine(self, name: str, rejects: DataFrame, mode: str = "overwrite") -> None:
        """Store rejected rows of one input with their reason."""
        if mode == "overwrite":
            self.overwrite("quarantine", name, rejects)
        else:
            self.append("quarantine", name, rejects)
