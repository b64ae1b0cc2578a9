"""Posting deliveries as a stream.

Deliveries land as Parquet files in a folder; the file source picks up
new files, and each micro-batch is applied with ``foreachBatch``:

* the batch's deliveries are consolidated (sum per key within a
  delivery, the greatest load_id winning) and upserted into the detail
  posting table by replacing only the day slices they touch; a key keeps
  the amounts of its greatest load_id, in whatever order loads land;
* for the turnover stream, the touched days of the mart are then
  recomputed from the detail table and replaced (emptied days cleared),
  so late and corrected rows re-open their days however old.

Each batch's writes are slice overwrites, so a batch that is replayed
after a failure (Spark's checkpoint replays at most the last batch)
gives the same tables: no delivery is applied twice or skipped.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import calendar_months
from ..plans.load import DetailTables, apply_deliveries as _apply
from ..plans.marts import TURNOVER_COLUMNS, account_turnover, narrow_amounts, replace_reports, trial_balance
from ..specs import POSTING, REPORT_COLUMNS, TURNOVER_MART
from ..warehouse import Warehouse

RAW_POSTING_SCHEMA = ("row_number bigint, load_id bigint, received_at timestamp, oper_date date, "
                      "credit_account_rk bigint, debet_account_rk bigint, "
                      "credit_amount decimal(18,2), debet_amount decimal(18,2)")


def delivery_stream(spark: SparkSession, landing: str, glob: Optional[str] = None,
                    files_per_batch: Optional[int] = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_POSTING_SCHEMA).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _log_loads(wh: Warehouse, batch: DataFrame) -> None:
    """One FINISH row with the load_id of each delivery not logged before, appended in one write."""
    loads = batch.select("load_id").distinct()
    if wh.exists("logs", "load_logs"):
        loads = loads.join(wh.read("logs", "load_logs"), "load_id", "left_anti")
    wh.append("logs", "load_logs", loads.select(
        F.current_timestamp().cast("timestamp_ntz").alias("action_datetime"), F.lit(POSTING.name).alias("source"),
        F.lit("FINISH").alias("action"), F.lit("INFO").alias("log_type"), "load_id"))


def posting_load_stream(spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str,
                        glob: Optional[str] = None, files_per_batch: Optional[int] = None):
    """Start the streaming posting load; returns the StreamingQuery (trigger: available now)."""
    def each(batch: DataFrame, batch_id: int) -> None:
        _apply(wh, batch, quarantine="ft_posting_f_stream", in_load_order=True)
        _log_loads(wh, batch)

    return (delivery_stream(spark, landing, glob, files_per_batch).writeStream
            .foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def turnover_stream(spark: SparkSession, landing: str, wh: Warehouse, detail: DetailTables,
                    checkpoint: str, glob: Optional[str] = None, files_per_batch: Optional[int] = None):
    """Keep the turnover mart current: each batch replaces the day slices it touches."""
    accounts, rates = detail.accounts, detail.rates

    def each(batch: DataFrame, batch_id: int) -> None:
        days = _apply(wh, batch, quarantine="ft_posting_f_stream", in_load_order=True)
        if not days:
            return
        postings = wh.read("ds", POSTING.name).where(F.col("oper_date").isin(*days)).select(*POSTING.columns)
        rows = account_turnover(postings, accounts, rates)
        stored = replace_turnover_days_list(wh, rows, days)
        stored.count()

    return (delivery_stream(spark, landing, glob, files_per_batch).writeStream
            .foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def report_refresh_stream(spark: SparkSession, landing: str, wh: Warehouse, detail: DetailTables,
                          checkpoint: str, glob: Optional[str] = None, files_per_batch: Optional[int] = None):
    """Keep the turnover mart and the monthly Form 101 current as deliveries stream in.

    Each batch replaces the day slices it touches, then recomputes the
    report of every calendar month those days fall in from the stored mart
    and replaces those report slices. Accounts, chart, balances and rates
    are read as static tables.
    """
    accounts, rates = detail.accounts, detail.rates

    def each(batch: DataFrame, batch_id: int) -> None:
        days = _apply(wh, batch, quarantine="ft_posting_f_stream", in_load_order=True)
        if not days:
            return
        postings = wh.read("ds", POSTING.name).where(F.col("oper_date").isin(*days)).select(*POSTING.columns)
        replace_turnover_days_list(wh, account_turnover(postings, accounts, rates), days).count()
        months = sorted({calendar_months(d, d)[0] for d in days})
        mart = wh.read("dm", TURNOVER_MART.name)
        replace_reports(wh, trial_balance(detail, months, turnover=mart), months).count()

    return (delivery_stream(spark, landing, glob, files_per_batch).writeStream
            .foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def replace_turnover_days_list(wh: Warehouse, rows: DataFrame, days: list) -> DataFrame:
    return wh.replace_slices("dm", TURNOVER_MART.name, rows.select(*TURNOVER_MART.columns),
                             TURNOVER_MART.partition_by, [(d,) for d in days], cluster_by=TURNOVER_MART.key)


def late_arrival_counts(stream: DataFrame, days: int = 7) -> DataFrame:
    """Hourly windows of received_at: all rows and rows more than ``days`` late."""
    late = F.datediff(F.to_date("received_at"), F.col("oper_date")) > days
    return (stream.groupBy(F.window("received_at", "1 hour"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"))
            .select(F.col("window.start").alias("window_start"), "rows", "late_rows"))


def late_arrival_stream(spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str,
                        glob: Optional[str] = None, files_per_batch: Optional[int] = None):
    """Hourly arrival counts kept as a table; no row is dropped for lateness.

    Complete output mode: the state holds one row per hour of arrivals,
    and every batch rewrites the (small) summary table.
    """
    counts = late_arrival_counts(delivery_stream(spark, landing, glob, files_per_batch))

    def each(batch: DataFrame, batch_id: int) -> None:
        wh.overwrite("dm", "posting_arrivals_hourly", batch)

    return (counts.writeStream.outputMode("complete").foreachBatch(each)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# --------------------------------------------------------------------- jobs
def _stream_warehouse(spark: SparkSession, source_dir: str, name: str) -> tuple:
    """A warehouse of the stream's own under the source's warehouse, and its checkpoint folder."""
    base = Warehouse.for_source(spark, source_dir)
    wh = Warehouse(spark, f"{base.root}/streams/{name}")
    return wh, f"{wh.root}/_checkpoint"


def posting_deliveries(source_dir: str) -> str:
    """The delivered posting table as a pattern, which fits one file as well as a folder of files."""
    return f"{source_dir.rstrip('/')}/ft_posting_f*.parquet"


def run_streaming_posting_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the delivered posting table into the detail table; restartable from its checkpoint."""
    wh, checkpoint = _stream_warehouse(spark, source_dir, "posting_load")
    q = posting_load_stream(spark, posting_deliveries(source_dir), wh, checkpoint)
    q.awaitTermination()
    return wh.read("ds", POSTING.name).select(*POSTING.columns)


def run_streaming_daily_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    wh, checkpoint = _stream_warehouse(spark, source_dir, "daily_turnover")
    detail = DetailTables(spark, source_dir)
    q = turnover_stream(spark, posting_deliveries(source_dir), wh, detail, checkpoint)
    q.awaitTermination()
    return narrow_amounts(wh.read("dm", TURNOVER_MART.name).select(*TURNOVER_COLUMNS))


def run_late_arrival_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    wh, checkpoint = _stream_warehouse(spark, source_dir, "late_arrivals")
    q = late_arrival_stream(spark, posting_deliveries(source_dir), wh, checkpoint)
    q.awaitTermination()
    return wh.read("dm", "posting_arrivals_hourly")


def run_streaming_report_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the posting deliveries; returns the Form 101 of every month they touched."""
    wh, checkpoint = _stream_warehouse(spark, source_dir, "report_refresh")
    detail = DetailTables(spark, source_dir)
    q = report_refresh_stream(spark, posting_deliveries(source_dir), wh, detail, checkpoint)
    q.awaitTermination()
    return wh.read("dm", "dm_f101_round_f").select(*REPORT_COLUMNS)
