"""Account history without overlaps: on each day, one version of an account holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..specs import ACCOUNT
from .load import DetailTables

_START, _END = "data_actual_date", "data_actual_end_date"


def account_history(accounts: DataFrame) -> DataFrame:
    """Versions that don't overlap: on each day, of the versions holding it, the one that started last.

    The days on which a version starts, or has just ended, cut an account's time
    into spans, and each span takes its version. Adjacent spans with equal values
    become one row. Days without a version stay uncovered. Applying this to its own result changes nothing.
    """
    values = [c for c in ACCOUNT.columns if c not in ("account_rk", _START, _END)]
    versions = accounts.where(F.col(_START) <= F.col(_END)).select("account_rk", _START, _END, F.struct(*values).alias("values"))
    account = Window.partitionBy("account_rk")
    spans = (versions.select("account_rk", F.explode(F.array(_START, F.date_add(_END, 1))).alias("first")).distinct()
             .withColumn("last", F.date_sub(F.lead("first").over(account.orderBy("first")), 1)).where("last IS NOT NULL"))
    held = (spans.join(versions, "account_rk").where(F.col("first").between(F.col(_START), F.col(_END)))
            .groupBy("account_rk", "first", "last").agg(F.max_by("values", _START).alias("values")))
    in_time = account.orderBy("first")
    goes_on = ((F.lag("last").over(in_time) == F.date_sub("first", 1))
               & F.lag("values").over(in_time).eqNullSafe(F.col("values")))
    rows = held.withColumn("new", F.when(goes_on, 0).otherwise(1)).withColumn("row", F.sum("new").over(in_time))
    return (rows.groupBy("account_rk", "row").agg(F.min("first").alias(_START), F.max("last").alias(_END), F.first("values").alias("values"))
            .select("account_rk", _START, _END, "values.*"))


def run_rebuild_account_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return account_history(DetailTables(spark, source_dir).accounts).select("account_rk", _START, _END, *[
        c for c in ACCOUNT.columns if c not in ("account_rk", _START, _END)])
