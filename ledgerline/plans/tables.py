"""Table-to-table jobs: merges of deliveries into detail tables, period copies,
summaries written to tables, and surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import ledger_code
from ..operators.keys import assign_keys
from ..operators.merge import merge, merge_insert, merge_update
from ..sources.tables import read_source
from ..specs import ACCOUNT, BALANCE, POSTING, RATE_TABLE
from ..warehouse import Warehouse
from .load import DetailTables, account_rows, balance_rows, posting_rows, rate_rows
from .marts import account_turnover


def split_latest_delivery(raw: DataFrame) -> tuple:
    """(rows of every delivery but the latest, rows of the latest delivery)."""
    latest = raw.agg(F.max("load_id")).first()[0]
    return raw.where(F.col("load_id") < F.lit(latest)), raw.where(F.col("load_id") == F.lit(latest))


def select_into(df: DataFrame, columns: dict) -> DataFrame:
    """Chosen columns, renamed: ``{source name: target name}``."""
    return df.select(*[F.col(a).alias(b) for a, b in columns.items()])


def filter_into(df: DataFrame, condition, names=None) -> DataFrame:
    """Rows matching ``condition``, optionally renamed by position."""
    out = df.where(condition)
    return out.toDF(*names) if names else out


def write_table(wh: Warehouse, name: str, df: DataFrame, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as table ``name`` in the marts layer (overwrite or append); returns the table."""
    if mode == "overwrite":
        return wh.overwrite("dm", name, df)
    wh.append("dm", name, df)
    return wh.read("dm", name)


def ledger_month_summary(turnover: DataFrame) -> DataFrame:
    """Per month and ledger account: accounts, mart rows and local debit/credit sums."""
    return (turnover.withColumn("month", F.trunc("on_date", "month"))
            .withColumn("ledger_account", ledger_code(F.col("account_number")))
            .groupBy("month", "ledger_account")
            .agg(F.count_distinct("account_id").alias("accounts"),
                 F.count(F.lit(1)).alias("days"),
                 F.sum("debet_amount").cast("decimal(33,8)").alias("debet_amount"),
                 F.sum("credit_amount").cast("decimal(33,8)").alias("credit_amount")))


def merge_corrections(postings: DataFrame, delivery: DataFrame, accounts: DataFrame) -> DataFrame:
    """Postings corrected by a later delivery, each row with what happened to it.

    A posting takes the delivery's amounts only if both are there, and keeps
    its former ones as ``previous_*``. A new posting enters only if both its
    accounts are known.
    """
    previous = ("previous_credit_amount", "previous_debet_amount")
    extra = [F.lit(None).cast("decimal(18,2)").alias(c) for c in previous]
    known = accounts.select("account_rk").distinct()
    source = delivery.select("*", F.lit("inserted").alias("change"), *extra)
    for side in ("credit", "debet"):
        ids = known.select(F.col("account_rk").alias(f"{side}_account_rk"), F.lit(True).alias(f"{side}_known"))
        source = source.join(ids, f"{side}_account_rk", "left")
    return merge(
        postings.select("*", F.lit("kept").alias("change"), *extra), source, list(POSTING.key),
        ["credit_amount", "debet_amount"],
        update_when="s.credit_amount IS NOT NULL AND s.debet_amount IS NOT NULL",
        insert_when="s.credit_known AND s.debet_known",
        assignments={"change": "'updated'", "previous_credit_amount": "t.credit_amount",
                     "previous_debet_amount": "t.debet_amount"})


# --------------------------------------------------------------------- jobs
def run_merge_posting_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the latest posting delivery into the postings of all earlier ones; writes the merged table."""
    wh = Warehouse.for_source(spark, source_dir, "posting_corrections")
    earlier, latest = split_latest_delivery(read_source(spark, source_dir, POSTING.name))
    merged = merge_corrections(posting_rows(earlier)[0], posting_rows(latest)[0],
                               DetailTables(spark, source_dir).accounts)
    return wh.overwrite("ds", POSTING.name, merged, POSTING.partition_by, POSTING.key).select(*merged.columns)


def run_merge_insert_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.for_source(spark, source_dir)
    earlier, latest = split_latest_delivery(read_source(spark, source_dir, "md_account_d"))
    target, _ = account_rows(earlier)
    merged = merge_insert(target, latest.select(*ACCOUNT.columns), list(ACCOUNT.key))
    return wh.overwrite("ds", "md_account_d_merged", merged)


def run_merge_update_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.for_source(spark, source_dir)
    earlier, latest = split_latest_delivery(read_source(spark, source_dir, "ft_balance_f"))
    target, _ = balance_rows(earlier)
    updated = merge_update(target, latest.select(*BALANCE.columns), list(BALANCE.key),
                           ["currency_rk", "balance_out"])
    return wh.overwrite("ds", "ft_balance_f_merged", updated)


def run_merge_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.for_source(spark, source_dir)
    raw = read_source(spark, source_dir, "md_exchange_rate_d")
    median = raw.agg(F.median("row_number")).first()[0]
    target, _ = rate_rows(raw.where(F.col("row_number") < F.lit(median)))
    source, _ = rate_rows(raw.where(F.col("row_number") >= F.lit(median)))
    merged = merge(target, source, list(RATE_TABLE.key),
                   ["data_actual_end_date", "reduced_cource", "code_iso_num"])
    return wh.overwrite("ds", "md_exchange_rate_d_merged", merged)


def run_copy_period_postings(spark: SparkSession, source_dir: str, lo: str = "2018-01-01",
                             hi: str = "2018-01-31", mode: str = "overwrite") -> DataFrame:
    wh = Warehouse.for_source(spark, source_dir)
    postings = DetailTables(spark, source_dir).postings
    month = filter_into(postings, F.col("oper_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    cols = {c: c for c in ("oper_date", "debet_account_rk", "credit_account_rk", "debet_amount", "credit_amount")}
    return write_table(wh, "ft_posting_f_archive", select_into(month, cols), mode)


def run_ledger_month_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.for_source(spark, source_dir)
    d = DetailTables(spark, source_dir)
    summary = ledger_month_summary(account_turnover(d.postings, d.accounts, d.rates))
    return write_table(wh, "ledger_month_turnover", summary)


def run_assign_posting_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    postings = DetailTables(spark, source_dir).postings
    return assign_keys(postings, [F.col(c) for c in POSTING.key], name="posting_id").select(
        "posting_id", *POSTING.columns)
