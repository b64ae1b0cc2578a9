"""Form 101 from other sides: daily balances per account, subtotals, and what changed after closing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date, days_between
from ..functions.money import zero
from ..specs import BALANCE_MART, MART, OPEN_END, POSTING, REPORT_MEASURES
from ..warehouse import Warehouse
from .load import DetailTables, latest_delivery
from .marts import REPORT_PERIOD, account_turnover, accounts_in_periods, opening_balances, trial_balance


# ------------------------------------------------------------ daily balances
def daily_balances(scope: DataFrame, turnover: DataFrame, opening: DataFrame, first, last) -> DataFrame:
    """Opening, turnover and closing of every account in scope on every day from ``first`` to ``last``.

    A day opens with the closing of the day before, the first one with the
    sum of the account's opening rows. An account whose side is neither A nor P closes at 0 each day.
    """
    first, last = F.lit(as_date(first)), F.lit(as_date(last))
    opened = opening.groupBy("account_rk").agg(F.sum("bal_in").alias("opened"))
    days = (scope.select("account_rk", "char_type").join(opened, "account_rk", "left")
            .withColumn("on_date", F.explode(F.sequence(first, last))))
    moved = (turnover.where(F.col("on_date").between(first, last))
             .groupBy(F.col("account_id").alias("account_rk"), "on_date")
             .agg(F.sum("debet_amount_ths").alias("deb_amt"), F.sum("credit_amount_ths").alias("cre_amt")))
    rows = days.join(moved, ["account_rk", "on_date"], "left").withColumns(
        {c: F.coalesce(c, zero()).cast(MART) for c in ("opened", "deb_amt", "cre_amt")})
    debit = F.col("deb_amt") - F.col("cre_amt")
    change = F.when(F.col("char_type") == "A", debit).when(F.col("char_type") == "P", -debit)
    so_far = Window.partitionBy("account_rk").orderBy("on_date")
    closing = F.coalesce((F.col("opened") + F.sum(change).over(so_far)), zero()).cast(MART)
    return (rows.withColumn("bal_out", closing)
            .withColumn("bal_in", F.coalesce(F.lag("bal_out").over(so_far), "opened").cast(MART))
            .select("account_rk", "bal_in", "deb_amt", "cre_amt", "bal_out", "on_date"))


def run_daily_account_balances(spark: SparkSession, source_dir: str, period=REPORT_PERIOD) -> DataFrame:
    """The daily balance mart of one period, one slice per day."""
    detail = DetailTables(spark, source_dir)
    scope = accounts_in_periods(detail.accounts, detail.ledger, [period])
    turnover = account_turnover(detail.postings, detail.accounts, detail.rates, *period)
    opening = opening_balances(detail.balances, detail.rates, scope, [period])
    rows = daily_balances(scope, turnover, opening, *period)
    days = [(day,) for day in days_between(*period)]
    stored = Warehouse.for_source(spark, source_dir).replace_slices(
        "dm", BALANCE_MART.name, rows, BALANCE_MART.partition_by, days, cluster_by=BALANCE_MART.key)
    return stored.select("on_date", "account_rk", "bal_in", "deb_amt", "cre_amt", "bal_out")


# ----------------------------------------------------------------- subtotals
def report_subtotals(report: DataFrame, ledger: DataFrame, period=REPORT_PERIOD) -> DataFrame:
    """The report's measures per first-order account, section and chapter, each by side.

    A row belongs where the chart puts its ledger account in the period, by the latest chart row.
    """
    lo, hi = (F.lit(as_date(x)) for x in period)
    ends = F.coalesce("end_date", F.lit(OPEN_END).cast("date"))
    chart = (ledger.where((F.col("start_date") <= hi) & (ends >= lo)).groupBy(F.col("ledger_account").cast("string").alias("ledger_account"))
             .agg(F.max_by(F.struct("section_number", "ledger1_account"), "start_date").alias("place"))
             .select("ledger_account", "place.*"))
    keys = [F.col(c) for c in ("chapter", "section_number", "ledger1_account", "char_type")]
    chapter, section, account, side = keys
    levels = report.join(chart, "ledger_account", "left").groupingSets(
        [keys, [chapter, section, side], [chapter, side]], *keys)
    return levels.agg(*[F.sum(m).alias(m) for m in REPORT_MEASURES])


def run_f101_subtotals(spark: SparkSession, source_dir: str, period=REPORT_PERIOD) -> DataFrame:
    detail = DetailTables(spark, source_dir)
    return report_subtotals(trial_balance(detail, [period]), detail.ledger, period)


# --------------------------------------------------------------- restatement
def postings_at(raw: DataFrame, arrived_before: str) -> tuple:
    """The loaded postings as of a moment and as of now.

    Both come from the same sums per delivery, so the deliveries are read and shuffled once.
    """
    early = F.col("received_at") < F.lit(arrived_before).cast(raw.schema["received_at"].dataType)
    amounts = ("credit_amount", "debet_amount")
    good = raw.where(" AND ".join(f"{c} IS NOT NULL" for c in POSTING.not_null))
    sums = good.groupBy(*POSTING.key, "load_id").agg(
        F.max(early).alias("known"), *[F.sum(a).cast("decimal(18,2)").alias(a) for a in amounts],
        *[F.sum(F.when(early, F.col(a))).cast("decimal(18,2)").alias(f"early_{a}") for a in amounts])
    then = sums.where("known").select(*POSTING.key, "load_id", *[F.col(f"early_{a}").alias(a) for a in amounts])
    return latest_delivery(then).drop("load_id"), latest_delivery(sums).drop("load_id")


def restatement(detail: DetailTables, closed_at: str, period=REPORT_PERIOD) -> DataFrame:
    """Report rows whose turnover or closing changed through postings that arrived from ``closed_at`` on."""
    key, measures = ["ledger_account", "chapter", "char_type"], ("deb_amt", "cre_amt", "bal_out")
    first, now = (
        trial_balance(detail, [period], turnover=account_turnover(postings, detail.accounts, detail.rates, *period))
        .select(*key, *[F.col(f"{m}_total").alias(f"{m}_{state}") for m in measures])
        for state, postings in zip(("first", "now"), postings_at(detail.raw(POSTING.name), closed_at)))
    changed = " OR ".join(f"{m}_first != {m}_now" for m in measures)
    return first.join(now, key).where(changed).select(*key, *[f"{m}_{s}" for m in measures for s in ("first", "now")])


def run_f101_restatement(spark: SparkSession, source_dir: str, closed_at: str = "2018-02-01 00:00:00") -> DataFrame:
    return restatement(DetailTables(spark, source_dir), closed_at)
