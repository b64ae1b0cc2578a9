"""Management reports over the marts and detail tables: ledger
correspondence, top accounts, currency exposure, revaluation, and
approximate capacity figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import is_local
from ..functions.text import ledger_code
from ..operators.dedup import keep_latest
from ..operators.legs import posting_legs
from ..operators.temporal import holds
from ..specs import AMOUNT
from .load import DetailTables
from .marts import account_turnover


def ledger_correspondence(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per month, debit ledger and credit ledger: postings and amounts in account currency.

    Each leg takes the ledger code of its account version valid on the
    day (the latest start if several); a posting with a leg lacking one
    is left out.
    """
    legs = posting_legs(postings).withColumn("amount_d", F.col("amount"))
    versions = accounts.select(F.col("account_rk").alias("v_account_rk"), "account_number",
                               F.col("data_actual_date").alias("v_start"),
                               F.col("data_actual_end_date").alias("v_end"))
    cond = (legs["account_rk"] == versions["v_account_rk"]) & holds(legs["oper_date"], versions["v_start"], versions["v_end"])
    matched = legs.join(versions, cond, "inner")
    key = ["oper_date", "credit_account_rk", "debet_account_rk"]
    # One shuffle on the posting key serves the per-leg and the per-posting aggregation.
    per_leg = (matched.repartition(*key).groupBy(*key, "side")
               .agg(F.max_by(ledger_code(F.col("account_number")), F.col("v_start")).alias("ledger"),
                    F.max("amount").alias("amount")))
    per_posting = per_leg.groupBy(*key).agg(
        F.max(F.when(F.col("side") == "D", F.col("ledger"))).alias("debit_ledger"),
        F.max(F.when(F.col("side") == "C", F.col("ledger"))).alias("credit_ledger"),
        F.max(F.when(F.col("side") == "D", F.col("amount"))).alias("debet_amount"),
        F.max(F.when(F.col("side") == "C", F.col("amount"))).alias("credit_amount"))
    both = per_posting.where(F.col("debit_ledger").isNotNull() & F.col("credit_ledger").isNotNull())
    return (both.withColumn("month", F.trunc("oper_date", "month"))
            .groupBy("month", "debit_ledger", "credit_ledger")
            .agg(F.count(F.lit(1)).alias("postings"),
                 F.sum("debet_amount").cast("decimal(28,2)").alias("debet_amount"),
                 F.sum("credit_amount").cast("decimal(28,2)").alias("credit_amount")))


def top_accounts(turnover: DataFrame, k: int = 10) -> DataFrame:
    """The k accounts with the largest debit + credit turnover per month; ties by smaller id.

    The rank filter lets Spark cut each month to k rows per partition
    before the shuffle (window group limit), so no task holds a whole
    month.
    """
    per = (turnover.withColumn("month", F.trunc("on_date", "month"))
           .groupBy("month", "account_id")
           .agg(F.sum(F.coalesce("debet_amount", F.lit(0)) + F.coalesce("credit_amount", F.lit(0)))
                .cast("decimal(34,8)").alias("turnover")))
    w = Window.partitionBy("month").orderBy(F.desc("turnover"), F.asc("account_id"))
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int"), "account_id", "turnover"))


def currency_exposure(balances: DataFrame, rates: DataFrame) -> DataFrame:
    """Per snapshot date and currency: rows, balance in currency, and local value at that
    date's rate (none means 1), rounded to 2 places after summing."""
    rate_iv = rates.select(F.col("currency_rk").alias("r_currency_rk"), F.col("reduced_cource").alias("rate"),
                           F.col("data_actual_date").alias("r_start"), F.col("data_actual_end_date").alias("r_end"))
    joined = balances.join(rate_iv, (balances["currency_rk"] == rate_iv["r_currency_rk"])
                           & holds(balances["on_date"], rate_iv["r_start"], rate_iv["r_end"]), "left")
    per_row = (joined.groupBy("on_date", "account_rk", "currency_rk", "balance_out")
               .agg(F.sum(F.col("balance_out") * F.coalesce("rate", F.lit(1).cast("decimal(14,8)"))).alias("local_row")))
    return (per_row.groupBy("on_date", "currency_rk")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.sum("balance_out").cast("decimal(28,2)").alias("balance"),
                 F.round(F.sum("local_row"), 2).cast("decimal(38,2)").alias("local")))


def revaluation(balances: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Foreign balances at each previous month end revalued to the month end:
    balance at P × (rate at E − rate at P), 2 places; NULL when a rate is missing."""
    foreign = (accounts.where(~is_local(F.col("currency_code"))).select("account_rk").distinct())
    snaps = balances.where(F.col("on_date") == F.last_day("on_date")).join(foreign, "account_rk", "left_semi")
    prev = snaps.select("account_rk", F.col("on_date").alias("p"), F.last_day(F.add_months("on_date", 1)).alias("month_end"),
                        "currency_rk", "balance_out")
    r = rates.select(F.col("currency_rk").alias("r_rk"), F.col("reduced_cource").alias("r_rate"),
                     F.col("data_actual_date").alias("r_start"), F.col("data_actual_end_date").alias("r_end"))

    def rate_at(df: DataFrame, at: str, name: str) -> DataFrame:
        j = df.join(r, (df["currency_rk"] == r["r_rk"]) & holds(df[at], r["r_start"], r["r_end"]), "left")
        cols = [c for c in df.columns]
        picked = keep_latest(j.select(*cols, "r_rate", "r_start"), cols, [F.col("r_start")])
        return picked.withColumnRenamed("r_rate", name).drop("r_start")

    with_rates = rate_at(rate_at(prev, "p", "rate_p"), "month_end", "rate_e")
    value = F.round(F.col("balance_out") * (F.col("rate_e") - F.col("rate_p")), 2).cast("decimal(38,2)")
    return with_rates.select("account_rk", "month_end", value.alias("revaluation"))


def active_accounts(postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: approximate distinct accounts (HyperLogLog++) and the exact posting count."""
    legs = postings.select(F.trunc("oper_date", "month").alias("month"),
                           F.inline(F.array(F.struct(F.col("debet_account_rk").alias("k"), F.lit(1).alias("first")),
                                            F.struct(F.col("credit_account_rk").alias("k"), F.lit(0).alias("first")))))
    return legs.groupBy("month").agg(F.approx_count_distinct("k", rsd).alias("accounts"),
                                     F.sum("first").cast("long").alias("postings"))


def amount_quantiles(postings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month: approximate p25, p50, p75 and p99 of debit amounts (rank error 1/accuracy)."""
    q = F.percentile_approx("debet_amount", [0.25, 0.5, 0.75, 0.99], accuracy)
    per = (postings.where(F.col("debet_amount").isNotNull())
           .groupBy(F.trunc("oper_date", "month").alias("month")).agg(q.alias("q")))
    return per.select("month", *[F.col("q")[i].cast(AMOUNT).alias(n) for i, n in enumerate(("p25", "p50", "p75", "p99"))])


# --------------------------------------------------------------------- jobs
def run_ledger_correspondence(spark: SparkSession, source_dir: str) -> DataFrame:
    d = DetailTables(spark, source_dir)
    return ledger_correspondence(d.postings, d.accounts)


def run_top_accounts_by_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    d = DetailTables(spark, source_dir)
    return top_accounts(account_turnover(d.postings, d.accounts, d.rates))


def run_currency_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    d = DetailTables(spark, source_dir)
    return currency_exposure(d.balances, d.rates)


def run_revaluation_difference(spark: SparkSession, source_dir: str) -> DataFrame:
    d = DetailTables(spark, source_dir)
    return revaluation(d.balances, d.accounts, d.rates)


def run_approx_active_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return active_accounts(DetailTables(spark, source_dir).postings)


def run_posting_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return amount_quantiles(DetailTables(spark, source_dir).postings)
