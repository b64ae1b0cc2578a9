"""Data-quality checks on the ledger: where totals, legs, rates and
versions do not line up, and which deliveries repeat or arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date
from ..functions.money import is_local
from ..operators.legs import posting_legs
from ..operators.temporal import holds
from ..sources.tables import read_source
from ..specs import POSTING
from .load import DetailTables
from .marts import account_turnover, legs_in_local_currency


def daily_gap(turnover: DataFrame) -> DataFrame:
    """Per day: total local debit and credit turnover (0 if none) and their difference."""
    t = (turnover.groupBy("on_date")
         .agg(F.coalesce(F.sum("debet_amount"), F.lit(0)).cast("decimal(33,8)").alias("total_debet"),
              F.coalesce(F.sum("credit_amount"), F.lit(0)).cast("decimal(33,8)").alias("total_credit")))
    return t.withColumn("gap", (F.col("total_debet") - F.col("total_credit")).cast("decimal(34,8)"))


def unmatched_legs(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Legs with no account version valid on their day; reason UNKNOWN_ACCOUNT if the
    account has no version at all, else NOT_VALID_ON_DATE."""
    legs = posting_legs(postings)
    versions = accounts.select(F.col("account_rk").alias("v_account_rk"),
                               F.col("data_actual_date").alias("v_start"),
                               F.col("data_actual_end_date").alias("v_end"))
    cond = (legs["account_rk"] == versions["v_account_rk"]) & holds(legs["oper_date"], versions["v_start"], versions["v_end"])
    dropped = legs.join(versions, cond, "left_anti")
    known = accounts.select(F.col("account_rk").alias("_known")).distinct()
    flagged = dropped.join(known, dropped["account_rk"] == known["_known"], "left")
    return flagged.select(
        "oper_date", "credit_account_rk", "debet_account_rk", "side", "account_rk", "amount",
        F.when(F.col("_known").isNull(), F.lit("UNKNOWN_ACCOUNT")).otherwise(F.lit("NOT_VALID_ON_DATE")).alias("reason"))


def missing_rate_legs(postings: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Legs of foreign-currency versions converted at rate 1 because no rate holds their day."""
    legs = legs_in_local_currency(postings, accounts, rates, extra=("currency_code",))
    return (legs.where(F.col("rate").isNull() & ~is_local(F.col("currency_code")))
            .select("oper_date", "account_rk", "side", "currency_rk", "amount"))


def overlapping_intervals(df: DataFrame, key: str, start: str, end: str, kind: str,
                          bucket: str = "month") -> DataFrame:
    """Pairs of intervals of one key that share a day, earlier start first.

    A range join by time buckets: each interval is listed in every bucket
    it covers (up to the last start of any interval), each later interval
    looks only in the bucket of its own start, so candidates are the
    intervals that actually reach that start, not every pair of the key.
    A NULL end reaches infinitely; the shared days are then NULL if both
    ends are open.
    """
    iv = df.select(F.col(key).alias("rk"), F.col(start).alias("s"), F.col(end).alias("e")).where(
        F.col("rk").isNotNull() & F.col("s").isNotNull()).distinct()
    # Only keys with two or more intervals can overlap; most accounts have one version.
    multi = iv.groupBy("rk").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("rk")
    iv = iv.join(multi, "rk", "left_semi")
    last_start = iv.agg(F.max("s")).first()[0]
    if last_start is None:
        return df.sparkSession.createDataFrame(
            [], "kind string, rk bigint, first_start date, second_start date, overlap_days int")
    reach = F.least(F.coalesce(F.col("e"), F.lit(last_start)), F.lit(last_start))
    a = (iv.where(F.col("s") <= reach)
         .withColumn("bucket", F.explode(F.sequence(F.trunc("s", bucket), F.trunc(reach, bucket),
                                                    F.expr(f"interval 1 {bucket}"))))
         .select(F.col("rk").alias("a_rk"), F.col("s").alias("a_s"), F.col("e").alias("a_e"), "bucket"))
    b = iv.select(F.col("rk").alias("b_rk"), F.col("s").alias("b_s"), F.col("e").alias("b_e"),
                  F.trunc("s", bucket).alias("b_bucket"))
    cond = ((a["a_rk"] == b["b_rk"]) & (a["bucket"] == b["b_bucket"]) & (a["a_s"] < b["b_s"])
            & (a["a_e"].isNull() | (b["b_s"] <= a["a_e"])) & (b["b_e"].isNull() | (b["b_e"] >= b["b_s"])))
    pairs = a.join(b, cond, "inner")
    shared_end = F.least(F.col("a_e"), F.col("b_e"))
    end_for_days = F.when(F.col("a_e").isNull(), F.col("b_e")).when(F.col("b_e").isNull(), F.col("a_e")).otherwise(shared_end)
    return pairs.select(
        F.lit(kind).alias("kind"), F.col("a_rk").alias("rk"), F.col("a_s").alias("first_start"),
        F.col("b_s").alias("second_start"),
        (F.datediff(end_for_days, F.col("b_s")) + 1).cast("int").alias("overlap_days"))


def rate_gaps(rates: DataFrame, lo, hi) -> DataFrame:
    """Days in [lo, hi] on which a currency with rates has no interval holding the day."""
    lo_d, hi_d = F.lit(as_date(lo)), F.lit(as_date(hi))
    held = (rates.where((F.col("data_actual_date") <= F.col("data_actual_end_date"))
                        & (F.col("data_actual_date") <= hi_d) & (F.col("data_actual_end_date") >= lo_d))
            .select("currency_rk", F.explode(F.sequence(F.greatest("data_actual_date", lo_d),
                                                        F.least("data_actual_end_date", hi_d))).alias("day"))
            .distinct())
    calendar = (rates.select("currency_rk").distinct()
                .select("currency_rk", F.explode(F.sequence(lo_d, hi_d)).alias("day")))
    return calendar.join(held, ["currency_rk", "day"], "left_anti")


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Posting keys delivered more than once: rows, deliveries and exact repeated rows."""
    keys = list(POSTING.key)
    good = raw.where(F.col("oper_date").isNotNull() & F.col("credit_account_rk").isNotNull()
                     & F.col("debet_account_rk").isNotNull())
    # One shuffle on the key serves both aggregations (whole rows nest inside keys).
    whole = good.repartition(*keys).groupBy(*good.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = whole.groupBy(*keys).agg(
        F.sum("_n").alias("rows"), F.count_distinct("load_id").alias("loads"),
        F.count(F.lit(1)).alias("_distinct"))
    return (per_key.where(F.col("rows") > 1)
            .select(*keys, "rows", "loads", (F.col("rows") - F.col("_distinct")).alias("exact_repeats")))


def late_postings(raw: DataFrame, days: int = 7) -> DataFrame:
    """Per delivery: rows, rows arriving more than ``days`` after their date, largest lag."""
    lag = F.datediff(F.to_date("received_at"), F.col("oper_date"))
    return raw.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(lag > days).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"), F.min("oper_date").alias("oldest_oper_date"))


def balance_reconciliation(postings: DataFrame, balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each month-end snapshot against the previous month end rolled forward by the month's
    postings in the account's own currency: side 'A' adds debits and subtracts credits,
    'P' the reverse. ``difference`` = actual - expected; NULL where the side is neither."""
    legs = posting_legs(postings, keep=())
    # A later version takes over on its first day, so a posting meets one version and counts once.
    later = Window.partitionBy("account_rk").orderBy("data_actual_date")
    taken_over = F.date_sub(F.lead("data_actual_date").over(later), 1)
    versions = accounts.select(F.col("account_rk").alias("v_account_rk"), "char_type",
                               F.col("data_actual_date").alias("v_start"),
                               F.least("data_actual_end_date", taken_over).alias("v_end"))
    cond = (legs["account_rk"] == versions["v_account_rk"]) & holds(legs["oper_date"], versions["v_start"], versions["v_end"])
    matched = legs.join(versions, cond, "inner")
    moves = (matched.withColumn("month_end", F.last_day("oper_date"))
             .groupBy("account_rk", "month_end")
             .agg(F.sum(F.when(F.col("side") == "D", F.col("amount"))).alias("debit"),
                  F.sum(F.when(F.col("side") == "C", F.col("amount"))).alias("credit"),
                  F.max_by("char_type", "v_start").alias("char_type")))
    snaps = balances.where(F.col("on_date") == F.last_day("on_date")).select("account_rk", "on_date", "balance_out")
    prev = snaps.select("account_rk", F.last_day(F.add_months("on_date", 1)).alias("month_end"),
                        F.col("balance_out").alias("previous_balance"))
    cur = snaps.select("account_rk", F.col("on_date").alias("month_end"), F.col("balance_out").alias("actual_balance"))
    pairs = cur.join(prev, ["account_rk", "month_end"], "inner").join(moves, ["account_rk", "month_end"], "left")
    d = F.coalesce("debit", F.lit(0))
    c = F.coalesce("credit", F.lit(0))
    side = F.col("char_type")
    expected = (F.when(side == "A", F.col("previous_balance") + d - c)
                .when(side == "P", F.col("previous_balance") - d + c)
                .when(side.isNull(), F.col("previous_balance")))
    return pairs.select("account_rk", "month_end", "previous_balance",
                        d.cast("decimal(28,2)").alias("debit"), c.cast("decimal(28,2)").alias("credit"),
                        expected.cast("decimal(30,2)").alias("expected_balance"), "actual_balance",
                        (F.col("actual_balance") - expected).cast("decimal(31,2)").alias("difference"))


# --------------------------------------------------------------------- jobs
def run_daily_debit_credit_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    d = DetailTables(spark, source_dir)
    return daily_gap(account_turnover(d.postings, d.accounts, d.rates))


def run_unmatched_posting_legs(spark: SparkSession, source_dir: str) -> DataFrame:
    d = DetailTables(spark, source_dir)
    return unmatched_legs(d.postings, d.accounts)


def run_missing_rate_legs(spark: SparkSession, source_dir: str) -> DataFrame:
    d = DetailTables(spark, source_dir)
    return missing_rate_legs(d.postings, d.accounts, d.rates)


def run_overlapping_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    d = DetailTables(spark, source_dir)
    acc = overlapping_intervals(d.accounts, "account_rk", "data_actual_date", "data_actual_end_date",
                                "account", bucket="year")
    rate = overlapping_intervals(d.rates, "currency_rk", "data_actual_date", "data_actual_end_date",
                                 "rate", bucket="month")
    return acc.unionByName(rate)


def run_rate_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return rate_gaps(DetailTables(spark, source_dir).rates, "2017-01-01", "2019-12-31")


def run_duplicate_posting_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_keys(read_source(spark, source_dir, "ft_posting_f"))


def run_late_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_postings(read_source(spark, source_dir, "ft_posting_f"))


def run_balance_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    d = DetailTables(spark, source_dir)
    return balance_reconciliation(d.postings, d.balances, d.accounts)


def report_invariants(report: DataFrame) -> DataFrame:
    """Per report row: do the totals equal local + foreign, and does closing equal the
    opening rolled forward by the row's side (A: + debit - credit, P: - debit + credit,
    any other side: 0), for each of local, foreign and total?"""
    parts = ("rub", "curr", "total")
    totals = [F.col(f"{m}_total") == F.col(f"{m}_rub") + F.col(f"{m}_curr")
              for m in ("bal_in", "deb_amt", "cre_amt", "bal_out")]
    side = F.col("char_type")

    def rolled(p):
        bal_in, deb, cre, out = (F.col(f"{m}_{p}") for m in ("bal_in", "deb_amt", "cre_amt", "bal_out"))
        return (F.when(side == "A", out == bal_in + deb - cre)
                .when(side == "P", out == bal_in - deb + cre)
                .otherwise(out == 0))

    def all_of(cs):
        out = cs[0]
        for c in cs[1:]:
            out = out & c
        return out

    return report.select("from_date", "to_date", "ledger_account", "chapter", "char_type",
                         all_of(totals).alias("totals_ok"), all_of([rolled(p) for p in parts]).alias("roll_forward_ok"))


def posting_rejects(raw: DataFrame) -> DataFrame:
    """Delivered posting rows the load rejects, with the first broken rule and all of them."""
    from .load import split_valid
    from ..specs import POSTING as spec
    _, bad = split_valid(raw, spec)
    return bad.select("load_id", "row_number", "oper_date", "credit_account_rk", "debet_account_rk",
                      "error_code", "error_message")


def run_f101_invariants(spark: SparkSession, source_dir: str) -> DataFrame:
    from .marts import REPORT_PERIOD, trial_balance
    return report_invariants(trial_balance(DetailTables(spark, source_dir), [REPORT_PERIOD]))


def run_posting_load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return posting_rejects(read_source(spark, source_dir, "ft_posting_f"))
