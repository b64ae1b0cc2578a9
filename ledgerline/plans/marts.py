"""Marts: daily account turnover and the Form 101 trial balance.

Daily turnover (per account and day, in local currency):

1. every posting gives a debit leg and a credit leg;
2. a leg joins each version of its account valid on its date (legs
   without one are dropped), then each rate interval of that version's
   currency holding the date (a NULL end holds nothing; no rate means 1);
3. amounts are summed per (day, account, number) and rounded to 8
   places; ``*_ths`` is the rounded amount / 1000, rounded again.

Form 101 (per period, ledger account, chapter and side, in thousands):

* scope: account versions alive in the period joined to the chart rows
  alive in it through the first five digits of the account number; by
  default one pair per account (latest version, then latest chart row);
  ``versions="all"`` keeps every pair, which multiplies amounts of
  accounts with several pairs (for reconciling with reports built that way);
* debit/credit: sums of the daily ``*_ths`` over the period;
* opening: the balance at the month end before the period, at that
  date's rate of the balance's currency, / 1000, rounded to 8 places;
* closing: side 'A' opening + debit - credit, 'P' opening - debit +
  credit, any other side 0;
* each measure summed over local (codes 643, 810) and foreign accounts.

Every plan here is generic over a list of periods, so a series of
monthly reports is one Spark job rather than a loop of jobs.
"""

from __future__ import annotations

from functools import reduce
from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date, calendar_months, days_between, prev_month_end
from ..functions.money import is_local, round8, thousands, to_local, zero
from ..functions.text import ledger_code
from ..operators.dedup import keep_latest
from ..operators.legs import posting_legs
from ..operators.temporal import holds
from ..specs import MART, OPEN_END, REPORT, REPORT_COLUMNS, TURNOVER, TURNOVER_MART
from ..warehouse import Warehouse
from .load import DetailTables

TURNOVER_COLUMNS = ("on_date", "account_id", "account_number", "debet_amount",
                    "debet_amount_ths", "credit_amount", "credit_amount_ths")

REPORT_PERIOD = ("2018-01-01", "2018-01-31")


def _periods(periods: Sequence[tuple]) -> list:
    return [(as_date(a), as_date(b)) for a, b in periods]


def _period_array(periods: Sequence[tuple]) -> Column:
    return F.array(*[F.struct(F.lit(a).alias("from_date"), F.lit(b).alias("to_date"))
                     for a, b in _periods(periods)])


def _explode_periods(df: DataFrame, keep: Column, periods: Sequence[tuple]) -> DataFrame:
    """Each row once per period for which ``keep(p)`` holds, with from_date and to_date."""
    chosen = F.filter(_period_array(periods), keep)
    return df.select("*", F.inline(chosen))


# ------------------------------------------------------------ daily turnover
def open_intervals_closed(rates: DataFrame) -> DataFrame:
    """Rates whose open intervals end on the day before the next interval of the currency starts.

    The last open interval of a currency never ends. Intervals with an end keep it.
    """
    following = F.lead("data_actual_date").over(Window.partitionBy("currency_rk").orderBy("data_actual_date"))
    return rates.withColumn("data_actual_end_date", F.coalesce(
        "data_actual_end_date", F.date_sub(following, 1), F.lit("9999-12-31").cast("date")))


def legs_in_local_currency(postings: DataFrame, accounts: DataFrame, rates: DataFrame,
                           lo=None, hi=None, extra=()) -> DataFrame:
    """Each posting leg with its valid account version and its amount in local currency.

    Inner join to the account version (legs without one drop out), left
    join to the rate interval of the version's currency; ``local_amount``
    is exact (decimal(33,10)). Overlapping versions or rates give a row
    per match. With ``lo``/``hi`` only postings of those days are read,
    and only versions and rates overlapping them take part. A rate interval
    with a NULL end holds no day (see ``open_intervals_closed``).
    """
    if lo is not None:
        postings = postings.where(F.col("oper_date").between(F.lit(as_date(lo)), F.lit(as_date(hi))))
    legs = posting_legs(postings, keep=()).alias("l")
    versions = accounts.select(
        F.col("account_rk").alias("v_account_rk"), "account_number",
        F.col("currency_rk").alias("v_currency_rk"),
        F.col("data_actual_date").alias("v_start"), F.col("data_actual_end_date").alias("v_end"), *extra)
    rate_iv = rates.select(
        F.col("currency_rk").alias("r_currency_rk"), F.col("reduced_cource").alias("rate"),
        F.col("data_actual_date").alias("r_start"), F.col("data_actual_end_date").alias("r_end"))
    if lo is not None:
        lo_d, hi_d = F.lit(as_date(lo)), F.lit(as_date(hi))
        versions = versions.where((F.col("v_start") <= hi_d) & (F.col("v_end") >= lo_d))
        rate_iv = rate_iv.where((F.col("r_start") <= hi_d) & (F.col("r_end") >= lo_d))
    cond = (legs["account_rk"] == versions["v_account_rk"]) & holds(
        legs["oper_date"], versions["v_start"], versions["v_end"])
    with_version = legs.join(versions, cond, "inner")
    with_rate = with_version.join(
        rate_iv,
        (with_version["v_currency_rk"] == rate_iv["r_currency_rk"])
        & holds(with_version["oper_date"], rate_iv["r_start"], rate_iv["r_end"]),
        "left")
    return with_rate.select(
        "oper_date", "account_rk", "side", "account_number",
        F.col("v_currency_rk").alias("currency_rk"), "rate", "amount",
        to_local(F.col("amount"), F.col("rate")).alias("local_amount"), *extra)


def account_turnover(postings: DataFrame, accounts: DataFrame, rates: DataFrame,
                     lo=None, hi=None) -> DataFrame:
    """The daily turnover mart rows, optionally for the days [lo, hi] only."""
    legs = legs_in_local_currency(postings, accounts, rates, lo, hi)
    debit = F.sum(F.when(F.col("side") == "D", F.col("local_amount")))
    credit = F.sum(F.when(F.col("side") == "C", F.col("local_amount")))
    sums = (legs.groupBy("oper_date", "account_rk", "account_number")
            .agg(round8(debit, TURNOVER).alias("d"), round8(credit, TURNOVER).alias("c"))
            .where(F.col("d").isNotNull() | F.col("c").isNotNull()))
    return sums.select(
        F.col("oper_date").alias("on_date"), F.col("account_rk").alias("account_id"), "account_number",
        F.col("d").alias("debet_amount"), thousands(F.col("d")).alias("debet_amount_ths"),
        F.col("c").alias("credit_amount"), thousands(F.col("c")).alias("credit_amount_ths"))


def narrow_amounts(stored: DataFrame) -> DataFrame:
    """Stored mart rows with amounts as decimal(23,8), or as stored (33,8) if one of them needs more digits."""
    amounts = ("debet_amount", "credit_amount")
    too_large = reduce(Column.__or__, [F.abs(c) >= F.lit(10 ** (MART.precision - MART.scale)) for c in amounts])
    if stored.where(too_large).limit(1).count():
        return stored
    return stored.withColumns({c: F.col(c).cast(MART) for c in amounts})


# ------------------------------------------------------------------ Form 101
def accounts_in_periods(accounts: DataFrame, ledger: DataFrame, periods: Sequence[tuple],
                        versions: str = "latest") -> DataFrame:
    """Accounts in scope per period, classified by the chart of accounts.

    Versions and chart rows are attached to each period they overlap
    (a generator over the requested periods, not a join), then joined
    on (period, ledger code); the chart is small and broadcast by the
    planner. ``versions="latest"`` keeps one row per account and period.
    """
    acc = _explode_periods(
        accounts.select("account_rk", "account_number", "char_type", "currency_rk", "currency_code",
                        "data_actual_date", "data_actual_end_date"),
        lambda p: (F.col("data_actual_date") <= p["to_date"]) & (F.col("data_actual_end_date") >= p["from_date"]),
        periods).withColumn("ledger_account", ledger_code(F.col("account_number")))
    led = _explode_periods(
        ledger.select(F.col("ledger_account").cast("string").alias("ledger_account"), "chapter",
                      "start_date", "end_date"),
        lambda p: (F.col("start_date") <= p["to_date"])
        & (F.coalesce(F.col("end_date"), F.lit(OPEN_END).cast("date")) >= p["from_date"]),
        periods)
    pairs = acc.join(led, ["from_date", "to_date", "ledger_account"], "inner")
    cols = ["from_date", "to_date", "account_rk", "account_number", "char_type", "currency_rk",
            "currency_code", "ledger_account", "chapter"]
    if versions == "all":
        return pairs.select(*cols)
    latest = keep_latest(pairs.select(*cols, "data_actual_date", "start_date"),
                         ["from_date", "to_date", "account_rk"],
                         [F.col("data_actual_date"), F.col("start_date")])
    return latest.select(*cols)


def period_turnover(turnover: DataFrame, scope: DataFrame, periods: Sequence[tuple]) -> DataFrame:
    """Per period and account in scope: sums of the daily ``*_ths`` over the period.

    The mart rows are aggregated per (period, account) first, then joined
    to the scope rows (one per account by default; the all-versions mode's
    several pairs per account multiply the sums, as it did).
    """
    per_period = _explode_periods(
        turnover.select("on_date", "account_id", "debet_amount_ths", "credit_amount_ths"),
        lambda p: (F.col("on_date") >= p["from_date"]) & (F.col("on_date") <= p["to_date"]),
        periods)
    sums = (per_period.groupBy("from_date", "to_date", "account_id")
            .agg(F.sum("debet_amount_ths").alias("deb"), F.sum("credit_amount_ths").alias("cre")))
    keys = scope.select("from_date", "to_date", F.col("account_rk").alias("account_id"))
    joined = sums.join(keys, ["from_date", "to_date", "account_id"], "inner")
    return (joined.groupBy("from_date", "to_date", "account_id")
            .agg(F.sum("deb").cast(MART).alias("deb_amt"), F.sum("cre").cast(MART).alias("cre_amt"))
            .withColumnRenamed("account_id", "account_rk"))


def opening_balances(balances: DataFrame, rates: DataFrame, scope: DataFrame,
                     periods: Sequence[tuple]) -> DataFrame:
    """Per period and account in scope: balance at the previous month end, in thousands.

    Converted at the rate of the balance row's own currency holding that
    date (none means 1). Several holding rates give several rows.
    """
    opening_dates = sorted({prev_month_end(a) for a, _ in _periods(periods)})
    snap = balances.where(F.col("on_date").isin(*opening_dates))
    snap = _explode_periods(
        snap.select("on_date", "account_rk", "currency_rk", "balance_out"),
        lambda p: F.col("on_date") == F.date_sub(F.trunc(p["from_date"], "month"), 1),
        periods)
    in_scope = snap.join(scope.select("from_date", "to_date", "account_rk"),
                         ["from_date", "to_date", "account_rk"], "inner")
    rate_iv = rates.where(F.col("data_actual_date") <= F.lit(opening_dates[-1])).select(
        F.col("currency_rk").alias("r_currency_rk"), F.col("reduced_cource").alias("rate"),
        F.col("data_actual_date").alias("r_start"), F.col("data_actual_end_date").alias("r_end"))
    with_rate = in_scope.join(
        rate_iv, (in_scope["currency_rk"] == rate_iv["r_currency_rk"])
        & holds(in_scope["on_date"], rate_iv["r_start"], rate_iv["r_end"]), "left")
    return with_rate.select("from_date", "to_date", "account_rk",
                            thousands(to_local(F.col("balance_out"), F.col("rate"))).alias("bal_in"))


def form101(scope: DataFrame, turnover: DataFrame, opening: DataFrame) -> DataFrame:
    """Roll each account forward and sum the measures per ledger account, chapter and side."""
    key = ["from_date", "to_date", "account_rk"]
    acc = (scope.join(turnover, key, "left").join(opening, key, "left")
           .withColumns({m: F.coalesce(m, zero()) for m in ("bal_in", "deb_amt", "cre_amt")}))
    side = F.col("char_type")
    acc = acc.withColumns({"bal_out": (
        F.when(side == "A", F.col("bal_in") + F.col("deb_amt") - F.col("cre_amt"))
        .when(side == "P", F.col("bal_in") - F.col("deb_amt") + F.col("cre_amt"))
        .otherwise(zero()))})
    local = is_local(F.col("currency_code"))
    foreign = ~is_local(F.col("currency_code"))
    aggs = []
    for m in ("bal_in", "deb_amt", "cre_amt", "bal_out"):
        aggs.append(F.sum(F.coalesce(F.when(local, F.col(m)), zero())).alias(f"_{m}_rub"))
        aggs.append(F.sum(F.coalesce(F.when(foreign, F.col(m)), zero())).alias(f"_{m}_curr"))
    grouped = acc.groupBy("from_date", "to_date", "ledger_account", "chapter", "char_type").agg(*aggs)
    out = [F.col(c) for c in ("from_date", "to_date", "ledger_account", "chapter", "char_type")]
    for m in ("bal_in", "deb_amt", "cre_amt", "bal_out"):
        rub, curr = F.col(f"_{m}_rub").cast(MART), F.col(f"_{m}_curr").cast(MART)
        out += [rub.alias(f"{m}_rub"), curr.alias(f"{m}_curr"), (rub + curr).cast(MART).alias(f"{m}_total")]
    return grouped.select(*out)


def trial_balance(detail: DetailTables, periods: Sequence[tuple], versions: str = "latest",
                  turnover: Optional[DataFrame] = None, open_ended_rates: bool = False) -> DataFrame:
    """Form 101 rows for each (from_date, to_date) in ``periods``, as one plan.

    ``turnover`` is the daily mart covering the periods; when omitted it
    is computed for just the periods' days. ``open_ended_rates`` reads a
    rate interval with a NULL end as valid until the next one starts.
    """
    periods = _periods(periods)
    lo, hi = min(a for a, _ in periods), max(b for _, b in periods)
    accounts = detail.accounts
    rates = open_intervals_closed(detail.rates) if open_ended_rates else detail.rates
    if turnover is None:
        turnover = account_turnover(detail.postings, accounts, rates, lo, hi)
    else:
        turnover = turnover.where(F.col("on_date").between(F.lit(lo), F.lit(hi)))
    scope = accounts_in_periods(accounts, detail.ledger, periods, versions)
    moves = period_turnover(turnover, scope, periods)
    opening = opening_balances(detail.balances, rates, scope, periods)
    return form101(scope, moves, opening).select(*REPORT_COLUMNS)


# --------------------------------------------------------------------- jobs
def replace_turnover_days(wh: Warehouse, turnover: DataFrame, lo, hi) -> DataFrame:
    """Replace the mart's day slices lo..hi (emptied days included) with ``turnover``."""
    days = [(d,) for d in days_between(lo, hi)]
    stored = wh.replace_slices("dm", TURNOVER_MART.name, turnover.select(*TURNOVER_MART.columns),
                               TURNOVER_MART.partition_by, days,
                               cluster_by=TURNOVER_MART.key)
    return stored.select(*TURNOVER_COLUMNS)


def replace_reports(wh: Warehouse, report: DataFrame, periods: Sequence[tuple]) -> DataFrame:
    """Replace the report table's (from_date, to_date) slices with ``report``."""
    stored = wh.replace_slices("dm", REPORT.name, report.select(*REPORT.columns),
                               REPORT.partition_by, _periods(periods))
    return stored.select(*REPORT_COLUMNS)


def run_account_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily turnover over the whole posting history, written as the mart (one slice per day)."""
    detail = DetailTables(spark, source_dir)
    wh = Warehouse.for_source(spark, source_dir)
    mart = account_turnover(detail.postings, detail.accounts, detail.rates)
    stored = wh.overwrite("dm", TURNOVER_MART.name, mart.select(*TURNOVER_MART.columns),
                          TURNOVER_MART.partition_by, TURNOVER_MART.key)
    return narrow_amounts(stored.select(*TURNOVER_COLUMNS))


def run_legs_in_local_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    detail = DetailTables(spark, source_dir)
    return legs_in_local_currency(detail.postings, detail.accounts, detail.rates)


def run_posting_legs(spark: SparkSession, source_dir: str) -> DataFrame:
    detail = DetailTables(spark, source_dir)
    return posting_legs(detail.postings).select(
        "oper_date", "account_rk", "side", "amount", "credit_account_rk", "debet_account_rk")


def run_turnover_for_day(spark: SparkSession, source_dir: str, day: str = "2018-01-10") -> DataFrame:
    """Recompute one day of the turnover mart and replace exactly that day's slice."""
    detail = DetailTables(spark, source_dir)
    wh = Warehouse.for_source(spark, source_dir)
    rows = account_turnover(detail.postings, detail.accounts, detail.rates, day, day)
    return narrow_amounts(replace_turnover_days(wh, rows, day, day))


def run_trial_balance(spark: SparkSession, source_dir: str, period=REPORT_PERIOD,
                      versions: str = "latest") -> DataFrame:
    """Form 101 for one period; replaces that exact (from_date, to_date) slice of the report table.

    With ``versions="all"`` the result goes to a table of its own, so it
    never replaces the default report.
    """
    detail = DetailTables(spark, source_dir)
    wh = Warehouse.for_source(spark, source_dir)
    report = trial_balance(detail, [period], versions)
    if versions == "all":
        return wh.replace_slices("dm", REPORT.name + "_all_versions", report.select(*REPORT.columns),
                                 REPORT.partition_by, _periods([period])).select(*REPORT_COLUMNS)
    return replace_reports(wh, report, [period])


def run_trial_balance_all_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_trial_balance(spark, source_dir, REPORT_PERIOD, versions="all")


def run_trial_balance_open_rates(spark: SparkSession, source_dir: str,
                                 periods=(REPORT_PERIOD, ("2019-12-01", "2019-12-31"))) -> DataFrame:
    """Form 101 of each period with open rate intervals read as valid; nothing is stored."""
    detail = DetailTables(spark, source_dir)
    reports = [trial_balance(detail, [period], open_ended_rates=True) for period in periods]
    return reduce(DataFrame.unionByName, reports)


def run_accounts_in_period(spark: SparkSession, source_dir: str, period=REPORT_PERIOD) -> DataFrame:
    detail = DetailTables(spark, source_dir)
    scope = accounts_in_periods(detail.accounts, detail.ledger, [period])
    return scope.select("account_rk", "account_number", "char_type", "currency_code",
                        "ledger_account", "chapter")


def run_period_turnover(spark: SparkSession, source_dir: str, period=REPORT_PERIOD) -> DataFrame:
    detail = DetailTables(spark, source_dir)
    lo, hi = period
    scope = accounts_in_periods(detail.accounts, detail.ledger, [period])
    mart = account_turnover(detail.postings, detail.accounts, detail.rates, lo, hi)
    return period_turnover(mart, scope, [period]).select("account_rk", "deb_amt", "cre_amt")


def run_opening_balances(spark: SparkSession, source_dir: str, period=REPORT_PERIOD) -> DataFrame:
    detail = DetailTables(spark, source_dir)
    scope = accounts_in_periods(detail.accounts, detail.ledger, [period])
    return opening_balances(detail.balances, detail.rates, scope, [period]).select("account_rk", "bal_in")


def backfill(wh: Warehouse, detail: DetailTables, lo, hi) -> DataFrame:
    """Rebuild the turnover mart for days lo..hi, then the report of that range.

    One turnover plan covers the whole range (one scan of the postings,
    not one per day). Every write replaces whole slices, so repeating the
    backfill, or running it again after a stop, leaves the same tables.
    """
    rows = account_turnover(detail.postings, detail.accounts, detail.rates, lo, hi)
    mart = replace_turnover_days(wh, rows, lo, hi)
    report = trial_balance(detail, [(lo, hi)], turnover=mart)
    return replace_reports(wh, report, [(lo, hi)])


def run_backfill(spark: SparkSession, source_dir: str, period=REPORT_PERIOD) -> DataFrame:
    detail = DetailTables(spark, source_dir)
    wh = Warehouse.for_source(spark, source_dir)
    return backfill(wh, detail, period[0], period[1])


def run_monthly_series(spark: SparkSession, source_dir: str, first: str = "2017-01-01",
                       last: str = "2019-12-31") -> DataFrame:
    """Form 101 of every calendar month in [first, last] as one plan; one report slice per month."""
    detail = DetailTables(spark, source_dir)
    wh = Warehouse.for_source(spark, source_dir)
    months = calendar_months(first, last)
    report = trial_balance(detail, months)
    return replace_reports(wh, report, months)


def run_f101_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """The January 2018 report ordered for reading: ledger account, chapter, side, NULLs last."""
    from ..operators.order import ordered
    return ordered(run_trial_balance(spark, source_dir), ["ledger_account", "chapter", "char_type"])
