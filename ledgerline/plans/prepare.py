"""Data preparation jobs: cleaning text keys, cutting composite codes,
profiling columns, calendar attributes, ageing, recoding through a lookup
and rendering text feeds. All are native column expressions."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_all_space
from ..operators.dedup import keep_latest
from ..operators.temporal import holds
from ..sources.tables import read_source
from ..warehouse import Warehouse
from .load import DetailTables
from .marts import account_turnover

_SPACE = r"^\s+|\s+$"


def standardize_account_text(raw: DataFrame) -> DataFrame:
    """Account number without white space; side letter trimmed, upper case, Cyrillic А/П as A/P;
    currency code trimmed and left-padded with '0' to 3 characters."""
    side = F.translate(F.upper(F.regexp_replace("char_type", _SPACE, "")), "АП", "AP")
    code = F.regexp_replace("currency_code", _SPACE, "")
    padded = F.when(F.char_length(code) < 3, F.lpad(code, 3, "0")).otherwise(code)
    return raw.select("load_id", "row_number", "account_rk",
                      strip_all_space(F.col("account_number")).alias("account_number_clean"),
                      side.alias("char_type_clean"), padded.alias("currency_code_clean"))


def split_account_number(accounts: DataFrame) -> DataFrame:
    """Ledger account (1-5), currency (6-8), control digit (9), branch (10-13), serial (14-20)."""
    n = F.col("account_number")
    currency_part = F.substring(n, 6, 3)
    return accounts.select(
        "account_rk", "data_actual_date",
        F.substring(n, 1, 5).alias("ledger_account"), currency_part.alias("currency_part"),
        F.substring(n, 9, 1).alias("control_digit"), F.substring(n, 10, 4).alias("branch"),
        F.substring(n, 14, 7).alias("serial"),
        n.rlike(r"^[0-9]{20}$").alias("well_formed"),
        (currency_part == F.col("currency_code")).alias("currency_matches"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, numeric and alphabetic values, text lengths, distinct values.

    The table is unpivoted to (column, text form) and aggregated per
    column; the distinct count is planned as a two-level aggregate, so no
    task holds a whole column.
    """
    text = [F.struct(F.lit(c).alias("column_name"),
                     (F.date_format(F.col(c), "yyyy-MM-dd") if dict(df.dtypes)[c] == "date"
                      else F.col(c).cast("string")).alias("v")) for c in df.columns]
    long = df.select(F.inline(F.array(*text)))
    v = F.col("v")
    return (long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(v.rlike(r"^[0-9]+$")).alias("numeric"),
        F.count_if(v.rlike(r"^\p{L}+$")).alias("alphabetic"),
        F.min(F.char_length(v)).cast("int").alias("min_length"),
        F.max(F.char_length(v)).cast("int").alias("max_length"),
        F.count_distinct(v).alias("distinct_values")))


def iso_week_day(d: Column) -> Column:
    return ((F.dayofweek(d) + 5) % 7 + 1).cast("int")


def add_calendar(df: DataFrame, col: str = "oper_date") -> DataFrame:
    d = F.col(col)
    start, end = F.trunc(d, "month"), F.last_day(d)
    return df.select(
        *[F.col(c) for c in df.columns],
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        start.alias("month_start"), end.alias("month_end"),
        F.date_sub(start, 1).alias("previous_month_end"), iso_week_day(d).alias("iso_week_day"),
        (d == end).alias("is_month_end"))


def whole_months(since: Column, until: Column) -> Column:
    """Whole months from ``since`` to ``until`` (negative when ``since`` is later).

    A month is whole once the same day of month is reached, or the last
    day of a month too short to have it.
    """
    def forward(a: Column, b: Column) -> Column:
        raw = (F.year(b) - F.year(a)) * 12 + (F.month(b) - F.month(a))
        reached = (F.dayofmonth(b) >= F.dayofmonth(a)) | (b == F.last_day(b))
        return F.when(reached, raw).otherwise(raw - 1)
    return F.when(since <= until, forward(since, until)).otherwise(-forward(until, since)).cast("int")


def account_tenure(accounts: DataFrame, as_of) -> DataFrame:
    at = F.lit(as_of).cast("date")
    per = accounts.groupBy("account_rk").agg(
        F.min("data_actual_date").alias("opened"),
        F.max(holds(at, F.col("data_actual_date"), F.col("data_actual_end_date"))).alias("active"))
    return per.select("account_rk", "opened", F.datediff(at, F.col("opened")).alias("age_days"),
                      whole_months(F.col("opened"), at).alias("age_months"),
                      F.coalesce("active", F.lit(False)).alias("active"))


def recode(df: DataFrame, lookup: DataFrame, key: str, at: str, code: str, default: str = "UNKNOWN") -> DataFrame:
    """Map ``key`` to ``code`` through a versioned lookup valid at ``at`` (NULL end open),
    the latest version winning; unmatched rows get ``default`` and matched = false."""
    lk = lookup.select(F.col(key).alias("_k"), F.col(code).alias("_code"),
                       F.col("data_actual_date").alias("_start"), F.col("data_actual_end_date").alias("_end"))
    cond = (df[key] == lk["_k"]) & (df[at] >= lk["_start"]) & (lk["_end"].isNull() | (df[at] <= lk["_end"]))
    joined = df.join(lk, cond, "left")
    cols = [c for c in df.columns]
    picked = keep_latest(joined.select(*cols, "_code", "_start", (F.col("_k").isNotNull()).alias("_hit")),
                         cols, [F.col("_start")])
    return picked.select(*cols, F.when(F.col("_hit"), F.col("_code")).otherwise(F.lit(default)).alias(code),
                         F.col("_hit").alias("matched"))


def turnover_feed(turnover: DataFrame) -> DataFrame:
    """One '|' line per mart row: dd.MM.yyyy, account number, debit and credit with 2 places."""
    def money(c):
        return F.coalesce(F.round(F.col(c), 2).cast("decimal(25,2)").cast("string"), F.lit(""))
    return turnover.select(F.concat_ws("|", F.date_format("on_date", "dd.MM.yyyy"),
                                       F.coalesce(F.col("account_number"), F.lit("")),
                                       money("debet_amount"), money("credit_amount")).alias("line"))


# --------------------------------------------------------------------- jobs
def run_standardize_account_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return standardize_account_text(read_source(spark, source_dir, "md_account_d"))


def run_split_account_number(spark: SparkSession, source_dir: str) -> DataFrame:
    return split_account_number(DetailTables(spark, source_dir).accounts)


def run_profile_extract_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_columns(read_source(spark, source_dir, "md_account_d"))


def run_posting_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    postings = DetailTables(spark, source_dir).postings
    return add_calendar(postings.select("oper_date", "credit_account_rk", "debet_account_rk"))


def run_account_tenure(spark: SparkSession, source_dir: str, as_of: str = "2018-01-31") -> DataFrame:
    return account_tenure(DetailTables(spark, source_dir).accounts, as_of)


def run_recode_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    d = DetailTables(spark, source_dir)
    bal = d.balances.select("on_date", "account_rk", "currency_rk")
    return recode(bal, d.currencies, "currency_rk", "on_date", "code_iso_char")


def run_format_turnover_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.for_source(spark, source_dir)
    d = DetailTables(spark, source_dir)
    lines = turnover_feed(account_turnover(d.postings, d.accounts, d.rates))
    path = f"{wh.root}/exports/turnover_feed"
    lines.write.mode("overwrite").text(path)
    return spark.read.text(path).select(F.col("value").alias("line"))
