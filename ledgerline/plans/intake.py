"""Intake checks on delivered data: typed scans of raw lines, rejects with
reasons, schema-rule reports and per-delivery consolidation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import consolidate
from ..sources.extracts import bad_lines, good_rows, parse_lines
from ..sources.tables import read_source
from ..specs import ACCOUNT, BALANCE_FILE, EXTRACT_LAYOUTS, POSTING, POSTING_FILE
from ..warehouse import Warehouse


def parse_posting_lines(lines: DataFrame) -> DataFrame:
    """Good data lines of posting files as typed rows (bad lines are left out)."""
    return good_rows(parse_lines(lines, POSTING_FILE), POSTING_FILE)


def coerce_balance_lines(lines: DataFrame) -> DataFrame:
    """Every data line of balance files: typed values and ``ok``; bad lines keep NULL values."""
    parsed = parse_lines(lines, BALANCE_FILE)
    ok = F.col("error_code").isNull()
    return parsed.select("file_name", "line_no", ok.alias("ok"),
                         *[F.when(ok, F.col(c)).alias(c) for c in BALANCE_FILE.fields])


def quarantine_lines(lines: DataFrame, layouts=None) -> DataFrame:
    """Every bad data line of posting, balance and rate files with its reason code."""
    layouts = list(layouts or EXTRACT_LAYOUTS.values())
    parts = [bad_lines(parse_lines(lines, lay)) for lay in layouts]
    return reduce(lambda a, b: a.unionByName(b), parts)


def account_rule_report(raw: DataFrame) -> DataFrame:
    """Every violated schema rule per delivered account row, one row per (row, rule).

    Rules: NOT_NULL:<col>, LENGTH:<col>, DUPLICATE_KEY (another row of the
    same delivery has the same key; every such row), END_BEFORE_START.
    Repeated copies of a row share (load_id, row_number) and report once.
    """
    from .load import violations

    dup = (raw.where(F.col("data_actual_date").isNotNull() & F.col("account_rk").isNotNull())
           .groupBy("load_id", "data_actual_date", "account_rk").agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > 1).drop("_n").withColumn("_dup", F.lit(True)))
    marked = raw.join(dup, ["load_id", "data_actual_date", "account_rk"], "left")
    rules = F.array_union(
        violations(raw, ACCOUNT),
        F.filter(F.array(
            F.when(F.col("_dup"), F.lit("DUPLICATE_KEY")),
            F.when(F.col("data_actual_end_date") < F.col("data_actual_date"), F.lit("END_BEFORE_START"))),
            lambda x: x.isNotNull()))
    return (marked.select("load_id", "row_number", F.explode(rules).alias("rule"))
            .distinct())


def consolidate_posting_keys(raw: DataFrame) -> DataFrame:
    """One row per (delivery, posting key): summed amounts, smallest row number, row count."""
    keys = ["load_id", *POSTING.key]
    good = raw.where(F.col("oper_date").isNotNull() & F.col("credit_account_rk").isNotNull()
                     & F.col("debet_account_rk").isNotNull())
    out = consolidate(good, keys, ["credit_amount", "debet_amount"])
    return out.select(*keys, "row_number", "credit_amount", "debet_amount", "rows")


# --------------------------------------------------------------------- jobs
def run_parse_posting_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_posting_lines(read_source(spark, source_dir, "extract_lines"))


def run_coerce_balance_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return coerce_balance_lines(read_source(spark, source_dir, "extract_lines"))


def run_quarantine_extract_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bad delivered lines with reasons, appended to the quarantine; returns this run's rejects."""
    wh = Warehouse.for_source(spark, source_dir)
    rejects = quarantine_lines(read_source(spark, source_dir, "extract_lines"))
    run = F.lit(spark.range(1).select(F.current_timestamp()).first()[0])
    stamped = rejects.withColumn("quarantined_at", run)
    wh.quarantine("extract_lines", stamped, mode="append")
    return wh.read("quarantine", "extract_lines").where(F.col("quarantined_at") == run).drop("quarantined_at")


def run_enforce_account_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    return account_rule_report(read_source(spark, source_dir, "md_account_d"))


def run_consolidate_posting_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return consolidate_posting_keys(read_source(spark, source_dir, "ft_posting_f"))
