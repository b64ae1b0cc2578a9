"""Detail loads: delivered rows → validated, de-duplicated detail tables.

Each load splits its input into accepted rows and rejects (with a
reason), collapses repeated keys by the table's rule, and writes the
detail table, the quarantine and a FINISH audit row. The ``*_rows``
functions are pure DataFrame → (good, rejects) plans; ``load_*`` write.

Rules per table:

* postings: rows of one key within a delivery are summed; a later
  delivery (greater ``load_id``) replaces the key's total;
* balances and accounts: the row of the latest delivery, then the
  greatest row number, wins;
* currencies and the chart: the greatest interval end wins, NULL (open)
  counting as greatest;
* rates: the first row in file order (smallest row number) wins.
"""

from __future__ import annotations

from functools import reduce
from typing import Optional

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import consolidate, keep_first, keep_latest, nulls_greatest
from ..operators.merge import upsert
from ..sources.tables import read_source
from ..specs import ACCOUNT, BALANCE, CURRENCY, LEDGER, POSTING, RATE_TABLE, TableSpec
from ..warehouse import Warehouse


def violations(df: DataFrame, spec: TableSpec) -> Column:
    """An array of the rules a row breaks: ``NOT_NULL:<col>`` and ``LENGTH:<col>``.

    Built as one SQL expression, so a wide table costs one call to plan.
    """
    checks = [f"CASE WHEN `{c}` IS NULL THEN 'NOT_NULL:{c}' END" for c in spec.not_null]
    checks += [f"CASE WHEN char_length(`{c}`) > {n} THEN 'LENGTH:{c}' END"
               for c, n in spec.max_length.items()]
    return F.expr(f"filter(array({', '.join(checks)}), v -> v IS NOT NULL)")


def split_valid(df: DataFrame, spec: TableSpec) -> tuple:
    """(accepted rows, rejects with ``error_code`` and ``error_message``).

    Accepted rows are chosen by plain conditions, which reach the scan; the
    list of reasons is built for rejected rows only.
    """
    rules = [f"`{c}` IS NOT NULL" for c in spec.not_null]
    rules += [f"coalesce(char_length(`{c}`), 0) <= {n}" for c, n in spec.max_length.items()]
    valid = " AND ".join(rules) or "true"
    bad = (df.where(f"NOT ({valid})").withColumn("_violations", violations(df, spec))
           .withColumns({"error_code": F.expr("element_at(_violations, 1)"),
                         "error_message": F.expr("array_join(_violations, ', ')")})
           .drop("_violations"))
    return df.where(valid), bad


# --------------------------------------------------------------- pure plans
def latest_delivery(rows: DataFrame) -> DataFrame:
    """The amounts of the greatest ``load_id`` for every posting key, with that ``load_id``.

    Each amount is picked by itself: load_id is unique within a key, so this is
    exact, keeps a NULL amount of the latest delivery, and runs as a hash
    aggregate (a struct-valued pick would need a sort aggregate).
    """
    return rows.groupBy(*POSTING.key).agg(
        F.max_by("credit_amount", "load_id").alias("credit_amount"),
        F.max_by("debet_amount", "load_id").alias("debet_amount"), F.max("load_id").alias("load_id"))


def posting_rows(raw: DataFrame, with_load: bool = False) -> tuple:
    """Postings as loaded: per delivery, rows of a key summed; the latest delivery wins.

    ``with_load`` keeps the ``load_id`` that each row comes from.

    One shuffle on the posting key: the rows are hash-partitioned by
    (oper_date, credit, debet), so both the per-delivery sum and the
    latest-delivery pick run in that partitioning without a second
    exchange. A busy account does not skew it, the key spans dates and
    counterparties.
    """
    good, bad = split_valid(raw, POSTING)
    keys = list(POSTING.key)
    per_load = consolidate(good.repartition(*keys), keys + ["load_id"],
                           ["credit_amount", "debet_amount"])
    columns = [*POSTING.columns, "load_id"] if with_load else POSTING.columns
    return latest_delivery(per_load).select(*columns), bad


def balance_rows(raw: DataFrame) -> tuple:
    good, bad = split_valid(raw, BALANCE)
    latest = keep_latest(good.select(*BALANCE.columns, "load_id", "row_number"),
                         list(BALANCE.key), [F.col("load_id"), F.col("row_number")])
    return latest.select(*BALANCE.columns), bad


def account_rows(raw: DataFrame) -> tuple:
    good, bad = split_valid(raw, ACCOUNT)
    latest = keep_latest(good.select(*ACCOUNT.columns, "load_id", "row_number"),
                         list(ACCOUNT.key), [F.col("load_id"), F.col("row_number")])
    return latest.select(*ACCOUNT.columns), bad


def currency_rows(raw: DataFrame) -> tuple:
    good, bad = split_valid(raw, CURRENCY)
    latest = keep_latest(good.select(*CURRENCY.columns), list(CURRENCY.key),
                         nulls_greatest("data_actual_end_date"))
    return latest.select(*CURRENCY.columns), bad


def rate_rows(raw: DataFrame) -> tuple:
    good, bad = split_valid(raw, RATE_TABLE)
    first = keep_first(good.select(*RATE_TABLE.columns, "row_number"), list(RATE_TABLE.key),
                       [F.col("row_number")])
    return first.select(*RATE_TABLE.columns), bad


def ledger_rows(raw: DataFrame) -> tuple:
    good, bad = split_valid(raw, LEDGER)
    latest = keep_latest(good.select(*LEDGER.columns), list(LEDGER.key), nulls_greatest("end_date"))
    return latest.select(*LEDGER.columns), bad


ROW_RULES = {
    BALANCE.name: (BALANCE, balance_rows),
    CURRENCY.name: (CURRENCY, currency_rows),
    RATE_TABLE.name: (RATE_TABLE, rate_rows),
    POSTING.name: (POSTING, posting_rows),
    ACCOUNT.name: (ACCOUNT, account_rows),
    LEDGER.name: (LEDGER, ledger_rows),
}

# The order of the full detail load.
LOAD_ORDER = ("ft_balance_f", "md_currency_d", "md_exchange_rate_d", "ft_posting_f",
              "md_account_d", "md_ledger_account_s")


class DetailTables:
    """The six detail tables as the loads leave them, as lazy plans over a source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._raw: dict = {}
        self._loaded: dict = {}

    def raw(self, name: str) -> DataFrame:
        """The delivered rows of ``name`` (one plan per instance; DataFrames are immutable)."""
        if name not in self._raw:
            self._raw[name] = read_source(self.spark, self.source_dir, name)
        return self._raw[name]

    def loaded(self, name: str) -> DataFrame:
        if name not in self._loaded:
            self._loaded[name] = ROW_RULES[name][1](self.raw(name))[0]
        return self._loaded[name]

    @property
    def postings(self) -> DataFrame:
        return self.loaded("ft_posting_f")

    @property
    def balances(self) -> DataFrame:
        return self.loaded("ft_balance_f")

    @property
    def accounts(self) -> DataFrame:
        return self.loaded("md_account_d")

    @property
    def currencies(self) -> DataFrame:
        return self.loaded("md_currency_d")

    @property
    def rates(self) -> DataFrame:
        return self.loaded("md_exchange_rate_d")

    @property
    def ledger(self) -> DataFrame:
        return self.loaded("md_ledger_account_s")


class StoredDetailTables(DetailTables):
    """The detail tables as the load jobs stored them in a warehouse.

    Same interface as ``DetailTables``; reads are partition-pruned (the
    posting table is partitioned by day) and skip re-applying the load
    rules, which is how marts run once loads are scheduled separately.
    """

    def __init__(self, wh: Warehouse):
        super().__init__(wh.spark, wh.root)
        self.wh = wh

    def raw(self, name: str) -> DataFrame:
        return self.loaded(name)

    def loaded(self, name: str) -> DataFrame:
        if name not in self._loaded:
            self._loaded[name] = self.wh.read("ds", name).select(*ROW_RULES[name][0].columns)
        return self._loaded[name]


# ------------------------------------------------------------------- writes
def load_table(wh: Warehouse, name: str, raw: DataFrame, audit: bool = True) -> DataFrame:
    """Load one detail table from its delivered rows; returns the stored table.

    Writes the table (whole-table overwrite: the result is a function of
    all deliveries, so a rerun after a stop writes the same table), the
    table's quarantine, and a FINISH row in the load log. A failure logs
    an ERROR row and raises.
    """
    spec, rule = ROW_RULES[name]
    try:
        good, bad = rule(raw)
        stored = wh.overwrite("ds", name, good, spec.partition_by, spec.key)
        wh.quarantine(name, bad)
    except Exception:
        if audit:
            wh.log_load(name, "ERROR", "ERROR")
        raise
    if audit:
        wh.log_load(name, "FINISH", "INFO")
    return stored.select(*spec.columns)


def load_all(wh: Warehouse, source: DetailTables) -> DataFrame:
    """Full detail load of the six tables as one audited job.

    Appends START for 'all', then FINISH (or ERROR, and the job stops) per
    table; returns exactly the audit rows this run appended.
    """
    start = wh.log_load("all", "START", "INFO")
    started_at = start.first()["action_datetime"]
    for name in LOAD_ORDER:
        spec = ROW_RULES[name][0]
        wh.reset("ds", name, spec.schema, spec.partition_by)
    for name in LOAD_ORDER:
        load_table(wh, name, source.raw(name))
    logs = wh.read("logs", "load_logs")
    since = F.lit(started_at.isoformat(sep=" ")).cast("timestamp_ntz")
    return logs.where(F.col("action_datetime") >= since).orderBy("action_datetime")


def apply_deliveries(wh: Warehouse, deliveries: DataFrame, quarantine: str = "ft_posting_f_reload",
                     in_load_order: bool = False) -> list:
    """Apply posting deliveries on top of the stored posting table; returns the days touched.

    The deliveries are consolidated by the load rules (the latest delivery
    winning within them); their keys replace the stored ones. Only the day
    slices they touch are rewritten, so a late or corrected delivery costs
    the size of its days, not of the table. Applying the same deliveries
    again gives the same table. With ``in_load_order`` the table remembers the
    delivery of each row, and a delivery changes only keys that no later one
    has set, so deliveries may arrive in any order.
    """
    good, bad = posting_rows(deliveries, in_load_order)
    wh.quarantine(quarantine, bad, mode="append")
    days = sorted(r[0] for r in good.select("oper_date").distinct().collect())
    if not days:
        return []
    if wh.exists("ds", POSTING.name):
        current = wh.read("ds", POSTING.name).where(F.col("oper_date").isin(*days)).select(*good.columns)
        if in_load_order:
            merged = latest_delivery(current.unionByName(good)).select(*good.columns)
        else:
            merged = upsert(current, good, POSTING.key)
    else:
        merged = good
    wh.replace_slices("ds", POSTING.name, merged, POSTING.partition_by, [(d,) for d in days],
                      cluster_by=POSTING.key)
    return days


def reload_delivery(wh: Warehouse, delivery: DataFrame) -> DataFrame:
    """Load one posting delivery again on top of the loaded posting table, audited.

    Its keys take the delivery's own consolidated totals; other keys keep
    their values. Returns the whole table afterwards.
    """
    apply_deliveries(wh, delivery)
    wh.log_load(POSTING.name, "FINISH", "INFO")
    return wh.read("ds", POSTING.name).select(*POSTING.columns)


def union_all(frames) -> Optional[DataFrame]:
    frames = list(frames)
    return reduce(lambda a, b: a.unionByName(b), frames) if frames else None


# ------------------------------------------------------- jobs over a folder
def _detail_job(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        wh = Warehouse.for_source(spark, source_dir, f"load_{name}")
        return load_table(wh, name, read_source(spark, source_dir, name))
    job.__name__ = f"run_load_{name}"
    job.__doc__ = f"Load {name} from the delivered rows in ``source_dir`` into the warehouse."
    return job


run_load_postings = _detail_job("ft_posting_f")
run_load_balances = _detail_job("ft_balance_f")
run_load_accounts = _detail_job("md_account_d")
run_load_currencies = _detail_job("md_currency_d")
run_load_rates = _detail_job("md_exchange_rate_d")
run_load_ledger = _detail_job("md_ledger_account_s")


def run_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full detail load; returns the seven audit rows it appended."""
    wh = Warehouse.for_source(spark, source_dir, "load_all")
    return load_all(wh, DetailTables(spark, source_dir))


def run_reload_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all posting deliveries, then load the earliest delivery again on top."""
    wh = Warehouse.for_source(spark, source_dir, "reload_postings")
    raw = read_source(spark, source_dir, POSTING.name)
    load_table(wh, POSTING.name, raw)
    first_load = raw.agg(F.min("load_id")).first()[0]
    return reload_delivery(wh, raw.where(F.col("load_id") == F.lit(first_load)))
