"""Alternative execution paths give the same results as the default one."""

from conftest import data_dir
from ledger_fixture import write_source
from ledgerline.plans import load, marts
from ledgerline.plans.load import DetailTables, StoredDetailTables
from ledgerline.warehouse import Warehouse


def test_marts_from_stored_detail_tables(spark, scratch):
    folder = write_source(spark, scratch + "/src")
    for name in ("md_currency_d",):
        spark.createDataFrame([], "currency_rk bigint, data_actual_date date, data_actual_end_date date, "
                                  "currency_code string, code_iso_char string").write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    wh = Warehouse.for_source(spark, folder)
    load.load_all(wh, DetailTables(spark, folder)).collect()
    period = [marts.REPORT_PERIOD]
    stored = sorted(map(tuple, marts.trial_balance(StoredDetailTables(wh), period).collect()))
    fresh = sorted(map(tuple, marts.trial_balance(DetailTables(spark, folder), period).collect()))
    assert stored == fresh


def test_busy_accounts_are_split(spark):
    """Without broadcasts the result stays the same, and tasks of busy accounts are split."""
    def turnover():
        detail = DetailTables(spark, data_dir("sf0.01"))
        return marts.account_turnover(detail.postings, detail.accounts, detail.rates)

    plain = sorted(map(tuple, turnover().collect()), key=repr)
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
             "spark.sql.shuffle.partitions": "40",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.3",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}
    before = {key: spark.conf.get(key) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        split = turnover()
        assert sorted(map(tuple, split.collect()), key=repr) == plain
        assert "skew=true" in split._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
