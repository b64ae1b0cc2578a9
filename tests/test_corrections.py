"""Small cases worked out by hand for rules that are easy to get wrong."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from ledger_fixture import d, write_source
from ledgerline.plans import checks, load, marts, prepare, reports
from ledgerline.streaming import postings as streaming
from ledgerline.warehouse import Warehouse

RATES = "currency_rk long, data_actual_date date, data_actual_end_date date, reduced_cource decimal(14,8)"


def test_interval_that_ends_before_it_starts_holds_no_day(spark):
    rates = spark.createDataFrame([(1, d("2018-01-05"), d("2018-01-02"), D(60)),
                                   (1, d("2018-01-01"), d("2018-01-01"), D(60))], RATES)
    gaps = checks.rate_gaps(rates, "2018-01-01", "2018-01-05").collect()
    assert sorted(str(r.day) for r in gaps) == ["2018-01-02", "2018-01-03", "2018-01-04", "2018-01-05"]


def test_open_currency_version_holds_every_later_day(spark):
    rows = spark.createDataFrame([(d("2061-05-01"), 1)], "on_date date, currency_rk long")
    lookup = spark.createDataFrame([(1, d("2018-01-01"), None, "USD")],
                                   "currency_rk long, data_actual_date date, data_actual_end_date date, code string")
    assert prepare.recode(rows, lookup, "currency_rk", "on_date", "code").first().code == "USD"


def test_revaluation_needs_the_previous_snapshot_only(spark):
    balances = spark.createDataFrame([(d("2018-01-31"), 7, 1, D("10.00"))],
                                     "on_date date, account_rk long, currency_rk long, balance_out decimal(18,2)")
    accounts = spark.createDataFrame([(7, "840")], "account_rk long, currency_code string")
    rates = spark.createDataFrame([(1, d("2018-01-01"), d("2018-02-10"), D("60")),
                                   (1, d("2018-02-11"), d("2018-03-10"), D("62.5"))], RATES)
    assert [tuple(r) for r in reports.revaluation(balances, accounts, rates).collect()] == [
        (7, d("2018-02-28"), D("25.00"))]


def test_failed_write_leaves_the_table(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    wh.overwrite("ds", "numbers", spark.range(3))
    with pytest.raises(Exception):
        wh.overwrite("ds", "numbers", spark.range(5).selectExpr("raise_error('stopped') AS id"))
    assert wh.read("ds", "numbers").count() == 3


def test_streams_read_a_table_of_several_files(spark, scratch):
    one = write_source(spark, os.path.join(scratch, "one"))
    many = write_source(spark, os.path.join(scratch, "many"))
    table = spark.read.parquet(f"{one}/ft_posting_f.parquet")
    table.repartition(3).write.mode("overwrite").parquet(f"{many}/ft_posting_f.parquet")
    for job in (streaming.run_late_arrival_monitor, streaming.run_streaming_posting_load):
        first, second = (sorted(map(tuple, job(spark, folder).collect()), key=repr) for folder in (one, many))
        assert first and first == second
    loaded = sorted(map(tuple, load.run_load_postings(spark, many).collect()), key=repr)
    assert loaded == second


def test_results_stay_readable_while_tables_change(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    day = [dt.date(2018, 1, k) for k in (1, 2, 3)]
    whole = wh.overwrite("dm", "t", spark.createDataFrame([(1, day[0]), (2, day[1])], "v int, day date"), ["day"])
    seen = wh.read("dm", "t")
    slices = wh.replace_slices("dm", "t", whole.selectExpr("v * 10 AS v", "day").where("v = 20"), ["day"], [(day[1],)])
    emptied = wh.replace_slices("dm", "t", whole.limit(0), ["day"], [(day[0],), (day[2],)])
    wh.append("dm", "t", spark.createDataFrame([(7, day[2])], "v int, day date"))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, seen.collect())) == [(1, day[0]), (2, day[1])]
    assert [tuple(r) for r in slices.collect()] == [(20, day[1])]
    assert emptied.count() == 0
    assert sorted(map(tuple, wh.read("dm", "t").collect())) == [(7, day[2]), (20, day[1])]
    wh.overwrite("dm", "t", wh.read("dm", "t").where("v = 7"))
    assert [tuple(r) for r in wh.read("dm", "t").collect()] == [(7, day[2])]
    later = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(minutes=1)
    assert len(wh.replaced_folders("dm", "t", later)) == 4
    assert wh.replaced_folders("dm", "t", later - dt.timedelta(days=1)) == []


def test_turnover_stays_readable_after_later_jobs(spark, scratch):
    folder = write_source(spark, scratch + "/src")
    turnover = marts.run_account_turnover(spark, folder)
    rows = sorted(map(tuple, turnover.collect()), key=repr)
    marts.run_turnover_for_day(spark, folder)
    marts.run_backfill(spark, folder)
    assert sorted(map(tuple, turnover.collect()), key=repr) == rows
