"""Streaming loads: batch size and restarts do not change the result."""

import datetime as dt
from decimal import Decimal as D

from ledger_fixture import POSTING_SCHEMA, write_source
from ledgerline.plans import load
from ledgerline.plans.load import DetailTables
from ledgerline.plans.marts import account_turnover
from ledgerline.plans.load import apply_deliveries
from ledgerline.streaming.postings import posting_load_stream, turnover_stream
from ledgerline.warehouse import Warehouse


def deliveries():
    """Made-up deliveries: repeated keys within a load, a correction in a later load, a late row."""
    t = dt.datetime(2018, 2, 1)
    day = dt.date(2018, 1, 9)
    return {
        1: [(0, 1, t, day, 3, 1, D("100.00"), D("100.00")), (1, 1, t, day, 3, 1, D("50.00"), D("50.00")),
            (2, 1, t, day, 3, 2, D("570.00"), D("10.00"))],
        2: [(0, 2, t, dt.date(2018, 1, 10), 2, 4, D("20.00"), D("17.00")),
            (1, 2, t, None, 2, 4, D("1.00"), D("1.00"))],
        3: [(0, 3, t, day, 3, 1, D("7.00"), None)],
        4: [(0, 4, t, dt.date(2017, 6, 1), 3, 1, D("1.00"), D("1.00"))],
    }


def land(spark, folder, loads):
    for load_id, rows in loads.items():
        spark.createDataFrame(rows, POSTING_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/ft_posting_f_{load_id:04d}.parquet")


def expected(spark, loads):
    rows = [r for rs in loads.values() for r in rs]
    good, _ = load.posting_rows(spark.createDataFrame(rows, POSTING_SCHEMA))
    return sorted(map(tuple, good.collect()), key=repr)


def test_stream_load_survives_restart(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    landing, checkpoint = scratch + "/landing", scratch + "/ckpt"
    loads = deliveries()
    land(spark, landing, {k: loads[k] for k in (1, 2)})
    posting_load_stream(spark, landing, wh, checkpoint, files_per_batch=1).awaitTermination()
    land(spark, landing, {k: loads[k] for k in (3, 4)})
    posting_load_stream(spark, landing, wh, checkpoint, files_per_batch=1).awaitTermination()
    got = sorted(map(tuple, wh.read("ds", "ft_posting_f").select(
        "oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount").collect()), key=repr)
    assert got == expected(spark, loads)
    # A third start finds nothing new and changes nothing.
    posting_load_stream(spark, landing, wh, checkpoint).awaitTermination()
    assert wh.read("ds", "ft_posting_f").count() == len(got)


def test_replayed_batch_is_idempotent(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    batch = spark.createDataFrame(deliveries()[1], POSTING_SCHEMA)
    apply_deliveries(wh, batch)
    first = sorted(map(tuple, wh.read("ds", "ft_posting_f").collect()), key=repr)
    apply_deliveries(wh, batch)
    assert sorted(map(tuple, wh.read("ds", "ft_posting_f").collect()), key=repr) == first


def test_stream_turnover_equals_batch(spark, scratch):
    source = write_source(spark, scratch + "/src")
    detail = DetailTables(spark, source)
    wh = Warehouse(spark, scratch + "/wh")
    landing = scratch + "/landing"
    loads = deliveries()
    land(spark, landing, loads)
    turnover_stream(spark, landing, wh, detail, scratch + "/ckpt", files_per_batch=1).awaitTermination()
    rows = [r for rs in loads.values() for r in rs]
    postings, _ = load.posting_rows(spark.createDataFrame(rows, POSTING_SCHEMA))
    want = account_turnover(postings, detail.accounts, detail.rates)
    cols = want.columns
    got = wh.read("dm", "dm_account_turnover_f").select(*cols)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_loads_in_any_order(spark, scratch):
    """A load that lands after a later one doesn't undo it; each load is logged once, by its number."""
    wh = Warehouse(spark, scratch + "/wh")
    landing, checkpoint = scratch + "/landing", scratch + "/ckpt"
    loads = deliveries()
    for load_id in (3, 1, 4, 2):
        land(spark, landing, {load_id: loads[load_id]})
        posting_load_stream(spark, landing, wh, checkpoint).awaitTermination()
    got = wh.read("ds", "ft_posting_f").select(
        "oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount")
    assert sorted(map(tuple, got.collect()), key=repr) == expected(spark, loads)
    # The same loads once more, as after a lost checkpoint.
    posting_load_stream(spark, landing, wh, checkpoint + "2").awaitTermination()
    assert sorted(map(tuple, wh.read("ds", "ft_posting_f").select(*got.columns).collect()), key=repr) == expected(spark, loads)
    assert sorted(r.load_id for r in wh.read("logs", "load_logs").collect()) == [1, 2, 3, 4]
