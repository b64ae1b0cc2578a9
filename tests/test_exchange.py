"""Report feed layout, all-or-nothing import, and the audited full load."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledger_fixture import write_source
from ledgerline.plans import load
from ledgerline.specs import REPORT_COLUMNS, REPORT_MEASURES
from ledgerline.warehouse import Warehouse


def report_row(spark, **values):
    base = {"from_date": dt.date(2018, 1, 1), "to_date": dt.date(2018, 1, 31), "ledger_account": "30102",
            "chapter": "А", "char_type": "A", **{m: D("0") for m in REPORT_MEASURES}}
    base.update(values)
    schema = ("from_date date, to_date date, ledger_account string, chapter string, char_type string, "
              + ", ".join(f"{m} decimal(23,8)" for m in REPORT_MEASURES))
    return spark.createDataFrame([tuple(base[c] for c in REPORT_COLUMNS)], schema)


def test_full_load_audit(spark, scratch):
    folder = write_source(spark, scratch + "/src")
    for name, schema in (("md_currency_d", "currency_rk bigint, data_actual_date date, data_actual_end_date date, "
                                           "currency_code string, code_iso_char string"),):
        spark.createDataFrame([(1, dt.date(2010, 1, 1), None, "810", "RUR")], schema).write.mode(
            "overwrite").parquet(f"{folder}/{name}.parquet")
    wh = Warehouse.for_source(spark, folder, "load_all")
    rows = load.run_load_audit(spark, folder).collect()
    assert len(rows) == 7
    assert (rows[0].source, rows[0].action, rows[0].log_type) == ("all", "START", "INFO")
    assert {r.source for r in rows[1:]} == set(load.LOAD_ORDER)
    assert all(r.action == "FINISH" and r.log_type == "INFO" for r in rows[1:])
    assert all(rows[0].action_datetime <= r.action_datetime for r in rows)
    assert wh.read("ds", "ft_posting_f").count() == 7
    assert wh.read("quarantine", "ft_posting_f").count() == 0
