"""Large inputs get more tasks, not larger ones."""

from pyspark.sql import functions as F

from ledgerline.plans.load import posting_rows
from ledgerline.session import configure


def test_posting_load_splits_large_deliveries(spark):
    configure(spark)
    # Made-up postings between random accounts, some 60 MB when shuffled.
    raw = spark.range(3_000_000).selectExpr(
        "id AS row_number", "1L AS load_id", "timestamp'2018-02-01' AS received_at", "date'2018-01-10' AS oper_date",
        "xxhash64(id) AS credit_account_rk", "xxhash64(id, 1) AS debet_account_rk",
        "CAST(abs(hash(id)) / 100 AS decimal(18,2)) AS credit_amount", "CAST(abs(hash(id)) / 100 AS decimal(18,2)) AS debet_amount")
    tasks = posting_rows(raw)[0].groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(r["count"] for r in tasks) == 3_000_000
