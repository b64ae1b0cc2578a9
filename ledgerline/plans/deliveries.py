"""Loading a folder of delivered ``;`` files into the detail tables, and what types delivered files hold.

The name of a file starts with its kind. Files apply in ascending name: a
later file replaces the keys it repeats. All files are read once and kept as
numbered lines, which say later what was delivered; each table is then
loaded from its lines by the rules of ``plans.load``. Lines that don't parse
go to the quarantine with a reason, the others to their table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.dedup import keep_latest
from ..session import configure
from ..sources.extracts import bad_lines, good_rows, parse_date, parse_lines
from ..sources.files import delivered_lines
from ..sources.tables import read_source
from ..specs import DELIVERY_LAYOUTS, RATE_TABLE
from ..warehouse import Warehouse
from .exchange import csv_lines
from .load import LOAD_ORDER, ROW_RULES, DetailTables, load_all


class DeliveredFiles(DetailTables):
    """The rows of delivered files as the load rules expect them: the file is the delivery, the line its row."""

    def __init__(self, spark: SparkSession, lines: DataFrame):
        super().__init__(spark, "")
        self.parsed = {layout.target: (layout, parse_lines(lines, layout)) for layout in DELIVERY_LAYOUTS}

    def raw(self, name: str) -> DataFrame:
        layout, parsed = self.parsed[name]
        rows = good_rows(parsed, layout).drop("row_number")
        if name == RATE_TABLE.name:  # of a key, the first line of the latest file counts
            rows = keep_latest(rows, list(RATE_TABLE.key), [F.col("file_name"), -F.col("line_no")])
        return rows.withColumnsRenamed({"file_name": "load_id", "line_no": "row_number"})

    def rejects(self) -> DataFrame:
        return reduce(DataFrame.unionByName, [bad_lines(parsed) for _, parsed in self.parsed.values()])


def load_delivered_files(wh: Warehouse, folder: str) -> DataFrame:
    """Load the files of ``folder`` into the emptied detail tables; returns the audit rows of the run.

    Bad lines are in the quarantine ``delivered_lines``, with ``error_code``;
    rows that break a rule of their table are in the quarantine of the table.
    """
    configure(wh.spark)
    # Sorted by file, so that each table reads the lines of its kind only, from few files however many were delivered.
    order = ["file_name", "line_no"]
    lines = delivered_lines(wh.spark, folder).repartitionByRange(*order).sortWithinPartitions(*order)
    delivered = DeliveredFiles(wh.spark, wh.overwrite("ds", "delivered_lines", lines))
    wh.quarantine("delivered_lines", delivered.rejects())
    return load_all(wh, delivered)


def stored_records(wh: Warehouse) -> DataFrame:
    """The rows of all detail tables as text: ``table_name`` and ``record``, the columns joined with ``;``."""
    tables = [csv_lines(wh.read("ds", name).select(*ROW_RULES[name][0].columns)).select(
        F.lit(name).alias("table_name"), F.col("line").alias("record")) for name in LOAD_ORDER]
    return reduce(DataFrame.unionByName, tables)


# ------------------------------------------------------------ inferred types
def _fields(line, first_line):
    """A line's fields without a byte-order mark, an ending carriage return and quotes around a field."""
    text = F.when(first_line, F.regexp_replace(line, "^\ufeff", "")).otherwise(line)
    quoted = lambda x: x.startswith('"') & x.endswith('"') & (F.length(x) > 1)
    return F.transform(F.split(F.regexp_replace(text, "\r\\z", ""), ";", -1),
                       lambda x: F.when(quoted(x), F.substring(x, F.lit(2), F.length(x) - 2)).otherwise(x))


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """The type of every column of every file, and whether files of one kind disagree on it.

    A type is inferred by aggregates that merge in any order, so files are
    read in parts and lines may come shuffled or twice. Columns are those of the header, line 1.
    """
    fields = lines.select("file_name", "line_no", F.posexplode(_fields(F.col("line"), F.col("line_no") == 1)).alias("place", "value"))
    header = fields.where("line_no = 1").select("file_name", "place", F.col("value").alias("column_name")).distinct()
    value = F.col("value")
    date = F.coalesce(parse_date(value, "yyyy-MM-dd"), parse_date(value, "dd.MM.yyyy"))
    fits = {"bigint": value.rlike(r"^-?[0-9]+\z") & value.try_cast(T.LongType()).isNotNull(),
            "decimal": value.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), "date": date.isNotNull()}
    found = (fields.where((F.col("line_no") != 1) & (value != "")).groupBy("file_name", "place")
             .agg(*[F.bool_and(test).alias(kind) for kind, test in fits.items()]))
    kind = F.coalesce(*[F.when(F.col(kind), F.lit(kind)) for kind in fits], F.lit("string"))
    same = Window.partitionBy(F.substring_index("file_name", "_", 1), "column_name")
    return (header.join(found, ["file_name", "place"], "left").withColumn("inferred_type", kind)
            .select("file_name", (F.col("place") + 1).alias("position"), "column_name", "inferred_type",
                    (F.min("inferred_type").over(same) != F.max("inferred_type").over(same)).alias("differs")))


def run_delivered_file_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    return infer_file_schemas(read_source(spark, source_dir, "extract_lines"))
