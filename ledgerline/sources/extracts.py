"""Positional typed scan of delivered ``;`` files held as text lines.

A delivery file arrives as rows ``(file_name, line_no, line)``; line 1
is the header. Fields are split on ``;`` with no quoting and no
trimming, so a space, a carriage return or a decimal comma inside a
field makes it invalid. Each data line gets typed values and, when it
fails, the first failing check:

``FIELD_COUNT`` wrong number of fields, else ``NULL_KEY`` an empty key
field, else ``BAD_DATE`` a date that is not a real calendar date in the
file's pattern, else ``BAD_NUMBER`` any other field that does not parse.

Everything is a native expression over the line; no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..specs import ExtractLayout

_DATE_SHAPES = {"yyyy-MM-dd": r"^\d{4}-\d{2}-\d{2}\z", "dd.MM.yyyy": r"^\d{2}\.\d{2}\.\d{4}\z"}


def parse_int(s: Column) -> Column:
    return F.when(s.rlike(r"^-?\d{1,19}\z"), s.try_cast(T.LongType()))


def parse_date(s: Column, pattern: str) -> Column:
    return F.when(s.rlike(_DATE_SHAPES[pattern]), F.try_to_date(s, pattern))


def parse_decimal(s: Column, precision: int, scale: int) -> Column:
    whole = precision - scale
    shape = rf"^-?\d{{1,{whole}}}(\.\d{{1,{scale}}})?\z"
    return F.when(s.rlike(shape), s.try_cast(T.DecimalType(precision, scale)))


def _field(parts: Column, i: int) -> Column:
    return F.get(parts, i)


def _typed(raw: Column, kind: str, pattern: str) -> tuple:
    """(typed value or NULL, check that fails: non-empty value that did not parse)."""
    empty = raw == F.lit("")
    if kind == "int":
        value = parse_int(raw)
    elif kind == "int32":
        value = F.when(parse_int(raw).isNotNull(), raw.try_cast(T.IntegerType()))
    elif kind == "date":
        value = parse_date(raw, pattern)
    elif kind.startswith("dec:"):
        p, s = (int(x) for x in kind[4:].split(","))
        value = parse_decimal(raw, p, s)
    elif kind.startswith("text:"):
        n = int(kind[5:])
        value = F.when(F.char_length(raw) <= n, raw)
    elif kind == "text":
        value = F.when(~raw.contains("\r"), raw)
    else:
        raise ValueError(kind)
    value = F.when(~empty, value)
    return value, (~empty) & value.isNull()


def parse_lines(lines: DataFrame, layout: ExtractLayout, skip_blank: bool = True) -> DataFrame:
    """Typed columns plus ``error_code`` (NULL for a good line) for every data line.

    Only files whose name starts with the layout's prefix are read; the
    header (line 1) and, when ``skip_blank``, blank lines are left out.
    """
    data = lines.where(F.col("file_name").startswith(layout.prefix) & (F.col("line_no") > 1))
    if skip_blank:
        data = data.where(~F.col("line").rlike(r"^\s*$"))
    data = data.withColumn("_parts", F.split("line", ";", -1))  # a column of its own, so each line is split once
    parts = F.col("_parts")
    n = len(layout.fields)
    values, bad_date, bad_number, null_key = {}, [], [], []
    for i, (name, kind) in enumerate(zip(layout.fields, layout.kinds)):
        raw = _field(parts, i)
        value, fails = _typed(raw, kind, layout.pattern)
        values[name] = value
        empty = raw == F.lit("")
        if name in layout.keys:
            null_key.append(empty)
        elif name in layout.required:
            bad_number.append(empty)
        (bad_date if kind == "date" else bad_number).append(fails)
    any_of = lambda cs: F.greatest(*[F.coalesce(c, F.lit(False)) for c in cs]) if len(cs) > 1 else F.coalesce(cs[0], F.lit(False))
    code = (F.when(F.size(parts) != n, F.lit("FIELD_COUNT"))
            .when(any_of(null_key), F.lit("NULL_KEY"))
            .when(any_of(bad_date) if bad_date else F.lit(False), F.lit("BAD_DATE"))
            .when(any_of(bad_number), F.lit("BAD_NUMBER")))
    good = F.size(parts) == n
    typed = [F.when(good, v).alias(k) for k, v in values.items()]
    return data.select("file_name", "line_no", "line", *typed, code.alias("error_code"))


def good_rows(parsed: DataFrame, layout: ExtractLayout) -> DataFrame:
    return parsed.where(F.col("error_code").isNull()).select("file_name", "line_no", *layout.fields)


def bad_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error_code").isNotNull()).select("file_name", "line_no", "line", "error_code")


# --------------------------------------------------------- report CSV files
REPORT_FILE_PREFIX = "report_"


def strip_quotes(c: Column) -> Column:
    """Remove one pair of double quotes around a field, if present."""
    return F.when(c.rlike(r'^".*"\z'), F.regexp_extract(c, r'^"(.*)"\z', 1)).otherwise(c)
