"""Table-to-table merges: upsert, insert-if-absent, update-matched, full merge.

Parquet tables have no MERGE, so each merge is a join plan whose result
replaces the target: an anti-join for inserts, a left join for updates,
one full outer join when both clauses apply. Keys compare with ``=``,
so a NULL key matches nothing, as in SQL.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key the source lacks, plus every source row.

    ``source`` should hold one row per key (see ``keep_latest``).
    """
    kept = target.join(source.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def merge_insert(target: DataFrame, source: DataFrame, on: Sequence[str],
                 where: Optional[Column] = None) -> DataFrame:
    """The target plus source rows that match no target row on ``on``.

    Source duplicates and rows with NULL keys all go in, as with
    ``INSERT ... WHERE NOT EXISTS``. The target is unchanged.
    """
    src = source if where is None else source.where(where)
    tkeys = target.select(*on).dropna(subset=list(on)).distinct()
    fresh = src.join(tkeys, list(on), "left_anti")
    return target.unionByName(fresh.select(*target.columns))


class AmbiguousMatch(ValueError):
    """A target row matches more than one distinct source row."""


def merge_update(target: DataFrame, source: DataFrame, on: Sequence[str], set_cols: Sequence[str],
                 check_unique: bool = True, when: str = "true",
                 assignments: Optional[dict[str, str]] = None) -> DataFrame:
    """Matched target rows take ``set_cols`` from the source; nothing is inserted.

    ``when`` and ``assignments`` are as ``update_when`` and ``assignments`` of
    ``merge``, over the key and ``set_cols`` of the source. When
    ``check_unique`` is set, a key that matches more than one distinct source
    row raises ``AmbiguousMatch`` (one aggregate, only a count reaches the driver).
    """
    src = source.select(*on, *set_cols).distinct()
    if check_unique:
        dup = src.groupBy(*on).count().where(F.col("count") > 1)
        matched_dup = dup.join(target.select(*on).distinct(), list(on), "left_semi").limit(1).count()
        if matched_dup:
            raise AmbiguousMatch(f"a key of {list(on)} matches more than one source row")
    return merge(target, src, on, set_cols, insert=False, update_when=when, assignments=assignments)


def merge(target: DataFrame, source: DataFrame, on: Sequence[str], update_cols: Sequence[str],
          insert: bool = True, update_when: str = "true", insert_when: str = "true",
          assignments: Optional[dict[str, str]] = None) -> DataFrame:
    """Update matched rows' ``update_cols`` from the source and insert unmatched source rows.

    Each clause has a SQL condition over the target row ``t`` and the source
    row ``s``; a row for which it is not true is left as it was, or left out.
    ``assignments`` gives updated rows further values, as SQL by column name.
    One outer join on the key; nothing is deleted. ``source`` should hold one
    row per key.
    """
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.withColumn("_in_s", F.lit(True)).alias("s")
    same_key = F.expr(" AND ".join(f"t.`{k}` = s.`{k}`" for k in on))
    joined = t.join(s, same_key, "full_outer" if insert else "left")
    if insert:
        joined = joined.where(f"t._in_t OR ({insert_when})")
    new = {c: f"s.`{c}`" for c in update_cols} | (assignments or {})

    def value(c: str) -> Column:
        cases = f"WHEN t._in_t IS NULL THEN s.`{c}` " if insert else ""
        if c in new:
            cases += f"WHEN t._in_t AND s._in_s AND ({update_when}) THEN {new[c]} "
        return F.expr(f"CASE {cases}ELSE t.`{c}` END" if cases else f"t.`{c}`").alias(c)

    return joined.select(*map(value, target.columns))
