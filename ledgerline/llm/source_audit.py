"""How far the word distributions of sources differ, in each language.

Equal texts of a language collapse into one, with the number of copies in each
source, so a text is split into terms once however often it was crawled. Its
term counts are then weighted by the copies. A source's terms are compared with
those of every other source; terms that a source lacks have the same smoothed
probability, so only terms that occur are visited one by one.

A term's probability is smoothed by one occurrence and rounded to billionths,
and all sums are whole numbers, so results don't depend on the order of work.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.bit_table import bit_table, present
from ledgerline.llm.shared_tables import stored

#: Documents of a language that a term must stand in.
DOCUMENTS = 3
#: Terms reported for a source.
TERMS = 200
#: Bits of the table that tells which texts may have copies.
TABLE_BITS = 24

_TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_COUNTS = pa.map_(pa.string(), pa.int64())


@F.arrow_udf(T.MapType(T.StringType(), T.LongType()))
def term_counts(texts: pa.Array) -> pa.Array:
    """How often each term stands in a text: runs of ASCII letters, in lower case, and other characters."""
    counts = [Counter(_TERM.findall(t.as_buffer().to_pybytes().translate(_LOWER))) for t in texts.cast(pa.binary())]
    ends = [0]
    for found in counts:
        ends.append(ends[-1] + len(found))
    terms = pa.array([t for found in counts for t in found], pa.binary()).cast(pa.string())
    numbers = pa.array([n for found in counts for n in found.values()], pa.int64())
    return pa.MapArray.from_arrays(pa.array(ends, pa.int32()), terms, numbers).cast(_COUNTS)


def distinct_texts(documents: DataFrame) -> DataFrame:
    """Each different text of a ``lang``, with ``copies``: how many rows of each source hold it. Null reads as empty.

    A table of fixed size tells texts that may have copies. Only those are shuffled; all others stay where they are.
    """
    rows = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    rows = rows.withColumn("place", F.xxhash64("lang", "text"))
    table = bit_table(rows.groupBy("place").count().where("count > 1").select("place"), TABLE_BITS)

    @F.arrow_udf(T.BooleanType())
    def repeated(places: pa.Array) -> pa.Array:
        return pa.array(present(table.value, places.to_numpy()))

    rows = rows.withColumn("repeated", repeated("place"))
    single = rows.where("NOT repeated").select("lang", "text", F.array(F.struct("source", F.expr("1L AS n"))).alias("copies"))
    rows = rows.where("repeated").withColumn("digest", F.unhex(F.sha2("text", 256)))
    copies = (rows.groupBy("lang", "digest", "source").agg(F.count("*").alias("n"))
              .groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies")))
    texts = rows.groupBy("lang", "digest").agg(F.first("text").alias("text")).join(copies, ["lang", "digest"])
    return single.union(texts.select("lang", "text", "copies"))


def kept_terms(texts: DataFrame, documents: int = DOCUMENTS) -> DataFrame:
    """``lang``, ``source``, ``term`` and ``n``: occurrences of the terms in at least ``documents`` documents of a language."""
    rows = texts.select("lang", "copies", F.explode(term_counts("text")).alias("term", "times"))
    counted = stored(rows.select("lang", "term", "times", F.inline("copies")).groupBy("lang", "source", "term")
                     .agg(F.sum(F.col("times") * F.col("n")).alias("n"), F.sum("n").alias("documents")), "terms")
    spread = counted.groupBy("lang", "term").agg(F.sum("documents").alias("all")).where(F.col("all") >= documents)
    return counted.join(spread, ["lang", "term"]).select("lang", "source", "term", "n")


def probability(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10**9 * (n + 1) / (total + terms)), in two steps so that 64 bits hold counts up to 10**14."""
    whole, first, second = total + terms, 32_000, 31_250
    scaled = (n + 1) * first
    return 1 + _div(scaled, whole) * second + _div((scaled % whole) * second, whole)


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _distance(p: Column, q: Column) -> Column:
    return _div((p - q) * (p - q), q)


def _groups(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Every source of a language with its occurrences, the language's number of terms, and ``p0``, that of a term it lacks."""
    names = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = terms.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    groups = names.join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0)
    return groups.withColumn("p0", F.when(F.col("terms") > 0, probability(F.lit(0), F.col("total"), F.col("terms"))))


def source_pairs(groups: DataFrame, terms: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``other`` and ``value``: the distance of a source from each other one, over all terms.

    Starts as if neither source had any term, and adds what terms change that
    one has, and then those that both have. The first depend only on how often a term occurs.
    """
    other = groups.select("lang", F.col("source").alias("other"), F.col("p0").alias("q0"))
    pair = groups.join(other, "lang").where("source != other")
    p, q, p0, q0 = (F.col(c) for c in ("p", "q", "p0", "q0"))
    start = pair.select("lang", "source", "other", F.coalesce(F.col("terms") * _distance(p0, q0), F.lit(0)).alias("value"))
    equal = terms.groupBy("lang", "source", "p", "p0").agg(F.count("*").alias("times")).join(other, "lang").where("source != other")
    times = F.col("times")
    alone = equal.select("lang", F.inline(F.array(
        F.struct("source", "other", (times * (_distance(p, q0) - _distance(p0, q0))).alias("value")),
        F.struct(F.col("other").alias("source"), F.col("source").alias("other"),
                 (times * (_distance(q0, p) - _distance(q0, p0))).alias("value")))))
    same = terms.select("lang", "term", F.col("source").alias("other"), F.col("p").alias("q"), F.col("p0").alias("q0"))
    both = terms.join(same, ["lang", "term"]).where("source != other").select(
        "lang", "source", "other",
        (_distance(p, q) - _distance(p, q0) - _distance(p0, q) + _distance(p0, q0)).alias("value"))
    return start.union(alone).union(both).groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))


def outstanding_terms(terms: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term`` and ``value`` of terms that a source uses more than its language does."""
    overall = terms.groupBy("lang", "term", "lang_total", "terms").agg(F.sum("n").alias("all"))
    overall = overall.select("lang", "term", probability(F.col("all"), F.col("lang_total"), F.col("terms")).alias("q"))
    return terms.join(overall, ["lang", "term"]).where("p > q").select(
        "lang", "source", "term", _distance(F.col("p"), F.col("q")).alias("value"))


def _ranked(rows: DataFrame, part: str, item: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), item)
    return rows.select("lang", "source", F.lit(part).alias("part"), F.col(item).alias("item"), "value",
                       F.row_number().over(order).alias("rank"))


def audit_sources(documents: DataFrame, documents_of_term: int = DOCUMENTS, terms_of_source: int = TERMS) -> DataFrame:
    """For each source of a language: its distance from every other one, and the terms that stand out in it.

    ``part`` is ``pair`` (``item``: the other source) or ``term`` (the
    ``terms_of_source`` highest). Ranks start at 1 and equal values rank by item. Null
    texts, languages and sources read as empty; a source without terms is compared too. Every row counts as a
    document, also one with a repeated id. A language with one source has no pairs.
    """
    terms = stored(kept_terms(distinct_texts(documents), documents_of_term), "kept")
    groups = stored(_groups(documents, terms), "groups")
    known = terms.join(groups, ["lang", "source"])
    known = known.withColumn("p", probability(F.col("n"), F.col("total"), F.col("terms")))
    top = _ranked(outstanding_terms(known), "term", "term").where(F.col("rank") <= terms_of_source)
    return _ranked(source_pairs(groups, known), "pair", "other").union(top)


#: The same figures for a table ``documents``, for DuckDB.
AUDIT_SQL = r"""
WITH d AS (
    SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        list_filter(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[\x00-\x60\x7B-\x7F]+'), lambda x: x != '') AS words,
        row_number() OVER () AS id
    FROM documents),
w AS (SELECT lang, source, id, unnest(words) AS term FROM d),
kept AS (SELECT lang, term FROM w GROUP BY ALL HAVING count(DISTINCT id) >= 3),
sized AS (SELECT lang, count(*) AS v FROM kept GROUP BY lang),
c AS (SELECT lang, source, term, count(*) AS n FROM w JOIN kept USING (lang, term) GROUP BY ALL),
g AS (SELECT DISTINCT lang, source FROM d),
filled AS (
    SELECT lang, source, term, coalesce(n, 0) AS n
    FROM g JOIN kept USING (lang) LEFT JOIN c USING (lang, source, term)),
p AS (
    SELECT lang, source, term, n,
        1 + (1000000000::HUGEINT * (n + 1)) // (sum(n) OVER (PARTITION BY lang, source) + v) AS p
    FROM filled JOIN sized USING (lang)),
whole AS (
    SELECT lang, term, 1 + (1000000000::HUGEINT * (sum(n) + 1)) // (sum(sum(n)) OVER (PARTITION BY lang) + any_value(v)) AS q
    FROM filled JOIN sized USING (lang) GROUP BY lang, term),
pairs AS (
    SELECT a.lang, a.source, b.source AS item, coalesce(f.value, 0) AS value
    FROM g a JOIN g b ON a.lang = b.lang AND a.source != b.source
    LEFT JOIN (
        SELECT x.lang, x.source, y.source AS other, sum(((x.p - y.p) * (x.p - y.p)) // y.p) AS value
        FROM p x JOIN p y ON x.lang = y.lang AND x.term = y.term AND x.source != y.source GROUP BY ALL) f
    ON f.lang = a.lang AND f.source = a.source AND f.other = b.source),
found AS (
    SELECT lang, source, 'pair' AS part, item, value FROM pairs
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q)) // q FROM p JOIN whole USING (lang, term) WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM found QUALIFY part = 'pair' OR rank <= 200
"""
