"""Remove boilerplate: lines, and runs of lines, that stand on many different sites.

Short lines such as "Yes." return by chance, on more sites the larger the
corpus. So a line shorter than ``LINE_CHARS`` is boilerplate only beside a line that it
regularly stands next to: the pair is on many sites, and in at least half of
the documents that have the rarer one of the two. Shares do not grow with the corpus.

Each line and pair gets a HyperLogLog sketch of its sites, merged from what each task has
seen. Those with fewer occurrences than ``SITES`` are done with then. Where a sketch's estimate lies too near
the limit to tell, the sites are counted exactly. The document with the
smallest id keeps a boilerplate line, so nothing is lost altogether.

Copies of a whole text on many sites are no boilerplate. They stay as they are,
for a comparison of whole documents to find.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SITES = 8
#: Characters from which a line is no chance repeat.
LINE_CHARS = 20
#: log2 of a sketch's buckets; its standard error is about 1.04 / sqrt(buckets).
SKETCH_BITS = 10
#: Estimates within this share of the limit, over three standard errors, are counted exactly.
MARGIN = 0.1
#: Characters that a near copy has at least for each line of its own; one changed word makes a line its own.
COPY_CHARS = 50

_LINES = "split(text, '\n')"
#: Lines with a character other than blanks: place, hash and length.
_SOLID = f"""filter(transform({_LINES}, (x, i) ->
    struct(i AS place, xxhash64(trim(x)) AS line, length(trim(x)) AS size)), x -> x.size > 0)"""
#: Neighbours among these of which one is short.
_PAIRS = f"""filter(zip_with(slice(solid, 1, greatest(size(solid) - 1, 0)), slice(solid, 2, size(solid)), (x, y) ->
    struct(xxhash64(x.line, y.line) AS line, x AS one, y AS other)),
    x -> least(x.one.size, x.other.size) < {LINE_CHARS})"""


def _line_hashes(documents: DataFrame, site: str) -> DataFrame:
    """One row per different line and pair of lines in each document; a pair has the hashes of its lines too."""
    solid = documents.select(F.col("doc_id"), F.col(site).cast("string").alias("site"), F.expr(_SOLID).alias("solid"))
    found = F.expr(f"""array_distinct(concat(
        transform(solid, x -> struct(x.line AS line, x.size >= {LINE_CHARS} AS long,
                                     CAST(NULL AS BIGINT) AS one, CAST(NULL AS BIGINT) AS other)),
        transform({_PAIRS}, x -> struct(x.line AS line, false AS long, x.one.line AS one, x.other.line AS other))))""")
    return solid.select("doc_id", "site", F.inline(found))


def boilerplate_lines(documents: DataFrame, site: str = "source", sites: int = SITES) -> DataFrame:
    """Hashes of the boilerplate lines and pairs on at least ``sites`` sites, with the smallest id of a document that has each."""
    lines = _line_hashes(documents, site).where("site IS NOT NULL")
    spread = (lines.groupBy("line")
              .agg(F.count("*").alias("n"), F.min("doc_id").alias("keeper"), F.max("long").alias("long"),
                   F.max("one").alias("one"), F.max("other").alias("other"),
                   F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"))
              .where(F.col("n") >= sites)
              .withColumn("about", F.hll_sketch_estimate("sketch")).drop("sketch").checkpoint())
    one, other = (spread.select(F.col("line").alias(name), F.col("n").alias(f"n_{name}")) for name in ("one", "other"))
    regular = (spread.where("one IS NOT NULL").join(one, "one").join(other, "other")
               .where("2 * n >= least(n_one, n_other)"))
    spread = spread.where("long").select("line", "keeper", "about").union(regular.select("line", "keeper", "about"))
    near = spread.where(F.abs(F.col("about") - sites) <= F.greatest(F.lit(1.0), F.lit(MARGIN * sites)))
    # Sites first become distinct in each task, so that a line of very many documents is no heavy join key.
    exact = (lines.select("line", "site").distinct().join(near.select("line"), "line")
             .groupBy("line").agg(F.count("*").alias("exact")))
    return (spread.join(exact, "line", "left").where(F.coalesce("exact", "about") >= sites)
            .select("line", "keeper"))


def remove_boilerplate(documents: DataFrame, site: str = "source", sites: int = SITES) -> DataFrame:
    """Documents without the boilerplate lines they share with an earlier document, in their own columns.

    Lines are compared without outer blanks; lines of blanks only are never
    boilerplate and stay. Rows with a repeated id count as one document. Rows
    with a null id keep their lines; a null site adds nothing to a line's spread.
    A text that would lose more than half of its characters, and has few lines of
    its own for its length or none, is a copy and stays whole.
    """
    shared = (_line_hashes(documents, site).select("doc_id", "line")
              .join(boilerplate_lines(documents, site, sites), "line")
              .where("doc_id > keeper").groupBy(F.col("doc_id").alias("owner"))
              .agg(F.collect_set("line").alias("boilerplate")))
    columns = documents.columns
    joined = (documents.select("doc_id", "text", F.struct(*columns).alias("document"))
              .join(shared, F.col("doc_id") == F.col("owner"), "left"))
    marked = joined.withColumn("solid", F.expr(f"CASE WHEN boilerplate IS NOT NULL THEN {_SOLID} END"))
    marked = marked.withColumn("gone", F.expr(f"""array_union(
        transform(filter(solid, x -> x.size >= {LINE_CHARS} AND array_contains(boilerplate, x.line)), x -> x.place),
        flatten(transform(filter({_PAIRS}, x -> array_contains(boilerplate, x.line)),
                          x -> array(x.one.place, x.other.place))))"""))
    marked = marked.withColumn("own", F.expr("filter(solid, x -> NOT array_contains(gone, x.place))"))
    total = "aggregate({}, 0L, (sum, x) -> sum + x.size)"
    copy = f"""2 * {total.format('own')} < {total.format('solid')}
        AND {total.format('solid')} >= {COPY_CHARS} * size(own)"""
    cleaned = F.expr(rf"""CASE WHEN boilerplate IS NULL OR {copy} THEN text ELSE
        array_join(filter({_LINES}, (x, i) -> NOT array_contains(gone, i)), '
') END""")
    return marked.select(*(cleaned.alias(c) if c == "text" else F.col("document").getField(c).alias(c)
                           for c in columns))
