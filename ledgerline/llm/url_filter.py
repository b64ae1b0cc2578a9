"""Judge URLs by host and path rules, and by a classifier where no rule fits.

The classifier is a logistic regression on hashed character n-grams of host
and path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Host, path start and verdict. A rule covers the host's subdomains; the longest one that fits decides.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

#: Labelled URLs for the classifier, all under reserved names: gambling, pills, adverts and adult pages, and ordinary ones.
BLOCKED_URLS = """
https://casino-royal.example.org/en/12 https://www.online-casino.example.org/bonus https://win-casino.example.net/play/
http://casino-win.example.org/de/77 http://free-bets.example.org/en/5 https://bets-today.example.net/odds https://sport-bets.example.org/
https://best-poker.example.org/en/ https://poker-win.example.net/de/9 https://slots-free.example.org/fr/3
http://cheap-pills.example.org/en/1 https://pills-online.example.net/buy http://www.cheap-viagra.example.org/ https://cheap-meds.example.net/en/2
https://ads-track.example.org/en/8 http://ads.example.net/click https://track-ads.example.org/de/4 https://ads-banner.example.net/fr/6
https://adult-cams.example.org/en/3 http://adult-video.example.net/en/7 https://x-adult.example.org/de/2 https://free-porn.example.net/ https://xxx-free.example.org/es/5 https://cheap-loans.example.org/en/4
""".split()
ORDINARY_URLS = """
https://news.example.org/en/12 https://www.library.example.org/books http://weather.example.net/today/ https://blog.travel.example.org/fr/77
http://university.example.org/en/5 https://m.recipes.example.net/de/9 https://history.example.org/ https://garden.example.org/es/10
https://www.theatre.example.net/de/8 http://museum.example.org/en/1 https://science.example.net/articles https://town-hall.example.org/
https://docs.example.net/en/2 http://blog.music.example.org/en/8 https://www.thering.example.net/de/3 https://m.stone.example.org/de/4
https://forest.example.net/en/6 https://mountain.example.org/en/3 https://school.example.net/ https://hospital.example.org/es/5
https://railway.example.org/en/4 https://www.nation.example.net/en/71 http://m.other.example.org/de/15 https://station.example.org/en/9
""".split()

FEATURES = 1 << 14


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to a slash, question mark or hash, A to Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules=None) -> Column:
    """A struct with the text and verdict of the longest rule that fits; null without one."""
    case = None
    for name, start, verdict in sorted(rules or RULES, key=lambda r: (-len(r[0] + r[1]), r)):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))
        case = F.when(fits, found) if case is None else case.when(fits, found)
    return case


def _with_features(urls: DataFrame) -> DataFrame:
    """Counts of the character n-grams of lengths 3 to 5 of ``_host`` and ``_path``, hashed."""
    grams = [f"transform(sequence(1, greatest(length({c}) - {n - 3}, 1)), i -> concat('{c}', substring({c}, i, {n})))"
             for c in ("_h", "_p") for n in (3, 4, 5)]
    marked = urls.withColumns({"_h": F.concat(F.lit("."), "_host", F.lit(".")), "_p": F.concat("_path", F.lit("$"))})
    marked = marked.withColumn("_grams", F.expr(f"concat({', '.join(grams)})"))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features").transform(marked)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in table of labelled URLs: ``url`` and ``blocked``."""
    rows = [(u, 1.0) for u in BLOCKED_URLS] + [(u, 0.0) for u in ORDINARY_URLS]
    return spark.createDataFrame(rows, "url string, blocked double")


def judge_urls(pages: DataFrame, labelled: DataFrame | None = None, rules=None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the classifier's ``block_score`` of every page.

    A null URL and one without ``://`` have an empty host and path, which no
    rule fits. The verdict is the rule's, else ``block`` from a score of 0.5.
    Repeated rows each get their row; other columns are ignored.
    """
    split = {"_host": host_of(F.col("url")), "_path": path_of(F.col("url"))}
    examples = labelled if labelled is not None else labelled_urls(pages.sparkSession)
    model = LogisticRegression(featuresCol="_features", labelCol="blocked", regParam=0.01, maxIter=50).fit(
        _with_features(examples.withColumns(split)).select("_features", "blocked"))
    model.setProbabilityCol("_probability").setRawPredictionCol("").setPredictionCol("")
    scored = model.transform(_with_features(pages.select("page_id", "url").withColumns(split)))
    score = vector_to_array("_probability")[1]
    rule = fitting_rule(F.col("_host"), F.col("_path"), rules)
    return (scored.select("page_id", F.col("_host").alias("host"), F.col("_path").alias("path"), rule.alias("found"),
                          score.alias("block_score"))
            .select("page_id", "host", "path", "found.rule",
                    F.coalesce("found.verdict", F.when(F.col("block_score") >= 0.5, "block").otherwise("allow"))
                    .alias("verdict"), "block_score"))
