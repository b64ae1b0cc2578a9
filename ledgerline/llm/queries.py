"""The operators applied to the tables of a folder: each job takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (decontamination, line_spread, manifest, packing, page_text, quality_rules, quality_vote,
                            repeated_text, set_join, source_audit, top_scores, toxicity, url_filter)
from ledgerline.llm.labelled_sample import fold
from ledgerline.llm.shared_tables import prepare


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut and packed into training sequences of 1,024 tokens, one row per piece."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", F.expr("CAST(length(tokens) / 4 AS BIGINT)").alias("length"),
                         F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return set_join.similar_groups(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in passages of benchmark items, and of which."""
    documents = _table(spark, folder, "documents")
    found = decontamination.benchmark_matches(documents, _table(spark, folder, "benchmark"))
    return found.select("document.doc_id", F.col("match").alias("m")).select(
        "doc_id", "m.n_words", "m.n_hit", F.size("m.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("m.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("m.n_hit") > 0).alias("contaminated"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict of the learned quality rules for each document."""
    judged = quality_rules.judge_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    return line_spread.remove_boilerplate(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to allow or block by their URL."""
    return url_filter.judge_urls(_table(spark, folder, "pages"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = page_text.extract_main_text(_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _scored(documents: DataFrame, score: Column, folds: int, held_out: int, threshold: float) -> DataFrame:
    rows = documents.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), score.alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document; a third of the labels is held out to judge it."""
    documents = _table(spark, folder, "documents")
    score = quality_vote.quality_score(documents, F.col("text"), _table(spark, folder, "labels"), fold("doc_id", 3) != 1)
    return _scored(documents, score, 3, 1, 0.5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document; a quarter of the labels is held out to judge it."""
    documents = _table(spark, folder, "documents")
    score = toxicity.toxicity_score(documents, F.col("text"), _table(spark, folder, "labels"), fold("doc_id", 4) != 2)
    return _scored(documents, score, 4, 2, 0.3)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that stand earlier in the corpus."""
    cut = repeated_text.remove_repeated_text(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner products for every hundredth vector."""
    vectors = top_scores.whole_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding", 1024)
    return top_scores.top_scores(vectors, vectors.where("vec_id % 100 = 0"))


def row_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, and whether it notices the lower-casing of every third text."""
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.when(changed, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    rows = manifest.build_manifest(_table(spark, folder, "documents"), "doc_id", "lang",
                                   ["doc_id", "source", "lang", "n_chars", "text"], found={"text": text})
    siblings = F.replace(F.array_join("proof", ""), F.lit(manifest.OWN), F.lit(""))
    return rows.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                       (F.col("folded_root") == F.col("root")).alias("verified"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of each source are from those of the other sources of its language, and which words stand out."""
    return source_audit.audit_sources(_table(spark, folder, "documents"))
