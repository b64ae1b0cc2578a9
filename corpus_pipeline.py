"""From raw documents to packed training sequences in five stages.

Each stage takes (spark, docs, sf_dir) and works on what the one before it
kept. ``run`` applies them to the documents of a folder; between two stages the
rows are written to the shared checkpoint folder and read again, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import remove_benchmark_passages
from ledgerline.llm.line_spread import remove_boilerplate
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.quality_rules import keep_good_documents
from ledgerline.llm.set_join import keep_one_of_each_group
from ledgerline.llm.shared_tables import prepare, stored


def _measured(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` as their texts now are."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the base rules or the learned rules reject."""
    prepare(spark)
    return keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that many sources share."""
    prepare(spark)
    return _measured(remove_boilerplate(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    prepare(spark)
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items, and drop documents that consist of them."""
    prepare(spark)
    return _measured(remove_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of training sequences."""
    prepare(spark)
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    prepare(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
