"""Bounded samples of labelled rows, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id as text modulo ``folds``; null for a null id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def labelled_sample(labels: DataFrame, label: str, rows: int, usable: Column) -> dict[int, int]:
    """Labels by doc_id of at most ``rows`` usable labelled rows, those with the smallest id hashes."""
    chosen = (labels.where(usable & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).toPandas())
    return dict(zip(chosen["doc_id"].tolist(), chosen["label"].tolist()))
