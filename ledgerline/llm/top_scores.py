"""Exact top-k inner products from sorted lists that are read only as deep as needed.

A block of vectors is kept as sorted lists, one for each component and sign.
For a query, the lists are read from their tops, a segment at a time. What has
been read gives every vector a lower and an upper bound: an unread component
lies between its list's last value and the one read last. Reading stops when few vectors can still
reach the k-th best score; their scores are then resolved exactly. The k-th
score of the blocks before raises the limit for the next one.

Vectors and queries are dealt into blocks of bounded size, and each pair of
blocks is one task's work, so no side is broadcast or gathered.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared_tables import stored

#: Vectors and queries that meet in one group of work.
VECTOR_BLOCK, QUERY_BLOCK = 1 << 14, 1 << 10
#: Vectors in one set of lists, and how deep these are read before the bounds are compared.
LIST_ROWS = 2048
DEPTHS = (0.5, 0.65, 0.8, 0.9, 1.0)
#: Share of a list's vectors whose scores are resolved without reading on.
RESOLVED = 0.1
#: Largest whole component; inner products of up to 2,048 components then fit in 64 bits.
LARGEST = 1 << 26

_FOUND = "query_id long, vec_id long, score long"


def whole_vectors(rows: DataFrame, id_column: str, vector: str, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.

    Rows take no part when their id or vector is null, or a component is null,
    not finite or beyond ``LARGEST`` after scaling. Of rows with one id, the smallest vector counts.
    """
    scaled = rows.select(F.col(id_column).cast("long").alias("vec_id"),
                         F.transform(vector, lambda x: x.cast("double") * scale).alias("scaled"))
    usable = F.forall("scaled", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return (scaled.where(F.col("vec_id").isNotNull() & F.col("scaled").isNotNull() & usable)
            .groupBy("vec_id").agg(F.min(F.transform("scaled", lambda x: F.floor(x))).alias("vector")))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of one matrix, shorter ones filled up with zeros."""
    matrix = np.zeros((len(column), width))
    lengths = np.asarray(column.combine_chunks().value_lengths())
    matrix[np.arange(width) < lengths[:, None]] = column.combine_chunks().flatten()
    return matrix


def _candidates(vectors: np.ndarray, weights: np.ndarray, own: tuple, limit: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query, the vectors that may have one of its ``k`` best scores of at least ``limit``.

    ``own`` holds the places (vector, query) that don't count. All numbers are whole, so the sums are exact.
    """
    rows = len(vectors)
    signed = np.hstack([vectors, -vectors])
    order = np.argsort(-signed, axis=0)
    lists = np.take_along_axis(signed, order, 0)
    weights = np.hstack([np.maximum(weights, 0), np.maximum(-weights, 0)]).T
    unread = np.ones(signed.shape)
    asking = np.arange(weights.shape[1])
    sums = np.zeros((rows, len(asking)))
    sums[own] = -np.inf
    found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(asking)
    start = 0
    for end in (np.array(DEPTHS) * rows).astype(int):
        if end == start:
            continue
        segment = np.zeros(signed.shape)
        np.put_along_axis(segment, order[start:end], lists[start:end], 0)
        np.put_along_axis(unread, order[start:end], 0, 0)
        sums += segment @ weights
        least = sums + unread @ (weights * lists[-1][:, None])
        most = sums + unread @ (weights * lists[end - 1][:, None])
        reached = np.partition(least, -k, axis=0)[-k] if rows >= k else -np.inf
        open_rows = (most >= np.maximum(limit[asking], reached)) & (most > -np.inf)
        done = (open_rows.sum(0) <= max(k, RESOLVED * rows)) | (end == rows)
        for place in np.flatnonzero(done):
            found[asking[place]] = np.flatnonzero(open_rows[:, place])
        if done.all():
            break
        asking, weights, sums, start = asking[~done], weights[:, ~done], sums[:, ~done], end
    return found


def _best_of_block(k: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        width = max((max(t["vector"].combine_chunks().value_lengths().to_pylist(), default=0)
                     for t in (vectors, queries)))
        ids, values = vectors["vec_id"].to_numpy(), _matrix(vectors["vector"], width)
        asked, weights = queries["vec_id"].to_numpy(), _matrix(queries["vector"], width)
        by_id = np.argsort(asked)
        best_id = [np.zeros(0, np.int64) for _ in asked]
        best = [np.zeros(0, np.int64) for _ in asked]
        limit = np.full(len(asked), -np.inf)
        for first in range(0, len(ids) if len(asked) else 0, LIST_ROWS):
            part, names = values[first:first + LIST_ROWS], ids[first:first + LIST_ROWS]
            at = by_id[np.minimum(np.searchsorted(asked, names, sorter=by_id), len(asked) - 1)]
            itself = np.flatnonzero(asked[at] == names)
            for q, rows in enumerate(_candidates(part, weights, (itself, at[itself]), limit, k)):
                scores = np.concatenate([best[q], part[rows].astype(np.int64) @ weights[q].astype(np.int64)])
                found = np.concatenate([best_id[q], names[rows]])
                keep = np.lexsort((found, -scores))[:k]
                best[q], best_id[q] = scores[keep], found[keep]
                if len(keep) == k:
                    limit[q] = scores[keep[-1]]
        return pa.table({"query_id": np.repeat(asked, [len(b) for b in best]),
                         "vec_id": np.concatenate([np.zeros(0, np.int64), *best_id]),
                         "score": np.concatenate([np.zeros(0, np.int64), *best])})
    return search


def _dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
    """The rows with the number of their block, once for each block of the other side."""
    number: Column = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    return rows.select("vec_id", "vector", number.alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: each query's ``k`` highest inner products.

    Both tables have ``vec_id`` (not null, no id twice) and ``vector`` as
    ``whole_vectors`` makes them. A query's own id is left out. Equal scores rank by the smaller
    id. A query with fewer than ``k`` other vectors gets them all. Missing
    components of a shorter vector count as zero. An empty table gives no rows.
    """
    vectors, queries = stored(vectors, "vectors"), stored(queries, "queries")
    blocks = -(-vectors.count() // VECTOR_BLOCK) or 1
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1
    pairs = ("block", "query_block")
    found = (_dealt(vectors, "block", blocks, "query_block", query_blocks).groupBy(*pairs)
             .cogroup(_dealt(queries, "query_block", query_blocks, "block", blocks).groupBy(*pairs))
             .applyInArrow(_best_of_block(k), _FOUND))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
