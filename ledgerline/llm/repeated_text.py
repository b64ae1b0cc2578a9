"""Remove text that already stands earlier in the corpus, to the byte.

An index of all suffixes of all texts would be many times their size. This one
holds sampled suffixes: in every stretch of ``LENGTH`` bytes, the gram with the
smallest hash marks the suffix that stands for it. Equal stretches mark the same
gram at the same place, so sorting the sampled suffixes by their beginnings
brings all repeats together. Neighbouring stretches with the same mark form a
run, which is one row.

Runs that are equal as a whole are repeats but for the earliest one. Only runs
that share their gram and differ elsewhere, at the ends of repeated passages,
are looked at stretch by stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import text_scan as scan
from ledgerline.llm.bit_table import bit_table, present
from ledgerline.llm.shared_tables import stored

LENGTH = 100
GRAM = 40
TABLE_BITS = 27

_UPPER = np.uint64(0xFFFFFFFF00000000)
_LOWER = np.uint64(0xFFFFFFFF)


def sampled_runs(texts: scan.Scan) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First start and number of the stretches of each run, the hash of its gram and that of its whole text."""
    size, width = len(texts.data), LENGTH - GRAM + 1
    if size < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    grams = texts.hashes(np.arange(size - GRAM + 1), np.arange(GRAM, size + 1))
    # The place in the lower half picks the first of equal grams, and tells where the smallest one is.
    ranked = (grams & _UPPER) | np.arange(len(grams), dtype=np.uint64)
    stretches = size - LENGTH + 1
    blocks = np.append(ranked, np.full(-len(ranked) % width, ~np.uint64(0))).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()[width - 1:width - 1 + stretches]
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:stretches]
    mark = (np.minimum(ahead, behind) & _LOWER).astype(np.int64)

    long = np.diff(texts.offsets) >= LENGTH
    steps = np.zeros(stretches + 1, np.int64)
    np.add.at(steps, texts.offsets[:-1][long], 1)
    np.add.at(steps, texts.offsets[1:][long] - LENGTH + 1, -1)
    start = np.flatnonzero(np.cumsum(steps)[:stretches] > 0)
    if not len(start):
        return start, start, grams[:0], grams[:0]
    mark = mark[start]
    first = np.flatnonzero(np.concatenate(([True], (mark[1:] != mark[:-1]) | (start[1:] != start[:-1] + 1))))
    last = np.append(first[1:], len(start)) - 1
    begin, end, mark = start[first], start[last], mark[first]
    whole = scan.mix(texts.hashes(begin, end + LENGTH) + (mark - begin).astype(np.uint64))
    return begin, end - begin + 1, grams[mark], whole


def _identity(doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    return scan.mix(scan.mix(doc.view(np.uint64)) + start.astype(np.uint64))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for row, part in scan.slices(batch.column(1)):
            texts = scan.Scan(part)
            start, n, gram, whole = sampled_runs(texts)
            owner = np.searchsorted(texts.offsets, start, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row + owner]), pa.array((start - texts.offsets[owner]).astype(np.int32)),
                 pa.array(n.astype(np.int32)), pa.array(gram.view(np.int64)), pa.array(whole.view(np.int64))],
                ["doc_id", "start", "n", "gram", "whole"])


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``n`` of runs of stretches that also start earlier."""
    texts = documents.where("doc_id IS NOT NULL AND octet_length(text) >= 100")
    runs = texts.mapInArrow(_runs, "doc_id long, start int, n int, gram long, whole long")
    runs = stored(runs.selectExpr(
        "doc_id", "start", "n", "rank() OVER (PARTITION BY gram, whole ORDER BY doc_id, start) AS place",
        "min(whole) OVER (PARTITION BY gram) < max(whole) OVER (PARTITION BY gram) AS mixed")
        .where("place > 1 OR mixed"), "runs")
    looked_at = runs.where("place = 1").select("doc_id", "start")

    def identities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _identity(batch.column(0).to_numpy(), batch.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["identity"])

    table = bit_table(looked_at.mapInArrow(identities, "identity long"), TABLE_BITS)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, part in scan.slices(batch.column(1)):
                texts = scan.Scan(part)
                start, n, _, _ = sampled_runs(texts)
                owner = np.searchsorted(texts.offsets, start, "right") - 1
                taken = present(table.value, _identity(ids[row + owner], start - texts.offsets[owner]))
                start, n, owner = start[taken], n[taken], np.repeat(owner[taken], n[taken])
                each = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(texts.hashes(each, each + LENGTH).view(np.int64)), pa.array(ids[row + owner]),
                     pa.array((each - texts.offsets[owner]).astype(np.int32))], ["stretch", "doc_id", "start"])

    again = (texts.mapInArrow(stretches, "stretch long, doc_id long, start int")
             .selectExpr("doc_id", "start", "rank() OVER (PARTITION BY stretch ORDER BY doc_id, start) AS place")
             .where("place > 1").selectExpr("doc_id", "start", "1 AS n"))
    return runs.where("place > 1").select("doc_id", "start", "n").union(again)


def _without(text: Column, stretches: Column) -> Column:
    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(column: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = []
        for value, found in zip(column, repeats):
            data = np.frombuffer((value.as_py() or "").encode(), np.uint8)
            if not found.is_valid:
                rows.append((len(data), 0, 0, data.tobytes()))
                continue
            start, n = (found.values.field(k).to_numpy() for k in ("start", "n"))
            steps = np.zeros(len(data) + 1, np.int64)
            np.add.at(steps, start, 1)
            np.add.at(steps, start + n - 1 + LENGTH, -1)
            gone = np.cumsum(steps)[:-1] > 0
            spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                          ["n_bytes", "n_removed", "n_spans", "kept"])

    return cut(text, stretches)


def remove_repeated_text(documents: DataFrame) -> DataFrame:
    """Cut every byte that a repeated stretch of ``LENGTH`` bytes covers, judged on the texts as they came.

    A stretch is repeated when the same bytes also start in a document with a
    smaller id, or earlier in the same one; overlaps count. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` and the remaining bytes ``kept``,
    which may end within a character. A null text reads as empty. Rows with a
    repeated id are taken for one document, rows with a null id stay whole.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    repeats = (repeated_stretches(documents).groupBy(F.col("doc_id").alias("owner"))
               .agg(F.collect_list(F.struct("start", "n")).alias("stretches")))
    return (documents.join(repeats, F.col("doc_id") == F.col("owner"), "left")
            .select("doc_id", _without(F.col("text"), F.col("stretches")).alias("cut")).select("doc_id", "cut.*"))
