"""Score document quality by the votes of similar labelled documents.

Documents are bags of word forms: how a word begins, continues and ends, how
long it is and whether it echoes the one before. That tells running prose from
tables, shouting, symbols and repetition in any language. A singular value
decomposition of a labelled sample gives latent vectors; the labelled ones are
sent to every task, which computes the cosines of all its documents with all of
them in blocks. The nearest labelled documents vote, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import text_scan as scan
from ledgerline.llm.labelled_sample import labelled_sample

#: Labelled documents that are fetched to learn from and sent to every task.
LABELLED_ROWS = 4000
DIMENSIONS = 48
NEIGHBOURS = 15
#: How fast a neighbour's weight falls with its cosine.
SHARPNESS = 8
BLOCK = 512

_class = np.full(256, 7)
_class[scan.byte_set((0x61, 0x7A))] = 0
_class[scan.byte_set((0x41, 0x5A))] = 1
_class[scan.byte_set((0x30, 0x39))] = 2
_class[scan.byte_set((0x80, 0xFF))] = 3
_class[list(b".,;:")] = 4
_class[list(b"!?")] = 5
_class[list(b"'\"()-")] = 6
_length = np.minimum(np.searchsorted([4, 8, 13], np.arange(64), "right"), 3)
TERMS = 8 * 8 * 8 * 4 * 2


def form_counts(column: pa.Array) -> np.ndarray:
    """How often each text has words of each form."""
    texts = scan.Scan(column)
    words = texts.words(scan.NOT_BLANK)
    text_of = words.text_of()
    size = words.end - words.start
    echo = np.zeros(len(size), np.int64)
    echo[1:] = (words.value[1:] == words.value[:-1]) & (text_of[1:] == text_of[:-1])
    form = _class[texts.data[words.start]]
    for part in (np.minimum(words.start + 1, words.end - 1), words.end - 1):
        form = form * 8 + _class[texts.data[part]]
    form = (form * 4 + _length[np.minimum(size, 63)]) * 2 + echo
    return np.bincount(text_of * TERMS + form, minlength=len(column) * TERMS).reshape(-1, TERMS)


class LatentVotes:
    """Latent vectors of labelled documents and what is needed to compare others with them."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray):
        self.rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
        weighted = self._weighted(counts)
        scale = weighted.T @ weighted
        _, vectors = np.linalg.eigh(scale[np.ix_(used := np.flatnonzero(counts.any(0)), used)])
        self.axes = np.zeros((TERMS, min(DIMENSIONS, len(used))), np.float32)
        self.axes[used] = vectors[:, ::-1][:, :DIMENSIONS]
        self.vectors = self._latent(weighted)
        self.labels = labels.astype(np.float32)

    def _weighted(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts, dtype=np.float32) * self.rarity
        return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)

    def _latent(self, weighted: np.ndarray) -> np.ndarray:
        vectors = weighted @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The weighted share of votes for label 1; without a similar document all vote alike."""
        cosines = self._latent(self._weighted(counts)) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(cosines, nearest, 1), 0).astype(float) ** SHARPNESS + 1e-12
        return np.clip((weights * self.labels[nearest]).sum(1) / weights.sum(1), 0, 1)


def fit_votes(documents: DataFrame, labels: DataFrame, usable: Column) -> LatentVotes | None:
    """Learn from at most ``LABELLED_ROWS`` documents whose labels are usable; None without any."""
    sample = labelled_sample(labels, "quality", LABELLED_ROWS, usable)

    def forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array([x in sample for x in batch.column(0).to_pylist()], pa.bool_()))
            for first, part in scan.slices(batch.column(1)):
                counts = form_counts(part)
                row, term = np.nonzero(counts)
                lists = np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(part)), pa.ListArray.from_arrays(lists, term.astype(np.int32)),
                     pa.ListArray.from_arrays(lists, counts[row, term].astype(np.int32))], ["doc_id", "terms", "n"])

    rows = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(forms, "doc_id long, terms array<int>, n array<int>").dropDuplicates(["doc_id"])
            .orderBy("doc_id").toArrow())
    if not rows.num_rows:
        return None
    counts = np.zeros((rows.num_rows, TERMS), np.float32)
    for k, (terms, n) in enumerate(zip(rows["terms"].to_pylist(), rows["n"].to_pylist())):
        counts[k, terms] = n
    return LatentVotes(counts, np.array([sample[x] for x in rows["doc_id"].to_pylist()]))


def quality_score(documents: DataFrame, text: Column, labels: DataFrame, usable: Column) -> Column:
    """How likely each text is good, from 0 to 1.

    ``usable`` says which rows of ``labels`` (doc_id, quality) may be learned
    from. Null and empty texts have no forms and get the plain vote of the
    first neighbours; without any labels every score is 0.5.
    """
    shared = documents.sparkSession.sparkContext.broadcast(fit_votes(documents, labels, usable))

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        if shared.value is None:
            return pa.array(np.full(len(column), 0.5))
        found = [np.zeros(0)]
        for _, part in scan.slices(column):
            for at in range(0, len(part), BLOCK):
                found.append(shared.value.score(form_counts(part.slice(at, BLOCK))))
        return pa.array(np.concatenate(found))

    return score(text)
