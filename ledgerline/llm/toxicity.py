"""Score toxicity with two Kneser-Ney models, one of toxic texts and one of ordinary ones.

Both models spell words letter by letter, each letter given the word so far, so
that rare forms of an insult count through what they begin with. What a class
has not seen often is smoothed with counts that both share and that come from
all documents: in how many different words of each stretch of text a beginning
goes on with a letter. Where neither class knows a beginning, both models say
the same, so only beginnings from the labelled sample need to be stored.

A word's evidence is the difference of its two log-likelihoods. A text's score
rests on the evidence beyond a threshold, divided by the root of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import text_scan as scan
from ledgerline.llm.labelled_sample import labelled_sample

#: Labelled documents whose words make up the models; every third only sets the scale of the score.
LABELLED_ROWS = 6000
DISCOUNT = 0.6
#: Bytes of a word that are spelled; the rest of a longer word is ignored.
LETTERS = 11
EVIDENCE = 3.0

_ROOT, _END = np.uint64(1), np.uint64(5)


def beginnings(texts: scan.Scan, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of each word's beginnings, from the empty one to the whole word with its end; 0 fills up."""
    table = np.zeros((len(start), LETTERS + 2), np.uint64)
    table[:, 0] = _ROOT
    for n in range(1, LETTERS + 1):
        known = start + n <= end
        table[known, n] = texts.hashes(start[known], start[known] + n)
    rows, size = np.arange(len(start)), np.minimum(end - start, LETTERS)
    table[rows, size + 1] = scan.mix(table[rows, size] + _END)
    return table


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions of the wanted values in sorted keys, -1 where they are missing."""
    order = np.argsort(wanted)  # an ordered search reads the keys from front to back, which is much faster
    place = np.empty(len(wanted), np.int64)
    place[order] = np.minimum(np.searchsorted(keys, wanted[order]), len(keys) - 1)
    return np.where(keys[place] == wanted, place, -1)


def _pick(values: np.ndarray, place: np.ndarray, default: float) -> np.ndarray:
    return np.where(place >= 0, values[place], default)


class ToxicWords:
    """Sorted hashes of beginnings with the evidence of a word that is known up to there."""

    def __init__(self, keys: np.ndarray, parents: np.ndarray, counts: np.ndarray, shared: np.ndarray):
        """``counts`` has a row for ordinary and one for toxic texts; ``shared`` counts all documents."""
        parent = _find(keys, parents)

        def of_parent(values: np.ndarray) -> tuple[np.ndarray, float]:
            """Sums over the letters that follow each beginning, and over those that begin a word."""
            inner = parent >= 0
            return np.bincount(parent[inner], values[inner], len(keys)), float(values[~inner].sum())

        total, first = of_parent(shared + 1)
        common = (shared + 1) / _pick(total, parent, first)
        says, left = [], []
        for count in counts:
            total, first = of_parent(count)
            kinds, first_kinds = of_parent((count > 0).astype(float))
            rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
            above = _pick(total, parent, first)
            spare = _pick(rest, parent, DISCOUNT * first_kinds / first if first else 1.0)
            says.append(np.log(np.maximum(count - DISCOUNT, 0) / np.maximum(above, 1) + spare * common))
            left.append(np.log(rest))
        step = says[1] - says[0]
        evidence, place = step.copy(), parent
        while (place >= 0).any():
            evidence += _pick(step, place, 0.0)
            place = np.where(place >= 0, parent[place], -1)
        self.keys = keys
        self.evidence = (evidence + left[1] - left[0]).astype(np.float32)
        self.scale, self.shift = 1.0, 0.0

    def measure(self, column: pa.Array) -> np.ndarray:
        """The evidence of each text."""
        texts = scan.Scan(column, fold_case=True)
        words = texts.words(scan.ALPHANUMERIC)
        _, first, again = np.unique(words.value, return_index=True, return_inverse=True)
        table = beginnings(texts, words.start[first], words.end[first])
        found, rows = np.zeros(len(first)), np.arange(len(first))
        for n in range(1, LETTERS + 2):
            place = _find(self.keys, table[rows, n])
            rows, place = rows[place >= 0], place[place >= 0]
            found[rows] = self.evidence[place]
        beyond = np.concatenate(([0], np.cumsum(np.maximum(found - EVIDENCE, 0)[again])))
        return (beyond[words.first[1:]] - beyond[words.first[:-1]]) / np.sqrt(np.maximum(np.diff(words.first), 1))

    def calibrate(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the logistic curve from evidence to the share of toxic texts."""
        x = np.stack([np.minimum(evidence, 2), np.ones(len(evidence))], 1)
        weights = np.zeros(2)
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ weights))
            slope = x.T @ (p - toxic) + 0.02 * weights
            weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.02 * np.eye(2), slope)
        self.scale, self.shift = max(weights[0], 0.0), weights[1]

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale * np.minimum(self.measure(column), 2) + self.shift)))


def _spelled(documents: DataFrame, sample: dict[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Beginnings in the sample's texts, what each one extends, and its counts in both classes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = np.array([sample.get(x, -1) for x in batch.column(0).to_pylist()])
            for toxic in (0, 1):
                for _, part in scan.slices(batch.column(1).filter(pa.array(label == toxic))):
                    texts = scan.Scan(part, fold_case=True)
                    words = texts.words(scan.ALPHANUMERIC)
                    table = beginnings(texts, words.start, words.end)
                    key, parent = table[:, 1:].ravel(), table[:, :-1].ravel()
                    key, first, n = np.unique(key, return_index=True, return_counts=True)
                    known = key != 0
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key[known].view(np.int64)), pa.array(parent[first[known]].view(np.int64)),
                         pa.array(n[known] * (1 - toxic)), pa.array(n[known] * toxic)],
                        ["key", "parent", "ordinary", "toxic"])

    rows = (documents.mapInArrow(count, "key long, parent long, ordinary long, toxic long")
            .groupBy("key").agg(F.first("parent").alias("parent"), F.sum("ordinary").alias("ordinary"),
                                F.sum("toxic").alias("toxic")).toArrow())
    key, parent, ordinary, toxic = (rows[c].to_numpy() for c in ("key", "parent", "ordinary", "toxic"))
    order = np.argsort(key.view(np.uint64))
    return (key.view(np.uint64)[order], parent.view(np.uint64)[order],
            np.stack([ordinary, toxic])[:, order].astype(float))


def _shared_counts(documents: DataFrame, keys: np.ndarray) -> np.ndarray:
    """For each beginning, the different words that have it, counted anew in each stretch of all documents."""
    known = documents.sparkSession.sparkContext.broadcast(keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known.value), np.int64)
        for batch in batches:
            for _, part in scan.slices(batch.column(1)):
                texts = scan.Scan(part, fold_case=True)
                words = texts.words(scan.ALPHANUMERIC)
                _, first = np.unique(words.value, return_index=True)
                table = beginnings(texts, words.start[first], words.end[first])
                rows = np.arange(len(first))
                for n in range(1, LETTERS + 2):
                    place = _find(known.value, table[rows, n])
                    rows, place = rows[place >= 0], place[place >= 0]
                    np.add.at(total, place, 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["place", "n"])

    rows = documents.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    shared = np.zeros(len(keys))
    shared[rows["place"].to_numpy()] = rows["n"].to_numpy()
    return shared


def fit_toxic_words(documents: DataFrame, labels: DataFrame, usable: Column) -> ToxicWords | None:
    """Learn from at most ``LABELLED_ROWS`` documents with usable labels; None unless both classes occur."""
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sample = labelled_sample(labels, "toxic", LABELLED_ROWS, usable)
    held_back = {x: y for k, (x, y) in enumerate(sample.items()) if k % 3 == 2}
    spelled = {x: y for x, y in sample.items() if x not in held_back}
    if len(set(spelled.values())) < 2:
        return None
    keys, parents, counts = _spelled(documents, spelled)
    if not len(keys):
        return None
    model = ToxicWords(keys, parents, counts, _shared_counts(documents, keys))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array([x in held_back for x in batch.column(0).to_pylist()], pa.bool_()))
            for first, part in scan.slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(part)), pa.array(shared.value.measure(part))], ["doc_id", "x"])

    rows = documents.mapInArrow(measure, "doc_id long, x double").toPandas()
    model.calibrate(rows["x"].to_numpy(float), np.array([held_back[x] for x in rows["doc_id"]], float))
    return model


def toxicity_score(documents: DataFrame, text: Column, labels: DataFrame, usable: Column) -> Column:
    """How likely each text is toxic, from 0 to 1.

    ``usable`` says which rows of ``labels`` (doc_id, toxic) may be learned
    from. Null and empty texts carry no evidence; without labels of both kinds
    every score is 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(fit_toxic_words(documents, labels, usable))

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        if shared.value is None:
            return pa.array(np.zeros(len(column)))
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.score(p) for _, p in scan.slices(column))]))

    return score(text)
