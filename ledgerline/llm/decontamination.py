"""Find passages of benchmark items in documents with a suffix automaton.

The items, normalised to lower-case words, go into generalised suffix
automata, one for each block of bounded size. The words of each document run through it while the length of the
longest match that ends at the current word is tracked; a match of ``window``
words, or a whole shorter item, marks its words. Words can only match where
every pair of neighbours also stands in some item, so the rest is passed over
with one table lookup per word.

A benchmark of one block is matched in one go. For a larger one the documents are
read once for each block, so that no task holds more than one automaton; what
the blocks hit in a text is united before words are counted or cut.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import text_scan as scan

WINDOW = 10
#: Bytes of benchmark text in one automaton, which is sent to every task; a longer item has one of its own.
BLOCK_BYTES = 2 << 20
#: Share of a document's words in benchmark passages above which the whole document goes.
COVERAGE = 0.5

TYPE = "n_words long, n_hit long, items array<string>, clean_text string"
RESULT = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                    ("clean_text", pa.string())])
_MASK = (1 << 22) - 1


def _pairs(value: np.ndarray) -> np.ndarray:
    return scan.mix(value[:-1] * np.uint64(3) + value[1:]) & np.uint64(_MASK)


class ItemAutomaton:
    """Generalised suffix automaton over the words of items, with the items of each window."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = scan.Scan(pa.array([text for _, text in items], pa.string()), fold_case=True)
        words = texts.words(scan.ALPHANUMERIC)
        self.pairs = np.zeros(_MASK + 1, bool)
        sequences = []
        for (item, _), first, last in zip(items, words.first[:-1], words.first[1:]):
            value = words.value[first:last]
            if len(value):
                self.pairs[_pairs(value)] = True
                sequences.append((item, value.tolist()))
        self.shortest = min([window, *(len(s) for _, s in sequences)])
        for _, sequence in sequences:
            state = 0
            for word in sequence:
                state = self._extend(state, word)
        self._mark(sequences)

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = self._new({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            fits = self.length[known] == self.length[last] + 1
            self.link[state] = known if fits else self._split(last, word, known)
        return state

    def _new(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """A state for the shorter strings of ``known``, taken over by the suffixes of ``last``."""
        state = self._new(dict(self.next[known]), self.length[last] + 1, self.link[known])
        self.link[known] = state
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = state
            last = self.link[last]
        return state

    def step(self, state: int, matched: int, word: int) -> tuple[int, int]:
        """State and length of the longest match that ends with ``word``."""
        while state and word not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        state = self.next[state].get(word, 0)
        return state, matched + 1 if state else 0

    def _holding(self, state: int, size: int) -> int:
        """The state of the last ``size`` matched words."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _mark(self, sequences: list[tuple[str, list[int]]]) -> None:
        """Note which items hold each window, and where whole short items end."""
        self.windows: dict[int, set[str]] = {}
        self.whole: dict[int, list[tuple[int, str]]] = {}
        for item, sequence in sequences:
            state = matched = 0
            for word in sequence:
                state, matched = self.step(state, matched, word)
                if matched >= self.window:
                    self.windows.setdefault(self._holding(state, self.window), set()).add(item)
            if len(sequence) < self.window:
                self.whole.setdefault(self._holding(state, len(sequence)), []).append((len(sequence), item))

    def search(self, words: list[int]) -> tuple[np.ndarray, set[str]]:
        """Which of the words stand in occurrences of windows, and the items of these."""
        hit, items = np.zeros(len(words), bool), set()
        state = matched = 0
        for at, word in enumerate(words, 1):
            state, matched = self.step(state, matched, word)
            if matched >= self.window:
                hit[at - self.window:at] = True
                items |= self.windows[self._holding(state, self.window)]
            if self.whole and matched >= self.shortest:
                above = state
                while above > 0:
                    for size, item in self.whole.get(above, ()):
                        if size <= matched:
                            hit[at - size:at] = True
                            items.add(item)
                    above = self.link[above]
        return hit, items

    def runs(self, words: scan.Spans) -> tuple[np.ndarray, np.ndarray]:
        """Stretches of at least ``shortest`` words of one text whose neighbours all stand in items."""
        n = len(words.start)
        if self.shortest < 2 or n < 2:
            return words.first[:-1], words.first[1:]
        joined = np.zeros(n + 1, bool)  # joined[i]: words i - 1 and i may follow each other in a match
        joined[1:n] = self.pairs[_pairs(words.value)]
        joined[words.first] = False
        start = np.flatnonzero(joined[1:] & ~joined[:-1])
        end = np.flatnonzero(joined[:-1] & ~joined[1:]) + 1
        long = end - start >= self.shortest
        return start[long], end[long]


def _search(texts: scan.Scan, words: scan.Spans, automaton: ItemAutomaton) -> tuple[np.ndarray, list[set[str]]]:
    """Which words are hit, and the items found in each text."""
    hit = np.zeros(len(words.start), bool)
    items: list[set[str]] = [set() for _ in words.first[1:]]
    start, end = automaton.runs(words)
    owner = np.searchsorted(words.first, start, "right") - 1
    for a, b, text in zip(start.tolist(), end.tolist(), owner.tolist()):
        found, names = automaton.search(words.value[a:b].tolist())
        hit[a:b] |= found
        if names:
            items[text] |= names
    return hit, items


def _edges(hit: np.ndarray) -> np.ndarray:
    """First word and end of each run of hit words."""
    return np.flatnonzero(np.diff(np.concatenate(([0], hit, [0])))).reshape(-1, 2)


def _result(texts: scan.Scan, words: scan.Spans, hit: np.ndarray, items: list) -> pa.Array:
    n_hit = scan.totals(hit, words.first)
    clean = [None] * len(items)
    for text in np.flatnonzero(n_hit).tolist():
        first, last = words.first[text], words.first[text + 1]
        edges = _edges(hit[first:last]) + first
        cuts = np.concatenate(([texts.offsets[text]], np.stack(
            [words.start[edges[:, 0]], words.end[edges[:, 1] - 1]], 1).ravel(), [texts.offsets[text + 1]]))
        clean[text] = b"".join(texts.data[a:b].tobytes() for a, b in cuts.reshape(-1, 2).tolist()).decode()
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(words.first), pa.int64()), pa.array(n_hit, pa.int64()),
         pa.array([sorted(x) for x in items], pa.list_(pa.string())), pa.array(clean, pa.string())],
        ["n_words", "n_hit", "items", "clean_text"])


def _scanned(column: pa.Array) -> Iterator[tuple[int, scan.Scan, scan.Spans]]:
    for first, part in scan.slices(column):
        texts = scan.Scan(part, fold_case=True)
        yield first, texts, texts.words(scan.ALPHANUMERIC)


def item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, str | None]]]:
    """The different (item_id, text) in blocks of at most ``block_bytes`` of text, or of one longer item."""
    block, size = [], 0
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").distinct()
    for item, text in rows.toLocalIterator():
        more = len((text or "").encode())
        if block and size + more > block_bytes:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += more
    yield block


def _match(automaton: Broadcast, text: Column) -> Column:
    """The result for each text when one automaton holds all items."""

    @F.arrow_udf(TYPE)
    def match(column: pa.Array) -> pa.Array:
        parts = [_result(texts, words, *_search(texts, words, automaton.value)) for _, texts, words in _scanned(column)]
        return pa.concat_arrays(parts) if parts else pa.array([], RESULT)

    return match(text)


def _hits(automaton: Broadcast, texts: DataFrame) -> DataFrame:
    """Runs of hit words (first and end in turn) and items of the texts in which a block's items occur."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts, words in _scanned(batch.column(1)):
                hit, items = _search(texts, words, automaton.value)
                found = [k for k, names in enumerate(items) if names]
                runs = [_edges(hit[words.first[k]:words.first[k + 1]]).ravel().tolist() for k in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([start + k for k in found], pa.int64())),
                     pa.array(runs, pa.list_(pa.int64())),
                     pa.array([sorted(items[k]) for k in found], pa.list_(pa.string()))], ["digest", "runs", "items"])

    return texts.mapInArrow(find, "digest string, runs array<long>, items array<string>")


def _united(column: pa.Array, runs: pa.Array, items: pa.Array) -> pa.Array:
    """The result for each text from the runs and items of all blocks."""
    parts = []
    for start, texts, words in _scanned(column):
        hit = np.zeros(len(words.start), bool)
        n = len(words.first) - 1
        for first, found in zip(words.first.tolist(), runs.slice(start, n).to_pylist()):
            for a, b in zip((found or [])[::2], (found or [])[1::2]):
                hit[first + a:first + b] = True
        parts.append(_result(texts, words, hit, [set(x or ()) for x in items.slice(start, n).to_pylist()]))
    return pa.concat_arrays(parts) if parts else pa.array([], RESULT)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each row as ``document`` with ``match``: number of words, words hit, ids of the items found, and the text without the hit words.

    ``clean_text`` is null where nothing was hit. Null and empty texts have no
    words. An item without words is never found, one shorter than ``window``
    only as a whole. Repeated item rows count once, a null id reads as empty.
    """
    context = documents.sparkSession.sparkContext
    rows = documents.select(F.struct(*documents.columns).alias("document"))
    text = F.col("document.text")
    automata = [context.broadcast(ItemAutomaton(block, window)) for block in item_blocks(benchmark, block_bytes)]
    if len(automata) == 1:
        return rows.select("document", _match(automata[0], text).alias("match"))
    # The result depends on the text alone, so equal texts share it; ids may be null or repeated.
    digest = F.sha2(F.col("text").cast("binary"), 256).alias("digest")
    texts = documents.where("text IS NOT NULL").select(digest, "text")
    found = functools.reduce(DataFrame.union, (_hits(automaton, texts).distinct() for automaton in automata))
    found = found.groupBy("digest").agg(F.flatten(F.collect_list("runs")).alias("runs"),
                                        F.flatten(F.collect_list("items")).alias("items"))
    joined = rows.withColumn("digest", F.sha2(text.cast("binary"), 256)).join(found, "digest", "left")
    united = F.arrow_udf(_united, TYPE)
    return joined.select("document", united(text, F.col("runs"), F.col("items")).alias("match"))


def remove_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents without benchmark passages, in their own columns.

    Hit words are cut out of ``text`` with what stands between them; a document
    with more than ``COVERAGE`` of its words hit is dropped whole. Documents
    without a hit stay as they are, null and empty ones too.
    """
    columns = documents.columns
    found = benchmark_matches(documents, benchmark, window).where(F.col("match.n_hit") <= COVERAGE * F.col("match.n_words"))
    return found.select(*(F.coalesce("match.clean_text", "document.text").alias(c) if c == "text"
                          else F.col("document").getField(c).alias(c) for c in columns))
