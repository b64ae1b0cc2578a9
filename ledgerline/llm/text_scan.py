"""Whole texts of an Arrow column as flat arrays of words, lines and 64-bit hashes.

The helpers work on the UTF-8 bytes of many texts at once, a slice of about
``SLICE_BYTES`` at a time, so a task's memory does not depend on its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_tables: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}
_byte_value = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Membership table of the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Everything but the space and the ASCII controls from tab to carriage return.
NOT_BLANK = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: ASCII letters and digits, and all bytes of other characters.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_lower = np.arange(256)
_lower[65:91] += 32
_folded_value = _byte_value[_lower]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(29)
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(32)
    return values


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the hash base and of its inverse modulo 2**64."""
    if len(_tables["up"]) < n:
        size = max(n, 2 * SLICE_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _tables[name] = np.cumprod(table, dtype=np.uint64)
    return _tables["up"], _tables["down"]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) of consecutive runs holding about ``limit`` bytes, one text at least."""
    if len(column) == 0:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(column):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield first, column.slice(first, last - first)
        first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and where each text starts, with the end last. Null reads as empty."""
    if column.null_count:
        column = pc.fill_null(column, "" if pa.types.is_string(column.type) else b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Spans:
    """Parts of texts: byte ranges, a hash of each part's bytes, and the first part of each text (end last)."""

    start: np.ndarray
    end: np.ndarray
    value: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text number of every part."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


class Scan:
    """Bytes of some texts with running hashes, from which words, lines and windows are read."""

    def __init__(self, column: pa.Array, fold_case: bool = False):
        self.data, self.offsets = text_bytes(column)
        self.up, self.down = _powers(len(self.data) + 1)
        values = (_folded_value if fold_case else _byte_value)[self.data]
        values *= self.up[:len(self.data)]
        self.running = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(values, out=self.running[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the bytes from each start up to its end."""
        return mix((self.running[end] - self.running[start]) * self.down[start])

    def words(self, members: np.ndarray) -> Spans:
        """Maximal runs of the bytes in ``members``; none crosses texts."""
        inside = members[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        return Spans(start, end, self.hashes(start, end), np.searchsorted(start, self.offsets))

    def lines(self) -> Spans:
        """The parts between line feeds; every text, the empty one too, has at least one line."""
        feeds = np.flatnonzero(self.data == 10)
        owner = np.searchsorted(self.offsets, feeds, "right") - 1
        texts = len(self.offsets) - 1
        first = np.zeros(texts + 1, np.int64)
        np.cumsum(1 + np.bincount(owner, minlength=texts), out=first[1:])
        start, end = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
        opening = np.zeros(first[-1], bool)
        opening[first[:-1]] = True
        closing = np.zeros(first[-1], bool)
        closing[first[1:] - 1] = True
        start[opening], start[~opening] = self.offsets[:-1], feeds + 1
        end[closing], end[~closing] = self.offsets[1:], feeds
        return Spans(start, end, self.hashes(start, end), first)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        return totals(mask, self.offsets)


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive bounds."""
    running = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=running[1:])
    return running[bounds[1:]] - running[bounds[:-1]]


def windows(words: Spans, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all runs of ``size`` words inside one text, and a hash of each run."""
    count = np.diff(words.first)
    runs = np.maximum(count - size + 1, 0)
    start = np.repeat(words.first[:-1] - np.concatenate(([0], np.cumsum(runs)[:-1])), runs) + np.arange(runs.sum())
    value = np.zeros(len(start), np.uint64)
    for k in range(size):
        value = value * np.uint64(0xD6E8FEB86659FD93) + words.value[start + k]
    return start, mix(value)


def within(text_of: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal values of the same text."""
    return mix(values + text_of.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))


def run_counts(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of equal values in a sorted array."""
    if len(ordered) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    start = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    return start, np.diff(np.append(start, len(ordered)))
