"""Counts over whole texts that quality rules compare with thresholds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.llm import text_scan as scan

#: Consecutive words that count as repeated where they occur again in the text.
WINDOW = 5
SYMBOLS = b"#*$%&|<>"

NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
         "n_capitals", "n_echoes", "n_marked_words")
TYPE = ", ".join(f"{name} long" for name in NAMES)

_symbols = np.zeros(256, bool)
_symbols[list(SYMBOLS)] = True
_capitals = scan.byte_set((0x41, 0x5A))
_marks = scan.byte_set((0x21, 0x2B), (0x3C, 0x40), (0x5B, 0x60), (0x7B, 0x7E))


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts of ``NAMES`` for each text."""
    texts = scan.Scan(column)
    words = texts.words(scan.NOT_BLANK)
    text_of = words.text_of()
    n = len(column)
    characters = scan.NOT_BLANK[texts.data] & ((texts.data & 0xC0) != 0x80)

    lines = texts.lines()
    filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line_text = lines.text_of()[filled]
    repeated = _extra_rows(scan.within(line_text, lines.value[filled]), line_text, n)

    start, value = scan.windows(words, WINDOW)
    value = scan.within(text_of[start], value)
    order = np.argsort(value)
    first, length = scan.run_counts(value[order])
    again = start[order[np.repeat(length > 1, length)]]
    steps = np.zeros(len(words.start) + WINDOW + 1, np.int64)
    np.add.at(steps, again, 1)
    np.add.at(steps, again + WINDOW, -1)
    covered = np.cumsum(steps)[:len(words.start)] > 0

    echo = np.zeros(len(words.start), bool)
    echo[1:] = (words.value[1:] == words.value[:-1]) & (text_of[1:] == text_of[:-1])
    marked = _marks[texts.data[words.end - 1]]
    return {
        "n_words": np.diff(words.first),
        "word_chars": texts.count(characters),
        "n_symbols": texts.count(_symbols[texts.data]),
        "n_dup_lines": repeated,
        "n_repeat_words": scan.totals(covered, words.first),
        "n_capitals": texts.count(_capitals[texts.data]),
        "n_echoes": scan.totals(echo, words.first),
        "n_marked_words": scan.totals(marked, words.first),
    }


def _extra_rows(keys: np.ndarray, text_of: np.ndarray, texts: int) -> np.ndarray:
    """How many keys of each text equal an earlier one."""
    order = np.argsort(keys)
    first, _ = scan.run_counts(keys[order])
    return np.bincount(text_of, minlength=texts) - np.bincount(text_of[order[first]], minlength=texts)


def text_statistics(text: Column) -> Column:
    """A struct of the counts ``NAMES`` over the whole text; null and empty texts count 0 throughout.

    Words are runs of anything but blanks. ``n_repeat_words`` counts words in
    windows of five that the text holds twice or more, ``n_echoes`` words equal
    to the one before, ``n_marked_words`` words that end in a symbol or an
    exclamation or question mark, ``n_dup_lines`` lines with a word that equal
    an earlier line.
    """

    @F.arrow_udf(TYPE)
    def counts(column: pa.Array) -> pa.Array:
        parts = [measure(part) for _, part in scan.slices(column)]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.zeros(0, np.int64), *(p[name] for p in parts)]).astype(np.int64))
             for name in NAMES], list(NAMES))

    return counts(text)
