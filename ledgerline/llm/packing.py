"""Pack tokenised documents into training sequences by sum-of-squares placement.

A document longer than a sequence fills whole sequences; what is left of it
goes to the open sequence, or a new one, that keeps the sum of the squared
numbers of open sequences per fill level smallest. A level array holds those
numbers. Levels that few sequences share are the ones later documents can
close, so little stays open. Each task packs its own rows, which needs no
shuffle; what it still has open at its end is poured together, cut at the
sequence length, and the last rest is cut into powers of two, which need no
padding.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "doc_id long, start long, tokens binary, doc_tokens long, sequence_id long, offset long"

#: Words whose ids a worker remembers before it starts anew.
REMEMBERED_WORDS = 250_000
#: Open sequences of a task before it pours them together.
OPEN_SEQUENCES = 4096
#: Pieces handed back to Spark at a time.
ROWS = 2000

#: How the byte-level vocabulary cuts a text into units.
UNITS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
         r"|\s+(?!\S)|\s+")
#: Blanks between two other characters that are no white space either; a new unit always begins there.
BETWEEN = re.compile(r" (?<=\S )(?=\S)")
#: A blank beside other white space.
BESIDE_SPACE = re.compile(r" (?:\s|(?<=\s ))")
#: The vocabulary's special token; it follows the ranked ones and is read wherever a text spells it.
SPECIAL = "<|endoftext|>"
#: Characters of the longest part that is remembered.
REMEMBERED_CHARS = 100


class TokenBytes(dict):
    """Token ids of texts as little-endian unsigned 32-bit bytes, from a rank file.

    A single blank between two visible characters always begins a new unit of the
    byte-level vocabulary, so the ids of a text are those of its parts at
    such blanks. Parts are looked up here and encoded when they are new.
    """

    def __init__(self, rank_file: str):
        import tiktoken

        super().__init__()
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(os.path.basename(rank_file), pat_str=UNITS, mergeable_ranks=ranks,
                                          special_tokens={SPECIAL: len(ranks)})

    def __missing__(self, part: str) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(part), "<u4").tobytes()
        if len(part) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[part] = ids
        return ids

    def text(self, text: str | None) -> bytes:
        if not text:
            return b""
        if SPECIAL in text:
            return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()
        if "\0" not in text and not BESIDE_SPACE.search(text):
            return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0")))
        first, *others = BETWEEN.split(text)
        return self[first] + b"".join([self[" " + part] for part in others])


@functools.lru_cache(1)
def token_bytes(rank_file: str) -> TokenBytes:
    """The worker's encoder; tasks that follow each other in a worker share what it remembers."""
    return TokenBytes(rank_file)


class SquaresPacker:
    """Open sequences by fill level; ``add`` and ``finish`` yield closed ones as lists of pieces."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        # 2 * count + 1 of every level: what one more sequence there adds to the sum of squares.
        # A full sequence is no longer open and adds nothing.
        self.cost = np.ones(capacity + 1, np.int64)
        self.cost[capacity] = 0
        self.open: list[list[list]] = [[] for _ in range(capacity + 1)]
        self.n_open = 0

    def add(self, doc, tokens: bytes) -> Iterator[list]:
        """Place (document, start, tokens) pieces of one document."""
        width = 4 * self.capacity
        whole = len(tokens) // width * width
        for at in range(0, whole, width):
            yield [(doc, at // 4, tokens[at:at + width])]
        rest = tokens[whole:]
        if not rest:
            return
        size = len(rest) // 4
        level = 0
        reach = self.capacity - size
        if self.n_open and reach:
            here = self.cost[1:reach + 1]
            change = np.where(here > 1, self.cost[1 + size:] - here + 2, np.iinfo(np.int64).max)
            best = int(change.argmin())
            if change[best] <= self.cost[size]:
                level = best + 1
        sequence = []
        if level:
            sequence = self.open[level].pop()
            self.cost[level] -= 2
            self.n_open -= 1
        sequence.append((doc, whole // 4, rest))
        if level + size == self.capacity:
            yield sequence
            return
        self.open[level + size].append(sequence)
        self.cost[level + size] += 2
        self.n_open += 1
        if self.n_open >= OPEN_SEQUENCES:
            yield from self.pour(last=False)

    def pour(self, last: bool) -> Iterator[list]:
        """Join all open sequences, fullest first, and cut them anew; a rest stays open or becomes powers of two."""
        pieces = [p for level in reversed(self.open) for sequence in level for p in sequence]
        self.cost[:-1] = 1
        self.open = [[] for _ in self.open]
        self.n_open = 0
        left = sum(len(p[2]) for p in pieces) // 4
        sequence, room = [], 0
        for doc, start, tokens in pieces:
            while tokens:
                if not room:
                    if left < self.capacity and not last:
                        room = self.capacity
                    else:
                        room = min(self.capacity, 1 << (left.bit_length() - 1)) if left < self.capacity else self.capacity
                part, tokens = tokens[:4 * room], tokens[4 * room:]
                sequence.append((doc, start, part))
                start += len(part) // 4
                room -= len(part) // 4
                left -= len(part) // 4
                if not room:
                    yield sequence
                    sequence = []
        if sequence:
            level = self.capacity - room
            self.open[level].append(sequence)
            self.cost[level] += 2
            self.n_open = 1


def pack_documents(documents: DataFrame, rank_file: str | None = None, capacity: int = 1024, end_token: int = 0,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut and pack every document into sequences of at most ``capacity`` tokens.

    Returns one row per piece: the document, the piece's start in it, its token
    ids as little-endian unsigned 32-bit values, the document's number of
    tokens, the sequence and the offset there. Each document ends with
    ``end_token``; a null or empty text is that token alone. Repeated rows are
    packed each for itself, a null id is kept, other columns are ignored, and
    an empty table gives no rows. Sequence ids hold the task's number in the
    upper bits. The vocabulary's rank file must be at the same path on every machine; by
    default it is byte_bpe_50k.tiktoken in the folder $TOKENIZER_DIR.
    """
    end = np.array([end_token], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_bytes(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).text
        packer = SquaresPacker(capacity)
        sequence_id = TaskContext.get().partitionId() << 33
        names = ["doc_id", "start", "tokens", "doc_tokens", "sequence_id", "offset"]
        types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        rows: list[tuple] = []

        def closed():
            for batch in batches:
                for doc, text in zip(*batch.columns):
                    tokens = encode(text.as_py()) + end
                    yield from packer.add((doc.as_py(), len(tokens) // 4), tokens)
            yield from packer.pour(last=True)

        for sequence in closed():
            offset = 0
            for (doc, doc_tokens), start, tokens in sequence:
                rows.append((doc, start, tokens, doc_tokens, sequence_id, offset))
                offset += len(tokens) // 4
            sequence_id += 1
            if len(rows) >= ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    chosen = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(pack, SCHEMA)
