"""Packing of documents into training windows of a fixed number of tokens.

Documents go one by one into partly filled windows by the sum-of-squares rule:
of all fill levels that have room, take the one after which the squared counts
of windows per level add up to least.  That keeps every level rare, so later
documents find windows they fill exactly.  The state is one array of counts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import portions, table
from encore.llm.tokens import text_ids

#: Id that ends each document.
END_ID = 0

SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


@dataclass
class Piece:
    """A run of one document's tokens, as 4 bytes each."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // 4

    def split(self, at: int) -> tuple["Piece", "Piece"]:
        return (
            Piece(self.doc_id, self.start, self.ids[: 4 * at], self.doc_tokens),
            Piece(self.doc_id, self.start + at, self.ids[4 * at :], self.doc_tokens),
        )


@dataclass
class Packer:
    """Windows of ``size`` tokens, packed online.  ``add`` and ``finish`` return full ones."""

    size: int
    open: dict[int, list[list[Piece]]] = field(default_factory=dict)

    def __post_init__(self):
        self.levels = np.zeros(self.size + 1, np.int64)  # windows by fill level; empty and full ones stay 0

    def best_level(self, length: int) -> int:
        """The fill level to place a piece shorter than a window on; 0 opens a new window."""
        count = self.levels[: self.size - length + 1]
        # What moving a window from level h to h + length adds to the sum of squares.
        change = 2 * (self.levels[length:] - count) + 2
        change[-1] -= 1  # a full window leaves the array
        change[count == 0] = np.iinfo(np.int64).max
        change[0] = 2 * self.levels[length] + 1
        return int(change.argmin())

    def add(self, piece: Piece) -> list[list[Piece]]:
        full = []
        while len(piece) >= self.size:
            head, piece = piece.split(self.size)
            full.append([head])
        if not len(piece):
            return full
        level = self.best_level(len(piece))
        window = self.open[level].pop() if level else []
        window.append(piece)
        self.levels[level] -= bool(level)
        level += len(piece)
        if level == self.size:
            full.append(window)
        else:
            self.levels[level] += 1
            self.open.setdefault(level, []).append(window)
        return full

    def finish(self) -> list[list[Piece]]:
        """Fill the fullest open windows from the emptiest ones, cutting where needed.

        The last tokens go into windows whose lengths are powers of two, which
        need no padding.
        """
        left = deque(window for level in sorted(self.open, reverse=True) for window in self.open[level])
        full = []
        while left:
            window = left.popleft()
            room = self.size - sum(map(len, window))
            rest = take(left, room)
            if sum(map(len, rest)) == room:
                full.append(window + rest)
                continue
            last = deque([window + rest])
            total = sum(map(len, last[0]))
            last[0].reverse()
            full += [take(last, 1 << k) for k in reversed(range(total.bit_length())) if total >> k & 1]
        return full


def take(windows: deque[list[Piece]], length: int) -> list[Piece]:
    """Remove up to ``length`` tokens from the end of the last windows."""
    taken = []
    while length and windows:
        piece = windows[-1].pop()
        if len(piece) > length:
            piece, rest = piece.split(length)
            windows[-1].append(rest)
        if not windows[-1]:
            windows.pop()
        taken.append(piece)
        length -= len(piece)
    return taken


def pack(docs: DataFrame, tokenizer_file: str, size: int = 1024) -> DataFrame:
    """Pack every document into windows of ``size`` tokens: one row per piece.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``:
    the piece's place in its document, its token ids (``ids``, little-endian
    unsigned 32-bit), its document's tokens with the end mark, and its window
    and place there.  Whole windows are cut off long documents first; the rest
    of each document goes to an open window by the sum-of-squares rule.

    Every partition packs its own documents in one pass and needs no shuffle;
    a task that runs again on the same rows gives the same windows.  Only the
    windows a partition leaves open at its end are cut up to fill one another.
    A null text counts as empty and gives its end mark alone.  Repeated rows are
    packed again, other columns are ignored, an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size)
        sequence = TaskContext.get().partitionId() << 33
        for batch in portions(batches, "text"):
            ids = text_ids(batch.column("text").to_pylist(), tokenizer_file)
            full = []
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), ids, strict=True):
                found += END_ID.to_bytes(4, "little")
                full += packer.add(Piece(doc_id, 0, found, len(found) // 4))
            yield rows_of(full, sequence)
            sequence += len(full)
        yield rows_of(packer.finish(), sequence)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def rows_of(windows: list[list[Piece]], first: int) -> pa.RecordBatch:
    """A row for each piece of the windows, which are numbered from ``first``."""
    rows = []
    for sequence, window in enumerate(windows, first):
        offset = 0
        for piece in window:
            rows.append((piece.doc_id, piece.start, len(piece), piece.ids, piece.doc_tokens, sequence, offset))
            offset += len(piece)
    columns = zip(*rows, strict=True) if rows else [[] for _ in SCHEMA]
    return table(SCHEMA, **dict(zip(SCHEMA.names, map(list, columns), strict=True)))
