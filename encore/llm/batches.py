"""Small helpers for operators whose tasks work on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that work space stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def portions(batches: Iterator[pa.RecordBatch], column: str, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``size`` bytes of text in ``column``, or one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), dtype=np.int64)
        start = 0
        for end in (np.flatnonzero(np.diff(ends // size, append=-1)) + 1).tolist():
            yield batch.slice(start, end - start)
            start = end


def table(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """One output batch; every column is converted to its type in ``schema``."""
    arrays = []
    for field in schema:
        values = columns[field.name]
        arrays.append(values if isinstance(values, pa.Array) else pa.array(values, field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


class Packed:
    """Rows of numbers sent as a few binary columns: one Spark row for each target part.

    Spark then moves and counts parts instead of single numbers, and a task gets
    back whole arrays.  A column of kind ``bytes`` takes a list of byte strings
    and comes back as one.
    """

    def __init__(self, **kinds: str):
        self.kinds = {name: kind if kind == "bytes" else np.dtype(kind) for name, kind in kinds.items()}
        self.schema = "part long, " + ", ".join(f"{name} binary" for name in kinds)

    def rows(self, part: np.ndarray, **columns) -> pa.Table:
        """A row for each part that occurs in ``part``, which says where each entry goes."""
        order = np.argsort(part, kind="stable")
        part = part[order]
        starts = np.flatnonzero(np.diff(part, prepend=part[:1] - 1))
        data = {"part": pa.array(part[starts].astype(np.int64))}
        for name, kind in self.kinds.items():
            split = np.split(order, starts[1:])[: len(starts)]
            if kind == "bytes":
                cells = [b"".join(map(columns[name].__getitem__, at.tolist())) for at in split]
            else:
                cells = [columns[name][at].astype(kind, copy=False).tobytes() for at in split]
            data[name] = pa.array(cells, pa.binary())
        return pa.table(data)

    def arrays(self, rows: pa.Table) -> list:
        """The columns of all rows together, in the order they were declared."""
        whole = {name: b"".join(rows[name].to_pylist()) for name in self.kinds}
        return [whole[n] if kind == "bytes" else np.frombuffer(whole[n], kind) for n, kind in self.kinds.items()]


class Remembered(dict):
    """Answers that a worker keeps while they fit a bounded number of bytes.

    Subclasses define ``answer(key)``.  Keys longer than ``LONGEST`` are worked
    out each time, as in scripts without spaces they hardly occur again.
    """

    LONGEST, ROOM = 64, 128 << 20

    #: Bytes that an entry takes besides its own characters: two objects and their place in the table.
    ENTRY = 200

    def __init__(self):
        super().__init__()
        self.used = 0

    def __missing__(self, key):
        found = self.answer(key)
        if len(key) <= self.LONGEST:
            self.used += self.ENTRY + 2 * len(key)
            if self.used > self.ROOM:
                self.clear()
                self.used = self.ENTRY + 2 * len(key)
            self[key] = found
        return found
