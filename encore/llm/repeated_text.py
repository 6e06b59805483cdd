"""Removal of passages that were seen before, byte for byte, anywhere in the corpus.

A byte goes if it lies in a string of 100 bytes that also starts earlier.  The
strings are compared by suffix arrays, but not all of them with each other:

1. Every string belongs to the smallest hash of the 32-byte runs inside it.
   Equal strings have equal hashes, and neighbouring strings mostly share one,
   so a text falls into stretches of strings with one hash.
2. Only stretches whose hash occurs more than once in the corpus can repeat.
   Their texts meet by hash.
3. Where they meet, suffix arrays of bounded size list the distinct strings, and
   binary search finds those of one array in the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import Packed, slices
from encore.llm.suffixes import Shard, words_of
from encore.session import checkpoint_root

#: Bytes of the runs that are hashed.
RUN = 32

#: Bytes of text a task holds, and of text one suffix array covers.
PART_BYTES, SHARD_BYTES = 6 << 20, 3 << 20

#: Longest stretch that is kept in one piece.
LONGEST = 1 << 15

NO_ID = -(1 << 63)

#: Shift by which ids are mixed before they are dealt to parts.
MIX = 15

#: Stretches: hash, document, first string and number of strings.  A negative number marks one that needs no
#: further comparison, and 0 one that only tells others of its hash.
STRETCHES = Packed(key="u8", doc="i8", start="i4", count="i4")

#: The same with the stretches' texts in place of hashes.
PASSAGES = Packed(doc="i8", start="i4", count="i4", text="bytes")

#: Where removed strings start: document, first start and number of starts in a row.
REMOVED = Packed(doc="i8", start="i4", count="i4")


def stretches(text: bytes, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first string and number of strings of each stretch of a text.

    Also says which stretches have their hash at two places, so that strings may
    repeat within them.
    """
    if len(text) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    words, n = words_of(text), len(text) - RUN + 1
    mixed = np.zeros(n, np.uint64)
    for at, odd in zip(range(0, RUN, 8), (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93), strict=True):
        mixed += words[at : at + n]
        mixed *= np.uint64(odd)
        mixed ^= mixed >> np.uint64(29)
    least, span, wide = mixed, 1, width - RUN + 1  # the minimum of each window, doubling its span
    while span * 2 <= wide:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if wide > span:
        least = np.minimum(least[: span - wide], least[wide - span :])
    starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    counts = np.diff(np.append(starts, len(least)))
    if counts.max() > LONGEST:
        pieces = [np.arange(s, s + c, LONGEST) for s, c in zip(starts, counts, strict=True)]
        starts = np.concatenate(pieces)
        counts = np.diff(np.append(starts, len(least)))
    key = least[starts]
    window = np.arange(wide)
    at_start = mixed[starts[:, None] + window] == key[:, None]
    at_end = mixed[(starts + counts - 1)[:, None] + window] == key[:, None]
    twice = (at_start.sum(1) > 1) | (at_end.sum(1) > 1) | (at_start.argmax(1) != at_end.argmax(1) + counts - 1)
    return key, starts, counts, twice


def remove_repeats(docs: DataFrame, width: int = 100) -> DataFrame:
    """Every document without the bytes of passages that started earlier.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``: the bytes of the text
    in UTF-8, those removed, the runs they form, and the bytes that stay.  A byte
    is removed if a string of ``width`` bytes over it also starts at a smaller
    ``doc_id`` or earlier in its own document.  Strings are judged on the input;
    they overlap freely and never cross documents.  ``width`` is at least 40.

    A null text counts as empty.  Rows without ``doc_id`` come first.  Exact
    repeats of a row are one document and keep the same bytes; rows that share an
    id, or have none, but differ in text are documents of their own, in the order
    of a digest.  Other columns are ignored, an empty table gives an empty result.

    Texts are dealt to parts of bounded size by id.  Of equal stretches a part
    sends only the first on, as the others are repeats for certain, so a passage
    that a third of all documents share puts no load on one task.
    """
    if width < RUN + 8:
        raise ValueError(f"passages must have at least {RUN + 8} bytes")
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
    )
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    documents = rows.select("doc_id", F.xxhash64("text").alias("digest")).distinct().groupBy("doc_id").count()
    if not documents.where("count > 1").isEmpty():
        # Ids do not tell documents apart, so each gets a number that sorts like its id.
        checkpoint_root(docs.sparkSession)
        numbers = rows.select("doc_id", digest).distinct().orderBy("doc_id", "digest")
        numbers = numbers.withColumn("number", F.monotonically_increasing_id()).checkpoint()
        numbered = rows.withColumn("digest", digest).join(numbers, ["doc_id", "digest"]).select(F.col("number").alias("doc_id"), "text")
        ids = numbers.select(F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("id"), F.col("number").alias("doc_id"))
        cleaned = remove_repeats(numbered, width)
        return cleaned.join(ids, "doc_id").select(F.col("id").alias("doc_id"), *cleaned.columns[1:])
    parts = max(16, -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES))
    mixed = F.col("doc_id").bitwiseXOR(F.shiftrightunsigned("doc_id", MIX))
    texts = rows.withColumn("part", F.pmod(mixed, F.lit(parts)))

    found = texts.select("doc_id", "text").mapInArrow(hashed(width, parts), STRETCHES.schema)
    again = found.groupBy("part").applyInArrow(occurring_twice(parts), STRETCHES.schema)
    sides = texts.groupBy("part").cogroup(again.groupBy("part"))
    sent = sides.applyInArrow(first_copies(width, parts), PASSAGES.schema)
    removed = sent.groupBy("part").applyInArrow(compared(width, parts), REMOVED.schema)
    sides = texts.groupBy("part").cogroup(removed.groupBy("part"))
    result = sides.applyInArrow(cut(width), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return result.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def part_of_doc(doc: np.ndarray, parts: int) -> np.ndarray:
    """The part that holds a document's text."""
    return (doc ^ (doc.view(np.uint64) >> np.uint64(MIX)).view(np.int64)) % parts


def part_of_key(key: np.ndarray, parts: int) -> np.ndarray:
    """The part where stretches of one hash meet."""
    return ((key * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def repeats(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries share their hash with another, and which is the first of each such hash."""
    order = np.argsort(key, kind="stable")
    same = np.diff(key[order], prepend=~key[order[:1]]) == 0
    after = np.append(same[1:], False)
    shared, first = np.zeros(len(key), bool), np.zeros(len(key), bool)
    shared[order], first[order] = same | after, after & ~same
    return shared, first


def hashed(width: int, parts: int):
    """Stretches of each text, dealt out by hash.

    Those that repeat within a batch go back to their texts right away, and one
    of them goes by hash to tell the others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1000):
            found = [stretches(t, width) for t in batch["text"].to_pylist()]
            key, start, count, twice = (np.concatenate(c) for c in zip(*found, strict=True))
            doc = np.repeat(batch["doc_id"].to_numpy(), [len(f[0]) for f in found])
            shared, first = repeats(key)
            first |= twice & ~shared
            shared |= twice
            back, there = part_of_doc(doc, parts), part_of_key(key, parts)
            yield from STRETCHES.rows(
                np.concatenate((np.where(shared, back, there), there[first])),
                key=np.concatenate((key, key[first])),
                doc=np.concatenate((doc, doc[first])),
                start=np.concatenate((start, start[first])),
                count=np.concatenate((np.where(shared, -count, count), np.zeros(first.sum(), int))),
            ).to_batches()

    return run


def occurring_twice(parts: int):
    """Of stretches that met by hash, those with company, sent back to their texts."""

    def run(rows: pa.Table) -> pa.Table:
        key, doc, start, count = STRETCHES.arrays(rows)
        open_at = np.flatnonzero(count >= 0)
        again = open_at[repeats(key[open_at])[0]]
        kept = np.concatenate((np.flatnonzero(count < 0), again[count[again] > 0]))
        return STRETCHES.rows(part_of_doc(doc[kept], parts), key=key[kept], doc=doc[kept], start=start[kept], count=abs(count[kept]))

    return run


def first_copies(width: int, parts: int):
    """The texts of stretches that may repeat, the first of equal ones, dealt out by hash."""

    def run(texts: pa.Table, again: pa.Table) -> pa.Table:
        text_of = dict(zip(texts["doc_id"].to_pylist(), texts["text"].to_pylist(), strict=True))
        key, doc, start, count = STRETCHES.arrays(again)
        order = np.lexsort((start, doc))
        order = order[(np.diff(doc[order], prepend=NO_ID + 1) != 0) | (np.diff(start[order], prepend=-1) != 0)]
        key, doc, start, count = key[order], doc[order], start[order], count[order]
        seen: set[bytes] = set()
        sent = []
        for d, a, n in zip(doc.tolist(), start.tolist(), count.tolist(), strict=True):
            text = text_of[d][a : a + n + width - 1]
            sent.append(b"" if text in seen else text)
            seen.add(text)
        later = np.array([not text for text in sent], bool)
        part = np.where(later, part_of_doc(doc, parts), part_of_key(key, parts))
        return PASSAGES.rows(part, doc=doc, start=start, count=np.where(later, -count, count), text=sent)

    return run


def compared(width: int, parts: int):
    """Which strings of the stretches that met start anywhere earlier, sent back to their texts."""

    def run(rows: pa.Table) -> pa.Table:
        doc, start, count, text = PASSAGES.arrays(rows)
        size = np.where(count > 0, count + width - 1, 0)
        at = np.cumsum(size) - size
        seen: set[bytes] = set()
        new, later = [], np.flatnonzero(count < 0).tolist()
        order = np.lexsort((start, doc))
        for i in order[count[order] > 0].tolist():
            passage = text[at[i] : at[i] + size[i]]
            (later if passage in seen else new).append(i)
            seen.add(passage)
        del seen
        out = [(doc[later], start[later], abs(count[later]))]
        new = np.array(new, np.int64)
        earlier: list[Shard] = []
        for held in np.split(new, np.flatnonzero(np.diff(np.cumsum(size[new]) // SHARD_BYTES)) + 1):
            if len(held):
                passages = b"".join(text[at[i] : at[i] + size[i]] for i in held.tolist())
                which, first, number = repeated_strings(passages, size[held], count[held], width, earlier)
                out.append((doc[held[which]], start[held[which]] + first, number))
        doc, start, count = (np.concatenate(c) for c in zip(*out, strict=True))
        return REMOVED.rows(part_of_doc(doc, parts), doc=doc, start=start, count=count)

    return run


def repeated_strings(
    text: bytes, size: np.ndarray, count: np.ndarray, width: int, earlier: list[Shard]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings that start earlier in ``text`` or lie in an earlier shard.

    ``text`` holds passages of the given sizes in corpus order; the first
    ``count`` positions of each start a string of its own.  Returns each run's
    passage, first string there and length, and adds this text to ``earlier``.
    """
    begins = np.cumsum(size) - size
    valid = np.arange(len(text)) - np.repeat(begins, size) < np.repeat(count, size)
    shard = Shard.of(text, valid, width)
    at = np.flatnonzero(valid)
    group, shard.group = shard.group[at], shard.group[:0]
    first = np.zeros(len(shard.sample), np.int64)
    first[group[::-1]] = at[::-1]  # the last one written is the first in the text
    gone = np.zeros(len(text) + 1, bool)
    gone[at] = first[group] != at
    for other in earlier:
        gone[first[other.find(shard)[1]]] = True
    earlier.append(shard)
    edges = np.flatnonzero(np.diff(gone, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    which = np.searchsorted(begins, starts, "right") - 1
    return which, starts - begins[which], ends - starts


def cut(width: int):
    """Texts without the bytes that removed strings cover."""

    def run(texts: pa.Table, removed: pa.Table) -> pa.Table:
        doc, start, count = REMOVED.arrays(removed)
        order = np.lexsort((start, doc))
        doc, start, end = doc[order], start[order].tolist(), (start + count + width - 1)[order].tolist()
        ids = texts["doc_id"].to_numpy()
        rows = []
        for text, a, b in zip(texts["text"], np.searchsorted(doc, ids), np.searchsorted(doc, ids, "right"), strict=True):
            text = text.as_py()
            kept, spans, at = [], 0, 0  # everything before ``at`` is settled
            for s, e in zip(start[a:b], end[a:b], strict=True):
                if s > at or not spans:
                    kept.append(text[at:s])
                    spans += s < len(text)
                at = max(at, e)
            kept = b"".join([*kept, text[at:]])
            rows.append((len(text), len(text) - len(kept), spans, kept))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        lengths, gone, spans, kept = map(list, columns)
        return pa.table({
            "doc_id": pa.array(ids, pa.int64()), "n_bytes": pa.array(lengths, pa.int64()),
            "n_removed": pa.array(gone, pa.int64()), "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary()),
        })

    return run
