"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Candidates come from the pigeonring principle.  Cut a 64-bit fingerprint into
five segments arranged in a ring.  If two fingerprints differ in at most four
bits, then some segment starts a chain in which the first ``k`` segments differ
in at most ``k * 4 / 5`` bits together, for every ``k``: none in the first, one
at most in the first two, and so on.  So two segments (26 bits) agree but for
one bit, which an equality key can find, and the longer chain prunes further
before whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import slices, table
from encore.llm.components import components
from encore.session import checkpoint_root

BITS = 64

#: Seed of the shingle hash.
SEED = 42

#: Keys met at once with up to this many fingerprints are compared pair by pair.
FEW = 64

#: Fingerprints whose keys a task holds at once, and keys that are compared in one task.
HELD, COMPARED = 20_000, 2_000_000


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of a text: bit ``i`` is set if most of its shingles' hashes have it set."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    n = max(1, len(found) - words + 1)
    starts = np.concatenate(([0], ends[: n - 1] + 1)).tolist()
    hash_of, view = xxhash.xxh64_intdigest, memoryview(joined)
    ends = ends[-n:].tolist()
    hashes = np.fromiter((hash_of(view[a:b], SEED) for a, b in zip(starts, ends, strict=True)), "<u8", n)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id, simhash`` (the 64 bits as a signed long) of every whole text.

    Letters A-Z are lowered and words are runs of anything but ASCII white
    space.  A text shorter than a shingle is one shingle; a null, empty or blank
    text has fingerprint 0.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("simhash", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2000):
            found = [fingerprint(text or b"", words) for text in batch.column("text").to_pylist()]
            yield table(schema, doc_id=batch.column("doc_id"), simhash=pa.array(np.array(found, "<u8").view("<i8")))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, simhash long")


class Ring:
    """The segments of a fingerprint and the differences allowed along a chain of them."""

    def __init__(self, distance: int):
        if not 2 <= distance <= 12:
            raise ValueError("the distance must be from 2 to 12 bits")
        self.distance, self.count = distance, distance + 1
        cuts = [BITS * i // self.count for i in range(self.count + 1)]
        self.widths = [b - a for a, b in zip(cuts, cuts[1:])]
        self.masks = np.array([((1 << w) - 1) << a for a, w in zip(cuts, self.widths)], np.uint64)
        self.shifts = np.array(cuts[:-1], np.uint64)

    def keys(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys under which a fingerprint meets all within the distance, and whose each is.

        For each segment: the segment with the next one, and the same with one
        bit of the next one turned.
        """
        parts = [(prints & m) >> s for m, s in zip(self.masks, self.shifts)]
        keys = []
        for i, first in enumerate(parts):
            after = (i + 1) % self.count
            width = self.widths[after]
            key = (np.uint64(i) << np.uint64(58)) | first << np.uint64(width)
            keys.append(key | parts[after])
            keys += [key | parts[after] ^ np.uint64(1 << bit) for bit in range(width)]
        return np.concatenate(keys), np.tile(np.arange(len(prints)), len(keys))

    def linked(self, a: np.ndarray, b: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Which pairs differ in few enough bits; ``first`` is the segment their key starts at."""
        differing, seen = a ^ b, np.zeros(len(a), np.int64)
        alive = np.arange(len(a))
        for k in range(1, self.count + 1):
            mask = self.masks[(first[alive] + k - 1) % self.count]
            seen = seen + np.bitwise_count(differing[alive] & mask)
            keep = seen <= k * self.distance // self.count
            alive, seen = alive[keep], seen[keep]
        return alive


def spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the given ones connect: each node to its group's smallest."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(nodes))
    while True:
        low = np.minimum(least[a], least[b])
        after = least.copy()
        for end in (a, b, least[a], least[b]):
            np.minimum.at(after, end, low)
        after = after[after]
        if (after == least).all():
            moved = np.flatnonzero(least != np.arange(len(nodes)))
            return nodes[moved], nodes[least[moved]]
        least = after


def spread(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of one key which the distance connects.

    Every fingerprint reached leaves the pool, so copies that all lie close to
    each other cost one comparison each and not one for every pair.
    """
    left, ends = np.arange(len(prints)), ([], [])
    queue: list[int] = []
    while len(left):
        if not queue:
            queue.append(int(left[0]))
            left = left[1:]
        at = queue.pop()
        near = np.bitwise_count(prints[left] ^ prints[at]) <= distance
        reached, left = left[near], left[~near]
        ends[0].append(np.full(len(reached), at))
        ends[1].append(reached)
        queue += reached.tolist()
    return np.concatenate(ends[0] or [left]), np.concatenate(ends[1] or [left])


def links_among(keys: np.ndarray, prints: np.ndarray, nodes: np.ndarray, ring: Ring) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints that share a key, as few as connect them."""
    order = np.argsort(keys, kind="stable")
    keys, prints, nodes = keys[order], prints[order], nodes[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    ends: tuple[list, list] = ([], [])
    for start, size in zip(starts[sizes > FEW], sizes[sizes > FEW], strict=True):
        a, b = spread(prints[start : start + size], ring.distance)
        ends[0].append(nodes[start + a])
        ends[1].append(nodes[start + b])
    after = np.repeat(np.where(sizes > FEW, 0, starts + sizes), sizes)  # where each one's key ends
    at, step = np.flatnonzero(after > np.arange(len(keys)) + 1), 1
    while len(at):
        first = (keys[at] >> np.uint64(58)).astype(np.int64)
        found = at[ring.linked(prints[at], prints[at + step], first)]
        ends[0].append(nodes[found])
        ends[1].append(nodes[found + step])
        step += 1
        at = at[at + step < after[at]]
    return spanning(np.concatenate([nodes[:0], *ends[0]]), np.concatenate([nodes[:0], *ends[1]]))


def links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that connect all of ``node, simhash`` within the distance of each other."""
    ring = Ring(distance)
    keys_each = sum(1 + ring.widths[(i + 1) % ring.count] for i in range(ring.count))
    parts = max(16, -(-distinct.count() * keys_each // COMPARED))
    schema = pa.schema([("part", pa.int64()), ("keys", pa.binary()), ("prints", pa.binary()), ("nodes", pa.binary())])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, HELD):
            prints = batch.column("simhash").to_numpy().view(np.uint64)
            nodes = batch.column("node").to_numpy()
            keys, owner = ring.keys(prints)
            part = (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.diff(part[order])) + 1
            dealt = [x for x in np.split(order, cuts) if len(x)]
            yield table(
                schema,
                part=[int(part[x[0]]) for x in dealt],
                keys=[keys[x].tobytes() for x in dealt],
                prints=[prints[owner[x]].tobytes() for x in dealt],
                nodes=[nodes[owner[x]].tobytes() for x in dealt],
            )

    def compare(rows: pa.Table) -> pa.Table:
        whole = lambda name, kind: np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)
        a, b = links_among(whole("keys", np.uint64), whole("prints", np.uint64), whole("nodes", np.int64), ring)
        return pa.table({"a": a, "b": b})

    dealt = distinct.mapInArrow(deal, "part long, keys binary, prints binary, nodes binary")
    return dealt.groupBy("part").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Groups of near copies: ``doc_id, simhash, component_id``.

    Documents are linked if their fingerprints over ``words``-word shingles
    differ in at most ``distance`` bits; ``component_id`` is the smallest
    ``doc_id`` that links reach, the document's own included.

    Equal fingerprints are one node, whatever their number.  Each of a node's
    keys meets the others that share it in one task, which returns only as many
    links as connect them.  Null, empty and blank texts have fingerprint 0 and
    are linked like others.  A row without ``doc_id`` takes the group of its
    fingerprint, or null if no other row has it.  Repeated rows each get a row;
    other columns are ignored; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, words).checkpoint()
    distinct = prints.groupBy("simhash").agg(F.min("doc_id").alias("node")).checkpoint()
    reached = components(links(distinct.where("node IS NOT NULL"), distance))
    groups = distinct.join(reached, "node", "left").select(
        "simhash", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(groups, "simhash").select("doc_id", "simhash", "component_id")


def without_near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """The rows of ``docs`` that stay: of each group of near copies, the one with the smallest id.

    Of rows that repeat a ``doc_id`` one stays.  Rows without ``doc_id`` all stay.
    """
    groups = near_duplicates(docs, words, distance)
    stay = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows")).checkpoint()
    kept = docs.join(stay.select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    if not stay.where("rows > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id IS NULL"))
