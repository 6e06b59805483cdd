"""Spelling variants: rare words one letter away from a much more common one.

Words one edit apart have nearly the same letters: their letter counts differ by
a squared distance of at most two, and their lengths by at most one.  A matrix
product of the counts of two blocks of words gives all distances between them at
once, and only close pairs are compared letter by letter.

Not every block needs to meet every other.  Letters fall into four groups, and
one edit touches at most two of them.  So two near words agree on the counts of
all letters in at least one of the six pairs of groups, and it is enough to
compare words that do.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import slices, table
from encore.session import checkpoint_root

#: Groups of letters, and the pairs of them that one edit may touch.
GROUPS = 4
TOUCHED = list(combinations(range(GROUPS), 2))

#: By the groups whose counts differ, as bits, the first pair that covers them; -1 if none does.
FIRST = np.array([next((t for t, p in enumerate(TOUCHED) if not bits & ~sum(1 << g for g in p)), -1) for bits in range(1 << GROUPS)])

#: Rows that one part holds, rows of one key that are compared in one go, and sides of a matrix product.
PART, LARGE, BLOCK, WIDE = 100_000, 20_000, 256, 4096

#: Most keys with over ``LARGE`` words that are sent to every executor.
FEW_KEYS = 500_000

#: Distinct words a task counts before it passes the counts on.
COUNTED = 300_000

#: Letter comparisons made at once.
COMPARED = 1 << 23

#: For each byte of Latin-1 the letter it counts as (A to Z as a to z), or a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))

#: A column for each letter, and a random number for each, whose sums tell letter counts apart.
COLUMN = np.array([b - 97 if b < 0xC0 else b - 0xC0 + 26 for b in range(256)])
COLUMNS = 26 + 64
CODE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def word_counts(docs: DataFrame, min_letters: int) -> DataFrame:
    """``word, n``: how often each word of enough letters occurs, in Latin-1 bytes.

    Words are runs of A to Z and U+00C0 to U+00FF; only A to Z are lower-cased.
    """
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in slices(batches):
            for text in batch["text"].to_pylist():
                words = (text or "").encode("latin-1", "replace").translate(LETTERS).split()
                counts.update([w for w in words if len(w) >= min_letters])
            if len(counts) > COUNTED:
                yield table(schema, word=list(counts), n=list(counts.values()))
                counts.clear()
        yield table(schema, word=list(counts), n=list(counts.values()))

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Letters:
    """Words as one run of letters, with where each begins and how long it is."""

    def __init__(self, words: list[bytes]):
        self.size = np.fromiter(map(len, words), np.int64, len(words))
        self.start = np.cumsum(self.size) - self.size
        self.all = np.frombuffer(b"".join(words), np.uint8)

    def codes(self) -> np.ndarray:
        """For each word and group a number that stands for the counts of the group's letters."""
        found = np.zeros((len(self.size), GROUPS), np.uint64)
        for group in range(GROUPS):
            in_group = np.where(self.all % GROUPS == group, CODE[self.all], np.uint64(0))
            found[:, group] = np.add.reduceat(in_group, self.start)
        return found

    def counts(self) -> np.ndarray:
        """How often each word has each letter, exact in products of two words."""
        kind = np.float32 if self.size.max() < 2000 else np.float64
        found = np.zeros((len(self.size), COLUMNS), kind)
        np.add.at(found, (np.repeat(np.arange(len(self.size)), self.size), COLUMN[self.all]), 1)
        return found

    def one_edit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of different words, of lengths at most one apart, are one edit apart.

        What they share at the front and at the back must cover all but one
        letter of the longer word.
        """
        longer = np.maximum(self.size[a], self.size[b])
        near = np.zeros(len(a), bool)
        order = np.argsort(longer, kind="stable")
        at = 0
        while at < len(order):
            # Pairs of similar lengths go together, fewer at a time if they are long.
            some = order[at : at + COMPARED // 64]
            some = some[: max(1, COMPARED // int(longer[some[-1]]))]
            i, j, step = a[some], b[some], np.arange(longer[some[-1]])
            inside = step < np.minimum(self.size[i], self.size[j])[:, None]
            shared = 0
            for first, way in ((self.start, 1), (self.start + self.size - 1, -1)):
                letter = lambda k, first=first, way=way: self.all.take(first[k][:, None] + way * step, mode="clip")
                same = inside & (letter(i) == letter(j))
                shared = shared + np.where(same.all(1), len(step), same.argmin(1))
            near[some] = shared >= longer[some] - 1
            at += len(some)
        return near


def keyed(words: DataFrame) -> DataFrame:
    """``word, n, touched, key``: each word once for each pair of groups that an edit may touch.

    ``key`` stands for the counts of the letters in all other groups.
    """
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64()), ("touched", pa.int8()), ("key", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 10_000):
            codes = Letters(batch["word"].to_pylist()).codes()
            for touched, pair in enumerate(TOUCHED):
                key = np.delete(codes, pair, 1).sum(1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(touched)
                yield table(
                    schema, word=batch["word"], n=batch["n"], touched=np.full(len(key), touched, np.int8), key=key.view(np.int64)
                )

    return words.select("word", "n").mapInArrow(run, "word binary, n long, touched byte, key long")


def near_words(words: DataFrame, parts: int) -> DataFrame:
    """``word, n_near, best``: the words with others one edit away, how many, and the most common one.

    ``best`` is a struct of the negative count and the word, so that the least is
    the most common.  Keys with very many words are cut into tiles, and every two
    tiles meet in a part of their own.
    """
    rows = keyed(words)
    large = rows.groupBy("key").count().where(F.col("count") > LARGE)
    large = large.select("key", F.ceil(F.col("count") / LARGE).cast("int").alias("tiles")).checkpoint()
    rows = rows.join(F.broadcast(large) if large.count() <= FEW_KEYS else large, "key", "left")
    own = F.pmod(F.xxhash64("word"), F.coalesce("tiles", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("tiles", F.lit(1)) - 1))
    met = (
        rows.withColumn("own", own)
        .withColumn("other", other)
        .withColumn("key", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")))
        .select("word", "n", "touched", "key", F.signum(F.col("other") - F.col("own")).cast("byte").alias("side"))
        .withColumn("part", F.pmod("key", F.lit(parts)))
    )
    found = met.groupBy("part").applyInArrow(compared, "word binary, n_near long, best_n long, best binary")
    return found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word"))).alias("best")
    )


def compared(rows: pa.Table) -> pa.Table:
    """The near words among those that share a key, summed up for each word."""
    size = pc.binary_length(rows["word"]).to_numpy()
    rows = rows.take(np.lexsort((size, rows["key"].to_numpy())))
    words, n = rows["word"].to_pylist(), rows["n"].to_numpy()
    pairs = near_pairs(Letters(words), *(rows[c].to_numpy() for c in ("key", "touched", "side")))
    a, b = np.concatenate((pairs, pairs[:, ::-1])).T
    place = np.zeros(len(words), np.int64)
    place[np.argsort(np.array(words, object), kind="stable")] = np.arange(len(words))
    order = np.lexsort((place[b], -n[b], a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.diff(a, prepend=-1))
    return pa.table({
        "word": pa.array([words[i] for i in a[first]], pa.binary()),
        "n_near": np.diff(np.append(first, len(a))),
        "best_n": n[b[first]],
        "best": pa.array([words[i] for i in b[first]], pa.binary()),
    })


def near_pairs(letters: Letters, key: np.ndarray, touched: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Pairs of rows with one key whose words are one edit apart; rows are sorted by key and length.

    A pair that has several keys in common counts under the first of them alone.
    """
    counts, codes = letters.counts(), letters.codes()
    square, one = (counts**2).sum(1, keepdims=True), np.ones((len(counts), 1), counts.dtype)
    # The product of these rows is |a|² + |b|² - 2ab, the squared distance.
    left, right = np.hstack((counts, square, one)), np.hstack((-2 * counts, one, square))
    block = np.cumsum(np.diff(key, prepend=key[:1]) != 0) * (letters.size.max() + 2) + letters.size
    end = np.searchsorted(block, block + 1, "right")  # rows of the same key, up to one letter longer
    found = [np.zeros((0, 2), np.int64)]
    for start in range(0, len(key), BLOCK):
        stop = min(start + BLOCK, len(key))
        for at in range(start, end[stop - 1], WIDE):
            i, j = np.nonzero(left[start:stop] @ right[at : min(at + WIDE, end[stop - 1])].T < 2.5)
            i, j = i + start, j + at
            met = (i < j) & (j < end[i]) & ((side[i] != side[j]) | (side[i] == 0))
            i, j = i[met], j[met]
            changed = (codes[i] != codes[j]) @ (1 << np.arange(GROUPS))
            once = FIRST[changed] == touched[i]
            i, j = i[once], j[once]
            near = letters.one_edit(i, j)
            found.append(np.stack((i[near], j[near]), 1))
    return np.concatenate(found)


def roots(links: DataFrame) -> DataFrame:
    """``word, root``: where a chain of ``word, form`` ends.  Each round doubles the steps taken."""
    links = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        after = links.toDF("root", "next")
        links = links.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        if links.where("next IS NOT NULL").isEmpty():
            return links.drop("next")
        links = links.drop("next")


def variants(docs: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word with the more common word that it is a variant of.

    Returns ``word, form, root, n, n_near, form_n``.  Words are runs of the
    letters A to Z and U+00C0 to U+00FF with A to Z in lower case, of at least
    ``min_letters`` letters, that occur ``min_count`` times or more.  ``n_near``
    counts the words one inserted, deleted or replaced letter away.  The most
    common of them (the first in code-point order if several are) is the
    ``form`` if it occurs at least ``ratio`` times as often, else there is none.
    ``root`` is where following forms ends: the word itself without a form.

    Null and empty texts have no words.  Repeated rows count again, other
    columns are ignored, an empty table gives no rows.
    """
    if ratio < 2 or min_letters < 1:
        raise ValueError("a form must be at least twice as common, and a word needs a letter")
    checkpoint_root(docs.sparkSession)
    words = word_counts(docs, min_letters).where(F.col("n") >= min_count).checkpoint()
    near = near_words(words, parts=-(-words.count() * len(TOUCHED) // PART) + 1)
    common = -F.col("best.n") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(common, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.n")).alias("form_n"),
    )
    found = found.checkpoint()
    text = lambda c: F.decode(c, "ISO-8859-1")
    return found.join(roots(found.where("form IS NOT NULL")), "word", "left").select(
        text(F.col("word")).alias("word"),
        text(F.col("form")).alias("form"),
        text(F.coalesce("root", "word")).alias("root"),
        "n",
        "n_near",
        "form_n",
    )
