"""Quality rules whose cut-offs are proven, on labelled documents, to reject few good ones.

Rules reject texts full of symbols, capitals, repeated lines or repeated
phrases.  How strict they may be is not guessed.  A ladder of cut-offs, from
lenient to strict, is laid on one half of the labelled documents; on the other
half each stratum (language) goes down the ladder while an exact binomial test
still shows that the share of good documents rejected stays below the limit.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import slices, table
from encore.session import checkpoint_root

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")

#: What each rule measures: the share of the first count in the second.  Higher is worse.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated lines": ("n_dup_lines", "n_lines"),
    "repeated phrases": ("n_repeat_words", "n_words"),
}

#: Shares of the good documents that the ladder's steps reject by each rule, lenient to strict.
STEPS = tuple(0.0005 * 1.3**i for i in range(18))


def counts(text: bytes) -> tuple[int, ...]:
    """The ``COUNTS`` of one text in UTF-8."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    without = lambda unwanted: len(text) - len(text.translate(None, unwanted))
    later_bytes = without(bytes(range(0x80, 0xC0)))  # all but the first of each code point
    return (
        len(words),
        sum(map(len, words)) - later_bytes,
        without(SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        without(CAPITALS),
    )


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a window of ``width`` words found at least twice in the text."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = end = 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + width - max(i, end)
            end = i + width
    return covered


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, lang`` and the ``COUNTS`` of every whole text.

    Words are runs of anything but ASCII white space; ``word_chars`` counts
    their code points, ``n_dup_lines`` the lines with a word that equal an
    earlier line.  A null text counts as empty.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("lang", pa.string()), *((c, pa.int64()) for c in COUNTS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1000):
            found = zip(*map(counts, batch.column("text").to_pylist()), strict=True)
            columns = dict(zip(COUNTS, map(list, found), strict=True))
            yield table(schema, doc_id=batch.column("doc_id"), lang=batch.column("lang"), **columns)

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("lang").cast("string").alias("lang"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
    )
    return rows.mapInArrow(run, "doc_id long, lang string, " + ", ".join(f"{c} long" for c in COUNTS))


def surely_below(rejected: int, n: int, limit: float, error: float) -> bool:
    """Whether ``rejected`` of ``n`` proves a true share below ``limit``, wrong with chance ``error`` at most.

    The exact binomial tail: the chance of so few rejections if the share were
    the limit itself.
    """
    tail, log = 0.0, n * math.log1p(-limit)
    for i in range(min(rejected, n) + 1):
        tail += math.exp(log)
        if tail > error:
            return False
        log += math.log((n - i) / (i + 1) * limit / (1 - limit)) if i < n else 0
    return True


def certified(rejected_at: dict[int, int], n: int, limit: float, error: float) -> int:
    """The strictest step proven safe.  Steps are tried in order up to the first that fails.

    ``rejected_at`` counts good documents by the first step that rejects them.
    As each step is tried only after all before it passed, the whole descent is
    wrong with chance ``error`` at most.
    """
    rejected = 0
    for step in range(1, len(STEPS) + 1):
        rejected += rejected_at.get(step, 0)
        if not surely_below(rejected, n, limit, error):
            return step - 1
    return len(STEPS)


def judge(docs: DataFrame, labels: DataFrame, limit: float = 0.02, error: float = 0.05) -> DataFrame:
    """``text_counts`` with ``base_failed`` and the verdict ``kept`` of every document.

    ``base_failed`` marks texts under 50 words or with more than half of their
    words in repeated phrases.  The others are kept unless a rule's certified
    cut-off rejects them.  In every stratum, with confidence ``1 - error`` for
    all strata together, the rules reject less than ``limit`` of the good
    documents (``quality`` 1).  A stratum with too few labels to prove anything
    keeps all.  Null languages form a stratum.  Repeated rows each give a row,
    other columns are ignored, an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = text_counts(docs).withColumn("base_failed", base_failed).checkpoint()

    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    good = measured.where("NOT base_failed").join(good, "doc_id")
    rules = {name: F.col(part) / F.greatest(F.col(whole), F.lit(1)) for name, (part, whole) in RULES.items()}
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    shares = [1 - s for s in STEPS]
    cuts = [F.percentile(rule, F.array(*map(F.lit, shares))).alias(name) for name, rule in rules.items()]
    ladder = good.where(half == 0).agg(*cuts).first()
    if ladder[0] is None:
        return measured.withColumn("kept", ~F.col("base_failed"))
    rejects = lambda i: F.greatest(*(rule > ladder[name][i] for name, rule in rules.items()))
    first = F.coalesce(*(F.when(rejects(i), i + 1) for i in range(len(STEPS))), F.lit(len(STEPS) + 1))

    tested: dict[str | None, Counter] = {}
    for row in good.where(half == 1).groupBy("lang", first.alias("step")).count().collect():
        tested.setdefault(row["lang"], Counter())[row["step"]] += row["count"]
    each = error / max(1, len(tested))
    steps = [(lang, certified(rejected_at, rejected_at.total(), limit, each)) for lang, rejected_at in tested.items()]
    allowed = docs.sparkSession.createDataFrame(steps, "of_lang string, allowed int")
    joined = measured.join(F.broadcast(allowed), F.col("lang").eqNullSafe(F.col("of_lang")), "left")
    kept = ~F.col("base_failed") & (first > F.coalesce("allowed", F.lit(0)))
    return joined.select(*measured.columns, kept.alias("kept"))
