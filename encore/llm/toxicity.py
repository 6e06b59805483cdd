"""Toxicity of documents and of their sentences, learnt from document labels alone.

Multiple-instance learning: a document is toxic if at least one of its sentences
is.  A logistic model scores each sentence by its words, the scores combine to
the document's by noisy-or (one minus the chance that no sentence is toxic), and
the model is fitted so that documents get the labels they have.  What it learns
about sentences then shows which of them offend.

What speaks against a sentence are its words alone.  The chance that a document
is toxic without any known word counts once for the document, not once for each
sentence, so a clean text stays clean at any length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore.llm.batches import slices

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")

#: Documents that are read for training, at most, of each label, and the longest of them.
PER_LABEL, LONGEST = 2000, 20_000

#: Lengths of the word beginnings that count as features next to whole words: insults are inflected.
STEMS = (4, 5)

#: Standard errors by which a feature must be more frequent in toxic documents to be looked at.
TELLING = 3.0


def features(sentence: str) -> set[str]:
    """The distinct words of a lower-case sentence, and their beginnings marked with ``~``."""
    words = set(WORD.findall(sentence))
    return words.union(*({w[:n] + "~" for w in words if len(w) > n} for n in STEMS))


@dataclass(frozen=True)
class SentenceModel:
    """Log-odds that a sentence is toxic: ``base`` plus the weights of its distinct words.

    ``base`` alone is also the log-odds of a document without known words.
    """

    base: float
    weights: dict[str, float]

    def odds(self, sentence: str) -> float:
        """Log-odds of a lower-case sentence."""
        return self.base + sum(map(self.weights.__getitem__, self.weights.keys() & features(sentence)))

    def score(self, text: str) -> tuple[float, tuple[int, int] | None]:
        """The document's probability by noisy-or, and where its worst sentence stands.

        A text without sentences scores like one sentence without known words.
        """
        lowered = text.lower()
        spans = [m.span() for m in SENTENCE.finditer(lowered)]
        odds = [self.odds(lowered[a:b]) for a, b in spans] or [self.base]
        worst = max(range(len(odds)), key=odds.__getitem__)
        # Lowering may change the length of a text in a few scripts; then no place is given.
        at = spans[worst] if odds[worst] > self.base and len(lowered) == len(text) else None
        unseen = math.log1p(math.exp(self.base))
        return -math.expm1(-unseen - sum(math.log1p(math.exp(min(x, 500.0))) - unseen for x in odds)), at


def fit(texts: list[str], toxic: list[int], shares: dict[int, float], rounds: int = 300, penalty: float = 5e-5) -> SentenceModel:
    """Fit the sentence model to labelled documents.

    ``shares`` gives each label's share of all labelled documents, which the
    training sample need not keep.  Weights are never negative, as a kind word
    does not excuse an insult, and pay ``penalty`` for their size, so words that
    tell little stay at zero.
    """
    texts = [t.lower() for t in texts]
    number = {word: i for i, word in enumerate(telling(texts, toxic))}
    sentences = [SENTENCE.findall(t) or [""] for t in texts]
    doc_of = np.repeat(np.arange(len(texts)), [len(d) for d in sentences])
    known = number.keys()
    pairs = [(i, number[w]) for i, s in enumerate(s for d in sentences for s in d) for w in known & features(s)]
    sentence, word = np.array(pairs, np.int64).reshape(-1, 2).T

    label = np.array(toxic, float)
    counts = {k: max(1, int((label == k).sum())) for k in (0, 1)}
    importance = np.where(label == 1, shares.get(1, 0) / counts[1], shares.get(0, 0) / counts[0])
    theta = np.zeros(len(number) + 1)
    theta[-1] = -4.0
    momentum, scale = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        odds = theta[-1] + np.bincount(sentence, theta[word], len(doc_of))
        unseen = np.logaddexp(0, theta[-1])
        clean = np.maximum(unseen + np.bincount(doc_of, np.logaddexp(0, odds) - unseen, len(texts)), 1e-12)
        pull = importance * np.where(label == 1, -1 / np.expm1(clean), 1.0)  # of the loss on each sentence's log chance
        by_sentence = pull[doc_of] / (1 + np.exp(-odds))
        by_base = by_sentence.sum() + (pull.sum() - pull[doc_of].sum()) / (1 + np.exp(-theta[-1]))
        slope = np.append(np.bincount(word, by_sentence[sentence], len(number)), by_base)
        momentum = 0.9 * momentum + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope**2
        rate = 0.1 / (np.sqrt(scale / (1 - 0.99**step)) + 1e-6)
        theta = theta - rate * momentum / (1 - 0.9**step)
        cut = rate[:-1] * penalty
        theta[:-1] = np.maximum(theta[:-1] - cut, 0)
    return SentenceModel(float(theta[-1]), {w: float(x) for w, x in zip(number, theta, strict=False) if x > 1e-3})


def telling(texts: list[str], toxic: list[int]) -> list[str]:
    """Features clearly more frequent in toxic documents than in others.

    Only those found in two toxic documents are counted in the others.
    """
    bad = Counter(w for t, y in zip(texts, toxic, strict=True) if y for w in features(t))
    bad = {w: n for w, n in bad.items() if n > 1}
    clean = Counter(w for t, y in zip(texts, toxic, strict=True) if not y for w in bad.keys() & features(t))
    n_bad, n_clean = max(1, sum(toxic)), max(1, len(toxic) - sum(toxic))

    def tells(word: str) -> bool:
        share = (bad[word] + clean[word]) / (n_bad + n_clean)
        error = math.sqrt(share * (1 - share) * (1 / n_clean + 1 / n_bad))
        return bad[word] / n_bad - clean[word] / n_clean > TELLING * error

    return sorted(filter(tells, bad))


def held_out(doc_id) -> F.Column:
    """A fifth of the documents, by id, that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> SentenceModel:
    """Fit on a bounded sample of the labelled documents that are not held out.

    At most ``PER_LABEL`` documents of each label are read, the first by hash of
    their id, none longer than ``LONGEST`` characters.  Without labels of both
    kinds the model calls nothing toxic.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return SentenceModel(-10.0, {})
    # More ids than needed, as some documents are too long or missing.
    picked = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * PER_LABEL) for k in (0, 1)]
    texts = docs.where(F.length("text") <= LONGEST).select("doc_id", "text")
    found = texts.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
    rows = [
        r
        for k in (0, 1)
        for r in found.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(PER_LABEL).collect()
    ]
    total = sum(counts.values())
    return fit([r["text"] for r in rows], [r["toxic"] for r in rows], {k: n / total for k, n in counts.items()})


def score(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``worst_start``, ``worst_end``: its most offending sentence.

    The whole text counts.  A null text scores like an empty one.  The span is
    null if no sentence scores above one without known words.  Columns of these
    names are replaced, others kept; the work needs no shuffle.
    """
    docs = docs.drop("toxicity", "worst_start", "worst_end")
    added = [("toxicity", "double"), ("worst_start", "long"), ("worst_end", "long")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1000):
            scores, spans = zip(*(model.score(t or "") for t in batch.column("text").to_pylist()), strict=True)
            starts, ends = ([s and s[i] for s in spans] for i in (0, 1))
            new = pa.array(scores, pa.float64()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *(n for n, _ in added)])

    schema = StructType(list(docs.schema.fields))
    for name, kind in added:
        schema.add(name, kind)
    return docs.mapInArrow(run, schema)
