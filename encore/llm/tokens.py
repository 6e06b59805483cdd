"""Token ids and token counts of whole texts, without tokenizing any word twice.

A byte-level BPE tokenizer first cuts a text into pre-tokens and then splits
each one on its own.  It always cuts before a space that a word follows, so what
lies between two such spaces has the same pieces wherever it stands.  A task
works out the pieces of each such stretch once and uses them wherever it occurs.
"""

from __future__ import annotations

import json
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm.batches import Remembered, slices, table

#: How byte-level BPE cuts text before it looks for pieces.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: A space that a word follows: a cut for certain.
BEFORE_WORD = re.compile(r" (?=\S)")

#: White space after a space, which makes the cut less simple.
ODD_SPACE = re.compile(r" \s")

#: Characters beyond the Latin letters.
NOT_LATIN = "[\u0250-\U0010ffff]"


class Pieces(Remembered):
    """From a pre-token without its leading space to what ``summary`` makes of its ids.

    Words of Latin letters are split with the tokenizer's merges by tiktoken,
    which is much faster on single words; all others, and those that hold one of
    the tokenizer's special strings, by the tokenizer itself.
    """

    def __init__(self, tokenizer_file: str, summary: Callable[[list[int]], object]):
        super().__init__()
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        pre = spec.get("pre_tokenizer") or {}
        if pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer without prefix space")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.quick = merges_only(spec["model"], set(self.special))
        self.summary = summary

    def ids(self, text: str) -> list[int]:
        if self.quick is None or max(text, default="") >= "\u0250" or any(s in text for s in self.special):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.quick.encode_ordinary(text)

    def answer(self, word: str) -> object:
        return self.summary(self.ids(" " + word))

    def cut(self, text: str) -> tuple[object, list[str]]:
        """The answer for what precedes the first cut, and the pre-tokens after it."""
        first, *words = text.split(" ")
        if text.endswith(" ") or ODD_SPACE.search(text):
            first, *words = BEFORE_WORD.split(text)
        return self.summary(self.ids(first)), words


class PieceIds(Pieces):
    """From a pre-token without its leading space to its ids, as 4 bytes each."""

    def __init__(self, tokenizer_file: str):
        super().__init__(tokenizer_file, lambda ids: array("I", ids).tobytes())
        vocab = self.tokenizer.get_vocab()
        self.widths = np.zeros(max(vocab.values()) + 1, np.int64)  # the bytes that each id stands for
        self.widths[list(vocab.values())] = list(map(len, vocab))

    def of_all(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """The ids of many distinct pre-tokens; tiktoken splits all of its own in one go."""
        slow = np.full(len(words), self.quick is None)
        for found in (pc.match_substring_regex(words, NOT_LATIN), *(pc.match_substring(words, s) for s in self.special)):
            slow |= found.to_numpy(zero_copy_only=False)
        looked_up = list(map(self.__getitem__, words.filter(pa.array(slow)).to_pylist()))
        found = pa.concat_arrays([self.together(words.filter(pa.array(~slow))), pa.array(looked_up, pa.large_binary())])
        return found.take(pa.array(np.argsort(np.argsort(slow, kind="stable"))))

    def together(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Split words as one text, and its ids again where the bytes of each word end."""
        if not len(words):
            return pa.array([], pa.large_binary())
        ids = np.array(self.quick.encode_ordinary(" " + joined(words, [0, len(words)], " ")[0].as_py()), np.uint32)
        ends = np.cumsum(pc.binary_length(words).to_numpy() + 1)
        offsets = np.append(0, 4 * (np.searchsorted(np.cumsum(self.widths[ids]), ends) + 1))
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])


def joined(values: pa.Array, ends: list[int], separator: str | bytes) -> pa.Array:
    """The values between each two of ``ends`` as one."""
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), values), pa.scalar(separator, values.type))


def merges_only(model: dict, special: set[str]) -> tiktoken.Encoding | None:
    """The tokenizer's merges for tiktoken, or None if their order is not that of the ids."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the vocabulary writes as themselves
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    vocab = {word: i for word, i in model["vocab"].items() if word not in special}
    made = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if made != sorted(made) or len(made) + 256 != len(vocab):
        return None
    ranks = {bytes(byte_of[c] for c in word): i for word, i in vocab.items()}
    return tiktoken.Encoding("merges", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def _piece_counts(tokenizer_file: str) -> Pieces:
    return Pieces(tokenizer_file, len)


@lru_cache(maxsize=2)
def _piece_ids(tokenizer_file: str) -> PieceIds:
    return PieceIds(tokenizer_file)


def text_ids(texts: list[str | None], tokenizer_file: str) -> Iterator[bytes]:
    """Each text's token ids as little-endian unsigned 32-bit numbers.

    Every distinct word of the texts is split once, so many texts at a time take
    less work than few.
    """
    pieces = _piece_ids(tokenizer_file)
    firsts, words, ends = [], [], [0]
    for text in texts:
        first, found = pieces.cut(text or "")
        firsts.append(first)
        words += found
        ends.append(len(words))
    numbered = pa.array(words, pa.large_string()).dictionary_encode()
    del words
    rest = joined(pieces.of_all(numbered.dictionary).take(numbered.indices), ends, b"")
    for first, found in zip(firsts, rest, strict=True):
        yield first + found.as_py()


def token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Bytes and tokens of every text: ``doc_id, n_bytes, n_tokens``.

    Each text is cut into pre-tokens and reduced to their frequencies.  Pieces
    are counted once per distinct pre-token, looked up for each document's
    frequencies and summed; no id list is built.  The work needs no shuffle.

    A null text counts as empty (0 bytes, 0 tokens).  Repeated rows each give a
    row, other columns are ignored, and an empty table gives an empty result.
    The tokenizer file must be readable on every executor.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _piece_counts(tokenizer_file)
        for batch in slices(batches):
            totals = []
            for text in batch.column("text").to_pylist():
                first, words = pieces.cut(text or "")
                frequency = Counter(words)
                totals.append(first + sum(map(mul, map(pieces.__getitem__, frequency), frequency.values())))
            yield table(schema, doc_id=batch.column("doc_id"), n_bytes=batch.column("n_bytes"), n_tokens=totals)

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
    )
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
