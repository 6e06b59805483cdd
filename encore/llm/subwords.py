"""Encoding and decoding of whole texts with a BPE tokenizer, by cuts that no token can span.

Merging only ever makes tokens of the vocabulary.  Where two neighbouring bytes
stand next to each other in no token, nothing is merged across them, so a text
may be cut there and its fragments encoded on their own.  White space is the
first such cut: a tokenizer that drops it has no token with a space.  Equal
fragments have equal ids, which a task works out once while it remembers them.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from operator import add

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE, Model

from encore.llm.batches import Remembered, slices, table

#: The only way of cutting words for which white space is known to be a cut.
DROPS_SPACE = r"[^\s\p{L}\p{N}]+"

#: The normalisers that the quick way for Latin letters stands for.
LOWER = ["NFC", "Replace", "Lowercase"]

#: The letter that a byte-level vocabulary writes for each byte.
PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
LETTER = [""] * 256
for _i, _byte in enumerate([*PLAIN, *(b for b in range(256) if b not in PLAIN)]):
    LETTER[_byte] = chr(_byte if _i < len(PLAIN) else 256 + _i - len(PLAIN))


class Words(Remembered):
    """From a word, with one letter for each byte, to its ids as 4 bytes each."""

    def __init__(self, model: dict, whole: Model):
        super().__init__()
        end = model.get("end_of_word_suffix") or ""
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        #: Fragments that end a word are encoded with its end mark, those before a forced cut without.
        self.last, self.inner = whole, BPE(model["vocab"], merges)
        plain = [token.removesuffix(end) for token in model["vocab"]]
        self.joined = {token[i : i + 2] for token in plain for i in range(len(token) - 1)}

    def fragments(self, word: str) -> list[str]:
        """The word cut between bytes that no token joins."""
        if self.joined.issuperset(map(add, word, word[1:])):
            return [word]
        cuts = [i for i, pair in enumerate(map(add, word, word[1:]), 1) if pair not in self.joined]
        return [word[a:b] for a, b in pairwise([0, *cuts, len(word)])]

    def answer(self, word: str) -> bytes:
        *inner, last = self.fragments(word)
        tokens = [t for fragment in inner for t in self.inner.tokenize(fragment)] + self.last.tokenize(last)
        return array("I", [t.id for t in tokens]).tobytes()


class Encoder(Remembered):
    """From a stretch of text without white space, in UTF-8, to its ids as 4 bytes each."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        model, steps = spec["model"], (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        split = steps[0] if steps else {}
        changes = spec.get("normalizer") or {}
        if (
            model.get("type") != "BPE"
            or [s["type"] for s in steps] != ["Split", "ByteLevel"]
            or not (split["behavior"] == "Removed" and split["invert"] and split["pattern"].get("Regex", "").endswith(DROPS_SPACE))
            or [n["type"] for n in changes.get("normalizers", [])] != LOWER
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in spec["added_tokens"])
        ):
            raise ValueError(f"{tokenizer_file} is not a BPE tokenizer of lower-case bytes that drops white space")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.words = regex.compile(split["pattern"]["Regex"]).findall
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {text: array("I", [i]).tobytes() for text, i in special.items()}
        self.at_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.word_ids = Words(model, self.tokenizer.model)

    def split(self, text: str) -> list[str]:
        """The words of a text, with one letter for each byte."""
        if max(text, default="") >= "\u0250":
            normal = self.tokenizer.normalizer.normalize_str(text)
            return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
        # Latin letters are composed already, and Python finds the same words much faster.
        words = self.words(text.lower())
        return words if text.isascii() and text.isprintable() else ["".join(map(LETTER.__getitem__, w.encode())) for w in words]

    def answer(self, stretch: bytes) -> bytes:
        text, words = stretch.decode(), self.word_ids
        if self.at_special and self.at_special.search(text):
            parts = self.at_special.split(text)
            return b"".join(self.special.get(p) or b"".join(map(words.__getitem__, self.split(p))) for p in parts)
        return b"".join(map(words.__getitem__, self.split(text)))


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> Encoder:
    return Encoder(tokenizer_file)


@lru_cache(maxsize=2)
def _tokens(tokenizer_file: str) -> tuple[Tokenizer, list[str]]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return tokenizer, [tokenizer.id_to_token(i) or "" for i in range(max(tokenizer.get_vocab().values()) + 1)]


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The token ids of every text: ``doc_id, n_tokens, ids``.

    ``ids`` holds little-endian unsigned 32-bit numbers, those that the
    tokenizers library gives without added special tokens, padding or
    truncation.  Special strings inside a text become their special ids.

    A null text counts as empty and has no ids.  Repeated rows each give a row,
    other columns are ignored, an empty table gives no rows.  Texts are encoded
    where they are read, without a shuffle; a task remembers a bounded number of
    bytes, whatever the script.  The file must be readable on every executor.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _encoder(tokenizer_file)
        for batch in slices(batches):
            # Bytes are split at white space of ASCII alone; the tokenizer sees to all other.
            texts = batch["text"].cast(pa.binary()).to_pylist()
            ids = [b"".join(map(pieces.__getitem__, (text or b"").split())) for text in texts]
            yield table(schema, doc_id=batch["doc_id"], n_tokens=[len(i) // 4 for i in ids], ids=ids)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """The text of every row's ``ids``, special tokens included: ``doc_id, n_tokens, ids, text``.

    The text is what the tokenizers library decodes.  For a tokenizer without a
    decoder that is the tokens as the vocabulary writes them, with spaces
    between.  Null ids count as none and give an empty text.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, tokens = _tokens(tokenizer_file)
        put_together = tokenizer.decoder.decode if tokenizer.decoder else " ".join
        for batch in slices(batches):
            texts = [put_together(list(map(tokens.__getitem__, array("I", ids or b"")))) for ids in batch["ids"].to_pylist()]
            yield table(schema, doc_id=batch["doc_id"], n_tokens=batch["n_tokens"], ids=batch["ids"], text=texts)

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(run, "doc_id long, n_tokens long, ids binary, text string")
