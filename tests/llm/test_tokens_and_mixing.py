"""Token counts, packing and source mixes."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from encore.llm import mixing, packing, tokens
from encore.llm.batches import portions

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

#: Bits of text that tokenizers cut in unusual ways.
BITS = [" ", "  ", "\n", " \n", "\t", "a", "é", "b's", "'s", "'", "1", "<|endoftext|>", "—", "日本", "\x1c", "\x85", "　", "\xa0", "!", "word", "​", "😀", "٣", "²"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def texts():
    rng = random.Random(1)
    made = ["".join(rng.choices(BITS, k=rng.randint(0, 12))) for _ in range(800)]
    return [None, "", "word " * 3000, *made]


def expected(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_library(spark, library):
    docs = dict(enumerate(texts()))
    df = spark.createDataFrame([(i, t, 5) for i, t in docs.items()], "doc_id long, text string, n_tokens int")
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in tokens.token_counts(df, FILE).collect()}
    assert found == {i: (len((t or "").encode()), len(expected(library, t))) for i, t in docs.items()}


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError):
        tokens.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), len)


def test_ids_equal_the_library(library):
    for some in (texts(), [None, ""], ["日本 — “a”"], []):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in tokens.text_ids(some, FILE)]
        assert found == [expected(library, t) for t in some]


def test_words_are_split_once_even_if_too_many_to_remember(library, monkeypatch):
    rng = random.Random(4)
    words = [f"w{i}ord" for i in range(500)]
    some = ["a " + " ".join(rng.sample(words, 300)) for _ in range(40)]
    pieces, split = tokens._piece_ids(FILE), []
    quick = pieces.quick

    class Counted:
        @staticmethod
        def encode_ordinary(text):
            split.append(len(text))
            return quick.encode_ordinary(text)

    monkeypatch.setattr(pieces, "quick", Counted)
    monkeypatch.setattr(pieces, "ROOM", 20_000)
    found = [np.frombuffer(ids, "<u4").tolist() for ids in tokens.text_ids(some, FILE)]
    assert found == [expected(library, t) for t in some]
    assert sum(split) <= len(some) + sum(len(w) + 1 for w in words)


def test_portions_keep_all_rows_in_order():
    sizes = [0, 3, None, 50, 4, 4, 4, 0, 9, 1]
    batch = pa.record_batch({"text": pa.array([n if n is None else "é" * n for n in sizes], pa.string())})
    found = list(portions(iter([batch, batch.slice(0, 0), batch.slice(2)]), "text", size=20))
    assert pa.Table.from_batches(found).equals(pa.Table.from_batches([batch, batch.slice(2)]))
    for part in found:
        lengths = [len((t or "").encode()) for t in part["text"].to_pylist()]
        assert sum(lengths) - max(lengths) <= 20


def test_packing_keeps_every_token_and_pads_nothing(spark, library):
    docs = dict(enumerate(texts()))
    df = spark.createDataFrame([(i, t) for i, t in docs.items()], "doc_id long, text string").repartition(3)
    pieces, windows = {}, {}
    for r in packing.pack(df, FILE, size=64).collect():
        assert r["length"] == len(r["ids"]) // 4
        pieces.setdefault(r["doc_id"], []).append((r["start"], bytes(r["ids"]), r["doc_tokens"]))
        windows.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in docs.items():
        ids = [*expected(library, text), 0]
        found = sorted(pieces[i])
        assert np.frombuffer(b"".join(p[1] for p in found), "<u4").tolist() == ids
        assert all(n == len(ids) for _, _, n in found)
        assert [s for s, _, _ in found] == np.cumsum([0, *(len(p[1]) // 4 for p in found)])[:-1].tolist()
    for window in windows.values():
        window.sort()
        assert [o for o, _ in window] == np.cumsum([0, *(n for _, n in window)])[:-1].tolist()
        total = sum(n for _, n in window)
        assert total <= 64 and total.bit_count() == 1  # full, or a power of two that needs no padding


def test_packer_takes_the_level_of_least_squares():
    rng = random.Random(2)
    packer = packing.Packer(16)
    for i in range(400):
        size, before = rng.randint(1, 15), packer.levels.copy()

        def squares(level):
            after = before.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 16
            return int((after**2).sum())

        open_levels = [0, *(h for h in range(1, 17 - size) if before[h])]
        packer.add(packing.Piece(i, 0, bytes(4 * size), size))
        assert int((packer.levels**2).sum()) == min(map(squares, open_levels))


def test_targets_share_the_total_within_the_limit():
    sizes = {"b": 100, "a": 10, "c": 400, None: 50, "é": 0}
    targets = mixing.source_targets(sizes, (5, 2, 1), 3)
    assert sum(targets.values()) == pytest.approx(560)
    assert targets["a"] == 30 and targets["é"] == 0  # held at three times their size
    assert targets[None] == 150 and targets["b"] == pytest.approx(2 * targets["c"])


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(3)
    docs = [(i, "w " * rng.randint(0, 60), rng.choice(["x", "x", "x", "y", None]), "?") for i in range(900)]
    docs += [(1000, None, "x", "?"), docs[5], (1001, "a\xa0b\x1cc d", "only", "?")]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string, size string")
    found = mixing.mix(df).collect()
    assert len(found) == len(docs)
    taken = {}
    for r in found:
        assert r["size"] == len((r["text"] or "").encode().split())
        assert r["taken"] == r["copies"] * r["size"] and r["copies"] <= 3
        taken.setdefault(r["source"], [r["target"], 0])[1] += r["taken"]
    assert all(abs(got - target) <= 3 for target, got in taken.values())
    assert sorted(map(repr, found)) == sorted(map(repr, mixing.mix(df.repartition(5)).collect()))
    copies = mixing.mixed_documents(df)
    assert copies.columns == df.columns and copies.count() == sum(r["copies"] for r in found)
    assert mixing.mix(df.limit(0)).count() == 0
