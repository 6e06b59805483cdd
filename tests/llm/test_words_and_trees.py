"""Subwords, spelling variants and shared beginnings against plain versions on small odd rows."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from encore.llm import batches, spelling, subwords
from encore.llm.prefix_tree import prefix_tree

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

#: Bits of text that tokenizers cut or change in unusual ways.
BITS = [
    " ", "  ", "\n", "\t", "a", "é", "é", "́", "b's", "'LL", "'", "1", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>",
    "—", "日本語", "\x1c", "\x85", "　", "\xa0", "!", "Word", "​", "😀", "٣", "Σ", "ΑΣ", "İ", "ẞ", "\x00", "qzxj", "한국어", "ǅ",
]


def test_encoding_and_decoding_equal_the_library(spark):
    library, rng = Tokenizer.from_file(FILE), random.Random(1)
    docs = {i: "".join(rng.choices(BITS, k=rng.randint(0, 12))) for i in range(2000)} | {-1: None, -2: "", -3: "日本" * 30_000, -4: "zq" * 20_000}
    df = spark.createDataFrame([(i, t, 5) for i, t in docs.items()], "doc_id long, text string, ids int").repartition(3)
    found = subwords.decode(subwords.encode(df, FILE), FILE).collect()
    assert len(found) == len(docs)
    for r in found:
        ids = library.encode(docs[r["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids and r["n_tokens"] == len(ids)
        assert r["text"] == library.decode(ids, skip_special_tokens=False)
    assert subwords.encode(df.limit(0), FILE).count() == 0


def test_words_are_cut_where_no_token_spans():
    words = subwords.Encoder(FILE).word_ids
    assert words.fragments("hello") == ["hello"]
    cut = words.fragments("qzxjqk")
    assert len(cut) > 1 and "".join(cut) == "qzxjqk"
    assert not any(a[-1] + b[0] in token for a, b in zip(cut, cut[1:], strict=False) for token in Tokenizer.from_file(FILE).get_vocab())


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError):
        subwords.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_memory_of_answers_is_bounded(monkeypatch):
    class Lengths(batches.Remembered):
        answer = staticmethod(len)

    monkeypatch.setattr(batches.Remembered, "ROOM", 5000)
    known = Lengths()
    assert [known["a" * n] for n in range(200)] == list(range(200))
    assert 0 < len(known) <= 25 and max(map(len, known)) <= batches.Remembered.LONGEST


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("large", [20_000, 40])
def test_variants_equal_brute_force(spark, monkeypatch, large):
    monkeypatch.setattr(spelling, "LARGE", large)  # also with keys in tiles
    monkeypatch.setattr(spelling, "PART", 500)
    monkeypatch.setattr(spelling, "BLOCK", 16)
    rng = random.Random(6)
    words = ["".join(rng.choices("abÉé×zyß", k=rng.randint(2, 7))) for _ in range(500)]
    chain = ["stone"] * 2000 + ["stonee"] * 200 + ["stoneee"] * 20 + ["Stoneeee", "stoneeee"]  # each the form of the next
    long = ["x" * 5000 + "yy"] * 30 + ["x" * 5000 + "y"] * 3
    docs = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(500)], k=40)) for _ in range(200)]
    docs += [" 1".join(chain), "日".join(long), None, "", "ab ab_ab", docs[0]]
    df = spark.createDataFrame([(t, 1) for t in docs], "text string, n int").repartition(4)

    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    runs = Counter()
    for text in docs:
        kept = "".join(c if c.isascii() and c.isalpha() or "À" <= c <= "ÿ" else " " for c in text or "")
        runs.update(w for w in kept.translate(lower).split() if len(w) >= 2)
    known = {w: n for w, n in runs.items() if n >= 2}
    expected, form = {}, {}
    for w, n in known.items():
        others = [v for v in known if near(v, w)]
        best = min(others, key=lambda v: (-known[v], v), default=None)
        form[w] = best if best and known[best] >= 10 * n else None
        expected[w] = [form[w], None, n, len(others), known.get(form[w])]
    for w in known:
        root = w
        while form[root]:
            root = form[root]
        expected[w][1] = root
    found = {r["word"]: [r["form"], r["root"], r["n"], r["n_near"], r["form_n"]] for r in spelling.variants(df, 2, 2, 10).collect()}
    assert found == expected
    assert found["stoneeee"] == ["stoneee", "stone", 2, 1, 20]
    assert spelling.variants(df.limit(0)).count() == 0


def plain_tree(turns, ids):
    paths = {i: () for i in ids if i is not None}
    for conv, _, role, text in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        paths[conv] = (*paths.get(conv, ()), (role or "", text or ""))
    nodes = {}
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            nodes.setdefault(path[:d], []).append(conv)
    rows = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        leaves = [p for p in below if not any(q[:-1] == p and q for q in nodes)]
        ends = ",".join(map(str, sorted(c for c in members if paths[c] == path)))
        rows.append((
            min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), sum(len(p) == len(path) + 1 for p in below),
            len(leaves), sum((len(nodes[p]) - 1) * len(p[-1][1].encode().split()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("piece", [50_000, 3])
def test_prefix_tree_equals_a_plain_one(spark, monkeypatch, piece):
    monkeypatch.setattr("encore.llm.prefix_tree.PIECE", piece)
    rng = random.Random(9)
    # Made-up turns for this test.
    says = [("user", "a b"), ("user", "a"), ("bot", "a b"), ("userb", "ot c\xa0d e"), (None, None), ("", ""), ("user", None)]
    turns = []
    for conv in range(120):
        length = rng.choice([0, 1, 1, 2, 3, 4, 5, 8, 9])
        turns += [(conv, 10 * t if t else None, *rng.choice(says[: 2 if t < 3 else 7])) for t in range(length)]
    turns += [(conv, t, "user", "same") for conv in (500, 501) for t in range(37)] + [(501, 40, "bot", "end"), (None, 1, "user", "lost")]
    ids = [*range(125), None, 3]
    df = spark.createDataFrame([(*t, 1) for t in turns], "conv_id int, turn int, role string, text string, depth int").repartition(5)
    found = prefix_tree(df, spark.createDataFrame([(i,) for i in ids], "conv_id int"))
    assert sorted(map(tuple, found.collect()), key=repr) == plain_tree(turns, ids)


def test_prefix_tree_of_nothing(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_tree(empty).count() == 0
    assert [tuple(r)[:7] for r in prefix_tree(empty, spark.createDataFrame([(4,), (2,)], "conv_id long")).collect()] == [(2, 0, None, 2, 0, 1, 0)]
