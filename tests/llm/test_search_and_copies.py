"""Vector search and deduplication against brute force on small rows with odd cases."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from encore.llm import repeated_text, simhash, suffixes, vector_search
from encore.llm.components import components


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD", 90)  # several shards
    monkeypatch.setattr(vector_search, "QUERIES", 7)
    rng = np.random.default_rng(4)
    vectors = {i: [float(x) for x in rng.normal(0, 0.2, 6)] for i in range(300)}
    vectors |= {i: [0.25] * 6 for i in range(300, 420)}  # one vector held by many rows
    odd = [(500, None), (520, [1.0, None]), (540, [float("nan")] * 6), (560, [float("inf")] * 6), (None, [1.0]), (580, []), (581, [0.5])]
    table = [(i, v, "x") for i, v in [*vectors.items(), *odd, (0, vectors[0])]]
    df = spark.createDataFrame(table, "vec_id long, embedding array<float>, rank string")

    vectors |= {580: [], 581: [0.5]}
    whole = {i: np.floor(np.pad(np.float32(v), (0, 6 - len(v))).astype(float) * 64).astype(int) for i, v in vectors.items()}
    expected = []
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:20]
        expected += [(q, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    found = vector_search.top_k(df)
    assert rows(found, "query_id", "rank", "vec_id", "score") == sorted(expected, key=repr)


def test_large_components_give_exact_scores_or_an_error(spark):
    schema = "vec_id long, embedding array<double>"
    large = spark.createDataFrame([(0, [1.0]), (1, [2e6]), (2, [3e6]), (3, [1e7])], schema)
    assert rows(vector_search.top_k(large), "vec_id", "score") == [(1, 64 * 128_000_000), (2, 64 * 192_000_000), (3, 64 * 640_000_000)]
    with pytest.raises(ValueError, match="64-bit"):
        vector_search.top_k(spark.createDataFrame([(0, [1e12])], schema))


def test_queries_go_only_to_shards_that_can_matter(spark):
    placed = [(0, [9, 9], 0), (1, [8, 8], 0), (2, [1, 2], 1), (3, [-5, 40], 2)]
    df = spark.createDataFrame([(i, np.array(v, "<i4").tobytes(), s) for i, v, s in placed], "vec_id long, vector binary, shard int")
    sent = vector_search.useful_shards(df.where("vec_id = 0").selectExpr("*", "100L AS floor"), df, "<i4")
    assert [r["shard"] for r in sent.collect()] == [2]


def test_top_k_of_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert vector_search.top_k(spark.createDataFrame([], schema)).count() == 0
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [2.0])], schema)
    assert rows(vector_search.top_k(few), "vec_id", "score") == [(1, 64 * 128), (2, 64 * 128)]


def test_suffix_arrays_list_distinct_strings():
    rng = random.Random(3)
    for _ in range(60):
        letters, width = rng.choice([b"ab", b"abcdefgh", b"a"]), rng.choice([8, 11, 40])
        a = bytes(rng.choices(letters, k=rng.randint(width, 300)))
        b = a[:150] + bytes(rng.choices(letters, k=rng.randint(width, 200)))
        strings = [sorted({t[i : i + width] for i in range(len(t) - width + 1)}) for t in (a, b)]
        first, second = (suffixes.Shard.of(t, np.arange(len(t)) <= len(t) - width, width) for t in (a, b))
        assert [a[i : i + width] for i in first.sample] == strings[0]
        pairs = {(strings[0][i], strings[1][j]) for i, j in zip(*first.find(second), strict=True)}
        assert pairs == {(s, s) for s in set(strings[0]) & set(strings[1])}


def without_repeats(docs, width):
    seen, out = set(), {}
    for doc_id, text in sorted(docs.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if data[i : i + width] in seen:
                gone[i : i + width] = b"\1" * width
            seen.add(data[i : i + width])
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(data), sum(gone), spans, bytes(c for c, g in zip(data, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("shard", [3 << 20, 2500])
def test_repeated_text_equals_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(repeated_text, "SHARD_BYTES", shard)
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 8))) for _ in range(300)]
    passages = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(40)]
    docs = {3 * i - 30: rng.choice(passages)[rng.randint(0, 50) :] + rng.choice(["", "é "]) + rng.choice(passages) for i in range(150)}
    docs |= {900: None, 901: "", 902: "a" * 1500, 903: "b" + "a" * 200, 904: "ab" * 600, 905: passages[0] * 40}
    table = [(i, t, 1) for i, t in [*docs.items(), (0, docs[0])]]  # one row twice
    found = repeated_text.remove_repeats(spark.createDataFrame(table, "doc_id long, text string, kept int"), 100)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found.collect()}
    assert got == without_repeats(docs, 100)
    assert found.count() == len(docs) + 1


def test_documents_without_an_id_of_their_own(spark):
    passage = "a passage that several documents share, long enough to be found again anywhere in the corpus, word for word. " * 2
    table = [(None, "one " + passage), (None, passage + "two, which is longer than the others"), (None, None), (7, "x" + passage), (7, "other"), (7, "x" + passage), (9, passage)]
    found = repeated_text.remove_repeats(spark.createDataFrame(table, "doc_id long, text string"), 100).collect()
    assert sorted((r["doc_id"] or 0, r["n_bytes"]) for r in found) == sorted((i or 0, len(t or "")) for i, t in table)
    kept = [r for r in found if r["doc_id"] is None and r["n_removed"] < 130 and r["n_bytes"]]
    assert len(kept) == 1  # the first of them in order keeps the passage once
    assert {bytes(r["kept"]) for r in found if r["doc_id"] in (7, 9)} == {b"x", b"other", b""}


def test_repeated_text_of_nothing(spark):
    assert repeated_text.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "FEW", 5)  # both ways to compare a key's fingerprints
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgÉ", k=4)) for _ in range(200)]
    docs = {}
    for i in range(60):
        text = rng.choices(words, k=rng.choice([3, 40, 400]))
        for copy in range(rng.choice([1, 1, 12])):
            docs[len(docs)] = " ".join([*text[:-1], rng.choice(words)] if copy else text)
    docs |= {900: None, 901: "", 902: " \n", 903: docs[0].upper().replace("É", "É")}
    prints = {i: plain_simhash(t) for i, t in docs.items()}
    group = {i: i for i in docs}
    for _ in docs:
        moved = {i: min(group[j] for j in docs if (prints[i] ^ prints[j]).bit_count() <= 4) for i in docs}
        if moved == group:
            break
        group = moved
    df = spark.createDataFrame([(i, t, 0) for i, t in docs.items()], "doc_id long, text string, node int")
    found = simhash.near_duplicates(df).collect()
    assert {r["doc_id"]: r["simhash"] % 2**64 for r in found} == prints
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    again = df.unionByName(df.limit(3)).unionByName(spark.createDataFrame([(None, docs[0], 0)], df.schema))
    stay = [r["doc_id"] for r in simhash.without_near_duplicates(again).collect()]
    assert stay.count(None) == 1 and sorted(i for i in stay if i is not None) == sorted(set(group.values()))


def test_ring_keys_meet_for_every_pair_within_the_distance():
    rng = np.random.default_rng(2)
    ring = simhash.Ring(4)
    for _ in range(300):
        a = rng.integers(0, 2**63, dtype=np.uint64)
        b = a
        for bit in rng.choice(64, 4, replace=False):
            b ^= np.uint64(1) << np.uint64(bit)
        pair = np.array([a, b])
        keys, owner = ring.keys(pair)
        found, _ = simhash.links_among(keys, pair[owner], np.array([1, 2])[owner], ring)
        assert len(found) == 1


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2)]
    found = components(spark.createDataFrame(links, "a long, b long"))
    assert rows(found, "node", "component") == sorted([(i, 0) for i in range(1, 41)] + [(i, 100) for i in range(101, 130)], key=repr)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_digest_of_kept_bytes_is_plain_sha256(spark):
    text = "only once, so all of it stays " * 2
    kept = repeated_text.remove_repeats(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["kept"]
    assert hashlib.sha256(kept).digest() == hashlib.sha256(text.encode()).digest()
