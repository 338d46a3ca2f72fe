"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import xxhash

from pawledger.llm.simhash import drop_near_duplicates, fingerprints, near_duplicate_groups

SCHEMA = "doc_id long, text string, component string"


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    parent = {d: d for d in prints}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    ids = sorted(prints)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {d: root(d) for d in ids}


def made_up_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "One", "one", "A b", "a B ", "É é"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([4, 30, 300, 700]))
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return list(enumerate(texts, start=100))


def test_groups_equal_all_pairs_comparison(spark):
    rows = made_up_texts()
    want = {d: plain_fingerprint(t) for d, t in rows}
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], SCHEMA)
    got = {r.doc: r for r in near_duplicate_groups(docs).collect()}
    assert {d: r.fp & (1 << 64) - 1 for d, r in got.items()} == want
    assert {d: r.component for d, r in got.items()} == plain_components(want)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(plain_components(want).values()))


def test_missing_and_repeated_ids(spark):
    rows = [(1, "a b c d", "x"), (1, "a b c d", "x"), (1, "other text of it", "x"), (2, "a b c d", None),
            (None, "a b c d", "x"), (None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {(r.doc, r.component) for r in near_duplicate_groups(docs).collect()} == {(1, 1), (2, 1), (None, None)}
    kept = drop_near_duplicates(docs).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 0, 1]


def test_empty_table_and_long_text(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(empty).count() == 0
    assert drop_near_duplicates(empty).count() == 0
    text = " ".join(f"t{i}" for i in range(60_000))
    docs = spark.createDataFrame([(1, text, "x"), (2, text + " end", "x")], SCHEMA)
    assert [r.fp & (1 << 64) - 1 for r in fingerprints(docs.where("doc_id = 1")).collect()] == [plain_fingerprint(text)]
    assert {r.component for r in near_duplicate_groups(docs).collect()} == {1}
