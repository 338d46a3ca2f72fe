"""The conversation trie against a plain dictionary of beginnings."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pawledger.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows, ids):
    talks = {c: [] for c in ids}
    for c, turn, role, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (
            r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        talks.setdefault(c, []).append((role or "", text or ""))
    members = defaultdict(list)
    for c, turns in sorted(talks.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        own = (len(convs) - 1) * len(node[-1][1].encode().split()) if node else 0
        for d in range(len(node) + 1):
            saved[node[:d]] += own
            leaves[node[:d]] += node not in children
    sha = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    return sorted((convs[0], len(node), members[node[:-1]][0] if node else -1, len(convs), children[node] if node in children else 0,
                   leaves[node], saved[node], sha([c for c in convs if len(talks[c]) == len(node)])) for node, convs in members.items())


def trie_rows(df):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in df.collect())


def test_trie_equals_a_dictionary_of_beginnings(spark):
    """The turns are made up for the test."""
    rng = random.Random(8)
    talks = [[]]
    for _ in range(300):
        # Each conversation follows another one for a while.
        talks.append(rng.choice(talks)[:rng.randrange(14)] + [
            (rng.choice(["user", "assistant", None]), rng.choice(["yes", "no no", "", None, "go  on\nthen"])) for _ in range(rng.randrange(4))])
    talks.append(talks[5] + [("user", f"turn {i}") for i in range(70)])
    talks.append(talks[-1][:60])
    rows = [(c * 97 % 20_011, None if i == 0 else i, *turn, "x") for c, turns in enumerate(talks) for i, turn in enumerate(turns)]
    rows += rows[:3] + [(None, 1, "user", "lost", "x"), (7, 1, "ab", "c", "x"), (8, 1, "a", "bc", "x")]
    rng.shuffle(rows)
    ids = [c * 97 % 20_011 for c in range(len(talks))] + [99_999]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in [*ids, None, 99_999]], "conv_id long"))
    got, want = trie_rows(found), plain_trie(rows, ids)
    assert got == want


def test_empty_and_single(spark):
    one = spark.createDataFrame([(5, None, None, None, None)], SCHEMA)
    assert trie_rows(prefix_trie(one)) == plain_trie([(5, None, None, None, None)], [5])
    assert prefix_trie(one.limit(0)).count() == 0
    alone = trie_rows(prefix_trie(one.limit(0), one))
    assert alone == plain_trie([], [5]) and len(alone) == 1
