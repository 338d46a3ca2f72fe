"""Repeated passages and benchmark passages against plain searches."""

from __future__ import annotations

import random
import tracemalloc

from pawledger.llm import decontamination
from pawledger.llm.decontamination import Passages, benchmark_matches, drop_contaminated, plain
from pawledger.llm.line_dedup import remove_passages, repeated_passages, units

SCHEMA = "doc_id long, text string, removed string"


def sentences(rng, n):
    """Made-up sentences of invented words."""
    return [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(9)).capitalize() + "." for _ in range(n)]


def plain_passages(docs, least=25):
    first, out = {}, []
    for doc, text in sorted(docs.items()):
        for place, (_, _, _, digest) in enumerate(units(text or "")):
            first.setdefault(digest, (doc, place))
    for doc, text in docs.items():
        run = None
        for place, (start, stop, words, digest) in enumerate([*units(text or ""), (0, 0, 0, None)]):
            again = digest is not None and first[digest] != (doc, place)
            if again and run:
                run = (run[0], stop, run[2] + words, run[3])
            elif again:
                run = (start, stop, words, first[digest][0])
            else:
                if run and run[2] >= least:
                    out.append((doc, *run))
                run = None
    return sorted(out)


def test_repeated_passages_keep_the_earliest(spark):
    rng = random.Random(3)
    shared = " ".join(sentences(rng, 7))
    docs = {i: " ".join(sentences(rng, 6)) for i in range(12)}
    docs |= {3: f"Start {shared} End here.", 5: f"Other words before {shared}\n{docs[5]}", 7: docs[2], 8: None, 9: " \n",
             10: "Short one. " * 40, 11: "Short one. Yes."}
    table = spark.createDataFrame([(d, t, "x") for d, t in docs.items()] + [(None, shared, "x"), (7, docs[7], "x")], SCHEMA)
    found = repeated_passages(table)
    got = sorted((r.doc, r.start, r.stop, r.words, r.kept_in) for r in found.collect())
    assert got == plain_passages(docs)
    assert {(d, k) for d, *_, k in got} == {(5, 3), (7, 2), (10, 10)}
    cleaned = {r.doc_id: r for r in remove_passages(table.dropDuplicates(["doc_id"]), found).collect()}
    assert cleaned[7].text == "" and cleaned[3].text == docs[3] and cleaned[8].text is None
    assert "".join(sentence for sentence in cleaned[5].text) == (
        docs[5][:got[0][1]] + docs[5][got[0][2]:]) and len(cleaned[5].removed) == 1
    assert repeated_passages(table.limit(0)).count() == 0


def test_repeated_short_lines_go(spark):
    """The texts are made up for the test."""
    rng = random.Random(5)
    own = [" ".join(sentences(rng, 2)) for _ in range(6)]
    notice, two = "All rights reserved by us.", "Read on. Tell your friends."
    docs = {0: f"{own[0]} {notice}", 1: f"{own[1]}\n{notice}\nRead more.\n{two}", 2: f"{notice}\n{own[2]}\nRead more.\n",
            3: f"{own[3]}\n  all rights  RESERVED by us.\n{two}\n{own[4]}", 4: f"{own[5]} {two} {notice}\nRead on."}
    table = spark.createDataFrame([(d, t, "x") for d, t in docs.items()], SCHEMA)
    found = repeated_passages(table)
    got = sorted((r.doc, docs[r.doc][r.start:r.stop], r.words, r.kept_in) for r in found.collect())
    assert got == [(2, f"{notice}\n", 5, 1), (3, f"  all rights  RESERVED by us.\n{two}\n", 10, 1)]
    cleaned = {r.doc_id: r.text for r in remove_passages(table, found).collect()}
    assert cleaned == docs | {2: f"{own[2]}\nRead more.\n", 3: f"{own[3]}\n{own[4]}"}


def edits_within(text, passage):
    """Fewest edits that turn the passage into some part of the text."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(passage, 1):
        last, row[0] = row[0], i
        for j, other in enumerate(text, 1):
            last, row[j] = row[j], min(last + (letter != other), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_benchmark_passages_equal_plain_alignment(spark):
    rng = random.Random(4)
    items = {i: " ".join(sentences(rng, 3)) for i in range(6)} | {6: "É" * 40, 7: "short"}
    docs = {}
    for i in range(40):
        passage = list(items[i % 6])
        for _ in range(i // 4):
            at = rng.randrange(len(passage))
            passage[at:at + rng.choice([0, 1])] = rng.choice(["", "z"])
        docs[i] = "Éa " * (i % 5) + " ".join(sentences(rng, 2)) + " " + "".join(passage) + (" tail of it" if i % 2 else "")
    docs |= {40: items[0][:80], 41: None, 42: "", 43: items[1].upper().replace(" ", "\n"), 44: f"{items[2]} {items[2]}",
             45: "short", 46: "É" * 45}
    want = set()
    for d, text in docs.items():
        for i, item in items.items():
            length = len(item.encode())
            if length >= 12 and edits_within((text or "").lower().replace("\n", " "), item.lower()) <= int(length * 0.05):
                want.add((d, i))
    table = spark.createDataFrame([(d, t, "x") for d, t in docs.items()], SCHEMA)
    benchmark = spark.createDataFrame(list(items.items()) + [(None, items[0]), (8, None)], "item_id long, text string")
    got = benchmark_matches(table, benchmark).collect()
    assert {(r.doc, r.item) for r in got} == want
    assert sum(r.doc == 44 for r in got) == 2
    for r in got:
        if r.edits == 0 and r.doc != 46:
            assert docs[r.doc][r.start:r.stop].lower().split() == items[r.item].lower().split()
    assert {r.doc_id for r in drop_contaminated(table, benchmark).collect()} == set(docs) - {d for d, _ in want}
    assert benchmark_matches(table, benchmark.limit(0)).count() == benchmark_matches(table.limit(0), benchmark).count() == 0


def test_cut_benchmark_passages_in_neighbouring_documents(spark):
    """A passage that lacks its first letters is found whatever the document before ends with."""
    passage = " ".join(sentences(random.Random(6), 3))
    docs = [(0, f"Before it. {passage}", "x"), *((i, passage[2:], "x") for i in range(1, 6))]
    table = spark.createDataFrame(docs, SCHEMA).coalesce(1)
    got = benchmark_matches(table, spark.createDataFrame([(7, passage)], "item_id long, text string")).collect()
    assert sorted((r.doc, r.start, r.stop, r.edits) for r in got) == [
        (0, 11, 11 + len(passage), 0), *((i, 0, len(passage) - 2, 2) for i in range(1, 6))]


def test_monotonous_text_needs_bounded_memory():
    """A long rule of dashes against a passage that holds a rule of them."""
    passage = "before the rule " + "-" * 400 + " and after it"
    text = "-" * (1 << 17) + passage[16:] + "x" * 50 + passage + "-" * 10_000
    found = Passages([(1, passage)], 0.05)
    tracemalloc.start()
    got = list(found.search([plain(text), plain("none"), plain(passage)]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    at = text.index(passage)
    assert (0, 0, at, at + len(passage), 0) in got and (2, 0, 0, len(passage), 0) in got
    assert peak < 400 << 20


def test_windows_change_no_match(monkeypatch):
    rng = random.Random(9)
    items = [(i, " ".join(sentences(rng, 4))) for i in range(5)]
    texts = [plain(" ".join([*sentences(rng, rng.randrange(9)), rng.choice(items)[1].replace("a", "b", 2), *sentences(rng, 3)])) for _ in range(40)]
    whole = list(Passages(items, 0.05).search(texts))
    monkeypatch.setattr(decontamination, "WINDOW_BYTES", 97)
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", 50)
    assert list(Passages(items, 0.05).search(texts)) == whole and len(whole) == 40
