"""Runs of repeated words against a search that tries every period."""

from __future__ import annotations

import random

import pytest

from pawledger.llm.word_runs import periodic_runs


def plain_runs(words, least=6, repeats=4):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, s in enumerate(same):
            if s and start is None:
                start = i
            elif not s and start is not None:
                if i + period - start >= max(least, repeats * period):
                    # The same stretch has been found before if it has a smaller period.
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


def plain_collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_text(rng):
    words = [f"w{rng.randrange(rng.choice([1, 2, 3, 60]))}" for _ in range(rng.choice([1, 7, 40, 300]))]
    for _ in range(rng.randrange(4)):
        start = rng.randrange(len(words))
        period = rng.randrange(1, (len(words) - start) // 3 + 2)
        for i in range(start, rng.randrange(start, len(words)) + 1):
            words[i] = words[start + (i - start) % period]
    return " ".join(words)


def compare(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in periodic_runs(docs).collect():
        words = [w.decode() for w in (texts[row.doc] or "").encode().split()]
        want = plain_runs(words)
        assert [tuple(r) for r in row.runs] == want, texts[row.doc]
        assert row.collapsed == plain_collapse(words, want)


def test_runs_equal_a_search_of_every_period(spark):
    rng = random.Random(12)
    texts = [made_up_text(rng) for _ in range(150)]
    # Copies share their symbols, and texts may end with what the next one begins with.
    compare(spark, texts + texts[:40] + [None, "", " \t\r\n", "a", "a a a a a a", "a a a a a", "b " * 7, "b b b",
                                         "x y " * 3, "x y\n" * 4 + "x", "é é é é é é é é", "A a " * 6])


def test_long_texts(spark):
    phrase = [f"p{i}" for i in range(7000)]
    varied = [f"v{i % 997}.{i // 997 % 13}" for i in range(150_000)]
    texts = [" ".join(phrase * 5), "la " * 300_000, " ".join(varied[:40_000] + ["na"] * 50_000 + varied)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    runs = {r.doc: [tuple(x) for x in r.runs] for r in periodic_runs(docs).drop("collapsed").collect()}
    assert runs == {0: [(0, 35_000, 7000)], 1: [(0, 300_000, 1)], 2: [(40_000, 50_000, 1), (90_000, 150_000, 12_961)]}


def test_rows_without_id_repeated_ids_and_other_columns(spark):
    rows = [(None, "go " * 6, 1), (1, "go " * 6, 2), (1, None, 3), (1, "stop", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int").withColumnRenamed("runs", "doc")
    found = periodic_runs(docs)
    assert found.columns == ["doc", "runs", "collapsed"]
    assert sorted((r.doc or 0, len(r.runs), r.collapsed) for r in found.collect()) == [
        (0, 1, "go"), (1, 0, ""), (1, 0, "stop"), (1, 1, "go")]
    assert periodic_runs(docs.where("doc > 9")).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(docs, repeats=3)
