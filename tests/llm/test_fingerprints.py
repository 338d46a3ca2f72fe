"""Fingerprints against exact shingle sets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pawledger.llm import fingerprints as fp


def shingles(text, n=5):
    words = (text or "").lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.fixture(scope="module")
def pairs(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(3000)]
    out = [(None, ""), ("", "a b c d e f"), ("one two", "ONE  two"), (" \n", None), ("é ü", "é")]
    for keep in (0.0, 0.3, 0.5, 0.9, 1.0):
        for n in (20, 100, 4000):
            a = rng.choices(words, k=n)
            out.append((" ".join(a), " ".join(a[:int(n * keep)] + rng.choices(words, k=n - int(n * keep)))))
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(out)], "id int, a string, b string")
    return fp.add_fingerprint(fp.add_fingerprint(df, "a", "fa"), "b", "fb")


def test_estimates_are_near_the_truth(pairs):
    a, b = F.col("fa"), F.col("fb")
    for r in pairs.select("a", "b", "fa", fp.resemblance(a, b).alias("near"), fp.containment(a, b).alias("part"),
                          fp.distinct_shingles(a).alias("n"), fp.as_text(a).alias("text")).collect():
        x, y = shingles(r.a), shingles(r.b)
        assert r.near == pytest.approx(len(x & y) / len(x | y) if x | y else 1, abs=0.15)
        assert r.part == pytest.approx(len(x & y) / len(x) if x else 1, abs=0.25)
        assert r.n == pytest.approx(len(x), rel=0.3)
        assert r.fa == sorted(r.fa) and len(r.fa) == min(len(x), fp.SIZE)
        assert len(r.text) == 16 * len(r.fa)


def test_merged_parts_equal_the_whole(spark, pairs):
    whole = pairs.select(F.explode("fa").alias("h")).distinct().orderBy("h").limit(fp.SIZE).collect()
    merged = fp.merge_by(pairs.withColumn("k", F.lit(1)), ["k"], "fa").first()
    assert merged.fa == [r.h for r in whole]
    assert all(r.m == r.fa for r in pairs.select("fa", fp.merged(F.col("fa"), F.col("fa")).alias("m")).collect())
    assert fp.add_fingerprint(spark.createDataFrame([], "text string"), "text", "f").count() == 0
