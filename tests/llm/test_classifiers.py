"""Language identification and toxicity scores on texts held out of training."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pawledger.llm.language_id import fit_language_model, identify_language
from pawledger.llm.toxicity import fit_toxicity_model, score_toxicity

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["ßen", "ich", "ung", "über"], "cc": ["ño", "ción", "lla", "que"]}


def made_up(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n))


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, made_up(rng, lang, rng.choice([3, 40])), lang) for i, lang in enumerate(sorted(SYLLABLES) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(docs.where("doc_id % 4 <> 2"))
    odd = spark.createDataFrame([(1000, None, None), (1001, "", "aa"), (1002, "12 + 3 = ?", "aa"),
                                 (1003, made_up(rng, "bb", 50_000), "bb")], docs.schema)
    got = identify_language(docs.where("doc_id % 4 = 2").unionByName(odd).withColumn("language", F.lit("x")), model).collect()
    assert all(0 <= r.language.score <= 1 for r in got)
    assert {r.doc_id: r.language.lang for r in got if r.doc_id >= 1000} == {1000: "und", 1001: "und", 1002: "und", 1003: "bb"}
    held_out = [r for r in got if r.doc_id < 1000]
    assert sum(r.language.lang == r.lang for r in held_out) >= 0.97 * len(held_out)
    assert sum(r.language.accepted for r in held_out) >= 0.97 * len(held_out)
    assert not any(r.language.accepted for r in got if r.doc_id in (1000, 1001, 1002))


def test_without_labels_nothing_is_recognised(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert fit_language_model(docs) is None
    assert identify_language(docs, None).first().language.lang == "und"
    assert fit_toxicity_model(docs, docs.select("doc_id", F.lit(1).alias("toxic"))) is None
    assert score_toxicity(docs, None).first().toxicity == 0.5


def test_toxicity_of_unseen_misspellings(spark):
    rng = random.Random(2)
    insults, unseen = ["grumblefop", "snorkwit", "blatherskunk"], ["grumblefopp", "snorkwitt", "blatherskunks"]
    rows = []
    for i in range(600):
        words, toxic = made_up(rng, "aa", 40).split(), i % 2
        for _ in range(3 * toxic):
            words[rng.randrange(len(words))] = rng.choice(unseen if i % 5 == 0 else insults)
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity_model(docs.drop("toxic"), docs.where("doc_id % 5 <> 0"))
    got = score_toxicity(docs.where("doc_id % 5 = 0"), model).collect()
    assert sum((r.toxicity >= 0.5) == (r.toxic == 1) for r in got) >= 0.97 * len(got)
    odd = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "123", 1)], docs.schema)
    assert all(0 <= r.toxicity <= 1 for r in score_toxicity(odd, model).collect())
    assert score_toxicity(docs.limit(0), model).count() == 0
