"""The stages of the corpus pipeline with odd rows and columns of any name."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

EXTRA = ["label", "h", "doc", "language", "_doc", "nth", "component", "item", "_id", "mix", "size", "row", "score", "n", "_row", "found"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A landing folder with made-up documents and one benchmark passage."""
    rng = random.Random(6)
    words = {"aa": ["kalo", "mitu", "lomi", "tuka"], "bb": ["ßich", "ungen", "überich", "ichung"]}
    text = lambda lang, n: " ".join("".join(rng.choices(words[lang], k=2)) for _ in range(n))
    rows = [(i, text(lang, 60), lang, "web" if i % 3 else None) for i, lang in enumerate(["aa", "bb"] * 60)]
    passage = text("aa", 30)
    rows += [(500, rows[0][1], "aa", "web"), (501, f"{text('aa', 20)} {passage} {text('aa', 20)}", "aa", "web"),
             (502, None, "aa", "web"), (503, "", None, None), (504, "12 34", "aa", "web"), (505, text("bb", 20_000), None, "web"), rows[7]]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.withColumns({c: F.concat(F.lit(f"{c} "), F.col("doc_id")) for c in EXTRA})
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_other_columns_pass_through(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = []
    for name, stage in corpus_pipeline.STAGES:
        before = docs.columns
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "test-stage")
        assert [c for c in docs.columns if c not in ("shard", "slot")] == before, name
        ids.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
        assert all(r[c] == f"{c} {r.doc_id}" for r in docs.collect() for c in EXTRA)
    everything = set(range(120)) | {500, 501, 505}
    assert ids[0] == sorted([*everything, 7]) and ids[1] == sorted(everything - {500}) and ids[2] == sorted(everything - {500, 501})


def test_empty_tables_and_no_languages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, folder).count() == docs.where("text rlike '[a-z]'").count()
