"""From raw documents to the shards of a training corpus.

``run`` applies the stages to the table ``documents`` of a landing folder.
Each stage is a function ``(spark, docs, source_dir) -> DataFrame``; its result
is written as Parquet, and the next stage reads it back. All other columns of
the documents pass through unchanged, whatever their names; repeated rows are
documents like any other, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawledger.llm import decontamination, language_id, mixing, sharding, simhash
from pawledger.llm.subwords import free_name
from pawledger.sources.storage import materialize
from pawledger.sources.tables import read_table

SHARDS = 24


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose language is recognised; NULL texts, texts without
    letters, and those whose language is more likely wrong than right, go.
    Where no document has a language to learn from, all texts with letters stay."""
    model = language_id.fit_language_model(docs)
    if model is None:
        return docs.where(language_id.has_letters(docs["text"]))
    name = free_name(docs, "language")
    found = language_id.identify_language(docs, model, name=name)
    return found.where(found[name]["accepted"]).drop(name)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id.
    Texts without words are copies of each other; rows without an id stay."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no passage of the table ``benchmark``; NULL and
    empty texts hold none."""
    return decontamination.drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The mixture of sources; documents that it takes twice are there twice.
    Rows with a NULL source are a source of their own."""
    return mixing.mixture(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The mixture in 24 shards that all hold the same share of each source.
    The columns ``shard`` and ``slot`` are added, or replaced."""
    return sharding.interleaved_shards(docs, SHARDS)


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sharded training corpus made from the documents of ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir), "corpus")
    return docs
