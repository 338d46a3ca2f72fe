"""Queries over the tables of a landing folder, one per operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawledger.llm import (
    decontamination, language_id, line_dedup, mixing, sharding, simhash, token_files, toxicity, url_filter, warc,
)
from pawledger.sources.tables import read_table


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups.select(F.col("doc").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit_language_model(docs.where(~held_out))
    found = language_id.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"), F.col("language.accepted").alias("accepted"))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity_model(docs, labels.where(~held_out))
    found = toxicity.score_toxicity(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark passage."""
    found = decontamination.benchmark_matches(read_table(spark, source_dir, "documents"),
                                              read_table(spark, source_dir, "benchmark"))
    return found.withColumnsRenamed({"doc": "doc_id", "item": "item_id"})


def shard_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard and slot of every document, in 24 shards of the same mixture."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.interleaved_shards(docs, 24, keys=["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the mixture of sources takes."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs)
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The passages that an earlier document has too, and that document."""
    return line_dedup.repeated_passages(read_table(spark, source_dir, "documents")).withColumnsRenamed(
        {"doc": "doc_id", "kept_in": "kept_doc_id"})


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every web page as its WARC record tells, found by its URL."""
    pages = read_table(spark, source_dir, "pages")
    index = warc.CaptureIndex.build(warc.write_archives(pages))
    records = warc.read_records(index.lookup(pages))
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_file_contents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, as read back from the files."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    segments = token_files.write_token_files(read_table(spark, source_dir, "documents"), tokenizer_file, end_id=2)
    found = token_files.read_token_files(segments, packed=True)
    return found.select(F.col("doc").alias("doc_id"), "start", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                        F.crc32("ids").alias("ids_crc32"))


# Which web pages the corpus takes: host, folder of the path, and verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each web page's URL is allowed, and the rule that says so."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(pages, rules).select("page_id", "url_rule.*")
