"""Streaming jobs over raw notice records landing as Parquet files."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawledger.operators.cleaning import clean_records
from pawledger.operators.dedup import first_per_key, first_per_key_agg
from pawledger.sources.storage import work_dir
from pawledger.streaming.sinks import (
    BATCH, batch_log_writer, read_log, run_to_end, snapshot, table_stream,
)
from pawledger.vocabulary import ARRIVAL_ORDER, SOURCE_FIELDS

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in SOURCE_FIELDS]
    + [T.StructField("load_id", T.LongType()), T.StructField("fetch_year", T.StringType()),
       T.StructField("page_no", T.IntegerType()), T.StructField("item_no", T.IntegerType()),
       T.StructField("fetched_at", T.TimestampNTZType())])


def stream_root(spark: SparkSession, job: str, source: str) -> str:
    """Checkpoint and output folder of a streaming job over one source; the
    same source always maps to the same folder, so reruns resume."""
    return work_dir(spark, "streams", job, hashlib.sha256(source.encode()).hexdigest()[:12])


def raw_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New ``notice_raw*.parquet`` files of a landing folder as a stream of raw rows."""
    return table_stream(spark, folder, "notice_raw", RAW_SCHEMA, max_files_per_trigger)


def first_arrivals(raw: DataFrame) -> DataFrame:
    """Streaming state per notice id: its earliest row in arrival order so
    far. In update mode each batch emits the ids whose earliest row it saw."""
    return first_per_key_agg(raw, "desertionNo", (*ARRIVAL_ORDER, "fetched_at"))


def run_first_arrivals(spark: SparkSession, folder: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the dedup stream to the end of what has landed and returns the
    current first-arriving row per id."""
    log = f"{root}/log"
    run_to_end(first_arrivals(raw_stream(spark, folder, max_files_per_trigger)), f"{root}/checkpoint",
               batch_log_writer(log), output_mode="update")
    # A later batch can only lower an id's arrival position; the smallest
    # logged row per id is its current first arrival.
    return first_per_key(read_log(spark, log, RAW_SCHEMA).drop(BATCH), "desertionNo", (*ARRIVAL_ORDER, "fetched_at"))


def stream_dedup_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-arriving record per notice id, kept current as records land."""
    root = stream_root(spark, "dedup_notices", source_dir)
    return run_first_arrivals(spark, source_dir, root).select(*SOURCE_FIELDS)


def stream_clean_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned notices kept current as raw records land: the dedup stream's
    current rows are cleaned and written as the cleaned table (one snapshot
    per processed batch, reused when nothing new landed)."""
    root = stream_root(spark, "clean_notices", source_dir)
    firsts = run_first_arrivals(spark, source_dir, root)
    return snapshot(clean_records(firsts), root, f"{root}/log")


def authority_counts(raw: DataFrame) -> DataFrame:
    """Streaming state per (authority, notice id): rows seen so far."""
    return raw.groupBy("orgNm", "desertionNo").agg(F.count(F.lit(1)).alias("n"))


def stream_authority_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct notices per authority, kept current as records land.

    State is kept per (authority, id), so a busy authority spreads over
    many state partitions; the per-authority totals are summed when read.
    """
    root = stream_root(spark, "authority_counts", source_dir)
    log = f"{root}/log"
    run_to_end(authority_counts(raw_stream(spark, source_dir)), f"{root}/checkpoint",
               batch_log_writer(log), output_mode="update")
    schema = T.StructType([T.StructField("orgNm", T.StringType()), T.StructField("desertionNo", T.StringType()),
                           T.StructField("n", T.LongType())])
    current = read_log(spark, log, schema).groupBy("orgNm", "desertionNo").agg(F.max("n").alias("n"))
    totals = current.groupBy("orgNm").agg(F.sum("n").cast("long").alias("n_rows"),
                                          F.count("desertionNo").alias("n_notices"))
    return snapshot(totals, root, log)


def hourly_counts(raw: DataFrame) -> DataFrame:
    """Streaming state per clock hour of ``fetched_at``: rows so far. No
    watermark: a late row still updates its hour."""
    return raw.groupBy(F.window("fetched_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_rows"))


def stream_hourly_fetch_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows landed per clock hour of ``fetched_at``, late rows included."""
    root = stream_root(spark, "hourly_fetch_counts", source_dir)
    log = f"{root}/log"
    run_to_end(hourly_counts(raw_stream(spark, source_dir)), f"{root}/checkpoint",
               batch_log_writer(log), output_mode="update")
    schema = T.StructType([T.StructField("window_start", T.TimestampNTZType()),
                           T.StructField("n_rows", T.LongType())])
    return read_log(spark, log, schema).groupBy("window_start").agg(F.max("n_rows").alias("n_rows"))
