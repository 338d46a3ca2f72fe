"""The whole job of a collection run, from stored replies to published marts,
and the refresh that brings all sources together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawledger.operators.cleaning import clean_records
from pawledger.operators.dedup import last_per_key
from pawledger.operators.updates import latest_states, state_events
from pawledger.plans import ingest
from pawledger.plans.refresh import CLEAN_TABLE, refresh_from, refresh_runs
from pawledger.sources.csv_files import CSV_OPTIONS, parse_csv_files, read_written_csv
from pawledger.sources.storage import input_fingerprint, read_current, version_name, work_dir, write_version, written_parts
from pawledger.sources.tables import read_table
from pawledger.vocabulary import SOURCE_FIELDS


RUN = "load_id"


def run_collections(spark: SparkSession, pages: DataFrame, version: str, root: str) -> bool:
    """Lands the records of each collection run in ``pages`` as raw CSV, cleans
    them, and replaces the cleaned table and the six marts under ``root``, run
    after run.

    Each step is one job for all runs, however many there are. ``version``
    names the input: running the same input again brings its tables back
    without writing them anew. A run without any record changes nothing;
    returns False if there is no other."""
    # One file holds a small run; a large one is spread over several.
    notices = ingest.collected_notices(pages, [RUN]).hint("rebalance", RUN)
    path = write_version(notices, f"{root}/raw_landing/v={version}", fmt="csv", options=CSV_OPTIONS, by=[RUN])
    landed = written_parts(spark, path, RUN)
    if landed:
        records = read_written_csv(spark, path, [*SOURCE_FIELDS, RUN])
        refresh_runs(spark, clean_records(records, leading=(RUN,)), version_name(path), root, RUN,
                     {run: landed[run] for run in sorted(landed, key=int)})
    return bool(landed)


def run_collection(spark: SparkSession, pages: DataFrame, version: str, root: str) -> bool:
    """:func:`run_collections` for the ``pages`` of a single run."""
    return run_collections(spark, pages, version, root)


def collection_runs_to_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs every stored collection run in order and returns the cleaned table
    that the last one with records leaves."""
    pages = read_table(spark, source_dir, "notice_pages")
    done = run_collections(spark, pages, input_fingerprint(spark, pages), work_dir(spark, "tables"))
    # Without any record there is no table yet, only its columns.
    return read_current(spark, CLEAN_TABLE) if done else clean_records(ingest.collected_notices(pages))


def refresh_from_all_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brings raw notices, page replies and landed CSV files into one cleaned
    table with the latest outcomes, rebuilds and publishes the marts from it,
    and returns the table.

    The most recently fetched version of a notice wins as a whole, from
    whichever source; at the same time a raw or page record goes before a file,
    and of files the one with the greater path, then the later record."""
    updates, files = read_table(spark, source_dir, "notice_updates"), read_table(spark, source_dir, "notice_files")
    store = ingest.merge_page_records(spark, source_dir).withColumns({
        "file_path": F.lit(None).cast("string"), "record_no": F.lit(None).cast("int"), "_stored": F.lit(1)})
    records = ingest.with_happen_year(parse_csv_files(files, keep_header_flag=True)).where("desertionNo is not null")
    landed = files.select(F.col("file_path").alias("_path"), F.col("landed_at").alias("fetched_at"))
    filed = records.join(landed, F.col("file_path") == F.col("_path")).select(
        *SOURCE_FIELDS, "fetched_at", F.lit("files").alias("source"), "file_path", "record_no", F.lit(0).alias("_stored"))
    newest = last_per_key(store.unionByName(filed), "desertionNo", ["fetched_at", "_stored", "file_path", "record_no"])
    clean = clean_records(newest, leading=("source",))
    latest = latest_states(state_events(updates)).select(F.col("desertionNo").alias("_id"), F.col("processState").alias("_state"))
    columns = [c for c in clean.columns if c != "source"]
    merged = clean.join(latest, F.col("desertionNo") == F.col("_id"), "left").withColumn(
        "processState", F.coalesce("_state", "processState")).select(*columns, "source")
    inputs = "-".join(input_fingerprint(spark, read_table(spark, source_dir, t)) for t in (
        "notice_raw", "notice_pages", "notice_files", "notice_updates"))
    path, _ = refresh_from(spark, merged, inputs, work_dir(spark, "tables"))[CLEAN_TABLE]
    return spark.read.parquet(path)
