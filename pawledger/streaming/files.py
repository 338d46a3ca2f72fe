"""Streaming cleaning of raw CSV files as they land in a folder.

The folder is read as a file stream of whole files (one row per file), so
each file is parsed once with its own header; the stream's checkpoint keeps
the set of files already processed, and a restart reads only new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawledger.plans.ingest import clean_landed_records
from pawledger.sources.csv_files import parse_csv_files
from pawledger.sources.storage import qualified_path
from pawledger.streaming.sinks import BATCH, batch_log_writer, read_log, run_to_end


def landed_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files under ``folder`` (recursively), as (path relative to the
    folder, whole text)."""
    prefix = qualified_path(spark, folder).rstrip("/") + "/"
    # Spark reports paths URL-encoded, except that a plus sign stays itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(folder).select(path.alias("_path"), F.col("value").alias("content"))
    rel = F.when(F.col("_path").startswith(prefix), F.substring(F.col("_path"), len(prefix) + 1, 1 << 30)) \
        .otherwise(F.col("_path"))
    return files.select(rel.alias("file_path"), "content")


def clean_landed_stream(spark: SparkSession, folder: str, root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the file stream to the end of what has landed; returns every
    cleaned record written so far."""
    log = f"{root}/log"
    cleaned = clean_landed_records(parse_csv_files(landed_files(spark, folder, max_files_per_trigger),
                                                   keep_header_flag=True))
    run_to_end(cleaned, f"{root}/checkpoint", batch_log_writer(log), output_mode="append")
    return read_log(spark, log, cleaned.schema).drop(BATCH)


def stream_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Cleaned records of every raw CSV file landed under ``landing_dir``,
    each file processed once across runs."""
    from pawledger.streaming.notices import stream_root
    return clean_landed_stream(spark, landing_dir, stream_root(spark, "landed_files", landing_dir))
