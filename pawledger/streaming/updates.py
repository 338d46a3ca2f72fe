"""Streaming jobs over state-change events landing as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawledger.operators.dedup import last_per_key
from pawledger.streaming.notices import raw_stream, stream_root
from pawledger.streaming.sinks import (
    BATCH, batch_log_writer, instant_to_ntz, ntz_to_instant, read_log, run_to_end, snapshot, table_stream,
)
from pawledger.vocabulary import ARRIVAL_ORDER

UPDATE_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()), T.StructField("desertionNo", T.StringType()),
    T.StructField("processState", T.StringType()), T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("source", T.StringType()),
    T.StructField("memo", T.StringType())])

CURRENT_SCHEMA = T.StructType([
    T.StructField("desertionNo", T.StringType()), T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("update_id", T.LongType()), T.StructField("processState", T.StringType())])


def update_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New ``notice_updates*.parquet`` files of a landing folder as a stream of events."""
    return table_stream(spark, folder, "notice_updates", UPDATE_SCHEMA, max_files_per_trigger)


def latest_state_per_notice(events: DataFrame) -> DataFrame:
    """Streaming state per notice: its latest event in event time. Repeats
    and late events cannot replace a newer state, as the state is the
    maximum of (changed_at, update_id)."""
    latest = (events.where(F.col("processState").isNotNull()).groupBy("desertionNo")
              .agg(F.max(F.struct("changed_at", "update_id", "processState")).alias("_l")))
    return latest.select("desertionNo", "_l.changed_at", "_l.update_id", "_l.processState")


def apply_updates(spark: SparkSession, folder: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the current-state stream and returns the current-state table."""
    log = f"{root}/log"
    run_to_end(latest_state_per_notice(update_stream(spark, folder, max_files_per_trigger)),
               f"{root}/checkpoint", batch_log_writer(log), output_mode="update")
    current = (read_log(spark, log, CURRENT_SCHEMA).drop(BATCH).groupBy("desertionNo")
               .agg(F.max(F.struct("changed_at", "update_id", "processState")).alias("_l")))
    return current.select("desertionNo", "_l.processState", "_l.changed_at")


def stream_apply_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state per notice from the event stream, in event time,
    written as the current-state table."""
    root = stream_root(spark, "apply_updates", source_dir)
    return snapshot(apply_updates(spark, source_dir, root), root, f"{root}/log")


MATCH_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()), T.StructField("desertionNo", T.StringType()),
    T.StructField("processState", T.StringType()), T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("orgNm", T.StringType()), T.StructField("careRegNo", T.StringType()), T.StructField("upKindNm", T.StringType())])


def matched_updates(raw: DataFrame, events: DataFrame) -> DataFrame:
    """Streaming state per notice: its first-arriving raw row so far and its
    distinct updates. Either may come first, however far apart. In update mode
    each batch emits the notices for which one of them arrived."""
    order = (*ARRIVAL_ORDER, "fetched_at")
    first, change = F.struct(*order, "orgNm", "careRegNo", "upKindNm"), F.struct("update_id", "processState", "changed_at")
    notices = raw.where(F.col("desertionNo").isNotNull()).select("desertionNo", first.alias("first"))
    both = notices.unionByName(events.select("desertionNo", change.alias("change")), allowMissingColumns=True)
    return both.groupBy("desertionNo").agg(F.min("first").alias("first"), F.collect_set("change").alias("changes"))


def run_matched_updates(spark: SparkSession, folder: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the matching stream and returns every update with its notice. An
    update is logged again when an earlier row of its notice arrives; the last
    logged row counts."""
    log = f"{root}/log"

    def rows(batch: DataFrame) -> DataFrame:
        found = batch.where(F.col("first").isNotNull()).select("desertionNo", "first", F.explode("changes").alias("change"))
        return found.select("change.update_id", "desertionNo", "change.processState", "change.changed_at",
                            "first.orgNm", "first.careRegNo", "first.upKindNm")

    stream = matched_updates(raw_stream(spark, folder, max_files_per_trigger), update_stream(spark, folder, max_files_per_trigger))
    run_to_end(stream, f"{root}/checkpoint", batch_log_writer(log, rows), output_mode="update")
    return last_per_key(read_log(spark, log, MATCH_SCHEMA), "update_id", [BATCH]).drop(BATCH)


def stream_updates_with_notice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state change with the authority, shelter and species of its
    notice, matched as both keep arriving."""
    return run_matched_updates(spark, source_dir, stream_root(spark, "updates_with_notice", source_dir))


WINDOW_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("n_changes", T.LongType())])


def daily_changes(events: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Daily counts of state changes in event time. A day is emitted once
    the watermark (latest event time seen minus ``lateness``) passes its
    end; events older than the watermark are dropped. Repeated deliveries
    of an event within the watermark count once."""
    timed = events.withColumn("_t", ntz_to_instant("changed_at"))
    counted = (timed.withWatermark("_t", lateness).dropDuplicatesWithinWatermark(["update_id"])
               .groupBy(F.window("_t", "1 day")).agg(F.count(F.lit(1)).alias("n_changes")))
    return counted.select(instant_to_ntz("window.start").alias("window_start"),
                          instant_to_ntz("window.end").alias("window_end"), "n_changes")


def run_daily_changes(spark: SparkSession, folder: str, root: str, max_files_per_trigger: int | None = None,
                      lateness: str = "1 day") -> DataFrame:
    """Runs the watermarked daily count stream and returns the days it closed so far."""
    log = f"{root}/log"
    run_to_end(daily_changes(update_stream(spark, folder, max_files_per_trigger), lateness),
               f"{root}/checkpoint", batch_log_writer(log), output_mode="append")
    return read_log(spark, log, WINDOW_SCHEMA).drop(BATCH)


def stream_update_windows_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed days of state-change counts from the event stream."""
    return run_daily_changes(spark, source_dir, stream_root(spark, "update_windows", source_dir))
