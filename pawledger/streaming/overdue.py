"""Alerts for notices whose period ends without a reported outcome.

Notices and state changes arrive in any order. The stream keeps, for each
notice, its first row and its first outcome, and logs them when they change.
The clock is the latest time at which a change was received. Notices are due at
midnight: when the clock enters a new day, all of them are looked through, so
an alert is raised when its day comes, whether or not anything more arrives for
that notice. What arrives late is never dropped: it can correct an alert or
withdraw it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawledger.functions.text import contains_any
from pawledger.operators.cleaning import cleaned_columns, valid_duration
from pawledger.operators.dedup import last_per_key
from pawledger.streaming.notices import raw_stream, stream_root
from pawledger.streaming.sinks import BATCH, batch_log_writer, read_log, run_to_end
from pawledger.streaming.updates import update_stream
from pawledger.vocabulary import ARRIVAL_ORDER, IN_CARE

# What an alert says; without an outcome so far, ``outcome`` is NULL.
ALERT = ("careRegNo", "orgNm", "due", "outcome")
_ALERT_FIELDS = [
    T.StructField("desertionNo", T.StringType()), T.StructField("careRegNo", T.StringType()), T.StructField("orgNm", T.StringType()),
    T.StructField("due", T.TimestampNTZType()), T.StructField("outcome", T.TimestampNTZType())]
ALERT_SCHEMA = T.StructType([*_ALERT_FIELDS, T.StructField("raised", T.BooleanType())])
WATCH_SCHEMA = T.StructType([*_ALERT_FIELDS, T.StructField("heard", T.TimestampNTZType())])


def watched_notices(raw: DataFrame, events: DataFrame) -> DataFrame:
    """Streaming state per notice: its first-arriving row, with the time its
    alert is due, its first outcome, and when a change was last received. An
    alert is due at midnight after the notice period if the animal is in care,
    and never (NULL) if it is not or has no valid period. Outcomes are changes
    to any state but "in care". In update mode each batch emits the notices for
    which something arrived."""
    clean = cleaned_columns(raw)
    due = F.when(valid_duration(clean["stay_days"]) & contains_any(clean["processState"], [IN_CARE]),
                 F.date_add(clean["end_date"], 1).cast("timestamp_ntz"))
    first = F.struct(*ARRIVAL_ORDER, "fetched_at", clean["careRegNo"].alias("careRegNo"), "orgNm", due.alias("due"))
    outcome = F.when(F.col("desertionNo").isNotNull() & F.col("processState").isNotNull()
                     & ~contains_any("processState", [IN_CARE]), F.col("received_at"))
    both = raw.select("desertionNo", first.alias("first")).unionByName(
        events.select("desertionNo", outcome.alias("outcome"), F.col("received_at").alias("heard")), allowMissingColumns=True)
    return both.groupBy("desertionNo").agg(F.min("first").alias("first"), F.min("outcome").alias("outcome"), F.max("heard").alias("heard"))


def alert_changes(watched: DataFrame, alerts: DataFrame, batch: int) -> DataFrame:
    """The alerts that ``batch`` raises, changes or withdraws, from the log of
    watched notices up to this batch and the log of earlier alerts."""
    heard = F.col("heard")
    clock = watched.agg(F.max(heard).alias("now"), F.max(F.when(F.col(BATCH) < batch, heard)).alias("before")).first()
    if clock.before and clock.before.date() == clock.now.date():
        # Without a new day, only what has arrived can change an alert.
        watched = watched.where(F.col(BATCH) == batch)
    is_open = (F.col("due") <= F.lit(clock.now and str(clock.now)).cast("timestamp_ntz")) & (F.col("outcome").isNull() | (F.col("outcome") >= F.col("due")))
    notices = last_per_key(watched, "desertionNo", [BATCH]).withColumn("raised", F.coalesce(is_open, F.lit(False)))
    standing = last_per_key(alerts, "desertionNo", [BATCH]).where("raised").select(
        F.col("desertionNo").alias("_id"), F.struct(*ALERT).alias("_before"))
    changed = ~F.when(F.col("raised"), F.struct(*ALERT)).eqNullSafe(F.col("_before"))
    return notices.join(standing, F.col("desertionNo").eqNullSafe(F.col("_id")), "left").where(changed).select(*ALERT_SCHEMA.names)


def run_overdue_alerts(spark: SparkSession, folder: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the alert stream to the end of what has landed and returns the
    alerts that stand, each with the first outcome received since."""
    watch_log, log = f"{root}/watched", f"{root}/log"
    write_watched = batch_log_writer(watch_log, lambda batch: batch.select("desertionNo", *[f"first.{c}" for c in ALERT[:3]], "outcome", "heard"))
    write_alerts = batch_log_writer(log)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_watched(batch, batch_id)
        session = batch.sparkSession
        write_alerts(alert_changes(read_log(session, watch_log, WATCH_SCHEMA), read_log(session, log, ALERT_SCHEMA), batch_id), batch_id)

    stream = watched_notices(raw_stream(spark, folder, max_files_per_trigger), update_stream(spark, folder, max_files_per_trigger))
    run_to_end(stream, f"{root}/checkpoint", write, output_mode="update")
    standing = last_per_key(read_log(spark, log, ALERT_SCHEMA), "desertionNo", [BATCH]).where("raised")
    return standing.select("desertionNo", "careRegNo", "orgNm", F.col("due").alias("due_at"), F.col("outcome").alias("cleared_at"))


def stream_overdue_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Animals still in care without an outcome when their notice period ended,
    for their shelters and authorities."""
    return run_overdue_alerts(spark, source_dir, stream_root(spark, "overdue_notices", source_dir))
