"""The regional mart, kept current from page replies and state changes.

Two streams follow each other. The first appends the records of admissible
pages to a store. The second reads that store together with the state changes
and keeps, for each notice, its first record and its latest state, which it
logs. When something arrives for a notice, it is taken out of its authority's
counts as it was logged before and counted again as it is. Only the notices of a
batch are counted anew, and the mart is published after each one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawledger.functions.numbers import half_up_ratio
from pawledger.functions.text import contains_any
from pawledger.operators.cleaning import cleaned_columns, valid_duration
from pawledger.operators.dedup import last_per_key
from pawledger.sources.catalog import publish_table
from pawledger.sources.storage import write_version
from pawledger.streaming.notices import stream_root
from pawledger.streaming.pages import ingest_pages, output_schema
from pawledger.streaming.sinks import BATCH, batch_log_writer, last_batch, read_log, run_to_end
from pawledger.streaming.updates import update_stream
from pawledger.vocabulary import ADOPTION, ARRIVAL_ORDER, EUTHANASIA, NATURAL_DEATH, RETURNED

PUBLISHED_NAME = "live_region_stats"

# What the mart needs of a record.
FIELDS = ("desertionNo", "orgNm", "processState", "noticeSdt", "noticeEdt")

STATE_SCHEMA = T.StructType([
    T.StructField("desertionNo", T.StringType()), T.StructField("orgNm", T.StringType()), T.StructField("state", T.StringType()),
    T.StructField("valid", T.BooleanType())])

OUTCOMES = {"adopted": ADOPTION, "euthanised": EUTHANASIA, "returned": RETURNED, "died": NATURAL_DEATH}
COUNT_SCHEMA = T.StructType([
    T.StructField("orgNm", T.StringType()), *[T.StructField(c, T.LongType()) for c in ("total_cases", *OUTCOMES)]])


def notice_states(records: DataFrame, events: DataFrame) -> DataFrame:
    """Streaming state per notice: its first record and its latest change.
    Either may come first, and more than once. In update mode each batch emits
    the notices for which one of them arrived."""
    clean = cleaned_columns(records)
    record = F.struct(*ARRIVAL_ORDER, "orgNm", clean["processState"].alias("state"), valid_duration(clean["stay_days"]).alias("valid"))
    changes = events.where(F.col("desertionNo").isNotNull() & F.col("processState").isNotNull()).select(
        "desertionNo", F.struct("changed_at", "update_id", "processState").alias("change"))
    both = records.select("desertionNo", record.alias("record")).unionByName(changes, allowMissingColumns=True)
    return both.groupBy("desertionNo").agg(F.min("record").alias("record"), F.max("change").alias("change"))


def counted_states(batch: DataFrame) -> DataFrame:
    """Authority and state under which each notice counts, if it is valid."""
    return batch.select("desertionNo", "record.orgNm", F.coalesce("change.processState", "record.state").alias("state"),
                        F.coalesce("record.valid", F.lit(False)).alias("valid"))


def notice_moves(states: DataFrame, batch: int) -> DataFrame:
    """Notices leaving (-1) and entering (1) the counts of an authority and
    state with ``batch``, from the log of states up to this batch."""
    after, earlier = states.where(F.col(BATCH) == batch), states.where(F.col(BATCH) < batch)
    arrived = after.select(F.col("desertionNo").alias("_id"))
    before = last_per_key(earlier.join(arrived, F.col("desertionNo").eqNullSafe(F.col("_id")), "left_semi"), "desertionNo", [BATCH])
    return after.withColumn("n", F.lit(1)).unionByName(before.withColumn("n", F.lit(-1))).where("valid").select("orgNm", "state", "n")


def count_moves(moves: DataFrame) -> DataFrame:
    """By how much the counts of each authority change."""
    return moves.groupBy("orgNm").agg(
        F.sum("n").alias("total_cases"),
        *[F.sum(F.when(contains_any("state", [word]), F.col("n")).otherwise(0)).alias(c) for c, word in OUTCOMES.items()])


def region_mart(counts: DataFrame) -> DataFrame:
    """The regional mart from all changes of the counts so far."""
    totals = counts.groupBy("orgNm").agg(*[F.sum(c).alias(c) for c in ("total_cases", *OUTCOMES)]).where("total_cases > 0")
    rates = {"adoption_rate": "adopted", "euthanasia_rate": "euthanised", "return_owner_rate": "returned"}
    return totals.select(
        "orgNm", "total_cases",
        *[half_up_ratio(F.col(c), F.col("total_cases"), scale=2, factor=100).alias(rate) for rate, c in rates.items()],
        half_up_ratio(F.col("euthanised"), F.col("died"), scale=2).alias("euthanasia_to_natural_ratio"))


def publish_mart(spark: SparkSession, root: str) -> str:
    """Writes the mart as of the last finished batch, unless that was done
    before, publishes it and returns its folder."""
    log = f"{root}/counts"
    path = write_version(region_mart(read_log(spark, log, COUNT_SCHEMA)), f"{root}/table/v={last_batch(spark, log)}")
    publish_table(spark, PUBLISHED_NAME, path)
    return path


def run_region_mart(spark: SparkSession, folder: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Brings the mart up to date with the pages and state changes that have
    landed in ``folder`` and returns it."""
    ingest_pages(spark, folder, f"{root}/store", max_files_per_trigger, FIELDS)
    # A batch of the store that was written twice changes nothing.
    reader = spark.readStream.schema(output_schema(FIELDS))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = reader.parquet(f"{root}/store/log/batch=*/attempt=*/*.parquet")
    log = f"{root}/states"
    write_states, write_counts = batch_log_writer(log, counted_states), batch_log_writer(f"{root}/counts", count_moves)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_states(batch, batch_id)
        write_counts(notice_moves(read_log(batch.sparkSession, log, STATE_SCHEMA), batch_id), batch_id)
        publish_mart(batch.sparkSession, root)

    run_to_end(notice_states(records, update_stream(spark, folder, max_files_per_trigger)), f"{root}/checkpoint", write, output_mode="update")
    return spark.read.parquet(publish_mart(spark, root))


def stream_pages_to_region_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome rates per authority, published as page replies and state
    changes arrive."""
    return run_region_mart(spark, source_dir, stream_root(spark, "region_mart", source_dir))
