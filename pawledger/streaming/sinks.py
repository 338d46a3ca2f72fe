"""Exactly-once micro-batch sinks, run helpers and time conversions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawledger.sources.storage import committed_attempts, new_attempt, qualified_path

BATCH = "batch"
_EPOCH = "1970-01-01 00:00:00"


def batch_log_writer(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to a new attempt
    folder under ``<path>/batch=<id>``. A batch replayed after a failure
    writes nothing if an earlier attempt committed (its rows are the same),
    and otherwise a new attempt; readers take one committed attempt per
    batch, so no row is lost or repeated."""

    def write(batch: DataFrame, batch_id: int) -> None:
        base = f"{path.rstrip('/')}/{BATCH}={batch_id}"
        if committed_attempts(batch.sparkSession, base):
            return
        out = prepare(batch) if prepare else batch
        out.write.parquet(new_attempt(base))

    return write


def run_to_end(stream: DataFrame, checkpoint: str, sink, output_mode: str = "append",
               name: str | None = None) -> None:
    """Processes everything available in the stream, then stops; progress is
    kept in ``checkpoint`` so the next run starts where this one ended."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows a batch-log sink wrote, one committed attempt per batch
    (empty when nothing was written)."""
    chosen: dict[str, str] = {}
    for attempt in committed_attempts(spark, f"{path.rstrip('/')}/{BATCH}=*"):
        chosen.setdefault(attempt.rsplit("/", 1)[0], attempt)
    if not chosen:
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())]))
    batch_root = qualified_path(spark, path)
    with_batch = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType()),
                               T.StructField("attempt", T.StringType())])
    return (spark.read.schema(with_batch).option("basePath", batch_root).parquet(*sorted(chosen.values()))
            .drop("attempt"))


def last_batch(spark: SparkSession, path: str) -> int | None:
    """The highest micro-batch id with a committed write in a batch log."""
    ids = [int(a.rsplit("/", 2)[-2].split("=", 1)[1])
           for a in committed_attempts(spark, f"{path.rstrip('/')}/{BATCH}=*")]
    return max(ids) if ids else None


def snapshot(current: DataFrame, root: str, log: str) -> DataFrame:
    """Writes the current table resolved from a batch log as a version named
    by the log's last committed batch, and returns it as written; a rerun
    with no new batch reuses that version."""
    from pawledger.sources.storage import write_version
    spark = current.sparkSession
    batch = last_batch(spark, log)
    path = write_version(current, f"{root.rstrip('/')}/table/v={'none' if batch is None else batch}")
    return spark.read.parquet(path)


def resolve(log: DataFrame, key: Sequence[str], order: Sequence[str] = (BATCH,)) -> DataFrame:
    """The current table of an upsert log: per key, the row that is largest
    in ``order`` (by default the latest batch). A partial aggregation."""
    from pawledger.operators.dedup import last_per_key
    return last_per_key(log, list(key), list(order)).drop(BATCH)


def ntz_to_instant(c: Column | str) -> Column:
    """A wall-clock ``TIMESTAMP_NTZ`` as the UTC instant of the same reading,
    independent of the session time zone (watermarks need instants)."""
    c = F.col(c) if isinstance(c, str) else c
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), c)
    return F.timestamp_micros(micros)


def instant_to_ntz(c: Column | str) -> Column:
    """Inverse of :func:`ntz_to_instant`."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.lit(_EPOCH).cast("timestamp_ntz"))


def table_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of ``table`` landing in ``folder`` as a stream: files
    named ``<table>*.parquet``, and the files inside folders so named."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")
