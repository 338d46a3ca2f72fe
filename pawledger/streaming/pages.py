"""Streaming ingestion of paged replies arriving in any order.

A page may only be used once every lower page of its range has been read
and none of them stopped the collector. The stream keeps, per range, the
next page it expects, whether the range has stopped, and the pages that
arrived early; when the expected page arrives it releases it and any
buffered successors. Only a range's out-of-order pages are buffered, and
the page limit bounds them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pawledger.sources.pages import RANGE, is_json, page_records
from pawledger.streaming.notices import stream_root
from pawledger.streaming.sinks import BATCH, batch_log_writer, read_log, run_to_end, table_stream
from pawledger.vocabulary import MAX_PAGES

PAGE_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()), T.StructField("fetch_year", T.StringType()),
    T.StructField("page_no", T.IntegerType()), T.StructField("num_of_rows", T.IntegerType()),
    T.StructField("status", T.StringType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType())])

# The fields kept of a record, unless a job names others.
RECORD_FIELDS = ("desertionNo", "processState")

# An admitted page; its records are JSON text while it waits.
ADMITTED_SCHEMA = T.StructType([*PAGE_SCHEMA.fields[:3], T.StructField("items", T.StringType())])

STATE_SCHEMA = T.StructType([
    T.StructField("next_page", T.IntegerType()), T.StructField("stopped", T.BooleanType()),
    T.StructField("early", T.StringType())])


def output_schema(fields: Sequence[str] = RECORD_FIELDS) -> T.StructType:
    """An admitted record: its place in the collection, then its ``fields``."""
    return T.StructType([*PAGE_SCHEMA.fields[:3], T.StructField("item_no", T.IntegerType()),
                         *[T.StructField(f, T.StringType()) for f in fields]])


def page_rows(pages: DataFrame, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """One row for each arriving page: its records as text and whether it
    stops the collector. A page is never split, so it is admitted whole
    however Spark cuts its batches."""
    recs = F.when(F.col("status") == "200", page_records("payload"))
    n = F.greatest(F.coalesce(F.size(recs), F.lit(0)), F.lit(0))
    stops = ((F.col("status") != "200") | ~is_json("payload") | (n == 0) | (n < F.col("num_of_rows"))
             | (F.col("page_no") >= MAX_PAGES))
    items = F.to_json(F.transform(recs, lambda r: F.struct(*[r[f].alias(f) for f in fields])))
    return pages.select(*RANGE, "page_no", stops.alias("stops"), F.coalesce(items, F.lit("[]")).alias("items"))


def _admit(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    load_id, fetch_year = key
    if state.exists:
        next_page, stopped, early_text = state.get
        early = json.loads(early_text)
    else:
        next_page, stopped, early = 1, False, {}
    for chunk in chunks:
        for page_no, stops, items in zip(chunk["page_no"], chunk["stops"], chunk["items"]):
            # Copies of a page are identical; the first to arrive counts.
            if not stopped and page_no >= next_page:
                early.setdefault(str(int(page_no)), [bool(stops), items])
    out = []
    while not stopped and str(next_page) in early:
        stopped, items = early.pop(str(next_page))
        out.append((load_id, fetch_year, next_page, items))
        next_page += 1
    if stopped:
        early = {}
    state.update((next_page, stopped, json.dumps(early)))
    yield pd.DataFrame(out, columns=ADMITTED_SCHEMA.fieldNames())


def admitted_records(pages: DataFrame, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """Streaming: records of pages as they become admissible, each once."""
    items = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in fields]))
    admitted = page_rows(pages, fields).groupBy(*RANGE).applyInPandasWithState(
        _admit, ADMITTED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    records = admitted.select(*RANGE, "page_no", F.posexplode(F.from_json("items", items)).alias("pos", "item"))
    return records.select(*RANGE, "page_no", (F.col("pos") + 1).cast("int").alias("item_no"), "item.*")


def ingest_pages(spark: SparkSession, folder: str, root: str, max_files_per_trigger: int | None = None,
                 fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """Runs the page stream to the end of what has landed and returns every
    record appended to the notice store so far."""
    log = f"{root}/log"
    stream = table_stream(spark, folder, "notice_pages", PAGE_SCHEMA, max_files_per_trigger)
    run_to_end(admitted_records(stream, fields), f"{root}/checkpoint", batch_log_writer(log), output_mode="append")
    return read_log(spark, log, output_schema(fields)).drop(BATCH)


def stream_ingest_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records appended from stored replies as their pages become admissible."""
    return ingest_pages(spark, source_dir, stream_root(spark, "ingest_pages", source_dir))
