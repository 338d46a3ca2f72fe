"""Many collection runs at once: each replaces the last, in a fixed number of jobs."""

from __future__ import annotations

import datetime
import json
import tempfile
import uuid

from pyspark.sql import functions as F

from pawledger.plans import collection
from pawledger.plans.marts import MARTS
from pawledger.sources.csv_files import read_written_csv
from pawledger.sources.storage import current_path
from pawledger.streaming.pages import PAGE_SCHEMA
from pawledger.vocabulary import SOURCE_FIELDS


def pages_of(spark, runs):
    """Made-up replies: a page of three notices for each run, given as run -> end of their notice period."""
    rows = []
    for run, end in runs.items():
        items = [{"desertionNo": f"{run}-{i}", "orgNm": f"org {i}", "processState": "보호중", "noticeSdt": "20240301", "noticeEdt": end}
                 for i in range(3)]
        body = json.dumps({"response": {"body": {"items": {"item": items}}}})
        rows.append((run, "2024", 1, 10, "200", datetime.datetime(2024, 3, 1), body))
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def run_all(spark, runs):
    """The folder of the tables, and how many jobs it took."""
    root, group = tempfile.mkdtemp(prefix="pawledger-runs-"), uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "collection runs")
    try:
        assert collection.run_collections(spark, pages_of(spark, runs), "v1", root)
        return root, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_jobs_do_not_grow_with_the_runs(spark):
    _, few = run_all(spark, dict.fromkeys(range(2), "20240305"))
    root, many = run_all(spark, dict.fromkeys(range(9, 21), "20240305"))
    assert many < few + 10
    ids = lambda df: {r.desertionNo for r in df.collect()}
    # Runs follow each other by number, not by text.
    assert ids(spark.read.parquet(current_path(spark, f"{root}/notices_clean"))) == {"20-0", "20-1", "20-2"}
    assert ids(read_written_csv(spark, current_path(spark, f"{root}/raw_landing"), list(SOURCE_FIELDS))) == {"20-0", "20-1", "20-2"}
    assert spark.table("hive_region_stats").agg(F.sum("total_cases")).first()[0] == 3


def test_a_run_without_valid_notices_leaves_empty_tables(spark):
    root, _ = run_all(spark, {1: "20240305", 2: "no date"})
    clean = spark.read.parquet(current_path(spark, f"{root}/notices_clean"))
    assert clean.count() == 0 and "load_id" not in clean.columns
    for name in MARTS:
        assert spark.table(f"hive_{name}").count() == 0
        assert spark.table(f"hive_{name}").columns == MARTS[name](clean).columns
