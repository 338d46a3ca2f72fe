"""Current versions of tables, and merges of deliveries into stored tables."""

from __future__ import annotations

import datetime
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from pawledger.plans.marts import region_stats
from pawledger.plans.notices import (
    clean_notices, incomplete_loads, load_reconciliation, quarantine_invalid_notices, raw_notices,
)
from pawledger.plans.updates import merge_delivery, merge_notice_updates
from pawledger.sources.storage import current_path, new_attempt, read_current, replace_table, work_dir
from tests.conftest import data_root


def test_the_last_table_written_is_current(spark):
    root = work_dir(spark, "test-current")
    a, b = spark.range(3).toDF("a"), spark.range(5).toDF("a")
    table = f"{root}/numbers"
    assert current_path(spark, table) is None
    first = replace_table(a, root, "numbers", "input-a")
    assert current_path(spark, table) == first
    replace_table(b, root, "numbers", "input-b")
    assert spark.read.parquet(current_path(spark, table)).count() == 5
    # Going back to the first input brings back its version, without writing it again.
    assert replace_table(a, root, "numbers", "input-a") == first == current_path(spark, table)
    # Another definition over the same input is another version.
    changed = replace_table(a.withColumn("b", F.lit(1)), root, "numbers", "input-a")
    assert spark.read.parquet(current_path(spark, table)).columns == ["a", "b"] and changed != first


def test_cleaned_table_and_marts_have_a_fixed_name(spark):
    source = f"{data_root()}/sf0.001"
    cleaned = clean_notices(spark, source)
    assert read_current(spark, "notices_clean").count() == cleaned.count()
    mart = region_stats(spark, source).collect()
    assert mart and read_current(spark, "region_stats").collect() == mart
    clean_notices(spark, f"{data_root()}/odd")
    clean_notices(spark, source)
    assert read_current(spark, "notices_clean").count() == cleaned.count()
    with pytest.raises(LookupError):
        read_current(spark, "never_written")


def test_deliveries_in_steps_equal_one_delivery(spark):
    clean = spark.createDataFrame([(f"{i}", "protected", i) for i in range(6)] + [(None, "protected", 9)],
                                  "desertionNo string, processState string, stay_days int")
    path = new_attempt(work_dir(spark, "test-merge", "clean", "v=1"))
    clean.write.parquet(path)
    day = datetime.datetime(2025, 1, 1)
    rows = [(i, str(i % 7), None if i == 3 else f"state {i}", day + datetime.timedelta(days=i * 5 % 11), day, "api", None)
            for i in range(20)]
    schema = ("update_id long, desertionNo string, processState string, changed_at timestamp_ntz, "
              "received_at timestamp_ntz, source string, memo string")
    events = spark.createDataFrame(rows + rows[:4], schema)

    def merged(root, *deliveries):
        for delivery in deliveries:
            now = merge_delivery(spark, path, delivery, work_dir(spark, "test-merge", root), work_dir(spark, "test-merge", root, "log"))
        return now, sorted(map(str, spark.read.parquet(now).collect()))

    _, once = merged("once", events)
    now, steps = merged("steps", events.where("update_id % 3 = 1"), events.where("update_id % 3 <> 2"), events)
    assert steps == once and len(once) == 7
    assert merged("steps", events.where("update_id < 9")) == (now, steps)

    # Notices that were cleaned anew get all events delivered so far.
    again = new_attempt(work_dir(spark, "test-merge", "clean", "v=2"))
    clean.withColumn("stay_days", F.col("stay_days") + 1).write.parquet(again)
    now = merge_delivery(spark, again, events.limit(0), work_dir(spark, "test-merge", "steps"), work_dir(spark, "test-merge", "steps", "log"))
    assert sorted(map(str, spark.read.parquet(now).withColumn("stay_days", F.col("stay_days") - 1).collect())) == once


HALF = """
import sys
from pyspark.sql import SparkSession, functions as F
from pawledger.plans.updates import merge_delivery
from pawledger.plans.notices import write_clean_notices
from pawledger.sources.storage import work_dir
source, shared, half = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", shared)
         .config("spark.sql.shuffle.partitions", "4").config("spark.ui.showConsoleProgress", "false").getOrCreate())
clean = write_clean_notices(spark, source)
events = spark.read.parquet(f"{source}/notice_updates.parquet").where(F.col("update_id") % 2 == int(half))
path = merge_delivery(spark, clean, events, work_dir(spark, "tables"), work_dir(spark, "log"))
rows = spark.read.parquet(path)
print("RESULT", clean, rows.agg(F.sum("n_updates")).first()[0], rows.agg(F.sum(F.xxhash64("desertionNo", "processState").cast("decimal(38,0)"))).first()[0])
"""


def test_deliveries_of_two_sessions_add_up(spark, tmp_path):
    """Each half of the updates arrives in a process of its own."""
    source = f"{data_root()}/sf0.001"
    found = []
    for half in "01":
        out = subprocess.run([sys.executable, "-c", HALF, source, str(tmp_path / "shared"), half], check=True, capture_output=True,
                             text=True, timeout=600, env=os.environ | {"PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))})
        found.append(next(line for line in out.stdout.splitlines() if line.startswith("RESULT")).split())
    # Both sessions find the same cleaned table.
    assert found[0][1] == found[1][1]
    whole = merge_notice_updates(spark, source)
    total = whole.agg(F.sum("n_updates"), F.sum(F.xxhash64("desertionNo", "processState").cast("decimal(38,0)"))).first()
    assert found[1][2:] == [str(v) for v in total] and found[0][2] != found[1][2]


def test_reconciliation_reports_lost_rows(spark):
    source = f"{data_root()}/odd"
    raw, clean, aside = raw_notices(spark, source), clean_notices(spark, source), quarantine_invalid_notices(spark, source)
    assert incomplete_loads(load_reconciliation(raw, clean, aside)).count() == 0
    gone = clean.where("desertionNo is not null").orderBy("desertionNo").limit(1).first().desertionNo
    lost = incomplete_loads(load_reconciliation(raw, clean.where(~F.col("desertionNo").eqNullSafe(gone)), aside)).collect()
    assert len(lost) == 1 and lost[0].n_landed == lost[0].n_repeated + lost[0].n_quarantined + lost[0].n_cleaned + 1
