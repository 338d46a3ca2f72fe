"""Streaming jobs: the final tables equal the batch jobs over the same rows,
whatever the file order and batching, and across a stop and restart."""

from __future__ import annotations

import datetime
import json
import os
import tempfile
import time

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pawledger.operators.cleaning import clean_notices, clean_records, dedup_notices
from pawledger.operators.updates import distinct_events, latest_states, state_events
from pawledger.plans import oracle_sql
from pawledger.plans.marts import region_stats_of
from pawledger.sources.tables import read_table
from pawledger.streaming import files as sfiles
from pawledger.streaming import notices as snotices
from pawledger.streaming import overdue, region_mart
from pawledger.streaming import pages as spages
from pawledger.streaming import updates as supdates
from pawledger.streaming.sinks import read_log
from tests.conftest import assert_same_rows, data_root, duck_for, rows_of, tie_free

SOURCE = "sf0.01"


def land_shuffled(source: str, table: str, n_files: int, seed: int = 7) -> tuple[str, list[str]]:
    """Splits a table into files of shuffled rows under a fresh folder; the
    files are returned in landing order but not yet visible to a stream
    (they are moved in by ``release``)."""
    data = pq.read_table(f"{source}/{table}.parquet")
    order = np.random.default_rng(seed).permutation(data.num_rows)
    staging = tempfile.mkdtemp(prefix="pawledger-stage-")
    names = []
    for i, chunk in enumerate(np.array_split(order, n_files)):
        name = os.path.join(staging, f"{table}-{i:03d}.parquet")
        pq.write_table(data.take(chunk), name)
        names.append(name)
    return tempfile.mkdtemp(prefix="pawledger-land-"), names


def release(folder: str, names: list[str]) -> None:
    stamp = time.time() - 1000
    for i, name in enumerate(names):
        target = os.path.join(folder, os.path.basename(name))
        os.replace(name, target)
        os.utime(target, (stamp + i, stamp + i))


def same(a, b, columns):
    assert rows_of(a.toPandas(), columns) == rows_of(b.toPandas(), columns)


@pytest.fixture(scope="module")
def source():
    return f"{data_root()}/{SOURCE}"


def test_dedup_stream_survives_restart_and_any_order(spark, source):
    folder, names = land_shuffled(source, "notice_raw", 6)
    root = tempfile.mkdtemp(prefix="pawledger-stream-")
    release(folder, names[:3])
    snotices.run_first_arrivals(spark, folder, root, max_files_per_trigger=1)
    release(folder, names[3:])
    got = snotices.run_first_arrivals(spark, folder, root, max_files_per_trigger=1)
    want = dedup_notices(read_table(spark, source, "notice_raw"))
    same(got, want, got.columns)


def test_clean_stream_equals_batch_cleaning(spark, source):
    folder, names = land_shuffled(source, "notice_raw", 4, seed=3)
    release(folder, names)
    root = tempfile.mkdtemp(prefix="pawledger-stream-")
    got = clean_records(snotices.run_first_arrivals(spark, folder, root, max_files_per_trigger=2))
    same(got, clean_notices(read_table(spark, source, "notice_raw")), got.columns)


def test_authority_and_hourly_counts(spark, source):
    folder, names = land_shuffled(source, "notice_raw", 3, seed=5)
    release(folder, names)
    got = snotices.stream_authority_counts(spark, folder)
    raw = read_table(spark, source, "notice_raw")
    want = raw.groupBy("orgNm").agg(F.count(F.lit(1)).alias("n_rows"),
                                    F.count_distinct("desertionNo").alias("n_notices"))
    same(got, want, ["orgNm", "n_rows", "n_notices"])
    hours = snotices.stream_hourly_fetch_counts(spark, folder)
    want_h = raw.groupBy(F.date_trunc("hour", "fetched_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    same(hours, want_h, ["window_start", "n_rows"])


def test_apply_updates_in_event_time(spark, source):
    folder, names = land_shuffled(source, "notice_updates", 5, seed=11)
    root = tempfile.mkdtemp(prefix="pawledger-stream-")
    release(folder, names[:2])
    supdates.apply_updates(spark, folder, root, max_files_per_trigger=1)
    release(folder, names[2:])
    got = supdates.apply_updates(spark, folder, root, max_files_per_trigger=1)
    want = latest_states(state_events(read_table(spark, source, "notice_updates")))
    same(got, want.select("desertionNo", "processState", "changed_at"), ["desertionNo", "processState", "changed_at"])


def test_daily_changes_drop_events_behind_the_watermark(spark):
    import datetime as dt

    import pyarrow as pa
    folder = tempfile.mkdtemp(prefix="pawledger-events-")

    def events(rows, name, stamp):
        # Made-up events for the test.
        table = pa.table({
            "update_id": pa.array([r[0] for r in rows], pa.int64()),
            "desertionNo": pa.array(["n1"] * len(rows)),
            "processState": pa.array(["보호중"] * len(rows)),
            "changed_at": pa.array([r[1] for r in rows], pa.timestamp("us")),
            "received_at": pa.array([r[1] for r in rows], pa.timestamp("us")),
            "source": pa.array(["api"] * len(rows)),
            "memo": pa.array([None] * len(rows), pa.string())})
        path = os.path.join(folder, name)
        pq.write_table(table, path)
        os.utime(path, (stamp, stamp))

    day = dt.datetime(2024, 3, 1)
    now = time.time() - 100
    events([(1, day), (2, day + dt.timedelta(hours=5)), (2, day + dt.timedelta(hours=5))], "notice_updates-1.parquet", now)
    events([(3, day + dt.timedelta(days=3))], "notice_updates-2.parquet", now + 1)
    events([(5, day + dt.timedelta(days=5))], "notice_updates-3.parquet", now + 2)
    # Days behind the watermark when it arrives. With chained stateful
    # operators Spark drops rows older than the previous batch's watermark.
    events([(4, day + dt.timedelta(hours=1))], "notice_updates-4.parquet", now + 3)
    root = tempfile.mkdtemp(prefix="pawledger-stream-")
    got = {r.window_start: r.n_changes for r in
           supdates.run_daily_changes(spark, folder, root, max_files_per_trigger=1).collect()}
    assert got[day] == 2
    assert day + dt.timedelta(days=3) in got
    assert day + dt.timedelta(days=5) not in got


@pytest.mark.parametrize("name,statement", [
    ("stream_dedup_notices", "STREAM_DEDUP_NOTICES_SQL"),
    ("stream_clean_notices", "CLEAN_NOTICES_SQL"),
    ("stream_authority_counts", "STREAM_AUTHORITY_COUNTS_SQL"),
    ("stream_hourly_fetch_counts", "STREAM_HOURLY_FETCH_COUNTS_SQL"),
    ("stream_apply_updates", "STREAM_APPLY_UPDATES_SQL"),
])
def test_stream_jobs_match_sql(spark, name, statement):
    from pawledger.streaming import notices as sn
    from pawledger.streaming import updates as su
    source = f"{data_root()}/{SOURCE}"
    job = getattr(sn, name, None) or getattr(su, name)
    expected = duck_for(source).execute(getattr(oracle_sql, statement)).df()
    assert_same_rows(job(spark, source), expected, {"cleaned_weight": 1e-5})


def test_landed_paths_keep_their_characters(spark):
    folder = tempfile.mkdtemp(prefix="pawledger-paths-")
    name = "서울 a+b/x 1%.csv"
    os.makedirs(os.path.dirname(os.path.join(folder, name)))
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write("desertionNo,noticeSdt,noticeEdt,specialMark\n1,20250101,20250102,a\rb\n")
    got = sfiles.clean_landed_stream(spark, folder, tempfile.mkdtemp(prefix="pawledger-stream-")).collect()
    # A carriage return alone belongs to its field.
    assert [(r.file_path, r.specialMark) for r in got] == [(name, "a\rb")]


@pytest.mark.parametrize("folder_name", [SOURCE, "odd"])
def test_updates_meet_their_notices_in_any_order(spark, folder_name):
    source = tie_free(folder_name) if folder_name == "odd" else f"{data_root()}/{folder_name}"
    folder, notices = land_shuffled(source, "notice_raw", 4, seed=17)
    other, changes = land_shuffled(source, "notice_updates", 4, seed=19)
    root = tempfile.mkdtemp(prefix="pawledger-stream-")
    # First only changes and few notices, then a restart with the rest.
    release(folder, changes[:3] + notices[:1])
    early = supdates.run_matched_updates(spark, folder, root, max_files_per_trigger=1)
    assert early.count() > 0
    release(folder, notices[1:] + changes[3:])
    got = supdates.run_matched_updates(spark, folder, root, max_files_per_trigger=1)
    first = dedup_notices(read_table(spark, source, "notice_raw")).select("desertionNo", "orgNm", "careRegNo", "upKindNm")
    want = distinct_events(read_table(spark, source, "notice_updates")).join(first, "desertionNo")
    same(got, want.select(got.columns), got.columns)


@pytest.mark.parametrize("folder_name", [SOURCE, "odd"])
def test_overdue_alerts_stand_whatever_arrives_first(spark, folder_name):
    source = tie_free(folder_name) if folder_name == "odd" else f"{data_root()}/{folder_name}"
    folder, notices = land_shuffled(source, "notice_raw", 3, seed=23)
    _, changes = land_shuffled(source, "notice_updates", 3, seed=29)
    root = tempfile.mkdtemp(prefix="pawledger-stream-")
    release(folder, changes[:2] + notices[:1])
    assert overdue.run_overdue_alerts(spark, folder, root, max_files_per_trigger=1).count() > 0
    release(folder, notices[1:] + changes[2:])
    got = overdue.run_overdue_alerts(spark, folder, root, max_files_per_trigger=1)
    assert_same_rows(got, duck_for(source).execute(oracle_sql.STREAM_OVERDUE_NOTICES_SQL).df())
    logged = read_log(spark, f"{root}/log", overdue.ALERT_SCHEMA).count()
    again = overdue.run_overdue_alerts(spark, folder, root)
    assert again.count() == got.count() and read_log(spark, f"{root}/log", overdue.ALERT_SCHEMA).count() == logged


def test_an_alert_comes_on_its_day_and_can_be_withdrawn(spark):
    """Made-up notices whose period ends on 5 March, and changes of others."""
    folder, root = tempfile.mkdtemp(prefix="pawledger-land-"), tempfile.mkdtemp(prefix="pawledger-stream-")
    at = datetime.datetime(2024, 3, 1)
    blank = {f.name: None for f in snotices.RAW_SCHEMA}

    def land(table, schema, rows):
        target = f"{folder}/{table}-{time.time_ns()}.parquet"
        spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).coalesce(1).write.parquet(target)

    def notice(number, **other):
        return {**blank, "desertionNo": number, "noticeSdt": "20240301", "noticeEdt": "20240305", "processState": "보호중",
                "load_id": 2, "fetch_year": "2024", "page_no": 1, "item_no": 1, "fetched_at": at, **other}

    def change(number, update_id, received, state="종료(입양)"):
        return {"update_id": update_id, "desertionNo": number, "processState": state, "changed_at": at, "received_at": received}

    def alerts():
        return {r.desertionNo: r.cleared_at for r in overdue.run_overdue_alerts(spark, folder, root).collect()}

    land("notice_raw", snotices.RAW_SCHEMA, [notice("a"), notice("b"), notice("c"), notice(None)])
    assert alerts() == {}
    last_moment = datetime.datetime(2024, 3, 5, 23, 59, 59, 999999)
    land("notice_updates", supdates.UPDATE_SCHEMA, [change("x", 1, last_moment)])
    assert alerts() == {}
    midnight = datetime.datetime(2024, 3, 6)
    land("notice_updates", supdates.UPDATE_SCHEMA, [change("x", 2, midnight, None)])
    assert alerts() == {"a": None, "b": None, "c": None, None: None}
    # An outcome received in time but read late, one received later, and an
    # earlier record of a notice that was closed from the start.
    land("notice_updates", supdates.UPDATE_SCHEMA, [change("a", 3, last_moment), change("b", 4, midnight), change(None, 5, at)])
    land("notice_raw", snotices.RAW_SCHEMA, [notice("c", load_id=1, processState="종료(반환)")])
    assert alerts() == {"b": midnight, None: None}


def test_live_mart_of_nothing_is_empty(spark):
    folder = tempfile.mkdtemp(prefix="pawledger-land-")
    assert region_mart.run_region_mart(spark, folder, tempfile.mkdtemp(prefix="pawledger-stream-")).count() == 0


def assert_kept_by_spark(stream):
    """Calling Python for every notice of a batch would take far longer than all else."""
    plan = stream._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "Pandas" not in plan


def test_alerts_do_not_call_python_for_each_notice(spark, source):
    assert_kept_by_spark(overdue.watched_notices(snotices.raw_stream(spark, source), supdates.update_stream(spark, source)))


def test_live_mart_does_not_call_python_for_each_notice(spark, source):
    records = spark.readStream.schema(spages.output_schema(region_mart.FIELDS)).parquet(source)
    assert_kept_by_spark(region_mart.notice_states(records, supdates.update_stream(spark, source)))
