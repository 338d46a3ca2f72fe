"""Shared fixtures: one local Spark session, the test-data folders and a
DuckDB connection with the source tables registered as views."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("notice_raw", "notice_pages", "notice_files", "notice_updates", "authorities", "calendar_days")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


_TIE_FREE: dict[str, str] = {}


def tie_free(name: str) -> str:
    """The test-data folder ``name``, except that raw rows tied in arrival
    position and fetch time keep one row per tie. The tables promise that
    such rows are identical copies; the odd tables break the promise, and
    then either row is a right answer, so comparisons with SQL use this copy.
    """
    if name in _TIE_FREE:
        return _TIE_FREE[name]
    import shutil

    import numpy as np
    import pyarrow.parquet as pq
    source = f"{data_root()}/{name}"
    target = tempfile.mkdtemp(prefix=f"pawledger-{name}-")
    for f in os.listdir(source):
        if f != "notice_raw.parquet":
            shutil.copyfile(os.path.join(source, f), os.path.join(target, f))
    raw = pq.read_table(os.path.join(source, "notice_raw.parquet"))
    keys = raw.select(["desertionNo", "load_id", "fetch_year", "page_no", "item_no", "fetched_at"]).to_pandas()
    keep = ~keys.fillna({"desertionNo": "\u0000"}).duplicated(keep="first")
    pq.write_table(raw.take(np.flatnonzero(keep.to_numpy())), os.path.join(target, "notice_raw.parquet"))
    _TIE_FREE[name] = target
    return target


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pawledger-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("pawledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    # Tables and stream state of earlier test runs are not reused.
    session.conf.set("spark.pawledger.namespace", os.path.basename(scratch))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duck_for(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    pdf = pdf[list(columns)].astype(object).where(pdf[list(columns)].notna(), None)
    rows = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, tolerance: dict[str, float] | None = None):
    """Compares a Spark result and a DuckDB result as multisets of rows."""
    columns = spark_df.columns
    assert list(duck_pdf.columns) == columns, (list(duck_pdf.columns), columns)
    got = rows_of(spark_df.toPandas(), columns)
    want = rows_of(duck_pdf, columns)
    assert len(got) == len(want), (len(got), len(want))
    tolerance = tolerance or {}
    idx = {c: i for i, c in enumerate(columns)}
    for g, w in zip(got, want):
        for c, i in idx.items():
            a, b = g[i], w[i]
            if c in tolerance and a is not None and b is not None:
                assert abs(a - b) <= tolerance[c] + 1e-9, (c, g, w)
            else:
                assert a == b, (c, g, w)
