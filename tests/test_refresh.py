"""Refresh: atomic versions, resume after a failure, republishing."""

from __future__ import annotations

import os
import tempfile

import pytest

from pawledger.plans.marts import MARTS
from pawledger.plans.refresh import RefreshError, refresh, written_counts
from pawledger.sources.tables import read_table
from tests.conftest import data_root


def snapshot(spark, written):
    return {name: sorted(map(tuple, spark.read.parquet(path).collect()), key=repr) for name, path in written.items()}


def test_rerun_after_a_stop_equals_an_uninterrupted_run(spark):
    source = f"{data_root()}/sf0.01"
    raw = read_table(spark, source, "notice_raw")
    clean_root = tempfile.mkdtemp(prefix="pawledger-refresh-a-")
    expected = snapshot(spark, refresh(spark, raw, clean_root, publish=False))

    root = tempfile.mkdtemp(prefix="pawledger-refresh-b-")

    def broken(clean):
        raise RuntimeError("executor lost")

    stopping = dict(MARTS)
    stopping["kind_stats"] = broken
    with pytest.raises(RefreshError) as err:
        refresh(spark, raw, root, marts=stopping)
    assert err.value.step == "kind_stats"
    # Tables after the failed step were not written, nor anything published.
    assert not os.path.exists(os.path.join(root, "keyword_stats"))
    # A half-written attempt left by the stop, without a commit marker.
    version = next(v for v in os.listdir(os.path.join(root, "region_stats")) if v.startswith("v="))
    half = os.path.join(root, "kind_stats", version, "attempt=stale")
    os.makedirs(half)
    open(os.path.join(half, "part-00000-partial.parquet"), "wb").write(b"PAR1 truncated")

    written = refresh(spark, raw, root)
    assert snapshot(spark, written) == expected
    counts = {r.table_name: r.row_count for r in written_counts(spark, written).collect()}
    assert counts["notices_clean"] == len(expected["notices_clean"])
    for name in MARTS:
        assert spark.table(f"hive_{name}").count() == len(expected[name])


def test_refresh_reuses_committed_versions(spark):
    source = f"{data_root()}/sf0.01"
    raw = read_table(spark, source, "notice_raw")
    root = tempfile.mkdtemp(prefix="pawledger-refresh-c-")
    first = refresh(spark, raw, root)
    def local(path):
        return path[len("file:"):] if path.startswith("file:") else path

    stamps = {n: os.path.getmtime(os.path.join(local(p), "_SUCCESS")) for n, p in first.items()}
    second = refresh(spark, raw, root)
    assert first == second
    assert stamps == {n: os.path.getmtime(os.path.join(local(p), "_SUCCESS")) for n, p in second.items()}
