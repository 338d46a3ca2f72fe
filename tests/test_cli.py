"""The command line and the job registry."""

from __future__ import annotations

import os
import tempfile

from pawledger.__main__ import main
from pawledger.jobs import JOBS
from tests.conftest import data_root


def test_every_job_is_registered_once():
    assert len(JOBS) == len(set(JOBS.values())) == 84


def test_cli_writes_a_job_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="pawledger-cli-"), "result")
    assert main(["kind_stats", f"{data_root()}/sf0.01", "--out", out], spark=spark) == 0
    assert spark.read.parquet(out).count() > 0
