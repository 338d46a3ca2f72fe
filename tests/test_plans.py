"""Physical plans: what the jobs read, where Python runs, how they shuffle."""

from __future__ import annotations

import pytest

from pawledger.operators.classify import classify_notices
from pawledger.operators.cleaning import clean_notices
from pawledger.plans import analytics, marts, notices
from tests.conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_columns(df) -> set[str]:
    """Columns that the plan's file scans read."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    cols = set()
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.nodeName().startswith("Scan"):
            cols.update(leaf.requiredSchema().fieldNames())
    return cols


@pytest.fixture(scope="module")
def source():
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="module")
def clean(spark, source):
    """The cleaned notices as a plan over the raw table."""
    return clean_notices(notices.raw_notices(spark, source))


@pytest.mark.parametrize("mart", [*marts.MARTS.values(), classify_notices])
def test_marts_run_without_python(clean, mart):
    plan = plan_of(mart(clean))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_region_stats_reads_only_the_columns_it_needs(clean):
    cols = read_columns(marts.region_stats_of(clean))
    assert cols == {"desertionNo", "noticeSdt", "noticeEdt", "processState", "orgNm", "load_id", "fetch_year",
                    "page_no", "item_no", "fetched_at"}


def test_dedup_limits_each_key_before_the_shuffle(spark, source):
    plan = plan_of(notices.dedup_first_notices(spark, source))
    partial = plan.index("WindowGroupLimit")
    assert "Partial" in plan[partial:] and plan.count("WindowGroupLimit") >= 2


def test_heatmap_semi_join_broadcasts_only_the_top_names(clean):
    df = marts.region_heatmap_of(clean)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final and "LeftSemi" in final


def test_jobs_read_the_cleaned_table_instead_of_cleaning_again(spark, source):
    analytics.breed_outcomes(spark, source)
    again = analytics.breed_outcomes(spark, source)
    assert all("/notices_clean/" in f for f in again.inputFiles()) and "WindowGroupLimit" not in plan_of(again)


def test_summaries_aggregate_partially(spark, source):
    plan = plan_of(analytics.breed_outcomes(spark, source))
    assert "partial_count" in plan


def test_daily_load_never_expands_rows_one_by_one(spark, source):
    plan = plan_of(analytics.shelter_daily_load(spark, source))
    generate = plan.index("Generate")
    assert "Window" in plan[generate:]
