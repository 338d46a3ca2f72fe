"""Laws of the marts: totals, ranges, idempotence, and independence from
partitioning and from the session's ANSI setting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pawledger.operators.cleaning import clean_notices, dedup_notices
from pawledger.plans import marts
from pawledger.sources.tables import read_table
from tests.conftest import data_root, rows_of

RATE_COLUMNS = ("adoption_rate", "euthanasia_rate", "return_owner_rate", "natural_death_rate",
                "euthanasia_probability", "zone_adoption_rate", "zone_euthanasia_rate")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw(spark, request):
    return read_table(spark, f"{data_root()}/{request.param}", "notice_raw")


def test_counts_sum_to_cleaned_rows_and_rates_are_percentages(raw):
    clean = clean_notices(raw)
    n = clean.count()
    for build, count in ((marts.region_stats_of, "total_cases"), (marts.kind_stats_of, "total_cases"),
                         (marts.keyword_stats_of, "total_cases"), (marts.legal_zone_stats_of, "zone_total_cases")):
        mart = build(clean)
        assert mart.agg(F.sum(count)).first()[0] == n
        for c in RATE_COLUMNS:
            if c in mart.columns:
                assert mart.where((F.col(c) < 0) | (F.col(c) > 100)).count() == 0


def test_dedup_is_idempotent(raw):
    once = dedup_notices(raw)
    twice = dedup_notices(once)
    assert rows_of(once.toPandas(), once.columns) == rows_of(twice.toPandas(), once.columns)


@pytest.mark.parametrize("build", [marts.region_stats_of, marts.kind_stats_of, marts.timeline_stats_of,
                                   marts.region_heatmap_of])
def test_results_do_not_depend_on_partitioning(raw, build):
    a = build(clean_notices(raw.repartition(1)))
    b = build(clean_notices(raw.repartition(13, "orgNm")))
    assert rows_of(a.toPandas(), a.columns) == rows_of(b.toPandas(), a.columns)


def test_results_do_not_depend_on_ansi_mode(spark, raw):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        got = {}
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            df = marts.kind_stats_of(clean_notices(raw))
            got[mode] = rows_of(df.toPandas(), df.columns)
        assert got["true"] == got["false"]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_marts_are_presented_in_their_order(raw):
    clean = clean_notices(raw)
    region = [(r.total_cases, r.orgNm) for r in marts.region_stats_of(clean).collect()]
    assert region == sorted(region, key=lambda r: (-r[0], r[1] is None, r[1] or ""))
    kinds = [(r.upkindnm, r.is_mixed, r.age_group) for r in marts.kind_stats_of(clean).collect()]
    assert kinds == sorted(kinds, key=lambda r: tuple((x is not None, x or "") for x in r))
    traits = [(r.avg_stay_days, r.detailed_trait) for r in marts.keyword_stats_of(clean).collect()]
    assert traits == sorted(traits)
