"""Marts and notice jobs against independent DuckDB statements."""

from __future__ import annotations

import pytest

from pawledger.plans import marts, notices
from pawledger.plans import oracle_sql as sql
from tests.conftest import assert_same_rows, duck_for

CASES = [
    ("dedup_first_notices", notices.dedup_first_notices, sql.DEDUP_FIRST_NOTICES_SQL, {}),
    ("clean_notices", notices.clean_notices, sql.CLEAN_NOTICES_SQL, {"cleaned_weight": 1e-5}),
    ("quarantine_invalid_notices", notices.quarantine_invalid_notices, sql.QUARANTINE_INVALID_NOTICES_SQL, {}),
    ("classify_notices", notices.classify_notices, sql.CLASSIFY_NOTICES_SQL, {}),
    ("validate_notice_fields", notices.validate_notice_fields, sql.VALIDATE_NOTICE_FIELDS_SQL, {}),
    ("region_stats", marts.region_stats, sql.REGION_STATS_SQL, {}),
    ("top_authorities", marts.top_authorities, sql.TOP_AUTHORITIES_SQL, {}),
    ("region_heatmap", marts.region_heatmap, sql.REGION_HEATMAP_SQL, {}),
    ("kind_stats", marts.kind_stats, sql.KIND_STATS_SQL, {"avg_weight": 0.01}),
    ("keyword_stats", marts.keyword_stats, sql.KEYWORD_STATS_SQL, {}),
    ("timeline_stats", marts.timeline_stats, sql.TIMELINE_STATS_SQL, {}),
    ("legal_zone_stats", marts.legal_zone_stats, sql.LEGAL_ZONE_STATS_SQL, {}),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,statement,tol", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, job, statement, tol, folder):
    from tests.conftest import data_root, tie_free
    source = tie_free(folder) if folder == "odd" else f"{data_root()}/{folder}"
    expected = duck_for(source).execute(statement).df()
    assert_same_rows(job(spark, source), expected, tol)


def test_dedup_keeps_a_row_of_each_tie(spark):
    """On raw rows tied in arrival position and fetch time that differ in
    other values, the survivor is one of the tied rows."""
    from tests.conftest import data_root, rows_of
    import pandas as pd
    source = f"{data_root()}/odd"
    got = notices.dedup_first_notices(spark, source).toPandas()
    raw = pd.read_parquet(f"{source}/notice_raw.parquet")
    order = ["load_id", "fetch_year", "page_no", "item_no", "fetched_at"]
    raw = raw.sort_values(order)
    first = raw.drop_duplicates("desertionNo", keep="first")[["desertionNo", *order]]
    assert len(got) == raw["desertionNo"].nunique(dropna=False)
    assert rows_of(got[["desertionNo", *order]], ["desertionNo", *order]) == rows_of(first, ["desertionNo", *order])
    members = set(map(tuple, raw.astype(object).where(raw.notna(), None).itertuples(index=False)))
    assert all(tuple(r) in members for r in got[raw.columns].astype(object).where(got[raw.columns].notna(), None)
               .itertuples(index=False))
