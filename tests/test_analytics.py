"""Analyses and state-change jobs against independent DuckDB statements."""

from __future__ import annotations

import pytest

from pawledger.plans import analytics as an
from pawledger.plans import marts, notices
from pawledger.plans import oracle_sql as sql
from pawledger.plans import updates as up
from tests.conftest import assert_same_rows, data_root, duck_for, tie_free

CASES = [
    ("region_stats_text", marts.region_stats_text, sql.REGION_STATS_TEXT_SQL, {}),
    ("update_delivery_lag", up.update_delivery_lag, sql.UPDATE_DELIVERY_LAG_SQL, {"max_lag_hours": 1e-6}),
    ("merge_notice_updates", up.merge_notice_updates, sql.MERGE_NOTICE_UPDATES_SQL, {}),
    ("notice_state_history", up.notice_state_history, sql.NOTICE_STATE_HISTORY_SQL, {}),
    ("open_notices_as_of", up.open_notices_as_of, sql.OPEN_NOTICES_AS_OF_SQL, {}),
    ("outcome_transitions", up.outcome_transitions, sql.OUTCOME_TRANSITIONS_SQL, {"share_pct": 1e-6, "mean_days": 1e-6}),
    ("care_survival_curve", up.care_survival_curve, sql.CARE_SURVIVAL_CURVE_SQL, {"share_in_care": 1e-6}),
    ("refresh_after_updates", up.refresh_after_updates, sql.REFRESH_AFTER_UPDATES_SQL, {}),
    ("reconcile_loads", notices.reconcile_loads, sql.RECONCILE_LOADS_SQL, {}),
    ("time_to_outcome", up.time_to_outcome, sql.TIME_TO_OUTCOME_SQL, {}),
    ("daily_intake_calendar", an.daily_intake_calendar, sql.DAILY_INTAKE_CALENDAR_SQL, {}),
    ("holiday_surge_summary", an.holiday_surge_summary, sql.HOLIDAY_SURGE_SUMMARY_SQL,
     {"mean_per_day": 1e-9, "ratio_to_other": 1e-9}),
    ("province_incidence_adoption", an.province_incidence_adoption, sql.PROVINCE_INCIDENCE_ADOPTION_SQL,
     {"cases_per_10k": 1e-9, "adoption_rate": 1e-9}),
    ("incidence_adoption_correlation", an.incidence_adoption_correlation, sql.INCIDENCE_ADOPTION_CORRELATION_SQL,
     {"pearson_r": 1e-9}),
    ("authority_rank_in_province", an.authority_rank_in_province, sql.AUTHORITY_RANK_IN_PROVINCE_SQL,
     {"share_pct": 1e-9}),
    ("authority_name_variants", an.authority_name_variants, sql.AUTHORITY_NAME_VARIANTS_SQL, {}),
    ("breed_outcomes", an.breed_outcomes, sql.BREED_OUTCOMES_SQL, {}),
    ("weight_band_outcomes", an.weight_band_outcomes, sql.WEIGHT_BAND_OUTCOMES_SQL, {}),
    ("sex_neuter_outcomes", an.sex_neuter_outcomes, sql.SEX_NEUTER_OUTCOMES_SQL, {}),
    ("age_outcome_curve", an.age_outcome_curve, sql.AGE_OUTCOME_CURVE_SQL, {}),
    ("top_happen_places", an.top_happen_places, sql.TOP_HAPPEN_PLACES_SQL, {}),
    ("shelter_volumes", an.shelter_volumes, sql.SHELTER_VOLUMES_SQL, {}),
    ("shelter_daily_load", an.shelter_daily_load, sql.SHELTER_DAILY_LOAD_SQL, {}),
    ("monthly_species_trend", an.monthly_species_trend, sql.MONTHLY_SPECIES_TREND_SQL, {}),
    ("authority_yearly_change", an.authority_yearly_change, sql.AUTHORITY_YEARLY_CHANGE_SQL, {}),
    ("stay_days_percentiles", an.stay_days_percentiles, sql.STAY_DAYS_PERCENTILES_SQL, {}),
    ("keyword_hit_counts", an.keyword_hit_counts, sql.KEYWORD_HIT_COUNTS_SQL, {}),
    ("conflicting_state_notices", an.conflicting_state_notices, sql.CONFLICTING_STATE_NOTICES_SQL, {}),
    ("unknown_notice_updates", up.unknown_notice_updates, sql.UNKNOWN_NOTICE_UPDATES_SQL, {}),
    ("shelter_overload_days", an.shelter_overload_days, sql.SHELTER_OVERLOAD_DAYS_SQL, {"ratio_to_median": 1e-9}),
    ("holiday_window_intake", an.holiday_window_intake, sql.HOLIDAY_WINDOW_INTAKE_SQL,
     {"mean_during_per_day": 1e-9, "baseline_per_day": 1e-9, "ratio_to_baseline": 1e-9}),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,statement,tol", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, job, statement, tol, folder):
    source = tie_free(folder) if folder == "odd" else f"{data_root()}/{folder}"
    expected = duck_for(source).execute(statement).df()
    assert_same_rows(job(spark, source), expected, tol)


def test_state_history_links_changes_across_days(spark):
    import datetime as dt

    from pawledger.operators.updates import state_history
    t = dt.datetime(2024, 5, 1, 9)
    # Made-up events for the test: (update_id, notice, state, changed_at); id 3 is delivered twice.
    events = [
        (1, "n1", "보호중", t), (2, "n1", "보호중", t + dt.timedelta(hours=2)),
        (3, "n1", "종료(입양)", t + dt.timedelta(days=1)), (3, "n1", "종료(입양)", t + dt.timedelta(days=1)),
        (4, "n1", "종료(입양)", t + dt.timedelta(days=2)), (6, "n1", "보호중", t + dt.timedelta(days=4)),
        (5, "n1", "종료(반환)", t + dt.timedelta(days=4)), (7, "n2", None, t), (8, "n2", "보호중", t),
    ]
    rows = [(i, n, s, c, c, "api", None) for i, n, s, c in events]
    df = spark.createDataFrame(rows, "update_id long, desertionNo string, processState string, "
                                     "changed_at timestamp_ntz, received_at timestamp_ntz, source string, memo string")
    got = sorted((r.desertionNo, r.seq, r.processState, r.valid_from, r.valid_to, r.is_current)
                 for r in state_history(df).collect())
    d = dt.timedelta
    assert got == [
        ("n1", 1, "보호중", t, t + d(days=1), False),
        ("n1", 2, "종료(입양)", t + d(days=1), t + d(days=4), False),
        ("n1", 3, "종료(반환)", t + d(days=4), t + d(days=4), False),
        ("n1", 4, "보호중", t + d(days=4), None, True),
        ("n2", 1, "보호중", t, None, True),
    ]


def test_repeat_finder_places_match_brute_force(spark):
    import pandas as pd

    from tests.conftest import data_root
    from pawledger.plans.notices import cleaned
    source = tie_free("odd")
    got = sorted(tuple(r) for r in an.repeat_finder_places(spark, source).collect())
    clean = cleaned(spark, source).select("desertionNo", "happenPlace", "kindNm", "colorNm", "happenDt").toPandas()
    clean["found"] = pd.to_datetime(clean["happenDt"].where(clean["happenDt"].str.fullmatch(r"[0-9]{8}", na=False)),
                                    format="%Y%m%d", errors="coerce")
    clean = clean.dropna(subset=["happenPlace", "kindNm", "colorNm", "found"])
    want = []
    for key, grp in clean.groupby(["happenPlace", "kindNm", "colorNm"]):
        days = sorted(grp["found"])
        run = [days[0]]
        for d in days[1:]:
            if (d - run[-1]).days <= 30:
                run.append(d)
            else:
                if len(run) >= 2:
                    want.append((*key, len(run), run[0].date(), run[-1].date()))
                run = [d]
        if len(run) >= 2:
            want.append((*key, len(run), run[0].date(), run[-1].date()))
    assert got == sorted(want)


def test_yearly_change_accepts_the_largest_year(spark):
    clean = spark.createDataFrame([("a", 2147483647), ("a", 2024), ("a", 2025)], "orgNm string, happenYear int")
    got = {r.happenYear: r.prev_cases for r in an.authority_yearly_change_of(clean).collect()}
    assert got == {2147483647: None, 2024: None, 2025: 1}


def test_a_find_without_an_id_counts_in_its_run(spark):
    rows = [("1", "p", "k", "c", "20250101"), (None, "p", "k", "c", "20250105"), ("3", "p", "k", "c", "20250601")]
    clean = spark.createDataFrame(rows, "desertionNo string, happenPlace string, kindNm string, colorNm string, happenDt string")
    assert [r.n_finds for r in an.repeat_finder_places_of(clean).collect()] == [2]
