"""What goes with outcomes, the forecast, and the jobs over all sources."""

from __future__ import annotations

import itertools
import json
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pawledger.plans import factors, models
from pawledger.plans import oracle_sql as sql
from pawledger.plans.notices import clean_notices
from pawledger.sources.tables import read_table
from tests.conftest import assert_same_rows, data_root, duck_for, tie_free

CASES = [
    ("note_term_outcomes", factors.note_term_outcomes, sql.NOTE_TERM_OUTCOMES_SQL, {"adoption_lift": 1e-9}),
    ("authority_adoption_vs_expected", factors.authority_adoption_vs_expected, sql.AUTHORITY_ADOPTION_VS_EXPECTED_SQL,
     {"expected_adopted": 1e-6, "adoption_index": 1e-9}),
    ("outcomes_by_level", factors.outcomes_by_level, sql.OUTCOMES_BY_LEVEL_SQL, {}),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,statement,tol", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, job, statement, tol, folder):
    source = tie_free(folder) if folder == "odd" else f"{data_root()}/{folder}"
    assert_same_rows(job(spark, source), duck_for(source).execute(statement).df(), tol)


def test_trait_sets_equal_a_count_of_all_subsets(spark, odd):
    clean = clean_notices(spark, odd)
    rows = [(frozenset(r.i), r.a) for r in clean.select(factors.trait_items().alias("i"), F.contains("processState", F.lit("입양")).alias("a")).collect()]
    n, adopted = len(rows), sum(a for _, a in rows)
    counts, among = Counter(), Counter()
    for items, a in rows:
        for k in range(1, len(items) + 1):
            for part in itertools.combinations(sorted(items), k):
                counts[part] += 1
                among[part] += a
    want = {part: (k, counts[part]) for part, k in among.items() if 100 * k >= 2 * adopted}
    got = factors.adopted_trait_sets(spark, odd).collect()
    assert {tuple(r["items"]): (r.n_adopted, r.n_rows) for r in got} == want and len(got) == len(want) > 50
    for r in got:
        assert r.support == pytest.approx(r.n_adopted / adopted) and r.confidence == pytest.approx(r.n_adopted / r.n_rows)
        assert r.lift == pytest.approx(r.n_adopted / r.n_rows * n / adopted)
    assert factors.adopted_trait_sets_of(clean.limit(0)).count() == 0


def test_effects_are_a_least_squares_fit_over_all_rows(spark, odd):
    got = {(r.factor, r.level): r for r in factors.adoption_and_stay_effects(spark, odd).collect()}
    rows = factors._labelled(clean_notices(spark, odd)).select(*factors.FACTORS, "processState", "stay_days").collect()
    for factor in factors.FACTORS:
        assert Counter(r[factor] for r in rows) == {level: r.n_rows for (f, level), r in got.items() if f == factor}
    for effect, y in (("adoption_effect", [100.0 * ("입양" in r.processState) for r in rows]), ("stay_effect", [float(r.stay_days) for r in rows])):
        left = np.array(y) - np.array([sum(got[f, r[f]][effect] for f in factors.FACTORS) for r in rows])
        left -= left.mean()
        # What is left has the same mean in every level: no other coefficients fit better.
        for f, level in got:
            assert abs(np.mean([v for v, r in zip(left, rows) if r[f] == level])) < 1e-6
    assert factors.factor_effects_of(clean_notices(spark, odd).limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_the_daily_mean(spark, folder):
    source = f"{data_root()}/{folder}"
    finds = Counter((r.d, r.upKindNm) for r in clean_notices(spark, source).select(
        F.try_to_date("happenDt", "yyyyMMdd").alias("d"), "upKindNm").collect())
    days = sorted(r.day for r in read_table(spark, source, "calendar_days").collect())
    rows = models.daily_finds_forecast(spark, source).collect()
    species = {s for (d, s), _ in finds.items() if s and d in set(days[:-28])}
    assert {(r.day, r.upKindNm) for r in rows} == {(d, s) for d in days[-28:] for s in species}
    mean = {s: sum(finds[d, s] for d in days[:-28]) / len(days[:-28]) for s in species}
    error = lambda guess: sum((guess(r) - finds[r.day, r.upKindNm]) ** 2 for r in rows)
    assert all(r.predicted_found >= 0 for r in rows)
    assert error(lambda r: r.predicted_found) < error(lambda r: mean[r.upKindNm])
