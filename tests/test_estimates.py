"""Samples, sketches, linkage and models: their stated laws and error
bounds, checked against exact counts and brute-force versions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pawledger.operators.sampling import exact_sample_per_group
from pawledger.operators.sketches import frequent_items
from pawledger.plans import estimates, models
from pawledger.plans.notices import cleaned
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request):
    return f"{data_root()}/{request.param}"


def test_audit_sample_quota_membership_and_rerun(spark, source):
    clean = cleaned(spark, source).toPandas()
    got = estimates.audit_sample_per_authority(spark, source).toPandas()
    sizes = clean.groupby("orgNm", dropna=False).size()
    picked = got.groupby("orgNm", dropna=False).size()
    for org, n in sizes.items():
        assert picked.get(org, 0) == math.ceil(n / 100), org
    assert got["desertionNo"].dropna().is_unique
    keys = set(zip(clean["desertionNo"], clean["orgNm"]))
    assert all((d, o) in keys for d, o in zip(got["desertionNo"], got["orgNm"]))
    again = estimates.audit_sample_per_authority(spark, source).toPandas()
    assert sorted(got["desertionNo"].fillna("")) == sorted(again["desertionNo"].fillna(""))


def test_exact_sample_with_a_hot_group_and_few_buckets(spark):
    # Built rows: one group holds a third of all rows.
    rows = [("hot" if i % 3 == 0 else f"g{i % 17}", f"id{i}") for i in range(6000)]
    df = spark.createDataFrame(rows, "grp string, key string")
    quota = F.ceil(F.col("n") * F.lit(0.07)).cast("long")
    got = exact_sample_per_group(df, "grp", quota, seed=3, key="key", buckets=4).toPandas()
    sizes = pd.DataFrame(rows, columns=["grp", "key"]).groupby("grp").size()
    assert got.groupby("grp").size().to_dict() == {g: math.ceil(n * 0.07) for g, n in sizes.items()}
    assert got["key"].is_unique


def test_approx_distinct_within_five_percent(spark, source):
    got = estimates.approx_distinct_notices_by_authority(spark, source).toPandas()
    raw = pd.read_parquet(f"{source}/notice_raw.parquet")
    exact = raw.groupby("orgNm", dropna=False).agg(n=("orgNm", "size"), d=("desertionNo", "nunique"))
    merged = got.merge(exact.reset_index(), on="orgNm", how="outer")
    assert (merged["n_rows"] == merged["n"]).all()
    assert (abs(merged["approx_notices"] - merged["d"]) <= 0.05 * merged["d"]).all()
    assert (merged.loc[merged["d"] == 0, "approx_notices"] == 0).all()


def test_approx_quantiles_within_rank_slack(spark, source):
    got = estimates.approx_stay_days_quantiles(spark, source).toPandas()
    clean = cleaned(spark, source).select("upKindNm", "stay_days").toPandas()
    for row in got.itertuples():
        values = clean.loc[clean["upKindNm"].isna() if row.upKindNm is None else clean["upKindNm"] == row.upKindNm,
                           "stay_days"].to_numpy()
        n = len(values)
        assert row.n == n
        assert row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            below, at_most = (values < v).sum(), (values <= v).sum()
            assert below - 0.01 * n <= q * n <= at_most + 0.01 * n


def test_frequent_items_bounds_on_skewed_rows(spark):
    rng = np.random.default_rng(1)
    # Built rows: one value holds a third; a few are common; many are rare.
    values = (["hot"] * 3000 + [f"common{i}" for i in range(20) for _ in range(30)]
              + [f"rare{i}" for i in range(5400)])
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "place string").repartition(6)
    got = dict(frequent_items(df, "place", min_share=0.0075, name="est").rdd.map(tuple).collect())
    n = len(values)
    exact = pd.Series(values).value_counts()
    for item, f in exact.items():
        if f > 0.01 * n:
            assert item in got
        if f < 0.005 * n:
            assert item not in got
    for item, est in got.items():
        assert exact[item] <= est <= exact[item] + n / 201


def test_approx_frequent_places_bounds(spark, source):
    got = estimates.approx_frequent_places(spark, source).toPandas()
    places = cleaned(spark, source).where(F.col("happenPlace").isNotNull()).select("happenPlace").toPandas()
    n = len(places)
    exact = places["happenPlace"].value_counts()
    reported = dict(zip(got["happenPlace"], got["est_count"]))
    for p, f in exact.items():
        if f > 0.002 * n:
            assert p in reported
        if f < 0.001 * n:
            assert p not in reported
    for p, est in reported.items():
        assert exact[p] <= est <= exact[p] + 0.001 * n


def _components(pairs, nodes):
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        parent[find(a)] = find(b)
    groups = {}
    for x in nodes:
        groups.setdefault(find(x), []).append(x)
    return [g for g in groups.values() if len(g) >= 2]


def test_repost_clusters_match_brute_force(spark):
    source = f"{data_root()}/odd"
    got = estimates.repost_clusters(spark, source).toPandas()
    clean = cleaned(spark, source).toPandas()
    clean["found"] = pd.to_datetime(clean["happenDt"].where(clean["happenDt"].str.fullmatch(r"[0-9]{8}", na=False)),
                                    format="%Y%m%d", errors="coerce")
    keys = list(estimates.REPOST_KEYS)
    usable = clean.dropna(subset=[*keys, "found"]).reset_index(drop=True)
    pairs = []
    for _, grp in usable.groupby(keys):
        idx = grp.index.to_list()
        for i in idx:
            for j in idx:
                if i < j and abs((usable.at[i, "found"] - usable.at[j, "found"]).days) <= 1:
                    pairs.append((i, j))
    want = {}
    for comp in _components(pairs, usable.index.to_list()):
        ids = [usable.at[i, "desertionNo"] for i in comp]
        cid = min(x for x in ids if x is not None)
        for x in ids:
            want[x] = (cid, len(comp))
    assert len(want) > 0
    assert {r.desertionNo: (r.cluster_id, r.cluster_size) for r in got.itertuples()} == want


def test_sampled_rates_are_rates(spark, source):
    got = estimates.sampled_outcome_rates(spark, source).toPandas()
    assert len(got) > 0
    for c in ("adoption_rate", "euthanasia_rate", "return_owner_rate", "natural_death_rate"):
        assert got[c].between(0, 100).all()
    clean_n = cleaned(spark, source).count()
    assert 0.05 * clean_n < got["sample_cases"].sum() < 0.2 * clean_n


def test_outcome_clusters_cover_every_authority(spark, source):
    got = models.authority_outcome_clusters(spark, source).toPandas()
    clean = cleaned(spark, source).select("orgNm").toPandas()
    assert len(got) == clean["orgNm"].nunique(dropna=False)
    assert got["cluster"].between(0, 3).all()


def _auc(y, p):
    """Area under the ROC curve; tied scores share their average rank."""
    ranks = pd.Series(p).rank(method="average").to_numpy()
    pos = y == 1
    return (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())


def test_adoption_model_quality_on_held_out_rows(spark, source):
    got = models.adoption_factor_model(spark, source).toPandas()
    clean = cleaned(spark, source).select("desertionNo", "processState").toPandas()
    closed = clean[clean["processState"].str.contains("종료", regex=False)]
    test = closed[closed["desertionNo"].str.contains(r"[01]$", na=False)]
    train = closed.drop(test.index)
    merged = test.merge(got, on="desertionNo")
    assert len(merged) == len(test) == len(got)
    y = merged["processState"].str.contains("입양", regex=False).astype(int).to_numpy()
    p = merged["p_adoption"].clip(1e-12, 1 - 1e-12).to_numpy()
    base = train["processState"].str.contains("입양", regex=False).mean()
    logloss = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
    const = -np.mean(y * np.log(base) + (1 - y) * np.log(1 - base))
    assert ((p >= 0) & (p <= 1)).all() and len(np.unique(p)) > 10
    assert _auc(y, p) >= 0.5
    assert logloss <= const + 0.01
    assert abs(p.mean() - y.mean()) <= 0.05


def test_stay_model_beats_the_mean(spark, source):
    got = models.stay_duration_model(spark, source).toPandas()
    clean = cleaned(spark, source).select("desertionNo", "stay_days").toPandas()
    test = clean[clean["desertionNo"].str.contains(r"[01]$", na=False)]
    train = clean.drop(test.index)
    merged = test.merge(got, on="desertionNo")
    assert len(merged) == len(test) == len(got)
    assert (merged["predicted_stay_days"] >= 0).all() and merged["predicted_stay_days"].nunique() > 10
    rmse = np.sqrt(np.mean((merged["predicted_stay_days"] - merged["stay_days"]) ** 2))
    base = np.sqrt(np.mean((train["stay_days"].mean() - merged["stay_days"]) ** 2))
    # Where nothing predicts the length, predictions stay next to the mean.
    assert rmse <= base + 1e-6
