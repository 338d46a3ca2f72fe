"""URL verdicts against a search of the rule list, and the filters' exactness."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pawledger.llm import url_filter
from pawledger.llm.url_filter import fit_cascade, judge_urls

RULES = "host string, path string, verdict string"


def plain_verdict(url, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    stop = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, rest = rest[:stop], rest[stop:]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    path = rest.split("?")[0].split("#")[0]
    fits = [(h, p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    if not fits:
        return host, path, None, "allow"
    h, p, _ = max(fits, key=lambda r: (len(r[0]), len(r[1])))
    return host, path, h + p, "block" if (h, p, "block") in fits else "allow"


@pytest.mark.parametrize("part_keys", [1_000_000, 120])
def test_verdicts_equal_a_search_of_the_list(spark, part_keys):
    rng = random.Random(4)
    names, ends, folders = [f"n{i}" for i in range(9)], ["org", "net", "co.uk"], ["en", "de", "a b"]
    host = lambda: ".".join([*rng.choices(names, k=rng.randrange(3)), rng.choice(ends)])
    path = lambda: "".join(f"/{f}" for f in rng.choices(folders, k=rng.randrange(4)))
    rules = list({(host(), path() + "/", rng.choice(["allow", "block"])) for _ in range(200)})
    urls = [f"{rng.choice(['http', 'x'])}://{rng.choice(['', 'WWW.', 'a..'])}{host()}{path()}"
            f"{rng.choice(['', '/', '?q=/en/', '#//', '/p.html?x'])}" for _ in range(1500)]
    urls += [None, "", "no host", "://", "http://", "http:///en/", "http://org", "http://ORG/", "http://É.org/", "a\nb://n1.net/en/x",
             "http://n1.net/" + "en/" * 3000, "http://" + "n1." * 3000 + "net/", "http://one.org/http://two.net/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: tuple(r.url_rule) for r in judge_urls(
        pages, spark.createDataFrame(rules + rules[:5] + [(None, "/", "block")], RULES), part_keys=part_keys).collect()}
    assert got == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}
    assert len({rule for _, _, rule, _ in got.values()}) > 50


def test_cascade_is_exact_for_the_keys_it_knows(spark, monkeypatch):
    # So few bits that many unlisted keys pass the first filters.
    monkeypatch.setattr(url_filter, "FIRST_LEVEL", (2, 1))
    monkeypatch.setattr(url_filter, "NEXT_LEVEL", (2, 1))
    monkeypatch.setattr(url_filter, "LEAST_BITS", 64)
    keys = spark.range(20_000).select(F.xxhash64("id").alias("code"), (F.col("id") % 7 == 0).alias("listed"))
    cascade = fit_cascade(keys.where("listed").select("code"), keys.select("code"))
    rows = keys.toPandas()
    assert len(cascade.levels) > 4
    assert np.array_equal(cascade.listed(rows["code"].to_numpy()), rows["listed"].to_numpy())


def test_empty_inputs_other_columns_and_wrong_rules(spark):
    pages = spark.createDataFrame([("http://a.org/x", 1, 2), ("http://a.org/x", 1, 2)], "url string, url_rule int, path int")
    rules = spark.createDataFrame([("org", "/", "block")], RULES)
    assert [(r.path, r.url_rule.rule, r.url_rule.verdict) for r in judge_urls(pages, rules).collect()] == [(2, "org/", "block")] * 2
    assert [r.url_rule.verdict for r in judge_urls(pages, rules.limit(0), unlisted="block").collect()] == ["block"] * 2
    assert judge_urls(pages.limit(0), rules).count() == 0
    for wrong in (("org", "/en", "block"), ("", "/", "block"), ("org", "/", "maybe"), ("org", "/?/", "allow")):
        with pytest.raises(ValueError):
            judge_urls(pages, spark.createDataFrame([wrong], RULES))
