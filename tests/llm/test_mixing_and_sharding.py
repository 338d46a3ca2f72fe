"""Mixing and sharding against plain calculations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from pawledger.llm.mixing import mix_sources, mixture
from pawledger.llm.sharding import interleaved_shards

SCHEMA = "doc_id long, text string, source string, shard string, mix string"


def rows():
    out = []
    for i in range(900):
        source = [None, "a", "a", "a", "a", "b", "é", "big", "big", "big"][i % 10]
        out.append((i, None if i % 97 == 0 else "word " * (i % 37) + ("x" if i % 3 else "+++ 1 2"), source, "s", "m"))
    return out


def plain_targets(sizes, share=1.5, most=2.0):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left = {}, share * sum(sizes.values())
    free = set(order)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: unit * weight[s] for s in free}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        free -= full
    return target


def test_mixture_meets_targets(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    got = mix_sources(docs).collect()
    size = {i: len((t or "").split()) for i, t, *_ in rows()}
    assert {r.doc_id: r.mix["size"] for r in got} == size
    sizes = Counter()
    for i, _, s, *_ in rows():
        sizes[s] += size[i]
    want = plain_targets(sizes)
    taken = Counter()
    for r in got:
        assert r.mix.source_size == sizes[r.source]
        assert r.mix.target == pytest.approx(want[r.source])
        assert 0 <= r.mix.copies <= 2
        taken[r.source] += r.mix["size"] * r.mix.copies
    for s, target in want.items():
        assert abs(taken[s] - target) <= 20
    assert sorted(map(str, mix_sources(docs.repartition(7)).collect())) == sorted(map(str, got))
    mixed = mixture(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.mix.copies for r in got if r.mix.copies})


def test_quality_raises_the_chance(spark):
    docs = spark.createDataFrame([(i, "good words here" if i % 2 else "$$$ 12 %%%", "a") for i in range(2000)],
                                 "doc_id long, text string, source string")
    taken = Counter(r.text[0] for r in mixture(docs, share=0.4).collect())
    assert taken["g"] > 2 * taken["$"] > 0


@pytest.mark.parametrize("shards", [1, 7, 24])
def test_shards_match_the_mixture(spark, shards):
    table = rows() + [(5, "word word", "a", "s", "m")] * 3
    docs = spark.createDataFrame(table, SCHEMA)
    got = interleaved_shards(docs, shards).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in table)
    slots, sources = defaultdict(list), defaultdict(Counter)
    for r in got:
        slots[r.shard].append(r.slot)
        sources[r.shard][r.source] += 1
    assert sorted(slots) == list(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    total = Counter(r[2] for r in table)
    for counts in sources.values():
        for s, n in total.items():
            assert math.floor(n / shards) - 2 <= counts[s] <= math.ceil(n / shards) + 2
    again = interleaved_shards(docs.where("doc_id <> 5").repartition(5), shards).collect()
    first = interleaved_shards(docs.where("doc_id <> 5"), shards).collect()
    assert sorted(map(str, again)) == sorted(map(str, first))


def test_empty_and_more_shards_than_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert interleaved_shards(empty, 4).count() == mixture(empty).count() == mix_sources(empty).count() == 0
    few = spark.createDataFrame([(None, None, None, None, None), (1, "", "a", None, None)], SCHEMA)
    assert len({r.shard for r in interleaved_shards(few, 4).collect()}) == 2
    assert all(r.mix.target == 0 for r in mix_sources(few).collect())
