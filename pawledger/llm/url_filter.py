"""URL rules looked up in a cascade of Bloom filters.

A Bloom filter of the listed keys also lets some other keys pass. The keys
that will ever be looked up are known: those of all URLs in the corpus. So the
unlisted ones that pass are put into a second filter, the listed ones that pass
that into a third, and so on, until no key passes wrongly. For the keys of the
corpus the cascade is then as exact as a join with the list, yet it takes a
few bytes a key, and looking up a URL moves no rows. Keys are compared by their
64-bit hashes.

A rule is a host and the folder that the path begins with. It fits the host and
all its subdomains. Of several fitting rules the one with the longest host wins,
then the one with the longest path.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from pawledger.sources.storage import materialize

# Keys listed in one cascade; longer lists take several, one after another.
PART_KEYS = 20_000_000
# Bits a key and hashes in the first filter, which all keys of the corpus meet, and in the others.
FIRST_LEVEL = (16, 8)
NEXT_LEVEL = (4, 3)
LEAST_BITS = 1 << 13
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class BloomFilter:
    """A bit table; ``salt`` makes the hashes of each filter independent."""

    salt: int
    hashes: int
    table: np.ndarray

    @staticmethod
    def slots(codes: np.ndarray, salt: int, hashes: int, bits: int) -> np.ndarray:
        """The bits of each 64-bit key code, one row a hash."""
        x = codes.view(np.uint64) + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        step = (x >> np.uint64(32)) | np.uint64(1)
        return np.stack([(x + np.uint64(i) * step) % np.uint64(bits) for i in range(hashes)]).view(np.int64)

    def passes(self, codes: np.ndarray) -> np.ndarray:
        slots = self.slots(codes, self.salt, self.hashes, 64 * len(self.table))
        return ((self.table[slots >> 6] >> (slots & 63).astype(np.uint64)) & np.uint64(1)).all(axis=0)


@dataclass(frozen=True)
class Cascade:
    """Filters by turns of listed and of unlisted keys."""

    levels: tuple[BloomFilter, ...]

    def listed(self, codes: np.ndarray) -> np.ndarray:
        """Which keys are listed: those stopped by a filter of unlisted keys,
        and those that pass all filters if the last one holds listed keys."""
        out = np.zeros(len(codes), bool)
        left = np.arange(len(codes))
        for nth, level in enumerate(self.levels):
            passed = level.passes(codes[left])
            out[left[~passed]] = nth % 2 == 1
            left = left[passed]
        out[left] = len(self.levels) % 2 == 1
        return out


def _fit_filter(codes: DataFrame, salt: int) -> BloomFilter:
    """A filter of the column ``code``; tasks set the bits, and only the
    finished table comes to the driver."""
    a_key, hashes = NEXT_LEVEL if salt else FIRST_LEVEL
    words = max(LEAST_BITS, a_key * codes.count()) // 64 + 1

    @F.arrow_udf("array<long>")
    def slots(code: pa.Array) -> pa.Array:
        found = BloomFilter.slots(code.to_numpy(zero_copy_only=False), salt, hashes, 64 * words)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(code) + 1) * hashes, pa.int32()), pa.array(found.T.ravel()))

    bits = codes.select(F.explode(slots("code")).alias("slot"))
    rows = bits.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(words, np.uint64)
    table[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return BloomFilter(salt, hashes, table)


def _passing(codes: DataFrame, level: BloomFilter) -> DataFrame:
    """The distinct rows of ``codes`` that pass a filter."""
    bound = codes.sparkSession.sparkContext.broadcast(level)

    @F.arrow_udf("boolean")
    def passes(code: pa.Array) -> pa.Array:
        return pa.array(bound.value.passes(code.to_numpy(zero_copy_only=False)))

    return codes.where(passes("code")).distinct()


def fit_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that tells the listed keys among all of ``universe``. Both
    tables hold 64-bit key codes as ``code``. Each filter after the first
    holds only keys that passed the one before wrongly, so they soon end."""
    inside, levels = listed.distinct(), [_fit_filter(listed.distinct(), 0)]
    outside = materialize(_passing(universe, levels[0]).join(inside, "code", "left_anti"), "unlisted")
    while not outside.isEmpty():
        levels.append(_fit_filter(outside, len(levels)))
        inside, outside = outside, materialize(_passing(inside, levels[-1]), "passing")
    return Cascade(tuple(levels))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column, labels: int, folders: int) -> Column:
    """The rules that could fit, as text, the strongest first: each of the
    last ``labels`` ends of the host with each of the first ``folders`` folders
    of the path."""
    names, parts = F.split(host, r"\."), F.split(path, "/")
    n_hosts, n_folders = F.least(F.size(names), F.lit(labels)), F.least(F.size(parts) - 1, F.lit(folders))
    count_down = lambda n: F.when(n > 0, F.sequence(n, F.lit(1), F.lit(-1))).otherwise(F.array().cast("array<int>"))
    hosts = F.transform(count_down(n_hosts), lambda n: F.array_join(F.slice(names, -n, n), "."))
    starts = F.transform(count_down(n_folders), lambda n: F.concat(F.array_join(F.slice(parts, F.lit(1), n), "/"), F.lit("/")))
    return F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda s: F.concat(h, s))))


def _first_listed(keys: pa.ListArray, listed: Cascade, blocked: Cascade) -> np.ndarray:
    """Per list of key codes, the place of the first listed one, counted from
    1, below zero if it blocks; 0 if none is listed."""
    out = np.zeros(len(keys), np.int32)
    codes = keys.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(np.concatenate([[0], keys.value_lengths().to_numpy(zero_copy_only=False)]))
    at = np.flatnonzero(listed.listed(codes))
    row, first = np.unique(np.searchsorted(ends, at, "right") - 1, return_index=True)
    at = at[first]
    out[row] = np.where(blocked.listed(codes[at]), -1, 1) * (at - ends[row] + 1)
    return out


def _add_found(pages: DataFrame, name: str, codes: Column, cascades: tuple[Cascade, Cascade]) -> DataFrame:
    """``pages`` with what the cascades find among ``codes`` appended to the list ``name``."""
    bound = pages.sparkSession.sparkContext.broadcast(cascades)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(_first_listed(batch.column(1), *bound.value))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["row", "found"])

    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"), codes.alias("codes"))
    done = rows.mapInArrow(run, StructType([rows.schema["row"], StructField("found", IntegerType())]))
    return done.select(*[F.array_append(f"row.`{c}`", F.col("found")).alias(c) if c == name else F.col(f"row.`{c}`")
                         for c in pages.columns])


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", name: str = "url_rule", unlisted: str = ALLOW,
               part_keys: int = PART_KEYS) -> DataFrame:
    """``pages`` with ``name``: ``host``, ``path``, ``rule`` (host and folder
    of the rule that decides, NULL if none fits) and ``verdict`` (``allow`` or
    ``block``; ``unlisted`` where no rule fits). A column of that name is
    replaced; all others stay as they are.

    ``rules`` has ``host``, ``path`` (a folder such as ``/`` or ``/en/``) and
    ``verdict``. Rules with a NULL are skipped, repeated ones count once, and
    one that is listed with both verdicts blocks. NULL URLs and those without
    ``://`` have an empty host and path, which no rule fits. A list of more
    than ``part_keys`` rules is looked up in several passes over the pages, so
    that a filter always fits in memory. An empty list leaves every page
    ``unlisted``; an empty table stays empty.
    """
    named = rules.where("host is not null and path is not null and verdict is not null").select(
        F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict")
    folder = F.col("path").startswith("/") & F.col("path").endswith("/") & ~F.col("path").rlike("[?#]")
    facts = named.agg(
        F.count(F.lit(1)).alias("n"), F.max(F.size(F.split("host", r"\."))).alias("labels"),
        F.max(F.size(F.split("path", "/")) - 1).alias("folders"),
        F.count_if(~folder | (F.col("host") == "") | ~F.col("verdict").isin(ALLOW, BLOCK)).alias("wrong")).first()
    if facts["wrong"]:
        raise ValueError(f"{facts['wrong']} rules have no host, a path that is no folder, or an unknown verdict")
    code = lambda key: F.xxhash64(key)
    coded = named.select(code(F.concat("host", "path")).alias("code"), "verdict")
    pages = pages.drop(name)
    host, path = host_of(F.col(url)), path_of(F.col(url))
    keys = rule_keys(host, path, facts["labels"] or 0, facts["folders"] or 0)
    parts = -(-facts["n"] // part_keys)
    # What each part of the list finds, one after another.
    pages = pages.withColumn(name, F.array().cast("array<int>"))
    for part in range(parts):
        own = coded.where(F.pmod("code", F.lit(parts)) == part)
        listed = fit_cascade(own.select("code"), pages.select(F.explode(F.transform(keys, code)).alias("code")))
        blocked = fit_cascade(own.where(F.col("verdict") == BLOCK).select("code"), own.select("code"))
        pages = _add_found(pages, name, F.transform(keys, code), (listed, blocked))
        if part < parts - 1:
            # Written, so that no pass needs more than its own part in memory.
            pages = materialize(pages, "judged")
    best = F.reduce(name, F.lit(0), lambda best, found: F.when(
        (found != 0) & ((best == 0) | (F.abs(found) < F.abs(best))), found).otherwise(best))
    rule = F.when(best != 0, F.get(keys, F.abs(best) - 1))
    verdict = F.when(best < 0, BLOCK).when(best > 0, ALLOW).otherwise(unlisted)
    return pages.withColumn(name, F.struct(host.alias("host"), path.alias("path"), rule.alias("rule"), verdict.alias("verdict")))
