"""What goes with an outcome: words, traits, species, breed type, age and place.

Each analysis counts the cleaned notices once, grouped by what it compares;
everything after that works on the counts.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawledger.functions.numbers import half_up_ratio
from pawledger.functions.text import contains_any, squeeze_spaces
from pawledger.operators.classify import age_band, mixed_flag
from pawledger.plans.notices import cleaned
from pawledger.sources.storage import materialize
from pawledger.sources.tables import read_table
from pawledger.vocabulary import ADOPTION, EUTHANASIA, NATURAL_DEATH, RETURNED, TRAIT_RULES

LEAST_SUPPORT_PERCENT = 2
FACTORS = ("upKindNm", "is_mixed", "age_group")
LEVEL_RATES = {"adoption_rate": ADOPTION, "euthanasia_rate": EUTHANASIA, "return_owner_rate": RETURNED,
               "natural_death_rate": NATURAL_DEATH}


def _adopted() -> Column:
    return contains_any("processState", [ADOPTION])


def _labelled(clean: DataFrame) -> DataFrame:
    return clean.withColumns({"is_mixed": mixed_flag(), "age_group": age_band()})


def note_term_outcomes_of(clean: DataFrame) -> DataFrame:
    """Per word of the notes: notices with it, their adoption and euthanasia
    rates, and the adopted share against that of all notices. A word is a run
    of letters, combining marks and digits, compared as it is written."""
    total = clean.agg(F.count(F.lit(1)).alias("n"), F.count_if(_adopted()).alias("adopted")).first()
    terms = F.array_distinct(F.regexp_extract_all("specialMark", F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)))
    rows = clean.select(_adopted().alias("a"), contains_any("processState", [EUTHANASIA]).alias("e"), F.explode(terms).alias("term"))
    counts = rows.groupBy("term").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("a").alias("a"), F.count_if("e").alias("e"))
    share = F.lit(total["adopted"] / total["n"] if total["adopted"] else None).cast("double")
    return counts.select(
        "term", "n_rows", half_up_ratio(F.col("a"), F.col("n_rows"), factor=100).alias("adoption_rate"),
        half_up_ratio(F.col("e"), F.col("n_rows"), factor=100).alias("euthanasia_rate"),
        (F.col("a") / F.col("n_rows") / share).alias("adoption_lift"))


def note_term_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which words of the notes go with adoption or euthanasia."""
    return note_term_outcomes_of(cleaned(spark, source_dir))


def adoption_vs_expected_of(clean: DataFrame) -> DataFrame:
    """Per authority: adoptions, and those to expect if each of its animals
    were adopted as often as all animals of the same species, breed type and
    age band (indirect standardisation)."""
    cells = _labelled(clean).groupBy("orgNm", *FACTORS).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_adopted()).alias("a"))
    # One row for each authority in a stratum.
    stratum = Window.partitionBy(*FACTORS)
    expected = F.col("n") * F.sum("a").over(stratum) / F.sum("n").over(stratum)
    sums = cells.select("orgNm", "n", "a", expected.alias("x")).groupBy("orgNm").agg(
        F.sum("n").alias("total_cases"), F.sum("a").alias("adopted"), F.sum("x").alias("expected_adopted"))
    return sums.withColumn("adoption_index", F.col("adopted") / F.nullif("expected_adopted", F.lit(0.0)))


def authority_adoption_vs_expected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adoptions of each authority against those its mix of animals lets expect."""
    return adoption_vs_expected_of(cleaned(spark, source_dir))


def outcomes_by_level_of(clean: DataFrame, authorities: DataFrame) -> DataFrame:
    """Outcome rates of the country, each province and each authority, from one
    set of counts. Notices belong to the listed authority of their name, exact
    or else after white-space cleanup, and to none if neither is listed."""
    counts = {name: F.count_if(contains_any("processState", [word])).alias(name) for name, word in LEVEL_RATES.items()}
    names = clean.groupBy("orgNm").agg(F.count(F.lit(1)).alias("n"), *counts.values())
    listed = authorities.groupBy(F.col("orgNm").alias("_name")).agg(F.min_by("uprNm", "org_cd").alias("_province"))
    squeezed = listed.select(F.col("_name").alias("_name2"), F.col("_province").alias("_province2"))
    placed = names.join(listed, F.col("orgNm") == F.col("_name"), "left").join(squeezed, squeeze_spaces("orgNm") == F.col("_name2"), "left")
    exact = F.col("_name").isNotNull()
    placed = placed.select(F.when(exact, F.col("_province")).otherwise(F.col("_province2")).alias("uprNm"),
                           F.coalesce("_name", "_name2").alias("orgNm"), "n", *counts)
    sums = placed.rollup("uprNm", "orgNm").agg(F.grouping_id().alias("_level"), F.sum("n").alias("n"),
                                               *[F.sum(c).alias(c) for c in counts])
    # Without notices there is no level either.
    return sums.where("n is not null").select(
        F.when(F.col("_level") == 0, "authority").when(F.col("_level") == 1, "province").otherwise("country").alias("level"),
        "uprNm", "orgNm", F.col("n").alias("total_cases"), *[half_up_ratio(F.col(c), F.col("n"), factor=100).alias(c) for c in counts])


def outcomes_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome rates of the country, its provinces and their authorities."""
    return outcomes_by_level_of(cleaned(spark, source_dir), read_table(spark, source_dir, "authorities"))


def trait_items() -> Column:
    """The traits of a cleaned notice as texts such as ``sex=M``; unknown ones are left out."""
    plain = {"species=": F.col("upKindNm"), "sex=": F.col("sexCd"), "neuter=": F.col("neuterYn"), "breed=": mixed_flag(), "age=": age_band()}
    words = [w for _, group in TRAIT_RULES for w in group]
    return F.array_compact(F.array(*[F.concat(F.lit(prefix), c) for prefix, c in plain.items()],
                                   *[F.when(contains_any("specialMark", [w]), F.lit(f"note={w}")) for w in words]))


def adopted_trait_sets_of(clean: DataFrame, least_percent: int = LEAST_SUPPORT_PERCENT) -> DataFrame:
    """The sets of traits that at least ``least_percent`` of the adopted animals
    have in full, and how much likelier animals with them are adopted."""
    rows = materialize(clean.select(trait_items().alias("items"), _adopted().alias("adopted")), "traits")
    n, adopted = rows.agg(F.count(F.lit(1)), F.count_if("adopted")).first()
    least = -(-least_percent * adopted // 100)

    def frequent(df: DataFrame, total: int, name: str) -> DataFrame:
        # Half a row less, so that rounding never raises the limit.
        sets = FPGrowth(itemsCol="items", minSupport=max(0.0, (least - 0.5) / max(1, total))).fit(df).freqItemsets
        return sets.select(F.array_sort("items").alias("items"), F.col("freq").alias(name))

    both = frequent(rows.where("adopted"), adopted, "n_adopted").join(frequent(rows, n, "n_rows"), "items")
    confidence = F.col("n_adopted") / F.col("n_rows")
    return both.select("items", "n_adopted", "n_rows", (F.col("n_adopted") / F.lit(adopted)).alias("support"),
                       confidence.alias("confidence"), (confidence / F.lit(adopted / max(1, n))).alias("lift"))


def adopted_trait_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traits that often occur together in adopted animals."""
    return adopted_trait_sets_of(cleaned(spark, source_dir))


def factor_effects_of(clean: DataFrame) -> DataFrame:
    """What each species, breed type and age band adds to the adoption rate (in
    percentage points) and to the notice length (in days) when the other two
    are equal: the coefficients of two linear least-squares fits, against each
    factor's most frequent level."""
    counts = _labelled(clean).groupBy(*FACTORS).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(_adopted(), 100).otherwise(0)).alias("a"), F.sum("stay_days").alias("s"))
    # One row for each species, breed type and age band: the fits need no more than these sums.
    cells = counts.collect()
    n = np.array([c.n for c in cells], float)
    terms, rows = [np.ones(len(cells))], []
    for factor in FACTORS:
        sizes: dict[str | None, int] = {}
        for c in cells:
            sizes[c[factor]] = sizes.get(c[factor], 0) + c.n
        levels = sorted(sizes, key=lambda v: (-sizes[v], v is None, (v or "").encode()))
        for nth, level in enumerate(levels):
            rows.append((factor, level, sizes[level], len(terms) if nth else None))
            if nth:
                terms.append(np.array([float(c[factor] == level) for c in cells]))
    effects = np.zeros((len(terms), 2))
    if len(cells):
        means = np.array([[c.a / c.n, c.s / c.n] for c in cells])
        weight = np.sqrt(n)[:, None]
        effects = np.linalg.lstsq(np.stack(terms, axis=1) * weight, means * weight, rcond=None)[0]
    out = [(f, level, size, *(map(float, effects[at]) if at else (0.0, 0.0))) for f, level, size, at in rows]
    return clean.sparkSession.createDataFrame(
        out, "factor string, level string, n_rows bigint, adoption_effect double, stay_effect double")


def adoption_and_stay_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """How species, breed type and age each affect adoption and notice length."""
    return factor_effects_of(cleaned(spark, source_dir))
