"""The six published marts over cleaned notices, and their relatives.

Each mart is one grouped aggregation of the cleaned table. DataFrame-level
functions take the cleaned rows, and those of the published marts build a mart
of its own for each value of the columns ``by``, if there are any; the ``(spark, source_dir)`` functions clean
``notice_raw`` of a landing folder first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawledger.functions.numbers import half_up_ratio, render_fixed, render_shortest
from pawledger.functions.text import contains_any
from pawledger.operators.classify import age_band, duration_zone, mixed_flag, outcome_group, trait_class
from pawledger.operators.measures import filter_to_keys, outcome_summary, top_k_groups
from pawledger.plans.notices import cleaned, write_clean_notices
from pawledger.sources.storage import replace_table, version_name, work_dir
from pawledger.vocabulary import ADOPTION, EUTHANASIA, NATURAL_DEATH, RETURNED

TOP_REGIONS = 15


def region_stats_of(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Outcomes per authority, largest first."""
    return outcome_summary(
        clean, [*by, "orgNm"],
        rates={"adoption_rate": ADOPTION, "euthanasia_rate": EUTHANASIA, "return_owner_rate": RETURNED},
        extra={
            "__n_euth": F.count_if(contains_any("processState", [EUTHANASIA])),
            "__n_natural": F.count_if(contains_any("processState", [NATURAL_DEATH])),
        },
        post={"euthanasia_to_natural_ratio": half_up_ratio(F.col("__n_euth"), F.col("__n_natural"), scale=2)},
        order=[*by, "orgNm", "total_cases", "adoption_rate", "euthanasia_rate", "return_owner_rate",
               "euthanasia_to_natural_ratio"],
    ).orderBy(*by, F.col("total_cases").desc(), F.col("orgNm").asc_nulls_last())


def top_authorities_of(clean: DataFrame, k: int = TOP_REGIONS) -> DataFrame:
    """The ``k`` authorities with the most notices, ranked (ties by name, NULL last)."""
    return top_k_groups(clean, "orgNm", k, count_name="case_count", rank_name="rank").orderBy("rank")


def region_heatmap_of(clean: DataFrame, by: Sequence[str] = (), k: int = TOP_REGIONS) -> DataFrame:
    """Monthly counts (years pooled) for the ``k`` busiest authorities.

    The month x authority counts are aggregated once; the top-k is taken from
    their totals (at most ``k`` names, broadcast to a semi-join), so the
    cleaned rows are scanned a single time.
    """
    cells = clean.groupBy(*by, "orgNm", "happenMonth").agg(F.count(F.lit(1)).alias("case_count"))
    totals = cells.groupBy(*by, "orgNm").agg(F.sum("case_count").alias("n"))
    busiest = Window.partitionBy(*by).orderBy(F.col("n").desc(), F.col("orgNm").asc_nulls_last())
    top = (totals.withColumn("rank", F.row_number().over(busiest)).where(F.col("rank") <= k)
           .where(F.col("orgNm").isNotNull()).select(*by, "orgNm"))
    return filter_to_keys(cells, top, [*by, "orgNm"])


def kind_stats_of(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Outcomes, mean weight and mean notice length per species, breed type and age band."""
    labelled = clean.select(
        *by, F.col("upKindNm").alias("upkindnm"), mixed_flag().alias("is_mixed"), age_band().alias("age_group"),
        "cleaned_weight", "stay_days", "processState")
    return outcome_summary(
        labelled, [*by, "upkindnm", "is_mixed", "age_group"],
        rates={"adoption_rate": ADOPTION, "euthanasia_rate": EUTHANASIA, "natural_death_rate": NATURAL_DEATH},
        int_means={"avg_stay_days": "stay_days"},
        float_means={"avg_weight": "cleaned_weight"},
        order=[*by, "upkindnm", "is_mixed", "age_group", "total_cases", "avg_weight", "avg_stay_days",
               "adoption_rate", "euthanasia_rate", "natural_death_rate"],
    ).orderBy(*by, "upkindnm", "is_mixed", "age_group")


def keyword_stats_of(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Outcomes and mean notice length per trait class, by mean length."""
    labelled = clean.select(*by, trait_class().alias("detailed_trait"), "stay_days", "processState")
    return outcome_summary(
        labelled, [*by, "detailed_trait"],
        rates={"adoption_rate": ADOPTION, "euthanasia_probability": EUTHANASIA},
        int_means={"avg_stay_days": "stay_days"},
        order=[*by, "detailed_trait", "total_cases", "avg_stay_days", "adoption_rate", "euthanasia_probability"],
    ).orderBy(*by, "avg_stay_days", "detailed_trait")


def timeline_stats_of(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Adoptions and euthanasias per notice length in days."""
    decided = clean.where(contains_any("processState", [ADOPTION, EUTHANASIA]))
    return (decided.groupBy(*by, "stay_days", outcome_group().alias("status_group"))
            .agg(F.count(F.lit(1)).alias("animal_count"))
            .orderBy(*by, "stay_days", "status_group"))


def legal_zone_stats_of(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Outcomes per notice-length zone around the legal notice period."""
    labelled = clean.select(*by, duration_zone().alias("legal_period_zone"), "processState")
    return outcome_summary(
        labelled, [*by, "legal_period_zone"], count_name="zone_total_cases",
        rates={"zone_adoption_rate": ADOPTION, "zone_euthanasia_rate": EUTHANASIA},
    ).orderBy(*by, "legal_period_zone")


def region_stats_text_of(region: DataFrame) -> DataFrame:
    """The regional mart with rates as fixed two-decimal text and the ratio
    in its shortest text form, as published for SQL users."""
    return region.select(
        "orgNm", "total_cases",
        *[render_fixed(F.col(c), 2).alias(c) for c in ("adoption_rate", "euthanasia_rate", "return_owner_rate")],
        render_shortest(F.col("euthanasia_to_natural_ratio"), 2).alias("euthanasia_to_natural_ratio"),
    )


# Name -> DataFrame-level function of the six published marts, in publishing order.
MARTS = {
    "region_stats": region_stats_of,
    "region_heatmap": region_heatmap_of,
    "kind_stats": kind_stats_of,
    "keyword_stats": keyword_stats_of,
    "timeline_stats": timeline_stats_of,
    "legal_zone_stats": legal_zone_stats_of,
}


def write_mart(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Writes mart ``name`` from the cleaned notices, replacing the previous
    one, and returns it as written."""
    path = write_clean_notices(spark, source_dir)
    mart = MARTS[name](spark.read.parquet(path))
    return spark.read.parquet(replace_table(mart, work_dir(spark, "tables"), name, version_name(path)))


def region_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome rates per authority over the cleaned notices of ``notice_raw``."""
    return write_mart(spark, source_dir, "region_stats")


def top_authorities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen authorities with the most cleaned notices, ranked."""
    return top_authorities_of(cleaned(spark, source_dir))


def region_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly notice counts of the fifteen busiest authorities."""
    return write_mart(spark, source_dir, "region_heatmap")


def kind_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcomes, mean weight and mean notice length per species, breed type and age band."""
    return write_mart(spark, source_dir, "kind_stats")


def keyword_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcomes and mean notice length per trait class."""
    return write_mart(spark, source_dir, "keyword_stats")


def timeline_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adoptions and euthanasias per notice length in days."""
    return write_mart(spark, source_dir, "timeline_stats")


def legal_zone_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcomes per notice-length zone over all cleaned notices."""
    return write_mart(spark, source_dir, "legal_zone_stats")


def region_stats_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The regional mart with rates and ratio rendered as text."""
    return region_stats_text_of(region_stats(spark, source_dir))
