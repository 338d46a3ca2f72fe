"""Samples, sketches and record linkage over notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawledger.functions.text import compact_date, contains_any
from pawledger.operators.components import date_islands
from pawledger.operators.sampling import bernoulli_sample, exact_sample_per_group
from pawledger.operators.sketches import approx_distinct, approx_quantiles, frequent_items
from pawledger.plans.notices import cleaned, write_clean_notices
from pawledger.sources.storage import replace_table, version_name, work_dir
from pawledger.sources.tables import read_table
from pawledger.vocabulary import ADOPTION, EUTHANASIA, NATURAL_DEATH, RETURNED

AUDIT_SEED = 20260101


def audit_sample_of(clean: DataFrame, share: float = 0.01, seed: int = AUDIT_SEED) -> DataFrame:
    """Exactly ``ceil(share * n)`` random notices of each authority's ``n``."""
    rows = clean.select("desertionNo", "orgNm", "processState", "specialMark", "stay_days")
    quota = F.ceil(F.col("n") * F.lit(share)).cast("long")
    return exact_sample_per_group(rows, "orgNm", quota, seed, "desertionNo")


def audit_sample_per_authority(spark: SparkSession, source_dir: str) -> DataFrame:
    """A one-percent review sample of cleaned notices per authority."""
    return audit_sample_of(cleaned(spark, source_dir))


def approx_distinct_notices_by_authority(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and estimated distinct notice ids per authority of the raw landing."""
    raw = read_table(spark, source_dir, "notice_raw")
    return approx_distinct(raw, ["orgNm"], "desertionNo", "approx_notices")


def approx_stay_days_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of notice length per species."""
    out = approx_quantiles(cleaned(spark, source_dir), ["upKindNm"], "stay_days",
                           {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return out.select("upKindNm", F.col("n").cast("long").alias("n"),
                      *[F.col(c).cast("int").alias(c) for c in ("p50", "p90", "p99")])


def approx_frequent_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places holding at least about 0.15% of finds, with estimated counts."""
    places = cleaned(spark, source_dir).where(F.col("happenPlace").isNotNull())
    return frequent_items(places, "happenPlace", min_share=0.0015)


SAMPLED_SHARE = 0.1


def sampled_rates_of(sample: DataFrame, fraction: float = SAMPLED_SHARE) -> DataFrame:
    """Authority outcome rates estimated from a random sample of cleaned
    notices, each with the half-width of its 95% normal interval."""
    words = {"adoption": ADOPTION, "euthanasia": EUTHANASIA, "return_owner": RETURNED,
             "natural_death": NATURAL_DEATH}
    agg = sample.groupBy("orgNm").agg(
        F.count(F.lit(1)).alias("sample_cases"),
        *[F.count_if(contains_any("processState", [w])).alias(f"_{name}") for name, w in words.items()])
    n = F.col("sample_cases")
    out = [F.col("orgNm"), n, (n / F.lit(fraction)).alias("est_total_cases")]
    for name in words:
        p = F.col(f"_{name}") / n
        out.append((F.lit(100.0) * p).alias(f"{name}_rate"))
        out.append((F.lit(100.0 * 1.96) * F.sqrt(p * (F.lit(1.0) - p) / n)).alias(f"{name}_rate_ci95"))
    return agg.select(*out)


def sampled_outcome_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Authority outcome rates from a 10% sample of notices, with 95% margins.

    The sample is a table of its own beside the cleaned table, drawn once for
    each version of it, so that estimates read a tenth of the notices."""
    path = write_clean_notices(spark, source_dir)
    rows = spark.read.parquet(path).select("desertionNo", "orgNm", "processState")
    sample = bernoulli_sample(rows, SAMPLED_SHARE, seed=7, key="desertionNo")
    return sampled_rates_of(spark.read.parquet(replace_table(
        sample, work_dir(spark, "tables"), "notices_sample", version_name(path))))


REPOST_KEYS = ("careRegNo", "upKindNm", "kindNm", "colorNm", "sexCd")


def repost_clusters_of(clean: DataFrame) -> DataFrame:
    """Cleaned notices linked to others of the same shelter, species, breed, colour and sex found at most a
    day apart, with the component's smallest id and size."""
    rows = clean.select("desertionNo", *REPOST_KEYS, compact_date("happenDt").alias("_found"))
    out = date_islands(rows, REPOST_KEYS, "_found", "desertionNo", max_gap=1, min_size=2)
    return out.select("desertionNo", "cluster_id", F.col("cluster_size").cast("long").alias("cluster_size"))


def repost_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Notices that probably show the same animal posted again: same
    shelter, species, breed, colour and sex, found at most a day apart,
    linked transitively."""
    return repost_clusters_of(cleaned(spark, source_dir))
