"""Notice-level jobs: deduplication, cleaning, quarantine, field validation
and classification of the raw landing table ``notice_raw``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawledger.functions.text import blank, compact_date, first_decimal
from pawledger.operators import cleaning
from pawledger.operators.classify import classify_notices as _classify
from pawledger.sources.storage import input_fingerprint, materialize, replace_table, work_dir
from pawledger.sources.tables import read_table
from pawledger.vocabulary import SOURCE_FIELDS

log = logging.getLogger(__name__)

RAW_COLUMNS = (*SOURCE_FIELDS, "load_id", "fetch_year", "page_no", "item_no", "fetched_at")


def raw_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw landing table ``notice_raw`` of a landing folder."""
    return read_table(spark, source_dir, "notice_raw")


def dedup_first_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first-arriving raw row of every notice id."""
    return cleaning.dedup_notices(raw_notices(spark, source_dir)).select(*RAW_COLUMNS)


def write_clean_notices(spark: SparkSession, source_dir: str, out_root: str | None = None) -> str:
    """Writes the cleaned table as a new version and returns its folder. A
    rerun over unchanged input reuses the finished version."""
    raw = raw_notices(spark, source_dir)
    root = out_root or work_dir(spark, "tables")
    return replace_table(cleaning.clean_notices(raw), root, "notices_clean",
                         input_fingerprint(spark, raw))


def clean_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the cleaned table and returns it as read back from storage."""
    return spark.read.parquet(write_clean_notices(spark, source_dir))


def cleaned(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned notices of a landing folder, for other jobs to read: they
    are cleaned once, and again only when the folder has changed."""
    return clean_notices(spark, source_dir)


def quarantine_invalid_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the rows that cleaning drops, with their reason, next to the
    cleaned table and returns them."""
    raw = raw_notices(spark, source_dir)
    path = replace_table(cleaning.quarantine_invalid(raw), work_dir(spark, "tables"), "notices_quarantine",
                         input_fingerprint(spark, raw))
    return spark.read.parquet(path)


def classify_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labels and outcome flags of every cleaned notice."""
    return _classify(cleaned(spark, source_dir))


def _invalid_rules() -> dict[str, object]:
    """Per source field, the predicate of a malformed non-blank value."""
    rules = {name: (lambda c: compact_date(c).isNull()) for name in ("happenDt", "noticeSdt", "noticeEdt")}
    rules["happenYear"] = lambda c: ~c.rlike(r"^[0-9]+(\.0)?\z")
    rules["age"] = lambda c: ~c.rlike(r"[0-9]")
    rules["weight"] = lambda c: first_decimal(c).isNull()
    rules["sexCd"] = lambda c: ~c.isin("M", "F", "Q")
    rules["neuterYn"] = lambda c: ~c.isin("Y", "N", "U")
    return rules


def field_quality(raw: DataFrame) -> DataFrame:
    """Missing, blank and malformed values per source field, in one pass.

    All counts come from a single aggregation over the table (partial
    counts per task), then the one wide row is unpivoted to a row per field.
    """
    rules = _invalid_rules()
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for name in SOURCE_FIELDS:
        c = F.col(name)
        aggs.append(F.count_if(c.isNull()).alias(f"{name}__null"))
        aggs.append(F.count_if(blank(c)).alias(f"{name}__blank"))
        if name in rules:
            aggs.append(F.count_if(c.isNotNull() & ~blank(c) & rules[name](c)).alias(f"{name}__invalid"))
    wide = raw.agg(*aggs)
    rows = [
        F.struct(F.lit(name).alias("column_name"),
                 F.col(f"{name}__null").alias("n_null"),
                 F.col(f"{name}__blank").alias("n_blank"),
                 (F.col(f"{name}__invalid") if name in rules else F.lit(None).cast("long")).alias("n_invalid"))
        for name in SOURCE_FIELDS
    ]
    return (wide.select("n_rows", F.explode(F.array(*rows)).alias("f"))
            .select("f.column_name", "n_rows", "f.n_null", "f.n_blank", "f.n_invalid"))


def validate_notice_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, blank and malformed values per raw notice field."""
    return field_quality(raw_notices(spark, source_dir))


def load_reconciliation(raw: DataFrame, clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per collection run and range: rows landed, and how many of them were
    repeats of other notices, set aside for their notice period, or cleaned.

    The last two are counted in the written tables, so rows that got lost on
    the way to them are missing from the sum of the parts."""
    range_of = ["load_id", "fetch_year"]
    written = clean.select("desertionNo", F.lit(1).alias("_clean"), F.lit(0).alias("_aside")).unionByName(
        quarantine.select("desertionNo", F.lit(0).alias("_clean"), F.lit(1).alias("_aside"))).groupBy(
        F.col("desertionNo").alias("_id")).agg(F.sum("_clean").alias("_clean"), F.sum("_aside").alias("_aside"))
    # Deduplication keeps one row of each id.
    kept = cleaning.dedup_notices(raw).select("desertionNo", *range_of).join(
        written, F.col("desertionNo").eqNullSafe(F.col("_id")), "left").groupBy(*range_of).agg(
        F.count(F.lit(1)).alias("_kept"), F.sum("_clean").alias("n_cleaned"), F.sum("_aside").alias("n_quarantined"))
    landed = raw.groupBy(*range_of).agg(F.count(F.lit(1)).alias("n_landed"))
    n = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("_kept", "n_cleaned", "n_quarantined")}
    return landed.join(kept, range_of, "left").select(
        *range_of, "n_landed", (F.col("n_landed") - n["_kept"]).alias("n_repeated"),
        n["n_quarantined"].alias("n_quarantined"), n["n_cleaned"].alias("n_cleaned"))


def incomplete_loads(report: DataFrame) -> DataFrame:
    """The rows of a reconciliation whose parts do not add up to the landed rows."""
    return report.where(F.col("n_landed") != F.col("n_repeated") + F.col("n_quarantined") + F.col("n_cleaned"))


def reconcile_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts for every landed row of each collection run, and warns of
    loads whose rows are not all accounted for."""
    clean, aside = clean_notices(spark, source_dir), quarantine_invalid_notices(spark, source_dir)
    report = materialize(load_reconciliation(raw_notices(spark, source_dir), clean, aside), "reconciliation")
    for r in incomplete_loads(report).orderBy("load_id", "fetch_year").limit(20).collect():
        log.warning("load %s, %s: %s of %s landed rows are unaccounted for", r.load_id, r.fetch_year,
                    r.n_landed - r.n_repeated - r.n_quarantined - r.n_cleaned, r.n_landed)
    return report
