"""Cleaning of raw notice text into typed notice rows.

These steps define the published numbers, quirks included: NULL defaults
are filled *before* parsing (a missing age becomes birth year 0, so the
animal is about 2024 years old), bad text becomes NULL, and rows without a
usable notice period are dropped. Cleaning is one projection and one
filter; only the deduplication before it shuffles.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawledger.functions.text import compact_date, first_decimal, first_integer, integer_part, month_of
from pawledger.operators.dedup import first_per_key
from pawledger.vocabulary import ARRIVAL_ORDER, NULL_DEFAULTS, SOURCE_FIELDS

DERIVED_COLUMNS = (
    "happenMonth", "birthYear", "calculated_age", "cleaned_weight", "start_date", "end_date", "stay_days",
)


def _source(df: DataFrame, name: str) -> Column:
    """A source field, NULL text when the input lacks it; a missing
    ``happenYear`` column is derived from the first four characters of
    ``happenDt``."""
    if name in df.columns:
        return F.col(name)
    if name == "happenYear":
        return F.substring(F.col("happenDt"), 1, 4)
    return F.lit(None).cast("string")


def dedup_notices(raw: DataFrame, key: str = "desertionNo", order=(*ARRIVAL_ORDER, "fetched_at")) -> DataFrame:
    """The first-arriving row of every notice id (NULL ids are one group).
    Rows tied in arrival position are re-landed copies; the earliest fetch
    is kept."""
    return first_per_key(raw, key, order)


def age_at_event(event_year: Column, birth_year: Column) -> Column:
    """``event_year - birth_year``, or 0 when either is NULL; not clamped."""
    return F.coalesce(F.try_subtract(event_year, birth_year), F.lit(0))


def cleaned_columns(df: DataFrame, defaults: Mapping[str, str] = NULL_DEFAULTS) -> dict[str, Column]:
    """The cleaned layout as expressions over the raw text columns: the 25
    source fields (NULL defaults filled, ``happenYear`` typed) followed by
    month, birth year, age, weight, notice dates and notice length."""
    src = {name: _source(df, name) for name in SOURCE_FIELDS}
    for name, value in defaults.items():
        src[name] = F.coalesce(src[name], F.lit(value))
    src["desertionNo"] = src["desertionNo"].cast("string")
    src["careRegNo"] = src["careRegNo"].cast("string")
    src["happenYear"] = integer_part(src["happenYear"])
    birth = first_integer(src["age"])
    start, end = compact_date(src["noticeSdt"]), compact_date(src["noticeEdt"])
    derived = {
        "happenMonth": month_of(src["happenDt"]),
        "birthYear": birth,
        "calculated_age": age_at_event(src["happenYear"], birth),
        "cleaned_weight": first_decimal(src["weight"]),
        "start_date": start,
        "end_date": end,
        "stay_days": F.datediff(end, start),
    }
    return {**src, **derived}


def valid_duration(stay_days: Column | str = "stay_days") -> Column:
    """Predicate of a usable notice period: a known, non-negative length."""
    c = F.col(stay_days) if isinstance(stay_days, str) else stay_days
    return c >= 0


def clean_columns(df: DataFrame, leading: tuple[str, ...] = ()) -> DataFrame:
    """Cleans every row (no deduplication, no filter), in one projection:
    ``leading`` columns, the 25 source fields, then the derived ones."""
    exprs = cleaned_columns(df)
    return df.select(*leading, *[e.alias(n) for n, e in exprs.items()])


def clean_records(df: DataFrame, leading: tuple[str, ...] = ()) -> DataFrame:
    """Cleans records as they are (no deduplication) and keeps only rows with
    a usable notice period."""
    return clean_columns(df, leading).where(valid_duration())


def clean_notices(raw: DataFrame) -> DataFrame:
    """Deduplicated, typed notice rows: the first-arriving row per id,
    cleaned, with rows lacking a usable notice period dropped."""
    return clean_records(dedup_notices(raw))


def quarantine_invalid(raw: DataFrame) -> DataFrame:
    """The deduplicated rows that :func:`clean_notices` drops, each with the
    reason: ``start_invalid``, ``end_invalid`` or ``negative_stay``."""
    rows = dedup_notices(raw).select("desertionNo", "noticeSdt", "noticeEdt")
    start, end = compact_date("noticeSdt"), compact_date("noticeEdt")
    reason = (F.when(start.isNull(), "start_invalid")
               .when(end.isNull(), "end_invalid")
               .when(F.datediff(end, start) < 0, "negative_stay"))
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
