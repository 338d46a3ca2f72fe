"""Rule-based labels for notices: keyword classes and numeric bands.

Two builders cover every label: ordered keyword rules (the first class with
a matching keyword wins) and bands given by their bounds. Both compile to a
single ``CASE WHEN`` expression.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawledger.functions.text import contains_any
from pawledger.vocabulary import (
    ADOPTION, AGE_BAND_REST, AGE_BANDS, DEFAULT_TRAIT, DURATION_ZONE_REST, DURATION_ZONES, EUTHANASIA,
    MIXED_MARKER, NATURAL_DEATH, RETURNED, TRAIT_RULES, WEIGHT_BAND_REST, WEIGHT_BAND_UNKNOWN, WEIGHT_BANDS,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyword_class(text: Column | str, rules: Sequence[tuple[str, Iterable[str]]], default: str) -> Column:
    """Label of the first rule whose keywords occur in the text (literal,
    case-sensitive substrings); ``default`` when none does or text is NULL."""
    text = _col(text)
    expr = None
    for label, words in rules:
        test = contains_any(text, words)
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def upper_bands(value: Column | str, bands: Sequence[tuple[float, str]], rest: str) -> Column:
    """Label of the first band whose inclusive upper bound holds the value;
    ``rest`` for larger values and for NULL."""
    value = _col(value)
    expr = None
    for bound, label in bands:
        test = value <= F.lit(bound)
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return expr.otherwise(rest)


def lower_bands(value: Column | str, bands: Sequence[tuple[float, str]], rest: str, null_label: str) -> Column:
    """Label of the first band whose exclusive upper bound is above the value;
    ``rest`` for larger values, ``null_label`` for NULL."""
    value = _col(value)
    expr = F.when(value.isNull(), null_label)
    for bound, label in bands:
        expr = expr.when(value < F.lit(bound), label)
    return expr.otherwise(rest)


def mixed_flag(breed: Column | str = "kindNm", marker: str = MIXED_MARKER) -> Column:
    """``Mixed`` when the breed text holds the marker, else ``Purebred``
    (NULL breed too)."""
    return F.when(contains_any(breed, [marker]), "Mixed").otherwise("Purebred")


def age_band(age: Column | str = "calculated_age") -> Column:
    """``Baby(0-2)``, ``Adult(3-7)`` or ``Senior(8+)`` from ``calculated_age``; NULL is Senior."""
    return upper_bands(age, AGE_BANDS, AGE_BAND_REST)


def duration_zone(days: Column | str = "stay_days") -> Column:
    """The notice-length zone of ``stay_days`` around the ten-day legal notice period."""
    return upper_bands(days, DURATION_ZONES, DURATION_ZONE_REST)


def weight_band(weight: Column | str = "cleaned_weight") -> Column:
    """``unknown``, ``0-5kg``, ``5-10kg``, ``10-20kg`` or ``20kg+`` from ``cleaned_weight``."""
    return lower_bands(weight, WEIGHT_BANDS, WEIGHT_BAND_REST, WEIGHT_BAND_UNKNOWN)


def trait_class(text: Column | str = "specialMark") -> Column:
    """The trait class of ``specialMark`` by the ordered keyword rules."""
    return keyword_class(text, TRAIT_RULES, DEFAULT_TRAIT)


def outcome_group(state: Column | str = "processState") -> Column:
    """``Adoption`` if the state mentions adoption, else ``Euthanasia``; meant
    for rows already restricted to those two outcomes."""
    return keyword_class(state, [("Adoption", [ADOPTION])], "Euthanasia")


def classify_notices(clean: DataFrame) -> DataFrame:
    """Every cleaned notice with its labels and outcome flags."""
    state = F.col("processState")
    return clean.select(
        "desertionNo",
        mixed_flag().alias("is_mixed"),
        age_band().alias("age_group"),
        trait_class().alias("detailed_trait"),
        duration_zone().alias("legal_period_zone"),
        contains_any(state, [ADOPTION]).alias("is_adoption"),
        contains_any(state, [EUTHANASIA]).alias("is_euthanasia"),
        contains_any(state, [RETURNED]).alias("is_returned"),
        contains_any(state, [NATURAL_DEATH]).alias("is_natural_death"),
    )
