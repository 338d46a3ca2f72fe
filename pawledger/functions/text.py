"""Parsing and matching of the free-text notice fields.

All parsers are total: text that does not parse becomes NULL instead of
failing the job, whatever the session's ANSI setting.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property): ASCII white space, no-break
# and ideographic (U+3000) spaces, line and paragraph separators.
_WHITE = r"\p{IsWhite_Space}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_of(c: Column | str) -> Column:
    """Characters 5-6 of a ``yyyyMMdd`` text, unvalidated; ``''`` when the text
    has four characters or fewer, NULL for NULL."""
    return F.substring(_col(c), 5, 2)


def first_integer(c: Column | str) -> Column:
    """The first run of ASCII digits as an INT; NULL when there is none or it
    does not fit in an INT."""
    return F.regexp_extract(_col(c), r"([0-9]+)", 1).try_cast("int")


def first_decimal(c: Column | str) -> Column:
    """The first run of ASCII digits and dots as a FLOAT (``'4,5'`` -> 4,
    ``'.5'`` -> 0.5, ``'-2.0'`` -> 2.0); NULL when it is not a number, such as
    ``'1.2.3'``."""
    return F.regexp_extract(_col(c), r"([0-9.]+)", 1).try_cast("float")


def integer_part(c: Column | str) -> Column:
    """The integer before any ``'.'`` (``'2024.0'`` -> 2024); NULL if that is
    not an integer."""
    return F.substring_index(_col(c), ".", 1).try_cast("int")


def compact_date(c: Column | str) -> Column:
    """A ``yyyyMMdd`` text of exactly eight ASCII digits forming a real date,
    as a DATE; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}\z"), F.try_to_date(c, "yyyyMMdd"))


def contains_any(c: Column | str, words: Iterable[str]) -> Column:
    """True when the text holds any of the words as a literal, case-sensitive
    substring; NULL text is not a match (the result is false)."""
    c = _col(c)
    tests = [c.contains(F.lit(w)) for w in words]
    if not tests:
        return F.lit(False)
    return F.coalesce(reduce(lambda a, b: a | b, tests), F.lit(False))


def blank(c: Column | str) -> Column:
    """True for a non-NULL text that is empty or made only of white space,
    Unicode separators such as U+3000 included."""
    return _col(c).rlike(rf"^{_WHITE}*\z")


def squeeze_spaces(c: Column | str) -> Column:
    """Trims white space at both ends and turns each inner run of white space
    into one ASCII space. Case and Unicode normal form are kept."""
    c = _col(c)
    trimmed = F.regexp_replace(c, rf"^{_WHITE}+|{_WHITE}+\z", "")
    return F.regexp_replace(trimmed, rf"{_WHITE}+", " ")
