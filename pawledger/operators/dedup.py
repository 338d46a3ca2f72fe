"""Keeping one row per key.

Batch jobs rank rows per key with ``row_number()`` filtered to the first
row. Spark plans that filter as a group limit that also runs in every map
task before the shuffle (``WindowGroupLimit``), so a key holding a large
share of the rows (the NULL id, a busy authority) sends at most one row per
map task, not all its rows, to the task that ranks it. The window needs
only the key and the ordering columns, so a query that uses a few columns
of the surviving rows reads only those columns from storage.

Callers order by enough columns that rows still tied are interchangeable
(for raw notices: arrival position, then fetch time; tied rows are
re-landed copies).

Streaming jobs cannot rank; they use the aggregate forms (``min``/``max``
of the row as a struct led by the ordering), which keep one row per key in
the state store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW = "_row"


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _pick(df: DataFrame, key: str | Sequence[str], order: Sequence[str], largest: bool) -> DataFrame:
    by = [F.col(c).desc_nulls_last() if largest else F.col(c).asc_nulls_first() for c in order]
    w = Window.partitionBy(*_keys(key)).orderBy(*by)
    cols = df.columns
    return df.select(*cols, F.row_number().over(w).alias("_rn")).where(F.col("_rn") == 1).select(*cols)


def first_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct key (NULL is one group): the row that is smallest
    in ``order`` (NULL lowest). Values and columns are unchanged."""
    return _pick(df, key, order, largest=False)


def last_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct key (NULL is one group): the row that is largest
    in ``order`` (NULL lowest)."""
    return _pick(df, key, order, largest=True)


def _pick_agg(df: DataFrame, key: str | Sequence[str], order: Sequence[str], fn) -> DataFrame:
    keys = _keys(key)
    cols = df.columns
    rest = [c for c in cols if c not in order]
    picked = df.groupBy(*keys).agg(fn(F.struct(*order, *rest)).alias(_ROW))
    return picked.select(*[F.col(f"{_ROW}.{c}").alias(c) for c in cols])


def first_per_key_agg(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """:func:`first_per_key` as an aggregation, for streaming state."""
    return _pick_agg(df, key, order, F.min)


def last_per_key_agg(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """:func:`last_per_key` as an aggregation, for streaming state."""
    return _pick_agg(df, key, order, F.max)
