"""Exact order statistics and interval coverage over small integer domains.

Notice lengths and calendar days take few distinct values compared with the
number of rows, so exact answers come from counts per value (a partial
aggregation) and windows over the distinct values of a group, which stay
small however many rows a group holds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float],
                      count_name: str = "n", max_name: str | None = None) -> DataFrame:
    """Per group: the row count and, for each ``name: q``, the value at
    1-based position ``ceil(q * n)`` of the group's non-NULL values sorted
    ascending (the nearest-rank percentile)."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_k"))
    w = Window.partitionBy(*keys).orderBy(value)
    cum = counts.withColumns({
        "_cum": F.sum("_k").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_n": F.sum("_k").over(Window.partitionBy(*keys)),
    })
    aggs = [F.first("_n").alias(count_name)]
    for name, q in quantiles.items():
        target = F.ceil(F.col("_n") * F.lit(q))
        aggs.append(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias(name))
    if max_name:
        aggs.append(F.max(value).alias(max_name))
    return cum.groupBy(*keys).agg(*aggs)


def daily_coverage(df: DataFrame, key: str, start: str, end: str, count_name: str = "n_open") -> DataFrame:
    """Per key and day: how many rows have ``start <= day <= end``.

    Each row adds +1 on its start day and -1 on the day after its end; the
    per-(key, day) sums are a partial aggregation, and a running sum over a
    key's change days gives constant-count segments, which are expanded to
    days only where the count is positive. Rows are never expanded one by
    one, so long intervals cost no more than the days they cover.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(start).isNotNull() & F.col(end).isNotNull()
                    & (F.col(end) >= F.col(start)))
    deltas = (rows.select(key, F.col(start).alias("day"), F.lit(1).alias("d"))
              .unionByName(rows.select(key, F.date_add(F.col(end), 1).alias("day"), F.lit(-1).alias("d")))
              .groupBy(key, "day").agg(F.sum("d").alias("d")))
    w = Window.partitionBy(key).orderBy("day")
    segments = deltas.select(
        key, "day",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(count_name),
        F.lead("day").over(w).alias("_next"))
    open_segments = segments.where((F.col(count_name) > 0) & F.col("_next").isNotNull())
    days = F.explode(F.sequence(F.col("day"), F.date_sub(F.col("_next"), 1)))
    return open_segments.select(key, days.alias("day"), F.col(count_name).cast("long").alias(count_name))
