"""Linking repeated notices of the same animal.

Two notices are linked when their blocking keys are equal and their dates
are at most ``max_gap`` days apart. Within one key, links join exactly the
runs of dates without a larger gap, so the connected components are the
"islands" of each key's distinct dates. They are found from the distinct
(key, date) pairs, of which a key has at most one per calendar day, with no
pairwise comparison and no iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def date_islands(df: DataFrame, keys: Sequence[str], date: str, id_col: str, max_gap: int = 1,
                 min_size: int = 2) -> DataFrame:
    """Per row in a component of at least ``min_size`` rows: its id, the
    smallest id of its component and the component's size. Rows with a
    NULL key or date are linked to nothing."""
    keys = list(keys)
    usable = df.where(F.col(date).isNotNull())
    for k in keys:
        usable = usable.where(F.col(k).isNotNull())
    per_day = usable.groupBy(*keys, date).agg(F.min(id_col).alias("_min_id"), F.count(F.lit(1)).alias("_n"))
    by_date = Window.partitionBy(*keys).orderBy(date)
    gap = F.datediff(F.col(date), F.lag(date).over(by_date))
    starts = per_day.withColumn("_start", F.when(gap.isNull() | (gap > max_gap), 1).otherwise(0))
    islands = starts.withColumn("_island", F.sum("_start").over(
        by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sizes = islands.groupBy(*keys, "_island").agg(F.min("_min_id").alias("cluster_id"),
                                                  F.sum("_n").alias("cluster_size"))
    day_cluster = (islands.join(sizes, [*keys, "_island"]).where(F.col("cluster_size") >= min_size)
                   .select(*keys, date, "cluster_id", "cluster_size"))
    return usable.join(day_cluster, [*keys, date]).select(id_col, "cluster_id", "cluster_size")
