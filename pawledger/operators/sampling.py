"""Random samples of notices.

Draws are a hash of each row's key and a seed mapped to [0, 1): the same
seed gives the same sample on every run and partitioning, and all copies of
a notice fall on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SPAN = float(1 << 62)


def uniform_draw(seed: int, *columns: Column | str) -> Column:
    """A pseudo-random number in [0, 1) determined by the columns and seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in columns])
    return F.pmod(h, F.lit(1 << 62)).cast("double") / F.lit(_SPAN)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: str) -> DataFrame:
    """Each distinct key kept with probability ``fraction``."""
    return df.where(uniform_draw(seed, key) < F.lit(fraction))


def exact_sample_per_group(df: DataFrame, group: str, size: Column, seed: int, key: str,
                           buckets: int = 1 << 16) -> DataFrame:
    """Exactly ``size`` (a per-group expression of ``n``, the group's row
    count) distinct rows of every group, chosen uniformly at random.

    Rows get a random draw; the draws are cut into ``buckets`` ranges and
    rows are counted per (group, range), a partial aggregation. The ranges
    wholly below each group's quota are taken as they are, and only the one
    range holding the quota's edge is ranked row by row. No task ever sorts
    a whole group, however large.
    """
    drawn = df.withColumns({"_u": uniform_draw(seed, key), "_tie": F.col(key)})
    drawn = drawn.withColumn("_b", F.floor(F.col("_u") * F.lit(buckets)).cast("int"))
    counts = drawn.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_k"))
    by_bucket = Window.partitionBy(group).orderBy("_b")
    n = F.sum("_k").over(Window.partitionBy(group))
    cum = F.sum("_k").over(by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    edges = (counts.withColumns({"n": n, "_cum": cum})
             .withColumn("_quota", size)
             .where((F.col("_cum") >= F.col("_quota")) & (F.col("_cum") - F.col("_k") < F.col("_quota")))
             .select(group, F.col("_b").alias("_edge"), (F.col("_quota") - (F.col("_cum") - F.col("_k"))).alias("_need")))
    joined = drawn.join(edges, drawn[group].eqNullSafe(edges[group])).drop(edges[group])
    below = joined.where(F.col("_b") < F.col("_edge"))
    at_edge = joined.where(F.col("_b") == F.col("_edge"))
    ranked = at_edge.withColumn("_r", F.row_number().over(
        Window.partitionBy(group, "_b").orderBy("_u", "_tie")))
    picked = below.unionByName(ranked.where(F.col("_r") <= F.col("_need")).drop("_r"))
    return picked.select(*df.columns)
