"""Bounded-memory summaries from Spark's own sketches, which aggregate
partially in each task: distinct counts (HyperLogLog), quantiles
(Greenwald-Khanna) and frequent items."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: Sequence[str], column: str, name: str, lg_registers: int = 14,
                    count_name: str = "n_rows") -> DataFrame:
    """Per group: exact row count and an estimate of the distinct non-NULL
    values of ``column``. The sketch is exact for small groups and has a
    relative standard error of about 0.8% with 2**14 registers."""
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(lg_registers)))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), F.coalesce(sketch, F.lit(0)).cast("long").alias(name))


def approx_quantiles(df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float],
                     accuracy: int = 10_000, count_name: str = "n") -> DataFrame:
    """Per group: exact row count and values of ``column`` whose rank lies
    within ``n / accuracy`` of each target ``q * n``; the answers rise with
    ``q``."""
    qs = list(quantiles.values())
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name),
                                F.percentile_approx(column, qs, accuracy).alias("_q"))
    return agg.select(*keys, count_name, *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])


def frequent_items(df: DataFrame, column: str, min_share: float, name: str = "est_count",
                   counters: int = 50_000) -> DataFrame:
    """Items of ``column`` whose estimated count reaches ``min_share`` of the
    non-NULL rows. One pass keeps at most ``counters`` items for each task;
    counts are never too low, and too high by a few rows in ``counters``."""
    most = int(1 / min_share) + 1
    top = df.agg(F.expr(f"approx_top_k(`{column}`, {2 * most}, {counters})").alias("top"), F.count(column).alias("n"))
    items = top.select("n", F.explode("top").alias("i")).where(F.col("i.item").isNotNull())
    return items.where(F.col("i.count") >= min_share * F.col("n")).select(
        F.col("i.item").alias(column), F.col("i.count").alias(name))
