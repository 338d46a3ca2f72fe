"""Shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash within their source and ranked. Ordering
all rows by their fractional rank, (rank - 1/2) / rows of the source, spreads
each source evenly over the whole order, which is then cut into equal shards.

Ranks are found without gathering a source in one task: hashes fall into
buckets of equal width, a small table of bucket counts gives each bucket its
first rank, and only the rows of one bucket are ordered together. The
buckets decide how the work is spread and never the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 31


def _before(partition: Sequence[str], order: str, n: str = "_n") -> Column:
    rows = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(n).over(rows), F.lit(0))


def interleaved_shards(df: DataFrame, shards: int, stratum: str = "source", keys: Sequence[str] = ("doc_id", "text"),
                       seed: int = 0, shard_col: str = "shard", slot_col: str = "slot") -> DataFrame:
    """``df`` with the shard (from 0) and slot (from 0, without gaps) of every
    row. Shard sizes differ by at most one row, and each source is spread in
    proportion over all of them.

    ``keys`` are the columns that tell rows apart. A NULL source is a source
    of its own, NULL keys are values like any other, and rows equal in all
    keys and the source take neighbouring ranks in any order. Columns of
    ``df`` named like the two results are replaced. An empty table stays empty.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    width = 8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.drop(shard_col, slot_col)
    # Names that no column of the table can clash with.
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row")
    hashed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(f"`{k}`") for k in keys]), 1)
    source = F.col(f"`{stratum}`").cast("string")
    rows = df.select(row, F.concat(F.when(source.isNull(), "0").otherwise("1"), F.coalesce(source, F.lit(""))).alias(
        "_source"), hashed.alias("_hash"))
    high = F.shiftright("_hash", 63 - HASH_BITS)
    rows = rows.withColumn("_bucket", F.shiftright(high * F.lit(width).cast("long"), HASH_BITS))

    counts = rows.groupBy("_source", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(F.col("_source").alias("_s"), F.col("_bucket").alias("_b"),
                           _before(["_source"], "_bucket").alias("_first"),
                           F.sum("_n").over(Window.partitionBy("_source")).alias("_total"))
    in_bucket = Window.partitionBy("_source", "_bucket").orderBy("_hash")
    ranked = rows.join(starts, (F.col("_source") == F.col("_s")) & (F.col("_bucket") == F.col("_b"))).select(
        "_row", "_source", "_total", (F.col("_first") + F.row_number().over(in_bucket)).alias("_rank"))
    # Twice the rank less one, over twice the total, is the fractional rank.
    ranked = ranked.withColumn("_part", F.expr(f"((2 * _rank - 1) * {width}L) div (2 * _total)"))

    parts = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row for each of the parts, whose number is fixed.
    everything = Window.partitionBy()
    offsets = parts.select(F.col("_part").alias("_p"), _before([], "_part").alias("_offset"),
                           F.sum("_n").over(everything).alias("_all"))
    in_part = Window.partitionBy("_part").orderBy((2 * F.col("_rank") - 1) / F.col("_total"), "_source", "_rank")
    placed = ranked.join(offsets, F.col("_part") == F.col("_p")).select(
        "_row", "_all", (F.col("_offset") + F.row_number().over(in_part) - 1).alias("_place"))
    shard = F.expr(f"(_place * {shards}L) div _all")
    placed = placed.withColumn("_shard", shard)
    first = F.expr(f"(_shard * _all + {shards - 1}L) div {shards}L")
    return placed.select("_row.*", F.col("_shard").cast("int").alias(shard_col),
                         (F.col("_place") - first).alias(slot_col))
