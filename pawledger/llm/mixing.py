"""Mixing sources to target weights by weighted sampling without replacement.

Every document gets an exponential key whose rate is its quality weight
(Efraimidis and Spirakis, 2006). Within a source, documents are taken in the
order of their keys until the source's budget is spent. A budget above the
size of the source first takes whole epochs and then samples the rest.

Keys fall into buckets, and sums per bucket show in which one a source's
budget ends. Only the documents of that bucket are ordered; all others are
decided by their bucket, so no source is ever gathered or sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawledger.sources.storage import materialize

# Buckets of keys for each source.
BUCKETS = 1024
# Weight of a document of quality 0; one of quality 1 weighs 1.
LEAST_WEIGHT = 0.25
# More sources than this are joined by shuffle instead of broadcast.
BROADCAST_SOURCES = 10_000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """A plain quality score from 0 to 1: the share of letters and spaces,
    low for texts full of symbols, digits and table rules."""
    other = F.regexp_count(text, F.lit(r"[^\p{L}\s]"))
    return F.when(F.length(text) > 0, 1 - other / F.length(text)).otherwise(0.0)


def source_targets(sizes: DataFrame, total: Column, most: float) -> DataFrame:
    """Shares ``total`` between the sources of ``sizes`` (``source_key``,
    ``source_size``, ``weight``) in proportion to their weights.

    No target exceeds ``most`` times its source; what a source cannot take is
    shared again between the others. Adds ``target``. The table has one row
    for each source, which the windows here read in one task.
    """
    cap = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy(F.col("_cap") / F.col("weight"), "source_key")
    below, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("_total") - F.coalesce(F.sum("_cap").over(below), F.lit(0.0))) / F.sum("weight").over(onward)
    everything = Window.partitionBy()
    shared = sizes.withColumn("_cap", cap).withColumn("_total", total.cast("double")).withColumn("_level", level)
    # Sources that reach their cap come first in this order; the level of the
    # first other source holds for all of them.
    open_level = F.min(F.when(F.col("_level") * F.col("weight") < F.col("_cap"), F.struct(
        F.col("_cap") / F.col("weight"), F.col("source_key"), F.col("_level").alias("level")))).over(everything)["level"]
    return shared.withColumn("_open", open_level).withColumn(
        "target", F.when(F.col("_open").isNull(), F.col("_cap")).otherwise(
            F.least("_cap", F.col("_open") * F.col("weight")))).drop("_cap", "_total", "_level", "_open")


def _mix(docs: DataFrame, cycle: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
         source: str = "source", text: str = "text", id_col: str = "doc_id", quality: Column | None = None,
         seed: int = 0) -> DataFrame:
    """``_row``, the columns of ``docs``, and ``mix``, as :func:`mix_sources` describes."""
    score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(
        (letter_share(F.col(text)) if quality is None else quality).cast("double"), F.lit(0.0))))
    name = F.col(source).cast("string")
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text)), 11) + 0.5) / F.lit(float(1 << 53))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), word_count(F.col(text)).alias("size"),
        F.concat(F.when(name.isNull(), "1").otherwise("0"), F.coalesce(name, F.lit(""))).alias("source_key"),
        (-F.log(draw) / (LEAST_WEIGHT + (1 - LEAST_WEIGHT) * score)).alias("_key"))
    # Close to even for any mix of weights: at most 1 / LEAST_WEIGHT times the mean.
    rows = rows.withColumn("_bucket", F.floor((1 - F.exp(-LEAST_WEIGHT * F.col("_key"))) * BUCKETS))

    sums = materialize(rows.groupBy("source_key", "_bucket").agg(F.sum("size").alias("_words")), "mix")
    sizes = sums.groupBy("source_key").agg(F.sum("_words").alias("source_size"))
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    place = F.row_number().over(Window.orderBy("source_key")) - 1
    sizes = sizes.withColumn("weight", F.get(weights, place % len(cycle)))
    targets = source_targets(sizes, share * F.sum("source_size").over(Window.partitionBy()), most)
    targets = targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(
        F.col("target") / F.col("source_size"))).otherwise(0)).withColumn(
        "_rest", F.col("target") - F.col("epochs") * F.col("source_size"))

    # The bucket in which the rest of a source's budget ends.
    so_far = Window.partitionBy("source_key").orderBy("_bucket")
    ends = sums.withColumn("_upto", F.sum("_words").over(so_far)).join(targets, "source_key").where(
        F.col("_upto") >= F.col("_rest")).groupBy("source_key").agg(
        F.min(F.struct("_bucket", (F.col("_upto") - F.col("_words")).alias("_before"))).alias("_end"))
    plan = materialize(targets.join(ends, "source_key", "left").select(
        "source_key", "source_size", "target", "epochs", "_rest", "_end.*").withColumnRenamed("_bucket", "_last"), "mix")

    few = plan.count() <= BROADCAST_SOURCES
    edge = rows.select("source_key", "_bucket", "_key", "size").join(F.broadcast(plan) if few else plan, "source_key")
    in_order = Window.partitionBy("source_key").orderBy("_key").rangeBetween(Window.unboundedPreceding, 0)
    taken = edge.where("_bucket = _last").withColumn("_upto", F.col("_before") + F.sum("size").over(in_order)).where(
        F.col("_upto") - F.col("size") / 2 <= F.col("_rest")).groupBy("source_key").agg(F.max("_key").alias("_limit"))
    plan = materialize(plan.join(taken, "source_key", "left"), "mix")

    chosen = (F.col("_rest") > 0) & ((F.col("_bucket") < F.col("_last")) | (
        (F.col("_bucket") == F.col("_last")) & F.coalesce(F.col("_key") <= F.col("_limit"), F.lit(False))))
    return rows.join(F.broadcast(plan) if few else plan, "source_key").select("_row", F.struct(
        "size", "source_size", "target", (F.col("epochs") + chosen.cast("long")).alias("copies")).alias("mix"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with a column ``mix``, replacing any such column: ``size``, ``source_size``, ``target`` and
    ``copies``, how often the mixture holds the document.

    Sources in the order of their code points, NULL last, weigh as ``cycle``
    repeats. Together they get ``share`` times the size of all documents, and
    none more than ``most`` times its own size. Sizes are words. ``quality``
    (0 to 1, NULL as 0) defaults to :func:`letter_share`.

    A document is taken if the middle of its words lies within the budget, so
    a source misses its target by at most half a document. The keys depend on
    the seed, the id and the text alone: reruns agree, and rows equal in both
    are taken or left together. Texts without words are kept once for each
    whole epoch. An empty table stays empty.
    """
    return _mix(docs, **options).select(*[F.col(f"_row.`{c}`") for c in docs.columns if c != "mix"], "mix")


def mixture(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: every document as often as :func:`mix_sources`
    takes it, with the columns of ``docs``."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("mix.copies").cast("int")))
    return _mix(docs, **options).select("_row", copies).select("_row.*")
