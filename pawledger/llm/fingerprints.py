"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint holds the ``k`` smallest distinct hashes of a text's shingles,
in order. Fingerprints of parts merge into that of the whole, and two of them
estimate how much their texts share and how many distinct shingles they have.
Everything here is made of Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 128
SHINGLE = 5


def add_fingerprint(df: DataFrame, text: str, out: str, size: int = SIZE, shingle: int = SHINGLE) -> DataFrame:
    """``df`` with column ``out``, the fingerprint of column ``text``.

    Shingles are runs of ``shingle`` lower-case words between white space; a
    text of fewer words is one shingle. NULL and texts without words have an
    empty fingerprint. Equal texts have equal fingerprints.
    """
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+"), lambda w: w != "")
    hashed = df.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    count = F.size("_words") - (shingle - 1)
    shifted = [F.slice("_words", i + 1, F.greatest(count, F.lit(0))).alias(f"w{i}") for i in range(shingle)]
    runs = F.transform(F.arrays_zip(*shifted), lambda z: F.xxhash64(*[z[f"w{i}"] for i in range(shingle)]))
    short = F.when(F.size("_words") > 0, F.array(F.xxhash64("_words"))).otherwise(F.array().cast("array<bigint>"))
    hashed = hashed.withColumn("_runs", F.when(count > 0, runs).otherwise(short))
    return hashed.withColumn(out, F.slice(F.sort_array(F.array_distinct("_runs")), 1, size)).drop("_words", "_runs")


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two texts' shingles taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def merge_by(df: DataFrame, keys: list[str], fingerprint: str, size: int = SIZE) -> DataFrame:
    """One merged fingerprint for each group of ``keys``. Each task first
    keeps the smallest hashes of its own rows, so a large group stays small."""
    hashes = df.select(*keys, F.explode(fingerprint).alias("_h")).distinct()
    nth = F.row_number().over(Window.partitionBy(*keys).orderBy("_h"))
    least = hashes.withColumn("_nth", nth).where(F.col("_nth") <= size)
    return least.groupBy(*keys).agg(F.sort_array(F.collect_list("_h")).alias(fingerprint))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of either text that both have (0 to
    1); two texts without shingles are alike."""
    both = merged(a, b, size)
    shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    part = (F.element_at(a, -1).cast("double") + float(1 << 63)) / float(1 << 64)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / part)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has too (0 to 1); a text
    without shingles is contained in any."""
    shared = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), ""))
