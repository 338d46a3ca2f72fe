"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger.sources.storage import materialize


def _with_least(edges: DataFrame, centre: str, leaf: str) -> DataFrame:
    """``edges`` with ``m``, the smallest leaf of each centre.

    The minimum is aggregated before the shuffle and joined back, so a centre
    with very many leaves is a skewed join, which Spark can split, and never
    one group in one task.
    """
    least = edges.groupBy(F.col(centre).alias("_c")).agg(F.min(leaf).alias("m"))
    return edges.join(least, F.col(centre) == F.col("_c")).drop("_c")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``edges``; a component is named
    by its smallest node.

    Alternates the large-star and small-star steps (Kiveris et al., 2014)
    until the edges form stars. Every round is written to the shared work
    folder, which cuts the lineage. Edges with a NULL end are ignored; an
    empty table gives an empty result.
    """
    links = edges.select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") < F.col("v"))).distinct()
    links = materialize(links, "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Large star: neighbours above the centre move to the smallest of the group.
        large = _with_least(both, "u", "v").where("v > u").select(F.least("m", "u").alias("u"), "v").distinct()
        # Small star: neighbours below the centre, and the centre, do the same.
        small = _with_least(large, "v", "u").select(F.explode(F.array(
            F.struct(F.col("m").alias("u"), F.col("u").alias("v")),
            F.struct(F.col("m").alias("u"), F.col("v").alias("v")))).alias("e")).select("e.*").where("u < v").distinct()
        links = materialize(small, "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("v").alias("node"), F.col("u").alias("component")).unionByName(
        links.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct())
