"""Grouped measures: counts, outcome rates, rounded means, ranking.

One ``groupBy().agg()`` per summary: Spark computes partial aggregates in
each map task, so only one small row per group and task is shuffled and a
dominant key costs no more than any other. Rates and integer means are
rounded exactly from integer counts (see ``pawledger.functions.numbers``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawledger.functions.numbers import half_up_mean, half_up_ratio
from pawledger.functions.text import contains_any


def outcome_summary(
    df: DataFrame,
    keys: Sequence[str | Column],
    *,
    count_name: str = "total_cases",
    rates: Mapping[str, str] = {},
    int_means: Mapping[str, str] = {},
    float_means: Mapping[str, str] = {},
    extra: Mapping[str, Column] = {},
    post: Mapping[str, Column] = {},
    state: str = "processState",
    order: Sequence[str] = (),
) -> DataFrame:
    """Rows per group with outcome rates and means: one aggregation and one
    projection.

    ``rates`` maps an output name to a word: 100 x (rows whose ``state``
    contains the word) / (all rows), half up to 2 places. ``int_means`` maps
    an output name to an integer column: its mean, half up to 1 place.
    ``float_means`` maps a name to a fractional column: ``round(avg, 2)``.
    ``extra`` adds aggregate columns as given; ``post`` adds expressions
    over the aggregated columns. Output columns are keys, count, rates,
    means, extra and post in that order, unless ``order`` names them.
    """
    st = F.col(state)
    aggs = [F.count(F.lit(1)).alias(count_name)]
    for name, word in rates.items():
        aggs.append(F.count_if(contains_any(st, [word])).alias(f"__n_{name}"))
    for name, column in int_means.items():
        aggs.append(F.sum(F.col(column).cast("long")).alias(f"__s_{name}"))
        aggs.append(F.count(F.col(column)).alias(f"__c_{name}"))
    for name, column in float_means.items():
        aggs.append(F.round(F.avg(column), 2).alias(name))
    for name, column in extra.items():
        aggs.append(column.alias(name))
    grouped = df.groupBy(*keys).agg(*aggs)

    n = F.col(count_name)
    out: dict[str, Column] = {}
    for k in keys:
        if isinstance(k, str):
            out[k] = F.col(k)
    out[count_name] = n
    for name in rates:
        out[name] = half_up_ratio(F.col(f"__n_{name}"), n, scale=2, factor=100)
    for name in int_means:
        out[name] = half_up_mean(F.col(f"__s_{name}"), F.col(f"__c_{name}"), scale=1)
    for name in float_means:
        out[name] = F.col(name)
    for name in extra:
        out[name] = F.col(name)
    out.update(post)
    names = list(order) if order else list(out)
    return grouped.select(*[out[name].alias(name) for name in names])


def top_k_groups(df: DataFrame, key: str, k: int, count_name: str = "case_count",
                 rank_name: str = "rank", nulls_last: bool = True) -> DataFrame:
    """The ``k`` largest groups of ``key`` by row count, with a 1-based rank:
    count descending, ties by key ascending (NULL last by default).

    The count is a partial aggregation; the top-k is a bounded per-task heap
    (``TakeOrderedAndProject``), so at most ``k`` rows reach the final task.
    """
    key_order = F.col(key).asc_nulls_last() if nulls_last else F.col(key).asc_nulls_first()
    ordering = [F.col(count_name).desc(), key_order]
    top = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name)).orderBy(*ordering).limit(k)
    # The window runs over at most k rows.
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*ordering)))


def filter_to_keys(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is among ``keys`` (NULL never matches).

    Callers pass a key set of bounded size (such as a top-k), which is
    broadcast to a left-semi join instead of shuffling ``df``.
    """
    return df.join(F.broadcast(keys), on=on, how="left_semi")


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Concatenates batches by column name; a column missing from a batch
    is NULL in its rows."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def profile_shape(df: DataFrame) -> DataFrame:
    """One row: the table's row count and its number of columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_columns", F.lit(len(df.columns)))
