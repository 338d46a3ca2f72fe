"""The whole refresh: raw notices -> cleaned table -> six marts -> SQL tables.

Every table is written as a version named by the raw input and the query that
defines it, and becomes current, and published, only after its write has
committed. A refresh that stopped midway is finished by running it again:
versions already committed are reused, a half-written one is rewritten, and
the SQL tables end up exactly as after an uninterrupted run. Tables are
written one after another, because no step may follow a failed one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from pawledger.operators.cleaning import clean_notices
from pawledger.plans.marts import MARTS
from pawledger.sources.catalog import publish_table
from pawledger.sources.storage import current_setter, input_fingerprint, replace_table, version_name, work_dir, write_parts
from pawledger.sources.tables import read_table

CLEAN_TABLE = "notices_clean"
PUBLISHED_PREFIX = "hive_"
T = TypeVar("T")


class RefreshError(RuntimeError):
    """A refresh step failed; no later step ran."""

    def __init__(self, step: str, cause: BaseException):
        super().__init__(f"refresh stopped at step '{step}': {cause}")
        self.step = step


def _step(name: str, fn: Callable[[], T]) -> T:
    try:
        return fn()
    except Exception as exc:
        raise RefreshError(name, exc) from exc


def refresh(
    spark: SparkSession,
    raw: DataFrame,
    out_root: str,
    marts: Mapping[str, Callable[[DataFrame], DataFrame]] = MARTS,
    publish: bool = True,
) -> dict[str, str]:
    """Writes the cleaned table and each mart, publishes the marts as
    ``hive_<mart>`` SQL tables and returns table name -> written folder."""
    return {name: path for name, (path, _) in refresh_counted(spark, raw, out_root, marts, publish).items()}


def refresh_counted(
    spark: SparkSession,
    raw: DataFrame,
    out_root: str,
    marts: Mapping[str, Callable[[DataFrame], DataFrame]] = MARTS,
    publish: bool = True,
) -> dict[str, tuple[str, int]]:
    """:func:`refresh`, returning table name -> (folder, row count)."""
    return refresh_from(spark, clean_notices(raw), input_fingerprint(spark, raw), out_root, marts, publish)


def refresh_from(
    spark: SparkSession,
    clean: DataFrame,
    inputs: str,
    out_root: str,
    marts: Mapping[str, Callable[[DataFrame], DataFrame]] = MARTS,
    publish: bool = True,
) -> dict[str, tuple[str, int]]:
    """The refresh from notices that are cleaned already; ``inputs`` is a
    fingerprint of what they were made from."""
    paths = {CLEAN_TABLE: _step(CLEAN_TABLE, lambda: replace_table(clean, out_root, CLEAN_TABLE, inputs))}
    # Marts read the committed cleaned table, not its lineage.
    clean, inputs = spark.read.parquet(paths[CLEAN_TABLE]), version_name(paths[CLEAN_TABLE])
    for name, build in marts.items():
        paths[name] = _step(name, lambda: replace_table(build(clean), out_root, name, inputs))
    written = {name: (path, spark.read.parquet(path).count()) for name, path in paths.items()}
    if publish:
        for name in marts:
            _step(f"publish {name}", lambda: publish_table(spark, PUBLISHED_PREFIX + name, written[name][0]))
    return written


def refresh_runs(
    spark: SparkSession,
    clean: DataFrame,
    inputs: str,
    out_root: str,
    by: str,
    landed: Mapping[str, str],
    marts: Mapping[str, Callable[..., DataFrame]] = MARTS,
) -> None:
    """The refresh for many collection runs, one after another.

    ``clean`` holds the cleaned notices of all runs, told apart by the column
    ``by``, and ``landed`` has the raw landing of each run, in their order.
    Each table is written for all runs in one job. Then every run in turn
    replaces landing, cleaned table and marts, and publishes the marts."""
    write = lambda df, name, inputs: _step(name, lambda: write_parts(df, out_root, name, inputs, by, list(landed)))
    path, cleaned = write(clean, CLEAN_TABLE, inputs)
    clean, inputs = spark.read.schema(clean.schema).parquet(path), version_name(path)
    built = {name: build(clean, [by]) for name, build in marts.items()}
    written = {name: write(mart, name, inputs)[1] for name, mart in built.items()}
    columns = {name: mart.drop(by).schema for name, mart in built.items()}
    make_current = current_setter(spark)
    for run, landing in landed.items():
        for folder in (landing, cleaned[run], *[folders[run] for folders in written.values()]):
            make_current(folder)
        for name, folders in written.items():
            _step(f"publish {name}", lambda: publish_table(spark, PUBLISHED_PREFIX + name, folders[run], columns[name]))


def written_counts(spark: SparkSession, written: Mapping[str, str]) -> DataFrame:
    """One row per written table with its row count, read from its files."""
    rows = [(name, spark.read.parquet(path).count()) for name, path in written.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def published_shapes(spark: SparkSession, names) -> DataFrame:
    """One row per published table: rows counted by querying it by name and
    its number of columns."""
    rows = []
    for name in names:
        table = spark.table(PUBLISHED_PREFIX + name)
        rows.append((PUBLISHED_PREFIX + name, table.count(), len(table.columns)))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, n_columns int")


def refresh_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs the whole refresh over ``notice_raw`` and reports the row count
    of each written table."""
    written = refresh_counted(spark, read_table(spark, source_dir, "notice_raw"), work_dir(spark, "tables"))
    return spark.createDataFrame([(name, rows) for name, (_, rows) in written.items()],
                                 "table_name string, row_count bigint")


def resume_refresh_after_failure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finishes a refresh that stopped midway; the same call as a refresh,
    since committed versions are reused and the rest are (re)written."""
    return refresh_marts(spark, source_dir)


def publish_mart_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """(Re)publishes the six written marts and reports what SQL readers see."""
    refresh(spark, read_table(spark, source_dir, "notice_raw"), work_dir(spark, "tables"))
    return published_shapes(spark, MARTS)
