"""Access to the source tables of a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    """The Parquet path of table ``name`` in a landing folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a landing folder (a file or a folder of
    files named ``<name>.parquet``)."""
    return spark.read.parquet(table_path(source_dir, name))
