"""Publishing written tables under SQL names in the session catalog."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def publish_table(spark: SparkSession, name: str, path: str, schema: T.StructType | None = None) -> None:
    """Points the SQL table ``name`` at the Parquet files in ``path``.

    Any earlier table of that name is dropped first; it is an external table,
    so dropping it leaves its files in place. The schema is taken from the
    files unless it is given. Callers publish only committed folders, so readers never see a
    partly written table.
    """
    location = path.replace("'", "\\'")
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    columns = f" ({', '.join(f'{_quote(f.name)} {f.dataType.simpleString()}' for f in schema)})" if schema else ""
    spark.sql(f"CREATE TABLE {_quote(name)}{columns} USING parquet LOCATION '{location}'")
