"""Raw notice CSV: landing records as files and parsing landed files.

Landed files have a header row, optional byte-order mark, LF or CRLF line
ends, and quote-as-needed fields with doubled quotes that may hold commas
and line breaks. Their headers may list the fields in any order, or lack
some. Spark's CSV reader maps columns by position under one schema, so
files are parsed here one whole file per row: Spark spreads the files over
tasks and each task parses its files with Python's ``csv`` module, matching
columns by header name.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawledger.vocabulary import SOURCE_FIELDS

BOM = "﻿"
csv.field_size_limit(1 << 30)

RECORD_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("record_no", T.IntegerType()),
     *[T.StructField(name, T.StringType()) for name in SOURCE_FIELDS],
     T.StructField("_has_happen_year", T.BooleanType())])

PROFILE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("n_rows", T.LongType()),
    T.StructField("n_columns", T.IntegerType()), T.StructField("has_happen_year", T.BooleanType()),
    T.StructField("id_leading_zero", T.LongType())])

# Options that make Spark write and read the same text back: quotes doubled
# inside quoted fields, line breaks allowed inside them, no trimming.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


class CsvFormatError(ValueError):
    """A landed file that cannot be parsed without shifting columns."""


def parse_csv_text(path: str, content: str) -> tuple[list[str], list[list[str | None]]]:
    """Header names and records of one CSV file; empty fields are None.

    Raises :class:`CsvFormatError` when a record has a different number of
    fields than the header.
    """
    if content.startswith(BOM):
        content = content[1:]
    # Lines end in LF or CRLF; a lone CR belongs to its field.
    lone = "\r" in content and next(c for c in "\ufdd0\ufdd1\ufdd2\ufdd3" if c not in content)
    if lone:
        content = re.sub("\r(?!\n)", lone, content)
    rows = csv.reader(io.StringIO(content, newline=""), strict=True)
    header = next(rows, None)
    if header is None:
        return [], []
    header = [h.strip() for h in header]
    records = []
    for row in rows:
        if not row:
            continue
        if len(row) != len(header):
            raise CsvFormatError(f"{path}: record {len(records) + 1} has {len(row)} fields, header has {len(header)}")
        if lone:
            row = [v.replace(lone, "\r") for v in row]
        records.append([v if v != "" else None for v in row])
    return header, records


def _records_of_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["file_path"], batch["content"]):
            header, records = parse_csv_text(path, content or "")
            index = {name: i for i, name in enumerate(header)}
            columns = {"file_path": [path] * len(records), "record_no": list(range(1, len(records) + 1))}
            for name in SOURCE_FIELDS:
                i = index.get(name)
                columns[name] = [r[i] for r in records] if i is not None else [None] * len(records)
            columns["_has_happen_year"] = ["happenYear" in index] * len(records)
            yield pd.DataFrame(columns, columns=RECORD_SCHEMA.fieldNames())


def _profiles_of_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["file_path"], batch["content"]):
            header, records = parse_csv_text(path, content or "")
            i = header.index("desertionNo") if "desertionNo" in header else None
            zeros = sum(1 for r in records if i is not None and r[i] is not None and r[i].startswith("0"))
            out.append((path, len(records), len(header), "happenYear" in header, zeros))
        yield pd.DataFrame(out, columns=PROFILE_SCHEMA.fieldNames())


def parse_csv_files(files: DataFrame, keep_header_flag: bool = False) -> DataFrame:
    """One row per record of each file in ``files`` (``file_path``,
    ``content``): the 25 source fields matched by header name (absent ones
    NULL), with the record's 1-based position in its file."""
    parsed = files.select("file_path", "content").mapInPandas(_records_of_files, RECORD_SCHEMA)
    return parsed if keep_header_flag else parsed.drop("_has_happen_year")


def profile_csv_files(files: DataFrame) -> DataFrame:
    """Per file: records (not lines), header names, whether ``happenYear``
    is among them, and ids with a leading zero."""
    return files.select("file_path", "content").mapInPandas(_profiles_of_files, PROFILE_SCHEMA)


def write_csv(df: DataFrame, path: str) -> None:
    """Writes ``df`` as headed UTF-8 CSV to the new folder ``path``."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Exploratory read with type inference. Inference turns ids such as
    ``000123`` into numbers (123); use the text readers for real work."""
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(path)


def read_written_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Reads CSV written by :func:`write_csv` with every column as text;
    the header must name ``columns`` (a mismatch fails instead of shifting
    values), and empty fields are NULL."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false").schema(schema).csv(path)
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in columns])
