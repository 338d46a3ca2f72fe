"""Repeated lines and paragraphs: the earliest occurrence stays, the rest go.

Texts are cut into units: lines, and the sentences in them, so that a passage
pasted into the middle of a line is still found. A unit is known by the digest
of its normalised words. Digests are grouped over all documents, and of each
the occurrence in the lowest-ranked document, at the first place in it, is the
one to keep. A whole line that an earlier line equals is removed, unless it
has so few words that lines agree by chance. Inside lines, neighbouring repeated
units make a passage; only passages of enough words are removed, so everyday
short sentences stay where they are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawledger.sources.storage import materialize

# A unit ends after a line break or after the white space behind . ! or ?
UNIT = re.compile(r"[^\n.!?]*(?:[.!?]++(?!\s)[^\n.!?]*)*(?:[.!?]+[^\S\n]*\n?|\n|$)")
LEAST_WORDS = 25
# Unrelated texts often share lines of one or two words.
LEAST_LINE_WORDS = 3

# `line` is the place of the line's first unit. `parts` is the number of units
# of a whole line, and 0 for a unit that is only a part of its line.
UNITS_SCHEMA = "doc long, place long, line long, parts int, words int, start int, stop int, high long, low long"


def units(text: str) -> Iterator[tuple[int, int, int, bytes]]:
    """``(start, stop, words, digest)`` of every unit that has words; offsets
    count code points. Case and white space do not change the digest."""
    for found in UNIT.finditer(text):
        words = found.group().lower().split()
        if words:
            yield found.start(), found.end(), len(words), hashlib.blake2b(
                " ".join(words).encode("utf-8", "surrogatepass"), digest_size=16).digest()


def _digest_rows(text: str) -> Iterator[tuple]:
    """The columns from ``place`` on of UNITS_SCHEMA, for every unit and for
    every line of several units."""
    line: list[tuple[int, int, int, bytes]] = []
    first = 0
    for unit in units(text):
        line.append(unit)
        if text[unit[1] - 1] == "\n" or unit[1] == len(text):
            yield from _line_rows(line, first)
            first += len(line)
            line = []
    yield from _line_rows(line, first)


def _line_rows(line: list[tuple[int, int, int, bytes]], first: int) -> Iterator[tuple]:
    def row(place, parts, start, stop, words, digest):
        return (place, first, parts, words, start, stop, int.from_bytes(digest[:8], "little", signed=True),
                int.from_bytes(digest[8:], "little", signed=True))

    for place, unit in enumerate(line, first):
        yield row(place, int(len(line) == 1), *unit)
    if len(line) > 1:
        # The words decide where units end, so equal lines have equal units.
        yield row(first, len(line), line[0][0], line[-1][1], sum(unit[2] for unit in line),
                  hashlib.blake2b(b"".join(unit[3] for unit in line), digest_size=16).digest())


def _unit_table(docs: DataFrame, text: str, id_col: str) -> DataFrame:
    names, kinds = zip(*(c.split() for c in UNITS_SCHEMA.split(", ")))
    kinds = [{"long": pa.int64(), "int": pa.int32()}[k] for k in kinds]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                columns: list[list] = [[] for _ in names]
                for doc, value in zip(part.column(0).to_pylist(), part.column(1)):
                    for row in _digest_rows(value.as_py() or ""):
                        for column, v in zip(columns, (doc, *row)):
                            column.append(v)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], list(names))

    named = docs.where(F.col(id_col).isNotNull())
    return named.select(F.col(id_col).cast("long").alias("doc"), F.col(text).alias("text")).mapInArrow(
        run, UNITS_SCHEMA)


def repeated_passages(docs: DataFrame, text: str = "text", id_col: str = "doc_id",
                      least_words: int = LEAST_WORDS, least_line_words: int = LEAST_LINE_WORDS) -> DataFrame:
    """The passages to remove: ``doc``, ``start`` and ``stop`` (code points of
    the original text), ``words``, and ``kept_in``, the document that keeps
    the passage's first line or unit.

    These are the whole lines of ``least_line_words`` or more that an earlier
    line equals, and runs of repeated units of ``least_words`` or more;
    neighbouring ones are one passage.

    Documents rank by id. NULL, empty and blank texts have no units. Rows
    without an id cannot be ranked and are left alone; rows that repeat an id
    count as one document. An empty table has no passages.
    """
    # Both tables are written: texts are cut and hashed once, and Spark can split the rows of
    # a very common line between tasks only where a join reads its inputs as they are.
    table = materialize(_unit_table(docs, text, id_col), "units")
    at = F.struct("doc", "place")
    first = materialize(table.groupBy("high", "low").agg(
        F.min(at).alias("kept"), F.min(F.when(F.col("parts") > 0, at)).alias("kept_line"),
        F.count(F.lit(1)).alias("n")).where("n > 1").select(
        F.col("high").alias("_high"), F.col("low").alias("_low"), "kept", "kept_line"), "digests")
    line_again = (F.col("parts") > 0) & (F.col("words") >= least_line_words) & (at != F.col("kept_line"))
    again = table.join(first, (F.col("high") == F.col("_high")) & (F.col("low") == F.col("_low"))).where(
        at != F.col("kept")).select("doc", "place", "line", "parts", "words", "start", "stop",
                                    F.col("kept.doc").alias("kept_in"),
                                    F.when(line_again, F.col("kept_line.doc")).alias("line_kept_in"))
    in_doc = Window.partitionBy("doc").orderBy("place")
    # Neighbouring places share the difference between place and dense rank.
    run = F.col("place") - F.dense_rank().over(in_doc)
    # All units of a repeated line are repeated too; they learn of it from the line's own row.
    repeated = again.withColumn("_run", run).withColumn("line_kept_in", F.max("line_kept_in").over(
        Window.partitionBy("doc", "line"))).where("parts <= 1").dropDuplicates(["doc", "place"])
    removed = repeated.withColumn("_run_words", F.sum("words").over(Window.partitionBy("doc", "_run"))).where(
        (F.col("_run_words") >= least_words) | F.col("line_kept_in").isNotNull())
    return removed.withColumn("_run", run).groupBy("doc", "_run").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"), F.sum("words").alias("words"),
        F.min_by(F.coalesce("line_kept_in", "kept_in"), "place").alias("kept_in")).drop("_run")


def remove_passages(docs: DataFrame, passages: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the given passages, and with ``removed``, the spans
    cut from the original text (empty where nothing was)."""
    spans = passages.groupBy(F.col("doc").alias("_doc")).agg(F.sort_array(F.collect_list(
        F.struct("start", "stop"))).alias("_cut"))
    cut = docs.drop("removed").join(spans, F.col(id_col) == F.col("_doc"), "left").drop("_doc")
    cut = cut.withColumn("removed", F.coalesce("_cut", F.array().cast("array<struct<start:int,stop:int>>"))).drop("_cut")
    # The text between the end of each span and the start of the next.
    kept = F.aggregate("removed", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), lambda done, span: F.struct(
        F.concat(done["text"], F.substring(F.col(text), done["at"] + 1, span["start"] - done["at"])).alias("text"),
        span["stop"].alias("at")), lambda done: F.concat(done["text"], F.substring(
            F.col(text), done["at"] + 1, F.length(text))))
    return cut.withColumn(text, F.when(F.size("removed") > 0, kept).otherwise(F.col(text)))
