"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

A fingerprint has 64 bits. Bit *i* is set if it is set in more than half of
the hashes of the document's word shingles. Every value within one bit of a
fingerprint is a key of the match table. Two fingerprints at most two bits apart
always meet under the key halfway between them, and no key holds more than 65
fingerprints, so a large group of near copies never makes a large bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawledger.llm.components import connected_components
from pawledger.llm.subwords import free_name
from pawledger.sources.storage import materialize

BITS = 64
_LOW_BITS = np.uint64(0x0101010101010101)


def shingle_hashes(text: str | None, shingle: int) -> list[int]:
    """XXH64 (seed 42) of each run of ``shingle`` words, A-Z in lower case.
    Fewer words make one shingle; no words, none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return []
    if len(words) <= shingle:
        return [xxhash.xxh64_intdigest(b" ".join(words), 42)]
    return [xxhash.xxh64_intdigest(b" ".join(w), 42) for w in zip(*(words[i:] for i in range(shingle)))]


def majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The fingerprint of each run of ``lengths`` hashes, as signed 64-bit
    integers; an empty run gives zero.

    Bits are counted eight at a time, one in each byte of a 64-bit word, over
    pieces of at most 255 hashes, which cannot overflow a byte.
    """
    out = np.zeros(len(lengths), dtype=np.uint64)
    full = np.flatnonzero(lengths)
    if not len(full):
        return out.view(np.int64)
    sizes = lengths[full]
    starts = np.cumsum(sizes) - sizes
    pieces = -(-sizes // 255)
    first_piece = np.cumsum(pieces) - pieces
    nth = np.arange(pieces.sum()) - np.repeat(first_piece, pieces)
    cuts = np.repeat(starts, pieces) + 255 * nth
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & _LOW_BITS, cuts)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first_piece, axis=0)
        ones = (2 * counts > sizes[:, None]).astype(np.uint64)
        for byte in range(8):
            out[full] |= ones[:, byte] << np.uint64(8 * byte + shift)
    return out.view(np.int64)


def fingerprints(docs: DataFrame, text: str = "text", id_col: str = "doc_id", shingle: int = 3) -> DataFrame:
    """``(doc, fp)``: id and fingerprint of every row, over its whole text.
    NULL and empty texts have fingerprint zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [np.array(shingle_hashes(t.as_py(), shingle), dtype=np.uint64) for t in batch.column(1)]
            lengths = np.array([len(h) for h in hashes], dtype=np.int64)
            flat = np.concatenate([np.empty(0, np.uint64), *hashes])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(majority_bits(flat, lengths))], ["doc", "fp"])

    return docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text).alias("text")).mapInArrow(
        run, "doc long, fp long")


def near_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fp`` at most
    ``max_bits`` (0 or 2) apart. Every link is itself within ``max_bits``;
    fingerprints that meet under one key are linked to the smallest there
    instead of to each other."""
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 or 2")
    distinct = prints.select("fp").where(F.col("fp").isNotNull()).distinct()
    if max_bits == 0:
        return distinct.select(F.col("fp").alias("a"), F.col("fp").alias("b")).where(F.lit(False))
    # One key for the fingerprint itself, and one for each bit.
    flips = [0] + [1 << b for b in range(BITS)]
    flips = [f - (1 << 64) if f >> 63 else f for f in flips]
    keys = distinct.select("fp", F.explode(F.array(*[F.lit(f).cast("long") for f in flips])).alias("flip"))
    keys = keys.select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("key"))
    met = keys.select(F.col("fp").alias("b"), F.min("fp").over(Window.partitionBy("key")).alias("a"))
    return met.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
                     ).distinct()


def near_duplicate_groups(docs: DataFrame, text: str = "text", id_col: str = "doc_id", shingle: int = 3,
                          max_bits: int = 2) -> DataFrame:
    """``(doc, fp, component)`` per row of ``docs``: its group is named by the
    smallest id reachable over fingerprints at most ``max_bits`` apart.

    NULL and empty texts share fingerprint zero and are grouped like any
    other. Rows without an id keep their fingerprint, join no group and have
    a NULL component. Repeated rows are one document; other columns are not
    read.
    """
    prints = materialize(fingerprints(docs, text, id_col, shingle), "fingerprints")
    named = prints.where(F.col("doc").isNotNull())
    by_print = named.groupBy("fp").agg(F.min("doc").alias("least"))
    parts = connected_components(near_pairs(named, max_bits))
    joined = by_print.join(parts, F.col("fp") == F.col("node"), "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("part"))
    groups = joined.groupBy("part").agg(F.min("least").alias("component"))
    of_print = joined.join(groups, "part").select(F.col("fp").alias("_fp"), "component")
    return prints.join(of_print, F.col("fp") == F.col("_fp"), "left").select(
        "doc", "fp", F.when(F.col("doc").isNotNull(), F.col("component")).alias("component"))


def drop_near_duplicates(docs: DataFrame, text: str = "text", id_col: str = "doc_id", shingle: int = 3,
                         max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.
    Of several rows with that id, the one with the smallest text hash stays.
    Rows without an id cannot be grouped and all stay."""
    groups = near_duplicate_groups(docs, text, id_col, shingle, max_bits)
    per_id = materialize(groups.where("doc is not null").groupBy("doc").agg(
        F.min("component").alias("component"), F.count(F.lit(1)).alias("n")).where("component < doc or n > 1"), "drop")
    # Columns are told apart by their tables, so those of ``docs`` may have any name.
    single = docs.join(per_id, docs[id_col] == per_id["doc"], "left_anti")
    repeated = per_id.where("component = doc").select("doc")
    if repeated.isEmpty():
        return single
    nth = free_name(docs, "nth")
    order = Window.partitionBy(id_col).orderBy(F.xxhash64(text), F.col(text))
    once = docs.join(repeated, docs[id_col] == repeated["doc"], "left_semi").withColumn(
        nth, F.row_number().over(order)).where(F.col(nth) == 1).drop(nth)
    return single.unionByName(once)
