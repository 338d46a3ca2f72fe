"""Benchmark passages in documents, found by q-gram filtering and alignment.

A passage with few edits still shares many character q-grams with the original,
at nearly the same offset from each other. Shared q-grams are counted in
overlapping bands of diagonals (position in the document minus position in the
passage). By the q-gram lemma a passage of length *n* with at most *e* edits
leaves *n - q + 1 - q e* shared q-grams in one band; only bands with that many
are aligned, within the band, to find the true number of edits.

The benchmark goes to the tasks in blocks of bounded size, and each block is
held against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 12
EDIT_SHARE = 0.05
# Most benchmark bytes that one pass over the documents looks for.
BLOCK_BYTES = 4 << 20
# Document bytes searched at once.
SLICE_BYTES = 1 << 20
# Bytes, besides the longest passage, and shared q-grams that are counted at once. A text of
# one character shares each of its q-grams with every place of a like passage.
WINDOW_BYTES = 1 << 17
HITS_AT_ONCE = 1 << 20
FILTER_BITS = 24

MATCH_SCHEMA = "doc long, item long, start long, stop long, edits int"

_PLAIN = np.array([b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256)], np.uint8)


def plain(text: str | None) -> np.ndarray:
    """UTF-8 bytes with A-Z in lower case and plain spaces for white space."""
    return _PLAIN[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]


def qgram_codes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q bytes from each position on."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    once, twice, four_times = (np.uint64(pow(0x9E3779B97F4A7C15, i, 1 << 64)) for i in (1, 2, 4))
    codes = data.astype(np.uint64)
    codes = codes[:-1] * once + codes[1:]
    codes = codes[:-2] * twice + codes[2:]
    codes = (codes[:n] * four_times + codes[4:4 + n]) * four_times + codes[8:8 + n]
    return codes ^ (codes >> np.uint64(31))


def budget(length: int, edit_share: float) -> int:
    """Edits allowed in a passage; never so many that no shared q-gram is sure."""
    return max(0, min(int(edit_share * length), (length - Q) // Q))


class Passages:
    """The q-grams of a block of benchmark passages, ready to be searched."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        self.ids = [i for i, _ in items]
        self.texts = [plain(t) for _, t in items]
        self.lengths = np.array([len(t) for t in self.texts], np.int64)
        self.edits = np.array([budget(n, edit_share) for n in self.lengths], np.int64)
        self.least = self.lengths - Q + 1 - Q * self.edits
        grams = [qgram_codes(t) for t in self.texts]
        codes = np.concatenate([np.empty(0, np.uint64), *grams])
        order = np.argsort(codes, kind="stable")
        self.codes = codes[order]
        self.item = np.repeat(np.arange(len(items)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.empty(0, np.int64), *(np.arange(len(g)) for g in grams)])[order]
        self.known = np.zeros(1 << FILTER_BITS, bool)
        self.known[self._slot(codes)] = True

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return (codes >> np.uint64(8)) & np.uint64((1 << FILTER_BITS) - 1)

    def regions(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages and lowest diagonals of the bands with enough shared q-grams."""
        codes = qgram_codes(data)
        at = np.flatnonzero(self.known[self._slot(codes)])
        low, high = np.searchsorted(self.codes, codes[at]), np.searchsorted(self.codes, codes[at], "right")
        longest = int(self.lengths.max(initial=1))
        # Diagonals, and so bands, are never below -longest.
        bands = len(data) + longest + 2
        found = [np.empty(0, np.int64)]
        upto = np.cumsum(high - low)
        cuts = np.searchsorted(upto, np.arange(HITS_AT_ONCE, upto[-1] if len(upto) else 0, HITS_AT_ONCE))
        for part in np.split(np.arange(len(at)), cuts):
            n = high[part] - low[part]
            hit = np.repeat(low[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
            item, place = self.item[hit], self.place[hit]
            diagonal = np.repeat(at[part], n) - place
            # Bands are twice as wide as their step, so that every stretch of
            # `edits` neighbouring diagonals lies within one of them.
            band = diagonal // (self.edits[item] + 1)
            # A q-gram of the passage counts once in a band, however often the document has it.
            found.append(np.unique(np.concatenate([(item * bands + b + longest + 1) * longest + place for b in (band, band - 1)])))
        keys = np.unique(np.concatenate(found))
        groups, count = np.unique(keys // longest, return_counts=True)
        item, band = groups // bands, groups % bands - longest - 1
        enough = count >= self.least[item]
        return item[enough], band[enough] * (self.edits[item[enough]] + 1)

    def align(self, data: np.ndarray, item: int, low: int) -> tuple[int, int, int] | None:
        """Start, stop and edits of the best alignment of a passage within the
        band from diagonal ``low`` on, or None beyond the edit budget."""
        text, edits = self.texts[item], int(self.edits[item])
        for first in range(max(0, low), low + 2 * (edits + 1)):
            if np.array_equal(data[first:first + len(text)], text):
                return first, first + len(text), 0
        # Each letter that the stretch has too few of costs an edit.
        near = data[max(0, low - edits):max(0, low + len(text) + 3 * edits + 2)]
        if np.maximum(np.bincount(text, minlength=256) - np.bincount(near, minlength=256), 0).sum() > edits:
            return None
        width = 2 * (edits + 1) + 2 * edits
        low -= edits
        # Cell j of row i stands for document position low + i + j.
        slots = np.arange(width + 1)
        cost = np.where((low + slots >= 0) & (low + slots <= len(data)), 0, len(text) + 1)
        start = low + slots
        for i, letter in enumerate(text):
            at = low + i + slots
            inside = (at >= 0) & (at < len(data))
            same = inside & (data[np.clip(at, 0, max(0, len(data) - 1))] == letter)
            # Compare the letter, or leave it out of the document.
            step = np.where(inside, cost + ~same, len(text) + 1)
            skip = np.concatenate([cost[1:] + 1, [len(text) + 1]])
            start = np.where(skip < step, np.concatenate([start[1:], [0]]), start)
            step = np.minimum(step, skip)
            # Letters that only the document has: the cheapest cell to the left, plus the distance.
            shifted = step - slots
            best = np.minimum.accumulate(shifted)
            source = np.maximum.accumulate(np.where(shifted == best, slots, 0))
            cost, start = best + slots, start[source]
        end = int(np.argmin(cost))
        if cost[end] > edits:
            return None
        return int(start[end]), low + len(text) + end, int(cost[end])

    def windowed_regions(self, data: np.ndarray) -> Iterator[tuple[int, int]]:
        """The regions of ``data``, searched in windows that overlap by more
        than a passage, so that each passage lies whole in one of them."""
        overlap = int((self.lengths + 2 * self.edits).max(initial=0)) + Q
        for first in range(0, max(1, len(data) - overlap), WINDOW_BYTES):
            item, low = self.regions(data[first:first + WINDOW_BYTES + overlap])
            yield from zip(item.tolist(), (low + first).tolist())

    def search(self, documents: list[np.ndarray]) -> Iterator[tuple[int, int, int, int, int]]:
        """``(document, item, start, stop, edits)`` of every passage in the documents, each place once."""
        # The documents are filtered together, with a byte between that no passage has.
        gap = np.full(1, 255, np.uint8)
        starts = np.cumsum([0, *(len(d) + 1 for d in documents)])
        found: dict[tuple[int, int, int], tuple[int, int]] = {}
        for item, low in self.windowed_regions(np.concatenate([x for d in documents for x in (d, gap)])):
            length, edits = int(self.lengths[item]), int(self.edits[item])
            first, last = int(low) - edits, int(low) + length + 3 * edits + 2
            # A band can reach into neighbouring documents; each is aligned by itself.
            for nth in range(max(0, int(np.searchsorted(starts, first, "right")) - 1), len(documents)):
                start = int(starts[nth])
                if start >= last:
                    break
                if min(last, start + len(documents[nth])) - max(first, start) < length - edits:
                    continue
                aligned = self.align(documents[nth], int(item), int(low) - start)
                if aligned:
                    key = (nth, int(item), aligned[1])
                    if key not in found or aligned[2] < found[key][1]:
                        found[key] = (aligned[0], aligned[2])
        ends: dict[tuple[int, int], int] = {}
        for (nth, item, stop), (start, edits) in sorted(found.items()):
            if start >= ends.get((nth, item), -1):
                ends[nth, item] = stop
                yield nth, item, start, stop, edits


def _blocks(benchmark: DataFrame, text: str, id_col: str) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in blocks of about BLOCK_BYTES."""
    items = benchmark.where(F.col(id_col).isNotNull() & (F.octet_length(text) >= Q)).select(
        F.col(id_col).cast("long").alias("id"), F.col(text).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // BLOCK_BYTES)
    for part in range(parts):
        yield [(r.id, r.text) for r in items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()]


def _offsets(text: str, starts: list[int]) -> list[int]:
    """Code points before each byte offset of ``text``."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    points = np.cumsum((data & 0xC0) != 0x80)
    return [int(points[s - 1]) if s else 0 for s in starts]


def _matches(docs: DataFrame, items: list[tuple[int, str]], edit_share: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(shared.value, edit_share)
        for batch in batches:
            rows, texts, first = [], batch.column(1), 0
            while first < batch.num_rows:
                pieces, size = [], 0
                last = first
                while last < batch.num_rows and (last == first or size < SLICE_BYTES):
                    pieces.append(plain(texts[last].as_py()))
                    size += len(pieces[-1]) + 1
                    last += 1
                for nth, item, start, stop, edits in passages.search(pieces):
                    row = first + nth
                    rows.append((batch.column(0)[row].as_py(), passages.ids[item],
                                 *_offsets(texts[row].as_py(), [start, stop]), edits))
                first = last
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.int32()])],
                ["doc", "item", "start", "stop", "edits"])

    return docs.mapInArrow(run, MATCH_SCHEMA)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", id_col: str = "doc_id",
                      item_id: str = "item_id", item_text: str = "text", edit_share: float = EDIT_SHARE) -> DataFrame:
    """``(doc, item, start, stop, edits)`` for every place where a document
    holds a whole benchmark passage with at most ``edit_share`` of its bytes
    edited. Offsets count code points; case and kind of white space are ignored.

    NULL and empty texts hold nothing. Rows without an id are searched too and
    reported with a NULL ``doc``. Passages without an id, and those shorter
    than Q bytes, are too short to tell anything and are not searched for. An
    empty benchmark or table gives no matches.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text).alias("text"))
    found = [_matches(rows, items, edit_share) for items in _blocks(benchmark, item_text, item_id) if items]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], MATCH_SCHEMA)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", id_col: str = "doc_id",
                      **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage. Rows
    without an id cannot be named by a match and stay."""
    matched = benchmark_matches(docs, benchmark, text, id_col, **options).select("doc").distinct()
    return docs.join(matched, docs[id_col] == matched["doc"], "left_anti")
