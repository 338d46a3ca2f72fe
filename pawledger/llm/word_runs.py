"""Stretches of text that repeat themselves word by word, found in a grammar.

A run is a stretch of words in which every word equals the one *period* words
before it, over several periods. Texts searched together are compressed by
Re-Pair: pairs of neighbouring symbols that occur more than once are replaced
by a new symbol, until no pair repeats. Every run crosses the boundary between
the two halves of some symbol, or between two symbols that stay in the text.
Runs across the boundary of a symbol are looked for once, however often the
symbol stands in the texts, and then moved to all its places; of those that
belong to one longer run, the longest is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

LEAST_WORDS = 6
LEAST_REPEATS = 4
# Words of the texts that are compressed together; a longer text stands alone.
SLICE_WORDS = 1 << 17
SLOT_BITS = 20
_ODD = np.uint64(0x9E3779B97F4A7C15)

Run = tuple[int, int, int]  # start, stop, period

RUNS_TYPE = ArrayType(StructType([StructField(n, LongType()) for n in ("start", "length", "period")]), False)


@dataclass(frozen=True)
class Grammar:
    """Symbols from ``base`` on stand for two others each. ``first``, ``middle``
    and ``last`` are the places of one occurrence: where its halves begin, and
    its end. ``symbols`` is what remains of the text, at ``places``."""

    base: int
    left: np.ndarray
    right: np.ndarray
    first: np.ndarray
    middle: np.ndarray
    last: np.ndarray
    symbols: np.ndarray
    places: np.ndarray


def compress(words: np.ndarray) -> Grammar:
    """The Re-Pair grammar of a sequence of word numbers.

    Each round replaces many pairs at once: where repeated pairs overlap, the
    more frequent one wins, and in a stretch of one symbol every other pair.
    """
    symbols, places = words.astype(np.int64), np.arange(len(words) + 1)
    base = name = int(words.max(initial=-1)) + 1
    rules = [np.empty((5, 0), np.int64)]
    while len(symbols) > 1:
        code = symbols[:-1] * name + symbols[1:]
        # Most pairs are told to be single by the counts of their hash slots, without sorting.
        slot = ((code.view(np.uint64) * _ODD) >> np.uint64(64 - SLOT_BITS)).view(np.int64)
        at = np.flatnonzero((np.bincount(slot, minlength=1 << SLOT_BITS) > 1)[slot])
        pairs, which, counts = np.unique(code[at], return_inverse=True, return_counts=True)
        repeated = counts[which] > 1
        at, which = at[repeated], which[repeated]
        if not len(at):
            break
        # Ties between equally frequent pairs go to one of them by a scrambled number.
        rank = (counts[which] << 32) + ((which * 0x9E3779B1) & 0xFFFFFFFF)
        # Stretches of neighbouring places with the same pair ("a a a a").
        new = np.ones(len(at), bool)
        new[1:] = (at[1:] != at[:-1] + 1) | (which[1:] != which[:-1])
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(at)) - 1
        value = rank[begin]
        beside = np.append(at[end[:-1]] + 1 == at[begin[1:]], False)
        best = np.ones(len(begin), bool)
        best[:-1] &= ~beside[:-1] | (value[:-1] > value[1:])
        best[1:] &= ~beside[:-1] | (value[1:] > value[:-1])
        stretch = np.cumsum(new) - 1
        chosen = best[stretch] & ((np.arange(len(at)) - begin[stretch]) % 2 == 0)
        at, which = at[chosen], which[chosen]
        used, one, nth = np.unique(which, return_index=True, return_inverse=True)
        one = at[one]
        rules.append(np.stack([symbols[one], symbols[one + 1], places[one], places[one + 1], places[one + 2]]))
        symbols[at] = name + nth
        name += len(used)
        keep = np.ones(len(places), bool)
        keep[at + 1] = False
        symbols, places = symbols[keep[:-1]], places[keep]
    return Grammar(base, *np.concatenate(rules, axis=1), symbols, places)


def squares(words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(width, at, period)``: for widths 1, 2, 4, ..., the places whose next
    ``width`` words stand again ``period`` words later, and not sooner, with
    ``width / 2 < period <= width``. Only places whose words stand twice at
    one width are looked at for the next."""
    codes = (words.astype(np.uint64) + np.uint64(1)) * _ODD
    at, width = np.arange(len(words)), 1
    while len(at):
        order = np.argsort(codes[at], kind="stable")
        place, code = at[order], codes[at[order]]
        same = code[1:] == code[:-1]
        gap = place[1:] - place[:-1]
        found = same & (gap <= width) & (2 * gap > width)
        yield width, place[:-1][found], gap[found]
        twice = np.zeros(len(words) + 2 * width, bool)
        twice[place[1:][same]] = twice[place[:-1][same]] = True
        at = np.flatnonzero(twice[:len(words)] & twice[width:len(words) + width])
        mixed = codes[at] * _ODD + (codes[at + width] ^ (codes[at + width] >> np.uint64(29)))
        codes[at] = (mixed ^ (mixed >> np.uint64(32))) * _ODD
        width *= 2


def longest_only(runs: list[Run]) -> list[Run]:
    """``runs`` without those that lie within another of the same period."""
    kept: list[Run] = []
    for run in sorted(set(runs), key=lambda r: (r[2], r[0], -r[1])):
        if not kept or kept[-1][2] != run[2] or run[1] > kept[-1][1]:
            kept.append(run)
    return kept


def crossing_runs(words: np.ndarray, first: np.ndarray, last: np.ndarray, least_words: int, repeats: int
                  ) -> dict[int, list[Run]]:
    """Boundary place -> the runs across it. ``first`` and ``last`` give, for
    every place that is a boundary, the stretch to stay in (elsewhere 0).

    A run of period *p* holds more than *w* / 2 neighbouring places whose next
    *w* words, the power of two from *p* on, stand again *p* words later. So
    one of the places 0, 1, ... 4 times *w* / 2 words before the boundary is
    among them, which needs runs of four periods or more.
    """
    tried: list[np.ndarray] = []
    for width, at, period in squares(words):
        step = max(1, width // 2)
        for back in range(5):
            middle = at + back * step
            inside = middle < len(words)
            place, p, middle = at[inside], period[inside], middle[inside]
            ok = (place >= first[middle]) & (place + p + width <= last[middle])
            tried.append(np.stack([p[ok], place[ok], middle[ok]]))
    period, place, middle = np.concatenate([np.empty((3, 0), np.int64), *tried], axis=1)
    order = np.argsort(period, kind="stable")
    period, place, middle = period[order], place[order], middle[order]
    found: dict[int, list[Run]] = {}
    cuts = np.flatnonzero(np.diff(period)) + 1
    for p, c, b in zip(*(np.split(v, cuts) for v in (period, place, middle))):
        if not len(p):
            continue
        p, low, high = int(p[0]), int(first[b].min()), int(last[b].max())
        # The words that differ from the word one period later end the runs.
        ends = np.flatnonzero(words[low:high - p] != words[low + p:high]) + low
        nth = np.searchsorted(ends, c)
        start = np.maximum(np.concatenate([[low - 1], ends])[nth] + 1, first[b])
        stop = np.minimum(np.append(ends, high - p)[nth] + p, last[b])
        long = (start < b) & (b < stop) & (stop - start >= max(least_words, repeats * p))
        for run in set(zip(b[long].tolist(), start[long].tolist(), stop[long].tolist())):
            found.setdefault(run[0], []).append((run[1], run[2], p))
    return found


def runs_of_texts(words: np.ndarray, starts: np.ndarray, least_words: int = LEAST_WORDS, repeats: int = LEAST_REPEATS
                  ) -> list[list[Run]]:
    """The runs of each text, ordered by start and period, in words of the text.

    ``words`` holds the texts one after another, each ended by a number that
    stands nowhere else; ``starts`` the place of each text's first word, and
    the length of ``words``.
    """
    grammar = compress(words)
    first, last = np.zeros(len(words) + 1, np.int64), np.zeros(len(words) + 1, np.int64)
    text = np.searchsorted(starts, grammar.places[:-1], "right") - 1
    first[grammar.places[:-1]], last[grammar.places[:-1]] = starts[text], starts[text + 1] - 1
    first[grammar.middle], last[grammar.middle] = grammar.first, grammar.last
    across = crossing_runs(words, first, last, least_words, repeats)
    out: list[list[Run]] = [[] for _ in starts[1:]]
    if not across:
        return out
    # Runs within each symbol, counted from its start; halves are numbered before the symbols made of them.
    within: dict[int, list[Run]] = {}
    rules = (v.tolist() for v in (grammar.left, grammar.right, grammar.first, grammar.middle))
    for name, (left, right, begin, middle) in enumerate(zip(*rules), grammar.base):
        if middle in across or left in within or right in within:
            within[name] = longest_only(
                [(s - begin, e - begin, p) for s, e, p in across.pop(middle, [])] + within.get(left, [])
                + [(s + middle - begin, e + middle - begin, p) for s, e, p in within.get(right, [])])
    having = np.zeros(grammar.base + len(grammar.left), bool)
    having[list(within)] = True
    whole = [(s, e, p) for runs in across.values() for s, e, p in runs]
    for i in np.flatnonzero(having[grammar.symbols]).tolist():
        place = int(grammar.places[i])
        whole += [(s + place, e + place, p) for s, e, p in within[int(grammar.symbols[i])]]
    for s, e, p in whole:
        nth = int(np.searchsorted(starts, s, "right")) - 1
        out[nth].append((s - int(starts[nth]), e - int(starts[nth]), p))
    return [sorted(longest_only(runs), key=lambda r: (r[0], r[2])) for runs in out]


def _slices(texts: list[list[bytes]]) -> Iterator[list[list[bytes]]]:
    part: list[list[bytes]] = []
    size = 0
    for words in texts:
        if part and size + len(words) > SLICE_WORDS:
            yield part
            part, size = [], 0
        part.append(words)
        size += len(words) + 1
    if part:
        yield part


def _search(texts: list[list[bytes]], least_words: int, repeats: int) -> Iterator[tuple[list[dict], bytes]]:
    """The runs of each text, and its words without the repeats."""
    numbers: dict[bytes, int] = {}
    number = numbers.setdefault
    ids = [[number(w, len(numbers)) for w in words] for words in texts]
    ends = np.arange(len(numbers), len(numbers) + len(texts))
    starts = np.cumsum([0, *(len(words) + 1 for words in texts)])
    flat = np.empty(starts[-1], np.int64)
    for i, words in enumerate(ids):
        flat[starts[i]:starts[i + 1] - 1] = words
        flat[starts[i + 1] - 1] = ends[i]
    for words, runs in zip(texts, runs_of_texts(flat, starts, least_words, repeats)):
        if runs:
            keep = np.ones(len(words), bool)
            for start, stop, period in runs:
                keep[start + period:stop] = False
            words = [words[i] for i in np.flatnonzero(keep).tolist()]
        yield [{"start": s, "length": e - s, "period": p} for s, e, p in runs], b" ".join(words)


def periodic_runs(docs: DataFrame, text: str = "text", id_col: str = "doc_id", least_words: int = LEAST_WORDS,
                  repeats: int = LEAST_REPEATS) -> DataFrame:
    """``(doc, runs, collapsed)`` per row of ``docs``.

    ``runs`` lists the runs of the whole text as ``start`` (words before it),
    ``length`` and ``period``, ordered by start and period. A run has at least
    ``least_words`` words and ``repeats`` periods (4 or more), cannot be made
    longer, and is listed with its smallest period. ``collapsed`` is the text
    with only the first period of each run left, its words joined by spaces.

    Words end at ASCII white space; case counts. NULL and blank texts have no
    runs and collapse to an empty text. Every row is judged by itself, so rows
    that repeat an id, or have none, stay; other columns are not read.
    """
    if repeats < 4:
        raise ValueError("repeats must be 4 or more")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs_type = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
        for batch in batches:
            done = 0
            texts = ((t.as_py() or b"").split() for t in batch.column(1).cast(pa.binary()))
            for part in _slices(texts):
                found = list(_search(part, least_words, repeats))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(done, len(part)), pa.array([runs for runs, _ in found], runs_type),
                    pa.array([words for _, words in found], pa.binary()).cast(pa.string())], ["doc", "runs", "collapsed"])
                done += len(part)

    rows = docs.select(F.col(id_col).alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(run, StructType([
        rows.schema["doc"], StructField("runs", RUNS_TYPE), StructField("collapsed", StringType())]))
