"""An adaptive context-mixing range coder for token ids below 65,536.

Ids are coded in blocks that share nothing but a model of all ids, which is
stored once beside them. It holds the id that mostly follows two ids (order 2)
and one id (order 1), with its share, and how often each id occurs (order 0).
The surer of the two followers is the candidate for the next id. How far each
order and the block's overall hit rate are to be trusted is learned in each
block; their mixture is the probability with which "it is the candidate" is
coded. Any other id is coded by which of sixteen groups of ids it is in, where
each block adapts the frequencies, and which id of the group it is.

numpy steps through many blocks at once, one id of each at a time. Only
integer operations and single float additions, products and quotients decide
probabilities, so every machine decodes the same ids.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 1024
#: Blocks coded side by side.
LANES = 4096

_IDS = 1 << 16
_GROUPS = 16
# Parts of the range for the candidate and the groups, and parts of a group.
_BITS, _GROUP_BITS = 15, 14
_TOTAL, _GROUP_TOTAL = 1 << _BITS, 1 << _GROUP_BITS
_RATE = 5
_LOW = np.uint64((1 << 32) - 1)
_WORD = np.uint64(16)
# Sixteen 16-bit numbers kept as one item, which numpy moves much faster.
_ROW = np.dtype("V32")
# Where each of 16 frequencies begins after symbol s alone was ever seen.
_SEEN = np.array([[i if i <= s else _TOTAL - 16 + i for i in range(16)] for s in range(16)], np.int16).view(_ROW).ravel()


def _quotient(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a // b`` for whole numbers of up to 49 bits with quotients of up to 30
    and divisors of up to 19 bits, which floats divide exactly enough to cut
    off the rest, and much faster."""
    return (a.astype(np.float64) / b).astype(np.int64)


def _numbers(rows: np.ndarray) -> np.ndarray:
    return rows.view(np.int16).reshape(-1, 16)


class _Encoder:
    """Writes 16-bit words; carries are settled when a set of blocks ends."""

    def __init__(self, lanes: int):
        self.low, self.range = np.zeros(lanes, np.uint64), np.full(lanes, 1 << 48, np.uint64)
        self.lanes: list[np.ndarray] = []
        self.words: list[np.ndarray] = []

    def code(self, n: int, start: np.ndarray, size: np.ndarray) -> None:
        """Narrows the range of the first ``n`` blocks."""
        low, width = self.low[:n], self.range[:n]
        width >>= np.uint64(_BITS + _GROUP_BITS)
        low += width * start.view(np.uint64)
        width *= size.view(np.uint64)
        short = np.flatnonzero(width <= _LOW)
        while len(short):
            self.lanes.append(short.astype(np.uint16))
            out, wider = low.take(short), width.take(short) << _WORD
            self.words.append((out >> np.uint64(32)).astype(np.uint32))
            low[short], width[short] = (out & _LOW) << _WORD, wider
            short = short[wider <= _LOW]

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """All words, block after block, and how many each block has."""
        everyone = np.arange(len(self.low), dtype=np.uint16)
        for shift in (32, 16, 0):
            self.lanes.append(everyone)
            self.words.append(((self.low >> np.uint64(shift)) & np.uint64((1 << 32) - 1 if shift == 32 else 0xFFFF)).astype(np.uint32))
        lanes, words = np.concatenate(self.lanes), np.concatenate(self.words)
        words = words[np.argsort(lanes, kind="stable")]
        while (over := words >> 16).any():
            words &= 0xFFFF
            words[:-1] += over[1:]
        return words.astype("<u2"), np.bincount(lanes, minlength=len(self.low))


class _Decoder:
    """Reads the words back. Damaged words may lead past the end; the wrong
    ids that follow fail their checksum."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        self.words = np.concatenate([words, np.zeros(1, words.dtype)]).astype(np.uint64)
        self.next = np.cumsum(counts) - counts
        self.range, self.value = np.full(len(counts), 1 << 48, np.uint64), np.zeros(len(counts), np.uint64)
        for _ in range(3):
            self.value = (self.value << _WORD) | self.words[self.next]
            self.next += 1

    def target(self, n: int) -> np.ndarray:
        """The place of the next id of the first ``n`` blocks among all parts."""
        # Only damage leaves a range of nothing.
        found = _quotient(self.value[:n].view(np.int64), np.maximum(self.range[:n].view(np.int64) >> (_BITS + _GROUP_BITS), 1))
        return np.clip(found, 0, _TOTAL * _GROUP_TOTAL - 1)

    def code(self, n: int, start: np.ndarray, size: np.ndarray) -> None:
        value, width = self.value[:n], self.range[:n]
        width >>= np.uint64(_BITS + _GROUP_BITS)
        value -= width * start.view(np.uint64)
        width *= size.view(np.uint64)
        short = np.flatnonzero(width <= _LOW)
        while len(short):
            at, wider = self.next.take(short), width.take(short) << _WORD
            value[short] = (value.take(short) << _WORD) | self.words.take(at, mode="clip")
            self.next[short], width[short] = at + 1, wider
            short = short[(wider <= _LOW) & (wider > 0)]


def _followers(context: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each context below 65,536 the id that mostly follows and, in the
    lowest three bits, its share in eighths; 0 if none came twice."""
    pairs = np.sort((context.astype(np.uint32) << 16) | ids)
    first = np.flatnonzero(np.diff(pairs, prepend=~pairs[:1]))
    times, pairs = np.diff(first, append=len(pairs)), pairs[first]
    context = pairs >> 16
    begin = np.flatnonzero(np.diff(context, prepend=~context[:1]))
    best = np.maximum.reduceat((times << 16) | (pairs & 0xFFFF), begin) if len(begin) else begin
    total = np.add.reduceat(times, begin) if len(begin) else begin
    found = np.zeros(_IDS, np.int32)
    found[context[begin]] = np.where(best >> 16 > 1, ((best & 0xFFFF) << 3) | np.clip((best >> 16) * 8 // np.maximum(total, 1), 1, 7), 0)
    return found


def _pair(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The context below 65,536 that stands for two ids."""
    return ((last * np.int32(40503)) ^ (before * np.int32(30011) >> 3)) & (_IDS - 1)


def learn(ids: np.ndarray) -> np.ndarray:
    """What all blocks of ``ids`` share: the followers of two ids and of one,
    and the count of each id."""
    wide = ids.astype(np.int32)
    return np.concatenate([_followers(_pair(wide[1:-1], wide[:-2]), wide[2:].astype(np.uint32)),
                           _followers(wide[:-1], wide[1:].astype(np.uint32)), np.bincount(ids)])


class Shared:
    """The model that every block starts from, derived in whole numbers from
    what :func:`learn` found."""

    def __init__(self, learned: np.ndarray):
        self.after_two, self.after_one = (learned[i * _IDS:(i + 1) * _IDS].astype(np.int32) for i in (0, 1))
        counts = learned[2 * _IDS:]
        known = np.flatnonzero(counts)
        count = counts[known].astype(np.int64)
        # Half of an id's weight is the same for all, so no group has too many ids.
        weight = count * len(known) + count.sum()
        group = (np.cumsum(weight) - weight) // (weight.sum() // _GROUPS + 1) if len(known) else known
        members = np.bincount(group, minlength=_GROUPS)
        ends, upto = np.cumsum(members), np.concatenate([[0], np.cumsum(count)])
        mass = upto[ends] - upto[ends - members]
        # Each id has one part of its group's frequencies, and shares the rest by count.
        place = np.arange(len(known)) - (ends - members)[group]
        start = place + (upto[:-1] - upto[ends - members][group]) * (_GROUP_TOTAL - members[group]) // np.maximum(mass[group], 1)
        last = place == members[group] - 1
        size = np.where(last, _GROUP_TOTAL, np.roll(start, -1)) - start
        self.group, self.start, self.size = (np.zeros(len(counts), np.int32) for _ in range(3))
        self.group[known], self.start[known], self.size[known] = group, start, size
        # The id at each place among a group's frequencies.
        self.ids = np.zeros(_GROUPS * _GROUP_TOTAL, np.int32)
        for g in np.flatnonzero(members):
            here = slice(ends[g] - members[g], ends[g])
            self.ids[g * _GROUP_TOTAL:(g + 1) * _GROUP_TOTAL] = np.repeat(known[here], size[here])
        before = np.concatenate([[0], np.cumsum(mass)[:-1]])
        self.groups = (np.arange(_GROUPS) + before * (_TOTAL - _GROUPS) // max(int(mass.sum()), 1)).astype(np.int16)


class _Models:
    """What each block has learned so far."""

    def __init__(self, lanes: int, shared: Shared):
        self.shared = shared
        share = ((np.arange(8) + 0.5) / 8).astype(np.float32)
        self.trust = [np.tile(share, 2 * lanes), np.tile(share, 2 * lanes), np.full(lanes, 0.3, np.float32)]
        self.weight = np.full((3, lanes), 1 / 3, np.float32)
        self.starts = np.tile(shared.groups, lanes).view(_ROW)
        self.last, self.before = np.zeros(lanes, np.int32), np.zeros(lanes, np.int32)
        self.lane = np.arange(lanes)
        self.row = _GROUPS * self.lane

    def step(self, coder: _Encoder | _Decoder, n: int, ids: np.ndarray | None) -> np.ndarray:
        """Codes one id for each of the first ``n`` blocks; returns the ids."""
        shared, at, last = self.shared, self.lane[:n], self.last[:n]
        second, first = shared.after_two.take(_pair(last, self.before[:n])), shared.after_one.take(last)
        sure_two, sure_one = second & 7, first & 7
        guess = np.where(sure_two >= sure_one, second, first) >> 3
        state = at * 16 + 8 * (second ^ first < 8)
        places = (state + sure_two, state + sure_one)
        chances = [self.trust[0].take(places[0]), self.trust[1].take(places[1]), self.trust[2][:n]]
        weight = self.weight[:, :n]
        mixed = weight[0] * chances[0] + weight[1] * chances[1] + weight[2] * chances[2]
        hits = np.clip((mixed * np.float32(_TOTAL)).astype(np.int64), 32, _TOTAL - 64)

        # The groups share what the candidate leaves; each has one part at least.
        rest = _TOTAL - _GROUPS - hits
        if ids is None:
            target = coder.target(n)
            hit = target >> _GROUP_BITS < hits
        else:
            hit = ids == guess
        start, size = np.zeros(n, np.int64), hits << _GROUP_BITS
        found = guess if ids is None else ids
        missed = np.flatnonzero(~hit)
        if len(missed):
            rows, left, base = _numbers(self.starts.take(missed)), rest.take(missed), hits.take(missed)
            flat, row = rows.ravel(), self.row[:len(missed)]
            if ids is None:
                place = target.take(missed)
                inside, group = (place >> _GROUP_BITS) - base, np.zeros(len(missed), np.int64)
                # The last group that begins at or before the place.
                for step in (8, 4, 2, 1):
                    later = group + step
                    group += step * (later + (flat.take(row + later) * left >> _BITS) <= inside)
            else:
                spelled = ids.take(missed)
                group = shared.group.take(spelled)
            entry = row + group
            begin = group + (flat.take(entry) * left >> _BITS)
            end = np.where(group < 15, group + 1 + (flat.take(entry + 1, mode="clip") * left >> _BITS), left + _GROUPS)
            begin, part = (begin + base) << _GROUP_BITS, end - begin
            if ids is None:
                spelled = shared.ids.take(group * _GROUP_TOTAL + _quotient(place - begin, part), mode="clip")
                found[missed] = spelled
            start[missed] = begin + part * shared.start.take(spelled)
            size[missed] = part * shared.size.take(spelled)
            self.starts[missed] = (rows + ((_numbers(_SEEN.take(group)) - rows) >> _RATE)).view(_ROW).ravel()
        coder.code(n, start, size)

        # Each order's weight follows the probability it gave to what came.
        came = hit.astype(np.float32)
        wrong = np.float32(1) - came
        for k, chance in enumerate(chances):
            moved = came - chance
            weight[k] *= np.abs(wrong - chance)
            weight[k] += np.float32(0.002)
            moved *= np.float32(0.06)
            moved += chance
            self.trust[k][places[k] if k < 2 else slice(0, n)] = moved
        weight /= weight[0] + weight[1] + weight[2]
        self.before[:n] = last
        self.last[:n] = found
        return found


def _lengths(total: int) -> np.ndarray:
    return np.minimum(BLOCK_IDS, total - np.arange(0, total, BLOCK_IDS))


def checksums(ids: np.ndarray) -> np.ndarray:
    """The CRC-32 of each block's ids as little-endian 32-bit integers."""
    data = ids.astype("<u4")
    return np.array([zlib.crc32(data[i:i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)], "<u4")


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The coded words of all blocks of ``ids``, the number in each block, and
    what :func:`learn` found, which decoding needs too."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 1 << 16:
        raise ValueError("token ids must be below 65,536")
    words, counts = [np.empty(0, "<u2")], [np.empty(0, np.int64)]
    learned = learn(ids)
    shared = Shared(learned)
    for first in range(0, len(ids), BLOCK_IDS * LANES):
        part = ids[first:first + BLOCK_IDS * LANES].astype(np.int32)
        lengths = _lengths(len(part))
        coder, models = _Encoder(len(lengths)), _Models(len(lengths), shared)
        table = np.zeros((len(lengths), BLOCK_IDS), np.int32)
        table.reshape(-1)[:len(part)] = part
        table = np.ascontiguousarray(table.T)
        for i in range(int(lengths[0])):
            n = len(lengths) - int(i >= lengths[-1])
            models.step(coder, n, table[i, :n])
        packed, sizes = coder.finish()
        words.append(packed)
        counts.append(sizes)
    return np.concatenate(words), np.concatenate(counts), learned


def decode(words: np.ndarray, counts: np.ndarray, learned: np.ndarray, total: int, sums: np.ndarray) -> np.ndarray:
    """The ``total`` ids that :func:`encode` coded, given what it returned
    and their ``sums``. Raises ValueError if a
    block does not match its checksum."""
    out, at = [np.empty(0, np.int32)], np.cumsum([0, *counts])
    shared = Shared(learned)
    for first in range(0, len(counts), LANES):
        last = min(first + LANES, len(counts))
        lengths = _lengths(total)[first:last]
        coder = _Decoder(words[at[first]:at[last]], np.asarray(counts[first:last], np.int64))
        models, table = _Models(len(lengths), shared), np.zeros((BLOCK_IDS, len(lengths)), np.int32)
        for i in range(int(lengths[0])):
            n = len(lengths) - int(i >= lengths[-1])
            table[i, :n] = models.step(coder, n, None)
        out.append(np.ascontiguousarray(table.T).reshape(-1)[:int(lengths.sum())])
    ids = np.concatenate(out)
    bad = np.flatnonzero(checksums(ids) != sums)
    if len(bad):
        raise ValueError(f"block {bad[0]} does not match its checksum")
    return ids
