"""Find stretches of text that repeat with a period, however long the period is.

In a run of period q every word equals the word q places on. Short periods are
found by comparing a text with itself at each lag. For longer ones there is a
scale for each doubling of the period: sequences of half the scale's length are
hashed, and each window keeps its smallest hashes. Windows one period apart
hold the same words, so their minima are equal and lie one period apart. Each
pair of equal minima at such a distance is extended as far as the words agree.

Sequences that themselves repeat with a much smaller period would pair up
endlessly. They never serve as minima; runs made of nothing else lie across
the border of two runs of one smaller period and are looked for there.

Texts are worked on many at a time, as one array of word numbers in which
no two texts share a border.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from mise.llm.common import values

FIRST_SCALE = 4           # periods from 16 words on go by minima
LEVELS = 9                # hashes of 1 to 256 words are kept to extend pairs with
WORDS_TOGETHER = 200_000
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of two hashes in order."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def _slide(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` over each ``width`` (a power of two) neighbouring values."""
    size = 1
    while size < width:
        values = choose(values[:-size], values[size:])
        size *= 2
    return values


class Repeats:
    """The repeats of an array of word numbers: stretches of two periods at least."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.hashes = [_join(words.astype(np.uint64), np.uint64(1))]
        for level in range(1, LEVELS):
            half = 1 << level - 1
            if len(words) < 2 * half:
                break
            last = self.hashes[-1]
            self.hashes.append(_join(last[:-half], last[half:]))
        self.found = np.zeros((0, 3), np.int64)  # start, end, period

    def add(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> None:
        """Keep stretches of two periods or more; of equal ones that of the smallest period."""
        long = end - start >= 2 * period
        rows = np.concatenate([self.found, np.column_stack([start, end, period])[long]])
        rows = rows[np.lexsort(rows.T[[2, 1, 0]])]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
        self.found = rows[new]

    def agree(self, left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        """How many words agree from two places on (step 1), or before them (step -1)."""
        length = np.zeros(len(left), np.int64)

        def same(level: int, some: np.ndarray) -> np.ndarray:
            """Those of the pairs whose next 2^level words agree too."""
            hashes, back = self.hashes[level], (1 << level if step < 0 else 0)
            a, b = (place[some] + step * length[some] - back for place in (left, right))
            inside = (a >= 0) & (b < len(hashes))
            return some[inside][hashes[a[inside]] == hashes[b[inside]]]

        top, every = len(self.hashes) - 1, np.arange(len(left))
        going = same(top, every)
        while len(going):
            length[going] += 1 << top
            going = same(top, going)
        for level in range(top - 1, -1, -1):
            length[same(level, every)] += 1 << level
        return length

    def extend(self, place: np.ndarray, period: np.ndarray) -> None:
        self.add(place - self.agree(place, place + period, -1),
                 place + period + self.agree(place, place + period, 1), period)

    def scan(self, period: int) -> None:
        """Compare the words with those ``period`` places on."""
        same = np.flatnonzero(self.words[period:] == self.words[:-period])
        opens = np.flatnonzero(np.diff(same, prepend=-2) != 1)
        closes = np.append(opens[1:], len(same))[:len(opens)] - 1
        self.add(same[opens], same[closes] + 1 + period, np.full(len(opens), period))

    def pair_minima(self, scale: int, hashes: np.ndarray) -> None:
        """Find periods from 2^scale on, below the next scale, by hashes of half that many words."""
        size = 1 << scale - 1
        start, end, period = self.found.T
        inner = (period <= size // 4) & (end - start >= size) & (start < len(hashes))
        change = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(change, start[inner], 1)
        np.add.at(change, np.minimum(end[inner] - size + 1, len(hashes)), -1)
        usual = np.cumsum(change[:-1]) == 0
        ranks = np.where(usual, hashes >> np.uint64(1), np.uint64(2**64 - 1))
        lowest = np.pad(_slide(ranks, size, np.minimum), size - 1)
        places = np.flatnonzero(usual & (_slide(lowest, size, np.maximum) == ranks))
        order = np.argsort(hashes[places], kind="stable")
        places = places[order]
        kinds = hashes[places]
        pairs = []
        for ahead in count(1):
            apart = places[ahead:] - places[:-ahead]
            near = (kinds[ahead:] == kinds[:-ahead]) & (apart < 4 * size)
            if not near.any():
                break
            near &= apart >= 2 * size
            pairs.append((places[:-ahead][near], apart[near]))
        if pairs:
            self.extend(*map(np.concatenate, zip(*pairs, strict=True)))

    def cross_borders(self, scale: int) -> None:
        """Find periods of the scale between two touching runs of one much smaller period."""
        start, end, period = self.found.T
        inner = self.found[(period <= 1 << scale - 3) & (end - start >= 1 << scale)]
        start, end, period = inner[np.lexsort(inner.T[[0, 2]])].T
        touching = np.flatnonzero((period[1:] == period[:-1]) & (start[1:] <= end[:-1])
                                  & (start[1:] > start[:-1]))
        for i in touching.tolist():
            most = min(end[i] - start[i], end[i + 1] - start[i + 1], (2 << scale) - 1)
            periods = np.arange(1 << scale, most + 1)
            self.extend(end[i] - periods, periods)


def find_runs(texts: list[np.ndarray], min_length: int = 12) -> list[np.ndarray]:
    """(start, length, period) of each run of each text, by start and period.

    A run has ``min_length`` words and two periods at least, its period is the
    smallest one it has, and no word beside it continues it.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-sizes, kind="stable")  # longest first: high scales need a prefix only
    ends = np.cumsum(sizes[order] + 1)
    words = np.concatenate([x for i in order.tolist() for x in (texts[i], [-1 - i])])
    repeats = Repeats(words)
    for period in range(1, min(1 << FIRST_SCALE, len(words))):
        repeats.scan(period)
    hashes = repeats.hashes[0]
    for scale in count(1):
        held = int(np.searchsorted(-sizes[order], -(2 << scale), "right"))
        if not held:
            break
        if scale > 1:
            half = 1 << scale - 2
            hashes = hashes[:ends[held - 1]]
            hashes = _join(hashes[:-half], hashes[half:])
        if scale >= FIRST_SCALE:
            repeats.cross_borders(scale)
            repeats.pair_minima(scale, hashes)
    start, end, period = repeats.found[np.lexsort(repeats.found.T[[2, 0]])].T
    long = end - start >= min_length
    start, end, period = start[long], end[long], period[long]
    place = np.searchsorted(ends, start, "right")
    runs = np.column_stack([start - (ends - sizes[order] - 1)[place], end - start, period])
    cuts = np.searchsorted(place, np.arange(len(texts) + 1))
    found = [runs[:0]] * len(texts)
    for i, text in enumerate(order.tolist()):
        found[text] = runs[cuts[i]:cuts[i + 1]]
    return found


def keep_first_periods(size: int, runs: np.ndarray) -> np.ndarray:
    """Which of a text's words are left when each run keeps its first period only."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def periodic_runs(text: Column, min_length: int = 12) -> Column:
    """A struct per text: ``n_words``, its ``runs`` and the ``collapsed`` text.

    Words are what ASCII white space separates. ``runs`` has the start (a word
    number from 0), length and period of each run, by start and period, both
    in words. ``collapsed`` joins the words left when every run keeps only its
    first period with one space. Null, empty and blank texts have no words.
    """
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out, held, size = [], [], 0
            for data in values(texts.cast(pa.binary())):
                held.append(data.split() if data else [])
                size += len(held[-1])
                if size >= WORDS_TOGETHER:
                    out.append(describe(held))
                    held, size = [], 0
            yield pa.concat_arrays([*out, describe(held)])

    def describe(texts: list[list[bytes]]) -> pa.StructArray:
        numbers = defaultdict(count().__next__)
        coded = [np.fromiter(map(numbers.__getitem__, t), np.int64, len(t)) for t in texts]
        runs = find_runs(coded, min_length) if texts else []
        collapsed = [b" ".join(t if not len(r) else
                               [t[i] for i in np.flatnonzero(keep_first_periods(len(t), r))])
                     for t, r in zip(texts, runs, strict=True)]
        every = np.concatenate([np.zeros((0, 3), np.int64), *runs])
        return pa.StructArray.from_arrays([
            pa.array(map(len, texts), pa.int64()),
            pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, runs)]).astype(np.int32),
                pa.StructArray.from_arrays(list(every.T.copy()), ["start", "length", "period"])),
            pa.array(collapsed, pa.binary()).cast(pa.string())], ["n_words", "runs", "collapsed"])

    return F.arrow_udf(find, f"n_words bigint, runs {RUNS}, collapsed string")(text)
