"""Periodic runs of words (stretches that repeat a phrase over and over), found by recompression.

The words of many texts are one sequence of symbols, which is compressed again and again:
first every block of equal symbols becomes one symbol, then pairs of neighbours do. Equal
stretches are compressed alike, so that two places can be compared by the largest
symbols that begin there, and by smaller ones near the first difference. This tells exactly
how far two places agree, in steps that grow with the logarithm of the length.

A run with period q agrees with itself q words later over at least three periods. So it
is enough to compare every 3q-th place with the place q words later, and to extend from
there in both directions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import mix

# A run has at least so many periods, and so many words.
LEAST_PERIODS, LEAST_WORDS = 4, 6
# Texts are compressed together up to so many words; places are compared so many at a time.
TOGETHER, AT_ONCE = 1 << 16, 1 << 17


class Level(NamedTuple):
    """Symbols of one step, and how the next step groups them."""

    symbols: np.ndarray
    first: np.ndarray  # first member of each group, then the number of symbols
    group: np.ndarray  # group of each symbol
    blocks: bool  # groups are blocks of one symbol; else single symbols and pairs


def _grouped(symbols: np.ndarray, starts: np.ndarray, blocks: bool) -> Level:
    return Level(symbols, np.append(np.flatnonzero(starts), len(symbols)), np.cumsum(starts) - 1, blocks)


def recompress(symbols: np.ndarray) -> list[Level]:
    """The steps from a sequence of whole numbers down to one symbol."""
    levels, fresh, turn = [], int(symbols.max(initial=0)) + 1, 0
    while len(symbols) > 1:
        starts = np.append(True, symbols[1:] != symbols[:-1])
        if not starts.all():
            levels.append(level := _grouped(symbols, starts, True))
            sizes, symbols = np.diff(level.first), symbols[level.first[:-1]].copy()
            longer = sizes > 1
            _, names = np.unique(symbols[longer] * (len(level.symbols) + 1) + sizes[longer], return_inverse=True)
            symbols[longer] = fresh + names
            fresh += len(names)
        # Each symbol is a left or a right one, by chance; a left one and the right one after it are a pair.
        turn += 1
        right = (mix(symbols + (turn << 40)) & np.uint64(1)).astype(bool)
        pairs = np.append(False, ~right[:-1] & right[1:])
        if pairs.any():
            levels.append(level := _grouped(symbols, ~pairs, False))
            ends = np.flatnonzero(pairs)
            _, names = np.unique(symbols[ends - 1] * fresh + symbols[ends], return_inverse=True)
            symbols = symbols[~pairs]
            symbols[level.group[ends]] = fresh + names
            fresh += len(names)
    return levels


def mirrored(levels: list[Level]) -> list[Level]:
    """The steps of the same sequence read backwards."""
    return [Level(s[::-1], len(s) - first[::-1], len(first) - 2 - group[::-1], blocks) for s, first, group, blocks in levels]


def agreement(levels: list[Level], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many symbols from each place of `x` on equal those from the place of `y` on.

    The sequence must end in a symbol that occurs once, and no place may be paired with itself.
    """
    found, which, begun = np.zeros(len(x), np.int64), np.arange(len(x)), x
    stopped = []  # per step: the places that differ there
    for symbols, first, group, blocks in levels:
        gx, gy = group[x], group[y]
        inside = (first[gx] != x) | (first[gy] != y)
        same = symbols[x] == symbols[y]
        step = np.where(inside & same, np.minimum(first[gx + 1] - x, first[gy + 1] - y) if blocks else 1, 0)
        x, y = x + step, y + step
        gx, gy = group[x], group[y]
        up = (first[gx] == x) & (first[gy] == y) & (same | ~inside)
        stopped.append((which[~up], x[~up], y[~up]))
        which, x, y = which[up], gx[up], gy[up]
        if not len(which):
            break
    which, x, y = (np.zeros(0, np.int64) for _ in range(3))
    for at in range(len(stopped) - 1, -1, -1):
        symbols, first, _, blocks = levels[at]
        # Down to the members of the two groups that differ, past those that they share.
        a, b = first[x], first[y]
        shared = np.minimum(first[x + 1] - a, first[y + 1] - b) if blocks else 1
        step = np.where(symbols[a] == symbols[b], shared, 0)
        which, x, y = (np.concatenate(two) for two in zip((which, a + step, b + step), stopped[at], strict=True))
    found[which] = x - begun[which]
    return found


def _grid(size: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to compare: every third multiple of each period up to `longest`."""
    low = 1
    while low <= longest:
        high = low
        room = AT_ONCE
        while high <= longest and (room := room - size // (3 * high) - 1) > 0 or high == low:
            high += 1
        periods = np.arange(low, high)
        counts = (size - periods - 1) // (3 * periods) + 1
        period = np.repeat(periods, counts)
        place = np.arange(len(period)) - np.repeat(np.cumsum(counts) - counts, counts)
        yield place * 3 * period, period
        low = high


def find_runs(texts: list[np.ndarray]) -> np.ndarray:
    """All runs of several sequences of whole numbers from 0 on: rows of (text, start, length, period), in this order."""
    # A number of its own before, between and after the texts keeps every run within one text.
    sizes = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(sizes + 1) - sizes
    most = max((int(t.max(initial=0)) for t in texts), default=0) + 1
    symbols = np.concatenate([[most], *(part for i, t in enumerate(texts) for part in (t, [most + 1 + i]))]).astype(np.int64)
    levels = recompress(symbols)
    backwards, runs = mirrored(levels), [np.zeros((0, 3), np.int64)]
    for place, period in _grid(len(symbols), int(sizes.max(initial=0)) // LEAST_PERIODS):
        hit = symbols[place] == symbols[place + period]
        place, period = place[hit], period[hit]
        after = agreement(levels, place, place + period)
        before = agreement(backwards, len(symbols) - 1 - place, len(symbols) - 1 - place - period) - 1
        length = before + after + period
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        runs.append(np.unique(np.stack([place - before, length, period], 1)[long], axis=0))
    runs = np.unique(np.concatenate(runs), axis=0)
    # The same stretch also repeats with every multiple of its period: the smallest comes first.
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[: len(runs)]]
    text = np.searchsorted(begins, runs[:, 0], "right") - 1
    runs = np.column_stack([text, runs[:, 0] - begins[text] if len(runs) else text, runs[:, 1:]])
    return runs[np.lexsort(runs.T[[3, 1, 0]])]


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The text without what repeats the first period of a run."""
    if not len(runs):
        return b" ".join(words)
    edges = np.bincount(runs[:, 1] + runs[:, 3], minlength=len(words) + 1) - np.bincount(runs[:, 1] + runs[:, 2], minlength=len(words) + 1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)])


def _together(texts: list[bytes | None]) -> Iterator[tuple[list[list[bytes]], np.ndarray]]:
    """Words of texts in groups of about TOGETHER words, with their runs."""
    group, size = [], 0
    for i, text in enumerate(texts):
        group.append((text or b"").split())
        size += len(group[-1])
        if size >= TOGETHER or i == len(texts) - 1:
            numbers = defaultdict()
            numbers.default_factory = numbers.__len__
            yield group, find_runs([np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in group])
            group, size = [], 0


def with_runs(docs: DataFrame) -> DataFrame:
    """Add `n_words`, `runs` and `collapsed` to each whole `text`.

    `runs` has the start, length and period, in words from 0, of every stretch of at least six
    words and four periods that repeats its smallest period and cannot be extended, by
    start, then period. `collapsed` has the words left when each run keeps its first period
    only, joined by one space. Words are compared as they are. Null, empty and
    blank texts have no words, no runs and an empty `collapsed`. Repeated rows stay, and columns
    of these names are replaced. A task holds the words of one text, or of some short ones,
    with about a hundred bytes for each.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    result = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.large_binary())])

    @F.arrow_udf("struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:binary>")
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for group, runs in _together(texts.to_pylist()):
            ends = np.searchsorted(runs[:, 0], np.arange(len(group) + 1))
            for i, words in enumerate(group):
                own = runs[ends[i] : ends[i + 1]]
                named = [dict(zip(("start", "length", "period"), r, strict=True)) for r in own[:, 1:].tolist()]
                rows.append({"n_words": len(words), "runs": named, "collapsed": _collapsed(words, own)})
        return pa.array(rows, result)

    rows = docs.withColumn("_found", found(F.col("text").cast("binary")))
    return rows.withColumns({"n_words": F.col("_found.n_words"), "runs": F.col("_found.runs"), "collapsed": F.col("_found.collapsed").cast("string")}).drop("_found")


def digest(found: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one, and checksums of all runs and of the collapsed text."""
    runs = F.col("runs")
    # The greatest length first, then the smallest start, then the smallest period.
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size(runs) > 0, "\n").otherwise(""))
    found = found.withColumn("_longest", longest)
    length, period = F.col("_longest.length"), -F.col("_longest.period")
    return found.select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
