"""Periodic runs: stretches of a text whose words repeat at a fixed distance, at least four times over.

Inside a run of period q, whatever a rule picks by content alone it picks again q words later. So at each
scale the smallest hashes of word sequences within sliding windows are marked, and two neighbouring marks
of the same sequence give a candidate period, which is extended as far as the words agree. Periods that
are too short for windows are found by comparing all words with those a few places before.

Many texts are searched at once in one array, with a number between them that occurs nowhere else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F

from candlewick.llm.words import scramble

LEAST_REPEATS, LEAST_WORDS = 4, 6
# Periods up to this one are found by direct comparison. A power of two.
DIRECT = 8
# Texts are searched together up to about so many bytes.
TOGETHER = 4 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

Run = tuple[int, int, int]


def _windowed(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or largest of each ``width`` neighbouring values; ``width`` is a power of two."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def _agreement(words: np.ndarray, first: int, second: int) -> int:
    """How many words from ``first`` on equal those from ``second`` on, which lies behind."""
    found, size = 0, 64
    while second + found < len(words):
        there = words[second + found:second + found + size]
        differ = np.flatnonzero(words[first + found:first + found + len(there)] != there)
        if len(differ):
            return found + int(differ[0])
        found, size = found + len(there), size * 2
    return found


def _short_periods(words: np.ndarray) -> Iterator[Run]:
    for period in range(1, min(DIRECT, len(words) // LEAST_REPEATS) + 1):
        same = np.flatnonzero(words[period:] == words[:-period])
        if len(same):
            cuts = np.flatnonzero(np.diff(same) > 1)
            begins, ends = same[np.r_[0, cuts + 1]], same[np.r_[cuts, len(same) - 1]] + 1
            lengths = ends - begins + period
            long = lengths >= max(LEAST_WORDS, LEAST_REPEATS * period)
            for begin, length in zip(begins[long].tolist(), lengths[long].tolist()):
                yield begin, length, period


def _seeds(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a marked sequence stands whose next mark is over ``width`` and up to twice as many words away,
    and that distance, in ascending order of distance and place."""
    least = _windowed(np.minimum, hashes, width)
    marked = np.flatnonzero(_windowed(np.maximum, np.pad(least, width - 1), width) == hashes)
    order = np.argsort(hashes[marked], kind="stable")
    at, value = marked[order], hashes[marked[order]]
    distance = np.diff(at)
    good = (value[1:] == value[:-1]) & (distance > width) & (distance <= 2 * width)
    at, distance = at[:-1][good], distance[good]
    order = np.lexsort((at, distance))
    return at[order], distance[order]


def _long_periods(words: np.ndarray, sizes: np.ndarray) -> Iterator[Run]:
    """``sizes``: the numbers of words of the texts in ``words``, longest first, each with its end mark.

    A sequence as long as the period cannot occur twice within one period, so next marks of equal
    sequences inside a run are exactly a period apart.
    """
    hashes, size, width = scramble(words.astype(np.uint64)), 1, DIRECT
    while True:
        within = int(sizes[sizes > LEAST_REPEATS * width].sum())
        if not within:
            return
        words, hashes = words[:within], hashes[:within]
        while size < 2 * width:
            hashes, size = scramble(hashes[:-size] * _FACTOR + hashes[size:]), size * 2
        back, until, last = words[::-1], 0, 0
        for at, period in zip(*map(np.ndarray.tolist, _seeds(hashes, width))):
            if period == last and at < until:
                continue
            behind = _agreement(back, within - at - period, within - at)
            ahead = _agreement(words, at, at + period)
            last, until = period, at + ahead
            if behind + ahead + period >= LEAST_REPEATS * period:
                yield at - behind, behind + ahead + period, period
        width *= 2


def runs_of(texts: list[list[bytes]]) -> list[list[Run]]:
    """For each text, given as its words, its runs as (start, length, period) by start, then period."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    number: dict[bytes, int] = {}
    parts: list[int] = []
    for i in order:
        parts += [number.setdefault(word, len(number)) for word in texts[i]]
        parts.append(-1 - i)
    words = np.array(parts, np.int64)
    sizes = np.array([len(texts[i]) + 1 for i in order], np.int64)
    ends = np.cumsum(sizes)

    least: dict[tuple[int, int], int] = {}
    for found in (_short_periods(words), _long_periods(words, sizes)):
        for begin, length, period in found:  # multiples of a period span the same words
            least[begin, length] = min(period, least.get((begin, length), period))
    result: list[list[Run]] = [[] for _ in texts]
    for (begin, length), period in least.items():
        at = int(np.searchsorted(ends, begin, "right"))
        result[order[at]].append((begin - int(ends[at] - sizes[at]), length, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in result]


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words that are left when each run keeps only its first period."""
    if not runs:
        return words
    gone = np.zeros(len(words), bool)
    for start, length, period in runs:
        gone[start + period:start + length] = True
    return [words[i] for i in np.flatnonzero(~gone).tolist()]


def _together(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    group, size = [], 0
    for text in texts:
        data = (text or "").encode()
        if group and size + len(data) > TOGETHER:
            yield group
            group, size = [], 0
        group.append(data.split())
        size += len(data)
    yield group


def _search(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for group in _together(texts):
        for words, runs in zip(group, runs_of(group)):
            rows.append(([{"start": s, "length": n, "period": p} for s, n, p in runs], b" ".join(collapse(words, runs)).decode()))
    return pd.DataFrame(rows[:len(texts)], columns=["runs", "collapsed"])


def find_runs(text: Column) -> Column:
    """Find all periodic runs in the whole of each text.

    A run is a stretch of at least six words whose smallest period fits into it at least four times, and
    which no neighbouring word continues. Words are parted by ASCII white space.

    Gives a struct: runs (start, length and period in words, counted from 0, ordered by start and
    period) and collapsed (the words, joined by spaces, without those that repeat the first period of a
    run). A null or empty text has no runs and collapses to an empty text. Each row is searched alone, so
    repeated rows give repeated results, and an empty table an empty one.
    """
    return F.pandas_udf(_search, "runs array<struct<start long, length long, period long>>, collapsed string")(text)
