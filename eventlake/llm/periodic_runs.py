"""Stretches of text that say the same words over and over.

A run is a stretch of words with a period: words one period apart are equal. A
word can only be part of a run if it occurs there once in every turn. So a text
is split at the words that are too rare in it, each segment is split at the
words that are too rare within the segment, and so on until nothing changes.
Natural text falls apart at once; only what survives is compared with itself
at every lag.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run has at least so many turns, and at least so many words.
MIN_TURNS = 4
MIN_WORDS = 6

_RUN = "struct<start: long, length: long, period: long>"


class Run(NamedTuple):
    """Words ``start`` to ``start + length - 1``, counted from 0, repeat with this smallest period."""

    start: int
    length: int
    period: int


def frequent_segments(words: list[bytes]) -> list[tuple[int, int]]:
    """The segments in which every word occurs at least ``MIN_TURNS`` times, as (first, end)."""
    counts = Counter(words)
    breaks = [-1, *(i for i, word in enumerate(words) if counts[word] < MIN_TURNS), len(words)]
    waiting = [(a + 1, b) for a, b in pairwise(breaks) if b - a > MIN_WORDS]
    places: dict[bytes, list[int]] = defaultdict(list)
    for first, end in waiting:
        for i in range(first, end):
            places[words[i]].append(i)

    def rare_word(first: int, end: int) -> int | None:
        # Searched from both ends, so that the smaller part pays for the search.
        for step in range((end - first + 1) // 2):
            for i in (first + step, end - 1 - step):
                at = places[words[i]]
                if len(at) < MIN_TURNS or bisect_left(at, end) - bisect_left(at, first) < MIN_TURNS:
                    return i
        return None

    segments = []
    while waiting:
        first, end = waiting.pop()
        if end - first < MIN_WORDS:
            continue
        rare = rare_word(first, end)
        if rare is None:
            segments.append((first, end))
        else:
            waiting += [(first, rare), (rare + 1, end)]
    return segments


def _scan_lags(ids: np.ndarray) -> Iterator[Run]:
    """The runs of one segment, whose words are given as random 64-bit numbers."""
    n = len(ids)
    # The hash of words a to b is (sums[b] - sums[a]) / powers[a], in 64-bit arithmetic.
    powers = np.cumprod(np.full(n + 1, 0x9E3779B97F4A7C15, dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(ids * powers[:-1])])
    # For each word, the end of the furthest run found that holds it.
    reach = np.zeros(n, dtype=np.int64)
    for lag in range(1, n // MIN_TURNS + 1):
        # Every run of this period holds three whole turns that start at a multiple of the lag.
        at = np.arange(0, n - 3 * lag + 1, lag)
        repeats = (sums[at + 2 * lag] - sums[at]) * (powers[lag - 1]) == sums[at + 3 * lag] - sums[at + lag]
        if not (repeats & (reach[at] < at + 3 * lag)).any():
            continue
        equal = np.concatenate([[False], ids[:-lag] == ids[lag:], [False]])
        for start, end in np.flatnonzero(np.diff(equal)).reshape(-1, 2).tolist():
            end += lag
            # A run of a smaller period, found before, also repeats at its multiples.
            if end - start >= max(MIN_WORDS, MIN_TURNS * lag) and reach[start] < end:
                reach[start:end] = np.maximum(reach[start:end], end)
                yield Run(start, end - start, lag)


def find_runs(words: list[bytes]) -> list[Run]:
    """Every run of a text that no neighbouring word extends, by start, then period."""
    runs = []
    for first, end in frequent_segments(words):
        codes, _ = pd.factorize(np.array(words[first:end], dtype=object))
        numbers = np.random.default_rng(0).integers(0, 1 << 63, codes.max() + 1, dtype=np.uint64)
        runs += [Run(first + start, length, period) for start, length, period in _scan_lags(numbers[codes])]
    return sorted(runs, key=lambda r: (r.start, r.period))


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that repeat a run's first turn."""
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return words if kept.all() else [w for w, keep in zip(words, kept.tolist()) if keep]


def periodic_runs(documents: DataFrame) -> DataFrame:
    """The runs of every document: ``doc_id``, ``runs``, ``strongest`` and ``collapsed``.

    Words end at ASCII white space. ``runs`` is ordered by start, then period;
    ``strongest`` is the one with most turns (then the first, then the one with
    the smallest period), null without any. ``collapsed`` is the text with one
    turn left of each run, and its words joined by single spaces.

    Null texts have no words, so no runs, and collapse to an empty text. Every
    row gives one row, repeated ones too; other columns are ignored.
    """

    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = (text or "").encode().split()
            runs = find_runs(words)
            strongest = max(runs, key=lambda r: (Fraction(r.length, r.period), -r.start, -r.period), default=None)
            rows.append((runs, strongest, b" ".join(collapse(words, runs)).decode()))
        found = pd.DataFrame(rows, columns=["runs", "strongest", "collapsed"], dtype=object)
        return found

    udf = F.pandas_udf(search, f"runs array<{_RUN}>, strongest {_RUN}, collapsed string")
    return documents.select("doc_id", udf(F.col("text").cast("string")).alias("found")).select("doc_id", "found.*")
