"""Simple-8b: unsigned integers packed into 64-bit words.

The top four bits of a word, its selector, say how many equally wide values
its other 60 bits hold. Values are coded in blocks of 128; a block starts on a
word of its own, so blocks can be coded and decoded side by side. A value over
60 bits is written as an escape word followed by the value itself.
"""

from __future__ import annotations

import numpy as np

# Values in a word, by selector; each is 60 // count bits wide.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], dtype=np.int64)
ESCAPE = 15
BLOCK = 128
_PADDED = BLOCK + 60
_COUNT_OF = np.ones(16, dtype=np.int64)
_COUNT_OF[: len(COUNTS)] = COUNTS


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of ``values`` and the word at which each block of 128 values starts."""
    n_blocks = -(-len(values) // BLOCK)
    rows = np.zeros((n_blocks, _PADDED), dtype=np.uint64)
    flat = np.zeros(n_blocks * BLOCK, dtype=np.uint64)
    flat[: len(values)] = values
    rows[:, :BLOCK] = flat.reshape(n_blocks, BLOCK)
    selectors = _widest_fit(rows)
    # Where words start in each block: step by step, but in all blocks at once.
    at = np.zeros(n_blocks, dtype=np.int64)
    every = np.arange(n_blocks)
    starts, chosen = [at], [selectors[:, 0]]
    while (at < BLOCK).any():
        at = at + _COUNT_OF[chosen[-1]]
        starts.append(at)
        chosen.append(selectors[every, np.minimum(at, BLOCK - 1)])
    start, selector = np.stack(starts, axis=1), np.stack(chosen, axis=1)
    is_word = start < BLOCK
    first = (start + every[:, None] * _PADDED)[is_word]
    selector = selector[is_word]

    values, escaped = rows.ravel(), selector == ESCAPE
    words = selector.astype(np.uint64) << np.uint64(60)
    for s, count in enumerate(COUNTS.tolist()):
        at = np.flatnonzero(selector == s)
        if len(at):
            packed = words[at]
            for k in range(count):
                packed |= values[first[at] + k] << np.uint64(k * (60 // count))
            words[at] = packed
    place = np.arange(len(words)) + np.cumsum(escaped) - escaped
    out = np.zeros(len(words) + int(escaped.sum()), dtype=np.uint64)
    out[place] = words
    out[place[escaped] + 1] = values[first[escaped]]
    return out, place[first % _PADDED == 0]


def _widest_fit(rows: np.ndarray) -> np.ndarray:
    """For each position, the selector that packs most of the values from there on."""
    bits = np.frexp(rows.astype(np.float64))[1].astype(np.uint8)
    selectors = np.where(bits[:, :BLOCK] > 60, ESCAPE, len(COUNTS) - 1).astype(np.uint8)
    # The widest of so many values from each position on: two overlapping shorter stretches cover a longer one.
    widest, covered = bits, 1
    for s in range(len(COUNTS) - 2, -1, -1):
        more = int(COUNTS[s]) - covered
        widest, covered = np.maximum(widest[:, :-more], widest[:, more:]), int(COUNTS[s])
        np.copyto(selectors, np.uint8(s), where=widest[:, :BLOCK] <= 60 // covered)
    return selectors


def decode(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values of ``words``, whose blocks start at ``offsets``."""
    if n == 0:
        return np.zeros(0, dtype=np.uint64)
    selectors = (words >> np.uint64(60)).astype(np.int64)
    raw = _after_escape(selectors)
    counts = np.where(raw, 0, _COUNT_OF[selectors])
    before = np.cumsum(counts) - counts
    block = np.zeros(len(words), dtype=np.int64)
    block[offsets[1:]] = 1
    block = np.cumsum(block)
    to = before - before[offsets][block] + block * _PADDED
    out = np.zeros(len(offsets) * _PADDED, dtype=np.uint64)
    for s, count in enumerate(COUNTS):
        at = np.flatnonzero((selectors == s) & ~raw)
        if len(at):
            width = 60 // int(count)
            mask = np.uint64((1 << width) - 1)
            for k in range(count):
                out[to[at] + k] = (words[at] >> np.uint64(k * width)) & mask
    escapes = np.flatnonzero((selectors == ESCAPE) & ~raw)
    out[to[escapes]] = words[escapes + 1]
    return out.reshape(-1, _PADDED)[:, :BLOCK].ravel()[:n]


def _after_escape(selectors: np.ndarray) -> np.ndarray:
    """Which words are escaped values: every second one from the start of a run of escapes.

    An escaped value may itself look like an escape, so a run of such words
    alternates between escapes and values.
    """
    looks = selectors == ESCAPE
    index = np.arange(len(selectors))
    run_start = np.maximum.accumulate(np.where(looks, -1, index)) + 1
    escape = looks & ((index - run_start) % 2 == 0)
    return np.concatenate([[False], escape[:-1]])
