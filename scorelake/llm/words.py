"""Words and word windows of many texts at once, as numpy arrays.

A word is a run of characters other than ASCII white space. Word hashes come
from prefix sums of one polynomial over the whole byte buffer, so no Python
object is made for a word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_STEP = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    values = (values ^ (values >> np.uint64(27))) * _STEP
    return values ^ (values >> np.uint64(31))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the index of its
    first word (one entry more than there are texts)."""
    filled = np.zeros(len(data) + 1, bool)
    filled[:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins = filled[:-1].copy()
    begins[1:] &= ~filled[:-2]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = filled[edges]
    starts = np.flatnonzero(begins)
    stops = ~filled
    stops[edges] = True
    boundaries = np.flatnonzero(stops)
    ends = boundaries[np.searchsorted(boundaries, starts, "right")] if len(starts) else starts
    return starts, ends, np.searchsorted(starts, offsets)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, out=out)


@lru_cache(maxsize=1)
def _power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, count), _powers(_BASE_INVERSE, count)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _power_tables(1 << max(21, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; empty when there are fewer."""
    count = max(0, len(words) - size + 1)
    out = np.full(count, size, np.uint64)
    for k in range(size):
        out *= _BASE
        out += words[k:k + count]
    return mix(out)


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_sets(words: np.ndarray, first: np.ndarray, size: int) -> list[np.ndarray]:
    """For each text, its distinct windows of ``size`` words, sorted. A text
    with fewer words counts as one window, one without words has none."""
    windows = window_hashes(words, size)
    sets = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - start >= size:
            sets.append(distinct(windows[start:end - size + 1]))
        else:
            sets.append(window_hashes(words[start:end], end - start) if end > start else words[:0])
    return sets
