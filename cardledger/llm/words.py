"""Vectorised words and word hashes of UTF-8 text.

A word is a run of characters other than blank, tab, line feed, vertical tab, form
feed and carriage return. Those six are single bytes that occur inside no other
character, so words are found in the encoded bytes.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cardledger.llm.tables import offsets_of

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
#: Terms are runs of digits, ASCII letters and all characters beyond ASCII.
TERM_BYTES = np.arange(256) >= 128
TERM_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


class Words(NamedTuple):
    """Words of several texts in order; ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray    # bytes of all texts
    start: np.ndarray   # byte position of each word
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray  # 64-bit hash of each word


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(n + 1, base, np.uint64)
        p[0] = 1
        both.append(np.cumprod(p, dtype=np.uint64))
    return both[0], both[1]


def _hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool) -> np.ndarray:
    """Hash every span, taking the bytes in slices so that scratch memory stays small."""
    out = np.empty(len(start), np.uint64)
    codes, at = _byte_codes(fold_case), 0
    while at < len(start):
        stop = max(at + 1, int(np.searchsorted(end, start[at] + SLICE_BYTES, side="right")))
        low, high = int(start[at]), int(end[stop - 1])
        power, inverse = _powers(max(SLICE_BYTES, high - low))
        sums = np.concatenate((np.zeros(1, np.uint64),
                               np.cumsum(codes[data[low:high]] * power[:high - low], dtype=np.uint64)))
        s, e = start[at:stop] - low, end[at:stop] - low
        out[at:stop] = (sums[e] - sums[s]) * inverse[s]
        at = stop
    return mix(out)


def words_of(texts: pa.Array, fold_case: bool = False, word_bytes: np.ndarray = _IS_WORD) -> Words:
    """Words of every text; null texts have none. ``fold_case`` makes A-Z equal a-z.

    ``word_bytes`` says of each byte whether it belongs to a word.
    """
    bounds = offsets_of(texts)
    joined = b"".join(x.as_buffer() for x in texts if x.is_valid)
    data = np.frombuffer(joined, np.uint8)
    inside = word_bytes[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, start, end, np.searchsorted(start, bounds), _hash_spans(data, start, end, fold_case))


def shingles_of(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, and each text's first run.

    A text of fewer words, but one at least, has its whole sequence as its only run.
    """
    n = len(hashes)
    count = np.diff(first)
    runs = np.where(count >= size, count - size + 1, (count > 0).astype(np.int64))
    bounds = np.concatenate(([0], np.cumsum(runs)))
    if not bounds[-1]:
        return np.empty(0, np.uint64), bounds
    rolled = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        rolled[:n - k] = rolled[:n - k] * np.uint64(_BASE) + hashes[k:]
    at = np.repeat(first[:-1] - bounds[:-1], runs) + np.arange(bounds[-1])
    out = rolled[at]
    for i in np.flatnonzero((count > 0) & (count < size)):
        value = int(count[i])
        for h in hashes[first[i]:first[i + 1]]:
            value = (value * _BASE + int(h)) % (1 << 64)
        out[bounds[i]] = value
    return mix(out), bounds
