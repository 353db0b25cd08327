"""Words of many texts as flat NumPy arrays: spans, 64-bit hashes, window hashes.

A word is a longest run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return, so it can be found in UTF-8 bytes without decoding.
A word's hash adds up scrambled values of its bytes and their places; a window's hash is
polynomial in its words. Prefix sums give all of them in a few passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 16
"""Texts are handled in blocks of about this size, which bounds the temporary arrays."""

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
NO_LETTER = np.zeros(256, bool)
NO_LETTER[:128] = [not chr(b).isalpha() for b in range(128)]
"""ASCII bytes other than letters; as separators they leave words without punctuation."""
BYTE_VALUES = np.random.default_rng(20170331).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
"""A fixed random value for each byte; the same in every process."""
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
"""As BYTE_VALUES, with A-Z read as a-z."""

_PLACE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE, SECOND_BASE = 0xD6E8FEB86659FD93 | 5, 0xA0761D6478BD642F | 5
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _series(base: int, size: int) -> np.ndarray:
    terms = np.full(size, base, np.uint64)
    terms[0] = 1
    return np.cumprod(terms, dtype=np.uint64)


def _power(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n at least."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        have = tuple(_series(b, size) for b in (base, pow(base, -1, 2**64)))
        if size <= 64 * BLOCK_BYTES:
            _powers[base] = have
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; distinct values stay distinct."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of rows: first row, end row, bytes, bounds of each text in them.

    Null counts as empty. A block holds at least one text, however long.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + limit, "right")) - 1)
        yield lo, hi, data[bounds[lo]:bounds[hi]], bounds[lo:hi + 1] - bounds[lo]
        lo = hi


def spans(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each text (one entry more than texts)."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(bounds), np.int64)
    inside = ~separators[data]
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    full = np.flatnonzero(np.diff(bounds))
    start[bounds[full]] = inside[bounds[full]]
    end[bounds[full + 1] - 1] = inside[bounds[full + 1] - 1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash for each span of bytes; spans with the same start may differ in length.

    A polynomial in the bytes would give equal hashes to some long words of two letters,
    so each byte is scrambled together with its place in the word before the sum.
    """
    if not len(starts):
        return np.empty(0, np.uint64)
    place = np.ones(len(data), np.int64)
    place[:starts[0] + 1] = 0
    place[starts[1:]] = 1 - np.diff(starts)
    term = np.cumsum(place).view(np.uint64)
    term *= _PLACE
    term ^= values[data]
    term *= np.uint64(0xFF51AFD7ED558CCD)
    term ^= term >> np.uint64(32)
    term *= np.uint64(0xC4CEB9FE1A85EC53)
    term ^= term >> np.uint64(29)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(term, out=total[1:])
    return mix(total[ends] - total[starts])


def window_hashes(words: np.ndarray, size: int, base: int = _WORD_BASE) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes, by its first word."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    up, down = _power(base, len(words) + 1)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:len(words)], out=total[1:])
    return mix((total[size:] - total[:-size]) * down[:len(words) - size + 1])
