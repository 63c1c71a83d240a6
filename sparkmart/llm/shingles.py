"""Words and word shingles of whole texts as 64-bit hashes, for an Arrow column at a time.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return; A-Z count as a-z.  All of these are single bytes in UTF-8, so the words of a
column are found and hashed as one array of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in blocks of about so many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_MIX = _U(0xD6E8FEB86659FD93)
_HALF = _U(32)


def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    """A random value for each byte, equal for A-Z and a-z, and whether it belongs to words."""
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    solid = np.ones(256, dtype=bool)
    solid[[0x20, *range(0x09, 0x0E)]] = False
    return values, solid


_VALUES, _SOLID = _byte_values()
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, at least ``size`` of each."""
    if len(_powers["up"]) < size:
        size = max(size, BLOCK_BYTES + 1)
        for name, factor in (("up", _BASE), ("down", _U(pow(int(_BASE), -1, 1 << 64)))):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    values = (values ^ (values >> _HALF)) * _MIX
    values = (values ^ (values >> _HALF)) * _MIX
    return values ^ (values >> _HALF)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each stretch of bytes from ``starts`` to ``ends``, the last byte included."""
    up, down = _power_tables(len(data))
    terms = _VALUES[data] * up[: len(data)]
    sums = np.cumsum(terms)
    return mix((sums[ends] - sums[starts] + terms[starts]) * down[starts])


def _block_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in ``data``, and where each text's words begin and end among them."""
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(bounds), dtype=np.int64)
    solid = _SOLID[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    first[inner], last[inner - 1] = solid[inner], solid[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return span_hashes(data, starts, ends), np.searchsorted(starts, bounds)


def _windows(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per window of ``width`` consecutive words."""
    count = len(words) - width + 1
    out = np.full(count, width, dtype=np.uint64)
    for k in range(width):
        out = (out ^ words[k : k + count]) * _BASE
        out ^= out >> _HALF
    return mix(out)


def shingle_lists(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each text, one hash per window of ``width`` words, in order.

    A text with fewer words is one window; a null text or one without words has none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, side="right")) - 1)
        words, bounds = _block_words(data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start])
        windows = _windows(words, width) if len(words) >= width else words[:0]
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= width:
                yield windows[a : b - width + 1]
            else:
                yield _windows(words[a:b], b - a) if b > a else words[:0]
        start = end


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    ordered = np.sort(hashes)
    keep = np.ones(len(ordered), dtype=bool)
    keep[1:] = ordered[1:] != ordered[:-1]
    return ordered[keep]


def shared(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted distinct sets."""
    both = np.sort(np.concatenate([a, b]), kind="stable")
    return int(np.count_nonzero(both[1:] == both[:-1]))
