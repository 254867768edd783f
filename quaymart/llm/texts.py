"""Byte-level views of Arrow text arrays, and word hashing over whole arrays of words.

The functions run inside Spark tasks.  They work on blocks of whole texts, so
that the memory a task needs follows the block size and its longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20

_SPAN = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.r_[np.uint64(1), np.full(_SPAN, _BASE, np.uint64)])
_INVERSES = np.cumprod(np.r_[np.uint64(1), np.full(_SPAN, pow(_BASE, -1, 1 << 64), np.uint64)])

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

# Bytes of words: digits, lower-case letters and every byte of a non-ASCII character.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[48:58] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after the other, and each text's offsets; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: first and last row, bytes and offsets."""
    data, offsets = utf8(texts)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + size, "right")) - 1)
        yield a, b, data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        a = b


def word_spans(data: np.ndarray, offsets: np.ndarray, member: np.ndarray = WORD_BYTES
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every maximal run of member bytes, and each text's first word number."""
    inside = member[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]
    for edge, at in ((first, offsets[:-1][full]), (last, offsets[1:][full] - 1)):
        edge[at] = inside[at]
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + 1, np.searchsorted(start, offsets)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes; the spans are given in order and do not overlap."""
    out, a = np.zeros(len(start), np.uint64), 0
    while a < len(start):
        b = max(a + 1, int(np.searchsorted(end, start[a] + _SPAN, "right")))
        for at in range(start[a], end[b - 1], _SPAN):
            part = data[at:min(at + _SPAN, end[b - 1])]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum((part + np.uint64(1)) * _POWERS[:len(part)], out=sums[1:])
            if b > a + 1 or len(part) == end[a] - start[a]:
                s = start[a:b] - at
                out[a:b] = (sums[end[a:b] - at] - sums[s]) * _INVERSES[s]
            else:  # one span of more than _SPAN bytes, piece by piece
                out[a] = out[a] * _POWERS[_SPAN] + sums[-1]
        a = b
    return _mix(out)


def combine(*hashes: np.ndarray) -> np.ndarray:
    """One hash for each row of several hashes; their order counts."""
    out = np.full(len(hashes[0]), len(hashes), np.uint64)
    for h in hashes:
        out = _mix(out * np.uint64(_BASE) + h)
    return out


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values
