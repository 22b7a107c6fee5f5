"""Words of many texts at once: byte-wise splitting and 64-bit word hashes with NumPy.

A text is UTF-8, so a class of bytes describes a class of characters as long as it
treats all bytes from 0x80 alike. ``A-Z`` and ``a-z`` hash alike; other letters keep
their case. Two different words get the same hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at a time; bounds the working memory of a task, not the texts.
SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
#: Words are runs of anything but the ASCII white space 0x20 and 0x09-0x0D.
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Words are runs of ASCII letters, digits and non-ASCII characters.
LETTERS_DIGITS = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_VALUES = mix((_BYTES.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))
_VALUES[0x41:0x5B] = _VALUES[0x61:0x7B]
_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_POWERS[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps)
    return _POWERS


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows with about ``limit`` bytes: first row, the bytes, and the offsets of the rows in them.

    A null is an empty text. A text longer than ``limit`` comes whole, on its own.
    """
    if not len(texts):
        return
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(at, at[row] + limit, side="right")) - 1)
        yield row, data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word, with the total at the end."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = word_bytes[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return _hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + SLICE_BYTES, side="right")))
        values = _VALUES[data[base : ends[j - 1]]]
        power, inverse = _powers(len(values))
        total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[: len(values)], out=total[1:])
        first = starts[i:j] - base
        out[i:j] = (total[ends[i:j] - base] - total[first]) * inverse[first]
        i = j
    return mix(out)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; of all words if there are fewer, and none of none."""
    size = min(size, len(words))
    if not size:
        return words[:0]
    last = len(words) - size + 1
    out = words[:last].copy()
    for i in range(1, size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[i : last + i]
    return mix(out)
