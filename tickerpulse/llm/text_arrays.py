"""Whole Arrow columns of text as numpy arrays: words and their hashes, without a loop over rows.

A column of texts is one run of UTF-8 bytes plus offsets. The functions here find
the words of all texts in it at once and give each a 64-bit hash, so that shingles,
phrases and word statistics cost a few array operations per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; the arrays made for them take about forty times as much.
CHUNK_BYTES = 1 << 19

_BYTE = np.arange(256)
#: Bytes of words that end at white space (space, tab to carriage return).
SPACED = ~((_BYTE == 0x20) | ((_BYTE >= 9) & (_BYTE <= 13)))
#: Bytes of words made of ASCII letters and digits and everything beyond ASCII.
ALPHANUMERIC = (_BYTE >= 0x80) | ((_BYTE >= 48) & (_BYTE <= 57)) | ((_BYTE >= 65) & (_BYTE <= 90)) | ((_BYTE >= 97) & (_BYTE <= 122))
#: First characters of scripts written without blanks, and the first after them: Thai and Lao, Burmese, Khmer, Chinese and Japanese.
UNSPACED = np.array([0x0E00, 0x0F00, 0x1000, 0x10A0, 0x1780, 0x1800, 0x2E80, 0x3130, 0x3190, 0xA000, 0xF900, 0xFB00, 0xFF66, 0xFFA0, 0x1B000, 0x1B170, 0x20000, 0x40000])
#: A-Z to a-z, other bytes as they are.
LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_CODES = _CODES[LOWER]
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal, different ones different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = tables[0], tables[1]
    return _powers[0][:n], _powers[1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the column's texts and the offsets of each text in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of rows of about ``most`` bytes: first row, end row, bytes, offsets."""
    data, offsets = text_bytes(column)
    first = 0
    while first < len(offsets) - 1:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def _unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte of every character of a script written without blanks."""
    at = np.flatnonzero(data >= 0xE0)
    lead, second, third = (data[at + k].astype(np.int64) & 0x3F for k in range(3))
    long = data[at] >= 0xF0
    code = (lead & 0x0F) << 12 | second << 6 | third
    code[long] = (lead[long] & 0x07) << 18 | second[long] << 12 | third[long] << 6 | data[at[long] + 3] & 0x3F
    own = np.searchsorted(UNSPACED, code, "right") % 2 == 1
    return at[own], at[own] + 2 + long[own]


def words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray, split: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the place of each text's first word (one more at the end).

    With ``split``, each character of a script written without blanks is a word.
    """
    inside = kind[data]
    full = np.flatnonzero(np.diff(offsets))
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    begins[offsets[full]] = inside[offsets[full]]
    stops[offsets[full + 1] - 1] = inside[offsets[full + 1] - 1]
    if split:
        first, last = _unspaced(data)
        begins[first] = stops[last] = True
        stops[first[first > 0] - 1] |= inside[first[first > 0] - 1]
        after = last[last < len(data) - 1] + 1
        begins[after] |= inside[after]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word's bytes, by default with A-Z as a-z."""
    if not len(data):
        return np.zeros(len(starts), np.uint64)
    powers, inverse = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _CODES)[data] * powers, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def rolling(word_hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of ``size`` consecutive words from every word on, and whether those words lie in one text."""
    n = len(word_hashes)
    out, factor = np.full(n, size, np.uint64), 1
    for k in range(size):
        factor = factor * _BASE % (1 << 64)
        out[:max(n - k, 0)] += word_hashes[k:] * np.uint64(factor)
    left = np.repeat(first[1:], np.diff(first)) - np.arange(n)
    return mix(out), left >= size
