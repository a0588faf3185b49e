"""Texts of an Arrow column as byte arrays: word positions and span hashes.

A batch's texts lie behind each other in one UTF-8 buffer. These helpers find
words and hash any stretch of the buffer with array operations, so a task never
builds a Python string for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
SPACE = 0x20

_BASE = 0x9E3779B97F4A7C15
_MODULUS = 1 << 64


def separators(kept: str) -> np.ndarray:
    """Which byte values end a word.

    ``kept`` is ``"visible"`` (everything but space and the control characters
    tab to carriage return) or ``"alphanumeric"`` (ASCII letters and digits and
    every character beyond ASCII).
    """
    table = np.zeros(256, dtype=bool)
    if kept == "visible":
        table[[0x20, *range(0x09, 0x0E)]] = True
    else:
        table[:0x80] = True
        for first, last in (("0", "9"), ("A", "Z"), ("a", "z")):
            table[ord(first) : ord(last) + 1] = False
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all others."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random-looking value for each byte; A-Z share those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = _byte_values()
_powers: dict[str, np.ndarray] = {}


def _power(base: int, length: int, name: str) -> np.ndarray:
    known = _powers.get(name)
    if known is None or len(known) < length:
        size = max(length, CHUNK_BYTES)
        known = np.full(size, base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if length <= CHUNK_BYTES:
            _powers[name] = known
    return known[:length]


def fold_latin(buffer: np.ndarray) -> np.ndarray:
    """Lower the capitals with diacritics of Western European texts, such as É; a copy."""
    follows = np.zeros(len(buffer), dtype=bool)
    follows[1:] = buffer[:-1] == 0xC3
    capital = follows & (buffer >= 0x80) & (buffer <= 0x9E) & (buffer != 0x97)
    return buffer + capital * np.uint8(0x20)


class SpanHash:
    """Hashes of any byte spans of one buffer, A-Z counting as a-z."""

    def __init__(self, buffer: np.ndarray) -> None:
        size = len(buffer) + 1
        self._sums = np.zeros(size, dtype=np.uint64)
        np.cumsum(_VALUES[buffer] * _power(_BASE, size, "up")[1:], out=self._sums[1:])
        self._inverse = _power(pow(_BASE, -1, _MODULUS), size, "down")

    def __call__(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[begin]) * self._inverse[begin])


def chunks(
    column: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``limit`` bytes.

    Yields the row of the first text, the UTF-8 buffer and each text's offset in
    it, with the end as last entry. Null texts count as empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offset_data, text_data = column.buffers()
    offsets = np.frombuffer(offset_data, dtype=np.int64)
    offsets = offsets[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(text_data or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def words(
    buffer: np.ndarray, offsets: np.ndarray, separator: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word, and the number of words before each text."""
    inside = np.zeros(len(buffer) + 2, dtype=bool)
    inside[1:-1] = ~separator[buffer]
    edge = np.zeros(len(buffer) + 1, dtype=bool)
    edge[offsets] = True
    begin = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return begin, end, np.searchsorted(begin, offsets)


_PUNCTUATION = separators("alphanumeric")
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
_TEXT_END = 0x0A


def spaced_words(buffer: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case words with one space before and after each, texts ended by a line break.

    Returns the new buffer and where each text starts in it.
    """
    begin, end, first = words(buffer, np.append(offsets, len(buffer)), _PUNCTUATION)
    counts = np.diff(first)
    lengths = end - begin
    before = np.repeat(np.arange(len(counts)), counts) * 2 + np.arange(len(begin)) + 1
    target = np.concatenate([[0], np.cumsum(lengths)[:-1]]) + before if len(begin) else begin
    spaced = np.full(int(lengths.sum()) + len(begin) + 2 * len(counts), SPACE, dtype=np.uint8)
    shift = np.repeat(target - begin, lengths)
    inside = np.flatnonzero(~_PUNCTUATION[buffer])
    spaced[inside + shift] = _FOLD[buffer[inside]]
    word_bytes = np.concatenate([[0], np.cumsum(lengths)])
    starts = word_bytes[first[:-1]] + first[:-1] + 2 * np.arange(len(counts))
    ends = word_bytes[first[1:]] + first[1:] + 2 * np.arange(len(counts)) + 1
    spaced[ends] = _TEXT_END
    return spaced, starts
