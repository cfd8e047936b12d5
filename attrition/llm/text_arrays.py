"""Words, lines and hashes of many texts at once, as flat numpy arrays.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return. Those are single bytes in UTF-8, so words are
found on the raw bytes of an Arrow string column without decoding it. A null
text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once: arrays of eight bytes per byte of text stay small.
CHUNK_BYTES = 1 << 20
LINE_FEED = 10

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[32, *range(9, 14)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), dtype=np.uint64)


def bytes_between(*spans: tuple[int, int]) -> np.ndarray:
    """Flags of the bytes in some ranges (both ends included), for ``read_texts``."""
    flags = np.zeros(256, dtype=bool)
    for first, last in spans:
        flags[first: last + 1] = True
    return flags


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finaliser of the splitmix generator)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_WEIGHTS = mix(np.arange(1000, 1064, dtype=np.uint64)) | np.uint64(1)


def _powers_to(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse modulo 2**64, ``n`` of each at least."""
    global _powers
    if _powers.shape[1] < n:
        rows = np.empty((2, 1 << (n - 1).bit_length()), dtype=np.uint64)
        rows[0], rows[1], rows[:, 0] = _BASE, pow(_BASE, -1, 1 << 64), 1
        _powers = np.cumprod(rows, axis=1, dtype=np.uint64)
    return _powers


@dataclass(frozen=True)
class Texts:
    """Some texts joined end to end, with their words."""

    data: np.ndarray      # bytes of all texts
    offsets: np.ndarray   # where each text begins, and the end
    start: np.ndarray     # first byte of each word
    end: np.ndarray       # byte after each word
    text: np.ndarray      # number of the text that each word is in
    is_word: np.ndarray   # per byte: inside a word

    @property
    def n_words(self) -> np.ndarray:
        return np.bincount(self.text, minlength=len(self.offsets) - 1)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        running = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return running[self.offsets[1:]] - running[self.offsets[:-1]]

    def span_hashes(self, start: np.ndarray, end: np.ndarray, fold: bool = False) -> np.ndarray:
        """64-bit hashes of the given byte ranges; equal bytes give equal hashes. ``fold``: A-Z count as a-z."""
        powers = _powers_to(len(self.data) + 1)
        codes = _CODES[_FOLD[self.data] if fold else self.data]
        codes *= powers[0, : len(codes)]
        running = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes, out=running[1:])
        return mix((running[end] - running[start]) * powers[1][start] + (end - start).astype(np.uint64))

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of each line (split at line feeds) that holds a word."""
        breaks = np.flatnonzero(self.data == LINE_FEED)
        start = np.concatenate((self.offsets[:-1], breaks + 1))
        end = np.concatenate((self.offsets[1:], breaks))
        start.sort()
        end.sort()
        words = np.concatenate(([0], np.cumsum(self.is_word, dtype=np.int64)))
        full = words[end] > words[start]
        start, end = start[full], end[full]
        return start, end, np.searchsorted(self.offsets, start, side="right") - 1


def read_texts(column: pa.Array | pa.ChunkedArray, between: np.ndarray = _WHITE, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, Texts]]:
    """Cut a string column into chunks of about ``chunk_bytes``; yield each chunk's first row number and texts.

    A text is never cut: one that is longer than a chunk forms its own. ``between``
    flags the bytes that separate words; white space does unless told otherwise.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    whole = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, side="right")) - 1)
        last = min(last, len(column))
        yield first, _texts(whole[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first], between)
        first = last


def _texts(data: np.ndarray, offsets: np.ndarray, between: np.ndarray) -> Texts:
    is_word = ~between[data]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    opens, closes = is_word.copy(), is_word.copy()
    opens[1:] &= ~is_word[:-1]
    closes[:-1] &= ~is_word[1:]
    opens[inner] = is_word[inner]
    closes[inner - 1] = is_word[inner - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Texts(data, offsets, start, end, np.searchsorted(offsets, start, side="right") - 1, is_word)


def shingles(hashes: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words, with the number of the word that each begins at."""
    if len(hashes) < n:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    size = len(hashes) - n + 1
    total = np.zeros(size, dtype=np.uint64)
    for k in range(n):
        total += hashes[k: k + size] * _WEIGHTS[k]
    at = np.flatnonzero(text[:size] == text[n - 1:])
    return mix(total[at]), at


def sorted_sets(values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each text, in order of text and value."""
    order = np.argsort(values, kind="stable")
    order = order[np.argsort(text[order].astype(np.int32), kind="stable")]
    values, text = values[order], text[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], text[new]
