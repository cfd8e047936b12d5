"""A compressed full-text index over sequences of words, held as numpy arrays.

The index is a Burrows-Wheeler transform of the words in a wavelet matrix: one
row of bits per bit of a word's number, with running counts. A search starts at the
last word of a pattern and narrows the range of matching suffixes by one word
at a time, for many patterns at once.
"""

from __future__ import annotations

import numpy as np

_ALL = ~np.uint64(0)


class BitRow:
    """Packed bits that tell how many are set before a place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int32)))[:-1].astype(np.int32)

    def count(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = ~(_ALL << (at & 63).astype(np.uint64))
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class WaveletMatrix:
    """A sequence of numbers that tells how often a number occurs before a place."""

    def __init__(self, values: np.ndarray, n_values: int):
        self.levels: list[tuple[int, BitRow, int]] = []
        for level in range(max(1, int(n_values - 1).bit_length()) - 1, -1, -1):
            bits = (values >> level) & 1
            zeros = len(values) - int(bits.sum())
            self.levels.append((level, BitRow(bits), zeros))
            values = np.concatenate((values[bits == 0], values[bits == 1]))
        first = np.flatnonzero(np.diff(values, prepend=-1))
        self.begins = np.zeros(n_values, dtype=np.int64)     # where each number's run begins below the last level
        self.begins[values[first]] = first

    def count(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, row, zeros in self.levels:
            ones = row.count(at)
            at = np.where((value >> level) & 1, zeros + ones, at - ones)
        return at - self.begins[value]


class WordIndex:
    """Index over sequences of words, all at least ``length`` long, to find stretches of ``length`` words.

    ``words`` holds all sequences end to end as numbers from 1 to ``n_words``;
    ``ends`` are the places after each one's last word.
    """

    def __init__(self, words: np.ndarray, ends: np.ndarray, n_words: int, length: int):
        self.length = length
        sizes = np.diff(ends, prepend=0)
        longest = int(sizes.max(initial=1))
        text = np.insert(words, ends, 0)                     # 0 ends a sequence
        order, span = text.astype(np.int64), 1               # order of the suffixes by their first `span` words
        part = (order, 1)
        while span <= longest:
            order, span = _lengthened(order, span)
            if span <= length:
                part = (order, span)
        self.suffixes = np.argsort(order, kind="stable")
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=n_words + 1))))
        self.before = WaveletMatrix(text[self.suffixes - 1], n_words + 1)
        new = np.arange(len(text)) == 0
        for place in {*range(0, length - part[1], part[1]), length - part[1]}:
            own = _shifted(part[0], place)[self.suffixes]
            new[1:] |= own[1:] != own[:-1]
        self.stretch = np.cumsum(new) - 1                    # suffixes that begin with the same `length` words
        self.begins = np.flatnonzero(new)
        self.sequence = np.repeat(np.arange(len(ends)), sizes + 1)[self.suffixes]

    def narrow(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that begin with ``word`` and go on as those from ``low`` to ``high``."""
        return self.smaller[word] + self.before.count(word, low), self.smaller[word] + self.before.count(word, high)

    def smallest(self, values: np.ndarray, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each stretch of ``length`` words in some sequences, the smallest of ``values`` among the indexed sequences that hold it.

        ``values`` has one number per indexed sequence. The result has a place per word,
        that of the stretch's first; other places, and those of stretches that the index
        lacks, hold the highest number.
        """
        least = np.minimum.reduceat(values[self.sequence], self.begins)
        found = np.full(len(words), np.iinfo(np.int64).max)
        sizes = np.diff(ends, prepend=0)
        longest_first = np.argsort(-sizes, kind="stable")
        last, sizes = ends[longest_first] - 1, sizes[longest_first]
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.suffixes))
        for step in range(int(sizes.max(initial=0))):
            n = int(np.searchsorted(-sizes, -step, side="left"))     # sequences with more than `step` words
            at = last[:n] - step
            low, high = self.narrow(words[at], low[:n], high[:n])
            if step + 1 >= self.length:
                held = high > low
                found[at[held]] = least[self.stretch[low[held]]]
        return found


def _shifted(order: np.ndarray, by: int) -> np.ndarray:
    return np.concatenate((order[by:], np.zeros(min(by, len(order)), order.dtype)))


def _lengthened(order: np.ndarray, span: int) -> tuple[np.ndarray, int]:
    """The order by as many times ``span`` words as fit one 64-bit key."""
    bits = max(1, int(order.max(initial=0)).bit_length())
    times = max(2, min(63 // bits, 5))
    key = order.copy()
    for k in range(1, times):
        key = (key << bits) | _shifted(order, k * span)
    return np.unique(key, return_inverse=True)[1], times * span
