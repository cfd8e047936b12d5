"""Token ids of many texts with a byte-level BPE vocabulary, each distinct word encoded once.

The vocabulary splits a text into words with at most one blank before them, and
runs of white space; no token crosses these pieces. So the pieces of a batch are
found on its bytes, new ones are encoded by the ``tokenizers`` library, and the
ids of a text are put together from those of its pieces. Strings that the vocabulary
reserves, such as its end-of-text mark, become their own ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from attrition.llm.text_arrays import Texts, read_texts

VOCABULARY = "byte_bpe_50k.json"
#: White space outside ASCII.
_WIDE_WHITE = "[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: Pieces that can be encoded together, one per line.
_PLAIN = re.compile(r" ?\S+")
#: Pieces remembered by one Python worker.
REMEMBERED = 1 << 20


class Encoder:
    """Encodes texts; remembers the pieces it has met, up to ``REMEMBERED``."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([_WIDE_WHITE, *special])     # texts that hold one of these are encoded as they are
        self.line_feed = self._ids("\n")[0]
        self._forget()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)       # hashes of pieces, ascending
        self.place = np.empty((2, 0), np.int64)   # where each one's ids begin in `ids`, and how many there are
        self.ids = np.empty(0, np.uint32)

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Chunks of a string column: number of the first row, all ids, and where each row's ids begin and end."""
        wide = pc.fill_null(pc.match_substring_regex(column, self.whole), False).to_numpy(zero_copy_only=False)
        for first, texts in read_texts(column):
            n = len(texts.offsets) - 1
            ids, bounds = self._encode(texts)
            for k in np.flatnonzero(wide[first: first + n]):
                own = self._ids(column[first + int(k)].as_py())
                ids = np.concatenate((ids[: bounds[k]], own, ids[bounds[k + 1]:]))
                bounds[k + 1:] += len(own) - (bounds[k + 1] - bounds[k])
            yield first, ids, bounds

    def _encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        start = pieces(texts)
        end = np.append(start[1:], len(texts.data))
        hashes, at, piece = np.unique(texts.span_hashes(start, end), return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > REMEMBERED:
            self._forget()
        where = np.searchsorted(self.known, hashes)
        new = np.append(self.known, np.uint64(0))[where] != hashes
        new |= where == len(self.known)
        if new.any():
            self._learn(texts.data.tobytes(), hashes[new], start[at[new]], end[at[new]], where[new])
            where = np.searchsorted(self.known, hashes)
        begin, count = self.place[:, where[piece]]
        total = np.concatenate(([0], np.cumsum(count)))
        ids = self.ids[np.repeat(begin - total[:-1], count) + np.arange(total[-1])]
        return ids, total[np.searchsorted(start, texts.offsets)]

    def _learn(self, data: bytes, hashes: np.ndarray, start: np.ndarray, end: np.ndarray, where: np.ndarray) -> None:
        found = [data[a:b].decode("utf-8", "replace") for a, b in zip(start.tolist(), end.tolist(), strict=True)]
        plain = np.array([_PLAIN.fullmatch(x) is not None for x in found])
        # A line feed between two words is always a token of its own, so one call encodes them all.
        ids = self._ids("\n".join(x for x, p in zip(found, plain, strict=True) if p)) if plain.any() else np.empty(0, np.uint32)
        breaks = np.flatnonzero(ids == self.line_feed)
        begin, count = np.empty((2, len(found)), dtype=np.int64)
        if plain.any():
            begin[plain] = np.concatenate(([0], breaks + 1))
            count[plain] = np.append(breaks, len(ids)) - begin[plain]
        others = [self._ids(found[k]) for k in np.flatnonzero(~plain)]
        count[~plain] = [len(x) for x in others]
        begin[~plain] = len(ids) + np.cumsum(count[~plain]) - count[~plain]
        self.known = np.insert(self.known, where, hashes)
        self.place = np.insert(self.place, where, np.stack((begin + len(self.ids), count)), axis=1)
        self.ids = np.concatenate((self.ids, ids, *others))


def pieces(texts: Texts) -> np.ndarray:
    """Where the pieces of some texts begin: words with the blank before them, and the white space in between."""
    begins = texts.offsets[:-1]
    previous = np.concatenate(([0], texts.end[:-1])) if len(texts.start) else texts.start
    previous = np.maximum(previous, begins[texts.text])   # where the white space before each word begins
    gap = texts.start > previous
    blank = gap & (texts.data[texts.start - 1] == 32)
    word = texts.start - blank
    last = texts.start[gap & ~blank] - 1                   # a last white space that is no blank stands alone
    all_begins = np.sort(np.concatenate(
        (word, previous[word > previous], last, texts.end[_last_words(texts)], begins[np.diff(texts.offsets) > 0])))
    return all_begins[np.diff(all_begins, prepend=-1) > 0]


def _last_words(texts: Texts) -> np.ndarray:
    """The last word of each text that has white space after it."""
    last = np.flatnonzero(np.append(texts.text[1:] != texts.text[:-1], True)) if len(texts.text) else texts.text
    return last[texts.end[last] < texts.offsets[texts.text[last] + 1]]


@lru_cache(maxsize=2)
def encoder(folder: str | None = None) -> Encoder:
    """The encoder of this process; ``folder`` holds the vocabulary and defaults to ``TOKENIZER_DIR`` of the process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))
