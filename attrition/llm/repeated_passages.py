"""Deleting passages that occur in an earlier document, found with full-text indexes.

Equal passages must meet without comparing every document with all others. Every
window of words is therefore led by its rarest-looking short n-gram (the one with the
smallest hash), so equal windows have equal leads. Stretches of text around
leads that several documents share go to the shard that the lead names. Each
shard builds a compressed index of its stretches and streams all of them through
it; the index tells the first document of every window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.block_keys import ANSWER, answered, bucket_of, joined_answers, to_buckets, with_answers
from attrition.llm.text_arrays import Texts, mix, read_texts, shingles
from attrition.llm.word_index import WordIndex
from attrition.sources.work import stage

WINDOW = 13
LEAD = 5
#: Windows of one stretch; only texts that repeat themselves have more in a row with one lead.
MOST_WINDOWS = WINDOW - LEAD + 1
#: Text of a block of documents; a longer document has one of its own.
BLOCK_BYTES = 4 << 20
#: Around a lead with more different stretches than this, every window finds its shard by itself.
MOST_STRETCHES = 2000
_LAST = np.iinfo(np.int64).max


def in_blocks(docs: DataFrame) -> DataFrame:
    """Documents in blocks of about ``BLOCK_BYTES`` of text, one row each."""
    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, part in read_texts(batch.column(1), chunk_bytes=BLOCK_BYTES):
                n = len(part.offsets) - 1
                ids, texts = (batch.column(k).slice(first, n) for k in (0, 1))
                yield pa.RecordBatch.from_arrays([
                    pa.array([block]), *(pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), x) for x in (ids, texts))], names=["block", "ids", "texts"])
                block += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(gathered, "block long, ids array<bigint>, texts array<string>")


@dataclass(frozen=True)
class Stretches:
    """Runs of windows with the same lead: first window, number of windows, keys of the lead and of the words."""

    first: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    key: np.ndarray

    @classmethod
    def of(cls, texts: Texts, hashes: np.ndarray) -> tuple[Stretches, np.ndarray]:
        """All stretches of some texts with the ``hashes`` of their words, and the hash of the window that begins at each word."""
        grams, at = shingles(hashes, texts.text, LEAD)
        by_word = np.zeros(len(texts.text), np.uint64)
        by_word[at] = grams
        window_hash = np.zeros_like(by_word)
        n = max(0, len(by_word) - WINDOW + 1)
        for k, factor in ((0, 1), (4, 3), (WINDOW - LEAD, 5)):    # these n-grams hold all words of a window
            window_hash[:n] += np.uint64(factor) * by_word[k: k + n]
        least, width = by_word, 1
        while width < WINDOW - LEAD + 1:
            step = min(width, WINDOW - LEAD + 1 - width)
            least, width = np.minimum(least[: len(least) - step], least[step:]), width + step
        at = np.flatnonzero(texts.text[:n] == texts.text[len(texts.text) - n:])
        lead = least[at]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (lead[1:] != lead[:-1]) | (at[1:] != at[:-1] + 1)
        runs = np.flatnonzero(new)
        new |= (np.arange(len(at)) - runs[np.cumsum(new) - 1]) % MOST_WINDOWS == 0
        begins = np.flatnonzero(new)
        windows = np.diff(begins, append=len(at))
        return cls(at[begins], windows, mix(lead[begins]), _key(window_hash, at[begins], windows)), window_hash

    def where(self, chosen: np.ndarray) -> Stretches:
        return Stretches(self.first[chosen], self.windows[chosen], self.lead[chosen], self.key[chosen])


def _key(window_hash: np.ndarray, first: np.ndarray, windows: np.ndarray) -> np.ndarray:
    # The first and the last window hold all words between them.
    return mix(window_hash[first] + np.uint64(3) * mix(window_hash[first + windows - 1] + windows.astype(np.uint64)))


def _read_whole(column: pa.Array) -> tuple[Texts, np.ndarray]:
    """All texts of a column at once, with the hashes of their words."""
    parts, hashes, n_bytes = [], [], 0
    for first, part in read_texts(column):
        hashes.append(part.span_hashes(part.start, part.end))
        parts.append((part.data, part.offsets[1:] + n_bytes, part.start + n_bytes, part.end + n_bytes, (part.text + first).astype(np.int32)))
        n_bytes += len(part.data)
    data, ends, start, end, text = (np.concatenate(x) for x in zip(*parts, strict=True))
    return Texts(data, np.append(0, ends), start, end, text, np.empty(0, bool)), np.concatenate(hashes)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, Texts, np.ndarray, list]]:
    for batch in batches:
        for k in range(batch.num_rows):
            ids = batch.column("ids")[k].values.fill_null(_LAST).to_numpy()
            yield batch.column("block")[k].as_py(), ids, *_read_whole(batch.column("texts")[k].values), [batch.column(c)[k].as_py() for c in batch.schema.names[3:]]


def _ask_leads(n_buckets: int):
    """Each lead of a block with twice the number of its different stretches, and one more if several documents have it."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, texts, hashes, _ in _blocks(batches):
            found, _ = Stretches.of(texts, hashes)
            if not len(found.lead):
                continue
            order = np.lexsort((found.key, found.lead))
            lead, key, doc = found.lead[order], found.key[order], ids[texts.text[found.first[order]]]
            begins = np.flatnonzero(np.append(True, lead[1:] != lead[:-1]))
            different = np.add.reduceat(np.append(True, key[1:] != key[:-1]).astype(np.int64), begins)
            several = np.minimum.reduceat(doc, begins) < np.maximum.reduceat(doc, begins)
            yield to_buckets(block, lead[begins], 2 * different + several, n_buckets)
    return ask


def _judge_leads(key: np.ndarray, counts: np.ndarray, leads: np.ndarray) -> np.ndarray:
    """0: only one document has the lead; 1: several do; 2: and it stands in very many different stretches."""
    several = (np.bincount(key) > 1) | (np.bincount(key, counts & 1) > 0)
    return (several.astype(np.int64) * (1 + (np.bincount(key, counts >> 1) > MOST_STRETCHES)))[key]


def _shared_stretches(texts: Texts, hashes: np.ndarray, answers: np.ndarray) -> Stretches:
    """The stretches that other documents may share, with what leads them to their shard."""
    found, window_hash = Stretches.of(texts, hashes)
    if not len(found.lead):
        return found
    kind = answers[np.unique(found.lead, return_inverse=True)[1]]
    few, many = found.where(kind == 1), found.where(kind == 2)
    first = np.repeat(many.first, many.windows) + np.arange(many.windows.sum()) - np.repeat(np.cumsum(many.windows) - many.windows, many.windows)
    alone = Stretches(first, np.ones_like(first), mix(window_hash[first]), _key(window_hash, first, np.ones_like(first)))
    return Stretches(*(np.concatenate((getattr(few, c), getattr(alone, c))) for c in ("first", "windows", "lead", "key")))


def _distinct(found: Stretches, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """One of each different stretch in the order in which they are sent, and the number of each stretch in it."""
    order = np.lexsort((found.key, bucket_of(found.lead, n_buckets)))
    new = np.append(True, found.key[order][1:] != found.key[order][:-1])[: len(order)]
    number = np.empty(len(order), dtype=np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], number


def _send_stretches(n_buckets: int):
    """Messages with the text of each different stretch of a block and the smallest id of its documents there."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, texts, hashes, (answers,) in _blocks(batches):
            found = _shared_stretches(texts, hashes, joined_answers(answers))
            if not len(found.first):
                continue
            one, number = _distinct(found, n_buckets)
            doc = np.full(len(one), _LAST)
            np.minimum.at(doc, number, ids[texts.text[found.first]])
            data = texts.data.tobytes()
            begin, end = texts.start[found.first[one]], texts.end[found.first[one] + found.windows[one] + WINDOW - 2]
            spelled = pa.array([data[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)], pa.binary()).cast(pa.string())
            bucket = bucket_of(found.lead[one], n_buckets)
            begins = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            bounds = pa.array(np.append(begins, len(one)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(begins), block)), pa.array(bucket[begins]), pa.ListArray.from_arrays(bounds, spelled),
                pa.ListArray.from_arrays(bounds, pa.array(doc))], names=["block", "bucket", "stretches", "docs"])
    return send


def first_documents(messages: pa.Table) -> pa.Table:
    """Index the stretches of one shard and look up all their windows: the smallest document id that has each."""
    stretches, docs = (messages[c].combine_chunks() for c in ("stretches", "docs"))
    texts, hashes = _read_whole(stretches.flatten())
    words = np.unique(hashes, return_inverse=True)[1] + 1
    ends = np.searchsorted(texts.text, np.arange(1, len(texts.offsets)))
    sizes = np.diff(ends, prepend=0)
    key = _sequence_keys(words, ends, sizes)
    _, one, number = np.unique(key, return_index=True, return_inverse=True)
    doc = np.full(len(one), _LAST)
    np.minimum.at(doc, number, docs.flatten().to_numpy())
    own, own_ends = _taken(words, ends, sizes, one)
    index = WordIndex(own, own_ends, int(words.max()), WINDOW)
    found = index.smallest(doc, own, own_ends)
    # Each message gets one number per window of its stretches.
    windows = sizes - WINDOW + 1
    begins = (own_ends - sizes[one])[number]
    at = np.repeat(begins - (np.cumsum(windows) - windows), windows) + np.arange(windows.sum())
    raw = found[at].astype("<i8").tobytes()
    total = np.concatenate(([0], np.cumsum(windows)))
    bounds = (8 * total[stretches.offsets.to_numpy() - stretches.offsets[0].as_py()]).tolist()
    return pa.table([messages["block"], messages["bucket"], pa.array([raw[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())],
                    names=["block", "bucket", "answers"])


def _sequence_keys(words: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A number for each sequence of words that only equal ones share."""
    key = sizes.astype(np.uint64)
    for k in range(int(sizes.max())):
        inside = k < sizes
        key[inside] = mix(key[inside] * np.uint64(31) + words[(ends - sizes)[inside] + k].astype(np.uint64))
    return key


def _taken(words: np.ndarray, ends: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = sizes[chosen]
    own_ends = np.cumsum(size)
    return words[np.repeat(ends[chosen] - own_ends, size) + np.arange(own_ends[-1])], own_ends


def _delete(n_buckets: int):
    """What is left of the documents of a block once the windows that an earlier document has are gone."""
    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, texts, hashes, (answers, firsts) in _blocks(batches):
            covered = np.zeros(len(texts.start) + 1, dtype=np.int64)
            found = _shared_stretches(texts, hashes, joined_answers(answers))
            if len(found.first):
                firsts = joined_answers(firsts)
                one, number = _distinct(found, n_buckets)
                begins = np.cumsum(found.windows[one]) - found.windows[one]
                inside = np.arange(found.windows.sum()) - np.repeat(np.cumsum(found.windows) - found.windows, found.windows)
                window = np.repeat(found.first, found.windows) + inside
                earlier = firsts[np.repeat(begins[number], found.windows) + inside] < ids[texts.text[window]]
                np.add.at(covered, window[earlier], 1)
                np.add.at(covered, window[earlier] + WINDOW, -1)
            gone = np.cumsum(covered[:-1]) > 0
            n = len(ids)
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, mask=ids == _LAST), pa.array(texts.n_words), pa.array(np.bincount(texts.text[gone], minlength=n)), _joined(texts, ~gone),
            ], names=["doc_id", "n_words", "n_removed", "text"])
    return delete


def _joined(texts: Texts, kept: np.ndarray) -> pa.Array:
    """The kept words of each text with a blank between them."""
    start, end, text = texts.start[kept], texts.end[kept], texts.text[kept]
    follows = np.append(text[1:] == text[:-1], False)[: len(text)]    # white space follows a word that is not the last
    data = texts.data.copy()
    data[end[follows]] = 32
    edge = np.zeros(len(data) + 2, dtype=np.int8)
    edge[start] += 1
    edge[end + follows] -= 1
    inside = np.cumsum(edge[: len(data)], dtype=np.int8) > 0
    offsets = np.concatenate(([0], np.cumsum(inside, dtype=np.int64)))[texts.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data[inside].tobytes()))


def without_shared_passages(docs: DataFrame) -> DataFrame:
    """Each document without the words of ``WINDOW``-word windows that also begin in a document with a smaller id.

    Columns: ``doc_id``, ``n_words`` before, ``n_removed`` and ``text``, the words left with
    a blank between them. Windows are compared as they stand in the input, word by word;
    white space does not matter. A null text has no words and comes back empty. A
    null ``doc_id`` counts as larger than any; rows with one ``doc_id`` do not delete
    from each other. Only ``doc_id`` and ``text`` are used. Words are told apart by
    64-bit hashes.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = stage(in_blocks(docs), name="blocks", key="block", buckets=partitions)    # texts then stay where they are
    n_buckets = max(1, blocks.count())    # a shard then receives about as much text as a block has
    judged = answered(blocks, _ask_leads(n_buckets), _judge_leads).select("block", F.col("answers").alias("leads"))
    judged = stage(judged, name="leads")
    known = blocks.join(judged, "block")
    messages = known.mapInArrow(_send_stretches(n_buckets), "block long, bucket long, stretches array<string>, docs array<bigint>")
    found = with_answers(known, messages.groupBy("bucket").applyInArrow(first_documents, ANSWER))
    return found.select("block", "ids", "texts", "leads", "answers").mapInArrow(_delete(n_buckets), "doc_id long, n_words long, n_removed long, text string")


def documents_without_shared_passages(spark: SparkSession, source: str) -> DataFrame:
    """The whole table ``documents`` without shared passages: a digest in place of each text."""
    cleaned = without_shared_passages(spark.read.parquet(f"{source}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
