"""Counting keys over the whole corpus and telling every part of it the result.

The corpus is held in blocks of bounded size, one row each. A block sends its
distinct keys to the buckets that their highest bits name, a bucket compares what all
blocks have sent, and its answers go back to the blocks. So a key costs each
block one entry, however often it occurs there, and no task gathers more of a
frequent key than one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE = "block long, bucket long, keys binary, counts binary"
ANSWER = "block long, bucket long, answers binary"


def bucket_of(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """The bucket of each key; ascending keys have ascending buckets."""
    return (keys // np.uint64(((1 << 64) - 1) // n_buckets + (n_buckets > 1))).clip(max=n_buckets - 1).astype(np.int64)


def to_buckets(block: int, keys: np.ndarray, counts: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Messages of one block: ``keys`` (unsigned 64-bit, ascending, distinct) with a count each."""
    bucket = bucket_of(keys, n_buckets)
    begins = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = np.append(begins[1:], len(keys))
    counts = counts.astype("<i8")
    slices = list(zip(begins.tolist(), ends.tolist(), strict=True))
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(begins), block)), pa.array(bucket[begins]),
        pa.array([keys[a:b].tobytes() for a, b in slices], pa.binary()), pa.array([counts[a:b].tobytes() for a, b in slices], pa.binary()),
    ], names=["block", "bucket", "keys", "counts"])


def answered(blocks: DataFrame, ask: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
             decide: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """``blocks`` (a staged table) with ``answers``: a signed 64-bit number for each key that a block asked about, in order of the keys.

    ``ask`` turns rows of ``blocks`` into messages (``to_buckets``). ``decide`` gets the
    entries of all messages to a bucket: the number of the distinct key, its count, and
    whether it is the first entry of its key; it returns the answers in the same order.
    """
    def settled(messages: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(messages["keys"].to_pylist()), "<u8")
        counts = np.frombuffer(b"".join(messages["counts"].to_pylist()), "<i8")
        _, first, key = np.unique(keys, return_index=True, return_inverse=True)
        leads = np.zeros(len(keys), dtype=bool)
        leads[first] = True
        raw = decide(key, counts, leads).astype("<i8").tobytes()
        ends = np.cumsum([len(x) for x in messages["keys"].to_pylist()]).tolist()
        return pa.table([messages["block"], messages["bucket"], pa.array([raw[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)], pa.binary())], names=["block", "bucket", "answers"])

    return with_answers(blocks, blocks.mapInArrow(ask, MESSAGE).groupBy("bucket").applyInArrow(settled, ANSWER))


def with_answers(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """Bring the ``answers`` of all buckets back to the blocks that asked."""
    answers = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "answers"))).alias("answers"))
    return blocks.join(answers.select("block", F.col("answers.answers").alias("answers")), "block", "left")


def joined_answers(value: list[bytes] | None) -> np.ndarray:
    """The answers of one block as an array."""
    return np.frombuffer(b"".join(value or []), "<i8")
