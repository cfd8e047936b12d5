"""Packing tokenised documents into sequences of equal length with little padding.

Documents are cut into pieces that fit a sequence. How many pieces there are of
each length is all that planning needs: lengths are placed longest first, each
into the emptiest sequences that still have room, and sequences with the same
contents are handled as one pattern with a count. The pieces of a length are then
numbered, and their numbers lead them to their places in the patterns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.running_totals import with_running_totals
from attrition.llm.tokens import encoder
from attrition.sources.work import stage

SEQUENCE_TOKENS = 1024
#: Id put after the tokens of each document.
END_ID = 0


def document_pieces(docs: DataFrame, most: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``most`` ids.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit numbers) and ``doc_tokens``
    (ids of the whole document, with the one that ends it). A null or empty text
    has the end id alone. ``vocabulary`` is a folder on every executor.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0)
            for first, ids, bounds in encoder(vocabulary).encode(batch.column(1)):
                n = len(bounds) - 1
                ids = np.insert(ids, bounds[1:], END_ID).astype("<u4")
                bounds = bounds + np.arange(n + 1)
                tokens = np.diff(bounds)
                pieces = -(-tokens // most)
                doc = np.repeat(np.arange(n), pieces)
                start = (np.arange(len(doc)) - (np.cumsum(pieces) - pieces)[doc]) * most
                length = np.minimum(tokens[doc] - start, most)
                begin = bounds[doc] + start
                raw = ids.tobytes()
                yield pa.RecordBatch.from_arrays([
                    doc_ids.take(pa.array(doc + first)), pa.array(start), pa.array(length),
                    pa.array([raw[a:b] for a, b in zip((begin * 4).tolist(), ((begin + length) * 4).tolist(), strict=True)], pa.binary()),
                    pa.array(tokens[doc]),
                ], names=["doc_id", "start", "length", "ids", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long")


@dataclass(frozen=True)
class Places:
    """Runs of pieces of one length that fill the same place in consecutive sequences, ordered by length and rank."""

    length: np.ndarray
    rank: np.ndarray       # number of the run's first piece among those of its length
    sequence: np.ndarray   # sequence of the first piece
    offset: np.ndarray     # tokens before the piece in its sequence

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (self.length << 48) | self.rank
        run = np.searchsorted(key, (length << 48) | rank, side="right") - 1
        return self.sequence[run] + rank - self.rank[run], self.offset[run]


def plan_patterns(histogram: dict[int, int], most: int = SEQUENCE_TOKENS) -> list[tuple[int, list[int]]]:
    """Packing patterns: how many sequences hold which lengths. The emptiest sequences are filled first."""
    by_room: dict[int, list[tuple[int, list[int]]]] = {}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r, patterns in by_room.items() if patterns), default=-1)
            count, held = by_room[room].pop() if room >= length else (left, [])
            room = room if held else most
            used = min(left, count)
            if used < count:
                by_room[room].append((count - used, held))
            by_room.setdefault(room - length, []).append((used, [*held, length]))
            left -= used
    return [pattern for room in sorted(by_room) for pattern in by_room[room]]


def places(patterns: list[tuple[int, list[int]]]) -> Places:
    """Give the pieces of each length their places, in the order of the patterns."""
    runs, next_rank, sequence = [], {}, 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rank = next_rank.get(length, 0)
            runs.append((length, rank, sequence, offset))
            next_rank[length] = rank + count
            offset += length
        sequence += count
    return Places(*np.array(sorted(runs), dtype=np.int64).reshape(-1, 4).T)


def pack(pieces: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``start`` and ``length`` (1 to ``most``).

    Rows may repeat; each gets a place of its own. Other columns are kept. Only the
    number of pieces per length reaches the driver. ``pieces`` is read twice and
    should be cheap to read.
    """
    histogram = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    planned = places(plan_patterns(histogram, most))

    ranked = with_running_totals(pieces, ["length"], ["doc_id", "start"], "length", "_before", "_rank")
    names = [*pieces.columns, "sequence_id", "offset"]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "_rank"))
            found = planned.find(length.astype(np.int64), rank)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found)], names=names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return ranked.select(*pieces.columns, "_rank").mapInArrow(placed, schema)


def pack_documents(docs: DataFrame, most: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """All pieces of ``docs`` with their token ids and places, one row per piece.

    The ``ids`` of a sequence's pieces, joined in order of ``offset``, are the sequence.
    """
    pieces = stage(document_pieces(docs, most, vocabulary).withColumn("_piece", F.monotonically_increasing_id()), name="pieces")
    found = pack(pieces.select("_piece", "doc_id", "start", "length"), most)      # the ids need not move to be numbered
    return pieces.join(found.select("_piece", "sequence_id", "offset").hint("shuffle_hash"), "_piece").drop("_piece")


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Pack the whole table ``documents``: places of all pieces, with a checksum in place of their ids."""
    pieces = document_pieces(spark.read.parquet(f"{source}/documents.parquet"))
    return pack(stage(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), name="pieces"))
