"""Phrases whose words occur together more often than their parts suggest.

Frequent phrases are mined as sets are in relational mining: the occurrences of
all words are written down in order of piece and position; occurrences at
adjacent positions of a piece are merged into longer ones, counted by phrase, and
only those of frequent phrases are extended by a further word.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.llm.block_keys import answered, joined_answers, to_buckets
from attrition.llm.text_arrays import Texts, bytes_between, mix, read_texts
from attrition.sources.work import drop_staged, stage

MIN_COUNT = 30
MOST_WORDS = 4
TOP = 2000
#: A phrase goes if a longer one around it has so many hundredths of its occurrences.
COVERED_PERCENT = 80
#: Words of one language that a block of occurrences holds, or more if a single text does.
BLOCK_WORDS = 1 << 19
#: Rows whose texts are copied at once.
SLICE = 500
NO_LANGUAGE = "und"

#: Bytes that end a piece of text: marks and line ends. Blanks and tabs separate words inside it.
_ENDS_PIECE = bytes_between((10, 13)) | np.isin(np.arange(256), list(b".,;:!?"))
_BETWEEN_WORDS = _ENDS_PIECE | bytes_between((9, 9), (32, 32))
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_WEIGHTS = mix(np.arange(1, MOST_WORDS + 1, dtype=np.uint64)) | np.uint64(1)

#: One row per block: distinct words, and per occurrence in order the word's number, the gap to the place before, and whether a frequent phrase begins there.
#: Words of one piece have adjacent places; between pieces one place stays empty.
OCCURRENCES = "block long, lang string, n_words long, vocabulary array<string>, words binary, gaps binary, begins binary"
FOUND = "found array<struct<phrase: string, a: bigint>>"


def occurrences(docs: DataFrame) -> DataFrame:
    """The words of all texts (A-Z as a-z), by language, as blocks of occurrences."""
    def collected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: dict[str, list] = defaultdict(list)
        sizes: dict[str, int] = defaultdict(int)
        for batch in (batch.slice(first, SLICE) for batch in batches for first in range(0, batch.num_rows, SLICE)):
            texts, langs = batch.column(0), np.array(batch.column(1).to_pylist(), dtype=object)
            for lang in dict.fromkeys(langs.tolist()):
                for _, part in read_texts(texts.filter(pa.array(langs == lang)), _BETWEEN_WORDS):
                    if len(part.start):
                        held[lang].append(_places(part))
                        sizes[lang] += len(part.start)
                    if sizes[lang] >= BLOCK_WORDS:
                        yield _block(number, lang, held.pop(lang))
                        number, sizes[lang] = number + 1, 0
            if sum(sizes.values()) > 2 * BLOCK_WORDS:   # many languages
                lang = max(sizes, key=sizes.get)
                yield _block(number, lang, held.pop(lang))
                number, sizes[lang] = number + 1, 0
        for lang, parts in held.items():
            yield _block(number, lang, parts)
            number += 1

    return docs.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang")).mapInArrow(collected, OCCURRENCES)


def _places(texts: Texts) -> tuple:
    """Hash, text and gap of each word of some texts."""
    ends = np.concatenate(([0], np.cumsum(_ENDS_PIECE[texts.data], dtype=np.int64)))
    new_piece = np.ones(len(texts.start), dtype=bool)
    new_piece[1:] = (ends[texts.start[1:]] > ends[texts.end[:-1]]) | (texts.text[1:] != texts.text[:-1])
    hashes, first, word = np.unique(texts.span_hashes(texts.start, texts.end, fold=True), return_index=True, return_inverse=True)
    return hashes, _spelled(texts, first), word.astype(np.int32), 1 + new_piece.astype("<i4")


def _spelled(texts: Texts, words: np.ndarray) -> pa.Array:
    """Some words of the texts in small letters."""
    start, size = texts.start[words], texts.end[words] - texts.start[words]
    offsets = np.concatenate(([0], np.cumsum(size)))
    data = _FOLD[texts.data[np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])]]
    return pa.StringArray.from_buffers(len(words), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _block(number: int, lang: str, parts: list[tuple]) -> pa.RecordBatch:
    hashes, first, code = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_inverse=True)
    shift = np.cumsum([0, *(len(p[0]) for p in parts[:-1])])
    words = np.concatenate([code[p[2] + s] for p, s in zip(parts, shift, strict=True)])
    spelled = pa.concat_arrays([p[1] for p in parts]).take(pa.array(first))
    return _row(number, lang, len(words), spelled, words, np.concatenate([p[3] for p in parts]), np.ones(len(words), bool))


def _row(block: int, lang: str, n_words: int, vocabulary: pa.Array, words: np.ndarray, gaps: np.ndarray, begins: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array([block]), pa.array([lang]), pa.array([n_words]), pa.ListArray.from_arrays(pa.array([0, len(vocabulary)], pa.int32()), vocabulary),
        pa.array([words.astype("<i4").tobytes()]), pa.array([gaps.astype("<i4").tobytes()]), pa.array([begins.astype(np.uint8).tobytes()]),
    ], names=["block", "lang", "n_words", "vocabulary", "words", "gaps", "begins"])


class Phrases:
    """The phrases of ``length`` words in a row of the table of occurrences, joined from shorter ones at adjacent places."""

    def __init__(self, row: dict, length: int):
        self.row, self.length = row, length
        self.words = np.frombuffer(row["words"], "<i4")
        self.places = np.cumsum(np.frombuffer(row["gaps"], "<i4"), dtype=np.int64)
        begins = np.frombuffer(row["begins"], np.uint8).astype(bool)
        if length > 1:   # a phrase is as frequent as both shorter ones in it at most
            begins = begins.copy()
            begins[:-1] &= begins[1:] | (length == 2)
            begins[max(0, len(begins) - length + 1):] = False
            begins[: len(begins) - length + 1] &= self.places[length - 1:] - self.places[: len(begins) - length + 1] == length - 1
        self.at = np.flatnonzero(begins)
        spelled = pa.concat_arrays([pa.array([row["lang"]]), row["vocabulary"]])
        _, texts = next(read_texts(spelled, chunk_bytes=1 << 60))
        hashes = texts.span_hashes(texts.offsets[:-1], texts.offsets[1:])
        keys = np.full(len(self.at), hashes[0] * np.uint64(2 * length + 1))
        for k in range(length):
            keys += hashes[1:][self.words[self.at + k]] * _WEIGHTS[k]
        self.keys, self.first, self.phrase, self.counts = np.unique(mix(keys), return_index=True, return_inverse=True, return_counts=True)

    def spelled(self, numbers: np.ndarray) -> pa.Array:
        """The words of some phrases with a blank between them."""
        at = self.at[self.first[numbers]]
        words = [self.row["vocabulary"].take(pa.array(self.words[at + k])) for k in range(self.length)]
        return pc.binary_join_element_wise(*words, " ")

    def kept(self, totals: np.ndarray) -> pa.RecordBatch:
        """The row with the words of frequent phrases only, and the phrases that this block is to spell out."""
        told = np.flatnonzero(totals < 0)
        found = pa.StructArray.from_arrays([self.spelled(told), pa.array(-totals[told])], names=["phrase", "a"])
        begins = np.zeros(len(self.words), dtype=bool)
        begins[self.at[totals[self.phrase] != 0]] = True
        covered = begins.copy()
        for k in range(1, self.length):
            covered[k:] |= begins[:-k]
        used, words = np.unique(self.words[covered], return_inverse=True)
        vocabulary = self.row["vocabulary"].take(pa.array(used))
        row = _row(self.row["block"], self.row["lang"], self.row["n_words"], vocabulary, words, np.diff(self.places[covered], prepend=0), begins[covered])
        return pa.RecordBatch.from_arrays([*row.columns, pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), found)], names=[*row.schema.names, "found"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = {c: batch.column(c)[k] for c in batch.schema.names}
            yield {c: v.values if c == "vocabulary" else v.as_py() for c, v in row.items()}


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, most_words: int = MOST_WORDS) -> tuple[DataFrame, DataFrame]:
    """Phrases that occur ``min_count`` times or more (``lang``, ``phrase``, ``k`` words, ``a`` times), and words per language (``lang``, ``n``).

    The occurrences are written down anew for each length, and the table before is then deleted.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = [f"occurrences_{uuid.uuid4().hex}_{length}" for length in range(most_words + 1)]
    table = stage(occurrences(docs), name=names[0], key="block", buckets=partitions)    # blocks then stay where they are
    totals = stage(table.groupBy("lang").agg(F.sum("n_words").alias("n")), name="totals")
    n_buckets = max(1, table.count())     # a bucket then receives about as many keys as a block has

    def decide(key: np.ndarray, counts: np.ndarray, leads: np.ndarray) -> np.ndarray:
        total = np.bincount(key, counts).astype(np.int64)[key]   # sums of doubles are exact below 2**53
        return np.where(total < min_count, 0, np.where(leads, -total, total))

    found = []
    for length in range(1, most_words + 1):
        def ask(batches: Iterator[pa.RecordBatch], length: int = length) -> Iterator[pa.RecordBatch]:
            for row in _rows(batches):
                phrases = Phrases(row, length)
                if len(phrases.keys):
                    yield to_buckets(row["block"], phrases.keys, phrases.counts, n_buckets)

        def extend(batches: Iterator[pa.RecordBatch], length: int = length) -> Iterator[pa.RecordBatch]:
            for row in _rows(batches):
                phrases = Phrases(row, length)
                if len(phrases.keys):
                    yield phrases.kept(joined_answers(row["answers"]))

        table = stage(answered(table, ask, decide).mapInArrow(extend, f"{OCCURRENCES}, {FOUND}"), name=names[length], key="block", buckets=partitions)
        drop_staged(name=names[length - 1])
        found.append(stage(table.select("lang", F.inline("found")).select("lang", "phrase", F.lit(length).alias("k"), "a"), name="found"))
        table = table.drop("found")
    drop_staged(name=names[-1])
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    return phrases, totals


def collocations(docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, strongest first.

    Columns: ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r``
    (those of the two parts at its weakest cut), ``n`` (all words of the language) and
    ``score``, two million times ``a`` by ``l + r``. A phrase that mostly occurs inside a
    longer frequent one is left out. Null texts have no words, and a null language is
    ``und``. Repeated rows count each time. Only ``text`` and ``lang`` are used. Phrases
    are told apart by 64-bit hashes.
    """
    phrases, totals = frequent_phrases(docs, min_count)
    words = F.split("phrase", " ", -1)

    def part(first, n):
        return F.array_join(F.slice(words, first, n), " ")

    longer = phrases.where("k >= 3").select("lang", F.col("a").alias("around"), words.alias("w"), "k")
    inner = longer.select("lang", "around", "w", "k", F.explode(F.sequence(F.lit(2), F.col("k") - 1)).alias("size")).select(
        "lang", "around", "w", "size", F.explode(F.sequence(F.lit(1), F.col("k") - F.col("size") + 1)).alias("first"))
    inner = inner.groupBy("lang", F.array_join(F.slice("w", F.col("first"), F.col("size")), " ").alias("phrase")).agg(F.max("around").alias("around"))
    candidates = phrases.where("k >= 2").join(inner, ["lang", "phrase"], "left").where(f"around IS NULL OR 100 * around < {COVERED_PERCENT} * a")

    cuts = candidates.select("lang", "phrase", "a", "k", F.explode(F.sequence(F.lit(1), F.col("k") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("k") - F.col("cut")).alias("right"))
    counts = phrases.where("k < 4")
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"]).join(
        counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
    cuts = cuts.withColumn("score", F.expr("CAST(2000000 AS DECIMAL(18,0)) * CAST(a AS DECIMAL(19,0)) div CAST(l + r AS DECIMAL(20,0))"))
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "l", "r", "a")).alias("w")).select("lang", "phrase", "w.*")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    among = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)   # a language may hold most phrases
    best = weakest.withColumn("among", F.row_number().over(among)).where(F.col("among") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, source: str) -> DataFrame:
    """Collocations of the whole table ``documents``."""
    return collocations(spark.read.parquet(f"{source}/documents.parquet"))
