"""Quality rules whose cut-offs follow each language and source.

Every document gets a few signals (word length, share of symbols, of repeated
lines and of repeated words). Quantile sketches of each signal are built per
language and source and merged per language; the upper fence of a signal is its
median plus a multiple of the spread above it. Documents are then joined to the
fences of their source, or of their language where a source has few documents,
and those beyond any fence are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.text_arrays import Texts, read_texts, shingles, sorted_sets
from attrition.sources.work import stage

SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

#: Each signal as an expression of the counts, with the least distance that its fence keeps from the median.
SIGNALS = {
    "word_length": ("word_chars / n_words", 1.0),
    "symbol_share": ("n_symbols / word_chars", 0.02),
    "dup_line_share": ("n_dup_lines / n_lines", 0.3),
    "repeat_word_share": ("n_repeat_words / n_words", 0.1),
}


@dataclass(frozen=True)
class QualitySettings:
    """Fixed floor and the reach of the adaptive fences."""

    min_words: int = 50
    max_repeat_percent: int = 50
    reach: float = 6.0           # fence: median + reach * (upper quantile - median)
    upper: float = 0.75
    min_documents: int = 200     # sources with fewer documents use their language's fences
    sketch_size: int = 1024


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Counts per text: words, code points and symbols in them, lines with words, and repeats of lines and words."""
    n = len(texts.offsets) - 1
    symbols = np.zeros(256, dtype=bool)
    symbols[list(SYMBOLS.encode())] = True
    starts_char = (texts.data & 0xC0) != 0x80
    start, end, line_text = texts.lines()
    _, distinct = sorted_sets(texts.span_hashes(start, end), line_text)
    n_lines = np.bincount(line_text, minlength=n)
    runs, at = shingles(texts.span_hashes(texts.start, texts.end), texts.text, 3)
    order = np.lexsort((runs, texts.text[at]))
    same = (runs[order][1:] == runs[order][:-1]) & (texts.text[at[order]][1:] == texts.text[at[order]][:-1])
    repeated = np.zeros(len(runs), dtype=bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    covered = np.zeros(len(texts.start), dtype=bool)
    for k in range(3):
        covered[at[repeated] + k] = True
    return {
        "n_words": texts.n_words,
        "word_chars": texts.count(starts_char & texts.is_word),
        "n_symbols": texts.count(symbols[texts.data]),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(distinct, minlength=n),
        "n_repeat_words": np.bincount(texts.text[covered], minlength=n),
    }


def measure(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns of every document with its counts (``COUNTS``, long). A null text counts as empty."""
    fields = [docs.schema[c] for c in keep]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), *(f"{c} long" for c in COUNTS)])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in read_texts(batch.column(len(keep))):
                rows = batch.slice(first, len(texts.offsets) - 1)
                found = text_counts(texts)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[: len(keep)], *(pa.array(found[c].astype(np.int64)) for c in COUNTS)], names=[*keep, *COUNTS])

    return docs.select(*keep, text).mapInArrow(counted, schema)


def with_signals(counts: DataFrame) -> DataFrame:
    """Add the signals that the rules judge; zero where a text has no word."""
    return counts.withColumns({s: F.coalesce(F.try_divide(*map(F.expr, e.split(" / "))), F.lit(0.0)) for s, (e, _) in SIGNALS.items()})


def adaptive_fences(signals: DataFrame, settings: QualitySettings) -> DataFrame:
    """Upper fence of every signal per language and source, from sketches that merge.

    Columns ``lang``, ``source`` and ``max_<signal>``. Only documents with enough
    words shape the fences. A null language or source is a group of its own.
    """
    k = F.lit(settings.sketch_size)
    by_source = signals.where(F.col("n_words") >= settings.min_words).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(s, k).alias(s) for s in SIGNALS])
    by_lang = by_source.groupBy(F.col("lang").alias("_lang")).agg(*[F.kll_merge_agg_double(s, k).alias(f"_{s}") for s in SIGNALS])

    def fence(signal: str, room: float):
        chosen = F.when(F.col("n") >= settings.min_documents, F.col(signal)).otherwise(F.col(f"_{signal}"))
        middle = F.kll_sketch_get_quantile_double(chosen, F.lit(0.5))
        spread = F.kll_sketch_get_quantile_double(chosen, F.lit(settings.upper)) - middle
        return (middle + F.greatest(spread * settings.reach, F.lit(room))).alias(f"max_{signal}")

    return by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        "lang", "source", *[fence(s, room) for s, (_, room) in SIGNALS.items()])


def judge(counts: DataFrame, settings: QualitySettings = QualitySettings()) -> DataFrame:
    """Add ``base_failed`` (too short or too repetitive in itself) and ``kept`` to counted documents.

    ``counts`` is read twice and should be cheap to read, such as a staged table.
    ``kept`` is false if the fixed floor fails or any signal lies beyond the fence
    of the document's language and source.
    """
    signals = with_signals(counts)
    fences = adaptive_fences(signals, settings).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    base_failed = (F.col("n_words") < settings.min_words) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * settings.max_repeat_percent)
    within = F.lit(True)
    for s in SIGNALS:
        within &= F.coalesce(F.col(s) <= F.col(f"max_{s}"), F.lit(True))
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return signals.join(fences, same, "left").select(
        *signals.columns, base_failed.alias("base_failed"), (~base_failed & within).alias("kept"))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Counts, fixed floor and verdict for every row of ``documents``, one row each."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    counts = stage(measure(docs, ["doc_id", "lang", "source"]), name="counts")
    return judge(counts).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *SIGNALS)
