"""Deleting passages that already occurred earlier in the corpus, however their lines are wrapped.

Texts are compared by winnowing. Of every ``WINDOW`` words in a row, the one with the
smallest hash is chosen, and the ``RUN`` words from there on are a fingerprint. Which
words are chosen depends on the words alone, so equal passages have equal
fingerprints: at least one if they have ``WINDOW + RUN - 1`` words, and always so
close together that they leave no gap. Each fingerprint is joined with the first
place that has it, the matches are extended both ways as far as both texts agree,
and all runs but the first are deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.sources.work import stage

WINDOW = 24
RUN = 27
MIN_WORDS = 30

_WHITE = " \t\n\v\f\r"
#: Between two words; white space stays with the word before it.
_WORD_START = r"(?<=\s)(?=\S)"
#: More words than any text has.
_ALL = 1 << 30


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: Column) -> Column:
    return F.split(F.btrim(text, F.lit(_WHITE)), r"\s+")


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts: ``print`` (hash of ``RUN`` words), ``doc_id`` and ``start`` (number of the first word)."""
    texts = docs.select("doc_id", F.transform(_words(F.col("text")), lambda word: F.xxhash64(word)).alias("words"))
    begins = F.slice("words", F.lit(1), F.greatest(F.size("words") - RUN + 1, F.lit(0)))    # words that a run begins with
    # The outer form spares a filter on the hashes, which would compute them twice.
    windows = texts.select("*", begins.alias("begins")).select("*", F.posexplode_outer("begins").alias("first", "hash"))

    def ahead(places: int) -> Column:
        return F.get("begins", F.col("first") + places)

    def window(n: int = WINDOW) -> Column:
        return F.slice("begins", F.col("first") + 1, F.lit(n))

    # The smallest hash is another one than in the window before if that one has dropped out or a smaller one has
    # come in. A look at the nearest hashes rules out most windows, so that few are searched.
    dropped, added = ahead(-1), ahead(WINDOW - 1)
    next_few = F.least("hash", *[ahead(k) for k in range(1, 8)])
    last_few = F.least(*[ahead(WINDOW - k) for k in range(3, 10)])
    changed = windows.where(
        (F.col("first") == 0)
        | ((dropped <= F.col("hash")) & (dropped <= next_few) & (dropped <= F.array_min(window())))
        | ((added < ahead(WINDOW - 2)) & (added < last_few) & (added < F.array_min(window(WINDOW - 1)))))
    start = F.col("first") + F.array_position(window(), F.array_min(window())) - 1
    chosen = changed.select("doc_id", "words", start.cast("int").alias("start"))
    return chosen.select(F.xxhash64(F.slice("words", F.col("start") + 1, F.lit(RUN))).alias("print"), "doc_id", "start")


def first_places(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Where each repeated fingerprint occurs first, with the words before it (nearest first) and after it."""
    first = found.groupBy("print").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    asked = first.groupBy("first.doc_id").agg(F.collect_list(F.struct("print", "first.start")).alias("asked"))

    def around(words: Column) -> Column:
        return F.transform("asked", lambda a: F.struct(
            a["print"].alias("print"), a["start"].alias("first_start"),
            F.array_join(F.reverse(F.slice(words, F.greatest(a["start"] - WINDOW, F.lit(0)) + 1, F.least(a["start"], F.lit(WINDOW)))), " ").alias("before"),
            F.array_join(F.slice(words, a["start"] + RUN + 1, F.lit(WINDOW)), " ").alias("after")))

    texts = docs.select("doc_id", "text").join(asked.hint("shuffle_hash"), "doc_id")  # spares sorting whole texts
    return texts.select(F.col("doc_id").alias("first_id"), F.inline(_once(_words(F.col("text")), around)))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Fingerprints that occurred before, by document: ``doc_id`` and ``matches`` in order of ``start``.

    In one text, a fingerprint that overlaps its first place is no repeat.
    """
    found = stage(fingerprints(docs), name="fingerprints")
    first = stage(first_places(found, docs), name="first_places")
    later = found.join(first, "print").where((F.col("doc_id") != F.col("first_id")) | (F.col("start") >= F.col("first_start") + RUN))
    return later.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "before", "after"))).alias("matches"))


def _agreeing(expected: Column, words: Column, place: Callable[[Column], Column]) -> Column:
    """How many of the expected words (joined by spaces) the text has, up to the first that differs."""
    same = F.transform(F.split(expected, " "), lambda word, i: F.coalesce(
        (word != "") & (word == F.rtrim(F.get(words, place(i)), F.lit(_WHITE))), F.lit(False)))
    return F.array_position(F.array_append(same, F.lit(False)), F.lit(False)).cast("int") - 1


def _rest(words: Column, matches: Column, min_words: int) -> Column:
    """The text without its repeated runs of ``min_words`` words or more."""
    begins = F.filter(matches, lambda m, i: (i == 0) | (m["start"] > F.get(matches, i - 1)["start"] + RUN))
    ends = F.filter(matches, lambda m, i: (i == F.size(matches) - 1) | (F.get(matches, i + 1)["start"] > m["start"] + RUN))
    runs = F.zip_with(begins, ends, lambda b, e: F.struct(
        (b["start"] - _agreeing(b["before"], words, lambda i: b["start"] - 1 - i)).alias("first"),
        (e["start"] + RUN + _agreeing(e["after"], words, lambda i: e["start"] + RUN + i)).alias("end")))
    long_runs = F.filter(runs, lambda run: run["end"] - run["first"] >= min_words)

    def between(runs: Column) -> Column:
        kept = F.zip_with(
            F.concat(F.array(F.lit(0)), F.transform(runs, lambda run: run["end"])),
            F.concat(F.transform(runs, lambda run: run["first"]), F.array(F.lit(_ALL))),
            lambda first, end: F.slice(words, first + 1, F.greatest(end - first, F.lit(0))))
        return F.array_join(F.flatten(kept), "")

    return _once(long_runs, between)


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later repeats of ``min_words`` words or more cut out of ``text``; all rows and columns stay.

    Every repeat of ``WINDOW + RUN - 1`` (50) words is found, a shorter one if it
    holds a fingerprint. It is deleted up to where it stops agreeing with the first
    place of its outermost fingerprints, so up to ``WINDOW - 1`` words can stay at an
    end if an even earlier text has only a part of the passage.
    ``doc_id`` must be unique and not null; "earlier" means a smaller ``doc_id``, or
    further up in the same text. Words are compared, not the white space between
    them. A text of ``min_words`` words or more that repeats as a whole becomes empty;
    null, empty and blank texts stay as they are. White space before the first word
    of a text with repeats goes. An ``n_chars`` column is brought up to date.
    """
    matches = "matches"
    while matches in docs.columns:
        matches += "_"
    runs = stage(repeated_runs(docs).withColumnRenamed("matches", matches), name="repeated_runs")
    joined = docs.join(runs.hint("shuffle_hash"), "doc_id", "left")  # spares sorting whole texts
    repeats = F.col(matches).isNotNull()
    words = F.split(F.ltrim("text", F.lit(_WHITE)), _WORD_START)
    cleaned = joined.withColumn("text", F.when(repeats, _once(words, lambda w: _rest(w, F.col(matches), min_words))).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(repeats, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def documents_without_repeats(spark: SparkSession, source: str) -> DataFrame:
    """The whole table ``documents`` without repeated passages."""
    return without_repeats(spark.read.parquet(f"{source}/documents.parquet"))
