"""Near-duplicate documents: a similarity join on word n-grams with exact results.

Two documents are linked when the Jaccard similarity of their sets of word
n-grams reaches a threshold. Each set is ordered rare n-grams first; two similar
sets must then share several n-grams among the first of each. Documents that have
too few there in common with all others are done; the rest are joined on the
rarest of theirs. Length, position and the spread of the rest of both sets rule out
most of the pairs met there; whoever remains is verified on its text, once per pair.

Groups of near copies are not expanded into all pairs: every document is first
compared with a few others per shared n-gram, and after that only with documents
that it is not connected to yet. Which documents are connected comes out the same.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.llm.components import connected_components
from attrition.llm.text_arrays import Texts, mix, read_texts, shingles, sorted_sets
from attrition.sources.work import stage

WORDS = 5
PERCENT = 80

#: N-gram counts are kept by this many bits of the hash; the table sent to the tasks never grows beyond that.
COUNT_BITS = 20
_SEGMENT = 1 << 16
#: Percent of a set by which its list of rare n-grams is longer than needed to share one: similar sets then share several.
EXTRA = 5
#: Classes of hashes by which the spread of two sets is compared.
SPREAD = 64
#: What is known of a document, or of a group of them, at an n-gram of its list: see :func:`possible`.
MEASURES = ("least", "most", "known", "rest", "left", "outside")
#: Documents that each document meets per shared n-gram in a round.
MEETINGS = 4
#: Documents that one task compares with the same other document.
BLOCK = 512


def ngram_sets(texts: Texts, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text (hashes, ascending) and the text of each. A shorter text is one n-gram."""
    word_hashes = texts.span_hashes(texts.start, texts.end, fold=True)
    grams, at = shingles(word_hashes, texts.text, words)
    text = texts.text[at]
    for n in range(1, words):
        short = texts.n_words[texts.text] == n
        if short.any():
            whole, first = shingles(word_hashes[short], texts.text[short], n)
            grams = np.concatenate((grams, mix(whole + np.uint64(n))))
            text = np.concatenate((text, texts.text[short][first]))
    return sorted_sets(grams, text)


def _per_text(values: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Sum of 64-bit values per text, modulo 2**64."""
    running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    bounds = np.searchsorted(text, np.arange(n + 1))
    return running[bounds[1:]] - running[bounds[:-1]]


def document_sets(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Per document: size of its set, a key that equal sets share, and how the set spreads over hash classes."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in read_texts(batch.column(1)):
                n = len(texts.offsets) - 1
                grams, text = ngram_sets(texts, words)
                sizes = np.bincount(text, minlength=n)
                spread = np.bincount(text * SPREAD + (grams >> np.uint64(58)).astype(np.int64), minlength=n * SPREAD)
                spread = np.minimum(spread, 65535).astype("<u2").reshape(n, SPREAD)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, n), pa.array(sizes.astype(np.int64)),
                    pa.array(_per_text(mix(grams + np.uint64(7)), text, n).view(np.int64)),
                    pa.array([row.tobytes() for row in spread], pa.binary()),
                ], names=["doc_id", "n_shingles", "set_key", "spread"])

    return docs.select("doc_id", "text").mapInArrow(described, "doc_id long, n_shingles long, set_key long, spread binary")


def ngram_levels(docs: DataFrame, words: int = WORDS) -> np.ndarray:
    """How common n-grams are in the whole corpus: a level from 0 to 255 for each value of the low hash bits.

    Every task counts all its n-grams into a table of fixed size and the tables
    are added up. N-grams that share a slot share its level; that costs some
    speed in the join but changes no result.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, dtype=np.uint32)
        for batch in batches:
            for _, texts in read_texts(batch.column(0)):
                slots = ngram_sets(texts, words)[0] & np.uint64(len(counts) - 1)
                counts += np.bincount(slots.astype(np.int64), minlength=len(counts)).astype(np.uint32) if len(slots) > 1e5 else 0
                if 0 < len(slots) <= 1e5:
                    np.add.at(counts, slots.astype(np.int64), 1)
        yield from _segments({i: s for i, s in enumerate(counts.reshape(-1, _SEGMENT)) if s.any()})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[segment] = sums.get(segment, np.zeros(_SEGMENT, np.float64)) + np.frombuffer(counts, "<u4")
        yield from _segments({k: np.round(8 * np.log2(1 + v)).clip(0, 255).astype(np.uint32) for k, v in sums.items()})

    schema = "segment int, counts binary"
    slots = docs.select("text").mapInArrow(counted, schema).repartition("segment").mapInArrow(added, schema)
    levels = np.zeros((1 << COUNT_BITS) // _SEGMENT * _SEGMENT, dtype=np.uint8)
    for segment, counts in slots.collect():
        levels[segment * _SEGMENT: (segment + 1) * _SEGMENT] = np.frombuffer(counts, "<u4")
    return levels


def _segments(counts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for k, v in counts.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([k], pa.int32()), pa.array([v.astype("<u4").tobytes()], pa.binary())], names=["segment", "counts"])


def rare_prefixes(docs: DataFrame, levels: np.ndarray, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """The rarest n-grams of each document, as many as similar sets must share :func:`least_shared` of.

    Columns: ``gram``, ``set_key`` of the document, ``size`` of its set, ``place`` of the n-gram in its order.
    """
    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in read_texts(batch.column(0)):
                n = len(texts.offsets) - 1
                grams, text = ngram_sets(texts, words)
                keys = _per_text(mix(grams + np.uint64(7)), text, n)
                sizes = np.bincount(text, minlength=n)
                rank = levels[(grams & np.uint64(len(levels) - 1)).astype(np.int64)].astype(np.uint64)
                order = np.lexsort(((rank << np.uint64(56)) | (grams >> np.uint64(8)), text))
                place = np.arange(len(grams)) - (np.cumsum(sizes) - sizes)[text]
                early = place < (sizes - (sizes * percent + 99) // 100 + 1 + sizes * EXTRA // 100)[text]
                text = text[early]
                yield pa.RecordBatch.from_arrays([
                    pa.array(grams[order][early].view(np.int64)), pa.array(keys[text].view(np.int64)),
                    pa.array(sizes[text].astype(np.int32)), pa.array(place[early].astype(np.int32)),
                ], names=["gram", "set_key", "size", "place"])

    return docs.select("text").mapInArrow(chosen, "gram long, set_key long, size int, place int")


def least_shared(size: Column, percent: int) -> Column:
    """How many n-grams of its list a set of this size shares with the list of any similar set, at least.

    Of the two lists, take the one that ends first in the common order: the other
    holds all of its n-grams that both sets have. No more than ``100 - percent``
    percent of its set can be missing there, and the list is longer than that by one
    and ``EXTRA`` percent of a set that is at least ``percent`` percent as large as this one.
    """
    return F.floor(F.ceil(size * percent / 100) * EXTRA / 100) + 1


def possible(a: str, b: str, percent: int) -> Column:
    """Whether sets of two groups that share an n-gram can be similar: by their sizes, and by what can be shared before and after it.

    A group has its ``least`` and ``most`` size, and at most ``known`` shared n-grams
    before and ``rest`` from there on. A single document is a group of its own.
    Similar sets pass at every n-gram of both lists but for the last test, which they
    pass at the rarest one: all that they share is among the ``left`` n-grams of a list
    from there on, or among those ``outside`` of it. So most pairs are met once or a few times.
    """
    least_a, least_b, most_a, most_b, known_a, known_b, rest_a, rest_b, left_a, left_b, outside_a, outside_b = (
        F.col(f"{s}.{c}") for c in MEASURES for s in (a, b))
    needed = (least_a + least_b) * percent
    return (most_a * 100 >= least_b * percent) & (most_b * 100 >= least_a * percent) & (
        (F.least(known_a, known_b) + F.least(rest_a, rest_b)) * (100 + percent) >= needed) & (
        (F.least(left_a, left_b) + F.greatest(outside_a, outside_b)) * (100 + percent) >= needed)


def similar_pairs(pairs: DataFrame, texts: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """Those of the distinct pairs (``a``, ``b``) whose texts are similar, verified n-gram by n-gram.

    ``texts`` holds ``doc_id``, ``text`` and ``spread`` of all documents in pairs.
    All partners of ``a`` go to the tasks that hold its set, ``BLOCK`` or so each.
    """
    blocks = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("n"))
    first = blocks.join(texts, F.col("a") == F.col("doc_id")).select(
        "a", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("block"), F.lit(None).cast("long").alias("b"), "text", "spread")
    partners = pairs.join(blocks, "a").join(texts, F.col("b") == F.col("doc_id")).select(
        "a", F.pmod(F.xxhash64("b"), F.col("n")).cast("int").alias("block"), "b", "text", "spread")
    together = first.unionByName(partners).repartition("a", "block").sortWithinPartitions("a", "block", F.col("b").asc_nulls_first())

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, my_spread = np.empty(0, np.uint64), np.empty(0)
        for batch in batches:
            a, b = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            spreads = [np.frombuffer(x, "<u2").astype(np.int64) for x in batch.column(4).to_pylist()]
            found = []
            for at, texts_read in read_texts(batch.column(3)):
                grams, text = ngram_sets(texts_read, words)
                bounds = np.searchsorted(text, np.arange(len(texts_read.offsets)))
                for k, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:], strict=True), at):
                    if b[k] is None:
                        mine, my_spread = grams[lo:hi].copy(), spreads[k]
                        continue
                    both = len(mine) + int(hi - lo)
                    if np.abs(spreads[k] - my_spread).sum() * (100 + percent) > both * (100 - percent):
                        continue
                    shared = len(np.intersect1d(mine, grams[lo:hi], assume_unique=True))
                    if 100 * shared >= percent * (both - shared):
                        found.append((a[k], b[k]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in found], pa.int64()) for i in range(2)], names=["a", "b"])

    return together.mapInArrow(verified, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """Every document with the smallest ``doc_id`` that links lead to: ``doc_id``, ``n_shingles``, ``component_id``.

    Only ``doc_id`` (unique, not null) and ``text`` are used, so further columns
    may have any names. A-Z count as a-z. A document without a word has an empty
    set and is linked with nothing; one with fewer words than an n-gram counts as a
    single n-gram. Equal sets are always linked. An empty table gives an empty result.
    """
    sets = stage(document_sets(docs, words), name="sets")
    alike = sets.where("n_shingles > 0").groupBy("set_key", "n_shingles").agg(
        F.min("doc_id").alias("first_id"), F.min_by("spread", "doc_id").alias("spread"))
    alike = stage(alike, name="alike")

    every = Window.partitionBy("gram")
    postings = rare_prefixes(docs, ngram_levels(docs, words), percent, words).select(
        "*", F.min("set_key").over(every).alias("lowest"), F.max("set_key").over(every).alias("highest"),
        F.count(F.lit(1)).over(every).alias("holders"))
    ids = alike.select("set_key", F.col("n_shingles").cast("int").alias("size"), F.col("first_id").alias("doc"))
    shared = postings.where("lowest <> highest").drop("lowest", "highest").distinct().join(ids, ["set_key", "size"])
    own = Window.partitionBy("doc")
    shared = shared.select(
        "gram", "doc", F.col("size").alias("least"), F.col("size").alias("most"), (F.col("size") - F.col("place")).alias("rest"),
        (F.row_number().over(own.orderBy("place")) - 1).alias("known"),
        (F.count(F.lit(1)).over(own) - F.row_number().over(own.orderBy("holders", "gram")) + 1).alias("left"),
        F.greatest(F.ceil(F.col("size") * percent / 100) - F.floor(F.col("size") * EXTRA / 100) - 1, F.lit(0)).alias("outside"))
    shared = stage(shared.where(F.col("left") >= least_shared(F.col("least"), percent)), name="shared")

    members = alike.join(shared.select(F.col("doc").alias("first_id")).distinct(), "first_id", "left_semi")
    texts = stage(docs.select("doc_id", "text").join(
        members.select(F.col("first_id").alias("doc_id"), "spread"), "doc_id"), name="texts")
    found = linked_groups(shared, texts, percent, words)

    groups = alike.join(found, F.col("first_id") == F.col("node"), "left").select(
        "set_key", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    return sets.join(groups, ["set_key", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def linked_groups(shared: DataFrame, texts: DataFrame, percent: int, words: int) -> DataFrame:
    """Connected documents (``node``, ``component``) among those that share a rare n-gram.

    In each round a document meets a few others per shared n-gram that it is not
    connected to yet. Once that no longer brings many together, all pairs that are
    still open are compared. A group of near copies so costs a few comparisons per
    document, and no link between groups is missed.
    """
    found = shared.select(F.col("doc").alias("node"), F.col("doc").alias("component")).limit(0)
    links = tried = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
    last = None
    for turn in itertools.count():
        placed = shared.join(found, F.col("doc") == F.col("node"), "left").select(
            "gram", "doc", *MEASURES, F.coalesce("component", "doc").alias("group"))
        groups = placed.groupBy("gram", "group").agg(
            F.count(F.lit(1)).alias("n"), F.min("least").alias("least"), *[F.max(c).alias(c) for c in MEASURES[1:]])
        several = groups.groupBy("gram").agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.col("n")).alias("own"), F.count(F.lit(1)).alias("k"))
        several = stage(several.where("k > 1"), name="several")
        n_open = several.agg(F.sum((F.col("all") * F.col("all") - F.col("own")) / 2)).first()[0]
        if not n_open:
            return found
        placed = stage(placed.join(several.select("gram"), "gram"), name="placed")
        whole = last is not None and n_open > 0.8 * last
        pairs = open_pairs(placed, groups.join(several.select("gram"), "gram"), percent) if whole else next_pairs(placed, turn, percent)
        pairs = stage(pairs.join(tried, ["a", "b"], "left_anti"), name="pairs")
        links = links.unionByName(stage(similar_pairs(pairs, texts, percent, words), name="similar"))
        found = connected_components(links, "a", "b")
        if whole:
            return found
        tried, last = tried.unionByName(pairs), n_open


def next_pairs(placed: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs of each document with the next few of other groups that share an n-gram, in an order drawn for the turn."""
    order = Window.partitionBy("gram").orderBy(F.xxhash64("doc", F.lit(turn)), "doc")
    me = F.struct("doc", *MEASURES, "group")
    met = placed.select(me.alias("x"), F.array(*[F.lead(me, k).over(order) for k in range(1, MEETINGS + 1)]).alias("met"))
    met = met.select("x", F.explode("met").alias("y"))
    return _distinct_pairs(met.where(F.col("x.group") != F.col("y.group")), percent)


def open_pairs(placed: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All pairs of different groups that share an n-gram and can be similar.

    Groups are paired before their members, so a group that already hangs together
    costs one row per n-gram here, not one per pair. Groups, and then members, go on
    only if they can be similar to what the other group holds.
    """
    groups = stage(groups.select("gram", "group", F.struct(*MEASURES).alias("all")), name="groups")
    x = groups.select("gram", F.col("group").alias("x_group"), F.col("all").alias("x"))
    y = groups.select(F.col("gram").alias("same"), F.col("group").alias("y_group"), F.col("all").alias("y"))
    apart = x.join(y, (F.col("gram") == F.col("same")) & (F.col("x_group") < F.col("y_group")) & possible("x", "y", percent))
    members = placed.select(F.col("gram").alias("same"), "group", F.struct("doc", *MEASURES).alias("member"))
    left = apart.select("gram", "x_group", "y_group", "y").join(members, (F.col("gram") == F.col("same")) & (
        F.col("x_group") == F.col("group")) & possible("member", "y", percent))
    left = left.select("gram", "y_group", F.col("member").alias("x"))
    right = members.withColumnRenamed("member", "y")
    return _distinct_pairs(left.join(right, (F.col("gram") == F.col("same")) & (F.col("y_group") == F.col("group"))), percent)


def _distinct_pairs(pairs: DataFrame, percent: int) -> DataFrame:
    return pairs.where(possible("x", "y", percent)).select(
        F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")).distinct()


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near duplicates, and all others without one."""
    kept = near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate groups of the whole table ``documents``."""
    return near_duplicates(spark.read.parquet(f"{source}/documents.parquet"))
