"""Ranking all documents for each of a set of query texts by the terms they share.

Only terms that some query holds matter, so each document is cut down to those,
the most frequent first. Within a task the cut-down documents form a prefix tree:
documents that begin with the same terms share a path. Every subtree knows the
highest count of each term and the smallest length measure in it, which bounds
the score that any of its documents can reach. The tree is searched depth first,
and a query leaves a subtree out once that bound is below its last place so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.llm.text_arrays import bytes_between, read_texts
from attrition.sources.work import stage

TOP = 50
#: Queries that are searched together; more are taken in turns.
BLOCK_QUERIES = 1024
#: Documents and distinct terms in them that one tree holds at most.
TREE_DOCUMENTS, TREE_TERMS = 1 << 14, 1 << 22
#: Subtrees of up to so many documents are scored as a whole.
LEAF_DOCUMENTS = 64
#: A term is a run of ASCII letters and digits and of all characters beyond ASCII.
_BETWEEN_TERMS = bytes_between((0, 47), (58, 64), (91, 96), (123, 127))
_NO_DOCUMENT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Queries:
    """Queries by position; ``weights`` has a row per query and a column per term, 0 where a query lacks the term."""

    ids: list
    terms: np.ndarray                 # hashes of the terms, by column
    weights: np.ndarray


def read_queries(rows: list) -> Queries:
    """Queries from (id, text) rows; rows with one id make up one query."""
    texts = pa.array([text for _, text in rows], pa.string())
    ids = list(dict.fromkeys(key for key, _ in rows))
    position = {key: i for i, key in enumerate(ids)}
    query_of = np.array([position[key] for key, _ in rows])
    found, query = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for first, part in read_texts(texts, _BETWEEN_TERMS):
        found.append(part.span_hashes(part.start, part.end, fold=True))
        query.append(query_of[part.text + first])
    terms, column = np.unique(np.concatenate(found), return_inverse=True)
    weights = np.zeros((len(ids), len(terms)))
    weights[np.concatenate(query), column] = 1
    return Queries(ids, terms, weights)


def query_terms_of(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Each document with its number of terms, and the query terms in it (``codes``: places in ``terms``) with their counts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in read_texts(batch.column(1), _BETWEEN_TERMS):
                n = len(texts.offsets) - 1
                hashes = texts.span_hashes(texts.start, texts.end, fold=True)
                code = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                asked = terms[code] == hashes
                keys, counts = np.unique(texts.text[asked] * len(terms) + code[asked], return_counts=True)
                bounds = np.searchsorted(keys, np.arange(n + 1) * len(terms)).tolist()
                codes, counts = (keys % len(terms)).astype("<i4"), counts.astype("<i4")
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, n), pa.array(texts.n_words),
                    *(pa.array([x[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()) for x in (codes, counts)),
                ], names=["doc_id", "n_terms", "codes", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(counted, "doc_id long, n_terms long, codes binary, counts binary")


def document_frequencies(vectors: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each query term occurs."""
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4"), minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["code", "n"])

    result = np.zeros(n_terms, dtype=np.int64)
    for code, n in vectors.select("codes").mapInArrow(added, "code long, n long").groupBy("code").agg(F.sum("n")).collect():
        result[code] = n
    return result


def term_score(count: np.ndarray, measure: np.ndarray) -> np.ndarray:
    """What a term adds to a score per unit of its weight: grows with its count, falls with the document's length measure."""
    return (1_000_000_000 * count) // (1000 * count + 20 * measure)


@dataclass
class Best:
    """The highest-ranking documents of each query so far."""

    n_queries: int
    top: int
    scores: np.ndarray = field(init=False)
    docs: np.ndarray = field(init=False)

    def __post_init__(self):
        self.scores = np.zeros((self.n_queries, self.top))
        self.docs = np.full((self.n_queries, self.top), _NO_DOCUMENT)

    def last(self) -> np.ndarray:
        return self.scores[:, -1]

    def add(self, queries: np.ndarray, scores: np.ndarray, docs: np.ndarray) -> None:
        """Take in ``docs`` with their ``scores`` (a row per query)."""
        scores = np.hstack((self.scores[queries], scores))
        docs = np.hstack((self.docs[queries], np.broadcast_to(docs, (len(queries), len(docs)))))
        order = np.lexsort((docs, -scores), axis=-1)[:, : self.top]
        self.scores[queries] = np.take_along_axis(scores, order, 1)
        self.docs[queries] = np.take_along_axis(docs, order, 1)


class DocumentTree:
    """Prefix tree over documents given by their terms, the most frequent first.

    A document is a slice ``bounds[i]:bounds[i + 1]`` of ``terms`` (ascending ranks)
    and ``counts``. ``measure`` is its length measure.
    """

    def __init__(self, ids: np.ndarray, measure: np.ndarray, bounds: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        raw = terms.astype(">u4").tobytes()
        spans = list(zip((bounds[:-1] * 4).tolist(), (bounds[1:] * 4).tolist(), strict=True))
        order = sorted(range(len(ids)), key=lambda i: raw[spans[i][0]: spans[i][1]])
        self.paths = [raw[spans[i][0]: spans[i][1]] for i in order]
        order = np.array(order, dtype=np.int64)
        sizes = np.diff(bounds)[order]
        self.bounds = np.concatenate(([0], np.cumsum(sizes)))
        at = np.repeat(bounds[order] - self.bounds[:-1], sizes) + np.arange(self.bounds[-1])
        self.ids, self.measure, self.terms, self.counts = ids[order], measure[order], terms[at], counts[at]
        self.spans: list[tuple[int, int]] = []         # documents of each node
        self.children: list[list[int]] = []            # none: the node is scored as a whole
        self._grow(0, len(ids))

    def _grow(self, first: int, end: int) -> None:
        self.spans.append((first, end))
        self.children.append([])
        open_nodes = [0]
        while open_nodes:
            node = open_nodes.pop()
            for span, inner in self._parts(*self.spans[node]):
                self.children[node].append(len(self.spans))
                if inner:
                    open_nodes.append(len(self.spans))
                self.spans.append(span)
                self.children.append([])

    def _parts(self, first: int, end: int) -> Iterator[tuple[tuple[int, int], bool]]:
        """Subtrees below a node, small neighbours taken together; whether each is to be parted further."""
        if end - first <= LEAF_DOCUMENTS:
            return
        low, high = self.paths[first], self.paths[end - 1]
        shared = next((i for i in range(0, min(len(low), len(high)), 4) if low[i: i + 4] != high[i: i + 4]), min(len(low), len(high)))
        if low == high:   # copies: nothing tells them apart
            yield from (((a, min(a + LEAF_DOCUMENTS, end)), False) for a in range(first, end, LEAF_DOCUMENTS))
            return
        begins = self.bounds[first:end] + shared // 4
        following = np.where(begins < self.bounds[first + 1: end + 1], self.terms[np.minimum(begins, len(self.terms) - 1)], -1)
        cuts = [first, *(np.flatnonzero(np.diff(following)) + first + 1).tolist(), end]
        begun = first
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b - begun > LEAF_DOCUMENTS and a > begun:
                yield (begun, a), False
                begun = a
            if b - begun > LEAF_DOCUMENTS:
                yield (a, b), True
                begun = b
        if begun < end:
            yield (begun, end), False

    def limits(self, weights: np.ndarray) -> np.ndarray:
        """For each node and query, a score that no document below exceeds."""
        most = np.zeros((len(self.spans), weights.shape[1]), dtype=np.int64)
        least = np.empty(len(self.spans), dtype=np.int64)
        for node in range(len(self.spans) - 1, -1, -1):   # children have higher numbers
            below, (a, b) = self.children[node], self.spans[node]
            if below:
                most[node], least[node] = most[below].max(axis=0), least[below].min()
            elif b > a:
                held = slice(self.bounds[a], self.bounds[b])
                np.maximum.at(most[node], self.terms[held], self.counts[held])
                least[node] = self.measure[a:b].min()
        return term_score(most, least[:, None]).astype(np.float64) @ weights.T

    def search(self, weights: np.ndarray, best: Best) -> None:
        """Bring ``best`` up to date with the documents of this tree."""
        limits = self.limits(weights)
        open_nodes = [0]
        while open_nodes:
            node = open_nodes.pop()
            queries = np.flatnonzero((limits[node] >= best.last()) & (limits[node] > 0))
            if not len(queries):
                continue
            if self.children[node]:
                open_nodes += sorted(self.children[node], key=lambda child: limits[child, queries].sum())
            else:
                best.add(queries, self._scores(node, weights[queries]), self.ids[slice(*self.spans[node])])

    def _scores(self, node: int, weights: np.ndarray) -> np.ndarray:
        a, b = self.spans[node]
        held = slice(self.bounds[a], self.bounds[b])
        terms, column = np.unique(self.terms[held], return_inverse=True)
        doc = np.repeat(np.arange(b - a), np.diff(self.bounds[a: b + 1]))
        added = np.zeros((b - a, len(terms)))
        added[doc, column] = term_score(self.counts[held], self.measure[a:b][doc])
        return weights[:, terms] @ added.T     # whole numbers far below 2**53, so the sums are exact


def _trees(batches: Iterator[pa.RecordBatch], rank: np.ndarray, n_documents: int, all_terms: int) -> Iterator[DocumentTree]:
    held, n_docs, n_terms = [], 0, 0
    for batch in batches:
        first = 0
        sizes = np.array([len(x) // 4 for x in batch.column(2).to_pylist()])
        while first < batch.num_rows:
            fits = np.searchsorted(np.cumsum(sizes[first:]), TREE_TERMS - n_terms, side="right")
            n = int(max(min(fits, TREE_DOCUMENTS - n_docs), 0 if held else 1))
            if n:
                held.append(batch.slice(first, n))
            n_docs, n_terms, first = n_docs + n, n_terms + int(sizes[first: first + n].sum()), first + n
            if first < batch.num_rows:
                yield _tree(held, rank, n_documents, all_terms)
                held, n_docs, n_terms = [], 0, 0
    if held:
        yield _tree(held, rank, n_documents, all_terms)


def _tree(batches: list[pa.RecordBatch], rank: np.ndarray, n_documents: int, all_terms: int) -> DocumentTree:
    table = pa.Table.from_batches(batches)
    codes = table.column(2).to_pylist()
    bounds = np.concatenate(([0], np.cumsum([len(x) // 4 for x in codes]))).astype(np.int64)
    terms = rank[np.frombuffer(b"".join(codes), "<i4")]
    counts = np.frombuffer(b"".join(table.column(3).to_pylist()), "<i4").astype(np.int64)
    order = np.lexsort((terms, np.repeat(np.arange(len(codes)), np.diff(bounds))))
    measure = 50 + 50 * table.column(1).to_numpy() * n_documents // max(all_terms, 1)
    return DocumentTree(table.column(0).to_numpy(), measure, bounds, terms[order], counts[order])


def ranked(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each query: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    ``queries`` holds ``item_id`` and ``text``; texts with one ``item_id`` are one
    query. A term counts more the fewer documents hold it, and more the more often
    a document repeats it for its length; only A-Z and a-z count as equal. Documents
    that share no term with a query are not ranked for it, so a query without terms
    has no rows. Equal scores are in order of ``doc_id``; repeated rows are ranked
    one by one. A document without ``doc_id`` counts in the statistics only.
    Only the named columns are used. Queries are taken in blocks of a fixed size, so
    no more than one block is held in memory.
    """
    numbered = stage(queries.select("item_id", "text").where("item_id IS NOT NULL").distinct(), name="queries")
    n_blocks = max(1, -(-numbered.count() // BLOCK_QUERIES))
    blocks = (numbered.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == i).collect() for i in range(n_blocks))
    kind = queries.schema["item_id"].dataType.simpleString()
    found = reduce(DataFrame.unionByName, (_ranked_block(docs, read_queries([tuple(r) for r in rows]), kind, top) for rows in blocks))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def _ranked_block(docs: DataFrame, queries: Queries, kind: str, top: int) -> DataFrame:
    n_terms = len(queries.terms)
    schema = f"item_id {kind}, doc_id long, score long"
    if not n_terms:
        return docs.sparkSession.createDataFrame([], schema)
    vectors = stage(query_terms_of(docs, queries.terms), name="vectors")
    n_documents, all_terms = vectors.where("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    frequency = document_frequencies(vectors, n_terms)
    rank = np.empty(n_terms, dtype=np.int64)     # place of each term when the most frequent come first
    rank[np.argsort(-frequency, kind="stable")] = np.arange(n_terms)
    weight = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(f) + 1))) for f in frequency], dtype=np.float64)
    weights = np.zeros_like(queries.weights)
    weights[:, rank] = queries.weights * weight
    ids = queries.ids

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(ids), top)
        for tree in _trees(batches, rank, n_documents, all_terms):
            tree.search(weights, best)
        query, place = np.nonzero(best.scores > 0)
        yield pa.RecordBatch.from_arrays([
            pa.array([ids[q] for q in query.tolist()], arrow_kind), pa.array(best.docs[query, place]), pa.array(best.scores[query, place].astype(np.int64)),
        ], names=["item_id", "doc_id", "score"])

    arrow_kind = pa.array(ids).type
    return vectors.where("doc_id IS NOT NULL AND length(codes) > 0").mapInArrow(searched, schema)


def documents_for_benchmark(spark: SparkSession, source: str) -> DataFrame:
    """The best documents of the whole table ``documents`` for each item of ``benchmark``."""
    return ranked(spark.read.parquet(f"{source}/documents.parquet"), spark.read.parquet(f"{source}/benchmark.parquet"))
