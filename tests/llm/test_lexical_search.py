"""Ranked search against scoring every document for every query. All texts are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from attrition.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(FOLD))


def brute_force(docs: list[tuple], items: dict[int, str], top: int) -> set[tuple]:
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    full = [c for _, c in counts if c]
    n_docs, all_terms, held = len(full), sum(sum(c.values()) for c in full), Counter(t for c in full for t in c)
    found = set()
    for item, text in items.items():
        scores, asked = [], set(terms(text))
        for doc_id, c in counts:
            m = 50 + (50 * sum(c.values()) * n_docs) // all_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m)) for t in asked if c[t])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)}
    return found


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = np.random.default_rng(5)
    vocabulary = ["".join(rng.choice(list("abcdeéñ1"), rng.integers(1, 5))) for _ in range(300)]
    weights = 1 / np.arange(1, 301)
    made = [" ".join(rng.choice(vocabulary, rng.integers(1, 120), p=weights / weights.sum())) for _ in range(700)]
    odd = [None, "", " .,;", "ABC abc Abc-abc", "é" * 5000, made[0] * 300, "a_b'c"]
    return list(enumerate([*made, *odd, *[made[3]] * 200, made[4].upper()])) + [(5, made[5]), (None, made[6])]


@pytest.mark.parametrize("tree_documents", [1 << 14, 97])
def test_ranking_equals_scoring_everything(spark, rows, monkeypatch, tree_documents):
    monkeypatch.setattr(lexical_search, "TREE_DOCUMENTS", tree_documents)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, score int, item_id string").repartition(3)
    items = {k: rows[k * 7][1] for k in range(40)} | {50: "", 51: "nothing has this", 52: rows[3][1], 53: "é 1 a"}
    queries = spark.createDataFrame([*items.items(), (54, None), (None, "a"), (52, rows[3][1])], "item_id long, text string")
    for top in (5, 50):
        result = lexical_search.ranked(docs, queries, top)
        assert result.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, result.collect())) == sorted(brute_force(rows, items, top))


def test_queries_in_several_blocks(spark, rows, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 3)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = {k: rows[k][1] for k in range(9)}
    found = lexical_search.ranked(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"), 4)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, items, 4)


def test_empty_tables(spark, rows):
    none = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.ranked(none, queries).count() == 0
    assert lexical_search.ranked(spark.createDataFrame(rows, "doc_id long, text string"), queries.limit(0)).count() == 0
