"""Mined phrases against counting every phrase. All texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from attrition.llm import collocations
from attrition.sources.work import staged_paths

FOLD = {c: c + 32 for c in range(65, 91)}


def brute_force(rows: list[tuple], top: int, min_count: int) -> set[tuple]:
    counts, words_in = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_in[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        around = Counter()
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    around[p[i:i + k]] = max(around[p[i:i + k]], a)
        ranked = []
        for p, a in frequent.items():
            if 100 * around[p] < 80 * a:
                score, cut = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        found |= {(lang, rank, p.decode(), -a, left, right, words_in[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)}
    return found


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = np.random.default_rng(11)
    vocabulary = np.array(["the", "of", "in", "new", "york", "city", "hall", "größe", "Über", "x1", *(f"w{i}" for i in range(60))])
    weights = 1 / np.arange(2, len(vocabulary) + 2)
    made = []
    for i in range(500):
        words = rng.choice(vocabulary, rng.integers(0, 60), p=weights / weights.sum()).tolist()
        for _ in range(rng.integers(0, 4)):
            words.insert(rng.integers(0, len(words) + 1), str(rng.choice(["New York City hall", "new york", "of\tthe", "a b a b a b", "in. the", "city, hall"])))
        made.append((str(rng.choice([" ", "  ", "\n", ". "])).join(words), [None, "en", "en", "de", "und"][i % 5]))
    return [*made, (None, "en"), ("", None), (" ,.", "fr"), ("ha " * 3000, "en"), *[("same words in every copy here", "es")] * 90]


@pytest.mark.parametrize("block_words", [1 << 20, 200])
def test_phrases_equal_counting_all(spark, rows, monkeypatch, block_words):
    monkeypatch.setattr(collocations, "BLOCK_WORDS", block_words)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, a int, phrase string").repartition(3)
    for top, min_count in ((2000, 30), (7, 5)):
        result = collocations.collocations(docs, top, min_count)
        assert result.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert {tuple(r) for r in result.collect()} == brute_force(rows, top, min_count)


def test_at_most_two_tables_of_occurrences_are_kept(spark, rows, monkeypatch):
    def kept() -> int:
        return sum("/occurrences" in path for path in staged_paths() - before)

    def counted(*args, **kwargs):
        table = stage(*args, **kwargs)
        most.append(kept())
        return table

    before, most, stage = staged_paths(), [], collocations.stage
    monkeypatch.setattr(collocations, "stage", counted)
    phrases, totals = collocations.frequent_phrases(spark.createDataFrame(rows, "text string, lang string"))
    assert max(most) == 2 and kept() == 0
    assert phrases.count() > 0 and totals.count() > 0


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
