"""Deleted passages against comparing all windows. All texts are made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pytest

from attrition.llm import repeated_passages
from attrition.llm.word_index import WordIndex

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows: list[tuple]) -> list[tuple]:
    first = {}
    split = [(i, WORD.findall(t or "")) for i, t in rows]
    for i, words in split:
        for k in range(len(words) - 12):
            window = tuple(words[k:k + 13])
            first[window] = min(first.get(window, i), i)
    found = []
    for i, words in split:
        gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < i for j in range(13)}
        found.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(found)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = np.random.default_rng(3)
    vocabulary = [f"w{i}é" if i % 5 == 0 else f"w{i}" for i in range(400)]

    def prose(n: int) -> list[str]:
        return rng.choice(vocabulary, n).tolist()

    passages = [prose(n) for n in (12, 13, 14, 20, 60, 300)]
    common = prose(6)
    texts = [None, "", " \n", "Word " * 500, "Word " * 40, "a b " * 90]
    for i in range(400):
        words = prose(int(rng.integers(0, 80)))
        for _ in range(int(rng.integers(0, 3))):
            at = int(rng.integers(0, len(words) + 1))
            words[at:at] = passages[int(rng.integers(0, 6))]
        words[0:0] = common if i % 2 else []
        texts.append("".join(w + str(rng.choice([" ", "  ", "\n"])) for w in words))
    texts += [texts[20]] * 50 + [texts[30].replace(" ", "\t")]
    return [(int(i), t) for i, t in zip(rng.permutation(len(texts)), texts, strict=True)] + [(7, texts[40]), (7, texts[40])]


@pytest.mark.parametrize(("block_bytes", "most_stretches"), [(8 << 20, 2000), (3000, 2000), (3000, 3)])
def test_what_is_left_equals_comparing_all_windows(spark, rows, monkeypatch, block_bytes, most_stretches):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(repeated_passages, "MOST_STRETCHES", most_stretches)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, block int, ids string").repartition(3)
    result = repeated_passages.without_shared_passages(docs)
    assert result.columns == ["doc_id", "n_words", "n_removed", "text"]
    assert sorted(map(tuple, result.collect())) == brute_force(rows)


def test_null_ids_and_empty_table(spark):
    text = " ".join(f"x{i}" for i in range(20))
    docs = spark.createDataFrame([(None, text), (None, text), (9, text)], "doc_id long, text string")
    assert sorted(r.n_removed for r in repeated_passages.without_shared_passages(docs).collect()) == [0, 20, 20]
    assert repeated_passages.without_shared_passages(docs.limit(0)).count() == 0


def test_index_finds_the_smallest_value_of_each_stretch():
    rng = np.random.default_rng(0)
    sizes = rng.integers(3, 9, 300)
    words, ends = rng.integers(1, 5, sizes.sum()), np.cumsum(sizes)
    values = rng.permutation(300)
    begins = ends - sizes
    found = WordIndex(words, ends, 4, 3).smallest(values, words, ends)
    least = {}
    for b, e, v in zip(begins, ends, values, strict=True):
        for i in range(b, e - 2):
            least[tuple(words[i:i + 3])] = min(least.get(tuple(words[i:i + 3]), v), v)
    for b, e in zip(begins, ends, strict=True):
        assert found[b:e - 2].tolist() == [least[tuple(words[i:i + 3])] for i in range(b, e - 2)]
