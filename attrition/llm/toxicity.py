"""Toxicity scores from a bag-of-subwords classifier.

A word is the set of its character n-grams, so a misspelt or inflected word that
was never seen shares most of its vectors with the known one. The vectors of a stretch
of words are averaged and handed to a linear softmax, and a document is as toxic as
its worst stretch, however long it is. Vectors and softmax are trained together in
numpy on a bounded sample of labelled documents. As everything after the look-up is
linear, scoring needs one number per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.text_arrays import Texts, mix, read_texts

SLOTS = 1 << 18
#: Words averaged together.
STRETCH = 16
NGRAMS = (3, 4, 5)
REJECT_FROM = 0.3


@dataclass(frozen=True)
class TrainingSettings:
    """How the classifier is fitted; ``documents`` bounds the sample, which one task holds."""

    documents: int = 5000
    dimensions: int = 4
    steps: int = 600
    whole_steps: int = 150
    batch: int = 200
    rate: float = 0.04
    seed: int = 3


@dataclass(frozen=True)
class Bags:
    """Distinct words of each stretch of some texts, and the n-gram slots of each distinct word."""

    text: np.ndarray    # per word of a stretch: number of the stretch
    word: np.ndarray    # and number of the word
    slot: np.ndarray    # per n-gram of a word: its slot
    owner: np.ndarray   # and number of the word
    first: np.ndarray   # first stretch of each text; every text has one

    n_texts: int        # number of stretches


def word_bags(texts: Texts) -> Bags:
    """The distinct words of each stretch as bags of n-grams of bytes, with marks at both ends. A-Z count as a-z."""
    hashes = texts.span_hashes(texts.start, texts.end, fold=True)
    n_words = texts.n_words
    stretches = np.maximum(1, -(-n_words // STRETCH))
    first = np.cumsum(stretches) - stretches
    stretch = first[texts.text] + (np.arange(len(hashes)) - (np.cumsum(n_words) - n_words)[texts.text]) // STRETCH
    order = np.lexsort((hashes, stretch))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (stretch[order][1:] != stretch[order][:-1])
    own = order[new]
    _, at, word = np.unique(hashes[own], return_index=True, return_inverse=True)
    start, length = texts.start[own[at]], (texts.end - texts.start)[own[at]]
    begin = np.cumsum(length + 2) - length - 2
    owner = np.repeat(np.arange(len(start)), length + 2)
    place = np.arange(len(owner)) - begin[owner]
    edge = (place == 0) | (place == length[owner] + 1)
    letters = texts.data[np.where(edge, 0, start[owner] + place - 1)].astype(np.uint64) if len(owner) else np.empty(0, np.uint64)
    letters += np.uint64(32) * ((letters >= 65) & (letters <= 90)).astype(np.uint64)
    letters[edge] = 0
    slots, owners = [], []
    for n in NGRAMS:
        size = max(0, len(letters) - n + 1)
        gram = np.full(size, n, dtype=np.uint64)
        for k in range(n):
            gram = gram * np.uint64(257) + letters[k: k + size]
        whole = owner[:size] == owner[n - 1:]
        slots.append((mix(gram[whole]) & np.uint64(SLOTS - 1)).astype(np.int32))
        owners.append(owner[:size][whole].astype(np.int32))
    return Bags(stretch[own], word, np.concatenate(slots), np.concatenate(owners), first, int(stretches.sum()))


def _weights(bags: Bags) -> tuple[np.ndarray, np.ndarray]:
    """What the n-grams of each distinct word count in it, and each word in its stretch: averages on both levels."""
    grams = np.bincount(bags.owner, minlength=int(bags.word.max(initial=-1)) + 1)
    words = np.bincount(bags.text, minlength=bags.n_texts)
    return 1 / np.maximum(grams, 1), 1 / np.maximum(words, 1)[bags.text]


@dataclass(frozen=True)
class ToxicityModel:
    """The weight of each n-gram slot and the bias, both for the log-odds of a toxic text."""

    slots: np.ndarray
    bias: float

    def scores(self, texts: Texts) -> np.ndarray:
        bags = word_bags(texts)
        gram, word = _weights(bags)
        of_words = np.bincount(bags.owner, self.slots[bags.slot], minlength=len(gram)) * gram
        odds = np.bincount(bags.text, of_words[bags.word] * word, minlength=bags.n_texts) + self.bias
        return 1 / (1 + np.exp(-np.clip(np.maximum.reduceat(odds, bags.first), -50, 50)))


def fit(texts: list[str], toxic: list[int], settings: TrainingSettings = TrainingSettings()) -> ToxicityModel:
    """Train n-gram vectors and softmax together with Adam. With one class only, every text gets that class's rate."""
    rng = np.random.default_rng(settings.seed)
    labels = np.array(toxic, dtype=np.float64)
    rate = float(np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3))
    bias = np.log(rate / (1 - rate))
    if len(set(toxic)) < 2:
        return ToxicityModel(np.zeros(SLOTS), float(bias))
    d = settings.dimensions
    parts = {"vectors": rng.normal(0, 0.1, (d, SLOTS)), "softmax": rng.normal(0, 1, (d, 2)), "bias": np.array([0.0, bias])}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in parts.items()}
    order = rng.permutation(len(texts))
    batches = []
    for rows in np.array_split(order, -(-len(order) // settings.batch)):
        for first, read in read_texts(pa.array([texts[i] for i in rows], pa.string())):
            bags = word_bags(read)
            batches.append((bags, *_weights(bags), labels[rows[first: first + len(bags.first)]]))
    step = 0
    while step < settings.steps:
        for k in rng.permutation(len(batches))[: settings.steps - step]:
            bags, gram, word, wanted = batches[k]
            means = np.stack([np.bincount(bags.text, (np.bincount(bags.owner, v[bags.slot], minlength=len(gram)) * gram)[bags.word] * word,
                                          minlength=bags.n_texts) for v in parts["vectors"]])
            odds = means.T @ parts["softmax"] + parts["bias"]
            length = np.diff(bags.first, append=bags.n_texts)
            each = np.repeat(wanted, length)
            # At first a text's label holds for all its stretches, then for the worst one.
            lead = odds[:, 1] - odds[:, 0]
            share = 1 / np.repeat(length, length) if step < settings.whole_steps else (
                lead == np.repeat(np.maximum.reduceat(lead, bags.first), length)).astype(float)
            odds = np.exp(odds - odds.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True) - np.stack((1 - each, each), axis=1)
            error *= share[:, None] / len(wanted)
            back = parts["softmax"] @ error.T
            to_slots = np.stack([np.bincount(bags.slot, (np.bincount(bags.word, b[bags.text] * word, minlength=len(gram)) * gram)[bags.owner],
                                             minlength=SLOTS) for b in back])
            step += 1
            for name, slope in (("vectors", to_slots), ("softmax", means @ error), ("bias", error.sum(axis=0))):
                first, second = moments[name]
                first += 0.1 * (slope - first)
                second += 0.01 * (slope * slope - second)
                parts[name] -= settings.rate * (1 - step / (settings.steps + 1)) * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
    difference = parts["softmax"][:, 1] - parts["softmax"][:, 0]
    return ToxicityModel(difference @ parts["vectors"], float(parts["bias"][1] - parts["bias"][0]))


def held_out():
    """Whether a document is kept from training: a quarter of all, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()) -> ToxicityModel:
    """Fit on labelled documents that are not held out, ``settings.documents`` at most, chosen by a hash of their ids."""
    known = labels.where(F.col("toxic").isNotNull() & ~held_out()).select("doc_id", "toxic")
    chosen = known.orderBy(F.xxhash64("doc_id", F.lit(settings.seed)), "doc_id").limit(settings.documents)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # as many rows as the settings allow

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
        rows.sort(key=lambda row: row[0])
        model = fit([text or "" for _, text, _ in rows], [int(label) for *_, label in rows], settings)
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.slots.astype("<f4").tobytes()], pa.binary()), pa.array([model.bias])], names=["slots", "bias"])

    slots, bias = sample.select("doc_id", "text", "toxic").repartition(1).mapInArrow(fitted, "slots binary, bias double").first()
    return ToxicityModel(np.frombuffer(slots, "<f4"), bias)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; a null or empty text gets what the bias alone gives."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in read_texts(batch.column(1)):
                found = model.scores(texts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(found)), pa.array(found)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` (unique ``doc_id``) that score below ``REJECT_FROM``."""
    rejected = score(docs, train(docs, labels)).where(F.col("score") >= REJECT_FROM).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti")


def toxicity_of_documents(spark: SparkSession, source: str) -> DataFrame:
    """Scores for every row of ``documents``, from a model trained on ``labels``."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{source}/labels.parquet"))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"))
