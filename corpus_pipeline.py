"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the
folder of source tables. Results are written down between stages, so a lost
executor costs one stage's work at most. Write the result of a stage before calling
the next one: that one deletes the intermediate tables behind it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from attrition.llm.mixing import mixed_rows
from attrition.llm.near_duplicates import keep_one_per_group
from attrition.llm.packing import pack_documents
from attrition.llm.repeated_lines import without_repeats
from attrition.llm.toxicity import without_toxic
from attrition.sources.work import drop_staged, stage, staged_paths

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Intermediate tables of the stage before; its result has been written when the next one begins.
_finished: set[str] = set()


def _tidy(apply: Stage) -> Stage:
    """``apply``, after deleting the intermediate tables of the stage that ran before it."""
    @wraps(apply)
    def tidied(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
        drop_staged(keep=staged_paths() - _finished)
        before = staged_paths()
        result = apply(spark, docs, source)
        _finished.clear()
        _finished.update(staged_paths() - before)
        return result

    return tidied


@_tidy
def reject_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that a classifier trained on ``labels`` finds harmless."""
    return without_toxic(docs, spark.read.parquet(f"{source}/labels.parquet"))


@_tidy
def delete_repeated_lines(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """All documents, with passages that an earlier one already has cut out."""
    return without_repeats(docs)


@_tidy
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_per_group(docs)


@_tidy
def mix_to_weights(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_rows(docs)


@_tidy
def pack_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The token ids of each piece of each document, and where they lie in the training sequences."""
    return pack_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", reject_toxic),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    written: set[str] = set()
    for name, apply in STAGES:
        result = apply(spark, docs, source)
        before = staged_paths()
        docs = stage(result, name=name)
        drop_staged(keep=staged_paths() - written)    # the stage before has been read
        written = staged_paths() - before
    return docs
