"""Mixing sources to target weights, as a fair queue shares a line among senders.

The documents of a source follow each other in a shuffled order. A document's
virtual finish time is the number of words of its source up to its end, divided by
the source's target. All documents are sorted by that time and taken until the
budget is spent, so at every point of the mix each source has about its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.llm.running_totals import with_running_totals
from attrition.sources.work import stage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, repeats: int = MOST_REPEATS) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    Sources in order of code points, null last, get the weights in turn and share
    ``share`` times all words. No target exceeds ``repeats`` times its source; what
    that leaves over goes to the others by weight.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights))) + 1)
    totals = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * repeats)
    # Filling all sources by weight to a common level, those with the lowest caps stop first.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    budget = F.sum("source_size").over(every) * share
    levels = totals.withColumn("level", (budget - full) / open_weight)
    return levels.select("source", "source_size", F.least(
        F.col("cap").cast("double"), F.col("weight") * F.max("level").over(every)).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, repeats: int = MOST_REPEATS, seed: int = 7) -> DataFrame:
    """Every document once per possible turn, with its place in the mix.

    Columns: ``doc_id``, ``source``, ``row`` (tells the rows of a source apart, whatever their ids), ``size`` (words; 0 for a null text),
    ``source_size``, ``target``, ``turn`` (0 for the first time), ``position`` in the
    mix, ``taken`` (whether it lies within the budget). Whole documents are taken, so a source may miss its
    target by one document. The same rows give the same mix. A null source is a
    source. Sources without words take no part and have ``taken`` false.
    """
    sized = stage(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), name="sizes")
    targets = stage(source_targets(sized, weights, share, repeats), name="targets")
    shuffled = sized.withColumn("shuffle", F.xxhash64("doc_id", F.lit(seed)))
    queued = with_running_totals(shuffled, ["source"], ["shuffle", "doc_id", "size"], "size", "before", "row")
    goals = targets.withColumnRenamed("source", "_source")
    turns = queued.join(goals, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    finish = F.try_divide(F.col("turn") * F.col("source_size") + F.col("before") + F.col("size"), F.col("target"))
    turns = turns.select("doc_id", "source", "row", "size", "source_size", "target", "turn", finish.alias("finish"), "shuffle")
    line = with_running_totals(turns, [], ["finish", "shuffle", "doc_id", "turn", "size"], "size", "spent", "position")
    budget = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    within = F.col("finish").isNotNull() & (F.col("spent") + F.col("size") <= F.lit(budget + 0.5))
    return line.select("doc_id", "source", "row", "size", "source_size", "target", "turn", "position", within.alias("taken"))


def mixed_rows(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the mix takes, repeated as often as it takes them.

    Rows that share a ``doc_id``, or have none, are taken equally often, as near as whole
    rows allow; a hash of the text decides which of them come once more.
    """
    taken = mix_sources(docs).groupBy("doc_id").agg(
        F.count_if("taken").alias("times"), F.count_if(F.col("turn") == 0).alias("rows")).where("times > 0")
    both = docs.alias("d").join(taken.alias("t"), F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")))
    once_more = F.pmod(F.xxhash64("d.text"), F.col("t.rows"))
    times = F.floor((F.col("t.times") + once_more) / F.col("t.rows")).cast("int")
    copies = both.select(F.struct("d.*").alias("row"), F.explode(F.array_repeat(F.lit(0), times)).alias("copy"))
    return copies.select("row.*")


def mixed_documents(spark: SparkSession, source: str) -> DataFrame:
    """How many words the mix takes from each row of ``documents``."""
    line = mix_sources(spark.read.parquet(f"{source}/documents.parquet"))
    return line.groupBy("doc_id", "source", "row").agg(
        F.first("size").alias("size"), F.first("source_size").alias("source_size"), F.first("target").alias("target"),
        F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).alias("taken")).drop("source", "row")
