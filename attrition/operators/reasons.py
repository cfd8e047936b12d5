"""Why a line is predicted to leave: what its score would be if one feature were as usual."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.operators.scoring import predict


def medians(df: DataFrame, columns: Sequence[str], error: float = 0.001) -> dict[str, float]:
    """Exact medians of columns without nulls.

    A quantile sketch first narrows each median down to a short range of values;
    only the values in it are then counted and put in order.
    """
    ends = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).approxQuantile(list(columns), [0.5 - 2 * error, 0.5 + 2 * error], error)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"))
        for c, (lo, hi) in zip(columns, ends, strict=True)])).alias("f")).select("f.*")
    totals = long.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("value") < F.col("lo")).alias("below"))
    near = long.where("value BETWEEN lo AND hi").groupBy("feature", "value").agg(F.count(F.lit(1)).alias("times"))
    upto = Window.partitionBy("feature").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = near.withColumn("upto", F.sum("times").over(upto)).join(totals, "feature").withColumn("last", F.col("below") + F.col("upto"))

    def at(rank):
        return F.min(F.when(F.col("last") >= rank, F.col("value")))

    middle = ranked.groupBy("feature").agg(((at(F.floor((F.col("n") + 1) / 2)) + at(F.floor(F.col("n") / 2) + 1)) / 2).alias("median"))
    return {r["feature"]: r["median"] for r in middle.collect()}


def leading_reasons(
    model: PipelineModel, rows: DataFrame, keys: Sequence[str], typical: Mapping[str, float], most: int = 3, threshold: float = 0.5
) -> DataFrame:
    """For each row with a churn probability above ``threshold``, the features that raise it most.

    Each feature in turn takes its ``typical`` value and the row is scored again, all in
    one pass of the model; ``effect`` is how far the probability falls. Up to ``most``
    features with an effect above 0 are returned, ties in order of their names.
    ``keys`` identify a row.
    """
    features = list(typical)
    scored = predict(model, rows.select(*keys, *features)).select(*keys, *features, F.col("probability")[1].alias("churn_probability"))
    changed = scored.where(F.col("churn_probability") > threshold).select(*keys, "churn_probability", *features, F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"), F.lit(float(typical[c])).alias("typical_value")) for c in features])))
    changed = changed.select(*keys, "churn_probability", "feature", "value", "typical_value", *[
        F.when(F.col("feature") == c, F.col("typical_value")).otherwise(F.col(c).cast("double")).alias(c) for c in features])
    again = predict(model, changed).withColumn("effect", F.col("churn_probability") - F.col("probability")[1]).where("effect > 0")
    order = Window.partitionBy(*keys).orderBy(F.desc("effect"), "feature")     # one row per feature
    return again.withColumn("reason_rank", F.row_number().over(order)).where(F.col("reason_rank") <= most).select(
        *keys, "churn_probability", "reason_rank", "feature", "value", "typical_value", "effect")
