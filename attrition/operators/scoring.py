"""Scoring: class, confidence and satisfaction band per line.

Scoring is a single ``transform`` of the saved pipeline followed by column
expressions -- no shuffle, no Python per row. Rows with a missing numeric
feature are carried through with null scores instead of being dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.config import GEOGRAPHY, IDENTIFIERS, MONTH
from attrition.functions.columns import (
    band_confidence_legacy,
    band_satisfaction,
    confidence_pct,
    predicted_class,
)
from attrition.operators.features import COMPLETE

SCORE_ID_COLUMNS = (*IDENTIFIERS, *GEOGRAPHY)


def predict(model: PipelineModel, df: DataFrame, probability: str = "probability", prediction: str = "prediction") -> DataFrame:
    """``df`` plus ``probability`` = [p0, p1] and ``prediction`` (1 if p1 > p0, a tie gives 0).

    Both are null on rows missing a numeric feature. One transform gives both.
    """
    cols = df.columns
    out = model.transform(df)
    p = vector_to_array(F.col("probability"))
    complete = F.col(COMPLETE)
    prob = F.when(complete, p)
    return out.select(
        *cols,
        prob.alias("_p"),
    ).select(
        *cols,
        F.col("_p").alias(probability),
        predicted_class(F.col("_p")[0], F.col("_p")[1]).alias(prediction),
    )


def scores_from_probability(df: DataFrame, p0: Column, p1: Column, keep: Sequence[str] = SCORE_ID_COLUMNS) -> DataFrame:
    """The score table from class probabilities: ids, ``CHURN_INDEX``, ``CHURN_RATE``, ``SATISFIED_LEVEL``, ``MO_KEY``.

    ``CHURN_RATE`` is 100 x the larger probability (confidence in the
    predicted class, 50-100); the band uses the unrounded rate.
    """
    cls = predicted_class(p0, p1)
    rate = confidence_pct(p0, p1)
    return df.select(
        *keep,
        cls.alias("CHURN_INDEX"),
        rate.alias("CHURN_RATE"),
        band_satisfaction(cls, rate).alias("SATISFIED_LEVEL"),
        F.col(MONTH),
    )


def score(model: PipelineModel, cohort: DataFrame) -> DataFrame:
    """Score table of a cohort with a fitted pipeline."""
    pred = predict(model, cohort, "_prob", "_pred")
    return scores_from_probability(pred, F.col("_prob")[0], F.col("_prob")[1])


def legacy_bands(df: DataFrame, p0: Column, p1: Column, keep: Sequence[str] = ("SERVICE_NBR", "ACCT_SRVC_INSTANCE_KEY", MONTH)) -> DataFrame:
    """Earlier class-blind banding of the confidence: 1 at >= 90% down to 5 below 60%."""
    rate = confidence_pct(p0, p1)
    return df.select(*keep, rate.alias("CHURN_RATE"), band_confidence_legacy(rate).alias("LEGACY_LEVEL"))


def annotate(model: PipelineModel, cohort: DataFrame, name: str = "RF") -> DataFrame:
    """Every cohort row with ``<name>_Output``, the model's predicted class (null if a feature is missing)."""
    pred = predict(model, cohort, "_prob", "_pred")
    return pred.select(*cohort.columns, F.col("_pred").alias(f"{name}_Output"))


def score_many(models: dict[str, PipelineModel], cohort: DataFrame, keep: Sequence[str] = (*SCORE_ID_COLUMNS, MONTH)) -> DataFrame:
    """``<name>_Output`` and ``<name>_Probability`` (100 x that row's larger probability) per model.

    Models are applied one after another on the same rows; each pass keeps
    only its two output columns, so every model's columns come from that
    model alone.
    """
    out = cohort
    base = list(cohort.columns)
    added: list[str] = []
    for name, model in models.items():
        pred = predict(model, out.select(*base, *added), "_prob", "_pred")
        out = pred.select(
            *base, *added,
            F.col("_pred").alias(f"{name}_Output"),
            confidence_pct(F.col("_prob")[0], F.col("_prob")[1]).alias(f"{name}_Probability"),
        )
        added += [f"{name}_Output", f"{name}_Probability"]
    return out.select(*keep, *added)


def peak_confidence(scores: DataFrame, p0: Column, p1: Column, by: Sequence[str] = (MONTH,)) -> DataFrame:
    """Rows and 100 x the largest class probability over each whole batch (one value per batch)."""
    return scores.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.max(F.greatest(p0, p1)) * F.lit(100.0)).alias("peak_pct"),
    )
