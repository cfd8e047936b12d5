"""Classifier fitting with Spark MLlib, and what a fitted model reports about itself.

Every fitted model is a ``PipelineModel``: the preparation stages (scaling and
indicators frozen as SQL, then the vector assembler) followed by the
classifier. Saving the pipeline saves the scaling ranges, category levels and
feature names with it.

Fitting is distributed by MLlib. For a repeatable forest the training rows are
hash-partitioned into a fixed number of partitions and sorted by key before
the fit, because the same seed grows a different forest on differently
partitioned input.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.operators.features import FEATURES, Preparation

LABEL_COL = "_label"
MODEL_KINDS = ("RF", "DT", "GBT", "LR", "SVM")


@dataclass(frozen=True)
class ModelSpec:
    """Which classifier to fit and its settings."""

    kind: str = "RF"
    trees: int = 50
    seed: int = 0
    max_depth: int = 30
    min_leaf: int = 1
    subset: str | None = None     # features tried per split; None = floor(sqrt(p))
    rounds: int = 100
    step: float = 1.0
    c: float = 1.0                # inverse regularisation strength (LR, SVM)
    max_iter: int = 1000
    calibration_share: float = 1 / 3
    calibration_seed: int = 7


def forest_spec(trees: int = 50, seed: int = 0, max_depth: int = 30) -> ModelSpec:
    return ModelSpec(kind="RF", trees=trees, seed=seed, max_depth=max_depth)


def tree_spec(depth: int = 3, min_leaf: int = 5, seed: int = 100) -> ModelSpec:
    return ModelSpec(kind="DT", max_depth=depth, min_leaf=min_leaf, seed=seed)


def boosted_spec(depth: int = 4, rounds: int = 100, step: float = 1.0, seed: int = 0) -> ModelSpec:
    return ModelSpec(kind="GBT", max_depth=depth, rounds=rounds, step=step, seed=seed)


def logistic_spec(c: float = 1.0, max_iter: int = 1000) -> ModelSpec:
    return ModelSpec(kind="LR", c=c, max_iter=max_iter)


def svm_spec(c: float = 0.1, max_iter: int = 100) -> ModelSpec:
    return ModelSpec(kind="SVM", c=c, max_iter=max_iter)


DEFAULT_SPECS = {
    "RF": forest_spec(),
    "DT": tree_spec(),
    "GBT": boosted_spec(),
    "LR": logistic_spec(),
    "SVM": svm_spec(),
}


def _estimator(spec: ModelSpec, n_features: int, n_rows: int):
    if spec.kind == "RF":
        subset = spec.subset or str(max(1, int(math.floor(math.sqrt(n_features)))))
        return RandomForestClassifier(
            featuresCol=FEATURES, labelCol=LABEL_COL, numTrees=spec.trees, seed=spec.seed,
            impurity="gini", maxDepth=spec.max_depth, featureSubsetStrategy=subset,
            bootstrap=True, minInstancesPerNode=spec.min_leaf, maxMemoryInMB=512, cacheNodeIds=True,
        )
    if spec.kind == "DT":
        return DecisionTreeClassifier(
            featuresCol=FEATURES, labelCol=LABEL_COL, impurity="gini", maxDepth=spec.max_depth,
            minInstancesPerNode=spec.min_leaf, seed=spec.seed,
        )
    if spec.kind == "GBT":
        return GBTClassifier(
            featuresCol=FEATURES, labelCol=LABEL_COL, lossType="logistic", maxDepth=spec.max_depth,
            maxIter=spec.rounds, stepSize=spec.step, seed=spec.seed,
        )
    if spec.kind == "LR":
        return LogisticRegression(
            featuresCol=FEATURES, labelCol=LABEL_COL, maxIter=spec.max_iter, elasticNetParam=0.0,
            regParam=1.0 / (spec.c * max(n_rows, 1)), standardization=False,
        )
    raise ValueError(f"unknown model kind {spec.kind!r}")


def _for_fit(df: DataFrame, partitions: int, keys: Sequence[str]) -> DataFrame:
    """Fixed partitioning and in-partition order, so a seeded fit repeats exactly."""
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys)


ROWS_PER_FIT_PARTITION = 100_000


def fit_model(
    train: DataFrame,
    preparation: Preparation,
    label: str,
    spec: ModelSpec,
    keys: Sequence[str],
    partitions: int | None = None,
    known: tuple[int, int] | None = None,
) -> PipelineModel:
    """Fit ``spec`` on ``train`` (rows with every numeric feature present) behind ``preparation``.

    The rows are hash-partitioned on ``keys`` into ``partitions`` parts (by
    default one per 100k rows, a number fixed by the data) and sorted, so the
    same data and seed grow the same model on any cluster. Raises if the rows
    hold fewer than two classes. ``known`` passes (rows, classes) already
    counted by the caller, saving a pass over the rows.
    """
    if known is not None:
        stats = {"n": known[0], "k": known[1]}
    else:
        stats = train.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.col(label)).alias("k")).collect()[0]
    if stats["k"] < 2:
        raise ValueError(f"training rows hold {stats['k']} class(es); two are needed")
    if partitions is None:
        partitions = max(1, math.ceil(stats["n"] / ROWS_PER_FIT_PARTITION))
    prep = PipelineModel(stages=preparation.stages())
    rows = prep.transform(train.withColumn(LABEL_COL, F.col(label).cast("double")))
    rows = _for_fit(rows.select(*keys, FEATURES, LABEL_COL), partitions, keys).persist()
    try:
        n_features = len(preparation.slots)
        if spec.kind == "SVM":
            stages = _fit_calibrated_svm(rows, spec, keys, n_features, stats["n"])
        else:
            stages = [_estimator(spec, n_features, stats["n"]).fit(rows)]
    finally:
        rows.unpersist()
    return PipelineModel(stages=[*preparation.stages(), *stages])


def _fit_calibrated_svm(rows: DataFrame, spec: ModelSpec, keys: Sequence[str], n_features: int, n_rows: int) -> list:
    """Linear SVM on part of the rows, then a logistic map from its margin to a probability on the rest.

    The calibration rows are held out from the margin fit (Platt scaling), so
    the probabilities are not fitted on the margins the SVM optimised.
    """
    # About a third of the rows, picked by a seeded hash of the keys, calibrate the margin.
    parts = max(2, round(1 / spec.calibration_share))
    marked = rows.withColumn(
        "_cal", F.pmod(F.xxhash64(F.lit(spec.calibration_seed), *[F.col(k) for k in keys]), F.lit(parts)) == 0
    )
    fit_rows = marked.where(~F.col("_cal"))
    cal_rows = marked.where(F.col("_cal"))
    n_fit = fit_rows.count()
    svc = LinearSVC(
        featuresCol=FEATURES, labelCol=LABEL_COL, regParam=1.0 / (spec.c * max(n_fit, 1)),
        standardization=False, maxIter=spec.max_iter, rawPredictionCol="_svm_margin", predictionCol="_svm_class",
    ).fit(fit_rows)
    margins = svc.transform(cal_rows)
    calibrator = LogisticRegression(
        featuresCol="_svm_margin", labelCol=LABEL_COL, regParam=0.0, standardization=False, maxIter=100,
    ).fit(margins)
    return [svc, calibrator]


def classifier(model: PipelineModel):
    """The last stage of a fitted pipeline."""
    return model.stages[-1]


def importance_table(model: PipelineModel, slots: Sequence[str], spark, month: str) -> DataFrame:
    """Per-feature importance, spread across trees and rank (1 = least important).

    Importance is the mean decrease in Gini impurity normalised to sum to 1;
    spread is the population standard deviation of each tree's normalised
    importance. The per-tree values are model metadata (trees x features).
    """
    clf = classifier(model)
    overall = clf.featureImportances.toArray().tolist()
    trees = getattr(clf, "trees", None) or []
    per_tree = [t.featureImportances.toArray().tolist() for t in trees] or [overall]
    rows = [(month, slots[j], float(overall[j]), t, float(imp[j]))
            for t, imp in enumerate(per_tree) for j in range(len(slots))]
    schema = T.StructType([
        T.StructField("MO_KEY", T.StringType()), T.StructField("feature", T.StringType()),
        T.StructField("importance", T.DoubleType()), T.StructField("tree", T.IntegerType()),
        T.StructField("tree_importance", T.DoubleType()),
    ])
    df = spark.createDataFrame(rows, schema)
    agg = df.groupBy("MO_KEY", "feature").agg(
        F.first("importance").alias("importance"), F.stddev_pop("tree_importance").alias("spread")
    )
    w = Window.partitionBy("MO_KEY").orderBy(F.col("importance").asc(), F.col("feature").asc())
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))
