"""Counts, data checks and evaluation metrics.

Every aggregate here is a grouped aggregation with map-side partial results
(counts, sums, min/max), so a hot group -- one month, one province, one
corporate account -- is combined inside each task before the shuffle and
never lands whole on one reducer. Distinct counts go through a first
aggregation on the finer key, which spreads them the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.functions.columns import percent, percent_rounded


def cohort_counts(df: DataFrame, label: str = "CHURN_IND", by: Sequence[str] = ("MO_KEY",), ratio: float = 3.0) -> DataFrame:
    """Churners, non-churners and all rows per group, and the size a capped cohort must have."""
    return df.groupBy(*by).agg(
        F.count_if(F.col(label) == 1).alias("churners"),
        F.count_if(F.col(label) == 0).alias("non_churners"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn(
        "capped_total",
        F.col("churners") + F.least(F.col("non_churners"), F.floor(F.col("churners") * F.lit(ratio)).cast("long")),
    )


def class_distribution(df: DataFrame, label: str = "CHURN_IND", by: Sequence[str] = ()) -> DataFrame:
    """Rows per class (and per ``by`` group)."""
    return df.groupBy(*by, label).agg(F.count(F.lit(1)).alias("rows"))


def _class_grid(spark) -> DataFrame:
    return spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")


def confusion_matrix(
    df: DataFrame, label: str = "CHURN_IND", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Rows counted by actual and predicted class; all four cells, zero where empty.

    With ``by`` groups, every group that has rows gets its four cells.
    Rows with a null label or prediction are not counted.
    """
    by = list(by)
    counts = (
        df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
        .groupBy(*by, F.col(label).cast("int").alias("actual"), F.col(prediction).cast("int").alias("predicted"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    if by:
        groups = df.select(*by).distinct()
        cells = groups.select(*by, F.explode(F.array(*[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted")) for a in (0, 1) for p in (0, 1)
        ])).alias("_c")).select(*by, "_c.actual", "_c.predicted")
    else:
        cells = _class_grid(df.sparkSession)
    keys = [*by, "actual", "predicted"]
    return cells.join(counts, keys, "left").select(*keys, F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def per_class_metrics(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Precision, recall, F1 and support per class from a confusion matrix; 0/0 is 0."""
    by = list(by)
    tp = confusion.groupBy(*by).agg(*[
        F.sum(F.when((F.col("actual") == c) & (F.col("predicted") == c), F.col("rows")).otherwise(0)).alias(f"tp{c}")
        for c in (0, 1)
    ], *[
        F.sum(F.when(F.col("predicted") == c, F.col("rows")).otherwise(0)).alias(f"pp{c}") for c in (0, 1)
    ], *[
        F.sum(F.when(F.col("actual") == c, F.col("rows")).otherwise(0)).alias(f"sup{c}") for c in (0, 1)
    ])

    def zero_div(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    rows = []
    for c in (0, 1):
        p = zero_div(F.col(f"tp{c}"), F.col(f"pp{c}"))
        r = zero_div(F.col(f"tp{c}"), F.col(f"sup{c}"))
        f1 = F.when((p + r) > 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))
        rows.append(F.struct(F.lit(str(c)).alias("label"), p.alias("precision"), r.alias("recall"),
                             f1.alias("f1"), F.col(f"sup{c}").cast("long").alias("support")))
    return tp.select(*by, F.explode(F.array(*rows)).alias("_m")).select(*by, "_m.*")


def classification_report(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per-class rows plus ``macro avg`` and ``weighted avg`` (weighted by support)."""
    by = list(by)
    per = per_class_metrics(confusion, by)
    avg = per.groupBy(*by).agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum("support").alias("n"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )

    def wdiv(c):
        return F.coalesce(F.try_divide(F.col(c), F.col("n").cast("double")), F.lit(0.0))

    extra = avg.select(*by, F.explode(F.array(
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), F.col("n").cast("long").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), wdiv("wp").alias("precision"), wdiv("wr").alias("recall"),
                 wdiv("wf").alias("f1"), F.col("n").cast("long").alias("support")),
    )).alias("_m")).select(*by, "_m.*")
    return per.unionByName(extra)


def accuracy(df: DataFrame, label: str = "CHURN_IND", prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """Rows, correct predictions and 100 x correct / rows per group."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == F.col(prediction)).alias("correct"),
    ).withColumn("accuracy", percent(F.col("correct"), F.col("rows")))


def score_summary(scores: DataFrame, by: Sequence[str] = ("MO_KEY",), prediction: str = "CHURN_INDEX") -> DataFrame:
    """Scored rows, predicted churners and stayers, and the predicted churn percentage."""
    return scores.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col(prediction) == 1).alias("churners"),
        F.count_if(F.col(prediction) == 0).alias("stayers"),
    ).withColumn("churn_pct", percent(F.col("churners"), F.col("total"))).withColumn(
        "churn_pct_2dp", percent_rounded(F.col("churners"), F.col("total"))
    )


def row_fingerprint(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes of a whole row, with a null marker per column.

    The markers keep rows that differ only in where their nulls are from
    hashing alike; two distinct rows share both hashes with probability
    about 2^-128.
    """
    parts = []
    for c in columns:
        parts += [F.col(c), F.col(c).isNull()]
    return [F.xxhash64(F.lit(17), *parts).alias("_fp1"), F.xxhash64(F.lit(31), *parts).alias("_fp2")]


def duplicate_report(
    df: DataFrame, keys: Sequence[str], version_col: str | None = None, exact: bool = False
) -> DataFrame:
    """Keys held by more than one row: row count, distinct rows (nulls equal) and versions.

    Identical rows are first collapsed with a count (combined map-side, so a
    hot group of copies shrinks before the shuffle), then grouped by key. By
    default a row is identified by the key, a 128-bit fingerprint of all its
    columns and its version, so the shuffle carries a few narrow columns
    instead of the whole row; ``exact`` groups by every column instead.
    """
    keys = list(keys)
    if exact:
        cols = df.columns
    else:
        extra = [version_col] if version_col else []
        df = df.select(*keys, *[c for c in extra if c not in keys], *row_fingerprint(df.columns))
        cols = df.columns
    collapsed = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [F.sum("_copies").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("distinct_rows")]
    if version_col:
        aggs += [
            F.count_distinct(F.col(version_col)).cast("long").alias("versions"),
            F.min(version_col).alias("first_load"),
            F.max(version_col).alias("last_load"),
        ]
    return collapsed.groupBy(*keys).agg(*aggs).where(F.col("rows") > 1)


def churn_rate_by_month(kpi: DataFrame, product_line: int = 2) -> DataFrame:
    """Distinct post-paid lines, distinct churned lines and their percentage per month."""
    lines = (
        kpi.where(F.col("prod_line_key") == product_line)
        .groupBy("mo_key", "acct_srvc_instance_key")
        .agg(F.max((F.col("churn_ind") == 1).cast("int")).alias("_churned"))
    )
    return lines.groupBy("mo_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_churned") == 1).alias("churners"),
    ).withColumn("churn_pct", percent_rounded(F.col("churners"), F.col("lines")))


def latest_version(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """One row per key: the row with the largest ``version_col`` (the latest restatement).

    ``max_by`` is combined map-side, so a key held by a huge number of rows
    is reduced inside each task before the shuffle. Rows equal in the keys and
    the version are copies, so which copy is kept does not matter.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(version_col)).alias("_latest"))
    return picked.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in others]).select(*df.columns)


def ranking_quality(df: DataFrame, by: Sequence[str], label: str, score: str, parts: int = 4096) -> DataFrame:
    """Per group, the chance that a row labelled 1 has a higher ``score`` (0 to 1) than one labelled 0 (``auc``).

    Ties count half; null where one of the labels is missing. Rows are ranked in
    ``parts`` ranges of the score, each by itself, and every range starts from
    the totals of those below, so no task orders a whole group.
    """
    by = list(by)
    values = df.groupBy(*by, F.col(score).alias("_score")).agg(
        F.count_if(F.col(label) == 1).cast("double").alias("_ones"), F.count_if(F.col(label) == 0).cast("double").alias("_zeros"))
    values = values.withColumn("_part", F.floor(F.col("_score") * parts))
    lower = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    below = values.groupBy(*by, "_part").agg(F.sum("_zeros").alias("_zeros")).select(
        *by, "_part", F.coalesce(F.sum("_zeros").over(lower), F.lit(0.0)).alias("_below"))
    inside = Window.partitionBy(*by, "_part").orderBy("_score").rowsBetween(Window.unboundedPreceding, -1)
    ranked = values.withColumn("_inside", F.coalesce(F.sum("_zeros").over(inside), F.lit(0.0))).join(below, [*by, "_part"])
    won = F.col("_ones") * (F.col("_below") + F.col("_inside") + F.col("_zeros") / 2)
    return ranked.groupBy(*by).agg(F.try_divide(F.sum(won), F.sum("_ones") * F.sum("_zeros")).alias("auc"))


def range_drift(df: DataFrame, ranges: DataFrame, by: Sequence[str] = ("MO_KEY",)) -> DataFrame:
    """Per group and feature: rows, nulls, and rows below / above a fitted [lo, hi] range.

    ``ranges`` has one row per model feature (``feature``, ``lo``, ``hi``); they
    become literals of a single aggregation over ``df``.
    """
    counts = [
        F.struct(
            F.lit(r["feature"]).alias("feature"), F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(r["feature"]).isNull()).alias("nulls"),
            F.count_if(F.col(r["feature"]).cast("double") < F.lit(r["lo"])).alias("below"),
            F.count_if(F.col(r["feature"]).cast("double") > F.lit(r["hi"])).alias("above"),
        )
        for r in ranges.select("feature", F.col("lo").cast("double"), F.col("hi").cast("double")).collect()
    ]
    return df.groupBy(*by).agg(F.array(*counts).alias("_c")).select(*by, F.inline("_c")).withColumn("outside_pct", percent(F.col("below") + F.col("above"), F.col("rows") - F.col("nulls")))
