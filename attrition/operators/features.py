"""Feature preparation: min-max scaling, category levels and their encodings.

What is learned from data -- per-feature minimum and maximum, the levels of
each categorical column -- is a handful of numbers per feature. It is
computed with one distributed aggregation, collected, and frozen into a SQL
expression stage (``SQLTransformer``) that is saved with the model. Scoring a
batch therefore never refits anything, and a line's score does not depend on
the other lines in its batch.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPLETE = "_features_complete"
FEATURES = "features"


def all_present(columns: Sequence[str]) -> Column:
    """True when every listed column is non-null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def scaling_ranges(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per feature: lo, hi over non-null values, null count and row count.

    A single aggregation over the input (min/max/count combine map-side); the
    wide result row is turned into one row per feature.
    """
    aggs = []
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"), F.count_if(F.col(c).isNull()).alias(f"nu{i}")]
    wide = df.agg(*aggs, F.count(F.lit(1)).alias("rows"))
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"lo{i}").alias("lo"), F.col(f"hi{i}").alias("hi"),
                 F.col(f"nu{i}").cast("long").alias("nulls"), F.col("rows").cast("long").alias("rows"))
        for i, c in enumerate(features)
    ])).alias("_r")).select("_r.*")


def collect_ranges(df: DataFrame, features: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Driver-side ``{feature: (lo, hi)}``; bounded by the number of features."""
    row = df.agg(*[
        F.struct(F.min(F.col(c).cast("double")), F.max(F.col(c).cast("double"))).alias(f"r{i}")
        for i, c in enumerate(features)
    ]).collect()[0]
    return {c: (row[f"r{i}"][0], row[f"r{i}"][1]) for i, c in enumerate(features)}


def scaled(col: str, lo: float | None, hi: float | None) -> Column:
    """(x - lo) / (hi - lo), dividing by 1 when the range is 0; null stays null."""
    x = F.col(col).cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    span = hi - lo if hi != lo else 1.0
    return (x - F.lit(float(lo))) / F.lit(float(span))


def category_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values of each column with row counts; null counts as one level.

    ``level`` is the value as text, exactly as stored. One pass: each row is
    exploded into (column, value) pairs which are counted with a map-side
    combine, so a dominant value never piles up in one task.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in columns
    ])).alias("_p")).select("_p.*")
    return pairs.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("rows"))


def learn_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Sorted distinct non-null values per column (numbers numerically, text by code point).

    Each level becomes an indicator column of the model, so all of them reach the driver.
    """
    columns = list(columns)
    if not columns:
        return {}
    # One pass for all columns: distinct (column index, value as text) pairs.
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.col(c).cast("string").alias("v")) for i, c in enumerate(columns)
    ])).alias("_p")).select("_p.*").where(F.col("v").isNotNull()).distinct()
    types = {f.name: f.dataType for f in df.schema.fields}
    out: dict[str, list] = {c: [] for c in columns}
    for r in pairs.collect():
        c = columns[r["i"]]
        t = types[c]
        if isinstance(t, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            out[c].append(int(r["v"]))
        elif isinstance(t, (T.DoubleType, T.FloatType)):
            out[c].append(float(r["v"]))
        else:
            out[c].append(r["v"])
    return {c: sorted(vals) for c, vals in out.items()}


def sql_literal(value) -> str:
    """A Spark SQL literal for a level or constant, exact for doubles and escaped for text."""
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return f"CAST({value} AS BIGINT)"
    if isinstance(value, float):
        if math.isnan(value):
            return "CAST('NaN' AS DOUBLE)"
        return f"CAST('{value!r}' AS DOUBLE)"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def indicator_names(levels: dict[str, list]) -> list[tuple[str, object]]:
    """(column, level) of every indicator: each sorted level except the last."""
    return [(c, v) for c, vals in levels.items() for v in vals[:-1]]


@dataclass(frozen=True)
class Preparation:
    """Everything learned for turning cohort rows into a feature vector."""

    numeric: tuple[str, ...]
    ranges: dict = field(default_factory=dict)
    levels: dict = field(default_factory=dict)

    @property
    def slots(self) -> list[str]:
        """Names of the vector's slots: scaled numerics, then ``column__level`` indicators."""
        return list(self.numeric) + [f"{c}__{v}" for c, v in indicator_names(self.levels)]

    def statement(self) -> str:
        """The SQL of the preparation stage over ``__THIS__``.

        Adds one double column per vector slot (nulls as 0 so the assembler
        never fails) and a flag telling whether every numeric input was
        present; rows without it get no score.
        """
        exprs = []
        for i, c in enumerate(self.numeric):
            lo, hi = self.ranges[c]
            if lo is None or hi is None:
                body = "CAST(NULL AS DOUBLE)"
            else:
                span = hi - lo if hi != lo else 1.0
                body = f"(CAST({quote(c)} AS DOUBLE) - {sql_literal(float(lo))}) / {sql_literal(float(span))}"
            exprs.append(f"coalesce({body}, CAST(0 AS DOUBLE)) AS {quote(f'_slot_{i}')}")
        k = len(self.numeric)
        for j, (c, v) in enumerate(indicator_names(self.levels)):
            exprs.append(
                f"CASE WHEN {quote(c)} = {sql_literal(v)} THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END"
                f" AS {quote(f'_slot_{k + j}')}"
            )
        present = " AND ".join(f"{quote(c)} IS NOT NULL" for c in self.numeric) or "TRUE"
        exprs.append(f"({present}) AS {COMPLETE}")
        return "SELECT *, " + ", ".join(exprs) + " FROM __THIS__"

    def stages(self) -> list:
        """Preparation stages: the SQL stage and the vector assembler."""
        slots = [f"_slot_{i}" for i in range(len(self.slots))]
        return [
            SQLTransformer(statement=self.statement()),
            VectorAssembler(inputCols=slots, outputCol=FEATURES, handleInvalid="error"),
        ]

    def card(self, spark) -> DataFrame:
        """The learned values as a small table: one row per vector slot."""
        rows = []
        for c in self.numeric:
            lo, hi = self.ranges[c]
            rows.append((c, c, "numeric", lo, hi, None))
        for c, v in indicator_names(self.levels):
            rows.append((f"{c}__{v}", c, "indicator", None, None, str(v)))
        schema = T.StructType([
            T.StructField("slot", T.StringType()), T.StructField("column", T.StringType()),
            T.StructField("kind", T.StringType()), T.StructField("lo", T.DoubleType()),
            T.StructField("hi", T.DoubleType()), T.StructField("level", T.StringType()),
        ])
        return spark.createDataFrame(rows, schema)


def fit_preparation(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str] = ()
) -> Preparation:
    """Learn scaling ranges of ``numeric`` and levels of ``categorical`` from ``df``."""
    return Preparation(
        numeric=tuple(numeric),
        ranges=collect_ranges(df, numeric) if numeric else {},
        levels=learn_levels(df, categorical) if categorical else {},
    )


def scaled_vector(df: DataFrame, features: Sequence[str], ranges: dict) -> Column:
    """Array of min-max scaled features (null where the input is null)."""
    return F.array(*[scaled(c, *ranges[c]) for c in features])


def encode_binary(col: str, levels: Sequence) -> Column:
    """1 where the value equals the second sorted level (null-safe), else 0; 0 everywhere with one level."""
    if len(levels) < 2:
        return F.lit(0)
    second = levels[1]
    target = F.lit(None) if second is None else F.lit(second)
    return F.col(col).eqNullSafe(target).cast("int")


def binary_levels(df: DataFrame, col: str) -> list:
    """Sorted distinct values of a two-valued column, null first if present; more than two values are an error."""
    vals = [r[0] for r in df.select(col).distinct().limit(4).collect()]
    if sum(v is not None for v in vals) > 2:
        raise ValueError(f"column {col} has more than two values")
    has_null = any(v is None for v in vals)
    return ([None] if has_null else []) + sorted(v for v in vals if v is not None)


def one_hot(levels: dict[str, list]) -> Column:
    """Array of 0/1 indicators, each column's sorted levels minus the last; null/unseen give zeros."""
    items = [
        F.when(F.col(c) == F.lit(v), F.lit(1)).otherwise(F.lit(0)) for c, v in indicator_names(levels)
    ]
    return F.array(*items) if items else F.array().cast("array<int>")
