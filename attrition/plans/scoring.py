"""Scoring flows: one month, or a backfill of months that resumes after a stop.

All pending months go through one plan: a multi-month scoring cohort (one
join keyed on month and line), one ``transform`` of the saved pipeline, and
one month-partitioned write. Scores depend only on each row and the saved
model, so months can be rescored independently; rewriting a month replaces
that month's partition only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.config import GEOGRAPHY, IDENTIFIERS, MONTH
from attrition.functions.columns import validate_months
from attrition.operators.aggregates import score_summary
from attrition.operators.scoring import score
from attrition.plans.cohorts import known_month_inputs, scoring_cohort
from attrition.sources.files import clear_months, done_months, read_month_partitions, set_state, write_month_partitions
from attrition.sources.tables import Tables


def score_schema() -> T.StructType:
    """Schema of a score table as written: ids, geography, class, rate, band, month."""
    types = {
        "SERVICE_NBR": T.StringType(), "ACCT_SRVC_INSTANCE_KEY": T.LongType(), "ACCT_KEY": T.LongType(),
        "CUST_KEY": T.LongType(), "PROD_LINE_KEY": T.IntegerType(), "BSNS_RGN_KEY": T.IntegerType(),
        "GEO_STATE_CD": T.StringType(), "GEO_DSTRCT_CD": T.StringType(), "GEO_CITY_CD": T.StringType(),
    }
    fields = [T.StructField(c, types[c]) for c in (*IDENTIFIERS, *GEOGRAPHY)]
    fields += [
        T.StructField("CHURN_INDEX", T.IntegerType()),
        T.StructField("CHURN_RATE", T.DoubleType()),
        T.StructField("SATISFIED_LEVEL", T.IntegerType()),
        T.StructField(MONTH, T.StringType()),
    ]
    return T.StructType(fields)


def read_scores(spark: SparkSession, root: str, months: Sequence[str] | None = None, fmt: str = "csv") -> DataFrame:
    """Read a score folder back with its explicit schema, optionally only some months."""
    df = read_month_partitions(spark, root, score_schema(), fmt)
    if months is not None:
        df = df.where(F.col(MONTH).isin(list(months)))
    return df.select(*[f.name for f in score_schema().fields])


def score_months(
    spark: SparkSession,
    tables: Tables | None,
    model: PipelineModel,
    months: Sequence[str],
    root: str,
    fmt: str = "csv",
    resume: bool = True,
    cohort: DataFrame | None = None,
) -> list[str]:
    """Score every month of ``months`` not already done under ``root``; return the months scored.

    Pending months are scored in one pass and written as one partition each;
    a month is marked done only after the write has finished, and scored again
    when its rows or the model have changed since. A month without
    rows is not marked, so it is scored once its data lands, and scores that it
    had before are cleared. The cohort is
    built from ``tables``, or taken from ``cohort`` when one is given (for
    example a scoring extract read back from CSV).
    """
    months = validate_months(months)
    seen = known_month_inputs(tables, months, root) if cohort is None and tables is not None else {}
    built_from = {m: f"{seen.get(m)} {model.uid}" for m in months}
    finished = done_months(spark, root, built_from) if resume else set()
    todo = [m for m in months if m not in finished]
    if not todo:
        return []
    redo = [m for m in todo if m in done_months(spark, root)]
    if redo:
        # A month being rescored must not read as complete while its partition is replaced.
        set_state(spark, root, redo, "running")
    if cohort is not None:
        rows = cohort.where(F.col(MONTH).isin(todo))
    elif tables is not None:
        rows = scoring_cohort(tables.kpi, tables.snapshot, todo)
    else:
        raise ValueError("scoring needs the tables or a cohort")
    filled = {r[MONTH] for r in rows.select(MONTH).distinct().collect()}
    scores = score(model, rows)
    write_month_partitions(scores, root, fmt, MONTH)
    clear_months(scores, root, [m for m in todo if m not in filled], fmt)
    scored = [m for m in todo if m in filled]
    if scored:
        set_state(spark, root, scored, "done", built_from)
    return scored


def summarize(scores: DataFrame) -> DataFrame:
    """Per-month totals of a score table: total, churners, stayers, churn percentage."""
    return score_summary(scores, (MONTH,))
