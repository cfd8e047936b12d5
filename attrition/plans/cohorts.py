"""The three cohorts: training, scoring and backtest.

Each cohort is the 55 cohort columns plus ``MO_KEY``, so several months sit in
one DataFrame and run through one plan: one scan of each table, one shuffle
join keyed on month and line, one per-month quota. Measures are reduced to the
cohort's columns (three-month totals) *before* the join, so the join shuffles
~50 columns instead of the ~100 the KPI fact carries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.config import (
    FAMILIES,
    GEOGRAPHY,
    IDENTIFIERS,
    INACTIVITY,
    LABEL,
    LINE_KEYS,
    MONTH,
    MONTH_SUFFIXES,
    SATISFACTION,
    TRAINING_JOIN_KEYS,
    ActiveService,
    Eligibility,
    cohort_columns,
)
from attrition.functions.columns import month_end_day, trailing_sum, validate_month, validate_months
from attrition.operators.filters import (
    active_condition,
    eligibility_condition,
    for_months,
    for_product_line,
    snapshot_on,
)
from attrition.operators.joins import attach_month_end, features_of_churners, join_active, month_end_snapshot
from attrition.operators.sampling import cap_ratio
from attrition.sources.tables import Tables, file_state

# Internal column: load time in microseconds, used to tell restated rows apart.
LOAD_US = "_LOAD_US"

# Columns hashed to choose capped non-churners repeatably. Rows equal in all of
# them are identical in every cohort column.
CAP_HASH_COLUMNS = (MONTH, "SERVICE_NBR", "ACCT_SRVC_INSTANCE_KEY", LOAD_US, *GEOGRAPHY)


def measure_projection() -> list:
    """Cohort measure columns from raw KPI columns: monthly triples or three-month totals."""
    cols = [F.col(INACTIVITY.lower()).alias(INACTIVITY)]
    for family, keep in FAMILIES:
        if keep:
            cols += [F.col((family + s).lower()).alias(family + s) for s in MONTH_SUFFIXES]
        else:
            cols.append(trailing_sum(family).alias(family))
    return cols


def kpi_measures(kpi: DataFrame, identifiers: Sequence[str] = IDENTIFIERS) -> DataFrame:
    """Raw KPI rows -> ``MO_KEY``, identifiers, measures, survey level, label, load time."""
    return kpi.select(
        F.col("mo_key").alias(MONTH),
        *[F.col(c.lower()).alias(c) for c in identifiers],
        *measure_projection(),
        F.col(SATISFACTION.lower()).alias(SATISFACTION),
        F.col(LABEL.lower()).alias(LABEL),
        F.unix_micros(F.col("load_ts")).alias(LOAD_US),
    )


def to_cohort(df: DataFrame) -> DataFrame:
    """Select the cohort columns in order, then ``MO_KEY``."""
    return df.select(*cohort_columns(), MONTH)


def eligible_with_geography(
    kpi: DataFrame,
    snapshot: DataFrame,
    months: Sequence[str],
    rules: Eligibility = Eligibility(),
) -> DataFrame:
    """Eligible KPI rows of ``months`` left-joined on four keys to their month-end snapshot.

    Keeps the internal load-time column for the cap's tie-breaking.
    """
    months = validate_months(months)
    k = kpi_measures(for_months(kpi, months).where(eligibility_condition(rules)))
    return attach_month_end(k, snapshot, months, TRAINING_JOIN_KEYS)


def training_cohort(
    kpi: DataFrame,
    snapshot: DataFrame,
    months: Sequence[str],
    ratio: float = 3.0,
    seed: int = 0,
    rules: Eligibility = Eligibility(),
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Training cohort of each month: every eligible churner and capped non-churners.

    Per month, all joined rows with ``CHURN_IND = 1`` plus exactly
    ``min(N0, floor(ratio x N1))`` rows with ``CHURN_IND = 0``, counted after
    the join. The kept non-churners are those with the smallest seeded hash
    (see :mod:`attrition.operators.sampling`), so reruns keep the same rows
    whatever the partitioning. They are chosen before rows are widened: a first
    join of the few columns that the hash needs finds each month's cut-off, and the
    join in full width then keeps only rows up to it, which ``stage`` (for example
    :func:`attrition.sources.work.stage`) materialises.
    """
    joined = eligible_with_geography(kpi, snapshot, months, rules)
    return to_cohort(cap_ratio(joined, LABEL, [MONTH], CAP_HASH_COLUMNS, ratio, seed, stage))


def scoring_cohort(
    kpi: DataFrame,
    snapshot: DataFrame,
    months: Sequence[str],
    product_line: int = 2,
    active_only: bool = False,
    active: ActiveService = ActiveService(),
) -> DataFrame:
    """Scoring cohort of each month: month-end post-paid snapshot rows with a non-churned KPI row.

    Inner join on the line keys and month; identifiers and geography come from
    the snapshot, measures and label from the KPI row. No eligibility rules
    and no cap. ``active_only`` also drops snapshot rows in an excluded
    network group or a suspended/closed status.
    """
    months = validate_months(months)
    k = kpi_measures(for_months(kpi, months).where(F.col("churn_ind") == 0), LINE_KEYS).drop(LOAD_US)
    snap = for_product_line(snapshot, product_line)
    if active_only:
        snap = snap.where(active_condition(active))
    joined = join_active(snap, k, months, [*IDENTIFIERS, *GEOGRAPHY])
    return to_cohort(joined)


def scoring_cohort_with_load(kpi: DataFrame, snapshot: DataFrame, months: Sequence[str], product_line: int = 2) -> DataFrame:
    """Scoring cohort that also keeps the KPI row's load time (for streaming and audits)."""
    months = validate_months(months)
    k = kpi_measures(for_months(kpi, months).where(F.col("churn_ind") == 0), LINE_KEYS)
    snap = for_product_line(snapshot, product_line)
    joined = join_active(snap, k, months, [*IDENTIFIERS, *GEOGRAPHY])
    return joined.select(*cohort_columns(), MONTH, LOAD_US)


def backtest_cohort(
    kpi: DataFrame,
    snapshot: DataFrame,
    feature_month: str,
    label_month: str,
    day: str,
    product_line: int = 2,
) -> DataFrame:
    """Feature-month rows of lines that churned in a later label month, with geography of ``day``.

    Each (label-month churner row, feature-month row) pair on the line keys
    gives the feature-month row, kept if its product line matches; repeats on
    either side multiply. Everything but geography, ``CHURN_IND`` included,
    comes from the feature-month row, so the label may be 0. ``MO_KEY`` is the
    feature month.
    """
    validate_month(feature_month)
    validate_month(label_month)
    feat = for_months(kpi, [feature_month])
    churned = for_months(kpi, [label_month]).where(F.col("churn_ind") == 1)
    pairs = for_product_line(features_of_churners(feat, churned), product_line)
    rows = kpi_measures(pairs).drop(LOAD_US)
    snap = snapshot_on(snapshot, [day]).select(
        *[F.col(c.lower()).alias(c) for c in LINE_KEYS],
        *[F.col(c.lower()).alias(c) for c in GEOGRAPHY],
    )
    return to_cohort(rows.join(snap, list(LINE_KEYS), "left"))


def backtest_cohorts(
    kpi: DataFrame,
    snapshot: DataFrame,
    feature_months: Sequence[str],
    label_month: str,
    product_line: int = 2,
) -> DataFrame:
    """Backtest cohorts of several feature months for one label month, in one plan.

    Like :func:`backtest_cohort` with each feature month taking geography
    from its own month end: one scan of the KPI table for all feature months,
    one pairing with the label month's churners, one snapshot join keyed on
    the month.
    """
    feature_months = validate_months(feature_months)
    validate_month(label_month)
    feat = for_months(kpi, feature_months)
    churned = for_months(kpi, [label_month]).where(F.col("churn_ind") == 1)
    pairs = for_product_line(features_of_churners(feat, churned), product_line)
    rows = kpi_measures(pairs).drop(LOAD_US)
    snap = month_end_snapshot(snapshot, feature_months, [*LINE_KEYS, *GEOGRAPHY])
    return to_cohort(rows.join(snap, [MONTH, *LINE_KEYS], "left"))


def month_inputs(kpi: DataFrame, snapshot: DataFrame, months: Sequence[str]) -> dict[str, str]:
    """What a cohort of each month is built from, in short: it changes when rows of the month or its month end do."""
    days = {month_end_day(m): m for m in months}
    loads = kpi.where(F.col("mo_key").isin(list(months))).groupBy("mo_key").agg(
        F.concat_ws("/", F.count(F.lit(1)), F.sum(_row_key(kpi))).alias("seen"))
    ends = snapshot.where(F.col("day_key").isin(list(days))).groupBy("day_key").agg(
        F.concat_ws("/", F.count(F.lit(1)), F.sum(_row_key(snapshot))).alias("seen"))
    found = {r[0]: r[1] for r in loads.unionByName(ends.withColumnRenamed("day_key", "mo_key")).collect()}
    return {m: f"{found.get(m)} {found.get(day)}" for day, m in days.items()}


def _row_key(df: DataFrame) -> Column:
    """Hash of a whole row that also tells which of its columns are null."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in df.columns])
    return F.xxhash64(nulls, *df.columns).cast("decimal(38,0)")


def known_month_inputs(tables: Tables, months: Sequence[str], root: str) -> dict[str, str]:
    """:func:`month_inputs` of ``tables``, reading rows only if files have changed since ``root`` last saw the months.

    What was found is kept under ``root`` by the state of the tables' files. Tables that
    are not read as they are stored (see :class:`Tables`) have their rows read every time.
    """
    if not tables.as_stored:
        return month_inputs(tables.kpi, tables.snapshot, months)
    spark = tables.kpi.sparkSession
    ledger = f"{root.rstrip('/')}/_inputs/{file_state(tables.kpi, tables.snapshot)}"
    schema = f"{MONTH} string, seen string"
    try:
        known = {r[0]: r[1] for r in spark.read.schema(schema).parquet(ledger).collect()}
    except AnalysisException:  # these files are new
        known = {}
    new = [m for m in months if m not in known]
    if new:
        found = month_inputs(tables.kpi, tables.snapshot, new)
        spark.createDataFrame(list(found.items()), schema).coalesce(1).write.mode("append").parquet(ledger)
        known |= found
    return {m: known[m] for m in months}
