"""Parameterised jobs over a folder of tables: each takes ``(spark, source)`` and returns a DataFrame.

``source`` is a folder holding ``kpi_monthly.parquet``, ``account_service.parquet``
and ``column_roles.parquet``. Jobs that write (extracts, models, scores) write
under the work root of that source (see :mod:`attrition.sources.work`) and
return what they wrote, read back. Every job reads the whole tables; the
parameters below are the defaults a monthly run uses.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.config import (
    BACKFILL_MONTHS,
    DEFAULT_MODEL_MONTH,
    GEOGRAPHY,
    LABEL,
    MONTH,
    ActiveService,
    Eligibility,
    TrainingSettings,
    cohort_columns,
    summed_families,
)
from attrition.functions.columns import month_end_day, month_end_key, percent, shift_month, trailing_sum
from attrition.operators import aggregates as A
from attrition.operators import filters as P
from attrition.operators import joins as J
from attrition.operators import sampling as S
from attrition.operators.features import (
    category_levels,
    collect_ranges,
    learn_levels,
    one_hot,
    scaled_vector,
    scaling_ranges,
)
from attrition.operators.models import DEFAULT_SPECS
from attrition.operators.reasons import leading_reasons, medians
from attrition.operators.roles import apply_roles, load_roles, report_missing, role_report
from attrition.operators.scoring import annotate, predict, score_many
from attrition.plans import cohorts as C
from attrition.plans.scoring import read_scores, score_months, summarize
from attrition.plans.training import Trainer, sets_key
from attrition.sources.files import load_levels, read_cohort, save_levels, write_cohort
from attrition.sources.tables import Tables, load_tables
from attrition.sources.work import stage, work_root
from attrition.streaming.incremental import kpi_stream
from attrition.streaming.readiness import ARRIVAL_SCHEMA, load_readiness, start_following

log = logging.getLogger(__name__)

# Default months of the single-month jobs.
FEATURE_MONTH = "202210"      # month a cohort, model or check is built for
SCORE_MONTH = "202211"        # month scored with the model of FEATURE_MONTH
LABEL_MONTH = "202211"        # later month whose churners a backtest looks at
BACKTEST_DAY = "20221031"     # snapshot day a backtest takes geography from


def _tables(spark: SparkSession, source: str) -> Tables:
    return load_tables(spark, source)


def _work(spark: SparkSession, source: str) -> str:
    return work_root(spark, source)


def _roles(tables: Tables, role_set: str, strict: bool = False):
    return load_roles(tables.roles, role_set, strict)


def _trainer(spark: SparkSession, source: str, kind: str = "RF", role_set: str = "standard") -> Trainer:
    tables = _tables(spark, source)
    roles = _roles(tables, role_set, strict=True)  # a model must not rest on a faulty role table
    settings = TrainingSettings()
    work = _work(spark, source)
    return Trainer(
        spark, tables, roles, f"{work}/models/{kind}-{role_set}", DEFAULT_SPECS[kind], settings,
        sets_root=f"{work}/training-sets/{sets_key(roles, settings)}",
    )


# ---------------------------------------------------------------- extracts


def training_cohort_extract(
    spark: SparkSession, source: str, month: str = FEATURE_MONTH, skip_empty: bool = False
) -> DataFrame:
    """Write a month's training extract (header CSV, at most 10 files) and return it read back.

    With ``skip_empty`` an empty cohort leaves the month's folder as it was.
    """
    return training_cohorts_for_months(spark, source, [month], skip_empty)


def training_cohorts_for_months(
    spark: SparkSession, source: str, months: Sequence[str] = BACKFILL_MONTHS, skip_empty: bool = False
) -> DataFrame:
    """Write training extracts of several months in one run, one folder per month, and read them back.

    Each month has its own churner count and three-to-one cap; rewriting a
    month leaves the other months' folders untouched.
    """
    t = _tables(spark, source)
    cohort = C.training_cohort(t.kpi, t.snapshot, months, stage=stage)
    root = f"{_work(spark, source)}/extracts/training"
    counts = write_cohort(cohort, root, files=10, months=months, skip_empty=skip_empty)
    log.info("training extract rows per month: %s", counts)
    back = read_cohort(spark, root, cohort.schema)
    return back.where(F.col(MONTH).isin(list(months))).select(*cohort_columns(), MONTH)


def scoring_cohort_extract(spark: SparkSession, source: str, month: str = FEATURE_MONTH) -> DataFrame:
    """Write a month's scoring extract (one header CSV file) and return it read back."""
    t = _tables(spark, source)
    cohort = C.scoring_cohort(t.kpi, t.snapshot, [month])
    root = f"{_work(spark, source)}/extracts/scoring"
    log.info("scoring extract rows: %s", write_cohort(cohort, root, files=1, months=[month]))
    return read_cohort(spark, root, cohort.schema).where(F.col(MONTH) == month).select(*cohort_columns(), MONTH)


def scoring_cohort_active_only(spark: SparkSession, source: str, month: str = FEATURE_MONTH) -> DataFrame:
    """The scoring cohort limited to snapshot rows in active service."""
    t = _tables(spark, source)
    return C.scoring_cohort(t.kpi, t.snapshot, [month], active_only=True)


def scoring_cohorts_for_months(spark: SparkSession, source: str, months: Sequence[str] = BACKFILL_MONTHS) -> DataFrame:
    """Scoring cohorts of several months in one plan, each joined to its own month end."""
    t = _tables(spark, source)
    return C.scoring_cohort(t.kpi, t.snapshot, months)


def backtest_cohort_extract(
    spark: SparkSession,
    source: str,
    feature_month: str = FEATURE_MONTH,
    label_month: str = LABEL_MONTH,
    day: str = BACKTEST_DAY,
) -> DataFrame:
    """Write the backtest cohort to its own folder (never the scoring extract's) and read it back."""
    t = _tables(spark, source)
    cohort = C.backtest_cohort(t.kpi, t.snapshot, feature_month, label_month, day)
    root = f"{_work(spark, source)}/extracts/backtest-{label_month}"
    log.info("backtest extract rows: %s", write_cohort(cohort, root, months=[feature_month]))
    return read_cohort(spark, root, cohort.schema).where(F.col(MONTH) == feature_month).select(*cohort_columns(), MONTH)


def cohort_csv_round_trip(spark: SparkSession, source: str, month: str = FEATURE_MONTH) -> DataFrame:
    """Write the scoring cohort as header CSV to a fresh folder and read all its CSV files back typed."""
    import uuid

    t = _tables(spark, source)
    cohort = C.scoring_cohort(t.kpi, t.snapshot, [month])
    root = f"{_work(spark, source)}/round-trip/{uuid.uuid4().hex}"
    write_cohort(cohort, root, months=[month])
    return read_cohort(spark, root, cohort.schema).select(*cohort_columns(), MONTH)


# ---------------------------------------------------------------- row filters and joins


def kpi_for_months(spark: SparkSession, source: str, months: Sequence[str] = BACKFILL_MONTHS) -> DataFrame:
    """KPI rows of the given months (text ``yyyyMM`` only)."""
    return P.kpi_rows(P.for_months(_tables(spark, source).kpi, months))


def snapshot_on_days(spark: SparkSession, source: str, months: Sequence[str] = BACKFILL_MONTHS) -> DataFrame:
    """Snapshot rows of the month ends of the given months, every column unchanged."""
    return P.snapshot_on(_tables(spark, source).snapshot, P.month_end_days(months))


def postpaid_lines(spark: SparkSession, source: str, product_line: int = 2) -> DataFrame:
    """KPI rows of one product line (post-paid by default)."""
    return P.kpi_rows(P.for_product_line(_tables(spark, source).kpi, product_line))


def lines_by_label(spark: SparkSession, source: str, month: str = FEATURE_MONTH, value: int = 1) -> DataFrame:
    """KPI rows of one month with the given label (churners by default)."""
    kpi = _tables(spark, source).kpi
    return P.kpi_rows(P.with_label(P.for_months(kpi, [month]), value))


def exclude_status_codes(
    spark: SparkSession,
    source: str,
    lifecycle: Sequence[str] = ("3", "4"),
    network_groups: Sequence[str] = ("FC",),
) -> DataFrame:
    """KPI rows outside the excluded lifecycle codes and network groups (null codes dropped)."""
    kpi = _tables(spark, source).kpi
    return P.kpi_rows(P.exclude_codes(P.exclude_codes(kpi, "lfcycl_stat_cd", lifecycle), "ntwk_qos_grp_cd", network_groups))


def require_product_and_name(spark: SparkSession, source: str) -> DataFrame:
    """KPI rows with a product line and a customer name (an empty name counts)."""
    return P.kpi_rows(P.require_present(_tables(spark, source).kpi))


def eligible_training_rows(spark: SparkSession, source: str, month: str = FEATURE_MONTH) -> DataFrame:
    """KPI rows of one month passing every training-eligibility rule."""
    kpi = _tables(spark, source).kpi
    return P.kpi_rows(P.eligible(P.for_months(kpi, [month])))


def active_snapshot_filter(spark: SparkSession, source: str, day: str = BACKTEST_DAY) -> DataFrame:
    """Snapshot rows of one day for lines in active service."""
    snap = _tables(spark, source).snapshot
    return P.exclude_inactive(P.snapshot_on(snap, [day]), ActiveService())


_KPI_IDS = ("mo_key", "service_nbr", "acct_srvc_instance_key", "acct_key", "cust_key", "prod_line_key", "churn_ind", "load_ts")
_GEO = tuple(c.lower() for c in GEOGRAPHY)


def month_end_geography_join(spark: SparkSession, source: str, month: str = FEATURE_MONTH) -> DataFrame:
    """A month's KPI rows left-joined on four keys to the month-end snapshot; a miss leaves geography null."""
    t = _tables(spark, source)
    kpi = P.for_months(t.kpi, [month]).select(*_KPI_IDS)
    keys = ["service_nbr", "acct_srvc_instance_key", "acct_key", "prod_line_key"]
    snap = P.snapshot_on(t.snapshot, [month_end_day(month)]).select(*keys, *_GEO)
    return kpi.join(snap, keys, "left").select(*_KPI_IDS, *_GEO)


def snapshot_day_left_join(
    spark: SparkSession, source: str, month: str = FEATURE_MONTH, day: str = BACKTEST_DAY
) -> DataFrame:
    """A month's KPI rows left-joined on the line keys to one snapshot day's geography."""
    t = _tables(spark, source)
    kpi = P.for_months(t.kpi, [month]).select(*_KPI_IDS)
    return J.attach_snapshot(kpi, t.snapshot, day).select(*_KPI_IDS, *_GEO)


def active_subscriber_join(spark: SparkSession, source: str, month: str = FEATURE_MONTH) -> DataFrame:
    """Month-end post-paid snapshot rows paired with the month's non-churned KPI rows on line keys."""
    t = _tables(spark, source)
    kpi = P.with_label(P.for_months(t.kpi, [month]), 0).select(
        "service_nbr", "acct_srvc_instance_key", F.col("acct_key").alias("kpi_acct_key"), "load_ts"
    )
    snap = P.for_product_line(P.snapshot_on(t.snapshot, [month_end_day(month)])).select(
        "service_nbr", "acct_srvc_instance_key", "acct_key", "cust_key", "prod_line_key", *_GEO
    )
    return snap.join(kpi, ["service_nbr", "acct_srvc_instance_key"], "inner").select(
        F.lit(month).alias("mo_key"), "service_nbr", "acct_srvc_instance_key", "acct_key", "cust_key",
        "prod_line_key", *_GEO, "kpi_acct_key", "load_ts",
    )


def later_churner_features(
    spark: SparkSession, source: str, feature_month: str = FEATURE_MONTH, label_month: str = LABEL_MONTH
) -> DataFrame:
    """Feature-month KPI rows of lines that churned in the label month (repeats multiply)."""
    kpi = _tables(spark, source).kpi
    rows = J.features_of_churners(
        P.for_months(kpi, [feature_month]), P.with_label(P.for_months(kpi, [label_month]), 1)
    )
    return P.kpi_rows(rows)


def three_month_totals(spark: SparkSession, source: str) -> DataFrame:
    """The 22 three-month totals for every KPI row (null if any month is null)."""
    kpi = _tables(spark, source).kpi
    return kpi.select("mo_key", "acct_srvc_instance_key", "load_ts", *[
        trailing_sum(f).alias(f.lower()) for f in summed_families()
    ])


def month_end_day_key(spark: SparkSession, source: str) -> DataFrame:
    """Month-end day key of every month in the KPI table; a malformed month fails the job."""
    kpi = _tables(spark, source).kpi
    return kpi.select("mo_key").distinct().select("mo_key", month_end_key(F.col("mo_key")).alias("month_end_day"))


# ---------------------------------------------------------------- counts and data checks


def loaded_months(kpi: DataFrame) -> list[str]:
    """All months that the KPI table holds, in order."""
    return sorted(r.mo_key for r in kpi.select("mo_key").distinct().collect())


def cohort_class_counts(spark: SparkSession, source: str, months: Sequence[str] | None = None) -> DataFrame:
    """Churners, non-churners, all joined rows and the capped size, per month, before any cap."""
    t = _tables(spark, source)
    joined = C.eligible_with_geography(t.kpi, t.snapshot, months or loaded_months(t.kpi), Eligibility(labels=None))
    return A.cohort_counts(joined, LABEL, [MONTH]).select(
        F.col(MONTH).alias("mo_key"), "churners", "non_churners", "total", "capped_total"
    )


def cohort_unmatched_geography(spark: SparkSession, source: str, months: Sequence[str] | None = None) -> DataFrame:
    """Per month: joined rows, eligible rows without a month-end match, and rows with several matches.

    The snapshot side is first reduced to a match count per key, so the check
    never materialises the multiplied join.
    """
    t = _tables(spark, source)
    months = months or loaded_months(t.kpi)
    keys = ["SERVICE_NBR", "ACCT_SRVC_INSTANCE_KEY", "ACCT_KEY", "PROD_LINE_KEY"]
    kpi = P.eligible(P.for_months(t.kpi, months)).select(
        F.col("mo_key").alias(MONTH), *[F.col(k.lower()).alias(k) for k in keys]
    )
    snap = J.month_end_snapshot(t.snapshot, months, keys).groupBy(MONTH, *keys).agg(F.count(F.lit(1)).alias("_m"))
    j = kpi.join(snap, [MONTH, *keys], "left")
    return j.groupBy(MONTH).agg(
        F.sum(F.greatest(F.coalesce(F.col("_m"), F.lit(0)), F.lit(1))).cast("long").alias("joined_rows"),
        F.count_if(F.col("_m").isNull()).alias("unmatched_rows"),
        F.count_if(F.col("_m") >= 2).alias("multi_matched_rows"),
    ).select(F.col(MONTH).alias("mo_key"), "joined_rows", "unmatched_rows", "multi_matched_rows")


def kpi_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Line-months held more than once: rows, distinct rows, load versions, first and last load."""
    kpi = _tables(spark, source).kpi
    return A.duplicate_report(kpi, ["mo_key", "acct_srvc_instance_key"], "load_ts")


def snapshot_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Subscriber-days held more than once, and whether the copies disagree."""
    snap = _tables(spark, source).snapshot
    rep = A.duplicate_report(snap, ["day_key", "service_nbr", "acct_srvc_instance_key"])
    return rep.withColumn("conflicting", F.col("distinct_rows") > 1)


def monthly_churn_rate(spark: SparkSession, source: str) -> DataFrame:
    """Distinct post-paid lines, churned lines and churn percentage per month."""
    return A.churn_rate_by_month(_tables(spark, source).kpi)


def role_table_validation(spark: SparkSession, source: str, role_set: str = "standard") -> DataFrame:
    """Cleaned flags, role and validity of every listed column of a role set.

    Listed columns that the cohort does not have are logged (they are ignored
    by training). Jobs that use the roles fail on invalid rows unless each
    column's role can still be resolved; this report shows every row as it is.
    """
    report = role_report(_tables(spark, source).roles, role_set)
    listed = [r[0] for r in report.select("column_name").distinct().collect()]
    absent = sorted(set(listed) - set(cohort_columns()))
    if absent:
        log.warning("role set %s lists columns the cohort lacks: %s", role_set, absent)
    return report


# ---------------------------------------------------------------- features


def _eligible_features(t: Tables, month: str) -> DataFrame:
    rows = C.kpi_measures(P.eligible(P.for_months(t.kpi, [month])))
    return rows.drop(C.LOAD_US)


def feature_scaling_ranges(spark: SparkSession, source: str, month: str = FEATURE_MONTH) -> DataFrame:
    """Min, max, nulls and rows of each standard feature over a month's eligible rows."""
    t = _tables(spark, source)
    roles = _roles(t, "standard")
    rows = _eligible_features(t, month)
    feats = roles.numeric_in(rows.columns)
    return scaling_ranges(rows, feats).select(F.lit(month).alias(MONTH), "*")


def approx_feature_deciles(
    spark: SparkSession, source: str, month: str = FEATURE_MONTH, accuracy: int = 1000
) -> DataFrame:
    """Approximate deciles of each standard feature over a month's eligible rows (rank error under 1%)."""
    t = _tables(spark, source)
    roles = _roles(t, "standard")
    rows = _eligible_features(t, month)
    feats = roles.numeric_in(rows.columns)
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    wide = rows.agg(*[
        F.percentile_approx(F.col(c).cast("double"), qs, accuracy).alias(f"p{i}") for i, c in enumerate(feats)
    ])
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"p{i}").alias("values")) for i, c in enumerate(feats)
    ])).alias("_f")).select("_f.feature", F.posexplode_outer("_f.values").alias("_i", "value"))
    q = F.element_at(F.array(*[F.lit(x) for x in qs]), F.col("_i") + 1)
    nulls = long.where(F.col("_i").isNull()).select("feature", F.explode(F.array(*[F.lit(x) for x in qs])).alias("q"),
                                                      F.lit(None).cast("double").alias("value"))
    vals = long.where(F.col("_i").isNotNull()).select("feature", q.alias("q"), "value")
    return vals.unionByName(nulls).select(F.lit(month).alias(MONTH), "feature", "q", "value")


def category_levels_job(spark: SparkSession, source: str, month: str = FEATURE_MONTH) -> DataFrame:
    """Distinct values (as text, null included) and row counts of the regional categorical columns."""
    t = _tables(spark, source)
    roles = _roles(t, "regional")
    cohort = C.scoring_cohort(t.kpi, t.snapshot, [month])
    cols = roles.categorical_in(cohort.columns)
    return category_levels(cohort, cols)


def apply_column_roles(spark: SparkSession, source: str, month: str = FEATURE_MONTH) -> DataFrame:
    """A month's scoring cohort reduced to identifiers, standard features in cohort order, and the target."""
    t = _tables(spark, source)
    roles = _roles(t, "standard")
    return apply_roles(C.scoring_cohort(t.kpi, t.snapshot, [month]), roles)


def prepare_feature_matrix(spark: SparkSession, source: str, month: str = FEATURE_MONTH) -> DataFrame:
    """Min-max scaled feature arrays of a month's scoring cohort, ranges taken from that batch."""
    t = _tables(spark, source)
    roles = _roles(t, "standard")
    cohort = C.scoring_cohort(t.kpi, t.snapshot, [month])
    feats = roles.numeric_in(cohort.columns)
    ranges = collect_ranges(cohort, feats)
    return cohort.select("SERVICE_NBR", "ACCT_SRVC_INSTANCE_KEY", MONTH, scaled_vector(cohort, feats, ranges).alias("features"))


def encode_one_hot_categories(
    spark: SparkSession, source: str, fit_month: str = FEATURE_MONTH, month: str = SCORE_MONTH
) -> DataFrame:
    """Indicators of the regional categorical columns, levels learned on one month, applied to another.

    The learned levels are saved beside the regional model of the fit month, and
    the indicators are made from what was saved.
    """
    t = _tables(spark, source)
    roles = _roles(t, "regional")
    fit = C.scoring_cohort(t.kpi, t.snapshot, [fit_month])
    cols = roles.categorical_in(fit.columns)
    report_missing(roles, fit.columns)
    models = f"{_work(spark, source)}/models/RF-regional"
    save_levels(spark, models, fit_month, learn_levels(fit, cols))
    levels = load_levels(spark, models, fit_month, {c: fit.schema[c].dataType for c in cols})
    apply = C.scoring_cohort(t.kpi, t.snapshot, [month])
    return apply.select("SERVICE_NBR", "ACCT_SRVC_INSTANCE_KEY", MONTH, one_hot(levels).alias("indicators"))


# ---------------------------------------------------------------- sampling


_HASH_RAW = ("mo_key", "service_nbr", "acct_srvc_instance_key", "_load_us")


def _eligible_raw(t: Tables, month: str) -> DataFrame:
    rows = P.eligible(P.for_months(t.kpi, [month]))
    return P.kpi_rows(rows).withColumn("_load_us", F.unix_micros("load_ts"))


def cap_non_churners(spark: SparkSession, source: str, month: str = FEATURE_MONTH, ratio: float = 3.0, seed: int = 0) -> DataFrame:
    """Every eligible churner of a month and exactly min(N0, ratio x N1) non-churners, chosen repeatably."""
    rows = _eligible_raw(_tables(spark, source), month)
    return P.kpi_rows(S.cap_ratio(rows, "churn_ind", ["mo_key"], _HASH_RAW, ratio, seed))


def holdout_split(spark: SparkSession, source: str, month: str = FEATURE_MONTH, share: float = 0.3, seed: int = 49) -> DataFrame:
    """Every eligible row of a month flagged ``is_test``, exactly ceil(share x n) of them true."""
    rows = _eligible_raw(_tables(spark, source), month)
    split = S.holdout_split(rows, ["mo_key"], _HASH_RAW, share, seed, "is_test")
    return split.select("mo_key", "acct_srvc_instance_key", "load_ts", "churn_ind", "is_test")


def oversample_minority(spark: SparkSession, source: str, month: str = FEATURE_MONTH, ratio: float = 0.1, seed: int = 0) -> DataFrame:
    """A month's eligible rows with churners repeated up to ratio x non-churners."""
    rows = _eligible_raw(_tables(spark, source), month)
    return P.kpi_rows(S.oversample(rows, "churn_ind", ["mo_key"], _HASH_RAW, ratio, seed))


def undersample_majority(spark: SparkSession, source: str, month: str = FEATURE_MONTH, ratio: float = 0.5, seed: int = 0) -> DataFrame:
    """A month's eligible rows with non-churners cut to churners / ratio."""
    rows = _eligible_raw(_tables(spark, source), month)
    return P.kpi_rows(S.undersample(rows, "churn_ind", ["mo_key"], _HASH_RAW, ratio, seed))


def rebalance_training_split(
    spark: SparkSession, source: str, month: str = FEATURE_MONTH, over: float = 0.1, under: float = 0.5, seed: int = 0
) -> DataFrame:
    """Oversample churners to a tenth of non-churners, then cut non-churners to twice the churners."""
    rows = _eligible_raw(_tables(spark, source), month)
    return P.kpi_rows(S.rebalance(rows, "churn_ind", ["mo_key"], _HASH_RAW, over, under, seed, stage=stage))


# ---------------------------------------------------------------- models


def _metrics(spark: SparkSession, source: str, kind: str, month: str, role_set: str = "standard") -> DataFrame:
    tr = _trainer(spark, source, kind, role_set)
    tr.train([month])
    return tr.metrics([month])


def train_month_model(spark: SparkSession, source: str, month: str = FEATURE_MONTH) -> DataFrame:
    """Train, evaluate and save a month's 50-tree forest; return its metric rows.

    Fails when the month's training rows do not hold both classes.
    """
    tr = _trainer(spark, source, "RF")
    tr.model(month)
    return tr.metrics([month])


def fit_random_forest(spark: SparkSession, source: str, month: str = FEATURE_MONTH) -> DataFrame:
    """Holdout metrics of the month's random forest (50 Gini trees, 4 features per split)."""
    return _metrics(spark, source, "RF", month)


def fit_decision_tree(spark: SparkSession, source: str, month: str = FEATURE_MONTH) -> DataFrame:
    """Holdout metrics of a depth-3 Gini tree with at least 5 rows per leaf."""
    return _metrics(spark, source, "DT", month)


def fit_boosted_trees(spark: SparkSession, source: str, month: str = FEATURE_MONTH) -> DataFrame:
    """Holdout metrics of 100 rounds of depth-4 boosted trees with logistic loss."""
    return _metrics(spark, source, "GBT", month)


def fit_logistic_regression(spark: SparkSession, source: str, month: str = FEATURE_MONTH) -> DataFrame:
    """Holdout metrics of an L2 logistic regression with C = 1."""
    return _metrics(spark, source, "LR", month)


def fit_linear_svm_calibrated(spark: SparkSession, source: str, month: str = FEATURE_MONTH) -> DataFrame:
    """Holdout metrics of a linear SVM (C = 0.1) with margins calibrated to probabilities."""
    return _metrics(spark, source, "SVM", month)


def train_regional_model(spark: SparkSession, source: str, month: str = FEATURE_MONTH) -> DataFrame:
    """Holdout metrics of the month's forest with regional categorical features expanded to indicators."""
    return _metrics(spark, source, "RF", month, "regional")


def train_months_backfill(spark: SparkSession, source: str, months: Sequence[str] = BACKFILL_MONTHS) -> DataFrame:
    """Train one forest per month, skipping months already done; return every month's metric rows."""
    tr = _trainer(spark, source, "RF")
    tr.train(months)
    return tr.metrics(months)


def feature_importance_table(
    spark: SparkSession, source: str, month: str = FEATURE_MONTH, kind: str = "RF"
) -> DataFrame:
    """Importance, spread across trees and rank of each feature in the month's forest.

    ``kind`` selects another tree model (``DT`` or ``GBT``), whose importances
    are kept under its own name.
    """
    tr = _trainer(spark, source, kind)
    tr.model(month)
    return tr.importances([month])


def evaluate_holdout(spark: SparkSession, source: str, month: str = FEATURE_MONTH) -> DataFrame:
    """Confusion counts of the month's forest on its holdout rows, all four cells."""
    tr = _trainer(spark, source, "RF")
    model = tr.model(month)
    pred = predict(model, tr.holdout(month))
    return A.confusion_matrix(pred, LABEL, "prediction")


def annotate_training_rows(spark: SparkSession, source: str, month: str = FEATURE_MONTH) -> DataFrame:
    """The month's training cohort with the forest's predicted class, written as CSV beside the extract."""
    tr = _trainer(spark, source, "RF")
    model = tr.model(month)
    annotated = annotate(model, tr.cohort(month).select(*cohort_columns(), MONTH), "RF")
    root = f"{_work(spark, source)}/extracts/training-annotated"
    write_cohort(annotated, root, files=10, months=[month])
    return read_cohort(spark, root, annotated.schema).where(F.col(MONTH) == month).select(*annotated.columns)


# ---------------------------------------------------------------- scoring


def _score_root(spark: SparkSession, source: str, model_month: str) -> str:
    return f"{_work(spark, source)}/scores/RF-{model_month}"


def score_month(
    spark: SparkSession,
    source: str,
    month: str = SCORE_MONTH,
    model_month: str = DEFAULT_MODEL_MONTH,
    fmt: str = "csv",
) -> DataFrame:
    """Score a month with a saved model, write it as that month's score table (CSV or Parquet), read it back.

    Other months' scores in the folder are left as they are; the month's
    summary (total, predicted churners and stayers, churn percentage) is logged.
    Fails if the model month has no saved model or the month has no lines to score.
    """
    model = _trainer(spark, source, "RF").saved_model(model_month)
    root = _score_root(spark, source, model_month) + ("" if fmt == "csv" else f"-{fmt}")
    if not score_months(spark, _tables(spark, source), model, [month], root, fmt=fmt, resume=False):
        raise ValueError(f"month {month} has no lines to score")
    scores = read_scores(spark, root, [month], fmt)
    for r in summarize(scores).collect():
        log.info("scores %s: %s", month, r.asDict())
    return scores


def score_months_backfill(
    spark: SparkSession, source: str, months: Sequence[str] = BACKFILL_MONTHS, model_month: str = DEFAULT_MODEL_MONTH
) -> DataFrame:
    """Score several months with one model, skipping months already written; return all of them."""
    tr = _trainer(spark, source, "RF")
    model = tr.model(model_month)
    root = _score_root(spark, source, model_month)
    scored = score_months(spark, _tables(spark, source), model, months, root)
    scores = read_scores(spark, root, months)
    if scored:
        for r in summarize(scores.where(F.col(MONTH).isin(scored))).collect():
            log.info("scores %s: %s", r[MONTH], r.asDict())
    return scores


def score_months_summary(
    spark: SparkSession, source: str, months: Sequence[str] = BACKFILL_MONTHS, model_month: str = DEFAULT_MODEL_MONTH
) -> DataFrame:
    """Per-month summary of the backfilled scores: total, churners, stayers and churn percentage."""
    return summarize(score_months_backfill(spark, source, months, model_month))


def predict_class_probability(
    spark: SparkSession, source: str, month: str = SCORE_MONTH, model_month: str = DEFAULT_MODEL_MONTH
) -> DataFrame:
    """Both class probabilities and the predicted class for every row of a month's scoring cohort."""
    t = _tables(spark, source)
    model = _trainer(spark, source, "RF").model(model_month)
    cohort = C.scoring_cohort(t.kpi, t.snapshot, [month])
    return predict(model, cohort).select("SERVICE_NBR", "ACCT_SRVC_INSTANCE_KEY", MONTH, "probability", "prediction")


def score_many_models(spark: SparkSession, source: str, month: str = SCORE_MONTH, model_month: str = DEFAULT_MODEL_MONTH) -> DataFrame:
    """Class and per-row confidence of five separately trained models for every row of a month's cohort."""
    from concurrent.futures import ThreadPoolExecutor

    t = _tables(spark, source)
    kinds = ("RF", "DT", "GBT", "LR", "SVM")
    trainers = {kind: _trainer(spark, source, kind) for kind in kinds}
    # The five models share one training set: build it once, then fit the
    # models as concurrent Spark jobs.
    trainers["RF"].sets.ensure([model_month])
    with ThreadPoolExecutor(max_workers=len(kinds)) as pool:
        fitted = dict(zip(kinds, pool.map(lambda k: trainers[k].model(model_month), kinds)))
    return score_many(fitted, C.scoring_cohort(t.kpi, t.snapshot, [month]))


def _flag_counts(pred: DataFrame, by: Sequence) -> DataFrame:
    return pred.groupBy(*by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("prediction").isNotNull()).alias("scored"),
        F.count_if(F.col("prediction") == 1).alias("flagged"),
    ).withColumn("recall_pct", percent(F.col("flagged"), F.col("scored")))


def backtest_early_warning(
    spark: SparkSession,
    source: str,
    feature_month: str = FEATURE_MONTH,
    label_month: str = LABEL_MONTH,
    day: str = BACKTEST_DAY,
    model_month: str = DEFAULT_MODEL_MONTH,
) -> DataFrame:
    """How many later churners the model flagged from their earlier features (one row)."""
    t = _tables(spark, source)
    model = _trainer(spark, source, "RF").model(model_month)
    cohort = C.backtest_cohort(t.kpi, t.snapshot, feature_month, label_month, day)
    pred = predict(model, cohort).withColumn("label_mo_key", F.lit(label_month))
    counts = _flag_counts(pred, [F.lit(feature_month).alias(MONTH), "label_mo_key"])
    empty = spark.createDataFrame([(feature_month, label_month)], f"{MONTH} string, label_mo_key string")
    return empty.join(counts, [MONTH, "label_mo_key"], "left").select(
        MONTH, "label_mo_key",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("lines", "scored", "flagged")],
        "recall_pct",
    )


def early_warning_by_lead_time(
    spark: SparkSession, source: str, label_month: str = LABEL_MONTH, model_month: str = DEFAULT_MODEL_MONTH
) -> DataFrame:
    """Later churners flagged one, two and three months ahead, from each earlier month's backtest cohort."""
    t = _tables(spark, source)
    model = _trainer(spark, source, "RF").model(model_month)
    leads = {shift_month(label_month, -k): k for k in (1, 2, 3)}
    cohorts = C.backtest_cohorts(t.kpi, t.snapshot, list(leads), label_month)
    lead = F.create_map(*[x for m, k in leads.items() for x in (F.lit(m), F.lit(k))])[F.col(MONTH)]
    pred = predict(model, cohorts).withColumn("lead_months", lead)
    counts = _flag_counts(pred, ["lead_months"])
    grid = spark.createDataFrame(
        [(label_month, k, shift_month(label_month, -k)) for k in (1, 2, 3)],
        f"label_mo_key string, lead_months int, {MONTH} string",
    )
    return grid.join(counts, ["lead_months"], "left").select(
        "label_mo_key", "lead_months", MONTH,
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("lines", "scored", "flagged")],
        "recall_pct",
    )


def _lines_to_score(tables: Tables, month: str) -> DataFrame:
    """The latest load of each line that has not churned, with its account in the month-end snapshot (once per account)."""
    latest = A.latest_version(P.for_months(tables.kpi, [month]), ["mo_key", "acct_srvc_instance_key"], "load_ts").where("churn_ind = 0")
    held = P.for_product_line(P.snapshot_on(tables.snapshot, [month_end_day(month)])).select(
        F.col("service_nbr").alias("SERVICE_NBR"), F.col("acct_srvc_instance_key").alias("ACCT_SRVC_INSTANCE_KEY"), "acct_key").distinct()
    return C.kpi_measures(latest, ["SERVICE_NBR", "ACCT_SRVC_INSTANCE_KEY"]).join(held, ["SERVICE_NBR", "ACCT_SRVC_INSTANCE_KEY"])


def churn_reasons(spark: SparkSession, source: str, month: str = SCORE_MONTH, model_month: str = DEFAULT_MODEL_MONTH) -> DataFrame:
    """For each line predicted to leave, the three features that raise its churn probability most."""
    trainer = _trainer(spark, source, "RF")
    model = trainer.model(model_month)
    stayers = trainer.training_rows(model_month).where(F.col(LABEL) == 0)
    typical = medians(stayers, trainer.roles.numeric_in(stayers.columns))
    rows = _lines_to_score(_tables(spark, source), month).drop("acct_key").distinct()
    reasons = leading_reasons(model, rows, ["SERVICE_NBR", "ACCT_SRVC_INSTANCE_KEY", MONTH], typical)
    return reasons.withColumnsRenamed({c: c.lower() for c in ("SERVICE_NBR", "ACCT_SRVC_INSTANCE_KEY", MONTH)})


def account_revenue_at_risk(spark: SparkSession, source: str, month: str = SCORE_MONTH, model_month: str = DEFAULT_MODEL_MONTH) -> DataFrame:
    """Lines, revenue and the revenue that is likely to leave, per account."""
    tables = _tables(spark, source)
    revenue = A.latest_version(P.for_months(tables.kpi, [month]).select("mo_key", "acct_srvc_instance_key", "load_ts", "rvn_amt_mo"), ["mo_key", "acct_srvc_instance_key"], "load_ts")
    revenue = revenue.select(F.col("acct_srvc_instance_key").alias("ACCT_SRVC_INSTANCE_KEY"), F.coalesce("rvn_amt_mo", F.lit(0)).alias("revenue"))
    scored = predict(_trainer(spark, source, "RF").model(model_month), _lines_to_score(tables, month)).join(revenue, "ACCT_SRVC_INSTANCE_KEY")
    leaves = F.col("probability")[1]
    return scored.groupBy("acct_key", F.col(MONTH).alias("mo_key")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"), F.count("prediction").alias("scored_lines"),
        F.count_if(leaves > 0.5).alias("flagged_lines"), F.coalesce(F.sum(leaves * F.col("revenue")), F.lit(0.0)).alias("revenue_at_risk"))


# ---------------------------------------------------------------- monitoring


def month_load_readiness(spark: SparkSession, source: str) -> DataFrame:
    """How complete each month's KPI loads are, day by day, followed as a stream that resumes where it stopped."""
    root = f"{_work(spark, source)}/load-arrivals"
    start_following(kpi_stream(spark, f"{source}/kpi_monthly*.parquet"), f"{root}/rows", f"{root}/checkpoint").awaitTermination()
    return load_readiness(spark.read.schema(ARRIVAL_SCHEMA).parquet(f"{root}/rows"), _tables(spark, source).snapshot)


def restated_kpi_latest(spark: SparkSession, source: str) -> DataFrame:
    """One KPI row per line-month: the latest load, so restatements and repeats count once."""
    kpi = _tables(spark, source).kpi
    return A.latest_version(P.kpi_rows(kpi), ["mo_key", "acct_srvc_instance_key"], "load_ts")


def feature_drift_report(
    spark: SparkSession, source: str, months: Sequence[str] = BACKFILL_MONTHS, model_month: str = DEFAULT_MODEL_MONTH
) -> DataFrame:
    """How far each scoring month's feature values fall outside the model month's saved scaling ranges."""
    t = _tables(spark, source)
    tr = _trainer(spark, source, "RF")
    tr.model(model_month)
    ranges = tr.preparation(model_month).where(F.col("kind") == "numeric").select(
        F.col("column").alias("feature"), "lo", "hi"
    )
    cohort = C.scoring_cohort(t.kpi, t.snapshot, months)
    return A.range_drift(cohort, ranges, [MONTH]).select(
        MONTH, "feature", "rows", "nulls", "below", "above", "outside_pct"
    ).withColumn("model_mo_key", F.lit(model_month))


def churn_lift_by_score_band(spark: SparkSession, source: str, month: str = FEATURE_MONTH) -> DataFrame:
    """Actual churn rate of the month's holdout rows per predicted class and satisfaction band."""
    from attrition.operators.scoring import scores_from_probability

    tr = _trainer(spark, source, "RF")
    model = tr.model(month)
    holdout = tr.holdout(month)
    pred = predict(model, holdout, "_prob", "_pred")
    scored = scores_from_probability(pred, F.col("_prob")[0], F.col("_prob")[1], keep=[LABEL])
    return scored.where(F.col("CHURN_INDEX").isNotNull()).groupBy(MONTH, "CHURN_INDEX", "SATISFIED_LEVEL").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(LABEL) == 1).alias("churners"),
    ).withColumn("churn_pct", percent(F.col("churners"), F.col("rows")))


def model_comparison(spark: SparkSession, source: str, month: str = FEATURE_MONTH) -> DataFrame:
    """Holdout metrics of the five model kinds for one month, side by side (one column per kind).

    All five are fitted on the month's one shared training set, as concurrent jobs.
    """
    from concurrent.futures import ThreadPoolExecutor

    kinds = ("RF", "DT", "GBT", "LR", "SVM")
    trainers = {kind: _trainer(spark, source, kind) for kind in kinds}
    trainers["RF"].sets.ensure([month])
    with ThreadPoolExecutor(max_workers=len(kinds)) as pool:
        list(pool.map(lambda k: trainers[k].train([month]), kinds))
    long = None
    for kind in kinds:
        m = trainers[kind].metrics([month]).withColumn("model", F.lit(kind))
        long = m if long is None else long.unionByName(m)
    return long.groupBy(MONTH, "metric", "class").pivot("model", list(kinds)).agg(F.first("value"))


def score_transitions(
    spark: SparkSession, source: str, months: Sequence[str] = BACKFILL_MONTHS, model_month: str = DEFAULT_MODEL_MONTH
) -> DataFrame:
    """Lines by predicted class in the previous and the current scored month, per month.

    A line-month counts as a predicted churner if any of its score rows is
    class 1 (rows are first collapsed per line and month, combined map-side).
    ``from_class`` is null for a line not scored the month before, and
    ``to_class`` null for a line no longer scored; the first month has no row.
    """
    months = sorted(set(months))
    scores = score_months_backfill(spark, source, months, model_month)
    line = ["SERVICE_NBR", "ACCT_SRVC_INSTANCE_KEY"]
    per_line = scores.where(F.col("CHURN_INDEX").isNotNull()).groupBy(MONTH, *line).agg(
        F.max("CHURN_INDEX").alias("cls")
    )
    next_month = F.date_format(F.add_months(F.to_date(F.col(MONTH), "yyyyMM"), 1), "yyyyMM")
    prev = per_line.select(next_month.alias(MONTH), *line, F.col("cls").alias("from_class"))
    cur = per_line.select(MONTH, *line, F.col("cls").alias("to_class"))
    joined = prev.join(cur, [MONTH, *line], "full_outer").where(F.col(MONTH).isin(months[1:]))
    return joined.groupBy(MONTH, "from_class", "to_class").agg(F.count(F.lit(1)).alias("lines"))
