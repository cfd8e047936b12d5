"""Training flows: one month, or a backfill of months that resumes after a stop.

The training set of every requested month is built in one plan -- one scan of
each table, one join, per-month caps and holdouts -- and staged once as a
month-partitioned table on shared storage. Each month's fit then reads only
its own partition. Per month the flow writes the fitted pipeline, its metric
rows, its feature importances and finally a ``done`` marker; a rerun skips
months marked done and replaces anything a stopped run left half-written.
"""

from __future__ import annotations

import hashlib
import logging
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.config import GEOGRAPHY, LABEL, MONTH, TrainingSettings
from attrition.functions.columns import validate_months
from attrition.operators import aggregates as A
from attrition.operators.features import Preparation, all_present, fit_preparation, learn_levels
from attrition.operators.models import ModelSpec, fit_model, forest_spec, importance_table
from attrition.operators.roles import Roles, report_missing
from attrition.operators.sampling import holdout_split, rebalance
from attrition.operators.scoring import predict
from attrition.plans.cohorts import known_month_inputs, training_cohort
from attrition.sources.files import (
    clear_months,
    done_months,
    load_model,
    read_parquet_months,
    save_model,
    set_state,
    write_month_partitions,
)
from attrition.sources.tables import Tables
from attrition.sources.work import stage

log = logging.getLogger(__name__)

USABLE = "_usable"
IS_TEST = "is_test"
FIT_KEYS = ("SERVICE_NBR", "ACCT_SRVC_INSTANCE_KEY")
# Columns hashed to draw the holdout; rows equal in all of them are
# interchangeable restatements or copies of one line-month.
SPLIT_HASH_COLUMNS = (
    MONTH, "SERVICE_NBR", "ACCT_SRVC_INSTANCE_KEY", "RVN_AMT_MO", "INVC_AMT_MO", "VOICE_USG_MO", "DATA_USG_MO",
    *GEOGRAPHY,
)

METRICS_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()), T.StructField("class", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField(MONTH, T.StringType()),
])


def training_sets(
    tables: Tables,
    months: Sequence[str],
    roles: Roles,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Capped training cohorts of ``months`` with ``_usable`` and ``is_test`` flags.

    A row is usable when every numeric feature is present; the holdout is
    exactly ``ceil(test_share x n)`` of each month's ``n`` usable rows, drawn
    without regard to class. Unusable rows have a null ``is_test``.
    """
    # Staged twice: the rows up to the cap's cut-off, and the capped cohort
    # before the holdout, so neither sampler re-runs the other's plan.
    cohort = stage(training_cohort(tables.kpi, tables.snapshot, months, settings.ratio, settings.cap_seed, stage=stage))
    return split_sets(cohort, roles, settings)


def split_sets(cohort: DataFrame, roles: Roles, settings: TrainingSettings = TrainingSettings()) -> DataFrame:
    """Flag a cohort's rows ``_usable`` (every numeric feature present) and ``is_test`` (exact holdout).

    ``cohort`` is any cohort with ``MO_KEY`` -- built from the tables, or an
    extract read back from its CSV files.
    """
    numeric = roles.numeric_in(cohort.columns)
    report_missing(roles, cohort.columns)
    flagged = cohort.withColumn(USABLE, all_present(numeric))
    usable = holdout_split(
        flagged.where(F.col(USABLE)), [MONTH], SPLIT_HASH_COLUMNS, settings.test_share, settings.split_seed, IS_TEST
    )
    unusable = flagged.where(~F.col(USABLE)).withColumn(IS_TEST, F.lit(None).cast("boolean"))
    return usable.unionByName(unusable)


def metric_rows(sets: DataFrame, predictions: DataFrame | None, month: str) -> DataFrame:
    """Metric rows (metric, class, value, MO_KEY): row counts, accuracy and per-class scores.

    ``sets`` is one month's flagged training set; ``predictions`` holds its
    holdout rows with a ``prediction`` column (or None when no model was fit).
    A month without rows has counts of zero.
    """
    counts = sets.agg(
        F.lit(month).alias(MONTH),
        F.count_if(F.col(USABLE) & ~F.col(IS_TEST)).cast("double").alias("train_rows"),
        F.count_if(F.col(USABLE) & F.col(IS_TEST)).cast("double").alias("test_rows"),
        F.count_if(~F.col(USABLE)).cast("double").alias("skipped_rows"),
    )
    rows = counts.select(MONTH, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit("all").alias("class"), F.col(m).alias("value"))
        for m in ("train_rows", "test_rows", "skipped_rows")
    ])).alias("_m")).select("_m.*", MONTH)
    if predictions is None:
        return rows
    cm = A.confusion_matrix(predictions, LABEL, "prediction", [MONTH])
    acc = cm.groupBy(MONTH).agg(
        (F.lit(100.0) * F.try_divide(
            F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("rows")).otherwise(0)).cast("double"),
            F.sum("rows").cast("double"),
        )).alias("value")
    ).select(F.lit("accuracy").alias("metric"), F.lit("all").alias("class"), "value", MONTH)
    per = A.per_class_metrics(cm, [MONTH])
    per_rows = per.select(MONTH, "label", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in ("precision", "recall", "f1", "support")
    ])).alias("_m")).select("_m.metric", F.col("label").alias("class"), "_m.value", MONTH)
    return rows.unionByName(acc).unionByName(per_rows)


@dataclass
class MonthModel:
    """What one month's training produced."""

    month: str
    model: PipelineModel | None
    slots: list[str]


def sets_key(roles: Roles, settings: TrainingSettings) -> str:
    """Folder name of the training sets a role set and sampling settings produce."""
    return (
        f"{roles.role_set}-ratio{settings.ratio:g}-cap{settings.cap_seed}"
        f"-test{settings.test_share:g}-split{settings.split_seed}"
    )


class TrainingSets:
    """Month-partitioned training sets kept on shared storage and built once per month.

    The sets depend on the tables, the role set and the sampling settings,
    not on the kind of model, so every model kind fitted for a month reads
    the same staged rows. A month's partition is marked done after it is
    written; a partially written month is rebuilt.
    """

    def __init__(self, spark: SparkSession, tables: Tables | None, roles: Roles, root: str,
                 settings: TrainingSettings = TrainingSettings(), cohort: DataFrame | None = None):
        if tables is None and cohort is None:
            raise ValueError("training sets need the tables or a cohort")
        self.spark = spark
        self.tables = tables
        self.roles = roles
        self.root = root.rstrip("/")
        self.settings = settings
        self.cohort = cohort
        self._built_from: dict[str, str] = {}

    def built_from(self, months: Sequence[str]) -> dict[str, str]:
        """The state of the inputs of ``months`` as this object first saw it: their rows and the roles."""
        new = [m for m in months if m not in self._built_from]
        if new and self.cohort is not None:
            rows = self.cohort.where(F.col(MONTH).isin(new)).groupBy(MONTH).agg(
                F.count(F.lit(1)), F.sum(F.xxhash64(*self.cohort.columns).cast("decimal(38,0)"))).collect()
            seen = {r[0]: f"{r[1]}/{r[2]}" for r in rows}
        elif new:
            seen = known_month_inputs(self.tables, new, self.root)
        roles = hashlib.sha1(repr(self.roles).encode()).hexdigest()
        self._built_from |= {m: f"{seen.get(m)} {roles}" for m in new}
        return {m: self._built_from[m] for m in months}

    def ensure(self, months: Sequence[str], rebuild: bool = False) -> DataFrame:
        """Build the sets of months not yet built from the present inputs (all with ``rebuild``); return those of ``months``."""
        months = validate_months(months)
        built_from = self.built_from(months)
        done = set() if rebuild else done_months(self.spark, self.root, built_from)
        missing = [m for m in months if m not in done]
        if missing:
            if self.cohort is not None:
                given = stage(self.cohort.where(F.col(MONTH).isin(missing)))
                sets = split_sets(given, self.roles, self.settings)
            else:
                sets = training_sets(self.tables, missing, self.roles, self.settings)
            set_state(self.spark, self.root, missing, "running")
            clear_months(sets, self.root, missing, "parquet")
            write_month_partitions(sets, self.root, "parquet", MONTH)
            set_state(self.spark, self.root, missing, "done", built_from)
        return read_parquet_months(self.spark, self.root).where(F.col(MONTH).isin(months))


class Trainer:
    """Trains and stores one kind of model per month under a work folder.

    Layout under ``root``: ``models/<month>``, ``metrics/MO_KEY=<month>``,
    ``importances/MO_KEY=<month>``, ``preparation/MO_KEY=<month>`` and
    ``_state/`` (per-month markers). Training sets come from ``sets_root``
    (default ``root/sets``), which several trainers may share; they are built
    from the tables, or from ``cohort`` when one is given (for example a
    training extract read back from CSV).
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Tables,
        roles: Roles,
        root: str,
        spec: ModelSpec = forest_spec(),
        settings: TrainingSettings = TrainingSettings(),
        sets_root: str | None = None,
        cohort: DataFrame | None = None,
    ):
        self.spark = spark
        self.tables = tables
        self.roles = roles
        self.root = root.rstrip("/")
        self.spec = spec
        self.settings = settings
        self.sets = TrainingSets(spark, tables, roles, sets_root or f"{self.root}/sets", settings, cohort)

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def done(self, months: Sequence[str] | None = None) -> set[str]:
        """Those of ``months`` that are trained on the present inputs; without ``months``, all that were ever trained."""
        return done_months(self.spark, self.root, self.sets.built_from(months) if months else None)

    def train(self, months: Sequence[str], resume: bool = True) -> list[str]:
        """Train every month not already done (all of them with ``resume=False``); return those trained."""
        months = validate_months(months)
        finished = self.done(months) if resume else set()
        todo = [m for m in months if m not in finished]
        if not todo:
            return []
        redo = [m for m in todo if m in done_months(self.spark, self.root)]
        if redo:
            # A month being redone must not read as complete while its outputs are replaced.
            set_state(self.spark, self.root, redo, "running")
        sets = self.sets.ensure(todo, rebuild=not resume)

        def one(m: str) -> str:
            self._train_month(sets.where(F.col(MONTH) == m), m)
            set_state(self.spark, self.root, m, "done", self.sets.built_from([m]))
            return m

        # Months are independent: their fits run as concurrent Spark jobs, which
        # keeps the cluster busy while one month's small stages finish.
        workers = max(1, min(self.settings.parallel_months, len(todo)))
        if workers == 1:
            return [one(m) for m in todo]
        with ThreadPoolExecutor(max_workers=workers) as pool:
            return list(pool.map(one, todo))

    def _train_month(self, sets: DataFrame, month: str) -> None:
        numeric = self.roles.numeric_in([c for c in sets.columns if c not in (USABLE, IS_TEST)])
        categorical = self.roles.categorical_in(sets.columns)
        train = sets.where(F.col(USABLE) & ~F.col(IS_TEST))
        test = sets.where(F.col(USABLE) & F.col(IS_TEST))
        if self.settings.rebalance:
            train = rebalance(
                train, LABEL, [MONTH], SPLIT_HASH_COLUMNS, self.settings.over, self.settings.under,
                self.settings.rebalance_seed, stage=stage,
            )
        # One pass over the month's sets gives the class counts of both
        # splits and, unless the training rows are rebalanced afterwards, the
        # scaling ranges of the training rows.
        train_row = F.col(USABLE) & ~F.col(IS_TEST)
        aggs = [
            F.count_if(F.col(USABLE) & (F.col(IS_TEST) == F.lit(t)) & (F.col(LABEL) == c)).alias(f"n{int(t)}{c}")
            for t in (False, True) for c in (0, 1)
        ]
        if not self.settings.rebalance:
            for i, c in enumerate(numeric):
                x = F.when(train_row, F.col(c).cast("double"))
                aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
        summary = sets.agg(*aggs).collect()[0]
        for part, t in (("training", 0), ("holdout", 1)):
            print(f"month {month}, {part} split: {summary[f'n{t}0']} stayers, {summary[f'n{t}1']} churners")
        classes = {c for c in (0, 1) if summary[f"n0{c}"] > 0}
        if len(classes) < 2:
            log.warning("month %s: training rows hold classes %s; no model is fitted", month, sorted(classes))
            write_month_partitions(metric_rows(sets, None, month), self._path("metrics"), "parquet", tiny=True)
            return
        if self.settings.rebalance:
            prep = fit_preparation(train, numeric, categorical)
            known = None
        else:
            prep = Preparation(
                numeric=tuple(numeric),
                ranges={c: (summary[f"lo{i}"], summary[f"hi{i}"]) for i, c in enumerate(numeric)},
                levels=learn_levels(train, categorical) if categorical else {},
            )
            known = (summary["n00"] + summary["n01"], len(classes))
        model = fit_model(train, prep, LABEL, self.spec, FIT_KEYS, self.settings.fit_partitions, known)
        save_model(model, self._path("models"), month)
        preds = predict(model, test.drop(USABLE, IS_TEST))
        outputs = [
            (metric_rows(sets, preds, month), "metrics"),
            (prep.card(self.spark).withColumn(MONTH, F.lit(month)), "preparation"),
        ]
        if self.spec.kind in ("RF", "DT", "GBT"):
            outputs.append((importance_table(model, prep.slots, self.spark, month), "importances"))
        # Small, independent writes: run them as concurrent jobs.
        with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
            list(pool.map(lambda o: write_month_partitions(o[0], self._path(o[1]), "parquet", tiny=True), outputs))

    def metrics(self, months: Sequence[str]) -> DataFrame:
        """Metric rows of ``months``: MO_KEY, metric, class, value."""
        df = self.spark.read.schema(METRICS_SCHEMA).parquet(self._path("metrics"))
        return df.where(F.col(MONTH).isin(list(months))).select(MONTH, "metric", "class", "value")

    def preparation(self, month: str) -> DataFrame:
        """The scaling ranges and levels saved with ``month``'s model (one row per vector slot)."""
        df = read_parquet_months(self.spark, self._path("preparation"))
        return df.where(F.col(MONTH) == month)

    def importances(self, months: Sequence[str]) -> DataFrame:
        df = read_parquet_months(self.spark, self._path("importances"))
        return df.where(F.col(MONTH).isin(list(months))).select(MONTH, "feature", "importance", "spread", "rank")

    def model(self, month: str) -> PipelineModel:
        """The model of ``month``, trained first unless that is done on the present inputs."""
        self.train([month])
        try:
            return load_model(self.spark, self._path("models"), month)
        except FileNotFoundError as e:
            raise FileNotFoundError(
                f"month {month} has no model: its training rows did not hold both classes ({e})"
            ) from None

    def saved_model(self, month: str) -> PipelineModel:
        """The model of ``month`` as saved; an error if there is none."""
        if month not in done_months(self.spark, self.root):
            raise FileNotFoundError(f"month {month} has no saved model: train it first")
        return load_model(self.spark, self._path("models"), month)

    def holdout(self, month: str) -> DataFrame:
        """The staged holdout rows of ``month`` (cohort columns)."""
        sets = self.sets.ensure([month])
        return sets.where(F.col(USABLE) & F.col(IS_TEST)).drop(USABLE, IS_TEST)

    def training_rows(self, month: str) -> DataFrame:
        """The rows that the model of ``month`` was fitted on (before any rebalancing)."""
        sets = self.sets.ensure([month])
        return sets.where(F.col(USABLE) & ~F.col(IS_TEST)).drop(USABLE, IS_TEST)

    def cohort(self, month: str) -> DataFrame:
        """The staged training cohort of ``month`` as extracted (cohort columns and MO_KEY)."""
        sets = self.sets.ensure([month])
        return sets.drop(USABLE, IS_TEST)
