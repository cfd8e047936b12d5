"""Training and scoring laws on the sf0.01 tables: counts, metrics, importances, persistence."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from attrition.config import LABEL, MONTH
from attrition.operators.roles import load_roles
from attrition.operators.scoring import predict, score
from attrition.plans import cohorts as C
from attrition.plans.training import IS_TEST, USABLE, Trainer
from attrition.sources.files import load_model
from attrition.sources.tables import load_tables

MONTH_ = "202210"


@pytest.fixture(scope="module")
def trained(spark, sf001, tmp_path_factory):
    tables = load_tables(spark, sf001)
    roles = load_roles(tables.roles, "standard")
    root = str(tmp_path_factory.mktemp("rf"))
    tr = Trainer(spark, tables, roles, root)
    tr.train([MONTH_])
    return tr, tables, root


def metric(rows, name, cls="all"):
    return next(r.value for r in rows if r.metric == name and r["class"] == cls)


def test_metric_laws(trained):
    tr, tables, _ = trained
    rows = tr.metrics([MONTH_]).collect()
    sets = tr.spark.read.parquet(f"{tr.root}/sets").where(F.col(MONTH).cast("string") == MONTH_)
    usable = sets.where(F.col(USABLE)).count()
    assert metric(rows, "train_rows") + metric(rows, "test_rows") == usable
    assert metric(rows, "support", "0") + metric(rows, "support", "1") == metric(rows, "test_rows")
    assert metric(rows, "skipped_rows") == sets.where(~F.col(USABLE)).count()
    test = sets.where(F.col(IS_TEST))
    shares = [r[1] for r in test.groupBy(LABEL).count().collect()]
    assert metric(rows, "accuracy") >= 100.0 * max(shares) / sum(shares) - 1e-9


def test_importances(trained):
    tr, _, _ = trained
    imp = tr.importances([MONTH_]).collect()
    assert len(imp) == 21
    assert sum(r.importance for r in imp) == pytest.approx(1.0)
    assert sorted(r.rank for r in imp) == list(range(1, 22))
    ordered = sorted(imp, key=lambda r: (r.importance, r.feature))
    assert [r.rank for r in ordered] == list(range(1, 22))
    assert all(r.importance >= 0 and r.spread >= 0 for r in imp)


def test_saved_model_scores_rows_independently(trained, spark):
    tr, tables, root = trained
    model = load_model(spark, f"{root}/models", MONTH_)
    cohort = C.scoring_cohort(tables.kpi, tables.snapshot, ["202211"])
    full = {(r.SERVICE_NBR, r.ACCT_SRVC_INSTANCE_KEY, tuple(r.probability or ())) for r in
            predict(model, cohort).collect()}
    part = predict(model, cohort.where(F.col("CUST_KEY") % 3 == 0)).collect()
    for r in part:
        assert (r.SERVICE_NBR, r.ACCT_SRVC_INSTANCE_KEY, tuple(r.probability or ())) in full
    for r in predict(model, cohort).collect():
        if r.probability is not None:
            assert sum(r.probability) == pytest.approx(1.0)
            assert r.prediction == (1 if r.probability[1] > r.probability[0] else 0)


def test_missing_feature_gives_null_scores(trained, spark):
    tr, tables, root = trained
    model = load_model(spark, f"{root}/models", MONTH_)
    cohort = C.scoring_cohort(tables.kpi, tables.snapshot, ["202211"])
    holed = cohort.withColumn("RGB_DAYS_CNT", F.lit(None).cast("long"))
    rows = score(model, holed).collect()
    assert rows and all(r.CHURN_INDEX is None and r.SATISFIED_LEVEL is None for r in rows)
    for r in score(model, cohort).collect():
        if r.CHURN_RATE is not None:
            assert 50.0 <= r.CHURN_RATE <= 100.0 and 1 <= r.SATISFIED_LEVEL <= 5


def test_resume_skips_done_month(trained):
    tr, _, _ = trained
    assert tr.train([MONTH_]) == []
    assert MONTH_ in tr.done()


def test_too_few_classes_fails(spark, sf001):
    from attrition.operators.features import fit_preparation
    from attrition.operators.models import fit_model, forest_spec

    df = spark.createDataFrame([("a", 1, 0, 1.0), ("b", 2, 0, 2.0)], "SERVICE_NBR string, ACCT_SRVC_INSTANCE_KEY long, CHURN_IND int, X double")
    with pytest.raises(ValueError):
        fit_model(df, fit_preparation(df, ["X"]), "CHURN_IND", forest_spec(trees=2), ["SERVICE_NBR", "ACCT_SRVC_INSTANCE_KEY"])


def test_forest_is_repeatable(spark, sf001, tmp_path):
    tables = load_tables(spark, sf001)
    roles = load_roles(tables.roles, "standard")
    a = Trainer(spark, tables, roles, str(tmp_path / "a"))
    b = Trainer(spark, tables, roles, str(tmp_path / "b"))
    a.train([MONTH_])
    b.train([MONTH_])
    ia = sorted((r.feature, r.importance) for r in a.importances([MONTH_]).collect())
    ib = sorted((r.feature, r.importance) for r in b.importances([MONTH_]).collect())
    assert ia == ib


def test_training_from_a_read_back_extract_matches(spark, sf001, trained, tmp_path):
    from attrition.sources.files import read_cohort, write_cohort

    tr, tables, _ = trained
    cohort = C.training_cohort(tables.kpi, tables.snapshot, [MONTH_])
    root = str(tmp_path / "extract")
    write_cohort(cohort, root, files=10, months=[MONTH_])
    back = read_cohort(spark, root, cohort.schema)
    roles = load_roles(tables.roles, "standard")
    other = Trainer(spark, None, roles, str(tmp_path / "from-extract"), cohort=back)
    other.train([MONTH_])
    a = sorted((r.metric, r["class"], r.value) for r in tr.metrics([MONTH_]).collect())
    b = sorted((r.metric, r["class"], r.value) for r in other.metrics([MONTH_]).collect())
    assert a == b


def test_scoring_a_read_back_extract_matches(spark, trained, tmp_path):
    from collections import Counter

    from attrition.plans.scoring import read_scores, score_months
    from attrition.sources.files import load_model, read_cohort, write_cohort

    tr, tables, root = trained
    model = load_model(spark, f"{root}/models", MONTH_)
    cohort = C.scoring_cohort(tables.kpi, tables.snapshot, ["202211"])
    ext = str(tmp_path / "scoring-extract")
    write_cohort(cohort, ext, files=1, months=["202211"])
    back = read_cohort(spark, ext, cohort.schema)
    a_root, b_root = str(tmp_path / "a"), str(tmp_path / "b")
    score_months(spark, tables, model, ["202211"], a_root)
    score_months(spark, None, model, ["202211"], b_root, cohort=back)
    a = Counter(map(tuple, read_scores(spark, a_root).collect()))
    b = Counter(map(tuple, read_scores(spark, b_root).collect()))
    assert a == b and sum(a.values()) == cohort.count()


def test_training_with_rebalanced_split(spark, sf001, tmp_path):
    from attrition.config import TrainingSettings

    tables = load_tables(spark, sf001)
    roles = load_roles(tables.roles, "standard")
    tr = Trainer(spark, tables, roles, str(tmp_path / "rebalanced"), settings=TrainingSettings(rebalance=True))
    tr.train([MONTH_])
    rows = tr.metrics([MONTH_]).collect()
    assert metric(rows, "support", "0") + metric(rows, "support", "1") == metric(rows, "test_rows")
    assert 0.0 <= metric(rows, "accuracy") <= 100.0
