"""Jobs without an exact SQL statement, checked by brute force and by their laws."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from attrition.plans import jobs


@pytest.fixture(scope="module")
def src(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_deciles_are_within_one_percent_of_rank(spark, src):
    got = jobs.approx_feature_deciles(spark, src).collect()
    assert len(got) == 21 * 9
    t = jobs._tables(spark, src)
    rows = jobs._eligible_features(t, jobs.FEATURE_MONTH)
    for feature in {r.feature for r in got}:
        values = sorted(r[0] for r in rows.select(F.col(feature).cast("double")).collect() if r[0] is not None)
        n = len(values)
        for r in (x for x in got if x.feature == feature):
            lo, hi = bisect_left(values, r.value), bisect_right(values, r.value)
            target = r.q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (feature, r.q, r.value)


def test_early_warning_laws(spark, src):
    rows = jobs.early_warning_by_lead_time(spark, src).collect()
    assert [r.lead_months for r in rows] == [1, 2, 3] or sorted(r.lead_months for r in rows) == [1, 2, 3]
    for r in rows:
        assert r.flagged <= r.scored <= r.lines
        if r.scored:
            assert r.recall_pct == pytest.approx(100.0 * r.flagged / r.scored)
        else:
            assert r.recall_pct is None
    one = jobs.backtest_early_warning(spark, src).collect()
    assert len(one) == 1 and one[0].flagged <= one[0].scored <= one[0].lines
    lead1 = next(r for r in rows if r.lead_months == 1)
    assert (lead1.lines, lead1.scored, lead1.flagged) == (one[0].lines, one[0].scored, one[0].flagged)


def test_one_hot_width_depends_on_fit_month_only(spark, src):
    a = jobs.encode_one_hot_categories(spark, src, "202210", "202211").collect()
    b = jobs.encode_one_hot_categories(spark, src, "202210", "202205").collect()
    widths = {len(r.indicators) for r in a} | {len(r.indicators) for r in b}
    assert len(widths) == 1
    assert all(sum(r.indicators) <= 3 for r in a)


def test_holdout_accuracy_matches_mllib_evaluator(spark, src):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    from attrition.operators.scoring import predict

    tr = jobs._trainer(spark, src, "RF")
    model = tr.model(jobs.FEATURE_MONTH)
    pred = predict(model, tr.holdout(jobs.FEATURE_MONTH)).select(
        F.col("CHURN_IND").cast("double").alias("label"), F.col("prediction").cast("double").alias("prediction")
    )
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="accuracy")
    metrics = {(r.metric, r["class"]): r.value for r in tr.metrics([jobs.FEATURE_MONTH]).collect()}
    assert metrics[("accuracy", "all")] == pytest.approx(100.0 * ev.evaluate(pred))
    cm = jobs.evaluate_holdout(spark, src).collect()
    assert sum(r.rows for r in cm) == metrics[("test_rows", "all")]
    assert len(cm) == 4


def test_score_tables_are_complete(spark, src):
    scores = jobs.score_months_backfill(spark, src, ["202210", "202211"])
    cohort = jobs.scoring_cohorts_for_months(spark, src, ["202210", "202211"])
    assert scores.count() == cohort.count()
    summary = {r.MO_KEY: r for r in jobs.score_months_summary(spark, src, ["202210", "202211"]).collect()}
    for m, r in summary.items():
        assert r.churners + r.stayers <= r.total


def test_training_extract_files_and_rewrites(spark, src):
    import glob

    from attrition.sources.work import work_root

    jobs.training_cohorts_for_months(spark, src, ["202209", "202210"])
    root = f"{work_root(spark, src)}/extracts/training"
    for m in ("202209", "202210"):
        files = glob.glob(f"{root}/MO_KEY={m}/*.csv")
        assert 1 <= len(files) <= 10
    before = sorted(glob.glob(f"{root}/MO_KEY=202209/*.csv"))
    again = jobs.training_cohort_extract(spark, src, "202210")
    assert sorted(glob.glob(f"{root}/MO_KEY=202209/*.csv")) == before
    assert again.where(F.col("SERVICE_NBR").startswith("0")).count() == again.count()


def test_malformed_month_is_rejected(spark, src):
    with pytest.raises(ValueError):
        jobs.training_cohort_extract(spark, src, "2022-10")
    with pytest.raises(ValueError):
        jobs.kpi_for_months(spark, src, [202210])


def test_model_comparison_laws(spark, src):
    rows = {(r.metric, r["class"]): r for r in jobs.model_comparison(spark, src).collect()}
    for kind in ("RF", "DT", "GBT", "LR", "SVM"):
        test_rows = rows[("test_rows", "all")][kind]
        assert rows[("support", "0")][kind] + rows[("support", "1")][kind] == test_rows
        assert 0.0 <= rows[("accuracy", "all")][kind] <= 100.0
    assert len({rows[("test_rows", "all")][k] for k in ("RF", "DT", "GBT", "LR", "SVM")}) == 1


def test_command_line_lists_and_runs(spark, src, scratch, capsys):
    from attrition.__main__ import available, main

    assert "score_month" in available() and "training_cohort_extract" in available()
    assert main(["--list"]) == 0
    out = os.path.join(scratch, "churn-rate")
    assert main(["monthly_churn_rate", src, "--show", "0", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 12
    with pytest.raises(Exception):
        main(["monthly_churn_rate", src, "--show", "0", "--out", out])


def test_backtest_cohorts_equal_one_month_cohorts(spark, src):
    from collections import Counter

    from attrition.functions.columns import month_end_day
    from attrition.plans import cohorts as C

    t = jobs._tables(spark, src)
    many = C.backtest_cohorts(t.kpi, t.snapshot, ["202208", "202209", "202210"], "202211")
    singles = None
    for f in ("202208", "202209", "202210"):
        one = C.backtest_cohort(t.kpi, t.snapshot, f, "202211", month_end_day(f))
        singles = one if singles is None else singles.unionByName(one)
    assert Counter(map(tuple, many.collect())) == Counter(map(tuple, singles.collect()))


def test_score_many_models_laws(spark, src):
    df = jobs.score_many_models(spark, src)
    rows = df.collect()
    cohort = jobs.scoring_cohorts_for_months(spark, src, [jobs.SCORE_MONTH]).count()
    assert len(rows) == cohort
    for kind in ("RF", "DT", "GBT", "LR", "SVM"):
        for r in rows:
            p, o = r[f"{kind}_Probability"], r[f"{kind}_Output"]
            assert (p is None) == (o is None)
            if p is not None:
                assert 50.0 <= p <= 100.0 and o in (0, 1)


def test_churn_lift_matches_brute_force(spark, src):
    from collections import defaultdict

    from attrition.operators.scoring import predict

    tr = jobs._trainer(spark, src, "RF")
    model = tr.model(jobs.FEATURE_MONTH)
    rows = predict(model, tr.holdout(jobs.FEATURE_MONTH)).collect()
    want = defaultdict(lambda: [0, 0])
    for r in rows:
        if r.probability is None:
            continue
        cls = 1 if r.probability[1] > r.probability[0] else 0
        rate = max(r.probability) * 100.0
        band = next((i + 1 for i, cut in enumerate((90, 80, 70, 60)) if rate >= cut), 5)
        band = band if cls == 1 else 6 - band
        want[(cls, band)][0] += 1
        want[(cls, band)][1] += int(r.CHURN_IND == 1)
    got = {(r.CHURN_INDEX, r.SATISFIED_LEVEL): [r.rows, r.churners] for r in jobs.churn_lift_by_score_band(spark, src).collect()}
    assert got == dict(want)


def test_feature_drift_matches_brute_force(spark, src):
    from attrition.plans import cohorts as C

    tr = jobs._trainer(spark, src, "RF")
    tr.model(jobs.DEFAULT_MODEL_MONTH)
    ranges = {r.column: (r.lo, r.hi) for r in tr.preparation(jobs.DEFAULT_MODEL_MONTH).where(F.col("kind") == "numeric").collect()}
    t = jobs._tables(spark, src)
    cohort = C.scoring_cohort(t.kpi, t.snapshot, ["202211"]).collect()
    got = {r.feature: r for r in jobs.feature_drift_report(spark, src, ["202211"]).collect()}
    assert set(got) == set(ranges)
    for f, (lo, hi) in ranges.items():
        vals = [r[f] for r in cohort]
        assert got[f].rows == len(vals)
        assert got[f].nulls == sum(v is None for v in vals)
        assert got[f].below == sum(v is not None and v < lo for v in vals)
        assert got[f].above == sum(v is not None and v > hi for v in vals)


def test_score_month_csv_and_parquet_agree(spark, src):
    from collections import Counter

    jobs.train_month_model(spark, src)
    a = jobs.score_month(spark, src).collect()
    b = jobs.score_month(spark, src, fmt="parquet").collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b)) and len(a) > 0


def test_score_transitions_match_brute_force(spark, src):
    from collections import Counter

    months = ["202209", "202210", "202211"]
    scores = jobs.score_months_backfill(spark, src, months).collect()
    cls = {}
    for r in scores:
        if r.CHURN_INDEX is None:
            continue
        k = (r.MO_KEY, r.SERVICE_NBR, r.ACCT_SRVC_INSTANCE_KEY)
        cls[k] = max(cls.get(k, 0), r.CHURN_INDEX)
    want = Counter()
    for prev, cur in (("202209", "202210"), ("202210", "202211")):
        a = {(s, i): c for (m, s, i), c in cls.items() if m == prev}
        b = {(s, i): c for (m, s, i), c in cls.items() if m == cur}
        for line in set(a) | set(b):
            want[(cur, a.get(line), b.get(line))] += 1
    got = Counter({(r.MO_KEY, r.from_class, r.to_class): r.lines for r in jobs.score_transitions(spark, src, months).collect()})
    assert got == want


def test_malformed_month_in_the_data_fails_month_end_job(spark, src, scratch):
    # Made-up input for the test: a copy of a few KPI rows with an impossible month.
    t = jobs._tables(spark, src)
    t.kpi.limit(5).withColumn("mo_key", F.lit("202213")).write.parquet(os.path.join(scratch, "kpi_monthly.parquet"))
    t.snapshot.limit(5).write.parquet(os.path.join(scratch, "account_service.parquet"))
    t.roles.write.parquet(os.path.join(scratch, "column_roles.parquet"))
    with pytest.raises(Exception):
        jobs.month_end_day_key(spark, scratch).collect()


def test_scoring_fails_without_model_or_lines(spark, sf001):
    with pytest.raises(FileNotFoundError):
        jobs.score_month(spark, sf001, model_month="203001")
    jobs.train_month_model(spark, sf001)
    with pytest.raises(ValueError):
        jobs.score_month(spark, sf001, month="203001")


def test_a_month_is_scored_when_its_rows_land_and_cleared_when_they_go(spark, sf001, scratch):
    from attrition.config import MONTH
    from attrition.plans import cohorts as C
    from attrition.plans.scoring import read_scores, score_months
    from attrition.sources.tables import load_tables

    t = load_tables(spark, sf001)
    jobs.train_month_model(spark, sf001)
    model = jobs._trainer(spark, sf001, "RF").saved_model("202210")
    cohort = C.scoring_cohort(t.kpi, t.snapshot, ["202211"])
    assert score_months(spark, None, model, ["202211"], scratch, cohort=cohort.limit(0)) == []
    assert score_months(spark, None, model, ["202211"], scratch, cohort=cohort) == ["202211"]
    assert read_scores(spark, scratch, ["202211"]).count() == cohort.where(F.col(MONTH) == "202211").count() > 0
    assert score_months(spark, None, model, ["202211"], scratch, cohort=cohort.limit(0), resume=False) == []
    assert read_scores(spark, scratch, ["202211"]).count() == 0


def test_many_levels_are_learned(spark):
    from attrition.operators.features import learn_levels

    assert len(learn_levels(spark.range(1500).selectExpr("cast(id as string) as c"), ["c"])["c"]) == 1500


def test_command_line_refuses_options_that_a_job_does_not_take(sf001):
    from attrition.__main__ import main

    with pytest.raises(SystemExit):
        main(["backtest_cohort_extract", sf001, "--month", "202209"])
