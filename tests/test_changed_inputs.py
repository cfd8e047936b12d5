"""Training and scoring notice that their inputs have changed."""

import pytest
from pyspark.sql import functions as F

from attrition.operators.models import DEFAULT_SPECS
from attrition.operators.roles import load_roles
from attrition.plans import cohorts
from attrition.plans.cohorts import known_month_inputs, month_inputs
from attrition.plans.scoring import read_scores, score_months
from attrition.plans.training import Trainer
from attrition.sources.tables import Tables, load_tables

MONTH = "202210"


def counts(trainer, month=MONTH):
    rows = trainer.metrics([month]).where("metric like '%_rows'").collect()
    return {r.metric: r.value for r in rows}


def test_changed_rows_are_trained_and_scored_again(spark, sf001, scratch):
    t = load_tables(spark, sf001)
    roles = load_roles(t.roles, strict=False)

    def trainer(kpi):
        return Trainer(spark, Tables(kpi, t.snapshot, t.roles), roles, scratch, DEFAULT_SPECS["DT"])

    first = trainer(t.kpi)
    assert first.train([MONTH]) == [MONTH]
    assert trainer(t.kpi).train([MONTH]) == []
    before = counts(first)
    twice = t.kpi.unionByName(t.kpi.where(F.col("mo_key") == MONTH))
    again = trainer(twice)
    assert again.train([MONTH]) == [MONTH]
    assert sum(counts(again).values()) == 2 * sum(before.values())

    model, scores = again.model(MONTH), f"{scratch}/scores"
    assert score_months(spark, t, model, ["202211"], scores) == ["202211"]
    assert score_months(spark, t, model, ["202211"], scores) == []
    n = read_scores(spark, scores).count()
    late = t.kpi.unionByName(t.kpi.where("mo_key = '202211'"))
    assert score_months(spark, Tables(late, t.snapshot, t.roles), model, ["202211"], scores) == ["202211"]
    assert read_scores(spark, scores).count() == 2 * n


def test_rows_corrected_in_place_change_the_inputs_of_their_month(spark, sf001):
    t = load_tables(spark, sf001)
    corrected = t.kpi.withColumn("churn_ind", F.when(F.col("mo_key") == MONTH, 1 - F.col("churn_ind")).otherwise(F.col("churn_ind")))
    before, after = (month_inputs(kpi, t.snapshot, [MONTH, "202211"]) for kpi in (t.kpi, corrected))
    assert before[MONTH] != after[MONTH] and before["202211"] == after["202211"]


def test_value_moved_to_a_column_that_was_null_changes_the_inputs(spark, sf001):
    t = load_tables(spark, sf001)
    one = t.kpi.where(F.col("mo_key") == MONTH).limit(1)
    rows = [one.withColumns({"rvn_amt_mo": F.lit(a).cast("long"), "rvn_amt_2mo": F.lit(b).cast("long")}) for a, b in ((5, None), (None, 5))]
    before, after = (month_inputs(kpi.select(*t.kpi.columns), t.snapshot, [MONTH]) for kpi in rows)
    assert before != after


def test_unchanged_files_are_recognised_without_reading_rows(spark, sf001, scratch, monkeypatch):
    source = f"{scratch}/tables"
    for name in ("kpi_monthly", "account_service", "column_roles"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    read = []

    def counted(kpi, snapshot, months):
        read.append(list(months))
        return month_inputs(kpi, snapshot, months)

    monkeypatch.setattr(cohorts, "month_inputs", counted)
    first = known_month_inputs(load_tables(spark, source), [MONTH], scratch)
    assert known_month_inputs(load_tables(spark, source), [MONTH], scratch) == first
    assert read == [[MONTH]]
    assert set(known_month_inputs(load_tables(spark, source), [MONTH, "202211"], scratch)) == {MONTH, "202211"}
    assert read == [[MONTH], ["202211"]]

    late = spark.read.parquet(f"{sf001}/kpi_monthly.parquet").where("mo_key = '202211'")
    late.write.mode("append").parquet(f"{source}/kpi_monthly.parquet")
    after = known_month_inputs(load_tables(spark, source), [MONTH, "202211"], scratch)
    assert read[-1] == [MONTH, "202211"] and after[MONTH] == first[MONTH]
    assert after["202211"] != known_month_inputs(load_tables(spark, sf001), ["202211"], scratch)["202211"]


def test_month_without_churners_has_counts_of_zero_and_no_model(spark, sf001, scratch):
    t = load_tables(spark, sf001)
    calm = Tables(t.kpi.where("churn_ind = 0"), t.snapshot, t.roles)
    trainer = Trainer(spark, calm, load_roles(t.roles, strict=False), scratch, DEFAULT_SPECS["DT"])
    assert trainer.train([MONTH]) == [MONTH]
    assert counts(trainer) == {"train_rows": 0, "test_rows": 0, "skipped_rows": 0}
    with pytest.raises(FileNotFoundError):
        trainer.model(MONTH)
