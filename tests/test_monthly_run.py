"""A whole month from catalog tables, and the reasons and revenue behind its scores."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from attrition.config import MONTH
from attrition.operators.reasons import leading_reasons, medians
from attrition.operators.scoring import predict
from attrition.plans import jobs, monthly_run
from attrition.plans.cohorts import scoring_cohort, training_cohort
from attrition.plans.scoring import read_scores
from attrition.sources.files import load_model
from attrition.sources.tables import load_tables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    found = load_tables(spark, os.path.join(data_dir, "sf0.1"))
    found.kpi.createOrReplaceTempView("run_kpi")
    found.snapshot.createOrReplaceTempView("run_snapshot")
    return found


@pytest.fixture()
def role_file(tables, scratch) -> str:
    rows = tables.roles.where("role_set = 'standard'").collect()
    path = os.path.join(scratch, "roles.csv")
    with open(path, "w", newline="") as f:     # a file as kept by hand, with padded flags
        f.write("Column_Name,Is_Target,isRelevant,Is_Categorical\r\n")
        f.writelines(f"{r.column_name},{r.is_target.strip()} ,{r.is_relevant.strip()},{r.is_categorical.strip()} \r\n" for r in rows)
    return path


def test_run_from_the_command_line(spark, tables, role_file, scratch, capsys):
    options = ["--kpi-table", "run_kpi", "--snapshot-table", "run_snapshot", "--month", "202210", "--score-month", "202211", "--work", f"{scratch}/work"]
    assert monthly_run.main([*options, "--roles", role_file]) == 0
    printed = dict(line.split(": ") for line in capsys.readouterr().out.splitlines() if ": " in line)
    cohort = training_cohort(tables.kpi, tables.snapshot, ["202210"])
    scoring = scoring_cohort(tables.kpi, tables.snapshot, ["202211"])
    scores = read_scores(spark, f"{scratch}/work/scores", ["202211"])
    assert int(printed["training_rows"]) == cohort.count() and int(printed["training_churners"]) == cohort.where("CHURN_IND = 1").count()
    assert int(printed["scoring_rows"]) == scoring.count() == scores.count()
    assert int(printed["predicted_churners"]) == scores.where("CHURN_INDEX = 1").count() <= int(printed["scored_rows"])
    assert load_model(spark, f"{scratch}/work/forest/models", "202210").stages and os.path.isdir(f"{scratch}/work/extract")

    with pytest.raises(SystemExit):
        monthly_run.main([*options, "--roles", role_file, "--colour", "red"])
    with pytest.raises(Exception, match="roles|PATH_NOT_FOUND|exist"):
        monthly_run.main([*options, "--roles", f"{scratch}/nothing.csv"])
    with pytest.raises(ValueError, match="no table"):
        monthly_run.run_month(spark, "nowhere", "run_snapshot", role_file, "202210", "202211")
    with pytest.raises(FileNotFoundError, match="no model"):     # a month without rows
        monthly_run.run_month(spark, "run_kpi", "run_snapshot", role_file, "202001", "202211", f"{scratch}/other")


def test_effects_equal_scoring_one_change_at_a_time(spark, tables, data_dir):
    source = os.path.join(data_dir, "sf0.1")
    trainer = jobs._trainer(spark, source)
    model = trainer.model("202210")
    stayers = trainer.training_rows("202210").where("CHURN_IND = 0")
    features = trainer.roles.numeric_in(stayers.columns)
    typical = medians(stayers, features)
    rows = stayers.select(*features).toPandas()
    assert typical == {c: pytest.approx(float(np.median(rows[c].astype(float)))) for c in features}

    lines = trainer.training_rows("202210").where("CHURN_IND = 1").dropDuplicates(["ACCT_SRVC_INSTANCE_KEY"])
    keys = ["ACCT_SRVC_INSTANCE_KEY", MONTH]
    found = {(r.ACCT_SRVC_INSTANCE_KEY, r.feature): r for r in leading_reasons(model, lines, keys, typical, most=len(features)).collect()}
    assert found
    for c in features[:4]:
        changed = predict(model, lines.withColumn(c, F.lit(typical[c]))).select("ACCT_SRVC_INSTANCE_KEY", F.col("probability")[1].alias("p"))
        before = predict(model, lines).select("ACCT_SRVC_INSTANCE_KEY", F.col("probability")[1].alias("q"))
        for line, p, q in changed.join(before, "ACCT_SRVC_INSTANCE_KEY").collect():
            assert ((line, c) in found) == (q > 0.5 and q - p > 0)
            assert (line, c) not in found or found[line, c].effect == pytest.approx(q - p)


def test_reasons_and_revenue_keep_their_bounds(spark, data_dir):
    source = os.path.join(data_dir, "sf0.1")
    reasons = jobs.churn_reasons(spark, source).collect()
    assert all(0 < r.effect <= r.churn_probability and r.churn_probability > 0.5 and r.reason_rank <= 3 for r in reasons)
    assert len({(r.acct_srvc_instance_key, r.feature) for r in reasons}) == len(reasons)
    accounts = jobs.account_revenue_at_risk(spark, source).collect()
    assert accounts and all(r.flagged_lines <= r.scored_lines <= r.lines for r in accounts)
    assert all(0 <= r.revenue_at_risk <= r.revenue for r in accounts if r.revenue > 0 and r.lines == 1)
    assert sum(r.flagged_lines for r in accounts) >= len({r.acct_srvc_instance_key for r in reasons})
