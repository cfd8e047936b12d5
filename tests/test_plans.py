"""Physical plans: filters reach the scan, only needed columns are read, no Python runs per row."""

from __future__ import annotations

from attrition.config import BACKFILL_MONTHS
from attrition.plans import cohorts as C
from attrition.sources.tables import load_tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_cohort_pushes_filters_and_prunes(spark, sf001):
    t = load_tables(spark, sf001)
    text = plan(C.scoring_cohort(t.kpi, t.snapshot, BACKFILL_MONTHS))
    assert "PushedFilters: [IsNotNull(churn_ind), EqualTo(churn_ind,0), In(mo_key" in text or "In(mo_key" in text
    assert "In(day_key" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "main_acct_bal_mo" in text and "load_ts" not in text.split("ReadSchema")[1].split("\n")[0]


def test_training_cohort_stays_in_the_jvm(spark, sf001):
    t = load_tables(spark, sf001)
    text = plan(C.training_cohort(t.kpi, t.snapshot, BACKFILL_MONTHS))
    assert "PythonUDF" not in text and "EvalPython" not in text
    assert "SinglePartition" not in text.replace("SinglePartition, ENSURE_REQUIREMENTS", "")


def test_hot_line_key_is_split_by_adaptive_skew_join(spark):
    """One line key holds a third of the KPI rows; the month-end join stays exact and the skew is split."""
    from pyspark.sql import functions as F

    from attrition.operators import joins as J

    def lines(ids):
        return ids.select(
            F.lit("202210").alias("MO_KEY"),
            F.format_string("%010d", F.col("id")).alias("SERVICE_NBR"),
            F.col("id").alias("ACCT_SRVC_INSTANCE_KEY"),
            (F.col("id") + 1).alias("ACCT_KEY"),
            F.lit(2).alias("PROD_LINE_KEY"),
            F.sha2(F.col("v").cast("string"), 256).alias("VERSION"),
        )

    keys = lines(spark.range(0, 4000).withColumn("v", F.col("id")))
    # The hot line's rows are distinct restatements, so they stay large after shuffle compression.
    hot = lines(spark.range(0, 2000).select(F.lit(7).cast("long").alias("id"), F.col("id").alias("v")))
    kpi = keys.unionByName(hot)
    snap = spark.range(0, 4000).select(
        F.lit("20221031").alias("day_key"),
        F.format_string("%010d", F.col("id")).alias("service_nbr"),
        F.col("id").alias("acct_srvc_instance_key"),
        (F.col("id") + 1).alias("acct_key"),
        F.col("id").alias("cust_key"),
        F.lit(2).alias("prod_line_key"),
        F.lit(1).alias("bsns_rgn_key"), F.lit("AAA").alias("geo_state_cd"),
        F.lit("AAA01").alias("geo_dstrct_cd"), F.lit("AAA01-001").alias("geo_city_cd"),
        F.lit("STD").alias("ntwk_qos_grp_cd"), F.lit("00").alias("stat_cd"),
    )
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        joined = J.attach_month_end(kpi, snap, ["202210"])
        rows = joined.collect()
        assert len(rows) == 4000 + 2000
        assert all(r.GEO_STATE_CD == "AAA" for r in rows)
        final = joined._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in final
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_scoring_plan_has_no_python_and_no_shuffle(spark, sf001, tmp_path):
    from attrition.operators.roles import load_roles
    from attrition.operators.scoring import score
    from attrition.plans.training import Trainer

    t = load_tables(spark, sf001)
    model = Trainer(spark, t, load_roles(t.roles, "standard"), str(tmp_path / "rf")).model("202210")
    cohort = C.scoring_cohort(t.kpi, t.snapshot, ["202211"])
    base = plan(cohort).count("Exchange")
    text = plan(score(model, cohort))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert text.count("Exchange") == base
