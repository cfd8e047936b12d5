"""Incremental scoring equals batch scoring, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from attrition.config import YEAR_MONTHS
from attrition.operators.roles import load_roles
from attrition.operators.scoring import score
from attrition.plans import cohorts as C
from attrition.plans.scoring import score_schema
from attrition.plans.training import Trainer
from attrition.sources.tables import load_tables
from attrition.streaming.incremental import kpi_stream, start_scoring
from attrition.streaming.readiness import ARRIVAL_SCHEMA, arrivals, load_readiness, start_following


def test_stream_equals_batch_and_restarts(spark, sf001, scratch):
    tables = load_tables(spark, sf001)
    roles = load_roles(tables.roles, "standard")
    model = Trainer(spark, tables, roles, os.path.join(scratch, "rf")).model("202210")
    landing = os.path.join(scratch, "landing")
    waves = tables.kpi.withColumn("_w", F.date_format("load_ts", "yyyy-MM"))
    keys = sorted(r[0] for r in waves.select("_w").distinct().collect())
    half = len(keys) // 2

    def land(ks, start):
        for i, k in enumerate(ks):
            waves.where(F.col("_w") == k).drop("_w").coalesce(1).write.parquet(f"{landing}/{start + i:04d}")

    sink, ckpt = os.path.join(scratch, "scores"), os.path.join(scratch, "ckpt")
    land(keys[:half], 0)
    start_scoring(kpi_stream(spark, f"{landing}/*"), tables.snapshot, model, sink, ckpt).awaitTermination()
    land(keys[half:], half)
    start_scoring(kpi_stream(spark, f"{landing}/*"), tables.snapshot, model, sink, ckpt).awaitTermination()
    got = spark.read.schema(score_schema()).parquet(sink)
    batch = score(model, C.scoring_cohort(tables.kpi, tables.snapshot, YEAR_MONTHS))
    cols = [f.name for f in score_schema().fields]
    a = Counter(tuple(r) for r in got.select(*cols).collect())
    b = Counter(tuple(r) for r in batch.select(*cols).collect())
    assert a == b


def test_month_list_prunes_static_side(spark, sf001):
    from attrition.streaming.incremental import month_end_rows

    tables = load_tables(spark, sf001)
    a = month_end_rows(tables.snapshot)
    b = month_end_rows(tables.snapshot, months=YEAR_MONTHS)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    text = b._jdf.queryExecution().executedPlan().toString()
    assert "In(day_key" in text


def test_readiness_is_the_same_in_any_order_and_after_restarts(spark, sf001, scratch):
    tables = load_tables(spark, sf001)
    expected = sorted(map(tuple, load_readiness(arrivals(tables.kpi), tables.snapshot).collect()))
    assert expected and all(r[4] <= r[5] for r in expected)
    for turn, order in enumerate((("2", "0", "1"), ("0", "2", "1"))):
        root = f"{scratch}/{turn}"
        for part in order:      # each part arrives, with some rows again, before the stream is started anew
            tables.kpi.where(F.pmod(F.hash("acct_srvc_instance_key", "load_ts"), F.lit(4)).isin(int(part), 3)).coalesce(1).write.parquet(f"{root}/landing/{part}")
            start_following(kpi_stream(spark, f"{root}/landing/*"), f"{root}/rows", f"{root}/checkpoint").awaitTermination()
        rows = spark.read.schema(ARRIVAL_SCHEMA).parquet(f"{root}/rows")
        assert rows.count() == rows.distinct().count()
        assert sorted(map(tuple, load_readiness(rows, tables.snapshot).collect())) == expected


def test_files_that_arrived_together_are_one_batch(spark, sf001, scratch):
    kpi = load_tables(spark, sf001).kpi
    kpi.repartition(6).write.parquet(f"{scratch}/landing")
    query = start_following(kpi_stream(spark, f"{scratch}/landing"), f"{scratch}/rows", f"{scratch}/checkpoint")
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [kpi.count()]
