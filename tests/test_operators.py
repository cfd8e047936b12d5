"""Filters, joins, roles, features, metrics and files on hand-built rows."""

from __future__ import annotations

import os

import pytest

from attrition.operators import aggregates as A
from attrition.operators import filters as P
from attrition.operators import joins as J
from attrition.operators.features import (
    Preparation,
    binary_levels,
    encode_binary,
    fit_preparation,
    learn_levels,
    one_hot,
)
from attrition.operators.roles import load_roles, role_report
from attrition.sources import files
from attrition.sources.tables import roles_schema


def test_exclude_codes_drops_nulls(spark):
    df = spark.createDataFrame([("1",), ("3",), ("4",), (None,)], "c string")
    assert [r.c for r in P.exclude_codes(df, "c", ["3", "4"]).collect()] == ["1"]


def test_require_present_keeps_empty_name(spark):
    df = spark.createDataFrame([(2, ""), (2, None), (None, "x")], "prod_line_key int, cust_name string")
    assert [r.cust_name for r in P.require_present(df).collect()] == [""]


def snapshot(spark, rows):
    return spark.createDataFrame(
        rows,
        "day_key string, service_nbr string, acct_srvc_instance_key long, acct_key long, cust_key long, "
        "prod_line_key int, bsns_rgn_key int, geo_state_cd string, geo_dstrct_cd string, geo_city_cd string, "
        "ntwk_qos_grp_cd string, stat_cd string",
    )


def kpi(spark, rows):
    return spark.createDataFrame(
        rows, "MO_KEY string, SERVICE_NBR string, ACCT_SRVC_INSTANCE_KEY long, ACCT_KEY long, PROD_LINE_KEY int"
    )


def test_month_end_join_edge_cases(spark):
    k = kpi(spark, [("202210", "01", 1, 10, 2), ("202210", "02", 2, 20, 2), ("202210", "03", 3, 30, 2)])
    s = snapshot(spark, [
        ("20221015", "01", 1, 10, 0, 2, 1, "AAA", "AAA01", "C", "STD", "00"),  # only the 15th: a miss
        ("20221031", "02", 2, 99, 0, 2, 1, "BBB", "BBB01", "C", "STD", "00"),  # account differs: a miss
        ("20221031", "03", 3, 30, 0, 2, 1, "CCC", "CCC01", "C1", "STD", "00"),
        ("20221031", "03", 3, 30, 0, 2, 2, "DDD", "DDD01", "C2", "STD", "00"),  # two matches, two rows
    ])
    out = J.attach_month_end(k, s, ["202210"]).collect()
    by_line = {}
    for r in out:
        by_line.setdefault(r.SERVICE_NBR, []).append(r.GEO_STATE_CD)
    assert by_line["01"] == [None] and by_line["02"] == [None]
    assert sorted(by_line["03"]) == ["CCC", "DDD"]


def test_two_key_join_takes_snapshot_account(spark):
    s = snapshot(spark, [("20221031", "02", 2, 99, 0, 2, 1, "BBB", "BBB01", "C", "STD", "00")])
    k = spark.createDataFrame([("202210", "02", 2, 5)], "MO_KEY string, SERVICE_NBR string, ACCT_SRVC_INSTANCE_KEY long, X long")
    out = J.join_active(s, k, ["202210"], ["service_nbr", "acct_srvc_instance_key", "acct_key"]).collect()
    assert len(out) == 1 and out[0].ACCT_KEY == 99


def test_role_flags_with_blanks_and_carriage_returns(spark):
    # Made-up role rows for the test, with the dirty flag text the table can hold.
    rows = [("s", "A ", "0", " 1", "0\r"), ("s", "b", "0", "1\r\n", "1"), ("s", "T", "1", "0", "0   ")]
    df = spark.createDataFrame(rows, roles_schema())
    rep = {r.column_name: r for r in role_report(df, "s").collect()}
    assert rep["A"].role == "numeric" and rep["A"].is_relevant == 1 and rep["A"].valid
    assert rep["B"].role == "categorical"
    roles = load_roles(df, "s")
    assert roles.target == "T" and roles.numeric == ("A",) and roles.categorical == ("B",)


def test_role_validation_catches_bad_rows(spark):
    rows = [("s", "A", "0", "x", "0"), ("s", "a ", "0", "1", "0"), ("s", "T", "1", "0", "0"), ("s", "U", "1", "0", "0")]
    df = spark.createDataFrame(rows, roles_schema())
    assert not any(r.valid for r in role_report(df, "s").collect())
    with pytest.raises(ValueError):
        load_roles(df, "s")


def test_binary_encoding(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",)], "c string")
    levels = binary_levels(df, "c")
    assert [r[0] for r in df.select(encode_binary("c", levels)).collect()] == [1, 0, 1]
    one = spark.createDataFrame([("a",)], "c string")
    assert one.select(encode_binary("c", binary_levels(one, "c"))).collect()[0][0] == 0


def test_one_hot_levels_and_unseen(spark):
    fit = spark.createDataFrame([(2,), (10,), (1,)], "C int")
    levels = learn_levels(fit, ["C"])
    assert levels == {"C": [1, 2, 10]}
    apply = spark.createDataFrame([(10,), (None,), (99,)], "C int")
    assert [r[0] for r in apply.select(one_hot(levels)).collect()] == [[0, 0], [0, 0], [0, 0]]
    prep = Preparation(numeric=(), levels=levels)
    assert prep.slots == ["C__1", "C__2"]


def test_min_max_scaling_stage(spark):
    fit = spark.createDataFrame([(1.0, 7.0), (3.0, 7.0)], "x double, y double")
    prep = fit_preparation(fit, ["x", "y"])
    from pyspark.ml import PipelineModel

    model = PipelineModel(stages=prep.stages())
    apply = spark.createDataFrame([(1.0, 7.0), (3.0, 7.0), (5.0, 7.0)], "x double, y double")
    got = [list(r.features) for r in model.transform(apply).collect()]
    assert got == [[0.0, 0.0], [1.0, 0.0], [2.0, 0.0]]


def test_metrics_from_confusion(spark):
    rows = [(0, 0)] * 5 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)] * 2
    df = spark.createDataFrame(rows, "CHURN_IND int, prediction int")
    cm = A.confusion_matrix(df)
    assert {(r.actual, r.predicted): r.rows for r in cm.collect()} == {(0, 0): 5, (0, 1): 1, (1, 0): 2, (1, 1): 2}
    acc = A.accuracy(df).collect()[0]
    assert acc.accuracy == 70.0
    rep = {r.label: r for r in A.classification_report(cm).collect()}
    assert rep["1"].precision == pytest.approx(2 / 3) and rep["1"].recall == 0.5
    assert rep["1"].f1 == pytest.approx(4 / 7) and rep["1"].support == 4
    assert rep["weighted avg"].support == 10


def test_never_predicted_class_gives_zero(spark):
    df = spark.createDataFrame([(0, 0), (1, 0)], "CHURN_IND int, prediction int")
    rep = {r.label: r for r in A.classification_report(A.confusion_matrix(df)).collect()}
    assert rep["1"].precision == 0.0 and rep["1"].f1 == 0.0


def test_score_summary(spark):
    df = spark.createDataFrame([("m", 1), ("m", 0), ("m", 0), ("m", 0)], "MO_KEY string, CHURN_INDEX int")
    r = A.score_summary(df).collect()[0]
    assert (r.total, r.churners, r.stayers, r.churn_pct) == (4, 1, 3, 25.0)


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up lines for the test: a service number with leading zeros and text with blanks.
    df = spark.createDataFrame(
        [("0000000007", " QNX", 1.0 / 3, 2**40, "202210"), ("0123", "", None, None, "202210")],
        "SERVICE_NBR string, GEO string, X double, K long, MO_KEY string",
    )
    root = os.path.join(scratch, "cohort")
    files.write_cohort(df, root, files=1, months=["202210"])
    back = files.read_cohort(spark, root, df.schema).collect()
    got = {r.SERVICE_NBR: r for r in back}
    assert got["0000000007"].GEO == " QNX" and got["0000000007"].X == 1.0 / 3 and got["0000000007"].K == 2**40
    assert got["0123"].X is None and got["0123"].GEO in ("", None)


def test_read_cohort_needs_files(spark, scratch):
    os.makedirs(os.path.join(scratch, "empty"))
    with pytest.raises(FileNotFoundError):
        files.read_cohort(spark, os.path.join(scratch, "empty"))


def test_rewriting_a_month_keeps_the_others(spark, scratch):
    root = os.path.join(scratch, "scores")
    a = spark.createDataFrame([("x", "202209"), ("y", "202210")], "v string, MO_KEY string")
    files.write_month_partitions(a, root, "csv")
    b = spark.createDataFrame([("z", "202210")], "v string, MO_KEY string")
    files.write_month_partitions(b, root, "csv")
    back = files.read_month_partitions(spark, root, a.schema).collect()
    assert sorted((r.MO_KEY, r.v) for r in back) == [("202209", "x"), ("202210", "z")]


def test_stack_by_name(spark):
    a = spark.createDataFrame([(1, "a")], "x int, y string")
    b = spark.createDataFrame([("b",)], "y string")
    out = files.stack([a, b]).collect()
    assert sorted((r.x, r.y) for r in out if r.x) == [(1, "a")] and any(r.x is None for r in out)


def test_state_markers(spark, scratch):
    root = os.path.join(scratch, "run")
    assert files.done_months(spark, root) == set()
    files.set_state(spark, root, "202210", "running")
    assert files.done_months(spark, root) == set()
    files.set_state(spark, root, "202210", "done")
    files.set_state(spark, root, "202211", "running")
    assert files.done_months(spark, root) == {"202210"}


def test_category_levels_counts_null_as_level(spark):
    from attrition.operators.features import category_levels

    df = spark.createDataFrame([(" QNX",), ("qnx",), ("QNX",), (None,), (None,)], "G string")
    got = {(r.level, r.rows) for r in category_levels(df, ["G"]).collect()}
    assert got == {(" QNX", 1), ("qnx", 1), ("QNX", 1), (None, 2)}


def test_lenient_roles_resolve_repeated_rows(spark):
    # Made-up role rows for the test: a repeated row and a repeat with a missing flag.
    rows = [("s", "A", "0", "1", "0"), ("s", "A", "0", "1", "0"), ("s", "B", "0", "1", "0"),
            ("s", "B", "0", None, "0"), ("s", "T", "1", "0", "0")]
    df = spark.createDataFrame(rows, roles_schema())
    with pytest.raises(ValueError):
        load_roles(df, "s")
    roles = load_roles(df, "s", strict=False)
    assert set(roles.numeric) == {"A", "B"} and roles.target == "T"
    lone = spark.createDataFrame(rows + [("s", "C", "0", "1", None)], roles_schema())
    assert "C" in load_roles(lone, "s", strict=False).numeric
    clash = spark.createDataFrame(rows + [("s", "A", "0", "0", "0")], roles_schema())
    with pytest.raises(ValueError):
        load_roles(clash, "s", strict=False)


def test_role_file_with_crlf_and_blanks(spark, scratch):
    from attrition.sources.tables import read_roles_csv

    # Made-up role file for the test, with CRLF endings and a flag followed by blanks.
    path = os.path.join(scratch, "roles.csv")
    with open(path, "w", newline="") as fh:
        fh.write("Column_Name,Is_Target,isRelevant,Is_Categorical\r\nA,0,1,0   \r\nT,1,0,0\r\nD,0,0,0\r\n")
    roles = load_roles(read_roles_csv(spark, path), "standard")
    assert roles.numeric == ("A",) and roles.target == "T" and roles.dropped == ("D",)


def test_latest_version_with_hot_key(spark):
    rows = [("m", 1, 1, "old"), ("m", 1, 5, "new"), ("m", 2, 3, "only")] + [("m", 3, 9, "copy")] * 500
    df = spark.createDataFrame(rows, "mo_key string, k long, ts long, v string")
    got = sorted(tuple(r) for r in A.latest_version(df, ["mo_key", "k"], "ts").collect())
    assert got == [("m", 1, 5, "new"), ("m", 2, 3, "only"), ("m", 3, 9, "copy")]


def test_range_drift_counts(spark):
    df = spark.createDataFrame([("m", 0.0), ("m", 5.0), ("m", 11.0), ("m", None)], "MO_KEY string, X double")
    ranges = spark.createDataFrame([("X", 1.0, 10.0)], "feature string, lo double, hi double")
    r = A.range_drift(df, ranges).collect()[0]
    assert (r.rows, r.nulls, r.below, r.above) == (4, 1, 1, 1)
    assert r.outside_pct == pytest.approx(200.0 / 3)


def test_duplicate_report_fingerprint_matches_exact(spark):
    rows = [("m", 1, "x", None, 1), ("m", 1, None, "x", 1), ("m", 1, "x", None, 1), ("m", 2, "a", "b", 2),
            ("m", 3, "a", "b", 3), ("m", 3, "a", "b", 4)]
    df = spark.createDataFrame(rows, "mo_key string, k long, a string, b string, ts long")
    fast = sorted(tuple(r) for r in A.duplicate_report(df, ["mo_key", "k"], "ts").collect())
    exact = sorted(tuple(r) for r in A.duplicate_report(df, ["mo_key", "k"], "ts", exact=True).collect())
    assert fast == exact
    assert [(r[1], r[2], r[3]) for r in fast] == [(1, 3, 2), (3, 2, 2)]


def test_read_cohort_checks_headers(spark, scratch):
    root = os.path.join(scratch, "parts")
    a = spark.createDataFrame([("1", "x", "202210")], "A string, B string, MO_KEY string")
    files.write_cohort(a, root, files=1, months=["202210"])
    assert files.read_cohort(spark, root, a.schema).collect()[0].B == "x"
    swapped = spark.createDataFrame([("y", "2", "202211")], "B string, A string, MO_KEY string")
    files.write_cohort(swapped, root, files=1, months=["202211"])
    with pytest.raises(Exception):
        files.read_cohort(spark, root, a.schema).collect()


def test_empty_month_replaces_or_skips(spark, scratch):
    root = os.path.join(scratch, "extract")
    full = spark.createDataFrame([("1", "202210"), ("2", "202210")], "A string, MO_KEY string")
    files.write_cohort(full, root, files=1, months=["202210"])
    empty = spark.createDataFrame([], full.schema)
    files.write_cohort(empty, root, files=1, months=["202210"], skip_empty=True)
    assert files.read_cohort(spark, root, full.schema).count() == 2
    files.write_cohort(empty, root, files=1, months=["202210"])
    assert files.read_cohort(spark, root, full.schema).count() == 0
