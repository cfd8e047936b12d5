"""Scalar expressions: sums, month keys, bands, percentages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from attrition.functions import columns as X


def one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_trailing_sum_nulls_and_width(spark):
    rows = [(1, 2, 3), (1, None, 3), (2147483647, 1, 0)]
    got = one(spark, X.trailing_sum("a"), rows, "a_mo bigint, a_2mo bigint, a_3mo bigint")
    assert got == [6, None, 2147483648]


@pytest.mark.parametrize("month,day", [("202402", "20240229"), ("202302", "20230228"), ("202212", "20221231")])
def test_month_end(spark, month, day):
    assert X.month_end_day(month) == day
    assert one(spark, X.month_end_key(F.col("m")), [(month,)], "m string") == [day]


def test_month_end_rejects_bad_month(spark):
    with pytest.raises(ValueError):
        X.month_end_day("202213")
    with pytest.raises(Exception):
        one(spark, X.month_end_key(F.col("m")), [("202213",)], "m string")


def test_validate_months_rejects_numbers():
    with pytest.raises(ValueError):
        X.validate_months([202210])
    with pytest.raises(ValueError):
        X.validate_months(["2022-10"])
    assert X.validate_months(["202210", "202210", "202211"]) == ["202210", "202211"]


def test_shift_month():
    assert X.shift_month("202201", -1) == "202112"
    assert X.shift_month("202211", -3) == "202208"


@pytest.mark.parametrize(
    "cls,rate,band",
    [(1, 90.0, 1), (1, 89.9, 2), (1, 80.0, 2), (1, 70.0, 3), (1, 60.0, 4), (1, 59.9, 5),
     (0, 90.0, 5), (0, 89.9, 4), (0, 80.0, 4), (0, 70.0, 3), (0, 60.0, 2), (0, 59.9, 1)],
)
def test_satisfaction_band(spark, cls, rate, band):
    got = one(spark, X.band_satisfaction(F.col("c"), F.col("r")), [(cls, rate)], "c int, r double")
    assert got == [band]


def test_tie_is_class_zero_rate_fifty_band_one(spark):
    df = spark.createDataFrame([(0.5, 0.5)], "p0 double, p1 double")
    cls = X.predicted_class(F.col("p0"), F.col("p1"))
    rate = X.confidence_pct(F.col("p0"), F.col("p1"))
    r = df.select(cls.alias("c"), rate.alias("r"), X.band_satisfaction(cls, rate).alias("b")).collect()[0]
    assert (r.c, r.r, r.b) == (0, 50.0, 1)


def test_legacy_band_ignores_class(spark):
    got = one(spark, X.band_confidence_legacy(F.col("r")), [(95.0,), (80.0,), (59.0,)], "r double")
    assert got == [1, 2, 5]


def test_percent_and_rounding(spark):
    df = spark.createDataFrame([(1, 4), (1, 32), (0, 0), (201, 20000)], "a long, b long")
    got = df.select(X.percent(F.col("a"), F.col("b")), X.percent_rounded(F.col("a"), F.col("b"))).collect()
    assert got[0][0] == 25.0 and got[0][1] == 25.0
    assert got[1][0] == 3.125 and got[1][1] == 3.13
    assert got[2][0] is None and got[2][1] is None
    assert got[3][1] == 1.01  # 1.005 rounds away from zero


def test_row_hash_is_repeatable(spark):
    df = spark.createDataFrame([("a", 1), ("a", None)], "s string, n long")
    h1 = [r[0] for r in df.select(X.row_hash(["s", "n"], 0)).collect()]
    h2 = [r[0] for r in df.repartition(3).select(X.row_hash(["s", "n"], 0)).collect()]
    assert sorted(h1) == sorted(h2) and len(set(h1)) == 2


from hypothesis import given, settings
from hypothesis import strategies as st


@settings(max_examples=25, deadline=None)
@given(p1=st.floats(0.0, 1.0))
def test_band_properties(spark, p1):
    p0 = 1.0 - p1
    df = spark.createDataFrame([(p0, p1)], "p0 double, p1 double")
    cls = X.predicted_class(F.col("p0"), F.col("p1"))
    rate = X.confidence_pct(F.col("p0"), F.col("p1"))
    r = df.select(cls.alias("c"), rate.alias("r"), X.band_satisfaction(cls, rate).alias("b"),
                  X.band_confidence_legacy(rate).alias("l")).collect()[0]
    assert 50.0 <= r.r <= 100.0 and 1 <= r.b <= 5
    assert r.b == (r.l if r.c == 1 else 6 - r.l)
    assert r.c == (1 if p1 > p0 else 0)
