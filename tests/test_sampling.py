"""Exact, repeatable sampling: quotas, holdout, over- and under-sampling."""

from __future__ import annotations

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from attrition.operators import sampling as S

SCHEMA = "m string, k long, label int, v string"
HASH = ["m", "k", "v"]


def rows(n1, n0, month="202210"):
    return [(month, i, 1, f"p{i}") for i in range(n1)] + [(month, 1000 + i, 0, f"n{i}") for i in range(n0)]


def counts(df):
    return Counter(r.label for r in df.collect())


def test_cap_ratio_edge_cases(spark):
    for (n1, n0), size in {(2, 10): 8, (2, 4): 6, (0, 5): 0}.items():
        df = spark.createDataFrame(rows(n1, n0), SCHEMA)
        out = S.cap_ratio(df, "label", ["m"], HASH, 3.0, 0)
        assert out.count() == size


def test_cap_ratio_per_month_and_null_labels(spark):
    data = rows(2, 10, "202209") + rows(1, 10, "202210") + [("202210", 5000, None, "x")]
    df = spark.createDataFrame(data, SCHEMA)
    got = Counter((r.m, r.label) for r in S.cap_ratio(df, "label", ["m"], HASH).collect())
    assert got == {("202209", 1): 2, ("202209", 0): 6, ("202210", 1): 1, ("202210", 0): 3}


def test_holdout_sizes(spark):
    for n, expected in ((10, 3), (11, 4), (1, 1)):
        df = spark.createDataFrame(rows(0, n), SCHEMA)
        out = S.holdout_split(df, ["m"], HASH, 0.3, 49).collect()
        assert len(out) == n
        assert sum(1 for r in out if r.is_test) == expected


def test_rebalance_example(spark):
    df = spark.createDataFrame(rows(5, 200), SCHEMA)
    over = S.oversample(df, "label", ["m"], HASH, 0.1, 0)
    assert counts(over) == {1: 20, 0: 200}
    assert counts(S.rebalance(df, "label", ["m"], HASH, 0.1, 0.5, 0)) == {1: 20, 0: 40}
    assert counts(S.undersample(df, "label", ["m"], HASH, 0.5, 0)) == {1: 5, 0: 10}


def test_ratio_already_met_is_unchanged(spark):
    df = spark.createDataFrame(rows(10, 30), SCHEMA)
    assert counts(S.oversample(df, "label", ["m"], HASH, 0.1, 0)) == {1: 10, 0: 30}
    none = spark.createDataFrame(rows(0, 30), SCHEMA)
    assert counts(S.rebalance(none, "label", ["m"], HASH, 0.1, 0.5, 0)) == {0: 30}


def test_hot_group_of_copies(spark):
    """A third of the rows are copies of one row; the quota is still exact and rows stay input rows."""
    copies = [("202210", 7, 0, "same")] * 300
    data = rows(100, 600) + copies
    df = spark.createDataFrame(data, SCHEMA)
    out = S.cap_ratio(df, "label", ["m"], HASH, 3.0, 0).collect()
    got = Counter(r.label for r in out)
    assert got == {1: 100, 0: 300}
    hot = sum(1 for r in out if r.v == "same")
    assert hot <= 300
    src = Counter(tuple(r) for r in data)
    for r, c in Counter(tuple(r) for r in out).items():
        assert c <= src[r]


def test_replicate_large_counts(spark):
    df = spark.createDataFrame([("a", 10000), ("b", 3), ("c", 0)], "x string, n long")
    got = Counter(r.x for r in S.replicate(df, "n", chunk=256).collect())
    assert got == {"a": 10000, "b": 3}


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    n1=st.integers(0, 12),
    n0=st.integers(0, 60),
    dup=st.integers(0, 5),
    parts=st.integers(1, 7),
    ratio=st.sampled_from([1.0, 2.5, 3.0]),
)
def test_quota_properties(spark, n1, n0, dup, parts, ratio):
    data = rows(n1, n0) + [("202210", 99999, 0, "dup")] * dup
    df = spark.createDataFrame(data, SCHEMA)
    total0 = n0 + dup
    out1 = S.cap_ratio(df, "label", ["m"], HASH, ratio, 3)
    out2 = S.cap_ratio(df.repartition(parts), "label", ["m"], HASH, ratio, 3)
    r1 = Counter(tuple(r) for r in out1.collect())
    r2 = Counter(tuple(r) for r in out2.collect())
    assert r1 == r2
    assert sum(c for r, c in r1.items() if r[2] == 0) == min(total0, math.floor(n1 * ratio))
    assert sum(c for r, c in r1.items() if r[2] == 1) == n1
    split = S.holdout_split(df.repartition(parts), ["m"], HASH, 0.3, 49).collect()
    n = n1 + total0
    assert len(split) == n
    assert sum(1 for r in split if r.is_test) == math.ceil(0.3 * n - 1e-9)


def test_bucket_boundary_with_few_hex_digits(spark):
    """With one hex digit (16 buckets) most quotas end inside a bucket; counts must still be exact."""
    df = spark.createDataFrame(rows(0, 500), SCHEMA)
    quotas = spark.createDataFrame([("202210", 0, 137)], "m string, label int, quota long")
    out = S.flag_quota(df, ["m", "label"], quotas, HASH, 5, "sel", hex_digits=1)
    assert out.where(F.col("sel")).count() == 137
    assert out.count() == 500


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(n1=st.integers(0, 8), n0=st.integers(0, 150), dup=st.integers(0, 4), parts=st.integers(1, 5))
def test_over_and_under_sampling_properties(spark, n1, n0, dup, parts):
    data = rows(n1, n0) + [("202210", 77777, 1, "dup")] * dup
    df = spark.createDataFrame(data, SCHEMA).repartition(parts)
    m1, m0 = n1 + dup, n0
    t = math.floor(0.1 * m0)
    over = Counter(r.label for r in S.oversample(df, "label", ["m"], HASH, 0.1, 0).collect())
    expected1 = t if 0 < m1 < t else m1
    assert over.get(1, 0) == expected1 and over.get(0, 0) == m0
    under = Counter(r.label for r in S.undersample(df, "label", ["m"], HASH, 0.5, 0).collect())
    assert under.get(1, 0) == m1 and under.get(0, 0) == min(m0, math.floor(m1 / 0.5))
    both = Counter(r.label for r in S.rebalance(df, "label", ["m"], HASH, 0.1, 0.5, 0).collect())
    if m1 == 0:
        assert both.get(0, 0) == m0
    else:
        assert both.get(1, 0) == expected1 and both.get(0, 0) == min(m0, math.floor(expected1 / 0.5))


def test_many_groups_take_the_shuffle_join(spark):
    """Past the broadcast bound the per-group tables are joined with a shuffle; counts stay exact."""
    data = [(f"g{g}", g * 100 + i, 0, f"v{i}") for g in range(30) for i in range(10)]
    df = spark.createDataFrame(data, SCHEMA)
    quotas = spark.createDataFrame([(f"g{g}", 0, g % 7) for g in range(30)], "m string, label int, quota long")
    out = S.flag_quota(df, ["m", "label"], quotas, HASH, 1, "sel", max_groups=5)
    got = Counter(r.m for r in out.where(F.col("sel")).collect())
    assert {g: got.get(f"g{g}", 0) for g in range(30)} == {g: g % 7 for g in range(30)}


def test_staged_quota_keeps_the_same_rows_and_stages_few(spark):
    rows = [("a", i % 997, i % 3, int(i % 50 == 0)) for i in range(6000)] + [("b", 1, 1, 0)] * 500 + [("b", 2, 1, 1)] * 7
    df = spark.createDataFrame(rows, "m string, k int, v int, label int")
    staged = []

    def keep(part):
        staged.append(part.count())
        return part

    plain = Counter(S.cap_ratio(df, "label", ["m"], ["m", "k"], 3.0, 0).collect())
    assert Counter(S.cap_ratio(df, "label", ["m"], ["m", "k"], 3.0, 0, keep).collect()) == plain
    assert sum(plain.values()) == 4 * 120 + 4 * 7
    assert staged[0] < 1100  # the result, and copies and ties at both cut-offs
