"""As-of geography, departures and the next-month backtest. All rows are made up for the tests."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from attrition.operators.aggregates import ranking_quality
from attrition.operators.joins import last_known_place
from attrition.sources.tables import load_tables, snapshot_schema


def test_later_snapshots_never_change_a_month(spark, sf001):
    tables = load_tables(spark, sf001)
    june = tables.kpi.where("mo_key <= '202206'")
    known = last_known_place(june, tables.snapshot.where("day_key <= '20220630'"))
    assert sorted(map(str, known.collect())) == sorted(map(str, last_known_place(june, tables.snapshot).collect()))


def test_all_four_values_come_from_one_row(spark):
    row = {f.name: None for f in snapshot_schema()} | {"service_nbr": "1", "acct_srvc_instance_key": 1}
    rows = [
        row | {"day_key": "20220115", "geo_state_cd": "AAA", "bsns_rgn_key": 1, "geo_city_cd": "c"},
        row | {"day_key": "20220131", "geo_state_cd": " bbb", "geo_dstrct_cd": "b1"},
        row | {"day_key": "20220131", "geo_state_cd": "BBB", "bsns_rgn_key": 4},
        row | {"day_key": "20220228", "geo_state_cd": " ", "bsns_rgn_key": 9},
        row | {"day_key": "20220228", "geo_state_cd": "ZZZ", "service_nbr": None},
    ]
    lines = spark.createDataFrame([("202112", "1", 1), ("202202", "1", 1), ("202202", "1", 1), ("202202", None, 1)], "mo_key string, service_nbr string, acct_srvc_instance_key long")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in last_known_place(lines, spark.createDataFrame(rows, snapshot_schema())).collect()}
    assert found == {
        ("202112", "1", 1): (None,) * 6, ("202202", None, 1): (None,) * 6,
        ("202202", "1", 1): ("BBB", 4, None, None, "20220131", 28),
    }


@pytest.mark.parametrize("parts", [1, 7, 4096])
def test_ranking_quality_equals_counting_pairs(spark, parts):
    rng = np.random.default_rng(4)
    rows = [(int(g), int(rng.integers(0, 2)) if g else 1, float(rng.integers(0, 21)) / 20) for g in rng.integers(0, 4, 400)]
    found = dict(map(tuple, ranking_quality(spark.createDataFrame(rows, "g int, y int, p double"), ["g"], "y", "p", parts).collect()))
    for g in range(4):
        ones, zeros = ([p for k, y, p in rows if k == g and y == label] for label in (1, 0))
        won = sum((a > b) + (a == b) / 2 for a in ones for b in zeros)
        assert found[g] == (pytest.approx(won / len(ones) / len(zeros)) if zeros else None)


def _complete(kpi):
    """Whether a row is of a post-paid line and has all features of the standard roles."""
    from attrition.plans.cohorts import measure_projection
    from attrition.plans.sql_statements import STANDARD_FEATURES

    names = {c: e for c, e in zip(kpi.select(*measure_projection()).columns, measure_projection(), strict=True)}
    complete = F.col("prod_line_key") == 2
    for name in STANDARD_FEATURES:
        complete &= names[name].isNotNull()
    return complete
