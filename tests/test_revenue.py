"""The bridge between the revenue of one month and the next, on made-up lines."""

from __future__ import annotations

from datetime import datetime

from attrition.plans.revenue import revenue_steps


def test_every_line_takes_its_own_step(spark):
    early, late = datetime(2023, 2, 1), datetime(2023, 2, 2)
    rows = [
        ("202212", 1, early, 2, 0, 10), ("202301", 1, early, 2, 0, 99), ("202301", 1, late, 2, 0, 14), ("202301", 1, late, 2, 0, 14),   # raised; restated and repeated
        ("202212", 2, early, 2, 1, 20),                                    # churned
        ("202212", 3, early, 2, None, 30), ("202302", 3, early, 2, 0, 5),  # unreported, then returned
        ("202212", 4, early, 2, 0, 7), ("202301", 4, early, 2, 0, None),   # lowered to nothing
        ("202301", 5, early, 2, 0, 40), ("202301", 5, late, 1, 0, 40),     # no longer post-paid
        ("202304", 6, early, 2, 0, 3),                                     # new, after a month without lines
    ]
    kpi = spark.createDataFrame(rows, "mo_key string, acct_srvc_instance_key long, load_ts timestamp, prod_line_key int, churn_ind int, rvn_amt_mo int")
    assert sorted(map(tuple, revenue_steps(kpi).collect())) == [
        ("202212", 0, 67, 0, 0, 0, 0, 0, 67),
        ("202301", 67, 0, 0, 4, 7, 20, 30, 14),
        ("202302", 14, 0, 5, 0, 0, 0, 14, 5),
        ("202304", 0, 3, 0, 0, 0, 0, 0, 3),
    ]
    assert revenue_steps(kpi.limit(0)).count() == 0
