"""Equi-joins between the KPI fact and the account snapshot.

Every join is a plain equality join: null keys never match and repeated keys
multiply rows, which the cohorts keep on purpose. Both sides are large and
grow with the data, so nothing is broadcast by hand; Spark shuffles both on
the line keys (plus the month), and adaptive execution splits a skewed key's
partition if one line ever carries an outsized share of rows.

The snapshot side carries its month (``MO_KEY``, the first six characters of
``DAY_KEY``) so one join serves many months at once: a snapshot row only ever
meets KPI rows of its own month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.config import GEOGRAPHY, LINE_KEYS, MONTH, TRAINING_JOIN_KEYS
from attrition.functions.columns import month_end_key, month_of_day
from attrition.operators.filters import month_end_days, snapshot_on


def month_end_snapshot(snapshot: DataFrame, months: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Snapshot rows of the month ends of ``months`` with upper-case names and their month.

    ``columns`` are raw snapshot column names; the output names are upper case.
    """
    snap = snapshot_on(snapshot, month_end_days(months))
    return snap.select(
        month_of_day(F.col("day_key")).alias(MONTH),
        *[F.col(c.lower()).alias(c.upper()) for c in columns],
    )


def attach_month_end(
    kpi: DataFrame,
    snapshot: DataFrame,
    months: Sequence[str],
    keys: Sequence[str] = TRAINING_JOIN_KEYS,
) -> DataFrame:
    """Left-join KPI rows to the month-end snapshot of their month on ``keys``.

    ``kpi`` must carry upper-case ``MO_KEY`` and ``keys``. A miss keeps the KPI
    row with null geography; several matches give one row each. The day must
    be the month end exactly (this is not an as-of join).
    """
    snap = month_end_snapshot(snapshot, months, [*keys, *GEOGRAPHY])
    return kpi.join(snap, [MONTH, *keys], "left")


def join_active(
    snapshot: DataFrame,
    kpi: DataFrame,
    months: Sequence[str],
    snapshot_columns: Sequence[str],
    keys: Sequence[str] = LINE_KEYS,
) -> DataFrame:
    """Inner-join month-end snapshot rows to the same month's KPI rows on ``keys``.

    Identifier and geography columns come from the snapshot side, so ``kpi``
    should carry only ``MO_KEY``, ``keys`` and its measures.
    ``snapshot`` must already be filtered to the rows wanted (product line,
    optional activity rules); ``snapshot_columns`` are raw names to keep.
    """
    snap = month_end_snapshot(snapshot, months, snapshot_columns)
    return snap.join(kpi, [MONTH, *keys], "inner")


def features_of_churners(
    feature_rows: DataFrame,
    label_rows: DataFrame,
    keys: Sequence[str] = ("service_nbr", "acct_srvc_instance_key"),
) -> DataFrame:
    """Feature-month rows paired with each label-month churner row on ``keys``.

    A plain inner join (not a semi join): a churner with two label-month rows
    yields each feature-month row twice, as the pairing defines.
    """
    return feature_rows.join(label_rows.select(*keys), list(keys), "inner")


def attach_snapshot(
    df: DataFrame,
    snapshot: DataFrame,
    day: str,
    keys: Sequence[str] = ("service_nbr", "acct_srvc_instance_key"),
    columns: Sequence[str] = tuple(c.lower() for c in GEOGRAPHY),
) -> DataFrame:
    """Left-join rows to one snapshot day on ``keys``; a miss gives null ``columns``."""
    snap = snapshot_on(snapshot, [day]).select(*keys, *columns)
    return df.join(snap, list(keys), "left")


def last_known_place(lines: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each distinct line-month of ``lines`` with its latest geography up to the month end (an as-of join).

    ``lines`` has ``mo_key`` and the line keys. Only snapshot rows with a
    province count, however old. Among rows of the latest day the one with the
    smallest (province, region, district, city) holds, nulls last, so all four
    come from one row. Snapshots taken later never change a month.

    A line's snapshots are reduced to one row per month before they are
    shuffled, so however many it has, a task orders no more rows of a line
    than there are months.
    """
    keys = ["service_nbr", "acct_srvc_instance_key"]
    state = F.upper(F.trim("geo_state_cd"))
    parts = {"geo_state_cd": state, **{c: F.col(c) for c in ("bsns_rgn_key", "geo_dstrct_cd", "geo_city_cd")}}
    order = [(-F.col("day_key").cast("int")).alias("_recent")]
    for name, value in parts.items():
        order += [value.isNull().alias(f"_no_{name}"), value.alias(name)]
    seen = snapshot.where((state != "") & F.col("day_key").isNotNull()).dropna(subset=keys)
    monthly = seen.groupBy(*keys, month_of_day(F.col("day_key")).alias("mo_key")).agg(F.min(F.struct(*order, "day_key")).alias("_place"))
    asked = lines.select("mo_key", *keys).distinct().withColumn("_asked", F.lit(True))
    upto = Window.partitionBy(*keys).orderBy("mo_key", "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = asked.unionByName(monthly.withColumn("_asked", F.lit(False)), allowMissingColumns=True)
    known = both.withColumn("_place", F.last("_place", ignorenulls=True).over(upto)).where("_asked")
    month_end = F.to_date(month_end_key(F.col("mo_key")), "yyyyMMdd")
    return known.select(
        "mo_key", *keys, *[F.col(f"_place.{c}").alias(c) for c in (*parts, "day_key")],
        F.date_diff(month_end, F.to_date("_place.day_key", "yyyyMMdd")).alias("days_old"),
    )
