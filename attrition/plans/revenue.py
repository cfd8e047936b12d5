"""Where post-paid revenue comes from and where it goes, month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.operators.aggregates import latest_version
from attrition.operators.filters import for_product_line
from attrition.plans.foresight import next_month
from attrition.sources.tables import load_tables

LINE = "acct_srvc_instance_key"
STEPS = ("opening", "new", "returned", "raised", "lowered", "churned", "unreported", "closing")


def revenue_steps(kpi: DataFrame) -> DataFrame:
    """Per month, how its revenue follows from that of the month before: ``mo_key`` and ``STEPS``.

    A line counts with its latest load of a month, if that is post-paid; a null
    amount is 0. ``new`` lines never counted before, ``returned`` ones did, but not
    in the month before. Lines that no longer count have ``churned`` if their last
    load says so and are ``unreported`` otherwise. In every month opening + new +
    returned + raised - lowered - churned - unreported = closing.
    """
    loads = kpi.select("mo_key", LINE, "load_ts", "prod_line_key", "churn_ind", F.coalesce(F.col("rvn_amt_mo").cast("long"), F.lit(0)).alias("revenue"))
    counted = for_product_line(latest_version(loads, ["mo_key", LINE], "load_ts"))

    # One row per line and month, so even the longest history is a few rows.
    history = Window.partitionBy(LINE).orderBy("mo_key")
    lines = counted.select(
        "mo_key", "revenue", next_month(F.col("mo_key")).alias("following"), F.coalesce(F.col("churn_ind") == 1, F.lit(False)).alias("churns"),
        F.lag("mo_key").over(history).alias("last_month"), F.lag("revenue").over(history).alias("last_revenue"), F.lead("mo_key").over(history).alias("later_month"))
    stayed = F.coalesce(next_month(F.col("last_month")) == F.col("mo_key"), F.lit(False))
    stays = F.coalesce(F.col("later_month") == F.col("following"), F.lit(False))
    revenue, change = F.col("revenue"), F.col("revenue") - F.col("last_revenue")

    def step(month: str, **amounts: Column) -> Column:
        return F.struct(F.col(month).alias("mo_key"), *[F.coalesce(amounts.get(s, F.lit(None)).cast("long"), F.lit(0)).alias(s) for s in STEPS],
                        F.lit("closing" in amounts).alias("counts"))

    here = step("mo_key", closing=revenue, new=F.when(F.col("last_month").isNull(), revenue), returned=F.when(F.col("last_month").isNotNull() & ~stayed, revenue),
                raised=F.when(stayed & (change > 0), change), lowered=F.when(stayed & (change < 0), -change))
    after = step("following", opening=revenue, churned=F.when(~stays & F.col("churns"), revenue), unreported=F.when(~stays & ~F.col("churns"), revenue))
    steps = lines.select(F.inline(F.array(here, after))).groupBy("mo_key").agg(*[F.sum(s).alias(s) for s in STEPS], F.bool_or("counts").alias("counts"))
    return steps.where("counts").drop("counts")


def revenue_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Each month's change in post-paid revenue: new, returned, staying and lost lines."""
    return revenue_steps(load_tables(spark, source).kpi)
