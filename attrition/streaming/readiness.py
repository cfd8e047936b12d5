"""Follow KPI loads as they arrive, to see when a month is complete enough to train or score.

The stream keeps one row per line, month and load day, whichever order loads
arrive in and however often a line is loaded: its state remembers what has
come before, across batches and restarts. The report is worked out from those rows,
so late loads and late snapshots are both counted once they are in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from attrition.config import MONTH
from attrition.functions.columns import percent
from attrition.streaming.incremental import month_end_rows

ARRIVAL = ("mo_key", "acct_srvc_instance_key", "load_date")
ARRIVAL_SCHEMA = "mo_key string, acct_srvc_instance_key long, load_date date"


def arrivals(kpi: DataFrame) -> DataFrame:
    """Each line's load days (UTC) per month, once each; ``kpi`` may be a stream."""
    day = F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("load_ts")))
    return kpi.select("mo_key", "acct_srvc_instance_key", day.alias("load_date")).dropna().dropDuplicates(list(ARRIVAL))


def start_following(kpi: DataFrame, sink: str, checkpoint: str, available_now: bool = True, interval: str = "10 minutes") -> StreamingQuery:
    """Append new arrivals to the Parquet folder ``sink``; a restart goes on after the last finished batch."""
    writer = arrivals(kpi).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(sink)


def load_readiness(arrived: DataFrame, snapshot: DataFrame) -> DataFrame:
    """How complete each month is, day by day.

    A month expects the post-paid lines in the snapshot of its last day; other
    lines do not count. ``new_lines`` came for the first time on ``load_date``,
    ``reloaded_lines`` had come before, ``arrived_lines`` is the running total.
    """
    lines = month_end_rows(snapshot).select(F.col(MONTH).alias("mo_key"), F.col("ACCT_SRVC_INSTANCE_KEY").alias("acct_srvc_instance_key")).dropna().distinct()
    expected = lines.groupBy("mo_key").agg(F.count(F.lit(1)).alias("expected_lines"))
    first = Window.partitionBy("mo_key", "acct_srvc_instance_key")      # no more rows than load days
    counted = arrived.join(lines, ["mo_key", "acct_srvc_instance_key"], "left_semi").withColumn("first_date", F.min("load_date").over(first))
    days = counted.groupBy("mo_key", "load_date").agg(
        F.count_if(F.col("load_date") == F.col("first_date")).alias("new_lines"),
        F.count_if(F.col("load_date") > F.col("first_date")).alias("reloaded_lines"))
    upto = Window.partitionBy("mo_key").orderBy("load_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("arrived_lines", F.sum("new_lines").over(upto)).join(expected, "mo_key").select(
        "mo_key", "load_date", "new_lines", "reloaded_lines", "arrived_lines", "expected_lines", percent(F.col("arrived_lines"), F.col("expected_lines")).alias("arrived_pct"))
