"""Score KPI rows as they land, with a fixed model and a static month-end snapshot.

The KPI fact arrives as files in a landing folder. Each micro-batch's
non-churned rows are joined (stream-static inner join) to the month-end
post-paid snapshot of their own month and scored with the saved pipeline;
scores are appended to a month-partitioned Parquet folder. The file sink and
the checkpoint together make the output exactly-once: a restarted query
resumes after the last committed batch, so rows are neither lost nor repeated.

Late or restated KPI rows simply arrive in a later batch and add their own
scored rows; nothing already written is withdrawn. No state is kept between
batches, so there is no watermark to tune.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from attrition.config import GEOGRAPHY, IDENTIFIERS, LINE_KEYS, MONTH
from attrition.functions.columns import month_end_key, month_of_day, validate_months
from attrition.operators.filters import for_product_line
from attrition.operators.joins import month_end_snapshot
from attrition.operators.scoring import score
from attrition.plans.cohorts import kpi_measures, to_cohort
from attrition.sources.tables import kpi_schema


def kpi_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of raw KPI rows from Parquet files dropped into ``landing`` (oldest files first).

    A batch takes all files that have arrived. Every batch has a cost of its own
    (state, static tables, a commit), which would otherwise grow with the number
    of files that a load happens to be written as; ``files_per_batch`` sets a bound.
    """
    reader = spark.readStream.schema(kpi_schema()).option("latestFirst", "false")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def month_end_rows(snapshot: DataFrame, product_line: int = 2, months: Sequence[str] | None = None) -> DataFrame:
    """Snapshot rows taken on the last day of their own month, with that month as ``MO_KEY``.

    The static side of a stream-static join is re-read for every micro-batch;
    naming the ``months`` the stream serves turns the month-end test into a
    literal list of days that the scan prunes on.
    """
    cols = [F.col(c.lower()).alias(c) for c in (*IDENTIFIERS, *GEOGRAPHY)]
    snap = for_product_line(snapshot, product_line)
    if months is not None:
        return month_end_snapshot(snap, months, [*IDENTIFIERS, *GEOGRAPHY])
    month = month_of_day(F.col("day_key"))
    return snap.where(F.col("day_key") == month_end_key(month)).select(month.alias(MONTH), *cols)


def scored_stream(
    kpi: DataFrame,
    snapshot: DataFrame,
    model: PipelineModel,
    product_line: int = 2,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Score table rows for a stream of raw KPI rows (non-churned rows joined to their month end)."""
    rows = kpi_measures(kpi.where(F.col("churn_ind") == 0), LINE_KEYS).drop("_LOAD_US")
    if months is not None:
        rows = rows.where(F.col(MONTH).isin(validate_months(months)))
    joined = month_end_rows(snapshot, product_line, months).join(rows, [MONTH, *LINE_KEYS], "inner")
    return score(model, to_cohort(joined))


def start_scoring(
    kpi: DataFrame,
    snapshot: DataFrame,
    model: PipelineModel,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    months: Sequence[str] | None = None,
) -> StreamingQuery:
    """Start the scoring stream into ``sink`` (Parquet, partitioned by month) with ``checkpoint``.

    ``available_now`` processes everything that has landed and stops, the
    form a scheduled run uses; otherwise it polls every ``interval``.
    """
    writer = (
        scored_stream(kpi, snapshot, model, months=months)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .partitionBy(MONTH)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(sink)
