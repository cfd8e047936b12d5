"""Cohort extracts, score tables, models and run markers on shared storage.

Month-partitioned outputs are written with dynamic partition overwrite: a
rerun replaces the months it writes and leaves every other month untouched.
Completion of a month is recorded by a small marker table written last, so a
backfill that stops half-way knows which months to redo.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from attrition.config import MONTH

# Options that keep text exactly as stored when written as CSV and read back:
# blanks are not trimmed and empty strings stay distinguishable from nulls.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "mode": "FAILFAST",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _bounded_files(df: DataFrame, by: str, files: int | None) -> DataFrame:
    """At most ``files`` output files per value of ``by``; sized files when ``files`` is None.

    With a bound, rows are hashed on ``by`` and a salt in [0, files), so each
    (month, salt) pair is written by a single task while a large month is
    still spread over ``files`` writers. Without one, the ``rebalance`` hint
    lets adaptive execution cut each month into partitions of the advisory
    size (splitting a hot month, merging small ones), so a month is neither
    one huge file nor thousands of tiny ones.
    """
    if not files:
        return df.hint("rebalance", by)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files))
    return df.repartition(F.col(by), salt)


def write_month_partitions(
    df: DataFrame,
    root: str,
    fmt: str = "csv",
    by: str = MONTH,
    files: int | None = None,
    tiny: bool = False,
) -> None:
    """Write ``df`` under ``root/<by>=<value>/``, replacing only the months present in ``df``.

    ``by`` is taken out of the files and kept in the folder name. For CSV the
    header and exact-text options are applied. ``tiny`` marks a table of a
    few rows per month (metrics, importances): it is written by one task
    without a shuffle.
    """
    laid_out = df.coalesce(1) if tiny else _bounded_files(df, by, files)
    writer = (
        laid_out
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(by)
    )
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(root)
    elif fmt == "parquet":
        writer.parquet(root)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def clear_months(df: DataFrame, root: str, months: Sequence[str], fmt: str = "csv") -> None:
    """Replace the partitions of ``months`` with empty ones that have the columns of ``df``."""
    empty = df.sparkSession.createDataFrame([], df.drop(MONTH).schema)
    for m in months:
        writer = empty.write.mode("overwrite").options(**(CSV_WRITE_OPTIONS if fmt == "csv" else {}))
        writer.format(fmt).save(f"{root}/{MONTH}={m}")


def write_cohort(
    df: DataFrame,
    root: str,
    files: int | None = None,
    skip_empty: bool = False,
    months: Sequence[str] | None = None,
) -> dict[str, int]:
    """Write a cohort as header CSV, one folder per month, and return the row count per month.

    ``files`` bounds the number of files per month (for example 10 for a
    training extract, 1 for a scoring extract). A month in ``months`` with no
    rows is rewritten as an empty folder, so no stale rows of an earlier run
    survive, unless ``skip_empty`` leaves it alone. Counts are one small
    aggregation over the persisted cohort, which is then written once.
    """
    cached = df.persist()
    try:
        counts = {r[MONTH]: r["n"] for r in cached.groupBy(MONTH).agg(F.count(F.lit(1)).alias("n")).collect()}
        write_month_partitions(cached, root, "csv", MONTH, files)
        if not skip_empty:
            clear_months(cached, root, [m for m in months or () if counts.get(m, 0) == 0])
    finally:
        cached.unpersist()
    return counts


def read_cohort(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read every ``.csv`` file under ``path`` (month folders included) as one table.

    With a schema, text stays text (leading zeros survive) and numbers are
    parsed strictly; a month folder name fills ``MO_KEY``. Raises
    ``FileNotFoundError`` when the folder holds no CSV file.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "false")
    if schema is not None:
        # Check every file's header against the declared names instead of
        # mapping columns by position, so a file with other headers fails.
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    try:
        df = reader.csv(path)
        if not df.inputFiles():
            raise FileNotFoundError(f"no CSV files under {path}")
    except AnalysisException as e:
        raise FileNotFoundError(f"no CSV files under {path}") from e
    return df


def read_month_partitions(spark: SparkSession, root: str, schema: T.StructType, fmt: str = "csv") -> DataFrame:
    """Read a month-partitioned folder back with an explicit schema (``MO_KEY`` stays text)."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS).option("pathGlobFilter", "*.csv")
        return reader.csv(root)
    return reader.parquet(root)


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """Append frames by column name, filling columns a frame lacks with nulls; duplicates stay."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to stack")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


_STATE = f"state string, built_from string, {MONTH} string"

# Pipelines loaded by this process, by path, with the time they were saved: a
# model that any process saves anew is loaded anew.
_MODELS: dict[str, tuple[int, PipelineModel]] = {}


def _saved_at(spark: SparkSession, path: str) -> int:
    """When the model at ``path`` was saved; raises ``FileNotFoundError`` if there is none."""
    metadata = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/metadata")
    files = metadata.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(metadata):
        raise FileNotFoundError(f"no model saved at {path}")
    return files.getFileStatus(metadata).getModificationTime()


def save_model(model: PipelineModel, root: str, month: str) -> str:
    """Save a fitted pipeline under ``root/<month>``, replacing an earlier one."""
    path = f"{root}/{month}"
    model.write().overwrite().save(path)
    return path


def load_model(spark: SparkSession, root: str, month: str) -> PipelineModel:
    """Load the pipeline saved for ``month``; raises ``FileNotFoundError`` if there is none."""
    path = f"{root}/{month}"
    saved = _saved_at(spark, path)
    if path not in _MODELS or _MODELS[path][0] != saved:
        _MODELS[path] = saved, PipelineModel.load(path)
    return _MODELS[path][1]


def set_state(
    spark: SparkSession, root: str, months: str | Sequence[str], state: str, built_from: Mapping[str, str] | None = None
) -> None:
    """Record the state of one or more months (``running`` before outputs are written, ``done`` after).

    One row per month in ``root/_state/MO_KEY=<month>``, replaced on every
    call (one small write for all the months given), so a month that stopped
    half-way reads as ``running`` and is redone. ``built_from`` describes each
    month's inputs, so that a later run can tell whether they have changed.
    """
    months = [months] if isinstance(months, str) else list(months)
    rows = [(state, (built_from or {}).get(m), m) for m in months]
    spark.createDataFrame(rows, _STATE).coalesce(1).write.mode(
        "overwrite"
    ).option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(f"{root}/_state")


def save_levels(spark: SparkSession, root: str, month: str, levels: Mapping[str, Sequence]) -> None:
    """Keep the category levels learned on ``month`` beside the models under ``root``."""
    rows = [(c, None if v is None else str(v), i, month) for c, vs in levels.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, f"column_name string, level string, position int, {MONTH} string")
    df.coalesce(1).write.mode("overwrite").parquet(f"{root}/levels/{month}")


def load_levels(spark: SparkSession, root: str, month: str, types: Mapping[str, T.DataType]) -> dict[str, list]:
    """The levels saved for ``month``, in their order; ``types`` names the columns wanted and their types."""
    saved = spark.read.parquet(f"{root}/levels/{month}").orderBy("position")
    return {c: [r[0] for r in saved.where(F.col("column_name") == c).select(F.col("level").cast(t)).collect()]
            for c, t in types.items()}


def done_months(spark: SparkSession, root: str, built_from: Mapping[str, str] | None = None) -> set[str]:
    """Months whose outputs under ``root`` are complete; with ``built_from``, only those built from just these inputs."""
    try:
        df = spark.read.schema(_STATE).parquet(f"{root}/_state")
        rows = df.where(F.col("state") == "done").select(MONTH, "built_from").distinct().collect()
    except AnalysisException:
        return set()
    return {r[0] for r in rows if built_from is None or built_from.get(r[0]) == r[1]}


def read_parquet_months(spark: SparkSession, root: str) -> DataFrame:
    """Read a month-partitioned Parquet folder; the month key comes back as text."""
    df = spark.read.parquet(root)
    return df.withColumn(MONTH, F.col(MONTH).cast("string"))
