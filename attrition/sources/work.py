"""Where jobs keep their outputs and intermediate tables.

Everything a job writes (extracts, models, metrics, scores, staged tables)
goes under one work root on shared storage: the session's
``spark.checkpoint.dir``, which on a cluster names a folder every executor can
reach. Only a session that runs on one machine (a ``local`` master) may leave it
unset; it then gets a local temporary folder. On a cluster that is an error,
because executors would write to different disks.
"""

from __future__ import annotations

import atexit
import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_staged: dict[str, SparkSession] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set here only if unset, and only on one machine)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    root = tempfile.mkdtemp(prefix="attrition-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def source_tag(source: str) -> str:
    """Short name of a source of tables: URIs count as given, local paths by their absolute form."""
    is_uri = re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", source)
    whole = source.rstrip("/") if is_uri else os.path.abspath(source)
    return hashlib.sha1(whole.encode()).hexdigest()[:12]


def work_root(spark: SparkSession, source: str) -> str:
    """Work folder for one source of tables: ``<checkpoint root>/attrition/<version>/<tag>``.

    The tag is derived from the source folder, so models and extracts of
    different data sets never mix; the library version keeps a newer release
    from resuming on outputs an older one wrote.
    """
    from attrition import __version__

    return f"{checkpoint_root(spark)}/attrition/{__version__}/{source_tag(source)}"


def stage(df: DataFrame, spark: SparkSession | None = None, name: str = "stage", key: str | None = None, buckets: int = 0) -> DataFrame:
    """Write ``df`` as Parquet under the work root and read it back.

    With ``key``, rows are written in ``buckets`` buckets of it, so later joins and
    groups on that column leave this table where it is.

    Used where a plan reads the same intermediate result several times (the
    quota sampler, model fitting): the result is computed once, survives the
    loss of an executor, and later stages scan compact Parquet instead of
    re-running joins. The table lives until :func:`drop_staged` or the end of
    the process.
    """
    spark = spark or df.sparkSession
    path = f"{checkpoint_root(spark)}/attrition-stage/{name}-{uuid.uuid4().hex}"
    _staged[path] = spark
    if key is None:
        df.write.mode("error").parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    table = _table_name(path)
    df.write.bucketBy(buckets, key).option("path", path).saveAsTable(table)
    return spark.table(table)


def _table_name(path: str) -> str:
    return "staged_" + re.sub(r"\W", "_", path.rsplit("/", 1)[-1])


def _drop_table(spark: SparkSession, table: str) -> None:
    """Forget a bucketed table; its files are deleted with the others."""
    if spark.catalog.tableExists(table):
        spark.sql(f"DROP TABLE {table}")


def staged_paths() -> set[str]:
    """Folders of the tables that this process has staged and not yet deleted."""
    return set(_staged)


def drop_staged(keep: set[str] = frozenset(), name: str | None = None) -> int:
    """Delete the tables this process staged, except ``keep``; return how many. With ``name``, only those staged under it.

    Call it when the results of the jobs run so far have been read or written:
    a DataFrame that still reads a staged table fails afterwards.
    """
    dropped = 0
    for path in [p for p in list(_staged) if p not in keep and (name is None or p.rsplit("/", 1)[-1].rpartition("-")[0] == name)]:
        spark = _staged.pop(path)
        sc = spark.sparkContext
        if sc._jsc is None:
            continue
        _drop_table(spark, _table_name(path))
        target = sc._jvm.org.apache.hadoop.fs.Path(path)
        dropped += bool(target.getFileSystem(sc._jsc.hadoopConfiguration()).delete(target, True))
    return dropped


atexit.register(drop_staged)
