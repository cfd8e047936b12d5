"""Scans of the three warehouse tables (KPI fact, account snapshot, column roles).

Each table is read with an explicit schema, so a month key stays text (no
partition-type inference turning ``202210`` into an int) and a column that
changed type fails at the scan instead of deep inside a job. Scans are lazy;
Catalyst prunes unused columns and pushes month/day filters into the reader.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.config import FAMILIES

_DOUBLE_FAMILIES = {
    "VN_CSSR", "VN_CDR", "VN_CST", "W_RES_DL", "W_RES_SR", "W_BRO_SR", "W_DPL_DL",
    "W_DL_THP", "V_STR_SR", "V_STR_DL", "V_STA_RT", "V_DL_THP",
}


def kpi_schema() -> T.StructType:
    """Schema of the monthly KPI fact (one row per line and month, as loaded)."""
    fields = [
        T.StructField("mo_key", T.StringType()),
        T.StructField("service_nbr", T.StringType()),
        T.StructField("acct_srvc_instance_key", T.LongType()),
        T.StructField("acct_key", T.LongType()),
        T.StructField("cust_key", T.LongType()),
        T.StructField("prod_line_key", T.IntegerType()),
        T.StructField("lfcycl_stat_cd", T.StringType()),
        T.StructField("ntwk_qos_grp_cd", T.StringType()),
        T.StructField("cust_name", T.StringType()),
        T.StructField("inactivity_days_cnt", T.IntegerType()),
    ]
    for family, _ in FAMILIES:
        typ = T.DoubleType() if family in _DOUBLE_FAMILIES else T.LongType()
        for suffix in ("_mo", "_2mo", "_3mo"):
            fields.append(T.StructField(family.lower() + suffix, typ))
    fields += [
        T.StructField("satisfaction_level", T.IntegerType()),
        T.StructField("churn_ind", T.IntegerType()),
        T.StructField("load_ts", T.TimestampType()),
    ]
    return T.StructType(fields)


def snapshot_schema() -> T.StructType:
    """Schema of the daily account snapshot (two days per month)."""
    return T.StructType([
        T.StructField("day_key", T.StringType()),
        T.StructField("service_nbr", T.StringType()),
        T.StructField("acct_srvc_instance_key", T.LongType()),
        T.StructField("acct_key", T.LongType()),
        T.StructField("cust_key", T.LongType()),
        T.StructField("prod_line_key", T.IntegerType()),
        T.StructField("bsns_rgn_key", T.IntegerType()),
        T.StructField("geo_state_cd", T.StringType()),
        T.StructField("geo_dstrct_cd", T.StringType()),
        T.StructField("geo_city_cd", T.StringType()),
        T.StructField("ntwk_qos_grp_cd", T.StringType()),
        T.StructField("stat_cd", T.StringType()),
    ])


def roles_schema() -> T.StructType:
    """Schema of the column-role table; flags are raw text until cleaned."""
    return T.StructType([
        T.StructField("role_set", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("is_target", T.StringType()),
        T.StructField("is_relevant", T.StringType()),
        T.StructField("is_categorical", T.StringType()),
    ])


def terminations_schema() -> T.StructType:
    """Schema of the recorded endings of lines (several rows per line; the one entered last holds)."""
    return T.StructType([
        T.StructField("acct_srvc_instance_key", T.LongType()),
        T.StructField("service_nbr", T.StringType()),
        T.StructField("left_ts", T.TimestampType()),
        T.StructField("withdrawn_ind", T.IntegerType()),
        T.StructField("recorded_ts", T.TimestampType()),
    ])


SCHEMAS = {
    "kpi_monthly": kpi_schema,
    "account_service": snapshot_schema,
    "column_roles": roles_schema,
    "line_terminations": terminations_schema,
}


def read_table(spark: SparkSession, name_or_path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan a table by catalog name or Parquet path.

    A path (anything containing a slash) is read as Parquet with ``schema``;
    anything else is looked up in the catalog.
    """
    if "/" in name_or_path or name_or_path.endswith(".parquet"):
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(name_or_path)
    return spark.table(name_or_path)


@dataclass(frozen=True)
class Tables:
    """The warehouse tables a run works on.

    ``as_stored`` says that ``kpi`` and ``snapshot`` are scans of stored tables without
    any change, so their files alone tell whether rows can have changed.
    """

    kpi: DataFrame
    snapshot: DataFrame
    roles: DataFrame
    as_stored: bool = False


def file_state(*scans: DataFrame) -> str:
    """Short text that changes when a file behind ``scans`` is added, removed or rewritten. No column is read."""
    states = []
    for scan in scans:
        files = scan.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        states += files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return hashlib.sha1(repr([str(x) for x in states]).encode()).hexdigest()


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Read ``kpi_monthly``, ``account_service`` and ``column_roles`` from a folder of Parquet tables."""
    def path(name: str) -> str:
        return os.path.join(folder, f"{name}.parquet")

    return Tables(
        kpi=read_table(spark, path("kpi_monthly"), kpi_schema()),
        snapshot=read_table(spark, path("account_service"), snapshot_schema()),
        roles=read_table(spark, path("column_roles"), roles_schema()),
        as_stored=True,
    )


def read_roles_csv(spark: SparkSession, path: str, role_set: str = "standard") -> DataFrame:
    """Read a hand-kept role file (header CSV: name and three flags) as one role set of the role table.

    Flags stay text, so CRLF line endings and trailing blanks survive until
    :func:`attrition.operators.roles.clean_flag` trims them; names keep their
    case and blanks until the role report normalises them.
    """
    raw = (
        spark.read.option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .schema("column_name string, is_target string, is_relevant string, is_categorical string")
        .csv(path)
    )
    return raw.select(F.lit(role_set).alias("role_set"), "column_name", "is_target", "is_relevant", "is_categorical")
