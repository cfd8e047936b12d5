"""Row filters on the KPI fact and the account snapshot.

All filters compare against literals of the column's own type, so Catalyst
pushes them into the Parquet scan (row-group statistics) and prunes month or
day partitions of a partitioned table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.config import ActiveService, Eligibility
from attrition.functions.columns import month_end_day, validate_months

# The KPI columns the row-level filter reports return, in order.
KPI_ROW_COLUMNS = (
    "mo_key", "service_nbr", "acct_srvc_instance_key", "acct_key", "cust_key", "prod_line_key",
    "lfcycl_stat_cd", "ntwk_qos_grp_cd", "cust_name", "churn_ind", "load_ts",
)


def for_months(kpi: DataFrame, months: Iterable[str], column: str = "mo_key") -> DataFrame:
    """KPI rows of the given ``yyyyMM`` months (text only; numbers are rejected)."""
    return kpi.where(F.col(column).isin(validate_months(months)))


def month_end_days(months: Iterable[str]) -> list[str]:
    """Last calendar day (``yyyyMMdd``) of each month."""
    return [month_end_day(m) for m in validate_months(months)]


def snapshot_on(snapshot: DataFrame, days: Iterable[str], column: str = "day_key") -> DataFrame:
    """Snapshot rows of the given days, compared exactly as text."""
    days = list(days)
    if not days:
        raise ValueError("at least one day is needed")
    return snapshot.where(F.col(column).isin(days))


def for_product_line(df: DataFrame, key: int = 2, column: str = "prod_line_key") -> DataFrame:
    """Rows of one product line; a null product line never matches."""
    return df.where(F.col(column) == F.lit(key))


def with_label(df: DataFrame, value: int, column: str = "churn_ind") -> DataFrame:
    """Churners (1) or non-churners (0). A null label matches neither."""
    return df.where(F.col(column) == F.lit(value))


def not_in_codes(column: str, codes: Sequence[str]) -> Column:
    """Present and not one of ``codes`` (exact text comparison)."""
    return F.col(column).isNotNull() & ~F.col(column).isin(list(codes))


def exclude_codes(df: DataFrame, column: str, codes: Sequence[str]) -> DataFrame:
    """Drop rows whose code is in ``codes``; null codes are dropped too."""
    return df.where(not_in_codes(column, codes))


def present(columns: Sequence[str]) -> Column:
    """All columns non-null (an empty string counts as present)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def require_present(df: DataFrame, columns: Sequence[str] = ("prod_line_key", "cust_name")) -> DataFrame:
    """Rows with every listed column non-null."""
    return df.where(present(columns))


def eligibility_condition(rules: Eligibility = Eligibility()) -> Column:
    """The training-eligibility rules as one predicate over raw KPI columns."""
    cond = (
        (F.col("prod_line_key") == F.lit(rules.product_line))
        & not_in_codes("lfcycl_stat_cd", rules.excluded_lifecycle)
        & not_in_codes("ntwk_qos_grp_cd", rules.excluded_network_groups)
        & F.col("cust_name").isNotNull()
    )
    if rules.labels is not None:
        cond = cond & F.col("churn_ind").isin(list(rules.labels))
    return cond


def eligible(kpi: DataFrame, rules: Eligibility = Eligibility()) -> DataFrame:
    """KPI rows passing every training-eligibility rule; nothing is deduplicated."""
    return kpi.where(eligibility_condition(rules))


def active_condition(rules: ActiveService = ActiveService()) -> Column:
    """Snapshot rows of lines in active service."""
    return not_in_codes("ntwk_qos_grp_cd", rules.excluded_network_groups) & not_in_codes(
        "stat_cd", rules.excluded_statuses
    )


def exclude_inactive(snapshot: DataFrame, rules: ActiveService = ActiveService()) -> DataFrame:
    """Drop snapshot rows in an excluded network group or a suspended/closed status."""
    return snapshot.where(active_condition(rules))


def kpi_rows(df: DataFrame) -> DataFrame:
    """Project raw KPI rows to the identifier/label columns the row reports use."""
    return df.select(*KPI_ROW_COLUMNS)


def project_scores(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Keep the listed columns in frame order; listed columns that are absent are ignored."""
    wanted = {c.upper() for c in keep}
    return df.select([c for c in df.columns if c.upper() in wanted])
