"""Running totals over a whole table, without a task that sees all of it.

Rows are dealt out by ranges of their order; every partition's totals are added
up first, and each row then needs only the rows of its own partition. A group
that holds most of the rows spreads over many partitions like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.sources.work import stage

PART = "_part"


def with_running_totals(rows: DataFrame, group: list[str], order: list[str], value: str, before: str, index: str) -> DataFrame:
    """Add to each row the total of ``value`` over the rows before it in its group, and their number.

    ``order`` must tell rows apart, or leave only ties of equal ``value``; the
    result is then the same on every run. Nulls sort first and count as zero;
    a null group is a group of its own. The total of the whole group comes as
    ``<before>_all`` and its number of rows as ``<index>_all``.
    """
    keys = [*group, *order]
    ranged = stage(rows.repartitionByRange(*keys).withColumn(PART, F.spark_partition_id()), name="ranged")
    amount = F.coalesce(F.col(value), F.lit(0))
    totals = ranged.groupBy(PART, *group).agg(F.sum(amount).alias("_sum"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        F.col(PART).alias("_p"), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.sum("_sum").over(whole).alias(f"{before}_all"), F.sum("_rows").over(whole).alias(f"{index}_all"),
    )
    same = F.col(PART) == F.col("_p")
    for i, g in enumerate(group):
        same &= F.col(g).eqNullSafe(F.col(f"_g{i}"))
    local = Window.partitionBy(PART, *group).orderBy(*order)
    inside = local.rowsBetween(Window.unboundedPreceding, -1)
    joined = ranged.join(totals, same)
    return joined.select(
        *rows.columns,
        (F.col("_sum_before") + F.coalesce(F.sum(amount).over(inside), F.lit(0))).alias(before),
        (F.col("_rows_before") + F.row_number().over(local) - 1).alias(index),
        f"{before}_all", f"{index}_all",
    )
