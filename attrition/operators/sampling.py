"""Exact, repeatable sampling at scale: quotas, holdout splits, over/under-sampling.

A seeded selection of exactly ``q`` rows out of a group is defined as "the
``q`` rows with the smallest seeded row hash" (ties broken by the row's
values). That rule is independent of partitioning and file order, and plain
SQL states it as ``row_number() OVER (PARTITION BY group ORDER BY hash, ...) <= q``.

Running that window over a whole class would push every row of the class
through one task, as would ``limit``. Instead the rows are bucketed by the
first hex digits of their hash:

1. count rows per (group, bucket) -- a partial aggregation, so each task
   sends at most one small row per bucket;
2. take running totals over the small count table to find, per group, the
   bucket where the quota runs out and how many rows it still needs;
3. keep whole buckets below that boundary with a map-side comparison against
   a broadcast table of one row per group;
4. rank only the boundary bucket. Identical copies are collapsed into one row
   with a count first, so a hot group of repeated rows cannot pile into one
   task, and the needed number of copies is generated back afterwards.

With 16 bits of bucket the boundary bucket holds about 1/65536 of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.functions.columns import row_hash
from attrition.sources.work import stage

_H = "_q_hash"
_B = "_q_bucket"
Quotas = DataFrame | Callable[[DataFrame], DataFrame]

# Most groups a quota may be taken over: the per-group table is broadcast.
MAX_GROUPS = 10_000

# Copies of one row generated by a single task before the work is split.
REPLICATE_CHUNK = 4096


def replicate(df: DataFrame, count_col: str, chunk: int = REPLICATE_CHUNK) -> DataFrame:
    """Emit each row ``count_col`` times (0 or less drops it); the count column is removed.

    Each row is first split into chunk rows of at most ``chunk`` copies, the
    chunk rows are spread over tasks, and only then exploded into copies, so a
    hot row with millions of copies never generates them all in one task.
    Meant for the small inputs the samplers feed it (boundary rows, minority
    rows); the one shuffle it adds moves chunk rows, not copies.
    """
    n = F.col(count_col).cast("long")
    chunks = (
        df.where(n >= 1)
        .withColumn("_rep_k", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long"))))
        .repartition("_rep_k", *[c for c in df.columns if c != count_col][:4])
    )
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_rep_k") * chunk)
    return chunks.withColumn("_rep_i", F.explode(F.sequence(F.lit(1).cast("long"), size))).drop(
        "_rep_i", "_rep_k", count_col
    )


def _checked_local(groups: DataFrame, max_groups: int) -> tuple[DataFrame, bool]:
    """A per-group table and whether it may be broadcast.

    This is the size check behind every broadcast in this module: the table
    is collected under ``limit(max_groups + 1)``; within the bound it comes
    back as a local table to broadcast, beyond it the table is returned as
    is and joined with a shuffle instead.
    """
    rows = groups.limit(max_groups + 1).collect()
    if len(rows) > max_groups:
        return groups, False
    return groups.sparkSession.createDataFrame(rows, groups.schema), True


def _join_groups(
    df: DataFrame, groups: DataFrame, by: Sequence[str], extra: Sequence[str], broadcast: bool = True
) -> DataFrame:
    """Left-join a small per-group table (broadcast) on ``by``, null keys matching null keys.

    The group table's key columns are renamed first, so a table derived from
    ``df`` itself joins back without ambiguity. ``broadcast`` comes from
    :func:`_checked_local`; a table over the bound is joined with a shuffle.
    """
    renamed = groups.select(*[F.col(c).alias(f"_grp_{i}") for i, c in enumerate(by)], *extra)
    cond = F.lit(True)
    for i, c in enumerate(by):
        cond = cond & F.col(c).eqNullSafe(F.col(f"_grp_{i}"))
    right = F.broadcast(renamed) if broadcast else renamed
    return df.join(right, cond, "left").drop(*[f"_grp_{i}" for i in range(len(by))])


def flag_quota(
    df: DataFrame,
    by: Sequence[str],
    quotas: Quotas,
    hash_cols: Sequence[str],
    seed: int,
    flag: str = "_selected",
    hex_digits: int = 4,
    max_groups: int = MAX_GROUPS,
) -> DataFrame:
    """Add boolean ``flag``: true on exactly ``quota`` rows of each group.

    ``quotas`` is a DataFrame with the ``by`` columns and ``quota``, or a
    function that receives the per-group row counts (``by`` + ``_total``) and
    returns one. A group without a quota flags nothing; a quota above the
    group size flags every row. The flagged rows are those with the smallest
    ``md5(seed|hash_cols)``, ties broken by every column of ``df``; identical
    rows are interchangeable, so the flagged multiset is well defined.

    The per-group quota and boundary tables (one row per group) are
    collected under a size check and broadcast when they hold at most
    ``max_groups`` rows; beyond that they are joined with a shuffle on the
    group columns instead. Computing them runs small jobs.
    """
    limited = _with_bounds(df, by, quotas, hash_cols, seed, hex_digits, max_groups)
    return _flagged(limited, list(by), df.columns, flag)


def _with_bounds(
    df: DataFrame, by: Sequence[str], quotas: Quotas, hash_cols: Sequence[str], seed: int, hex_digits: int, max_groups: int
) -> DataFrame:
    """``df`` with each row's hash and bucket, and where its group's quota runs out.

    Finding the bounds reads only the group and hash columns of ``df``.
    """
    by = list(by)
    h = row_hash(hash_cols, seed)
    d = df.select("*", h.alias(_H), F.conv(F.substring(h, 1, hex_digits), 16, 10).cast("int").alias(_B))
    # The bucket counts are small (groups x buckets rows) and read twice
    # below; they are kept in memory only until the per-group tables are
    # collected, after which nothing refers to them.
    counts = d.groupBy(*by, _B).agg(F.count(F.lit(1)).alias("_n")).persist()
    try:
        bounds, small = _group_bounds(counts, by, quotas, max_groups)
        if not small:
            # Too many groups to broadcast: keep the boundary table on disk
            # and join it with a shuffle on the group columns.
            bounds = stage(bounds)
    finally:
        counts.unpersist()
    return _join_groups(d, bounds, by, ["_total", "_qq", "_bb", "_need"], small)


def _flagged(limited: DataFrame, by: Sequence[str], data_cols: Sequence[str], flag: str) -> DataFrame:
    """Decide every row of :func:`_with_bounds`: whole buckets by comparison, the boundary bucket by rank."""
    decided = (
        F.when(F.col("_qq").isNull() | (F.col("_qq") <= 0), F.lit(False))
        .when(F.col("_qq") >= F.col("_total"), F.lit(True))
        .when(F.col(_B) < F.col("_bb"), F.lit(True))
        .when(F.col(_B) > F.col("_bb"), F.lit(False))
    )
    j = limited.select(*data_cols, _H, _B, "_need", decided.alias(flag))
    clear = j.where(F.col(flag).isNotNull()).select(*data_cols, flag)

    edge = j.where(F.col(flag).isNull())
    grouped = edge.groupBy(*data_cols, _H, "_need").agg(F.count(F.lit(1)).alias("_c"))
    order = [F.col(_H)] + [F.col(c).asc_nulls_first() for c in data_cols]
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.sum("_c").over(w) - F.col("_c")
    grouped = grouped.select("*", F.least(F.greatest(F.col("_need") - before, F.lit(0)), F.col("_c")).alias("_take"))
    parts = F.explode(F.array(
        F.struct(F.lit(True).alias("_sel"), F.col("_take").alias("_k")),
        F.struct(F.lit(False).alias("_sel"), (F.col("_c") - F.col("_take")).alias("_k")),
    ))
    edge_rows = grouped.select(*data_cols, parts.alias("_p")).select(
        *data_cols, F.col("_p._sel").alias(flag), F.col("_p._k").alias("_k")
    )
    return clear.unionByName(replicate(edge_rows, "_k"))


def _group_bounds(counts: DataFrame, by: Sequence[str], quotas: Quotas, max_groups: int) -> tuple[DataFrame, bool]:
    """Per group: total rows, quota, the bucket where the quota runs out and how many rows it still needs.

    Running totals over the bucket counts (a window per group over at most
    2^(4 x hex_digits) small rows) locate the boundary. The result is one row
    per group, with whether it passed the size check for a broadcast.
    """
    if callable(quotas):
        totals = counts.groupBy(*by).agg(F.sum("_n").alias("_total"))
        quotas = quotas(totals)
    q, q_small = _checked_local(quotas.select(*by, F.col("quota").cast("long").alias("_q")), max_groups)
    run = Window.partitionBy(*by).orderBy(_B).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = _join_groups(counts.select("*", F.sum("_n").over(run).alias("_cum")), q, by, ["_q"], q_small)
    cum = cum.select(*by, _B, "_n", "_cum", F.coalesce(F.col("_q"), F.lit(0)).alias("_q"))
    at_edge = ((F.col("_cum") - F.col("_n")) < F.col("_q")) & (F.col("_cum") >= F.col("_q"))
    bounds = cum.groupBy(*by).agg(
        F.sum("_n").alias("_total"),
        F.max("_q").alias("_qq"),
        F.min(F.when(at_edge, F.col(_B))).alias("_bb"),
        F.min(F.when(at_edge, F.col("_q") - (F.col("_cum") - F.col("_n")))).alias("_need"),
    )
    return _checked_local(bounds, max_groups)


def take_quota(
    df: DataFrame,
    by: Sequence[str],
    quotas: Quotas,
    hash_cols: Sequence[str],
    seed: int,
    hex_digits: int = 4,
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Keep exactly ``quota`` rows per group (see :func:`flag_quota`).

    With ``stage``, ``df`` may be an expensive plan such as a join: it runs once on
    the group and hash columns alone, to find the bounds, and once in full
    width. Of that second run only rows up to the boundary bucket, hardly more than the result,
    are staged.
    """
    if stage is None:
        flagged = flag_quota(df, by, quotas, hash_cols, seed, "_keep", hex_digits)
    else:
        limited = _with_bounds(df, by, quotas, hash_cols, seed, hex_digits, MAX_GROUPS)
        open_rows = (F.col("_qq") > 0) & ((F.col("_qq") >= F.col("_total")) | (F.col(_B) <= F.col("_bb")))
        flagged = _flagged(stage(limited.where(open_rows)), list(by), df.columns, "_keep")
    return flagged.where(F.col("_keep")).drop("_keep")


def _class_counts(df: DataFrame, by: Sequence[str], label: str) -> DataFrame:
    return df.groupBy(*by).agg(
        F.count_if(F.col(label) == 1).alias("_n1"),
        F.count_if(F.col(label) == 0).alias("_n0"),
    )


def _dec(x: float) -> Column:
    """A ratio as an exact decimal literal (0.3 is 3/10, not the nearest double)."""
    d = Decimal(str(x))
    return F.lit(d)


def cap_ratio(
    df: DataFrame,
    label: str,
    by: Sequence[str],
    hash_cols: Sequence[str],
    ratio: float = 3.0,
    seed: int = 0,
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """All churners plus exactly ``min(N0, floor(ratio x N1))`` non-churners per group.

    Rows whose label is neither 0 nor 1 are dropped. With no churners a group
    keeps nothing. ``stage`` is for inputs that are costly to compute (see :func:`take_quota`).
    """
    by = list(by)
    grp = [*by, label]

    def quotas(totals: DataFrame) -> DataFrame:
        per = totals.groupBy(*by).agg(
            F.sum(F.when(F.col(label) == 1, F.col("_total")).otherwise(0)).alias("_n1"),
            F.sum(F.when(F.col(label) == 0, F.col("_total")).otherwise(0)).alias("_n0"),
        )
        neg = F.least(F.col("_n0"), F.floor(F.col("_n1") * _dec(ratio)).cast("long"))
        return per.select(*by, F.explode(F.array(
            F.struct(F.lit(1).alias(label), F.col("_n1").alias("quota")),
            F.struct(F.lit(0).alias(label), neg.alias("quota")),
        )).alias("_g")).select(*by, F.col(f"_g.{label}").cast(df.schema[label].dataType).alias(label), "_g.quota")

    labelled = df.where(F.col(label).isin(0, 1))
    return take_quota(labelled, grp, quotas, hash_cols, seed, stage=stage)


def holdout_split(
    df: DataFrame,
    by: Sequence[str],
    hash_cols: Sequence[str],
    share: float = 0.3,
    seed: int = 49,
    flag: str = "is_test",
) -> DataFrame:
    """Flag exactly ``ceil(share x n)`` rows per group as holdout, ignoring class."""
    return flag_quota(
        df,
        by,
        lambda totals: totals.select(*by, F.ceil(F.col("_total") * _dec(share)).cast("long").alias("quota")),
        hash_cols,
        seed,
        flag,
    )


def oversample(
    df: DataFrame,
    label: str,
    by: Sequence[str],
    hash_cols: Sequence[str],
    ratio: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Repeat churner rows until churners number ``T = floor(ratio x N0)``.

    If ``N1 >= T`` or there are no churners the group is unchanged. Otherwise
    every churner gets ``floor((T - N1) / N1)`` extra copies and the
    ``(T - N1) mod N1`` churners with the smallest seeded hash one more.
    """
    by = list(by)
    counts = _class_counts(df, by, label).withColumn(
        "_t", F.floor(F.col("_n0") * _dec(ratio)).cast("long")
    ).withColumn(
        "_extra", F.when((F.col("_n1") > 0) & (F.col("_n1") < F.col("_t")), F.col("_t") - F.col("_n1")).otherwise(F.lit(0))
    )
    per_group = counts.select(
        *by,
        F.when(F.col("_n1") > 0, F.floor(F.col("_extra") / F.col("_n1"))).otherwise(F.lit(0)).cast("long").alias("_base"),
        F.when(F.col("_n1") > 0, F.pmod(F.col("_extra"), F.col("_n1"))).otherwise(F.lit(0)).cast("long").alias("quota"),
    )
    per_group, small = _checked_local(per_group, MAX_GROUPS)
    if not small:
        per_group = stage(per_group)
    pos = df.where(F.col(label) == 1)
    others = df.where(~(F.col(label) == 1) | F.col(label).isNull())
    flagged = flag_quota(pos, by, per_group.select(*by, "quota"), hash_cols, seed, "_one_more")
    with_base = _join_groups(flagged, per_group.select(*by, "_base"), by, ["_base"], small)
    copies = with_base.withColumn(
        "_copies", F.lit(1) + F.coalesce(F.col("_base"), F.lit(0)) + F.col("_one_more").cast("long")
    ).drop("_base", "_one_more")
    return others.unionByName(replicate(copies, "_copies"))


def undersample(
    df: DataFrame,
    label: str,
    by: Sequence[str],
    hash_cols: Sequence[str],
    ratio: float = 0.5,
    seed: int = 0,
    keep_when_no_minority: bool = False,
) -> DataFrame:
    """Keep every churner and at most ``T = floor(N1 / ratio)`` non-churners.

    If ``N0 <= T`` the group is unchanged. With ``keep_when_no_minority`` a
    group without churners is left unchanged instead of losing every
    non-churner.
    """
    by = list(by)

    def quotas(totals: DataFrame) -> DataFrame:
        per = totals.groupBy(*by).agg(
            F.sum(F.when(F.col(label) == 1, F.col("_total")).otherwise(0)).alias("_n1"),
            F.sum(F.when(F.col(label) == 0, F.col("_total")).otherwise(0)).alias("_n0"),
        )
        neg = F.least(F.col("_n0"), F.floor(F.col("_n1") / _dec(ratio)).cast("long"))
        if keep_when_no_minority:
            neg = F.when(F.col("_n1") == 0, F.col("_n0")).otherwise(neg)
        return per.select(*by, F.explode(F.array(
            F.struct(F.lit(1).alias(label), F.col("_n1").alias("quota")),
            F.struct(F.lit(0).alias(label), neg.alias("quota")),
        )).alias("_g")).select(*by, F.col(f"_g.{label}").cast(df.schema[label].dataType).alias(label), "_g.quota")

    # Both classes go through one sampler over (group, class): churners keep
    # their whole count, so the class counts come from the sampler's own
    # bucket totals instead of a separate pass.
    labelled = df.where(F.col(label).isin(0, 1))
    rest = df.where(~F.col(label).isin(0, 1) | F.col(label).isNull())
    return rest.unionByName(take_quota(labelled, [*by, label], quotas, hash_cols, seed))


def rebalance(
    df: DataFrame,
    label: str,
    by: Sequence[str],
    hash_cols: Sequence[str],
    over: float = 0.1,
    under: float = 0.5,
    seed: int = 0,
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Oversample churners to ``over`` x non-churners, then undersample non-churners to ``churners / under``.

    A group without churners is left unchanged. ``stage`` materialises the
    oversampled rows once, so the second sampler's passes do not re-run the
    first one's plan.
    """
    boosted = oversample(df, label, by, hash_cols, over, seed)
    if stage is not None:
        boosted = stage(boosted)
    return undersample(boosted, label, by, hash_cols, under, seed, keep_when_no_minority=True)
