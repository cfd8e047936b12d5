"""The column-role table: cleaning, checking and applying a role set.

A role set lists cohort columns with three 0/1 flags kept as raw text. A flag
is the integer it holds once blanks, tabs, carriage returns and line feeds are
removed. Each column plays exactly one role, decided in this order: the
target; dropped (not relevant); categorical feature; numeric feature.

The table is small and does not grow with the data, so a checked role set is
collected once into a :class:`Roles` object that drives feature preparation.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

FLAGS = ("is_target", "is_relevant", "is_categorical")


def clean_flag(col: Column) -> Column:
    """Raw flag text -> integer after removing white space; null if it is not a number."""
    return F.regexp_replace(col, r"[ \t\r\n]", "").try_cast("int")


def role_report(roles: DataFrame, role_set: str = "standard") -> DataFrame:
    """One row per listed column of ``role_set`` with cleaned flags, its role and a validity flag.

    ``valid`` is false when a flag is missing or not 0/1, the name repeats in
    the set (ignoring case and surrounding blanks), or the set does not have
    exactly one target.
    """
    rs = roles.where(F.col("role_set") == role_set).select(
        F.upper(F.trim(F.col("column_name"))).alias("column_name"),
        *[clean_flag(F.col(f)).alias(f) for f in FLAGS],
    )
    role = (
        F.when(F.col("is_target") == 1, F.lit("target"))
        .when(F.col("is_relevant") == 0, F.lit("dropped"))
        .when(F.col("is_categorical") == 1, F.lit("categorical"))
        .otherwise(F.lit("numeric"))
    )
    flags_ok = F.lit(True)
    for f in FLAGS:
        flags_ok = flags_ok & F.coalesce(F.col(f).isin(0, 1), F.lit(False))
    whole = Window.partitionBy()
    by_name = Window.partitionBy("column_name")
    return rs.select(
        "column_name", *FLAGS, role.alias("role"),
        (
            flags_ok
            & (F.count(F.lit(1)).over(by_name) == 1)
            & (F.sum(F.when(F.col("is_target") == 1, 1).otherwise(0)).over(whole) == 1)
        ).alias("valid"),
    )


@dataclass(frozen=True)
class _RoleRow:
    column_name: str
    is_target: int | None
    is_relevant: int | None
    is_categorical: int | None
    role: str
    valid: bool


def _resolve_locally(rows: list) -> list[_RoleRow]:
    """The role report of :func:`role_report`, computed on the driver from collected cleaned rows."""
    def role(r) -> str:
        if r.is_target == 1:
            return "target"
        if r.is_relevant == 0:
            return "dropped"
        if r.is_categorical == 1:
            return "categorical"
        return "numeric"

    names: dict[str, int] = {}
    for r in rows:
        names[r.column_name] = names.get(r.column_name, 0) + 1
    targets = sum(1 for r in rows if r.is_target == 1)
    out = []
    for r in rows:
        flags_ok = all(getattr(r, f) in (0, 1) for f in FLAGS)
        valid = flags_ok and names[r.column_name] == 1 and targets == 1
        out.append(_RoleRow(r.column_name, r.is_target, r.is_relevant, r.is_categorical, role(r), valid))
    return out


@dataclass(frozen=True)
class Roles:
    """A checked role set: the target and the features, in role-table order."""

    role_set: str
    target: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    dropped: tuple[str, ...]
    listed: tuple[str, ...]

    def features_in(self, columns: Sequence[str]) -> list[str]:
        """Feature columns (numeric and categorical) present in ``columns``, in that frame's order."""
        want = set(self.numeric) | set(self.categorical)
        return [c for c in columns if c.upper() in want]

    def numeric_in(self, columns: Sequence[str]) -> list[str]:
        want = set(self.numeric)
        return [c for c in columns if c.upper() in want]

    def categorical_in(self, columns: Sequence[str]) -> list[str]:
        want = set(self.categorical)
        return [c for c in columns if c.upper() in want]

    def missing_from(self, columns: Sequence[str]) -> list[str]:
        """Listed columns that ``columns`` lacks."""
        have = {c.upper() for c in columns}
        return [c for c in self.listed if c not in have]


def load_roles(roles: DataFrame, role_set: str = "standard", strict: bool = True) -> Roles:
    """Check ``role_set`` and collect it.

    With ``strict`` any invalid row raises ``ValueError``. Otherwise each
    column is resolved on its own: its complete rows decide its role if it has
    any, else its incomplete rows do (a missing flag simply never matches in
    the first-match order). Repeats that agree count once; a column whose rows
    give different roles, or a set without exactly one target, still raises.
    Columns resolved from incomplete or repeated rows are logged.

    The role table does not grow with the data; the collect is bounded by the
    number of columns a cohort can have.
    """
    rows = _resolve_locally(
        roles.where(F.col("role_set") == role_set).select(
            F.upper(F.trim(F.col("column_name"))).alias("column_name"),
            *[clean_flag(F.col(f)).alias(f) for f in FLAGS],
        ).collect()
    )
    if not rows:
        raise ValueError(f"role set {role_set!r} is empty or absent")
    if strict:
        bad = [r.column_name for r in rows if not r.valid]
        if bad:
            raise ValueError(f"role set {role_set!r} has invalid rows: {bad}")
        chosen = {r.column_name: r for r in rows}
    else:
        chosen, ignored = {}, []
        by_name: dict[str, list] = {}
        for r in rows:
            by_name.setdefault(r.column_name, []).append(r)
        for name, rs in by_name.items():
            complete = [r for r in rs if all(getattr(r, f) in (0, 1) for f in FLAGS)]
            pool = complete or rs
            decided = {r.role for r in pool}
            if len(decided) != 1:
                raise ValueError(f"role set {role_set!r}: column {name} has conflicting roles {sorted(decided)}")
            chosen[name] = pool[0]
            if len(complete) != len(rs):
                ignored.append(name)
        if ignored:
            log.warning("role set %s: roles resolved from incomplete rows for %s", role_set, sorted(ignored))
        targets = [n for n, r in chosen.items() if r.role == "target"]
        if len(targets) != 1:
            raise ValueError(f"role set {role_set!r} has {len(targets)} targets; exactly one is needed")
    by_role: dict[str, list[str]] = {"target": [], "numeric": [], "categorical": [], "dropped": []}
    for name, r in chosen.items():
        by_role[r.role].append(name)
    return Roles(
        role_set=role_set,
        target=by_role["target"][0],
        numeric=tuple(by_role["numeric"]),
        categorical=tuple(by_role["categorical"]),
        dropped=tuple(by_role["dropped"]),
        listed=tuple(chosen),
    )


def report_missing(roles: Roles, columns: Sequence[str]) -> list[str]:
    """Log and return the role-table columns absent from a cohort (they are ignored)."""
    missing = roles.missing_from(columns)
    if missing:
        log.warning("role set %s lists columns the cohort lacks: %s", roles.role_set, missing)
    return missing


def apply_roles(df: DataFrame, roles: Roles, keep: Sequence[str] = ("SERVICE_NBR", "ACCT_SRVC_INSTANCE_KEY", "MO_KEY")) -> DataFrame:
    """``keep`` columns, then every feature column in frame order, then the target.

    A column missing from the role table is not a feature.
    """
    features = roles.features_in([c for c in df.columns if c not in keep])
    return df.select(*keep, *features, roles.target)
