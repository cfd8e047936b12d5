"""Scalar Column expressions.

Everything here stays inside the JVM (built-in functions only), so the
expressions fuse into whole-stage code generation and fold to literals where
their inputs are literals.
"""

from __future__ import annotations

import calendar
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTH_RE = re.compile(r"^\d{4}(0[1-9]|1[0-2])$")

# Confidence cuts (percent) of the five satisfaction bands, highest first.
BAND_CUTS = (90.0, 80.0, 70.0, 60.0)


def is_month_key(value: object) -> bool:
    """True for a ``yyyyMM`` month given as text."""
    return isinstance(value, str) and bool(_MONTH_RE.match(value))


def validate_month(month: object) -> str:
    """Return ``month`` if it is ``yyyyMM`` text; raise ``ValueError`` otherwise.

    Numbers are rejected rather than converted, so ``202210`` (an int) and
    ``'2022-10'`` both fail.
    """
    if not is_month_key(month):
        raise ValueError(f"month must be yyyyMM text, got {month!r}")
    return month  # type: ignore[return-value]


def validate_months(months: Iterable[object]) -> list[str]:
    """Validate a list of months; keep order, drop repeats; refuse an empty list."""
    out: list[str] = []
    for m in months:
        m = validate_month(m)
        if m not in out:
            out.append(m)
    if not out:
        raise ValueError("at least one month is needed")
    return out


def month_end_day(month: str) -> str:
    """``yyyyMM`` -> ``yyyyMMdd`` of its last calendar day (leap years count)."""
    validate_month(month)
    y, m = int(month[:4]), int(month[4:])
    return f"{month}{calendar.monthrange(y, m)[1]:02d}"


def shift_month(month: str, delta: int) -> str:
    """Move a ``yyyyMM`` month by ``delta`` months."""
    validate_month(month)
    idx = int(month[:4]) * 12 + int(month[4:]) - 1 + delta
    return f"{idx // 12:04d}{idx % 12 + 1:02d}"


def month_end_key(month: Column) -> Column:
    """Column form of :func:`month_end_day` for a ``yyyyMM`` string column.

    ``to_date`` with an exact pattern raises on a malformed month under ANSI
    mode, so a bad key fails the job instead of producing a null.
    """
    return F.date_format(F.last_day(F.to_date(month, "yyyyMM")), "yyyyMMdd")


def month_of_day(day: Column) -> Column:
    """``yyyyMMdd`` -> ``yyyyMM``."""
    return F.substring(day, 1, 6)


def trailing_sum(family: str, suffixes: Sequence[str] = ("_mo", "_2mo", "_3mo")) -> Column:
    """This month plus the two lagged months of a family.

    Null if any part is null (plain ``+``). Integer families are already
    64-bit, so the sum cannot overflow for the values the table holds.
    """
    parts = [F.col(family.lower() + s.lower()) for s in suffixes]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def row_hash(columns: Sequence[str], seed: int) -> Column:
    """Repeatable 128-bit hex hash of the seed and the given columns.

    ``md5`` over text joined by ``|`` gives the same value in any engine that
    casts integers and strings to text the same way, which lets plain SQL
    state which rows a seeded selection keeps.
    """
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    return F.md5(F.concat_ws("|", *parts))


def confidence_pct(p0: Column, p1: Column) -> Column:
    """100 x the larger class probability: confidence in the predicted class."""
    return F.greatest(p0, p1) * F.lit(100.0)


def predicted_class(p0: Column, p1: Column) -> Column:
    """1 if the churn probability is strictly larger, else 0 (a tie gives 0)."""
    return F.when(p1 > p0, F.lit(1)).when(p1.isNotNull() & p0.isNotNull(), F.lit(0)).cast("int")


def band_satisfaction(prediction: Column, rate: Column, cuts: Sequence[float] = BAND_CUTS) -> Column:
    """Satisfaction band 1-5 from the predicted class and the confidence.

    A predicted churner is 1 at the highest confidence down to 5 below the
    lowest cut; a predicted stayer is the mirror image, 5 down to 1. Lower
    bounds are inclusive, so a confidence exactly on a cut takes the band of
    the more confident range. Bands are deliberately not monotonic in churn
    risk: they rank how sure the model is about the class it predicts.
    """
    churner = F.lit(5)
    for i, cut in reversed(list(enumerate(cuts))):
        churner = F.when(rate >= F.lit(cut), F.lit(i + 1)).otherwise(churner)
    return (
        F.when(prediction.isNull() | rate.isNull(), F.lit(None))
        .when(prediction == 1, churner)
        .otherwise(F.lit(6) - churner)
        .cast("int")
    )


def band_confidence_legacy(rate: Column, cuts: Sequence[float] = BAND_CUTS) -> Column:
    """Earlier banding that ignores the class: 1 at the highest confidence, 5 below the last cut."""
    band = F.lit(5)
    for i, cut in reversed(list(enumerate(cuts))):
        band = F.when(rate >= F.lit(cut), F.lit(i + 1)).otherwise(band)
    return F.when(rate.isNull(), F.lit(None)).otherwise(band).cast("int")


def percent(part: Column, total: Column) -> Column:
    """100 x part / total as a double; null when total is 0 or null."""
    return F.try_divide(part.cast("double") * F.lit(100.0), total.cast("double"))


def percent_rounded(part: Column, total: Column, digits: int = 2) -> Column:
    """100 x part / total rounded to ``digits`` decimals, halves away from zero.

    Computed in exact integer arithmetic for non-negative counts, so a share
    such as 1/32 (3.125%) gives 3.13 and no binary rounding of the double can
    move a half to the wrong side. Null when total is 0 or null.
    """
    scale = 10 ** (digits + 2)
    num = F.lit(2 * scale) * part.cast("long") + total.cast("long")
    den = F.lit(2) * total.cast("long")
    return F.when(total.isNull() | (total == 0), F.lit(None)).otherwise(
        ((num - F.pmod(num, den)) / den / F.lit(float(10**digits))).cast("double")
    )
