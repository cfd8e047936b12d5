"""Column expressions used across the cohorts, samplers and scores."""

from attrition.functions.columns import (
    band_satisfaction,
    band_confidence_legacy,
    confidence_pct,
    is_month_key,
    month_end_key,
    month_of_day,
    percent,
    predicted_class,
    percent_rounded,
    month_end_day,
    row_hash,
    shift_month,
    trailing_sum,
    validate_month,
    validate_months,
)

__all__ = [
    "band_satisfaction",
    "band_confidence_legacy",
    "confidence_pct",
    "is_month_key",
    "month_end_key",
    "month_of_day",
    "percent",
    "predicted_class",
    "percent_rounded",
    "month_end_day",
    "row_hash",
    "shift_month",
    "trailing_sum",
    "validate_month",
    "validate_months",
]
