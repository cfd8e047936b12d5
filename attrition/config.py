"""Cohort layout, eligibility rules and defaults.

The cohort is the 55-column table every extract produces. Its columns come in
this order: five line identifiers, four geography columns, the inactivity
count, the measure families, the survey level and the churn label. Seven
families keep their three monthly columns (``_MO``, ``_2MO``, ``_3MO``); the
other 22 become one three-month total named after the family.
"""

from __future__ import annotations

from dataclasses import dataclass

# Line identifiers, in cohort order.
IDENTIFIERS = ("SERVICE_NBR", "ACCT_SRVC_INSTANCE_KEY", "ACCT_KEY", "CUST_KEY", "PROD_LINE_KEY")

# Geography columns taken from the account snapshot, in cohort order.
GEOGRAPHY = ("BSNS_RGN_KEY", "GEO_STATE_CD", "GEO_DSTRCT_CD", "GEO_CITY_CD")

# Measure families in cohort order, with True where the family keeps its three
# monthly columns and False where it is summed over the three months.
FAMILIES = (
    ("MAIN_ACCT_BAL", True),
    ("RGB_DAYS_CNT", False),
    ("DATA_RGB_DAYS_CNT", False),
    ("RVN_AMT", True),
    ("RCHRG_AMT", True),
    ("VOICE_USG", True),
    ("VOICE_ONNET_USG", False),
    ("VOICE_OFFNET_USG", False),
    ("DATA_USG", True),
    ("VLR_ATTACHED_DAYS_CNT", True),
    ("RMNG_DAYS_CNT", False),
    ("VN_CALL_NUM", False),
    ("VN_DURATION", False),
    ("VN_CALL_FAIL", False),
    ("VN_CALL_DROP", False),
    ("VN_CSSR", False),
    ("VN_CDR", False),
    ("VN_CST", False),
    ("W_RES_DL", False),
    ("W_RES_SR", False),
    ("W_BRO_SR", False),
    ("W_DPL_DL", False),
    ("W_DL_THP", False),
    ("V_STR_SR", False),
    ("V_STR_DL", False),
    ("V_STA_RT", False),
    ("V_DL_THP", False),
    ("CALL_MCA", False),
    ("INVC_AMT", True),
)

# Suffixes of the three monthly columns: this month, one and two months back.
MONTH_SUFFIXES = ("_MO", "_2MO", "_3MO")

INACTIVITY = "INACTIVITY_DAYS_CNT"
SATISFACTION = "SATISFACTION_LEVEL"
LABEL = "CHURN_IND"
MONTH = "MO_KEY"
DAY = "DAY_KEY"
LOAD_TS = "LOAD_TS"

# Keys of a subscriber line, and the wider key the training join also matches.
LINE_KEYS = ("SERVICE_NBR", "ACCT_SRVC_INSTANCE_KEY")
TRAINING_JOIN_KEYS = ("SERVICE_NBR", "ACCT_SRVC_INSTANCE_KEY", "ACCT_KEY", "PROD_LINE_KEY")

# Output columns of a score table after the nine identifier/geography columns.
SCORE_COLUMNS = ("CHURN_INDEX", "CHURN_RATE", "SATISFIED_LEVEL", MONTH)

# Months the monthly backfills run over by default.
BACKFILL_MONTHS = ("202205", "202206", "202207", "202208", "202209", "202210", "202211")
# The whole year the tables cover, used by per-month reports.
YEAR_MONTHS = tuple(f"2022{m:02d}" for m in range(1, 13))
# Month whose model scores other months by default.
DEFAULT_MODEL_MONTH = "202210"


def measure_columns() -> list[str]:
    """Cohort measure columns in order (after INACTIVITY_DAYS_CNT)."""
    out: list[str] = []
    for family, keep in FAMILIES:
        if keep:
            out.extend(family + s for s in MONTH_SUFFIXES)
        else:
            out.append(family)
    return out


def cohort_columns() -> list[str]:
    """The 55 cohort columns in order."""
    return [*IDENTIFIERS, *GEOGRAPHY, INACTIVITY, *measure_columns(), SATISFACTION, LABEL]


def summed_families() -> list[str]:
    """The 22 families that become three-month totals."""
    return [f for f, keep in FAMILIES if not keep]


@dataclass(frozen=True)
class Eligibility:
    """Rules a KPI row must pass to enter a training cohort.

    Codes are compared exactly as stored. A null code fails the exclusion
    tests, and a null product line or customer name fails the presence test;
    an empty name passes.
    """

    product_line: int = 2
    excluded_lifecycle: tuple[str, ...] = ("3", "4")
    excluded_network_groups: tuple[str, ...] = ("FC",)
    labels: tuple[int, ...] | None = (0, 1)   # None keeps every label, null included


@dataclass(frozen=True)
class ActiveService:
    """Snapshot rules for lines in active service (network group and status)."""

    excluded_network_groups: tuple[str, ...] = ("FC",)
    # Suspended or closed service statuses.
    excluded_statuses: tuple[str, ...] = ("02", "22", "20", "12", "21")


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling and run settings of a monthly training run (model settings live in ``ModelSpec``)."""

    ratio: float = 3.0          # non-churners kept per churner
    cap_seed: int = 0
    test_share: float = 0.3     # holdout share, rounded up
    split_seed: int = 49
    fit_partitions: int | None = None   # None: one per 100k training rows (fixed by the data, so a seed repeats)
    rebalance: bool = False     # oversample churners, then undersample non-churners, on the training split
    over: float = 0.1
    under: float = 0.5
    rebalance_seed: int = 0
    parallel_months: int = 4    # months fitted at the same time by a backfill
