"""Plain-SQL statements of what the jobs return, for checking them in another engine.

Each constant is a complete query over the views ``kpi_monthly``,
``account_service`` and ``column_roles`` (the raw tables) with the job's
default parameters filled in. They are written for DuckDB and avoid anything
engine-specific beyond ``md5``, ``epoch_us`` and ``strftime``. The tests run
them against the same Parquet files and compare row multisets with the Spark
jobs.

Seeded selections are stated as ``row_number() OVER (PARTITION BY month ORDER
BY md5(seed|columns)) <= quota``, the rule the bucketed sampler implements.
"""

from __future__ import annotations

from attrition.config import FAMILIES, GEOGRAPHY, IDENTIFIERS, MONTH_SUFFIXES

# Measure columns of the cohort as SQL over a KPI row aliased ``k``.
COHORT_MEASURES = ",\n    ".join(
    ["k.inactivity_days_cnt AS INACTIVITY_DAYS_CNT"]
    + [
        item
        for f, keep in FAMILIES
        for item in (
            [f"k.{(f + s).lower()} AS {f + s}" for s in MONTH_SUFFIXES]
            if keep
            else [f"k.{f.lower()}_mo + k.{f.lower()}_2mo + k.{f.lower()}_3mo AS {f}"]
        )
    ]
    + ["k.satisfaction_level AS SATISFACTION_LEVEL", "k.churn_ind AS CHURN_IND"]
)

# Cohort columns in order followed by MO_KEY, for the outer SELECT.
COHORT_OUTPUT = ", ".join(
    [*IDENTIFIERS, *GEOGRAPHY, "INACTIVITY_DAYS_CNT"]
    + [f + s for f, keep in FAMILIES for s in (MONTH_SUFFIXES if keep else ("",))]
    + ["SATISFACTION_LEVEL", "CHURN_IND", "MO_KEY"]
)

# Month-end day of a yyyyMM text column, as yyyyMMdd.
MONTH_END_OF = "strftime(last_day(strptime({m} || '01', '%Y%m%d')), '%Y%m%d')"


def _training_cohort(months: str, ratio: int = 3, seed: int = 0) -> str:
    return f"""
WITH e AS (
  SELECT k.mo_key AS MO_KEY, k.service_nbr AS SERVICE_NBR, k.acct_srvc_instance_key AS ACCT_SRVC_INSTANCE_KEY,
    k.acct_key AS ACCT_KEY, k.cust_key AS CUST_KEY, k.prod_line_key AS PROD_LINE_KEY,
    s.bsns_rgn_key AS BSNS_RGN_KEY, s.geo_state_cd AS GEO_STATE_CD, s.geo_dstrct_cd AS GEO_DSTRCT_CD,
    s.geo_city_cd AS GEO_CITY_CD,
    {COHORT_MEASURES},
    epoch_us(k.load_ts) AS LOAD_US
  FROM kpi_monthly k
  LEFT JOIN account_service s
    ON s.day_key = {MONTH_END_OF.format(m="k.mo_key")}
   AND s.service_nbr = k.service_nbr AND s.acct_srvc_instance_key = k.acct_srvc_instance_key
   AND s.acct_key = k.acct_key AND s.prod_line_key = k.prod_line_key
  WHERE k.mo_key IN ({months}) AND k.prod_line_key = 2
    AND k.lfcycl_stat_cd IS NOT NULL AND k.lfcycl_stat_cd NOT IN ('3', '4')
    AND k.ntwk_qos_grp_cd IS NOT NULL AND k.ntwk_qos_grp_cd <> 'FC'
    AND k.cust_name IS NOT NULL AND k.churn_ind IN (0, 1)
),
c AS (
  SELECT MO_KEY, count(*) FILTER (WHERE CHURN_IND = 1) AS n1, count(*) FILTER (WHERE CHURN_IND = 0) AS n0
  FROM e GROUP BY MO_KEY
),
r AS (
  SELECT e.*, row_number() OVER (
    PARTITION BY e.MO_KEY ORDER BY md5(concat_ws('|', '{seed}', MO_KEY, SERVICE_NBR,
      CAST(ACCT_SRVC_INSTANCE_KEY AS VARCHAR), CAST(LOAD_US AS VARCHAR),
      coalesce(CAST(BSNS_RGN_KEY AS VARCHAR), ''), coalesce(GEO_STATE_CD, ''),
      coalesce(GEO_DSTRCT_CD, ''), coalesce(GEO_CITY_CD, '')))) AS rn
  FROM e WHERE CHURN_IND = 0
)
SELECT {COHORT_OUTPUT} FROM e WHERE CHURN_IND = 1
UNION ALL
SELECT {COHORT_OUTPUT} FROM r JOIN c USING (MO_KEY) WHERE rn <= least(c.n0, {ratio} * c.n1)
"""


# Training cohort of 202210: eligible churners plus at most three non-churners each.
TRAINING_COHORT_SQL = _training_cohort("'202210'")

# Training cohorts of May to November 2022, each month capped on its own.
TRAINING_COHORTS_FOR_MONTHS_SQL = _training_cohort(
    "'202205', '202206', '202207', '202208', '202209', '202210', '202211'"
)

_BACKFILL = "'202205', '202206', '202207', '202208', '202209', '202210', '202211'"

# Raw KPI columns the row-level filter reports return.
KPI_ROW_COLUMNS = (
    "mo_key, service_nbr, acct_srvc_instance_key, acct_key, cust_key, prod_line_key, "
    "lfcycl_stat_cd, ntwk_qos_grp_cd, cust_name, churn_ind, load_ts"
)

# Training eligibility over a KPI row aliased ``k`` (labels 0 and 1 only).
ELIGIBLE = (
    "k.prod_line_key = 2 AND k.lfcycl_stat_cd IS NOT NULL AND k.lfcycl_stat_cd NOT IN ('3', '4') "
    "AND k.ntwk_qos_grp_cd IS NOT NULL AND k.ntwk_qos_grp_cd <> 'FC' AND k.cust_name IS NOT NULL "
    "AND k.churn_ind IN (0, 1)"
)


def _scoring_cohort(months: str, extra: str = "") -> str:
    return f"""
SELECT s.service_nbr AS SERVICE_NBR, s.acct_srvc_instance_key AS ACCT_SRVC_INSTANCE_KEY, s.acct_key AS ACCT_KEY,
  s.cust_key AS CUST_KEY, s.prod_line_key AS PROD_LINE_KEY, s.bsns_rgn_key AS BSNS_RGN_KEY,
  s.geo_state_cd AS GEO_STATE_CD, s.geo_dstrct_cd AS GEO_DSTRCT_CD, s.geo_city_cd AS GEO_CITY_CD,
  {COHORT_MEASURES},
  k.mo_key AS MO_KEY
FROM account_service s
JOIN kpi_monthly k
  ON s.service_nbr = k.service_nbr AND s.acct_srvc_instance_key = k.acct_srvc_instance_key
 AND s.day_key = {MONTH_END_OF.format(m="k.mo_key")}
WHERE k.mo_key IN ({months}) AND k.churn_ind = 0 AND s.prod_line_key = 2 {extra}
"""


# Scoring cohort of 202210: month-end post-paid snapshot rows with a non-churned KPI row.
SCORING_COHORT_SQL = _scoring_cohort("'202210'")

# Scoring cohorts of May to November 2022 in one table.
SCORING_COHORTS_FOR_MONTHS_SQL = _scoring_cohort(_BACKFILL)

# Scoring cohort of 202210 limited to snapshot rows in active service.
SCORING_COHORT_ACTIVE_SQL = _scoring_cohort(
    "'202210'",
    "AND s.ntwk_qos_grp_cd IS NOT NULL AND s.ntwk_qos_grp_cd <> 'FC' "
    "AND s.stat_cd IS NOT NULL AND s.stat_cd NOT IN ('02', '22', '20', '12', '21')",
)

# Backtest cohort: features of 202210 for lines that churned in 202211, geography of 20221031.
BACKTEST_COHORT_SQL = f"""
WITH f AS (
  SELECT k.* FROM kpi_monthly k
  JOIN kpi_monthly l ON l.service_nbr = k.service_nbr AND l.acct_srvc_instance_key = k.acct_srvc_instance_key
  WHERE l.mo_key = '202211' AND l.churn_ind = 1 AND k.mo_key = '202210' AND k.prod_line_key = 2
)
SELECT k.service_nbr AS SERVICE_NBR, k.acct_srvc_instance_key AS ACCT_SRVC_INSTANCE_KEY, k.acct_key AS ACCT_KEY,
  k.cust_key AS CUST_KEY, k.prod_line_key AS PROD_LINE_KEY, s.bsns_rgn_key AS BSNS_RGN_KEY,
  s.geo_state_cd AS GEO_STATE_CD, s.geo_dstrct_cd AS GEO_DSTRCT_CD, s.geo_city_cd AS GEO_CITY_CD,
  {COHORT_MEASURES},
  k.mo_key AS MO_KEY
FROM f k
LEFT JOIN account_service s
  ON s.service_nbr = k.service_nbr AND s.acct_srvc_instance_key = k.acct_srvc_instance_key AND s.day_key = '20221031'
"""

# Per-month class counts of the eligible rows joined to their month end, before the cap.
COHORT_CLASS_COUNTS_SQL = f"""
SELECT k.mo_key, count(*) FILTER (WHERE k.churn_ind = 1) AS churners,
  count(*) FILTER (WHERE k.churn_ind = 0) AS non_churners, count(*) AS total,
  count(*) FILTER (WHERE k.churn_ind = 1)
    + least(count(*) FILTER (WHERE k.churn_ind = 0), 3 * count(*) FILTER (WHERE k.churn_ind = 1)) AS capped_total
FROM kpi_monthly k
LEFT JOIN account_service s
  ON s.day_key = {MONTH_END_OF.format(m="k.mo_key")}
 AND s.service_nbr = k.service_nbr AND s.acct_srvc_instance_key = k.acct_srvc_instance_key
 AND s.acct_key = k.acct_key AND s.prod_line_key = k.prod_line_key
WHERE k.prod_line_key = 2 AND k.lfcycl_stat_cd IS NOT NULL AND k.lfcycl_stat_cd NOT IN ('3', '4')
  AND k.ntwk_qos_grp_cd IS NOT NULL AND k.ntwk_qos_grp_cd <> 'FC' AND k.cust_name IS NOT NULL
GROUP BY k.mo_key
"""

# Eligible rows per month: rows after the four-key month-end join, misses and multiple matches.
COHORT_UNMATCHED_GEOGRAPHY_SQL = f"""
WITH m AS (
  SELECT k.mo_key, (SELECT count(*) FROM account_service s
     WHERE s.day_key = {MONTH_END_OF.format(m="k.mo_key")}
       AND s.service_nbr = k.service_nbr AND s.acct_srvc_instance_key = k.acct_srvc_instance_key
       AND s.acct_key = k.acct_key AND s.prod_line_key = k.prod_line_key) AS n
  FROM kpi_monthly k WHERE {ELIGIBLE}
)
SELECT mo_key, CAST(sum(greatest(n, 1)) AS BIGINT) AS joined_rows, count(*) FILTER (WHERE n = 0) AS unmatched_rows,
  count(*) FILTER (WHERE n >= 2) AS multi_matched_rows
FROM m GROUP BY mo_key
"""

# Line-months held more than once in the KPI table.
KPI_DUPLICATE_REPORT_SQL = """
SELECT mo_key, acct_srvc_instance_key, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM kpi_monthly d
     WHERE d.mo_key = k.mo_key AND d.acct_srvc_instance_key = k.acct_srvc_instance_key)) AS distinct_rows,
  count(DISTINCT load_ts) AS versions, min(load_ts) AS first_load, max(load_ts) AS last_load
FROM kpi_monthly k GROUP BY mo_key, acct_srvc_instance_key HAVING count(*) > 1
"""

# Subscriber-days held more than once in the snapshot, and whether the copies disagree.
SNAPSHOT_DUPLICATE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM account_service),
c AS (SELECT day_key, service_nbr, acct_srvc_instance_key, count(*) AS distinct_rows FROM d GROUP BY ALL)
SELECT a.day_key, a.service_nbr, a.acct_srvc_instance_key, count(*) AS rows, c.distinct_rows,
  c.distinct_rows > 1 AS conflicting
FROM account_service a JOIN c USING (day_key, service_nbr, acct_srvc_instance_key)
GROUP BY a.day_key, a.service_nbr, a.acct_srvc_instance_key, c.distinct_rows HAVING count(*) > 1
"""

# Feature-month rows of 202210 for lines that churned in 202211.
LATER_CHURNER_FEATURES_SQL = f"""
SELECT {', '.join('k.' + c.strip() for c in KPI_ROW_COLUMNS.split(','))}
FROM kpi_monthly k JOIN kpi_monthly l
  ON l.service_nbr = k.service_nbr AND l.acct_srvc_instance_key = k.acct_srvc_instance_key
WHERE k.mo_key = '202210' AND l.mo_key = '202211' AND l.churn_ind = 1
"""

_KPI_IDS = "k.mo_key, k.service_nbr, k.acct_srvc_instance_key, k.acct_key, k.cust_key, k.prod_line_key, k.churn_ind, k.load_ts"
_GEO = "s.bsns_rgn_key, s.geo_state_cd, s.geo_dstrct_cd, s.geo_city_cd"

# 202210 KPI rows left-joined on the line keys to the snapshot of 20221031.
SNAPSHOT_DAY_LEFT_JOIN_SQL = f"""
SELECT {_KPI_IDS}, {_GEO}
FROM kpi_monthly k LEFT JOIN account_service s
  ON s.service_nbr = k.service_nbr AND s.acct_srvc_instance_key = k.acct_srvc_instance_key AND s.day_key = '20221031'
WHERE k.mo_key = '202210'
"""

# 202210 KPI rows left-joined on four keys to the month-end snapshot.
MONTH_END_GEOGRAPHY_JOIN_SQL = f"""
SELECT {_KPI_IDS}, {_GEO}
FROM kpi_monthly k LEFT JOIN account_service s
  ON s.service_nbr = k.service_nbr AND s.acct_srvc_instance_key = k.acct_srvc_instance_key
 AND s.acct_key = k.acct_key AND s.prod_line_key = k.prod_line_key AND s.day_key = '20221031'
WHERE k.mo_key = '202210'
"""

# Month-end post-paid snapshot rows of 202210 paired with the month's non-churned KPI rows.
ACTIVE_SUBSCRIBER_JOIN_SQL = f"""
SELECT k.mo_key, s.service_nbr, s.acct_srvc_instance_key, s.acct_key, s.cust_key, s.prod_line_key, {_GEO},
  k.acct_key AS kpi_acct_key, k.load_ts
FROM account_service s JOIN kpi_monthly k
  ON s.service_nbr = k.service_nbr AND s.acct_srvc_instance_key = k.acct_srvc_instance_key
WHERE s.day_key = '20221031' AND s.prod_line_key = 2 AND k.mo_key = '202210' AND k.churn_ind = 0
"""

# The 22 three-month totals of every KPI row.
THREE_MONTH_TOTALS_SQL = "SELECT mo_key, acct_srvc_instance_key, load_ts, " + ", ".join(
    f"{f.lower()}_mo + {f.lower()}_2mo + {f.lower()}_3mo AS {f.lower()}" for f, keep in FAMILIES if not keep
) + " FROM kpi_monthly"

# Month-end day of every month in the KPI table.
MONTH_END_DAY_KEY_SQL = f"SELECT DISTINCT mo_key, {MONTH_END_OF.format(m='mo_key')} AS month_end_day FROM kpi_monthly"

# Distinct post-paid lines, churned lines and churn percentage per month.
MONTHLY_CHURN_RATE_SQL = """
WITH l AS (SELECT mo_key, acct_srvc_instance_key, max(CASE WHEN churn_ind = 1 THEN 1 ELSE 0 END) AS c
           FROM kpi_monthly WHERE prod_line_key = 2 GROUP BY ALL)
SELECT mo_key, count(*) AS lines, CAST(sum(c) AS BIGINT) AS churners,
  ((20000 * sum(c) + count(*)) // (2 * count(*))) / 100.0 AS churn_pct
FROM l GROUP BY mo_key
"""

# Raw-row filters.
KPI_FOR_MONTHS_SQL = f"SELECT {KPI_ROW_COLUMNS} FROM kpi_monthly WHERE mo_key IN ({_BACKFILL})"
SNAPSHOT_ON_DAYS_SQL = (
    "SELECT * FROM account_service WHERE day_key IN "
    "('20220531', '20220630', '20220731', '20220831', '20220930', '20221031', '20221130')"
)
POSTPAID_LINES_SQL = f"SELECT {KPI_ROW_COLUMNS} FROM kpi_monthly WHERE prod_line_key = 2"
LINES_BY_LABEL_SQL = f"SELECT {KPI_ROW_COLUMNS} FROM kpi_monthly WHERE mo_key = '202210' AND churn_ind = 1"
EXCLUDE_STATUS_CODES_SQL = (
    f"SELECT {KPI_ROW_COLUMNS} FROM kpi_monthly WHERE lfcycl_stat_cd IS NOT NULL AND lfcycl_stat_cd NOT IN ('3', '4') "
    "AND ntwk_qos_grp_cd IS NOT NULL AND ntwk_qos_grp_cd <> 'FC'"
)
REQUIRE_PRODUCT_AND_NAME_SQL = (
    f"SELECT {KPI_ROW_COLUMNS} FROM kpi_monthly WHERE prod_line_key IS NOT NULL AND cust_name IS NOT NULL"
)
ELIGIBLE_TRAINING_ROWS_SQL = f"SELECT {KPI_ROW_COLUMNS} FROM kpi_monthly k WHERE k.mo_key = '202210' AND {ELIGIBLE}"
ACTIVE_SNAPSHOT_FILTER_SQL = (
    "SELECT * FROM account_service WHERE day_key = '20221031' AND ntwk_qos_grp_cd IS NOT NULL "
    "AND ntwk_qos_grp_cd <> 'FC' AND stat_cd IS NOT NULL AND stat_cd NOT IN ('02', '22', '20', '12', '21')"
)

# Cleaned flags, roles and validity of the 'standard' role set.
ROLE_TABLE_VALIDATION_SQL = """
WITH r AS (
  SELECT upper(trim(column_name)) AS column_name,
    TRY_CAST(regexp_replace(is_target, '[ \\t\\r\\n]', '', 'g') AS INTEGER) AS is_target,
    TRY_CAST(regexp_replace(is_relevant, '[ \\t\\r\\n]', '', 'g') AS INTEGER) AS is_relevant,
    TRY_CAST(regexp_replace(is_categorical, '[ \\t\\r\\n]', '', 'g') AS INTEGER) AS is_categorical
  FROM column_roles WHERE role_set = 'standard'
)
SELECT column_name, is_target, is_relevant, is_categorical,
  CASE WHEN is_target = 1 THEN 'target' WHEN is_relevant = 0 THEN 'dropped'
       WHEN is_categorical = 1 THEN 'categorical' ELSE 'numeric' END AS role,
  coalesce(is_target IN (0, 1), false) AND coalesce(is_relevant IN (0, 1), false)
    AND coalesce(is_categorical IN (0, 1), false)
    AND count(*) OVER (PARTITION BY column_name) = 1
    AND sum(CASE WHEN is_target = 1 THEN 1 ELSE 0 END) OVER () = 1 AS valid
FROM r
"""

_RAW_HASH = "md5(concat_ws('|', '{seed}', mo_key, service_nbr, CAST(acct_srvc_instance_key AS VARCHAR), CAST(epoch_us(load_ts) AS VARCHAR)))"

# Eligible 202210 rows: all churners and the min(N0, 3 N1) non-churners with the smallest seeded hash.
CAP_NON_CHURNERS_SQL = f"""
WITH e AS (SELECT * FROM kpi_monthly k WHERE k.mo_key = '202210' AND {ELIGIBLE}),
c AS (SELECT count(*) FILTER (WHERE churn_ind = 1) AS n1, count(*) FILTER (WHERE churn_ind = 0) AS n0 FROM e),
r AS (SELECT e.*, row_number() OVER (ORDER BY {_RAW_HASH.format(seed=0)}) AS rn FROM e WHERE churn_ind = 0)
SELECT {KPI_ROW_COLUMNS} FROM e WHERE churn_ind = 1
UNION ALL
SELECT {KPI_ROW_COLUMNS} FROM r, c WHERE rn <= least(c.n0, 3 * c.n1)
"""

# Eligible 202210 rows with the ceil(0.3 n) smallest seeded hashes flagged as holdout.
HOLDOUT_SPLIT_SQL = f"""
WITH e AS (SELECT * FROM kpi_monthly k WHERE k.mo_key = '202210' AND {ELIGIBLE}),
r AS (SELECT e.*, row_number() OVER (ORDER BY {_RAW_HASH.format(seed=49)}) AS rn, count(*) OVER () AS n FROM e)
SELECT mo_key, acct_srvc_instance_key, load_ts, churn_ind, rn <= ceil(n * 0.3) AS is_test FROM r
"""

# Eligible 202210 rows with churners repeated to floor(0.1 N0); the extra remainder goes to the smallest hashes.
OVERSAMPLE_MINORITY_SQL = f"""
WITH e AS (SELECT * FROM kpi_monthly k WHERE k.mo_key = '202210' AND {ELIGIBLE}),
c AS (SELECT count(*) FILTER (WHERE churn_ind = 1) AS n1, floor(count(*) FILTER (WHERE churn_ind = 0) * 0.1) AS t FROM e),
x AS (SELECT CASE WHEN n1 > 0 AND n1 < t THEN t - n1 ELSE 0 END AS extra, n1 FROM c),
p AS (SELECT e.*, row_number() OVER (ORDER BY {_RAW_HASH.format(seed=0)}) AS rn FROM e WHERE churn_ind = 1),
k AS (SELECT p.*, 1 + CASE WHEN x.n1 > 0 THEN x.extra // x.n1 ELSE 0 END
        + CASE WHEN x.n1 > 0 AND p.rn <= x.extra % x.n1 THEN 1 ELSE 0 END AS copies FROM p, x)
SELECT {KPI_ROW_COLUMNS} FROM e WHERE churn_ind = 0
UNION ALL
SELECT {KPI_ROW_COLUMNS} FROM k, range(CAST(copies AS BIGINT)) t(i)
"""

# Eligible 202210 rows with non-churners cut to floor(N1 / 0.5), keeping the smallest hashes.
UNDERSAMPLE_MAJORITY_SQL = f"""
WITH e AS (SELECT * FROM kpi_monthly k WHERE k.mo_key = '202210' AND {ELIGIBLE}),
c AS (SELECT count(*) FILTER (WHERE churn_ind = 1) AS n1, count(*) FILTER (WHERE churn_ind = 0) AS n0 FROM e),
r AS (SELECT e.*, row_number() OVER (ORDER BY {_RAW_HASH.format(seed=0)}) AS rn FROM e WHERE churn_ind = 0)
SELECT {KPI_ROW_COLUMNS} FROM e WHERE churn_ind = 1
UNION ALL
SELECT {KPI_ROW_COLUMNS} FROM r, c WHERE rn <= least(c.n0, floor(c.n1 / 0.5))
"""

# Oversampling to a tenth, then undersampling non-churners to twice the churners; no churners leaves rows as they are.
REBALANCE_TRAINING_SPLIT_SQL = f"""
WITH e AS (SELECT * FROM kpi_monthly k WHERE k.mo_key = '202210' AND {ELIGIBLE}),
c AS (SELECT count(*) FILTER (WHERE churn_ind = 1) AS n1, count(*) FILTER (WHERE churn_ind = 0) AS n0,
        floor(count(*) FILTER (WHERE churn_ind = 0) * 0.1) AS t FROM e),
x AS (SELECT CASE WHEN n1 > 0 AND n1 < t THEN t - n1 ELSE 0 END AS extra, n1, n0,
        CASE WHEN n1 > 0 AND n1 < t THEN t ELSE n1 END AS t1 FROM c),
p AS (SELECT e.*, row_number() OVER (ORDER BY {_RAW_HASH.format(seed=0)}) AS rn FROM e WHERE churn_ind = 1),
k AS (SELECT p.*, 1 + CASE WHEN x.n1 > 0 THEN x.extra // x.n1 ELSE 0 END
        + CASE WHEN x.n1 > 0 AND p.rn <= x.extra % x.n1 THEN 1 ELSE 0 END AS copies FROM p, x),
r AS (SELECT e.*, row_number() OVER (ORDER BY {_RAW_HASH.format(seed=0)}) AS rn FROM e WHERE churn_ind = 0)
SELECT {KPI_ROW_COLUMNS} FROM k, range(CAST(copies AS BIGINT)) t(i)
UNION ALL
SELECT {KPI_ROW_COLUMNS} FROM r, x WHERE x.n1 = 0 OR rn <= least(x.n0, floor(x.t1 / 0.5))
"""

# The latest load of every line-month.
RESTATED_KPI_LATEST_SQL = f"""
SELECT {KPI_ROW_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY mo_key, acct_srvc_instance_key ORDER BY load_ts DESC) AS rn
  FROM kpi_monthly) WHERE rn = 1
"""

# The 21 features of the standard role set, in cohort order.
STANDARD_FEATURES = (
    "INACTIVITY_DAYS_CNT", "RGB_DAYS_CNT", "DATA_RGB_DAYS_CNT", "RVN_AMT_MO", "RVN_AMT_2MO", "RVN_AMT_3MO",
    "VOICE_USG_MO", "VOICE_USG_2MO", "VOICE_USG_3MO", "VOICE_ONNET_USG", "VOICE_OFFNET_USG", "DATA_USG_MO",
    "DATA_USG_2MO", "DATA_USG_3MO", "VLR_ATTACHED_DAYS_CNT_MO", "VLR_ATTACHED_DAYS_CNT_2MO",
    "VLR_ATTACHED_DAYS_CNT_3MO", "RMNG_DAYS_CNT", "INVC_AMT_MO", "INVC_AMT_2MO", "INVC_AMT_3MO",
)

# Categorical columns of the regional role set that the cohort has, in cohort order.
REGIONAL_CATEGORIES = ("BSNS_RGN_KEY", "GEO_STATE_CD", "SATISFACTION_LEVEL")

# Distinct values (as text, null included) and row counts of the regional categories in the 202210 scoring cohort.
CATEGORY_LEVELS_SQL = f"WITH s AS ({_scoring_cohort(chr(39) + '202210' + chr(39))})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS level, count(*) AS rows FROM s GROUP BY {c}"
    for c in REGIONAL_CATEGORIES
)

# The 202210 scoring cohort reduced to identifiers, the standard features and the target.
APPLY_COLUMN_ROLES_SQL = (
    f"WITH s AS ({_scoring_cohort(chr(39) + '202210' + chr(39))})\n"
    f"SELECT SERVICE_NBR, ACCT_SRVC_INSTANCE_KEY, MO_KEY, {', '.join(STANDARD_FEATURES)}, CHURN_IND FROM s"
)

# Min-max scaled standard features of the 202210 scoring cohort, ranges from the same batch.
PREPARE_FEATURE_MATRIX_SQL = (
    f"WITH s AS ({_scoring_cohort(chr(39) + '202210' + chr(39))}),\n"
    "r AS (SELECT " + ", ".join(
        f"min(CAST({c} AS DOUBLE)) AS lo{i}, max(CAST({c} AS DOUBLE)) AS hi{i}" for i, c in enumerate(STANDARD_FEATURES)
    ) + " FROM s)\n"
    "SELECT SERVICE_NBR, ACCT_SRVC_INSTANCE_KEY, MO_KEY, [" + ", ".join(
        f"(CAST({c} AS DOUBLE) - lo{i}) / CASE WHEN hi{i} = lo{i} THEN 1.0 ELSE hi{i} - lo{i} END"
        for i, c in enumerate(STANDARD_FEATURES)
    ) + "] AS features FROM s, r"
)

# Min, max, nulls and rows of each standard feature over the eligible rows of 202210.
FEATURE_SCALING_RANGES_SQL = (
    f"WITH e AS (SELECT {COHORT_MEASURES} FROM kpi_monthly k WHERE k.mo_key = '202210' AND {ELIGIBLE})\n"
    + "\nUNION ALL\n".join(
        f"SELECT '202210' AS MO_KEY, '{c}' AS feature, min(CAST({c} AS DOUBLE)) AS lo, max(CAST({c} AS DOUBLE)) AS hi, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS rows FROM e"
        for c in STANDARD_FEATURES
    )
)

# Indicators of the regional categories: levels from the 202210 scoring cohort (sorted, last dropped), applied to 202211.
ENCODE_ONE_HOT_CATEGORIES_SQL = (
    f"WITH f AS ({_scoring_cohort(chr(39) + '202210' + chr(39))}),\n"
    f"a AS ({_scoring_cohort(chr(39) + '202211' + chr(39))}),\n"
    "l AS (SELECT " + ", ".join(
        f"list_sort(list(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL)) AS lv{i}" for i, c in enumerate(REGIONAL_CATEGORIES)
    ) + " FROM f)\n"
    "SELECT SERVICE_NBR, ACCT_SRVC_INSTANCE_KEY, MO_KEY, " + " || ".join(
        f"list_transform(lv{i}[1:len(lv{i}) - 1], lambda x: CASE WHEN {c} = x THEN 1 ELSE 0 END)"
        for i, c in enumerate(REGIONAL_CATEGORIES)
    ) + " AS indicators FROM a, l"
)

# Latest snapshot with a province up to each month end; of one day's rows the smallest geography, nulls last.
LAST_KNOWN_GEOGRAPHY_SQL = """
WITH lines AS (SELECT DISTINCT mo_key, service_nbr, acct_srvc_instance_key FROM kpi_monthly),
seen AS (
  SELECT service_nbr, acct_srvc_instance_key, day_key, upper(trim(geo_state_cd)) AS geo_state_cd, bsns_rgn_key, geo_dstrct_cd, geo_city_cd
  FROM account_service WHERE trim(geo_state_cd) <> ''
), ranked AS (
  SELECT l.*, s.geo_state_cd, s.bsns_rgn_key, s.geo_dstrct_cd, s.geo_city_cd, s.day_key,
    row_number() OVER (PARTITION BY l.mo_key, l.service_nbr, l.acct_srvc_instance_key
      ORDER BY s.day_key DESC NULLS LAST, s.geo_state_cd, s.bsns_rgn_key NULLS LAST, s.geo_dstrct_cd NULLS LAST, s.geo_city_cd NULLS LAST) AS place
  FROM lines l LEFT JOIN seen s ON s.service_nbr = l.service_nbr AND s.acct_srvc_instance_key = l.acct_srvc_instance_key
    AND s.day_key <= strftime(last_day(strptime(l.mo_key, '%Y%m')), '%Y%m%d')
)
SELECT mo_key, service_nbr, acct_srvc_instance_key, geo_state_cd, bsns_rgn_key, geo_dstrct_cd, geo_city_cd, day_key,
  date_diff('day', CAST(strptime(day_key, '%Y%m%d') AS DATE), last_day(strptime(mo_key, '%Y%m'))) AS days_old
FROM ranked WHERE place = 1
"""

# Each line's departure: the row entered last, unless it has no time or takes the notice back.
DEPARTURES = """
SELECT acct_srvc_instance_key, date_trunc('month', CAST(left_ts AT TIME ZONE 'UTC' AS TIMESTAMP)) AS gone FROM (
  SELECT *, row_number() OVER (PARTITION BY acct_srvc_instance_key ORDER BY recorded_ts DESC NULLS LAST) AS n FROM line_terminations
) WHERE n = 1 AND left_ts IS NOT NULL AND coalesce(withdrawn_ind, 0) <> 1
"""

CHURN_LABEL_TIMING_SQL = f"""
WITH lines AS (
  SELECT DISTINCT mo_key, churn_ind, acct_srvc_instance_key, strptime(mo_key, '%Y%m') AS month FROM kpi_monthly WHERE prod_line_key = 2
), counts AS (
  SELECT mo_key, churn_ind, count(*) AS lines,
    count(*) FILTER (WHERE gone < month) AS left_before,
    count(*) FILTER (WHERE gone = month) AS left_during,
    count(*) FILTER (WHERE gone = month + INTERVAL 1 MONTH) AS left_next,
    count(*) FILTER (WHERE gone > month + INTERVAL 1 MONTH) AS left_later,
    count(*) FILTER (WHERE gone IS NULL) AS not_left
  FROM lines LEFT JOIN ({DEPARTURES}) USING (acct_srvc_instance_key) GROUP BY ALL
)
SELECT *, 100.0 * (left_before + left_during) / nullif(lines - not_left, 0) AS leak_pct FROM counts
"""

# Lines of each month by the day of their first and later loads, against those in the month-end snapshot.
MONTH_LOAD_READINESS_SQL = """
WITH expected AS (
  SELECT DISTINCT day_key[1:6] AS mo_key, acct_srvc_instance_key FROM account_service
  WHERE prod_line_key = 2 AND day_key = strftime(last_day(strptime(day_key[1:6], '%Y%m')), '%Y%m%d')
), loads AS (
  SELECT DISTINCT mo_key, acct_srvc_instance_key, CAST(load_ts AT TIME ZONE 'UTC' AS DATE) AS load_date
  FROM kpi_monthly JOIN expected USING (mo_key, acct_srvc_instance_key)
), firsts AS (SELECT *, min(load_date) OVER (PARTITION BY mo_key, acct_srvc_instance_key) AS first_date FROM loads),
days AS (
  SELECT mo_key, load_date, count(*) FILTER (WHERE load_date = first_date) AS new_lines, count(*) FILTER (WHERE load_date > first_date) AS reloaded_lines
  FROM firsts GROUP BY ALL
), totals AS (SELECT *, CAST(sum(new_lines) OVER (PARTITION BY mo_key ORDER BY load_date) AS BIGINT) AS arrived_lines FROM days)
SELECT mo_key, load_date, new_lines, reloaded_lines, arrived_lines, expected_lines, 100.0 * arrived_lines / expected_lines AS arrived_pct
FROM totals JOIN (SELECT mo_key, count(*) AS expected_lines FROM expected GROUP BY mo_key) USING (mo_key)
"""

# Post-paid revenue of each month, explained from the month before line by line.
REVENUE_BRIDGE_SQL = """
WITH latest AS (
    SELECT DISTINCT mo_key, acct_srvc_instance_key AS line, prod_line_key, churn_ind, CAST(coalesce(rvn_amt_mo, 0) AS BIGINT) AS revenue
    FROM kpi_monthly k
    WHERE load_ts = (SELECT max(load_ts) FROM kpi_monthly o WHERE o.mo_key = k.mo_key AND o.acct_srvc_instance_key = k.acct_srvc_instance_key)
), counted AS (
    SELECT *, strftime(strptime(mo_key || '01', '%Y%m%d') + INTERVAL 1 MONTH, '%Y%m') AS following FROM latest WHERE prod_line_key = 2
), first_seen AS (
    SELECT line, min(mo_key) AS first_month FROM counted GROUP BY line
), paired AS (
    SELECT coalesce(n.mo_key, b.following) AS mo_key, n.revenue AS now, b.revenue AS before, b.churn_ind, n.mo_key = f.first_month AS is_new
    FROM counted n FULL JOIN counted b ON n.line = b.line AND n.mo_key = b.following
    LEFT JOIN first_seen f ON f.line = n.line
)
SELECT mo_key,
    CAST(coalesce(sum(before), 0) AS BIGINT) AS opening,
    CAST(coalesce(sum(now) FILTER (before IS NULL AND is_new), 0) AS BIGINT) AS new,
    CAST(coalesce(sum(now) FILTER (before IS NULL AND NOT is_new), 0) AS BIGINT) AS returned,
    CAST(coalesce(sum(now - before) FILTER (now > before), 0) AS BIGINT) AS raised,
    CAST(coalesce(sum(before - now) FILTER (now < before), 0) AS BIGINT) AS lowered,
    CAST(coalesce(sum(before) FILTER (now IS NULL AND churn_ind = 1), 0) AS BIGINT) AS churned,
    CAST(coalesce(sum(before) FILTER (now IS NULL AND churn_ind IS DISTINCT FROM 1), 0) AS BIGINT) AS unreported,
    CAST(coalesce(sum(now), 0) AS BIGINT) AS closing
FROM paired GROUP BY mo_key HAVING count(now) > 0
"""
