"""Jobs over the POS balance feed: current history, features and feed reports.

Each job takes the folder holding the input tables.  The SQL constants state
the same results in plain SQL over the input tables, used as tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from posrisk.functions.columns import utc_instant
from posrisk.operators import history as H
from posrisk.operators import migration as M
from posrisk.operators.early_warning import early_warnings
from posrisk.plans.inputs import (
    current_history_of,
    materialize,
    written_current_history,
    written_history_features,
)
from posrisk.schema import KEY, LABEL, REPORTED_AT
from posrisk.sources.tables import POS_BALANCE, read_applications, read_pos_balance, require_inputs

# Default point in time for as-of features and for the upsert demonstration.
DEFAULT_CUTOFF = "2025-07-01 00:00:00"


def current_pos_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current history (one current row per loan-month) as a table."""
    require_inputs(spark, data_dir, POS_BALANCE)
    return written_current_history(spark, data_dir)


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-customer 12-feature table keyed by SK_ID_CURR."""
    require_inputs(spark, data_dir, POS_BALANCE)
    return written_history_features(spark, data_dir)


def history_features_as_of(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The 12 features from rows delivered strictly before ``cutoff`` (UTC)."""
    pos = read_pos_balance(spark, data_dir)
    before = pos.where(F.col(REPORTED_AT) < utc_instant(cutoff))
    return H.history_features(H.current_history(before))


def loan_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.loan_frequency(current_history_of(spark, data_dir))


def delinquency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.delinquency_stats(current_history_of(spark, data_dir))


def on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.on_time_rate(current_history_of(spark, data_dir))


def history_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.history_recency(current_history_of(spark, data_dir))


def loan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.loan_summary(current_history_of(spark, data_dir))


def monthly_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.monthly_delinquency(current_history_of(spark, data_dir))


def contract_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.contract_status_counts(current_history_of(spark, data_dir))


def pos_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves of POS loans between days-past-due bands from month to month, the basis of loss forecasts."""
    return M.roll_rates(current_history_of(spark, data_dir))


def pos_vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of POS loans ever 30 days past due by age, per starting month, to compare lending periods."""
    return M.vintage_curves(current_history_of(spark, data_dir))


def pos_delinquency_forecast(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """Today's POS loans per days-past-due band over the next ``months``, for loss planning."""
    rows = M.delinquency_forecast(current_history_of(spark, data_dir), months)
    return spark.createDataFrame(rows, "months_ahead int, band string, expected_loans double, share_pct double")


def early_warning_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans still in order, with their risk of falling 30 days behind within three months, for early contact."""
    return early_warnings(written_current_history(spark, data_dir), lambda df: materialize(spark, df, "early_warning"))


def loan_stacking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who repay several POS loans at once, next to whether they defaulted."""
    return H.loan_stacking(current_history_of(spark, data_dir), read_applications(spark, data_dir, [KEY, LABEL]))


def pos_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.feed_quality(read_pos_balance(spark, data_dir))


def top_delinquent_customers(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` customers with the most summed days past due, for collections review."""
    feats = written_history_features(spark, data_dir).select(KEY, "SK_DPD_SUM", "SK_DPD_MAX", "POS_LOAN_COUNT")
    # Top-k first (a bounded sort), then the application lookup on k keys only.
    top = feats.orderBy(F.col("SK_DPD_SUM").desc(), F.col(KEY).asc()).limit(k)
    found = read_applications(spark, data_dir, [KEY]).join(F.broadcast(top.select(KEY)), KEY, "left_semi")
    app_keys = found.distinct().withColumn("has_application", F.lit(1))
    w = Window.orderBy(F.col("SK_DPD_SUM").desc(), F.col(KEY).asc())
    return (
        top.join(app_keys, KEY, "left")
        .select(
            F.row_number().over(w).cast("int").alias("rank"),
            KEY,
            "SK_DPD_SUM",
            "SK_DPD_MAX",
            "POS_LOAN_COUNT",
            F.coalesce("has_application", F.lit(0)).cast("int").alias("has_application"),
        )
    )


def approx_dpd_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and upper percentiles of customers' summed days past due.

    ``percentile_approx`` with accuracy 10,000 has a rank error of at most
    m / 10,000, well inside the 1% allowed.
    """
    qs = [0.25, 0.5, 0.75, 0.9, 0.99]
    feats = written_history_features(spark, data_dir)
    one = feats.agg(F.percentile_approx("SK_DPD_SUM", qs, accuracy).alias("_v"))
    rows = one.select(F.posexplode("_v").alias("_i", "value"))
    q = F.element_at(F.array(*[F.lit(x) for x in qs]), F.col("_i") + 1)
    return rows.select(q.alias("q"), F.col("value").cast("bigint"))


# --- SQL statements of the same results, over the input tables -------------

CURRENT_HISTORY_CTE = """
current_history AS (
  WITH d AS (SELECT DISTINCT * FROM pos_cash_balance),
  latest AS (
    SELECT SK_ID_PREV, MONTHS_BALANCE, max(REPORTED_AT) AS latest_at
    FROM d WHERE SK_ID_PREV IS NOT NULL AND MONTHS_BALANCE IS NOT NULL
    GROUP BY SK_ID_PREV, MONTHS_BALANCE)
  SELECT d.* FROM d JOIN latest l
    ON d.SK_ID_PREV = l.SK_ID_PREV AND d.MONTHS_BALANCE = l.MONTHS_BALANCE
   AND d.REPORTED_AT = l.latest_at
  UNION ALL
  SELECT * FROM d WHERE SK_ID_PREV IS NULL OR MONTHS_BALANCE IS NULL
)"""

HISTORY_FEATURES_CTE = """
history_features AS (
  SELECT SK_ID_CURR,
    CAST(count(DISTINCT SK_ID_PREV) AS BIGINT) AS POS_LOAN_COUNT,
    CAST(count(MONTHS_BALANCE) AS BIGINT) AS POS_TOTAL_MONTHS,
    CAST(count(DISTINCT SK_ID_PREV) AS DOUBLE)
      / (CAST(count(MONTHS_BALANCE) AS DOUBLE) / 12.0 + 0.001) AS POS_LOANS_PER_YEAR,
    coalesce(avg(SK_DPD), 0.0) AS SK_DPD_MEAN,
    CAST(coalesce(max(SK_DPD), 0) AS BIGINT) AS SK_DPD_MAX,
    CAST(coalesce(sum(SK_DPD), 0) AS BIGINT) AS SK_DPD_SUM,
    coalesce(avg(SK_DPD_DEF), 0.0) AS SK_DPD_DEF_MEAN,
    CAST(coalesce(max(SK_DPD_DEF), 0) AS BIGINT) AS SK_DPD_DEF_MAX,
    CAST(coalesce(sum(SK_DPD_DEF), 0) AS BIGINT) AS SK_DPD_DEF_SUM,
    (1.0 - CAST(sum(CASE WHEN SK_DPD > 0 THEN 1 ELSE 0 END) AS DOUBLE) / count(*)) * 100.0
      AS POS_ONTIME_PCT,
    CAST(coalesce(abs(max(MONTHS_BALANCE)), 0) AS BIGINT) AS POS_MONTHS_SINCE_LAST,
    CAST(coalesce(abs(min(MONTHS_BALANCE)), 0) AS BIGINT) AS POS_MONTHS_SINCE_FIRST
  FROM current_history WHERE SK_ID_CURR IS NOT NULL
  GROUP BY SK_ID_CURR
)"""

CURRENT_POS_HISTORY_SQL = f"WITH {CURRENT_HISTORY_CTE} SELECT * FROM current_history"

HISTORY_FEATURES_SQL = f"WITH {CURRENT_HISTORY_CTE}, {HISTORY_FEATURES_CTE} SELECT * FROM history_features"

HISTORY_FEATURES_AS_OF_SQL = (
    HISTORY_FEATURES_SQL.replace(
        "SELECT DISTINCT * FROM pos_cash_balance",
        "SELECT DISTINCT * FROM pos_cash_balance WHERE REPORTED_AT < TIMESTAMPTZ '2025-07-01 00:00:00+00'",
    )
)

LOAN_FREQUENCY_SQL = (
    f"WITH {CURRENT_HISTORY_CTE}, {HISTORY_FEATURES_CTE} "
    "SELECT SK_ID_CURR, POS_LOAN_COUNT, POS_TOTAL_MONTHS, POS_LOANS_PER_YEAR FROM history_features"
)

DELINQUENCY_STATS_SQL = (
    f"WITH {CURRENT_HISTORY_CTE}, {HISTORY_FEATURES_CTE} "
    "SELECT SK_ID_CURR, SK_DPD_MEAN, SK_DPD_MAX, SK_DPD_SUM, SK_DPD_DEF_MEAN, SK_DPD_DEF_MAX, "
    "SK_DPD_DEF_SUM FROM history_features"
)

HISTORY_RECENCY_SQL = (
    f"WITH {CURRENT_HISTORY_CTE}, {HISTORY_FEATURES_CTE} "
    "SELECT SK_ID_CURR, POS_MONTHS_SINCE_LAST, POS_MONTHS_SINCE_FIRST FROM history_features"
)

ON_TIME_RATE_SQL = f"""WITH {CURRENT_HISTORY_CTE}
SELECT SK_ID_CURR,
  CAST(sum(CASE WHEN SK_DPD > 0 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
  CAST(count(*) AS BIGINT) AS all_rows,
  (1.0 - CAST(sum(CASE WHEN SK_DPD > 0 THEN 1 ELSE 0 END) AS DOUBLE) / count(*)) * 100.0 AS POS_ONTIME_PCT
FROM current_history WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR"""

LOAN_SUMMARY_SQL = f"""WITH {CURRENT_HISTORY_CTE},
s AS (SELECT *, upper(trim(NAME_CONTRACT_STATUS, ' \t\n\r\f' || chr(11))) AS st FROM current_history
      WHERE SK_ID_PREV IS NOT NULL)
SELECT SK_ID_PREV,
  min(SK_ID_CURR) AS SK_ID_CURR,
  CAST(count(MONTHS_BALANCE) AS BIGINT) AS months,
  min(MONTHS_BALANCE) AS first_month,
  max(MONTHS_BALANCE) AS last_month,
  CAST(coalesce(max(SK_DPD), 0) AS BIGINT) AS max_dpd,
  CAST(sum(CASE WHEN SK_DPD > 0 THEN 1 ELSE 0 END) AS BIGINT) AS late_months,
  (max(CASE WHEN MONTHS_BALANCE IS NOT NULL THEN struct_pack(m := MONTHS_BALANCE, t := st) END)).t
    AS last_status
FROM s GROUP BY SK_ID_PREV"""

MONTHLY_DELINQUENCY_SQL = f"""WITH {CURRENT_HISTORY_CTE}
SELECT MONTHS_BALANCE,
  CAST(count(*) AS BIGINT) AS loan_months,
  CAST(count(DISTINCT SK_ID_PREV) AS BIGINT) AS loans,
  CAST(sum(CASE WHEN SK_DPD > 0 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
  100.0 * sum(CASE WHEN SK_DPD > 0 THEN 1 ELSE 0 END) / count(*) AS late_pct,
  avg(SK_DPD) AS mean_dpd,
  CAST(coalesce(sum(SK_DPD_DEF), 0) AS BIGINT) AS total_dpd_def
FROM current_history WHERE MONTHS_BALANCE IS NOT NULL GROUP BY MONTHS_BALANCE"""

LOAN_STACKING_SQL = f"""WITH {CURRENT_HISTORY_CTE},
loans AS (SELECT SK_ID_CURR, SK_ID_PREV, min(MONTHS_BALANCE) AS a, max(MONTHS_BALANCE) AS b FROM current_history
          WHERE SK_ID_CURR IS NOT NULL AND SK_ID_PREV IS NOT NULL AND MONTHS_BALANCE IS NOT NULL GROUP BY ALL),
months AS (SELECT SK_ID_CURR, month, count(*) AS n FROM (
           SELECT SK_ID_CURR, unnest(generate_series(a, b)) AS month FROM loans) GROUP BY ALL),
apps AS (SELECT DISTINCT SK_ID_CURR, TARGET FROM loan_applications)
SELECT m.SK_ID_CURR,
  CAST((SELECT count(*) FROM loans l WHERE l.SK_ID_CURR = m.SK_ID_CURR) AS BIGINT) AS loans,
  CAST(max(n) AS BIGINT) AS peak_loans,
  (min(struct_pack(n := -n, month := month))).month AS peak_month,
  CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS stacked_months,
  any_value(TARGET) AS TARGET
FROM months m LEFT JOIN apps ON m.SK_ID_CURR = apps.SK_ID_CURR GROUP BY m.SK_ID_CURR"""

POS_ROLL_RATES_SQL = f"""WITH {CURRENT_HISTORY_CTE},
m AS (SELECT SK_ID_PREV, MONTHS_BALANCE, max(SK_DPD) AS dpd FROM current_history
      WHERE SK_ID_PREV IS NOT NULL AND MONTHS_BALANCE IS NOT NULL AND SK_DPD IS NOT NULL GROUP BY ALL),
b AS (SELECT *, CASE WHEN dpd <= 0 THEN '0' WHEN dpd < 30 THEN '1-29' WHEN dpd < 60 THEN '30-59'
                WHEN dpd < 90 THEN '60-89' ELSE '90+' END AS band FROM m),
moves AS (SELECT a.band AS from_band, n.band AS to_band, count(*) AS moves FROM b a
          JOIN b n ON a.SK_ID_PREV = n.SK_ID_PREV AND n.MONTHS_BALANCE = a.MONTHS_BALANCE + 1 GROUP BY ALL)
SELECT from_band, to_band, CAST(moves AS BIGINT) AS moves,
  100.0 * moves / sum(moves) OVER (PARTITION BY from_band) AS share_pct FROM moves"""

POS_VINTAGE_CURVES_SQL = f"""WITH {CURRENT_HISTORY_CTE},
r AS (SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD, min(MONTHS_BALANCE) OVER (PARTITION BY SK_ID_PREV) AS vintage
      FROM current_history WHERE SK_ID_PREV IS NOT NULL AND MONTHS_BALANCE IS NOT NULL),
ages AS (SELECT DISTINCT vintage, MONTHS_BALANCE - vintage AS age FROM r)
SELECT a.vintage, a.age, CAST(count(DISTINCT r.SK_ID_PREV) AS BIGINT) AS loans,
  CAST(count(DISTINCT CASE WHEN r.SK_DPD >= 30 AND r.MONTHS_BALANCE - r.vintage <= a.age THEN r.SK_ID_PREV END) AS BIGINT)
    AS late_loans,
  100.0 * late_loans / loans AS late_pct
FROM ages a JOIN r ON r.vintage = a.vintage GROUP BY a.vintage, a.age"""

CONTRACT_STATUS_COUNTS_SQL = f"""WITH {CURRENT_HISTORY_CTE}
SELECT upper(trim(NAME_CONTRACT_STATUS, ' \t\n\r\f' || chr(11))) AS status,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT SK_ID_PREV) AS BIGINT) AS loans
FROM current_history GROUP BY 1"""

POS_FEED_QUALITY_SQL = f"""WITH {CURRENT_HISTORY_CTE},
d AS (SELECT DISTINCT * FROM pos_cash_balance)
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM pos_cash_balance) AS stored_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM pos_cash_balance) - (SELECT count(*) FROM d) AS exact_repeats,
  (SELECT count(*) FROM d) - (SELECT count(*) FROM current_history) AS superseded_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM pos_cash_balance WHERE SK_ID_CURR IS NULL) AS null_customer,
  (SELECT CAST(count(*) AS BIGINT) FROM pos_cash_balance WHERE SK_ID_PREV IS NULL) AS null_loan,
  (SELECT CAST(count(*) AS BIGINT) FROM pos_cash_balance WHERE MONTHS_BALANCE IS NULL) AS null_month,
  (SELECT CAST(count(*) AS BIGINT) FROM d WHERE MONTHS_BALANCE IS NOT NULL
     AND REPORTED_AT >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
        + to_months(CAST(MONTHS_BALANCE + 1 AS INTEGER)) + INTERVAL 30 DAY) AS late_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM pos_cash_balance WHERE SK_DPD < 0 OR SK_DPD_DEF < 0)
    AS negative_dpd"""

TOP_DELINQUENT_CUSTOMERS_SQL = f"""WITH {CURRENT_HISTORY_CTE}, {HISTORY_FEATURES_CTE},
top AS (SELECT * FROM history_features ORDER BY SK_DPD_SUM DESC, SK_ID_CURR ASC LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY SK_DPD_SUM DESC, SK_ID_CURR ASC) AS INTEGER) AS rank,
  SK_ID_CURR, SK_DPD_SUM, SK_DPD_MAX, POS_LOAN_COUNT,
  CAST(CASE WHEN SK_ID_CURR IN (SELECT SK_ID_CURR FROM loan_applications) THEN 1 ELSE 0 END AS INTEGER)
    AS has_application
FROM top"""
