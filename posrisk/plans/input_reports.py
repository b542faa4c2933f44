"""Profiles of the raw inputs and of the modelling table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from posrisk.operators import profile as P
from posrisk.plans.inputs import modelling_table_of
from posrisk.plans.modelling_jobs import MODELLING_TABLE_CTE
from posrisk.schema import KEY, LABEL
from posrisk.sources.tables import (
    APPLICATIONS,
    INTAKE,
    POS_BALANCE,
    is_missing,
    read_applications,
    read_csv_cells,
    read_intake,
    read_pos_balance,
)


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.input_profile(read_applications(spark, data_dir), read_pos_balance(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [
        P.shape(read_applications(spark, data_dir), APPLICATIONS),
        P.shape(read_pos_balance(spark, data_dir), POS_BALANCE),
        P.shape(read_intake(spark, data_dir), INTAKE),
        P.shape(modelling_table_of(spark, data_dir), "modelling_table"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def target_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.value_counts(read_applications(spark, data_dir, [LABEL]), LABEL)


def overall_default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.positive_rate(read_applications(spark, data_dir, [LABEL]))


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.history_coverage(
        read_applications(spark, data_dir, [KEY]), read_pos_balance(spark, data_dir, [KEY])
    )


def approx_history_coverage(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ distinct count (relative standard deviation 0.5%, so 2% is four deviations)."""
    return P.history_coverage(
        read_applications(spark, data_dir, [KEY]),
        read_pos_balance(spark, data_dir, [KEY]),
        approx_rsd=rsd,
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.null_profile(
        [(APPLICATIONS, read_applications(spark, data_dir)), (POS_BALANCE, read_pos_balance(spark, data_dir))]
    )


def csv_profile(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Width, rows and missing cells of CSV files as they are stored, unknown columns included.

    ``files`` gives the path of each file (or folder of part files) by name.
    """
    out = None
    for name, path in files.items():
        part = P.cell_profile(read_csv_cells(spark, path), name, is_missing)
        out = part if out is None else out.unionByName(part)
    return out


def history_flag_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.flag_share(modelling_table_of(spark, data_dir))


def propensity_score_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.value_range(modelling_table_of(spark, data_dir))


# --- SQL statements of the same results, over the input tables -------------

def _null_union(table: str, cols: list[tuple[str, bool]]) -> str:
    parts = []
    for c, is_double in cols:
        cond = f"{c} IS NULL" + (f" OR isnan({c})" if is_double else "")
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
            f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS missing_cells, "
            f"100.0 * count(*) FILTER (WHERE {cond}) / count(*) AS missing_pct FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


def _columns(schema) -> list[tuple[str, bool]]:
    return [(f.name, f.dataType.typeName() == "double") for f in schema.fields]


def _sql_constants():
    from posrisk.schema import APPLICATION_SCHEMA, POS_SCHEMA

    null_sql = _null_union("loan_applications", _columns(APPLICATION_SCHEMA)) + "\nUNION ALL\n" + _null_union(
        "pos_cash_balance", _columns(POS_SCHEMA)
    )
    missing_terms = " + ".join(
        f"count(*) FILTER (WHERE {c} IS NULL" + (f" OR isnan({c})" if d else "") + ")"
        for c, d in _columns(POS_SCHEMA)
    )
    return null_sql, missing_terms


NULL_PROFILE_SQL, _HISTORY_MISSING_TERMS = _sql_constants()

INPUT_PROFILE_SQL = f"""SELECT
  CAST(count(*) AS BIGINT) AS applications,
  26 AS application_columns,
  CAST(count(*) FILTER (WHERE TARGET = 1) AS BIGINT) AS defaults,
  CAST(count(*) FILTER (WHERE TARGET = 0) AS BIGINT) AS non_defaults,
  100.0 * avg(TARGET) AS default_rate_pct,
  (SELECT CAST(count(DISTINCT SK_ID_CURR) AS BIGINT) FROM pos_cash_balance) AS history_customers,
  100.0 * (SELECT count(DISTINCT SK_ID_CURR) FROM pos_cash_balance) / count(*) AS coverage_pct,
  CAST(count(*) FILTER (WHERE TARGET IS NULL) AS BIGINT) AS target_missing,
  (SELECT CAST({_HISTORY_MISSING_TERMS} AS BIGINT) FROM pos_cash_balance) AS history_missing_cells
FROM loan_applications"""

TARGET_VALUE_COUNTS_SQL = """SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, TARGET) AS INTEGER) AS position,
  TARGET, CAST(count(*) AS BIGINT) AS count
FROM loan_applications WHERE TARGET IS NOT NULL GROUP BY TARGET"""

OVERALL_DEFAULT_RATE_SQL = """SELECT CAST(count(TARGET) AS BIGINT) AS labelled_rows,
  100.0 * avg(TARGET) AS default_rate_pct FROM loan_applications"""

HISTORY_COVERAGE_SQL = """SELECT
  (SELECT CAST(count(DISTINCT SK_ID_CURR) AS BIGINT) FROM pos_cash_balance) AS history_customers,
  (SELECT CAST(count(*) AS BIGINT) FROM loan_applications) AS applications,
  100.0 * (SELECT count(DISTINCT SK_ID_CURR) FROM pos_cash_balance)
        / (SELECT count(*) FROM loan_applications) AS coverage_pct,
  (SELECT CAST(count(DISTINCT SK_ID_CURR) AS BIGINT) FROM pos_cash_balance
    WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM loan_applications)) AS matched_customers"""

HISTORY_FLAG_SHARE_SQL = f"""WITH {MODELLING_TABLE_CTE}
SELECT CAST(count(*) AS BIGINT) AS applicants,
  CAST(count(*) FILTER (WHERE HAS_POS_HISTORY = 1) AS BIGINT) AS with_history,
  100.0 * count(*) FILTER (WHERE HAS_POS_HISTORY = 1) / count(*) AS with_history_pct
FROM modelling_table"""

PROPENSITY_SCORE_RANGE_SQL = f"""WITH {MODELLING_TABLE_CTE}
SELECT min(BNPL_PROPENSITY_SCORE) AS min_score, max(BNPL_PROPENSITY_SCORE) AS max_score
FROM modelling_table"""

TABLE_SHAPE_SQL = f"""WITH {MODELLING_TABLE_CTE}
SELECT 'loan_applications' AS table_name, CAST(count(*) AS BIGINT) AS rows, 26 AS columns FROM loan_applications
UNION ALL SELECT 'pos_cash_balance', CAST(count(*) AS BIGINT), 9 FROM pos_cash_balance
UNION ALL SELECT 'application_intake', CAST(count(*) AS BIGINT), 4 FROM application_intake
UNION ALL SELECT 'modelling_table', CAST(count(*) AS BIGINT), 23 FROM modelling_table"""
