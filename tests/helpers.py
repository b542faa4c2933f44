"""Comparison helpers for tests: Spark results against DuckDB SQL or Python."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def canonical(rows, digits: int = 6):
    """Rows as sorted tuples with floats rounded and dates/timestamps as text."""

    def norm(v):
        if v is None:
            return "NULL"
        if isinstance(v, float):
            if math.isnan(v):
                return "NaN"
            if math.isinf(v):
                return str(v)
            return round(v, digits) + 0.0
        if isinstance(v, dt.datetime):
            if v.tzinfo is not None:
                v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            return v.isoformat()
        if isinstance(v, dt.date):
            return v.isoformat()
        return v

    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple(str(x) for x in t))


def duck(data_dir: str, sql: str, tables=("loan_applications", "pos_cash_balance", "application_intake", "application_dates")):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def assert_same(spark_df, sql_result):
    cols, rows = sql_result
    assert spark_df.columns == list(cols), (spark_df.columns, cols)
    got = canonical([tuple(r) for r in spark_df.collect()])
    want = canonical(rows)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:3]
