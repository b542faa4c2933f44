"""Small hand-made tables with the edge cases the operators must handle.

All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from posrisk.schema import APPLICATION_SCHEMA, POS_SCHEMA

T0 = dt.datetime(2025, 1, 15, tzinfo=dt.timezone.utc)
INF = float("inf")


def pos_rows():
    """(SK_ID_PREV, SK_ID_CURR, MONTHS_BALANCE, SK_DPD, SK_DPD_DEF) with edge cases."""
    return [
        (10, 1, -3, 0, 0),
        (10, 1, -2, 5, 0),
        (11, 1, -2, 0, 0),       # two loans in one month
        (11, 1, -1, 15, 10),
        (20, 2, -24, 30, 30),
        (20, 2, -23, None, None),  # unknown days past due counts as on time
        (30, 3, -12, None, None),  # only unknown values
        (60, 6, None, 0, 0),       # no known month
        (90, 9, -5, 0, 0),         # history without an application
        (99, None, -1, 7, 7),      # unknown customer
    ]


def pos_frame(spark, rows=None, reported_at=T0):
    data = [
        (p, c, m, 12.0, 6.0, "Active", d, dd, reported_at) for (p, c, m, d, dd) in (rows or pos_rows())
    ]
    return spark.createDataFrame(data, POS_SCHEMA)


def app_rows():
    """(SK_ID_CURR, TARGET, AMT_ANNUITY, DAYS_EMPLOYED, CNT_FAM_MEMBERS)."""
    return [
        (1, 0, 10000.0, -1000, 1.0),
        (2, 1, 20000.0, 365243, 3.0),
        (3, 0, None, -3000, 2.0),
        (4, 0, 40000.0, None, None),
        (5, 1, INF, -200, 1.0),
        (6, 0, 30000.0, 365243, 2.0),
    ]


def app_frame(spark, rows=None):
    names = [f.name for f in APPLICATION_SCHEMA.fields]
    out = []
    for key, target, annuity, employed, fam in rows or app_rows():
        row = {n: None for n in names}
        row.update(
            SK_ID_CURR=key,
            TARGET=target,
            NAME_CONTRACT_TYPE="Cash loans",
            CODE_GENDER="F",
            AMT_INCOME_TOTAL=100000.0 + key,
            AMT_CREDIT=200000.0,
            AMT_ANNUITY=annuity,
            DAYS_BIRTH=-12000 - key,
            DAYS_EMPLOYED=employed,
            CNT_CHILDREN=0,
            CNT_FAM_MEMBERS=fam,
            NAME_INCOME_TYPE="Salaried",
            REGION_RATING_CLIENT=2,
        )
        out.append(tuple(row[n] for n in names))
    return spark.createDataFrame(out, APPLICATION_SCHEMA)
