"""Upload parsing against a plain-Python reading of the same rules."""

from __future__ import annotations

import csv
import datetime as dt
import math
import re

import pytest

from posrisk.schema import UPLOAD_SCHEMA
from posrisk.sources import uploads as U

from helpers import canonical

T1 = dt.datetime(2025, 8, 1, 9, 0, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2025, 8, 2, 9, 0, tzinfo=dt.timezone.utc)

NAMES = [f.name for f in UPLOAD_SCHEMA.fields]


def _line(values: dict, order: list[str]) -> str:
    return ",".join(values.get(n, "") for n in order)


def _values(key: str, **over) -> dict:
    # Applicant values made up for the test.
    v = {n: "1" for n in NAMES}
    v.update(
        SK_ID_CURR=key, NAME_CONTRACT_TYPE="Cash loans", CODE_GENDER="F", FLAG_OWN_CAR="N",
        FLAG_OWN_REALTY="Y", AMT_INCOME_TOTAL="1.035e+05", AMT_CREDIT="250000", AMT_ANNUITY="12000.5",
        NAME_INCOME_TYPE="Salaried", OCCUPATION_TYPE="Drivers", ORGANIZATION_TYPE="N/A",
        EXT_SOURCE_1="NA", EXT_SOURCE_2="0.5", EXT_SOURCE_3="nan",
    )
    v.update(over)
    return v


def intake_rows():
    """Uploaded files made up for the test, covering each rule."""
    rows = []
    order = NAMES
    a = ["﻿" + ",".join(order) + "\r"]
    a.append(_line(_values("300001"), order) + "\r")
    a.append(_line(_values("300002", NAME_FAMILY_STATUS=" Married ", AMT_ANNUITY="inf"), order))
    a.append("   ")  # blank
    a.append(_line(_values("300003", CNT_CHILDREN="1.5"), order))  # not a whole number
    a.append(_line(_values("300004"), order) + ",extra")  # too many fields
    a.append(_line(_values("", AMT_CREDIT="3"), order))  # missing key
    a.append(_line(_values("300005", NAME_EDUCATION_TYPE='"Higher, incomplete"', AMT_GOODS_PRICE="-Infinity"), order))
    a.append(_line(_values("300006", DAYS_BIRTH="9O9"), order))  # unparsable number
    a.append('"unbalanced,' + _line(_values("300007"), order))
    for i, text in enumerate(a, 1):
        rows.append(("uploads/p/2025-08-01/apps_1.csv", T1, i, text))
    # Second file: shuffled, lower-case header; delivered twice (the later copy differs).
    order2 = list(reversed(NAMES))
    b = [",".join(n.lower() for n in order2), _line(_values("300010", AMT_CREDIT="1e3"), order2)]
    for i, text in enumerate(b, 1):
        rows.append(("uploads/q/2025-08-01/apps_2.csv", T1, i, text))
    b2 = [b[0], _line(_values("300010", AMT_CREDIT="999"), order2)]
    for i, text in enumerate(b2, 1):
        rows.append(("uploads/q/2025-08-01/apps_2.csv", T2, i, text))
    return rows


def python_parse(rows):
    """Plain-Python statement of the rules, for comparison."""
    files = {}
    for f, t, n, line in rows:
        files.setdefault(f, {}).setdefault(t, {})[n] = line
    good, bad, blank = [], [], []
    for f, deliveries in files.items():
        first = deliveries[min(deliveries)]
        header = first[1].lstrip("﻿").rstrip("\r")
        names = [h.strip().strip('"').lower() for h in header.split(",")]
        for n in sorted(k for k in first if k > 1):
            text = first[n].lstrip("﻿").rstrip("\r")
            if text.strip() == "":
                blank.append((f, n))
                continue
            if text.count('"') % 2:
                bad.append((f, n))
                continue
            fields = next(csv.reader([text], skipinitialspace=True))
            if len(fields) != len(names):
                bad.append((f, n))
                continue
            out, ok = [], True
            for field in UPLOAD_SCHEMA.fields:
                tok = fields[names.index(field.name.lower())].strip() if field.name.lower() in names else None
                if tok in ("", "NA", "nan", "NaN", "NULL"):
                    tok = None
                val = tok
                if tok is not None and field.dataType.typeName() == "long":
                    val = int(tok) if re.fullmatch(r"[+-]?[0-9]+", tok) else None
                elif tok is not None and field.dataType.typeName() == "double":
                    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", tok):
                        val = float(tok)
                    elif re.fullmatch(r"(?i)\+?(inf|infinity)", tok):
                        val = math.inf
                    elif re.fullmatch(r"(?i)-(inf|infinity)", tok):
                        val = -math.inf
                    else:
                        val = None
                if tok is not None and val is None:
                    ok = False
                out.append(val)
            if not ok or out[0] is None:
                bad.append((f, n))
            else:
                good.append((f, n, *out))
    return good, bad, blank


@pytest.fixture(scope="module")
def classified(spark):
    df = spark.createDataFrame(intake_rows(), "FILE_NAME string, RECEIVED_AT timestamp, LINE_NO long, LINE string")
    return df, U.classify_lines(df)


def test_matches_python_reading(classified):
    intake, c = classified
    good, bad, blank = python_parse(intake_rows())
    typed = U.typed_applications(c)
    assert canonical([tuple(r) for r in typed.collect()]) == canonical(good)
    assert sorted((r[0], r[1]) for r in U.quarantine(c).select("FILE_NAME", "LINE_NO").collect()) == sorted(bad)
    got_blank = sorted((r[0], r[1]) for r in c.where("status = 'blank'").select("FILE_NAME", "LINE_NO").collect())
    assert got_blank == sorted(blank)


def test_specific_values(classified):
    _, c = classified
    rows = {r["SK_ID_CURR"]: r for r in U.typed_applications(c).collect()}
    assert rows[300002]["NAME_FAMILY_STATUS"] == "Married" and rows[300002]["AMT_ANNUITY"] == math.inf
    assert rows[300005]["NAME_EDUCATION_TYPE"] == "Higher, incomplete"
    assert rows[300005]["AMT_GOODS_PRICE"] == -math.inf
    assert rows[300001]["EXT_SOURCE_1"] is None and rows[300001]["ORGANIZATION_TYPE"] == "N/A"
    assert rows[300010]["AMT_CREDIT"] == 1000.0  # first delivery wins; header order does not matter
    reasons = {r["LINE_NO"]: r["reason"] for r in U.quarantine(c).collect()}
    assert reasons[5] == "bad number: CNT_CHILDREN" and reasons[6] == "field count"
    assert reasons[7] == "missing key" and reasons[10] == "unbalanced quotes"


def test_validation_report_laws(classified):
    intake, c = classified
    rep = {r["FILE_NAME"]: r for r in U.validation_report(intake, c).collect()}
    for r in rep.values():
        assert r["good_lines"] + r["bad_lines"] + r["blank_lines"] == r["data_lines"]
    assert rep["uploads/q/2025-08-01/apps_2.csv"]["deliveries"] == 2
    assert rep["uploads/p/2025-08-01/apps_1.csv"]["blank_lines"] == 1


def test_real_uploads_laws(spark, sf001):
    from posrisk.sources.tables import read_intake

    intake = read_intake(spark, sf001)
    c = U.classify_lines(intake)
    rep = U.validation_report(intake, c)
    bad = rep.where("good_lines + bad_lines + blank_lines != data_lines").count()
    assert bad == 0
    assert U.typed_applications(c).where("SK_ID_CURR IS NULL").count() == 0


def test_csv_tables_bind_by_header(spark, scratch):
    """A CSV input (made up for the test) with shuffled, lower-case headers and missing-value tokens."""
    import os

    from posrisk.sources.tables import read_applications, require_inputs

    order = ["target", "amt_annuity", "sk_id_curr", "days_employed", "name_income_type"]
    others = ["cnt_children", "amt_income_total", "amt_credit", "days_birth", "cnt_fam_members"]
    lines = ["1, inf ,5,365243,Salaried", "0,NA,6,-100, Retired ", "0,12.5,7,1.5,"]
    lines = [",".join(order + others), *(line + ",0,1e5,2e5,-9000,1" for line in lines)]
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    with open(os.path.join(folder, "loan_applications.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    require_inputs(spark, folder, "loan_applications")
    rows = {r["SK_ID_CURR"]: r for r in read_applications(spark, folder).collect()}
    assert rows[5]["AMT_ANNUITY"] == math.inf and rows[5]["TARGET"] == 1 and rows[5]["DAYS_EMPLOYED"] == 365243
    assert rows[6]["AMT_ANNUITY"] is None and rows[6]["NAME_INCOME_TYPE"] == " Retired "  # text stays as stored
    assert rows[7]["DAYS_EMPLOYED"] is None and rows[7]["NAME_INCOME_TYPE"] is None
    assert all(r["AMT_CREDIT"] == 2e5 for r in rows.values())
    with pytest.raises(FileNotFoundError):
        require_inputs(spark, folder, "pos_cash_balance")
