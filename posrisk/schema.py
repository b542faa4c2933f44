"""Column names, feature sets and declared schemas of the loan-default study.

Every operator takes column names as parameters; the defaults below are the
names used by the application and POS balance tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "SK_ID_CURR"
LOAN = "SK_ID_PREV"
MONTH = "MONTHS_BALANCE"
LABEL = "TARGET"
DPD = "SK_DPD"
DPD_DEF = "SK_DPD_DEF"
STATUS = "NAME_CONTRACT_STATUS"
REPORTED_AT = "REPORTED_AT"
APPLIED_AT = "APPLIED_AT"
HISTORY_FLAG = "HAS_POS_HISTORY"
SCORE = "BNPL_PROPENSITY_SCORE"
SPLIT_FLAG = "IS_TEST"

# Value of DAYS_EMPLOYED that means "not employed".
DAYS_EMPLOYED_SENTINEL = 365243

# The seven traditional applicant attributes, in model order.
BASELINE_FEATURES = (
    "AMT_INCOME_TOTAL",
    "AMT_CREDIT",
    "AMT_ANNUITY",
    "DAYS_BIRTH",
    "DAYS_EMPLOYED",
    "CNT_CHILDREN",
    "CNT_FAM_MEMBERS",
)

# The twelve per-customer repayment-behaviour features, in model order.
HISTORY_FEATURES = (
    "POS_LOAN_COUNT",
    "POS_TOTAL_MONTHS",
    "POS_LOANS_PER_YEAR",
    "SK_DPD_MEAN",
    "SK_DPD_MAX",
    "SK_DPD_SUM",
    "SK_DPD_DEF_MEAN",
    "SK_DPD_DEF_MAX",
    "SK_DPD_DEF_SUM",
    "POS_ONTIME_PCT",
    "POS_MONTHS_SINCE_LAST",
    "POS_MONTHS_SINCE_FIRST",
)

# Baseline, then history, then the propensity score: the 20 enhanced inputs.
ENHANCED_FEATURES = BASELINE_FEATURES + HISTORY_FEATURES + (SCORE,)

FEATURE_SETS = {"baseline": BASELINE_FEATURES, "enhanced": ENHANCED_FEATURES}

# Propensity score: component -> (weight, inverted).
PROPENSITY_WEIGHTS = (
    ("POS_LOAN_COUNT", 0.3, False),
    ("POS_LOANS_PER_YEAR", 0.2, False),
    ("SK_DPD_MEAN", 0.3, False),
    ("POS_MONTHS_SINCE_LAST", 0.2, True),
)

# Prefixes that mark history columns to zero-fill after the left join.
HISTORY_PREFIXES = ("POS_", "SK_DPD")

# Substrings that tag a feature name as a history feature in reports.
HISTORY_TAGS = ("POS", "BNPL", "DPD")

APPLICATION_SCHEMA = T.StructType(
    [
        T.StructField("SK_ID_CURR", T.LongType()),
        T.StructField("TARGET", T.IntegerType()),
        T.StructField("NAME_CONTRACT_TYPE", T.StringType()),
        T.StructField("CODE_GENDER", T.StringType()),
        T.StructField("FLAG_OWN_CAR", T.StringType()),
        T.StructField("FLAG_OWN_REALTY", T.StringType()),
        T.StructField("CNT_CHILDREN", T.LongType()),
        T.StructField("AMT_INCOME_TOTAL", T.DoubleType()),
        T.StructField("AMT_CREDIT", T.DoubleType()),
        T.StructField("AMT_ANNUITY", T.DoubleType()),
        T.StructField("AMT_GOODS_PRICE", T.DoubleType()),
        T.StructField("NAME_INCOME_TYPE", T.StringType()),
        T.StructField("NAME_EDUCATION_TYPE", T.StringType()),
        T.StructField("NAME_FAMILY_STATUS", T.StringType()),
        T.StructField("NAME_HOUSING_TYPE", T.StringType()),
        T.StructField("DAYS_BIRTH", T.LongType()),
        T.StructField("DAYS_EMPLOYED", T.LongType()),
        T.StructField("DAYS_REGISTRATION", T.DoubleType()),
        T.StructField("DAYS_ID_PUBLISH", T.LongType()),
        T.StructField("OCCUPATION_TYPE", T.StringType()),
        T.StructField("CNT_FAM_MEMBERS", T.DoubleType()),
        T.StructField("REGION_RATING_CLIENT", T.LongType()),
        T.StructField("ORGANIZATION_TYPE", T.StringType()),
        T.StructField("EXT_SOURCE_1", T.DoubleType()),
        T.StructField("EXT_SOURCE_2", T.DoubleType()),
        T.StructField("EXT_SOURCE_3", T.DoubleType()),
    ]
)

# An uploaded application carries every application column except the label.
UPLOAD_SCHEMA = T.StructType([f for f in APPLICATION_SCHEMA.fields if f.name != LABEL])

POS_SCHEMA = T.StructType(
    [
        T.StructField("SK_ID_PREV", T.LongType()),
        T.StructField("SK_ID_CURR", T.LongType()),
        T.StructField("MONTHS_BALANCE", T.LongType()),
        T.StructField("CNT_INSTALMENT", T.DoubleType()),
        T.StructField("CNT_INSTALMENT_FUTURE", T.DoubleType()),
        T.StructField("NAME_CONTRACT_STATUS", T.StringType()),
        T.StructField("SK_DPD", T.LongType()),
        T.StructField("SK_DPD_DEF", T.LongType()),
        T.StructField("REPORTED_AT", T.TimestampType()),
    ]
)

INTAKE_SCHEMA = T.StructType(
    [
        T.StructField("FILE_NAME", T.StringType()),
        T.StructField("RECEIVED_AT", T.TimestampType()),
        T.StructField("LINE_NO", T.LongType()),
        T.StructField("LINE", T.StringType()),
    ]
)

DATES_SCHEMA = T.StructType(
    [T.StructField("SK_ID_CURR", T.LongType()), T.StructField("APPLIED_AT", T.TimestampType())]
)

HISTORY_FEATURE_SCHEMA = T.StructType(
    [T.StructField(KEY, T.LongType())]
    + [
        T.StructField(
            name,
            T.DoubleType()
            if name in ("POS_LOANS_PER_YEAR", "SK_DPD_MEAN", "SK_DPD_DEF_MEAN", "POS_ONTIME_PCT")
            else T.LongType(),
        )
        for name in HISTORY_FEATURES
    ]
)
