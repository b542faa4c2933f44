"""Readers for the study's input tables.

Parquet inputs are read by name and cast to the declared schema, so a file
written with slightly different physical types still yields the types the
operators expect.  ``require_inputs`` is the up-front existence check: a
missing input stops the run before any work starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posrisk.schema import (
    APPLICATION_SCHEMA,
    APPLIED_AT,
    BASELINE_FEATURES,
    DATES_SCHEMA,
    DPD,
    DPD_DEF,
    INTAKE_SCHEMA,
    KEY,
    LABEL,
    LOAN,
    MONTH,
    POS_SCHEMA,
)
from posrisk.sources.uploads import typed_value

APPLICATIONS = "loan_applications"
POS_BALANCE = "pos_cash_balance"
INTAKE = "application_intake"
DATES = "application_dates"

_SCHEMAS = {
    APPLICATIONS: APPLICATION_SCHEMA,
    POS_BALANCE: POS_SCHEMA,
    INTAKE: INTAKE_SCHEMA,
    DATES: DATES_SCHEMA,
}

#: Columns without which a table cannot be used: keys, the label, and what the features are made of.
REQUIRED = {KEY, LOAN, MONTH, LABEL, DPD, DPD_DEF, APPLIED_AT, *BASELINE_FEATURES}

#: Cells that mean "missing" in CSV exports, besides empty ones.
MISSING_MARKS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def table_path(data_dir: str, name: str) -> str:
    """Path of a table's parquet data; a ``.csv`` of the same name is the fallback in ``read_table``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def input_signature(spark: SparkSession, data_dir: str, *names: str) -> tuple:
    """(path, bytes, modification time) of every file under the named inputs.

    Two calls give the same signature only if no input file was added,
    removed or rewritten in between, which makes it a safe key for reusing
    tables derived from the inputs within a session.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in names:
        stored = table_path(data_dir, name)
        if not _exists(spark, stored):
            stored = f"{data_dir.rstrip('/')}/{name}.csv"
        path = jvm.org.apache.hadoop.fs.Path(stored)
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(out))


def require_inputs(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Raise ``FileNotFoundError`` naming every missing input table (parquet or CSV)."""
    missing = [
        n
        for n in names
        if not _exists(spark, table_path(data_dir, n)) and not _exists(spark, f"{data_dir.rstrip('/')}/{n}.csv")
    ]
    if missing:
        raise FileNotFoundError(
            "missing input tables under %s: %s" % (data_dir, ", ".join(missing))
        )


def require_columns(present: dict[str, str], schema: T.StructType) -> None:
    """Raise ``ValueError`` naming the declared columns that a table lacks and the analysis needs."""
    missing = [f.name for f in schema.fields if f.name in REQUIRED and f.name.lower() not in present]
    if missing:
        raise ValueError("missing required columns: " + ", ".join(missing))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, in declared order, cast to their types.

    A column that the table lacks is NULL, unless the analysis cannot do without it.
    """
    present = {c.lower(): c for c in df.columns}
    require_columns(present, schema)
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        value = F.col(src) if src is not None else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_csv_cells(spark: SparkSession, path: str) -> DataFrame:
    """Every column of a headed CSV file (or folder of them) as text, exactly as stored.

    Quoted fields may hold commas, doubled quotes and line breaks, and nothing
    is trimmed; an empty cell is NULL or ''.  A field may run over lines, so
    one file is read by one task: large inputs should come as many files.
    """
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def is_missing(cell: Column) -> Column:
    """True for an empty cell and for the usual marks of a missing value; 'N/A ' with a space is text."""
    return F.coalesce(cell.isin("", *MISSING_MARKS), F.lit(True))


def cell_value(cell: Column, dtype: T.DataType) -> Column:
    """A stored cell as ``dtype``.

    Text keeps its case, spaces and marks such as N/A; only an empty cell is
    NULL.  Floating-point columns keep NaN and infinities.  Integer columns
    also take whole numbers written as decimals (365243.0), which exports of
    columns with gaps contain.  Anything else that is not a number is NULL.
    """
    if isinstance(dtype, T.StringType):
        return F.when(cell != "", cell)
    text = F.trim(cell)
    if isinstance(dtype, T.DoubleType):
        return F.when(F.lower(text).isin("nan", "-nan"), F.lit(float("nan"))).otherwise(typed_value(text, dtype))
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        decimal = typed_value(text, T.DoubleType())
        whole = F.when((decimal == F.rint(decimal)) & (F.abs(decimal) < F.lit(2.0**53)), decimal.try_cast("bigint"))
        return F.coalesce(typed_value(text, T.LongType()), whole).try_cast(dtype)
    return F.when(~is_missing(text), text).try_cast(dtype)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV file (or folder of them) into ``schema``, binding columns by header name.

    Names bind in any order and case; further columns are left out, and a
    declared column that the header lacks is NULL unless the analysis needs it.
    """
    cells = read_csv_cells(spark, path)
    present = {c.strip().lstrip("\ufeff").lower(): c for c in cells.columns}
    require_columns(present, schema)
    cols = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        value = cell_value(F.col(f"`{source}`"), field.dataType) if source is not None else F.lit(None).cast(field.dataType)
        cols.append(value.alias(field.name))
    return cells.select(*cols)


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: list[str] | tuple[str, ...] | None = None
) -> DataFrame:
    """Read one input table; with ``columns`` only those are scanned.

    ``<name>.parquet`` is read when present; otherwise ``<name>.csv`` is read
    with ``read_csv_table`` (declared tables only).
    """
    schema = _SCHEMAS.get(name)
    parquet = table_path(data_dir, name)
    csv_path = f"{data_dir.rstrip('/')}/{name}.csv"
    if not _exists(spark, parquet) and schema is not None and _exists(spark, csv_path):
        df = read_csv_table(spark, csv_path, schema)
    else:
        df = spark.read.parquet(parquet)
        if schema is not None:
            df = conform(df, schema)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_applications(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_table(spark, data_dir, APPLICATIONS, columns)


def read_pos_balance(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_table(spark, data_dir, POS_BALANCE, columns)


def read_dates(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_table(spark, data_dir, DATES, columns)


def read_intake(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_table(spark, data_dir, INTAKE, columns)
