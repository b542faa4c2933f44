"""Uploaded application CSV files, delivered as raw lines, parsed with Spark.

Each upload is a comma-separated export of new applications.  Files arrive
as rows (FILE_NAME, RECEIVED_AT, LINE_NO, LINE); a file may be delivered
more than once, and only its earliest delivery is read.

Rules:

* one leading byte-order mark and trailing carriage returns are stripped;
* line 1 is the header: names bind columns case-insensitively, in any order;
* blank data lines are skipped (counted, neither loaded nor quarantined);
* fields follow CSV quoting (double quotes, doubled to escape) and are
  trimmed; the tokens empty, NA, nan, NaN and NULL are missing;
* double columns accept decimals, exponents and inf/Infinity/-inf;
  integer columns accept whole numbers only;
* a line is bad when its field count differs from the header's (or its
  quotes do not balance), a number does not parse, or the key is missing.

Parsing is one pass of built-in expressions (``from_csv`` plus pattern
checks); the only shuffle is the per-file aggregate that finds each file's
first delivery and header, joined back on the file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posrisk.schema import KEY, UPLOAD_SCHEMA

# Tokens that mean "missing" in an uploaded field (compared after trimming).
NULL_TOKENS = ("", "NA", "nan", "NaN", "NULL")

# Number formats accepted in uploaded fields.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INFINITY_PATTERN = r"^(?i)[+]?(inf|infinity)$"
NEG_INFINITY_PATTERN = r"^(?i)-(inf|infinity)$"

# A double-quoted CSV field, with "" as an escaped quote inside it.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'

_CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
}

FILE = "FILE_NAME"
RECEIVED = "RECEIVED_AT"
LINE_NO = "LINE_NO"
LINE = "LINE"


def clean_line(c: Column) -> Column:
    """Strip one leading byte-order mark and any trailing carriage returns."""
    return F.regexp_replace(F.regexp_replace(c, "^\ufeff", ""), "\r+$", "")


def header_names(header_line: Column) -> Column:
    """Lower-cased, trimmed, unquoted column names of a header line."""
    return F.transform(
        F.split(clean_line(header_line), ",", -1),
        lambda x: F.lower(F.trim(F.regexp_replace(x, '"', ""))),
    )


def field_count(line: Column) -> Column:
    """Number of fields, counting commas outside quoted sections."""
    return F.size(F.split(F.regexp_replace(line, _QUOTED_FIELD, "Q"), ",", -1))


def quotes_balanced(line: Column) -> Column:
    return F.pmod(F.length(line) - F.length(F.regexp_replace(line, '"', "")), F.lit(2)) == 0


def token(raw: Column) -> Column:
    """Trim a field and map the missing-value tokens to NULL."""
    t = F.trim(raw)
    return F.when(~t.isin(*NULL_TOKENS), t)


def typed_value(tok: Column, dtype: T.DataType) -> Column:
    """The token as ``dtype``; NULL when the token does not parse."""
    if isinstance(dtype, T.LongType):
        return F.when(tok.rlike(INTEGER_PATTERN), tok.try_cast("bigint"))
    if isinstance(dtype, T.DoubleType):
        return (
            F.when(tok.rlike(DECIMAL_PATTERN), tok.try_cast("double"))
            .when(tok.rlike(INFINITY_PATTERN), F.lit(float("inf")))
            .when(tok.rlike(NEG_INFINITY_PATTERN), F.lit(float("-inf")))
        )
    return tok


def first_deliveries(intake: DataFrame) -> DataFrame:
    """Per file: deliveries, earliest arrival and the header of the earliest delivery with one."""
    return intake.groupBy(FILE).agg(
        F.count_distinct(RECEIVED).alias("deliveries"),
        F.min(RECEIVED).alias("first_received"),
        F.min_by(F.col(LINE), F.when(F.col(LINE_NO) == 1, F.col(RECEIVED))).alias("_header"),
    )


def classify_lines(intake: DataFrame, schema: T.StructType = UPLOAD_SCHEMA, width: int | None = None) -> DataFrame:
    """Every data line of each file's first delivery, parsed and classified.

    Columns: FILE_NAME, LINE_NO, RECEIVED_AT, LINE (as delivered), status
    ('good', 'bad' or 'blank'), reason (for bad lines), then the typed
    ``schema`` columns (NULL unless the line is good).
    """
    files = first_deliveries(intake)
    names = header_names(F.col("_header"))
    if width is None:
        width = files.agg(F.max(F.size(names))).first()[0] or 0
    width = max(int(width), len(schema.fields)) + 1
    csv_schema = ", ".join(f"_f{i} STRING" for i in range(width))

    lines = (
        intake.join(files, FILE)
        .where((F.col(RECEIVED) == F.col("first_received")) & (F.col(LINE_NO) > 1))
        .withColumn("_names", names)
        .withColumn("_text", clean_line(F.col(LINE)))
    )
    # The parser reserves room for ``maxColumns`` fields on every call, so it
    # is sized to the widest header; lines with more fields than that (or
    # with unbalanced quotes) are bad anyway and are not parsed.
    options = dict(_CSV_OPTIONS, maxColumns=str(width + 64))
    parsed = F.from_csv(F.col("_text"), csv_schema, options)
    parsable = quotes_balanced(F.col("_text")) & (field_count(F.col("_text")) < F.lit(width))
    # ``monotonically_increasing_id() >= 0`` is always true.  Being
    # non-deterministic, it keeps the optimizer from pushing later filters
    # (on status, say) below this projection, which would copy the parse
    # into the filter once per column reference.
    barrier = F.monotonically_increasing_id() >= F.lit(0)
    fields = F.when(parsable & barrier, F.array(*[parsed.getField(f"_f{i}") for i in range(width)]))
    lines = lines.withColumn("_fields", fields)

    # Stage the parse (tokens, then typed values, then the line status) so each
    # projection stays small enough for whole-stage code generation.
    tokens = {}
    for f in schema.fields:
        idx = F.array_position(F.col("_names"), f.name.lower())
        tokens[f"_t_{f.name}"] = token(F.when(idx > 0, F.get(F.col("_fields"), (idx - 1).cast("int"))))
    lines = lines.withColumns(tokens)
    lines = lines.withColumns(
        {f"_v_{f.name}": typed_value(F.col(f"_t_{f.name}"), f.dataType) for f in schema.fields}
    )
    failures = [
        F.when(F.col(f"_t_{f.name}").isNotNull() & F.col(f"_v_{f.name}").isNull(), F.lit(f.name))
        for f in schema.fields
        if not isinstance(f.dataType, T.StringType)
    ]

    blank = F.trim(F.col("_text")) == ""
    unbalanced = ~quotes_balanced(F.col("_text"))
    count_off = field_count(F.col("_text")) != F.size(F.col("_names"))
    bad_numbers = F.concat_ws(",", *failures)
    reason = (
        F.when(blank, F.lit(None))
        .when(unbalanced, F.lit("unbalanced quotes"))
        .when(count_off, F.lit("field count"))
        .when(bad_numbers != "", F.concat(F.lit("bad number: "), bad_numbers))
        .when(F.col(f"_v_{KEY}").isNull(), F.lit("missing key"))
    )
    staged = lines.withColumn("reason", reason)
    status = F.when(blank, "blank").when(F.col("reason").isNotNull(), "bad").otherwise("good")
    good = F.col("status") == "good"
    return staged.withColumn("status", status).select(
        FILE,
        LINE_NO,
        RECEIVED,
        LINE,
        "status",
        "reason",
        *[F.when(good, F.col(f"_v_{f.name}")).cast(f.dataType).alias(f.name) for f in schema.fields],
    )


def typed_applications(classified: DataFrame, schema: T.StructType = UPLOAD_SCHEMA) -> DataFrame:
    """Good lines as typed application rows, keyed by (FILE_NAME, LINE_NO)."""
    return classified.where(F.col("status") == "good").select(FILE, LINE_NO, *[f.name for f in schema.fields])


def quarantine(classified: DataFrame) -> DataFrame:
    """Bad lines with their file, line number, delivered text and reason."""
    return classified.where(F.col("status") == "bad").select(FILE, LINE_NO, F.col(LINE).alias("text"), "reason")


def validation_report(intake: DataFrame, classified: DataFrame) -> DataFrame:
    """Per file: deliveries, first arrival, and line counts of the first delivery."""
    files = first_deliveries(intake).select(FILE, "deliveries", "first_received")
    counts = classified.groupBy(FILE).agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("status") == "blank").alias("blank_lines"),
        F.count_if(F.col("status") == "good").alias("good_lines"),
        F.count_if(F.col("status") == "bad").alias("bad_lines"),
    )
    out = files.join(counts, FILE, "left")
    return out.select(
        FILE,
        "deliveries",
        "first_received",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("data_lines", "blank_lines", "good_lines", "bad_lines")],
    )
