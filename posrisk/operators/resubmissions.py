"""What applicants changed when they applied again.

Each submission is compared with the same applicant's one before it.  The
submissions are numbered over the whole table and joined by number, so an
applicant who applied very often never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posrisk.functions.ranking import ranked_positions
from posrisk.schema import KEY


def changed_values(rows: DataFrame, order: Sequence[str], columns: Sequence[str], keep: Sequence[str] = (), key: str = KEY) -> DataFrame:
    """One row per later submission and column whose value differs from the submission before.

    ``order`` puts the submissions of a key in sequence; ``keep`` names the
    columns that identify a submission.  Two NULLs are equal, a NULL differs
    from any value.  Numbers and texts come in columns of their own.
    """
    known = rows.where(F.col(key).isNotNull())
    ranked = ranked_positions(known, [F.col(c) for c in (key, *order)], "_pos")
    before = ranked.select((F.col("_pos") + 1).alias("_pos"), F.col(key).alias("_key"), F.struct(*columns).alias("_old"))
    pairs = ranked.join(before, "_pos").where(F.col("_key") == F.col(key))
    cells = []
    for c in columns:
        old, new = F.col("_old").getField(c), F.col(c)
        is_text = isinstance(rows.schema[c].dataType, T.StringType)
        number = lambda value: F.lit(None).cast("double") if is_text else value.cast("double")
        text = lambda value: value if is_text else F.lit(None).cast("string")
        cell = F.struct(
            F.lit(c).alias("column_name"),
            number(old).alias("old_number"),
            number(new).alias("new_number"),
            text(old).alias("old_text"),
            text(new).alias("new_text"),
        )
        cells.append(F.when(~old.eqNullSafe(new), cell))
    return pairs.select(key, *keep, F.inline(F.array_compact(F.array(*cells))))
