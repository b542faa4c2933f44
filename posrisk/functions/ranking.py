"""Global positions in a sort order without a single-task window.

A window ``row_number() over (order by ...)`` with no partition runs in one
task.  ``ranked_positions`` instead range-partitions the rows on the sort
key (Spark samples the key to pick balanced ranges, and a tie-breaking
column spreads hot values over several ranges), sorts each range, numbers
rows inside it, and adds the row count of all earlier ranges.  The offsets
table has one row per range partition, so broadcasting it is bounded.  The
numbered rows are checkpointed to the shared folder so counts and positions
are read from one evaluation, whatever the input's row order.

Where only the values at a few ranks are wanted, ``values_near`` finds them
without sorting or shuffling the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from posrisk.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits

#: A quantile sketch is off by at most 1 / _ACCURACY of the rows; values are counted one by one within _MARGIN.
_ACCURACY = 10_000
_MARGIN = 10 / _ACCURACY


def values_near(cells: DataFrame, group: str, value: str, shares: Sequence[float]) -> DataFrame:
    """Exact ranks of each group's values around some shares of its rows.

    One row per distinct value with ``_n`` rows in its group, of which those
    with ranks above ``_before`` and up to ``_upto`` hold the value.  All
    ranks within one of share x n are covered.  A quantile sketch says between
    which values these ranks lie; there values are counted one by one, and
    elsewhere all together.  So at most a few thousandths of the rows per
    share leave the tasks that read them.  NULL values are left out.
    """
    known = cells.where(F.col(value).isNotNull())
    ends = [min(1.0, max(0.0, share + side)) for share in shares for side in (-_MARGIN, _MARGIN)]
    sketch = known.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx(value, ends, _ACCURACY).alias("_ends")
    )
    near = F.lit(False)
    for i in range(0, len(ends), 2):
        near = near | F.col(value).between(F.col("_ends")[i], F.col("_ends")[i + 1])
    end_below = F.array_max(F.filter("_ends", lambda end: end < F.col(value)))
    counted = (
        known.join(F.broadcast(sketch), group)  # groups are columns or models: few
        .groupBy(group, "_n", F.when(near, F.col(value)).otherwise(end_below).alias(value), (~near).alias("_others"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    upto = F.sum("_rows").over(Window.partitionBy(group).orderBy(value, "_others"))
    ranked = counted.withColumn("_upto", upto).withColumn("_before", F.col("_upto") - F.col("_rows"))
    return ranked.where(~F.col("_others")).select(group, value, "_n", "_before", "_upto")


def _partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(conf))


def ranked_positions(
    df: DataFrame,
    order: Sequence[Column],
    out: str = "_pos",
    partition_by: Sequence[str] = (),
    num_ranges: int | None = None,
    spread_ties: bool = False,
) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order``.

    With ``partition_by`` the position restarts at 1 in every group (the
    groups lead the sort key, so each group is a contiguous run of ranges).
    Groups are meant to be few, such as classes or models: their starts are
    broadcast.
    Ties in ``order`` get distinct, arbitrary positions; callers that need
    a deterministic answer end ``order`` with a unique key.  Callers whose
    answer does not depend on the order among ties (medians, mid-ranks) set
    ``spread_ties``: a random last sort key then lets one heavily repeated
    value span many ranges instead of filling one task.
    """
    keys = [F.col(c) for c in partition_by] + list(order)
    if spread_ties:
        keys.append(F.rand(42))
    n = num_ranges or _partitions(df)
    mid = "_mid"
    pid = "_range_id"
    numbered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(mid, F.monotonically_increasing_id())
        .withColumn(pid, F.shiftright(F.col(mid), _LOCAL_BITS))
    )
    # Range bounds come from sampling, and row numbers from the order inside
    # each range, so the numbered rows are checkpointed once: the per-range
    # counts and the positions must come from the same evaluation.
    checkpoint_root(df.sparkSession)
    numbered = numbered.checkpoint(eager=True)
    counts = numbered.groupBy(pid).agg(F.count(F.lit(1)).alias("_range_rows"))
    w = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(pid, F.coalesce(F.sum("_range_rows").over(w), F.lit(0)).alias("_offset"))
    local = F.col(mid).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    pos = numbered.join(F.broadcast(offsets), pid).withColumn(out, F.col("_offset") + local + 1)
    pos = pos.drop(mid, pid, "_offset")
    if partition_by:
        # One row per group: classes, columns or models, not keys.
        starts = pos.groupBy(*partition_by).agg(F.min(out).alias("_group_start"))
        pos = pos.join(F.broadcast(starts), list(partition_by)).withColumn(
            out, F.col(out) - F.col("_group_start") + 1
        ).drop("_group_start")
    return pos
