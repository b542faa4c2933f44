"""Incrementally maintained per-customer history features.

``merge(batch)`` applies newly delivered POS balance rows, including late rows
and restatements of any age:

1. the customers are found whose features the batch can change: those in it,
   and those with earlier rows of the same loans;
2. their features are computed again from all rows of their loans, earlier ones
   and new ones;
3. the new rows and the changed features are added in one merge (see
   ``merge_log``).

Only the batch and the changed customers are written, however large the store
is.  Merging a batch again changes no feature, since exact repeats count once.
That makes a streaming ``foreachBatch`` sink exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posrisk.operators.history import current_history, history_features
from posrisk.schema import HISTORY_FEATURE_SCHEMA, HISTORY_FEATURES, KEY, LOAN, POS_SCHEMA
from posrisk.session import checkpoint_root
from posrisk.sources.tables import conform
from posrisk.streaming.merge_log import MERGE, MergeLog


def newest_per_key(rows: DataFrame, key: str) -> DataFrame:
    """The row of each key from the latest merge."""
    others = F.struct(*[c for c in rows.columns if c not in (key, MERGE)])
    return rows.groupBy(key).agg(F.max_by(others, F.col(MERGE)).alias("_row")).select(key, "_row.*")


class HistoryFeatureStore:
    def __init__(self, spark: SparkSession, root: str):
        self.log = MergeLog(spark, root, {"delivered": POS_SCHEMA, "features": HISTORY_FEATURE_SCHEMA})
        checkpoint_root(spark)

    def current(self) -> DataFrame:
        """The current history of all merged rows."""
        return current_history(self.log.read("delivered").drop(MERGE))

    def features(self) -> DataFrame:
        """The 12 features per customer."""
        return newest_per_key(self.log.read("features"), KEY).where(F.col(HISTORY_FEATURES[0]).isNotNull())

    def merge(self, batch: DataFrame) -> None:
        """Apply one delivery batch (idempotent)."""
        batch = conform(batch, POS_SCHEMA)
        if batch.isEmpty():
            return
        first = self.log.is_empty()
        earlier = self.log.read("delivered").drop(MERGE)
        number = self.log.begin()
        new = self.log.write(number, "delivered", batch)
        self.log.write(number, "features", history_features(current_history(new)) if first else self._changed(earlier, new))
        self.log.complete(number)

    def _changed(self, earlier: DataFrame, new: DataFrame) -> DataFrame:
        """Features of the customers that ``new`` can change; one left without history has no values."""
        rows = earlier.unionByName(new)
        # Who has rows of which loan: far fewer than loan-months, and all that is needed to find the rows to read.
        owners = rows.where(F.col(LOAN).isNotNull() & F.col(KEY).isNotNull()).select(LOAN, KEY).distinct()
        owners = owners.checkpoint(eager=True)
        changed = owners.join(new.select(LOAN).distinct(), LOAN, "left_semi").select(KEY).unionByName(new.select(KEY))
        changed = changed.where(F.col(KEY).isNotNull()).distinct().checkpoint(eager=True)
        # Another customer's row, or one without a customer, may be the latest of a loan-month.
        loans = owners.join(changed, KEY, "left_semi").select(LOAN).distinct()
        needed = rows.join(loans, LOAN, "left_semi").unionByName(
            rows.where(F.col(LOAN).isNull()).join(changed, KEY, "left_semi").select(*rows.columns)
        )
        return changed.join(history_features(current_history(needed)), KEY, "left")
