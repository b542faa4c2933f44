"""Incremental loading of uploaded application lines.

``merge(batch)`` adds the delivered lines, and the parsed lines of the files
they belong to, in one merge (see ``merge_log``).  A file is always parsed from
all of its lines so far, so one whose lines arrive over several batches, or
whose re-delivery arrives before its first delivery, ends up with the same rows
as in a one-shot load.  Other files are not touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posrisk.schema import INTAKE_SCHEMA
from posrisk.session import checkpoint_root
from posrisk.sources import uploads as U
from posrisk.sources.tables import conform
from posrisk.streaming.merge_log import MERGE, MergeLog


class UploadStore:
    def __init__(self, spark: SparkSession, root: str):
        parsed = U.classify_lines(spark.createDataFrame([], INTAKE_SCHEMA)).schema
        self.log = MergeLog(spark, root, {"lines": INTAKE_SCHEMA, "parsed": parsed})
        checkpoint_root(spark)

    def merge(self, batch: DataFrame) -> None:
        """Apply one batch of delivered lines (idempotent)."""
        new = conform(batch, INTAKE_SCHEMA).checkpoint(eager=True)
        if new.isEmpty():
            return
        earlier = self.log.read("lines").drop(MERGE).join(new.select(U.FILE).distinct(), U.FILE, "left_semi")
        lines = earlier.unionByName(new).dropDuplicates([U.FILE, U.LINE_NO, U.RECEIVED])
        number = self.log.begin()
        self.log.write(number, "lines", new)
        self.log.write(number, "parsed", U.classify_lines(lines.checkpoint(eager=True)))
        self.log.complete(number)

    def classified(self) -> DataFrame:
        """The parsed lines of each file, as of the last merge that had lines of it."""
        latest = self.log.read("lines").groupBy(U.FILE).agg(F.max(MERGE).alias(MERGE))
        return self.log.read("parsed").join(latest, [U.FILE, MERGE]).drop(MERGE)

    def applications(self) -> DataFrame:
        return U.typed_applications(self.classified())

    def quarantine(self) -> DataFrame:
        return U.quarantine(self.classified())
