"""Tables that grow by whole merges.

Each merge has a folder of its own, with one Spark write per kind of rows.  The
folder is marked when all of them are complete, and readers take marked merges
only, so a merge that stops part way is never seen and can simply be run again.
Nothing is ever rewritten: a later merge holds newer versions of what it
changed, and readers pick the newest version of each key.  One writer at a time
may merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MERGE = "merge"
KIND = "kind"
_COMPLETE = "_SUCCESS"


class MergeLog:
    """Rows of several kinds under one root; ``schemas`` gives the columns of each kind."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas

    def _path(self, name: str):
        """A path under the root, and its file system."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _merges(self) -> list[tuple[int, bool]]:
        """Number of every merge begun so far, and whether it is complete."""
        pattern, fs = self._path(f"{MERGE}=*")
        numbers = [int(f.getPath().getName().split("=")[1]) for f in fs.globStatus(pattern) or []]
        return [(n, fs.exists(self._path(f"{MERGE}={n}/{_COMPLETE}")[0])) for n in sorted(numbers)]

    def _read(self, kind: str, merges: list[int]) -> DataFrame:
        full = T.StructType([*self.schemas[kind].fields, T.StructField(MERGE, T.LongType()), T.StructField(KIND, T.StringType())])
        if not merges:
            return self.spark.createDataFrame([], full).drop(KIND)
        paths = [f"{self.root}/{MERGE}={n}/{KIND}={kind}" for n in merges]
        return self.spark.read.schema(full).option("basePath", self.root).parquet(*paths).drop(KIND)

    def is_empty(self) -> bool:
        """True before the first complete merge."""
        return not any(complete for _, complete in self._merges())

    def read(self, kind: str) -> DataFrame:
        """All rows of a kind from complete merges, with their merge number."""
        return self._read(kind, [n for n, complete in self._merges() if complete])

    def begin(self) -> int:
        """The number of a new merge."""
        return max((n for n, _ in self._merges()), default=0) + 1

    def write(self, number: int, kind: str, rows: DataFrame) -> DataFrame:
        """Write the rows of a kind in a merge that is not complete yet, and read them back."""
        rows.select(*self.schemas[kind].fieldNames()).write.parquet(f"{self.root}/{MERGE}={number}/{KIND}={kind}")
        return self._read(kind, [number]).drop(MERGE)

    def complete(self, number: int) -> None:
        """Let readers see the merge."""
        path, fs = self._path(f"{MERGE}={number}/{_COMPLETE}")
        fs.create(path).close()
