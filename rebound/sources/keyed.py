"""A Parquet table that batches can change by key.

Rows are dealt into buckets by a hash of their key.  A batch rewrites only the buckets that
hold its keys, into a folder of its own, and then stores a snapshot: for each bucket the
folder that holds its rows.  Readers see the last complete snapshot, so a batch that breaks
off changes nothing.  A batch that comes again starts from the snapshot before its first try.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .files import write_text


@dataclass(frozen=True)
class Snapshot:
    """State of a table after a batch: which numbered folder holds the rows of each bucket."""

    number: int = 0
    batch: str | None = None
    folders: dict[int, int] = field(default_factory=dict)


class KeyedTable:
    """Table under ``path`` with the given columns, bucketed by ``keys``.

    Each bucket is rewritten as a whole, so ``buckets`` should grow with the table: a few hundred MB each.
    It is fixed once the table has rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: tuple[str, ...], buckets: int = 16):
        self.spark, self.path, self.keys, self.buckets = spark, path, keys, buckets
        self.schema = T.StructType.fromDDL(schema)

    def _names(self, folder: str) -> list[str]:
        where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{folder}")
        fs = where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [s.getPath().getName() for s in fs.listStatus(where)] if fs.exists(where) else []

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """Buckets of the keys of ``rows``; at most ``buckets`` numbers."""
        return [r[0] for r in rows.select(self.bucket()).distinct().collect()]

    def latest(self, but: str | None = None) -> Snapshot:
        """The last complete snapshot that batch ``but`` did not make."""
        for number in sorted(map(int, self._names("snapshots")), reverse=True):
            if "_SUCCESS" in self._names(f"snapshots/{number}"):
                stored = json.loads(self.spark.read.text(f"{self.path}/snapshots/{number}").first()[0])
                if stored["buckets"] != self.buckets:
                    raise ValueError(f"the table has {stored['buckets']} buckets, not {self.buckets}")
                if but is None or stored["batch"] != but:
                    return Snapshot(number, stored["batch"], {int(k): v for k, v in stored["folders"].items()})
        return Snapshot()

    def read(self, at: Snapshot | None = None, buckets: list[int] | None = None) -> DataFrame:
        """Rows of a snapshot, by default the latest, and of some buckets or all."""
        at = at or self.latest()
        paths = [f"{self.path}/rows/folder={n}/bucket={b}" for b, n in at.folders.items() if buckets is None or b in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, base: Snapshot, batch: str, rows: DataFrame, buckets: list[int]) -> Snapshot:
        """Put ``rows`` in place of all rows that ``base`` has in these buckets."""
        number = base.number + 1
        rows.select(*self.schema.names, self.bucket().alias("bucket")).repartition("bucket") \
            .write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/rows/folder={number}")
        filled = {int(n.partition("=")[2]) for n in self._names(f"rows/folder={number}") if n.startswith("bucket=")}
        folders = {b: n for b, n in base.folders.items() if b not in buckets} | dict.fromkeys(filled, number)
        write_text(self.spark, json.dumps({"batch": batch, "buckets": self.buckets, "folders": folders}), f"{self.path}/snapshots/{number}")
        return Snapshot(number, batch, folders)
