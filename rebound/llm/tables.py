"""Reading corpus tables and handing intermediate tables on through shared storage."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.session import new_run_dir, table_path

#: A side of at most this many rows may be broadcast; larger ones are joined with a shuffle.
BROADCAST_ROWS = 1_000_000
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet``, by any path that Spark can read."""
    return spark.read.parquet(table_path(root, name))


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage and survives lost executors; later readers take only the
    columns they need.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, name)}/table"
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Remove what ``stage`` wrote for these tables in this run; nothing may read them any more."""
    for table in tables:
        path = _folders.pop(table, None)
        if path:
            where = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


def whole_rows(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` as one column ``row``, so that no joined column can clash with them."""
    return docs.select(F.struct("*").alias("row"))


def same_document(doc_id: str, text_key: str) -> Column:
    """Whether a ``row`` has this id and hash of its text; nulls are equal."""
    return F.xxhash64("row.text").eqNullSafe(F.col(text_key)) & F.col("row.doc_id").eqNullSafe(F.col(doc_id))


def broadcast_if_small(df: DataFrame, rows: int, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only where the counted number of rows is within ``limit``."""
    return F.broadcast(df) if rows <= limit else df


def most_frequent(counts: DataFrame, n: str, limit: int) -> DataFrame:
    """The rows of ``counts`` with the highest positive ``n``, at most ``limit`` of them.

    Rows are told apart by the size class of ``n``, so no sort is needed and rows with equal ``n`` are
    treated alike.  A class that does not fit whole is left out.
    """
    size = F.floor(4 * F.log2(n))
    least, total = None, 0
    for row in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        total += row["count"]
        if total > limit:
            break
        least = row["size"]
    return counts.where(F.lit(False) if least is None else size >= least)


def spread_hash(*columns: Column) -> Column:
    """A non-negative hash of the columns for dealing rows out evenly."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)
