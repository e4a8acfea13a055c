"""Headed CSV, JSON lines and nested JSON documents.

Writers replace the target folder; readers always take a declared schema,
so a bad value becomes NULL instead of failing a job or shifting columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .tables import RAW_ORDER_SCHEMA


class MissingInputError(FileNotFoundError):
    """An input path does not exist."""


def _require(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        raise MissingInputError(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV folder, replacing any previous one.

    Text is written exactly (surrounding spaces kept); NULL and empty text
    both become an empty field, as is usual for CSV.
    """
    df.write.mode("overwrite").option("header", True) \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
        .option("escape", '"').option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)


def read_orders_csv(spark: SparkSession, path: str, schema=RAW_ORDER_SCHEMA) -> DataFrame:
    """Raw orders from headed CSV with the declared raw types; order_date stays text.

    A value that does not fit its declared type becomes NULL (PERMISSIVE
    mode); a missing path fails the job before any work starts.
    """
    _require(spark, path)
    return (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
            .option("multiLine", True).option("escape", '"')
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").csv(path))


def read_orders_parquet(spark: SparkSession, path: str, schema=RAW_ORDER_SCHEMA) -> DataFrame:
    _require(spark, path)
    return spark.read.schema(schema).parquet(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line; NULL values are written as null, never dropped."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_json_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    _require(spark, path)
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def write_documents(df: DataFrame, path: str) -> None:
    """Nested documents, one per line, every key written even when NULL."""
    write_json_lines(df, path)


def write_text(spark: SparkSession, text: str, path: str) -> None:
    """A small text document (a report) as a one-file text folder."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def write_json_document(spark: SparkSession, doc: str, path: str) -> None:
    write_text(spark, doc, path)


def write_parquet(df: DataFrame, path: str, partition_by=None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        _require(spark, path)
        return True
    except MissingInputError:
        return False


__all__ = ["MissingInputError", "write_csv", "read_orders_csv", "read_orders_parquet",
           "write_json_lines", "read_json_lines", "write_documents", "write_text",
           "write_json_document", "write_parquet", "path_exists"]
