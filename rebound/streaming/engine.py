"""Small helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.files import path_exists


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream, with a declared schema.

    The file source watches folders; a single file is addressed through a
    glob that matches only itself.
    """
    if _is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_batches(df: DataFrame, handler, checkpoint: str, output_mode: str = "append",
                available_now: bool = True, name: str | None = None):
    """Drive ``df`` through ``handler(batch_df, batch_id)`` until the input is consumed.

    ``availableNow`` processes everything present in as many micro-batches
    as the source limits allow, then stops; a restart with the same
    checkpoint resumes after the last committed batch.
    """
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint) \
        .outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def read_batches(spark: SparkSession, root: str, schema=None, before: int | None = None) -> DataFrame | None:
    """All committed per-batch folders under ``root`` (optionally only ids < ``before``)."""
    if not path_exists(spark, root):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(root)
    if before is not None:
        df = df.where(df["batch_id"] < before)
    return df
