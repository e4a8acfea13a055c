"""Session helpers: the shared work folder and table loading."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder named by ``spark.checkpoint.dir``.

    The cluster's setting wins.  If it is unset, a local session gets a fresh
    folder and a cluster gets an error, so checkpoints and stage outputs
    always land somewhere every executor can read.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root and not sc.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="rebound-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one job's outputs."""
    path = f"{checkpoint_root(spark)}/rebound/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` as Parquet in the shared folder and read it back, which cuts its lineage.

    Used at fan-out points (one table feeding many reports) and where a long
    chain of derived expressions would otherwise be re-planned by every
    consumer.  Stored columns take far less room than checkpointed rows, each
    consumer reads only those it uses, and they survive executor loss.
    """
    path = f"{new_run_dir(df.sparkSession, 'stored')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
