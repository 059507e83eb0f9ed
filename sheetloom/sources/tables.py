"""Tables that jobs keep: read if already written, stored between steps, replaced in parts."""

from __future__ import annotations

import tempfile
import uuid

from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is no such path.

    Any other failure is raised: a storage error must not look like an empty
    table, or the caller would overwrite or repeat what is already there.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder that the driver and all executors reach.

    It lies in ``spark.checkpoint.dir``.  A session on one machine that has no
    such setting gets a temporary folder; on a cluster the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="run-")
    if base.startswith("file:/") and not base.startswith("file://"):
        base = "file://" + base[len("file:") :]
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a path or URI, and the path within it."""
    return fs.FileSystem.from_uri("file://" + path.removeprefix("file:") if path.startswith("file:/") and path[6:7] != "/" else path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a shared folder and read it back: later jobs neither
    compute it again nor depend on the executors that did."""
    folder = shared_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def replace_buckets(rows: DataFrame, path: str) -> None:
    """Replace the folders of all values of ``bucket`` that ``rows`` has.

    The rows may come from the table itself, so they are checkpointed first.
    Rows of one bucket meet in few tasks, and so in few files; a bucket with
    very many rows is split again.
    """
    rows = rows.hint("rebalance", "bucket").checkpoint(eager=True)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)
