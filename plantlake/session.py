"""Where jobs put the tables they write when the caller names no location, and tables
written between the steps of a job."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a fresh local folder is created and
    registered as the checkpoint folder; on a cluster an unset value is an error, since a
    machine-local folder is not visible to every executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    master = conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    base = tempfile.mkdtemp(prefix="plantlake-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def scratch(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/plantlake/{name}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The same rows, computed once and written as Parquet in the shared folder.

    Later steps read only the columns they need, and a lost executor does not repeat the
    steps before. The table stays, since the caller may read the result at any time.
    """
    path = scratch(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def stored_meanwhile(frame: DataFrame, name: str, *by: str) -> Iterator[DataFrame]:
    """Like :func:`stored`, for rows that nothing reads after the ``with`` block. The table is
    partitioned by the columns ``by``."""
    spark = frame.sparkSession
    path = scratch(spark, name)
    try:
        frame.write.partitionBy(*by).parquet(path)
        yield spark.read.schema(frame.schema).parquet(path)
    finally:
        made = spark._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)
