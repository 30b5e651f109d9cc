"""Parquet tables: scans and the writers of every layer.

Writers use Spark's commit protocol, so a failed write never leaves committed partial
files; "replace" means the whole table (or, for partition overwrites, exactly the
partitions present in the batch) is replaced on success.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantlake.functions.dates import month_key
from plantlake.functions.text import col
from plantlake.operators.conform import TAG
from plantlake.session import stored_meanwhile

log = logging.getLogger(__name__)


def scan_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a Parquet table (optionally with a known schema, skipping inference)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` in full."""
    df.write.mode("overwrite").parquet(path)


def write_counted(df: DataFrame, path: str, name: str, **writer_options) -> dict:
    """Replace the table at ``path``, counting rows while writing (no extra scan).

    Returns ``{"stage", "n_rows", "n_columns", "seconds"}`` and logs the duration.
    """
    obs = Observation(f"write-{name}-{time.time_ns()}")
    started = time.monotonic()
    partition_by = writer_options.pop("partition_by", None)
    writer = df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").options(**writer_options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    seconds = time.monotonic() - started
    n = int(obs.get["n"])
    log.info("stage %s wrote %d rows, %d columns in %.1fs to %s", name, n, len(df.columns), seconds, path)
    return {"stage": name, "n_rows": n, "n_columns": len(df.columns), "seconds": seconds}


def publish_tables(tables: Mapping[str, DataFrame], base_uri: str) -> list[dict]:
    """Write each table under ``<base_uri>/<name>`` (any Hadoop URI), replacing it."""
    return [write_counted(df, f"{base_uri.rstrip('/')}/{name}", name) for name, df in tables.items()]


def with_period(df: DataFrame, date_col: str = "fechaproduccion", name: str = "periodo") -> DataFrame:
    """Add the 'yyyy-MM' production month (NULL when the time is NULL)."""
    return df.withColumn(name, month_key(col(date_col)))


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], replace: str = "table", rebalance: bool = True) -> None:
    """Write partitioned by ``by``.

    ``replace="table"`` replaces the whole table; ``replace="partitions"`` replaces only
    the partitions present in ``df`` (dynamic partition overwrite), leaving the others
    untouched, so rerunning a batch is idempotent. The rows are rebalanced on the
    partition columns first: each task writes few partitions, and AQE splits a hot
    partition over several tasks instead of one. ``rebalance=False`` saves that shuffle for
    rows of which each task already holds few partitions.
    """
    mode = {"table": "static", "partitions": "dynamic"}[replace]
    (
        (df.hint("rebalance", *by) if rebalance else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*by)
        .parquet(path)
    )


def overwrite_partitions(df: DataFrame, path: str, by: Sequence[str], rebalance: bool = True) -> None:
    """Idempotent reload: replace only the partitions of ``path`` present in ``df``."""
    write_partitioned(df, path, by, replace="partitions", rebalance=rebalance)


def write_compacted(df: DataFrame, path: str, by: str, files: int) -> None:
    """Write partitioned by ``by`` with at most ``files`` data files per value.

    One task writes each file. So that it does nothing else, the rows are first computed and
    written in as many files as Spark likes; then each value's files are read by ``files``
    tasks, without a shuffle. The columnar files are much smaller than shuffled rows.
    """
    with stored_meanwhile(df, "loose", by) as loose:
        values = [row[0] for row in loose.select(by).distinct().collect()]
        parts = [loose.where(col(by).eqNullSafe(F.lit(value))).coalesce(files) for value in values]
        reduce(DataFrame.union, parts or [loose]).write.mode("overwrite").partitionBy(by).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a partitioned table with its known schema (no type inference of partition
    values, so 'yyyy-MM' text stays text)."""
    return spark.read.schema(schema).parquet(path)


def read_labelled(spark: SparkSession, path: str, label: str = TAG) -> DataFrame | None:
    """A table partitioned by site label, whose files may differ in columns; None if there
    is no table. Labels stay text even if they look like numbers."""
    try:
        found = spark.read.option("mergeSchema", "true").parquet(path).schema
    except AnalysisException:
        return None
    types = [T.StructField(f.name, T.StringType() if f.name == label else f.dataType) for f in found]
    return spark.read.schema(T.StructType(types)).parquet(path)
