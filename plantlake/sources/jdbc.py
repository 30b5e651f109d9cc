"""Database sources read in parallel over JDBC."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: str,
    upper: str,
    partitions: int = 8,
    fetchsize: int = 10_000,
    user_env: str = "JDBC_USER",
    password_env: str = "JDBC_PASSWORD",
    **options: str,
) -> DataFrame:
    """Read a whole table in ``partitions`` parallel range queries on ``column``.

    The bounds only set the stride of the ranges; they filter nothing: rows below the
    lower bound or NULL go to the first range and rows above the upper bound to the
    last, so every row is read exactly once. Credentials come from the environment
    variables named by ``user_env`` and ``password_env``; missing ones are an error.
    """
    user = os.environ.get(user_env)
    password = os.environ.get(password_env)
    if user is None or password is None:
        raise RuntimeError(f"set {user_env} and {password_env} to read {table}")
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("user", user)
        .option("password", password)
        .option("partitionColumn", column)
        .option("lowerBound", lower)
        .option("upperBound", upper)
        .option("numPartitions", str(partitions))
        .option("fetchsize", str(fetchsize))
        .options(**options)
        .load()
    )
