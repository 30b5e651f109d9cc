"""Opening the site tables of a data folder."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# site label -> table name, in union order
SITE_TABLES: tuple[tuple[str, str], ...] = (
    ("chile", "prod_chile"),
    ("argentina", "prod_argentina"),
    ("peru", "prod_peru"),
)
SITES: tuple[str, ...] = tuple(label for label, _ in SITE_TABLES)


def table_path(data_dir: str, table: str) -> str:
    """Location of a Parquet table named ``table`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def ingest_sources(
    spark: SparkSession,
    data_dir: str,
    sites: Sequence[tuple[str, str]] = SITE_TABLES,
) -> list[tuple[str, DataFrame]]:
    """Open each named site source lazily and unchanged, logging its column count."""
    if not sites:
        raise ValueError("at least one site source is required")
    out = []
    for label, table in sites:
        df = read_table(spark, data_dir, table)
        log.info("ingested source %s (%s) with %d columns", label, table, len(df.columns))
        out.append((label, df))
    return out
