"""Lookup joins against dimension tables. Spark chooses by size how to join them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def checked_dimension(dim: DataFrame, key: Column) -> DataFrame:
    """The dimension with its join key as ``_dim_key``. A key that appears twice is an
    error, since it would multiply fact rows."""
    keyed = dim.withColumn("_dim_key", key)
    stats = keyed.agg(F.count("_dim_key").alias("k"), F.count_distinct("_dim_key").alias("d")).first()
    if stats["k"] != stats["d"]:
        raise ValueError(f"dimension key is not unique: {stats['k'] - stats['d']} repeated key values")
    return keyed


def join_dimension(fact: DataFrame, dim: DataFrame, fact_key: Column, dim_key: Column) -> DataFrame:
    """Left enrichment of every fact row from a dimension; unmatched or NULL keys get
    NULL attributes. Repeated dimension keys are an error, not a row multiplier."""
    side = checked_dimension(dim, dim_key)
    joined = fact.withColumn("_fact_key", fact_key).join(side, F.col("_fact_key") == side["_dim_key"], "left")
    return joined.drop("_fact_key", "_dim_key")


def missing_in_dimension(fact: DataFrame, dim: DataFrame, fact_key: Column, dim_key: Column) -> DataFrame:
    """Fact rows whose non-NULL key matches no dimension key (left anti join)."""
    keys = dim.select(dim_key.alias("_dim_key")).where(F.col("_dim_key").isNotNull())
    f = fact.withColumn("_fact_key", fact_key).where(F.col("_fact_key").isNotNull())
    return f.join(keys, f["_fact_key"] == keys["_dim_key"], "left_anti").drop("_fact_key")
