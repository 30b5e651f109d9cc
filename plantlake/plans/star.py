"""Gold as a star schema: one fact table of keys and numbers, and small dimension tables
that hold the repeated text with what is derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.session import stored_meanwhile
from plantlake.sources.files import publish_tables, scan_parquet

DIMENSIONS = {
    "calidad": ("calidad", "calidad2"),
    "proceso": ("tipoproceso", "tipoproceso2"),
    "certificacion": ("bap", "bap2"),
    "producto": ("producto", "producto_categoria"),
    "presentacion": ("presentacionmp", "factor_rendimiento"),
}


def member_key(columns: tuple[str, str]) -> Column:
    """The key of a pair of values, never NULL; NULL and '' are different values.

    A hash of the values, so that the fact table needs no join to find its keys.
    """
    return F.xxhash64(*[part for name in columns for part in (F.col(name).isNull(), F.col(name))])


def publish_star(gold: DataFrame, base_uri: str) -> None:
    """Write ``hechos`` (facts) and one table per dimension under ``base_uri``.

    A column that gold lacks counts as NULL. Two members with the same key are an error.
    Gold is worked out twice: for the members of all dimensions, and for the facts.
    """
    spark = gold.sparkSession
    types = {"factor_rendimiento": "double"}
    absent = {name for pair in DIMENSIONS.values() for name in pair} - set(gold.columns)
    full = gold.withColumns({name: F.lit(None).cast(types.get(name, "string")) for name in sorted(absent)})
    described = [column for pair in DIMENSIONS.values() for column in pair]
    # in a grouping set's id, every column that it leaves out has its bit set, the first column the highest
    left_out = {name: int("".join("01"[column not in pair] for column in described), 2) for name, pair in DIMENSIONS.items()}
    found = full.groupingSets(list(DIMENSIONS.values()), *described).agg(F.grouping_id().alias("_set"))
    with stored_meanwhile(found, "members") as members:
        publish_tables(
            {
                name: members.where(F.col("_set") == left_out[name]).select(member_key(pair).alias(f"{name}_key"), *pair)
                for name, pair in DIMENSIONS.items()
            },
            base_uri,
        )
    for name in DIMENSIONS:
        keys = scan_parquet(spark, f"{base_uri}/{name}").groupBy(f"{name}_key").count()
        if not keys.where("count > 1").isEmpty():
            raise ValueError(f"two members of dimension {name} have the same key")
    facts = full.withColumns({f"{name}_key": member_key(pair) for name, pair in DIMENSIONS.items()}).drop(*described)
    publish_tables({"hechos": facts}, base_uri)


def joined_star(spark: SparkSession, base_uri: str) -> DataFrame:
    """The fact table joined to all its dimensions: gold's rows again."""
    rows = scan_parquet(spark, f"{base_uri}/hechos")
    for name in DIMENSIONS:
        rows = rows.join(scan_parquet(spark, f"{base_uri}/{name}"), f"{name}_key").drop(f"{name}_key")
    return rows


def star_report(spark: SparkSession, base_uri: str) -> DataFrame:
    """Per dimension its members, and the facts whose key finds exactly one member."""
    parts = []
    facts = scan_parquet(spark, f"{base_uri}/hechos")
    for name in DIMENSIONS:
        key = f"{name}_key"
        members = scan_parquet(spark, f"{base_uri}/{name}").groupBy(key).agg(F.count("*").alias("members"))
        used = facts.groupBy(key).agg(F.count("*").alias("facts"))
        found = F.coalesce(F.sum(F.when(F.col("members") == 1, F.col("facts"))), F.lit(0))
        parts.append(
            members.join(used, key, "left").agg(
                F.lit(name).alias("dimension"), F.coalesce(F.sum("members"), F.lit(0)).alias("n_members"), found.alias("n_facts")
            )
        )
    report = parts[0]
    for part in parts[1:]:
        report = report.union(part)
    return report
