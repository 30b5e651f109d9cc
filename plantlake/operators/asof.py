"""As-of joins: each row next to the state that was valid just before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantlake.functions.text import col


def as_of_join(left: DataFrame, right: DataFrame, on: Sequence[str], left_time: str, right_time: str, name: str) -> DataFrame:
    """Every ``left`` row with the ``right`` row of the same key whose time is the greatest
    one earlier than its own, as a struct ``name``; NULL if there is none.

    Rows never pair up: both sides are merged in order of time. They are dealt by key and
    day, so the days of a hot key spread over the cluster; what holds at the beginning of a
    day comes from one summary row per key and day. Rows without a time find nothing and
    are never found. Of ``right`` rows equal in key and time, any one is taken.
    """
    keys = [col(k) for k in on]
    ours, theirs = F.struct(*[col(c) for c in left.columns]), F.struct(*[col(c) for c in right.columns])
    none = {"_left": F.lit(None).cast(left.schema), "_right": F.lit(None).cast(right.schema)}
    rows = left.select(*keys, col(left_time).alias("_at"), ours.alias("_left"), none["_right"].alias("_right")).union(
        right.where(col(right_time).isNotNull()).select(*keys, col(right_time), none["_left"], theirs)
    )
    rows = rows.withColumn("_day", F.to_date("_at"))
    days = rows.groupBy(*keys, "_day").agg(
        F.max_by("_right", F.when(F.col("_right").isNotNull(), F.col("_at"))).alias("_last"),
        F.max(F.col("_left").isNotNull()).alias("_asked"),
    )
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.withColumn("_last", F.last("_last", ignorenulls=True).over(earlier)).where("_asked and _last is not null")
    opening = opening.select(*keys, F.lit(None).cast(left.schema[left_time].dataType), none["_left"], "_last", "_day")
    # what a day begins with has no time and comes first; at equal times a left row comes before a right one
    order = Window.partitionBy(*keys, "_day").orderBy(F.col("_at").asc_nulls_first(), F.col("_right").isNotNull())
    before = F.last("_right", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    found = rows.union(opening).withColumn("_found", before).where(F.col("_left").isNotNull())
    return found.select("_left.*", F.col("_found").alias(name))
