"""Tables over the history of record versions: restated months and model features.

Both take the versions of :func:`plantlake.operators.records.version_history`. A version
was known at a moment T if valid_from <= T and T < valid_to (or valid_to is NULL), so one
pass over the versions answers for every past moment at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlake.functions.dates import month_key
from plantlake.operators.conform import TAG

WEIGHT = "decimal(23,3)"


def _known_at(moment: Column) -> Column:
    return (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))


def _weight(condition: Column) -> Column:
    """Total weight of the rows that meet a condition, 0 if none has one."""
    return F.coalesce(F.sum(F.when(condition, F.col("kilos_netos"))), F.lit(0)).cast(WEIGHT)


def restated_months(versions: DataFrame, closing_day: int = 15) -> DataFrame:
    """Per site and production month: rows and weight as reported and as they stand now.

    A month is reported with what was known at 00:00 on ``closing_day`` of the following
    month. Versions without a production time are left out.
    """
    month = F.trunc("fechaproduccion", "month")
    closed = F.date_add(F.add_months(month, 1), closing_day - 1).cast("timestamp_ntz")
    reported, current = F.coalesce(_known_at(closed), F.lit(False)), F.col("valid_to").isNull()
    rows = versions.where(F.col("fechaproduccion").isNotNull()).where(reported | current)
    return (
        rows.groupBy(TAG, month_key(F.col("fechaproduccion")).alias("periodo"))
        .agg(
            F.count_if(reported).alias("n_reported"),
            _weight(reported).alias("kilos_reported"),
            F.count_if(current).alias("n_current"),
            _weight(current).alias("kilos_current"),
        )
        .withColumn("kilos_change", (F.col("kilos_current") - F.col("kilos_reported")).cast("decimal(24,3)"))
    )


def production_features(versions: DataFrame) -> DataFrame:
    """Daily weight per site and category, with features known when the day began.

    ``versions`` also have producto_categoria and calidad2. One row for each day from a
    group's first production day to the last production day of any group. ``kilos_dia`` is
    the day's weight as known today. The others cover the 7 or 28 days before the day, with
    the versions known at its 00:00, so later corrections never change them.

    Each version counts on a run of at most 28 days. Versions with the same run are added
    up first, so that only these sums are spread over the days.
    """
    group = [TAG, "producto_categoria"]
    made = versions.where(F.col("fechaproduccion").isNotNull()).withColumn("dia", F.to_date("fechaproduccion"))

    today = made.where(F.col("valid_to").isNull()).groupBy(*group, "dia").agg(_weight(F.lit(True)).alias("kilos_dia"))
    last = today.agg(F.max("dia")).scalar()
    days = today.groupBy(*group).agg(F.min("dia").alias("primero")).withColumn("ultimo", last)
    days = days.select(*group, F.explode(F.sequence("primero", "ultimo", F.expr("INTERVAL 1 DAY"))).alias("fecha"))

    instant = F.expr("INTERVAL 1 MICROSECOND")
    known_from = F.date_add(F.to_date(F.col("valid_from") - instant), 1)
    known_to = F.to_date(F.col("valid_to") - instant)
    runs = made.withColumns(
        {"desde": F.greatest(F.date_add("dia", 1), known_from), "hasta": F.least(F.date_add("dia", 28), known_to)}
    ).where("desde <= hasta")
    sums = runs.groupBy(*group, "dia", "desde", "hasta").agg(
        F.count("*").alias("n"), F.count_if(F.col("calidad2") == "premium").alias("premium"), F.sum("kilos_netos").alias("kilos")
    )
    spread = sums.withColumn("fecha", F.explode(F.sequence("desde", "hasta", F.expr("INTERVAL 1 DAY"))))
    recent = F.col("dia") >= F.date_sub("fecha", 7)
    known = spread.groupBy(*group, "fecha").agg(
        F.sum(F.when(recent, F.col("kilos"))).alias("kilos_7d"),
        F.sum("kilos").alias("kilos_28d"),
        (F.sum("premium") / F.sum("n")).alias("premium_28d"),
        F.count_distinct("dia").alias("dias_28d"),
    )
    target = today.withColumnRenamed("dia", "fecha")
    return days.join(target, [*group, "fecha"], "left").join(known, [*group, "fecha"], "left").select(
        *group,
        "fecha",
        *[F.coalesce(name, F.lit(0)).cast(WEIGHT).alias(name) for name in ("kilos_dia", "kilos_7d", "kilos_28d")],
        "premium_28d",
        F.coalesce("dias_28d", F.lit(0)).cast("int").alias("dias_28d"),
    )
