"""Calendar dimension: one row per day with the attributes BI reports group by."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.functions.dates import local_stamp, year_end

DEFAULT_START = "2025-01-01"
DEFAULT_ZONE = "America/Santiago"


def _date_lit(value: str | dt.date | Column) -> Column:
    if isinstance(value, Column):
        return value.cast("date")
    return F.lit(str(value)).cast("date")


def date_spine(spark: SparkSession, start, end, name: str = "fecha") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included. A reversed range is a
    ``ValueError`` when both ends are known dates."""
    if not isinstance(start, Column) and not isinstance(end, Column):
        if dt.date.fromisoformat(str(start)) > dt.date.fromisoformat(str(end)):
            raise ValueError(f"calendar end {end} is before its start {start}")
    days = F.sequence(_date_lit(start), _date_lit(end), F.expr("INTERVAL 1 DAY"))
    return spark.range(1).select(F.explode(days).alias(name))


def calendar_attributes(df: DataFrame, date_col: str = "fecha") -> DataFrame:
    """Year, month number, English month name, 'yyyy-MM' and the sort key year*100+month."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "año": F.year(d),
            "mes_nro": F.month(d),
            "nombre_mes": F.date_format(d, "MMMM"),
            "año_mes": F.date_format(d, "yyyy-MM"),
            "orden_mensual": F.year(d) * 100 + F.month(d),
        }
    )


def calendar_dimension(
    spark: SparkSession,
    start: str = DEFAULT_START,
    as_of: str | dt.date | None = None,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Days from ``start`` to 31 December of the ``as_of`` year (today when omitted),
    with calendar attributes and the run's processing stamp as ``zone`` wall time."""
    end = year_end(F.current_date() if as_of is None else _date_lit(as_of))
    if as_of is not None:
        as_of_date = dt.date.fromisoformat(str(as_of)[:10])
        end_date = dt.date(as_of_date.year, 12, 31)
        if end_date < dt.date.fromisoformat(str(start)):
            raise ValueError(f"calendar end {end_date} is before its start {start}")
    spine = spark.range(1).select(
        F.explode(F.sequence(_date_lit(start), end, F.expr("INTERVAL 1 DAY"))).alias("fecha")
    )
    return calendar_attributes(spine).withColumn(
        "fecha_proceso_bi", local_stamp(F.current_timestamp(), zone)
    )


def site_day_grid(
    spark: SparkSession, sites: Sequence[str], start: str, end: str, tag: str = "origen_datos"
) -> DataFrame:
    """Every (day, site) pair of a calendar, generated (days x sites rows, no join)."""
    return date_spine(spark, start, end).select(
        "fecha", F.explode(F.array(*[F.lit(s) for s in sites])).alias(tag)
    )


def calendar_spanning(
    df: DataFrame, date_col: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Calendar dimension from 1 January of the first to 31 December of the last year in
    which ``date_col`` has a value. The bounds come from one global aggregate and feed
    the day sequence directly, so nothing is brought back to the driver."""
    d = F.col(date_col).cast("date")
    bounds = df.agg(F.min(d).alias("_a"), F.max(d).alias("_b")).where(F.col("_a").isNotNull())
    days = F.sequence(
        F.make_date(F.year("_a"), F.lit(1), F.lit(1)),
        F.make_date(F.year("_b"), F.lit(12), F.lit(31)),
        F.expr("INTERVAL 1 DAY"),
    )
    spine = bounds.select(F.explode(days).alias("fecha"))
    return calendar_attributes(spine).withColumn("fecha_proceso_bi", local_stamp(F.current_timestamp(), zone))
