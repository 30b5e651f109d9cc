"""Calendar dimension: spans, attributes and the local processing stamp."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantlake.functions.dates import local_stamp
from plantlake.operators.calendar import calendar_dimension, date_spine


@pytest.mark.parametrize("as_of,days", [("2025-06-01", 365), ("2026-03-01", 730), ("2028-02-29", 1461)])
def test_span(spark, as_of, days):
    cal = calendar_dimension(spark, as_of=as_of)
    assert cal.count() == days
    assert cal.agg(F.count_distinct("fecha")).first()[0] == days


def test_attributes(spark):
    r = calendar_dimension(spark, as_of="2025-01-05").where("fecha = DATE'2025-01-05'").first()
    assert (r["año"], r.mes_nro, r.nombre_mes, r["año_mes"], r.orden_mensual) == (2025, 1, "January", "2025-01", 202501)
    assert len(calendar_dimension(spark, as_of="2025-01-05").columns) == 7


def test_reversed_range_is_an_error(spark):
    with pytest.raises(ValueError):
        date_spine(spark, "2025-02-01", "2025-01-01")
    with pytest.raises(ValueError):
        calendar_dimension(spark, start="2025-01-01", as_of="2024-05-01")


@pytest.mark.parametrize(
    "utc,local",
    [("2025-01-15 12:00:00", "2025-01-15 09:00:00"), ("2025-07-15 12:00:00", "2025-07-15 08:00:00"),
     ("2025-04-06 02:30:00", "2025-04-05 23:30:00"), ("2025-04-06 03:30:00", "2025-04-05 23:30:00")],
)
def test_local_stamp(spark, utc, local):
    df = spark.createDataFrame([(utc,)], "u string").select(
        local_stamp(F.to_utc_timestamp(F.col("u").cast("timestamp"), spark.conf.get("spark.sql.session.timeZone")),
                    "America/Santiago").alias("s")
    )
    assert df.first().s == dt.datetime.fromisoformat(local)


def test_production_calendar_spans_whole_years(spark, sf001):
    import oracle
    from plantlake.jobs.reports import production_calendar
    from plantlake.jobs.sql import GOLD_ROWS_SQL

    cal = production_calendar(spark, sf001)
    days = [r.fecha for r in cal.orderBy("fecha").collect()]
    lo, hi = oracle.duck(sf001).sql(f"SELECT min(fechaproduccion), max(fechaproduccion) FROM ({GOLD_ROWS_SQL}) g").fetchall()[0]
    assert days[0] == dt.date(lo.year, 1, 1) and days[-1] == dt.date(hi.year, 12, 31)
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))
    assert len(cal.columns) == 7


def test_calendar_of_no_dates_is_empty(spark):
    from plantlake.operators.calendar import calendar_spanning

    df = spark.createDataFrame([(None,)], "d date")
    assert calendar_spanning(df, "d").count() == 0


def test_calendar_follows_the_clock_without_as_of(spark):
    cal = calendar_dimension(spark)
    last = cal.agg(F.max("fecha")).first()[0]
    today = spark.range(1).select(F.current_date()).first()[0]
    assert last == dt.date(today.year, 12, 31)
    assert cal.agg(F.min("fecha")).first()[0] == dt.date(2025, 1, 1)
