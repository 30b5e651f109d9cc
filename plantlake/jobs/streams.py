"""Streaming jobs over the change feed of a data folder, each run to the end of the
available input and returning its result table read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.functions.rules import categorize_keywords
from plantlake.jobs.records import current_records
from plantlake.operators.enrich import FISH_PROCESSING_RULES, ProductionRules
from plantlake.session import scratch
from plantlake.sources.sites import table_path
from plantlake.streaming.changes import (
    DAY,
    apply_change_stream,
    change_stream,
    count_changes_per_hour,
    current_state,
    hourly_result,
    land_changes,
    monthly_sums,
    monthly_totals,
    read_landed,
)
from plantlake.streaming.series import bursts, follow_bursts, follow_restored, restored_records

FEED = "prod_cambios"


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed table as a stream: a folder of Parquet files is streamed as it
    is; a table stored as one Parquet file is streamed from its folder, filtered to it."""
    path = table_path(data_dir, FEED)
    table = spark.read.parquet(path)
    files = table.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").rsplit("/", 1)[-1])
    if single_file:
        return change_stream(spark, data_dir, table.schema, file_glob=f"{FEED}.parquet")
    return change_stream(spark, path, table.schema)


def stream_land_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed landed once per change in a bronze table partitioned by day."""
    state = scratch(spark, "bronze")
    feed = _feed(spark, data_dir)
    land_changes(feed, f"{state}/bronze", f"{state}/checkpoint")
    return read_landed(spark, f"{state}/bronze", feed.schema)


STREAM_LAND_CHANGES_SQL = f"SELECT DISTINCT *, CAST(fecha_cambio AS DATE) AS {DAY} FROM {FEED}"


def stream_changes_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time changes and changed weight per site and hour of change."""
    state = scratch(spark, "hourly")
    feed = _feed(spark, data_dir)
    count_changes_per_hour(feed, state, f"{state}/checkpoint")
    return hourly_result(spark, state, feed.schema)


STREAM_CHANGES_PER_HOUR_SQL = f"""
SELECT origen_datos, date_trunc('hour', fecha_cambio) AS ventana_inicio, count(*) AS n_cambios,
  sum(kilos_netos) AS kilos_netos
FROM (SELECT DISTINCT * FROM {FEED}) c
WHERE fecha_llegada <= fecha_cambio + INTERVAL 1 HOUR
GROUP BY 1, 2
"""


def stream_apply_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records with the change feed applied as a stream."""
    state = scratch(spark, "apply-stream")
    apply_change_stream(_feed(spark, data_dir), current_records(spark, data_dir), state, f"{state}/checkpoint")
    return current_state(spark, state)


def stream_monthly_totals(spark: SparkSession, data_dir: str, rules: ProductionRules = FISH_PROCESSING_RULES) -> DataFrame:
    """Records and weight per site, month and product category, kept current while the
    change feed streams in; every batch renews only the blocks of records it touches.
    Records are stored with what the totals need, and with days instead of times."""
    state = scratch(spark, "monthly-totals")
    days = {name: F.to_date(name) for name in ("fechaproduccion", "fechamodificacion")}
    category = categorize_keywords(F.col("producto"), rules.categories, rules.default_category)
    apply_change_stream(
        _feed(spark, data_dir),
        current_records(spark, data_dir).withColumns(days),
        state,
        f"{state}/checkpoint",
        fields=("fechaproduccion", "producto", "kilos_netos"),
        summarize=lambda records: monthly_sums(records, category),
    )
    return monthly_totals(spark, state)


def stream_change_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records changed again and again, each time within 7 days."""
    state = scratch(spark, "bursts")
    follow_bursts(_feed(spark, data_dir), state, f"{state}/checkpoint")
    return bursts(spark, state)


_ON_TIME_SQL = f"SELECT DISTINCT * FROM {FEED} WHERE fecha_llegada <= fecha_cambio + INTERVAL 30 DAY"

STREAM_CHANGE_BURSTS_SQL = f"""
WITH g AS (
  SELECT *, fecha_cambio - lag(fecha_cambio) OVER w <= INTERVAL 7 DAY AS same FROM ({_ON_TIME_SQL}) c
  WINDOW w AS (PARTITION BY origen_datos, id_registro ORDER BY fecha_cambio, cambio_id)),
n AS (
  SELECT *, count(*) FILTER (WHERE same IS NOT TRUE) OVER (
    PARTITION BY origen_datos, id_registro ORDER BY fecha_cambio, cambio_id ROWS UNBOUNDED PRECEDING) AS series FROM g)
SELECT origen_datos, id_registro, min(fecha_cambio) AS inicio, max(fecha_cambio) AS fin, count(*) AS n_cambios
FROM n GROUP BY origen_datos, id_registro, series HAVING count(*) > 1
"""


def stream_restored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deleted records that are inserted again, or updated in vain, within 30 days."""
    state = scratch(spark, "restored")
    follow_restored(_feed(spark, data_dir), state, f"{state}/checkpoint")
    return restored_records(spark, state)


STREAM_RESTORED_RECORDS_SQL = f"""
WITH l AS (
  SELECT *, last_value(CASE WHEN operacion IN ('I', 'D') THEN {{'op': operacion, 'id': cambio_id, 'at': fecha_cambio}} END IGNORE NULLS) OVER (
    PARTITION BY origen_datos, id_registro ORDER BY fecha_cambio, cambio_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS d
  FROM ({_ON_TIME_SQL}) c)
SELECT cambio_id, origen_datos, id_registro, operacion, fecha_cambio, d.id AS borrado_id, d.at AS fecha_borrado
FROM l WHERE operacion IN ('I', 'U') AND d.op = 'D' AND fecha_cambio <= d.at + INTERVAL 30 DAY
"""
