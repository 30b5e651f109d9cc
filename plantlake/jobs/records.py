"""Record-version jobs over silver: duplicates, current versions, past states, samples,
change-feed merges and incremental upserts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.jobs.sql import CALIDAD2_SQL, PRODUCTO_CATEGORIA_SQL, SILVER_ROWS_SQL
from plantlake.operators.conform import TAG
from plantlake.operators.features import production_features as production_features_op
from plantlake.operators.features import restated_months as restated_months_op
from plantlake.operators.quality import duplicate_report as duplicate_report_op
from plantlake.operators.quality import sample_records
from plantlake.operators.reporting import late_corrections as late_corrections_op
from plantlake.operators.records import (
    BLOCK,
    CHANGE_FIELDS,
    RECORD_KEY,
    apply_changes,
    as_of,
    changes_of_absent_records,
    dedupe_exact,
    latest_version,
    normalize_changes,
    version_history,
)
from plantlake.plans.production import prepare_production, silver
from plantlake.plans.upsert import incremental_load
from plantlake.session import scratch
from plantlake.sources.files import read_labelled, scan_parquet, write_parquet
from plantlake.sources.sites import ingest_sources, read_table

log = logging.getLogger(__name__)

# Rows of one site table equal on these columns are copies of one record version.
COPY_KEY = ("idregistro", "fechamodificacion")
AS_OF_INSTANT = "2026-01-01 00:00:00"


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver(ingest_sources(spark, data_dir))


def dedupe_exact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver with each exact repeated row kept once."""
    return dedupe_exact(_silver(spark, data_dir))


DEDUPE_EXACT_ROWS_SQL = f"SELECT DISTINCT * FROM ({SILVER_ROWS_SQL}) s"


def latest_record_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of each record: its row last modified at its site."""
    return latest_version(_silver(spark, data_dir))


LATEST_RECORD_VERSION_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY origen_datos, idregistro ORDER BY fechamodificacion DESC) AS rn
  FROM ({SILVER_ROWS_SQL}) s) t
WHERE rn = 1
"""


def records_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records as they stood at 2026-01-01 00:00:00 plant time."""
    return as_of(_silver(spark, data_dir), AS_OF_INSTANT)


RECORDS_AS_OF_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY origen_datos, idregistro ORDER BY fechamodificacion DESC) AS rn
  FROM ({SILVER_ROWS_SQL}) s WHERE fechamodificacion <= TIMESTAMP '{AS_OF_INSTANT}') t
WHERE rn = 1
"""


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each record with the interval in which it was current."""
    return version_history(_silver(spark, data_dir))


RECORD_HISTORY_SQL = f"""
SELECT *, fechamodificacion AS valid_from,
  lead(fechamodificacion) OVER (PARTITION BY origen_datos, idregistro ORDER BY fechamodificacion) AS valid_to
FROM (SELECT DISTINCT * FROM ({SILVER_ROWS_SQL}) s) d
"""


def restated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's weight per site has moved since it was closed on the 15th of
    the following month."""
    rows = silver(ingest_sources(spark, data_dir), drop_empty=False)
    return restated_months_op(version_history(rows.select(*RECORD_KEY, "fechamodificacion", "fechaproduccion", "kilos_netos")))


RESTATED_MONTHS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM ({SILVER_ROWS_SQL}) x),
months AS (SELECT DISTINCT date_trunc('month', fechaproduccion) AS mes FROM s WHERE fechaproduccion IS NOT NULL),
seen AS (
  SELECT m.mes, s.*, row_number() OVER (PARTITION BY m.mes, origen_datos, idregistro ORDER BY fechamodificacion DESC) AS rn
  FROM months m JOIN s ON s.fechamodificacion <= m.mes + INTERVAL 1 MONTH + INTERVAL 14 DAY),
now AS (SELECT *, row_number() OVER (PARTITION BY origen_datos, idregistro ORDER BY fechamodificacion DESC) AS rn FROM s),
both_sides AS (
  SELECT origen_datos, mes, 1 AS r, kilos_netos AS kr, 0 AS c, NULL AS kc
  FROM seen WHERE rn = 1 AND date_trunc('month', fechaproduccion) = mes
  UNION ALL
  SELECT origen_datos, date_trunc('month', fechaproduccion), 0, NULL, 1, kilos_netos
  FROM now WHERE rn = 1 AND fechaproduccion IS NOT NULL)
SELECT origen_datos, strftime(mes, '%Y-%m') AS periodo, sum(r) AS n_reported, coalesce(sum(kr), 0) AS kilos_reported,
  sum(c) AS n_current, coalesce(sum(kc), 0) AS kilos_current, coalesce(sum(kc), 0) - coalesce(sum(kr), 0) AS kilos_change
FROM both_sides GROUP BY 1, 2
"""


def production_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily features per site and product category for production models, written as
    Parquet and read back."""
    gold = prepare_production(ingest_sources(spark, data_dir), drop_empty=False)
    columns = [*RECORD_KEY, "fechamodificacion", "fechaproduccion", "producto_categoria", "calidad2", "kilos_netos"]
    path = f"{scratch(spark, 'features')}/features"
    write_parquet(production_features_op(version_history(gold.select(*columns))), path)
    return scan_parquet(spark, path)


PRODUCTION_FEATURES_SQL = f"""
WITH v AS (
  SELECT origen_datos, {PRODUCTO_CATEGORIA_SQL} AS producto_categoria, {CALIDAD2_SQL} AS calidad2, kilos_netos,
    CAST(fechaproduccion AS DATE) AS dia, valid_from, valid_to FROM ({RECORD_HISTORY_SQL}) h),
now AS (SELECT * FROM v WHERE valid_to IS NULL AND dia IS NOT NULL),
days AS (
  SELECT origen_datos, producto_categoria,
    CAST(unnest(generate_series(min(dia), (SELECT max(dia) FROM now), INTERVAL 1 DAY)) AS DATE) AS fecha
  FROM now GROUP BY 1, 2),
known AS (
  SELECT d.origen_datos, d.producto_categoria, d.fecha, sum(kilos_netos) FILTER (WHERE dia >= fecha - 7) AS k7,
    sum(kilos_netos) AS k28, count(*) FILTER (WHERE calidad2 = 'premium') / count(*) AS premium, count(DISTINCT dia) AS n
  FROM days d JOIN v ON v.origen_datos = d.origen_datos AND v.producto_categoria = d.producto_categoria
    AND dia BETWEEN fecha - 28 AND fecha - 1 AND valid_from <= fecha AND (valid_to IS NULL OR valid_to > fecha)
  GROUP BY 1, 2, 3),
target AS (SELECT origen_datos, producto_categoria, dia AS fecha, sum(kilos_netos) AS k FROM now GROUP BY 1, 2, 3)
SELECT origen_datos, producto_categoria, fecha, coalesce(k, 0) AS kilos_dia, coalesce(k7, 0) AS kilos_7d,
  coalesce(k28, 0) AS kilos_28d, premium AS premium_28d, coalesce(n, 0) AS dias_28d
FROM days LEFT JOIN target USING (origen_datos, producto_categoria, fecha)
  LEFT JOIN known USING (origen_datos, producto_categoria, fecha)
"""


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows and multi-version records per site in the raw extracts."""
    return duplicate_report_op(ingest_sources(spark, data_dir), row_key=COPY_KEY)


DUPLICATE_REPORT_SQL = """
SELECT s.origen_datos, s.n_rows, s.n_distinct_rows, s.n_records, s.n_records_multi FROM (
  SELECT 'chile' AS origen_datos, (SELECT count(*) FROM prod_chile) AS n_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM prod_chile)) AS n_distinct_rows,
    (SELECT count(DISTINCT idregistro) FROM prod_chile) AS n_records,
    (SELECT count(*) FROM (SELECT idregistro FROM (SELECT DISTINCT * FROM prod_chile) GROUP BY 1 HAVING count(*) > 1))
      AS n_records_multi
  UNION ALL
  SELECT 'argentina', (SELECT count(*) FROM prod_argentina),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM prod_argentina)),
    (SELECT count(DISTINCT idregistro) FROM prod_argentina),
    (SELECT count(*) FROM (SELECT idregistro FROM (SELECT DISTINCT * FROM prod_argentina) GROUP BY 1 HAVING count(*) > 1))
  UNION ALL
  SELECT 'peru', (SELECT count(*) FROM prod_peru),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM prod_peru)),
    (SELECT count(DISTINCT idregistro) FROM prod_peru),
    (SELECT count(*) FROM (SELECT idregistro FROM (SELECT DISTINCT * FROM prod_peru) GROUP BY 1 HAVING count(*) > 1))
) s
"""


def sample_rows(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A repeatable 10% sample of silver records (all rows of a kept record)."""
    return sample_records(_silver(spark, data_dir), RECORD_KEY, fraction, seed)


# --- change feed ------------------------------------------------------------------------


def current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each record, restricted to the fields the change feed carries.

    The columns are fixed, so the empty-column audit of silver is skipped (an all-NULL
    column gives the same NULL values) and the scans read only these columns.
    """
    rows = silver(ingest_sources(spark, data_dir), drop_empty=False)
    return latest_version(rows.select(*RECORD_KEY, *CHANGE_FIELDS, "fechamodificacion"))


def apply_change_feed(spark: SparkSession, data_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Current records merged with the change feed (inserts, partial updates, deletes).

    Every record's final state is computed and written once. Updates and
    deletes of records that did not exist at their time change nothing; their number is
    logged. The live records are returned. ``current`` are the :func:`current_records` if the
    caller has them stored.
    """
    base = current_records(spark, data_dir) if current is None else current
    changes = normalize_changes(read_table(spark, data_dir, "prod_cambios"))
    state = apply_changes(base, changes, keep_deleted=True, diagnostics=True)
    path = f"{scratch(spark, 'change-feed')}/state"
    state.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    n = changes_of_absent_records(changes, stored).count()
    if n:
        log.warning("%d updates or deletes name records that do not exist", n)
    return stored.where(~F.col("_deleted")).select(*RECORD_KEY, *CHANGE_FIELDS, "fechamodificacion")


def incremental_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver kept as one row per record, loaded in two increments split at 2026-01-01
    by modification time (the second run twice), then read back."""
    sources = ingest_sources(spark, data_dir)
    store = scratch(spark, "silver-upsert")
    incremental_load(sources, store, upper=AS_OF_INSTANT)
    incremental_load(sources, store)
    incremental_load(sources, store)
    return read_labelled(spark, f"{store}/records").drop(BLOCK)


INCREMENTAL_SILVER_UPSERT_SQL = LATEST_RECORD_VERSION_SQL


def late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records per site and production month, and those corrected more than 14
    days after production."""
    rows = silver(ingest_sources(spark, data_dir), drop_empty=False)
    return late_corrections_op(latest_version(rows.select(*RECORD_KEY, "fechamodificacion", "fechaproduccion")), days=14)


LATE_CORRECTIONS_SQL = f"""
WITH c AS ({LATEST_RECORD_VERSION_SQL}),
d AS (SELECT origen_datos, strftime(fechaproduccion, '%Y-%m') AS periodo,
        datediff('day', CAST(fechaproduccion AS DATE), CAST(fechamodificacion AS DATE)) AS dias
      FROM c WHERE fechaproduccion IS NOT NULL)
SELECT origen_datos, periodo, count(*) AS n_registros, count(*) FILTER (WHERE dias > 14) AS n_corregidos_tarde,
  count(*) FILTER (WHERE dias > 14) / count(*) AS share_corregidos_tarde, max(dias) AS max_dias_correccion
FROM d GROUP BY 1, 2
"""
