"""Reporting and rule-audit jobs over gold, built from the site tables of a data folder.

Reports that only aggregate values build gold without the empty-column audit (an
all-NULL column changes no aggregated value), so Catalyst prunes each scan to the few
columns the report reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.functions.text import clean_text
from plantlake.jobs.sql import (
    BAP2_SQL,
    CALIDAD2_SQL,
    FACTOR_RENDIMIENTO_SQL,
    GOLD_ROWS_SQL,
    PRODUCTO_CATEGORIA_SQL,
    SILVER_ROWS_SQL,
    TIPOPROCESO2_SQL,
)
from plantlake.operators.calendar import calendar_spanning
from plantlake.operators.conform import TAG
from plantlake.operators.enrich import FISH_PROCESSING_RULES, derivations
from plantlake.operators.joins import join_dimension, missing_in_dimension
from plantlake.operators.quality import column_profile as column_profile_op
from plantlake.operators.records import RECORD_KEY, latest_version
from plantlake.operators.reporting import (
    approx_quantiles,
    control_totals,
    daily_by_site,
    filter_period as filter_period_op,
    forecast_monthly,
    last_full_month_end,
    lot_summary as lot_summary_op,
    monthly_history,
    monthly_kpis as monthly_kpis_op,
    plausible_weights,
    quality_scorecard as quality_scorecard_op,
    production_gaps as production_gaps_op,
    running_total_ytd,
    shift_daily,
    top_codes,
    weight_outliers,
)
from plantlake.plans.production import prepare_production, silver
from plantlake.session import stored
from plantlake.sources.sites import SITE_TABLES, SITES, ingest_sources, read_table

CALENDAR_START = "2025-01-01"
CALENDAR_END = "2026-12-31"


def _gold_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_production(ingest_sources(spark, data_dir), drop_empty=False)


# --- rule audits ----------------------------------------------------------------------


def _rule_audit(
    spark: SparkSession, data_dir: str, column: str, output: str, sites: Sequence[tuple[str, str]] = SITE_TABLES
) -> DataFrame:
    """Distinct raw values of one column across sites with the value gold derives from
    each and the rows holding it. Raw values are counted first (combined map-side), the
    rule then runs once per distinct value."""
    parts = [read_table(spark, data_dir, table).select(F.col(column).alias("_raw")) for _, table in sites]
    raw = parts[0]
    for p in parts[1:]:
        raw = raw.unionByName(p)
    counted = raw.groupBy("_raw").agg(F.count(F.lit(1)).alias("n_rows"))
    probe = counted.withColumns(
        {
            "fechaproduccion": F.lit(None).cast("timestamp"),
            "calidad": F.lit(None).cast("string"),
            "tipoproceso": F.lit(None).cast("string"),
        }
    ).withColumn(column, clean_text("_raw"))
    rule = derivations(probe.columns, FISH_PROCESSING_RULES)[output]
    return probe.select(F.col("_raw").alias(f"{column}_raw"), rule.alias(output), "n_rows")


def audit_quality_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw quality grade with its premium flag and row count."""
    return _rule_audit(spark, data_dir, "calidad", "calidad2")


def audit_process_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw process type with its recoded process and row count."""
    return _rule_audit(spark, data_dir, "tipoproceso", "tipoproceso2")


def audit_certification_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw certification code (sites that record it) with its recoded value."""
    sites = [(label, table) for label, table in SITE_TABLES if label in ("chile", "argentina")]
    return _rule_audit(spark, data_dir, "bap", "bap2", sites)


def audit_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw product description with its keyword category and row count."""
    return _rule_audit(spark, data_dir, "producto", "producto_categoria")


def audit_yield_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw raw-material presentation with its yield factor and row count."""
    return _rule_audit(spark, data_dir, "presentacionmp", "factor_rendimiento")


def _raw_union_sql(column: str, tables: Sequence[str]) -> str:
    return " UNION ALL ".join(f"SELECT {column} AS raw FROM {t}" for t in tables)


def _audit_sql(column: str, rule_sql: str, tables: Sequence[str]) -> str:
    return f"""
SELECT raw AS {column}_raw, {rule_sql} AS {rule_name(column)}, n_rows FROM (
  SELECT raw, lower(trim(raw, ' ')) AS {column}, count(*) AS n_rows
  FROM ({_raw_union_sql(column, tables)}) r GROUP BY raw
) a
"""


def rule_name(column: str) -> str:
    return {
        "calidad": "calidad2",
        "tipoproceso": "tipoproceso2",
        "bap": "bap2",
        "producto": "producto_categoria",
        "presentacionmp": "factor_rendimiento",
    }[column]


_ALL = ("prod_chile", "prod_argentina", "prod_peru")
AUDIT_QUALITY_FLAG_SQL = _audit_sql("calidad", CALIDAD2_SQL, _ALL)
AUDIT_PROCESS_RECODE_SQL = _audit_sql("tipoproceso", TIPOPROCESO2_SQL, _ALL)
AUDIT_CERTIFICATION_MAP_SQL = _audit_sql("bap", BAP2_SQL, ("prod_chile", "prod_argentina"))
AUDIT_PRODUCT_CATEGORIES_SQL = _audit_sql("producto", PRODUCTO_CATEGORIA_SQL, _ALL)
AUDIT_YIELD_FACTORS_SQL = _audit_sql("presentacionmp", FACTOR_RENDIMIENTO_SQL, _ALL)


# --- calendar reports -----------------------------------------------------------------


def daily_production_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and weight per calendar day and site, zero on days without production."""
    return daily_by_site(_gold_values(spark, data_dir), SITES, CALENDAR_START, CALENDAR_END)


DAILY_PRODUCTION_BY_SITE_SQL = f"""
WITH g AS ({GOLD_ROWS_SQL}),
days AS (SELECT CAST(d AS DATE) AS fecha FROM generate_series(DATE '2025-01-01', DATE '2026-12-31', INTERVAL 1 DAY) t(d)),
sites AS (SELECT * FROM (VALUES ('chile'), ('argentina'), ('peru')) s(origen_datos)),
agg AS (SELECT origen_datos, fechaproduccion AS fecha, count(*) AS n, sum(kilos_netos) AS k FROM g
        WHERE fechaproduccion IS NOT NULL GROUP BY 1, 2)
SELECT days.fecha, sites.origen_datos, CAST(coalesce(agg.n, 0) AS BIGINT) AS n_rows,
  CAST(coalesce(agg.k, 0) AS DECIMAL(23,3)) AS kilos_netos
FROM days CROSS JOIN sites LEFT JOIN agg ON agg.fecha = days.fecha AND agg.origen_datos = sites.origen_datos
"""


def production_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days on which a site recorded no production."""
    return production_gaps_op(_gold_values(spark, data_dir), SITES, CALENDAR_START, CALENDAR_END)


PRODUCTION_GAPS_SQL = f"""
WITH g AS ({GOLD_ROWS_SQL}),
days AS (SELECT CAST(d AS DATE) AS fecha FROM generate_series(DATE '2025-01-01', DATE '2026-12-31', INTERVAL 1 DAY) t(d)),
sites AS (SELECT * FROM (VALUES ('chile'), ('argentina'), ('peru')) s(origen_datos))
SELECT sites.origen_datos, days.fecha FROM days CROSS JOIN sites
WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.origen_datos = sites.origen_datos AND g.fechaproduccion = days.fecha)
"""


def running_total_kilos_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date cumulative net weight per site by production day."""
    return running_total_ytd(_gold_values(spark, data_dir))


RUNNING_TOTAL_KILOS_YTD_SQL = f"""
WITH g AS ({GOLD_ROWS_SQL}),
d AS (SELECT origen_datos, fechaproduccion AS fecha, coalesce(sum(kilos_netos), 0) AS kilos_dia
      FROM g WHERE fechaproduccion IS NOT NULL GROUP BY 1, 2)
SELECT origen_datos, fecha, CAST(kilos_dia AS DECIMAL(23,3)) AS kilos_dia,
  CAST(sum(kilos_dia) OVER (PARTITION BY origen_datos, year(fecha) ORDER BY fecha
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(23,3)) AS kilos_acumulados
FROM d
"""


def shift_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows and weight per shift at the site that records shifts (prod_peru)."""
    return shift_daily(read_table(spark, data_dir, "prod_peru"))


SHIFT_PRODUCTION_SQL = """
SELECT CAST(fechaproduccion AS DATE) AS fecha, lower(trim(turno, ' ')) AS turno, count(*) AS n_rows,
  sum(kilos_netos) AS kilos_netos
FROM prod_peru WHERE fechaproduccion IS NOT NULL GROUP BY 1, 2
"""


def lot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and lot: first and last production date, rows, weight, categories."""
    return lot_summary_op(_gold_values(spark, data_dir))


LOT_SUMMARY_SQL = f"""
SELECT origen_datos, lote, min(fechaproduccion) AS primera_fecha, max(fechaproduccion) AS ultima_fecha,
  count(*) AS n_rows, CAST(sum(kilos_netos) AS DECIMAL(23,3)) AS kilos_netos,
  count(DISTINCT producto_categoria) AS n_categorias
FROM ({GOLD_ROWS_SQL}) g WHERE lote IS NOT NULL GROUP BY 1, 2
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, distinct values and text lengths of every silver column."""
    return column_profile_op(silver(ingest_sources(spark, data_dir)))


_TEXT = ("origen_datos", "lote", "calidad", "tipoproceso", "bap", "codigoproducto", "producto", "presentacionmp",
         "observaciones", "turno")
_OTHER = ("idregistro", "fechaproduccion", "kilos_netos", "cajas", "fechamodificacion")

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, "
    f"count(DISTINCT {c}) AS n_distinct, "
    + (f"CAST(min(length({c})) AS INTEGER) AS min_len, CAST(max(length({c})) AS INTEGER) AS max_len "
       if c in _TEXT else "CAST(NULL AS INTEGER) AS min_len, CAST(NULL AS INTEGER) AS max_len ")
    + f"FROM ({SILVER_ROWS_SQL}) s"
    for c in _TEXT + _OTHER
)


def flag_weight_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows heavier than 100 times their site and category's median weight."""
    return weight_outliers(_gold_values(spark, data_dir)).select(
        TAG, "idregistro", "fechamodificacion", "producto_categoria", "kilos_netos", "mediana"
    )


FLAG_WEIGHT_OUTLIERS_SQL = f"""
WITH g AS ({GOLD_ROWS_SQL}),
m AS (SELECT origen_datos, producto_categoria, median(kilos_netos) AS mediana
      FROM g WHERE kilos_netos > 0 GROUP BY 1, 2)
SELECT g.origen_datos, g.idregistro, g.fechamodificacion, g.producto_categoria, g.kilos_netos,
  CAST(m.mediana AS DOUBLE) AS mediana
FROM g JOIN m USING (origen_datos, producto_categoria)
WHERE g.kilos_netos > 100 * m.mediana
"""


def approx_kilos_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of positive net weight per product category."""
    return approx_quantiles(_gold_values(spark, data_dir))


def approx_top_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten product codes with the most rows across all sites."""
    raw = None
    for _, table in SITE_TABLES:
        part = read_table(spark, data_dir, table).select("codigoproducto")
        raw = part if raw is None else raw.unionByName(part)
    return top_codes(raw, clean_text("codigoproducto"), 10)


def forecast_monthly_kilos(
    spark: SparkSession, data_dir: str, end: str | None = None, horizon: int = 3
) -> DataFrame:
    """Net weight of the next months per site and product category, for planning.

    The history holds the current version of every record, with missing and implausible
    weights (such as grams typed as kilos) replaced by the group's median and empty months
    as zero. It ends for all groups with the last full month, or on ``end``, so all are
    forecast for the same months. The forecast averages the median month, the last three
    months and the same month a year earlier.
    """
    columns = [*RECORD_KEY, "fechamodificacion", "fechaproduccion", "producto_categoria", "kilos_netos"]
    records = stored(latest_version(_gold_values(spark, data_dir).select(*columns)), "current-records")
    end = end or last_full_month_end(records)
    return forecast_monthly(monthly_history(plausible_weights(records), end=end), horizon=horizon)


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows of 2025-07-01 (inclusive) to 2025-10-01 (exclusive), four columns.

    The same half-open bounds are applied to each site's production time before the
    union, so they reach the Parquet scans as pushed filters.
    """
    lo, hi = "2025-07-01", "2025-10-01"
    sources = [
        (label, df.where((F.col("fechaproduccion") >= F.lit(lo).cast("timestamp_ntz"))
                         & (F.col("fechaproduccion") < F.lit(hi).cast("timestamp_ntz"))))
        for label, df in ingest_sources(spark, data_dir)
    ]
    gold = prepare_production(sources, drop_empty=False)
    return filter_period_op(
        gold, "fechaproduccion", lo, hi, [TAG, "fechaproduccion", "producto_categoria", "kilos_netos"]
    )


FILTER_PERIOD_SQL = f"""
SELECT origen_datos, fechaproduccion, producto_categoria, kilos_netos FROM ({GOLD_ROWS_SQL}) g
WHERE fechaproduccion >= DATE '2025-07-01' AND fechaproduccion < DATE '2025-10-01'
"""


def join_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-master attributes attached to every gold row by normalized product code."""
    gold = _gold_values(spark, data_dir).select(TAG, "idregistro", "fechamodificacion", "codigoproducto")
    dim = read_table(spark, data_dir, "productos").select(
        "codigo_producto", "especie", "calibre", "peso_caja_kg", "activo"
    )
    joined = join_dimension(gold, dim, F.col("codigoproducto"), clean_text("codigo_producto"))
    return joined.select(
        TAG, "idregistro", "fechamodificacion", "codigoproducto", "especie", "calibre", "peso_caja_kg", "activo"
    )


JOIN_PRODUCT_DIMENSION_SQL = f"""
SELECT g.origen_datos, g.idregistro, g.fechamodificacion, g.codigoproducto, p.especie, p.calibre,
  p.peso_caja_kg, p.activo
FROM ({SILVER_ROWS_SQL}) g LEFT JOIN productos p ON g.codigoproducto = lower(trim(p.codigo_producto, ' '))
"""


def orphan_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized product codes per site that the product master does not know."""
    gold = _gold_values(spark, data_dir).select(TAG, "codigoproducto")
    dim = read_table(spark, data_dir, "productos")
    orphans = missing_in_dimension(gold, dim, F.col("codigoproducto"), clean_text("codigo_producto"))
    return orphans.groupBy(TAG, "codigoproducto").agg(F.count(F.lit(1)).alias("n_rows"))


ORPHAN_PRODUCT_CODES_SQL = f"""
SELECT origen_datos, codigoproducto, count(*) AS n_rows FROM ({SILVER_ROWS_SQL}) g
WHERE codigoproducto IS NOT NULL
  AND codigoproducto NOT IN (SELECT lower(trim(codigo_producto, ' ')) FROM productos WHERE codigo_producto IS NOT NULL)
GROUP BY 1, 2
"""


def reconcile_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and weight per site in the raw extracts against gold."""
    sources = ingest_sources(spark, data_dir)
    return control_totals(sources, prepare_production(sources, drop_empty=False))


RECONCILE_CONTROL_TOTALS_SQL = f"""
WITH s AS (
  SELECT 'chile' AS origen_datos, count(*) AS n, CAST(sum(kilos_netos) AS DECIMAL(23,3)) AS k FROM prod_chile
  UNION ALL SELECT 'argentina', count(*), CAST(sum(kilos_netos) AS DECIMAL(23,3)) FROM prod_argentina
  UNION ALL SELECT 'peru', count(*), CAST(sum(kilos_netos) AS DECIMAL(23,3)) FROM prod_peru),
g AS (SELECT origen_datos, count(*) AS n, CAST(sum(kilos_netos) AS DECIMAL(23,3)) AS k
      FROM ({GOLD_ROWS_SQL}) x GROUP BY 1)
SELECT s.origen_datos, s.n AS n_rows_source, g.n AS n_rows_gold, s.k AS kilos_source, g.k AS kilos_gold
FROM s JOIN g USING (origen_datos)
"""



def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly indicators per site and product category for every month with production:
    rows, weight, premium and reprocess shares, implied raw-material weight and rows
    without a yield factor."""
    gold = _gold_values(spark, data_dir)
    return monthly_kpis_op(gold, calendar_spanning(gold.select("fechaproduccion"), "fechaproduccion"))


MONTHLY_KPIS_SQL = f"""
SELECT strftime(fechaproduccion, '%Y-%m') AS año_mes,
  CAST(year(fechaproduccion) * 100 + month(fechaproduccion) AS INTEGER) AS orden_mensual,
  origen_datos, producto_categoria, count(*) AS n_rows, CAST(sum(kilos_netos) AS DECIMAL(23,3)) AS kilos_netos,
  count(*) FILTER (WHERE calidad2 = 'premium') / count(*) AS share_premium,
  count(*) FILTER (WHERE tipoproceso2 = 'reproceso') / count(*) AS share_reproceso,
  sum(CAST(kilos_netos AS DOUBLE) / factor_rendimiento) AS kilos_materia_prima,
  count(*) FILTER (WHERE factor_rendimiento IS NULL) AS n_sin_factor
FROM ({GOLD_ROWS_SQL}) g
WHERE fechaproduccion IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and production month: rows and the share with production time, quality,
    process, product code and a positive weight filled in."""
    return quality_scorecard_op(silver(ingest_sources(spark, data_dir), drop_empty=False))


QUALITY_SCORECARD_SQL = f"""
SELECT origen_datos, coalesce(strftime(fechaproduccion, '%Y-%m'), 'sin_fecha') AS periodo, count(*) AS n_rows,
  count(fechaproduccion) / count(*) AS ok_fechaproduccion,
  count(*) FILTER (WHERE calidad IS NOT NULL AND calidad <> '') / count(*) AS ok_calidad,
  count(*) FILTER (WHERE tipoproceso IS NOT NULL AND tipoproceso <> '') / count(*) AS ok_tipoproceso,
  count(*) FILTER (WHERE codigoproducto <> '') / count(*) AS ok_codigoproducto,
  count(*) FILTER (WHERE kilos_netos > 0) / count(*) AS ok_kilos_positivos
FROM ({SILVER_ROWS_SQL}) s GROUP BY 1, 2
"""


def production_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension covering every year with production in gold, so reports can
    join every production day, including those outside the reporting calendar."""
    return calendar_spanning(_gold_values(spark, data_dir).select("fechaproduccion"), "fechaproduccion")
