"""Jobs over the site tables of a data folder: union, naming, cleaning, audits, gold.

Each job takes a SparkSession and the folder holding the Parquet tables and returns a
DataFrame; a job only runs Spark work where its result schema depends on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantlake.functions.text import normalize_name
from plantlake.jobs.sql import (
    CALIDAD2_SQL,
    FACTOR_RENDIMIENTO_SQL,
    GOLD_ROWS_SQL,
    PRODUCTO_CATEGORIA_SQL,
    SILVER_ROWS_SQL,
    SITE_COLUMNS_SQL,
    TIPOPROCESO2_SQL,
    UNITED_ROWS_SQL,
)
from plantlake.operators.conform import (
    TAG,
    normalize_each,
    normalize_strings,
    union_sources,
    united_schema,
)
from plantlake.operators.quality import (
    count_non_null as count_non_null_op,
    count_rows_and_width,
    empty_column_report,
    quarantined_rows,
    write_classified,
    validate_schema,
)
from plantlake.operators.enrich import FISH_PROCESSING_RULES, ProductionRules
from plantlake.plans.production import SILVER_KEEP, prepare_production as prepare_production_plan
from plantlake.plans.production import silver
from plantlake.session import scratch
from plantlake.sources.sites import SITE_TABLES, SITES, ingest_sources, read_table


def union_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three site extracts stacked as they come, matched by name, tagged by site."""
    return union_sources(ingest_sources(spark, data_dir))


UNION_SOURCES_SQL = """
SELECT idregistro, CAST(lote AS VARCHAR) AS lote, fechaproduccion, calidad, tipoproceso, bap, codigoproducto,
  producto, presentacionmp, CAST(kilos_netos AS DECIMAL(13,3)) AS kilos_netos, cajas, observaciones,
  codigobarra, fechamodificacion, 'chile' AS origen_datos, CAST(NULL AS VARCHAR) AS turno FROM prod_chile
UNION ALL
SELECT idregistro, lote, fechaproduccion, calidad, tipoproceso, bap, codigoproducto, producto, presentacionmp,
  CAST(kilos_netos AS DECIMAL(13,3)), cajas, observaciones, codigobarra, fechamodificacion, 'argentina', NULL
FROM prod_argentina
UNION ALL
SELECT idregistro, CAST(lote AS VARCHAR), fechaproduccion, calidad, tipoproceso, NULL, codigoproducto, producto,
  presentacionmp, CAST(kilos_netos AS DECIMAL(13,3)), cajas, observaciones, codigobarra, fechamodificacion,
  'peru', turno
FROM prod_peru
"""


def normalize_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site column's stored and normalized name (the silver naming rule)."""
    rows = []
    for label, df in ingest_sources(spark, data_dir):
        seen: dict[str, str] = {}
        for name in df.columns:
            norm = normalize_name(name)
            if norm in seen:
                raise ValueError(f"site {label}: columns {seen[norm]!r} and {name!r} both normalize to {norm!r}")
            seen[norm] = name
            rows.append((label, name, norm))
    schema = "origen_datos string, nombre_original string, nombre_normalizado string"
    return spark.createDataFrame(rows, schema)


NORMALIZE_NAMES_SQL = f"""
SELECT origen_datos, column_name AS nombre_original,
  replace(lower(trim(column_name, ' ')), ' ', '_') AS nombre_normalizado
FROM ({SITE_COLUMNS_SQL}) c
"""


def normalize_strings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """prod_chile with every text column trimmed of U+0020 and lower-cased."""
    return normalize_strings(read_table(spark, data_dir, "prod_chile"))


NORMALIZE_STRINGS_SQL = """
SELECT idregistro, lote, fechaproduccion, lower(trim(calidad, ' ')) AS calidad,
  lower(trim(tipoproceso, ' ')) AS tipoproceso, lower(trim(bap, ' ')) AS bap,
  lower(trim(codigoproducto, ' ')) AS codigoproducto, lower(trim(producto, ' ')) AS producto,
  lower(trim(presentacionmp, ' ')) AS presentacionmp, kilos_netos, cajas,
  lower(trim(observaciones, ' ')) AS observaciones, lower(trim(codigobarra, ' ')) AS codigobarra,
  fechamodificacion
FROM prod_chile
"""


def count_non_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL values of every column of the united, normalized table, in one pass.

    Trimming and lower-casing never change whether a value is NULL, so the counts run
    over the name-normalized union without the per-row string work.
    """
    return count_non_null_op(union_sources(normalize_each(ingest_sources(spark, data_dir))))


COUNT_NON_NULL_SQL = f"""
WITH u AS ({SILVER_ROWS_SQL})
SELECT column_name, CAST(non_null AS BIGINT) AS non_null FROM (
  SELECT count(origen_datos) AS origen_datos, count(idregistro) AS idregistro, count(lote) AS lote,
    count(fechaproduccion) AS fechaproduccion, count(calidad) AS calidad, count(tipoproceso) AS tipoproceso,
    count(bap) AS bap, count(codigoproducto) AS codigoproducto, count(producto) AS producto,
    count(presentacionmp) AS presentacionmp, count(kilos_netos) AS kilos_netos, count(cajas) AS cajas,
    count(observaciones) AS observaciones, count(fechamodificacion) AS fechamodificacion,
    count(turno) AS turno, CAST(0 AS BIGINT) AS codigobarra
  FROM u
) UNPIVOT (non_null FOR column_name IN (origen_datos, idregistro, lote, fechaproduccion, calidad,
  tipoproceso, bap, codigoproducto, producto, presentacionmp, kilos_netos, cajas, observaciones,
  fechamodificacion, turno, codigobarra))
"""


def drop_empty_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and column: non-NULL rows, and whether the column is dropped as empty
    everywhere (warning with the dropped names)."""
    united = union_sources(normalize_each(ingest_sources(spark, data_dir)))
    return empty_column_report(united, SITES, keep=SILVER_KEEP)


_UNITED_COLUMNS = (
    "origen_datos", "idregistro", "lote", "fechaproduccion", "calidad", "tipoproceso", "bap", "codigoproducto",
    "producto", "presentacionmp", "kilos_netos", "cajas", "observaciones", "fechamodificacion", "turno",
    "codigobarra",
)
_PROTECTED = ("origen_datos", "fechaproduccion", "calidad", "tipoproceso")

_SITE_COUNTS = ", ".join(f"count({c}) AS {c}" for c in _UNITED_COLUMNS)

DROP_EMPTY_COLUMNS_SQL = f"""
WITH per_site AS (
  SELECT * FROM (UNPIVOT (SELECT origen_datos AS site, {_SITE_COUNTS} FROM ({UNITED_ROWS_SQL}) u GROUP BY 1)
                 ON {", ".join(_UNITED_COLUMNS)} INTO NAME column_name VALUE non_null_rows))
SELECT site AS origen_datos, column_name, CAST(non_null_rows AS BIGINT) AS non_null_rows,
  (sum(non_null_rows) OVER (PARTITION BY column_name) = 0
   AND column_name NOT IN ({", ".join(f"'{c}'" for c in _PROTECTED)})) AS dropped
FROM per_site
"""

_DUCK_TO_SPARK_TYPE = """CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
  WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
  WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date'
  ELSE replace(lower(column_type), ' ', '') END"""

COMPARE_SITE_SCHEMAS_SQL = f"""
WITH t AS (
  SELECT origen_datos, replace(lower(trim(column_name, ' ')), ' ', '_') AS column_name, {_DUCK_TO_SPARK_TYPE} AS t
  FROM ({SITE_COLUMNS_SQL}) c),
d AS (SELECT *, TRY_CAST(regexp_extract(t, 'decimal\\((\\d+),(\\d+)\\)', 1) AS INTEGER) AS p,
        TRY_CAST(regexp_extract(t, 'decimal\\((\\d+),(\\d+)\\)', 2) AS INTEGER) AS s FROM t)
SELECT column_name,
  max(t) FILTER (WHERE origen_datos = 'chile') AS type_chile,
  max(t) FILTER (WHERE origen_datos = 'argentina') AS type_argentina,
  max(t) FILTER (WHERE origen_datos = 'peru') AS type_peru,
  CASE WHEN count(DISTINCT t) = 1 THEN min(t)
       WHEN bool_or(t = 'string') THEN 'string'
       WHEN bool_and(t LIKE 'decimal%') THEN 'decimal(' || (max(p - s) + max(s)) || ',' || max(s) || ')'
  END AS united_type
FROM d GROUP BY column_name
"""

FIND_NAME_COLLISIONS_SQL = f"""
SELECT replace(lower(trim(column_name, ' ')), ' ', '_') AS column_name,
  list_sort(list(DISTINCT lower(column_name))) AS spellings, CAST(count(DISTINCT origen_datos) AS INTEGER) AS n_sites
FROM ({SITE_COLUMNS_SQL}) c
GROUP BY 1 HAVING count(DISTINCT lower(column_name)) >= 2
"""


def compare_site_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalized column: its type at each site and its type in the united table."""
    items = normalize_each(ingest_sources(spark, data_dir))
    per_site = {label: {f.name: f.dataType.simpleString() for f in df.schema.fields} for label, df in items}
    united = united_schema(items, tag="__no_tag__")
    rows = []
    for name, dtype in united:
        if name == "__no_tag__":
            continue
        rows.append(
            (name, *[per_site[label].get(name) for label, _ in SITE_TABLES], dtype.simpleString())
        )
    schema = "column_name string, type_chile string, type_argentina string, type_peru string, united_type string"
    return spark.createDataFrame(rows, schema)


def find_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized names produced by two or more distinct lower-cased spellings."""
    by_norm: dict[str, dict[str, set[str]]] = {}
    for label, df in ingest_sources(spark, data_dir):
        for name in df.columns:
            by_norm.setdefault(normalize_name(name), {}).setdefault(name.lower(), set()).add(label)
    rows = []
    for norm, spellings in by_norm.items():
        if len(spellings) >= 2:
            sites = set().union(*spellings.values())
            rows.append((norm, sorted(spellings), len(sites)))
    schema = "column_name string, spellings array<string>, n_sites int"
    return spark.createDataFrame(rows, schema)


def validate_site_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site extract checked against the expected production schema."""
    return validate_schema(ingest_sources(spark, data_dir))


def quarantine_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined united rows with the first reason each was held back.

    Every row is written once, partitioned by its reason: loadable rows land in the
    partition whose reason is NULL, quarantined rows in one partition per reason. The
    two sides are read back with partition pruning; together they hold every input row
    exactly once. Returns the quarantined side.
    """
    rows = silver(ingest_sources(spark, data_dir), drop_empty=False)
    out = scratch(spark, "quarantine")
    write_classified(rows, out)
    return quarantined_rows(spark, out).select(TAG, "idregistro", "fechamodificacion", "motivo")


QUARANTINE_INVALID_RECORDS_SQL = f"""
SELECT origen_datos, idregistro, fechamodificacion,
  CASE WHEN fechaproduccion IS NULL THEN 'fecha_nula'
       WHEN CAST(fechaproduccion AS DATE) < DATE '2025-01-01' OR CAST(fechaproduccion AS DATE) > DATE '2026-12-31'
         THEN 'fecha_fuera_de_rango'
       WHEN kilos_netos IS NULL THEN 'kilos_nulos'
       WHEN kilos_netos <= 0 THEN 'kilos_no_positivos' END AS motivo
FROM ({SILVER_ROWS_SQL}) s
WHERE fechaproduccion IS NULL OR CAST(fechaproduccion AS DATE) < DATE '2025-01-01'
  OR CAST(fechaproduccion AS DATE) > DATE '2026-12-31' OR kilos_netos IS NULL OR kilos_netos <= 0
"""


def enrich_site_without_certification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold from prod_peru alone: no certification column, so no bap2 and no error."""
    return prepare_production_plan([("peru", read_table(spark, data_dir, "prod_peru"))])


def prepare_production(
    spark: SparkSession, data_dir: str, rules: ProductionRules = FISH_PROCESSING_RULES
) -> DataFrame:
    """Gold from the three sites' raw extracts (the flagship job)."""
    return prepare_production_plan(ingest_sources(spark, data_dir), rules)


PREPARE_PRODUCTION_SQL = GOLD_ROWS_SQL


def ingest_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Width and row count of each site source opened unchanged."""
    return count_rows_and_width(ingest_sources(spark, data_dir))


INGEST_SOURCES_SQL = """
SELECT 'chile' AS origen_datos, 14 AS n_columns, count(*) AS n_rows FROM prod_chile
UNION ALL SELECT 'argentina', 14, count(*) FROM prod_argentina
UNION ALL SELECT 'peru', 14, count(*) FROM prod_peru
"""

ENRICH_SITE_WITHOUT_CERTIFICATION_SQL = f"""
SELECT 'peru' AS origen_datos, idregistro, lote, CAST(fechaproduccion AS DATE) AS fechaproduccion,
  turno, calidad, tipoproceso, codigoproducto, producto, presentacionmp, kilos_netos, cajas,
  observaciones, fechamodificacion,
  {CALIDAD2_SQL} AS calidad2,
  {TIPOPROCESO2_SQL} AS tipoproceso2,
  {PRODUCTO_CATEGORIA_SQL} AS producto_categoria,
  {FACTOR_RENDIMIENTO_SQL} AS factor_rendimiento
FROM (
  SELECT idregistro, lote, fechaproduccion, lower(trim(turno, ' ')) AS turno,
    lower(trim(calidad, ' ')) AS calidad, lower(trim(tipoproceso, ' ')) AS tipoproceso,
    lower(trim(codigoproducto, ' ')) AS codigoproducto, lower(trim(producto, ' ')) AS producto,
    lower(trim(presentacionmp, ' ')) AS presentacionmp, kilos_netos, cajas,
    lower(trim(observaciones, ' ')) AS observaciones, fechamodificacion
  FROM prod_peru
) AS p
"""
