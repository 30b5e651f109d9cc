"""Jobs that write tables: silver, gold, partitioned landing, compaction, publication
and the full refresh. Each writes under a fresh folder of the shared folder named by
``spark.checkpoint.dir`` and returns what it wrote, read back."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.jobs.sql import GOLD_ROWS_SQL, SILVER_ROWS_SQL
from plantlake.operators.calendar import calendar_dimension
from plantlake.operators.conform import TAG
from plantlake.operators.enrich import FISH_PROCESSING_RULES, ProductionRules, enrich_production
from plantlake.operators.quality import assert_loadable
from plantlake.operators.records import latest_version
from plantlake.plans.production import prepare_production, silver
from plantlake.operators.reporting import reclassified
from plantlake.plans.refresh import refresh_all as refresh_all_plan
from plantlake.plans.star import publish_star, star_report
from plantlake.session import scratch
from plantlake.sources.files import (
    overwrite_partitions as overwrite_partitions_op,
    publish_tables,
    read_partitioned,
    scan_parquet,
    with_period,
    write_compacted as write_compacted_op,
    write_parquet,
    write_partitioned,
)
from plantlake.sources.sites import ingest_sources, read_table

CALENDAR_AS_OF = "2026-06-30"
PARTITIONS = (TAG, "periodo")


def loadable_sources(spark: SparkSession, data_dir: str):
    """The site tables, after checking that required columns are there and rightly typed."""
    sources = ingest_sources(spark, data_dir)
    assert_loadable(sources)
    return sources


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver written as Parquet (replacing any earlier table) and read back."""
    path = f"{scratch(spark, 'silver')}/silver"
    write_parquet(silver(loadable_sources(spark, data_dir)), path)
    return scan_parquet(spark, path)


BUILD_SILVER_SQL = SILVER_ROWS_SQL


def enrich_silver(spark: SparkSession, data_dir: str, rules: ProductionRules = FISH_PROCESSING_RULES) -> DataFrame:
    """Gold published from the stored silver table alone, read back."""
    base = scratch(spark, "enrich")
    write_parquet(silver(loadable_sources(spark, data_dir)), f"{base}/silver")
    gold = enrich_production(scan_parquet(spark, f"{base}/silver"), rules)
    publish_tables({"gold": gold}, f"{base}/publish")
    return scan_parquet(spark, f"{base}/publish/gold")


ENRICH_SILVER_SQL = GOLD_ROWS_SQL


# Reception is a process of its own, blank certifications count as unknown, TRIM B is a
# category, and smoked trim E has its factor under the full spelling too.
REVISED_RULES = replace(
    FISH_PROCESSING_RULES,
    process_rules=(("equals", "recepcion", "recepcion"), *FISH_PROCESSING_RULES.process_rules),
    certification_map={**FISH_PROCESSING_RULES.certification_map, "": "desconocido"},
    categories=tuple(
        each
        for category in FISH_PROCESSING_RULES.categories
        for each in ([category, ("TRIM B", ("trim b",))] if category[0] == "TRIM A" else [category])
    ),
    yield_factors={**FISH_PROCESSING_RULES.yield_factors, "filete trim e ahumado congelado": 0.55},
)


def republish_with_changed_rules(
    spark: SparkSession,
    data_dir: str,
    rules: ProductionRules = REVISED_RULES,
    earlier_rules: ProductionRules = FISH_PROCESSING_RULES,
) -> DataFrame:
    """Gold published under ``earlier_rules`` and replaced by gold under ``rules``; every
    reclassification with its rows and weight."""
    base = scratch(spark, "republish")
    write_parquet(silver(loadable_sources(spark, data_dir)), f"{base}/silver")
    rows = scan_parquet(spark, f"{base}/silver")
    for each in (earlier_rules, rules):
        publish_tables({"gold": enrich_production(rows, each)}, f"{base}/publish")
    return reclassified(rows, earlier_rules, rules)


REPUBLISH_WITH_CHANGED_RULES_SQL = f"""
WITH g AS ({GOLD_ROWS_SQL}),
c AS (
  SELECT origen_datos, 'tipoproceso2' AS columna, tipoproceso2 AS valor_anterior, 'recepcion' AS valor_nuevo, kilos_netos
  FROM g WHERE tipoproceso = 'recepcion'
  UNION ALL SELECT origen_datos, 'bap2', bap2, 'desconocido', kilos_netos FROM g WHERE bap = ''
  UNION ALL SELECT origen_datos, 'producto_categoria', producto_categoria, 'TRIM B', kilos_netos
  FROM g WHERE contains(producto, 'trim b') AND producto_categoria NOT IN ('TRIM A', 'TRIM C', 'TRIM D', 'TRIM E')
  UNION ALL SELECT origen_datos, 'factor_rendimiento', CAST(factor_rendimiento AS VARCHAR), '0.55', kilos_netos
  FROM g WHERE presentacionmp = 'filete trim e ahumado congelado')
SELECT origen_datos, columna, valor_anterior, valor_nuevo, count(*) AS n_rows, sum(kilos_netos) AS kilos_netos
FROM c GROUP BY 1, 2, 3, 4
"""


def publish_star_schema(spark: SparkSession, data_dir: str, rules: ProductionRules = FISH_PROCESSING_RULES) -> DataFrame:
    """Gold published as one fact table and five dimensions; members and facts of each."""
    base = f"{scratch(spark, 'star')}/bi"
    publish_star(prepare_production(loadable_sources(spark, data_dir), rules), base)
    return star_report(spark, base)


PUBLISH_STAR_SCHEMA_SQL = f"""
WITH g AS ({GOLD_ROWS_SQL}), n AS (SELECT count(*) AS n FROM g)
SELECT 'calidad' AS dimension, (SELECT count(*) FROM (SELECT DISTINCT calidad, calidad2 FROM g)) AS n_members, n AS n_facts FROM n
UNION ALL SELECT 'proceso', (SELECT count(*) FROM (SELECT DISTINCT tipoproceso, tipoproceso2 FROM g)), n FROM n
UNION ALL SELECT 'certificacion', (SELECT count(*) FROM (SELECT DISTINCT bap, bap2 FROM g)), n FROM n
UNION ALL SELECT 'producto', (SELECT count(*) FROM (SELECT DISTINCT producto, producto_categoria FROM g)), n FROM n
UNION ALL SELECT 'presentacion', (SELECT count(*) FROM (SELECT DISTINCT presentacionmp, factor_rendimiento FROM g)), n FROM n
"""


def land_raw_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows landed as Parquet partitioned by site and production month."""
    rows = with_period(silver(loadable_sources(spark, data_dir)))
    path = f"{scratch(spark, 'landed')}/raw"
    write_partitioned(rows, path, PARTITIONS)
    return read_partitioned(spark, path, rows.schema)


LAND_RAW_PARTITIONED_SQL = f"""
SELECT *, strftime(fechaproduccion, '%Y-%m') AS periodo FROM ({SILVER_ROWS_SQL}) s
"""


def overwrite_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed silver, then a batch of chile 2026-01 and 2026-02 (latest row per record)
    written twice in replace-partitions mode; the whole table read back."""
    rows = with_period(silver(loadable_sources(spark, data_dir)))
    path = f"{scratch(spark, 'partitions')}/raw"
    write_partitioned(rows, path, PARTITIONS)
    batch = latest_version(
        rows.where((F.col(TAG) == "chile") & F.col("periodo").isin("2026-01", "2026-02"))
    )
    overwrite_partitions_op(batch, path, PARTITIONS)
    overwrite_partitions_op(batch, path, PARTITIONS)
    return read_partitioned(spark, path, rows.schema)


OVERWRITE_PARTITIONS_SQL = f"""
WITH s AS (SELECT *, strftime(fechaproduccion, '%Y-%m') AS periodo FROM ({SILVER_ROWS_SQL}) x),
b AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY origen_datos, idregistro ORDER BY fechamodificacion DESC) AS rn
        FROM s WHERE origen_datos = 'chile' AND periodo IN ('2026-01', '2026-02')) t WHERE rn = 1)
SELECT * FROM s WHERE NOT (origen_datos = 'chile' AND coalesce(periodo IN ('2026-01', '2026-02'), false))
UNION ALL SELECT * FROM b
"""


def write_compacted(spark: SparkSession, data_dir: str, files: int = 4) -> DataFrame:
    """Silver written with at most four data files per site, read back."""
    rows = silver(loadable_sources(spark, data_dir))
    path = f"{scratch(spark, 'compacted')}/silver"
    write_compacted_op(rows, path, TAG, files)
    return read_partitioned(spark, path, rows.schema)


WRITE_COMPACTED_SQL = SILVER_ROWS_SQL


def overwrite_silver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver of all sites written, then silver of prod_peru alone written to the same
    location; the second table read back."""
    path = f"{scratch(spark, 'silver-overwrite')}/silver"
    write_parquet(silver(loadable_sources(spark, data_dir)), path)
    write_parquet(silver([("peru", read_table(spark, data_dir, "prod_peru"))]), path)
    return scan_parquet(spark, path)


OVERWRITE_SILVER_TABLE_SQL = """
SELECT 'peru' AS origen_datos, idregistro, lote, fechaproduccion, lower(trim(turno, ' ')) AS turno,
  lower(trim(calidad, ' ')) AS calidad, lower(trim(tipoproceso, ' ')) AS tipoproceso,
  lower(trim(codigoproducto, ' ')) AS codigoproducto, lower(trim(producto, ' ')) AS producto,
  lower(trim(presentacionmp, ' ')) AS presentacionmp, kilos_netos, cajas,
  lower(trim(observaciones, ' ')) AS observaciones, fechamodificacion
FROM prod_peru
"""


def publish_gold_and_calendar(
    spark: SparkSession, data_dir: str, rules: ProductionRules = FISH_PROCESSING_RULES
) -> DataFrame:
    """Gold and the calendar (as of 2026-06-30) published under one prefix; rows and
    columns of each dataset as read back."""
    prefix = f"{scratch(spark, 'publish')}/bi"
    gold = prepare_production(loadable_sources(spark, data_dir), rules)
    publish_tables({"gold": gold, "calendar": calendar_dimension(spark, as_of=CALENDAR_AS_OF)}, prefix)
    parts = []
    for name in ("gold", "calendar"):
        back = scan_parquet(spark, f"{prefix}/{name}")
        parts.append(
            back.agg(
                F.lit(name).alias("dataset"),
                F.count(F.lit(1)).alias("n_rows"),
                F.lit(len(back.columns)).cast("int").alias("n_columns"),
            )
        )
    return parts[0].unionByName(parts[1])


PUBLISH_GOLD_AND_CALENDAR_SQL = """
SELECT 'gold' AS dataset, (SELECT count(*) FROM prod_chile) + (SELECT count(*) FROM prod_argentina)
  + (SELECT count(*) FROM prod_peru) AS n_rows, 20 AS n_columns
UNION ALL SELECT 'calendar', 730, 7
"""


def refresh_all(spark: SparkSession, data_dir: str, rules: ProductionRules = FISH_PROCESSING_RULES) -> DataFrame:
    """The full refresh (calendar as of 2026-06-30); gold read back from publication."""
    base = scratch(spark, "refresh")
    result = refresh_all_plan(
        loadable_sources(spark, data_dir), f"{base}/silver", f"{base}/publish", as_of=CALENDAR_AS_OF, rules=rules
    )
    return result.gold


REFRESH_ALL_SQL = GOLD_ROWS_SQL


def stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns written by each stage of the full refresh, counted while writing."""
    base = scratch(spark, "stage-metrics")
    result = refresh_all_plan(
        loadable_sources(spark, data_dir), f"{base}/silver", f"{base}/publish", as_of=CALENDAR_AS_OF
    )
    rows = [(m["stage"], m["n_rows"], m["n_columns"]) for m in result.metrics]
    return spark.createDataFrame(rows, "stage string, n_rows bigint, n_columns int")


STAGE_METRICS_SQL = """
WITH n AS (SELECT (SELECT count(*) FROM prod_chile) + (SELECT count(*) FROM prod_argentina)
  + (SELECT count(*) FROM prod_peru) AS n)
SELECT 'silver' AS stage, n AS n_rows, 15 AS n_columns FROM n
UNION ALL SELECT 'gold', n, 20 FROM n
UNION ALL SELECT 'calendar', 730, 7
"""
