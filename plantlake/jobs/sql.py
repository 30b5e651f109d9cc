"""Independent SQL statements of what the production jobs return, for checking them.

They are written for DuckDB over views named like the site tables (prod_chile,
prod_argentina, prod_peru, productos) and spell out the site schemas and the rule
preset by hand, so they share no code with the Spark jobs they check.
"""

# Silver rows of the three sites: names as stored (already lower case), text trimmed of
# U+0020 and lower-cased, lote as text, weights widened to DECIMAL(13,3), the site tag
# added, and codigobarra (NULL at every site) left out.
SILVER_ROWS_SQL = """
SELECT 'chile' AS origen_datos, idregistro, lower(trim(CAST(lote AS VARCHAR), ' ')) AS lote,
  fechaproduccion, lower(trim(calidad, ' ')) AS calidad, lower(trim(tipoproceso, ' ')) AS tipoproceso,
  lower(trim(bap, ' ')) AS bap, lower(trim(codigoproducto, ' ')) AS codigoproducto,
  lower(trim(producto, ' ')) AS producto, lower(trim(presentacionmp, ' ')) AS presentacionmp,
  CAST(kilos_netos AS DECIMAL(13,3)) AS kilos_netos, cajas, lower(trim(observaciones, ' ')) AS observaciones,
  fechamodificacion, CAST(NULL AS VARCHAR) AS turno
FROM prod_chile
UNION ALL
SELECT 'argentina', idregistro, lower(trim(lote, ' ')), fechaproduccion, lower(trim(calidad, ' ')),
  lower(trim(tipoproceso, ' ')), lower(trim(bap, ' ')), lower(trim(codigoproducto, ' ')),
  lower(trim(producto, ' ')), lower(trim(presentacionmp, ' ')), CAST(kilos_netos AS DECIMAL(13,3)), cajas,
  lower(trim(observaciones, ' ')), fechamodificacion, CAST(NULL AS VARCHAR)
FROM prod_argentina
UNION ALL
SELECT 'peru', idregistro, lower(trim(CAST(lote AS VARCHAR), ' ')), fechaproduccion, lower(trim(calidad, ' ')),
  lower(trim(tipoproceso, ' ')), CAST(NULL AS VARCHAR), lower(trim(codigoproducto, ' ')),
  lower(trim(producto, ' ')), lower(trim(presentacionmp, ' ')), CAST(kilos_netos AS DECIMAL(13,3)), cajas,
  lower(trim(observaciones, ' ')), fechamodificacion, lower(trim(turno, ' '))
FROM prod_peru
"""

# Quality flag, process recode, certification recode, product category (first match in
# priority order) and yield factor, as CASE expressions over normalized text.
CALIDAD2_SQL = "CASE WHEN calidad = 'premium' THEN 'premium' ELSE 'no premium' END"

TIPOPROCESO2_SQL = (
    "CASE WHEN starts_with(tipoproceso, 're') THEN 'reproceso' "
    "WHEN tipoproceso = 'almacenaje' THEN 'almacenamiento' ELSE tipoproceso END"
)

BAP2_SQL = (
    "CASE WHEN bap = 'bap-4' THEN 'bap4' WHEN bap IN ('n/a', 'none') THEN 'desconocido' ELSE bap END"
)

PRODUCTO_CATEGORIA_SQL = """CASE
  WHEN contains(producto, 'trim e') THEN 'TRIM E'
  WHEN contains(producto, 'trim d') THEN 'TRIM D'
  WHEN contains(producto, 'trim c') THEN 'TRIM C'
  WHEN contains(producto, 'trim a') THEN 'TRIM A'
  WHEN contains(producto, 'loin') THEN 'LOIN'
  WHEN contains(producto, 'hon') THEN 'HON'
  WHEN contains(producto, 'hg') THEN 'HG'
  WHEN contains(producto, 'entera') OR contains(producto, 'entero') THEN 'ENTERO'
  WHEN contains(producto, 'porcion') OR contains(producto, 'porción') THEN 'PORCIÓN'
  WHEN contains(producto, 'slice') THEN 'SLICE'
  WHEN contains(producto, 'shio harami') OR contains(producto, 'harami') THEN 'SHIO HARAMI'
  WHEN contains(producto, 'ahumado') THEN 'AHUMADO'
  WHEN contains(producto, 'bit and pieces') OR contains(producto, 'bits and pieces')
    OR contains(producto, 'b&p') OR contains(producto, 'bit') OR contains(producto, 'bits') THEN 'B&P'
  WHEN contains(producto, 'ova') THEN 'OVAS'
  WHEN contains(producto, 'cola') THEN 'COLAS'
  WHEN contains(producto, 'recorte') OR contains(producto, 'pulpa') OR contains(producto, 'trozos')
    THEN 'SUBPRODUCTOS'
  WHEN contains(producto, 'residuo') OR contains(producto, 'desecho') OR contains(producto, 'piso')
    OR contains(producto, 'collar') OR contains(producto, 'esquelon') THEN 'RESIDUOS'
  ELSE 'OTRO' END"""

FACTOR_RENDIMIENTO_SQL = """CAST(CASE presentacionmp
  WHEN 'entero con visceras' THEN 0.98
  WHEN 'filete con piel pbi congelado' THEN 0.63
  WHEN 'filete con piel pbo congelado' THEN 0.63
  WHEN 'filete con piel pbo fresco' THEN 0.63
  WHEN 'filete pbo' THEN 0.63
  WHEN 'filete pbo c/piel fco.' THEN 0.63
  WHEN 'filete pbo c/piel iqf' THEN 0.63
  WHEN 'filete pbo c/piel ivp' THEN 0.63
  WHEN 'filete pbo s/piel fco.' THEN 0.63
  WHEN 'filete pbo s/piel ivp' THEN 0.63
  WHEN 'filete sin piel pbo congelado' THEN 0.61
  WHEN 'filete trim d congelado' THEN 0.60
  WHEN 'filete trim d fresco' THEN 0.60
  WHEN 'filete trim e congelado' THEN 0.58
  WHEN 'filete trim e ahumado congelad' THEN 0.55
  WHEN 'hg congelado' THEN 0.84
  WHEN 'hg fco' THEN 0.84
  WHEN 'hg fco eviscerado' THEN 0.84
  WHEN 'hg fresco' THEN 0.84
  WHEN 'hon congelado' THEN 0.84
  WHEN 'ovas congeladas' THEN 0.18
  WHEN 'ovas congeladas (37875)' THEN 0.18
  WHEN 'b&p congelado' THEN 0.50
  WHEN 'bit&pieces' THEN 0.50
  WHEN 'porcion con piel congelado' THEN 0.55
  WHEN 'sliced ahumado' THEN 0.52
  END AS DOUBLE)"""

# Gold rows: silver with the production date and the five derived columns.
GOLD_ROWS_SQL = f"""
SELECT origen_datos, idregistro, lote, CAST(fechaproduccion AS DATE) AS fechaproduccion, calidad,
  tipoproceso, bap, codigoproducto, producto, presentacionmp, kilos_netos, cajas, observaciones,
  fechamodificacion, turno,
  {CALIDAD2_SQL} AS calidad2,
  {TIPOPROCESO2_SQL} AS tipoproceso2,
  {BAP2_SQL} AS bap2,
  {PRODUCTO_CATEGORIA_SQL} AS producto_categoria,
  {FACTOR_RENDIMIENTO_SQL} AS factor_rendimiento
FROM ({SILVER_ROWS_SQL}) AS silver
"""


# Every column of the three sites under its normalized name, united and cleaned, before
# empty columns are dropped: the silver columns plus codigobarra.
UNITED_ROWS_SQL = """
SELECT 'chile' AS origen_datos, idregistro, lower(trim(CAST(lote AS VARCHAR), ' ')) AS lote,
  fechaproduccion, lower(trim(calidad, ' ')) AS calidad, lower(trim(tipoproceso, ' ')) AS tipoproceso,
  lower(trim(bap, ' ')) AS bap, lower(trim(codigoproducto, ' ')) AS codigoproducto,
  lower(trim(producto, ' ')) AS producto, lower(trim(presentacionmp, ' ')) AS presentacionmp,
  CAST(kilos_netos AS DECIMAL(13,3)) AS kilos_netos, cajas, lower(trim(observaciones, ' ')) AS observaciones,
  fechamodificacion, CAST(NULL AS VARCHAR) AS turno, lower(trim(codigobarra, ' ')) AS codigobarra
FROM prod_chile
UNION ALL
SELECT 'argentina', idregistro, lower(trim(lote, ' ')), fechaproduccion, lower(trim(calidad, ' ')),
  lower(trim(tipoproceso, ' ')), lower(trim(bap, ' ')), lower(trim(codigoproducto, ' ')),
  lower(trim(producto, ' ')), lower(trim(presentacionmp, ' ')), CAST(kilos_netos AS DECIMAL(13,3)), cajas,
  lower(trim(observaciones, ' ')), fechamodificacion, CAST(NULL AS VARCHAR), lower(trim(codigobarra, ' '))
FROM prod_argentina
UNION ALL
SELECT 'peru', idregistro, lower(trim(CAST(lote AS VARCHAR), ' ')), fechaproduccion, lower(trim(calidad, ' ')),
  lower(trim(tipoproceso, ' ')), CAST(NULL AS VARCHAR), lower(trim(codigoproducto, ' ')),
  lower(trim(producto, ' ')), lower(trim(presentacionmp, ' ')), CAST(kilos_netos AS DECIMAL(13,3)), cajas,
  lower(trim(observaciones, ' ')), fechamodificacion, lower(trim(turno, ' ')), lower(trim(codigobarra, ' '))
FROM prod_peru
"""

# Column names of each site table with the silver naming rule applied.
SITE_COLUMNS_SQL = """
SELECT 'chile' AS origen_datos, column_name, column_type FROM (DESCRIBE prod_chile)
UNION ALL SELECT 'argentina', column_name, column_type FROM (DESCRIBE prod_argentina)
UNION ALL SELECT 'peru', column_name, column_type FROM (DESCRIBE prod_peru)
"""
