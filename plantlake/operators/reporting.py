"""Reporting aggregates over gold: daily and cumulative production, gaps, lots, shifts,
weight outliers, quantiles, top product codes, control totals and forecasts.

Every aggregate is a grouped aggregation with map-side partial aggregation, so a hot
key (one product code holding a third of all rows) is combined before the shuffle.
Windows only run over pre-aggregated rows bounded by calendar days or distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlake.functions.dates import month_key
from plantlake.functions.text import clean_text
from plantlake.operators.calendar import site_day_grid
from plantlake.operators.conform import TAG, Sources, as_items
from plantlake.operators.enrich import ProductionRules, derivations
from plantlake.session import stored


def _dec_zero(type_name: str) -> Column:
    return F.lit(0).cast(type_name)


def filter_period(
    df: DataFrame, date_col: str, start: str, end: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Rows with ``start <= date < end`` (half-open, NULL excluded), only ``columns``."""
    d = F.col(date_col)
    out = df.where((d >= F.lit(start).cast("date")) & (d < F.lit(end).cast("date")))
    return out.select(*columns) if columns else out


def daily_by_site(
    gold: DataFrame,
    sites: Sequence[str],
    start: str,
    end: str,
    date_col: str = "fechaproduccion",
    weight_col: str = "kilos_netos",
    tag: str = TAG,
) -> DataFrame:
    """Rows and weight per calendar day and site, days without production as zero.

    The aggregate has at most days x sites rows, since dates outside the calendar are
    filtered first.
    """
    d = F.col(date_col)
    daily = (
        gold.where((d >= F.lit(start).cast("date")) & (d <= F.lit(end).cast("date")))
        .groupBy(F.col(tag), d.alias("fecha"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(weight_col).alias("k"))
    )
    grid = site_day_grid(gold.sparkSession, sites, start, end, tag)
    return grid.join(daily, ["fecha", tag], "left").select(
        "fecha",
        tag,
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.col("k"), _dec_zero("decimal(23,3)")).cast("decimal(23,3)").alias(weight_col),
    )


def production_gaps(
    gold: DataFrame,
    sites: Sequence[str],
    start: str,
    end: str,
    date_col: str = "fechaproduccion",
    tag: str = TAG,
) -> DataFrame:
    """(site, day) pairs of the calendar on which the site has no row."""
    d = F.col(date_col)
    seen = (
        gold.where((d >= F.lit(start).cast("date")) & (d <= F.lit(end).cast("date")))
        .select(F.col(tag), d.alias("fecha"))
        .distinct()
    )
    grid = site_day_grid(gold.sparkSession, sites, start, end, tag)
    return grid.join(seen, ["fecha", tag], "left_anti").select(tag, "fecha")


def running_total_ytd(
    gold: DataFrame, date_col: str = "fechaproduccion", weight_col: str = "kilos_netos", tag: str = TAG
) -> DataFrame:
    """Per site and day with rows: the day's weight and the year-to-date cumulative weight.

    The window runs over daily totals partitioned by (site, year): at most 366 rows each.
    """
    daily = (
        gold.where(F.col(date_col).isNotNull())
        .groupBy(F.col(tag), F.col(date_col).alias("fecha"))
        .agg(F.coalesce(F.sum(weight_col), _dec_zero("decimal(23,3)")).alias("kilos_dia"))
    )
    w = (
        Window.partitionBy(tag, F.year("fecha"))
        .orderBy("fecha")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        tag,
        "fecha",
        F.col("kilos_dia").cast("decimal(23,3)").alias("kilos_dia"),
        F.sum("kilos_dia").over(w).cast("decimal(23,3)").alias("kilos_acumulados"),
    )


def shift_daily(
    df: DataFrame, date_col: str = "fechaproduccion", shift_col: str = "turno", weight_col: str = "kilos_netos"
) -> DataFrame:
    """Rows and weight per production day and normalized shift (NULL is its own shift)."""
    return (
        df.where(F.col(date_col).isNotNull())
        .groupBy(F.col(date_col).cast("date").alias("fecha"), clean_text(shift_col).alias("turno"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(weight_col).alias("kilos_netos"))
    )


def lot_summary(gold: DataFrame, lot_col: str = "lote", tag: str = TAG) -> DataFrame:
    """Per site and non-NULL lot: first and last date, rows, weight, distinct categories."""
    return (
        gold.where(F.col(lot_col).isNotNull())
        .groupBy(tag, lot_col)
        .agg(
            F.min("fechaproduccion").alias("primera_fecha"),
            F.max("fechaproduccion").alias("ultima_fecha"),
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("kilos_netos").cast("decimal(23,3)").alias("kilos_netos"),
            F.count_distinct("producto_categoria").alias("n_categorias"),
        )
    )


RANGES_PER_E = 50
"""Ranges of values per factor e when a median is searched."""


def exact_group_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Exact median of ``value_col`` per group (mean of the two middle values for an even
    count), NULLs ignored.

    Values are counted per group and value first, then per range of values, each about 2%
    wide. The ranges' totals tell which of them hold the middle ranks, and only the values
    inside those are ranked, so no task orders all values of a large group. The counts are
    written once, since both steps need them.
    """
    v = F.col(value_col)
    counts = df.where(v.isNotNull()).groupBy(*keys, v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    value = F.col("_v").cast("double")
    counts = counts.withColumn("_range", F.floor(F.signum(value) * F.log1p(F.abs(value)) * RANGES_PER_E).cast("int"))
    counts = stored(counts, "value-counts")

    def middle(rows: DataFrame, inside: Sequence[str], order: str, before: Column) -> DataFrame:
        """Rows that hold one of the two middle ranks of their group."""
        upto = Window.partitionBy(*inside).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = rows.withColumn("_upto", before + F.sum("_c").over(upto)).withColumn("_before", F.col("_upto") - F.col("_c"))
        ranks = [F.floor((F.col("_n") + 1) / 2), F.ceil((F.col("_n") + 1) / 2)]
        low, high = [(F.col("_before") < rank) & (F.col("_upto") >= rank) for rank in ranks]
        return ranked.where(low | high)

    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_c").alias("_c"))
    ranges = ranges.withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys)))
    wanted = middle(ranges, keys, "_range", F.lit(0)).select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_range").alias("_k_range"), "_n", F.col("_before").alias("_below")
    )
    same = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    inside = counts.join(wanted, [*same, F.col("_range") == F.col("_k_range")])
    picked = middle(inside, [*keys, "_range"], "_v", F.col("_below"))
    return picked.groupBy(*keys).agg(((F.min("_v") + F.max("_v")) / 2).alias("mediana_exacta")).select(
        *keys, "mediana_exacta", F.col("mediana_exacta").cast("double").alias("mediana")
    )


def weight_outliers(
    gold: DataFrame,
    factor: float = 100.0,
    keys: Sequence[str] = (TAG, "producto_categoria"),
    weight_col: str = "kilos_netos",
) -> DataFrame:
    """Rows whose weight exceeds ``factor`` times the median positive weight of their
    group."""
    w = F.col(weight_col)
    med = exact_group_median(gold.where(w > 0), keys, weight_col)
    joined = gold.join(med, list(keys), "inner")
    limit = F.col("mediana_exacta") * F.lit(factor).cast("decimal(10,0)" if float(factor).is_integer() else "double")
    return joined.where(F.col(weight_col) > limit).drop("mediana_exacta")


def approx_quantiles(
    gold: DataFrame,
    group: str = "producto_categoria",
    weight_col: str = "kilos_netos",
    probs: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of positive weights per group (mergeable sketches, one
    shuffle of sketch state, rank error about 1/accuracy of the group size)."""
    w = F.col(weight_col)
    q = F.percentile_approx(w.cast("double"), list(probs), accuracy)
    names = ["p" + str(round(p * 100)) for p in probs]
    out = gold.where(w.isNotNull() & (w > 0)).groupBy(group).agg(q.alias("_q"))
    return out.select(group, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def top_codes(df: DataFrame, code: Column, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-NULL codes with their row counts (exact counts from a
    combined aggregate; per-partition top-k before the final merge)."""
    counts = df.select(code.alias("codigoproducto")).where(F.col("codigoproducto").isNotNull())
    return (
        counts.groupBy("codigoproducto")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy(F.col("n_rows").desc(), F.col("codigoproducto"))
        .limit(k)
    )


def control_totals(
    sources: Sources, gold: DataFrame, weight_col: str = "kilos_netos", tag: str = TAG
) -> DataFrame:
    """Per site: rows and non-NULL weight in its source table and in gold."""
    src = None
    for label, df in as_items(sources):
        part = df.agg(
            F.lit(label).alias(tag),
            F.count(F.lit(1)).alias("n_rows_source"),
            F.sum(weight_col).cast("decimal(23,3)").alias("kilos_source"),
        )
        src = part if src is None else src.unionByName(part)
    g = gold.groupBy(tag).agg(
        F.count(F.lit(1)).alias("n_rows_gold"),
        F.sum(weight_col).cast("decimal(23,3)").alias("kilos_gold"),
    )
    return src.join(g, tag, "left").select(
        tag,
        "n_rows_source",
        F.coalesce("n_rows_gold", F.lit(0)).cast("bigint").alias("n_rows_gold"),
        "kilos_source",
        "kilos_gold",
    )


def monthly_history(
    gold: DataFrame,
    keys: Sequence[str] = (TAG, "producto_categoria"),
    date_col: str = "fechaproduccion",
    weight_col: str = "kilos_netos",
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Monthly weight per group, with months without production filled as zero.

    A group's months run from its first to ``end`` when that is given, so a group that
    stopped early has zeros up to there, and otherwise to its own last month."""
    d = F.col(date_col)
    g = gold.where(d.isNotNull())
    if start:
        g = g.where(d >= F.lit(start).cast("date"))
    if end:
        g = g.where(d <= F.lit(end).cast("date"))
    monthly = g.groupBy(*keys, F.trunc(d, "month").alias("mes")).agg(
        F.coalesce(F.sum(weight_col), _dec_zero("decimal(23,3)")).cast("double").alias("kilos")
    )
    spans = monthly.groupBy(*keys).agg(F.min("mes").alias("a"), F.max("mes").alias("b"))
    last = F.trunc(F.lit(end).cast("date"), "month") if end else F.col("b")
    months = spans.select(
        *keys, F.explode(F.sequence(F.col("a"), last, F.expr("INTERVAL 1 MONTH"))).alias("mes")
    )
    return months.join(monthly, [*keys, "mes"], "left").select(
        *keys, "mes", F.coalesce("kilos", F.lit(0.0)).alias("kilos")
    )


def plausible_weights(
    gold: DataFrame,
    factor: float = 100.0,
    keys: Sequence[str] = (TAG, "producto_categoria"),
    weight_col: str = "kilos_netos",
) -> DataFrame:
    """All rows, with a missing or implausible weight replaced by their group's median.

    Plausible is a positive weight of at most ``factor`` times the group's median positive
    weight; grams entered as kilos are above. The weight stays NULL in a group that has no
    positive weight."""
    w = F.col(weight_col)
    med = exact_group_median(gold.where(w > 0), keys, weight_col)
    med = med.select(*[F.col(k).alias(f"_m_{k}") for k in keys], "mediana_exacta")
    same = [F.col(k).eqNullSafe(F.col(f"_m_{k}")) for k in keys]
    limit = F.col("mediana_exacta") * F.lit(factor).cast("decimal(10,0)" if float(factor).is_integer() else "double")
    usual = F.col("mediana_exacta").cast(gold.schema[weight_col].dataType)
    weight = F.when((w > 0) & (w <= limit), w).otherwise(usual)
    return gold.join(med, same, "left").withColumn(weight_col, weight).select(*gold.columns)


MONTH_END_DAYS = 3
"""The newest month is complete if production was recorded in so many of its last days."""


def last_full_month_end(rows: DataFrame, date_col: str = "fechaproduccion"):
    """Last day (as text) of the latest complete month, or None without dated rows.

    Days with production decide, not rows, so a low season stays in the history. Months with
    under half the usual number of such days hold stray dates or have only begun; the newest
    of the others must also reach its end, or the month before it is the last.
    """
    days = rows.where(F.col(date_col).isNotNull()).select(F.to_date(date_col).alias("dia")).distinct()
    months = days.groupBy(F.trunc("dia", "month").alias("mes")).agg(F.count("*").alias("n"), F.max("dia").alias("ultimo"))
    usual = months.agg(F.median("n")).first()[0]
    newest = months.where(F.col("n") >= F.lit((usual or 0) / 2)).agg(F.max_by(F.struct("mes", "ultimo"), "mes").alias("m"))
    complete = F.date_diff(F.last_day("m.mes"), F.col("m.ultimo")) < MONTH_END_DAYS
    return newest.select(F.when(complete, F.last_day("m.mes")).otherwise(F.date_sub("m.mes", 1)).cast("string")).first()[0]


def forecast_monthly(
    history: DataFrame,
    keys: Sequence[str] = (TAG, "producto_categoria"),
    horizon: int = 3,
) -> DataFrame:
    """Next ``horizon`` months per group: the average of up to three forecasts.

    * median: the median month, which single months and a thin start do not move;
    * recent: the mean of the last three months;
    * seasonal: the same month a year earlier, when the history has it.

    On held-out months of the sample data this is closer than the mean of all months or a
    straight line through them. All values come from one aggregate per group, whose months
    are few, and an equi-join of the forecast months with the history.
    """
    months = F.sort_array(F.collect_list(F.struct("mes", "kilos")), asc=False)
    fit = history.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_meses"),
        F.max("mes").alias("ultimo_mes"),
        F.median("kilos").alias("kilos_mediana"),
        F.slice(months, 1, 3).alias("_recientes"),
    )
    recent = F.aggregate("_recientes", F.lit(0.0), lambda total, month: total + month["kilos"]) / F.size("_recientes")
    steps = (
        fit.withColumn("kilos_recientes", recent)
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("paso"))
        .withColumn("mes_objetivo", F.add_months("ultimo_mes", F.col("paso")))
    )
    year_before = history.select(
        *[F.col(k).alias(f"_y_{k}") for k in keys],
        F.col("mes").alias("_y_mes"),
        F.col("kilos").alias("kilos_mismo_mes_anio_anterior"),
    )
    on = [F.col(k).eqNullSafe(F.col(f"_y_{k}")) for k in keys]
    on.append(F.add_months(F.col("mes_objetivo"), -12) == F.col("_y_mes"))
    seasonal = F.col("kilos_mismo_mes_anio_anterior")
    level = F.col("kilos_mediana") + F.col("kilos_recientes")
    return steps.join(year_before, on, "left").select(
        *keys,
        month_key("mes_objetivo").alias("periodo"),
        "paso",
        F.greatest(F.coalesce((level + seasonal) / 3, level / 2), F.lit(0.0)).alias("kilos_pronostico"),
        "kilos_mediana",
        "kilos_recientes",
        "kilos_mismo_mes_anio_anterior",
        "n_meses",
    )


def monthly_kpis(
    gold: DataFrame,
    calendar: DataFrame,
    keys: Sequence[str] = (TAG, "producto_categoria"),
    date_col: str = "fechaproduccion",
    weight_col: str = "kilos_netos",
) -> DataFrame:
    """Monthly indicators per site and product category on the calendar's months.

    Gold rows join the calendar on their production date (one row per day); rows off the calendar are left out. Per month and group:
    rows, net weight, premium and reprocess shares, the raw-material weight implied by
    the standard yield factors (weight / factor, over rows that have one) and the rows
    without a factor.
    """
    days = calendar.select("fecha", "año_mes", "orden_mensual")
    joined = gold.join(days, gold[date_col] == days["fecha"], "inner")
    w = F.col(weight_col)
    n = F.count(F.lit(1))
    return joined.groupBy("año_mes", "orden_mensual", *keys).agg(
        n.alias("n_rows"),
        F.sum(w).cast("decimal(23,3)").alias("kilos_netos"),
        F.try_divide(F.count_if(F.col("calidad2") == "premium"), n).alias("share_premium"),
        F.try_divide(F.count_if(F.col("tipoproceso2") == "reproceso"), n).alias("share_reproceso"),
        F.sum(F.try_divide(w.cast("double"), F.col("factor_rendimiento"))).alias("kilos_materia_prima"),
        F.count_if(F.col("factor_rendimiento").isNull()).cast("bigint").alias("n_sin_factor"),
    )


def late_corrections(
    records: DataFrame,
    days: int = 14,
    date_col: str = "fechaproduccion",
    modified_col: str = "fechamodificacion",
    tag: str = TAG,
) -> DataFrame:
    """Per site and production month: current records, those last modified more than
    ``days`` days after production (late corrections that restate closed periods), their
    share and the longest delay in days. Records without a production time are left out.
    """
    delay = F.datediff(F.col(modified_col).cast("date"), F.col(date_col).cast("date"))
    late = delay > F.lit(days)
    n = F.count(F.lit(1))
    return (
        records.where(F.col(date_col).isNotNull())
        .groupBy(F.col(tag), month_key(F.col(date_col)).alias("periodo"))
        .agg(
            n.alias("n_registros"),
            F.count_if(late).cast("bigint").alias("n_corregidos_tarde"),
            F.try_divide(F.count_if(late), n).alias("share_corregidos_tarde"),
            F.max(delay).alias("max_dias_correccion"),
        )
    )


def quality_scorecard(
    silver: DataFrame,
    checks: dict[str, Column] | None = None,
    date_col: str = "fechaproduccion",
    tag: str = TAG,
) -> DataFrame:
    """Per site and production month ('sin_fecha' when the time is NULL): rows and the
    share of rows passing each check. Default checks: production time, quality, process,
    product code and a positive weight present."""
    checks = checks or {
        "fechaproduccion": F.col(date_col).isNotNull(),
        "calidad": F.col("calidad").isNotNull() & (F.col("calidad") != ""),
        "tipoproceso": F.col("tipoproceso").isNotNull() & (F.col("tipoproceso") != ""),
        "codigoproducto": F.col("codigoproducto").isNotNull() & (F.col("codigoproducto") != ""),
        "kilos_positivos": F.col("kilos_netos") > 0,
    }
    n = F.count(F.lit(1))
    period = F.coalesce(month_key(F.col(date_col)), F.lit("sin_fecha"))
    return silver.groupBy(F.col(tag), period.alias("periodo")).agg(
        n.alias("n_rows"),
        *[F.try_divide(F.count_if(F.coalesce(cond, F.lit(False))), n).alias(f"ok_{name}") for name, cond in checks.items()],
    )


def reclassified(silver: DataFrame, before: ProductionRules, after: ProductionRules, tag: str = TAG) -> DataFrame:
    """Rows and weight per site and derived column whose value differs between two rule
    sets, by old and new value (as text). NULL is a value of its own. Equal rule sets give
    no rows; a row that changes in two columns counts under both."""
    old, new = derivations(silver.columns, before), derivations(silver.columns, after)
    values = [
        F.struct(F.lit(name).alias("columna"), old[name].cast("string").alias("valor_anterior"), new[name].cast("string").alias("valor_nuevo"))
        for name in old
        if name not in silver.columns
    ]
    changed = F.filter(F.array(*values), lambda v: ~v["valor_anterior"].eqNullSafe(v["valor_nuevo"]))
    return (
        silver.select(tag, "kilos_netos", F.explode(changed).alias("v"))
        .groupBy(tag, "v.columna", "v.valor_anterior", "v.valor_nuevo")
        .agg(F.count("*").alias("n_rows"), F.sum("kilos_netos").cast("decimal(23,3)").alias("kilos_netos"))
    )
