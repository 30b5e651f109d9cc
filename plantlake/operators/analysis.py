"""Production runs, the cube of dashboard totals, and daily summaries that answer any period."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlake.functions.text import col
from plantlake.operators.conform import TAG

WEIGHT_TOTAL = "decimal(23,3)"


def production_runs(
    records: DataFrame,
    gap_seconds: int = 7200,
    time_col: str = "fechaproduccion",
    weight_col: str = "kilos_netos",
    tag: str = TAG,
) -> DataFrame:
    """Each site's uninterrupted runs: longest series of records in order of time in which
    none lies more than ``gap_seconds`` after the one before.

    Records are first summed in slots as long as the gap, which no standstill can split;
    only the slots, at most one per site and gap, are then put in order. Records without a
    time are left out.
    """
    at = col(time_col)
    # wall-clock seconds, whatever the session's time zone
    seconds = F.unix_date(F.to_date(at)).cast("bigint") * 86400 + F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)
    slots = (
        records.where(col(time_col).isNotNull())
        .groupBy(tag, F.floor(seconds / gap_seconds).alias("_slot"))
        .agg(
            F.min(time_col).alias("_from"),
            F.max(time_col).alias("_to"),
            F.count(F.lit(1)).alias("_n"),
            F.sum(weight_col).alias("_kilos"),
        )
    )
    in_order = Window.partitionBy(tag).orderBy("_slot")
    before = F.lag("_to").over(in_order)
    starts = before.isNull() | (F.col("_from") > before + F.make_dt_interval(secs=F.lit(gap_seconds)))
    runs = (
        slots.withColumn("_starts", starts.cast("int"))
        .withColumn("_run", F.sum("_starts").over(in_order))
        .groupBy(tag, "_run")
        .agg(
            F.min("_from").alias("inicio"),
            F.max("_to").alias("fin"),
            F.sum("_n").alias("n_records"),
            F.sum("_kilos").cast(WEIGHT_TOTAL).alias("kilos_netos"),
        )
    )
    previous = F.lag("fin").over(Window.partitionBy(tag).orderBy("_run"))
    return runs.withColumn("fin_anterior", previous).drop("_run")


def _orders(dimensions: list[str]) -> dict[frozenset[str], list[str]]:
    """For every subset of ``dimensions``, an order of all of them that begins with it. Subsets
    that share an order follow each other, so that Spark sorts once for them."""
    turns = [dimensions[-k:] + dimensions[:-k] for k in range(len(dimensions))]
    subsets = [names for size in range(len(dimensions) + 1) for names in combinations(dimensions, size)]
    found: dict[frozenset[str], list[str]] = {}
    for order in (*turns, *[[*names, *(d for d in dimensions if d not in names)] for names in subsets]):
        for size in range(len(order) + 1):
            found.setdefault(frozenset(order[:size]), order)
    return found


def totals_cube(
    records: DataFrame,
    dimensions: Sequence[str],
    lot_col: str = "lote",
    weight_col: str = "kilos_netos",
    tag: str = TAG,
) -> DataFrame:
    """Records, weight and distinct lots for every combination of ``dimensions``.

    ``nivel`` names the dimensions of a row's level, joined by commas, or is 'total'. The
    others are NULL, so it also tells a NULL value from a subtotal. A lot is a site and a
    non-NULL lot number.

    Records are summed per lot and then dealt by lot. For each level, one row of each lot in a
    group is marked. The marks are summed like the records, so that no task holds the lots of
    all levels. No lot belongs to two sites, so the levels without the site are sums over sites.
    """
    per_lot = records.groupBy(*dict.fromkeys([tag, lot_col, *dimensions])).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(weight_col).cast(WEIGHT_TOTAL).alias("_kilos")
    )
    sums = [F.sum("_n").alias("_n"), F.sum("_kilos").cast(WEIGHT_TOTAL).alias("_kilos")]
    lot = [lot_col, tag]
    marked, marks = per_lot.repartition(*[col(c) for c in lot]), {}
    for names, order in _orders([d for d in dimensions if d != tag]).items():
        marks[names] = f"_lots_{len(marks)}"
        size = len(names)
        first = F.lit(True)  # rows differ in some dimension, so with all of them each is a group
        if size < len(order):
            group = Window.partitionBy(*[col(c) for c in (*lot, *order[:size])]).orderBy(*[col(c) for c in order[size:]])
            first = F.row_number().over(group) == 1
        marked = marked.withColumn(marks[names], first & col(lot_col).isNotNull())
    cells = marked.groupBy(*dict.fromkeys([tag, *dimensions])).agg(*sums, *[F.count_if(m).alias(m) for m in marks.values()])

    def level(names: Sequence[str]) -> Column:
        values = [(col(d) if d in names else F.lit(None).cast(records.schema[d].dataType)).alias(d) for d in dimensions]
        lots = F.col(marks[frozenset(names) - {tag}]).alias("_lots")
        return F.struct(F.array(*[F.lit(d) for d in names]).cast("array<string>").alias("_by"), *values, lots)

    levels = [level(names) for size in range(len(dimensions) + 1) for names in combinations(dimensions, size)]
    cube = cells.select("_n", "_kilos", F.inline(F.array(*levels))).groupBy("_by", *dimensions).agg(*sums, F.sum("_lots").alias("_lots"))
    named = F.concat_ws(",", *[F.when(F.array_contains("_by", d), F.lit(d)) for d in dimensions])
    return cube.select(
        F.when(named == "", F.lit("total")).otherwise(named).alias("nivel"),
        *dimensions,
        F.col("_n").alias("n_records"),
        F.col("_kilos").alias("kilos_netos"),
        F.col("_lots").alias("n_lotes"),
    )


LOT_PRECISION = 14
"""Base-2 logarithm of the lot sketch's registers; the standard error is under 1%."""
RANK_PRECISION = 800
"""Size of the weight sketch; the rank error is well under 1%."""
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def summarize_days(gold: DataFrame, tag: str = TAG) -> DataFrame:
    """One small row per site and production day: row count, and mergeable sketches of its
    lots and positive weights. Rows without a date are left out."""
    weight = F.when(F.col("kilos_netos") > 0, F.col("kilos_netos").cast("double"))
    return (
        gold.where(F.col("fechaproduccion").isNotNull())
        .groupBy(tag, F.to_date("fechaproduccion").alias("dia"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.hll_sketch_agg(F.col("lote"), LOT_PRECISION).alias("lots"),
            F.kll_sketch_agg_double(weight, RANK_PRECISION).alias("weights"),
        )
    )


def answer_periods(days: DataFrame, periods: Sequence[tuple[str, str]], tag: str = TAG) -> DataFrame:
    """Rows, distinct lots and weight quantiles per site for periods of whole days, from
    the daily summaries alone.

    A period runs from its first day up to but excluding its second. Sites without rows in
    a period have no row for it; quantiles are NULL without positive weights.
    """
    wanted = F.explode(F.array(*[F.struct(F.lit(a).cast("date").alias("desde"), F.lit(b).cast("date").alias("hasta")) for a, b in periods]))
    inside = days.withColumn("_period", wanted).where("dia >= _period.desde and dia < _period.hasta")
    merged = inside.groupBy(tag, "_period").agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("lots")).alias("n_lotes"),
        F.kll_merge_agg_double("weights").alias("_weights"),
    )
    has_weights = F.kll_sketch_get_n_double("_weights") > 0
    found = [F.when(has_weights, F.kll_sketch_get_quantile_double("_weights", F.lit(q))).alias(name) for name, q in QUANTILES.items()]
    return merged.select(tag, "_period.desde", "_period.hasta", "n_rows", "n_lotes", *found)
