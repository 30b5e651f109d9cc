"""Findings over several changes of one record, reported while changes stream in: bursts of
changes, and deleted records that come back.

The feed comes in order of arrival, shuffled a little, and a change counts only if it
arrives within 30 days. So the newest arrival tells how old a change may be that is still to
come. What it can no longer touch is final and is written once; only the rest is kept for
the next batch. Two places take turns in holding it: a batch reads what the one before left
and writes to the other place, so a batch that stopped half-way simply runs again.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantlake.operators.conform import TAG
from plantlake.sources.files import overwrite_partitions
from plantlake.streaming.changes import BATCH, run_to_end

RECORD = (TAG, "id_registro")
LATEST = timedelta(days=30)
"""Changes that arrive later than this are left out."""
SHUFFLED = timedelta(days=2)
"""How far the feed may depart from the order of arrival."""

Kept = dict[str, DataFrame]
Step = Callable[[DataFrame, Kept, datetime | None, datetime], tuple[DataFrame, Kept]]


def _progress(spark: SparkSession, state: str, before: int | None = None) -> tuple[int, datetime, int] | None:
    """The last finished batch (before a given one), its newest arrival, and the place that holds what it kept."""
    found = []
    for place in (0, 1):
        try:
            found += [(*row, place) for row in spark.read.parquet(f"{state}/progress-{place}").collect()]
        except AnalysisException:  # this place was never used
            continue
    return max((each for each in found if before is None or each[0] < before), default=None)


def _kept(spark: SparkSession, state: str, place: int, names: tuple[str, ...]) -> Kept:
    return {name: spark.read.parquet(f"{state}/{name}-{place}") for name in names}


def _follow(source: DataFrame, state: str, checkpoint: str, names: tuple[str, ...], step: Step, every: str | None) -> StreamingQuery | None:
    """Run ``step`` on every batch: it gets the batch's on-time changes, the tables kept by
    the batch before, and the newest arrival before and after; it returns final rows and the
    tables to keep."""

    def handler(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _progress(spark, state, batch_id)
        place = 1 - before[2] if before else 0
        columns = [*RECORD, "cambio_id", "operacion", "fecha_cambio", "fecha_llegada"]
        changes = batch.select(*columns).where(F.col("fecha_llegada") <= F.col("fecha_cambio") + F.lit(LATEST)).persist()
        try:
            newest = max(filter(None, [changes.agg(F.max("fecha_llegada")).first()[0], before and before[1]]), default=None)
            if newest is None:
                return
            kept = _kept(spark, state, before[2], names) if before else {}
            fresh = changes.dropDuplicates(["cambio_id"])
            if before:
                # an older arrival can only be a copy of a change from an earlier batch
                fresh = fresh.where(F.col("fecha_llegada") >= F.lit(before[1] - SHUFFLED))
                fresh = fresh.join(kept[names[0]].select("cambio_id"), "cambio_id", "left_anti")
            final, left = step(fresh, kept, before and before[1], newest)
            overwrite_partitions(final.withColumn(BATCH, F.lit(batch_id).cast("bigint")), f"{state}/final", (BATCH,))
            for name in names:
                left[name].write.mode("overwrite").parquet(f"{state}/{name}-{place}")
            done = spark.createDataFrame([(batch_id, newest)], "batch bigint, newest timestamp_ntz")
            done.coalesce(1).write.mode("overwrite").parquet(f"{state}/progress-{place}")
        finally:
            changes.unpersist()

    return run_to_end(source, handler, checkpoint, every)


def _result(spark: SparkSession, state: str, names: tuple[str, ...]) -> tuple[DataFrame | None, Kept, datetime] | None:
    """Final rows so far, the tables kept, and the newest arrival; None before any change."""
    known = _progress(spark, state)
    if known is None:
        return None
    batch, newest, place = known
    try:
        final = spark.read.parquet(f"{state}/final").where(F.col(BATCH) <= batch).drop(BATCH)
    except AnalysisException:  # nothing is final yet
        final = None
    return final, _kept(spark, state, place, names), newest


# --- bursts -----------------------------------------------------------------------------

BURST_GAP = timedelta(days=7)
_SERIES = "origen_datos string, id_registro bigint, inicio timestamp_ntz, fin timestamp_ntz, n_cambios bigint"
_BURST_TABLES = ("seen", "series")


def join_series(parts: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Longest series of each record, from parts (inicio, fin, n_cambios) in any order.

    Parts that begin within one slot as long as the gap belong together, so a record with
    very many changes is summed by slot before its slots are put in order.
    """
    at = F.col("inicio")
    seconds = F.unix_date(F.to_date(at)).cast("bigint") * 86400 + F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)
    totals = [F.min("inicio").alias("inicio"), F.max("fin").alias("fin"), F.sum("n_cambios").alias("n_cambios")]
    slots = parts.groupBy(*RECORD, F.floor(seconds / int(gap.total_seconds())).alias("_slot")).agg(*totals)
    in_order = Window.partitionBy(*RECORD).orderBy("_slot")
    before = F.max("fin").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = (before.isNull() | (at > before + F.lit(gap))).cast("int")
    numbered = slots.withColumn("_starts", starts).withColumn("_number", F.sum("_starts").over(in_order))
    return numbered.groupBy(*RECORD, "_number").agg(*totals).drop("_number")


def follow_bursts(source: DataFrame, state: str, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Stream changes and find bursts: longest series of at least two changes to a record,
    each at most 7 days after the one before. Read them with :func:`bursts`."""

    def step(fresh: DataFrame, kept: Kept, before: datetime | None, newest: datetime) -> tuple[DataFrame, Kept]:
        parts = fresh.select(*RECORD, F.col("fecha_cambio").alias("inicio"), F.col("fecha_cambio").alias("fin"), F.lit(1).cast("bigint").alias("n_cambios"))
        seen = fresh.select("cambio_id", "fecha_llegada")
        if kept:
            parts, seen = parts.union(kept["series"]), seen.union(kept["seen"])
        joined = join_series(parts)
        closed = F.col("fin") < F.lit(newest - SHUFFLED - LATEST - BURST_GAP)
        left = {"seen": seen.where(F.col("fecha_llegada") >= F.lit(newest - SHUFFLED)), "series": joined.where(~closed)}
        return joined.where(closed & (F.col("n_cambios") > 1)), left

    return _follow(source, state, checkpoint, _BURST_TABLES, step, every)


def bursts(spark: SparkSession, state: str) -> DataFrame:
    """All bursts so far, those that later changes may still lengthen or join included."""
    found = _result(spark, state, _BURST_TABLES)
    if found is None:
        return spark.createDataFrame([], _SERIES)
    final, kept, _ = found
    still_open = kept["series"].where("n_cambios > 1")
    return still_open if final is None else final.unionByName(still_open)


# --- records that come back ---------------------------------------------------------------

RESTORED_WITHIN = timedelta(days=30)
_RESTORED = (
    "cambio_id bigint, origen_datos string, id_registro bigint, operacion string, fecha_cambio timestamp_ntz,"
    " borrado_id bigint, fecha_borrado timestamp_ntz"
)
_RESTORED_TABLES = ("changes",)


def restored(changes: DataFrame, within: timedelta = RESTORED_WITHIN) -> DataFrame:
    """Inserts and updates for which the record's nearest earlier insert or delete is a
    delete at most ``within`` before."""
    earlier = Window.partitionBy(*RECORD).orderBy("fecha_cambio", "cambio_id").rowsBetween(Window.unboundedPreceding, -1)
    ends = F.when(F.col("operacion").isin("I", "D"), F.struct("operacion", "cambio_id", "fecha_cambio"))
    found = changes.withColumn("_last", F.last(ends, ignorenulls=True).over(earlier)).where(
        F.col("operacion").isin("I", "U") & (F.col("_last.operacion") == "D") & (F.col("fecha_cambio") <= F.col("_last.fecha_cambio") + F.lit(within))
    )
    return found.select(
        "cambio_id", *RECORD, "operacion", "fecha_cambio", F.col("_last.cambio_id").alias("borrado_id"), F.col("_last.fecha_cambio").alias("fecha_borrado")
    )


def _open_from(newest: datetime) -> datetime:
    """Changes still to come did not happen before this."""
    return newest - SHUFFLED - LATEST


def follow_restored(source: DataFrame, state: str, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Stream changes and find deleted records that are inserted again or updated in vain.
    Read them with :func:`restored_records`."""

    def step(fresh: DataFrame, kept: Kept, before: datetime | None, newest: datetime) -> tuple[DataFrame, Kept]:
        changes = fresh.drop("fecha_llegada")
        if kept:
            changes = changes.unionByName(kept["changes"])
        since, at = F.lit(_open_from(newest)), F.col("fecha_cambio")
        final = restored(changes).where(at < since)
        if before:
            final = final.where(at >= F.lit(_open_from(before)))
        context = F.col("operacion").isin("I", "D") & (at >= since - F.lit(RESTORED_WITHIN))
        return final, {"changes": changes.where((at >= since) | context)}

    return _follow(source, state, checkpoint, _RESTORED_TABLES, step, every)


def restored_records(spark: SparkSession, state: str) -> DataFrame:
    """All such inserts and updates so far, those that later changes may still alter included."""
    found = _result(spark, state, _RESTORED_TABLES)
    if found is None:
        return spark.createDataFrame([], _RESTORED)
    final, kept, newest = found
    still_open = restored(kept["changes"]).where(F.col("fecha_cambio") >= F.lit(_open_from(newest)))
    return still_open if final is None else final.unionByName(still_open)
