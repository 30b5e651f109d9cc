"""Structured Streaming over the change feed of site records.

Every micro-batch goes through ``foreachBatch`` and is idempotent, so Spark's
checkpointed offsets plus a rerun of the last batch after a crash give exactly-once
tables:

* landing: a batch's changes are deduplicated on ``cambio_id`` within the batch and
  against the bronze partitions of the batch's change days (partition pruned), then
  appended; a redelivery, even in a later batch or after a restart, is dropped.
* derived tables are recomputed for the partitions a batch touches from the stored
  changes (and the starting records), then written with dynamic partition overwrite.
  A late change therefore still applies in ``fecha_cambio`` order, and results do not
  depend on where batch boundaries fall.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantlake.functions.dates import month_key
from plantlake.functions.partitions import in_partitions, touched_partitions
from plantlake.operators.conform import TAG
from plantlake.operators.records import (
    BLOCK,
    BLOCK_WIDTH,
    CHANGE_FIELDS,
    RECORD_KEY,
    apply_changes,
    id_block,
    normalize_changes,
)
from plantlake.sources.files import overwrite_partitions, read_labelled

log = logging.getLogger(__name__)

DAY = "fecha_dia"
ARRIVAL_DAY = "dia_llegada"
BATCH = "_lote"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def change_stream(
    spark: SparkSession, folder: str, schema, file_glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Parquet change files arriving in ``folder`` (only names matching ``file_glob``,
    when given) read as a stream: all waiting files per micro-batch, or at most
    ``files_per_batch``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def run_to_end(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery | None:
    """Feed ``stream`` through ``handler`` with progress kept in ``checkpoint``, so a
    later start resumes where the last one ended.

    Without ``every`` everything available now is processed and the call returns when
    done; with ``every`` (say "1 minute") a micro-batch starts at that interval and the
    running query is returned.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return None


def land_batch(
    batch: DataFrame, bronze: str, partition_cols: Sequence[str] = (DAY,), touched: DataFrame | None = None
) -> None:
    """Append the changes of ``batch`` that bronze does not hold yet, each once.

    ``touched`` names the batch's partitions if the caller has them already."""
    if touched is None:
        with touched_partitions(batch, partition_cols) as found:
            return land_batch(batch, bronze, partition_cols, found)
    new = batch.dropDuplicates(["cambio_id"])
    landed = _read_or_none(batch.sparkSession, bronze)
    if landed is not None:
        seen = in_partitions(landed, touched).select("cambio_id", *partition_cols)
        new = new.join(seen, ["cambio_id", *partition_cols], "left_anti")
    new.hint("rebalance", *partition_cols).write.mode("append").partitionBy(*partition_cols).parquet(bronze)


def read_landed(spark: SparkSession, bronze: str, change_schema) -> DataFrame:
    """The landed changes with their change day (empty before any change arrived)."""
    landed = _read_or_none(spark, bronze)
    if landed is None:
        landed = with_day(spark.createDataFrame([], change_schema))
    return landed


def with_day(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY, F.to_date("fecha_cambio"))


def with_arrival_day(df: DataFrame) -> DataFrame:
    return df.withColumn(ARRIVAL_DAY, F.to_date("fecha_llegada"))


def land_changes(source: DataFrame, bronze: str, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Stream changes into a bronze table partitioned by change date, each once."""

    def handler(batch: DataFrame, batch_id: int) -> None:
        land_batch(with_day(batch), bronze)

    return run_to_end(source, handler, checkpoint, every)


# --- hourly counts ----------------------------------------------------------------------


def hourly_counts(changes: DataFrame, max_delay: str = "1 hour") -> tuple[DataFrame, DataFrame]:
    """(on-time counts per site and hour window, late changes) of distinct changes.

    A change is on time when it arrived at most ``max_delay`` after it happened.
    """
    late_cond = F.col("fecha_llegada") > F.col("fecha_cambio") + F.expr(f"INTERVAL {max_delay}")
    on_time = changes.where(~late_cond)
    counts = on_time.groupBy(TAG, F.window("fecha_cambio", "1 hour").start.alias("ventana_inicio")).agg(
        F.count(F.lit(1)).alias("n_cambios"), F.sum("kilos_netos").alias("kilos_netos")
    )
    return counts.withColumn(DAY, F.to_date("ventana_inicio")), changes.where(late_cond)


def count_changes_per_hour(
    source: DataFrame, state: str, checkpoint: str, max_delay: str = "1 hour", every: str | None = None
) -> StreamingQuery | None:
    """Stream changes, landing each once, and count on-time changes per site and hour.

    Landed changes are partitioned by arrival day: a redelivered change is identical,
    so it has the same arrival day, and a batch read in arrival order only reads and
    writes the few days it arrived in. Each batch finds its changes not landed by an
    earlier batch (landed rows carry the batch that landed them, so a rerun of the same
    batch finds the same changes), writes their hourly counts and their late changes
    into partitions of its own batch id (replaced on a rerun), and only then lands them.
    The hourly result is the sum of the per-batch counts (:func:`hourly_result`).
    """
    bronze, deltas, late_path = f"{state}/bronze", f"{state}/deltas", f"{state}/late"

    def handler(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        distinct = with_arrival_day(batch).dropDuplicates(["cambio_id"])
        with touched_partitions(distinct, (ARRIVAL_DAY,)) as touched:
            if touched.isEmpty():
                return
            landed = _read_or_none(spark, bronze)
            new = distinct
            if landed is not None:
                earlier = in_partitions(landed, touched).where(F.col(BATCH) < batch_id)
                new = distinct.join(earlier.select("cambio_id", ARRIVAL_DAY), ["cambio_id", ARRIVAL_DAY], "left_anti")
            new = new.withColumn(BATCH, F.lit(batch_id).cast("bigint")).persist()
            try:
                counts, late = hourly_counts(new.drop(ARRIVAL_DAY), max_delay)
                for df, path in ((counts.drop(DAY), deltas), (late.drop(DAY), late_path)):
                    (
                        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
                        .hint("rebalance")
                        .write.mode("overwrite")
                        .option("partitionOverwriteMode", "dynamic")
                        .partitionBy(BATCH)
                        .parquet(path)
                    )
                land_batch(new, bronze, (ARRIVAL_DAY,), touched)
            finally:
                new.unpersist()

    return run_to_end(source, handler, checkpoint, every)


SNAPSHOT = "_hasta_lote"


def _sum_counts(df: DataFrame, kilos_type: str) -> DataFrame:
    return df.groupBy(TAG, "ventana_inicio").agg(
        F.sum("n_cambios").cast("bigint").alias("n_cambios"),
        F.sum("kilos_netos").cast(kilos_type).alias("kilos_netos"),
    )


def _newest_snapshot(spark: SparkSession, state: str) -> tuple[DataFrame | None, int]:
    snaps = _read_or_none(spark, f"{state}/snapshots")
    if snaps is None:
        return None, -1
    upto = snaps.agg(F.max(SNAPSHOT)).first()[0]
    return snaps.where(F.col(SNAPSHOT) == upto).drop(SNAPSHOT), int(upto)


def compact_hourly(spark: SparkSession, state: str) -> int | None:
    """Fold the per-batch hourly counts into a new snapshot partition (the newest
    snapshot plus the batches after it) and return the last batch it includes.

    Readers then combine the newest snapshot with later batches only, so a long-running
    stream does not sum every batch it ever ran. Older snapshots and batches stay in
    place. Safe to run while the stream runs: it only reads committed batches.
    """
    deltas = _read_or_none(spark, f"{state}/deltas")
    if deltas is None:
        return None
    upto = deltas.agg(F.max(BATCH)).first()[0]
    snapshot, previous = _newest_snapshot(spark, state)
    if upto is None or upto <= previous:
        return previous if previous >= 0 else None
    kilos_type = dict(deltas.dtypes)["kilos_netos"]
    recent = deltas.where((F.col(BATCH) > previous) & (F.col(BATCH) <= upto)).drop(BATCH)
    parts = recent if snapshot is None else snapshot.unionByName(recent)
    (
        _sum_counts(parts, kilos_type)
        .withColumn(SNAPSHOT, F.lit(upto).cast("bigint"))
        .write.mode("append")
        .partitionBy(SNAPSHOT)
        .parquet(f"{state}/snapshots")
    )
    return int(upto)


def hourly_result(spark: SparkSession, state: str, change_schema=None) -> DataFrame:
    """On-time changes and their weight per site and hour: the newest snapshot plus the
    batches after it (empty, with the result's columns, before any change arrived;
    that case needs ``change_schema``)."""
    deltas = _read_or_none(spark, f"{state}/deltas")
    if deltas is None:
        empty = spark.createDataFrame([], change_schema).withColumn(DAY, F.to_date("fecha_cambio"))
        deltas = hourly_counts(empty)[0].drop(DAY).withColumn(BATCH, F.lit(0).cast("bigint"))
    kilos_type = dict(deltas.dtypes)["kilos_netos"]
    snapshot, upto = _newest_snapshot(spark, state)
    later = deltas.where(F.col(BATCH) > upto).drop(BATCH)
    parts = later if snapshot is None else snapshot.unionByName(later)
    return _sum_counts(parts, kilos_type)


# --- applying the feed ----------------------------------------------------------------


def apply_change_stream(
    source: DataFrame,
    base: DataFrame,
    state: str,
    checkpoint: str,
    block_width: int = BLOCK_WIDTH,
    fields: Sequence[str] = CHANGE_FIELDS,
    every: str | None = None,
    summarize: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery | None:
    """Apply a change stream to the starting records ``base``.

    Starting records and changes are stored partitioned by (site, block of consecutive
    record ids). Each batch lands its new changes, then recomputes every touched
    (site, block) partition from the starting records and all its stored changes, and
    overwrites that partition of ``<state>/records``. Partitions without changes stay in
    ``<state>/base`` alone, and :func:`current_state` reads them there. Changes mostly touch recent
    records, so a batch rewrites few blocks, each of bounded size. Deleted records are
    kept as tombstones (``_deleted``) so a partition whose records were all deleted is
    still replaced. Of records and changes only ``fields`` are stored, with the columns that
    identify and order them.

    ``summarize`` makes a summary of records that is kept current in ``<state>/summary``:
    it gets the records of the partitions a batch touched, tombstones included, and must
    return rows with their site and block for each of those partitions.
    """
    spark = base.sparkSession
    base_path, changes_path, records_path = f"{state}/base", f"{state}/changes", f"{state}/records"
    ready = f"{state}/ready"

    def store_summary(records: DataFrame) -> None:
        if summarize:
            overwrite_partitions(summarize(records), f"{state}/summary", (TAG, BLOCK))

    # written last: without it an earlier start stopped half-way, and both tables are made again
    if _read_or_none(spark, ready) is None:
        kept = base.select(*RECORD_KEY, *fields, "fechamodificacion")
        b = kept.withColumn(BLOCK, id_block("idregistro", block_width)).hint("rebalance", TAG, BLOCK)
        b.write.mode("overwrite").partitionBy(TAG, BLOCK).parquet(base_path)
        store_summary(read_labelled(spark, base_path).withColumn("_deleted", F.lit(False)))
        spark.range(1).write.mode("overwrite").parquet(ready)
    types = {f.name: f.dataType for f in base.schema.fields}

    def handler(batch: DataFrame, batch_id: int) -> None:
        kept = batch.select(TAG, "id_registro", "cambio_id", "operacion", "fecha_cambio", *fields)
        keyed = kept.withColumn(BLOCK, id_block("id_registro", block_width))
        s = batch.sparkSession
        with touched_partitions(keyed, (TAG, BLOCK)) as touched:
            if touched.isEmpty():
                return
            land_batch(keyed, changes_path, (TAG, BLOCK), touched)
            start = in_partitions(read_labelled(s, base_path), touched)
            changes = normalize_changes(in_partitions(read_labelled(s, changes_path), touched), fields, types)
            records = apply_changes(start.drop(BLOCK), changes, fields, keep_deleted=True, in_key_order=True)
            records = records.withColumn(BLOCK, id_block("idregistro", block_width))
            overwrite_partitions(records, records_path, (TAG, BLOCK), rebalance=False)
            store_summary(in_partitions(read_labelled(s, records_path), touched))

    return run_to_end(source, handler, checkpoint, every)


def current_state(spark: SparkSession, state: str) -> DataFrame:
    """Live records of an applied change stream: those of partitions with changes, and the
    starting records of all others. Spark finds the partitions to read while the query runs."""
    base, changed = read_labelled(spark, f"{state}/base"), read_labelled(spark, f"{state}/records")
    if changed is None:
        return base.drop(BLOCK)
    part = F.struct(TAG, BLOCK)
    renewed = changed.select(TAG, BLOCK).distinct().agg(F.collect_list(part)).scalar()
    kept = base.where(~F.array_contains(renewed, part))
    return changed.where(~F.col("_deleted")).drop("_deleted").unionByName(kept).drop(BLOCK)


# --- monthly totals ---------------------------------------------------------------------


def monthly_sums(records: DataFrame, category: F.Column) -> DataFrame:
    """Live records and their weight per site, block, production month and category. A
    group whose records were all deleted stays with 0 records, so that it replaces what
    was stored for it."""
    live = ~F.col("_deleted")
    return records.groupBy(
        TAG, BLOCK, month_key(F.col("fechaproduccion")).alias("periodo"), category.alias("producto_categoria")
    ).agg(F.count_if(live).alias("n_records"), F.sum(F.when(live, F.col("kilos_netos"))).cast("decimal(23,3)").alias("kilos_netos"))


def monthly_totals(spark: SparkSession, state: str) -> DataFrame:
    """Totals per site, production month and category of a change stream that keeps
    :func:`monthly_sums` as its summary."""
    sums = read_labelled(spark, f"{state}/summary").where("n_records > 0")
    return sums.groupBy(TAG, "periodo", "producto_categoria").agg(
        F.sum("n_records").alias("n_records"), F.sum("kilos_netos").cast("decimal(23,3)").alias("kilos_netos")
    )
