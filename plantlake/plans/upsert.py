"""Incremental silver: load site rows changed since the last load and upsert them into a
silver table kept as one row per record.

Layout: ``<store>/records`` is Parquet partitioned by site and block of consecutive
record ids, so an upsert rewrites only the blocks its batch touches (dynamic partition
overwrite) and each block stays bounded in size; ``<store>/loads`` holds the high-water
mark of every load per site.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlake.functions.text import col
from plantlake.operators.conform import TAG, Sources, as_items
from plantlake.operators.records import BLOCK, BLOCK_WIDTH, RECORD_KEY, id_block, latest_version
from plantlake.plans.production import SILVER_KEEP, silver
from plantlake.session import stored_meanwhile
from plantlake.functions.partitions import in_partitions, touched_partitions
from plantlake.operators.quality import assert_loadable
from plantlake.sources.files import overwrite_partitions, read_labelled

log = logging.getLogger(__name__)



def _read_or_none(spark, path: str, **options) -> DataFrame | None:
    try:
        return spark.read.options(**options).parquet(path)
    except AnalysisException:
        return None


def high_water_marks(spark, store: str) -> dict[str, object]:
    """Greatest modification time loaded so far, per site (empty before the first load)."""
    loads = _read_or_none(spark, f"{store}/loads")
    if loads is None:
        return {}
    return {r[TAG]: r["hw"] for r in loads.groupBy(TAG).agg(F.max("high_water").alias("hw")).collect()}


def upsert_latest(
    batch: DataFrame,
    store: str,
    key: tuple[str, ...] = RECORD_KEY,
    order_col: str = "fechamodificacion",
) -> None:
    """Merge ``batch`` (one row per record) into the store: per record the row with the
    greatest ``order_col`` wins, against stored rows too. Only the (site, block)
    partitions in the batch are read and rewritten. Spark replaces partitions after all rows
    are written, so the merge may read the files that it replaces."""
    spark = batch.sparkSession
    path = f"{store}/records"
    if batch.isEmpty():
        return
    stored = read_labelled(spark, path)
    if stored is None:
        return overwrite_partitions(batch, path, (TAG, BLOCK))
    with touched_partitions(batch, (TAG, BLOCK)) as touched:
        rows = in_partitions(stored, touched).unionByName(batch, allowMissingColumns=True)
        overwrite_partitions(latest_version(rows, key, order_col), path, (TAG, BLOCK))


def incremental_load(
    sources: Sources,
    store: str,
    upper: str | None = None,
    block_width: int = BLOCK_WIDTH,
    order_col: str = "fechamodificacion",
) -> int:
    """Load rows modified at or after each site's high-water mark (and at or before
    ``upper`` when given; a row loaded before changes nothing), normalize them as silver, keep each record's latest row and upsert it.
    The increment is written once; its partitions, record count and
    new high-water marks are read from that copy. Returns the records loaded."""
    items = as_items(sources)
    spark = items[0][1].sparkSession
    assert_loadable(items)
    marks = high_water_marks(spark, store)
    filtered = []
    for label, df in items:
        cond = F.lit(True)
        if label in marks and marks[label] is not None:
            cond = cond & (col(order_col) >= F.lit(marks[label]))
        if upper is not None:
            cond = cond & (col(order_col) <= F.lit(upper).cast("timestamp_ntz"))
        filtered.append((label, df.where(cond)))
    rows = silver(filtered, keep=(*SILVER_KEEP, *RECORD_KEY, order_col))
    latest = latest_version(rows, RECORD_KEY, order_col).withColumn(BLOCK, id_block(RECORD_KEY[-1], block_width))
    with stored_meanwhile(latest, "increment") as batch:
        new_marks = batch.groupBy(TAG).agg(F.max(col(order_col)).alias("high_water"), F.count(F.lit(1)).alias("n"))
        marks_rows = [(r[TAG], r["high_water"], int(r["n"])) for r in new_marks.collect()]
        upsert_latest(batch, store, RECORD_KEY, order_col)
    stamp = datetime.now(timezone.utc).replace(tzinfo=None)
    if marks_rows:
        spark.createDataFrame(
            [(s, hw, stamp) for s, hw, _ in marks_rows],
            f"{TAG} string, high_water timestamp_ntz, cargado timestamp_ntz",
        ).write.mode("append").parquet(f"{store}/loads")
    n = sum(m[2] for m in marks_rows)
    log.info("incremental load: %d records, high-water marks %s", n, [(s, hw) for s, hw, _ in marks_rows])
    return n
