"""Streaming jobs fed in several files with restarts between them end in the same
state as the batch computation."""

import datetime as dt
import os
from pathlib import Path

from pyspark.sql import functions as F

from plantlake.operators.records import apply_changes, normalize_changes
from plantlake.streaming.changes import (
    DAY,
    apply_change_stream,
    change_stream,
    count_changes_per_hour,
    current_state,
    hourly_counts,
    hourly_result,
    land_changes,
)
from test_records import BASE_SCHEMA, CHANGE_SCHEMA, made_up_feed


def feed_in_parts(spark, tmp, feed, parts):
    """Write the invented feed as several arrival files; yields after each file."""
    folder = os.path.join(tmp, "inbox")
    size = len(feed) // parts + 1
    for i in range(parts):
        chunk = feed[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, CHANGE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
        yield folder


def stream_of(spark, folder):
    schema = spark.createDataFrame([], CHANGE_SCHEMA).schema
    return change_stream(spark, folder + "/*", schema)


def test_land_each_change_once_across_restarts(spark, tmp):
    base, feed = made_up_feed(11, changes=200)
    feed = feed + feed[:30]  # redeliveries in a later file
    for folder in feed_in_parts(spark, tmp, feed, 4):
        land_changes(stream_of(spark, folder), f"{tmp}/bronze", f"{tmp}/ckpt")
    out = spark.read.parquet(f"{tmp}/bronze")
    assert out.count() == len({c[0] for c in feed})
    assert out.where(F.col(DAY) != F.to_date("fecha_cambio")).count() == 0


def test_apply_stream_equals_batch(spark, tmp):
    base, feed = made_up_feed(5, changes=150)
    feed = list(reversed(feed)) + feed[:20]  # late arrivals and redeliveries
    b = spark.createDataFrame(base, BASE_SCHEMA)
    for folder in feed_in_parts(spark, tmp, feed, 3):
        apply_change_stream(stream_of(spark, folder), b, f"{tmp}/state", f"{tmp}/ckpt", block_width=4)
    got = sorted(map(tuple, current_state(spark, f"{tmp}/state").select(*b.columns).collect()))
    want = apply_changes(b, normalize_changes(spark.createDataFrame(feed, CHANGE_SCHEMA)))
    assert got == sorted(map(tuple, want.select(*b.columns).collect()))


def test_hourly_counts_do_not_depend_on_batches(spark, tmp):
    base, feed = made_up_feed(9, changes=120)
    t = dt.datetime(2025, 3, 1, 10, 15)
    feed = [
        (c[0], c[1], c[2], c[3], t + dt.timedelta(minutes=7 * c[0]),
         t + dt.timedelta(minutes=7 * c[0] + (90 if c[0] % 5 == 0 else 10)), *c[6:])
        for c in feed
    ]
    for folder in feed_in_parts(spark, tmp, feed, 3):
        count_changes_per_hour(stream_of(spark, folder), f"{tmp}/state", f"{tmp}/ckpt")
    got = sorted(map(tuple, hourly_result(spark, f"{tmp}/state").collect()))
    counts, late = hourly_counts(spark.createDataFrame(feed, CHANGE_SCHEMA).dropDuplicates(["cambio_id"]))
    assert got == sorted(map(tuple, counts.drop(DAY).collect()))
    assert spark.read.parquet(f"{tmp}/state/late").count() == late.count() > 0
    assert spark.read.parquet(f"{tmp}/state/bronze").count() == len({c[0] for c in feed})


def test_only_touched_partitions_are_read(spark, tmp):
    from plantlake.functions.partitions import in_partitions, touched_partitions

    rows = [(s, b) for s in ("a", "b", None) for b in (1, 2, 3, None)]
    spark.createDataFrame(rows, "s string, b int").withColumn("n", F.lit(1)).write.partitionBy("s", "b").parquet(f"{tmp}/t")
    df = spark.read.parquet(f"{tmp}/t")
    want = [("a", 1), ("a", None), (None, 3), ("b", 2)]
    with touched_partitions(spark.createDataFrame(want * 2, "s string, b bigint"), ("s", "b")) as touched:
        found = in_partitions(df, touched)
        got = found.select("s", "b").collect()
        assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(repr, (tuple(r) for r in got))) == sorted(map(repr, want))


def test_continuous_trigger_returns_a_running_query(spark, tmp):
    base, feed = made_up_feed(2, changes=40)
    folder = next(feed_in_parts(spark, tmp, feed, 1))
    query = land_changes(stream_of(spark, folder), f"{tmp}/bronze", f"{tmp}/ckpt", every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(f"{tmp}/bronze").count() == len({c[0] for c in feed})


def test_stream_jobs_read_a_folder_table_and_an_empty_feed(spark, tmp, sf0001):
    """The feed may be a folder of part files; a feed with no rows gives empty results."""
    import shutil

    from plantlake.jobs import streams

    for name in ("prod_chile", "prod_argentina", "prod_peru", "productos"):
        shutil.copyfile(f"{sf0001}/{name}.parquet", f"{tmp}/{name}.parquet")
    feed = spark.read.parquet(f"{sf0001}/prod_cambios.parquet")
    feed.repartition(3).write.parquet(f"{tmp}/prod_cambios.parquet")
    landed = streams.stream_land_changes(spark, tmp)
    assert landed.count() == feed.dropDuplicates(["cambio_id"]).count()
    assert streams.stream_changes_per_hour(spark, tmp).count() > 0
    feed.limit(0).write.parquet(f"{tmp}/none/prod_cambios.parquet")
    assert streams.stream_land_changes(spark, f"{tmp}/none").count() == 0
    hourly = streams.stream_changes_per_hour(spark, f"{tmp}/none")
    assert hourly.count() == 0
    assert hourly.columns == ["origen_datos", "ventana_inicio", "n_cambios", "kilos_netos"]


def test_compacted_hourly_counts_equal_the_batch_result(spark, tmp):
    from plantlake.streaming.changes import compact_hourly

    base, feed = made_up_feed(13, changes=150)
    t = dt.datetime(2025, 6, 1, 6, 0)
    feed = [(c[0], c[1], c[2], c[3], t + dt.timedelta(minutes=11 * c[0]),
             t + dt.timedelta(minutes=11 * c[0] + 5), *c[6:]) for c in feed]
    parts = feed_in_parts(spark, tmp, feed, 4)
    for i, folder in enumerate(parts):
        count_changes_per_hour(stream_of(spark, folder), f"{tmp}/state", f"{tmp}/ckpt")
        if i in (1, 2):
            assert compact_hourly(spark, f"{tmp}/state") is not None
    got = sorted(map(tuple, hourly_result(spark, f"{tmp}/state").collect()))
    counts, _ = hourly_counts(spark.createDataFrame(feed, CHANGE_SCHEMA).dropDuplicates(["cambio_id"]))
    assert got == sorted(map(tuple, counts.drop(DAY).collect()))
    assert compact_hourly(spark, f"{tmp}/state") is not None
    assert sorted(map(tuple, hourly_result(spark, f"{tmp}/state").collect())) == got


def test_start_after_a_stop_during_setup(spark, tmp):
    """Only a part of the starting records was written when the first start stopped."""
    base, feed = made_up_feed(6, changes=40)
    b = spark.createDataFrame(base, BASE_SCHEMA)
    b.limit(2).withColumn("_bloque", F.lit(0).cast("bigint")).write.partitionBy("origen_datos", "_bloque").parquet(f"{tmp}/state/base")
    for folder in feed_in_parts(spark, tmp, feed, 2):
        apply_change_stream(stream_of(spark, folder), b, f"{tmp}/state", f"{tmp}/ckpt", block_width=4)
    got = sorted(map(tuple, current_state(spark, f"{tmp}/state").select(*b.columns).collect()))
    want = apply_changes(b, normalize_changes(spark.createDataFrame(feed, CHANGE_SCHEMA)))
    assert got == sorted(map(tuple, want.select(*b.columns).collect()))


def small_start(spark, tmp, **options):
    """Two blocks of records made up for the test, and a feed that changes only the first."""
    base, feed = made_up_feed(4, changes=30)
    b = spark.createDataFrame(base, BASE_SCHEMA)
    b = b.union(b.withColumn("idregistro", F.col("idregistro") + 1000))
    for folder in feed_in_parts(spark, tmp, feed, 2):
        apply_change_stream(stream_of(spark, folder), b, f"{tmp}/state", f"{tmp}/ckpt", block_width=1000, **options)
    return apply_changes(b, normalize_changes(spark.createDataFrame(feed, CHANGE_SCHEMA)))


def test_records_of_unchanged_blocks_are_stored_once(spark, tmp):
    want = small_start(spark, tmp)
    assert {row[0] for row in spark.read.parquet(f"{tmp}/state/records").select("_bloque").distinct().collect()} == {0}
    got = current_state(spark, f"{tmp}/state").select(*want.columns).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, want.collect()))


def test_starting_records_of_changed_blocks_are_not_read_again(spark, tmp):
    """Records and changes are made up for the test; one record has no id and so no block."""
    base, feed = made_up_feed(4, changes=30)
    b = spark.createDataFrame([*base, *[(row[0], row[1] + 1000, *row[2:]) for row in base], ("s", None, *base[0][2:])], BASE_SCHEMA)
    for folder in feed_in_parts(spark, tmp, feed, 1):
        apply_change_stream(stream_of(spark, folder), b, f"{tmp}/state", f"{tmp}/ckpt", block_width=1000)
    want = apply_changes(b, normalize_changes(spark.createDataFrame(feed, CHANGE_SCHEMA)))
    state = current_state(spark, f"{tmp}/state").select(*want.columns)
    changed = list(Path(f"{tmp}/state/base").glob("*/_bloque=0/part-*"))
    for file in changed:
        file.unlink()  # whoever reads it now fails
    assert changed and sorted(map(repr, state.collect())) == sorted(map(repr, want.collect()))


def test_totals_include_blocks_without_changes(spark, tmp):
    from plantlake.streaming.changes import monthly_sums, monthly_totals

    want = small_start(spark, tmp, summarize=lambda records: monthly_sums(records, F.lit("all")))
    assert {row[0] for row in spark.read.parquet(f"{tmp}/state/records").select("_bloque").distinct().collect()} == {0}
    totals = monthly_totals(spark, f"{tmp}/state").agg(F.sum("n_records"), F.sum("kilos_netos")).first()
    assert tuple(totals) == tuple(want.agg(F.count("*"), F.sum("kilos_netos")).first())


def test_merge_in_key_order_needs_no_further_shuffle(spark):
    base, feed = made_up_feed(8, changes=150)
    b, changes = spark.createDataFrame(base, BASE_SCHEMA), normalize_changes(spark.createDataFrame(feed, CHANGE_SCHEMA))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would put so few rows into one task
    try:
        merged = apply_changes(b, changes, keep_deleted=True, in_key_order=True)
        rows = merged.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    want = apply_changes(b, changes, keep_deleted=True).collect()
    assert sorted(repr(tuple(row)[:-1]) for row in rows) == sorted(repr(tuple(row)) for row in want)
    in_order = [row["task"] for row in sorted(rows, key=lambda row: (row["origen_datos"], row["idregistro"]))]
    assert in_order == sorted(in_order) and len(set(in_order)) > 1


def test_only_the_given_fields_are_stored(spark, tmp):
    fields = ["fechaproduccion", "kilos_netos"]
    want = small_start(spark, tmp, fields=fields).select("origen_datos", "idregistro", *fields)
    for table in ("base", "changes", "records"):
        assert not {"producto", "calidad"} & set(spark.read.parquet(f"{tmp}/state/{table}").columns)
    got = current_state(spark, f"{tmp}/state").select(*want.columns).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, want.collect()))
