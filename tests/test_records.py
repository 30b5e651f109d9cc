"""Record versions and change-feed merges against plain Python replays."""

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import pytest

from pyspark.sql import functions as F

from plantlake.operators.quality import sample_records
from plantlake.operators.records import apply_changes, as_of, latest_version, normalize_changes

T0 = dt.datetime(2025, 1, 1)
FIELDS = ("fechaproduccion", "calidad", "tipoproceso", "producto", "presentacionmp", "kilos_netos")
BASE_SCHEMA = (
    "origen_datos string, idregistro bigint, fechaproduccion timestamp_ntz, calidad string, tipoproceso string, "
    "producto string, presentacionmp string, kilos_netos decimal(13,3), fechamodificacion timestamp_ntz"
)
CHANGE_SCHEMA = (
    "cambio_id bigint, origen_datos string, id_registro bigint, operacion string, fecha_cambio timestamp_ntz, "
    "fecha_llegada timestamp_ntz, fechaproduccion timestamp_ntz, calidad string, tipoproceso string, "
    "producto string, presentacionmp string, kilos_netos decimal(12,2)"
)


def made_up_feed(seed=7, records=12, changes=120):
    """Invented records and changes: repeats, deletes then inserts, updates of absent
    records, equal change times broken by id, NULL partial updates."""
    rnd = random.Random(seed)
    base = []
    for i in range(records):
        if i % 3:
            base.append(("s", i, T0, f"q{i}", "proceso", "loin", None, None, T0 + dt.timedelta(days=i)))
    feed = []
    for cid in range(changes):
        op = rnd.choice("IUUUD")
        t = T0 + dt.timedelta(days=rnd.randint(0, 20))
        vals = [rnd.choice([None, f"V{cid} "]) for _ in range(4)]
        kilos = rnd.choice([None, Decimal("1.00"), Decimal("2.50")])
        prod_t = rnd.choice([None, t])
        if op == "D":
            vals, kilos, prod_t = [None] * 4, None, None
        row = (cid, "s", rnd.randrange(records + 3), op, t, t, prod_t, *vals, kilos)
        feed.append(row)
        if rnd.random() < 0.1:
            feed.append(row)
    return base, feed


def replay(base, feed):
    state = {(b[0], b[1]): dict(zip(["site", "id", *FIELDS, "mod"], b)) for b in base}
    seen = {}
    for c in feed:
        seen[c[0]] = c
    for c in sorted(seen.values(), key=lambda c: (c[4], c[0])):
        key = (c[1], c[2])
        vals = dict(zip(FIELDS, (c[6], *[v.strip(" ").lower() if v else v for v in c[7:11]], c[11])))
        if c[3] == "I":
            state[key] = {"site": key[0], "id": key[1], **vals, "mod": c[4]}
        elif c[3] == "U" and key in state:
            state[key].update({k: v for k, v in vals.items() if v is not None})
            state[key]["mod"] = c[4]
        elif c[3] == "D":
            state.pop(key, None)
    return {k: (v["calidad"], v["tipoproceso"], v["producto"], v["presentacionmp"],
                None if v["kilos_netos"] is None else float(v["kilos_netos"]), v["mod"]) for k, v in state.items()}


def test_apply_changes_matches_replay(spark):
    for seed in range(3):
        base, feed = made_up_feed(seed)
        b = spark.createDataFrame(base, BASE_SCHEMA)
        ch = normalize_changes(spark.createDataFrame(feed, CHANGE_SCHEMA))
        got = {
            (r.origen_datos, r.idregistro): (r.calidad, r.tipoproceso, r.producto, r.presentacionmp,
                                             None if r.kilos_netos is None else float(r.kilos_netos),
                                             r.fechamodificacion)
            for r in apply_changes(b, ch).collect()
        }
        assert got == replay(base, feed)


def versions(spark):
    rows = [("a", 1, T0, "old"), ("a", 1, T0 + dt.timedelta(days=2), "new"), ("a", 1, T0 + dt.timedelta(days=2), "new"),
            ("b", 1, T0 + dt.timedelta(days=1), "other site"), ("a", 2, T0 + dt.timedelta(days=5), None)]
    return spark.createDataFrame(rows, "origen_datos string, idregistro bigint, fechamodificacion timestamp_ntz, v string")


def test_latest_version(spark):
    got = sorted(tuple(r) for r in latest_version(versions(spark)).collect())
    assert [(g[0], g[1], g[3]) for g in got] == [("a", 1, "new"), ("a", 2, None), ("b", 1, "other site")]


def test_as_of_law(spark):
    df = versions(spark)
    assert sorted(r.v or "" for r in as_of(df, "2025-01-01 12:00:00").collect()) == ["old"]
    late = sorted(map(tuple, as_of(df, "2030-01-01 00:00:00").collect()))
    assert late == sorted(map(tuple, latest_version(df).collect()))


def test_sample_is_repeatable_and_partition_blind(spark):
    df = spark.range(20000).select(F.lit("s").alias("origen_datos"), F.col("id").alias("idregistro"))
    a = {r.idregistro for r in sample_records(df, ("origen_datos", "idregistro"), 0.1, 3).collect()}
    b = {r.idregistro for r in sample_records(df.repartition(7).orderBy(F.rand()), ("origen_datos", "idregistro"), 0.1, 3).collect()}
    assert a == b
    assert abs(len(a) / 20000 - 0.1) <= 0.01
    more = df.unionByName(spark.range(20000, 25000).select(F.lit("s").alias("origen_datos"), F.col("id").alias("idregistro")))
    c = {r.idregistro for r in sample_records(more, ("origen_datos", "idregistro"), 0.1, 3).collect()}
    assert {x for x in c if x < 20000} == a
    other = {r.idregistro for r in sample_records(df, ("origen_datos", "idregistro"), 0.1, 4).collect()}
    assert other != a


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("mode", ["batch", "stream"])
def test_change_feed_jobs_match_replay(spark, folder, mode):
    """The batch and streaming merge jobs equal a row-by-row Python replay."""
    import os

    import oracle
    from plantlake.jobs import records, streams

    sf0001 = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job = records.apply_change_feed if mode == "batch" else streams.stream_apply_change_feed
    con = oracle.duck(sf0001)
    base = [
        (r[0], r[1], r[3], r[4], r[5], r[8], r[9], r[10], r[13])
        for r in con.sql(records.LATEST_RECORD_VERSION_SQL).fetchall()
    ]
    names = [c for c in con.sql(records.LATEST_RECORD_VERSION_SQL).columns]
    assert names[:2] == ["origen_datos", "idregistro"] and names[13] == "fechamodificacion"
    feed = con.sql(
        "SELECT cambio_id, origen_datos, id_registro, operacion, fecha_cambio, fecha_llegada, fechaproduccion, "
        "calidad, tipoproceso, producto, presentacionmp, kilos_netos FROM prod_cambios"
    ).fetchall()
    want = replay(base, feed)
    got = {
        (r.origen_datos, r.idregistro): (r.calidad, r.tipoproceso, r.producto, r.presentacionmp,
                                         None if r.kilos_netos is None else float(r.kilos_netos),
                                         r.fechamodificacion)
        for r in job(spark, sf0001).collect()
    }
    assert got == want


def test_incremental_loads_keep_high_water_marks(spark, tmp, sf0001):
    from plantlake.jobs.records import LATEST_RECORD_VERSION_SQL
    from plantlake.plans.upsert import high_water_marks, incremental_load
    from plantlake.sources.sites import ingest_sources
    import oracle

    sources = ingest_sources(spark, sf0001)
    first = incremental_load(sources, f"{tmp}/store", upper="2025-06-30 00:00:00")
    marks = high_water_marks(spark, f"{tmp}/store")
    assert first > 0 and set(marks) == {"chile", "argentina", "peru"}
    assert all(m <= dt.datetime(2025, 6, 30) for m in marks.values())
    assert incremental_load(sources, f"{tmp}/store") > 0
    # the rows at the high-water marks are read again, which changes nothing
    assert incremental_load(sources, f"{tmp}/store") < 10
    stored = spark.read.option("mergeSchema", "true").parquet(f"{tmp}/store/records").drop("_bloque")
    assert oracle.diff(stored, oracle.duck(sf0001), LATEST_RECORD_VERSION_SQL) == ""


def test_incremental_load_of_equal_times_and_numeric_labels(spark, tmp):
    from plantlake.plans.upsert import incremental_load
    from plantlake.sources.files import read_labelled

    schema = "idregistro bigint, fechaproduccion timestamp_ntz, calidad string, tipoproceso string, fechamodificacion timestamp_ntz"
    time = dt.datetime(2026, 1, 1)
    first = [(1, time, "p", "x", time)]
    incremental_load([("007", spark.createDataFrame(first, schema))], f"{tmp}/s")
    incremental_load([("007", spark.createDataFrame([*first, (2, time, "p", "x", time)], schema))], f"{tmp}/s")
    found = read_labelled(spark, f"{tmp}/s/records").select("origen_datos", "idregistro").collect()
    assert sorted(map(tuple, found)) == [("007", 1), ("007", 2)]


def test_changes_of_absent_records(spark):
    from plantlake.operators.records import changes_of_absent_records

    events = [("a", 1, op, dt.datetime(2026, 1, k + 1), k) for k, op in enumerate("UDUIUDD")] + [("a", 2, "U", dt.datetime(2026, 1, 1), 9)]
    changes = spark.createDataFrame(events, "origen_datos string, idregistro bigint, operacion string, fecha_cambio timestamp_ntz, cambio_id bigint")
    records = spark.createDataFrame([("a", 1, True)], "origen_datos string, idregistro bigint, _in_base boolean")
    assert sorted(r.cambio_id for r in changes_of_absent_records(changes, records).collect()) == [2, 6, 9]


def test_incremental_load_keeps_no_copies_of_its_rows(spark, tmp):
    from plantlake.plans.upsert import incremental_load
    from plantlake.sources.files import read_labelled

    time = dt.datetime(2026, 1, 1)
    schema = "idregistro bigint, fechaproduccion timestamp_ntz, calidad string, tipoproceso string, fechamodificacion timestamp_ntz"
    copies = lambda: sorted(Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*"))
    before = copies()
    for k in (1, 2):
        rows = [(each, time, "p", "x", time + dt.timedelta(days=k * each)) for each in range(k, k + 3)]
        incremental_load([("s", spark.createDataFrame(rows, schema))], f"{tmp}/s")
    assert copies() == before
    found = read_labelled(spark, f"{tmp}/s/records").select("idregistro", "fechamodificacion").collect()
    assert sorted((r[0], (r[1] - time).days) for r in found) == [(1, 1), (2, 4), (3, 6), (4, 8)]
