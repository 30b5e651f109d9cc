"""Writers, the full refresh and the physical plans of the main jobs."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from plantlake.jobs import reports, storage
from plantlake.jobs.production import prepare_production
from plantlake.plans.refresh import refresh_all
from plantlake.sources.files import read_partitioned, with_period, write_compacted, write_parquet, write_partitioned
from plantlake.sources.sites import ingest_sources


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_overwrite_replaces_whole_table(spark, tmp):
    df = spark.createDataFrame([(1, "2025-01"), (2, "2025-02")], "k int, periodo string")
    write_parquet(df, f"{tmp}/t")
    write_parquet(df.where("k = 1"), f"{tmp}/t")
    assert spark.read.parquet(f"{tmp}/t").count() == 1
    write_partitioned(df, f"{tmp}/p", ["periodo"])
    write_partitioned(df.where("k = 1").withColumn("k", F.lit(9)), f"{tmp}/p", ["periodo"], replace="partitions")
    write_partitioned(df.where("k = 1").withColumn("k", F.lit(9)), f"{tmp}/p", ["periodo"], replace="partitions")
    assert sorted(tuple(r) for r in spark.read.parquet(f"{tmp}/p").collect()) == [(2, "2025-02"), (9, "2025-01")]


def test_landed_partition_law(spark, tmp, sf0001):
    from plantlake.plans.production import silver

    rows = with_period(silver(ingest_sources(spark, sf0001)))
    write_partitioned(rows, f"{tmp}/raw", ["origen_datos", "periodo"])
    one = spark.read.parquet(f"{tmp}/raw/origen_datos=chile/periodo=2025-03")
    want = rows.where("origen_datos = 'chile' AND periodo = '2025-03'").drop("origen_datos", "periodo")
    assert sorted(map(tuple, one.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
    back = read_partitioned(spark, f"{tmp}/raw", rows.schema)
    assert back.where(F.col("periodo").isNull()).count() == rows.where(F.col("fechaproduccion").isNull()).count()


def test_compacted_file_bound(spark, tmp, sf0001):
    from plantlake.plans.production import silver

    rows = silver(ingest_sources(spark, sf0001))
    write_compacted(rows, f"{tmp}/c", "origen_datos", 4)
    for site in ("chile", "argentina", "peru"):
        files = glob.glob(f"{tmp}/c/origen_datos={site}/*.parquet")
        assert 1 <= len(files) <= 4
    assert spark.read.parquet(f"{tmp}/c").count() == rows.count()


def test_every_compacted_file_has_a_task_of_its_own(spark, tmp):
    rows = spark.range(900).selectExpr("id", "case id % 3 when 0 then 'a' when 1 then 'b' end as site")
    write_compacted(rows, f"{tmp}/c", "site", 4)
    files = glob.glob(f"{tmp}/c/site=*/*.parquet")
    assert len(files) == len({os.path.basename(file)[:10] for file in files}) and 3 <= len(files) <= 12
    back = spark.read.parquet(f"{tmp}/c").select("id", "site")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, rows.collect()))


def test_refresh_guards_and_leaves_nothing_cached(spark, tmp, sf0001):
    sources = ingest_sources(spark, sf0001)
    with pytest.raises(ValueError, match="refusing"):
        refresh_all(sources, sf0001 + "/prod_chile.parquet", f"{tmp}/pub")
    result = refresh_all(sources, f"{tmp}/silver", f"{tmp}/pub", as_of="2026-06-30", cache_sources=True)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    assert [m["stage"] for m in result.metrics] == ["silver", "gold", "calendar"]
    rerun = refresh_all(sources, f"{tmp}/silver", f"{tmp}/pub", as_of="2026-06-30")
    assert rerun.gold.count() == result.metrics[1]["n_rows"] == 3300


def test_required_column_missing_stops_the_load(spark, tmp):
    df = spark.createDataFrame([("x",)], "calidad string")
    with pytest.raises(ValueError, match="fechaproduccion"):
        refresh_all([("a", df)], f"{tmp}/s", f"{tmp}/p")


def test_gold_plan_has_no_shuffle_and_no_python(spark, sf0001):
    plan = plan_of(prepare_production(spark, sf0001))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_period_filter_reaches_the_scan(spark, sf0001):
    plan = plan_of(reports.filter_period(spark, sf0001))
    assert "PushedFilters: [IsNotNull(fechaproduccion), GreaterThanOrEqual(fechaproduccion" in plan


def test_product_dimension_is_broadcast(spark, sf0001):
    plan = plan_of(reports.join_product_dimension(spark, sf0001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_report_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_of(reports.daily_production_by_site(spark, sf0001))
    assert "producto" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_publish_counts(spark, sf0001):
    rows = {r.dataset: (r.n_rows, r.n_columns) for r in storage.publish_gold_and_calendar(spark, sf0001).collect()}
    assert rows == {"gold": (3300, 20), "calendar": (730, 7)}


def test_registered_reports_without_sql(spark, sf0001):
    q = reports.approx_kilos_quantiles(spark, sf0001)
    assert q.where("p50 > p90 OR p90 > p99").count() == 0
    top = reports.approx_top_product_codes(spark, sf0001).collect()
    assert len(top) == 10 and top[0].codigoproducto == "pt-1001"
    fc = reports.forecast_monthly_kilos(spark, sf0001)
    assert fc.where("kilos_pronostico < 0").count() == 0 and fc.count() > 0


def test_command_line_runner(spark, tmp, sf0001):
    from plantlake.cli import jobs, main

    assert "refresh_all" in jobs() and "prepare_production" in jobs()
    main(["shift_production", sf0001, f"{tmp}/out"])
    assert spark.read.parquet(f"{tmp}/out").count() > 0


def test_dimension_join_without_broadcast_gives_same_rows(spark, sf0001):
    from plantlake.functions.text import clean_text
    from plantlake.operators.joins import join_dimension, missing_in_dimension
    from plantlake.plans.production import prepare_production as gold_of

    gold = gold_of(ingest_sources(spark, sf0001), drop_empty=False).select("idregistro", "codigoproducto")
    dim = spark.read.parquet(f"{sf0001}/productos.parquet").select("codigo_producto", "especie")
    key = F.col("codigoproducto")
    small = sorted(map(repr, join_dimension(gold, dim, key, clean_text("codigo_producto")).collect()))
    a = sorted(map(repr, missing_in_dimension(gold, dim, key, clean_text("codigo_producto")).collect()))
    # with Spark's size-based broadcast off, the join is shuffled
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = join_dimension(gold, dim, key, clean_text("codigo_producto"))
        big.collect()
        assert "BroadcastHashJoin" not in plan_of(big)
        assert sorted(map(repr, big.collect())) == small
        b = missing_in_dimension(gold, dim, key, clean_text("codigo_producto"))
        assert sorted(map(repr, b.collect())) == a
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_repeated_dimension_key_is_an_error(spark):
    from plantlake.operators.joins import join_dimension

    fact = spark.createDataFrame([("a",)], "k string")
    dim = spark.createDataFrame([("A ", 1), ("a", 2)], "k2 string, v int")
    with pytest.raises(ValueError, match="not unique"):
        join_dimension(fact, dim, F.col("k"), F.lower(F.trim("k2")))


def test_as_of_filter_reaches_the_scan(spark, sf0001):
    from plantlake.jobs.records import records_as_of

    plan = plan_of(records_as_of(spark, sf0001))
    assert "LessThanOrEqual(fechamodificacion" in plan
