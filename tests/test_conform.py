"""Union, naming and empty-column behaviour on small hand-made tables."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plantlake.operators.conform import normalize_names, normalize_strings, union_sources
from plantlake.operators.quality import count_non_null, drop_empty_columns
from plantlake.plans.production import prepare_production, silver


def test_no_sources_is_an_error():
    with pytest.raises(ValueError):
        union_sources([])


def test_duplicates_survive_and_tag_is_added(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k int, v string")
    b = spark.createDataFrame([(2, "y")], "k int, v string")
    rows = union_sources([("a", a), ("b", b)]).collect()
    assert sorted((r.k, r.v, r.origen_datos) for r in rows) == [(1, "x", "a"), (1, "x", "a"), (2, "y", "b")]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_and_text_unite_as_text(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        a = spark.createDataFrame([(1,)], "k int")
        b = spark.createDataFrame([("007",)], "k string")
        u = union_sources([("a", a), ("b", b)])
        assert dict(u.dtypes)["k"] == "string"
        assert sorted(r.k for r in u.collect()) == ["007", "1"]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_decimals_widen(spark):
    a = spark.createDataFrame([], "w decimal(12,2)")
    b = spark.createDataFrame([], "w decimal(12,3)")
    assert dict(union_sources([("a", a), ("b", b)]).dtypes)["w"] == "decimal(13,3)"


def test_boolean_against_int_is_an_error(spark):
    a = spark.createDataFrame([], "k boolean")
    b = spark.createDataFrame([], "k int")
    with pytest.raises(TypeError):
        union_sources([("a", a), ("b", b)])


def test_existing_tag_is_replaced(spark):
    a = spark.createDataFrame([("old", 1)], "ORIGEN_DATOS string, k int")
    assert union_sources([("a", a)]).first().asDict() == {"k": 1, "origen_datos": "a"}


def test_name_rule(spark):
    df = spark.createDataFrame([(1, 2, 3)], "` Kilos Netos ` int, `Año` int, `a.b` int")
    assert normalize_names(df).columns == ["kilos_netos", "año", "a.b"]


def test_name_collision_is_an_error(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, a_b int")
    with pytest.raises(ValueError, match="a b"):
        normalize_names(df)


def test_spellings_merge_across_sites(spark):
    a = spark.createDataFrame([(1,)], "`a b` int")
    b = spark.createDataFrame([(2,)], "a_b int")
    u = silver([("a", a), ("b", b)], keep=("origen_datos", "a_b"))
    assert sorted(r.a_b for r in u.collect()) == [1, 2]


def test_only_spaces_are_trimmed(spark):
    df = spark.createDataFrame([("x\t",), ("\u00a0Y",), ("  ",), (None,), (" PORCIÓN ",)], "v string")
    assert [r.v for r in normalize_strings(df).collect()] == ["x\t", "\u00a0y", "", None, "porción"]


def test_blank_and_nan_count_as_values(spark):
    df = spark.createDataFrame([("", float("nan"), None)], "s string, d double, n string")
    counts = {r.column_name: r.non_null for r in count_non_null(df).collect()}
    assert counts == {"s": 1, "d": 1, "n": 0}
    assert drop_empty_columns(df, keep=()).columns == ["s", "d"]


def site(spark, rows, bap=True):
    cols = "fechaproduccion timestamp_ntz, calidad string, tipoproceso string, obs string"
    if bap:
        cols += ", bap string"
    return spark.createDataFrame(rows, cols)


def test_column_filled_at_one_site_is_kept(spark):
    a = site(spark, [(None, "premium", "proceso", None, None)])
    b = site(spark, [(None, "x", "y", "note", None)])
    gold = prepare_production([("a", a), ("b", b)])
    assert "obs" in gold.columns and "bap" not in gold.columns and "bap2" not in gold.columns


def test_zero_rows_keep_only_protected_columns(spark):
    a = site(spark, [])
    assert sorted(silver([("a", a)]).columns) == ["calidad", "fechaproduccion", "origen_datos", "tipoproceso"]
    gold = prepare_production([("a", a)])
    assert gold.count() == 0 and "calidad2" in gold.columns


def test_nan_weight_stays_a_value(spark):
    df = spark.createDataFrame([(float("nan"),)], "w double")
    assert math.isnan(drop_empty_columns(df, keep=()).first().w)


def test_profile_of_odd_values(spark):
    from plantlake.operators.quality import column_profile

    # made-up values: blanks, NULLs, a decomposed accent and repeats
    rows = [("", 1), (None, 1), ("é", None), ("é", 2)]
    got = {r.column_name: tuple(r)[1:] for r in column_profile(spark.createDataFrame(rows, "t string, n int")).collect()}
    assert got == {"t": (4, 1, 2, 0, 2), "n": (4, 1, 2, None, None)}
    empty = column_profile(spark.createDataFrame([], "t string"))
    assert [tuple(r) for r in empty.collect()] == [("t", 0, 0, 0, None, None)]


def test_jdbc_reader_needs_credentials(spark, monkeypatch):
    from plantlake.sources.jdbc import scan_jdbc

    monkeypatch.delenv("PLANT_DB_USER", raising=False)
    with pytest.raises(RuntimeError, match="PLANT_DB_USER"):
        scan_jdbc(spark, "jdbc:none://nowhere", "t", "c", "2025-01-01", "2026-12-31",
                  user_env="PLANT_DB_USER", password_env="PLANT_DB_PASSWORD")



@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.one_of(st.none(), st.text("aB \t", max_size=4)), min_size=0, max_size=6),
                min_size=1, max_size=3))
def test_union_keeps_every_row_and_cleaning_is_idempotent(spark, tables):
    sources = [(f"s{i}", spark.createDataFrame([(v,) for v in rows], "v string")) for i, rows in enumerate(tables)]
    united = union_sources(sources)
    assert united.count() == sum(len(t) for t in tables)
    once = normalize_strings(united)
    assert sorted(map(repr, normalize_strings(once).collect())) == sorted(map(repr, once.collect()))


def test_tag_and_clean_table(spark):
    from plantlake.operators.conform import tag_source
    from plantlake.plans.production import clean_table

    df = spark.createDataFrame([(" A ", None), ("b", None)], "`Valor X` string, `Vacía` string")
    tagged = tag_source(df, "s1")
    assert {r.origen_datos for r in tagged.collect()} == {"s1"}
    cleaned = clean_table(tagged)
    assert cleaned.columns == ["valor_x", "origen_datos"]
    assert sorted(r.valor_x for r in cleaned.collect()) == ["a", "b"]


def test_quarantine_sides_partition_the_input(spark, tmp):
    import datetime as dt
    from decimal import Decimal

    from plantlake.operators.quality import loadable_rows, quarantined_rows, write_classified

    t = dt.datetime(2025, 5, 1)
    rows = [(None, Decimal("1")), (dt.datetime(2024, 12, 31, 23), Decimal("1")), (t, None), (t, Decimal("0")),
            (t, Decimal("-2")), (t, Decimal("3")), (t, Decimal("3")), (dt.datetime(2026, 12, 31, 23, 59), Decimal("1"))]
    df = spark.createDataFrame(rows, "fechaproduccion timestamp_ntz, kilos_netos decimal(13,3)")
    write_classified(df, f"{tmp}/q")
    held = sorted((r.motivo, str(r.kilos_netos)) for r in quarantined_rows(spark, f"{tmp}/q").collect())
    assert held == [("fecha_fuera_de_rango", "1.000"), ("fecha_nula", "1.000"), ("kilos_no_positivos", "-2.000"),
                    ("kilos_no_positivos", "0.000"), ("kilos_nulos", "None")]
    assert loadable_rows(spark, f"{tmp}/q").count() == 3


def test_schema_validation_reports_and_stops(spark):
    from plantlake.operators.quality import assert_loadable, validate_schema

    # made-up extract: production time stored as text, two values unreadable, no process column
    bad = spark.createDataFrame(
        [("2025-01-02 10:00:00", "a", "x"), ("31/01/2025", "b", "y"), ("nope", None, "z"), (None, "c", "w")],
        "` FechaProduccion ` string, Calidad string, extra string",
    )
    ok = spark.createDataFrame([], "fechaproduccion timestamp_ntz, calidad string, tipoproceso string, bap string")
    rows = {(r.origen_datos, r.column_name): r for r in validate_schema([("s1", bad), ("s2", ok)]).collect()}
    f = rows[("s1", "fechaproduccion")]
    assert (f.status, f.required, f.actual_type, f.bad_values) == ("wrong_type", True, "string", 2)
    assert rows[("s1", "tipoproceso")].status == "missing" and rows[("s1", "tipoproceso")].bad_values is None
    assert rows[("s1", "extra")].status == "unexpected"
    assert rows[("s2", "bap")].status == "ok" and rows[("s2", "bap")].bad_values == 0
    assert rows[("s2", "producto")].status == "missing" and not rows[("s2", "producto")].required
    with pytest.raises(ValueError, match="fechaproduccion"):
        assert_loadable([("s1", bad)])
    assert_loadable([("s2", ok)])


def test_decimals_that_no_type_holds_stop_the_union(spark):
    wide = spark.sql("SELECT CAST(repeat('9', 38) AS DECIMAL(38,0)) AS x")
    with pytest.raises(TypeError, match="x"):
        union_sources([("a", wide), ("b", spark.sql("SELECT CAST(0.5 AS DECIMAL(38,10)) AS x"))])
