"""Rule expressions on hand-made values, including the awkward ones."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plantlake.functions.rules import categorize_keywords
from plantlake.functions.text import normalize_name
from plantlake.operators.conform import normalize_strings
from plantlake.operators.enrich import FISH_PROCESSING_RULES, enrich_production

RULES = FISH_PROCESSING_RULES


def enrich_one(spark, **raw):
    cols = {"fechaproduccion": None, "calidad": None, "tipoproceso": None, "bap": None,
            "producto": None, "presentacionmp": None}
    cols.update(raw)
    schema = ", ".join(f"{k} string" for k in cols)
    df = normalize_strings(spark.createDataFrame([tuple(cols.values())], schema))
    return enrich_production(df).first()


@pytest.mark.parametrize(
    "raw,expected",
    [(" PREMIUM ", "premium"), ("premium a", "no premium"), (None, "no premium"), ("Premium ", "no premium")],
)
def test_quality_flag(spark, raw, expected):
    assert enrich_one(spark, calidad=raw).calidad2 == expected


@pytest.mark.parametrize(
    "raw,expected",
    [("Reempaque", "reproceso"), ("RECEPCION", "reproceso"), ("Almacenaje ", "almacenamiento"),
     ("Preproceso", "preproceso"), (None, None), ("Re-proceso", "reproceso"), ("proceso\t", "proceso\t")],
)
def test_process_recode(spark, raw, expected):
    assert enrich_one(spark, tipoproceso=raw).tipoproceso2 == expected


@pytest.mark.parametrize(
    "raw,expected",
    [("BAP-4", "bap4"), ("N/A", "desconocido"), ("None", "desconocido"), ("BAP-3", "bap-3"),
     ("  ", ""), (None, None), ("BAP-4 ", "bap-4 ")],
)
def test_certification_map(spark, raw, expected):
    assert enrich_one(spark, bap=raw).bap2 == expected


@pytest.mark.parametrize(
    "raw,expected",
    [("Ahumado Trim E", "TRIM E"), ("Sliced ahumado", "SLICE"), ("Trim entero", "TRIM E"),
     ("Chocolate", "COLAS"), ("Collar", "RESIDUOS"), ("PORCIÓN 6 oz", "PORCIÓN"), ("B&P bloque", "B&P"),
     ("Filete Trim B", "OTRO"), (None, "OTRO"), ("", "OTRO")],
)
def test_product_category(spark, raw, expected):
    assert enrich_one(spark, producto=raw).producto_categoria == expected


@pytest.mark.parametrize(
    "raw,expected",
    [("HG Fresco ", 0.84), ("Filete Trim E Ahumado Congelad", 0.55), ("Filete Trim E Ahumado Congelado", None),
     ("Entero con vísceras", None), (None, None)],
)
def test_yield_factor(spark, raw, expected):
    assert enrich_one(spark, presentacionmp=raw).factor_rendimiento == expected


@pytest.mark.parametrize("raw", ["31/01/2025", "2025-02-30", "not a date"])
def test_bad_date_text_gives_null(spark, raw):
    assert enrich_one(spark, fechaproduccion=raw).fechaproduccion is None


def test_empty_keyword_rejected():
    with pytest.raises(ValueError):
        categorize_keywords(F.col("x"), [("A", ("",))])


def first_match(text, categories, default="OTRO"):
    if text is None:
        return default
    for label, words in categories:
        if any(w in text for w in words):
            return label
    return default


alphabet = st.sampled_from(list("abehilnoprstcgmdzáó &"))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet, max_size=18)), min_size=1, max_size=30))
def test_categorizer_agrees_with_first_match_loop(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "producto string")
    got = [r[0] for r in df.select(categorize_keywords(F.col("producto"), RULES.categories)).collect()]
    assert got == [first_match(t, RULES.categories) for t in texts]


@given(st.text(st.sampled_from(list("aB Ñ._-é\t")), max_size=12))
def test_name_rule_is_idempotent_and_case_blind(name):
    once = normalize_name(name)
    assert normalize_name(once) == once
    assert normalize_name(name.upper()) == normalize_name(name.lower())
