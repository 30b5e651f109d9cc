"""Production enrichment: rule-driven columns added in one projection, no shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlake.functions.rules import (
    cast_date,
    categorize_keywords,
    flag_equals,
    lookup_factor,
    map_values,
    recode_rules,
)


@dataclass(frozen=True)
class ProductionRules:
    """Rule tables for enriching production records.

    Keys and keywords apply to normalized text (trimmed of U+0020, lower-case).
    Categories are an ordered sequence: the first category with a keyword inside the
    text wins, so declaration order is priority.
    """

    premium_label: str = "premium"
    premium_yes: str = "premium"
    premium_no: str = "no premium"
    process_rules: Sequence[tuple[str, str, str]] = ()
    certification_map: Mapping[str, str] = field(default_factory=dict)
    categories: Sequence[tuple[str, Sequence[str]]] = ()
    default_category: str = "OTRO"
    yield_factors: Mapping[str, float] = field(default_factory=dict)


# Rule preset of the three fish-processing sites. The values are the business
# vocabulary the reports are built on and must stay exactly as written.
FISH_PROCESSING_RULES = ProductionRules(
    premium_label="premium",
    # process recoding, tried in order: any value starting with "re" is a reprocess
    # (including "recepcion"), then the old storage name is renamed
    process_rules=(
        ("prefix", "re", "reproceso"),
        ("equals", "almacenaje", "almacenamiento"),
    ),
    # certification codes: normalized source value -> reported value
    certification_map={
        "bap-4": "bap4",
        "n/a": "desconocido",
        "none": "desconocido",
    },
    # product categories in priority order: label, keywords
    categories=(
        ("TRIM E", ("trim e",)),
        ("TRIM D", ("trim d",)),
        ("TRIM C", ("trim c",)),
        ("TRIM A", ("trim a",)),
        ("LOIN", ("loin",)),
        ("HON", ("hon",)),
        ("HG", ("hg",)),
        ("ENTERO", ("entera", "entero")),
        ("PORCIÓN", ("porcion", "porción")),
        ("SLICE", ("slice",)),
        ("SHIO HARAMI", ("shio harami", "harami")),
        ("AHUMADO", ("ahumado",)),
        ("B&P", ("bit and pieces", "bits and pieces", "b&p", "bit", "bits")),
        ("OVAS", ("ova",)),
        ("COLAS", ("cola",)),
        ("SUBPRODUCTOS", ("recorte", "pulpa", "trozos")),
        ("RESIDUOS", ("residuo", "desecho", "piso", "collar", "esquelon")),
    ),
    default_category="OTRO",
    # standard yield factor per raw-material presentation; the key ending in
    # "congelad" is spelled that way in the source vocabulary
    yield_factors={
        "entero con visceras": 0.98,
        "filete con piel pbi congelado": 0.63,
        "filete con piel pbo congelado": 0.63,
        "filete con piel pbo fresco": 0.63,
        "filete pbo": 0.63,
        "filete pbo c/piel fco.": 0.63,
        "filete pbo c/piel iqf": 0.63,
        "filete pbo c/piel ivp": 0.63,
        "filete pbo s/piel fco.": 0.63,
        "filete pbo s/piel ivp": 0.63,
        "filete sin piel pbo congelado": 0.61,
        "filete trim d congelado": 0.60,
        "filete trim d fresco": 0.60,
        "filete trim e congelado": 0.58,
        "filete trim e ahumado congelad": 0.55,
        "hg congelado": 0.84,
        "hg fco": 0.84,
        "hg fco eviscerado": 0.84,
        "hg fresco": 0.84,
        "hon congelado": 0.84,
        "ovas congeladas": 0.18,
        "ovas congeladas (37875)": 0.18,
        "b&p congelado": 0.50,
        "bit&pieces": 0.50,
        "porcion con piel congelado": 0.55,
        "sliced ahumado": 0.52,
    },
)

REQUIRED_COLUMNS = ("fechaproduccion", "calidad", "tipoproceso")


def optional_derivations(rules: ProductionRules) -> dict[str, tuple[str, Callable[[Column], Column]]]:
    """Derived columns that exist only when their input column does: name -> (input, rule)."""
    return {
        "bap2": ("bap", lambda c: map_values(c, rules.certification_map)),
        "producto_categoria": (
            "producto",
            lambda c: categorize_keywords(c, rules.categories, rules.default_category),
        ),
        "factor_rendimiento": ("presentacionmp", lambda c: lookup_factor(c, rules.yield_factors)),
    }


def required_derivations(columns: Sequence[str], rules: ProductionRules) -> dict[str, Column]:
    """The production date and the quality and process columns every gold row gets."""
    missing = [c for c in REQUIRED_COLUMNS if c not in set(columns)]
    if missing:
        raise ValueError(f"enrichment needs columns {missing}, present: {sorted(columns)}")
    return {
        "fechaproduccion": cast_date(F.col("fechaproduccion")),
        "calidad2": flag_equals(F.col("calidad"), rules.premium_label, rules.premium_yes, rules.premium_no),
        "tipoproceso2": recode_rules(F.col("tipoproceso"), rules.process_rules),
    }


def derivations(columns: Sequence[str], rules: ProductionRules) -> dict[str, Column]:
    """Every derived gold column for the columns present, in gold's column order."""
    out = required_derivations(columns, rules)
    for name, (src, fn) in optional_derivations(rules).items():
        if src in set(columns):
            out[name] = fn(F.col(src))
    return out


def derive_if_present(df: DataFrame, rules: Mapping[str, tuple[str, Callable[[Column], Column]]]) -> DataFrame:
    """Add each derived column ``name -> (input, rule)`` only when ``input`` exists, all
    in one projection."""
    present = set(df.columns)
    return df.withColumns({name: fn(F.col(src)) for name, (src, fn) in rules.items() if src in present})


def enrich_production(df: DataFrame, rules: ProductionRules = FISH_PROCESSING_RULES) -> DataFrame:
    """Gold from silver: production time becomes its date; quality flag, process recode,
    certification recode, product category and yield factor are appended. Same rows,
    one projection after optimization, no shuffle; unknown columns pass through."""
    return derive_if_present(df.withColumns(required_derivations(df.columns, rules)), optional_derivations(rules))
