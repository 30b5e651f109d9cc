"""Conforming site tables: lineage tag, name rule, type alignment, union and text cleaning.

Everything here is a lazy projection or union; nothing triggers a Spark job.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantlake.functions.text import clean_text, col, normalize_name

log = logging.getLogger(__name__)

TAG = "origen_datos"

Sources = Mapping[str, DataFrame] | Sequence[tuple[str, DataFrame]]


def as_items(sources: Sources) -> list[tuple[str, DataFrame]]:
    """Named sources as an ordered list of ``(label, DataFrame)``."""
    items = list(sources.items()) if isinstance(sources, Mapping) else list(sources)
    if not items:
        raise ValueError("at least one source DataFrame is required")
    return items


def tag_source(df: DataFrame, label: str, column: str = TAG) -> DataFrame:
    """Add (or overwrite) a constant lineage column holding the source label."""
    return df.withColumn(column, F.lit(label))


def name_map(df: DataFrame) -> list[tuple[str, str]]:
    """``(original, normalized)`` for every column; two columns normalizing alike are an error."""
    seen: dict[str, str] = {}
    pairs = []
    for name in df.columns:
        norm = normalize_name(name)
        if norm in seen:
            raise ValueError(
                f"columns {seen[norm]!r} and {name!r} both normalize to {norm!r}"
            )
        seen[norm] = name
        pairs.append((name, norm))
    return pairs


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column by the silver naming rule; dotted names are taken literally."""
    return df.select(*[col(orig).alias(norm) for orig, norm in name_map(df)])


def normalize_strings(df: DataFrame) -> DataFrame:
    """Trim U+0020 and lower-case every STRING column; other columns are unchanged."""
    return df.select(
        *[
            (clean_text(col(f.name)) if isinstance(f.dataType, T.StringType) else col(f.name)).alias(
                f.name
            )
            for f in df.schema.fields
        ]
    )


_INTEGRAL_DIGITS = {
    T.ByteType: 3,
    T.ShortType: 5,
    T.IntegerType: 10,
    T.LongType: 20,
}
_INTEGRAL_RANK = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]


def _is_textual(t: T.DataType) -> bool:
    return isinstance(t, (T.StringType, T.VarcharType, T.CharType))


def unify_types(name: str, types: Iterable[T.DataType]) -> T.DataType:
    """Type a column gets when sources disagree.

    Text wins over numbers, dates and times (values are written out as text rather than
    parsed, so '007' keeps its zeros); integers and decimals widen to a decimal that holds
    every value; any floating type gives DOUBLE; dates and timestamps widen to timestamps.
    Anything else (for example BOOLEAN against INT) is an error naming the column.
    """
    distinct: list[T.DataType] = []
    for t in types:
        if t not in distinct:
            distinct.append(t)
    if len(distinct) == 1:
        return distinct[0]
    if any(_is_textual(t) for t in distinct):
        if all(_is_textual(t) or isinstance(t, (T.NumericType, T.DateType, T.TimestampType,
                                                    T.TimestampNTZType, T.BooleanType))
               for t in distinct):
            return T.StringType()
    elif all(isinstance(t, T.NumericType) for t in distinct):
        if any(isinstance(t, (T.FloatType, T.DoubleType)) for t in distinct):
            return T.DoubleType()
        if all(type(t) in _INTEGRAL_DIGITS for t in distinct):
            return max(distinct, key=lambda t: _INTEGRAL_RANK.index(type(t)))
        scale = 0
        whole = 0
        for t in distinct:
            if isinstance(t, T.DecimalType):
                scale = max(scale, t.scale)
                whole = max(whole, t.precision - t.scale)
            else:
                whole = max(whole, _INTEGRAL_DIGITS[type(t)])
        if whole + scale > 38:
            raise TypeError(
                f"column {name!r} has no decimal type that holds the values of every source: "
                + ", ".join(t.simpleString() for t in distinct)
            )
        return T.DecimalType(whole + scale, scale)
    elif all(isinstance(t, (T.DateType, T.TimestampType, T.TimestampNTZType)) for t in distinct):
        if any(isinstance(t, T.TimestampType) for t in distinct):
            return T.TimestampType()
        return T.TimestampNTZType()
    raise TypeError(
        f"column {name!r} has incompatible types across sources: "
        + ", ".join(t.simpleString() for t in distinct)
    )


def _cast(c, source: T.DataType, target: T.DataType):
    return c if source == target else c.cast(target)


def united_schema(items: Sequence[tuple[str, DataFrame]], tag: str = TAG) -> list[tuple[str, T.DataType]]:
    """Names and types of the union of tagged sources, in union order.

    The first source's columns come first, then the tag, then columns new in later
    sources. Names match ignoring case; the first spelling is kept.
    """
    order: list[str] = []
    spelled: dict[str, str] = {}
    types: dict[str, list[T.DataType]] = {}
    for label, df in items:
        seen_here: dict[str, str] = {}
        fields = [f for f in df.schema.fields if f.name.lower() != tag.lower()]
        fields.append(T.StructField(tag, T.StringType(), False))
        for f in fields:
            key = f.name.lower()
            if key in seen_here:
                raise ValueError(
                    f"source {label!r} has columns {seen_here[key]!r} and {f.name!r} "
                    "that match by name ignoring case"
                )
            seen_here[key] = f.name
            if key not in spelled:
                spelled[key] = f.name
                order.append(key)
                types[key] = []
            types[key].append(f.dataType)
    return [(spelled[k], unify_types(spelled[k], types[k])) for k in order]


def union_sources(sources: Sources, tag: str = TAG) -> DataFrame:
    """N-way UNION ALL of tagged sources aligned by name (ignoring case).

    Duplicates survive; a column a source lacks is NULL in its rows; types are aligned
    explicitly (see :func:`unify_types`) so the result does not depend on ANSI mode.
    No sources is a ``ValueError``.
    """
    items = as_items(sources)
    schema = united_schema(items, tag)
    aligned = []
    for label, df in items:
        by_key = {f.name.lower(): f for f in df.schema.fields if f.name.lower() != tag.lower()}
        log.info("uniting source %s with %d columns", label, len(df.columns))
        exprs = []
        for name, target in schema:
            key = name.lower()
            if key == tag.lower():
                exprs.append(F.lit(label).cast(target).alias(name))
            elif key in by_key:
                f = by_key[key]
                exprs.append(_cast(col(f.name), f.dataType, target).alias(name))
            else:
                exprs.append(F.lit(None).cast(target).alias(name))
        aligned.append(df.select(*exprs))
    return reduce(DataFrame.union, aligned)


def normalize_each(sources: Sources) -> list[tuple[str, DataFrame]]:
    """Apply the naming rule to each source before uniting, so spellings such as 'a b'
    at one site and 'a_b' at another merge into one column."""
    return [(label, normalize_names(df)) for label, df in as_items(sources)]
