"""Business rules compiled to Spark Column expressions (all JVM-side, codegen friendly)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag_equals(c: Column, value: str, yes: str, no: str) -> Column:
    """Two-way label: ``yes`` when ``c`` equals ``value`` exactly, else ``no`` (NULL included)."""
    return F.when(c == F.lit(value), F.lit(yes)).otherwise(F.lit(no))


def recode_rules(c: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """First matching rule wins, else the input unchanged; NULL stays NULL.

    Each rule is ``(kind, pattern, result)`` with kind ``"prefix"`` or ``"equals"``.
    """
    expr = None
    for kind, pattern, result in rules:
        if kind == "prefix":
            cond = c.startswith(pattern)
        elif kind == "equals":
            cond = c == F.lit(pattern)
        else:
            raise ValueError(f"unknown rule kind {kind!r}; use 'prefix' or 'equals'")
        expr = F.when(cond, F.lit(result)) if expr is None else expr.when(cond, F.lit(result))
    return c if expr is None else expr.otherwise(c)


def _map_literal(mapping: Mapping[str, object]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def map_values(c: Column, mapping: Mapping[str, str]) -> Column:
    """Exact-key recode that keeps unmapped values; NULL stays NULL."""
    if not mapping:
        return c
    return F.coalesce(F.try_element_at(_map_literal(mapping), c), c)


def lookup_factor(c: Column, factors: Mapping[str, float]) -> Column:
    """Exact-key numeric lookup as DOUBLE; a miss or a NULL key gives NULL."""
    if not factors:
        return F.lit(None).cast("double")
    lit_map = _map_literal({k: float(v) for k, v in factors.items()})
    return F.try_element_at(lit_map, c).cast("double")


def categorize_keywords(
    c: Column, categories: Sequence[tuple[str, Sequence[str]]], default: str = "OTRO"
) -> Column:
    """First category (in the given order) having a keyword contained in the text.

    The test is a case-sensitive literal substring test with no word boundaries, so
    priority follows declaration order, not position in the text. NULL or no match
    gives ``default``. Empty keywords or keyword lists are rejected, as they would
    match every non-NULL value.
    """
    expr = None
    for label, keywords in categories:
        if not keywords or any(k == "" for k in keywords):
            raise ValueError(f"category {label!r} needs non-empty keywords")
        cond = None
        for k in keywords:
            term = c.contains(F.lit(k))
            cond = term if cond is None else (cond | term)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def cast_date(c: Column) -> Column:
    """Calendar date of a timestamp or date text; malformed values give NULL, never an error."""
    return c.try_cast("date")
