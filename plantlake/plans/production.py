"""Production flows: raw site tables to silver and gold."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame

from plantlake.operators.conform import (
    TAG,
    Sources,
    normalize_each,
    normalize_names,
    normalize_strings,
    union_sources,
)
from plantlake.operators.enrich import (
    FISH_PROCESSING_RULES,
    REQUIRED_COLUMNS,
    ProductionRules,
    enrich_production,
)
from plantlake.operators.quality import drop_empty_columns, empty_columns

log = logging.getLogger(__name__)

SILVER_KEEP = (TAG, *REQUIRED_COLUMNS)


def conform_sources(sources: Sources, tag: str = TAG) -> DataFrame:
    """Names normalized per site, sites united by name with the site tag, text cleaned.
    Lazy: no Spark job."""
    return normalize_strings(union_sources(normalize_each(sources), tag))


def clean_table(df: DataFrame, keep: Iterable[str] = (TAG,)) -> DataFrame:
    """Clean one (already united) table: names normalized, text trimmed of U+0020 and
    lower-cased, unprotected columns NULL in every row dropped (one audit job)."""
    return drop_empty_columns(normalize_strings(normalize_names(df)), keep)


def silver(
    sources: Sources,
    keep: Iterable[str] = SILVER_KEEP,
    drop_empty: bool = True,
    tag: str = TAG,
) -> DataFrame:
    """Silver rows: :func:`conform_sources`, then columns NULL in every row of all sites
    dropped (one audit job; ``keep`` is protected).

    ``drop_empty=False`` skips the audit when a caller only aggregates values: an
    all-NULL column changes no value, only the schema.
    """
    united = union_sources(normalize_each(sources), tag)
    if not drop_empty:
        return normalize_strings(united)
    # trimming and lower-casing never change whether a value is NULL, so the audit
    # counts over the aligned union and skips the per-row string work
    empty = empty_columns(united, keep)
    if empty:
        log.warning("dropping %d columns that are NULL in every row: %s", len(empty), empty)
    return normalize_strings(united.drop(*empty))


def prepare_production(
    sources: Sources,
    rules: ProductionRules = FISH_PROCESSING_RULES,
    drop_empty: bool = True,
    tag: str = TAG,
) -> DataFrame:
    """Raw site tables to gold: unite, clean, drop empty columns, enrich.

    One gold row per input row; the three required columns are kept even when empty.
    """
    return enrich_production(silver(sources, drop_empty=drop_empty, tag=tag), rules)
