"""Full refresh: sources to silver, silver to gold, the calendar, and publication.

The refresh writes silver, reads it back as the input of enrichment (cutting the
lineage to the sources), then publishes gold and the calendar. Every write replaces
its table in full through Spark's commit protocol, so a rerun after a stop starts
from the top and leaves exactly the tables of an uninterrupted run.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from plantlake.operators.calendar import DEFAULT_START, DEFAULT_ZONE, calendar_dimension
from plantlake.operators.conform import Sources, as_items, normalize_each, normalize_strings, union_sources
from plantlake.operators.enrich import FISH_PROCESSING_RULES, ProductionRules, enrich_production
from plantlake.operators.quality import assert_loadable, empty_columns
from plantlake.plans.production import SILVER_KEEP
from plantlake.sources.files import scan_parquet, write_counted

log = logging.getLogger(__name__)

STAGES = ("silver", "gold", "calendar")


@dataclass
class RefreshResult:
    gold: DataFrame
    silver: DataFrame
    calendar: DataFrame
    metrics: list[dict]


def _norm_path(p: str) -> str:
    p = p.rstrip("/")
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
    return p


def _input_files(df: DataFrame) -> list[str]:
    try:
        return list(df.inputFiles())
    except Exception:
        return []


def _guard_paths(items, targets: Sequence[str]) -> None:
    read = set()
    for _, df in items:
        read.update(_norm_path(f) for f in _input_files(df))
    for t in targets:
        t = _norm_path(t)
        if any(f == t or f.startswith(t + "/") for f in read):
            raise ValueError(f"refusing to write to {t}: a source is read from there")


def refresh_all(
    sources: Sources,
    silver_path: str,
    publish_uri: str,
    as_of: str | None = None,
    rules: ProductionRules = FISH_PROCESSING_RULES,
    calendar_start: str = DEFAULT_START,
    zone: str = DEFAULT_ZONE,
    stages: Sequence[str] = STAGES,
    cache_sources: bool | None = None,
) -> RefreshResult:
    """Read every source whole, write silver, enrich it to gold, build the calendar and
    publish gold and calendar under ``publish_uri``.

    Required columns are checked before the first write, and no target may be a
    location a source is read from. The empty-column audit and the silver write both
    read the sources; when a source is not a file table (a database, say) the conformed
    union is cached (memory and disk) between the two, so the source is read once, and
    released in all cases, leaving nothing cached. ``cache_sources`` forces either way.
    """
    items = as_items(sources)
    spark = items[0][1].sparkSession
    assert_loadable(items)
    gold_path = f"{publish_uri.rstrip('/')}/gold"
    calendar_path = f"{publish_uri.rstrip('/')}/calendar"
    _guard_paths(items, [silver_path, gold_path, calendar_path])
    metrics: list[dict] = []
    if cache_sources is None:
        cache_sources = any(not _input_files(df) for _, df in items)
    if "silver" in stages:
        united = union_sources(normalize_each(items))
        if cache_sources:
            united = united.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            empty = empty_columns(united, SILVER_KEEP)
            if empty:
                log.warning("dropping %d columns that are NULL in every row: %s", len(empty), empty)
            silver_df = normalize_strings(united.drop(*empty))
            metrics.append(write_counted(silver_df, silver_path, "silver"))
        finally:
            if cache_sources:
                united.unpersist()
    silver_back = scan_parquet(spark, silver_path)
    gold = enrich_production(silver_back, rules)
    if "gold" in stages:
        metrics.append(write_counted(gold, gold_path, "gold"))
    cal = calendar_dimension(spark, calendar_start, as_of, zone)
    if "calendar" in stages:
        metrics.append(write_counted(cal, calendar_path, "calendar"))
    return RefreshResult(
        gold=scan_parquet(spark, gold_path) if "gold" in stages else gold,
        silver=silver_back,
        calendar=scan_parquet(spark, calendar_path) if "calendar" in stages else cal,
        metrics=metrics,
    )
