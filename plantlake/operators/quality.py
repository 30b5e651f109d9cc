"""Data-quality operators: NULL audits, empty-column pruning, schema checks, profiles,
quarantine, duplicate measures and repeatable samples.

Audits are single global or per-site aggregates (partial + final HashAggregate), so
they bring back one small row per site or column, never the data.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantlake.functions.text import col, normalize_name
from plantlake.operators.conform import TAG, Sources, as_items

log = logging.getLogger(__name__)

FIRST_ROWS = 1000
"""Rows in which most columns already show a value."""


def count_non_null(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name`` and ``non_null`` (non-NULL values), in one pass.

    '', NaN and texts such as 'n/a' count as values.
    """
    counts = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.count(col(name)).alias("non_null"))
            for name in df.columns
        ]
    )
    return df.agg(counts.alias("c")).select(F.inline("c"))


def empty_columns(df: DataFrame, keep: Iterable[str] = (TAG,)) -> list[str]:
    """Names of unprotected columns that are NULL in every row.

    Most columns show a value in the first rows. Each other one is searched for a value
    until one is found; Parquet statistics let Spark skip what holds only NULLs.
    """
    protected = {k.lower() for k in keep}
    candidates = [c for c in df.columns if c.lower() not in protected]
    if not candidates:
        return []
    first = df.select(*[col(c).isNotNull().alias(f"c{i}") for i, c in enumerate(candidates)]).limit(FIRST_ROWS)
    row = first.agg(*[F.max(f"c{i}").alias(f"c{i}") for i in range(len(candidates))]).first()
    unseen = [c for i, c in enumerate(candidates) if not row[f"c{i}"]]
    return [c for c in unseen if df.where(col(c).isNotNull()).select(F.lit(1)).isEmpty()]


def drop_empty_columns(df: DataFrame, keep: Iterable[str] = (TAG,)) -> DataFrame:
    """Drop unprotected columns that are NULL in every row, warning with their names.

    The output schema depends on the data, so this runs one audit job. With zero rows
    every unprotected column is dropped.
    """
    names = empty_columns(df, keep)
    if names:
        log.warning("dropping %d columns that are NULL in every row: %s", len(names), names)
    return df.drop(*names) if names else df


def empty_column_report(
    df: DataFrame,
    sites: Sequence[str],
    keep: Iterable[str] = (TAG,),
    tag: str = TAG,
) -> DataFrame:
    """Per site and column: non-NULL rows and whether the column is dropped as empty.

    One grouped aggregate brings back one row per site; a column is dropped when it is
    NULL in every row of all sites and is not protected. Warns naming dropped columns.
    The report has one row per site and column, so its size is bounded by the schema.
    """
    protected = {k.lower() for k in keep} | {tag.lower()}
    columns = [c for c in df.columns if c != tag]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count(col(c)).alias(f"c{i}") for i, c in enumerate(columns)]
    per_site = {r[tag]: r for r in df.groupBy(tag).agg(*aggs).collect()}
    totals = {c: sum(int(r[f"c{i}"]) for r in per_site.values()) for i, c in enumerate(columns)}
    dropped = {c for c in columns if totals[c] == 0 and c.lower() not in protected}
    if dropped:
        log.warning("columns NULL at every site, dropped: %s", sorted(dropped))
    rows = []
    for site in sites:
        r = per_site.get(site)
        rows.append((site, tag, 0 if r is None else int(r["n_rows"]), False))
        for i, c in enumerate(columns):
            rows.append((site, c, 0 if r is None else int(r[f"c{i}"]), c in dropped))
    schema = f"{tag} string, column_name string, non_null_rows bigint, dropped boolean"
    return df.sparkSession.createDataFrame(rows, schema)


# --- schema validation -------------------------------------------------------------


@dataclass(frozen=True)
class Expected:
    """One expected column: normalized name, Spark type name to read it as, and whether
    the load needs it."""

    name: str
    type: str
    required: bool


PRODUCTION_SCHEMA: tuple[Expected, ...] = (
    Expected("fechaproduccion", "timestamp", True),
    Expected("calidad", "string", True),
    Expected("tipoproceso", "string", True),
    Expected("bap", "string", False),
    Expected("producto", "string", False),
    Expected("presentacionmp", "string", False),
)

_PASSING = {
    "timestamp": (T.TimestampType, T.TimestampNTZType),
    "string": (T.StringType, T.VarcharType, T.CharType),
    "date": (T.DateType,),
    "double": (T.DoubleType, T.FloatType),
}


def _passes(actual: T.DataType, expected: str) -> bool:
    return isinstance(actual, _PASSING.get(expected, ()))


def validate_schema(
    sources: Sources, expected: Sequence[Expected] = PRODUCTION_SCHEMA, tag: str = TAG
) -> DataFrame:
    """One row per site and normalized column that is expected or present.

    ``status`` is ok, wrong_type, missing or unexpected; ``bad_values`` counts non-NULL
    values of a wrongly typed column that cannot be read as the expected type (one
    aggregate per site, only over wrongly typed columns), 0 for ok, NULL otherwise.
    """
    items = as_items(sources)
    spark = items[0][1].sparkSession
    want = {e.name: e for e in expected}
    parts = []
    schema = (
        f"{tag} string, column_name string, status string, required boolean, "
        "actual_type string, bad_values bigint"
    )
    for label, df in items:
        present = {normalize_name(f.name): f for f in df.schema.fields}
        static_rows = []
        checks = []
        for e in expected:
            f = present.get(e.name)
            if f is None:
                static_rows.append((label, e.name, "missing", e.required, None, None))
            elif _passes(f.dataType, e.type):
                static_rows.append((label, e.name, "ok", e.required, f.dataType.simpleString(), 0))
            else:
                checks.append((e, f))
        for norm, f in present.items():
            if norm not in want:
                static_rows.append((label, norm, "unexpected", False, f.dataType.simpleString(), None))
        parts.append(spark.createDataFrame(static_rows, schema))
        if checks:
            structs = [
                F.struct(
                    F.lit(label).alias(tag),
                    F.lit(e.name).alias("column_name"),
                    F.lit("wrong_type").alias("status"),
                    F.lit(e.required).alias("required"),
                    F.lit(f.dataType.simpleString()).alias("actual_type"),
                    F.count_if(col(f.name).isNotNull() & col(f.name).try_cast(e.type).isNull())
                    .cast("bigint")
                    .alias("bad_values"),
                )
                for e, f in checks
            ]
            parts.append(df.agg(F.array(*structs).alias("a")).select(F.inline("a")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assert_loadable(sources: Sources, expected: Sequence[Expected] = PRODUCTION_SCHEMA) -> None:
    """Stop the load when a required column is missing or wrongly typed (schema only,
    no Spark job)."""
    problems = []
    for label, df in as_items(sources):
        present = {normalize_name(f.name): f for f in df.schema.fields}
        for e in expected:
            if not e.required:
                continue
            f = present.get(e.name)
            if f is None:
                problems.append(f"{label}: required column {e.name!r} is missing")
            elif not _passes(f.dataType, e.type):
                problems.append(
                    f"{label}: required column {e.name!r} is {f.dataType.simpleString()}, "
                    f"expected {e.type}"
                )
    if problems:
        raise ValueError("sources not loadable: " + "; ".join(problems))


# --- profiles -----------------------------------------------------------------------


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: rows, NULLs, distinct non-NULL values and, for text, the
    shortest and longest value in characters.

    Every row is turned into narrow (column index, value as text) pairs, counted per
    pair (combined map-side, so repeated and hot values collapse before the shuffle),
    then summed per column. One scan; distinct counts are exact.
    """
    fields = df.schema.fields
    pairs = F.array(
        *[F.struct(F.lit(i).alias("i"), col(f.name).cast("string").alias("v")) for i, f in enumerate(fields)]
    )
    counted = (
        df.select(F.explode(pairs).alias("p"))
        .select("p.i", "p.v")
        .groupBy("i", "v")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    text = [i for i, f in enumerate(fields) if isinstance(f.dataType, T.StringType)]
    length = F.when(F.col("i").isin(text), F.char_length("v"))
    names = F.create_map(*[x for i, f in enumerate(fields) for x in (F.lit(i), F.lit(f.name))])
    per_column = counted.groupBy("i").agg(
        F.sum("c").alias("n_rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("c"))).alias("n_null"),
        F.count("v").alias("n_distinct"),
        F.min(length).cast("int").alias("min_len"),
        F.max(length).cast("int").alias("max_len"),
    )
    # one row per column even when the table has no rows (both sides have one row per column)
    every = df.sparkSession.range(len(fields)).select(F.col("id").cast("int").alias("i"))
    zero = F.lit(0).cast("bigint")
    return every.join(F.broadcast(per_column), "i", "left").select(
        names[F.col("i")].alias("column_name"),
        F.coalesce("n_rows", zero).alias("n_rows"),
        F.coalesce("n_null", zero).alias("n_null"),
        F.coalesce("n_distinct", zero).alias("n_distinct"),
        "min_len",
        "max_len",
    )


# --- quarantine ---------------------------------------------------------------------


def quarantine_reason(
    date_col: Column, weight_col: Column, start: str, end: str
) -> Column:
    """First reason a production row cannot be loaded, or NULL when it can."""
    d = date_col.cast("date")
    return (
        F.when(date_col.isNull(), F.lit("fecha_nula"))
        .when((d < F.lit(start).cast("date")) | (d > F.lit(end).cast("date")), F.lit("fecha_fuera_de_rango"))
        .when(weight_col.isNull(), F.lit("kilos_nulos"))
        .when(weight_col <= 0, F.lit("kilos_no_positivos"))
    )


def classify_rows(
    df: DataFrame,
    start: str = "2025-01-01",
    end: str = "2026-12-31",
    date_col: str = "fechaproduccion",
    weight_col: str = "kilos_netos",
) -> DataFrame:
    """Every row with ``motivo``: the first reason it cannot be loaded, NULL if it can."""
    return df.withColumn("motivo", quarantine_reason(col(date_col), col(weight_col), start, end))


def write_classified(df: DataFrame, path: str, **bounds) -> None:
    """Write every row once, partitioned by its quarantine reason (NULL = loadable)."""
    classify_rows(df, **bounds).write.mode("overwrite").partitionBy("motivo").parquet(path)


def loadable_rows(spark, path: str) -> DataFrame:
    """Rows of a classified table that passed every check, unchanged."""
    return spark.read.parquet(path).where(F.col("motivo").isNull()).drop("motivo")


def quarantined_rows(spark, path: str) -> DataFrame:
    """Rows of a classified table held back, with their reason."""
    return spark.read.parquet(path).where(F.col("motivo").isNotNull())


# --- duplicates and samples ---------------------------------------------------------


def duplicate_report(
    sources: Sources,
    id_col: str = "idregistro",
    row_key: Sequence[str] | None = None,
    tag: str = TAG,
) -> DataFrame:
    """Per source: rows, distinct rows, distinct record ids, ids with 2+ distinct rows.

    ``row_key`` names columns that identify a distinct row when the source promises that
    rows equal on them are copies; the distinct step then shuffles only those columns.
    Without it every column is compared (NULL equal to NULL).
    """
    parts = []
    for label, df in as_items(sources):
        key = list(row_key) if row_key else df.columns
        distinct_rows = df.groupBy(*[col(k) for k in key]).agg(F.count(F.lit(1)).alias("n"))
        per_id = distinct_rows.groupBy(col(id_col)).agg(
            F.count(F.lit(1)).alias("versions"), F.sum("n").alias("rows")
        )
        parts.append(
            per_id.agg(
                F.lit(label).alias(tag),
                F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("n_rows"),
                F.coalesce(F.sum("versions"), F.lit(0)).cast("bigint").alias("n_distinct_rows"),
                F.count(col(id_col)).alias("n_records"),
                F.count_if((F.col("versions") >= 2) & col(id_col).isNotNull())
                .cast("bigint")
                .alias("n_records_multi"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sample_records(
    df: DataFrame,
    key: Sequence[str],
    fraction: float,
    seed: int,
) -> DataFrame:
    """Keep every row of the records whose hash of (seed, key) falls under ``fraction``.

    The choice depends only on the seed and the record key, never on partitioning or
    order, and adding new records does not change the choice for old ones. No shuffle.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be within [0, 1]")
    bits = 1 << 53
    h = F.xxhash64(F.lit(int(seed)), *[col(k) for k in key])
    u = F.pmod(h, F.lit(bits)).cast("double") / float(bits)
    return df.where(u < F.lit(float(fraction)))


def count_rows_and_width(sources: Mapping[str, DataFrame] | Sequence[tuple[str, DataFrame]],
                         tag: str = TAG) -> DataFrame:
    """Per source: label, column count (from the schema) and row count (one job)."""
    parts = []
    for label, df in as_items(sources):
        log.info("source %s opened with %d columns", label, len(df.columns))
        parts.append(
            df.agg(
                F.lit(label).alias(tag),
                F.lit(len(df.columns)).cast("int").alias("n_columns"),
                F.count(F.lit(1)).alias("n_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
