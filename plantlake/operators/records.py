"""Record versions: exact duplicates, the current version of each record, the state
at a past instant, and merging a change feed of inserts, partial updates and deletes.

Versions are thinned out before the shuffle, so that a record with very many versions
sends one row per task.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlake.functions.text import clean_text, col

log = logging.getLogger(__name__)

RECORD_KEY = ("origen_datos", "idregistro")
BLOCK = "_bloque"
# Record ids per storage partition: sites number records sequentially, so a block of
# consecutive ids holds records of similar age, and a partition stays bounded in size
# while the number of partitions grows with the data. Aim for 0.5-1 GB per block.
BLOCK_WIDTH = 1_000_000


def id_block(id_col: str, width: int = BLOCK_WIDTH) -> Column:
    """Storage block of a record id: ``floor(id / width)``."""
    return F.floor(F.col(id_col) / F.lit(width)).cast("bigint")


def dedupe_exact(df: DataFrame, copy_key: Sequence[str] | None = None) -> DataFrame:
    """Each distinct row once (NULL equal to NULL).

    Without ``copy_key`` every column is a grouping key of one hash aggregate (partial
    before the shuffle). ``copy_key`` names columns on which equal rows are promised to
    be copies, keeping the first row of each.
    """
    return df.dropDuplicates(list(copy_key)) if copy_key else df.dropDuplicates()


def latest_version(
    df: DataFrame, key: Sequence[str] = RECORD_KEY, order_col: str = "fechamodificacion"
) -> DataFrame:
    """One row per record: its row with the greatest ``order_col``."""
    newest = Window.partitionBy(*[col(k) for k in key]).orderBy(col(order_col).desc())
    return df.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).select(*[col(c) for c in df.columns])


def version_history(
    df: DataFrame, key: Sequence[str] = RECORD_KEY, order_col: str = "fechamodificacion"
) -> DataFrame:
    """Every distinct version of each record with the interval in which it was current.

    ``valid_from`` (included) is the version's ``order_col``, ``valid_to`` (excluded) that
    of the record's next version, NULL for the newest. Rows equal in key and
    ``order_col`` are copies, of which one stays.
    """
    following = F.lead(col(order_col)).over(Window.partitionBy(*[col(k) for k in key]).orderBy(col(order_col)))
    rows = df.withColumns({"valid_from": col(order_col), "valid_to": following})
    return rows.where(F.col("valid_to").isNull() | (F.col("valid_to") != F.col("valid_from")))


def as_of(
    df: DataFrame,
    instant: str,
    key: Sequence[str] = RECORD_KEY,
    order_col: str = "fechamodificacion",
) -> DataFrame:
    """Records as they stood at ``instant``: the latest version modified at or before it;
    records first modified later are absent."""
    t = F.lit(instant).cast(df.schema[order_col].dataType)
    return latest_version(df.where(col(order_col) <= t), key, order_col)


CHANGE_FIELDS = ("fechaproduccion", "calidad", "tipoproceso", "producto", "presentacionmp", "kilos_netos")


def normalize_changes(
    changes: DataFrame,
    fields: Sequence[str] = CHANGE_FIELDS,
    field_types: dict | None = None,
) -> DataFrame:
    """Change rows shaped for merging: a repeated change id taken once, text values
    trimmed of U+0020 and lower-cased, ids renamed to the record key."""
    out = changes.dropDuplicates(["cambio_id"])
    exprs = [
        F.col("origen_datos"),
        F.col("id_registro").alias("idregistro"),
        F.col("operacion"),
        F.col("fecha_cambio"),
        F.col("cambio_id"),
    ]
    for f in fields:
        c = F.col(f)
        if dict(out.dtypes)[f] == "string":
            c = clean_text(c)
        if field_types and f in field_types:
            c = c.cast(field_types[f])
        exprs.append(c.alias(f))
    return out.select(*exprs)


def _in_key_order(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Full outer join of tables with one row per key, split into ranges of keys. A join
    would split by hash; an aggregate takes the rows as they were split."""
    rows = left.unionByName(right, allowMissingColumns=True).repartitionByRange(*[col(k) for k in key])
    values = [name for name in rows.columns if name not in key]
    return rows.groupBy(*[col(k) for k in key]).agg(*[F.max(col(name)).alias(name) for name in values])


def apply_changes(
    base: DataFrame,
    changes: DataFrame,
    fields: Sequence[str] = CHANGE_FIELDS,
    key: Sequence[str] = RECORD_KEY,
    modified_col: str = "fechamodificacion",
    keep_deleted: bool = False,
    diagnostics: bool = False,
    in_key_order: bool = False,
) -> DataFrame:
    """Final state of every record after replaying normalized changes on ``base``.

    Changes apply in order of (fecha_cambio, cambio_id). 'I' replaces the record, 'U' on a
    present record replaces the fields whose new value is not NULL, 'D' removes it. One
    aggregate over the changes alone finds, per record, the last insert or delete and each
    field's last value since; the starting records, one row each, join it on their key.
    ``keep_deleted`` also returns absent records, marked ``_deleted``, and ``diagnostics``
    adds ``_in_base``, whether the record was in ``base``. With ``in_key_order`` each task
    returns records of neighbouring keys, ready to be written by block without another shuffle.
    """
    order = F.struct("fecha_cambio", "cambio_id")
    reset = F.col("operacion").isin("I", "D")
    typed = changes.withColumns({f: col(f).cast(base.schema[f].dataType) for f in fields})
    changed = typed.groupBy(*[col(k) for k in key]).agg(
        F.max_by("operacion", F.when(reset, order)).alias("_last_reset"),
        F.max("fecha_cambio").alias("_changed"),
        *[F.max_by(col(f), F.when(reset | col(f).isNotNull(), order)).alias(f"_new_{f}") for f in fields],
    )
    start = base.select(*[col(k) for k in key], *[col(f) for f in fields], col(modified_col), F.lit(True).alias("_in_base"))
    untouched = F.col("_last_reset").isNull()
    in_base = F.coalesce("_in_base", F.lit(False))
    pairs = _in_key_order(start, changed, key) if in_key_order else start.join(changed, list(key), "full_outer")
    state = pairs.select(
        *key,
        *[F.when(untouched, F.coalesce(f"_new_{f}", col(f))).otherwise(F.col(f"_new_{f}")).alias(f) for f in fields],
        F.coalesce("_changed", col(modified_col)).alias(modified_col),
        F.when(untouched, ~in_base).otherwise(F.col("_last_reset") == "D").alias("_deleted"),
        *([in_base.alias("_in_base")] if diagnostics else []),
    )
    # absent records stay as tombstones, for stores that replace whole partitions
    return state if keep_deleted else state.where(~F.col("_deleted")).drop("_deleted")


def changes_of_absent_records(changes: DataFrame, records: DataFrame, key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """Updates and deletes that name a record that does not exist at that moment.

    ``changes`` are normalized; ``records`` has the key and ``_in_base``, whether the
    record existed before all changes. The last insert or delete before a change decides,
    or ``_in_base`` if there is none.
    """
    earlier = Window.partitionBy(*key).orderBy("fecha_cambio", "cambio_id").rowsBetween(Window.unboundedPreceding, -1)
    reset = F.when(F.col("operacion").isin("I", "D"), F.col("operacion"))
    marked = changes.withColumn("_before", F.last(reset, ignorenulls=True).over(earlier)).where(F.col("operacion").isin("U", "D"))
    known = records.select(*key, "_in_base")
    present = F.coalesce(F.col("_before") == "I", F.col("_in_base"), F.lit(False))
    return marked.join(known, list(key), "left").where(~present).drop("_before", "_in_base")
