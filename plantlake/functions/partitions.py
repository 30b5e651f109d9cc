"""Reading only some partitions of stored tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlake.session import stored_meanwhile

ROWS = "_filas"


@contextmanager
def touched_partitions(rows: DataFrame, columns: Sequence[str]) -> Iterator[DataFrame]:
    """The distinct values of the partition ``columns`` in ``rows``, as a small table for
    :func:`in_partitions` that lasts as long as the ``with`` block."""
    with stored_meanwhile(rows.groupBy(*columns).agg(F.count("*").alias(ROWS)), "touched") as touched:
        yield touched


def in_partitions(table: DataFrame, touched: DataFrame) -> DataFrame:
    """The rows of ``table`` in the ``touched`` partitions; NULL is a value like any other.

    Spark finds the partitions while the query runs and reads no others, so their list is
    never part of the plan. It does that only if the small side has a filter, hence the
    comparison of the row count. Both keys are one struct: it selects whole combinations,
    and NULLs inside a struct are equal.
    """
    columns = [name for name in touched.columns if name != ROWS]
    wanted = touched.where(F.col(ROWS) > 0).select(F.struct(*columns).alias("_wanted"))
    return table.join(wanted, F.struct(*[table[name] for name in columns]) == F.col("_wanted"), "left_semi")
