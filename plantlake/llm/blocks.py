"""Comparing all rows of a key with each other in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = ["key", "first", "second"]


def paired_blocks(rows: DataFrame, by: str, size: int) -> DataFrame:
    """Deal rows with a ``key`` so that every two rows of a key meet in exactly one block.

    The rows of a key are split by the hash of ``by`` into parts of about ``size`` rows;
    a block (``key``, ``first``, ``second``) holds two parts, or one part alone, and ``part``
    tells them apart. Keys with a single row are left out. The blocks come back whole, one
    after another, in every partition.
    """
    sizes = rows.groupBy("key").agg(F.count("*").alias("parts")).where("parts > 1")
    sizes = sizes.withColumn("parts", F.ceil(F.col("parts") / size).cast("int"))
    part = F.pmod(F.xxhash64(by), F.col("parts")).cast("int")
    split = rows.join(sizes, "key").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = split.withColumns({"first": F.least("part", "other"), "second": F.greatest("part", "other")}).drop("parts", "other")
    return dealt.repartition(*BLOCK).sortWithinPartitions(*BLOCK)


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole blocks, with the bounds of each block's rows."""
    rest: list[pa.RecordBatch] = []

    def cut(table: pa.Table, last: bool) -> tuple[np.ndarray, int]:
        changes = np.zeros(max(len(table) - 1, 0), dtype=bool)
        for name in BLOCK:
            changes |= np.diff(table.column(name).to_numpy()) != 0
        bounds = np.concatenate([[0], np.flatnonzero(changes) + 1, [len(table)] if last else []]).astype(np.int64)
        return bounds, int(bounds[-1])

    for batch in batches:
        table = pa.Table.from_batches([*rest, batch])
        bounds, end = cut(table, last=False)
        if end:
            yield table.slice(0, end), bounds
        rest = table.slice(end).to_batches()
    if rest:
        table = pa.Table.from_batches(rest)
        yield table, cut(table, last=True)[0]
