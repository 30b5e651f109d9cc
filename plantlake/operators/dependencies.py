"""Columns that determine others, and the rows that break such a rule.

Sets of columns are tried by size, the empty set first: a column that a smaller set already
determines is not tried again with a larger one. All sets of one size are tested together.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlake.functions.text import col

# tasks receive this module's functions with the job, so workers need no copy of the package
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Rule:
    """``determinant`` columns fix the ``dependent`` one in all but ``exceptions`` of ``rows`` rows."""

    determinant: tuple[str, ...]
    dependent: str
    rows: int
    exceptions: int


def _cases(rows: DataFrame, tested: Sequence[tuple[tuple[str, ...], str]], kept: Sequence[str]) -> DataFrame:
    """Each row once per rule, with the determinant's values (key) and the dependent one
    (value) as text. Rows with a NULL among them are left out."""
    sets = list(dict.fromkeys(determinant for determinant, _ in tested))
    dependents = list(dict.fromkeys(dependent for _, dependent in tested))
    keys = []
    for place, determinant in enumerate(sets):
        values = F.array(F.lit(""), *[col(name).cast("string") for name in determinant])
        keys.append(F.struct(F.lit(place).alias("place"), values.alias("values")))
    values = [F.struct(F.lit(place).alias("place"), col(name).cast("string").alias("value")) for place, name in enumerate(dependents)]
    rules = {sets.index(determinant) * len(dependents) + dependents.index(dependent): number for number, (determinant, dependent) in enumerate(tested)}
    number = F.element_at(F.create_map(*[F.lit(each) for pair in rules.items() for each in pair]), F.col("pair"))
    return (
        rows.select(*kept, F.explode(F.array(*keys)).alias("key"), F.array(*values).alias("values"))
        .where(~F.exists("key.values", lambda value: value.isNull()))
        .select(*kept, "key", F.explode("values").alias("dependent"))
        .withColumn("pair", F.col("key.place") * len(dependents) + F.col("dependent.place"))
        .where(F.col("pair").isin(list(rules)) & F.col("dependent.value").isNotNull())
        .select(*kept, number.alias("rule"), F.col("key.values").alias("key"), F.col("dependent.value").alias("value"))
    )


def _usual(rows: DataFrame, tested: Sequence[tuple[tuple[str, ...], str]], n: str) -> DataFrame:
    """Rows, and the most frequent value with its number, per rule and determinant's values."""
    values = _cases(rows, tested, [n]).groupBy("rule", "key", "value").agg(F.sum(n).alias("n"))
    # of equally frequent values the first in order counts as the usual one
    best = F.min(F.struct((-F.col("n")).alias("less"), "value")).alias("best")
    return values.groupBy("rule", "key").agg(F.sum("n").alias("rows"), best).where("rows > 1")


PART_ROWS = 500_000
"""Distinct combinations that one task counts together."""
UNKNOWN = 0
"""The digest of NULL."""

Candidate = tuple[tuple[int, ...], int]


def _sums(codes: Sequence[np.ndarray], n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of each distinct combination of ``codes``, in their order, and its sum of ``n``."""
    key = codes[0]
    for code in codes[1:]:
        if int(key.max()) >= 2**62 // (int(code.max()) + 1):
            key = np.unique(key, return_inverse=True)[1]
        key = key * (int(code.max()) + 1) + code
    if key.max() < 4 * len(key):
        row = np.full(int(key.max()) + 1, -1)
        row[key] = np.arange(len(key))
        found = np.flatnonzero(row >= 0)
        return row[found], np.bincount(key, n)[found].astype("int64")
    order = np.argsort(key)
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    return order[starts], np.add.reduceat(n[order], starts)


def _count_part(batches: Iterator[pa.RecordBatch], tested: Sequence[Candidate], leader: int) -> Iterator[pa.RecordBatch]:
    """Counts of rows that include all those with the same values of column ``leader``.

    A rule whose determinant has the leader is settled here, in one row. If the leader is the
    dependent column, each determinant needs only its most frequent value. The combinations
    of other rules' columns are counted once for all rules between them.
    """
    parts = [[column.to_numpy() for column in batch.columns] for batch in batches]
    if not parts:
        return
    n, *digests = [np.concatenate(column) for column in zip(*parts)]
    codes = [pd.factorize(digest)[0].astype("int64") for digest in digests]
    counted = set()
    for number, (determinant, dependent) in enumerate(tested):
        columns = (*determinant, dependent)
        if leader not in columns:
            columns = tuple(sorted(columns))
            if columns in counted:
                continue
            counted.add(columns)
        rows = np.flatnonzero(np.logical_and.reduce([digests[c] != UNKNOWN for c in columns]))
        if not len(rows):
            continue
        first, total = _sums([codes[c][rows] for c in columns], n[rows])
        first, usual = rows[first], total
        if leader in columns:
            columns = determinant
            new = np.logical_or.reduce([np.diff(codes[c][first], prepend=-1) != 0 for c in determinant] or [np.arange(len(first)) == 0])
            starts = np.flatnonzero(new)
            first, total, usual = first[starts], np.add.reduceat(total, starts), np.maximum.reduceat(total, starts)
        if leader in determinant:
            columns, first = (), first[:1]
            total, usual = [np.sum(each[total > 1], keepdims=True) for each in (total, usual)]
        flat = np.stack([digests[c][first] for c in columns], 1).ravel() if columns else np.empty(0, "int64")
        keys = pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1) * len(columns), pa.int32()), pa.array(flat, pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(first), number)), keys, pa.array(total), pa.array(usual)], ["number", "key", "rows", "usual"])


def _exceptions(digests: DataFrame, tested: Sequence[Candidate], leader: int, parts: int) -> dict[int, tuple[int, int]]:
    """Rows and exceptions of the rules, by their place in ``tested``. ``digests`` holds the
    number of rows and the columns' digests."""
    names = digests.columns[1:]
    dealt = F.when(F.col(names[leader]) != UNKNOWN, F.col(names[leader])).otherwise(F.xxhash64(*names))
    counts = digests.repartition(parts, dealt).mapInArrow(
        lambda batches: _count_part(batches, tested, leader), "number bigint, key array<bigint>, rows bigint, usual bigint"
    )
    settled = [number for number, (determinant, _) in enumerate(tested) if leader in determinant]
    usual = F.when(F.col("number").isin(settled), F.sum("usual")).otherwise(F.max("usual"))
    counts = counts.groupBy("number", "key").agg(F.sum("rows").alias("rows"), usual.alias("usual"))
    # the first rule between some columns stands for all of them
    first: dict[tuple[int, ...], int] = {}
    links = []
    for number, (determinant, dependent) in enumerate(tested):
        columns = tuple(sorted((*determinant, dependent)))
        if leader in columns:
            links.append((number, number, None))
        else:
            links.append((first.setdefault(columns, number), number, [columns.index(c) for c in determinant]))
    links = digests.sparkSession.createDataFrame(links, "number bigint, rule int, places array<int>")
    key = F.when(F.col("places").isNull(), F.col("key")).otherwise(F.transform("places", lambda place: F.get("key", place)))
    usual = F.when(F.col("places").isNull(), F.col("usual")).otherwise(F.col("rows"))
    groups = counts.join(F.broadcast(links), "number").select("rule", key.alias("key"), "rows", usual.alias("usual"))
    groups = groups.groupBy("rule", "key").agg(F.sum("rows").alias("rows"), F.max("usual").alias("usual")).where("rows > 1")
    sums = groups.groupBy("rule").agg(F.sum("rows").alias("rows"), F.sum(F.col("rows") - F.col("usual")).alias("exceptions"))
    return {row["rule"]: (row["rows"], row["exceptions"]) for row in sums.collect()}


def find_rules(
    counted: DataFrame, columns: Sequence[str], n: str = "n", largest: int = 2, most_exceptions: float = 0.01, least_rows: float = 0.1
) -> list[Rule]:
    """Rules with at most ``largest`` determining columns, smallest sets first.

    ``counted`` holds the distinct combinations of ``columns`` with their number ``n``; it is
    read once per size. A rule may have exceptions in a share of ``most_exceptions`` of its
    rows. Only rows that share their determinant's values with another row can confirm or
    break a rule; they must make up ``least_rows`` of all rows. NULL determines nothing and
    breaks nothing. An empty determinant means that the column is constant.

    Rows are dealt by the column with the most values, since its groups are small but many:
    each task counts its own, and only the other columns' few combinations are shuffled.
    Values are compared by 64-bit digests.
    """
    distinct = [F.approx_count_distinct(col(name)) for name in columns]
    total, combined, *distinct = counted.agg(F.sum(n), F.count("*"), *distinct).first()
    if not total:
        return []
    leader = distinct.index(max(distinct))
    digest = [F.coalesce(F.when(col(name).isNotNull(), F.xxhash64(col(name).cast("string"))), F.lit(UNKNOWN)) for name in columns]
    digests = counted.select(col(n).cast("bigint"), *[each.alias(f"_{place}") for place, each in enumerate(digest)])
    found: list[Rule] = []
    for size in range(largest + 1):
        tested = [
            (determinant, dependent)
            for determinant in combinations(range(len(columns)), size)
            for dependent in range(len(columns))
            if dependent not in determinant
            and not any(r.dependent == columns[dependent] and set(r.determinant) <= {columns[c] for c in determinant} for r in found)
        ]
        if not tested:
            continue
        for number, (rows, exceptions) in sorted(_exceptions(digests, tested, leader, combined // PART_ROWS + 1).items()):
            determinant, dependent = tested[number]
            if rows >= least_rows * total and exceptions <= most_exceptions * rows:
                found.append(Rule(tuple(columns[c] for c in determinant), columns[dependent], rows, exceptions))
    return found


def broken_rules(records: DataFrame, rules: Sequence[Rule], key: Sequence[str]) -> DataFrame:
    """Every row that breaks a rule: ``key``, regla (the rule's place in ``rules``), valor and
    valor_usual, the value that most rows with the same determinant have."""
    broken = [number for number, rule in enumerate(rules) if rule.exceptions]
    tested = [(rules[number].determinant, rules[number].dependent) for number in broken or range(len(rules))]
    if not broken:
        records = records.where(F.lit(False))
    usual = _usual(records.withColumn("_n", F.lit(1)), tested, "_n").select("rule", "key", F.col("best.value").alias("valor_usual"))
    named = records.select([F.col(c) for c in records.columns] + [col(k).alias(f"_{k}") for k in key])
    found = _cases(named, tested, [f"_{k}" for k in key]).join(usual, ["rule", "key"]).where("value <> valor_usual")
    place = F.get(F.array(*map(F.lit, broken)).cast("array<int>"), "rule")
    return found.select(*[F.col(f"_{k}").alias(k) for k in key], place.alias("regla"), F.col("value").alias("valor"), "valor_usual")
