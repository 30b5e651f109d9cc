"""Rules between columns equal those found by testing every set of columns, on a small table
made up for the test."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from plantlake.operators.dependencies import _count_part, broken_rules, find_rules

COLUMNS = ("code", "name", "site", "shift", "key", "fixed")


def made_up_rows():
    draw = random.Random(6)
    rows = []
    for k in range(600):
        code, shift = draw.randrange(12), draw.randrange(3)
        name = None if k % 40 == 0 else f"n{code // 2}" if k % 150 else "typo"
        rows.append((k, code if k % 50 else None, name, (code + shift) % 4, shift, k, "same"))
    return rows


def exceptions(rows, determinant, dependent):
    """Rows that can tell, and breaking rows with the usual value."""
    groups = defaultdict(list)
    for row in rows:
        key = tuple(row[1 + COLUMNS.index(c)] for c in determinant)
        value = row[1 + COLUMNS.index(dependent)]
        if None not in key and value is not None:
            groups[key].append((row[0], str(value)))
    groups = [group for group in groups.values() if len(group) > 1]
    found = []
    for group in groups:
        counts = Counter(value for _, value in group)
        usual = min(counts, key=lambda value: (-counts[value], value))
        found += [(number, value, usual) for number, value in group if value != usual]
    return sum(map(len, groups)), found


def test_rules_equal_testing_every_set(spark):
    rows = made_up_rows()
    frame = spark.createDataFrame(rows, "id int, code int, name string, site int, shift int, key int, fixed string")
    expected = []
    for size in range(3):
        for determinant in combinations(COLUMNS, size):
            for dependent in COLUMNS:
                if dependent in determinant or any(d == dependent and set(x) <= set(determinant) for x, d, *_ in expected):
                    continue
                n, broken = exceptions(rows, determinant, dependent)
                if n >= 60 and len(broken) <= 0.01 * n:
                    expected.append((determinant, dependent, n, len(broken)))
    rules = find_rules(frame.groupBy(*COLUMNS).agg(F.count("*").alias("n")), COLUMNS)
    assert sorted((r.determinant, r.dependent, r.rows, r.exceptions) for r in rules) == sorted(expected)
    assert {((), "fixed"), (("code",), "name"), (("code", "shift"), "site")} <= {(r.determinant, r.dependent) for r in rules}
    found = Counter(map(tuple, broken_rules(frame, rules, ["id"]).collect()))
    assert found == Counter((i, k, v, u) for k, r in enumerate(rules) for i, v, u in exceptions(rows, r.determinant, r.dependent)[1])
    assert find_rules(frame.limit(0).withColumn("n", F.lit(1)), COLUMNS) == []


def test_a_rule_with_the_leading_column_is_counted_in_one_row():
    """Whatever the number of rows, a task passes on one row for such a rule."""
    code, name = np.repeat(np.arange(1, 1001), 4), np.repeat(np.arange(1, 2001), 2)
    code, name = code[:-1], np.where(np.arange(4000) % 4 == 3, 7, name)[:-1]
    batch = pa.RecordBatch.from_arrays([pa.array(np.ones(3999, "int64")), pa.array(code), pa.array(name)], ["n", "_0", "_1"])
    to_name, to_code = _count_part([batch], [((0,), 1), ((1,), 0)], leader=0)
    assert to_name.to_pylist() == [{"number": 0, "key": [], "rows": 3999, "usual": 2001}]
    assert to_code.num_rows == len(set(name.tolist()))
