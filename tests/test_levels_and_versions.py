"""Shifts of daily weights against trying all cuts, and versions compared part by part. All
rows are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal
from itertools import combinations
from pathlib import Path
from statistics import median

import pytest
from pyspark.sql import functions as F

from plantlake.operators.levels import costs_from, level_segments, level_shifts


def cost(values):
    middle = median(values)
    return sum(abs(value - middle) for value in values)


@pytest.mark.parametrize("seed", range(25))
def test_segments_equal_trying_all_cuts(seed):
    draw = random.Random(seed)
    level = draw.choice([0, 5, 40])
    values = [level * (k > 6) + 60 * (k > 12) * (seed % 2) + draw.randrange(draw.choice([1, 4, 9])) for k in range(draw.randrange(1, 19))]
    shortest, percent, n = 3, 10, len(values)
    options = []
    for cuts in range(n // shortest):
        for places in combinations(range(shortest, n - shortest + 1), cuts):
            bounds = [0, *places, n]
            if all(b - a >= shortest for a, b in zip(bounds, bounds[1:])) or not cuts:
                total = sum(100 * cost(values[a:b]) for a, b in zip(bounds, bounds[1:])) + cuts * percent * cost(values)
                options.append((total, cuts, bounds))
    bounds = min(options or [(0, 0, [0, n])])[2]
    expected = [(a, b, median(values[a:b])) for a, b in zip(bounds, bounds[1:])]
    assert level_segments(values, shortest, percent) == expected
    assert [each[:2] for each in level_segments([7 * value for value in values], shortest, percent)] == [each[:2] for each in expected]
    assert all((found, middle / 2) == (cost(values[:end]), median(values[:end])) for end, found, middle in costs_from(values, 0))


def test_shifts_per_site(spark):
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=k) for k in range(90)]
    rows = [("a", day, Decimal(100 if k < 40 else 300) + k % 3) for k, day in enumerate(days)] + [("b", day, Decimal("2.5")) for day in days]
    found = level_shifts(spark.createDataFrame(rows, "origen_datos string, fecha date, kilos_netos decimal(23,3)")).collect()
    assert sorted(map(tuple, found)) == [("a", days[0], days[39], 101.0), ("a", days[40], days[89], 301.0), ("b", days[0], days[89], 2.5)]


def rows_of(spark, changes):
    rows = spark.range(400).selectExpr("case when id % 2 = 0 then 'x' else 'y' end as site", "id", "id div 50 as part", "cast(id as string) as a", "if(id % 7 = 0, null, id) as b")
    for condition, column, value in changes:
        rows = rows.withColumn(column, F.when(F.expr(condition), F.expr(value)).otherwise(F.col(column)))
    return rows


def test_a_low_season_stays_in_the_history(spark):
    from plantlake.operators.reporting import last_full_month_end

    days = [dt.date(2025, 1, 1) + dt.timedelta(days=k) for k in range(365)]
    rows = [(day,) for day in days for _ in range(10 if day.month < 11 else 1)] + [(dt.date(2026, 2, 3),), (None,)]
    rows = spark.createDataFrame(rows, "fechaproduccion date")
    assert last_full_month_end(rows) == "2025-12-31"
    assert last_full_month_end(rows.where("fechaproduccion < '2025-12-20'")) == "2025-11-30"
    assert last_full_month_end(rows.limit(0)) is None
