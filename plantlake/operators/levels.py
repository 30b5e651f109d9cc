"""Lasting shifts of a daily series, found by trying all ways to cut it into segments."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from heapq import heappush, heappushpop

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlake.operators.conform import TAG

# tasks receive this module's functions with the job, so workers need no copy of the package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHORTEST = 28
CUT_PERCENT = 1
"""What a cut must save, in percent of the cost of the series without cuts."""


def costs_from(values: Sequence[int], start: int) -> Iterator[tuple[int, int, int]]:
    """End, cost and doubled median of every segment that begins at ``start``.

    A segment costs the distances of its values from their median.
    """
    lower: list[int] = []  # the smaller half, negated, with the middle value
    upper: list[int] = []
    balance = 0  # sum of the upper half less that of the lower
    for end in range(start, len(values)):
        value = values[end]
        if len(lower) > len(upper):
            moved = -heappushpop(lower, -value)
            heappush(upper, moved)
            balance += 2 * moved - value
        else:
            moved = heappushpop(upper, value)
            heappush(lower, -moved)
            balance += value - 2 * moved
        odd = len(lower) > len(upper)
        yield end + 1, balance - lower[0] * odd, -2 * lower[0] if odd else upper[0] - lower[0]


def level_segments(values: Sequence[int], shortest: int = SHORTEST, percent: int = CUT_PERCENT) -> list[tuple[int, int, float]]:
    """The best cutting of a series into segments of at least ``shortest`` values, each as
    begin, end and median.

    Of equal cuttings the one with the fewest cuts is taken, then the one with the earliest
    first cut, second cut and so on. Whole numbers keep this exact. A series too short to be
    cut is one segment.
    """
    n = len(values)
    if not n:
        return []
    uncut = [cost for _, cost, _ in costs_from(values, 0)][-1]
    best: dict[int, tuple[int, int, int, int]] = {}  # by begin: cost of the rest of the series, its cuts, first end, doubled median
    for start in [*range(n - shortest, shortest - 1, -1), 0]:
        options = []
        for end, cost, middle in costs_from(values, start):
            if end == n:
                options.append((100 * cost, 0, end, middle))
            elif end - start >= shortest and end in best:
                total, cuts, *_ = best[end]
                options.append((100 * cost + percent * uncut + total, cuts + 1, end, middle))
        best[start] = min(options)
    found, start = [], 0
    while start < n:
        _, _, end, middle = best[start]
        found.append((start, end, middle / 2))
        start = end
    return found


def level_shifts(daily: DataFrame, weight_col: str = "kilos_netos", tag: str = TAG) -> DataFrame:
    """Segments of each site's days (``fecha``) with a steady usual weight: site, desde, hasta
    and nivel, the median of the daily weights.

    ``daily`` has one row per site and day of one calendar, weights with up to three decimals.
    A task handles the days of one site.
    """

    def segments(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("fecha")
        dates, weights = days["fecha"].tolist(), [int(weight) for weight in days["thousandths"]]
        rows = [(days[tag].iloc[0], dates[a], dates[b - 1], level / 1000) for a, b, level in level_segments(weights)]
        return pd.DataFrame(rows, columns=[tag, "desde", "hasta", "nivel"])

    whole = daily.select(tag, "fecha", (F.col(weight_col) * 1000).cast("bigint").alias("thousandths"))
    return whole.groupBy(tag).applyInPandas(segments, f"{tag} string, desde date, hasta date, nivel double")
