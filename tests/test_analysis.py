"""As-of joins, runs, the cube, text matching and daily summaries, against plain versions
on small rows made up for the tests and on the sample tables."""

import datetime as dt
import math
import random
from decimal import Decimal
from itertools import product

from pyspark.sql import functions as F
from plantlake.jobs.production import prepare_production
from plantlake.operators.analysis import answer_periods, production_runs as runs_of, summarize_days, totals_cube
from plantlake.operators.asof import as_of_join
from plantlake.operators.matching import most_similar

START = dt.datetime(2026, 3, 28)


def test_as_of_join_equals_a_replay(spark):
    draw = random.Random(1)
    # a hot key over many days, ties between both sides, rows without a time or a key
    moments = [None, *(START + dt.timedelta(hours=h) for h in range(0, 400, 5))]
    keys = ["hot"] * 6 + ["a", "b", None]
    left = [(i, draw.choice(keys), draw.choice(moments)) for i in range(400)]
    right = [(draw.choice(keys), t, f"{k}") for k, t in enumerate(moments)] + [("a", START, "first")]
    found = as_of_join(
        spark.createDataFrame(left, "id int, k string, at timestamp_ntz"),
        spark.createDataFrame(right, "k string, since timestamp_ntz, value string"),
        ["k"], "at", "since", "state",
    ).collect()
    assert len(found) == len(left)
    for row in found:
        earlier = [(t, v) for k, t, v in right if t and row["at"] and k == row["k"] and t < row["at"]]
        state = (row["state"]["since"], row["state"]["value"]) if row["state"] else None
        if earlier:
            assert state in earlier and state[0] == max(earlier)[0]
        else:
            assert state is None


def test_later_versions_do_not_alter_what_a_change_was_made_on(spark):
    left = spark.createDataFrame([(1, START)], "k int, at timestamp_ntz")
    versions = [(1, START - dt.timedelta(days=40), "old")]
    for more in ([], [(1, START, "same moment"), (1, START + dt.timedelta(days=1), "later")]):
        right = spark.createDataFrame(versions + more, "k int, since timestamp_ntz, value string")
        assert as_of_join(left, right, ["k"], "at", "since", "s").first()["s"]["value"] == "old"


def test_runs_end_after_more_than_the_gap(spark):
    hours = [0, 2, 4, 6.001, 6.5, 23.9, 24.2, 30]
    one = Decimal(1)
    rows = [("x", START + dt.timedelta(hours=h), one) for h in hours] + [("x", None, one), ("y", START, None)]
    found = runs_of(spark.createDataFrame(rows, "origen_datos string, fechaproduccion timestamp_ntz, kilos_netos decimal(13,3)"))
    runs = sorted((r["origen_datos"], r["inicio"], r["n_records"], r["kilos_netos"], r["fin_anterior"]) for r in found.collect())
    at = lambda h: START + dt.timedelta(hours=h)
    assert [(r[0], r[1], r[2]) for r in runs] == [("x", at(0), 3), ("x", at(6.001), 2), ("x", at(23.9), 2), ("x", at(30), 1), ("y", at(0), 1)]
    assert runs[0][4] is None and runs[1][4] == at(4) and runs[4][3] is None


def test_lots_are_counted_where_their_records_lie(spark):
    """Equal lot numbers of two sites are two lots; records are not multiplied per level before they are summed."""
    rows = [(s, lot, a, b, Decimal(k)) for k, (s, lot, a, b) in enumerate(product(("x", "y"), ("1", "2", None), ("p", None), (1, 2, None)))]
    frame = spark.createDataFrame(rows * 2, "origen_datos string, lote string, a string, b int, kilos_netos decimal(13,3)")
    for dimensions in (("a", "origen_datos", "b"), ("b", "a")):
        cube = totals_cube(frame, dimensions)
        assert "Expand" not in cube._jdf.queryExecution().optimizedPlan().toString()
        groups = {}
        for site, lot, a, b, kilos in rows * 2:
            values = {"origen_datos": site, "a": a, "b": b}
            for used in product((True, False), repeat=len(dimensions)):
                level = ",".join(d for d, u in zip(dimensions, used) if u) or "total"
                key = (level, *(values[d] if u else None for d, u in zip(dimensions, used)))
                groups.setdefault(key, []).append((kilos, lot and (site, lot)))
        expected = {(*key, len(g), sum(kilos for kilos, _ in g), len({lot for _, lot in g if lot})) for key, g in groups.items()}
        found = list(map(tuple, cube.collect()))
        assert len(found) == len(expected) and set(found) == expected


def test_cube_holds_no_lots_per_level(spark):
    """Lots are marked before the rows of the levels are made, with any number of dimensions."""
    draw = random.Random(3)
    names = ("a", "b", "origen_datos", "c", "d")
    rows = [(*(draw.choice("xy") if draw.random() < 0.8 else None for _ in names), draw.choice(("1", "2", "3", None)), Decimal(k)) for k in range(80)]
    frame = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in (*names, "lote")) + ", kilos_netos decimal(13,3)")
    cube = totals_cube(frame, names)
    above, _, below = cube._jdf.queryExecution().optimizedPlan().toString().rpartition("Generate inline")
    assert "lote#" in below and "lote#" not in above
    groups = {}
    for *values, lot, kilos in rows:
        for used in product((True, False), repeat=len(names)):
            level = ",".join(d for d, u in zip(names, used) if u) or "total"
            key = (level, *(v if u else None for v, u in zip(values, used)))
            groups.setdefault(key, []).append((kilos, lot and (values[2], lot)))
    expected = {(*key, len(g), sum(kilos for kilos, _ in g), len({lot for _, lot in g if lot})) for key, g in groups.items()}
    found = list(map(tuple, cube.collect()))
    assert len(found) == len(expected) and set(found) == expected


def test_matches_ignore_case_accents_and_white_space(spark):
    products = spark.createDataFrame(
        [("P1", "Salmón  entero"), ("P0", "SALMON ENTERO "), ("P2", "filete"), ("P3", None), ("P4", "")], "id string, about string"
    )
    texts = spark.createDataFrame([(" salmón entero",), ("zzz",), ("",), (None,), ("filetes",)], "text string")
    found = {r["text"]: (r["similitud"], r["codigos"]) for r in most_similar(texts, "text", products, "about", "id").collect()}
    assert found[" salmón entero"] == (1.0, ["P0", "P1"])
    assert found["zzz"] == found[""] == found[None] == (0.0, [])
    assert found["filetes"] == (5 / 8, ["P2"])


def test_merged_days_stay_near_the_exact_values(spark, sf001):
    gold = prepare_production(spark, sf001).where("fechaproduccion is not null").cache()
    days = summarize_days(gold)
    periods = [("2025-01-01", "2025-07-01"), ("2025-07-01", "2026-12-31"), ("2025-01-01", "2026-12-31"), ("2025-03-03", "2025-03-04"), ("1990-01-01", "1990-02-01")]
    found = {(r["origen_datos"], str(r["desde"]), str(r["hasta"])): r for r in answer_periods(days, periods).collect()}
    assert not any(key[1] == "1990-01-01" for key in found)
    for (site, start, end), row in found.items():
        rows = gold.where(f"origen_datos = '{site}' and fechaproduccion >= '{start}' and fechaproduccion < '{end}'")
        rows = rows.select("lote", F.col("kilos_netos").cast("double")).collect()
        lots = len({r[0] for r in rows if r[0] is not None})
        assert row["n_rows"] == len(rows) and abs(row["n_lotes"] - lots) <= max(1, 0.05 * lots)
        weights = sorted(r[1] for r in rows if r[1] and r[1] > 0)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            low = sum(w < row[name] for w in weights) + 1
            high = sum(w <= row[name] for w in weights)
            assert low - 0.02 * len(weights) - 1 <= math.ceil(q * len(weights)) <= high + 0.02 * len(weights) + 1
    for site in {key[0] for key in found}:
        parts = [found[site, a, b]["n_rows"] for a, b in periods[:2]]
        assert sum(parts) == found[site, "2025-01-01", "2026-12-31"]["n_rows"]
    gold.unpersist()


def test_days_without_positive_weights_have_no_quantiles(spark):
    rows = [("x", dt.date(2025, 1, 1), None, 0.0), ("x", dt.date(2025, 1, 1), "7", None), ("x", None, "8", 3.0)]
    gold = spark.createDataFrame(rows, "origen_datos string, fechaproduccion date, lote string, kilos_netos double")
    row = answer_periods(summarize_days(gold), [("2025-01-01", "2025-02-01")]).first()
    assert (row["n_rows"], row["n_lotes"], row["p50"], row["p99"]) == (2, 1, None, None)
