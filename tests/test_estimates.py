"""Jobs whose results are estimates or forecasts, checked against brute force."""

import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest

import oracle
from plantlake.jobs import records, reports
from plantlake.jobs.sql import GOLD_ROWS_SQL
from plantlake.operators.reporting import forecast_monthly, monthly_history


def test_quantile_rank_error(spark, sf001):
    con = oracle.duck(sf001)
    groups = {}
    for cat, k in con.sql(
        f"SELECT producto_categoria, CAST(kilos_netos AS DOUBLE) FROM ({GOLD_ROWS_SQL}) g WHERE kilos_netos > 0"
    ).fetchall():
        groups.setdefault(cat, []).append(k)
    got = {r.producto_categoria: r for r in reports.approx_kilos_quantiles(spark, sf001).collect()}
    assert set(got) == set(groups)
    for cat, values in groups.items():
        values.sort()
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[cat][name]
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            target = math.ceil(q * n)
            assert v in values
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_codes_match_exact_counts(spark, sf001):
    con = oracle.duck(sf001)
    exact = dict(
        con.sql(
            "SELECT lower(trim(codigoproducto, ' ')) c, count(*) FROM (SELECT codigoproducto FROM prod_chile "
            "UNION ALL SELECT codigoproducto FROM prod_argentina UNION ALL SELECT codigoproducto FROM prod_peru) "
            "WHERE codigoproducto IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    total = con.sql(
        "SELECT (SELECT count(*) FROM prod_chile) + (SELECT count(*) FROM prod_argentina) "
        "+ (SELECT count(*) FROM prod_peru)"
    ).fetchall()[0][0]
    got = {r.codigoproducto: r.n_rows for r in reports.approx_top_product_codes(spark, sf001).collect()}
    assert len(got) == 10
    for code, n in got.items():
        assert abs(n - exact[code]) <= 0.001 * total
    tenth = sorted(exact.values(), reverse=True)[9]
    for code, n in exact.items():
        if n > tenth + 0.002 * total:
            assert code in got


def test_sample_rows_share(spark, sf001):
    silver = records._silver(spark, sf001)
    records_all = silver.select("origen_datos", "idregistro").distinct().count()
    kept = records.sample_rows(spark, sf001)
    kept_records = kept.select("origen_datos", "idregistro").distinct()
    assert abs(kept_records.count() / records_all - 0.1) <= 0.01
    # all rows of a kept record are kept, and nothing else
    whole = silver.join(kept_records, ["origen_datos", "idregistro"], "left_semi")
    assert Counter(map(tuple, whole.select(*silver.columns).collect())) == Counter(
        map(tuple, kept.select(*silver.columns).collect())
    )


def test_forecast_matches_numpy(spark):
    # made-up monthly history: 14 months of a noisy trend, and a two-month group
    rng = np.random.default_rng(3)
    rows = []
    for m in range(14):
        month = dt.date(2025 + (m // 12), m % 12 + 1, 1)
        rows.append(("a", "X", month, float(100 + 7 * m + rng.normal(0, 3))))
    rows += [("b", "Y", dt.date(2026, 1, 1), 50.0), ("b", "Y", dt.date(2026, 2, 1), 70.0)]
    hist = spark.createDataFrame(rows, "origen_datos string, producto_categoria string, mes date, kilos double")
    out = {(r.origen_datos, r.paso): r for r in forecast_monthly(hist, horizon=3).collect()}
    ys = [r[3] for r in rows[:14]]
    for step in (1, 2, 3):
        season = ys[1 + step] if 1 + step < 14 else None  # month 14 + step - 12
        a = out[("a", step)]
        assert a.kilos_mediana == pytest.approx(np.median(ys), rel=1e-9)
        assert a.kilos_mismo_mes_anio_anterior == pytest.approx(season)
        assert a.kilos_pronostico == pytest.approx((np.median(ys) + np.mean(ys[-3:]) + season) / 3, rel=1e-9)
        assert out[("b", step)].kilos_pronostico == pytest.approx(60.0)
    assert out[("a", 1)].periodo == "2026-03" and out[("b", 3)].periodo == "2026-05"


def test_forecast_beats_the_mean_on_held_out_months(spark, sf001):
    """Fit on history up to 2026-09, forecast 2026-10..12, compare with what happened."""
    from plantlake.jobs.reports import _gold_values, forecast_monthly_kilos
    from plantlake.operators.records import latest_version
    from plantlake.operators.reporting import plausible_weights

    records = latest_version(_gold_values(spark, sf001))
    fc = forecast_monthly_kilos(spark, sf001, end="2026-09-30").collect()
    actual = {
        (r.origen_datos, r.producto_categoria, r.mes.strftime("%Y-%m")): r.kilos
        for r in monthly_history(plausible_weights(records), end="2026-12-31")
        .where("mes >= DATE'2026-10-01'")
        .collect()
    }
    history = monthly_history(plausible_weights(records), end="2026-09-30")
    means = {(r.origen_datos, r.producto_categoria): r.m for r in history.groupBy("origen_datos", "producto_categoria").agg({"kilos": "avg"}).withColumnRenamed("avg(kilos)", "m").collect()}
    err_ours = err_mean = total = 0.0
    for r in fc:
        key = (r.origen_datos, r.producto_categoria, r.periodo)
        if key not in actual:
            continue
        total += actual[key]
        err_ours += abs(r.kilos_pronostico - actual[key])
        err_mean += abs(means[key[:2]] - actual[key])
    assert total > 0
    assert err_ours / total < err_mean / total


def test_monthly_history_fills_gaps(spark):
    rows = [("a", "X", dt.date(2025, 1, 5), 2), ("a", "X", dt.date(2025, 3, 9), 4)]
    gold = spark.createDataFrame(rows, "origen_datos string, producto_categoria string, fechaproduccion date, kilos_netos int")
    got = sorted((r.mes.month, r.kilos) for r in monthly_history(gold).collect())
    assert got == [(1, 2.0), (2, 0.0), (3, 4.0)]


def test_all_groups_end_with_the_last_full_month(spark):
    """One group stopped early; two stray rows of a new month do not make it a full one."""
    from plantlake.operators.reporting import last_full_month_end

    rows = [("a", "X", dt.date(2026, m, 5), 10) for m in range(1, 7) for _ in range(5)]
    rows += [("b", "X", dt.date(2026, m, 5), 10) for m in range(1, 4) for _ in range(5)] + [("a", "X", dt.date(2026, 7, 1), 1)] * 2
    gold = spark.createDataFrame(rows, "origen_datos string, producto_categoria string, fechaproduccion date, kilos_netos int")
    end = last_full_month_end(gold)
    assert end == "2026-06-30"
    found = forecast_monthly(monthly_history(gold, end=end)).collect()
    assert {(r.origen_datos, r.periodo) for r in found} == {(s, f"2026-0{m}") for s in "ab" for m in (7, 8, 9)}


def test_implausible_weights_count_as_usual_ones(spark):
    from plantlake.operators.reporting import plausible_weights

    gold = spark.createDataFrame([("a", "X", w) for w in (10, 10, 12, 12000, None)], "origen_datos string, producto_categoria string, kilos_netos int")
    weights = [r.kilos_netos for r in plausible_weights(gold).collect()]
    assert len(weights) == 5 and max(weights) == 12 and None not in weights


def test_scorecard_shares(spark):
    from plantlake.operators.reporting import quality_scorecard

    day = dt.datetime(2027, 2, 1)
    rows = [("a", day, "p", "x", "pt-1", 5), ("a", day, "", None, "", -1), ("a", None, "p", "x", None, 5)]
    silver = spark.createDataFrame(rows, "origen_datos string, fechaproduccion timestamp_ntz, calidad string, tipoproceso string, codigoproducto string, kilos_netos int")
    found = {r.periodo: tuple(r)[2:] for r in quality_scorecard(silver).collect()}
    assert found == {"2027-02": (2, 1.0, 0.5, 0.5, 0.5, 0.5), "sin_fecha": (1, 0.0, 1.0, 1.0, 0.0, 1.0)}
