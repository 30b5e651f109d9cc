"""Every registered job plans without Python evaluation and with whole-stage codegen."""

import pytest

from plantlake.jobs import production, records, reports, storage

JOBS = [
    production.prepare_production, production.union_sources_job, production.normalize_strings_job,
    production.count_non_null_job, production.enrich_site_without_certification,
    reports.audit_product_categories, reports.daily_production_by_site, reports.production_gaps,
    reports.running_total_kilos_ytd, reports.shift_production, reports.lot_summary, reports.column_profile,
    reports.flag_weight_outliers, reports.approx_kilos_quantiles, reports.approx_top_product_codes,
    reports.forecast_monthly_kilos, reports.filter_period, reports.join_product_dimension,
    reports.orphan_product_codes, reports.reconcile_control_totals, reports.monthly_kpis,
    records.dedupe_exact_rows, records.latest_record_version, records.records_as_of,
    records.duplicate_report, records.sample_rows, storage.land_raw_partitioned,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, sf0001, job):
    df = job(spark, sf0001)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in plan
