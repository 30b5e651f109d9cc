"""Run one job on a data folder and write its result as Parquet.

    spark-submit plantlake/cli.py JOB DATA_DIR OUTPUT

DATA_DIR holds the Parquet tables (prod_chile.parquet, ...); OUTPUT is any Hadoop URI
and is replaced. Jobs that publish tables themselves also write under the folder named
by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import logging
import os
import sys

from pyspark.sql import SparkSession


def jobs() -> dict:
    from plantlake.jobs import production, records, reports, storage, streams

    return {
        "prepare_production": production.prepare_production,
        "union_sources": production.union_sources_job,
        "normalize_names": production.normalize_names_job,
        "normalize_strings": production.normalize_strings_job,
        "count_non_null": production.count_non_null_job,
        "drop_empty_columns": production.drop_empty_columns_job,
        "compare_site_schemas": production.compare_site_schemas,
        "find_name_collisions": production.find_name_collisions,
        "validate_site_schema": production.validate_site_schema,
        "quarantine_invalid_records": production.quarantine_invalid_records,
        "enrich_site_without_certification": production.enrich_site_without_certification,
        "ingest_sources": production.ingest_sources_job,
        "audit_quality_flag": reports.audit_quality_flag,
        "audit_process_recode": reports.audit_process_recode,
        "audit_certification_map": reports.audit_certification_map,
        "audit_product_categories": reports.audit_product_categories,
        "audit_yield_factors": reports.audit_yield_factors,
        "daily_production_by_site": reports.daily_production_by_site,
        "production_gaps": reports.production_gaps,
        "running_total_kilos_ytd": reports.running_total_kilos_ytd,
        "shift_production": reports.shift_production,
        "lot_summary": reports.lot_summary,
        "column_profile": reports.column_profile,
        "flag_weight_outliers": reports.flag_weight_outliers,
        "approx_kilos_quantiles": reports.approx_kilos_quantiles,
        "approx_top_product_codes": reports.approx_top_product_codes,
        "forecast_monthly_kilos": reports.forecast_monthly_kilos,
        "monthly_kpis": reports.monthly_kpis,
        "quality_scorecard": reports.quality_scorecard,
        "production_calendar": reports.production_calendar,
        "filter_period": reports.filter_period,
        "join_product_dimension": reports.join_product_dimension,
        "orphan_product_codes": reports.orphan_product_codes,
        "reconcile_control_totals": reports.reconcile_control_totals,
        "dedupe_exact_rows": records.dedupe_exact_rows,
        "latest_record_version": records.latest_record_version,
        "records_as_of": records.records_as_of,
        "duplicate_report": records.duplicate_report,
        "sample_rows": records.sample_rows,
        "late_corrections": records.late_corrections,
        "apply_change_feed": records.apply_change_feed,
        "incremental_silver_upsert": records.incremental_silver_upsert,
        "build_silver": storage.build_silver,
        "enrich_silver": storage.enrich_silver,
        "land_raw_partitioned": storage.land_raw_partitioned,
        "overwrite_partitions": storage.overwrite_partitions,
        "write_compacted": storage.write_compacted,
        "overwrite_silver_table": storage.overwrite_silver_table,
        "publish_gold_and_calendar": storage.publish_gold_and_calendar,
        "refresh_all": storage.refresh_all,
        "stage_metrics": storage.stage_metrics,
        "stream_land_changes": streams.stream_land_changes,
        "stream_apply_change_feed": streams.stream_apply_change_feed,
        "stream_changes_per_hour": streams.stream_changes_per_hour,
    }


def main(argv: list[str] | None = None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(description="Run one plantlake job and write its result as Parquet.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    spark = SparkSession.builder.appName(f"plantlake-{args.job}").getOrCreate()
    registry[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    main()
