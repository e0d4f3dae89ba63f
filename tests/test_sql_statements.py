"""Jobs whose result SQL can state exactly: each is compared with DuckDB over the same tables.

Run on the made-up tables (with their odd rows) and on the smallest given scale.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from conftest import normalise
from panelfx.plans import area_audits, area_panel, reports, unit_estimates, unit_years
from panelfx.streaming import area_stream

JOBS = {
    "prepare_unit_years": (unit_years.prepare_unit_years, unit_years.PREPARE_UNIT_YEARS_SQL),
    "validate_unit_panel": (unit_years.validate_unit_panel, unit_years.VALIDATE_UNIT_PANEL_SQL),
    "unit_year_grid": (unit_years.unit_year_grid, unit_years.UNIT_YEAR_GRID_SQL),
    "attach_cohort_weights": (unit_years.attach_cohort_weights, unit_years.ATTACH_COHORT_WEIGHTS_SQL),
    "mark_control_cohorts": (unit_years.mark_control_cohorts, unit_years.MARK_CONTROL_COHORTS_SQL),
    "event_time_indicators": (unit_years.event_time_indicators, unit_years.EVENT_TIME_INDICATORS_SQL),
    "cohort_event_terms": (unit_years.cohort_event_terms, unit_years.COHORT_EVENT_TERMS_SQL),
    "event_window_rows": (unit_years.event_window_rows, unit_years.EVENT_WINDOW_ROWS_SQL),
    "cohort_trends_wide": (unit_years.cohort_trends_wide, unit_years.COHORT_TRENDS_WIDE_SQL),
    "cohort_trends": (unit_years.cohort_trends, unit_years.COHORT_TRENDS_SQL),
    "outcome_summary_rollup": (unit_years.outcome_summary_rollup, unit_years.OUTCOME_SUMMARY_ROLLUP_SQL),
    "cohort_period_means_per_row": (unit_years.cohort_period_means_per_row,
                                    unit_years.COHORT_PERIOD_MEANS_PER_ROW_SQL),
    "inject_known_effect": (unit_years.inject_known_effect, unit_years.INJECT_KNOWN_EFFECT_SQL),
    "stacked_event_panel": (unit_years.stacked_event_panel, unit_years.STACKED_EVENT_PANEL_SQL),
    "ingest_area_days": (area_panel.ingest_area_days, area_panel.INGEST_AREA_DAYS_SQL),
    "prepare_area_panel": (area_panel.prepare_area_panel, area_panel.PREPARE_AREA_PANEL_SQL),
    "area_overview_report": (area_panel.area_overview_report, area_panel.AREA_OVERVIEW_REPORT_SQL),
    "moments_by_treatment": (area_panel.moments_by_treatment, area_panel.MOMENTS_BY_TREATMENT_SQL),
    "cohort_exposure": (area_panel.cohort_exposure, area_panel.COHORT_EXPOSURE_SQL),
    "adoption_curve": (area_panel.adoption_curve, area_panel.ADOPTION_CURVE_SQL),
    "timing_group_rank": (area_panel.timing_group_rank, area_panel.TIMING_GROUP_RANK_SQL),
    "dense_area_ids": (area_panel.dense_area_ids, area_panel.DENSE_AREA_IDS_SQL),
    "recode_never_treated": (area_panel.recode_never_treated, area_panel.RECODE_NEVER_TREATED_SQL),
    "estimable_sample": (area_panel.estimable_sample, area_panel.ESTIMABLE_SAMPLE_SQL),
    "audit_effect_ids": (area_audits.audit_effect_ids, area_audits.AUDIT_EFFECT_IDS_SQL),
    "residualize_two_way": (unit_estimates.residualize_two_way, unit_estimates.RESIDUALIZE_TWO_WAY_SQL),
    "static_twfe": (unit_estimates.static_twfe, unit_estimates.STATIC_TWFE_SQL),
    "twfe_row_weights": (unit_estimates.twfe_row_weights, unit_estimates.TWFE_ROW_WEIGHTS_SQL),
    "residual_slopes": (unit_estimates.residual_slopes, unit_estimates.RESIDUAL_SLOPES_SQL),
    "fwl_check": (unit_estimates.fwl_check, unit_estimates.FWL_CHECK_SQL),
    "bacon_decomposition": (unit_estimates.bacon_decomposition, unit_estimates.BACON_DECOMPOSITION_SQL),
    "bacon_summary": (unit_estimates.bacon_summary, unit_estimates.BACON_SUMMARY_SQL),
    "diagnose_unit_years": (unit_estimates.diagnose_unit_years, unit_estimates.BACON_DECOMPOSITION_SQL),
    "twfe_cell_weights": (unit_estimates.twfe_cell_weights, unit_estimates.TWFE_CELL_WEIGHTS_SQL),
    "reshape_load_long": (unit_years.reshape_load_long, unit_years.RESHAPE_LOAD_LONG_SQL),
    "parse_estimate_terms": (reports.parse_estimate_terms, reports.PARSE_ESTIMATE_TERMS_SQL),
    "confidence_bands": (reports.confidence_bands, reports.CONFIDENCE_BANDS_SQL),
    "recorded_estimates_report": (reports.recorded_estimates_report, reports.RECORDED_ESTIMATES_REPORT_SQL),
    "pooled_estimates": (reports.pooled_estimates, reports.POOLED_ESTIMATES_SQL),
    "benchmark_report": (reports.benchmark_report, reports.BENCHMARK_REPORT_SQL),
    "area_days_stream_upsert": (area_stream.area_days_stream_upsert, area_panel.INGEST_AREA_DAYS_SQL),
    "stream_adoption_curve": (area_stream.stream_adoption_curve, area_panel.ADOPTION_CURVE_SQL),
}


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con.execute(sql).df()


def check(spark, folder: str, name: str) -> None:
    job, sql = JOBS[name]
    got = job(spark, folder).toPandas()
    exp = duck(folder, sql)
    assert list(got.columns) == list(exp.columns)
    assert normalise(got) == normalise(exp)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_made_up_tables(spark, made_up, name):
    check(spark, made_up, name)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_smallest_scale(spark, data_root, name):
    check(spark, os.path.join(data_root, "sf0.001"), name)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_odd_tables(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd copy of the tables")
    check(spark, folder, name)
