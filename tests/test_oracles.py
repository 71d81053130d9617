"""Each job compared with its DuckDB reference SQL on the test tables."""

import pytest

from cardiolens.plans import archives, dashboard, evaluation, exploration, patients, reports, sites

from .conftest import assert_same_rows, duck_for

CASES = [
    (patients.current_exam_records, patients.CURRENT_EXAM_RECORDS_SQL),
    (patients.clean_patient_table, patients.CLEAN_PATIENT_TABLE_SQL),
    (patients.ensure_patient_table, patients.CLEAN_PATIENT_TABLE_SQL),
    (patients.column_medians, patients.COLUMN_MEDIANS_SQL),
    (patients.code_domain_audit_job, patients.CODE_DOMAIN_AUDIT_SQL),
    (reports.report_severity_distribution, reports.SEVERITY_DISTRIBUTION_SQL),
    (reports.report_means_by_diagnosis, reports.MEANS_BY_DIAGNOSIS_SQL),
    (reports.report_risk_by_sex, reports.RISK_BY_SEX_SQL),
    (reports.report_chest_pain_severity, reports.CHEST_PAIN_SEVERITY_SQL),
    (reports.report_age_bands, reports.AGE_BANDS_SQL),
    (reports.report_high_risk_groups, reports.HIGH_RISK_GROUPS_SQL),
    (reports.report_top_cholesterol, reports.TOP_CHOLESTEROL_SQL),
    (reports.report_descriptive_stats, reports.DESCRIPTIVE_STATS_SQL),
    (reports.report_cholesterol_risk, reports.CHOLESTEROL_RISK_SQL),
    (reports.report_pressure_risk, reports.PRESSURE_RISK_SQL),
    (reports.cohort_cross_tab, reports.COHORT_CROSS_TAB_SQL),
    (reports.mean_heart_rate_by_pain_type_job, reports.MEAN_HEART_RATE_BY_PAIN_TYPE_SQL),
    (reports.view_kpis, reports.KPIS_SQL),
    (reports.view_severity_distribution, reports.SEVERITY_DISTRIBUTION_SQL),
    (reports.view_means_by_diagnosis, reports.VIEW_MEANS_BY_DIAGNOSIS_SQL),
    (reports.view_chest_pain_severity, reports.VIEW_CHEST_PAIN_SEVERITY_SQL),
    (reports.view_age_bands, reports.AGE_BANDS_SQL),
    (reports.view_cholesterol_risk, reports.VIEW_CHOLESTEROL_RISK_SQL),
    (reports.view_pressure_risk, reports.VIEW_PRESSURE_RISK_SQL),
    (sites.late_delivery_audit, sites.LATE_DELIVERY_AUDIT_SQL),
    (sites.duplicate_audit, sites.DUPLICATE_AUDIT_SQL),
    (sites.delivery_gap_audit, sites.DELIVERY_GAP_AUDIT_SQL),
    (sites.site_data_quality_scorecard, sites.SITE_DATA_QUALITY_SCORECARD_SQL),
    (sites.corrected_value_audit, sites.CORRECTED_VALUE_AUDIT_SQL),
    (evaluation.accuracy, evaluation.ACCURACY_SQL),
    (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    (evaluation.compare_model_runs, evaluation.COMPARE_MODEL_RUNS_SQL),
    (dashboard.dashboard_counters_job, dashboard.DASHBOARD_COUNTERS_SQL),
    (dashboard.dashboard_series_job, dashboard.DASHBOARD_SERIES_SQL),
    (dashboard.dashboard_distribution_job, dashboard.DASHBOARD_DISTRIBUTION_SQL),
    (dashboard.dashboard_filter_bounds_job, dashboard.DASHBOARD_FILTER_BOUNDS_SQL),
    (dashboard.dashboard_requests_batch_job, dashboard.DASHBOARD_REQUESTS_BATCH_SQL),
    (sites.site_risk_summary, sites.SITE_RISK_SUMMARY_SQL),
    (sites.monthly_prevalence_by_site, sites.MONTHLY_PREVALENCE_BY_SITE_SQL),
    (exploration.table_shape, exploration.REFERENCE_SQL["table_shape"]),
    (exploration.value_counts_severity, exploration.REFERENCE_SQL["value_counts_severity"]),
    (exploration.null_counts, exploration.REFERENCE_SQL["null_counts"]),
    (exploration.columns_with_nulls, exploration.REFERENCE_SQL["columns_with_nulls"]),
    (exploration.points_age_heart_rate, exploration.REFERENCE_SQL["points_age_heart_rate"]),
    (exploration.points_cholesterol_pressure, exploration.REFERENCE_SQL["points_cholesterol_pressure"]),
    (exploration.describe_numeric, exploration.REFERENCE_SQL["describe_numeric"]),
    (exploration.fill_forward, exploration.REFERENCE_SQL["fill_forward"]),
    (exploration.fill_backward, exploration.REFERENCE_SQL["fill_backward"]),
    (archives.archive_copy_audit, archives.ARCHIVE_COPY_AUDIT_SQL),
    (archives.clean_archive_exams, archives.CLEAN_ARCHIVE_EXAMS_SQL),
    (archives.archive_to_risk_by_sex, archives.ARCHIVE_TO_RISK_BY_SEX_SQL),
    (exploration.zscore_patients, exploration.REFERENCE_SQL["zscore_patients"]),
    (exploration.minmax_patients, exploration.REFERENCE_SQL["minmax_patients"]),
    (exploration.scaling_comparison, exploration.REFERENCE_SQL["scaling_comparison"]),
    (exploration.correlation_matrix, exploration.REFERENCE_SQL["correlation_matrix"]),
    (exploration.profile_schema, exploration.REFERENCE_SQL["profile_schema"]),
    (reports.publish_dashboard_views, reports.PUBLISH_DASHBOARD_VIEWS_SQL),
    (evaluation.classification_report, evaluation.CLASSIFICATION_REPORT_SQL),
    (archives.archive_ingest_summary, archives.ARCHIVE_INGEST_SUMMARY_SQL),
    (evaluation.accuracy_against_current_labels, evaluation.ACCURACY_AGAINST_CURRENT_LABELS_SQL),
    (evaluation.accuracy_by_site, evaluation.ACCURACY_BY_SITE_SQL),
    (evaluation.prediction_drift_by_month, evaluation.PREDICTION_DRIFT_BY_MONTH_SQL),
    (archives.ingest_archive_members, archives.INGEST_ARCHIVE_MEMBERS_SQL),
    (archives.quarantine_bad_lines, archives.QUARANTINE_BAD_LINES_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder_name, job, sql):
    from .conftest import data_dir

    folder = data_dir(folder_name)
    assert_same_rows(job(spark, folder), duck_for(folder), sql)
