"""Every job with a DuckDB statement returns exactly the statement's rows.

Runs on the smallest given tables and on the odd copy (nulls, repeated rows,
repeated keys), where the tables needed are present.
"""

from __future__ import annotations

import os

import pytest

from creditlens.plans import application as app_jobs
from creditlens.plans import bureau as bureau_jobs
from creditlens.plans import current_scores, scores, splits
from tests.oracle import compare

CASES = [
    (scores.threshold_predictions, scores.THRESHOLD_PREDICTIONS_SQL),
    (scores.roc_auc_by_run, scores.ROC_AUC_BY_RUN_SQL),
    (scores.auc_by_split, scores.AUC_BY_SPLIT_SQL),
    (scores.misclassification_rate, scores.MISCLASSIFICATION_RATE_SQL),
    (scores.confusion_matrix, scores.CONFUSION_MATRIX_SQL),
    (scores.recall_matrix, scores.RECALL_MATRIX_SQL),
    (scores.precision_matrix, scores.PRECISION_MATRIX_SQL),
    (scores.roc_curve, scores.ROC_CURVE_SQL),
    (scores.score_evaluation_report, scores.SCORE_EVALUATION_REPORT_SQL),
    (scores.ks_statistic_by_run, scores.KS_STATISTIC_BY_RUN_SQL),
    (scores.auc_by_contract_type, scores.AUC_BY_CONTRACT_TYPE_SQL),
    (scores.run_prediction_agreement, scores.RUN_PREDICTION_AGREEMENT_SQL),
    (scores.score_histogram_by_run, scores.SCORE_HISTOGRAM_BY_RUN_SQL),
    (scores.score_stability_index, scores.SCORE_STABILITY_INDEX_SQL),
    (scores.score_calibration_table, scores.SCORE_CALIBRATION_TABLE_SQL),
    (scores.hourly_score_volume, scores.HOURLY_SCORE_VOLUME_SQL),
    (scores.score_load_delay_report, scores.SCORE_LOAD_DELAY_REPORT_SQL),
    (scores.score_integrity_report, scores.SCORE_INTEGRITY_REPORT_SQL),
    (app_jobs.employment_sentinel_flags, app_jobs.EMPLOYMENT_SENTINEL_FLAGS_SQL),
    (app_jobs.application_features, app_jobs.APPLICATION_FEATURES_SQL),
    (app_jobs.table_shapes, app_jobs.TABLE_SHAPES_SQL),
    (app_jobs.application_preview, app_jobs.APPLICATION_PREVIEW_SQL),
    (app_jobs.application_missing_profile, app_jobs.APPLICATION_MISSING_PROFILE_SQL),
    (app_jobs.duplicate_application_rows, app_jobs.DUPLICATE_APPLICATION_ROWS_SQL),
    (app_jobs.duplicate_application_count, app_jobs.DUPLICATE_APPLICATION_COUNT_SQL),
    (app_jobs.target_counts, app_jobs.TARGET_COUNTS_SQL),
    (app_jobs.contract_type_shares, app_jobs.CONTRACT_TYPE_SHARES_SQL),
    (app_jobs.type_suite_shares, app_jobs.TYPE_SUITE_SHARES_SQL),
    (app_jobs.segment_target_rates, app_jobs.SEGMENT_TARGET_RATES_SQL),
    (app_jobs.category_target_breakdown, app_jobs.CATEGORY_TARGET_BREAKDOWN_SQL),
    (app_jobs.income_histogram, app_jobs.INCOME_HISTOGRAM_SQL),
    (app_jobs.log_income_histogram, app_jobs.LOG_INCOME_HISTOGRAM_SQL),
    (app_jobs.credit_histogram, app_jobs.CREDIT_HISTOGRAM_SQL),
    (app_jobs.log_credit_histogram, app_jobs.LOG_CREDIT_HISTOGRAM_SQL),
    (app_jobs.age_histogram, app_jobs.AGE_HISTOGRAM_SQL),
    (app_jobs.raw_employment_days_histogram, app_jobs.RAW_EMPLOYMENT_DAYS_HISTOGRAM_SQL),
    (app_jobs.employment_years_histogram, app_jobs.EMPLOYMENT_YEARS_HISTOGRAM_SQL),
    (app_jobs.application_rule_check, app_jobs.APPLICATION_RULE_CHECK_SQL),
    (app_jobs.feature_information_value, app_jobs.FEATURE_INFORMATION_VALUE_SQL),
    (app_jobs.category_variant_report, app_jobs.CATEGORY_VARIANT_REPORT_SQL),
    (bureau_jobs.bureau_numeric_means, bureau_jobs.BUREAU_NUMERIC_MEANS_SQL),
    (bureau_jobs.bureau_category_vocabulary, bureau_jobs.BUREAU_CATEGORY_VOCABULARY_SQL),
    (bureau_jobs.bureau_category_shares, bureau_jobs.BUREAU_CATEGORY_SHARES_SQL),
    (bureau_jobs.bureau_loan_counts, bureau_jobs.BUREAU_LOAN_COUNTS_SQL),
    (bureau_jobs.bureau_credit_totals, bureau_jobs.BUREAU_CREDIT_TOTALS_SQL),
    (bureau_jobs.debt_credit_ratio, bureau_jobs.DEBT_CREDIT_RATIO_SQL),
    (bureau_jobs.overdue_debt_ratio, bureau_jobs.OVERDUE_DEBT_RATIO_SQL),
    (bureau_jobs.bureau_summary, bureau_jobs.BUREAU_SUMMARY_SQL),
    (bureau_jobs.bureau_missing_profile, bureau_jobs.BUREAU_MISSING_PROFILE_SQL),
    (bureau_jobs.bureau_integrity_report, bureau_jobs.BUREAU_INTEGRITY_REPORT_SQL),
    (bureau_jobs.top_bureau_applicants, bureau_jobs.TOP_BUREAU_APPLICANTS_SQL),
    (scores.auc_gain_between_runs, scores.AUC_GAIN_BETWEEN_RUNS_SQL),
    (bureau_jobs.open_loan_history, bureau_jobs.OPEN_LOAN_HISTORY_SQL),
    (bureau_jobs.bureau_clean_load, bureau_jobs.BUREAU_CLEAN_LOAD_SQL),
    (splits.balanced_class_weights, splits.BALANCED_CLASS_WEIGHTS_SQL),
    (splits.fixed_class_weights, splits.FIXED_CLASS_WEIGHTS_SQL),
    (current_scores.latest_score_per_application, current_scores.LATEST_SCORE_PER_APPLICATION_SQL),
]

TABLES_OF = {"scores": ["model_scores", "application"], "application": ["application", "bureau"], "bureau": ["application", "bureau"]}


def _needs(job) -> list[str]:
    module = job.__module__.rsplit(".", 1)[-1]
    return TABLES_OF.get(module, ["application", "model_scores"])


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    ok, msg = compare(job(spark, data_dir), sql, data_dir)
    assert ok, msg


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    missing = [t for t in _needs(job) if not os.path.exists(os.path.join(odd_dir, f"{t}.parquet"))]
    if missing:
        pytest.skip(f"odd tables lack {missing}")
    ok, msg = compare(job(spark, odd_dir), sql, odd_dir)
    assert ok, msg
