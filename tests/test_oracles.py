"""Each query against its SQL statement of the same result, run by DuckDB."""

from __future__ import annotations

import os

import pytest

from loanlake.plans import bureau as bq
from loanlake.plans import drift as dq
from loanlake.plans import extracts as xq
from loanlake.plans import features as fq
from loanlake.plans import horizon as hq
from loanlake.plans import loss as lq
from loanlake.plans import modeling as mq
from loanlake.plans import profiling as pq
from loanlake.plans import quality as qq
from loanlake.plans import rates as rq
from loanlake.plans import servicing as sq

from table_checks import assert_same_rows, data_root, duck

CASES = {
    "current_loan_book": (pq.current_loan_book, pq.CURRENT_LOAN_BOOK_SQL),
    "cohort_filter": (pq.cohort_filter, pq.COHORT_FILTER_SQL),
    "null_summary": (pq.null_summary, pq.NULL_SUMMARY_SQL),
    "joint_null_audit": (pq.joint_null_audit, pq.JOINT_NULL_AUDIT_SQL),
    "describe_numeric": (pq.describe_numeric, pq.DESCRIBE_NUMERIC_SQL),
    "status_value_counts": (pq.status_value_counts, pq.STATUS_VALUE_COUNTS_SQL),
    "cohort_signals": (pq.cohort_signals, pq.COHORT_SIGNALS_SQL),
    "joint_income_listing": (pq.joint_income_listing, pq.JOINT_INCOME_LISTING_SQL),
    "label_mapping": (pq.label_mapping, pq.LABEL_MAPPING_SQL),
    "shape_report": (pq.shape_report, pq.SHAPE_REPORT_SQL),
    "drop_leakage": (fq.drop_leakage, fq.DROP_LEAKAGE_SQL),
    "drop_high_cardinality": (fq.drop_high_cardinality, fq.DROP_HIGH_CARDINALITY_SQL),
    "encode_target": (fq.encode_target, fq.ENCODE_TARGET_SQL),
    "filter_ambiguous": (fq.filter_ambiguous, fq.FILTER_AMBIGUOUS_SQL),
    "joint_flag": (fq.joint_flag, fq.JOINT_FLAG_SQL),
    "joint_fill": (fq.joint_fill, fq.JOINT_FILL_SQL),
    "presence_flags": (fq.presence_flags, fq.PRESENCE_FLAGS_SQL),
    "sentinel_fill": (fq.sentinel_fill, fq.SENTINEL_FILL_SQL),
    "ordinal_grade": (fq.ordinal_grade, fq.ORDINAL_GRADE_SQL),
    "labelled_cohort": (fq.labelled_cohort, fq.LABELLED_COHORT_SQL),
    "zero_fill": (fq.zero_fill, fq.ZERO_FILL_SQL),
    "median_impute": (fq.median_impute, fq.MEDIAN_IMPUTE_SQL),
    "one_hot_levels": (fq.one_hot_levels, fq.ONE_HOT_LEVELS_SQL),
    "residual_nulls": (fq.residual_nulls, fq.RESIDUAL_NULLS_SQL),
    "flag_value_counts": (fq.flag_value_counts, fq.FLAG_VALUE_COUNTS_SQL),
    "duplicate_rows_report": (qq.duplicate_rows_report, qq.DUPLICATE_ROWS_REPORT_SQL),
    "domain_rule_violations": (qq.domain_rule_violations, qq.DOMAIN_RULE_VIOLATIONS_SQL),
    "category_text_variants": (qq.category_text_variants, qq.CATEGORY_TEXT_VARIANTS_SQL),
    "top_employer_titles": (qq.top_employer_titles, qq.TOP_EMPLOYER_TITLES_SQL),
    "orphan_loan_references": (qq.orphan_loan_references, qq.ORPHAN_LOAN_REFERENCES_SQL),
    "late_arrival_report": (qq.late_arrival_report, qq.LATE_ARRIVAL_REPORT_SQL),
    "status_mix_by_extract": (qq.status_mix_by_extract, qq.STATUS_MIX_BY_EXTRACT_SQL),
    "default_rate_by_grade": (rq.default_rate_by_grade, rq.DEFAULT_RATE_BY_GRADE_SQL),
    "default_rate_by_purpose": (rq.default_rate_by_purpose, rq.DEFAULT_RATE_BY_PURPOSE_SQL),
    "default_rate_by_state": (rq.default_rate_by_state, rq.DEFAULT_RATE_BY_STATE_SQL),
    "vintage_default_rates": (rq.vintage_default_rates, rq.VINTAGE_DEFAULT_RATES_SQL),
    "dti_quartiles_by_grade": (rq.dti_quartiles_by_grade, rq.DTI_QUARTILES_BY_GRADE_SQL),
    "status_event_dedupe": (sq.status_event_dedupe, sq.STATUS_EVENT_DEDUPE_SQL),
    "loan_status_as_of": (sq.loan_status_as_of, sq.LOAN_STATUS_AS_OF_SQL),
    "roll_rate_matrix": (sq.roll_rate_matrix, sq.ROLL_RATE_MATRIX_SQL),
    "first_default_event": (sq.first_default_event, sq.FIRST_DEFAULT_EVENT_SQL),
    "evaluate_bureau_scores": (bq.evaluate_bureau_scores, bq.EVALUATE_BUREAU_SCORES_SQL),
    "auc_by_model_version": (bq.auc_by_model_version, bq.AUC_BY_MODEL_VERSION_SQL),
    "ks_statistic": (bq.ks_statistic, bq.KS_STATISTIC_SQL),
    "calibration_by_band": (bq.calibration_by_band, bq.CALIBRATION_BY_BAND_SQL),
    "score_decile_table": (bq.score_decile_table, bq.SCORE_DECILE_TABLE_SQL),
    "threshold_sweep": (bq.threshold_sweep, bq.THRESHOLD_SWEEP_SQL),
    "score_drift_psi": (bq.score_drift_psi, bq.SCORE_DRIFT_PSI_SQL),
    "exposure_latest": (lq.exposure_latest, lq.EXPOSURE_LATEST_SQL),
    "expected_loss_by_loan": (lq.expected_loss_by_loan, lq.EXPECTED_LOSS_BY_LOAN_SQL),
    "expected_loss_by_grade": (lq.expected_loss_by_grade, lq.EXPECTED_LOSS_BY_GRADE_SQL),
    "default_within_12_months": (hq.default_within_12_months, hq.DEFAULT_WITHIN_12_MONTHS_SQL),
    "backtest_expected_loss": (lq.backtest_expected_loss, lq.BACKTEST_EXPECTED_LOSS_SQL),
    "exposure_at_default": (lq.exposure_at_default, lq.EXPOSURE_AT_DEFAULT_SQL),
    "default_curve_by_vintage": (rq.default_curve_by_vintage, rq.DEFAULT_CURVE_BY_VINTAGE_SQL),
    "feature_drift_psi": (dq.feature_drift_psi, dq.FEATURE_DRIFT_PSI_SQL),
    "expected_loss_by_vintage": (lq.expected_loss_by_vintage, lq.EXPECTED_LOSS_BY_VINTAGE_SQL),
    "loss_given_default": (lq.loss_given_default, lq.LOSS_GIVEN_DEFAULT_SQL),
    "reconcile_book_with_events": (sq.reconcile_book_with_events, sq.RECONCILE_BOOK_WITH_EVENTS_SQL),
    "roll_rate_by_month": (sq.roll_rate_by_month, sq.ROLL_RATE_BY_MONTH_SQL),
    "quarantine_bad_lines": (xq.quarantine_bad_lines, xq.QUARANTINE_BAD_LINES_SQL),
    "ingest_loan_extract": (xq.ingest_loan_extract, xq.INGEST_LOAN_EXTRACT_SQL),
    "infer_extract_schema": (xq.infer_extract_schema, xq.INFER_EXTRACT_SCHEMA_SQL),
    "upsert_loan_extract": (xq.upsert_loan_extract, xq.UPSERT_LOAN_EXTRACT_SQL),
    "extract_change_summary": (xq.extract_change_summary, xq.EXTRACT_CHANGE_SUMMARY_SQL),
    "stratified_split": (mq.split_labelled_cohort, mq.STRATIFIED_SPLIT_SQL),
    "balanced_class_weights": (mq.balanced_class_weights, mq.BALANCED_CLASS_WEIGHTS_SQL),
    "train_default_model": (mq.train_default_model, mq.TRAIN_DEFAULT_MODEL_SQL),
    "require_label_column": (fq.require_label_column, fq.REQUIRE_LABEL_COLUMN_SQL),
}

ORDERED = {"null_summary", "status_value_counts", "joint_income_listing", "label_mapping",
           "shape_report", "top_employer_titles"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, sf001, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, sf001), duck(sf001), sql, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_on_odd_rows(spark, name):
    odd = os.path.join(data_root(), "odd")
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, odd), duck(odd), sql, ordered=name in ORDERED)
