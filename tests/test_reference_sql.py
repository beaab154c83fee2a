"""Jobs compared with their DuckDB reference SQL on the smallest and the odd tables."""

from __future__ import annotations

import pytest

from pairaudit.plans import jobs
from pairaudit.plans import reference_sql as sql

from compare import assert_same, copy_without_ties, duck

CASES = {
    "label_predictions": (jobs.label_predictions, sql.LABEL_PREDICTIONS_SQL),
    "label_truth": (jobs.label_truth, sql.LABEL_TRUTH_SQL),
    "dedupe_predictions": (jobs.dedupe_predictions, sql.DEDUPE_PREDICTIONS_SQL),
    "error_matrix": (jobs.error_matrix, sql.ERROR_MATRIX_SQL),
    "keyed_diff": (jobs.keyed_diff, sql.KEYED_DIFF_SQL),
    "mismatch_code": (jobs.mismatch_code, sql.MISMATCH_CODE_SQL),
    "matched_records": (jobs.matched_records, sql.MATCHED_RECORDS_SQL),
    "mismatched_records": (jobs.mismatched_records, sql.MISMATCHED_RECORDS_SQL),
    "extra_records": (jobs.extra_records, sql.EXTRA_RECORDS_SQL),
    "missing_records": (jobs.missing_records, sql.MISSING_RECORDS_SQL),
    "decode_mismatch_columns": (jobs.decode_mismatch_columns, sql.DECODE_MISMATCH_COLUMNS_SQL),
    "mismatch_category": (jobs.mismatch_category, sql.MISMATCH_CATEGORY_SQL),
    "precision_recall_f1": (jobs.precision_recall_f1, sql.PRECISION_RECALL_F1_SQL),
    "run_counts": (jobs.run_counts, sql.RUN_COUNTS_SQL),
    "mismatch_type_summary": (jobs.mismatch_type_summary, sql.MISMATCH_TYPE_SUMMARY_SQL),
    "deviation_histogram": (jobs.deviation_histogram, sql.DEVIATION_HISTOGRAM_SQL),
    "error_matrix_by_model_version": (jobs.error_matrix_by_model_version, sql.ERROR_MATRIX_BY_MODEL_VERSION_SQL),
    "error_class_by_rank": (jobs.error_class_by_rank, sql.ERROR_CLASS_BY_RANK_SQL),
    "score_calibration_bins": (jobs.score_calibration_bins, sql.SCORE_CALIBRATION_BINS_SQL),
    "top_error_sources": (jobs.top_error_sources, sql.TOP_ERROR_SOURCES_SQL),
    "daily_validation_trend": (jobs.daily_validation_trend, sql.DAILY_VALIDATION_TREND_SQL),
    "mismatch_column_frequency": (jobs.mismatch_column_frequency, sql.MISMATCH_COLUMN_FREQUENCY_SQL),
    "entity_id_crosswalk": (jobs.entity_id_crosswalk, sql.ENTITY_ID_CROSSWALK_SQL),
    "attribute_score_profile": (jobs.attribute_score_profile, sql.ATTRIBUTE_SCORE_PROFILE_SQL),
    "composite_key": (jobs.composite_key_plain, sql.COMPOSITE_KEY_SQL),
    "composite_key_unambiguous": (jobs.composite_key_unambiguous, sql.COMPOSITE_KEY_UNAMBIGUOUS_SQL),
    "row_fingerprint": (jobs.row_fingerprint_plain, sql.ROW_FINGERPRINT_SQL),
    "row_fingerprint_unambiguous": (jobs.row_fingerprint_unambiguous, sql.ROW_FINGERPRINT_UNAMBIGUOUS_SQL),
    "blank_fill": (jobs.blank_fill, sql.BLANK_FILL_SQL),
    "decision_path_counts": (jobs.decision_path_counts, sql.DECISION_PATH_COUNTS_SQL),
    "candidate_fanout_profile": (jobs.candidate_fanout_profile, sql.CANDIDATE_FANOUT_PROFILE_SQL),
    "multi_match_sources": (jobs.multi_match_sources, sql.MULTI_MATCH_SOURCES_SQL),
    "exception_pair_audit": (jobs.exception_pair_audit, sql.EXCEPTION_PAIR_AUDIT_SQL),
    "duplicate_key_report": (jobs.duplicate_key_report, sql.DUPLICATE_KEY_REPORT_SQL),
    "pair_key_quarantine": (jobs.pair_key_quarantine, sql.PAIR_KEY_QUARANTINE_SQL),
    "human_review_agreement": (jobs.human_review_agreement, sql.HUMAN_REVIEW_AGREEMENT_SQL),
    "error_matrix_by_decision_path": (jobs.error_matrix_by_decision_path, sql.ERROR_MATRIX_BY_DECISION_PATH_SQL),
    "threshold_sweep": (jobs.threshold_sweep, sql.THRESHOLD_SWEEP_SQL),
    "best_score_threshold": (jobs.best_score_threshold, sql.BEST_SCORE_THRESHOLD_SQL),
    "decode_mismatch_columns_parity": (jobs.decode_mismatch_columns_parity, sql.DECODE_MISMATCH_COLUMNS_PARITY_SQL),
    "column_null_profile": (jobs.column_null_profile, sql.COLUMN_NULL_PROFILE_SQL),
    "name_tokens": (jobs.name_tokens_letters, sql.NAME_TOKENS_SQL),
    "name_tokens_parity": (jobs.name_tokens_ascii, sql.NAME_TOKENS_PARITY_SQL),
    "token_overlap": (jobs.token_overlap, sql.TOKEN_OVERLAP_SQL),
    "token_overlap_parity": (jobs.token_overlap_parity, sql.TOKEN_OVERLAP_PARITY_SQL),
    "monthly_error_turnover": (jobs.monthly_error_turnover, sql.MONTHLY_ERROR_TURNOVER_SQL),
    "hub_source_error_profile": (jobs.hub_source_error_profile, sql.HUB_SOURCE_ERROR_PROFILE_SQL),
    "missed_match_causes": (jobs.missed_match_causes, sql.MISSED_MATCH_CAUSES_SQL),
    "release_decision_agreement": (jobs.release_decision_agreement, sql.RELEASE_DECISION_AGREEMENT_SQL),
    "curated_truth": (jobs.curated_truth, sql.CURATED_TRUTH_SQL),
    "rescore_decision_changes": (jobs.rescore_decision_changes, sql.RESCORE_DECISION_CHANGES_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root, tmp_path_factory):
    return copy_without_ties(f"{data_root}/{request.param}", str(tmp_path_factory.mktemp(request.param)))


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    job, reference = CASES[name]
    assert_same(job(spark, folder), duck(folder), reference, digits=6)


def test_full_audit_matches_reference_sql(spark, folder):
    result = jobs.er_validation_run(spark, folder, batch_id="20260101000000")
    assert set(r[0] for r in result.select("batch_id").distinct().collect()) == {"20260101000000"}
    assert_same(result.drop("batch_id"), duck(folder), sql.AUDIT_RESULT_SQL, digits=6)


def test_report_is_the_projection_of_the_run(spark, folder):
    run = jobs.er_validation_run(spark, folder, batch_id="b")
    report = jobs.validation_report(spark, folder, batch_id="b")
    cols = report.columns
    assert len(cols) == 13
    assert sorted(map(tuple, run.select(*cols).collect()), key=repr) == sorted(map(tuple, report.collect()), key=repr)
