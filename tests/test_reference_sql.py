"""Each job against its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck
from tributary.plans import exploration_jobs as ex
from tributary.plans import feature_jobs as fe
from tributary.plans import run_jobs as ru
from tributary.plans import sample_jobs as sa
from tributary.plans import saved_tree_jobs as st

CASES = [
    ("parse_readings", sa.parse_readings, sa.PARSED_READINGS_SQL, ["sample_id"]),
    ("label_samples", sa.label_samples, sa.SAMPLE_LABELS_SQL, ["sample_id"]),
    ("rule_pass_flags", sa.rule_pass_flags, sa.RULE_PASS_FLAGS_SQL, ["sample_id"]),
    ("validate_label_inputs", sa.validate_label_inputs, sa.LABEL_INPUT_PROBLEMS_SQL, ["sample_id"]),
    ("profile_text_columns", sa.profile_text_columns, sa.TEXT_COLUMN_PROFILE_SQL, ["column_name"]),
    ("label_input_coverage", sa.label_input_coverage, sa.LABEL_INPUT_COVERAGE_SQL, ["station_code"]),
    ("token_census", sa.token_census, sa.TOKEN_CENSUS_SQL, ["column_name", "token"]),
    ("unsafe_spells", sa.unsafe_spells, sa.UNSAFE_SPELLS_SQL, ["first_sample_id"]),
    ("clean_and_label_samples", sa.clean_and_label_samples, sa.CLEANED_SAMPLES_SQL, ["sample_id"]),
    ("upsert_current_samples", sa.upsert_current_samples, sa.CURRENT_SAMPLES_SQL, ["sample_id"]),
    ("class_changes_from_corrections", sa.class_changes_from_corrections, sa.CLASS_CHANGES_SQL, ["sample_id"]),
    ("class_distribution", ex.class_distribution, ex.CLASS_DISTRIBUTION_SQL, ["water_quality"]),
    ("box_stats", ex.box_stats, ex.BOX_STATS_SQL, ["water_quality"]),
    ("class_crosstab", ex.class_crosstab, ex.CLASS_CROSSTAB_SQL, ["water_body_type"]),
    ("class_share_by_body_type", ex.class_share_by_body_type, ex.CLASS_SHARE_BY_BODY_TYPE_SQL, ["water_body_type"]),
    ("class_share_by_state", ex.class_share_by_state, ex.CLASS_SHARE_BY_STATE_SQL, ["state_name"]),
    ("class_share_by_station", ex.class_share_by_station, ex.CLASS_SHARE_BY_STATION_SQL, ["station_code"]),
    ("group_sizes", ex.group_sizes, ex.GROUP_SIZES_SQL, ["group_column", "group_value"]),
    ("correlation_matrix", ex.correlation_matrix, ex.CORRELATION_MATRIX_SQL, ["feature_x", "feature_y"]),
    ("pair_density", ex.pair_density, ex.PAIR_DENSITY_SQL, ["feature_x", "feature_y", "water_quality", "bin_x", "bin_y"]),
    ("class_density", ex.class_density, ex.CLASS_DENSITY_SQL, ["water_quality", "feature", "point"]),
    ("scatter_points", ex.scatter_points, ex.SCATTER_POINTS_SQL, ["sample_id"]),
    ("station_trends", ex.station_trends, ex.STATION_TRENDS_SQL, ["station_code", "year"]),
    ("fit_vocabulary", fe.fit_vocabulary, fe.FEATURE_VOCABULARY_SQL, ["feature_pos"]),
    ("one_hot_features", fe.one_hot_features, fe.ONE_HOT_FEATURES_SQL, ["sample_id", "feature"]),
    ("impute_medians", fe.impute_medians, fe.FEATURE_MEDIANS_SQL, ["feature"]),
    ("impute_features", fe.impute_features, fe.IMPUTED_FEATURES_SQL, ["sample_id"]),
    ("class_weights", fe.class_weights, fe.CLASS_WEIGHTS_SQL, ["water_quality"]),
    ("confusion_matrix", ru.confusion_matrix, ru.CONFUSION_MATRIX_SQL, ["run_id", "y_true", "y_pred"]),
    ("precision_weighted", ru.precision_weighted, ru.PRECISION_WEIGHTED_SQL, ["run_id"]),
    ("recall_weighted", ru.recall_weighted, ru.RECALL_WEIGHTED_SQL, ["run_id"]),
    ("f1_weighted", ru.f1_weighted, ru.F1_WEIGHTED_SQL, ["run_id"]),
    ("balanced_accuracy", ru.balanced_accuracy, ru.BALANCED_ACCURACY_SQL, ["run_id"]),
    ("log_loss", ru.log_loss, ru.LOG_LOSS_SQL, ["run_id"]),
    ("classification_report", ru.classification_report, ru.CLASSIFICATION_REPORT_SQL, ["run_id", "label"]),
    ("calibration_curve", ru.calibration_curve, ru.CALIBRATION_CURVE_SQL, ["run_id", "bin"]),
    ("calibration_by_variant", ru.calibration_by_variant, ru.CALIBRATION_BY_VARIANT_SQL, ["model_name", "variant", "bin"]),
    ("confidence_histogram", ru.confidence_histogram, ru.CONFIDENCE_HISTOGRAM_SQL, ["run_id", "bin"]),
    ("cv_metric_summary", ru.cv_metric_summary, ru.CV_METRIC_SUMMARY_SQL, ["run_id", "metric"]),
    ("run_metrics", ru.run_metrics, ru.RUN_METRICS_SQL, ["run_id"]),
    ("variant_comparison", ru.variant_comparison, ru.VARIANT_COMPARISON_SQL, ["model_name", "variant"]),
    ("error_rate_by_body_type", ru.error_rate_by_body_type, ru.ERROR_RATE_BY_BODY_TYPE_SQL, ["run_id", "water_body_type"]),
    ("export_run_predictions", ru.export_run_predictions, ru.EXPORTED_PREDICTIONS_SQL, ["run_id", "sample_id"]),
    ("score_given_trees", st.score_given_trees, st.SAVED_TREE_SCORES_SQL, ["model_id", "sample_id"]),
    ("leaf_occupancy", st.leaf_occupancy, st.LEAF_OCCUPANCY_SQL, ["model_id", "leaf_id"]),
    ("evaluate_given_trees", st.evaluate_given_trees, st.SAVED_TREE_GRADES_SQL, ["model_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir", "sf_mid"])
def test_job_matches_reference_sql(spark, request, folder, name, job, sql, key):
    base = request.getfixturevalue(folder)
    expected = duck(sql, base)
    assert_same_rows(job(spark, base), expected, key, rel=1e-9, abs_tol=1e-9)

