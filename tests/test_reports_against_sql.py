"""Test that every report expressible in plain SQL matches its DuckDB reference query."""

import pytest

from gradecast.plans import (
    distributions,
    distributions_sql,
    exports,
    exports_sql,
    features,
    features_sql,
    profiling,
    profiling_sql,
)
from tests.support.tables import assert_rows_equal

SQL_BY_REPORT = {
    profiling.null_profile: profiling_sql.NULL_PROFILE,
    profiling.training_readiness_report: profiling_sql.TRAINING_READINESS,
    profiling.feature_summary_stats: profiling_sql.SUMMARY_STATISTICS,
    profiling.feature_correlations: profiling_sql.CORRELATIONS,
    distributions.feature_distribution_report: distributions_sql.FEATURE_HISTOGRAMS,
    distributions.gpa_by_derived_feature: distributions_sql.GPA_BY_DERIVED_FEATURE,
    distributions.intake_drift_report: distributions_sql.INTAKE_DRIFT,
    features.derived_features: features_sql.DERIVED_FEATURES,
    features.category_index: features_sql.CATEGORY_INDEX,
    features.one_hot_encoding: features_sql.ONE_HOT_FORMS,
    features.feature_layout: features_sql.FEATURE_LAYOUT,
    features.feature_vectors: features_sql.FEATURE_VECTORS,
    features.standard_scaled_features: features_sql.STANDARD_SCALED_VECTORS,
    features.min_max_scaled_features: features_sql.MIN_MAX_SCALED_VECTORS,
    exports.clean_csv_export: exports_sql.COMPLETE_STUDENTS,
    exports.csv_reject_report: exports_sql.REJECTED_LINES,
    exports.csv_types_by_file: exports_sql.TYPES_BY_FILE,
}


@pytest.mark.parametrize("report", SQL_BY_REPORT, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, tables, report):
    expected = tables.query(SQL_BY_REPORT[report])
    assert expected
    assert_rows_equal(report(spark, tables.dir), expected)
