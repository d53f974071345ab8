"""Registry of the reports available from the CLI, in analysis workflow order."""

from gradecast.plans import (
    comparison,
    components,
    diagnostics,
    distributions,
    experiments,
    exports,
    features,
    linear_models,
    profiling,
    schools,
    scoring,
    splits,
    tree_models,
    tuning,
)

REPORTS = {
    report.__name__: report
    for report in (
        exports.clean_csv_export,
        exports.csv_reject_report,
        exports.csv_types_by_file,
        profiling.null_profile,
        profiling.training_readiness_report,
        profiling.feature_summary_stats,
        profiling.feature_quantiles_approx,
        profiling.column_cardinality_approx,
        profiling.feature_correlations,
        profiling.feature_collinearity,
        splits.bernoulli_sample,
        splits.train_test_split,
        splits.kfold_assignment,
        distributions.feature_distribution_report,
        distributions.feature_density_curves,
        distributions.gpa_by_derived_feature,
        distributions.intake_drift_report,
        features.derived_features,
        features.category_index,
        features.one_hot_encoding,
        features.feature_layout,
        features.feature_vectors,
        features.standard_scaled_features,
        features.min_max_scaled_features,
        components.pca_variance_report,
        components.pca_loadings,
        components.pca_projection,
        components.pca_coefficients_by_feature,
        linear_models.ridge_predictions,
        linear_models.ridge_coefficients,
        linear_models.glm_gaussian_summary,
        linear_models.elastic_net_grid_coefficients,
        linear_models.ridge_mode_comparison,
        tree_models.decision_tree_predictions,
        tree_models.decision_tree_rules,
        tree_models.random_forest_predictions,
        tree_models.boosted_trees_predictions,
        tree_models.boosting_round_curve,
        tree_models.tree_feature_importances,
        tree_models.boosted_response_curves,
        comparison.model_leaderboard,
        comparison.model_leaderboard_pca,
        comparison.model_fit_timing,
        comparison.cv_model_comparison,
        tuning.tuned_linear_report,
        tuning.tuned_linear_report_pca,
        tuning.tuned_linear_predictions,
        tuning.tuned_top_coefficients,
        tuning.tuned_model_diagnostics,
        tuning.cv_grid_scores,
        experiments.split_seed_stability,
        experiments.sample_size_learning_curve,
        experiments.derived_feature_ablation,
        experiments.input_column_ablation,
        experiments.out_of_fold_predictions,
        diagnostics.regression_metrics,
        diagnostics.residual_histogram,
        diagnostics.residual_density,
        diagnostics.actual_vs_predicted_density,
        diagnostics.prediction_calibration,
        diagnostics.errors_by_category,
        diagnostics.largest_residuals,
        schools.per_school_ridge,
        schools.school_effect_ridge,
        schools.errors_by_school,
        scoring.batch_score_intake,
        scoring.portable_model_scores,
        scoring.intake_prediction_intervals,
        scoring.intake_prediction_drivers,
        scoring.retrain_on_reported_gpa,
    )
}
