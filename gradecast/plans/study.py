"""End-to-end study pipeline, from CSV exports to a model leaderboard and the data for every chart."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradecast.functions.draws import (
    N_FOLDS,
    TRAIN,
    is_sampled,
    is_in_split,
    assign_fold,
    assign_split,
)
from gradecast.operators.csv_lines import LOADED, has_status, parse_lines
from gradecast.operators.density import estimate_density_curves
from gradecast.operators.histograms import compute_histograms
from gradecast.operators.linear import get_top_coefficients
from gradecast.operators.metrics import SIDE_METRICS, metrics_side_by_side, with_places
from gradecast.operators.moments import summarise_folds
from gradecast.operators.preprocessing import PrincipalComponents
from gradecast.operators.profile import count_nulls
from gradecast.operators.regressors import REGRESSORS, fit_regressors
from gradecast.operators.tuning import TunedModel, tune_on_folds
from gradecast.plans.cohort import usable, with_residuals
from gradecast.plans.components import build_explained_variance_curve
from gradecast.plans.diagnostics import OUTCOME_REPORTS, materialize_test_predictions
from gradecast.plans.exports import (
    HEADER_LAYOUT,
    ExportLayout,
    compute_sample_fraction,
    count_loaded_and_rejected,
    build_size_report,
)
from gradecast.plans.tuning import get_top_coefficients_output_name
from gradecast.session import run_concurrently, time_call
from gradecast.sources.csv_files import (
    BUDGET_MIB,
    LINE_POSITION_COLUMNS,
    measure_exports,
)
from gradecast.sources.storage import (
    generate_scratch_path,
    scratch_folder,
    materialize_as_parquet,
)
from gradecast.sources.tables import FEATURES
from gradecast.sources.versions import publish
from gradecast.spec import DEFAULT_SEED, Mode

logger = logging.getLogger(__name__)

TUNED_MODEL_NAME = "TunedLinear"
MAX_SEED = 2**32 - 1

# The models do not need integers, so parse numeric columns as double to avoid rejecting an age written as 16.0.
STUDY_LAYOUT = ExportLayout(
    {
        name: "string" if name in FEATURES.categories else "double"
        for name in HEADER_LAYOUT.columns
    },
    by_header=True,
)


def resolve_arguments(seed: int | None, mode: int | None) -> tuple[int, Mode]:
    """Return the seed and mode, using defaults for missing or out-of-range values. Raise TypeError for non-integers."""
    for name, value in (("seed", seed), ("mode", mode)):
        if isinstance(value, bool) or not isinstance(value, int | None):
            raise TypeError(f"{name} must be an integer, got {value!r}")
    return (
        seed if seed is not None and 0 <= seed <= MAX_SEED else DEFAULT_SEED,
        Mode(mode) if mode in list(Mode) else Mode.SCALED,
    )


def run_study(
    spark: SparkSession,
    dataset: str,
    seed: int | None = None,
    mode: int | None = None,
    output_dir: str | None = None,
    budget_mib: float = BUDGET_MIB,
    layout: ExportLayout = STUDY_LAYOUT,
) -> DataFrame:
    """Sample, profile, split, compare five regressors and tune a linear model; return the six models' metrics.

    Each report is written as a table under ``output_dir``. Only sampled lines are parsed, and an infinite
    ``budget_mib`` disables sampling. Raises ValueError if the sample is non-empty and every line is rejected.
    """
    seed, mode = resolve_arguments(seed, mode)
    lines = layout.read_lines(spark, dataset)
    study = _Study(
        spark, seed, mode, output_dir or generate_scratch_path(spark, "study")
    )
    logger.info(
        "studying %s with seed %d in mode %d; writing to %s",
        dataset,
        seed,
        mode,
        study.output_dir,
    )

    input_size = measure_exports(spark, dataset)
    fraction = compute_sample_fraction(input_size, budget_mib)
    study.deliver("input_size", build_size_report(spark, input_size, budget_mib))
    with scratch_folder(spark, "study-sample") as scratch_dir:
        sample = materialize_as_parquet(
            draw_sample(lines, layout, fraction, seed), scratch_dir
        )
        n_loaded, n_rejected = count_loaded_and_rejected(sample)
        if n_rejected and not n_loaded:
            raise ValueError(
                f"all {n_rejected} sampled lines of {dataset} were refused; loading it lists the reasons"
            )
        leaderboard = study.examine(sample.filter(has_status(LOADED)).drop("status"))
    return leaderboard.select(
        "model_name",
        F.lit(fraction).alias("sample_fraction"),
        "n_train",
        "n_test",
        *SIDE_METRICS,
    )


def draw_sample(
    lines: DataFrame, layout: ExportLayout, fraction: float, seed: int
) -> DataFrame:
    """Sample and parse lines and assign splits and folds, keyed by file and line number since exports may lack IDs."""
    assignments = [
        assign_split(LINE_POSITION_COLUMNS, seed).alias("side"),
        assign_fold(LINE_POSITION_COLUMNS, seed).alias("fold"),
    ]
    parsed = parse_lines(
        lines.filter(is_sampled(LINE_POSITION_COLUMNS, fraction, seed)), layout.columns
    )
    records = parsed.select("status", *assignments, *layout.columns)
    # Rebalance so that a small sample of a large input is not written as one tiny file per input block.
    return records.hint("rebalance") if fraction < 1 else records


@dataclass(frozen=True)
class _Study:
    """Pipeline steps that run after sampling. Each writes its reports to ``output_dir``."""

    spark: SparkSession
    seed: int
    mode: Mode
    output_dir: str

    def deliver(self, name: str, report_df: DataFrame) -> DataFrame:
        return publish(report_df.coalesce(1), self.output_dir, name)

    def examine(self, sample: DataFrame) -> DataFrame:
        """Tune the linear model, run the remaining steps concurrently and return the leaderboard."""
        students = usable(sample)
        train = students.filter(is_in_split(TRAIN))
        folds, scan_seconds = time_call(
            summarise_folds, train, FEATURES, F.col("fold"), N_FOLDS
        )
        tuned, tuning_seconds = time_call(tune_on_folds, folds, FEATURES, self.mode)
        if not tuned.train.n_rows:
            logger.warning("no line on the training side has all of its numbers")
        steps = {
            "compare": partial(
                self._compare_models, students, tuned, scan_seconds, tuning_seconds
            ),
            "describe": partial(self._describe_sample, sample, train),
            "report": partial(self._report_tuning, tuned),
            "diagnose": partial(self._diagnose, students, tuned),
        }
        return run_concurrently(self.spark, steps)["compare"]

    def _describe_sample(self, sample: DataFrame, train: DataFrame) -> None:
        for column_stats in self.deliver(
            "sample_profile", count_nulls(sample.drop("side", "fold"))
        ).collect():
            logger.info("%s (%s): %d nulls in %d rows", *column_stats)
        self.deliver("feature_histograms", compute_histograms(train, FEATURES.measures))
        self.deliver(
            "feature_densities", estimate_density_curves(train, FEATURES.measures)
        )

    def _report_tuning(self, tuned: TunedModel) -> None:
        logger.info("cross-validation chose %s", tuned.setting)
        self.deliver(
            "explained_variance",
            build_explained_variance_curve(
                self.spark, PrincipalComponents.fit(tuned.train)
            ),
        )
        self.deliver("grid_scores", tuned.score_table(self.spark))
        self.deliver("tuned_setting", tuned.setting_table(self.spark))
        self.deliver("tuned_model", tuned.model.to_frame(self.spark))
        self.deliver(
            get_top_coefficients_output_name(self.mode),
            get_top_coefficients(self.spark, tuned.model, tuned.inputs),
        )

    def _diagnose(self, students: DataFrame, tuned: TunedModel) -> None:
        test_predictions = materialize_test_predictions(
            with_residuals(students, tuned.model)
        )
        for name, build_report in OUTCOME_REPORTS.items():
            self.deliver(name, build_report(test_predictions))

    def _compare_models(
        self,
        students: DataFrame,
        tuned: TunedModel,
        scan_seconds: float,
        tuning_seconds: float,
    ) -> DataFrame:
        """Fit the regressors and publish the leaderboard. All models reuse the tuning scan, so fit times include it."""
        train = students.filter(is_in_split(TRAIN))
        fitted = fit_regressors(
            train, FEATURES, mode=self.mode, seed=self.seed, moments=tuned.train
        )
        scored = fitted.score(students).withColumn(
            TUNED_MODEL_NAME, tuned.model.prediction()
        )
        metrics = metrics_side_by_side(
            scored, FEATURES.label, [*REGRESSORS, TUNED_MODEL_NAME]
        )
        fit_seconds = {
            name: scan_seconds + seconds
            for name, seconds in {
                **fitted.fit_seconds,
                TUNED_MODEL_NAME: tuning_seconds,
            }.items()
        }
        leaderboard = self.deliver("leaderboard", with_places(metrics, fit_seconds))
        for row in leaderboard.select(
            "place", "model_name", "rmse_test", "fit_seconds"
        ).collect():
            logger.info("%d. %s: test RMSE %s, fitted in %.2f s", *row)
        return leaderboard
