"""Test that streaming jobs match their batch results across restarts and micro-batch replays."""

import math
import random
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from gradecast.cli import main
from gradecast.operators.csv_lines import (
    get_loaded_rows,
    get_rejected_lines,
    with_line_numbers,
)
from gradecast.plans.scoring import load_model
from gradecast.sources import keyed_log
from gradecast.sources.tables import ANSWER_COLUMNS, FEATURES, STUDENT_COLUMNS
from gradecast.sources.versions import VersionedTable
from gradecast.streaming import catalog
from gradecast.streaming.accuracy import weekly_errors
from gradecast.streaming.catalog import FORMS, REPORTS, STUDENTS
from gradecast.streaming.ingest import ingest_tally, read_ingested_lines
from gradecast.streaming.monitors import daily_nulls, unseen_values, weekly_histograms
from gradecast.streaming.refit import current_coefficients, get_model_path
from gradecast.streaming.runtime import EXPORTS_DIR, LandingZone, StreamJob
from gradecast.streaming.scoring import current_predictions
from tests.support import made_up, stream_answers
from tests.support.tables import Tables, assert_rows_equal, add_derived_features


class StreamHarness:
    """Test harness that writes input to a job's landing zone and runs the job until all of it is processed."""

    def __init__(self, spark, folder: Path, start: Callable, data_dir: str):
        self.job = StreamJob(spark, str(folder / "state"), state_partitions=2)
        self.landing = LandingZone(spark, str(folder / "landing"))
        self.data_dir = data_dir
        self._start = start
        self._n_deliveries = 0

    def deliver(self, **records_by_table: list[dict]) -> None:
        self._n_deliveries += 1
        for table, records in records_by_table.items():
            made_up.write_rows(
                Path(self.landing.folder(table), f"{self._n_deliveries}.parquet"),
                table,
                records,
            )
        self._start(self.job, self.landing, self.data_dir).awaitTermination()

    def crash_before_the_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash after the write, forcing a replay of that batch."""
        commits_dir = Path(self.job.path("checkpoint"), "commits")
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def troubled_run(spark, odd_tables, tmp_path):
    """Return a runner that feeds a job the edge-case tables in three batches.

    The static students table is emptied after the first batch, and a crash is simulated after the second.
    """

    def run(start: Callable, *sources: str) -> StreamJob:
        harness = StreamHarness(spark, tmp_path, start, odd_tables.dir)
        harness.deliver(**{source: odd_tables.rows(source)[0::3] for source in sources})
        harness.data_dir = str(made_up.write_tables(tmp_path / "emptied"))
        harness.deliver(**{source: odd_tables.rows(source)[1::3] for source in sources})
        harness.crash_before_the_commit()
        harness.deliver(**{source: odd_tables.rows(source)[2::3] for source in sources})
        return harness.job

    return run


@pytest.fixture(scope="module")
def forms(odd_tables) -> pd.DataFrame:
    return add_derived_features(
        odd_tables.frame(FORMS).drop_duplicates("submission_id")
    )


def test_null_profile(troubled_run, odd_tables):
    forms = {row["submission_id"]: row for row in odd_tables.rows(FORMS)}.values()
    records = [
        (form["submitted_at"].date(), name, form[name] is None)
        for form in forms
        for name in ANSWER_COLUMNS
    ]
    null_flags = pd.DataFrame(
        records, columns=["submitted_on", "column_name", "is_null"]
    )
    by_day = null_flags.groupby(["submitted_on", "column_name"]).is_null
    expected = by_day.agg(null_count="sum", total_rows="size").reset_index()
    assert_rows_equal(daily_nulls(troubled_run(catalog.null_profile, FORMS)), expected)


def test_feature_histograms(troubled_run, odd_tables, forms):
    students = add_derived_features(odd_tables.frame(STUDENTS))
    records = []
    for name in FEATURES.numbers:
        finite_values = students[name][np.isfinite(students[name])]
        margin = 0.5 if finite_values.nunique() == 1 else 0
        low = finite_values.min() - margin
        high = finite_values.max() + margin
        for week, value in zip(
            stream_answers.week_start(forms.submitted_at), forms[name], strict=True
        ):
            if math.isfinite(value):
                bin_index = min(29, math.floor((value - low) / (high - low) * 30))
                records.append(
                    (
                        week,
                        name,
                        -1 if value < low else 30 if value > high else bin_index,
                    )
                )
    binned = pd.DataFrame(records, columns=["week_start", "column_name", "bin"])
    expected = binned.value_counts().reset_index(name="n_rows")
    assert {-1, 30} <= set(expected.bin)
    assert_rows_equal(
        weekly_histograms(troubled_run(catalog.feature_histograms, FORMS)), expected
    )


def test_unseen_categories(troubled_run, odd_tables, forms):
    students = odd_tables.frame(STUDENTS)
    answers = forms.melt(
        "submitted_at", list(FEATURES.categories), "column_name", "category_value"
    ).dropna()
    is_unseen = [
        value not in set(students[name])
        for name, value in answers[["column_name", "category_value"]].values
    ]
    timestamps_by_category = (
        answers[is_unseen]
        .groupby(["column_name", "category_value"], as_index=False)
        .submitted_at
    )
    expected = timestamps_by_category.agg(
        n_forms="size", first_submitted_at="min", last_submitted_at="max"
    )
    assert len(expected) == 3
    assert_rows_equal(
        unseen_values(troubled_run(catalog.unseen_categories, FORMS)), expected
    )


def test_score_upsert(troubled_run, odd_tables):
    job = troubled_run(catalog.score_upsert, FORMS)
    assert_rows_equal(
        current_predictions(job), stream_answers.expected_latest_predictions(odd_tables)
    )


def test_error_monitor(troubled_run, odd_tables):
    job = troubled_run(catalog.error_monitor, FORMS, REPORTS)
    assert_rows_equal(
        weekly_errors(job), stream_answers.expected_weekly_errors(odd_tables)
    )


def test_error_monitor_across_log_compactions(
    spark, troubled_run, odd_tables, monkeypatch
):
    monkeypatch.setattr(keyed_log, "VERSIONS_PER_TIER", 2)
    job = troubled_run(catalog.error_monitor, FORMS, REPORTS)
    assert_rows_equal(
        weekly_errors(job), stream_answers.expected_weekly_errors(odd_tables)
    )
    assert VersionedTable(spark, job.path("events/tier-1")).exists()


def test_late_forms_update_error_metrics_even_after_extreme_outlier(spark, tmp_path):
    records = made_up.make_students(200)
    day = timedelta(days=1)
    report = made_up.make_report(
        1, student_id=1, gpa=3.0, reported_at=made_up.TERM_START + 2 * day
    )
    outlier_form = made_up.make_form(
        1, records[0], made_up.TERM_START, study_hours=1e15
    )
    corrected_form = made_up.make_form(2, records[0], made_up.TERM_START + day)
    records_by_table = {
        STUDENTS: records,
        FORMS: [outlier_form, corrected_form],
        REPORTS: [report],
    }
    tables = Tables(made_up.write_tables(tmp_path / "tables", **records_by_table))

    harness = StreamHarness(spark, tmp_path, catalog.error_monitor, tables.dir)
    harness.deliver(student_intake=[], gpa_reports=[report])
    assert weekly_errors(harness.job).collect() == [
        (made_up.TERM_START.date(), 1, 0, None, None, None)
    ]
    harness.deliver(student_intake=[outlier_form])
    assert weekly_errors(harness.job).first().rmse > 1e12
    harness.deliver(student_intake=[corrected_form])
    assert_rows_equal(
        weekly_errors(harness.job), stream_answers.expected_weekly_errors(tables)
    )


def test_ridge_refit(spark, troubled_run, odd_tables):
    job = troubled_run(catalog.ridge_refit, STUDENTS)
    expected = stream_answers.coefficients(odd_tables)
    assert_rows_equal(current_coefficients(job), expected)
    assert load_model(spark, get_model_path(job)).intercept == pytest.approx(
        expected.coefficient.iloc[-1]
    )


def test_csv_ingest(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, catalog.csv_ingest, "")
    folder = Path(harness.landing.folder(EXPORTS_DIR))
    folder.mkdir(parents=True)
    first = made_up.make_student(
        1, random.Random(1), gpa=3.5, parental_education="Degree"
    )
    second = made_up.make_student(
        2, random.Random(2), gpa=None, parental_education="Degree"
    )
    # The truncated line is synthetic test data.
    files = {
        "a.csv": [first, first, second],
        "b.csv": [second, "17,cut off", ""],
        "c.csv": [],
    }
    for name, content in files.items():
        lines = [
            item if isinstance(item, str) else made_up.csv_line(item)
            for item in content
        ]
        (folder / name).write_text("\n".join([made_up.HEADER, *lines, ""]))
        harness.deliver()
        if name == "b.csv":
            harness.crash_before_the_commit()

    ingested_df = read_ingested_lines(harness.job)
    assert sorted(ingest_tally(harness.job).collect()) == [
        ("a.csv", 3, 0, 3.5),
        ("b.csv", 1, 1, None),
    ]
    expected = [
        {"file_name": name, **item}
        for name in files
        for item in files[name]
        if isinstance(item, dict)
    ]
    assert_rows_equal(get_loaded_rows(ingested_df, STUDENT_COLUMNS), expected)
    assert get_rejected_lines(with_line_numbers(ingested_df)).collect() == [
        ("b.csv", 3, "malformed", None, "17,cut off")
    ]


@pytest.mark.parametrize("name", catalog.STREAMS)
def test_result_is_empty_before_first_batch(spark, tmp_path, name):
    assert catalog.STREAMS[name].result(StreamJob(spark, str(tmp_path))).isEmpty()


def test_starting_job_leaves_session_config_unchanged(spark, tmp_path):
    original_conf = spark.conf.getAll
    StreamHarness(spark, tmp_path, catalog.ridge_refit, "").deliver(students=[])
    assert spark.conf.getAll == original_conf


def test_cli_prints_result_after_processing_available_data(spark, tmp_path, capsys):
    made_up.write_rows(
        tmp_path / "landing" / STUDENTS / "1.parquet",
        STUDENTS,
        made_up.make_students(50),
    )
    main(
        [
            "stream",
            "ridge_refit",
            f"--data={tmp_path}",
            f"--landing={tmp_path}/landing",
            f"--state={tmp_path}/state",
        ]
    )
    assert "gender_Female" in capsys.readouterr().out
