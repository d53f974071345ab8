"""Test the end-to-end study and the CLI."""

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from gradecast.cli import main
from gradecast.plans.study import run_study, resolve_arguments
from gradecast.sources.tables import FEATURES
from gradecast.sources.versions import VersionedTable
from tests.support import made_up

RECORDS = made_up.make_students(3000)

# Empty strings in CSV files are read as null, so they get no one-hot indicator.
INDICATORS = {
    (name, record[name])
    for record in RECORDS
    for name in FEATURES.categories
    if record[name]
}
N_FEATURES = len(INDICATORS) + len(FEATURES.numbers)

EXPECTED_ROW_COUNTS = {
    "input_size": 1,
    "sample_profile": 21,
    "feature_histograms": 18 * 30,
    "feature_densities": 17 * 200,
    "explained_variance": N_FEATURES,
    "leaderboard": 6,
    "grid_scores": 18,
    "tuned_setting": 1,
    "tuned_model": N_FEATURES + 1,
    "top_coefficients_scaled": 10,
    "actual_vs_predicted": 200 * 200,
    "residual_histogram": 30,
    "residual_density": 200,
}


@pytest.fixture(scope="module")
def export(tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("exports") / "students.csv"
    path.write_text(
        "\n".join([made_up.HEADER, *map(made_up.csv_line, RECORDS), "end of export"])
    )
    return path


def test_commands_fail_when_file_has_no_valid_lines(spark, tmp_path):
    (tmp_path / "in.csv").write_text(f"{made_up.HEADER}\ncut,off\n")
    with pytest.raises(ValueError, match="all 1 sampled lines"):
        main(["study", f"--dataset={tmp_path}/in.csv"])
    with pytest.raises(SystemExit, match="every data line was refused"):
        main(["load", f"--dataset={tmp_path}/in.csv", f"--output={tmp_path}/out"])


@pytest.mark.parametrize(
    ("given", "settled"),
    [
        ((None, None), (7, 2)),
        ((-1, 0), (7, 2)),
        ((2**32, 4), (7, 2)),
        ((0, 1), (0, 1)),
        ((2**32 - 1, 3), (2**32 - 1, 3)),
    ],
)
def test_seed_and_mode_fall_back_to_defaults(given, settled):
    assert resolve_arguments(*given) == settled


def test_study_rejects_invalid_arguments(spark, export, tmp_path):
    with pytest.raises(AnalysisException):
        run_study(spark, str(tmp_path / "missing"))
    with pytest.raises(TypeError):
        run_study(spark, str(export), seed=1.5)
    with pytest.raises(SystemExit):
        main(["study", "--mode=two"])


def test_cli_report_and_load_commands(spark, sample_tables, export, tmp_path, capsys):
    main(
        [
            "report",
            "cv_grid_scores",
            f"--data={sample_tables.dir}",
            f"--output={tmp_path}",
            "--mode=1",
        ]
    )
    assert VersionedTable(spark, f"{tmp_path}/cv_grid_scores").read().count() == 18
    with pytest.raises(SystemExit, match="takes no seed"):
        main(["report", "null_profile", f"--data={sample_tables.dir}", "--seed=1"])
    main(["load", f"--dataset={export}", f"--output={tmp_path}"])
    assert "end of export" in capsys.readouterr().out
