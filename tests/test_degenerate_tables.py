"""Tests that reports complete on tables with little or no training data."""

import random

import pytest

from gradecast.plans.catalog import REPORTS
from tests.support import made_up


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return str(made_up.write_tables(tmp_path_factory.mktemp("empty"), n_files=1))


@pytest.fixture(scope="module")
def one_student_per_side(tmp_path_factory) -> str:
    students = [
        made_up.make_student(key, random.Random(key), gpa=gpa, school_id=1)
        for key, gpa in [(1, 3.0), (5, 2.0)]
    ]
    return str(
        made_up.write_tables(
            tmp_path_factory.mktemp("pair"), n_files=1, students=students
        )
    )


def test_cv_scores_are_null_with_insufficient_data(spark, one_student_per_side):
    scores = REPORTS["cv_grid_scores"](spark, one_student_per_side).first()
    assert (scores.fold_rmse, scores.mean_rmse) == ([None] * 5, None)
