"""Helpers for reading test tables with pandas and DuckDB and comparing their results with Spark's."""

import math
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from gradecast.sources.tables import FEATURES, TABLE_COLUMNS


class Tables:
    def __init__(self, folder: Path):
        self.dir = str(folder)

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.dir}/{table}.parquet").to_pylist()

    def frame(self, table: str) -> pd.DataFrame:
        return pq.read_table(f"{self.dir}/{table}.parquet").to_pandas()

    def query(self, statement: str) -> list[dict]:
        with duckdb.connect() as connection:
            for table in TABLE_COLUMNS:
                connection.from_arrow(
                    pq.read_table(f"{self.dir}/{table}.parquet")
                ).create(table)
            cursor = connection.execute(statement)
            column_names = [column[0] for column in cursor.description]
            return [
                dict(zip(column_names, row, strict=True)) for row in cursor.fetchall()
            ]

    @cached_property
    def usable(self) -> pd.DataFrame:
        df = filter_finite(
            add_derived_features(self.frame("students")), FEATURES.measures
        )
        return df.assign(side=np.where(df.student_id % 5 == 0, "test", "train"))

    @property
    def train(self) -> pd.DataFrame:
        return self.usable[self.usable.side == "train"]

    @property
    def test(self) -> pd.DataFrame:
        return self.usable[self.usable.side == "test"]


def add_derived_features(df: pd.DataFrame) -> pd.DataFrame:
    stem = df.test_score_math + df.test_score_science
    reading = df.test_score_reading
    return df.assign(
        stem_ratio=stem / 2 / reading.where(reading != 0),
        test_score_avg=(stem + reading) / 3,
    )


def filter_finite(df: pd.DataFrame, columns) -> pd.DataFrame:
    return df[np.isfinite(df[list(columns)].to_numpy(float)).all(axis=1)]


def assert_rows_equal(
    actual: DataFrame, expected: list[dict] | pd.DataFrame, tolerance: float = 1e-9
) -> None:
    """Assert equal columns and rows, ignoring row order. Floats match within ``tolerance``; pandas NaN means null."""
    if isinstance(expected, pd.DataFrame):
        expected = (
            expected.astype(object).where(expected.notna(), None).to_dict("records")
        )
    actual_rows = actual.toArrow().to_pylist()
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows instead of {len(expected)}"
    assert not expected or actual.columns == list(
        expected[0]
    ), f"{actual.columns} instead of {list(expected[0])}"
    float_columns = [name for name, data_type in actual.dtypes if "double" in data_type]
    sort_columns = [
        name for name in actual.columns if name not in float_columns
    ] + float_columns

    def sort_key(row: dict) -> list:
        return [(row[name] is None, _to_sort_key(row[name])) for name in sort_columns]

    for actual_row, expected_row in zip(
        sorted(actual_rows, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        for name in actual.columns:
            assert _is_close(
                actual_row[name], expected_row[name], tolerance
            ), f"{name}: {actual_row} != {expected_row}"


def _to_sort_key(value):
    if isinstance(value, list):
        return [_to_sort_key(item) for item in value]
    if isinstance(value, float):
        return math.inf if math.isnan(value) else round(value, 6)
    return 0 if value is None else value


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        pairs = zip(actual, expected, strict=True)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
