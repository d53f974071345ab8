"""Test row numbering, forward fill and top-k selection on data that spans multiple partitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gradecast.operators.ordering import (
    forward_fill,
    get_top_k_distinct,
    with_row_number,
)
from tests.support.tables import assert_rows_equal


@pytest.fixture(scope="module")
def sliced_session(spark):
    """Return a session with AQE coalescing disabled so small shuffles keep multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="module")
def events() -> pd.DataFrame:
    """Return skewed events where one hot key has about half the rows and long runs of missing values."""
    rng = np.random.default_rng(0)
    keys = np.where(rng.random(2000) < 0.5, 20, rng.integers(40, size=2000))
    has_value = rng.random(2000) < np.where(keys == 20, 0.002, 0.3)
    times = rng.permutation(2000)
    values = np.where(has_value, rng.random(2000), np.nan)
    return pd.DataFrame({"key": keys, "time": times, "value": values})


def test_row_numbers(sliced_session, events):
    df = sliced_session.createDataFrame(events[["key", "time"]])
    expected_global = events[["key", "time"]].assign(
        place=events.time.rank(ascending=False).astype(int)
    )
    assert_rows_equal(with_row_number(df, [F.desc("time")], "place"), expected_global)
    expected_per_key = expected_global.assign(
        place=events.groupby("key").time.rank(ascending=False).astype(int)
    )
    assert_rows_equal(
        with_row_number(df, [F.desc("time")], "place", within=["key"]), expected_per_key
    )


def test_forward_fill_crosses_partitions_but_not_keys(sliced_session, events, tmp_path):
    df = sliced_session.createDataFrame(events).replace(float("nan"), None)
    expected = events.assign(
        value=events.sort_values("time").groupby("key").value.ffill()
    )
    assert_rows_equal(
        forward_fill(df, ["key"], ["time"], "value", str(tmp_path / "sorted")), expected
    )
    sorted_df = sliced_session.read.parquet(str(tmp_path / "sorted"))
    assert sorted_df.where("key = 20").select("_slice").distinct().count() > 3


@pytest.mark.parametrize("copies", [1, 3, 500])
def test_top_k_removes_duplicates(spark, copies):
    df = spark.range(100 * copies).selectExpr("id % 100 AS score")
    assert get_top_k_distinct(df, [F.desc("score")], 3).collect() == [
        (1, 99),
        (2, 98),
        (3, 97),
    ]
