import os
from pathlib import Path

import pytest
from gradecast.session import get_session
from tests.support import made_up
from tests.support.tables import Tables


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        {
            # Retry failed tasks once to mimic cluster behaviour.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use small Arrow batches so that even small tables exercise the code that merges batches.
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
            # Use a large UTC offset to expose accidental time zone conversion of timestamp_ntz values.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> Tables:
    """Return the generated sample tables. Set TEST_DATA_SCALE to use a larger scale factor."""
    return Tables(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_DATA_SCALE", "sf0.001")
    )


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> Tables:
    return Tables(
        made_up.write_tables(
            tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables()
        )
    )


@pytest.fixture(scope="session", params=["sample_tables", "odd_tables"])
def tables(request) -> Tables:
    return request.getfixturevalue(request.param)
