import os
from pathlib import Path

import pytest

from ablens.session import build_session
from tests import samples
from tests.helpers import LARGE_TABLE_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Spark evicts skipped stages from the status store first, and some tests need to look them up.
            "spark.ui.retainedStages": "1000000",
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Map dataset names to directories: the pre-generated datasets, plus an edge-case and an empty one."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    root = Path(os.environ["TEST_DATA_DIR"])
    return {
        **{name: str(root / name) for name in ("sf0.001", "sf0.01", "sf0.1")},
        "awkward": samples.write_tables(
            tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
        ),
        "empty": samples.write_tables(tmp_path_factory.mktemp("empty")),
    }
