"""Shared fixtures for the Spark session and test data directories.

``TEST_DATA_DIR`` points to the directory containing the sample data at several scale factors. ``TEST_SCALES`` is a
comma-separated list of the scale factors at which jobs are compared against their reference SQL.
"""

import contextlib
import itertools
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from crowdtide import runtime
from crowdtide.operators import series, skew
from crowdtide.sources import filesystem
from tests import awkward_data
from tests.helpers import read_table, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Use a non-UTC zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        runtime.CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    # Allow two attempts per task so that failed tasks are retried, as on a cluster.
    session = (
        SparkSession.builder.master("local[*,2]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return awkward_data.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def data(tmp_path, awkward) -> Path:
    """Create a data directory seeded with model weights, to which tests add their own tables."""
    write_table(
        tmp_path / "data", "model_weights", read_table(awkward, "model_weights")
    )
    return tmp_path / "data"


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def every_key_is_hot(monkeypatch):
    """Lower the size thresholds so that operators use their code paths for large, skewed tables."""
    monkeypatch.setattr(runtime, "SMALL_TABLE_BYTES", -1)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(series, "MAX_SERIES_ROWS", 20)


@pytest.fixture
def crash_before_commit(monkeypatch):
    """Return a context manager that allows ``after`` commits, then fails between a table's data write and commit."""

    @contextlib.contextmanager
    def inject_commit_failure(after: int = 0):
        original_create_text = filesystem.create_text
        commit_counter = itertools.count()

        def create_text_or_fail(session, path, text):
            if "/commits/" in path and next(commit_counter) >= after:
                raise OSError("crashed on purpose")
            original_create_text(session, path, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="crashed on purpose"
        ):
            patch.setattr(filesystem, "create_text", create_text_or_fail)
            yield

    return inject_commit_failure
