"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import chdir
from pathlib import Path

import pytest

from spokewise.session import build_session
from spokewise.storage.files import Folder
from tests.builders import write_tables
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a DST zone far from the logs' UTC offsets: no result should depend on the time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # The tests run hundreds of tiny jobs, which do not benefit from large memory pages.
        "spark.buffer.pageSize": "1m",
    }
    # Python workers start in this folder, so like real executors they cannot import the package.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds the data folder sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Make the next write to the named table fail just before it commits."""
    original_publish_text = Folder.publish_text

    def inject_failure(table_name):
        def fail_once(folder, name, text):
            if folder.location.endswith(f"/{table_name}"):
                monkeypatch.undo()
                raise InterruptedError("stopped by the test")
            original_publish_text(folder, name, text)

        monkeypatch.setattr(Folder, "publish_text", fail_once)

    return inject_failure
