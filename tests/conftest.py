"""Shared fixtures for the Spark session, test data directories and temporary workspaces."""

import os
from pathlib import Path

import pytest

from modelkeel.operators.asof import MAX_BROADCAST_SETTING
from modelkeel.operators.ordered import MIN_SLICE_ROWS_SETTING
from modelkeel.session import build_session
from modelkeel.sources.workspace import Workspace
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone far from UTC; results must not depend on the time zone."""
    options = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("modelkeel tests", options)


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to a dataset large enough for training."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir():
    """Return the path to the largest dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def tiny_dir():
    """Return the path to the smallest dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write small tables with many ties, boundary values and invalid records, and return their directory."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture
def workspace(spark, tmp_path):
    """Create an empty workspace."""
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths: split groups into slices and disable history broadcasts in as-of joins."""
    settings = {MIN_SLICE_ROWS_SETTING: "4", MAX_BROADCAST_SETTING: "0"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test against both the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
    return request.param
