"""The shared Spark session, the sample data, and settings that make small tables take the large-data paths."""

import os
from contextlib import contextmanager

import pytest

from riskloom.operators.group_statistics import GROUP_LIMIT_SETTING
from riskloom.operators.lookup import BROADCAST_SETTING
from riskloom.session import get_session
from riskloom.sources.outputs import Outputs


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Tests run many query plans only once, which is fastest with the C1 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "outputs"))


@contextmanager
def settings(spark, changes):
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def as_if_large(spark):
    """Disable broadcast joins and partition coalescing, and treat groups of a few dozen rows as skewed."""
    overrides = {
        BROADCAST_SETTING: -1,
        GROUP_LIMIT_SETTING: 40,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["small-data paths", "large-data paths"])
def either_path(request):
    if request.param == "large-data paths":
        request.getfixturevalue("as_if_large")
