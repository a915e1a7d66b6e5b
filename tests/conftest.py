"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from cartwright.session import build_session
from cartwright.sources import warehouse
from tests.support.awkward_shop import build_edge_case_shop
from tests.support.jvm import FAST_STARTUP_JVM_OPTIONS
from tests.support.shop_builder import ShopBuilder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing and auto-broadcast joins so small data runs like large data."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return build_edge_case_shop(
        ShopBuilder(tmp_path_factory.mktemp("awkward shop"))
    ).write()


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return ShopBuilder(tmp_path_factory.mktemp("empty")).write()


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, configure):
    """Parametrize over generated data, edge cases in an unusual time zone, and empty tables."""
    if request.param == "awkward":
        configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def shop(tmp_path):
    """Return an empty ``ShopBuilder`` for the test to populate."""
    return ShopBuilder(tmp_path / "exports")


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def crashing(monkeypatch):
    """Return a context manager that simulates a crash just before or after the nth commit."""
    original_commit = warehouse.commit_release

    @contextmanager
    def simulate_crash(nth=1, committed=False):
        attempts = count(1)

        def failing_commit(folder, release):
            should_crash = next(attempts) == nth
            if committed or not should_crash:
                original_commit(folder, release)
            if should_crash:
                raise OSError("simulated crash")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(warehouse, "commit_release", failing_commit)
            yield

    return simulate_crash
