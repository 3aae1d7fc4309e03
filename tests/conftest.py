import os
from pathlib import Path

import pytest

from shelfrank.session import session_builder
from tests.limits import TINY_LIMITS
from tests.shops import make_edge_case_tables, make_clustered_tables, write_shop_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("shelfrank tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.stage.maxConsecutiveAttempts", "100")
        # Use an unusual time zone, since results must not depend on it.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_shop(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def larger_shop(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return write_shop_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def clustered_shop(tmp_path_factory) -> str:
    return write_shop_tables(
        tmp_path_factory.mktemp("clustered"), **make_clustered_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_shop_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_limits(monkeypatch):
    for name, value in TINY_LIMITS.items():
        monkeypatch.setattr(name, value)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
