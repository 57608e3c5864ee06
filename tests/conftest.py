import os

import pytest

from scholarlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", app="scholarlake-tests", shuffle_partitions=8)
    yield s


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")
