import os

import pytest

from returnscope.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[4]", app_name="returnscope-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """Small copy of the feeds with nulls, repeated rows and repeated keys."""
    return f"{data_root}/odd"
