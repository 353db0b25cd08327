import os

import pytest

from lapse.session import get_or_create_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    # get_or_create_session gives the session a local working folder when
    # spark.checkpoint.dir is unset.
    yield get_or_create_session("local[*]", app_name="lapse-tests", shuffle_partitions=8, driver_memory="8g")


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")
