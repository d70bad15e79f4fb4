import os

import pytest

from kavel.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, app="kavel-tests")


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def smoke_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")
