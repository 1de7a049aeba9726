import os
import tempfile

import pytest

from postlens.session import local_session


@pytest.fixture(scope="session")
def spark():
    yield local_session(cores=4, app_name="postlens-tests", shuffle_partitions=4)


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="postlens-test-")
