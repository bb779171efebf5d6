import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from table_folders import data_dir


@pytest.fixture(scope="session")
def spark():
    from quiver.session import local_session
    session = local_session(app_name="quiver-tests", cores=4, shuffle_partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="quiver-test-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    # The odd folder sits beside the scale folders.
    return data_dir("odd")
