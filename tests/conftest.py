import os
import tempfile

import pytest

from stationstats.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="stationstats-tests", shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stationstats-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 copies of the tables (and odd/)."""
    return os.environ["TEST_DATA_DIR"]
