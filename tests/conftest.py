import os
import tempfile

import pytest

from kwlake.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root) -> str:
    """The small scale used by most tests."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="kwlake-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kwlake-test-"))
    yield session
    session.stop()
