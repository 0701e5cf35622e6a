import tempfile

import pytest

from clearwell.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="clearwell-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clearwell-test-ckpt-"))
    yield session
    session.stop()
