import tempfile

import pytest

from reviewlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="reviewlens-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
